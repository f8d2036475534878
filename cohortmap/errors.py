"""Exceptions for problems that the user needs to fix."""


class CohortmapError(Exception):
    """Base class for all exceptions raised by this library."""


class SettingsError(CohortmapError):
    """A settings file or a session setting is missing or invalid."""


class SourceError(CohortmapError):
    """An input table, column or file is missing or unusable."""


class DefinitionError(CohortmapError):
    """A cohort definition is missing or cannot be built."""


class IncompleteOutputError(CohortmapError):
    """A stage depends on an output that an upstream stage has not finished writing."""


class SingleClassError(CohortmapError):
    """A model cannot be fitted because its training data lacks one of the two outcome classes."""
