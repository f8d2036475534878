"""Load TOML settings files."""

import posixpath
import tomllib
from collections.abc import Callable, Mapping
from typing import TypeVar

from pyspark.sql import SparkSession

from cohortmap.errors import SettingsError
from cohortmap.sources.files import exists, read_text

Settings = TypeVar("Settings")


def load_settings(
    spark: SparkSession,
    path: str,
    factory: Callable[[dict, Callable[[str], str]], Settings],
) -> Settings:
    """Parse a settings file and pass its content to `factory`, along with a function that resolves relative paths.

    Paths are relative to the file's folder. An unknown or missing key raises an error that names the file.
    """
    if not exists(spark, path):
        raise SettingsError(f"Settings file {path} does not exist")

    def resolve_path(raw_path: str) -> str:
        return (
            raw_path
            if ":" in raw_path
            else posixpath.join(posixpath.dirname(path) or ".", raw_path)
        )

    try:
        return factory(
            _lists_to_tuples(tomllib.loads(read_text(spark, path))), resolve_path
        )
    except KeyError as exc:
        raise SettingsError(f"Settings file {path} lacks {exc}") from exc
    except (TypeError, ValueError) as exc:
        raise SettingsError(f"Settings file {path} is not valid: {exc}") from exc


def _lists_to_tuples(value):
    """Convert lists in parsed TOML to tuples, as the frozen settings classes expect."""
    if isinstance(value, dict):
        return {
            key: _lists_to_tuples(nested_value) for key, nested_value in value.items()
        }
    return tuple(value) if isinstance(value, list) else value


def resolve_option(options: Mapping, name: str):
    """Look up an option by name, raising `ValueError` if it is unknown."""
    if name not in options:
        raise ValueError(f"{name} is not one of {', '.join(options)}")
    return options[name]
