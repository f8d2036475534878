"""Prediction study settings. See `examples/study.toml` for all options."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.ml import Estimator
from pyspark.sql import SparkSession

from cohortmap.operators.features import (
    EXTRA_BLOCKS,
    STANDARD_BLOCKS,
    Feature,
    FeatureBlock,
    FeatureSet,
    Aggregation,
)
from cohortmap.operators.models import ESTIMATOR_FACTORIES
from cohortmap.operators.splitting import DEFAULT_SEED, TRAIN_FRACTION
from cohortmap.plans.population import OUTCOME_ID, TARGET_ID
from cohortmap.sources.clinical import EventTable
from cohortmap.sources.settings import resolve_option, load_settings
from cohortmap.sources.tables import is_folder


@dataclass(frozen=True)
class CohortSettings:
    """A cohort's id, its `label` for reports, and the location of its definition.

    The definition is read from the `definition` file if set, otherwise from the row with this id in the source's
    `table`. If neither is set, the id is looked up in the source's default definition tables.
    """

    id: int
    definition: str | None = None
    label: str | None = None
    table: str | None = None


@dataclass(frozen=True)
class StudySettings:
    """Configuration for a prediction study.

    `time_at_risk` restricts outcomes to a window of days after cohort entry; if unset, an outcome on any date counts.
    Within that window, every qualifying outcome event counts if `count_recurrences` is true; otherwise only the start
    of an outcome cohort entry does. `models` maps each model name to its arguments; `kind` is required unless the name
    is itself a model kind. If `tune` is true, the best model from a cross-validated search is added as `tuned`.
    """

    source: str
    output: str
    target: CohortSettings = CohortSettings(TARGET_ID)
    outcome: CohortSettings = CohortSettings(OUTCOME_ID)
    features: FeatureSet = FeatureSet()
    time_at_risk: tuple[int, int] | None = None
    count_recurrences: bool = True
    train_fraction: float = TRAIN_FRACTION
    fit_encoding_on_train: bool = False
    seed: int = DEFAULT_SEED
    models: Mapping[str, Mapping] = field(
        default_factory=lambda: {kind: {} for kind in ESTIMATOR_FACTORIES}
    )
    tune: bool = False

    def __post_init__(self):
        if self.target.id == self.outcome.id:
            raise ValueError("target and outcome must have different ids")
        if not 0 < self.train_fraction < 1:
            raise ValueError("train_fraction must lie between 0 and 1")
        if self.time_at_risk and (
            len(self.time_at_risk) != 2 or self.time_at_risk[0] > self.time_at_risk[1]
        ):
            raise ValueError("time_at_risk must be a first and a last day")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return load_settings(spark, path, cls._from_content)

    @classmethod
    def _from_content(cls, config: dict, resolve_path: Callable[[str], str]) -> Self:
        config["output"] = resolve_path(config["output"])
        if is_folder(config["source"]):
            config["source"] = resolve_path(config["source"])
        for role in config.keys() & {"target", "outcome"}:
            if "definition" in config[role]:
                config[role]["definition"] = resolve_path(config[role]["definition"])
            config[role] = CohortSettings(**config[role])
        features = config.get("features", {})
        extra_blocks = tuple(
            resolve_option(EXTRA_BLOCKS, name)
            for name in features.pop("extra_blocks", ())
        )
        custom_blocks = tuple(
            build_custom_feature_block(**table) for table in features.pop("tables", ())
        )
        config["features"] = FeatureSet(
            blocks=STANDARD_BLOCKS + extra_blocks + custom_blocks, **features
        )
        settings = cls(**config)
        # Fail fast on a misconfigured model, rather than after hours of feature extraction.
        settings.estimators()
        return settings

    def estimators(self) -> dict[str, Estimator]:
        def build_estimator(kind: str, **params) -> Estimator:
            return resolve_option(ESTIMATOR_FACTORIES, kind)(**params)

        return {
            name: build_estimator(**{"kind": name, **params})
            for name, params in self.models.items()
        }


def build_custom_feature_block(
    name: str,
    date_column: str,
    features: Sequence[Mapping],
    person_column: str = "person_id",
    id_column: str | None = None,
    concept_column: str | None = None,
    mapped_only: bool = False,
) -> FeatureBlock:
    """Build a feature block from a settings file entry, for any table with person and date columns."""
    value_columns = {}

    def build_feature(
        name: str, summary: str, column: str | None = None, type: str = "double"
    ) -> Feature:
        agg = resolve_option(
            {member.name.lower(): member for member in Aggregation}, summary
        )
        if (
            agg
            in (
                Aggregation.ANCESTORS,
                Aggregation.CONCEPTS,
                Aggregation.SUM_PER_ANCESTOR,
            )
            and not concept_column
        ):
            raise ValueError(f"the feature {name} needs a concept_column")
        if agg in (Aggregation.ANCESTORS, Aggregation.CONCEPTS):
            return Feature(name, agg)
        if agg is Aggregation.DISTINCT_EVENTS:
            if not id_column:
                raise ValueError(f"the feature {name} needs an id_column")
            return Feature(name, agg, "event_id")
        if not column or type not in ("bigint", "double"):
            raise ValueError(
                f"the feature {name} needs a column, of the type bigint or double"
            )
        value_columns[column] = type
        return Feature(name, agg, column)

    block_features = tuple(build_feature(**spec) for spec in features)
    if not block_features or (mapped_only and not concept_column):
        raise ValueError(
            f"the table {name} needs features, and a concept_column if it is mapped_only"
        )
    table = EventTable(
        name,
        None,
        id_column,
        concept_column,
        date_column,
        None,
        value_columns,
        person_column,
    )
    return FeatureBlock(table, block_features, mapped_only)


def render_default_settings(source: str) -> str:
    """Render the default study settings for a source as TOML, with `output` set to the settings file's folder."""
    lines = [
        f"source = {json.dumps(source, ensure_ascii=False)}",
        'output = "."',
        f"seed = {DEFAULT_SEED}",
        f"target.id = {TARGET_ID}",
        f"outcome.id = {OUTCOME_ID}",
    ]
    return "".join(f"{line}\n" for line in lines)
