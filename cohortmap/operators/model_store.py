"""Persist a study's fitted models for scoring patients later."""

import json
import uuid
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession

from cohortmap.errors import IncompleteOutputError
from cohortmap.operators.models import RiskModel
from cohortmap.session import run_in_parallel
from cohortmap.sources.files import exists, read_text, write_bytes


class StoredModel(NamedTuple):
    model: RiskModel
    settings: Mapping
    test_auc: float | None


class ModelStore:
    """Saves each run's models to a new folder, then commits them by writing the `current.json` manifest.

    Readers rely only on the manifest, so they never see a partially written model or a mix of runs. Folders from
    earlier runs are no longer referenced and can be left to the storage retention policy.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._listing = f"{path}/current.json"

    def replace(self, models: Mapping[str, StoredModel]) -> None:
        run_id = f"run-{uuid.uuid4().hex}"
        manifest = {
            name: {
                "folder": f"{run_id}/{i}",
                "settings": dict(stored.settings),
                "test_auc": stored.test_auc,
            }
            for i, (name, stored) in enumerate(models.items())
        }
        run_in_parallel(
            self.spark,
            lambda name: models[name].model.save(
                self.spark, self._folder(manifest[name])
            ),
            models,
        )
        write_bytes(self.spark, self._listing, json.dumps(manifest, indent=2).encode())

    def load(self) -> dict[str, StoredModel]:
        try:
            manifest = json.loads(
                read_text(self.spark, self._listing)
                if exists(self.spark, self._listing)
                else ""
            )
        except json.JSONDecodeError as exc:
            raise IncompleteOutputError(
                f"No complete set of models has been saved in {self.path}"
            ) from exc

        def load_model(entry: Mapping) -> StoredModel:
            return StoredModel(
                RiskModel.load(self.spark, self._folder(entry)),
                entry["settings"],
                entry["test_auc"],
            )

        return dict(
            zip(manifest, run_in_parallel(self.spark, load_model, manifest.values()))
        )

    def _folder(self, entry: Mapping) -> str:
        return f"{self.path}/{entry['folder']}"
