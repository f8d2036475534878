"""Track completed pipeline stages so that their outputs stay consistent with each other."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from cohortmap.errors import IncompleteOutputError
from cohortmap.sources.files import exists, read_text, write_bytes


class StageTracker:
    """Records the stages whose outputs are up to date in a small state file.

    A stage invalidates itself and all downstream stages before it writes anything, and is marked complete once all its
    outputs are written. After an interruption at any point, no stage can therefore read a mix of two runs' outputs.
    """

    def __init__(self, spark: SparkSession, path: str, stages: Sequence[str]):
        self.spark = spark
        self.path = path
        self.stages = stages

    def _current(self) -> list[str]:
        return (
            read_text(self.spark, self.path).splitlines()
            if exists(self.spark, self.path)
            else []
        )

    def _save(self, stages: Sequence[str]) -> None:
        write_bytes(
            self.spark, self.path, "".join(f"{stage}\n" for stage in stages).encode()
        )

    def require(self, stage: str) -> None:
        if stage not in self._current():
            raise IncompleteOutputError(
                f"The stage {stage} has not finished since it or an earlier one was started"
            )

    @contextmanager
    def running(self, stage: str) -> Iterator[None]:
        completed_upstream = [
            name
            for name in self._current()
            if name in self.stages[: self.stages.index(stage)]
        ]
        self._save(completed_upstream)
        yield
        self._save([*completed_upstream, stage])
