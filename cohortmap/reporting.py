"""Reports for reviewing a pipeline run."""

import logging

from pyspark.sql import DataFrame

from cohortmap.sources.workspace import write_result

log = logging.getLogger(__name__)

_PREVIEW_ROWS = 30


def write_report(title: str, df: DataFrame, output: str) -> None:
    """Write the full report as a Parquet table under `<output>/reports` and log a preview of its first rows."""
    name = f"reports/{title.lower().replace(' ', '_')}"
    stored_df = write_result(df, output, name)
    if log.isEnabledFor(logging.INFO):
        lines = [
            " | ".join(map(str, row))
            for row in [stored_df.columns, *stored_df.take(_PREVIEW_ROWS)]
        ]
        log.info("%s, in full in %s/%s\n%s", title, output, name, "\n".join(lines))
