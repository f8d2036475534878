"""Source and sink helpers for streaming jobs: a Parquet file source and a `foreachBatch` sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cohortmap.sources.workspace import short_lived_copies

# Cap the micro-batch size so that progress is checkpointed while a backlog is being processed.
MAX_BATCH_BYTES = 8 * 2**30


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files that land in a folder, using an explicit schema."""
    # Raise maxFileAge: by default, Spark skips moved-in files modified over a week before the newest file it has seen.
    return (
        spark.readStream.schema(schema)
        .options(maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d")
        .parquet(folder)
    )


def each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], object],
    checkpoint: str,
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls `handler` with each micro-batch and its ID, saving progress under `checkpoint`."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_copies(batch_df.sparkSession):
            handler(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        process_batch_with_cleanup
    )
    return writer.option("checkpointLocation", f"{checkpoint}/progress")
