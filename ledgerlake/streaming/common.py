"""Shared pieces of the Structured Streaming jobs.

Feeds are Parquet files landing in a folder. Each job keeps its outputs
under one output folder: the stream checkpoint, and per micro-batch a
folder named for the batch id, so a retried batch overwrites the same data.
A small ``progress`` table records, per finished batch, what the next batch
must continue from (last applied seq, id high-water marks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.schemas import SCHEMAS
from ledgerlake.sources.tables import clean_strings, is_folder, path_exists, table_path


def read_feed(spark: SparkSession, feed_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream a request feed under its declared schema, '' as NULL.

    The feed is the folder ``<table>.parquet`` if there is one, else every
    file of ``feed_dir`` whose name starts with the table's.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if is_folder(spark, table_path(feed_dir, table)):
        feed_dir = table_path(feed_dir, table)
    else:
        reader = reader.option("pathGlobFilter", f"{table}*.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return clean_strings(reader.parquet(feed_dir))


def batch_path(root: str, name: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{name}/batch={batch_id}"


def last_progress(spark: SparkSession, root: str, before_batch: int):
    """The progress row of the latest finished batch before ``before_batch``."""
    path = f"{root.rstrip('/')}/progress"
    if not path_exists(spark, path):
        return None
    rows = (
        spark.read.parquet(path).where(F.col("batch") < before_batch)
        .orderBy(F.col("batch").desc()).limit(1).collect()
    )
    return rows[0] if rows else None


def write_progress(spark: SparkSession, root: str, batch_id: int, **values) -> None:
    cols = sorted(values)
    df = spark.createDataFrame([tuple(values[c] for c in cols)], ", ".join(f"{c} long" for c in cols))
    df.write.mode("overwrite").parquet(batch_path(root, "progress", batch_id))


def read_batches(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """Union of every batch's output ``name`` (empty when none was written)."""
    path = f"{root.rstrip('/')}/{name}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; resumable from ``checkpoint``."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
