"""Helpers shared by the corpus operators: the corpus table, row keys and words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
FILE_SHIFT = 33  # a key holds the row's file above this many bits, below them its place there


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def with_row(docs: DataFrame, name: str = "row") -> DataFrame:
    """Add a key that tells repeated rows and repeated or missing ids apart.

    Operators read ``docs`` more than once, so it has to be a stored Parquet
    table (or one read back by ``materialize``). The key is made of a row's file
    and its place there, so every read gives the same, however Spark splits the
    files among tasks. Keys follow the stored order.
    """
    path, place = "path of row", "place of row"
    paths = sorted(r[0] for r in docs.select("_metadata.file_path").distinct().collect())
    files = docs.sparkSession.createDataFrame(
        [(p, i << FILE_SHIFT) for i, p in enumerate(paths)], f"`{path}` string, `{name} of file` long"
    )
    placed = docs.select("*", F.col("_metadata.file_path").alias(path), F.col("_metadata.row_index").alias(place))
    key = F.col(f"`{name} of file`") + F.col(f"`{place}`")
    return placed.join(F.broadcast(files), path).withColumn(name, key).drop(path, place, f"{name} of file")
