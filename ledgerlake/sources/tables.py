"""Reading and writing bank tables.

``typed_scan`` is how every job sees its input: the declared schema is
imposed at the Parquet reader (so column pruning and filter pushdown still
reach the scan) and exact empty strings become NULL, as the bank's database
stored them. Writers put every snapshot under a new path, because Spark
cannot overwrite a Parquet table it is reading.

Logs are only added to. The next folder of a log holds the new rows and names
the tables before it in ``<table>.earlier``, so no job copies a whole history to
add one batch; ``typed_scan`` reads all of them as one table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources.schemas import SCHEMAS

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def empty_to_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(c, F.lit(""))


def clean_strings(df: DataFrame) -> DataFrame:
    """Turn exact empty strings into NULL in every string column."""
    return df.select(*[
        empty_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ])


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select ``table``'s declared columns, in order, cast to declared types."""
    schema = SCHEMAS[table]
    have = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in have:
            c = F.col(f.name)
            if df.schema[f.name].dataType != f.dataType:
                c = c.cast(f.dataType)
        else:
            c = F.lit(None).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def typed_scan(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read one bank table under its declared schema; '' becomes NULL."""
    raw = spark.read.schema(SCHEMAS[table]).parquet(*stored_paths(spark, tables_dir, table))
    return clean_strings(raw)


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[table])


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path and its file system, so that any storage works."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    folder, files = _file_system(spark, path)
    return files.exists(folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    folder, files = _file_system(spark, path)
    return files.exists(folder) and files.getFileStatus(folder).isDirectory()


def _earlier_path(path: str) -> str:
    return f"{path.removesuffix('.parquet')}.earlier"


def _name_earlier(spark: SparkSession, path: str, earlier: list[str]) -> None:
    rows = spark.createDataFrame([(p,) for p in earlier], "path string")
    rows.coalesce(1).write.mode("overwrite").text(_earlier_path(path))


def stored_paths(spark: SparkSession, tables_dir: str, table: str) -> list[str]:
    """Where a table's rows are: in its own folder and in those it goes on from."""
    own = table_path(tables_dir, table)
    if not path_exists(spark, _earlier_path(own)):
        return [own]
    earlier = [r.value for r in spark.read.text(_earlier_path(own)).collect()]
    return earlier + ([own] if path_exists(spark, own) or not earlier else [])


def has_table(spark: SparkSession, tables_dir: str, table: str) -> bool:
    return path_exists(spark, stored_paths(spark, tables_dir, table)[0])


def scan_or_empty(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """typed_scan, or an empty table when the folder has none yet."""
    if has_table(spark, tables_dir, table):
        return typed_scan(spark, tables_dir, table)
    return empty_table(spark, table)


def carry_over(spark: SparkSession, tables_dir: str, out_dir: str, table: str) -> None:
    """Let ``out_dir`` have the table as it is in ``tables_dir``, without copying its rows.

    Nothing happens if ``out_dir`` has the table already or ``tables_dir`` has none.
    """
    if has_table(spark, out_dir, table) or not has_table(spark, tables_dir, table):
        return
    paths = []
    for path in stored_paths(spark, tables_dir, table):
        folder, files = _file_system(spark, path)
        paths.append(files.makeQualified(folder).toString())
    _name_earlier(spark, table_path(out_dir, table), paths)


def append_rows(rows: DataFrame, tables_dir: str, out_dir: str, table: str) -> DataFrame:
    """Add ``rows`` to the table in ``out_dir``, which goes on from the one in ``tables_dir``.

    Rows that an earlier attempt has left in ``out_dir`` are not added again, so
    a job may be retried after any failure. Rows must differ from each other
    and have an id in the first column. Returns the rows.
    """
    spark = rows.sparkSession
    rows = conform(rows, table)
    path = table_path(out_dir, table)
    if not path_exists(spark, path):
        carry_over(spark, tables_dir, out_dir, table)
        rows.write.mode("append").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)
    rows = materialize(rows, table)
    carry_over(spark, tables_dir, out_dir, table)
    there = spark.read.schema(SCHEMAS[table]).parquet(path)
    there = there.select(*[F.col(c).alias(f"its {c}") for c in there.columns])
    first, *others = rows.columns
    same = F.col(first) == F.col(f"its {first}")
    for c in others:
        same &= F.col(c).eqNullSafe(F.col(f"its {c}"))
    rows.join(there, same, "left_anti").write.mode("append").parquet(path)
    return rows


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return d


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root, removed when the session's JVM ends."""
    path = f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    folder, files = _file_system(spark, path)
    files.deleteOnExit(folder)
    return path


def output_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Where a job writes its tables: the caller's folder or a fresh scratch one."""
    return out_dir if out_dir is not None else scratch_path(spark, job)


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs only the steps after the
    written table. Shuffle files that led to it go as soon as it is written.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)
    if mode == "overwrite" and path_exists(df.sparkSession, _earlier_path(path)):
        _name_earlier(df.sparkSession, path, [])


def write_snapshot(df: DataFrame, out_dir: str, table: str, mode: str = "overwrite") -> str:
    path = table_path(out_dir, table)
    write_table(df, path, mode)
    return path


def column_defaults(table: str, as_of=None) -> dict:
    """Declared defaults, taken by a column the inserting request omits."""
    from ledgerlake.sources.schemas import ACTIVE_STATUS, HOME_CURRENCY, STANDARD_STATUS

    return {
        "bank_clients": {"status": STANDARD_STATUS},
        "employees": {"status": ACTIVE_STATUS},
        "accounts": {"balance": 0, "currency": HOME_CURRENCY},
        "account_transactions": {"transaction_date": as_of},
        "inactive_users": {"archive_date": as_of},
        "password_notifications": {"notification_date": as_of},
    }.get(table, {})


def with_defaults(rows: DataFrame, table: str, as_of=None) -> DataFrame:
    """Shape ``rows`` as ``table``: omitted columns take their default (or
    NULL when they have none); explicit NULLs in present columns stay NULL."""
    defaults = column_defaults(table, as_of)
    have = set(rows.columns)
    cols = []
    for f in SCHEMAS[table].fields:
        if f.name in have:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            v = defaults.get(f.name)
            cols.append(F.lit(v).cast(f.dataType).alias(f.name))
    return rows.select(*cols)
