"""Shared parameters and input helpers for the (spark, tables_dir) jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.tables import typed_scan

# The natural valuation time of the stored snapshot: request feeds end here.
DEFAULT_AS_OF = dt.datetime(2024, 7, 1, 0, 0, 0)


def load(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [typed_scan(spark, tables_dir, n) for n in names]


def distinct_requests(feed: DataFrame) -> DataFrame:
    """A redelivered call repeats its whole row, so one row per seq remains."""
    return feed.dropDuplicates(["seq"])


def requests_of_kind(change_requests: DataFrame, *kinds: str) -> DataFrame:
    from pyspark.sql import functions as F

    return distinct_requests(change_requests.where(F.col("kind").isin(*kinds)))


def typed_sql(table: str) -> str:
    """DuckDB SELECT reading ``table`` as typed_scan does ('' becomes NULL)."""
    from pyspark.sql import types as T

    from ledgerlake.sources.schemas import SCHEMAS

    cols = [
        f"NULLIF({f.name}, '') AS {f.name}" if isinstance(f.dataType, T.StringType) else f.name
        for f in SCHEMAS[table].fields
    ]
    return f"SELECT {', '.join(cols)} FROM {table}"


def months_between_sql(a: str, b: str) -> str:
    """DuckDB expression for the bank's month difference from ``b`` to ``a``."""
    whole = f"((year({a}) - year({b})) * 12 + month({a}) - month({b}))"
    tod = "(extract(epoch FROM {x}) - extract(epoch FROM date_trunc('day', {x})))"
    return (
        f"(CASE WHEN day({a}) = day({b}) OR (CAST({a} AS DATE) = last_day({a}) AND CAST({b} AS DATE) = last_day({b}))"
        f" THEN {whole} ELSE {whole} + ((day({a}) - day({b})) + ({tod.format(x=a)} - {tod.format(x=b)}) / 86400.0) / 31.0 END)"
    )
