"""The mixed change-request batch: every kind replayed in seq order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.replay import replay_change_batch
from ledgerlake.plans.common import distinct_requests, load
from ledgerlake.sources.tables import append_rows, output_dir, table_path, write_table

BATCH_TABLES = [
    "accounts", "bank_clients", "exchange_rates", "bank_users", "employees", "departments",
    "account_transactions", "employee_department_movements",
]


def apply_change_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the whole change-request feed against the stored tables.

    Returns one row per request kind: how many distinct requests it had and
    how many were refused. With ``out_dir`` every next snapshot and the
    rejects table are written there.
    """
    tables = dict(zip(BATCH_TABLES, load(spark, tables_dir, *BATCH_TABLES)))
    (cr,) = load(spark, tables_dir, "change_requests")
    reqs = distinct_requests(cr)
    res = replay_change_batch(tables, reqs)
    out_dir = output_dir(spark, out_dir, "apply_change_requests")
    del res.tables["employee_department_movements"]  # only the new rows are written
    for name, df in res.tables.items():
        write_table(df, table_path(out_dir, name))
    append_rows(res.moves, tables_dir, out_dir, "employee_department_movements")
    write_table(res.rejects, table_path(out_dir, "rejects"))
    refused = res.rejects.select("seq").distinct().withColumn("_refused", F.lit(1))
    return reqs.join(refused, "seq", "left").groupBy("kind").agg(
        F.count(F.lit(1)).alias("requests"), F.sum(F.coalesce("_refused", F.lit(0))).cast("long").alias("refused")
    )
