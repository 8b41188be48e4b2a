"""Account, client, rate, user and staff tables kept current from the mixed
change-request stream.

Each micro-batch replays its new requests (seq above the last applied one)
in seq order against the tables the previous batch wrote, and writes the
next snapshots and its refusals under its batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.replay import replay_change_batch
from ledgerlake.plans.batch import BATCH_TABLES
from ledgerlake.sources.tables import output_dir, typed_scan
from ledgerlake.streaming.common import (
    batch_path, last_progress, read_batches, read_feed, run_to_end, write_progress,
)


def stream_change_requests(spark: SparkSession, tables_dir: str, feed_dir: str | None = None,
                           out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Returns, per request kind, how many requests were applied or refused
    across all micro-batches so far."""
    root = output_dir(spark, out_dir, "stream_change_requests")
    stored = {t: typed_scan(spark, tables_dir, t) for t in BATCH_TABLES}

    def process(batch: DataFrame, batch_id: int) -> None:
        prev = last_progress(spark, root, batch_id)
        tables = dict(stored)
        last_seq = None
        if prev is not None:
            last_seq = prev.last_seq
            for name in ("accounts", "bank_clients", "bank_users", "exchange_rates", "employees",
                         "employee_department_movements"):
                tables[name] = spark.read.parquet(batch_path(root, name, prev.batch))
        reqs = batch.dropDuplicates(["seq"])
        if last_seq is not None:
            reqs = reqs.where(F.col("seq") > F.lit(last_seq))
        res = replay_change_batch(tables, reqs)
        for name, df in res.tables.items():
            df.write.mode("overwrite").parquet(batch_path(root, name, batch_id))
        res.rejects.write.mode("overwrite").parquet(batch_path(root, "rejects", batch_id))
        reqs.select("seq", "kind").write.mode("overwrite").parquet(batch_path(root, "applied", batch_id))
        top = reqs.agg(F.max("seq")).first()[0]
        keep = last_seq if last_seq is not None else -(2 ** 62)
        write_progress(spark, root, batch_id, batch=batch_id, last_seq=max(top, keep) if top is not None else keep)

    feed = read_feed(spark, feed_dir or tables_dir, "change_requests", max_files)
    run_to_end(feed.writeStream.foreachBatch(process), f"{root}/_checkpoint")
    applied = read_batches(spark, root, "applied", "seq long, kind string")
    refused = read_batches(spark, root, "rejects", "seq long, error_code int, reason string").select(
        "seq").distinct().withColumn("_refused", F.lit(1))
    return applied.join(refused, "seq", "left").groupBy("kind").agg(
        F.count(F.lit(1)).alias("requests"), F.sum(F.coalesce("_refused", F.lit(0))).cast("long").alias("refused")
    )


def final_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The snapshot of ``name`` written by the last finished micro-batch."""
    prev = last_progress(spark, out_dir, 2 ** 62)
    return spark.read.parquet(batch_path(out_dir, name, prev.batch))
