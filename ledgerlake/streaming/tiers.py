"""Client tiers kept current from a stream of account changes.

Each micro-batch replays its add/update/delete_account requests in seq
order against the account table the previous batch wrote, then re-applies
the account-change tier rule once, as the bank's trigger did after every
statement. Clients who hold no account keep the status of the last batch in
which they held one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import tiers
from ledgerlake.operators.replay import replay_accounts, static_timeline
from ledgerlake.plans.common import DEFAULT_AS_OF
from ledgerlake.sources.schemas import HOME_CURRENCY, VIP_THRESHOLD
from ledgerlake.sources.tables import output_dir, typed_scan
from ledgerlake.streaming.common import (
    batch_path, last_progress, read_feed, run_to_end, write_progress,
)

ACCOUNT_KINDS = ("add_account", "update_account", "delete_account")


def stream_vip_status(spark: SparkSession, tables_dir: str, feed_dir: str | None = None,
                      out_dir: str | None = None, max_files: int | None = None, as_of=DEFAULT_AS_OF,
                      threshold=VIP_THRESHOLD, home: str = HOME_CURRENCY) -> DataFrame:
    """Returns client_id, total_balance_bgn, status after the last micro-batch."""
    root = output_dir(spark, out_dir, "stream_vip_status")
    stored_accounts = typed_scan(spark, tables_dir, "accounts")
    stored_clients = typed_scan(spark, tables_dir, "bank_clients")
    tx = typed_scan(spark, tables_dir, "account_transactions")
    rates = typed_scan(spark, tables_dir, "exchange_rates")
    clients_alive = static_timeline(stored_clients, "client_id")

    def process(batch: DataFrame, batch_id: int) -> None:
        prev = last_progress(spark, root, batch_id)
        if prev is None:
            accounts, clients, last_seq = stored_accounts, stored_clients, None
        else:
            accounts = spark.read.parquet(batch_path(root, "accounts", prev.batch))
            clients = spark.read.parquet(batch_path(root, "clients", prev.batch))
            last_seq = prev.last_seq
        reqs = batch.dropDuplicates(["seq"])
        if last_seq is not None:
            reqs = reqs.where(F.col("seq") > F.lit(last_seq))
        res = replay_accounts(accounts, clients_alive, tx, reqs)
        res.table.write.mode("overwrite").parquet(batch_path(root, "accounts", batch_id))
        res.rejects.write.mode("overwrite").parquet(batch_path(root, "rejects", batch_id))
        new_accounts = spark.read.parquet(batch_path(root, "accounts", batch_id))
        tiers_now = tiers.refresh_vip_status(clients, new_accounts, rates, as_of, threshold, home)
        tiers_now.write.mode("overwrite").parquet(batch_path(root, "tiers", batch_id))
        written = spark.read.parquet(batch_path(root, "tiers", batch_id))
        tiers.with_new_status(clients, written).write.mode("overwrite").parquet(
            batch_path(root, "clients", batch_id)
        )
        top = reqs.agg(F.max("seq")).first()[0]
        keep = last_seq if last_seq is not None else -(2 ** 62)
        write_progress(spark, root, batch_id, batch=batch_id, last_seq=max(top, keep) if top is not None else keep)

    feed = read_feed(spark, feed_dir or tables_dir, "change_requests", max_files)
    changes = feed.where(F.col("kind").isin(*ACCOUNT_KINDS))
    run_to_end(changes.writeStream.foreachBatch(process), f"{root}/_checkpoint")
    prev = last_progress(spark, root, 2 ** 62)
    if prev is None:
        return tiers.refresh_vip_status(stored_clients, stored_accounts, rates, as_of, threshold, home)
    return spark.read.parquet(batch_path(root, "tiers", prev.batch))
