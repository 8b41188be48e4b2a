"""Transfer settlement over a stream, batch by batch, carrying balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import ledger
from ledgerlake.operators.ids import high_water_mark
from ledgerlake.sources.tables import output_dir, typed_scan
from ledgerlake.streaming.common import (
    batch_path, last_progress, read_batches, read_feed, run_to_end, write_progress,
)

DECISION_SCHEMA = "seq long, accepted boolean, error_code int, exchange_rate decimal(10,4), credited decimal(15,2)"


def stream_transfers(spark: SparkSession, tables_dir: str, feed_dir: str | None = None,
                     out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Settle transfer_requests micro-batch by micro-batch.

    Each batch settles its new requests (seq above the last applied one)
    against the accounts the previous batch wrote, then writes under its
    batch id: the account snapshot, the decisions and the log rows. Returns
    the decisions of every batch so far.
    """
    root = output_dir(spark, out_dir, "stream_transfers")
    stored_accounts = typed_scan(spark, tables_dir, "accounts")
    rates = typed_scan(spark, tables_dir, "exchange_rates")
    stored_tx_hw = high_water_mark(typed_scan(spark, tables_dir, "account_transactions"), "transaction_id")

    def process(batch: DataFrame, batch_id: int) -> None:
        prev = last_progress(spark, root, batch_id)
        if prev is None:
            accounts, last_seq, tx_hw = stored_accounts, None, stored_tx_hw
        else:
            accounts = spark.read.parquet(batch_path(root, "accounts", prev.batch))
            last_seq, tx_hw = prev.last_seq, prev.tx_high_water
        reqs = batch if last_seq is None else batch.where(F.col("seq") > F.lit(last_seq))
        s = ledger.settle(reqs, accounts, rates)
        ledger.decisions_view(s).write.mode("overwrite").parquet(batch_path(root, "decisions", batch_id))
        ledger.balances_after(s, accounts).write.mode("overwrite").parquet(batch_path(root, "accounts", batch_id))
        log = ledger.log_rows(s, tx_hw)
        log.write.mode("overwrite").parquet(batch_path(root, "log", batch_id))
        written = spark.read.parquet(batch_path(root, "log", batch_id))
        new_hw = max(tx_hw, high_water_mark(written, "transaction_id"))
        top = s.decisions.agg(F.max("seq")).first()[0]
        write_progress(spark, root, batch_id, batch=batch_id,
                       last_seq=top if top is not None else (last_seq if last_seq is not None else -(2 ** 62)),
                       tx_high_water=new_hw)

    feed = read_feed(spark, feed_dir or tables_dir, "transfer_requests", max_files)
    run_to_end(feed.writeStream.foreachBatch(process), f"{root}/_checkpoint")
    return read_batches(spark, root, "decisions", DECISION_SCHEMA).select(
        "seq", "accepted", "error_code", "exchange_rate", "credited"
    )


def final_accounts(spark: SparkSession, out_dir: str, tables_dir: str) -> DataFrame:
    """The account snapshot written by the last finished batch."""
    prev = last_progress(spark, out_dir, 2 ** 62)
    if prev is None:
        return typed_scan(spark, tables_dir, "accounts")
    return spark.read.parquet(batch_path(out_dir, "accounts", prev.batch))
