"""Clients whose tier moved, day by day, from a stream of account changes.

The day a change belongs to is read off the data, so results do not depend on
how files arrive. The latest day may still grow: its requests are kept, and
replayed from the tables of the day before whenever more arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.fx import rates_into
from ledgerlake.operators.ids import high_water_mark
from ledgerlake.operators.replay import static_timeline
from ledgerlake.operators.tier_history import tier_history, with_batch_date
from ledgerlake.plans.common import DEFAULT_AS_OF
from ledgerlake.sources.schemas import HOME_CURRENCY, VIP_THRESHOLD
from ledgerlake.sources.tables import materialize, output_dir, typed_scan
from ledgerlake.streaming.common import batch_path, last_progress, read_batches, read_feed, run_to_end, write_progress
from ledgerlake.streaming.tiers import ACCOUNT_KINDS

MOVES = "batch_date date, client_id long, direction string"


def client_tier_changes(spark: SparkSession, tables_dir: str, feed_dir: str | None = None, out_dir: str | None = None,
                        max_files: int | None = None, as_of=DEFAULT_AS_OF, threshold=VIP_THRESHOLD,
                        home: str = HOME_CURRENCY) -> DataFrame:
    """batch_date, client_id and direction (up or down) of every change of tier."""
    root = output_dir(spark, out_dir, "client_tier_changes")
    accounts, clients, log, rates = (
        typed_scan(spark, tables_dir, t) for t in ("accounts", "bank_clients", "account_transactions", "exchange_rates")
    )
    alive, into_home = static_timeline(clients, "client_id"), rates_into(rates, home, as_of)

    def process(batch: DataFrame, batch_id: int) -> None:
        prev = last_progress(spark, root, batch_id)
        requests = batch.dropDuplicates(["seq"])
        if prev is None:
            before, statuses, ids = accounts, clients.select("client_id", "status"), high_water_mark(accounts, "account_id")
        else:
            before, statuses = (spark.read.parquet(batch_path(root, n, prev.batch)) for n in ("accounts", "statuses"))
            kept = spark.read.parquet(batch_path(root, "latest_day", prev.batch))
            requests, ids = kept.unionByName(requests.where(F.col("seq") > prev.last_seq)), prev.ids
        requests = materialize(requests, "requests")
        last_seq = requests.agg(F.max("seq")).first()[0]
        dated = materialize(with_batch_date(requests), "requests")
        latest = dated.agg(F.max("batch_date")).first()[0]
        done, today = dated.where(F.col("batch_date") < F.lit(latest)), dated.where(F.col("batch_date") == F.lit(latest))
        moves = spark.createDataFrame([], MOVES)
        if done.limit(1).count():
            days = tier_history(before, statuses, alive, log, into_home, done, ids, threshold, home)
            before, statuses, ids, moves = materialize(days.accounts, "accounts"), days.statuses, days.high_water, days.moves
        for name, df in (("accounts", before), ("statuses", statuses), ("latest_day", today.drop("batch_date")), ("moves", moves)):
            df.write.mode("overwrite").parquet(batch_path(root, name, batch_id))
        open_moves = moves.limit(0)
        if last_seq is not None:
            statuses = spark.read.parquet(batch_path(root, "statuses", batch_id))
            open_moves = tier_history(before, statuses, alive, log, into_home, today, ids, threshold, home).moves
        open_moves.write.mode("overwrite").parquet(batch_path(root, "latest_moves", batch_id))
        write_progress(spark, root, batch_id, batch=batch_id, ids=ids, last_seq=-(2 ** 62) if last_seq is None else last_seq)

    feed = read_feed(spark, feed_dir or tables_dir, "change_requests", max_files)
    changes = feed.where(F.col("kind").isin(*ACCOUNT_KINDS))
    run_to_end(changes.writeStream.foreachBatch(process), f"{root}/_checkpoint")
    moves = read_batches(spark, root, "moves", MOVES).select("batch_date", "client_id", "direction")
    prev = last_progress(spark, root, 2 ** 62)
    return moves if prev is None else moves.unionByName(spark.read.parquet(batch_path(root, "latest_moves", prev.batch)))
