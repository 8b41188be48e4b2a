"""When and which way clients changed tier while their accounts changed.

Instead of pricing all accounts again after every batch of changes, each
account's worth is followed from batch to batch. Differences in worth add up to
each owner's total after every batch that touched one of the owner's accounts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.operators import fx
from ledgerlake.operators.changes import cents
from ledgerlake.operators.ids import high_water_mark
from ledgerlake.operators.prefix import block_of
from ledgerlake.operators.replay import alive_at, replay_accounts
from ledgerlake.sources.schemas import HOME_CURRENCY, STANDARD_STATUS, VIP_STATUS, VIP_THRESHOLD
from ledgerlake.sources.tables import materialize


def with_batch_date(requests: DataFrame) -> DataFrame:
    """Add ``batch_date``: the latest day of ``ts`` among the requests up to each one in seq order.

    Only each day's first seq is looked at on the driver, one row for each day.
    """
    firsts = requests.groupBy(F.to_date("ts").alias("day")).agg(F.min("seq").alias("seq")).orderBy("day").collect()
    opened = []
    for r in reversed(firsts):
        if not opened or r.seq < opened[-1].seq:
            opened.append(r)
    opened.reverse()
    if not opened:
        return requests.withColumn("batch_date", F.to_date("ts"))
    days = F.array(*[F.lit(r.day) for r in opened])
    return requests.withColumn("batch_date", F.get(days, block_of("seq", [r.seq for r in opened]) - 1))


class TierHistory(NamedTuple):
    moves: DataFrame  # batch_date, client_id, direction
    accounts: DataFrame  # after all batches
    statuses: DataFrame  # client_id, status after all batches
    rejects: DataFrame
    high_water: int  # largest account id ever given


def tier_history(accounts: DataFrame, statuses: DataFrame, clients_alive: DataFrame, log: DataFrame, into_home: DataFrame,
                 requests: DataFrame, high_water: int | None = None, threshold=VIP_THRESHOLD, home: str = HOME_CURRENCY) -> TierHistory:
    """Replay account requests (with batch_date) and tell whose tier moved after each batch.

    The first batch prices all accounts, so it also moves owners whose status
    did not match their accounts before.
    """
    high_water = high_water_mark(accounts, "account_id") if high_water is None else high_water
    replay = replay_accounts(accounts, clients_alive, log, requests, high_water)
    life = materialize(replay.timeline, "lives")
    rejects = materialize(replay.rejects, "rejects")
    first = requests.agg(F.min("batch_date")).first()[0]

    known = ["account_id", "owner", "seq", "batch_date", "balance", "currency"]
    lives = life.select("account_id", F.col("client_id").alias("owner"), "born", "died")
    asked = requests.select("seq", "batch_date", F.col("account_id").alias("its"), "kind", cents("balance").alias("balance"), "currency")
    before = accounts.select("account_id", F.col("client_id").alias("owner"), F.lit(-1).cast("long").alias("seq"),
                             F.lit(first).cast("date").alias("batch_date"), "balance", "currency")
    added = lives.join(asked, F.col("born") == F.col("seq")).select(*known)
    updated = asked.where("kind = 'update_account'").join(rejects.select("seq"), "seq", "left_anti").join(
        lives, (F.col("its") == F.col("account_id")) & alive_at(F.col("born"), F.col("died"), F.col("seq"))).select(*known)
    closed = lives.join(asked.drop("balance", "currency"), F.col("died") == F.col("seq")).select(
        *known[:4], F.lit(None).cast("decimal(15,2)").alias("balance"), F.lit(None).cast("string").alias("currency"))
    events = before.unionByName(added).unionByName(updated).unionByName(closed)
    last = events.groupBy("account_id", "owner", "batch_date").agg(F.max_by(F.struct("balance", "currency"), "seq").alias("now"))
    priced = fx.convert_balances(last.select("account_id", "owner", "batch_date", "now.*"), into_home, home)

    of_account = Window.partitionBy("account_id").orderBy("batch_date")
    worth, held = F.coalesce("balance_bgn", F.lit(0).cast("decimal(26,6)")), F.col("balance").isNotNull().cast("int")
    steps = priced.withColumns({"worth": worth, "held": held}).select(
        F.col("owner").alias("client_id"), "batch_date",
        (F.col("worth") - F.coalesce(F.lag("worth").over(of_account), F.lit(0))).cast("decimal(28,6)").alias("worth"),
        (F.col("held") - F.coalesce(F.lag("held").over(of_account), F.lit(0))).alias("held"),
    ).groupBy("client_id", "batch_date").agg(F.sum("worth").alias("worth"), F.sum("held").alias("held"))

    so_far = Window.partitionBy("client_id").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("client_id").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, -1)
    tier = F.when(F.round(F.sum("worth").over(so_far), 2) >= F.lit(threshold), VIP_STATUS).otherwise(STANDARD_STATUS)
    tiers = steps.select("client_id", "batch_date", F.when(F.sum("held").over(so_far) > 0, tier).alias("tier"))
    tiers = materialize(tiers.where("tier is not null").join(statuses, "client_id"), "tiers")
    was = F.coalesce(F.last("tier").over(earlier), F.col("status"))
    moved = tiers.withColumn("was", was).select("batch_date", "client_id", F.when(
        (F.col("tier") == VIP_STATUS) & ~F.col("was").eqNullSafe(VIP_STATUS), "up").when(
        (F.col("tier") == STANDARD_STATUS) & (F.col("was") == VIP_STATUS), "down").alias("direction"))
    final = tiers.groupBy("client_id").agg(F.max_by("tier", "batch_date").alias("tier"))
    return TierHistory(
        moved.where("direction is not null"), replay.table,
        statuses.join(final, "client_id", "left").select("client_id", F.coalesce("tier", "status").alias("status")),
        rejects, max(high_water, high_water_mark(life, "account_id")),
    )
