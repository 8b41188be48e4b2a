"""Ordered settlement of transfer requests.

The bank decides transfers one by one in call order: source exists, target
exists, the source's running balance covers the amount, a rate exists for
the two currencies. Whether a transfer passes depends on which earlier ones
passed, across accounts, so a single running sum is wrong after the first
refusal and one global loop does not scale. The job instead:

1. classifies every request once (missing accounts, NULL amounts and
   missing rates are decided without balances);
2. bounds each funds check by the lowest and highest balance any outcome of
   the earlier transfers could leave (two running sums per account, busy
   ones split into seq blocks so that they spread over many tasks); most
   checks are decided by these bounds alone;
3. solves the remaining checks by iterating to a fixed point: per account,
   the credits between two undecided checks are summed with a grouped
   aggregate (partial aggregation, so a busy account is no hot spot), and a
   fold over the account's undecided checks, streamed in account order
   through ``mapInPandas``, decides them, taking incoming credits from the
   previous pass. A decision depends only on
   earlier ones, so each pass settles at least the earliest wrong one and
   the only fixed point is the sequential answer.

Money is handled in integer cents. Only the checks the bounds leave open,
and one summed row per stretch between them, reach Python; everything else
stays in Spark SQL.
"""

from __future__ import annotations

from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.operators import fx
from ledgerlake.operators.ids import high_water_mark, number_stored
from ledgerlake.operators.prefix import (
    BLOCK, BUSY_SHARE, add_earlier_blocks, block_bounds, busy_keys, confirmed_busy, sums_in_block, with_blocks,
)
from ledgerlake.sources.schemas import (
    ERR_FUNDS, ERR_NO_RATE, ERR_SOURCE_MISSING, ERR_TARGET_MISSING, SCHEMAS,
)
from ledgerlake.sources.tables import materialize



def cents_of(col: Column) -> Column:
    """Integer cents of a decimal, rounding halves away from zero."""
    return (F.round(col, 2) * 100).cast("long")


def at_source(requests: DataFrame, bounds: list, busy: list) -> DataFrame:
    """Add each request's block on its source account. Those without a source need no common place."""
    placed = with_blocks(requests, "from_account_id", "seq", bounds, busy)
    spread = F.pmod(F.hash("seq"), F.lit(1024))
    return placed.withColumn(BLOCK, F.when(F.col("from_account_id").isNull(), spread).otherwise(F.col(BLOCK)))


def classify(requests: DataFrame, accounts: DataFrame, rates: DataFrame, bounds: list, busy: list) -> DataFrame:
    """One row per request with both accounts' data, the rate and its kind:
    'final' (decided without balances), 'mover' (moves money if funded) or
    'probe' (funds checked, but refused for lack of a rate either way).

    The rows end up partitioned by source account and block, where their
    checks are judged; a busy account's row is repeated for each block.
    """
    dst = accounts.select(F.col("account_id").alias("_dst"), F.col("currency").alias("currency_to"))
    blocks = F.when(F.col("account_id").isin(busy), F.sequence(F.lit(0), F.lit(len(bounds)))).otherwise(F.array(F.lit(0)))
    src = accounts.select(
        F.col("account_id").alias("_src"), F.col("currency").alias("currency_from"),
        cents_of(F.col("balance")).alias("src_stored"), F.explode(blocks).alias("_src_blk"),
    )
    r = requests.select("seq", "ts", "from_account_id", "to_account_id", "amount")
    r = r.join(dst, r["to_account_id"] == dst["_dst"], "left").withColumn("_dst", F.col("_dst").isNotNull())
    r = at_source(r, bounds, busy).repartition("from_account_id", BLOCK)
    r = r.join(src, (r["from_account_id"] == src["_src"]) & (r[BLOCK] == src["_src_blk"]), "left")
    r = fx.with_rate_as_of(r, rates, "currency_from", "currency_to", "ts", "_looked")
    rate = fx.pair_rate(F.col("currency_from"), F.col("currency_to"), F.col("_looked"))
    r = r.withColumn("exchange_rate", rate)
    src_ok = F.col("_src").isNotNull()
    dst_ok = F.col("_dst")
    amt_ok = F.col("amount").isNotNull()
    has_rate = F.col("exchange_rate").isNotNull()
    kind = (
        F.when(~src_ok | ~dst_ok | ~amt_ok, F.lit("final"))
        .when(has_rate, F.lit("mover"))
        .otherwise(F.lit("probe"))
    )
    final_code = (
        F.when(~src_ok, F.lit(ERR_SOURCE_MISSING))
        .when(~dst_ok, F.lit(ERR_TARGET_MISSING))
        .when(~has_rate, F.lit(ERR_NO_RATE))
    )
    credited = F.round(F.round("amount", 2) * F.col("exchange_rate"), 2)
    return r.select(
        "seq", "ts", "from_account_id", BLOCK, "to_account_id", "currency_from", "currency_to",
        "exchange_rate", kind.alias("kind"), final_code.cast("int").alias("final_code"),
        cents_of(F.col("amount")).alias("amt"), cents_of(credited).alias("credit"), "src_stored",
    )


def legs_of(cls: DataFrame, bounds: list, busy: list) -> DataFrame:
    """Every request on its source account, its check judged by the bounds of the balance, and credits.

    A check tests ``amt`` and, for a mover, applies :func:`delta` when accepted
    (a self transfer is one step netting debit and credit). A credit has no
    ``kind`` and adds ``credit`` to ``account_id``. ``k`` counts the open checks
    before a row in its account and block; ``base`` is an open check's stored
    balance less the accepted debits before it there. Credits of accounts
    without open checks are left out.

    Requests from :func:`classify` are in place, so only the credits are shuffled. All rows of
    an account with the same seq are copies of one, of which the first counts.
    """
    if BLOCK not in cls.columns:
        cls = at_source(cls, bounds, busy)
    cls = cls.withColumnRenamed("from_account_id", "account_id")
    unmoved = (F.col("kind") != "mover") | (F.col("account_id") == F.col("to_account_id"))
    credits = cls.select(
        F.col("to_account_id").alias("account_id"), "seq", F.when(unmoved, F.lit(None)).otherwise(F.col("credit")).alias("credit")
    ).where("credit is not null")
    credits = with_blocks(credits, "account_id", "seq", bounds, busy).repartition("account_id", BLOCK)
    in_order = Window.partitionBy("account_id", BLOCK).orderBy("seq")
    rows = cls.unionByName(credits, allowMissingColumns=True).withColumn("_before", F.lag("seq").over(in_order))
    rows = rows.where("_before is null or _before != seq").drop("_before")

    moved = {"_low": F.least(delta(), F.lit(0)), "_high": F.greatest(delta(), F.lit(0))}
    legs = add_earlier_blocks(sums_in_block(rows, "account_id", "seq", moved), "account_id", moved, busy, rows)
    state = (
        F.when(F.col("kind").isNull() | (F.col("kind") == "final"), F.lit(None))
        .when(F.col("src_stored") + F.col("_low") >= F.col("amt"), F.lit("ok"))
        .when(F.col("src_stored") + F.col("_high") < F.col("amt"), F.lit("bad"))
        .otherwise(F.lit("open"))
    )
    legs = sums_in_block(legs.withColumn("state", state).drop("_low", "_high"), "account_id", "seq", before_checks())
    any_open = F.max(is_open()).over(Window.partitionBy("account_id", BLOCK))
    legs = legs.withColumn("_in_play", any_open | F.col("account_id").isin(busy)).where("kind is not null or _in_play")
    return legs.withColumns({
        "base": F.when(is_open(), F.col("src_stored") + F.col("base")), "k": F.when(is_open() | F.col("kind").isNull(), F.col("k")),
    }).drop("_in_play", "src_stored")


def delta() -> Column:
    """What a leg does to its account's balance if it takes effect."""
    back = F.when(F.col("account_id") == F.col("to_account_id"), F.col("credit")).otherwise(0)
    return F.when(F.col("kind").isNull(), F.col("credit")).when(F.col("kind") == "mover", back - F.col("amt")).otherwise(0)


def is_open() -> Column:
    return F.coalesce(F.col("state") == "open", F.lit(False))


def before_checks() -> dict[str, Column]:
    """What is summed up over the legs before a leg: open checks, and what surely accepted ones move."""
    return {"k": is_open(), "base": F.when(F.col("state") == "ok", delta()).otherwise(0)}


FOLD_SCHEMA = "account_id long, k long, seq long, amt long, delta long, base long, ok boolean, changed boolean"


def fold_sorted(batches):
    """Decide open checks from rows sorted by (account, k, is_check).

    Per account the rows are, for each k, summed credits before the k-th open
    check and the k-th open check itself, whose ``base`` has all else that is
    sure. The credits and accepted checks so far are carried across Arrow
    batches, so an account's rows may span any number of batches.
    """
    account = None
    moved = 0
    for pdf in batches:
        oks = []
        for acct, is_check, amt, delta, base in zip(
            pdf["account_id"].tolist(), pdf["is_check"].tolist(), pdf["amt"].tolist(), pdf["delta"].tolist(), pdf["base"].tolist(),
        ):
            if acct != account:
                account, moved = acct, 0
            ok = not is_check or base + moved >= amt
            if ok:
                moved += delta
            if is_check:
                oks.append(ok)
        checks = pdf[pdf["is_check"]].drop(columns="is_check")
        was = checks["ok"].to_numpy()
        checks["ok"] = pd.Series(oks, index=checks.index, dtype="bool")
        checks["changed"] = checks["ok"] != was
        yield checks


class Settlement(NamedTuple):
    """Decisions of one batch: every request with its outcome and amounts."""

    decisions: DataFrame


def decide_open(legs: DataFrame, busy: list) -> DataFrame:
    """(seq, ok) of every open check: the fixed point of folding each account with the others' last decisions."""
    parts = int(legs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    events = add_earlier_blocks(legs, "account_id", before_checks(), busy)
    checks = materialize(events.where(is_open()).select(
        "account_id", "k", "seq", "amt", delta().alias("delta"), "base", F.lit(True).alias("ok")
    ))
    # A credit follows its mover's own check: refused ones move nothing, open ones wait for the fold.
    unsure = legs.where("kind = 'mover' and state != 'ok'").select("seq", is_open().alias("waits"))
    credits = events.where("kind is null").select("account_id", "k", "seq", F.col("credit").alias("delta"))
    credits = materialize(credits.join(unsure, "seq", "left").where("waits is null or waits"))
    pending = credits.where("waits").drop("waits")
    # All open checks count as accepted at first; later sums take back or return what changed.
    sums = materialize(credits.groupBy("account_id", "k").agg(F.sum("delta").alias("delta")))

    # Accounts to refold: all at first, later only those receiving a credit
    # whose decision moved in the previous pass.
    dirty = None
    passes = 0
    while True:
        rows_c, rows_s = checks, sums
        if dirty is not None:
            rows_c, rows_s = rows_c.join(dirty, "account_id", "left_semi"), rows_s.join(dirty, "account_id", "left_semi")
        nothing = {c: F.lit(0).cast("long") for c in ("seq", "amt", "base")}
        rows_s = rows_s.withColumns({**nothing, "ok": F.lit(True), "is_check": F.lit(False)})
        ordered = (
            rows_c.withColumn("is_check", F.lit(True)).unionByName(rows_s)
            .repartition(parts, "account_id")
            .sortWithinPartitions("account_id", "k", "is_check")
        )
        new = materialize(ordered.mapInPandas(fold_sorted, FOLD_SCHEMA))
        changed = new.where("changed").select("seq", "ok")
        moves = materialize(pending.join(changed, "seq").select(
            "account_id", "k", F.when(F.col("ok"), F.col("delta")).otherwise(-F.col("delta")).alias("delta")
        ))
        new = new.drop("changed")
        checks = new if dirty is None else materialize(checks.join(dirty, "account_id", "left_anti").unionByName(new))
        n_moves = moves.count()
        if n_moves == 0:
            return checks.select("seq", "ok")
        passes += 1
        sums = sums.unionByName(moves)
        if passes % 10 == 0:  # keeps the plan short
            sums = materialize(sums.groupBy("account_id", "k").agg(F.sum("delta").alias("delta")))
        dirty = moves.select("account_id").distinct()
        dirty = F.broadcast(dirty) if n_moves <= fx.MAX_BROADCAST_ROWS else dirty


def settle(requests: DataFrame, accounts: DataFrame, rates: DataFrame) -> Settlement:
    """Decide a batch of transfer requests exactly as a sequential replay in
    seq order would. Rows with the same seq are copies of one request. The
    decisions are written once so every output derives from the same ones."""
    parts = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = ("from_account_id", "to_account_id")
    # An account with less than half a task's rows needs no cutting.
    busy = confirmed_busy(requests, busy_keys(requests, *ends), max(BUSY_SHARE, 0.5 / parts), *ends)
    bounds = block_bounds(requests, "seq", parts) if busy else []
    legs = materialize(legs_of(classify(requests, accounts, rates, bounds, busy), bounds, busy))
    asked = legs.where("kind is not null").drop(BLOCK, "k", "base")
    folded = materialize(asked.where(is_open()).join(decide_open(legs, busy), "seq"))
    out = asked.where(~is_open()).withColumn("ok", F.col("state") == "ok").unionByName(folded)
    accepted = (F.col("kind") == "mover") & F.col("ok")
    code = (
        F.when(F.col("kind") == "final", F.col("final_code"))
        .when(~F.col("ok"), F.lit(ERR_FUNDS))
        .when(F.col("kind") == "probe", F.lit(ERR_NO_RATE))
    )
    return Settlement(out.select(
        "seq", "ts", F.col("account_id").alias("from_account_id"), "to_account_id", "currency_from", "currency_to",
        F.coalesce(accepted, F.lit(False)).alias("accepted"), code.cast("int").alias("error_code"),
        F.when(accepted, F.col("exchange_rate")).alias("exchange_rate"),
        F.when(accepted, F.col("amt")).alias("amt"),
        F.when(accepted, F.col("credit")).alias("credit"),
    ))


def decisions_view(s: Settlement) -> DataFrame:
    """seq, accepted, error_code, exchange_rate, credited."""
    return s.decisions.select(
        "seq", "accepted", "error_code", F.col("exchange_rate").cast(fx.RATE_TYPE).alias("exchange_rate"),
        (F.col("credit").cast("decimal(20,0)") / 100).cast("decimal(15,2)").alias("credited"),
    )


def balances_after(s: Settlement, accounts: DataFrame) -> DataFrame:
    """Accounts with every accepted debit and credit applied."""
    acc = s.decisions.where("accepted")
    moves = acc.select(F.col("from_account_id").alias("_aid"), (-F.col("amt")).alias("_d")).unionByName(
        acc.select(F.col("to_account_id").alias("_aid"), F.col("credit").alias("_d"))
    ).groupBy("_aid").agg(F.sum("_d").alias("_net"))
    j = accounts.join(moves, accounts["account_id"] == moves["_aid"], "left")
    new_balance = (
        F.col("balance") + (F.coalesce(F.col("_net"), F.lit(0)).cast("decimal(20,0)") / 100)
    ).cast("decimal(15,2)")
    return j.select(*[new_balance.alias(c) if c == "balance" else F.col(c) for c in accounts.columns])


def rate_corrections(s: Settlement, rates: DataFrame) -> DataFrame:
    """Accepted transfers whose target would have been credited another amount at the quotes in ``rates``.

    difference is what the target is owed, or owes if below zero.
    """
    acc = fx.with_rate_as_of(s.decisions.where("accepted"), rates, "currency_from", "currency_to", "ts", "_looked")
    rate = fx.pair_rate(F.col("currency_from"), F.col("currency_to"), F.col("_looked"))
    amount = (F.col("amt").cast("decimal(20,0)") / 100).cast("decimal(15,2)")
    credited = (F.col("credit").cast("decimal(20,0)") / 100).cast("decimal(15,2)")
    return acc.withColumn("corrected_rate", rate).select(
        "seq", "to_account_id", F.col("exchange_rate").cast(fx.RATE_TYPE).alias("exchange_rate"), "corrected_rate",
        (F.round(amount * F.col("corrected_rate"), 2) - credited).cast("decimal(15,2)").alias("difference"),
    ).where("difference != 0")


def with_corrections(accounts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Accounts with every correction added to its target's balance, even if that falls below zero."""
    owed = corrections.groupBy(F.col("to_account_id").alias("account_id")).agg(F.sum("difference").alias("_owed"))
    balance = (F.col("balance") + F.coalesce("_owed", F.lit(0))).cast("decimal(15,2)")
    return accounts.join(owed, "account_id", "left").withColumn("balance", balance).select(*accounts.columns)


def log_rows(s: Settlement, transaction_high_water: int) -> DataFrame:
    """One settled-transaction row per accepted request, ids in seq order."""
    acc = s.decisions.where("accepted").select(
        "seq", "from_account_id", "to_account_id",
        (F.col("amt").cast("decimal(20,0)") / 100).cast("decimal(15,2)").alias("amount"),
        "currency_from", "currency_to", F.col("exchange_rate").cast(fx.RATE_TYPE).alias("exchange_rate"),
        F.col("ts").alias("transaction_date"),
    )
    cols = [f.name for f in SCHEMAS["account_transactions"].fields]
    return number_stored(acc, "seq", transaction_high_water, "transaction_id").select(*cols)


def rejects_view(s: Settlement) -> DataFrame:
    reason = (
        F.when(F.col("error_code") == ERR_SOURCE_MISSING, F.lit("source account does not exist"))
        .when(F.col("error_code") == ERR_TARGET_MISSING, F.lit("target account does not exist"))
        .when(F.col("error_code") == ERR_FUNDS, F.lit("insufficient funds"))
        .when(F.col("error_code") == ERR_NO_RATE, F.lit("no exchange rate for the currency pair"))
        .otherwise(F.lit("amount is missing"))
    )
    return s.decisions.where(~F.col("accepted")).select("seq", "error_code", reason.alias("reason"))


def transaction_high_water(transactions: DataFrame) -> int:
    return high_water_mark(transactions, "transaction_id")
