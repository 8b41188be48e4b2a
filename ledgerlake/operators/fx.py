"""Exchange rates: validity intervals, as-of lookups and home-currency totals.

The rate table is an effective-dated series: a quote holds from its
effective_date until the next quote of the same directional pair. It is small
and does not grow with the ledger, so after an explicit row-count check it is
broadcast and every lookup is a map-side join. No inverse or cross rates are
derived: only the exact (from, to) pair counts.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.functions.calendar import ts_lit
from ledgerlake.sources.schemas import HOME_CURRENCY, RATE_KEY

# Largest rate-side table (rows) that lookups will broadcast. Above it the
# same joins run as shuffled equi-joins.
MAX_BROADCAST_ROWS = 2_000_000

RATE_TYPE = "decimal(10,4)"

# The euro's fixed price in lev.
LEV_PER_EURO = Decimal("1.95583")


def one() -> Column:
    """The rate 1.0000."""
    return F.lit(1).cast(RATE_TYPE)


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only when its row count is proven small."""
    return F.broadcast(df) if df.count() <= max_rows else df


def distinct_quotes(rates: DataFrame) -> DataFrame:
    """One row per (from, to, effective_date); stored repeats are identical."""
    return rates.dropDuplicates(RATE_KEY)


def rate_validity_intervals(rates: DataFrame) -> DataFrame:
    """Each quote with ``[valid_from, valid_to)``; valid_to is NULL for the newest."""
    pair = Window.partitionBy("currency_from", "currency_to").orderBy("effective_date")
    return distinct_quotes(rates).select(
        "currency_from", "currency_to", "rate",
        F.col("effective_date").alias("valid_from"),
        F.lead("effective_date").over(pair).alias("valid_to"),
    )


def rates_into(rates: DataFrame, home: str = HOME_CURRENCY, as_of=None) -> DataFrame:
    """Per currency_from, the newest quote into ``home`` at or before ``as_of``
    (no cutoff when ``as_of`` is None): currency_from, rate, effective_date."""
    q = rates.where(F.col("currency_to") == F.lit(home))
    if as_of is not None:
        q = q.where(F.col("effective_date") <= ts_lit(as_of))
    newest = F.max_by(F.struct("rate", "effective_date"), "effective_date")
    return q.groupBy("currency_from").agg(newest.alias("q")).select(
        "currency_from", F.col("q.rate").alias("rate"), F.col("q.effective_date").alias("effective_date")
    )


def latest_rate(rates: DataFrame, home: str = HOME_CURRENCY) -> DataFrame:
    """Newest quote into ``home`` per currency, future-dated ones included."""
    return rates_into(rates, home, None)


def with_rate_as_of(
    df: DataFrame, rates: DataFrame, from_col: str, to_col: str, time_col: str,
    out_col: str = "rate",
) -> DataFrame:
    """Left as-of join: add the rate for exactly (from_col, to_col) whose
    effective_date is the latest at or before ``time_col`` (NULL if none).

    Closed intervals are exploded into calendar days, so each row meets only
    the one or two quotes of its own day through a hash key; the newest,
    open-ended quote of each pair is joined separately. Both sides are
    bounded by the rate table's size and broadcast after a count check.
    """
    iv = rate_validity_intervals(rates)
    closed = iv.where(F.col("valid_to").isNotNull()).select(
        F.col("currency_from").alias("_cf"), F.col("currency_to").alias("_ct"),
        F.col("rate").alias("_r1"), F.col("valid_from").alias("_vf"),
        F.col("valid_to").alias("_vt"),
        F.explode(F.sequence(
            F.to_date("valid_from"),
            F.to_date(F.col("valid_to") - F.expr("INTERVAL 1 MICROSECOND")),
        )).alias("_day"),
    )
    newest = iv.where(F.col("valid_to").isNull()).select(
        F.col("currency_from").alias("_nf"), F.col("currency_to").alias("_nt"),
        F.col("rate").alias("_r2"), F.col("valid_from").alias("_nvf"),
    )
    closed_b = bounded_broadcast(closed)
    newest_b = bounded_broadcast(newest)
    t = F.col(time_col)
    out = df.withColumn("_day_key", F.to_date(t))
    out = out.join(
        closed_b,
        (out[from_col] == closed_b["_cf"]) & (out[to_col] == closed_b["_ct"])
        & (out["_day_key"] == closed_b["_day"])
        & (closed_b["_vf"] <= t) & (t < closed_b["_vt"]),
        "left",
    )
    out = out.join(
        newest_b,
        (out[from_col] == newest_b["_nf"]) & (out[to_col] == newest_b["_nt"])
        & (newest_b["_nvf"] <= t),
        "left",
    )
    return out.withColumn(out_col, F.coalesce("_r1", "_r2").cast(RATE_TYPE)).drop(
        "_day_key", "_cf", "_ct", "_r1", "_vf", "_vt", "_day", "_nf", "_nt", "_r2", "_nvf"
    )


def pair_rate(from_cur: Column, to_cur: Column, looked_up: Column) -> Column:
    """Rate used between two currencies: 1 when they are equal or either is
    NULL, else the looked-up quote (NULL when there is none)."""
    same = from_cur.isNull() | to_cur.isNull() | (from_cur == to_cur)
    return F.when(same, one()).otherwise(looked_up.cast(RATE_TYPE))


def convert_balances(accounts: DataFrame, into_home: DataFrame, home: str = HOME_CURRENCY) -> DataFrame:
    """Add rate_to_bgn and balance_bgn to accounts, given per-currency rates
    into ``home`` (currency_from, rate). A currency without a quote counts at
    1; the product keeps all six decimal places."""
    r = bounded_broadcast(into_home.select(
        F.col("currency_from").alias("_cur"), F.col("rate").alias("_rate")
    ))
    out = accounts.join(r, accounts["currency"] == r["_cur"], "left")
    rate = F.when(F.col("currency") == F.lit(home), one()).otherwise(F.col("_rate").cast(RATE_TYPE))
    out = out.withColumn("rate_to_bgn", rate).drop("_cur", "_rate")
    return out.withColumn(
        "balance_bgn",
        (F.col("balance") * F.coalesce(F.col("rate_to_bgn"), one())).cast("decimal(26,6)"),
    )


def account_balances_bgn(accounts: DataFrame, rates: DataFrame, as_of, home: str = HOME_CURRENCY) -> DataFrame:
    conv = convert_balances(accounts, rates_into(rates, home, as_of), home)
    return conv.select("account_id", "client_id", "balance", "currency", "rate_to_bgn", "balance_bgn")


def sum_by_client(converted: DataFrame) -> DataFrame:
    """Exact home-currency total per account owner (partial aggregation first)."""
    return converted.groupBy("client_id").agg(
        F.sum("balance_bgn").cast("decimal(38,6)").alias("total_balance_bgn")
    )


def client_total_balance(accounts: DataFrame, rates: DataFrame, as_of, home: str = HOME_CURRENCY) -> DataFrame:
    return sum_by_client(convert_balances(accounts, rates_into(rates, home, as_of), home))


def client_total_at_latest(accounts: DataFrame, rates: DataFrame, home: str = HOME_CURRENCY) -> DataFrame:
    return sum_by_client(convert_balances(accounts, latest_rate(rates, home), home))


def into_euro(accounts: DataFrame, old: str = HOME_CURRENCY, new: str = "EUR", fixed: Decimal = LEV_PER_EURO) -> DataFrame:
    """Accounts in exactly ``old`` become accounts in ``new``, at the fixed rate and rounded to cents."""
    is_old = F.coalesce(F.col("currency") == old, F.lit(False))
    worth = F.round(F.col("balance") / F.lit(fixed), 2).cast("decimal(15,2)")
    return accounts.withColumns({
        "balance": F.when(is_old, worth).otherwise(F.col("balance")), "currency": F.when(is_old, F.lit(new)).otherwise(F.col("currency")),
    })


def quotes_into_euro(rates: DataFrame, changeover, old: str = HOME_CURRENCY, new: str = "EUR", fixed: Decimal = LEV_PER_EURO) -> DataFrame:
    """The rate table without ``old`` from ``changeover`` on.

    A currency that had quotes with ``old`` but none with ``new`` by then gets
    one in the same direction, from the last quote and the fixed rate.
    """
    at = ts_lit(changeover)
    of_old = (F.col("currency_from") == old) | (F.col("currency_to") == old)
    stay = rates.where(~of_old | (F.col("effective_date") < at))
    other = F.when(F.col("currency_from").isin(old, new), F.col("currency_to")).otherwise(F.col("currency_from"))
    sided = rates.where(~other.isin(old, new)).withColumns({"_other": other, "_sells": F.col("currency_from") == other})
    last = sided.where(of_old & (F.col("effective_date") < at)).groupBy("_other", "_sells").agg(F.max_by("rate", "effective_date").alias("_last"))
    of_new = (F.col("currency_from") == new) | (F.col("currency_to") == new)
    added = last.join(sided.where(of_new & (F.col("effective_date") <= at)), ["_other", "_sells"], "left_anti")
    rate = F.when(F.col("_sells"), F.round(F.col("_last") / F.lit(fixed), 4)).otherwise(F.round(F.col("_last") * F.lit(fixed), 4))
    return stay.unionByName(added.select(
        F.when(F.col("_sells"), F.col("_other")).otherwise(F.lit(new)).alias("currency_from"),
        F.when(F.col("_sells"), F.lit(new)).otherwise(F.col("_other")).alias("currency_to"),
        rate.cast(RATE_TYPE).alias("rate"), at.alias("effective_date"),
    ))
