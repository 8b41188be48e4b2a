"""Client tiers: the account-change rule and the daily promotion rule.

Both start from each owner's home-currency total. The account-change rule
prices at the rates in force at ``as_of``, rounds the total to cents and sets
every owner to VIP or standard. The daily rule prices at the newest quotes,
future-dated ones included, does not round and only ever promotes. Clients
without accounts keep their stored status under both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.fx import client_total_at_latest, client_total_balance
from ledgerlake.sources.schemas import HOME_CURRENCY, STANDARD_STATUS, VIP_STATUS, VIP_THRESHOLD


def apply_trigger_rule(clients: DataFrame, totals: DataFrame, threshold=VIP_THRESHOLD) -> DataFrame:
    """clients + (client_id, total_balance_bgn) -> client_id, rounded total, status."""
    t = totals.select(
        F.col("client_id").alias("_cid"),
        F.round("total_balance_bgn", 2).cast("decimal(15,2)").alias("_total"),
    )
    j = clients.join(t, clients["client_id"] == t["_cid"], "left")
    status = (
        F.when(F.col("_cid").isNull(), F.col("status"))
        .when(F.col("_total") >= F.lit(threshold), F.lit(VIP_STATUS))
        .otherwise(F.lit(STANDARD_STATUS))
    )
    return j.select("client_id", F.col("_total").alias("total_balance_bgn"), status.alias("status"))


def refresh_vip_status(clients: DataFrame, accounts: DataFrame, rates: DataFrame, as_of,
                       threshold=VIP_THRESHOLD, home: str = HOME_CURRENCY) -> DataFrame:
    return apply_trigger_rule(clients, client_total_balance(accounts, rates, as_of, home), threshold)


def promote_vip_clients(clients: DataFrame, accounts: DataFrame, rates: DataFrame,
                        threshold=VIP_THRESHOLD, home: str = HOME_CURRENCY) -> DataFrame:
    t = client_total_at_latest(accounts, rates, home).withColumnRenamed("client_id", "_cid")
    j = clients.join(t, clients["client_id"] == t["_cid"], "left")
    status = F.when(F.col("total_balance_bgn") >= F.lit(threshold), F.lit(VIP_STATUS)).otherwise(
        F.col("status")
    )
    return j.select("client_id", "total_balance_bgn", status.alias("status"))


def with_new_status(clients: DataFrame, tiers: DataFrame) -> DataFrame:
    """The client table with ``status`` replaced from a tier result."""
    t = tiers.select(F.col("client_id").alias("_cid"), F.col("status").alias("_st"))
    j = clients.join(t, clients["client_id"] == t["_cid"], "left")
    return j.select(*[F.col("_st").alias("status") if c == "status" else F.col(c) for c in clients.columns])


def vip_rule_comparison(clients: DataFrame, accounts: DataFrame, rates: DataFrame, as_of,
                        threshold=VIP_THRESHOLD, home: str = HOME_CURRENCY) -> DataFrame:
    trig = refresh_vip_status(clients, accounts, rates, as_of, threshold, home).select(
        "client_id", F.col("total_balance_bgn").alias("trigger_total"),
        F.col("status").alias("trigger_status"),
    )
    daily = promote_vip_clients(clients, accounts, rates, threshold, home).select(
        F.col("client_id").alias("_cid"), F.col("total_balance_bgn").alias("daily_total"),
        F.col("status").alias("daily_status"),
    )
    j = trig.join(daily, trig["client_id"] == daily["_cid"], "inner")
    return j.where(~F.col("trigger_status").eqNullSafe(F.col("daily_status"))).select(
        "client_id", "trigger_total", "daily_total", "trigger_status", "daily_status"
    )
