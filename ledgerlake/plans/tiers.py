"""Client tier jobs over the stored tables.

Jobs that change tiers write the next client snapshot, to ``out_dir`` if given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import tiers
from ledgerlake.plans.common import DEFAULT_AS_OF, load
from ledgerlake.sources.schemas import HOME_CURRENCY, VIP_THRESHOLD
from ledgerlake.sources.tables import materialize, output_dir, write_snapshot


def _write_clients(clients: DataFrame, result: DataFrame, out_dir: str | None, job: str) -> DataFrame:
    result = materialize(result, "tiers")
    write_snapshot(tiers.with_new_status(clients, result), output_dir(clients.sparkSession, out_dir, job), "bank_clients")
    return result


def refresh_vip_status(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                       threshold=VIP_THRESHOLD, home: str = HOME_CURRENCY,
                       out_dir: str | None = None) -> DataFrame:
    """Account-change tier rule at as_of: every owner becomes VIP or standard."""
    clients, accounts, rates = load(spark, tables_dir, "bank_clients", "accounts", "exchange_rates")
    result = tiers.refresh_vip_status(clients, accounts, rates, as_of, threshold, home)
    return _write_clients(clients, result, out_dir, "refresh_vip_status")


def promote_vip_clients(spark: SparkSession, tables_dir: str, threshold=VIP_THRESHOLD,
                        home: str = HOME_CURRENCY, out_dir: str | None = None) -> DataFrame:
    """Daily tier job: promote at the newest rates, never demote."""
    clients, accounts, rates = load(spark, tables_dir, "bank_clients", "accounts", "exchange_rates")
    result = tiers.promote_vip_clients(clients, accounts, rates, threshold, home)
    return _write_clients(clients, result, out_dir, "promote_vip_clients")


def vip_rule_comparison(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                        threshold=VIP_THRESHOLD, home: str = HOME_CURRENCY) -> DataFrame:
    """Clients whose tier differs between the two rules, with both totals."""
    clients, accounts, rates = load(spark, tables_dir, "bank_clients", "accounts", "exchange_rates")
    return tiers.vip_rule_comparison(clients, accounts, rates, as_of, threshold, home)


_TOTALS_AT = """
{name} AS (
  SELECT a.client_id,
    SUM(CASE WHEN a.currency = 'BGN' THEN CAST(a.balance AS DECIMAL(25,2))
        ELSE CAST(a.balance AS DECIMAL(25,2)) * COALESCE(r.rate, 1) END) AS total
  FROM accounts a LEFT JOIN (
    SELECT currency_from, arg_max(rate, effective_date) AS rate FROM exchange_rates
    WHERE currency_to = 'BGN' {cutoff} GROUP BY currency_from
  ) r ON a.currency = r.currency_from
  GROUP BY a.client_id
)"""

_TRIGGER_TOTALS = _TOTALS_AT.format(
    name="tt", cutoff="AND effective_date <= TIMESTAMP '2024-07-01 00:00:00'"
)
_DAILY_TOTALS = _TOTALS_AT.format(name="dt", cutoff="")

_TRIGGER_RULE = f"""
WITH {_TRIGGER_TOTALS},
trig AS (
  SELECT c.client_id, CAST(ROUND(tt.total, 2) AS DECIMAL(15,2)) AS total_balance_bgn,
    CASE WHEN tt.client_id IS NULL THEN NULLIF(c.status, '')
         WHEN ROUND(tt.total, 2) >= 100000 THEN 'VIP клиент' ELSE 'standard' END AS status
  FROM bank_clients c LEFT JOIN tt ON c.client_id = tt.client_id
)"""

REFRESH_VIP_STATUS_SQL = _TRIGGER_RULE + "\nSELECT client_id, total_balance_bgn, status FROM trig"

_DAILY_RULE = f"""
{_DAILY_TOTALS},
daily AS (
  SELECT c.client_id, CAST(dt.total AS DECIMAL(38,6)) AS total_balance_bgn,
    CASE WHEN dt.total >= 100000 THEN 'VIP клиент' ELSE NULLIF(c.status, '') END AS status
  FROM bank_clients c LEFT JOIN dt ON c.client_id = dt.client_id
)"""

PROMOTE_VIP_CLIENTS_SQL = "WITH " + _DAILY_RULE + "\nSELECT client_id, total_balance_bgn, status FROM daily"

VIP_RULE_COMPARISON_SQL = _TRIGGER_RULE + "," + _DAILY_RULE + """
SELECT trig.client_id, trig.total_balance_bgn AS trigger_total, daily.total_balance_bgn AS daily_total,
  trig.status AS trigger_status, daily.status AS daily_status
FROM trig JOIN daily ON trig.client_id = daily.client_id
WHERE trig.status IS DISTINCT FROM daily.status
"""
