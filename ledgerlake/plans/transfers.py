"""Transfer jobs: decisions, balances, the settled log, and the end-to-end run.

All outputs of one run derive from a single checkpointed decision table, so
a transfer moves money and is logged, or neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import changes, ledger, tiers
from ledgerlake.plans.common import DEFAULT_AS_OF, load, requests_of_kind
from ledgerlake.sources.schemas import HOME_CURRENCY, VIP_THRESHOLD
from ledgerlake.sources.tables import append_rows, materialize, output_dir, table_path, write_table


def _settle(spark: SparkSession, tables_dir: str):
    reqs, accounts, rates = load(spark, tables_dir, "transfer_requests", "accounts", "exchange_rates")
    return ledger.settle(reqs, accounts, rates), accounts, rates


def _add_to_log(s: ledger.Settlement, tables_dir: str, out_dir: str) -> DataFrame:
    (tx,) = load(s.decisions.sparkSession, tables_dir, "account_transactions")
    return append_rows(ledger.log_rows(s, ledger.transaction_high_water(tx)), tables_dir, out_dir, "account_transactions")


def transfer_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct transfer request accepted or refused, as a sequential replay."""
    s, _, _ = _settle(spark, tables_dir)
    return ledger.decisions_view(s)


def transfer_balances(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The account table after all accepted transfers, written as the next snapshot."""
    s, accounts, _ = _settle(spark, tables_dir)
    path = table_path(output_dir(spark, out_dir, "transfer_balances"), "accounts")
    write_table(ledger.balances_after(s, accounts), path)
    return spark.read.parquet(path)


def transfer_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Settled-transaction rows for the accepted transfers, added to the log."""
    s, _, _ = _settle(spark, tables_dir)
    return _add_to_log(s, tables_dir, output_dir(spark, out_dir, "transfer_log"))


def settle_transfers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """End-to-end settlement: returns every rejected request. With
    ``out_dir`` the next accounts, the log with the new rows appended and the
    rejects are written there, all from one set of decisions."""
    s, accounts, _ = _settle(spark, tables_dir)
    rejects = ledger.rejects_view(s)
    out_dir = output_dir(spark, out_dir, "settle_transfers")
    write_table(ledger.balances_after(s, accounts), table_path(out_dir, "accounts"))
    _add_to_log(s, tables_dir, out_dir)
    write_table(rejects, table_path(out_dir, "rejects_settle_transfers"))
    return rejects


def settle_and_refresh_tiers(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                             threshold=VIP_THRESHOLD, home: str = HOME_CURRENCY,
                             out_dir: str | None = None) -> DataFrame:
    """Settle the transfer batch, then apply the account-change tier rule once
    to the resulting accounts."""
    s, accounts, rates = _settle(spark, tables_dir)
    (clients,) = load(spark, tables_dir, "bank_clients")
    new_accounts = ledger.balances_after(s, accounts)
    result = tiers.refresh_vip_status(clients, new_accounts, rates, as_of, threshold, home)
    out_dir = output_dir(spark, out_dir, "settle_and_refresh_tiers")
    write_table(new_accounts, table_path(out_dir, "accounts"))
    _add_to_log(s, tables_dir, out_dir)
    write_table(tiers.with_new_status(clients, result), table_path(out_dir, "bank_clients"))
    return result


def book_rate_corrections(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each target account is owed or owes after the quotes that its transfers used were replaced.

    Transfers settle at the stored quotes, then the rate requests apply.
    Accepted transfers stay accepted. The next accounts, corrections included,
    and the next quotes are written.
    """
    s, accounts, rates = _settle(spark, tables_dir)
    (requests,) = load(spark, tables_dir, "change_requests")
    quotes = materialize(changes.upsert_exchange_rates(rates, requests_of_kind(requests, "upsert_rate")).table, "quotes")
    corrections = materialize(ledger.rate_corrections(s, quotes), "corrections")
    out_dir = output_dir(spark, out_dir, "book_rate_corrections")
    write_table(ledger.with_corrections(ledger.balances_after(s, accounts), corrections), table_path(out_dir, "accounts"))
    write_table(quotes, table_path(out_dir, "exchange_rates"))
    return corrections
