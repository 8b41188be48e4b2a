"""One period of the bank from its request feeds to its next tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.calendar import to_datetime
from ledgerlake.operators import ledger, tiers
from ledgerlake.operators import users as users_ops
from ledgerlake.operators.replay import replay_change_batch
from ledgerlake.plans.batch import BATCH_TABLES
from ledgerlake.plans.common import DEFAULT_AS_OF, distinct_requests, load
from ledgerlake.sources.periods import new_period, publish
from ledgerlake.sources.schemas import HOME_CURRENCY, VIP_THRESHOLD
from ledgerlake.sources.tables import append_rows, carry_over, materialize, output_dir, scan_or_empty, table_path, write_table


def close_bank_period(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, threshold=VIP_THRESHOLD, home: str = HOME_CURRENCY,
                      feed_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Check logins, apply change requests, settle transfers and run the nightly batch, each on what the one before left.

    Feeds come from ``feed_dir``, by default ``tables_dir``. The next tables are
    published below ``out_dir`` in a folder of their own, which
    ``sources.periods.latest_period`` finds and the next period can start from.
    Until then the period before stays the latest. Returns each client with its
    tier, accounts, home-currency total and online user.
    """
    attempts, changes, transfers = load(spark, feed_dir or tables_dir, "login_attempts", "change_requests", "transfer_requests")
    attempts, changes = distinct_requests(attempts), distinct_requests(changes)
    tables = dict(zip(BATCH_TABLES, load(spark, tables_dir, *BATCH_TABLES)))
    period = new_period(output_dir(spark, out_dir, "close_bank_period"), to_datetime(as_of))

    logins = users_ops.verify_logins(tables["bank_users"], attempts)
    write_table(logins.rejects, table_path(period, "rejects_logins"))
    tables["bank_users"] = materialize(logins.users, "users")

    batch = replay_change_batch(tables, changes)
    write_table(batch.rejects, table_path(period, "rejects_changes"))
    append_rows(batch.moves, tables_dir, period, "employee_department_movements")
    for name in ("exchange_rates", "employees"):
        write_table(batch.tables[name], table_path(period, name))
    clients, users, accounts = (materialize(batch.tables[n], n) for n in ("bank_clients", "bank_users", "accounts"))
    (rates,) = load(spark, period, "exchange_rates")

    settled = ledger.settle(transfers, accounts, rates)
    write_table(ledger.rejects_view(settled), table_path(period, "rejects_transfers"))
    high_water = ledger.transaction_high_water(tables["account_transactions"])
    append_rows(ledger.log_rows(settled, high_water), tables_dir, period, "account_transactions")
    write_table(ledger.balances_after(settled, accounts), table_path(period, "accounts"))
    (accounts,) = load(spark, period, "accounts")

    archive = users_ops.archive_inactive_users(users, as_of)
    append_rows(archive.archived, tables_dir, period, "inactive_users")
    write_table(archive.users, table_path(period, "bank_users"))
    notices = scan_or_empty(spark, tables_dir, "password_notifications")
    append_rows(users_ops.flag_password_expiry(archive.users, as_of, notices), tables_dir, period, "password_notifications")
    ranked = materialize(tiers.promote_vip_clients(clients, accounts, rates, threshold, home), "tiers")
    write_table(tiers.with_new_status(clients, ranked), table_path(period, "bank_clients"))
    for name in ("departments", "employee_status_history"):
        carry_over(spark, tables_dir, period, name)
    publish(spark, period)

    owned = accounts.groupBy("client_id").agg(F.count("*").alias("accounts"))
    online = load(spark, period, "bank_users")[0].select("client_id", "user_id")
    return ranked.join(owned, "client_id", "left").join(online, "client_id", "left").select(
        "client_id", "status", F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"), "total_balance_bgn", "user_id"
    )
