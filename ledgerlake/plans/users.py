"""User-lifecycle jobs: create users, verify logins, change passwords and the
nightly archive / expiry / tier batch.

With ``out_dir`` each job writes its next tables there; reading a later run
from that folder continues the history (the nightly batch is idempotent for
one as_of).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import break_ins, ledger, tiers
from ledgerlake.operators import users as ops
from ledgerlake.plans.common import DEFAULT_AS_OF, distinct_requests, load, requests_of_kind
from ledgerlake.sources.schemas import HOME_CURRENCY, VIP_STATUS, VIP_THRESHOLD
from ledgerlake.sources.tables import append_rows, carry_over, has_table, output_dir, scan_or_empty, table_path, write_table


def create_users(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted create_user requests as new user rows, first come first served."""
    users, clients, cr = load(spark, tables_dir, "bank_users", "bank_clients", "change_requests")
    res = ops.create_users(users, clients, requests_of_kind(cr, "create_user"))
    out_dir = output_dir(spark, out_dir, "create_users")
    write_table(res.users, table_path(out_dir, "bank_users"))
    write_table(res.rejects, table_path(out_dir, "rejects_create_users"))
    return res.result.drop("born")


def verify_logins(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outcome of every distinct login attempt; successes update last_login."""
    users, attempts = load(spark, tables_dir, "bank_users", "login_attempts")
    res = ops.verify_logins(users, distinct_requests(attempts))
    out_dir = output_dir(spark, out_dir, "verify_logins")
    write_table(res.users, table_path(out_dir, "bank_users"))
    return res.result


def failed_login_runs(spark: SparkSession, tables_dir: str, min_failures: int = 5) -> DataFrame:
    """Usernames under attack: unbroken runs of at least ``min_failures`` failed logins."""
    users, attempts = load(spark, tables_dir, "bank_users", "login_attempts")
    return break_ins.failed_login_runs(users, distinct_requests(attempts), min_failures)


def trace_stolen_funds(spark: SparkSession, tables_dir: str, min_failures: int = 5) -> DataFrame:
    """Accounts that money may have reached from users taken over by password guessing."""
    users, attempts, accounts, requests, rates = load(
        spark, tables_dir, "bank_users", "login_attempts", "accounts", "transfer_requests", "exchange_rates"
    )
    exposed = break_ins.takeovers(users, distinct_requests(attempts), min_failures)
    return break_ins.trace_stolen_funds(exposed, accounts, ledger.settle(requests, accounts, rates))


def change_passwords(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The user table after a batch of password changes applied in order."""
    users, cr = load(spark, tables_dir, "bank_users", "change_requests")
    res = ops.change_passwords(users, requests_of_kind(cr, "change_password"))
    out_dir = output_dir(spark, out_dir, "change_passwords")
    write_table(res.users, table_path(out_dir, "bank_users"))
    write_table(res.rejects, table_path(out_dir, "rejects_change_passwords"))
    return res.users


def archive_inactive_users(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                           out_dir: str | None = None) -> DataFrame:
    """Users idle for more than three calendar months, moved to the archive."""
    (users,) = load(spark, tables_dir, "bank_users")
    res = ops.archive_inactive_users(users, as_of)
    out_dir = output_dir(spark, out_dir, "archive_inactive_users")
    write_table(res.users, table_path(out_dir, "bank_users"))
    return append_rows(res.archived, tables_dir, out_dir, "inactive_users")


def _issued(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Notices issued so far, those of an earlier attempt included."""
    return scan_or_empty(spark, out_dir if has_table(spark, out_dir, "password_notifications") else tables_dir,
                         "password_notifications")


def flag_password_expiry(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                         out_dir: str | None = None) -> DataFrame:
    """Password-expiry notices for users whose password is over three months old."""
    (users,) = load(spark, tables_dir, "bank_users")
    out_dir = output_dir(spark, out_dir, "flag_password_expiry")
    new = ops.flag_password_expiry(users, as_of, _issued(spark, tables_dir, out_dir))
    return append_rows(new, tables_dir, out_dir, "password_notifications")


def daily_maintenance(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                      threshold=VIP_THRESHOLD, home: str = HOME_CURRENCY,
                      out_dir: str | None = None) -> DataFrame:
    """The nightly batch for one as_of: archive idle users, flag expired
    passwords among those left, then promote VIP clients. Returns the rows
    each step affected. The next user and client tables are written, the
    archive and the notices added to, and the other tables carried over."""
    users, clients, accounts, rates = load(
        spark, tables_dir, "bank_users", "bank_clients", "accounts", "exchange_rates"
    )
    out_dir = output_dir(spark, out_dir, "daily_maintenance")
    archive = ops.archive_inactive_users(users, as_of)
    notices = ops.flag_password_expiry(archive.users, as_of, _issued(spark, tables_dir, out_dir))
    promoted = tiers.promote_vip_clients(clients, accounts, rates, threshold, home)
    newly_vip = promoted.join(
        clients.select(F.col("client_id").alias("_cid"), F.col("status").alias("_old")),
        F.col("client_id") == F.col("_cid"),
    ).where((F.col("status") == F.lit(VIP_STATUS)) & ~F.col("_old").eqNullSafe(F.lit(VIP_STATUS)))
    write_table(archive.users, table_path(out_dir, "bank_users"))
    archived = append_rows(archive.archived, tables_dir, out_dir, "inactive_users")
    notices = append_rows(notices, tables_dir, out_dir, "password_notifications")
    write_table(tiers.with_new_status(clients, promoted), table_path(out_dir, "bank_clients"))
    for t in ("accounts", "exchange_rates"):
        carry_over(spark, tables_dir, out_dir, t)

    def step(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("long").alias("rows_affected")).select(
            F.lit(name).alias("step"), "rows_affected"
        )

    return step("archive_inactive_users", archived).unionByName(
        step("flag_password_expiry", notices)
    ).unionByName(step("promote_vip_clients", newly_vip))


_ATTEMPTS = "a AS (SELECT * FROM login_attempts QUALIFY row_number() OVER (PARTITION BY seq) = 1)"
_MATCH = "coalesce(NULLIF(a.password, '') IS NOT NULL AND sha256(a.password) = lower(hex(u.hashed_password)), false)"

VERIFY_LOGINS_SQL = f"""WITH {_ATTEMPTS}
SELECT a.seq, u.user_id, (u.user_id IS NOT NULL AND {_MATCH}) AS success,
  CASE WHEN u.user_id IS NULL THEN -20021 WHEN NOT {_MATCH} THEN -20020 END AS error_code
FROM a LEFT JOIN bank_users u ON NULLIF(a.username, '') = u.username"""

FAILED_LOGIN_RUNS_SQL = f"""WITH {_ATTEMPTS},
j AS (
  SELECT a.seq, a.ts, a.username, u.user_id, (u.user_id IS NOT NULL AND {_MATCH}) AS ok
  FROM a LEFT JOIN bank_users u ON a.username = u.username WHERE a.username <> ''),
n AS (SELECT *, count(*) FILTER (WHERE ok) OVER (PARTITION BY username ORDER BY seq) AS wins FROM j)
SELECT username, any_value(user_id) AS user_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS failures,
  min(ts) AS started_at, max(ts) AS ended_at
FROM n WHERE NOT ok GROUP BY username, wins HAVING count(*) >= 5"""

_CUTOFF = "TIMESTAMP '2024-04-01 00:00:00'"
_JULY = "TIMESTAMP '2024-07-01 00:00:00'"

ARCHIVE_INACTIVE_USERS_SQL = f"""
SELECT user_id, NULLIF(username, '') AS username, client_id, last_login, {_JULY} AS archive_date
FROM bank_users WHERE last_login < {_CUTOFF}"""

FLAG_PASSWORD_EXPIRY_SQL = f"""
SELECT row_number() OVER (ORDER BY user_id) AS notification_id, user_id, NULLIF(username, '') AS username,
  {_JULY} AS notification_date
FROM bank_users WHERE last_password_change < {_CUTOFF}"""

DAILY_MAINTENANCE_SQL = f"""
WITH kept AS (SELECT * FROM bank_users WHERE NOT coalesce(last_login < {_CUTOFF}, false)),
t AS (
  SELECT a.client_id,
    SUM(CASE WHEN a.currency = 'BGN' THEN CAST(a.balance AS DECIMAL(25,2))
        ELSE CAST(a.balance AS DECIMAL(25,2)) * COALESCE(r.rate, 1) END) AS total
  FROM accounts a LEFT JOIN (
    SELECT currency_from, arg_max(rate, effective_date) AS rate FROM exchange_rates
    WHERE currency_to = 'BGN' GROUP BY currency_from) r ON a.currency = r.currency_from
  GROUP BY a.client_id
)
SELECT 'archive_inactive_users' AS step, count(*) AS rows_affected FROM bank_users WHERE last_login < {_CUTOFF}
UNION ALL
SELECT 'flag_password_expiry', count(*) FROM kept WHERE last_password_change < {_CUTOFF}
UNION ALL
SELECT 'promote_vip_clients', count(*) FROM bank_clients c JOIN t ON c.client_id = t.client_id
WHERE t.total >= 100000 AND NULLIF(c.status, '') IS DISTINCT FROM 'VIP клиент'"""
