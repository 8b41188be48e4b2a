"""Table-level jobs: typed reads, inserts with defaults and ids, purges, ingest."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.ids import assign_ids as rank_ids
from ledgerlake.operators.ids import high_water_mark
from ledgerlake.operators.masking import mask_table
from ledgerlake.operators.quality import widths_for
from ledgerlake.plans.common import load, requests_of_kind
from ledgerlake.sources.schemas import (
    BANK_TABLES, DOMAIN_TABLES, FOREIGN_KEYS, NOT_NULL, SCHEMAS, STORED_TABLES, UNIQUE_KEYS,
)
from ledgerlake.sources.tables import (
    append_rows, empty_table, materialize, output_dir, table_path, typed_scan, with_defaults, write_table,
)

MASKED_TABLES = ["bank_clients", "employees", "accounts", "bank_users", "login_attempts", "change_requests"]
CLIENT_FIELDS = ["first_name", "last_name", "middle_name", "address", "mobile_phone", "email"]


def typed_scan_job(spark: SparkSession, tables_dir: str, table: str = "employees") -> DataFrame:
    """Read one bank table under its declared schema, '' as NULL."""
    return typed_scan(spark, tables_dir, table)


def new_client_rows(clients: DataFrame, change_requests: DataFrame) -> DataFrame:
    """Distinct add_client requests as new client rows: ids continue the
    high-water mark in seq order; status takes its default."""
    reqs = requests_of_kind(change_requests, "add_client").select("seq", *CLIENT_FIELDS)
    with_ids = rank_ids(reqs, "seq", high_water_mark(clients, "client_id"), "client_id")
    return with_ids


def insert_with_defaults(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Existing clients unchanged, then one new row per distinct add_client request.

    Only the new rows are written, to a client table that goes on from the stored one.
    """
    clients, cr = load(spark, tables_dir, "bank_clients", "change_requests")
    new = with_defaults(new_client_rows(clients, cr), "bank_clients")
    out_dir = output_dir(spark, out_dir, "insert_with_defaults")
    return clients.unionByName(append_rows(new, tables_dir, out_dir, "bank_clients"))


def mask_bank_tables(spark: SparkSession, tables_dir: str, secret: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write a copy of the bank's tables for testers, without names, contacts and credentials; returns its clients.

    The same ``secret`` gives the same copy. Without one, a fresh one is drawn
    and forgotten, so that no later copy can be joined with this one.
    """
    secret = secrets.token_hex(32) if secret is None else secret
    out_dir = output_dir(spark, out_dir, "mask_bank_tables")
    for name in MASKED_TABLES:
        write_table(mask_table(typed_scan(spark, tables_dir, name), secret), table_path(out_dir, name))
    return typed_scan(spark, out_dir, "bank_clients")


def insert_returning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client id each add_client request received, keyed by its seq."""
    clients, cr = load(spark, tables_dir, "bank_clients", "change_requests")
    return new_client_rows(clients, cr).select("seq", "client_id", "first_name", "last_name")


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account ids for the distinct add_account requests, continuing the
    largest stored account_id in seq order."""
    accounts, cr = load(spark, tables_dir, "accounts", "change_requests")
    reqs = requests_of_kind(cr, "add_account").select("seq")
    return rank_ids(reqs, "seq", high_water_mark(accounts, "account_id"), "account_id")


PURGE_TABLES = [
    "departments", "employees", "bank_clients", "accounts", "account_transactions",
    "employee_department_movements", "employee_status_history", "bank_users",
]


def purge_decisions(tables: dict[str, DataFrame], chosen: list[str]) -> dict[str, bool]:
    """Which chosen tables may be emptied: every other table holding a
    non-NULL reference to it must be emptied too, or hold no rows."""
    holds = {}
    for child, col, parent, _ in FOREIGN_KEYS:
        if child == parent or child not in tables or parent not in tables:
            continue
        has_ref = tables[child].where(F.col(col).isNotNull()).limit(1).count() > 0
        holds.setdefault(parent, []).append((child, has_ref))
    decided: dict[str, bool] = {}

    def purgeable(t: str) -> bool:
        if t in decided:
            return decided[t]
        ok = t in chosen and all(
            (not has_ref) or purgeable(child) for child, has_ref in holds.get(t, [])
        )
        decided[t] = ok
        return ok

    return {t: purgeable(t) for t in chosen}


def purge_tables(spark: SparkSession, tables_dir: str, chosen: list[str] | None = None,
                 out_dir: str | None = None) -> DataFrame:
    """Empty the chosen tables, children before parents, refusing any parent
    whose children stay. With ``out_dir`` purged tables are written there
    empty with their schema; refused ones are left untouched."""
    chosen = list(PURGE_TABLES if chosen is None else chosen)
    out_dir = output_dir(spark, out_dir, "purge_tables")
    tables = dict(zip(PURGE_TABLES, load(spark, tables_dir, *PURGE_TABLES)))
    decision = purge_decisions(tables, chosen)
    rows = []
    for t in chosen:
        before = tables[t].count()
        rows.append((t, before, decision[t], 0 if decision[t] else before))
        if decision[t]:
            write_table(empty_table(spark, t), table_path(out_dir, t))
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, purged boolean, rows_after bigint"
    )


def flag_rows(name: str, deduped: dict[str, DataFrame]) -> DataFrame:
    """The table's rows with ``_findings``: the schema rules each row breaks."""
    df = deduped[name]
    flags = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in NOT_NULL[name]]
    if name in DOMAIN_TABLES:
        flags += [
            F.when(F.octet_length(c) > w, F.lit(f"width:{c}"))
            for c, w in widths_for(name, df.columns).items()
        ]
    for i, (child, col, parent, pcol) in enumerate(FOREIGN_KEYS):
        if child != name:
            continue
        ids = deduped[parent].select(F.col(pcol).alias(f"_p{i}")).where(F.col(f"_p{i}").isNotNull()).distinct()
        df = df.join(ids, df[col] == ids[f"_p{i}"], "left")
        flags.append(F.when(F.col(col).isNotNull() & F.col(f"_p{i}").isNull(), F.lit(f"foreign_key:{col}")))
    for i, (t, keys) in enumerate(UNIQUE_KEYS):
        if t != name:
            continue
        present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        dups = (
            deduped[name].where(present).groupBy(*keys).count().where(F.col("count") > 1)
            .select(*[F.col(k).alias(f"_u{i}_{k}") for k in keys], F.lit(True).alias(f"_u{i}"))
        )
        cond = reduce(lambda a, b: a & b, [df[k] == dups[f"_u{i}_{k}"] for k in keys])
        df = df.join(dups, cond, "left")
        flags.append(F.when(F.col(f"_u{i}"), F.lit(f"unique:{','.join(keys)}")))
    findings = F.filter(F.array(*flags), lambda x: x.isNotNull())
    cols = [f.name for f in SCHEMAS[name].fields]
    return df.select(*cols, findings.alias("_findings"))


def ingest_bank_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every bank table typed, drop identical repeats, quarantine rows
    breaking a schema rule, and write the clean tables and one
    quarantine table holding each bad row with its findings."""
    out_dir = output_dir(spark, out_dir, "ingest_bank_tables")
    raw = dict(zip(BANK_TABLES, load(spark, tables_dir, *BANK_TABLES)))
    deduped = {t: materialize(df.distinct(), t) for t, df in raw.items()}
    stats = []
    quarantine = []
    for t in BANK_TABLES:
        read, n_distinct, n_bad = raw[t].count(), deduped[t].count(), 0
        clean = deduped[t]
        if t in STORED_TABLES:
            flagged = materialize(flag_rows(t, deduped), t)
            bad = F.size("_findings") > 0
            clean = flagged.where(~bad).drop("_findings")
            n_bad = flagged.where(bad).count()
            quarantine.append(flagged.where(bad).select(
                F.lit(t).alias("table_name"),
                F.to_json(F.struct(*[c for c in flagged.columns if c != "_findings"])).alias("row"),
                F.col("_findings").alias("findings"),
            ))
        write_table(clean, table_path(out_dir, t))
        stats.append((t, read, read - n_distinct, n_bad, n_distinct - n_bad))
    write_table(reduce(DataFrame.unionByName, quarantine), table_path(out_dir, "quarantine"))
    return spark.createDataFrame(
        stats,
        "table_name string, rows_read bigint, rows_repeated bigint, rows_quarantined bigint, rows_clean bigint",
    )


TYPED_SCAN_SQL = "SELECT * FROM ({})".format(
    "SELECT employee_id, NULLIF(first_name, '') AS first_name, NULLIF(last_name, '') AS last_name, "
    "NULLIF(middle_name, '') AS middle_name, NULLIF(address, '') AS address, "
    "NULLIF(mobile_phone, '') AS mobile_phone, NULLIF(email, '') AS email, NULLIF(position, '') AS position, "
    "department_id, manager_id, salary, start_date, NULLIF(status, '') AS status FROM employees"
)

_NEW_CLIENTS = """
nc AS (
  SELECT (SELECT coalesce(max(client_id), 0) FROM bank_clients) + row_number() OVER (ORDER BY seq) AS client_id,
    seq, NULLIF(first_name, '') AS first_name, NULLIF(last_name, '') AS last_name,
    NULLIF(middle_name, '') AS middle_name, NULLIF(address, '') AS address,
    NULLIF(mobile_phone, '') AS mobile_phone, NULLIF(email, '') AS email
  FROM (SELECT DISTINCT * FROM change_requests WHERE kind = 'add_client')
)"""

INSERT_WITH_DEFAULTS_SQL = f"""WITH {_NEW_CLIENTS}
SELECT client_id, NULLIF(first_name, '') AS first_name, NULLIF(last_name, '') AS last_name,
  NULLIF(middle_name, '') AS middle_name, NULLIF(address, '') AS address,
  NULLIF(mobile_phone, '') AS mobile_phone, NULLIF(email, '') AS email, NULLIF(status, '') AS status
FROM bank_clients
UNION ALL
SELECT client_id, first_name, last_name, middle_name, address, mobile_phone, email, 'standard' FROM nc"""

INSERT_RETURNING_SQL = f"WITH {_NEW_CLIENTS} SELECT seq, client_id, first_name, last_name FROM nc"

ASSIGN_IDS_SQL = """
SELECT seq, (SELECT coalesce(max(account_id), 0) FROM accounts) + row_number() OVER (ORDER BY seq) AS account_id
FROM (SELECT DISTINCT seq FROM change_requests WHERE kind = 'add_account')"""

PURGE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_before, true AS purged, 0 AS rows_after FROM {t}"
    for t in PURGE_TABLES
)
