"""Data-quality jobs: each lists the stored rows breaking one kind of rule.

The findings are also written as a quarantine table, to ``out_dir`` if given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlake.operators import quality
from ledgerlake.plans.common import load, typed_sql
from ledgerlake.sources.schemas import (
    DOMAIN_TABLES, FOREIGN_KEYS, ID_COLUMN, NOT_NULL, REQUEST_NUMBER_LIMITS, SCHEMAS,
    STORED_TABLES, UNIQUE_KEYS,
)
from ledgerlake.sources.tables import output_dir, table_path, write_table


def _tables(spark: SparkSession, tables_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return dict(zip(names, load(spark, tables_dir, *names)))


def _quarantine(findings: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    spark = findings.sparkSession
    path = table_path(output_dir(spark, out_dir, name), name)
    write_table(findings, path)
    return spark.read.schema(findings.schema).parquet(path)


def check_not_null(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every NULL in a NOT NULL column, one finding per row and column."""
    f = quality.check_not_null(_tables(spark, tables_dir, STORED_TABLES))
    return _quarantine(f, out_dir, "quarantine_not_null")


def check_unique(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Key values held by more than one stored row."""
    f = quality.check_unique(_tables(spark, tables_dir, STORED_TABLES))
    return _quarantine(f, out_dir, "quarantine_unique")


def check_foreign_keys(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Non-NULL references that point at no parent row."""
    names = sorted({t for c, _, p, _ in FOREIGN_KEYS for t in (c, p)})
    f = quality.check_foreign_keys(_tables(spark, tables_dir, names))
    return _quarantine(f, out_dir, "quarantine_foreign_keys")


def check_domains(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Strings over their byte width and request numbers beyond stored precision."""
    f = quality.check_domains(_tables(spark, tables_dir, DOMAIN_TABLES + ["change_requests"]))
    return _quarantine(f, out_dir, "quarantine_domains")


def check_delete_restrict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete requests for accounts and clients that other rows still refer to."""
    from ledgerlake.plans.common import requests_of_kind

    cr, accounts, tx, users = load(
        spark, tables_dir, "change_requests", "accounts", "account_transactions", "bank_users"
    )
    reqs = requests_of_kind(cr, "delete_account", "delete_client")
    return quality.check_delete_restrict(reqs, accounts, tx, users)


# ---- DuckDB statements of the same rules, generated from the rule tables ----

def _key_sql(table: str) -> str:
    if table == "exchange_rates":
        return "concat_ws('|', currency_from, currency_to, strftime(effective_date, '%Y-%m-%d %H:%M:%S'))"
    return f"CAST({ID_COLUMN[table]} AS VARCHAR)"


def _not_null_sql() -> str:
    parts = []
    for t in STORED_TABLES:
        for c in NOT_NULL[t]:
            parts.append(
                f"SELECT DISTINCT '{t}' AS table_name, {_key_sql(t)} AS row_key, '{c}' AS column_name "
                f"FROM ({typed_sql(t)}) WHERE {c} IS NULL"
            )
    return "\nUNION ALL\n".join(parts)


def _unique_sql() -> str:
    parts = []
    for t, keys in UNIQUE_KEYS:
        types = {f.name: f.dataType for f in SCHEMAS[t].fields}
        txt = [
            f"strftime({k}, '%Y-%m-%d %H:%M:%S')" if isinstance(types[k], T.TimestampNTZType)
            else f"CAST({k} AS VARCHAR)" for k in keys
        ]
        present = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        parts.append(
            f"SELECT '{t}' AS table_name, '{','.join(keys)}' AS key_columns, "
            f"concat_ws('|', {', '.join(txt)}) AS key_value, count(*) AS row_count "
            f"FROM ({typed_sql(t)}) WHERE {present} GROUP BY {', '.join(keys)} HAVING count(*) > 1"
        )
    return "\nUNION ALL\n".join(parts)


def _fk_sql() -> str:
    parts = []
    for c, col, p, pcol in FOREIGN_KEYS:
        parts.append(
            f"SELECT DISTINCT '{c}' AS table_name, {_key_sql(c)} AS row_key, '{col}' AS column_name, "
            f"{col} AS missing_value FROM {c} WHERE {col} IS NOT NULL "
            f"AND {col} NOT IN (SELECT {pcol} FROM {p} WHERE {pcol} IS NOT NULL)"
        )
    return "\nUNION ALL\n".join(parts)


def _domains_sql() -> str:
    parts = []
    for t in DOMAIN_TABLES + ["change_requests"]:
        cols = [f.name for f in SCHEMAS[t].fields]
        key = "CAST(seq AS VARCHAR)" if t == "change_requests" else _key_sql(t)
        for c, limit in quality.widths_for(t, cols).items():
            parts.append(
                f"SELECT DISTINCT '{t}' AS table_name, {key} AS row_key, '{c}' AS column_name, "
                f"CAST(strlen({c}) AS INTEGER) AS actual, {limit} AS max_allowed "
                f"FROM ({typed_sql(t)}) WHERE strlen({c}) > {limit}"
            )
    for c, (scale, limit) in REQUEST_NUMBER_LIMITS.items():
        digits = f"length(CAST(CAST(floor(abs(round({c}, {scale}))) AS HUGEINT) AS VARCHAR))"
        parts.append(
            f"SELECT DISTINCT 'change_requests' AS table_name, CAST(seq AS VARCHAR) AS row_key, "
            f"'{c}' AS column_name, CAST({digits} AS INTEGER) AS actual, {limit} AS max_allowed "
            f"FROM change_requests WHERE {digits} > {limit}"
        )
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_UNIQUE_SQL = _unique_sql()
CHECK_FOREIGN_KEYS_SQL = _fk_sql()
CHECK_DOMAINS_SQL = _domains_sql()

CHECK_DELETE_RESTRICT_SQL = """
WITH r AS (SELECT DISTINCT seq, kind, account_id, client_id FROM change_requests
           WHERE kind IN ('delete_account', 'delete_client'))
SELECT seq, kind, account_id AS target_id, 'account_transactions' AS blocking_table FROM r
WHERE kind = 'delete_account' AND account_id IN (SELECT account_id FROM accounts) AND account_id IN (
  SELECT from_account_id FROM account_transactions UNION SELECT to_account_id FROM account_transactions)
UNION ALL
SELECT seq, kind, client_id, 'accounts' FROM r
WHERE kind = 'delete_client' AND client_id IN (SELECT client_id FROM accounts)
UNION ALL
SELECT seq, kind, client_id, 'bank_users' FROM r
WHERE kind = 'delete_client' AND client_id IN (SELECT client_id FROM bank_users)
"""
