"""Bulk changes to accounts, clients, rates and staff, with constraint checks.

Each procedure call of the bank becomes one row of a request DataFrame. A
batch is applied to a table snapshot and yields the next snapshot plus a
``rejects`` table (seq, error_code, reason); a rejected request changes
nothing and does not stop the batch. Requests are taken in ``seq`` order:
where order matters (a later update wins, a number is taken first come first
served) it is decided with keyed windows and aggregates, never a global sort.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.functions.calendar import cut_to_seconds
from ledgerlake.functions.money import digits_before_point
from ledgerlake.operators.fx import bounded_broadcast
from ledgerlake.operators.ids import assign_ids, high_water_mark
from ledgerlake.sources.schemas import (
    ACCOUNT_WORD, ERR_ADD_ACCOUNT, ERR_ADD_CLIENT, ERR_DELETE_ACCOUNT, ERR_DELETE_CLIENT,
    ERR_UPDATE_ACCOUNT, ERR_UPDATE_CLIENT, ERR_UPSERT_RATE, RATE_KEY, SCHEMAS, STANDARD_STATUS,
    WIDTHS,
)
from ledgerlake.sources.tables import with_defaults

CLIENT_FIELDS = ["first_name", "last_name", "middle_name", "address", "mobile_phone", "email"]


class Mutation(NamedTuple):
    """The next snapshot of a table and the requests refused on the way."""

    table: DataFrame
    rejects: DataFrame


def first_failure(checks: list[tuple[Column, str]]) -> Column:
    """Reason of the first failing check, NULL when all pass."""
    expr = F.lit(None).cast("string")
    for failed, reason in reversed(checks):
        expr = F.when(F.coalesce(failed, F.lit(False)), F.lit(reason)).otherwise(expr)
    return expr


def too_wide(col: str, limit: int | None = None) -> Column:
    return F.octet_length(F.col(col)) > F.lit(limit if limit is not None else WIDTHS[col])


def rejects_of(df: DataFrame, code: int | None) -> DataFrame:
    """Rows with a non-NULL ``_reason`` as rejects carrying ``code``."""
    return df.where(F.col("_reason").isNotNull()).select(
        "seq", F.lit(code).cast("int").alias("error_code"), F.col("_reason").alias("reason")
    )


def _balance_checks() -> list[tuple[Column, str]]:
    return [
        (F.col("balance").isNull(), "balance is missing"),
        (digits_before_point(F.col("balance"), 2) > 13, "balance does not fit 13 digits before the point"),
        (F.col("currency").isNull(), "currency is missing"),
        (too_wide("currency"), "currency is longer than 3 bytes"),
        (too_wide("account_name"), "account name is longer than 200 bytes"),
    ]


def cents(col: str) -> Column:
    return F.round(F.col(col), 2).cast("decimal(15,2)")


def add_accounts(accounts: DataFrame, clients: DataFrame, requests: DataFrame) -> Mutation:
    """add_account calls: every column is passed, so NULLs are never defaulted.
    An account number may be taken once, by a stored account or by the
    earliest otherwise valid request."""
    known = clients.select(F.col("client_id").alias("_known")).distinct()
    taken = accounts.select(F.col("account_number").alias("_taken")).distinct()
    r = requests.join(known, requests["client_id"] == known["_known"], "left")
    r = r.join(taken, r["account_number"] == taken["_taken"], "left")
    r = r.withColumn("_reason", first_failure([
        (F.col("client_id").isNull(), "client is missing"),
        (F.col("_known").isNull(), "client does not exist"),
        (F.col("account_number").isNull(), "account number is missing"),
        (too_wide("account_number"), "account number is longer than 50 bytes"),
        (F.col("_taken").isNotNull(), "account number is already taken"),
        *_balance_checks(),
    ]))
    r = first_valid_per_key(r, "account_number", "account number is taken by an earlier request")
    accepted = r.where(F.col("_reason").isNull()).select(
        "seq", "client_id", "account_number", cents("balance").alias("balance"), "currency", "account_name"
    )
    new = assign_ids(accepted, "seq", high_water_mark(accounts, "account_id"), "account_id")
    table = accounts.unionByName(with_defaults(new, "accounts").select(*accounts.columns))
    return Mutation(table, rejects_of(r, ERR_ADD_ACCOUNT))


def first_valid_per_key(r: DataFrame, key: str, reason: str) -> DataFrame:
    """Among requests passing every other check, the earliest per ``key``
    takes it and later ones are refused; an invalid request blocks nothing."""
    ok = F.col("_reason").isNull()
    w = Window.partitionBy(key).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    rank = F.sum(F.when(ok, 1).otherwise(0)).over(w)
    return r.withColumn(
        "_reason",
        F.when(ok & F.col(key).isNotNull() & (rank > 1), F.lit(reason)).otherwise(F.col("_reason")),
    )


def latest_per_key(valid: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """The highest-seq valid request per key: one aggregate, partial first."""
    last = F.max_by(F.struct(*cols), "seq")
    return valid.groupBy(key).agg(last.alias("_new")).select(
        F.col(key).alias("_key"), *[F.col(f"_new.{c}").alias(f"_new_{c}") for c in cols]
    )


def overwrite(table: DataFrame, key: str, updates: DataFrame, cols: list[str]) -> DataFrame:
    """Overwrite ``cols`` of matched rows, NULLs included (a match flag, not coalesce)."""
    j = table.join(updates, table[key] == updates["_key"], "left")
    matched = F.col("_key").isNotNull()
    return j.select(*[
        F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
        for c in table.columns
    ])


def _existing(requests: DataFrame, table: DataFrame, key: str) -> DataFrame:
    ids = table.select(F.col(key).alias("_id")).distinct()
    return requests.join(ids, requests[key] == ids["_id"], "left_semi")


def update_accounts(accounts: DataFrame, requests: DataFrame) -> Mutation:
    """update_account calls overwrite balance, currency and name; a currency
    change converts nothing; calls for unknown ids change nothing."""
    r = _existing(requests, accounts, "account_id").withColumn("_reason", first_failure(_balance_checks()))
    valid = r.where(F.col("_reason").isNull()).withColumn("balance", cents("balance"))
    updates = latest_per_key(valid, "account_id", ["balance", "currency", "account_name"])
    table = overwrite(accounts, "account_id", updates, ["balance", "currency", "account_name"])
    return Mutation(table, rejects_of(r, ERR_UPDATE_ACCOUNT))


def delete_blocked(table: DataFrame, key: str, requests: DataFrame, referenced: DataFrame,
                   code: int, reason: str) -> Mutation:
    """Delete rows named by requests unless ``referenced`` (one id column) holds the id."""
    ref = referenced.toDF("_ref")
    r = _existing(requests.where(F.col(key).isNotNull()), table, key)
    blocked = r.join(ref, r[key] == ref["_ref"], "left_semi")
    rejects = blocked.select("seq", F.lit(code).cast("int").alias("error_code"), F.lit(reason).alias("reason"))
    gone = r.join(ref, r[key] == ref["_ref"], "left_anti").select(F.col(key).alias("_gone")).distinct()
    kept = table.join(gone, table[key] == gone["_gone"], "left_anti")
    return Mutation(kept, rejects)


def delete_accounts(accounts: DataFrame, transactions: DataFrame, requests: DataFrame) -> Mutation:
    """delete_account calls, refused for accounts any settled transaction names."""
    from ledgerlake.operators.quality import referenced_accounts

    return delete_blocked(accounts, "account_id", requests, referenced_accounts(transactions),
                          ERR_DELETE_ACCOUNT, "account is referenced by settled transactions")


def delete_clients(clients: DataFrame, accounts: DataFrame, users: DataFrame, requests: DataFrame) -> Mutation:
    """delete_client calls, refused for clients that own an account or a user."""
    refs = accounts.select("client_id").unionByName(users.select("client_id")).where(
        F.col("client_id").isNotNull()
    ).distinct()
    return delete_blocked(clients, "client_id", requests, refs, ERR_DELETE_CLIENT,
                          "client still owns an account or an online user")


def _client_checks() -> list[tuple[Column, str]]:
    return [
        (F.col("first_name").isNull(), "first name is missing"),
        (F.col("last_name").isNull(), "last name is missing"),
        (F.col("address").isNull(), "address is missing"),
        (F.col("mobile_phone").isNull(), "mobile phone is missing"),
        (too_wide("first_name"), "first name is longer than 50 bytes"),
        (too_wide("last_name"), "last name is longer than 50 bytes"),
        (too_wide("middle_name"), "middle name is longer than 50 bytes"),
        (too_wide("mobile_phone"), "mobile phone is longer than 20 bytes"),
        (too_wide("email"), "email is longer than 100 bytes"),
    ]


def add_clients(clients: DataFrame, requests: DataFrame) -> Mutation:
    """add_client calls: no duplicate check; new clients start as standard."""
    r = requests.withColumn("_reason", first_failure(_client_checks()))
    accepted = r.where(F.col("_reason").isNull()).select("seq", *CLIENT_FIELDS)
    new = assign_ids(accepted, "seq", high_water_mark(clients, "client_id"), "client_id")
    new = with_defaults(new.withColumn("status", F.lit(STANDARD_STATUS)), "bank_clients")
    return Mutation(clients.unionByName(new.select(*clients.columns)), rejects_of(r, ERR_ADD_CLIENT))


def update_clients(clients: DataFrame, requests: DataFrame) -> Mutation:
    """update_client calls overwrite the six contact columns; status is kept."""
    r = _existing(requests, clients, "client_id").withColumn("_reason", first_failure(_client_checks()))
    valid = r.where(F.col("_reason").isNull())
    updates = latest_per_key(valid, "client_id", CLIENT_FIELDS)
    return Mutation(overwrite(clients, "client_id", updates, CLIENT_FIELDS), rejects_of(r, ERR_UPDATE_CLIENT))


def upsert_exchange_rates(rates: DataFrame, requests: DataFrame) -> Mutation:
    """Replace the quote with the exact same key, or add it; the highest seq wins."""
    r = requests.withColumn("_reason", first_failure([
        (F.col("currency_from").isNull(), "source currency is missing"),
        (F.col("currency_to").isNull(), "target currency is missing"),
        (F.col("rate").isNull(), "rate is missing"),
        (F.col("effective_date").isNull(), "effective date is missing"),
        (too_wide("currency_from", 3), "source currency is longer than 3 bytes"),
        (too_wide("currency_to", 3), "target currency is longer than 3 bytes"),
        (digits_before_point(F.col("rate"), 4) > 6, "rate does not fit 6 digits before the point"),
    ]))
    valid = r.where(F.col("_reason").isNull())
    last = F.max_by(F.round("rate", 4).cast("decimal(10,4)"), "seq")
    new = valid.groupBy(*RATE_KEY).agg(last.alias("rate")).select(*rates.columns)
    kept = rates.join(new.select(*RATE_KEY), RATE_KEY, "left_anti").select(*rates.columns)
    return Mutation(kept.unionByName(new), rejects_of(r, ERR_UPSERT_RATE))


def merge_account_names(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Name each account of a known client '<first> <last> сметка <currency>'."""
    c = clients.select(F.col("client_id").alias("_cid"), F.col("first_name").alias("_fn"),
                       F.col("last_name").alias("_ln")).dropDuplicates(["_cid"])
    j = accounts.join(c, accounts["client_id"] == c["_cid"], "left")
    name = F.concat(
        F.coalesce("_fn", F.lit("")), F.lit(" "), F.coalesce("_ln", F.lit("")),
        F.lit(f" {ACCOUNT_WORD} "), F.coalesce("currency", F.lit("")),
    )
    new = F.when(F.col("_cid").isNotNull(), name).otherwise(F.col("account_name"))
    return j.select(*[new.alias(c) if c == "account_name" else F.col(c) for c in accounts.columns])


def update_where(table: DataFrame, column: str, value, condition: Column | str) -> DataFrame:
    """Set ``column`` to ``value`` where ``condition`` is true; NULL counts as false."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    dtype = table.schema[column].dataType
    new = F.when(F.coalesce(cond, F.lit(False)), F.lit(value).cast(dtype)).otherwise(F.col(column))
    return table.withColumn(column, new)


class Movements(NamedTuple):
    log_rows: DataFrame
    employees: DataFrame
    rejects: DataFrame


def department_movements(employees: DataFrame, departments: DataFrame, movements: DataFrame,
                         requests: DataFrame, movement_high_water: int | None = None) -> Movements:
    """move_employee calls become movement log rows. The first accepted move
    of an employee starts from the stored department, later ones from the
    previous accepted move; a move into the current department is logged."""
    emp = employees.select(F.col("employee_id").alias("_eid"), F.col("department_id").alias("_stored"))
    deps = bounded_broadcast(departments.select(F.col("department_id").alias("_dep")).distinct())
    r = requests.join(emp, requests["employee_id"] == emp["_eid"], "left")
    r = r.join(deps, r["department_id"] == deps["_dep"], "left")
    r = r.withColumn("_reason", first_failure([
        (F.col("employee_id").isNull(), "employee is missing"),
        (F.col("_eid").isNull(), "employee does not exist"),
        (F.col("department_id").isNull(), "department is missing"),
        (F.col("_dep").isNull(), "department does not exist"),
    ]))
    ok = r.where(F.col("_reason").isNull())
    w = Window.partitionBy("employee_id").orderBy("seq")
    previous = F.lag("department_id").over(w)
    is_first = F.lag("seq").over(w).isNull()
    ok = ok.withColumn("old_department_id", F.when(is_first, F.col("_stored")).otherwise(previous))
    hw = movement_high_water if movement_high_water is not None else high_water_mark(movements, "movement_id")
    rows = ok.select(
        "seq", "employee_id", "old_department_id", F.col("department_id").alias("new_department_id"),
        cut_to_seconds(F.col("ts")).alias("movement_date"),
    )
    log_rows = assign_ids(rows, "seq", hw, "movement_id").select(
        *[f.name for f in SCHEMAS["employee_department_movements"].fields]
    )
    last = ok.groupBy("employee_id").agg(F.max_by("department_id", "seq").alias("_new_dep")).select(
        F.col("employee_id").alias("_key"), F.col("_new_dep").alias("_new_department_id")
    )
    new_employees = overwrite(employees, "employee_id", last, ["department_id"])
    return Movements(log_rows, new_employees, rejects_of(r, None))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
