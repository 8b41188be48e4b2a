"""Staff and client reports.

Each report is a plain DataFrame transform over typed tables. Department
names come from a fixed-size table, broadcast after a row-count check, so
joining them never shuffles the employees. Top-k per department uses a
row_number window, which Spark turns into a partial top-k before the shuffle,
so a very large department sends at most k rows per input partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.functions.calendar import months_between, shift_months, to_datetime, ts_lit
from ledgerlake.operators.fx import bounded_broadcast
from ledgerlake.sources.schemas import HOME_CURRENCY, STAFF_MAIL_DOMAIN


def department_names(departments: DataFrame) -> DataFrame:
    return departments.select("name")


def employee_salaries(employees: DataFrame) -> DataFrame:
    return employees.select("employee_id", "first_name", "last_name", "salary")


def employee_emails(employees: DataFrame, domain: str = STAFF_MAIL_DOMAIN) -> DataFrame:
    """Work address lower(first).lower(last)@domain; NULL parts count as ''."""
    email = F.concat(
        F.lower(F.coalesce("first_name", F.lit(""))), F.lit("."),
        F.lower(F.coalesce("last_name", F.lit(""))), F.lit("@" + domain),
    )
    return employees.select("employee_id", "first_name", "last_name", email.alias("email"))


def tenure_at_least(as_of, years: int):
    """Predicate: calendar-month service up to ``as_of`` is at least ``years``."""
    return months_between(ts_lit(as_of), F.col("start_date")) >= F.lit(12.0 * years)


def tenured_employees(employees: DataFrame, as_of, years: int = 5) -> DataFrame:
    # A start after the cutoff can never qualify; the loose bound reaches the
    # Parquet scan while the exact month rule decides the rest.
    bound = shift_months(to_datetime(as_of), -12 * years) + dt.timedelta(days=1)
    return employees.where(F.col("start_date") < ts_lit(bound)).where(tenure_at_least(as_of, years))


def employees_name_contains(employees: DataFrame, letter: str = "l") -> DataFrame:
    needle = F.lit(letter.lower())
    hit = (
        F.coalesce(F.contains(F.lower("first_name"), needle), F.lit(False))
        | F.coalesce(F.contains(F.lower("last_name"), needle), F.lit(False))
        | F.coalesce(F.contains(F.lower("middle_name"), needle), F.lit(False))
    )
    return employees.where(hit)


def recent_multi_department(movements: DataFrame, as_of, months: int = 2) -> DataFrame:
    cutoff = shift_months(to_datetime(as_of), -months)
    recent = movements.where(F.col("movement_date") >= ts_lit(cutoff))
    counts = recent.groupBy("employee_id").agg(
        F.count_distinct("new_department_id").alias("dept_count")
    )
    return counts.where(F.col("dept_count") > 1)


def single_department_employees(movements: DataFrame) -> DataFrame:
    counts = movements.groupBy("employee_id").agg(F.count_distinct("new_department_id").alias("n"))
    return counts.where(F.col("n") == 1).select("employee_id")


def _history_with_names(employees: DataFrame, history: DataFrame) -> DataFrame:
    names = employees.select(
        F.col("employee_id").alias("_eid"), "first_name", "last_name"
    )
    return history.join(names, history["employee_id"] == names["_eid"], "inner")


def dismissed_employees(employees: DataFrame, history: DataFrame) -> DataFrame:
    h = history.where(F.col("status") == F.lit("dismissed"))
    return _history_with_names(employees, h).select(
        "status_id", "employee_id", "first_name", "last_name", "status", "start_date"
    )


def on_maternity_leave(employees: DataFrame, history: DataFrame) -> DataFrame:
    h = history.where((F.col("status") == F.lit("maternity")) & F.col("end_date").isNull())
    return _history_with_names(employees, h).select("status_id", "employee_id", "first_name", "last_name")


def on_temporary_leave(employees: DataFrame, history: DataFrame) -> DataFrame:
    h = history.where(F.col("status").isin("vacation", "sick") & F.col("end_date").isNull())
    return _history_with_names(employees, h).select(
        "status_id", "employee_id", "first_name", "last_name", "status", "start_date"
    )


def employees_without_manager(employees: DataFrame) -> DataFrame:
    return employees.where(F.col("manager_id").isNull()).select("employee_id", "first_name", "last_name")


def senior_high_earners(employees: DataFrame, as_of, floor=5000, years: int = 5) -> DataFrame:
    e = tenured_employees(employees, as_of, years).where(F.col("salary") > F.lit(floor))
    return e.select("employee_id", "first_name", "last_name", "salary").orderBy(
        F.col("first_name").desc_nulls_first()
    )


def staffed(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employees whose department exists, with its name as ``department``."""
    d = bounded_broadcast(departments.select(
        F.col("department_id").alias("_did"), F.col("name").alias("department")
    ))
    return employees.join(d, employees["department_id"] == d["_did"], "inner").drop("_did")


def top_salaries_per_department(employees: DataFrame, departments: DataFrame, k: int = 5) -> DataFrame:
    ranked = staffed(employees, departments).withColumn(
        "_rank",
        F.row_number().over(
            Window.partitionBy("department_id").orderBy(F.col("salary").desc_nulls_first(), "employee_id")
        ),
    )
    return ranked.where(F.col("_rank") <= k).select(
        "department", "employee_id", "first_name", "last_name", "salary"
    )


def payroll_by_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    return staffed(employees, departments).groupBy("department").agg(
        F.sum("salary").cast("decimal(20,2)").alias("total_salary"),
        F.count("salary").alias("_n"),
    )


def lowest_payroll_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    p = payroll_by_department(employees, departments)
    return p.orderBy(F.col("total_salary").asc_nulls_last(), F.col("department").asc()).limit(1).select(
        "department", "total_salary"
    )


def average_salary_by_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Exact mean (sum / count of non-NULL salaries) rounded once to cents."""
    p = payroll_by_department(employees, departments)
    mean = F.when(F.col("_n") > 0, F.col("total_salary") / F.col("_n").cast("decimal(20,0)"))
    return p.select("department", F.round(mean, 2).cast("decimal(14,2)").alias("avg_salary"))


def _clients_with(clients: DataFrame, accounts: DataFrame) -> DataFrame:
    owners = accounts.select(F.col("client_id").alias("_cid"))
    return clients.join(owners, clients["client_id"] == owners["_cid"], "left_semi").select(
        "client_id", "first_name", "last_name"
    )


def foreign_currency_clients(clients: DataFrame, accounts: DataFrame, home: str = HOME_CURRENCY) -> DataFrame:
    return _clients_with(clients, accounts.where(F.col("currency") != F.lit(home)))


def zero_balance_clients(clients: DataFrame, accounts: DataFrame) -> DataFrame:
    return _clients_with(clients, accounts.where(F.col("balance") == F.lit(0)))
