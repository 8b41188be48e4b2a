"""Staff and client report jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import reports as ops
from ledgerlake.plans.common import DEFAULT_AS_OF, load, months_between_sql, typed_sql
from ledgerlake.sources.schemas import HOME_CURRENCY, STAFF_MAIL_DOMAIN

_E = f"e AS ({typed_sql('employees')})"
_D = f"d AS ({typed_sql('departments')})"
_H = f"h AS ({typed_sql('employee_status_history')})"
_C = f"c AS ({typed_sql('bank_clients')})"
_A = f"a AS ({typed_sql('accounts')})"
_JULY = "TIMESTAMP '2024-07-01 00:00:00'"


def department_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name of every department, staffed or not."""
    (d,) = load(spark, tables_dir, "departments")
    return ops.department_names(d)


DEPARTMENT_NAMES_SQL = f"WITH {_D} SELECT name FROM d"


def employee_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee's names and salary."""
    (e,) = load(spark, tables_dir, "employees")
    return ops.employee_salaries(e)


EMPLOYEE_SALARIES_SQL = f"WITH {_E} SELECT employee_id, first_name, last_name, salary FROM e"


def employee_emails(spark: SparkSession, tables_dir: str, domain: str = STAFF_MAIL_DOMAIN) -> DataFrame:
    """Work e-mail built from the names, ignoring the stored one."""
    (e,) = load(spark, tables_dir, "employees")
    return ops.employee_emails(e, domain)


EMPLOYEE_EMAILS_SQL = f"""WITH {_E}
SELECT employee_id, first_name, last_name,
  lower(coalesce(first_name, '')) || '.' || lower(coalesce(last_name, '')) || '@{STAFF_MAIL_DOMAIN}' AS email
FROM e"""


def tenured_employees(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, years: int = 5) -> DataFrame:
    """Employees with at least ``years`` of calendar-month service at as_of."""
    (e,) = load(spark, tables_dir, "employees")
    return ops.tenured_employees(e, as_of, years)


TENURED_EMPLOYEES_SQL = f"""WITH {_E}
SELECT * FROM e WHERE {months_between_sql(_JULY, 'start_date')} >= 60"""


def employees_name_contains(spark: SparkSession, tables_dir: str, letter: str = "l") -> DataFrame:
    """Employees with the letter in their first, last or middle name, any case."""
    (e,) = load(spark, tables_dir, "employees")
    return ops.employees_name_contains(e, letter)


EMPLOYEES_NAME_CONTAINS_SQL = f"""WITH {_E}
SELECT * FROM e WHERE contains(lower(first_name), 'l') OR contains(lower(last_name), 'l')
  OR contains(lower(middle_name), 'l')"""


def recent_multi_department(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, months: int = 2) -> DataFrame:
    """Employees moved into more than one department since as_of minus ``months``."""
    (m,) = load(spark, tables_dir, "employee_department_movements")
    return ops.recent_multi_department(m, as_of, months)


RECENT_MULTI_DEPARTMENT_SQL = """
SELECT employee_id, count(DISTINCT new_department_id) AS dept_count
FROM employee_department_movements WHERE movement_date >= TIMESTAMP '2024-05-01 00:00:00'
GROUP BY employee_id HAVING count(DISTINCT new_department_id) > 1"""


def single_department_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose moves all lead into one and the same department."""
    (m,) = load(spark, tables_dir, "employee_department_movements")
    return ops.single_department_employees(m)


SINGLE_DEPARTMENT_EMPLOYEES_SQL = """
SELECT employee_id FROM employee_department_movements
GROUP BY employee_id HAVING count(DISTINCT new_department_id) = 1"""


def dismissed_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dismissal record, open or closed, with the employee's names."""
    e, h = load(spark, tables_dir, "employees", "employee_status_history")
    return ops.dismissed_employees(e, h)


DISMISSED_EMPLOYEES_SQL = f"""WITH {_E}, {_H}
SELECT h.status_id, h.employee_id, e.first_name, e.last_name, h.status, h.start_date
FROM h JOIN e ON h.employee_id = e.employee_id WHERE h.status = 'dismissed'"""


def on_maternity_leave(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per open maternity record."""
    e, h = load(spark, tables_dir, "employees", "employee_status_history")
    return ops.on_maternity_leave(e, h)


ON_MATERNITY_LEAVE_SQL = f"""WITH {_E}, {_H}
SELECT h.status_id, h.employee_id, e.first_name, e.last_name
FROM h JOIN e ON h.employee_id = e.employee_id WHERE h.status = 'maternity' AND h.end_date IS NULL"""


def on_temporary_leave(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per open vacation or sick-leave record."""
    e, h = load(spark, tables_dir, "employees", "employee_status_history")
    return ops.on_temporary_leave(e, h)


ON_TEMPORARY_LEAVE_SQL = f"""WITH {_E}, {_H}
SELECT h.status_id, h.employee_id, e.first_name, e.last_name, h.status, h.start_date
FROM h JOIN e ON h.employee_id = e.employee_id
WHERE h.status IN ('vacation', 'sick') AND h.end_date IS NULL"""


def employees_without_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees with no manager recorded."""
    (e,) = load(spark, tables_dir, "employees")
    return ops.employees_without_manager(e)


EMPLOYEES_WITHOUT_MANAGER_SQL = f"WITH {_E} SELECT employee_id, first_name, last_name FROM e WHERE manager_id IS NULL"


def senior_high_earners(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, floor=5000,
                        years: int = 5) -> DataFrame:
    """Well-paid long-serving staff, by first name descending."""
    (e,) = load(spark, tables_dir, "employees")
    return ops.senior_high_earners(e, as_of, floor, years)


SENIOR_HIGH_EARNERS_SQL = f"""WITH {_E}
SELECT employee_id, first_name, last_name, salary FROM e
WHERE salary > 5000 AND {months_between_sql(_JULY, 'start_date')} >= 60
ORDER BY first_name DESC NULLS FIRST"""


def top_salaries_per_department(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """At most the k best-paid employees of each staffed department."""
    e, d = load(spark, tables_dir, "employees", "departments")
    return ops.top_salaries_per_department(e, d, k)


TOP_SALARIES_PER_DEPARTMENT_SQL = f"""WITH {_E}, {_D},
r AS (
  SELECT d.name AS department, e.employee_id, e.first_name, e.last_name, e.salary,
    row_number() OVER (PARTITION BY d.department_id ORDER BY e.salary DESC NULLS FIRST, e.employee_id) AS rn
  FROM e JOIN d ON e.department_id = d.department_id
)
SELECT department, employee_id, first_name, last_name, salary FROM r WHERE rn <= 5"""


def lowest_payroll_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staffed department with the smallest salary total."""
    e, d = load(spark, tables_dir, "employees", "departments")
    return ops.lowest_payroll_department(e, d)


LOWEST_PAYROLL_DEPARTMENT_SQL = f"""WITH {_E}, {_D}
SELECT d.name AS department, CAST(sum(e.salary) AS DECIMAL(20,2)) AS total_salary
FROM e JOIN d ON e.department_id = d.department_id
GROUP BY d.name ORDER BY total_salary ASC NULLS LAST, department ASC LIMIT 1"""


def average_salary_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary per staffed department, rounded once to cents."""
    e, d = load(spark, tables_dir, "employees", "departments")
    return ops.average_salary_by_department(e, d)


# Computed in integer cents: DuckDB's decimal division returns a double.
AVERAGE_SALARY_BY_DEPARTMENT_SQL = f"""WITH {_E}, {_D},
s AS (
  SELECT d.name AS department, sum(CAST(round(e.salary * 100) AS HUGEINT)) AS cents, count(e.salary) AS n
  FROM e JOIN d ON e.department_id = d.department_id GROUP BY d.name
)
SELECT department,
  CASE WHEN n = 0 THEN NULL ELSE CAST(
    (CASE WHEN cents >= 0 THEN (2 * cents + n) // (2 * n) ELSE -((2 * (-cents) + n) // (2 * n)) END)
    AS DECIMAL(20,0)) / 100 END::DECIMAL(14,2) AS avg_salary
FROM s"""


def foreign_currency_clients(spark: SparkSession, tables_dir: str, home: str = HOME_CURRENCY) -> DataFrame:
    """Clients holding any account outside the home currency."""
    c, a = load(spark, tables_dir, "bank_clients", "accounts")
    return ops.foreign_currency_clients(c, a, home)


FOREIGN_CURRENCY_CLIENTS_SQL = f"""WITH {_C}, {_A}
SELECT client_id, first_name, last_name FROM c
WHERE client_id IN (SELECT client_id FROM a WHERE currency <> 'BGN')"""


def zero_balance_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients holding any account with a balance of exactly zero."""
    c, a = load(spark, tables_dir, "bank_clients", "accounts")
    return ops.zero_balance_clients(c, a)


ZERO_BALANCE_CLIENTS_SQL = f"""WITH {_C}, {_A}
SELECT client_id, first_name, last_name FROM c WHERE client_id IN (SELECT client_id FROM a WHERE balance = 0)"""
