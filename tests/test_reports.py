import pytest

from ledgerlake.operators.reports import top_salaries_per_department
from ledgerlake.plans import reports
from tests.conftest import sf_dir
from tests.sql_check import assert_matches_sql

NAMES = [
    "department_names", "employee_salaries", "employee_emails", "tenured_employees",
    "employees_name_contains", "recent_multi_department", "single_department_employees",
    "dismissed_employees", "on_maternity_leave", "on_temporary_leave",
    "employees_without_manager", "senior_high_earners", "top_salaries_per_department",
    "lowest_payroll_department", "average_salary_by_department", "foreign_currency_clients",
    "zero_balance_clients",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, scale, name):
    d = sf_dir(scale)
    job = getattr(reports, name)
    assert_matches_sql(job(spark, d), d, getattr(reports, name.upper() + "_SQL"))


def test_departments_of_one_name_rank_apart(spark):
    people = [(i, "A", "B", i % 2 + 1, i * 100) for i in range(1, 13)]
    staff = spark.createDataFrame(people, "employee_id long, first_name string, last_name string, department_id long, salary int")
    twins = spark.createDataFrame([(1, "Sales"), (2, "Sales")], "department_id long, name string")
    top = top_salaries_per_department(staff, twins).collect()
    assert sorted(r.employee_id for r in top) == list(range(3, 13))
