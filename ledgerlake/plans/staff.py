"""The bank's staff: headcount over time and who works under whom."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import headcount, hierarchy
from ledgerlake.plans.common import load


def department_headcount_history(spark: SparkSession, tables_dir: str, first_month=dt.date(2022, 1, 1),
                                 last_month=dt.date(2024, 7, 1)) -> DataFrame:
    """How many people each department employed at the start of every month."""
    employees, movements, history = load(
        spark, tables_dir, "employees", "employee_department_movements", "employee_status_history"
    )
    return headcount.department_headcount_history(employees, movements, history, first_month, last_month)


def payroll_by_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every manager, how many people work under them, directly and through others, and what they earn."""
    (employees,) = load(spark, tables_dir, "employees")
    return hierarchy.payroll_by_manager(employees)


DEPARTMENT_HEADCOUNT_HISTORY_SQL = """
WITH months AS (SELECT unnest(generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-07-01', INTERVAL 1 MONTH)) AS m),
counted AS (
  SELECT m, e.employee_id, e.department_id FROM months, employees e
  WHERE e.start_date <= m AND NOT EXISTS (
    SELECT 1 FROM employee_status_history h WHERE h.employee_id = e.employee_id AND h.status = 'dismissed'
      AND h.start_date <= m AND (h.end_date IS NULL OR h.end_date > m))),
latest AS (
  SELECT c.m, c.employee_id, arg_max(struct_pack(d := v.new_department_id), (v.movement_date, v.movement_id)) AS place
  FROM counted c JOIN employee_department_movements v ON v.employee_id = c.employee_id AND v.movement_date <= c.m
  GROUP BY c.m, c.employee_id),
earliest AS (
  SELECT employee_id, arg_min(struct_pack(d := old_department_id), (movement_date, movement_id)) AS place
  FROM employee_department_movements GROUP BY employee_id)
SELECT CAST(c.m AS DATE) AS month,
  CASE WHEN l.employee_id IS NOT NULL THEN l.place.d WHEN f.employee_id IS NOT NULL THEN f.place.d ELSE c.department_id END AS department_id,
  count(*) AS headcount
FROM counted c LEFT JOIN latest l ON l.m = c.m AND l.employee_id = c.employee_id LEFT JOIN earliest f ON f.employee_id = c.employee_id
GROUP BY 1, 2"""
