"""How many people each department employed, rebuilt from logs of changes.

Every log is first cut down to what holds at the start of a month, one row at
most for each employee, month and kind of change. An employee's state is then
carried from change to change, and each change adds one to a department's
headcount or takes one away; summing these up gives all months without a row for
every employee in every month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DISMISSED = "dismissed"


def _month_from(moment: Column, first_month: dt.date) -> Column:
    """Number of the first month start at or after ``moment``, 0 for ``first_month`` and those before."""
    started = F.year(moment) * 12 + F.month(moment) - (first_month.year * 12 + first_month.month)
    at_start = moment == F.trunc(moment, "month").cast("timestamp_ntz")
    month = F.when(at_start, started).otherwise(started + 1)
    return F.when(moment.isNotNull(), F.greatest(month, F.lit(0)))


def department_headcount_history(employees: DataFrame, movements: DataFrame, history: DataFrame,
                                 first_month: dt.date, last_month: dt.date) -> DataFrame:
    """month, department_id and headcount for each month start and department that employed anybody.

    An employee counts from the start date on, except while dismissed. Before
    the first move the department is the one moved from, without any move the
    stored one.
    """
    last = (last_month.year - first_month.year) * 12 + last_month.month - first_month.month
    empty = {"place": F.lit(None).cast("struct<department_id: long>"), "dismissals": F.lit(0).cast("long"), "joined": F.lit(False)}

    def change(df: DataFrame, month: Column, **known: Column) -> DataFrame:
        return df.select("employee_id", month.cast("int").alias("month"), *[(known.get(c, e)).alias(c) for c, e in empty.items()])

    def place(department: str) -> Column:
        return F.struct(F.col(department).alias("department_id"))

    moves = movements.groupBy("employee_id", _month_from(F.col("movement_date"), first_month).alias("m")).agg(
        F.max_by("new_department_id", F.struct("movement_date", "movement_id")).alias("to")
    )
    before = movements.groupBy("employee_id").agg(
        F.min_by(place("old_department_id"), F.struct("movement_date", "movement_id")).alias("from")
    )
    start = employees.select("employee_id", "department_id", "start_date").join(before, "employee_id", "left")
    dismissed = history.where(F.col("status") == DISMISSED).select(
        "employee_id", _month_from(F.col("start_date"), first_month).alias("since"),
        F.coalesce(_month_from(F.col("end_date"), first_month), F.lit(last + 1)).alias("until"),
    ).where("since < until")
    every = [
        change(start, F.lit(-1), place=F.coalesce("from", place("department_id"))),
        change(start, _month_from(F.col("start_date"), first_month), joined=F.lit(True)),
        change(moves, F.col("m"), place=place("to")),
        change(dismissed, F.col("since"), dismissals=F.lit(1).cast("long")),
        change(dismissed, F.col("until"), dismissals=F.lit(-1).cast("long")),
    ]
    events = every[0]
    for e in every[1:]:
        events = events.unionByName(e)
    events = events.where(F.col("month") <= last).groupBy("employee_id", "month").agg(
        F.max("place").alias("place"), F.sum("dismissals").alias("dismissals"), F.max("joined").alias("joined")
    )
    events = events.join(employees.select("employee_id"), "employee_id", "left_semi")
    so_far = Window.partitionBy("employee_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    in_order = Window.partitionBy("employee_id").orderBy("month")
    counts = F.max("joined").over(so_far) & (F.sum("dismissals").over(so_far) == 0)
    state = events.select("employee_id", "month", F.when(counts, F.last("place", ignorenulls=True).over(so_far)).alias("now"))
    state = state.withColumn("was", F.lag("now").over(in_order)).where(~F.col("now").eqNullSafe(F.col("was")))
    steps = state.select("month", F.col("now").alias("at"), F.lit(1).alias("step")).unionByName(
        state.select("month", F.col("was").alias("at"), F.lit(-1).alias("step"))
    ).where("at is not null").groupBy("at", "month").agg(F.sum("step").alias("step"))
    months = steps.select("at").distinct().select("at", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("month"), F.lit(0).cast("long").alias("step"))
    of_place = Window.partitionBy("at").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    full = steps.unionByName(months).groupBy("at", "month").agg(F.sum("step").alias("step")).withColumn("headcount", F.sum("step").over(of_place))
    return full.where("headcount > 0 and month >= 0").select(
        F.add_months(F.lit(first_month), F.col("month")).alias("month"), F.col("at.department_id").alias("department_id"), "headcount"
    )
