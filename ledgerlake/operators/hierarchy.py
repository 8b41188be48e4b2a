"""Who works under whom, and what that adds up to for every manager.

Listing all pairs of a manager and somebody under it would grow with the depth
of the staff tree. Instead every manager first sums up its own reports, and then
takes over the sums of the managers 1, 2, 4, ... steps below it, so a tree of a
thousand levels takes ten passes over the managers.

Some chains of managers run in a circle. Links along a circle are left out of
these passes and followed on their own, again in steps of 1, 2, 4, ..., just
once around.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.groups import connected_groups
from ledgerlake.sources.tables import materialize

PAY = "decimal(20,2)"


def on_circles(links: DataFrame) -> DataFrame:
    """The ids of ``links`` (id, up) whose chain leads back to them.

    Only ids that others reach in 1, 2, 4, ... steps stay, until none drops out.
    """
    before = None
    while True:
        reached = links.select(F.col("up").alias("id")).distinct()
        links = materialize(links.join(reached, "id", "left_semi"), "reached")
        n = links.count()
        if n in (0, before):
            return links.select("id")
        before = n
        links = links.join(links.select(F.col("id").alias("up"), F.col("up").alias("next")), "up").select("id", F.col("next").alias("up"))


def add_from_below(sums: DataFrame, links: DataFrame) -> DataFrame:
    """``sums`` (id, n, pay, levels) with those of all ids below added; ``links`` has no circle."""
    step = 1
    links = materialize(links, "links")
    while links.limit(1).count():
        below = links.join(sums, "id").groupBy(F.col("up").alias("id")).agg(
            F.sum("n").alias("more"), F.sum("pay").alias("more_pay"), (F.max("levels") + step).alias("deeper")
        )
        sums = materialize(sums.join(below, "id", "left").select(
            "id", (F.col("n") + F.coalesce("more", F.lit(0))).alias("n"),
            (F.col("pay") + F.coalesce("more_pay", F.lit(0))).cast(PAY).alias("pay"),
            F.greatest("levels", "deeper").alias("levels"),
        ), "sums")
        above = links.select(F.col("id").alias("up"), F.col("up").alias("next"))
        links = materialize(links.join(above, "up").select("id", F.col("next").alias("up")), "links")
        step *= 2
    return sums


def add_around(sums: DataFrame, links: DataFrame) -> DataFrame:
    """``sums`` of the ids on circles, each with those of all others on its circle added."""
    led = materialize(connected_groups(links.toDF("a", "b")), "circles")
    leaders = led.select(F.col("leader").alias("member"), "leader").distinct()
    lengths = led.groupBy("leader").agg((F.count("*") + 1).alias("length"))
    circle = led.select("member", "leader").unionByName(leaders).join(lengths, "leader").select(F.col("member").alias("id"), "length")
    state = materialize(
        sums.join(circle, "id").join(links.select(F.col("up").alias("id"), F.col("id").alias("back")), "id").select(
            "*", F.col("id").alias("at"), F.lit(0).cast("long").alias("all_n"), F.lit(0).cast(PAY).alias("all_pay"), F.lit(0).alias("all_levels")
        ), "around",
    )
    step = 1
    while state.where(F.col("length") >= step).limit(1).count():
        # n, pay and levels cover the ``step`` ids up to and including id, all_* those before ``at``
        part = state.select(*[F.col(c).alias(f"its {c}") for c in ("id", "back", "n", "pay", "levels")])
        due = F.col("length").bitwiseAND(F.lit(step)) != 0
        done = F.col("length").bitwiseAND(F.lit(step - 1)).cast("int")
        state = state.join(part, F.col("at") == F.col("its id")).select(
            "id", "length", "back", "n", "pay", "levels",
            F.when(due, F.col("its back")).otherwise(F.col("at")).alias("at"),
            F.when(due, F.col("all_n") + F.col("its n")).otherwise(F.col("all_n")).alias("all_n"),
            F.when(due, F.col("all_pay") + F.col("its pay")).otherwise(F.col("all_pay")).cast(PAY).alias("all_pay"),
            F.when(due, F.greatest("all_levels", done + F.col("its levels"))).otherwise(F.col("all_levels")).alias("all_levels"),
        )
        state = materialize(state.join(part, F.col("back") == F.col("its id")).select(
            "id", "length", F.col("its back").alias("back"), (F.col("n") + F.col("its n")).alias("n"),
            (F.col("pay") + F.col("its pay")).cast(PAY).alias("pay"), F.greatest("levels", F.col("its levels") + step).alias("levels"),
            "at", "all_n", "all_pay", "all_levels",
        ), "around")
        step *= 2
    return state.select("id", F.col("all_n").alias("n"), F.col("all_pay").alias("pay"), F.col("all_levels").alias("levels"))


def payroll_by_manager(employees: DataFrame) -> DataFrame:
    """For everybody with somebody else under them: how many, how many levels deep, and their salaries in all.

    Nobody works under themselves, whatever their chain of managers says.
    """
    salary = F.coalesce("salary", F.lit(0)).cast(PAY)
    staff = materialize(employees.select(F.col("employee_id").alias("id"), F.col("manager_id").alias("up"), salary.alias("pay")), "staff")
    reports = staff.where("up != id")
    managers = materialize(
        reports.groupBy("up").agg(F.count("*").alias("direct_reports")).join(staff.select(F.col("id").alias("up"), F.col("pay").alias("own")), "up")
        .withColumnRenamed("up", "id"), "managers",
    )
    links = materialize(
        managers.select("id").join(reports.select("id", "up"), "id").join(managers.select(F.col("id").alias("up")), "up", "left_semi"), "links",
    )
    circles = on_circles(links)
    own = reports.join(circles, "id", "left_anti").groupBy(F.col("up").alias("id")).agg(F.count("*").alias("n"), F.sum("pay").cast(PAY).alias("pay"))
    sums = materialize(managers.join(own, "id", "left").select(
        "id", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("pay", F.lit(0)).cast(PAY).alias("pay"), F.when(F.col("n") > 0, 1).otherwise(0).alias("levels"),
    ), "sums")
    sums = add_from_below(sums, links.join(circles, "id", "left_anti"))
    if circles.limit(1).count():
        salaries = managers.select("id", "own")
        held = sums.join(circles, "id", "left_semi").join(salaries, "id")
        held = held.select("id", (F.col("n") + 1).alias("n"), (F.col("pay") + F.col("own")).cast(PAY).alias("pay"), "levels")
        around = add_around(held, links.join(circles, "id", "left_semi").select("id", "up")).join(salaries, "id")
        around = around.select("id", (F.col("n") - 1).alias("n"), (F.col("pay") - F.col("own")).cast(PAY).alias("pay"), "levels")
        sums = sums.join(circles, "id", "left_anti").unionByName(around)
    return managers.join(sums, "id").select(
        F.col("id").alias("employee_id"), "direct_reports", F.col("n").alias("all_reports"), "levels", F.col("pay").alias("payroll")
    )
