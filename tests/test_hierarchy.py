"""How many people work under each manager."""

import random
from decimal import Decimal

import pytest

from ledgerlake.operators.hierarchy import payroll_by_manager
from ledgerlake.plans import staff
from tests import models
from tests.conftest import sf_dir


def climb(people):
    """{manager: (direct, all, levels, payroll)} of ``people`` {id: (manager, salary)}, one chain after the other."""
    found = {}
    for who, (boss, salary) in people.items():
        seen, steps = {who}, 1
        while boss in people and boss not in seen:
            direct, everybody, levels, pay = found.get(boss, (0, 0, 0, Decimal(0)))
            found[boss] = (direct + (steps == 1), everybody + 1, max(levels, steps), pay + (salary or 0))
            seen.add(boss)
            boss, steps = people[boss][0], steps + 1
    return found


def as_dict(df):
    rows = df.collect()
    found = {r.employee_id: (r.direct_reports, r.all_reports, r.levels, r.payroll) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_staff(spark, scale):
    d = sf_dir(scale)
    people = {r["employee_id"]: (r["manager_id"], r["salary"]) for r in models.rows(d, "employees")}
    assert as_dict(staff.payroll_by_manager(spark, d)) == climb(people)


def test_circles_long_chains_and_missing_managers(spark):
    rng = random.Random(3)
    people = {i: (i - 1 if i > 1 else None, Decimal(i)) for i in range(1, 71)}  # one long chain
    people |= {100: (100, Decimal(5)), 101: (100, None), 102: (999, Decimal(1)), 103: (102, Decimal(2))}
    for start, length in ((200, 2), (300, 5), (400, 12)):  # circles, with people hanging on them
        people |= {start + i: (start + (i + 1) % length, Decimal(start + i)) for i in range(length)}
        people |= {start + i: (start + rng.randrange(i), Decimal(i)) for i in range(length, 40)}
    people |= {i: (rng.randrange(500, 600), Decimal(i)) for i in range(500, 600)}
    rows = [(i, boss, salary) for i, (boss, salary) in people.items()]
    table = spark.createDataFrame(rows, "employee_id long, manager_id long, salary decimal(10,2)")
    assert as_dict(payroll_by_manager(table)) == climb(people)


def test_nobody_manages(spark):
    table = spark.createDataFrame([(1, None, None)], "employee_id long, manager_id long, salary decimal(10,2)")
    assert payroll_by_manager(table).count() == 0 and payroll_by_manager(table.where("false")).count() == 0
