"""Jobs that rebuild balances, headcounts and login runs over time."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerlake.operators.break_ins import failed_login_runs
from ledgerlake.plans import staff, users
from tests import models
from tests.conftest import sf_dir
from tests.sql_check import assert_matches_sql

CENT = Decimal("0.01")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (staff.department_headcount_history, staff.DEPARTMENT_HEADCOUNT_HISTORY_SQL),
    (users.failed_login_runs, users.FAILED_LOGIN_RUNS_SQL),
])
def test_matches_sql(spark, scale, job, sql):
    d = sf_dir(scale)
    assert_matches_sql(job(spark, d), d, sql)


def plain_moves(d):
    """(day, account, debit, credit, settled) of every leg, one by one."""
    out = []
    for t in models.rows(d, "account_transactions"):
        if t["transaction_date"] is not None:
            day = t["transaction_date"].date()
            credit = (t["amount"] * t["exchange_rate"]).quantize(CENT, ROUND_HALF_UP)
            out += [(day, t["from_account_id"], t["amount"], Decimal(0), True), (day, t["to_account_id"], Decimal(0), credit, True)]
    decided, after = models.replay_transfers(d)
    for r in models.distinct_by_seq(models.rows(d, "transfer_requests")):
        if decided[r["seq"]][0]:
            amount = r["amount"].quantize(CENT, ROUND_HALF_UP)
            credit = Decimal(decided[r["seq"]][3]) / 100
            out += [(r["ts"].date(), r["from_account_id"], amount, Decimal(0), False),
                    (r["ts"].date(), r["to_account_id"], Decimal(0), credit, False)]
    return out, after


def plain_balance(stored, legs, day):
    past = sum(c - d for on, d, c, settled in legs if settled and on > day)
    return stored - past + sum(c - d for on, d, c, settled in legs if not settled and on <= day)


def test_headcounts_add_up_to_counted_employees(spark, sf01):
    rows = staff.department_headcount_history(spark, sf01).collect()
    gone = [h for h in models.rows(sf01, "employee_status_history") if h["status"] == "dismissed"]
    for month in (dt.date(2022, 1, 1), dt.date(2023, 8, 1), dt.date(2024, 7, 1)):
        at = dt.datetime.combine(month, dt.time())
        out = {h["employee_id"] for h in gone if h["start_date"] <= at and (h["end_date"] is None or h["end_date"] > at)}
        counted = [e for e in models.rows(sf01, "employees") if e["start_date"] <= at and e["employee_id"] not in out]
        assert sum(r.headcount for r in rows if r.month == month) == len(counted)


def test_one_username_under_attack_spreads_over_tasks(spark):
    # made up for the test: guesses at one name with a success after every 1000
    known = spark.sql("select 1L user_id, 1L client_id, 'ann' username, unhex(sha2('right', 256)) hashed_password")
    attempts = spark.range(0, 20_000, 1, 8).selectExpr(
        "id seq", "timestamp_ntz'2024-01-01' ts", "if(id % 20 = 7, concat('user', id % 400), 'ann') username",
        "if(id % 1000 = 999, 'right', 'wrong') password")
    runs = failed_login_runs(known, attempts, 5)
    mine = sorted((r.first_seq, r.last_seq, r.failures) for r in runs.where("username = 'ann'").collect())
    assert mine == [(i * 1000, i * 1000 + 998, 949) for i in range(20)]
    assert runs.where("username != 'ann'").count() == 20


@pytest.mark.parametrize("scale,least", [("sf0.01", 5), ("odd", 2)])
def test_stolen_funds_equal_a_plain_trace(spark, scale, least):
    d = sf_dir(scale)
    by_name = {u["username"]: u for u in models.rows(d, "bank_users")}
    failures, exposed = defaultdict(int), {}
    for a in models.distinct_by_seq(models.rows(d, "login_attempts")):
        u = by_name.get(a["username"])
        if u and a["password"] and models.sha(a["password"]) == u["hashed_password"]:
            if failures[a["username"]] >= least:
                exposed[u["client_id"]] = min(a["ts"], exposed.get(u["client_id"], a["ts"]))
            failures[a["username"]] = 0
        elif a["username"]:
            failures[a["username"]] += 1
    opened = {a["account_id"]: exposed[a["client_id"]] for a in models.rows(d, "accounts") if a["client_id"] in exposed}
    decided, _ = models.replay_transfers(d)
    reached = {}
    for r in models.distinct_by_seq(models.rows(d, "transfer_requests")):
        source, target = r["from_account_id"], r["to_account_id"]
        if decided[r["seq"]][0] and source != target and r["amount"].quantize(CENT, ROUND_HALF_UP) > 0:
            if (source in opened and r["ts"] >= opened[source]) or source in reached:
                first, n, total = reached.get(target, (r["seq"], 0, 0))
                reached[target] = (first, n + 1, total + decided[r["seq"]][3])
    got = users.trace_stolen_funds(spark, d, least).collect()
    assert {r.account_id: (r.first_seq, r.transfers, int(r.received * 100)) for r in got} == reached and reached
