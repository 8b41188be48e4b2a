"""The whole job for one period, and tier changes by day."""

import datetime as dt
import os
import shutil
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerlake.plans import period
from ledgerlake.sources.periods import latest_period
from ledgerlake.sources.tables import typed_scan
from ledgerlake.streaming.tier_changes import client_tier_changes
from tests import models
from tests.conftest import sf_dir
from tests.test_streams import split_feed

VIP = "VIP клиент"
CUTOFF = dt.datetime(2024, 4, 1)


def plain_total(accounts, rates, as_of=None):
    newest = {}
    for q in rates:
        if q["currency_to"] == "BGN" and (as_of is None or q["effective_date"] <= as_of):
            if q["currency_from"] not in newest or q["effective_date"] > newest[q["currency_from"]]["effective_date"]:
                newest[q["currency_from"]] = q
    rate = {c: q["rate"] for c, q in newest.items()} | {"BGN": Decimal(1)}
    total = defaultdict(Decimal)
    for a in accounts:
        total[a["client_id"]] += a["balance"] * rate.get(a["currency"], Decimal(1))
    return total


def test_a_period_equals_a_plain_replay(spark, out_dir):
    d = sf_dir("odd")
    got = {r.client_id: tuple(r)[1:] for r in period.close_bank_period(spark, d, out_dir=out_dir).collect()}
    tables, _ = models.replay_change_batch(d)
    by_name = {u["username"]: u for u in models.rows(d, "bank_users")}
    logins = {}
    for a in models.distinct_by_seq(models.rows(d, "login_attempts")):
        u = by_name.get(a["username"])
        if u and a["password"] and models.sha(a["password"]) == u["hashed_password"]:
            logins[u["user_id"]] = max(a["ts"], logins.get(u["user_id"], a["ts"]))
    for i, ts in logins.items():
        tables["bank_users"][i]["last_login"] = models.whole_seconds(ts)
    decided, after = models.replay_transfers(d, tables["accounts"], tables["exchange_rates"])
    for i, cents in after.items():
        tables["accounts"][i]["balance"] = Decimal(cents) / 100
    total = plain_total(tables["accounts"].values(), tables["exchange_rates"])
    users = {u["client_id"]: u["user_id"] for u in tables["bank_users"].values() if u["last_login"] is None or u["last_login"] >= CUTOFF}
    owned = defaultdict(int)
    for a in tables["accounts"].values():
        owned[a["client_id"]] += 1
    assert got == {i: (VIP if i in total and total[i] >= 100_000 else c["status"], owned[i], total.get(i), users.get(i))
                   for i, c in tables["bank_clients"].items()}

    latest = latest_period(spark, out_dir)
    accepted = sum(x[0] for x in decided.values())
    assert typed_scan(spark, latest, "account_transactions").count() == len(models.rows(d, "account_transactions")) + accepted
    assert typed_scan(spark, latest, "employee_department_movements").count() == len(
        models.rows(d, "employee_department_movements")) + len(tables["moves"])
    archived = typed_scan(spark, latest, "inactive_users").count()
    assert archived + typed_scan(spark, latest, "bank_users").count() == len(tables["bank_users"]) and archived
    for name in ("accounts", "bank_clients", "exchange_rates", "employees", "departments", "employee_status_history"):
        assert typed_scan(spark, latest, name).count() >= len(tables.get(name, []))
    asked = {r["password"].encode() for t in ("login_attempts", "change_requests") for r in models.rows(d, t) if len(r["password"] or "") > 7}
    written = b"".join(open(os.path.join(p, f), "rb").read() for p, _, fs in os.walk(latest.removeprefix("file:")) for f in fs)
    assert asked and not [p for p in asked if p in written]


def test_a_stop_leaves_the_period_before(spark, sf001, out_dir, monkeypatch):
    first = {tuple(r) for r in period.close_bank_period(spark, sf001, out_dir=out_dir).collect()}
    before = latest_period(spark, out_dir)
    with monkeypatch.context() as broken:
        broken.setattr(period, "replay_change_batch", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            period.close_bank_period(spark, sf001, out_dir=out_dir)
    assert latest_period(spark, out_dir) == before
    assert {tuple(r) for r in period.close_bank_period(spark, sf001, out_dir=out_dir).collect()} == first
    again = latest_period(spark, out_dir)
    assert again != before
    for name in ("accounts", "bank_users", "account_transactions", "password_notifications", "inactive_users"):
        assert sorted(map(repr, typed_scan(spark, again, name).collect())) == sorted(map(repr, typed_scan(spark, before, name).collect()))


def plain_tier_changes(d):
    as_of = dt.datetime(2024, 7, 1)
    status = {c["client_id"]: c["status"] for c in models.rows(d, "bank_clients")}
    rates, moves, running = models.rows(d, "exchange_rates"), set(), []

    def close_day(accounts):
        totals = plain_total(accounts.values(), rates, as_of)
        for client in totals.keys() & status.keys():
            new = VIP if totals[client].quantize(Decimal("0.01"), ROUND_HALF_UP) >= 100_000 else "standard"
            if new == VIP != status[client]:
                moves.add((running[-1], client, "up"))
            if new != VIP == status[client]:
                moves.add((running[-1], client, "down"))
            status[client] = new

    def before(request, accounts):
        day = request["ts"].date()
        if running and day > running[-1]:
            close_day(accounts)
        running.append(max([day, *running[-1:]]))

    accounts, _ = models.replay_account_changes(d, before)
    close_day(accounts)
    return moves


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tier_changes_equal_a_plain_replay(spark, scale):
    d = sf_dir(scale)
    rows = client_tier_changes(spark, d).collect()
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == plain_tier_changes(d)


def test_tier_changes_resume_after_a_stop(spark, sf001, out_dir):
    feed, landed = split_feed(sf001, "change_requests", 2), f"{out_dir}/feed"
    os.mkdir(landed)
    for name in sorted(os.listdir(feed)):
        shutil.copy2(os.path.join(feed, name), landed)
        rows = client_tier_changes(spark, sf001, feed_dir=landed, out_dir=f"{out_dir}/out").collect()
    assert {tuple(r) for r in rows} == plain_tier_changes(sf001)
