import datetime as dt
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerlake.operators.break_ins import trace_stolen_funds
from ledgerlake.operators.ledger import Settlement, legs_of
from ledgerlake.plans import transfers
from ledgerlake.sources.tables import materialize, typed_scan
from tests import models
from tests.conftest import sf_dir

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module")
def replays():
    return {s: models.replay_transfers(sf_dir(s)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
def test_decisions_equal_sequential_replay(spark, scale, replays):
    expected, _ = replays[scale]
    got = {r.seq: r for r in transfers.transfer_decisions(spark, sf_dir(scale)).collect()}
    assert got.keys() == expected.keys()
    bad = []
    for seq, (acc, code, rate, credited) in expected.items():
        g = got[seq]
        want_credit = None if credited is None else Decimal(credited) / 100
        if (g.accepted, g.error_code, g.exchange_rate, g.credited) != (acc, code, rate, want_credit):
            bad.append((seq, tuple(g), (acc, code, rate, want_credit)))
    assert not bad, bad[:5]


@pytest.mark.parametrize("scale", SCALES)
def test_balances_equal_sequential_replay(spark, scale, replays):
    _, bal = replays[scale]
    got = {r.account_id: r.balance for r in transfers.transfer_balances(spark, sf_dir(scale)).collect()}
    assert got == {k: Decimal(v) / 100 for k, v in bal.items()}


def test_log_and_rejects_come_from_one_decision_table(spark, out_dir):
    d = sf_dir("sf0.01")
    expected, _ = models.replay_transfers(d)
    rejects = {r.seq: r.error_code for r in transfers.settle_transfers(spark, d, out_dir).collect()}
    assert rejects == {s: v[1] for s, v in expected.items() if not v[0]}
    log = typed_scan(spark, out_dir, "account_transactions")
    stored = spark.read.parquet(os.path.join(d, "account_transactions.parquet"))
    accepted = sum(1 for v in expected.values() if v[0])
    assert log.count() == stored.count() + accepted
    new = log.where(log.transaction_id > stored.agg({"transaction_id": "max"}).first()[0])
    ids = sorted(r.transaction_id for r in new.select("transaction_id").collect())
    assert ids == list(range(ids[0], ids[0] + accepted))


@pytest.mark.parametrize("scale", SCALES)
def test_corrections_equal_a_second_look_at_every_transfer(spark, scale, replays, out_dir):
    d = sf_dir(scale)
    decided, balances = replays[scale]
    stored = {(q["currency_from"], q["currency_to"], q["effective_date"]): q["rate"] for q in models.rows(d, "exchange_rates")}
    for r in models.distinct_by_seq(models.rows(d, "change_requests")):
        key = (r["currency_from"], r["currency_to"], r["effective_date"])
        fits = all(key) and r["rate"] is not None and all(len(c.encode()) <= 3 for c in key[:2])
        if r["kind"] == "upsert_rate" and fits and (rate := r["rate"].quantize(Decimal("0.0001"), ROUND_HALF_UP)) < 10**6:
            stored[key] = rate
    quotes = defaultdict(list)
    for (cf, ct, at), rate in stored.items():
        quotes[cf, ct].append({"effective_date": at, "rate": rate})
    currency = {a["account_id"]: a["currency"] for a in models.rows(d, "accounts")}
    want, balances = {}, dict(balances)
    for r in models.distinct_by_seq(models.rows(d, "transfer_requests")):
        accepted, _, used, credited = decided[r["seq"]]
        pair = currency.get(r["from_account_id"]), currency.get(r["to_account_id"])
        if not accepted or None in pair or pair[0] == pair[1]:
            continue
        rate = max((q for q in quotes[pair] if q["effective_date"] <= r["ts"]), key=lambda q: q["effective_date"])["rate"]
        amount = r["amount"].quantize(Decimal("0.01"), ROUND_HALF_UP)
        owed = (amount * rate).quantize(Decimal("0.01"), ROUND_HALF_UP) - Decimal(credited) / 100
        if owed:
            want[r["seq"]] = (r["to_account_id"], used, rate, owed)
            balances[r["to_account_id"]] += int(owed * 100)
    got = transfers.book_rate_corrections(spark, d, out_dir)
    assert {r.seq: tuple(r)[1:] for r in got.collect()} == want
    after = {r.account_id: r.balance for r in typed_scan(spark, out_dir, "accounts").collect()}
    assert after == {k: Decimal(v) / 100 for k, v in balances.items()}
    assert typed_scan(spark, out_dir, "exchange_rates").dropDuplicates(["currency_from", "currency_to", "effective_date"]).count() == len(stored)


def test_legs_are_shuffled_before_their_sums_are_made(spark):
    columns = "seq long, from_account_id long, to_account_id long, kind string, amt long, credit long, src_stored long, dst_stored long"
    plan = legs_of(spark.createDataFrame([], columns), [5], [])._jdf.queryExecution().optimizedPlan().toString()
    after, before = plan.split("RepartitionByExpression")
    assert "least(" in after and "least(" not in before


def test_stolen_money_is_followed_without_shuffling_all_transfers(spark):
    day = dt.datetime(2024, 1, 1)
    # seq, source, target: account 1 is taken over, 2 passes money on after it got some, 3 returns it
    decisions = [(s, day, a, b, True, 100, 100) for s, a, b in [(1, 2, 4), (2, 1, 2), (3, 2, 3), (4, 3, 1), (5, 1, 2)]]
    decisions = materialize(spark.createDataFrame(
        decisions, "seq long, ts timestamp, from_account_id long, to_account_id long, accepted boolean, amt long, credit long"
    ))
    accounts = spark.createDataFrame([(a, a) for a in range(1, 5)], "account_id long, client_id long")
    exposed = spark.createDataFrame([(1, day)], "client_id long, exposed_at timestamp")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = trace_stolen_funds(exposed, accounts, Settlement(decisions))
        assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.account_id, r.first_seq, r.transfers, int(r.received)) for r in found.collect()) == [
            (1, 4, 1, 1), (2, 2, 2, 2), (3, 3, 1, 1),
        ]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)

