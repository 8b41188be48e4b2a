"""Small hand-built tables for rules the stored data may not exercise.

All names, numbers and passwords here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerlake.functions.calendar import shift_months
from ledgerlake.operators import ledger, reports, tiers, users
from ledgerlake.sources.schemas import SCHEMAS
from ledgerlake.sources.tables import clean_strings

AS_OF = dt.datetime(2024, 2, 15, 12, 0, 0)


def table(spark, name, rows):
    return clean_strings(spark.createDataFrame(rows, SCHEMAS[name]))


def account(i, client, balance, currency="BGN"):
    return (i, client, f"BG{i:06d}", D(balance), currency, None)


def rate(cf, ct, r, when):
    return (cf, ct, D(r), when)


def transfer(seq, src, dst, amount, ts=AS_OF):
    return (seq, ts, src, dst, None if amount is None else D(amount))


def decide(spark, accounts, reqs, rates=()):
    s = ledger.settle(table(spark, "transfer_requests", reqs), table(spark, "accounts", accounts),
                      table(spark, "exchange_rates", list(rates)))
    return {r.seq: (r.accepted, r.error_code) for r in ledger.decisions_view(s).collect()}


def test_funds_follow_earlier_refusals(spark):
    got = decide(spark, [account(1, 1, "100"), account(2, 2, "0")],
                 [transfer(1, 1, 2, "80"), transfer(2, 1, 2, "50"), transfer(3, 1, 2, "20")])
    assert got == {1: (True, None), 2: (False, -20003), 3: (True, None)}


def test_funds_are_checked_before_the_rate(spark):
    got = decide(spark, [account(1, 1, "10"), account(2, 2, "0", "GBP")],
                 [transfer(1, 1, 2, "50"), transfer(2, 1, 2, "5")])
    assert got == {1: (False, -20003), 2: (False, -20004)}


def test_zero_negative_self_and_missing(spark):
    got = decide(spark, [account(1, 1, "0"), account(2, 2, "0")], [
        transfer(1, 1, 2, "0"), transfer(2, 1, 2, "-5"), transfer(3, 1, 1, "5"),
        transfer(4, 9, 2, "1"), transfer(5, 1, 9, "1"), transfer(6, None, 2, "1"),
        transfer(7, 1, 2, None),
    ])
    assert got == {1: (True, None), 2: (True, None), 3: (True, None), 4: (False, -20001),
                   5: (False, -20002), 6: (False, -20001), 7: (False, None)}


def test_credit_enables_a_later_debit_across_accounts(spark):
    # Account 2 can pay only after account 1's transfer to it is accepted.
    got = decide(spark, [account(1, 1, "100"), account(2, 2, "0"), account(3, 3, "0")],
                 [transfer(1, 1, 2, "60"), transfer(2, 2, 3, "50"), transfer(3, 1, 2, "60"),
                  transfer(4, 2, 3, "20")])
    assert got == {1: (True, None), 2: (True, None), 3: (False, -20003), 4: (False, -20003)}


def test_fractions_of_a_cent_round_half_away(spark):
    s = ledger.settle(table(spark, "transfer_requests", [transfer(1, 1, 2, "10.005")]),
                      table(spark, "accounts", [account(1, 1, "20"), account(2, 2, "0", "EUR")]),
                      table(spark, "exchange_rates", [rate("BGN", "EUR", "0.5128", dt.datetime(2024, 1, 1))]))
    (row,) = ledger.decisions_view(s).collect()
    assert row.credited == D("5.13")
    after = {r.account_id: r.balance for r in ledger.balances_after(
        s, table(spark, "accounts", [account(1, 1, "20"), account(2, 2, "0", "EUR")])).collect()}
    assert after == {1: D("9.99"), 2: D("5.13")}


def test_month_shift_keeps_time_and_snaps_month_ends():
    assert shift_months(dt.datetime(2024, 4, 30, 10, 0), -3) == dt.datetime(2024, 1, 31, 10, 0)
    assert shift_months(dt.datetime(2024, 7, 1), -2) == dt.datetime(2024, 5, 1)
    assert shift_months(dt.datetime(2024, 3, 31, 8, 30), -1) == dt.datetime(2024, 2, 29, 8, 30)


def employee(i, first, last, middle=None, start=AS_OF, salary="1000", dept=1):
    return (i, first, last, middle, "addr", "0888", None, "clerk", dept, None, D(salary), start, "active")


def test_tenure_uses_calendar_months(spark):
    rows = [employee(1, "A", "B", start=AS_OF - dt.timedelta(days=1825)),
            employee(2, "C", "D", start=dt.datetime(2019, 2, 15, 23, 0))]
    got = {r.employee_id for r in reports.tenured_employees(table(spark, "employees", rows), AS_OF).collect()}
    assert got == {2}


def test_name_search_is_latin_l_only(spark):
    rows = [employee(1, "Lilia", "X"), employee(2, "Лилия", "Y"), employee(3, "Alan", "Z", None),
            employee(4, "", "Q", "Pal")]
    got = {r.employee_id for r in reports.employees_name_contains(table(spark, "employees", rows)).collect()}
    assert got == {1, 3, 4}


def test_mean_salary_rounds_once(spark):
    rows = [employee(i, "A", "B", salary="0.01") for i in range(10_000)]
    rows += [employee(10_000 + i, "A", "B", salary="0.00") for i in range(10_001)]
    deps = table(spark, "departments", [(1, "Sales")])
    (r,) = reports.average_salary_by_department(table(spark, "employees", rows), deps).collect()
    assert r.avg_salary == D("0.00")


def test_top_salaries_break_ties_by_id_and_put_null_first(spark):
    rows = [employee(i, "A", "B", salary="100") for i in range(1, 8)]
    rows.append((8, "N", "N", None, "a", "0", None, "p", 1, None, None, AS_OF, None))
    got = [r.employee_id for r in reports.top_salaries_per_department(
        table(spark, "employees", rows), table(spark, "departments", [(1, "Sales")])).collect()]
    assert sorted(got) == [1, 2, 3, 4, 8]


def client(i, status="standard"):
    return (i, "F", "L", None, "addr", "0888", None, status)


def test_tier_rules_differ_on_rounding_future_quotes_and_demotion(spark):
    clients = table(spark, "bank_clients", [client(1), client(2), client(3, "VIP клиент"),
                                            client(4, "VIP клиент")])
    accounts = table(spark, "accounts", [
        account(1, 1, "199999.99", "USD"), account(2, 2, "51100", "EUR"), account(3, 3, "10"),
    ])
    rates = table(spark, "exchange_rates", [
        rate("USD", "BGN", "0.5000", dt.datetime(2024, 1, 1)),
        rate("EUR", "BGN", "1.9500", dt.datetime(2024, 2, 15)),
        rate("EUR", "BGN", "1.9600", dt.datetime(2024, 2, 16)),
    ])
    trig = {r.client_id: r.status for r in tiers.refresh_vip_status(clients, accounts, rates, AS_OF).collect()}
    daily = {r.client_id: r.status for r in tiers.promote_vip_clients(clients, accounts, rates).collect()}
    assert trig == {1: "VIP клиент", 2: "standard", 3: "standard", 4: "VIP клиент"}
    assert daily == {1: "standard", 2: "VIP клиент", 3: "VIP клиент", 4: "VIP клиент"}



def test_first_come_on_two_keys(spark):
    existing = table(spark, "bank_users", [])
    clients = table(spark, "bank_clients", [client(1), client(2)])
    reqs = spark.createDataFrame(
        [(1, AS_OF, 1, "u1", "pw-made-up"), (2, AS_OF, 1, "u2", "pw-made-up"), (3, AS_OF, 2, "u2", "pw-made-up")],
        "seq long, ts timestamp_ntz, client_id long, username string, password string")
    res = users.create_users(existing, clients, reqs)
    assert {(r.client_id, r.username) for r in res.result.collect()} == {(1, "u1"), (2, "u2")}
    assert {r.seq: r.error_code for r in res.rejects.collect()} == {2: -20023}


def test_null_or_empty_password_never_logs_in(spark):
    import hashlib

    stored = spark.createDataFrame(
        [(1, 1, "ann", hashlib.sha256(b"").digest(), None, None)], SCHEMAS["bank_users"])
    attempts = spark.createDataFrame(
        [(1, AS_OF, "ann", None), (2, AS_OF, "ann", ""), (3, AS_OF, "bob", "x")],
        "seq long, ts timestamp_ntz, username string, password string")
    got = {r.seq: (r.success, r.error_code) for r in users.verify_logins(stored, attempts).result.collect()}
    assert got == {1: (False, -20020), 2: (False, -20020), 3: (False, -20021)}


def test_archive_cutoff_is_strict_and_keeps_never_logged_in(spark):
    as_of = dt.datetime(2024, 4, 30, 10, 0)
    stored = spark.createDataFrame([
        (1, 1, "a", b"x" * 32, dt.datetime(2024, 1, 31, 10, 0), None),
        (2, 2, "b", b"x" * 32, dt.datetime(2024, 1, 31, 9, 59), None),
        (3, 3, "c", b"x" * 32, None, None),
    ], SCHEMAS["bank_users"])
    res = users.archive_inactive_users(stored, as_of)
    assert {r.user_id for r in res.archived.collect()} == {2}
    assert {r.user_id for r in res.users.collect()} == {1, 3}


def test_copies_of_a_request_settle_once(spark):
    requests = [transfer(1, 1, 2, "60"), transfer(2, 2, 1, "5"), transfer(3, 1, 2, "45"), transfer(4, None, 2, "1")]
    s = ledger.settle(table(spark, "transfer_requests", requests * 3),
                      table(spark, "accounts", [account(1, 1, "100"), account(2, 2, "0")]), table(spark, "exchange_rates", []))
    decided = sorted((r.seq, r.accepted, r.error_code) for r in ledger.decisions_view(s).collect())
    assert decided == [(1, True, None), (2, True, None), (3, True, None), (4, False, -20001)]


def test_requests_meet_their_account_in_place(spark, capsys):
    """Requests travel to their target and to their source; after that only credits do."""
    requests = table(spark, "transfer_requests", [transfer(1, 1, 2, "60")])
    accounts, rates = table(spark, "accounts", [account(1, 1, "100"), account(2, 2, "0")]), table(spark, "exchange_rates", [])
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        capsys.readouterr()
        ledger.legs_of(ledger.classify(requests, accounts, rates, [], []), [], []).explain()
    finally:
        spark.conf.set(limit, before)
    plan = capsys.readouterr().out.splitlines()
    assert not any("Exchange" in line for line in plan[:next(i for i, line in enumerate(plan) if "Union" in line)])
