"""A ferry company's accounts over one afternoon, each step feeding the next.

Every name, number and value here is made up for the test.
"""

import datetime as dt
from decimal import Decimal as D

from ledgerlake.operators import changes, ledger, tiers
from ledgerlake.sources.schemas import ERR_FUNDS, SCHEMAS
from ledgerlake.sources.tables import clean_strings

NOON = dt.datetime(2024, 5, 7, 12, 0, 0)
REQUEST_COLUMNS = [f.name for f in SCHEMAS["change_requests"].fields]


def table(spark, name, rows):
    return clean_strings(spark.createDataFrame(rows, SCHEMAS[name]))


def request(spark, seq, kind, **values):
    row = dict.fromkeys(REQUEST_COLUMNS) | values | {"seq": seq, "ts": NOON, "kind": kind}
    return clean_strings(spark.createDataFrame([tuple(row[c] for c in REQUEST_COLUMNS)], SCHEMAS["change_requests"]))


def balances(accounts):
    return {r.account_id: r.balance for r in accounts.collect()}


def tier_of(clients, accounts, rates, hour):
    rows = tiers.refresh_vip_status(clients, accounts, rates, NOON + dt.timedelta(hours=hour)).collect()
    return {r.client_id: r.status for r in rows}


def test_an_afternoon_of_transfers_and_rates(spark):
    clients = table(spark, "bank_clients", [
        (11, "Лина", "Рей", None, "кей 4", "0700", None, "standard"), (12, "Оскар", "Дюн", None, "кей 9", "0701", None, "standard"),
    ])
    accounts = table(spark, "accounts", [(21, 11, "F-21", D("640"), "BGN", None), (22, 12, "F-22", D("99000"), "BGN", None)])
    rates = table(spark, "exchange_rates", [("USD", "BGN", D("1.7500"), NOON)])

    accounts = changes.add_accounts(accounts, clients, request(
        spark, 1, "add_account", client_id=11, account_number="F-23", balance=D("300"), currency="USD")).table
    assert balances(accounts)[23] == D("300.00")

    # The second transfer needs the money of the first, the third finds nothing left.
    batch = table(spark, "transfer_requests", [
        (5, NOON, 22, 21, D("360")), (6, NOON, 21, 22, D("1000")), (7, NOON, 21, 22, D("0.01")), (8, NOON, 23, 21, D("100")),
    ])
    settled = ledger.settle(batch, accounts, rates)
    decided = {r.seq: r.error_code for r in ledger.decisions_view(settled).collect()}
    assert decided == {5: None, 6: None, 7: ERR_FUNDS, 8: None}
    accounts = ledger.balances_after(settled, accounts)
    assert balances(accounts) == {21: D("175.00"), 22: D("99640.00"), 23: D("200.00")}
    assert tier_of(clients, accounts, rates, 0)[12] == "standard"

    # 210 USD more lift the second client over the limit until the dollar falls.
    accounts = changes.add_accounts(accounts, clients, request(
        spark, 9, "add_account", client_id=12, account_number="F-24", balance=D("210"), currency="USD")).table
    assert tier_of(clients, accounts, rates, 0) == {11: "standard", 12: "VIP клиент"}
    rates = changes.upsert_exchange_rates(rates, request(
        spark, 10, "upsert_rate", currency_from="USD", currency_to="BGN", rate=D("1.70"),
        effective_date=NOON + dt.timedelta(hours=2))).table
    assert tier_of(clients, accounts, rates, 1)[12] == "VIP клиент"
    assert tier_of(clients, accounts, rates, 3)[12] == "standard"
