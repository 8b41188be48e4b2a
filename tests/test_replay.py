import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.replay import replay_accounts, static_timeline
from ledgerlake.plans.common import distinct_requests, load
from tests import models
from tests.conftest import sf_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_account_replay_equals_one_by_one(spark, scale):
    d = sf_dir(scale)
    accounts, clients, tx, cr = load(spark, d, "accounts", "bank_clients", "account_transactions", "change_requests")
    reqs = distinct_requests(cr.where(F.col("kind").isin("add_account", "update_account", "delete_account")))
    res = replay_accounts(accounts, static_timeline(clients, "client_id"), tx, reqs)
    expected, rejects = models.replay_account_changes(d)
    got = {r.account_id: r.asDict() for r in res.table.collect()}
    assert got.keys() == expected.keys()
    for k, row in expected.items():
        assert got[k] == row, (k, got[k], row)
    assert {r.seq: r.error_code for r in res.rejects.collect()} == rejects
