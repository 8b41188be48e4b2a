import pytest

from ledgerlake.operators.replay import replay_change_batch
from ledgerlake.plans.batch import BATCH_TABLES
from ledgerlake.plans.common import distinct_requests, load
from tests import models
from tests.conftest import sf_dir
from tests.sql_check import normalized


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mixed_batch_equals_one_by_one(spark, scale):
    d = sf_dir(scale)
    tables = dict(zip(BATCH_TABLES, load(spark, d, *BATCH_TABLES)))
    (cr,) = load(spark, d, "change_requests")
    res = replay_change_batch(tables, distinct_requests(cr))
    want, rejects = models.replay_change_batch(d)
    for name, key in [("accounts", "account_id"), ("bank_clients", "client_id"), ("bank_users", "user_id")]:
        got = {r[key]: r.asDict() for r in res.tables[name].collect()}
        assert got == want[name], name
    got_rates = normalized([tuple(r.asDict()[c] for c in ("currency_from", "currency_to", "rate", "effective_date"))
                            for r in res.tables["exchange_rates"].collect()])
    want_rates = normalized([(q["currency_from"], q["currency_to"], q["rate"], q["effective_date"])
                             for q in want["exchange_rates"]])
    assert got_rates == want_rates
    stored_moves = load(spark, d, "employee_department_movements")[0].count()
    log = res.tables["employee_department_movements"].orderBy("movement_id").collect()[stored_moves:]
    assert normalized([tuple(r) for r in log]) == normalized(want["moves"])
    assert {r.seq: r.error_code for r in res.rejects.collect()} == rejects
