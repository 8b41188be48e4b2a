from ledgerlake.operators import ledger
from ledgerlake.sources.tables import empty_table, typed_scan


def test_a_batch_without_requests_settles(spark, sf001):
    accounts, rates = (typed_scan(spark, sf001, t) for t in ("accounts", "exchange_rates"))
    assert ledger.settle(empty_table(spark, "transfer_requests"), accounts, rates).decisions.count() == 0
