import os
import tempfile

import pyarrow.parquet as pq
import pytest

from ledgerlake.plans import transfers, users
from ledgerlake.streaming.logins import stream_last_login
from ledgerlake.streaming.transfers import final_accounts, stream_transfers
from tests.conftest import sf_dir
from tests.sql_check import normalized


def split_feed(src_dir, table, parts):
    """Copy a feed into ``parts`` files in seq order, as files would land."""
    feed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet")).sort_by("seq")
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(feed, f"{table}-{i:03d}.parquet"))
        os.utime(os.path.join(feed, f"{table}-{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))
    return feed


def test_stream_last_login_equals_batch(spark):
    d = sf_dir("sf0.01")
    feed = split_feed(d, "login_attempts", 3)
    got = stream_last_login(spark, d, feed_dir=feed, max_files=1)
    batch = users.ops.verify_logins(*[users.load(spark, d, "bank_users")[0]],
                                    users.distinct_requests(users.load(spark, d, "login_attempts")[0]))
    expected = batch.users.where("last_login IS NOT NULL").join(
        batch.result.where("success").select("user_id").distinct(), "user_id", "left_semi"
    ).select("user_id", "last_login")
    assert normalized([tuple(r) for r in got.collect()]) == normalized([tuple(r) for r in expected.collect()])


def test_stream_transfers_equals_batch_and_resumes(spark):
    d = sf_dir("sf0.001")
    feed = split_feed(d, "transfer_requests", 4)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Stop after the first file, then resume from the checkpoint for the rest.
    only_first = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.link(os.path.join(feed, "transfer_requests-000.parquet"),
            os.path.join(only_first, "transfer_requests-000.parquet"))
    stream_transfers(spark, d, feed_dir=only_first, out_dir=out, max_files=1)
    for name in sorted(os.listdir(feed))[1:]:
        os.link(os.path.join(feed, name), os.path.join(only_first, name))
    got = stream_transfers(spark, d, feed_dir=only_first, out_dir=out, max_files=1)
    expected = transfers.transfer_decisions(spark, d)
    assert normalized([tuple(r) for r in got.collect()]) == normalized([tuple(r) for r in expected.collect()])
    bal = final_accounts(spark, out, d)
    want = transfers.transfer_balances(spark, d)
    assert normalized([tuple(r) for r in bal.collect()]) == normalized([tuple(r) for r in want.collect()])
    log = spark.read.parquet(os.path.join(out, "log")).drop("batch")
    assert normalized([tuple(r) for r in log.collect()]) == normalized(
        [tuple(r) for r in transfers.transfer_log(spark, d).collect()]
    )


def test_stream_vip_status_equals_refresh_on_final_accounts(spark):
    from ledgerlake.operators.replay import replay_accounts, static_timeline
    from ledgerlake.operators.tiers import refresh_vip_status
    from ledgerlake.plans.common import DEFAULT_AS_OF, distinct_requests, load
    from ledgerlake.streaming.tiers import stream_vip_status

    d = sf_dir("sf0.01")
    feed = split_feed(d, "change_requests", 3)
    got = {r.client_id: r for r in stream_vip_status(spark, d, feed_dir=feed, max_files=1).collect()}
    accounts, clients, tx, cr, rates = load(spark, d, "accounts", "bank_clients", "account_transactions",
                                            "change_requests", "exchange_rates")
    reqs = distinct_requests(cr.where("kind IN ('add_account', 'update_account', 'delete_account')"))
    final = replay_accounts(accounts, static_timeline(clients, "client_id"), tx, reqs).table
    want = {r.client_id: r for r in refresh_vip_status(clients, final, rates, DEFAULT_AS_OF).collect()}
    assert got.keys() == want.keys()
    owners = {r.client_id for r in final.select("client_id").collect()}
    for cid, w in want.items():
        g = got[cid]
        assert g.total_balance_bgn == w.total_balance_bgn, cid
        if cid in owners:
            assert g.status == w.status, cid


def test_stream_change_requests_equals_one_batch(spark):
    from ledgerlake.plans.batch import apply_change_requests
    from ledgerlake.streaming.changes import final_table, stream_change_requests

    d = sf_dir("sf0.01")
    feed = split_feed(d, "change_requests", 3)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = stream_change_requests(spark, d, feed_dir=feed, out_dir=out, max_files=1)
    batch_out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    want = apply_change_requests(spark, d, out_dir=batch_out)
    assert normalized([tuple(r) for r in got.collect()]) == normalized([tuple(r) for r in want.collect()])
    for name in ("accounts", "bank_clients", "bank_users", "exchange_rates"):
        a = final_table(spark, out, name).drop("batch")
        b = spark.read.parquet(os.path.join(batch_out, f"{name}.parquet"))
        assert normalized([tuple(r) for r in a.collect()]) == normalized([tuple(r) for r in b.collect()]), name
