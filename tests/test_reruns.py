"""Jobs that run twice, on folder tables and through a file system address."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.users import change_passwords
from ledgerlake.plans import quality, tables, tiers, transfers, users
from ledgerlake.sources.schemas import SCHEMAS
from ledgerlake.sources.tables import append_rows, checkpoint_root, stored_paths, table_path, typed_scan, write_table
from ledgerlake.streaming.logins import stream_last_login
from tests.conftest import sf_dir


@pytest.mark.parametrize("job,table", [
    (users.archive_inactive_users, "inactive_users"), (users.flag_password_expiry, "password_notifications"),
    (tables.insert_with_defaults, "bank_clients"),
    (transfers.transfer_log, "account_transactions"),
])
def test_a_second_run_adds_nothing(spark, sf001, out_dir, job, table):
    out = f"file://{out_dir}"
    job(spark, sf001, out_dir=out)
    first = sorted(map(repr, typed_scan(spark, out, table).collect()))
    job(spark, sf001, out_dir=out)
    assert sorted(map(repr, typed_scan(spark, out, table).collect())) == first
    own = spark.read.parquet(table_path(out, table)).count()
    stored = len(first) - own  # the log before is named, not copied
    assert own > 0 and stored == (0 if len(stored_paths(spark, out, table)) == 1 else typed_scan(spark, sf001, table).count())


@pytest.mark.parametrize("job,table,months", [
    (users.archive_inactive_users, "inactive_users", 9), (users.flag_password_expiry, "password_notifications", 9),
])
def test_history_carries_over_to_the_next_folder(spark, sf001, out_dir, job, table, months):
    first, second = f"{out_dir}/1", f"{out_dir}/2"
    old = {tuple(r) for r in job(spark, sf001, out_dir=first).collect()}
    if table == "password_notifications":
        write_table(typed_scan(spark, sf001, "bank_users"), table_path(first, "bank_users"))
    new = {tuple(r) for r in job(spark, first, as_of=datetime(2024, months, 1), out_dir=second).collect()}
    assert old and new and {tuple(r) for r in typed_scan(spark, second, table).collect()} == old | new


def test_an_attempt_that_broke_off_is_completed(spark, out_dir):
    rows = [(i, i, f"user{i}", datetime(2024, 7, 1)) for i in range(1, 9)]
    notices = spark.createDataFrame(rows, SCHEMAS["password_notifications"])
    append_rows(notices.where("notification_id < 4"), f"{out_dir}/none", out_dir, "password_notifications")
    append_rows(notices, f"{out_dir}/none", out_dir, "password_notifications")
    assert sorted(map(tuple, typed_scan(spark, out_dir, "password_notifications").collect())) == rows
    write_table(notices.limit(2), table_path(out_dir, "password_notifications"))
    assert typed_scan(spark, out_dir, "password_notifications").count() == 2


@pytest.mark.parametrize("job,table", [
    (quality.check_not_null, "quarantine_not_null"), (quality.check_unique, "quarantine_unique"),
    (quality.check_foreign_keys, "quarantine_foreign_keys"), (quality.check_domains, "quarantine_domains"),
])
def test_findings_are_written(spark, out_dir, job, table):
    odd = sf_dir("odd")
    found = job(spark, odd, out_dir)
    assert found.count() > 0 and found.exceptAll(spark.read.parquet(table_path(out_dir, table))).count() == 0


@pytest.mark.parametrize("job", [tiers.refresh_vip_status, tiers.promote_vip_clients])
def test_the_next_client_snapshot_is_written(spark, sf001, out_dir, job):
    result = {r.client_id: r.status for r in job(spark, sf001, out_dir=out_dir).collect()}
    assert {r.client_id: r.status for r in typed_scan(spark, out_dir, "bank_clients").collect()} == result


def test_the_nightly_batch_continues_its_own_history(spark, sf001, out_dir):
    first, second = f"file://{out_dir}/1", f"file://{out_dir}/2"
    users.daily_maintenance(spark, sf001, out_dir=first)
    again = {r.step: r.rows_affected for r in users.daily_maintenance(spark, first, out_dir=second).collect()}
    assert set(again.values()) == {0}
    for table in ("inactive_users", "password_notifications"):
        assert typed_scan(spark, first, table).count() == typed_scan(spark, second, table).count() > 0


def test_an_empty_choice_purges_nothing(spark, sf001):
    assert tables.purge_tables(spark, sf001, chosen=[]).count() == 0


def test_settlement_writes_the_next_tables(spark, sf001, out_dir):
    new = transfers.transfer_log(spark, sf001, out_dir=out_dir).count()
    old = typed_scan(spark, sf001, "account_transactions").count()
    assert typed_scan(spark, out_dir, "account_transactions").count() == old + new
    after = transfers.transfer_balances(spark, sf001, out_dir=out_dir)
    assert typed_scan(spark, out_dir, "accounts").exceptAll(after).count() == 0


def test_a_stream_reads_a_folder_of_part_files(spark, sf001, out_dir):
    path = table_path(out_dir, "login_attempts")
    spark.read.parquet(table_path(sf001, "login_attempts")).repartitionByRange(3, "seq").write.parquet(path)
    got = {tuple(r) for r in stream_last_login(spark, sf001, feed_dir=out_dir).collect()}
    assert got and got == {tuple(r) for r in stream_last_login(spark, sf001).collect()}


def test_no_plain_password_reaches_the_disk(spark, sf001):
    users.create_users(spark, sf001).count()
    asked = typed_scan(spark, sf001, "change_requests").where("kind = 'create_user' and length(password) > 5")
    passwords = [r.password.encode() for r in asked.select("password").distinct().collect()]
    root = checkpoint_root(spark).removeprefix("file:")
    written = b"".join(open(os.path.join(d, f), "rb").read() for d, _, fs in os.walk(root) for f in fs)
    assert passwords and not [p for p in passwords if p in written]


def test_a_long_chain_of_password_changes(spark):
    n, now = 400, datetime(2024, 1, 1)
    old = spark.createDataFrame([(1, 1, "ada")], "user_id long, client_id long, username string").select(
        "*", F.unhex(F.sha2(F.lit("p0"), 256)).alias("hashed_password"), F.lit(now).cast("timestamp_ntz").alias("last_login"),
        F.lit(now).cast("timestamp_ntz").alias("last_password_change"))
    blank = dict.fromkeys(f.name for f in SCHEMAS["change_requests"].fields)
    # made up for the test: every call gives the password that the one before it set
    calls = [blank | {"seq": i, "ts": now, "user_id": 1, "password": f"p{i}", "new_password": f"p{i + 1}"} for i in range(n)]
    requests = spark.createDataFrame([tuple(c.values()) for c in calls], SCHEMAS["change_requests"])
    result = change_passwords(old, requests)
    assert result.rejects.count() == 0
    assert result.users.where(F.col("hashed_password") == F.unhex(F.sha2(F.lit(f"p{n}"), 256))).count() == 1
