import os

import pytest

from ledgerlake.operators.users import first_on_both_keys
from ledgerlake.plans import users
from ledgerlake.sources.tables import typed_scan
from tests import models
from tests.conftest import sf_dir
from tests.sql_check import assert_matches_sql, normalized

SQL_NAMES = ["verify_logins", "archive_inactive_users", "flag_password_expiry", "daily_maintenance"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SQL_NAMES)
def test_user_job_matches_sql(spark, scale, name):
    d = sf_dir(scale)
    assert_matches_sql(getattr(users, name)(spark, d), d, getattr(users, name.upper() + "_SQL"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_create_users_equals_sequential_replay(spark, scale, out_dir):
    d = sf_dir(scale)
    expected, rejects = models.replay_create_users(d)
    got = users.create_users(spark, d, out_dir)
    assert normalized([tuple(r) for r in got.collect()]) == normalized(expected)
    rj = {r.seq: r.error_code for r in spark.read.parquet(os.path.join(out_dir, "rejects_create_users.parquet")).collect()}
    assert rj == rejects


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_change_passwords_equals_sequential_replay(spark, scale, out_dir):
    d = sf_dir(scale)
    expected, rejects = models.replay_change_passwords(d)
    got = {r.user_id: r.asDict() for r in users.change_passwords(spark, d, out_dir).collect()}
    assert got.keys() == expected.keys()
    for uid, row in expected.items():
        assert got[uid]["hashed_password"] == row["hashed_password"], uid
        assert got[uid]["last_password_change"] == row["last_password_change"], uid
    rj = {r.seq: r.error_code
          for r in spark.read.parquet(os.path.join(out_dir, "rejects_change_passwords.parquet")).collect()}
    assert rj == rejects
    for r in spark.read.parquet(os.path.join(out_dir, "rejects_change_passwords.parquet")).collect():
        assert "pw" not in (r.reason or "")


def test_daily_maintenance_rerun_affects_nothing(spark):
    import tempfile

    d = sf_dir("sf0.001")
    first_out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {r.step: r.rows_affected for r in users.daily_maintenance(spark, d, out_dir=first_out).collect()}
    assert first["archive_inactive_users"] > 0
    second_out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    second = {r.step: r.rows_affected for r in users.daily_maintenance(spark, first_out, out_dir=second_out).collect()}
    assert second == {"archive_inactive_users": 0, "flag_password_expiry": 0, "promote_vip_clients": 0}
    n_users = spark.read.parquet(os.path.join(d, "bank_users.parquet")).count()
    kept = typed_scan(spark, second_out, "bank_users").count()
    archived = typed_scan(spark, second_out, "inactive_users").count()
    assert kept + archived == n_users


def test_a_long_chain_of_user_requests(spark):
    # made up for the test: each request shares its client with the one before and its username with the next
    n = 400
    asked = [(i, i // 2, f"user{(i + 1) // 2}") for i in range(n)] + [(n + i, 0, f"extra{i}") for i in range(300)]
    got = first_on_both_keys(spark.createDataFrame(asked, "seq long, client_id long, username string"), "client_id", "username")
    taken, want = set(), []
    for seq, client, name in asked:
        if client not in taken and name not in taken:
            taken |= {client, name}
            want.append((seq, client, name))
    assert sorted(map(tuple, got.collect())) == want
