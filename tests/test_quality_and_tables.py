import os

import duckdb
import pytest

from ledgerlake.plans import quality, tables
from ledgerlake.sources.tables import typed_scan
from tests.conftest import sf_dir
from tests.sql_check import assert_matches_sql

SQL_CASES = [
    (quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    (quality.check_unique, quality.CHECK_UNIQUE_SQL),
    (quality.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    (quality.check_domains, quality.CHECK_DOMAINS_SQL),
    (quality.check_delete_restrict, quality.CHECK_DELETE_RESTRICT_SQL),
    (tables.typed_scan_job, tables.TYPED_SCAN_SQL),
    (tables.insert_with_defaults, tables.INSERT_WITH_DEFAULTS_SQL),
    (tables.insert_returning, tables.INSERT_RETURNING_SQL),
    (tables.assign_ids, tables.ASSIGN_IDS_SQL),
    (tables.purge_tables, tables.PURGE_TABLES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, scale, job, sql):
    d = sf_dir(scale)
    assert_matches_sql(job(spark, d), d, sql)


def test_ids_do_not_depend_on_partitioning(spark, sf01):
    from ledgerlake.operators.ids import assign_ids

    reqs = typed_scan(spark, sf01, "change_requests").select("seq").distinct()
    a = {tuple(r) for r in assign_ids(reqs, "seq", 7, "id").collect()}
    b = {tuple(r) for r in assign_ids(reqs.repartition(13), "seq", 7, "id").collect()}
    assert a == b
    ids = sorted(r[1] for r in a)
    assert ids == list(range(8, 8 + len(ids)))


def test_empty_strings_become_null(spark):
    d = sf_dir("odd")
    df = typed_scan(spark, d, "employees")
    assert df.where("middle_name = ''").count() == 0
    raw = spark.read.parquet(os.path.join(d, "employees.parquet"))
    assert df.count() == raw.count()


def test_purge_refuses_parent_with_kept_children(spark, out_dir):
    d = sf_dir("sf0.001")
    res = {r.table_name: r for r in tables.purge_tables(spark, d, ["departments", "bank_users"], out_dir).collect()}
    assert res["departments"].purged is False
    assert res["departments"].rows_after == res["departments"].rows_before
    assert res["bank_users"].purged is True
    assert spark.read.parquet(os.path.join(out_dir, "bank_users.parquet")).count() == 0
    assert not os.path.exists(os.path.join(out_dir, "departments.parquet"))


def test_insert_appends_without_rewriting(spark, out_dir):
    d = sf_dir("sf0.001")
    typed_scan(spark, d, "bank_clients").write.parquet(os.path.join(out_dir, "bank_clients.parquet"))
    before = set(os.listdir(os.path.join(out_dir, "bank_clients.parquet")))
    result = tables.insert_with_defaults(spark, d, out_dir)
    after = set(os.listdir(os.path.join(out_dir, "bank_clients.parquet")))
    assert before <= after
    written = spark.read.parquet(os.path.join(out_dir, "bank_clients.parquet"))
    assert written.count() == result.count()


def test_ingest_counts_add_up(spark, out_dir):
    d = sf_dir("odd")
    stats = {r.table_name: r for r in tables.ingest_bank_tables(spark, d, out_dir).collect()}
    con = duckdb.connect()
    for t, r in stats.items():
        path = os.path.join(d, f"{t}.parquet")
        n, nd = con.execute(
            f"SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM read_parquet('{path}'))) "
            f"FROM read_parquet('{path}')"
        ).fetchone()
        assert r.rows_read == n
        assert r.rows_repeated == n - nd
        assert r.rows_clean == r.rows_read - r.rows_repeated - r.rows_quarantined
    assert stats["accounts"].rows_quarantined > 0
    assert stats["transfer_requests"].rows_quarantined == 0
    q = spark.read.parquet(os.path.join(out_dir, "quarantine.parquet"))
    assert q.count() == sum(r.rows_quarantined for r in stats.values())
