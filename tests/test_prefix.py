from pyspark.sql import functions as F

from ledgerlake.operators.ids import assign_ids
from ledgerlake.operators.prefix import BUSY_SHARE, block_of, busy_keys, sums_before


def test_sums_before_equals_plain_running_sum_with_a_hot_key(spark):
    # One key holds most rows, as a busy account would.
    rows = [(0 if i % 4 else i % 7, i * 3 + 1, (i * 37) % 11 - 5) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, o long, v long")
    got = {(r.k, r.o): (r.s, r.n) for r in sums_before(
        df, "k", "o", {"s": F.col("v"), "n": F.lit(1)}, num_blocks=7).collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        total = count = 0
        for _, o, v in sorted(r for r in rows if r[0] == key):
            expected[(key, o)] = (total, count)
            total += v
            count += 1
    assert got == expected


def test_rows_are_shuffled_once_and_few_keys_are_cut(spark, capsys):
    rows = spark.range(5000).selectExpr("id % 2500 as k", "id as o").union(spark.range(5000, 9000).selectExpr("7L", "id"))
    assert 7 in busy_keys(rows, "k") and len(busy_keys(rows, "k")) <= 1 / BUSY_SHARE
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        summed = sums_before(rows, "k", "o", {"s": F.lit(1)}, num_blocks=7)
        capsys.readouterr()
        summed.explain()
        # the others deal out the totals of busy keys, by block and then by key
        assert capsys.readouterr().out.count("Exchange hashpartitioning") == 3
        assert summed.where("k = 7").agg(F.max("s")).first()[0] == 4001
    finally:
        spark.conf.set(limit, before)


def test_block_of_with_thousands_of_blocks(spark):
    bounds = list(range(10, 40_010, 10))
    got = spark.range(0, 41_000, 7).select("id", block_of("id", bounds).alias("b")).collect()
    assert all(r.b == min(r.id // 10, len(bounds)) for r in got)


def test_ids_are_ranks_with_many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1000")
    try:
        rows = spark.range(0, 30_000, 3).select((F.col("id") * 7919 % 1_000_003).alias("seq"))
        got = [(r.seq, r.new_id) for r in assign_ids(rows, "seq", 100, "new_id").collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(got) == [(s, 101 + i) for i, s in enumerate(sorted(s for s, _ in got))]
