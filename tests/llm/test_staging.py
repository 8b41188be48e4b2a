from pyspark.sql import functions as F

from ledgerlake.llm.mixing import mix_sources
from ledgerlake.llm.staging import with_row
from ledgerlake.sources.tables import materialize
from tests.llm.rows import ODD, documents

SPLIT = "spark.sql.files.maxPartitionBytes"


def test_keys_do_not_depend_on_how_files_are_split(spark):
    docs = materialize(spark.range(0, 40_000, 1, 3).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text")))
    before, found = spark.conf.get(SPLIT), []
    try:
        for size in ("128m", "300k"):
            spark.conf.set(SPLIT, size)
            found.append({r.id: r.row for r in with_row(docs.select("id")).collect()})
    finally:
        spark.conf.set(SPLIT, before)
    assert len(set(found[0].values())) == 40_000 and found[0] == found[1]


def test_repeated_and_missing_ids_have_their_own_keys(spark):
    rows = with_row(documents(spark), "key").collect()
    assert len({r.key for r in rows}) == len(ODD) and "row" in rows[0]


def test_the_mix_does_not_depend_on_how_the_table_is_stored(spark):
    rows = spark.createDataFrame(
        [(i // 2, "w " * (1 + i * i % 97), f"s{i % 3}") for i in range(900)], "doc_id long, text string, source string"
    )
    mixes = [
        sorted((r.doc_id, r.size, r.copies) for r in mix_sources(materialize(rows.repartition(n))).collect()) for n in (2, 5)
    ]
    assert mixes[0] == mixes[1]
