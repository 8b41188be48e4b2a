"""Exact document dedup by deterministic block naming.

A text is cut into blocks of fixed size. The distinct blocks are sorted, by hash
and then by content, and each takes its place in that order as an integer name; then adjacent names are
paired and the distinct pairs named in the same way, until one name is left
for each text. Two texts share that name exactly when they are equal, so no
hash collision can merge different texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.staging import documents, with_row
from ledgerlake.sources.tables import materialize

BLOCK_BYTES = 16_384
SALTS = 32  # tasks that share the copies of one text


def sorted_names(values: DataFrame, *cols: str) -> DataFrame:
    """One row per distinct value of ``cols`` with its integer ``name``, in sort order.

    Spark samples the sort keys on the driver to cut them into ranges; hashes
    stay small there, whatever the length of the values.
    """
    return (
        values.select(*cols).distinct()
        .withColumn("hash", F.xxhash64(*cols))
        .repartitionByRange("hash").sortWithinPartitions("hash", *cols).drop("hash")
        .withColumn("name", F.monotonically_increasing_id())
    )


def text_names(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(row, name) for ``texts`` (row, body binary): equal names mean equal bodies."""
    last = F.floor((F.greatest(F.length("body"), F.lit(1)) - 1) / block_bytes).cast("int")
    blocks = materialize(
        texts.select("row", F.posexplode(F.transform(
            F.sequence(F.lit(0), last),
            lambda i: F.substring("body", i * block_bytes + 1, F.lit(block_bytes)),
        )).alias("pos", "block")),
        "blocks",
    )
    width = (blocks.agg(F.max("pos")).first()[0] or 0) + 1
    units = materialize(
        blocks.join(sorted_names(blocks, "block"), "block").select("row", "pos", "name"), "names"
    )
    while width > 1:
        even = F.col("pos") % 2 == 0
        pairs = units.groupBy("row", F.floor(F.col("pos") / 2).alias("pos")).agg(
            F.max(F.when(even, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right"),
        )
        units = materialize(
            pairs.join(sorted_names(pairs, "left", "right"), ["left", "right"])
            .select("row", "pos", "name"),
            "names",
        )
        width = (width + 1) // 2
    return units.select("row", "name")


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Which row of each set of equal texts stays: the one with the largest doc_id.

    Returns a row per row of ``docs``: row, doc_id, keep_id, group_size, kept,
    text_sha256. A null text equals an empty one. A null doc_id counts as the
    smallest; of rows that also share the largest doc_id exactly one stays.

    Only texts that agree in length and in the fingerprint of their first
    block with another text can have a copy, so only those are cut and named.
    """
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = with_row(docs.select("doc_id", body.alias("body")))
    marked = texts.select(
        "row", "doc_id", "body", F.length("body").alias("n_bytes"),
        F.xxhash64(F.substring("body", F.lit(1), F.lit(block_bytes))).alias("head"),
    )
    shared = marked.groupBy("n_bytes", "head").count().where("count > 1").drop("count")
    alike = marked.join(shared.hint("shuffle_hash"), ["n_bytes", "head"], "left_semi")
    named = text_names(alike.select("row", "body"), block_bytes)
    every = texts.select("row", "doc_id", F.sha2("body", 256).alias("text_sha256"))
    rows = materialize(every.join(named, "row", "left"), "named")
    groups = rows.where("name is not null").groupBy("name").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("size")
    )
    salted = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    copies = rows.where("name is not null").withColumn("salt", F.pmod("row", F.lit(SALTS)).cast("int")).join(salted, ["name", "salt"])
    others = rows.where("name is null").withColumns({"keep": F.lit(None).cast(groups.schema["keep"].dataType), "size": F.lit(1).cast("long")})
    alone = F.col("keep").isNull()
    return copies.drop("salt").unionByName(others).select(
        "row", "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("keep.row") == F.col("row"))).alias("kept"),
        "text_sha256",
    )


def find_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group."""
    return exact_duplicates(documents(spark, tables_dir)).drop("row")
