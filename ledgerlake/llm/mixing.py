"""Mix sources to target weights by pivotal dependent rounding.

A source whose target is 1.3 times its size needs every document once and 0.3
of it on average once more. Pivotal rounding settles these fractions: two
documents meet, one takes mass from the other at random until one of them is
settled at 0 or 1, and the unsettled one meets the next. The sum of the
fractions never changes, so a source's mix keeps to its target. Documents of
like size meet first, which holds the words to the target as well. Each block
of documents leaves one unsettled document, and these meet again in blocks
until one per source is left: a reduction tree over the whole table.

A text that holds a good part of its source's words has no document of like
size to meet. Such texts, a bounded number per source, are settled first,
largest first, each against all the rest of its source: what it takes above or
below its share changes the fractions of the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.staging import WORD, documents, with_row
from ledgerlake.operators.ids import with_positions
from ledgerlake.sources.tables import materialize

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCK = 128
HEAVY = 256  # a text is heavy above this part of its source, so a source has fewer heavy texts than this
SEED = 17


def source_targets(sizes: DataFrame, weights=WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Share the words of all sources by weight, none above ``most`` times its size.

    ``sizes`` has (source, source_size). Sources in code-point order, null
    last, take the weights in turn. What a full source can't take goes to the
    others by weight, until none is above its limit.
    """
    placed = with_positions(sizes, F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.col("position") % len(weights) + 1).cast("int")
    )
    shares = materialize(placed.select("source", "source_size", weight.alias("weight")), "shares")
    limit = most * F.col("source_size")
    total = shares.agg(F.sum("source_size")).first()[0] or 0
    level, full_before = 0.0, -1
    while True:
        full = F.col("weight") * level > limit
        n_full, held, free = shares.agg(
            F.count_if(full), F.sum(F.when(full, limit).otherwise(0.0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))),
        ).first()
        if n_full == full_before or not free:
            break
        level, full_before = (total - held) / free, n_full
    return shares.withColumn("target", F.least(F.col("weight") * level, limit.cast("double")))


def _chance(*cols: Column) -> Column:
    """A number in [0, 1) that depends on ``cols`` alone, so reruns agree."""
    return F.pmod(F.xxhash64(F.lit(SEED), *cols), F.lit(1 << 52)) / float(1 << 52)


def _meet(state: Column, unit: Column) -> Column:
    held, other = state["open"], unit
    both = held["part"] + other["part"]
    chance = _chance(held["row"], other["row"])
    # below 1 the winner takes all mass and the loser is settled at 0;
    # otherwise the winner is settled at 1 and the loser keeps the rest
    first = F.when(both < 1, chance * both < held["part"]).otherwise(
        chance * (2 - both) >= 1 - other["part"]
    )
    rest = F.when(both < 1, both).otherwise(both - 1)
    kept, settled = F.when(first, held).otherwise(other), F.when(first, other).otherwise(held)
    return F.struct(
        kept.withField("part", rest).alias("open"),
        F.concat(state["done"], F.array(
            F.struct(settled["row"].alias("row"), (both >= 1).cast("int").alias("extra"))
        )).alias("done"),
    )


def pivotal_rounding(units: DataFrame, block: int = BLOCK) -> DataFrame:
    """Settle each fraction at 0 or 1: (row, extra) for ``units`` (row, source, size, part)."""
    settled = None
    likeness = F.floor(2 * F.log2("size")).cast("int")
    while True:
        units = units.withColumn("likeness", likeness)
        groups = units.groupBy("source", "likeness").agg(F.ceil(F.count("*") / block).alias("slots"))
        dealt = units.join(
            groups.withColumnsRenamed({"source": "of", "likeness": "like"}),
            F.col("source").eqNullSafe(F.col("of")) & (F.col("likeness") == F.col("like")),
        ).withColumn("slot", F.pmod(F.xxhash64(F.lit(SEED), "row"), "slots"))
        queue = F.array_sort(F.collect_list(F.struct("size", "row", "part")))
        start = F.element_at("queue", 1)
        nothing = F.array().cast("array<struct<row:bigint,extra:int>>")
        folded = materialize(
            dealt.groupBy("source", "likeness", "slot").agg(queue.alias("queue")).select(
                "source",
                F.aggregate(
                    F.slice("queue", 2, F.greatest(F.size("queue") - 1, F.lit(0))),
                    F.struct(start.alias("open"), nothing.alias("done")), _meet,
                ).alias("end"),
            ),
            "rounding",
        )
        done = folded.select(F.inline("end.done"))
        settled = done if settled is None else settled.unionByName(done)
        units = folded.select("source", "end.open.*")
        most = units.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        if most <= 1:
            last = units.select("row", (_chance(F.col("row")) < F.col("part")).cast("int").alias("extra"))
            return settled.unionByName(last)
        likeness = F.lit(0)


def _settle_next(most: float):
    """Settle one heavy text at the number of copies below or above its share."""
    def settle(state: Column, text: Column) -> Column:
        rest = state["size"] - text["size"]
        share = F.greatest(F.lit(0.0), F.least(state["words"] / state["size"], F.lit(float(most))))
        below = F.floor(share).cast("int")
        above = F.least(below + 1, F.lit(int(most)))

        def missed(copies: Column) -> Column:  # words that the rest can't make up for
            left = state["words"] - copies * text["size"]
            return F.greatest(-left, left - most * rest, F.lit(0.0))

        gap = missed(above) - missed(below)
        up = F.when(gap == 0, text["chance"] < share - below).otherwise(gap < 0)
        copies = F.when(up, above).otherwise(below)
        return F.struct(
            (state["words"] - copies * text["size"]).alias("words"), rest.alias("size"),
            F.concat(state["done"], F.array(F.struct(text["row"].alias("row"), copies.alias("copies")))).alias("done"),
        )
    return settle


def settle_heavy(rows: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """Per source the copies of its heavy texts (done), and the words that the others, ``size`` long, have to give.

    ``rows`` has row, doc_id, content, source, size, source_size and target.
    """
    text = F.struct("size", _chance(F.col("doc_id"), F.col("content")).alias("chance"), "row")
    heavy = F.collect_list(F.when(F.col("size") * HEAVY > F.col("source_size"), text))
    nothing = F.array().cast("array<struct<row:bigint,copies:int>>")
    start = F.struct(F.col("target").alias("words"), F.col("source_size").alias("size"), nothing.alias("done"))
    return rows.groupBy("source", "source_size", "target").agg(F.sort_array(heavy, asc=False).alias("heavy")).select(
        "source", "source_size", "target", F.aggregate("heavy", start, _settle_next(most)).alias("end")
    ).select("source", "source_size", "target", "end.*")


def mix_sources(docs: DataFrame, weights=WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document.

    Returns a row per row of ``docs``: row, doc_id, size (words), source_size,
    target, copies, taken (size times copies). A null text has no words; a
    null source is a source of its own. Documents without words are taken as
    often as their source's whole part says, which adds nothing.
    """
    sized = materialize(
        with_row(docs.select("doc_id", "source", "text")).select(
            "row", "doc_id", "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64("source", "text").alias("content"),
        ),
        "sizes",
    )
    targets = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most
    ).select(F.col("source").alias("of"), "source_size", "target")
    same_source = F.col("source").eqNullSafe(F.col("of"))
    settled = materialize(settle_heavy(sized.join(targets, same_source).drop("of"), most), "settled")
    share = F.greatest(F.lit(0.0), F.least(F.coalesce(F.try_divide("words", "size"), F.lit(0.0)), F.lit(float(most))))
    shares = settled.select(
        F.col("source").alias("of"), "source_size", "target", F.floor(share).alias("whole"), (share - F.floor(share)).alias("part")
    )
    rows = sized.join(shares, same_source).drop("of")
    # draws go by the order of ids and contents, so they don't depend on how the table is stored
    light = rows.where((F.col("size") > 0) & (F.col("part") > 0) & (F.col("size") * HEAVY <= F.col("source_size")))
    open_ = with_positions(light.select("row", "doc_id", "content", "source", "size", "part", "whole"), "doc_id", "content", "row")
    rounded = pivotal_rounding(open_.select(F.col("position").alias("row"), "source", "size", "part"))
    drawn = open_.select("row", "position", "whole").join(rounded.withColumnRenamed("row", "position"), "position")
    known = drawn.select("row", (F.col("whole") + F.col("extra")).cast("int").alias("copies")).unionByName(settled.select(F.inline("done")))
    copies = F.coalesce("copies", "whole")
    return rows.join(known, "row", "left").select(
        "row", "doc_id", "size", "source_size", "target",
        copies.alias("copies"), (F.col("size") * copies).alias("taken"),
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document."""
    return mix_sources(documents(spark, tables_dir)).drop("row")
