"""Running sums per key that do not put a busy key into one task.

A window partitioned by the key sends every row of that key to one task. Here
the order column is cut into blocks at approximate quantiles (one small
sampling job), so each (key, block) holds a bounded share of a busy key. The
sums are computed within (key, block), and each block adds the exclusive total
of the key's earlier blocks. Only some keys are cut, among them all with a notable
share of the rows, so the table of totals is small, and the rows are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BUSY_SHARE = 0.001
BLOCK = "_blk"


def block_bounds(df: DataFrame, order_col: str, num_blocks: int) -> list:
    """Approximate quantiles of ``order_col`` cutting it into ``num_blocks``."""
    if num_blocks <= 1:
        return []
    probs = [i / num_blocks for i in range(1, num_blocks)]
    return sorted(set(df.approxQuantile(order_col, probs, 1.0 / (4 * num_blocks))))


def block_of(order_col: str, bounds: list) -> Column:
    """Number of bounds at or below ``order_col``: its block index.

    The bounds are searched by halves in a constant array, so the expression is
    as short for thousands of blocks as for a few.
    """
    if not bounds:
        return F.lit(0)
    table = F.array(*[F.lit(b) for b in bounds])
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(table, at + step - 1) <= F.col(order_col), at + step).otherwise(at)
    )


def busy_keys(df: DataFrame, *keys: str) -> list:
    """All values that hold more than ``BUSY_SHARE`` of the rows in one of the columns ``keys``, and some others.

    The search takes one pass without a shuffle and finds at most 1 / ``BUSY_SHARE`` values a column.
    """
    found = df.freqItems(list(keys), BUSY_SHARE).first()
    return sorted({v for values in found for v in values or [] if v is not None})


def confirmed_busy(df: DataFrame, found: list, share: float, *keys: str) -> list:
    """Those of the values ``found`` that hold more than ``share`` of the rows in one of the columns ``keys``."""
    counts = [F.struct(F.lit(k).alias("of"), F.col(k).alias("value")) for k in keys]
    held = df.select(F.explode(F.array(*counts)).alias("key")).where(F.col("key.value").isin(found)).groupBy("key").count()
    least = share * df.count()
    return sorted({r["key"]["value"] for r in held.where(F.col("count") > least).collect()})


def with_blocks(df: DataFrame, key: str, order_col: str, bounds: list, busy: list) -> DataFrame:
    """Add each row's block: 0 for all rows of a key that is not in ``busy``."""
    block = F.when(F.col(key).isin(busy), block_of(order_col, bounds)).otherwise(0)
    return df.withColumn(BLOCK, block.cast("int"))


def sums_in_block(df: DataFrame, key: str, order_col: str, values: dict[str, Column]) -> DataFrame:
    """Add, per name in ``values``, its sum over the earlier rows of the same key and block."""
    within = Window.partitionBy(key, BLOCK).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns({k: F.coalesce(F.sum(v.cast("long")).over(within), F.lit(0)) for k, v in values.items()})


def add_earlier_blocks(df: DataFrame, key: str, values: dict[str, Column], busy: list, source: DataFrame | None = None) -> DataFrame:
    """Turn sums within blocks into sums over all earlier rows of the key.

    ``source`` has the columns of ``values`` if ``df`` takes longer to compute.
    """
    if not busy:
        return df
    cut = (df if source is None else source).where(F.col(key).isin(busy))
    totals = cut.groupBy(key, BLOCK).agg(*[F.sum(v.cast("long")).alias(f"_t_{k}") for k, v in values.items()])
    earlier = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, BLOCK, *[F.sum(f"_t_{k}").over(earlier).alias(f"_o_{k}") for k in values])
    d = df.join(F.broadcast(offsets), [key, BLOCK], "left")
    d = d.withColumns({k: F.col(k) + F.coalesce(f"_o_{k}", F.lit(0)) for k in values})
    return d.select(*df.columns)


def sums_before(df: DataFrame, key: str, order_col: str, values: dict[str, Column],
                num_blocks: int | None = None, bounds: list | None = None) -> DataFrame:
    """Add, per name in ``values``, the sum of that expression over the rows
    with the same ``key`` and a smaller ``order_col`` (0 when none).

    ``order_col`` must be unique within a key. ``bounds`` (from
    :func:`block_bounds`) may be shared by calls over the same order column.
    """
    if bounds is None:
        n = num_blocks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        bounds = block_bounds(df, order_col, n)
    busy = busy_keys(df, key)
    d = with_blocks(df, key, order_col, bounds, busy)
    return add_earlier_blocks(sums_in_block(d, key, order_col, values), key, values, busy, d).drop(BLOCK)
