"""Dense ids in request order that do not depend on partitioning.

A global ``row_number`` would put every row in one task. Instead the rows are
range-partitioned by the order key, sorted and written once; a row's position
is its place in its partition plus the rows of the partitions before it, for
which one small row per partition is summed. The result is the rank by the
order key whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.operators.prefix import block_bounds, block_of
from ledgerlake.sources.tables import materialize

# monotonically_increasing_id keeps the partition above this many bits
PARTITION_SHIFT = 33


def high_water_mark(table: DataFrame, id_col: str) -> int:
    """Largest stored id, 0 for an empty table (one scalar aggregate)."""
    v = table.agg(F.max(id_col)).first()[0]
    return int(v) if v is not None else 0


def with_positions(df: DataFrame, *order: Column | str, name: str = "position") -> DataFrame:
    """Add each row's 0-based place in the order of ``order`` (unique in ``df``)."""
    placed = materialize(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_at", F.monotonically_increasing_id()),
        "positions",
    ).withColumn("_part", F.shiftright("_at", PARTITION_SHIFT))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_part").count().select(
        "_part",
        (F.coalesce(F.sum("count").over(earlier), F.lit(0))
         - F.shiftleft(F.col("_part"), PARTITION_SHIFT)).alias("_start"),
    )
    return (
        placed.join(F.broadcast(starts), "_part")
        .withColumn(name, F.col("_at") + F.col("_start")).drop("_part", "_at", "_start")
    )


def assign_ids(df: DataFrame, order_col: str, high_water: int, id_col: str) -> DataFrame:
    """Add ``id_col`` = high_water + rank of ``order_col`` (1 for the smallest).

    ``order_col`` must be unique and non-NULL in ``df``.
    """
    placed = with_positions(df, order_col, name="_position")
    return placed.withColumn(id_col, F.lit(high_water + 1) + F.col("_position")).drop("_position")


def number_stored(df: DataFrame, order_col: str, high_water: int, id_col: str) -> DataFrame:
    """:func:`assign_ids` for rows that are stored and cheap to read, by a numeric ``order_col``.

    The rows are read three times, to find blocks of about the same size, to
    count them and to number the rows within; they are shuffled once and not
    written in between.
    """
    # Several blocks a task, as some tasks get more of them than others.
    bounds = block_bounds(df, order_col, 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = df.withColumn("_in", block_of(order_col, bounds))
    earlier = Window.orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_in").count().select("_in", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_in").orderBy(order_col))
    numbered = placed.withColumn(id_col, within).join(F.broadcast(starts), "_in")
    return numbered.withColumn(id_col, F.lit(high_water) + F.col("_start") + F.col(id_col)).drop("_in", "_start")
