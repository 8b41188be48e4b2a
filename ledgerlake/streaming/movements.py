"""Department-movement log rows from a stream of reassignment requests.

Each employee's current department (and the last seq applied to it) is kept
as Spark state by ``applyInPandasWithState``, so a move in a later
micro-batch starts from where the previous one left the employee, and a
redelivered seq adds nothing. Movement ids are given per micro-batch,
continuing the log's high-water mark.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerlake.functions.calendar import cut_to_seconds
from ledgerlake.operators.changes import first_failure
from ledgerlake.operators.fx import bounded_broadcast
from ledgerlake.operators.ids import assign_ids, high_water_mark
from ledgerlake.sources.schemas import SCHEMAS
from ledgerlake.sources.tables import output_dir, typed_scan
from ledgerlake.streaming.common import (
    batch_path, last_progress, read_batches, read_feed, run_to_end, write_progress,
)

OUT_SCHEMA = (
    "seq long, employee_id long, old_department_id long, new_department_id long, "
    "movement_date timestamp_ntz, reason string"
)
STATE_SCHEMA = "department_id long, last_seq long"
LOG_COLUMNS = [f.name for f in SCHEMAS["employee_department_movements"].fields]


def carry_department(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply one employee's moves in seq order from its current department."""
    pdf = pd.concat(list(batches)).sort_values("seq")
    current, last_seq = state.get if state.exists else (pdf["stored"].iloc[0], None)
    current = None if pd.isna(current) else int(current)
    out = []
    for row in pdf.itertuples(index=False):
        if last_seq is not None and row.seq <= last_seq:
            continue
        last_seq = int(row.seq)
        if row.reason is not None and not pd.isna(row.reason):
            out.append((row.seq, row.employee_id, None, None, row.movement_date, row.reason))
            continue
        out.append((row.seq, row.employee_id, current, int(row.department_id), row.movement_date, None))
        current = int(row.department_id)
    state.update((current, last_seq))
    yield pd.DataFrame(out, columns=["seq", "employee_id", "old_department_id", "new_department_id",
                                     "movement_date", "reason"])


def stream_department_movements(spark: SparkSession, tables_dir: str, feed_dir: str | None = None,
                                out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream move_employee requests into movement log rows; returns all rows so far."""
    root = output_dir(spark, out_dir, "stream_department_movements")
    employees = typed_scan(spark, tables_dir, "employees").select(
        F.col("employee_id").alias("_eid"), F.col("department_id").alias("stored")
    )
    deps = bounded_broadcast(typed_scan(spark, tables_dir, "departments").select(
        F.col("department_id").alias("_dep")).distinct())
    stored_hw = high_water_mark(typed_scan(spark, tables_dir, "employee_department_movements"), "movement_id")

    feed = read_feed(spark, feed_dir or tables_dir, "change_requests", max_files)
    moves = feed.where(F.col("kind") == "move_employee").select("seq", "ts", "employee_id", "department_id")
    moves = moves.join(employees, moves["employee_id"] == employees["_eid"], "left")
    moves = moves.join(deps, moves["department_id"] == deps["_dep"], "left")
    moves = moves.select(
        "seq", "employee_id", "department_id", "stored",
        cut_to_seconds(F.col("ts")).alias("movement_date"),
        first_failure([
            (F.col("employee_id").isNull(), "employee is missing"),
            (F.col("_eid").isNull(), "employee does not exist"),
            (F.col("department_id").isNull(), "department is missing"),
            (F.col("_dep").isNull(), "department does not exist"),
        ]).alias("reason"),
    )
    carried = moves.groupBy("employee_id").applyInPandasWithState(
        carry_department, OUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        prev = last_progress(spark, root, batch_id)
        hw = stored_hw if prev is None else prev.movement_high_water
        batch = batch.dropDuplicates(["seq"])
        rows = assign_ids(batch.where(F.col("reason").isNull()), "seq", hw, "movement_id").select(*LOG_COLUMNS)
        rows.write.mode("overwrite").parquet(batch_path(root, "log", batch_id))
        batch.where(F.col("reason").isNotNull()).select(
            "seq", F.lit(None).cast("int").alias("error_code"), "reason"
        ).write.mode("overwrite").parquet(batch_path(root, "rejects", batch_id))
        written = spark.read.parquet(batch_path(root, "log", batch_id))
        write_progress(spark, root, batch_id, batch=batch_id,
                       movement_high_water=max(hw, high_water_mark(written, "movement_id")))

    run_to_end(carried.writeStream.outputMode("append").foreachBatch(write), f"{root}/_checkpoint")
    schema = ", ".join(f"{c} {t}" for c, t in [
        ("movement_id", "long"), ("employee_id", "long"), ("old_department_id", "long"),
        ("new_department_id", "long"), ("movement_date", "timestamp_ntz"),
    ])
    return read_batches(spark, root, "log", schema).select(*LOG_COLUMNS)
