"""Latest successful login per user, kept current from a stream of attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.calendar import cut_to_seconds
from ledgerlake.operators.users import password_matches
from ledgerlake.sources.tables import output_dir, typed_scan
from ledgerlake.streaming.common import batch_path, read_batches, read_feed, run_to_end


def stream_last_login(spark: SparkSession, tables_dir: str, feed_dir: str | None = None,
                      out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream login_attempts against the stored hashes; per micro-batch write
    the users whose latest success moved. Returns user_id, last_login over
    everything processed so far. The aggregate is a max, so arrival order,
    late rows and redelivered attempts do not change it."""
    root = output_dir(spark, out_dir, "stream_last_login")
    users = typed_scan(spark, tables_dir, "bank_users").select(
        "user_id", F.col("username").alias("_un"), F.col("hashed_password").alias("_h")
    )
    attempts = read_feed(spark, feed_dir or tables_dir, "login_attempts", max_files)
    ok = attempts.join(users, attempts["username"] == users["_un"], "inner").where(
        password_matches(F.col("password"), F.col("_h"))
    )
    latest = ok.groupBy("user_id").agg(F.max("ts").alias("ts"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("user_id", cut_to_seconds(F.col("ts")).alias("last_login")).write.mode(
            "overwrite"
        ).parquet(batch_path(root, "updates", batch_id))

    run_to_end(latest.writeStream.outputMode("update").foreachBatch(write), f"{root}/_checkpoint")
    updates = read_batches(spark, root, "updates", "user_id long, last_login timestamp_ntz")
    return updates.groupBy("user_id").agg(F.max("last_login").alias("last_login"))
