"""Password guessing: unbroken runs of failed logins, and where the money went after one succeeded.

A run is known by how many successes its username had before it. That number is
a running sum taken in blocks of the order, so the attempts on one attacked
username spread over many tasks, and each run is then a plain grouped count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.fx import MAX_BROADCAST_ROWS, bounded_broadcast
from ledgerlake.operators.ledger import Settlement
from ledgerlake.operators.prefix import sums_before
from ledgerlake.operators.users import password_matches
from ledgerlake.sources.tables import materialize


def judged_attempts(users: DataFrame, attempts: DataFrame) -> DataFrame:
    """Attempts with a username, without their password: seq, ts, username, user_id, client_id, success and
    ``wins``, the successes of that username before it."""
    known = users.select(F.col("username").alias("_name"), "user_id", "client_id", "hashed_password")
    named = attempts.where("username is not null").join(known, F.col("username") == F.col("_name"), "left")
    success = F.col("user_id").isNotNull() & password_matches(F.col("password"), F.col("hashed_password"))
    judged = materialize(named.select("seq", "ts", "username", "user_id", "client_id", success.alias("success")), "attempts")
    return sums_before(judged, "username", "seq", {"wins": F.col("success").cast("long")})


def _runs(judged: DataFrame, min_failures: int) -> DataFrame:
    return judged.where(~F.col("success")).groupBy("username", "wins").agg(
        F.max("user_id").alias("user_id"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.count("*").alias("failures"), F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
    ).where(F.col("failures") >= min_failures)


def failed_login_runs(users: DataFrame, attempts: DataFrame, min_failures: int = 5) -> DataFrame:
    """Every longest unbroken series of at least ``min_failures`` failed logins of one username."""
    return _runs(judged_attempts(users, attempts), min_failures).drop("wins")


def takeovers(users: DataFrame, attempts: DataFrame, min_failures: int = 5) -> DataFrame:
    """client_id and ``exposed_at``, the first successful login right after a run of failures."""
    judged = materialize(judged_attempts(users, attempts), "attempts")
    runs = _runs(judged, min_failures).select("username", "wins")
    taken = judged.where("success").join(runs, ["username", "wins"], "left_semi")
    return taken.groupBy("client_id").agg(F.min("ts").alias("exposed_at"))


def trace_stolen_funds(exposed: DataFrame, accounts: DataFrame, settlement: Settlement) -> DataFrame:
    """Accounts that stolen money may have reached, since which transfer and how much.

    ``exposed`` (client_id, exposed_at) names the owners of accounts taken over.
    A pass follows the money one transfer further, from those accounts only that
    it reached, or reached earlier, in the pass before.
    """
    moves = materialize(settlement.decisions.where("accepted and amt > 0 and from_account_id != to_account_id").select(
        "seq", "ts", F.col("from_account_id").alias("source"), F.col("to_account_id").alias("target"), "credit"
    ), "moves")
    opened = materialize(accounts.join(exposed, "client_id").select(F.col("account_id").alias("source"), "exposed_at"), "opened")
    taken = moves.join(bounded_broadcast(opened), "source").where("ts >= exposed_at")
    first = materialize(taken.groupBy("target").agg(F.min("seq").alias("first_seq")), "reached")
    new = first
    while found := new.count():
        since = new.select(F.col("target").alias("source"), F.col("first_seq").alias("_since"))
        if found <= MAX_BROADCAST_ROWS:
            since = F.broadcast(since)  # or every pass would shuffle all transfers
        further = moves.join(since, "source").where("seq > _since").groupBy("target").agg(F.min("seq").alias("_seq"))
        known = further.join(first, "target", "left").where("first_seq is null or _seq < first_seq")
        new = materialize(known.select("target", F.col("_seq").alias("first_seq")), "reached")
        first = materialize(first.unionByName(new).groupBy("target").agg(F.min("first_seq").alias("first_seq")), "reached")
    reached = first.select(F.col("target").alias("source"), F.col("first_seq").alias("_since"))
    tainted = opened.unionByName(reached, allowMissingColumns=True).groupBy("source").agg(
        F.min("exposed_at").alias("exposed_at"), F.min("_since").alias("_since")
    )
    stolen = moves.join(bounded_broadcast(tainted), "source").where("ts >= exposed_at or seq > _since")
    return stolen.groupBy(F.col("target").alias("account_id")).agg(
        F.min("seq").alias("first_seq"), F.count("*").alias("transfers"),
        (F.sum("credit").cast("decimal(38,0)") / 100).cast("decimal(25,2)").alias("received"),
    )
