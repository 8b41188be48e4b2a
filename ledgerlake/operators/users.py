"""Online-banking users: creation, logins, password changes, archiving, expiry.

Passwords are kept only as the 32-byte SHA-256 of their UTF-8 bytes and no
output or reject ever carries a plain password. Order-dependent rules (two
unique keys taken first come first served, a password chain per user) are
replayed in order within the group of requests that can affect each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.functions.calendar import cut_to_seconds, shift_months, to_datetime, ts_lit
from ledgerlake.functions.money import sha256_bytes
from ledgerlake.operators.changes import first_failure, rejects_of
from ledgerlake.operators.groups import connected_groups, links_by_key
from ledgerlake.operators.ids import assign_ids, high_water_mark
from ledgerlake.sources.schemas import (
    ERR_DUPLICATE_USER, ERR_UNKNOWN_USER, ERR_WRONG_OLD_PASSWORD, ERR_WRONG_PASSWORD, SCHEMAS, WIDTHS,
)
from ledgerlake.sources.tables import materialize


USER_COLUMNS = [f.name for f in SCHEMAS["bank_users"].fields]


class UserBatch(NamedTuple):
    users: DataFrame
    result: DataFrame
    rejects: DataFrame


def _users_cols(df: DataFrame) -> DataFrame:
    return df.select(*USER_COLUMNS)


def _first_on_both(candidates: DataFrame, key1: str, key2: str) -> tuple[DataFrame, DataFrame]:
    """The candidates that are the earliest on both keys, and those that share no key with them."""
    earliest = (F.col("seq") == F.min("seq").over(Window.partitionBy(key1))) & (
        F.col("seq") == F.min("seq").over(Window.partitionBy(key2)))
    marked = materialize(candidates.withColumn("_wins", earliest))
    won = marked.where("_wins").drop("_wins")
    rest = marked.where(~F.col("_wins")).drop("_wins")
    for key in (key1, key2):
        rest = rest.join(won.select(key), key, "left_anti")
    return won, materialize(rest.select(*won.columns))


def take_free_keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Accept requests sorted by group and seq whose two keys are both still free in their group."""
    group, taken = None, (set(), set())
    for requests in frames:
        accepted = []
        for g, seq, *keys in requests[["leader", "seq", "_k1", "_k2"]].itertuples(index=False):
            if g != group:
                group, taken = g, (set(), set())
            if not any(k in t for k, t in zip(keys, taken)):
                for k, t in zip(keys, taken):
                    t.add(k)
                accepted.append(seq)
        yield pd.DataFrame({"seq": pd.Series(accepted, dtype="int64")})


def first_on_both_keys(candidates: DataFrame, key1: str, key2: str) -> DataFrame:
    """Accept the requests that come first, by seq, on two unique keys at once.

    A dropped request blocks nothing, so (c1,u1), (c1,u2), (c2,u2) accepts the
    first and third. One pass accepts what is the earliest on both keys and
    drops what clashes with it; that settles a key asked for by thousands. The
    few requests left hang together in chains, and each chain is replayed in
    order, whatever its length.
    """
    accepted, rest = _first_on_both(candidates, key1, key2)
    if rest.limit(1).count() == 0:
        return accepted
    chains = materialize(connected_groups(links_by_key(rest, "seq", key1, key2)), "chains")
    chains = chains.unionByName(chains.select(F.col("leader").alias("member"), "leader").distinct())
    keyed = rest.select("seq", F.col(key1).alias("_k1"), F.col(key2).alias("_k2")).join(chains, F.col("seq") == F.col("member"), "left")
    keyed = keyed.select(F.coalesce("leader", "seq").alias("leader"), "seq", "_k1", "_k2")
    in_order = keyed.repartition("leader").sortWithinPartitions("leader", "seq")
    free = materialize(in_order.mapInPandas(take_free_keys, "seq long"), "accepted")
    return accepted.unionByName(rest.join(free, "seq", "left_semi").select(*accepted.columns))


def create_users(users: DataFrame, clients: DataFrame | None, requests: DataFrame,
                 client_timeline: DataFrame | None = None) -> UserBatch:
    """create_user calls: one user per client and one client per username.

    The client must exist: in ``clients``, or, when a ``client_timeline``
    (``_tid``, ``_born``, ``_died``) is given, at the request's seq.
    ``result`` carries the accepting request's seq as ``born``.
    """
    if client_timeline is None:
        known = clients.select(F.col("client_id").alias("_known")).distinct()
        r = requests.join(known, requests["client_id"] == known["_known"], "left")
    else:
        tl = client_timeline.select(F.col("_tid").alias("_known"), F.col("_born").alias("_kb"),
                                    F.col("_died").alias("_kd"))
        alive = (tl["_kb"].isNull() | (tl["_kb"] < requests["seq"])) & (
            tl["_kd"].isNull() | (tl["_kd"] > requests["seq"]))
        r = requests.join(tl, (requests["client_id"] == tl["_known"]) & alive, "left").dropDuplicates(["seq"])
    r = r.withColumn("_reason", first_failure([
        (F.col("client_id").isNull(), "client is missing"),
        (F.col("_known").isNull(), "client does not exist"),
        (F.col("username").isNull(), "username is missing"),
        (F.octet_length("username") > WIDTHS["username"], "username is longer than 100 bytes"),
        (F.col("password").isNull(), "password is missing"),
    ]))
    invalid = rejects_of(r, None)
    valid = r.where(F.col("_reason").isNull()).select(
        "seq", "ts", "client_id", "username", sha256_bytes(F.col("password")).alias("hashed_password")
    )
    held_c = users.select(F.col("client_id").alias("_hc"))
    held_u = users.select(F.col("username").alias("_hu"))
    free = valid.join(held_c, valid["client_id"] == held_c["_hc"], "left_anti")
    free = free.join(held_u, free["username"] == held_u["_hu"], "left_anti")
    accepted = first_on_both_keys(free, "client_id", "username")
    dup = valid.join(accepted.select("seq"), "seq", "left_anti").select(
        "seq", F.lit(ERR_DUPLICATE_USER).cast("int").alias("error_code"),
        F.lit("client already has a user or username is taken").alias("reason"),
    )
    new = assign_ids(accepted, "seq", high_water_mark(users, "user_id"), "user_id").select(
        "user_id", "client_id", "username", "hashed_password",
        F.lit(None).cast("timestamp_ntz").alias("last_login"),
        cut_to_seconds(F.col("ts")).alias("last_password_change"), F.col("seq").alias("born"),
    )
    return UserBatch(_users_cols(users).unionByName(new.drop("born")), new, invalid.unionByName(dup))


def password_matches(password: Column, hashed: Column) -> Column:
    """NULL or empty passwords never match; otherwise compare SHA-256 bytes."""
    return F.coalesce(
        password.isNotNull() & (password != F.lit("")) & (sha256_bytes(password) == hashed), F.lit(False)
    )


def verify_logins(users: DataFrame, attempts: DataFrame) -> UserBatch:
    """Classify login attempts; each user's latest success becomes last_login."""
    u = users.select(F.col("user_id"), F.col("username").alias("_un"), F.col("hashed_password").alias("_h"))
    j = attempts.join(u, attempts["username"] == u["_un"], "left")
    ok = password_matches(F.col("password"), F.col("_h"))
    code = F.when(F.col("user_id").isNull(), F.lit(ERR_UNKNOWN_USER)).when(~ok, F.lit(ERR_WRONG_PASSWORD))
    result = j.select(
        "seq", "user_id", (F.col("user_id").isNotNull() & ok).alias("success"),
        code.cast("int").alias("error_code"), "ts",
    )
    latest = last_success(result)
    new_users = users.join(latest.withColumnRenamed("user_id", "_uid"),
                           users["user_id"] == F.col("_uid"), "left")
    new_users = new_users.withColumn(
        "last_login", F.when(F.col("_uid").isNotNull(), F.col("_last")).otherwise(F.col("last_login"))
    )
    rejects = result.where(~F.col("success")).select(
        "seq", "error_code",
        F.when(F.col("error_code") == ERR_UNKNOWN_USER, F.lit("unknown user"))
        .otherwise(F.lit("wrong password")).alias("reason"),
    )
    return UserBatch(_users_cols(new_users), result.drop("ts"), rejects)


def last_success(result: DataFrame) -> DataFrame:
    """(user_id, _last): the latest successful attempt per user, to whole seconds."""
    return result.where("success").groupBy("user_id").agg(cut_to_seconds(F.max("ts")).alias("_last"))


def replay_passwords(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decide calls sorted by user and seq in one pass that holds one hash at a time."""
    user, current = None, None
    for calls in frames:
        accepted = []
        for user_id, stored, old, new in zip(calls["user_id"], calls["_stored"], calls["_old"], calls["_new"], strict=True):
            if user_id != user:
                user, current = user_id, stored
            accepted.append(old is not None and old == current)
            if accepted[-1]:
                current = new
        yield calls[["seq", "ts", "user_id", "_new"]].assign(_ok=accepted)


def change_passwords(users: DataFrame, requests: DataFrame) -> UserBatch:
    """change_password calls per user in seq order: a call succeeds when its
    old password hashes to the user's current hash, which is the stored one
    or the one set by that user's previous successful call."""
    u = users.select(F.col("user_id").alias("_uid"), F.col("hashed_password").alias("_stored"))
    r = requests.join(u, requests["user_id"] == u["_uid"], "left")
    r = r.withColumn("_reason", first_failure([
        (F.col("user_id").isNull(), "user is missing"),
        (F.col("_uid").isNull(), "user does not exist"),
        (F.col("new_password").isNull(), "new password is missing"),
    ]))
    invalid = rejects_of(r, None)
    cand = r.where(F.col("_reason").isNull()).select(
        "seq", "ts", "user_id", "_stored",
        F.when(F.col("password").isNull() | (F.col("password") == ""), F.lit(None))
        .otherwise(sha256_bytes(F.col("password"))).alias("_old"),
        sha256_bytes(F.col("new_password")).alias("_new"),
    )
    in_order = cand.repartition("user_id").sortWithinPartitions("user_id", "seq")
    state = materialize(in_order.mapInPandas(replay_passwords, "seq long, ts timestamp_ntz, user_id long, _new binary, _ok boolean"))
    wrong = state.where(~F.col("_ok")).select(
        "seq", F.lit(ERR_WRONG_OLD_PASSWORD).cast("int").alias("error_code"),
        F.lit("old password does not match").alias("reason"),
    )
    last = state.where("_ok").groupBy("user_id").agg(
        F.max_by(F.struct(F.col("_new").alias("h"), cut_to_seconds(F.col("ts")).alias("t")), "seq").alias("_s")
    ).select(F.col("user_id").alias("_cu"), "_s")
    j = users.join(last, users["user_id"] == last["_cu"], "left")
    hit = F.col("_cu").isNotNull()
    new_users = j.select(*[
        F.when(hit, F.col("_s.h")).otherwise(F.col(c)).alias(c) if c == "hashed_password"
        else F.when(hit, F.col("_s.t")).otherwise(F.col(c)).alias(c) if c == "last_password_change"
        else F.col(c)
        for c in USER_COLUMNS
    ])
    return UserBatch(new_users, state.select("seq", "user_id", "_ok"), invalid.unionByName(wrong))


def inactivity_cutoff(as_of, months: int = 3):
    return shift_months(to_datetime(as_of), -months)


class Archive(NamedTuple):
    archived: DataFrame
    users: DataFrame


def archive_inactive_users(users: DataFrame, as_of, months: int = 3) -> Archive:
    """Users whose last login is strictly before as_of minus ``months``; a
    NULL last login is never archived. The hash is not carried over."""
    idle = F.coalesce(F.col("last_login") < ts_lit(inactivity_cutoff(as_of, months)), F.lit(False))
    archived = users.where(idle).select(
        "user_id", "username", "client_id", "last_login", ts_lit(as_of).alias("archive_date")
    )
    return Archive(archived, users.where(~idle))


def flag_password_expiry(users: DataFrame, as_of, notifications: DataFrame | None = None,
                         months: int = 3) -> DataFrame:
    """One notice per user whose password changed strictly before the cutoff.

    Notices already issued for this as_of (in ``notifications``) are not
    issued again; new ids continue the notification table's high-water mark.
    """
    stale = F.coalesce(F.col("last_password_change") < ts_lit(inactivity_cutoff(as_of, months)), F.lit(False))
    due = users.where(stale).select("user_id", "username")
    hw = 0
    if notifications is not None:
        done = notifications.where(F.col("notification_date") == ts_lit(as_of)).select(
            F.col("user_id").alias("_done")
        )
        due = due.join(done, due["user_id"] == done["_done"], "left_anti")
        hw = high_water_mark(notifications, "notification_id")
    due = due.dropDuplicates(["user_id"])
    return assign_ids(due, "user_id", hw, "notification_id").select(
        "notification_id", "user_id", "username", ts_lit(as_of).alias("notification_date")
    )
