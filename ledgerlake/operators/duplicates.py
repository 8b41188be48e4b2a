"""People entered as a client more than once: finding their records and merging them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.calendar import ts_lit
from ledgerlake.functions.text import folded, only_digits
from ledgerlake.operators.changes import CLIENT_FIELDS
from ledgerlake.operators.groups import connected_groups, links_by_key
from ledgerlake.sources.schemas import SCHEMAS, VIP_STATUS
from ledgerlake.sources.tables import conform, materialize


def _all_known(*cols: str) -> Column:
    """The columns as one key, NULL if any of them is."""
    known = F.lit(True)
    for c in cols:
        known &= F.col(c).isNotNull()
    return F.when(known, F.struct(*cols))


def duplicate_clients(clients: DataFrame) -> DataFrame:
    """client_id, person_id and records of every client that has a match.

    Two records match when first and last name are equal and e-mail or phone
    is; the records of a person are all that matches lead to. ``person_id`` is
    the smallest client_id among them.
    """
    keys = materialize(clients.select(
        "client_id", folded("first_name").alias("first"), folded("last_name").alias("last"),
        folded("email").alias("mail"), only_digits(F.col("mobile_phone")).alias("phone"),
    ).select("client_id", _all_known("first", "last", "mail").alias("by_mail"), _all_known("first", "last", "phone").alias("by_phone")), "keys")
    follows = connected_groups(links_by_key(keys, "client_id", "by_mail", "by_phone"))
    size = follows.groupBy("leader").agg((F.count("*") + 1).alias("records"))
    followers = follows.join(size, "leader").select(F.col("member").alias("client_id"), F.col("leader").alias("person_id"), "records")
    return followers.unionByName(size.select(F.col("leader").alias("client_id"), F.col("leader").alias("person_id"), "records"))


class MergedClients(NamedTuple):
    people: DataFrame  # the next client table with records, accounts and user_id
    accounts: DataFrame
    users: DataFrame
    archived: DataFrame


def merge_duplicate_clients(clients: DataFrame, accounts: DataFrame, users: DataFrame, as_of) -> MergedClients:
    """One record for each person: the smallest client_id, its gaps filled from the next records.

    Accounts move to the record that stays. So does the person's user with the
    latest login; the others are archived at ``as_of`` under the client they had.
    """
    person = materialize(duplicate_clients(clients).select(F.col("client_id").alias("_was"), "person_id"), "people")

    def moved(table: DataFrame) -> DataFrame:
        known = table.join(person, table["client_id"] == person["_was"], "left")
        return known.withColumn("_owner", F.coalesce("person_id", "client_id")).drop("_was", "person_id")

    first_known = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("client_id"))).alias(c) for c in CLIENT_FIELDS]
    vip = F.max(F.coalesce(F.col("status") == VIP_STATUS, F.lit(False)))
    people = moved(clients).groupBy("_owner").agg(
        *first_known, F.when(vip, F.lit(VIP_STATUS)).otherwise(F.min(F.struct("client_id", "status"))["status"]).alias("status"),
        F.count("*").alias("records"),
    )
    next_accounts = moved(accounts).withColumn("client_id", F.col("_owner"))
    owned = next_accounts.groupBy("_owner").agg(F.count("*").alias("accounts"))

    their_users = materialize(moved(users), "users")
    latest = their_users.groupBy("_owner").agg(F.max_by("user_id", F.struct("last_login", -F.col("user_id"))).alias("_stays"))
    ranked = their_users.join(latest, "_owner")
    stays = F.col("user_id") == F.col("_stays")
    people = people.join(owned, "_owner", "left").join(latest, "_owner", "left").select(
        F.col("_owner").alias("client_id"), *CLIENT_FIELDS, "status", "records",
        F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"), F.col("_stays").alias("user_id"),
    )
    archived = ranked.where(~stays).withColumn("archive_date", ts_lit(as_of))
    return MergedClients(
        people, conform(next_accounts, "accounts"), conform(ranked.where(stays).withColumn("client_id", F.col("_owner")), "bank_users"),
        archived.select(*SCHEMAS["inactive_users"].names),
    )
