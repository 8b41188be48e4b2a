"""Client records: people entered more than once, and their merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import duplicates
from ledgerlake.plans.common import DEFAULT_AS_OF, load
from ledgerlake.sources.tables import append_rows, conform, materialize, output_dir, table_path, write_table


def duplicate_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients who share names and a contact with another record, with the person they belong to."""
    (clients,) = load(spark, tables_dir, "bank_clients")
    return duplicates.duplicate_clients(clients)


def merge_duplicate_clients(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """One row for each person, with what the merged record stands for and owns.

    Writes the next client, account and user tables and adds users who do not
    stay to the archive.
    """
    clients, accounts, users = load(spark, tables_dir, "bank_clients", "accounts", "bank_users")
    merged = duplicates.merge_duplicate_clients(clients, accounts, users, as_of)
    people = materialize(merged.people, "people")
    out_dir = output_dir(spark, out_dir, "merge_duplicate_clients")
    write_table(conform(people, "bank_clients"), table_path(out_dir, "bank_clients"))
    write_table(merged.accounts, table_path(out_dir, "accounts"))
    write_table(merged.users, table_path(out_dir, "bank_users"))
    append_rows(merged.archived, tables_dir, out_dir, "inactive_users")
    return people
