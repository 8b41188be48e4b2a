"""Money and credential helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to(col: Column, scale: int, precision: int) -> Column:
    """Round half away from zero to ``scale`` places and store as
    decimal(precision, scale); NULL when the value does not fit."""
    return F.round(col, scale).try_cast(f"decimal({precision},{scale})")


def to_cents(col: Column) -> Column:
    """Integer cents of a decimal amount, rounding halves away from zero."""
    return (F.round(col, 2) * 100).cast("long")


def digits_before_point(col: Column, scale: int) -> Column:
    """Number of integer digits of ``col`` once rounded to ``scale`` places."""
    return F.length(F.floor(F.abs(F.round(col, scale))).cast("string")).cast("int")


def sha256_bytes(col: Column) -> Column:
    """SHA-256 of the UTF-8 bytes of a string, as 32 raw bytes."""
    return F.unhex(F.sha2(col, 256))


def byte_length(col: Column) -> Column:
    return F.octet_length(col)
