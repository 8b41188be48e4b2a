"""Comparison keys for names and contacts typed in by hand."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def fold(value: str | None) -> str | None:
    """``value`` without outer white space and case, its letters decomposed; None if nothing is left."""
    plain = unicodedata.normalize("NFD", (value or "").strip())
    return unicodedata.normalize("NFD", plain.casefold()) or None


@F.pandas_udf(StringType())
def folded(values: pd.Series) -> pd.Series:
    """Column form of :func:`fold`; Spark has no Unicode normalisation of its own.

    It takes a series, not an iterator of them, so that Spark runs all columns of a table in one Python worker a task.
    """
    return values.map(fold, na_action="ignore")


def only_digits(col: Column) -> Column:
    """The digits 0-9 of a string in order, NULL if it has none."""
    return F.nullif(F.regexp_replace(col, "[^0-9]", ""), F.lit(""))
