"""Copies of the bank's tables without names, contacts or credentials.

A value is replaced by the start of its HMAC-SHA256 under a secret, so equal
values stay equal in every table and nobody without the secret can test a guess.
The key travels in the function's own code: as a literal it would show in
Spark's plans and event logs.
"""

from __future__ import annotations

import base64
import hmac
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlake.functions.money import sha256_bytes

MASKED = (
    "first_name", "last_name", "middle_name", "address", "mobile_phone", "email", "account_number", "account_name", "username",
)
PASSWORDS = ("password", "new_password")
DIGEST_BYTES = 15  # 20 characters, which the narrowest column (a phone number) still holds


def replacement(secret: str, column: str) -> Callable[[Column], Column]:
    """A column function that replaces the values of ``column``; NULL stays NULL."""
    key = hmac.digest(secret.encode(), column.encode(), "sha256")

    def mask(value: str) -> str:
        return base64.urlsafe_b64encode(hmac.digest(key, value.encode(), "sha256")[:DIGEST_BYTES]).decode()

    @F.pandas_udf(StringType())
    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for values in batches:
            yield values.map(mask, na_action="ignore")

    return masked


def mask_table(table: DataFrame, secret: str) -> DataFrame:
    """``table`` with every name, contact and credential replaced.

    A password's replacement is made from its SHA-256, which is all that the
    user table knows of it. So a stored hash becomes the hash of the same
    replacement, and logins succeed and fail as before.
    """
    new = {c: replacement(secret, c)(F.col(c)) for c in MASKED if c in table.columns}
    password = replacement(secret, "password")
    new |= {c: password(F.sha2(c, 256)) for c in PASSWORDS if c in table.columns}
    if "hashed_password" in table.columns:
        new["hashed_password"] = sha256_bytes(password(F.lower(F.hex("hashed_password"))))
    return table.withColumns(new)
