"""Declared schemas and integrity rules of the bank tables.

Every job reads its input under these declarations, never under an inferred
schema. The rule tables below (required columns, byte widths, keys and
references) are the single source for the data-quality checks, the mutations'
reject rules and the ingest job.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
STR = T.StringType()
TS = T.TimestampNTZType()
BIN = T.BinaryType()


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "departments": _schema(("department_id", LONG), ("name", STR)),
    "employees": _schema(
        ("employee_id", LONG), ("first_name", STR), ("last_name", STR),
        ("middle_name", STR), ("address", STR), ("mobile_phone", STR),
        ("email", STR), ("position", STR), ("department_id", LONG),
        ("manager_id", LONG), ("salary", dec(10, 2)), ("start_date", TS),
        ("status", STR),
    ),
    "bank_clients": _schema(
        ("client_id", LONG), ("first_name", STR), ("last_name", STR),
        ("middle_name", STR), ("address", STR), ("mobile_phone", STR),
        ("email", STR), ("status", STR),
    ),
    "accounts": _schema(
        ("account_id", LONG), ("client_id", LONG), ("account_number", STR),
        ("balance", dec(15, 2)), ("currency", STR), ("account_name", STR),
    ),
    "exchange_rates": _schema(
        ("currency_from", STR), ("currency_to", STR), ("rate", dec(10, 4)),
        ("effective_date", TS),
    ),
    "account_transactions": _schema(
        ("transaction_id", LONG), ("from_account_id", LONG), ("to_account_id", LONG),
        ("amount", dec(15, 2)), ("currency_from", STR), ("currency_to", STR),
        ("exchange_rate", dec(10, 4)), ("transaction_date", TS),
    ),
    "employee_department_movements": _schema(
        ("movement_id", LONG), ("employee_id", LONG), ("old_department_id", LONG),
        ("new_department_id", LONG), ("movement_date", TS),
    ),
    "employee_status_history": _schema(
        ("status_id", LONG), ("employee_id", LONG), ("status", STR),
        ("start_date", TS), ("end_date", TS),
    ),
    "bank_users": _schema(
        ("user_id", LONG), ("client_id", LONG), ("username", STR),
        ("hashed_password", BIN), ("last_login", TS), ("last_password_change", TS),
    ),
    "inactive_users": _schema(
        ("user_id", LONG), ("username", STR), ("client_id", LONG),
        ("last_login", TS), ("archive_date", TS),
    ),
    "password_notifications": _schema(
        ("notification_id", LONG), ("user_id", LONG), ("username", STR),
        ("notification_date", TS),
    ),
    # Request feeds: one procedure call per seq, in call order.
    "transfer_requests": _schema(
        ("seq", LONG), ("ts", TS), ("from_account_id", LONG), ("to_account_id", LONG),
        ("amount", dec(18, 4)),
    ),
    "login_attempts": _schema(
        ("seq", LONG), ("ts", TS), ("username", STR), ("password", STR),
    ),
    "change_requests": _schema(
        ("seq", LONG), ("ts", TS), ("kind", STR), ("account_id", LONG),
        ("client_id", LONG), ("user_id", LONG), ("employee_id", LONG),
        ("department_id", LONG), ("account_number", STR), ("balance", dec(18, 4)),
        ("currency", STR), ("account_name", STR), ("first_name", STR),
        ("last_name", STR), ("middle_name", STR), ("address", STR),
        ("mobile_phone", STR), ("email", STR), ("currency_from", STR),
        ("currency_to", STR), ("rate", dec(12, 6)), ("effective_date", TS),
        ("username", STR), ("password", STR), ("new_password", STR),
    ),
}

# The nine stored tables checked by the data-quality rules, in load order.
STORED_TABLES = [
    "departments", "employees", "bank_clients", "accounts", "exchange_rates",
    "account_transactions", "employee_department_movements",
    "employee_status_history", "bank_users",
]
FEED_TABLES = ["transfer_requests", "login_attempts", "change_requests"]
BANK_TABLES = [
    "departments", "employees", "bank_clients", "accounts", "exchange_rates",
    "account_transactions", "transfer_requests", "employee_department_movements",
    "employee_status_history", "bank_users", "login_attempts", "change_requests",
]

# Row identity of each stored table. exchange_rates has no id column; its
# rows are named by the composite key.
ID_COLUMN = {
    "departments": "department_id",
    "employees": "employee_id",
    "bank_clients": "client_id",
    "accounts": "account_id",
    "account_transactions": "transaction_id",
    "employee_department_movements": "movement_id",
    "employee_status_history": "status_id",
    "bank_users": "user_id",
    "inactive_users": "user_id",
    "password_notifications": "notification_id",
}
RATE_KEY = ["currency_from", "currency_to", "effective_date"]

# NOT NULL columns of the bank schema.
NOT_NULL = {
    "departments": ["department_id", "name"],
    "employees": ["employee_id", "first_name", "last_name", "address", "mobile_phone",
                  "position", "salary", "start_date"],
    "bank_clients": ["client_id", "first_name", "last_name", "address", "mobile_phone"],
    "accounts": ["account_id", "client_id", "account_number", "balance", "currency"],
    "exchange_rates": ["currency_from", "currency_to", "rate", "effective_date"],
    "account_transactions": ["transaction_id", "from_account_id", "to_account_id", "amount",
                             "currency_from", "currency_to", "exchange_rate"],
    "employee_department_movements": ["movement_id", "employee_id", "new_department_id",
                                      "movement_date"],
    "employee_status_history": ["status_id", "employee_id", "status", "start_date"],
    "bank_users": ["user_id", "client_id", "username", "hashed_password"],
}

# Declared string widths in UTF-8 bytes, by column name. Addresses have none.
WIDTHS = {
    "first_name": 50, "last_name": 50, "middle_name": 50, "mobile_phone": 20,
    "email": 100, "position": 100, "status": 50, "account_number": 50,
    "currency": 3, "account_name": 200, "username": 100,
}
# departments.name is the only column called "name".
TABLE_WIDTHS = {"departments": {"name": 100}}
# Digits allowed before the decimal point once a request value is rounded to
# the stored scale: decimal(15,2) balances and decimal(10,4) rates.
REQUEST_NUMBER_LIMITS = {"balance": (2, 13), "rate": (4, 6)}
DOMAIN_TABLES = ["departments", "employees", "bank_clients", "accounts", "bank_users"]

# Primary keys and unique columns: (table, key columns).
UNIQUE_KEYS = [
    ("departments", ["department_id"]),
    ("departments", ["name"]),
    ("employees", ["employee_id"]),
    ("bank_clients", ["client_id"]),
    ("accounts", ["account_id"]),
    ("accounts", ["account_number"]),
    ("exchange_rates", RATE_KEY),
    ("account_transactions", ["transaction_id"]),
    ("employee_department_movements", ["movement_id"]),
    ("employee_status_history", ["status_id"]),
    ("bank_users", ["user_id"]),
    ("bank_users", ["client_id"]),
    ("bank_users", ["username"]),
]

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("employees", "department_id", "departments", "department_id"),
    ("employees", "manager_id", "employees", "employee_id"),
    ("accounts", "client_id", "bank_clients", "client_id"),
    ("bank_users", "client_id", "bank_clients", "client_id"),
    ("account_transactions", "from_account_id", "accounts", "account_id"),
    ("account_transactions", "to_account_id", "accounts", "account_id"),
    ("employee_department_movements", "employee_id", "employees", "employee_id"),
    ("employee_department_movements", "old_department_id", "departments", "department_id"),
    ("employee_department_movements", "new_department_id", "departments", "department_id"),
    ("employee_status_history", "employee_id", "employees", "employee_id"),
]

# Status values and other fixed words the bank uses.
HOME_CURRENCY = "BGN"
VIP_STATUS = "VIP клиент"
STANDARD_STATUS = "standard"
ACTIVE_STATUS = "active"
VIP_THRESHOLD = 100000
# Word placed between the owner's name and the currency in account names.
ACCOUNT_WORD = "сметка"
# The bank's staff mail domain.
STAFF_MAIL_DOMAIN = "staff.example"

# Error codes written to rejects.error_code.
ERR_SOURCE_MISSING = -20001
ERR_TARGET_MISSING = -20002
ERR_FUNDS = -20003
ERR_NO_RATE = -20004
ERR_ADD_ACCOUNT = -20010
ERR_UPDATE_ACCOUNT = -20011
ERR_DELETE_ACCOUNT = -20012
ERR_ADD_CLIENT = -20013
ERR_UPDATE_CLIENT = -20014
ERR_DELETE_CLIENT = -20015
ERR_UPSERT_RATE = -20016
ERR_WRONG_PASSWORD = -20020
ERR_UNKNOWN_USER = -20021
ERR_WRONG_OLD_PASSWORD = -20022
ERR_DUPLICATE_USER = -20023

REJECTS_SCHEMA = _schema(("seq", LONG), ("error_code", T.IntegerType()), ("reason", STR))
