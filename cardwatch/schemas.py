"""Warehouse schemas, sentinels and fixed lookup values.

Every business id is text: 20-digit accounts overflow a long and client ids may
carry letters.  Times are wall-clock and zoneless (``timestamp_ntz``); amounts
are ``decimal(14,2)`` and never pass through a float.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# Open end of a type-2 version and the default of ``effective_to``.
OPEN_END = dt.datetime(2999, 12, 31, 23, 59, 59)
# High-water mark reported for an empty terminal history.
EMPTY_HISTORY_MARK = dt.datetime(1900, 1, 1, 0, 0, 0)

# Fraud type ids and their labels.
PASSPORT_FRAUD = 1
CONTRACT_FRAUD = 2
CITY_FRAUD = 3
AMOUNT_FRAUD = 4
FRAUD_TYPES = [
    (1, "Operation with an expired or blocked passport"),
    (2, "Operation under an invalid contract"),
    (3, "Operations in different cities within one hour"),
    (4, "Amount guessing"),
]

# Control-log error codes.
ERR_INTERRUPTED = "interrupted"
ERR_INVALID_DATE = "invalid_date"
ERR_FUTURE_DATE = "future_date"
ERR_STALE_TERMINALS = "stale_terminals"
ERR_UNREADABLE = "unreadable"

# Feed names as they appear in delivery file names, and the formats accepted.
FEEDS = ("transactions", "passport_blacklist", "terminals")
FORMATS = ("txt", "csv", "xlsx")

# Columns of the delivery files, all read as text.
TRANSACTION_FEED_COLUMNS = [
    "transaction_id", "transaction_date", "amount", "card_num",
    "oper_type", "oper_result", "terminal",
]
TERMINAL_FEED_COLUMNS = ["terminal_id", "terminal_type", "terminal_city", "terminal_address"]
BLACKLIST_FEED_COLUMNS = ["date", "passport"]
FEED_COLUMNS = {
    "transactions": TRANSACTION_FEED_COLUMNS,
    "terminals": TERMINAL_FEED_COLUMNS,
    "passport_blacklist": BLACKLIST_FEED_COLUMNS,
}

TERMINAL_ATTRIBUTES = ["terminal_type", "terminal_city", "terminal_address"]

FACT_TRANSACTIONS = T.StructType([
    T.StructField("trans_id", T.StringType()),
    T.StructField("trans_date", T.TimestampNTZType()),
    T.StructField("card_num", T.StringType()),
    T.StructField("oper_type", T.StringType()),
    T.StructField("amt", T.DecimalType(14, 2)),
    T.StructField("oper_result", T.StringType()),
    T.StructField("terminal", T.StringType()),
])
FACT_COLUMNS = [f.name for f in FACT_TRANSACTIONS.fields]

PASSPORT_BLACKLIST = T.StructType([
    T.StructField("passport_num", T.StringType()),
    T.StructField("entry_dt", T.DateType()),
])

TERMINAL_HISTORY = T.StructType([
    T.StructField("terminal_id", T.StringType()),
    T.StructField("terminal_type", T.StringType()),
    T.StructField("terminal_city", T.StringType()),
    T.StructField("terminal_address", T.StringType()),
    T.StructField("effective_from", T.TimestampNTZType()),
    T.StructField("effective_to", T.TimestampNTZType()),
    T.StructField("deleted_flg", T.IntegerType()),
])
HISTORY_COLUMNS = [f.name for f in TERMINAL_HISTORY.fields]

CARDS = T.StructType([
    T.StructField("card_num", T.StringType()),
    T.StructField("account", T.StringType()),
    T.StructField("create_dt", T.DateType()),
    T.StructField("update_dt", T.DateType()),
])

ACCOUNTS = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("valid_to", T.DateType()),
    T.StructField("client", T.StringType()),
    T.StructField("create_dt", T.DateType()),
    T.StructField("update_dt", T.DateType()),
])

CLIENTS = T.StructType([
    T.StructField("client_id", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("patronymic", T.StringType()),
    T.StructField("date_of_birth", T.DateType()),
    T.StructField("passport_num", T.StringType()),
    T.StructField("passport_valid_to", T.DateType()),
    T.StructField("phone", T.StringType()),
    T.StructField("create_dt", T.DateType()),
    T.StructField("update_dt", T.DateType()),
])
CLIENT_ATTRIBUTES = [
    "last_name", "first_name", "patronymic", "date_of_birth",
    "passport_num", "passport_valid_to", "phone",
]

FRAUD_LEDGER = T.StructType([
    T.StructField("trans_id", T.StringType()),
    T.StructField("trans_date", T.TimestampNTZType()),
    T.StructField("fraud_type_id", T.IntegerType()),
    T.StructField("create_dt", T.DateType()),
    T.StructField("update_dt", T.DateType()),
])

FRAUD_REPORT = T.StructType([
    T.StructField("event_dt", T.TimestampNTZType()),
    T.StructField("passport", T.StringType()),
    T.StructField("fio", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("report_dt", T.TimestampNTZType()),
])
REPORT_COLUMNS = [f.name for f in FRAUD_REPORT.fields]

FRAUD_TYPE_TABLE = T.StructType([
    T.StructField("fraud_type_id", T.IntegerType()),
    T.StructField("fraud_type", T.StringType()),
])

FILE_LOG = T.StructType([
    T.StructField("id", T.LongType(), nullable=False),
    T.StructField("file_name", T.StringType()),
    T.StructField("info_type", T.StringType()),
    T.StructField("data_format", T.StringType()),
    T.StructField("file_date", T.StringType()),
    T.StructField("file_date_computed", T.DateType()),
    T.StructField("create_dt", T.TimestampNTZType()),
    T.StructField("processing_dt", T.TimestampNTZType()),
    T.StructField("error", T.StringType()),
])
LOG_COLUMNS = [f.name for f in FILE_LOG.fields]

LANDING_LISTING = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
])

# Warehouse tables by name: schema and the partition column a table is laid
# out by (facts, ledger and report by calendar day, so that window filters
# prune whole folders).  The last one holds the hits kept by the streaming
# form of the rules.
WAREHOUSE_TABLES = {
    "dwh_fact_transactions": (FACT_TRANSACTIONS, "trans_day"),
    "dwh_fact_passport_blacklist": (PASSPORT_BLACKLIST, None),
    "dwh_dim_terminals_hist": (TERMINAL_HISTORY, None),
    "stg_cards": (CARDS, None),
    "stg_accounts": (ACCOUNTS, None),
    "stg_clients": (CLIENTS, None),
    "dwh_dim_fraud": (FRAUD_LEDGER, "trans_day"),
    "rep_fraud": (FRAUD_REPORT, "event_day"),
    "meta_fraud_types": (FRAUD_TYPE_TABLE, None),
    "meta_file_processing_log": (FILE_LOG, None),
    "dwh_stream_fraud_hits": (T.StructType(FRAUD_LEDGER.fields[:3]), "trans_day"),
}

# Lineage columns kept beside a table's declared columns: the delivery each
# stored row came from, so that a later, higher-priority delivery can be
# resolved exactly.
LINEAGE_COLUMNS = {
    "dwh_fact_transactions": ["file_name"],
    "dwh_fact_passport_blacklist": ["file_name"],
}

# Defaults of columns an insert may omit.
COLUMN_DEFAULTS = {
    "dwh_dim_terminals_hist": {"effective_to": OPEN_END, "deleted_flg": 0},
}
