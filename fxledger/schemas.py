"""Declared schemas of the stored tables and of raw landed records.

Money and rates in books are ``decimal(20,8)``; market times are UTC wall
times (``timestamp_ntz``); audit and valuation times are instants
(``timestamp``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(20, 8)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


# A landed quote record, all text, exactly as the feed wrote it.
RAW_QUOTE = _struct(("symbol", StringType()), ("date", StringType()), ("rate", StringType()))

SPOT_RATES = _struct(("symbol", StringType()), ("date", TimestampNTZType()), ("rate", DoubleType()))

RAW_QUOTES = _struct(
    ("file_name", StringType()),
    ("symbol", StringType()),
    ("date", StringType()),
    ("rate", StringType()),
    ("landed_at", TimestampNTZType()),
)

PROVIDER_RESPONSES = _struct(
    ("pair", StringType()),
    ("fetched_at", TimestampNTZType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

DAILY_RETURNS = _struct(
    ("symbol", StringType()), ("date", TimestampNTZType()), ("daily_return", DoubleType())
)

INVESTOR = _struct(
    ("id", LongType()),
    ("full_name", StringType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

INVESTOR_POSITION = _struct(
    ("id", LongType()),
    ("investor_id", LongType()),
    ("asset_type", StringType()),
    ("symbol", StringType()),
    ("position_date", TimestampType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

FX_SPOT_POSITION = _struct(
    ("position_id", LongType()),
    ("base_currency", StringType()),
    ("quote_currency", StringType()),
    ("position_amount", MONEY),
    ("entry_rate", MONEY),
)

PORTFOLIO_VALUATION = _struct(
    ("id", LongType()),
    ("investor_id", LongType()),
    ("valuation_date", TimestampType()),
    ("total_value_usd", MONEY),
    ("created_at", TimestampType()),
)

POSITION_VALUATION = _struct(
    ("id", LongType()),
    ("portfolio_valuation_id", LongType()),
    ("position_id", LongType()),
    ("market_value_usd", MONEY),
    ("unrealized_pnl_usd", MONEY),
    ("created_at", TimestampType()),
)

FX_SPOT_VALUATION_DETAIL = _struct(
    ("position_valuation_id", LongType()), ("current_rate", MONEY)
)

POSITION_REQUESTS = _struct(
    ("request_id", LongType()),
    ("full_name", StringType()),
    ("symbol", StringType()),
    ("base_currency", StringType()),
    ("quote_currency", StringType()),
    ("position_amount", StringType()),
    ("entry_rate", StringType()),
    ("position_date", TimestampType()),
    ("submitted_at", TimestampType()),
)

ALLOCATIONS = _struct(("investor_id", LongType()), ("symbol", StringType()), ("amount", MONEY))

# A raw quote the loader refused, with the first rule it broke.
QUOTE_REJECTS = _struct(
    ("file_name", StringType()),
    ("symbol", StringType()),
    ("date", StringType()),
    ("rate", StringType()),
    ("reject_reason", StringType()),
)

# A submitted lot the booking job refused, with its reason.
POSITION_REJECTS = _struct(
    ("request_id", LongType()),
    ("full_name", StringType()),
    ("symbol", StringType()),
    ("status", StringType()),
)

TABLES: dict[str, StructType] = {
    "quote_rejects": QUOTE_REJECTS,
    "position_rejects": POSITION_REJECTS,
    "spot_rates": SPOT_RATES,
    "raw_quotes": RAW_QUOTES,
    "provider_responses": PROVIDER_RESPONSES,
    "daily_returns": DAILY_RETURNS,
    "investor": INVESTOR,
    "investor_position": INVESTOR_POSITION,
    "fx_spot_position": FX_SPOT_POSITION,
    "portfolio_valuation": PORTFOLIO_VALUATION,
    "position_valuation": POSITION_VALUATION,
    "fx_spot_valuation_detail": FX_SPOT_VALUATION_DETAIL,
    "position_requests": POSITION_REQUESTS,
    "allocations": ALLOCATIONS,
}

# Tables that only loads write; an earlier snapshot of the data has none.
WRITTEN_TABLES = ["quote_rejects", "position_rejects"]

# Tables that are stored by month, with the time column that decides the month.
MONTHLY_TABLES = {"spot_rates": "date"}

# Tables a database-to-files export copies.
STORED_TABLES = [
    "investor",
    "investor_position",
    "fx_spot_position",
    "portfolio_valuation",
    "position_valuation",
    "fx_spot_valuation_detail",
    "spot_rates",
]
