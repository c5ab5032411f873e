"""Fixed schemas of the raw tables and the canonical ledger and price types.

Raw inputs are always read with these schemas, never inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Decimal types of the ledger, as the cost-base arithmetic expects them.
QTY = DecimalType(30, 16)
PRICE = DecimalType(30, 16)
QUOTE_PRICE = DecimalType(30, 20)  # price table
WALLET_QTY = DecimalType(30, 20)
FEE = DecimalType(20, 8)
MONEY = DecimalType(30, 16)
SUM16 = DecimalType(38, 16)
SUM20 = DecimalType(38, 20)
SUM8 = DecimalType(38, 8)
CENTS = DecimalType(38, 2)
BROKER_NUM = DecimalType(20, 8)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


BAR_FIELDS = ("asset", "quote", "resolution", "layout", "open", "high", "low", "close", "volume", "time")

RAW_SCHEMAS: dict[str, StructType] = {
    "price_bars": StructType(_strings(*BAR_FIELDS)),
    "major_bars": StructType(_strings(*BAR_FIELDS)),
    "fx_rates": StructType(_strings("date", "rate")),
    "quote_sheets": StructType(
        _strings("asset", "quote", "date", "open", "high", "low", "close", "volume", "market_cap")
    ),
    "price_downloads": StructType(
        [
            StructField("download_id", LongType()),
            StructField("fsym", StringType()),
            StructField("tsym", StringType()),
            StructField("endpoint", StringType()),
            StructField("aggregate", IntegerType()),
            StructField("exchange", StringType()),
            StructField("response", StringType()),
            StructField("message", StringType()),
            StructField("time_from", LongType()),
            StructField("time_to", LongType()),
            StructField("fetched_at", TimestampType()),
            StructField(
                "data",
                ArrayType(
                    StructType(
                        [
                            StructField("time", LongType()),
                            StructField("open", DoubleType()),
                            StructField("high", DoubleType()),
                            StructField("low", DoubleType()),
                            StructField("close", DoubleType()),
                            StructField("volumefrom", DoubleType()),
                            StructField("volumeto", DoubleType()),
                        ]
                    )
                ),
            ),
        ]
    ),
    "order_lines": StructType(
        [StructField("account_id", LongType())]
        + _strings("order_id", "market", "type", "quantity", "limit", "commission", "price", "opened", "closed")
        + [StructField("exported_at", TimestampType())]
    ),
    "transfers": StructType(
        [StructField("account_id", LongType())]
        + _strings("type", "date", "asset", "quantity")
        + [StructField("exported_at", TimestampType())]
    ),
    "wallet_legs": StructType(
        [StructField("account_id", LongType())]
        + _strings("time", "hash", "type", "amount", "asset", "issuer_address", "issuer_name", "balance")
        + [StructField("exported_at", TimestampType())]
    ),
    "typed_trades": StructType(
        [StructField("account_id", LongType())]
        + _strings("type", "currency_to", "currency_from")
        + [StructField(n, BROKER_NUM) for n in ("quantity", "price", "amount", "fee", "net")]
        + _strings("time", "date")
        + [StructField("exported_at", TimestampType())]
    ),
}

LEDGER_TABLES = ("order_lines", "transfers", "wallet_legs", "typed_trades")
PRICE_TABLES = ("price_bars", "major_bars", "price_downloads", "fx_rates")

# The common ledger shape produced by every venue.
LEDGER_SCHEMA = StructType(
    [
        StructField("account", LongType()),
        StructField("venue", StringType()),
        StructField("ref", StringType()),
        StructField("ts", TimestampType()),
        StructField("asset", StringType()),
        StructField("quote", StringType()),
        StructField("kind", StringType()),
        StructField("qty", QTY),
        StructField("price", PRICE),
        StructField("fee", FEE),
        StructField("settle", MONEY),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

PRICE_TABLE_SCHEMA = StructType(
    [
        StructField("asset", StringType()),
        StructField("quote", StringType()),
        StructField("ts", TimestampType()),
        StructField("price", QUOTE_PRICE),
        StructField("resolution_s", IntegerType()),
    ]
)

# Venue names used in the ledger.
ORDERS = "orders"
WALLET = "wallet"
BROKER = "broker"

# Ledger kinds that move holdings; fees and unknown wallet types do not.
POSITION_KINDS = ("buy", "sell", "deposit", "withdrawal")
TRADE_KINDS = ("buy", "sell")
