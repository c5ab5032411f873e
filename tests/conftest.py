"""Shared fixtures: a local Spark session and small raw tables written by the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from acbflow.schemas import RAW_SCHEMAS

EXPORTED = dt.datetime(2018, 2, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("acbflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
    )
    s = builder.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        d = tempfile.mkdtemp(prefix="acbflow-test-ckpt-")
        s.sparkContext.setCheckpointDir(d)
    yield s


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1, named by TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def write_tables(spark, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write raw tables in their fixed schemas; tables not given are written empty."""
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def bar(asset, quote, res, o, h, lo, c, t, layout="epoch", volume="1"):
    def text(v):
        return None if v is None else str(v)

    return (asset, quote, res, layout, text(o), text(h), text(lo), text(c), volume, text(t))


def D(x) -> Decimal:
    return Decimal(str(x))


# Hand-made golden inputs: one account trading XRP on the order exchange and the wallet.
GOLDEN_ROWS = {
    "major_bars": [
        bar("BTC", "USD", "day", 9900, 10200, 9800, 10100, 1509494400),
        bar("BTC", "USD", "day", 11900, 12300, 11700, 12100, 1512086400),
        bar("BTC", "USD", "day", 14900, 15200, 14800, 15100, 1514764800),
        bar("BTC", "USD", "hour", 12400, 12600, 12400, 12600, 1512122400),
        bar("XRP", "BTC", "day", "0.00002", "0.00003", "0.00001", "0.00002", 1509494400),
        bar("XRP", "BTC", "day", "0.00004", "0.00005", "0.00003", "0.00004", 1512086400),
        bar("XRP", "BTC", "day", "0.00010", "0.00011", "0.00009", "0.00010", 1514764800),
        bar("ETH", "BTC", "day", "0.05", "0.06", "0.04", "0.05", 1509494400),
    ],
    "fx_rates": [("2017-11-01", "1.25"), ("2017-12-01", "1.28"), ("2018-01-01", "1.20")],
    "order_lines": [
        (1, "o1", "BTC-XRP", "LIMIT_BUY", "600", "0.00002", "0.00003", "0.012", "11/2/2017 8:00:00 AM", "11/2/2017 9:00:00 AM", EXPORTED),
        (1, "o1", "BTC-XRP", "LIMIT_BUY", "400", "0.00002", "0.00002", "0.008", "11/2/2017 8:00:00 AM", "11/2/2017 9:00:00 AM", EXPORTED),
        (1, "o2", "BTC-XRP", "LIMIT_BUY", "1000", "0.00004", "0.0001", "0.04", "12/1/2017 9:00:00 AM", "12/1/2017 10:00:00 AM", EXPORTED),
        (1, "o3", "BTC-XRP", "LIMIT_SELL", "500", "0.00006", "0.000075", "0.03", "12/15/2017 3:00:00 PM", "12/15/2017 3:30:00 PM", EXPORTED),
        (1, "o4", "BTC-XRP", "LIMIT_SELL", "600", "0.0001", "0.00015", "0.06", "12/31/2017 11:00:00 PM", "1/5/2018 12:05:00 AM", EXPORTED),
    ],
    "transfers": [
        (1, "deposit", "11/03/2017", "BTC", "0.5", EXPORTED),
        (1, "deposit", "11/03/2017", "ETH", "1.5", EXPORTED),
        (1, "deposit", "11/03/2017", "ETH", "0.5", EXPORTED),
        (1, "withdrawal", "12/20/2017", "ETH", "0.5", EXPORTED),
    ],
    "wallet_legs": [
        (1, "Nov 02, 2017, 9:15", "h1", "payment", "1000", "XRP", None, None, "1000", EXPORTED),
        (1, "Dec 15, 2017, 14:00", "h2", "exchange", "-100", "XRP", None, None, "900", EXPORTED),
        (1, "Dec 15, 2017, 14:00", "h2", "exchange", "-150", "XRP", None, None, "750", EXPORTED),
        (1, "Dec 15, 2017, 14:00", "h2", "exchange", "0.01", "BTC", "addr1", "issuer1", "0.01", EXPORTED),
        (1, "Dec 15, 2017, 14:00", "h2", "ripple_network_fee", "-0.5", "XRP", None, None, "749.5", EXPORTED),
        (1, "Jan 05, 2018, 8:00", "h3", "exchange", "-250", "XRP", None, None, "499.5", EXPORTED),
    ],
}


@pytest.fixture(scope="session")
def golden_dir(spark):
    folder = tempfile.mkdtemp(prefix="acbflow-golden-")
    return write_tables(spark, folder, GOLDEN_ROWS)
