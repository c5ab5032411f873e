"""Price and venue parsing rules on small made-up rows, including malformed ones."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from acbflow.plans import venues
from tests.conftest import EXPORTED, write_tables


def _dir(spark, rows):
    return write_tables(spark, tempfile.mkdtemp(prefix="acbflow-parse-"), rows)


def test_fills_take_highest_unit_price_as_number(spark):
    rows = {
        "order_lines": [
            (1, "o1", "btc-xrp ", "LIMIT_BUY", "1", "9.5", None, "9.5", "1/1/2018 1:00:00 AM", "1/1/2018 1:00:00 AM", EXPORTED),
            (1, "o1", "BTC-XRP", "LIMIT_BUY", "1", "10.5", "0.1", "10.5", "1/1/2018 1:00:00 AM", "1/1/2018 1:00:00 AM", EXPORTED),
            (1, "o2", "USDT-BTC", "MARKET_SELL", "1,000", "1", None, "1", "1/1/2018 1:00:00 AM", "1/2/2018", EXPORTED),
        ]
    }
    d = _dir(spark, rows)
    fills = {r["order_id"]: r for r in venues.consolidate_order_fills(spark, d).collect()}
    assert fills["o1"]["unit_price"] == Decimal("10.5") and fills["o1"]["qty"] == 2 and fills["o1"]["fee"] == Decimal("0.1")
    assert fills["o2"]["kind"] == "market_sell" and fills["o2"]["qty"] is None
    assert fills["o2"]["asset"] == "BTC" and fills["o2"]["quote"] == "USDT"


def test_wallet_kinds(spark):
    rows = {
        "wallet_legs": [
            (1, " Jan 03, 2018, 0:06", "h", " EXCHANGE ", "-5", "XRP", None, None, None, EXPORTED),
            (1, "Jan 03, 2018, 0:06", "h", "trust_set", "1", "XRP", None, None, None, EXPORTED),
            (1, "Jan 03, 2018, 0:06", "h", "payment", "0", "XRP", None, None, None, EXPORTED),
            (1, "Jan 03, 2018, 0:06", "h", "RIPPLE_NETWORK_FEE", "-0.000012", "XRP", None, None, None, EXPORTED),
        ]
    }
    d = _dir(spark, rows)
    kinds = sorted((r["kind"], r["qty"]) for r in venues.normalize_wallet_legs(spark, d).collect())
    assert kinds == [("fee", Decimal("0.000012")), ("sell", Decimal("0")), ("sell", Decimal("5")), ("unknown", Decimal("1"))]
    fees = venues.wallet_fees_by_hash(spark, d).collect()
    assert fees[0]["fee"] == Decimal("0.000012") and fees[0]["fee_legs"] == 1
