"""Balances by export lines, price requests, daily values and trade sizes on small tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from acbflow.operators import balances, broker, costbase
from acbflow.schemas import LEDGER_SCHEMA, RAW_SCHEMAS
from tests.conftest import EXPORTED, D

UTC = dt.timezone.utc
START = dt.datetime(2018, 3, 1, tzinfo=UTC)
LATER = EXPORTED + dt.timedelta(days=1)


def _moves(spark, **rows):
    names = ("order_lines", "transfers", "wallet_legs", "typed_trades")
    return balances.line_moves(*(spark.createDataFrame(rows.get(n, []), RAW_SCHEMAS[n]) for n in names))


def test_venue_balances_by_hand(spark):
    order = lambda market, kind, qty, fee, total, pulled=EXPORTED: (1, "o", market, kind, qty, "1", fee, total, None, "no time", pulled)
    trade = lambda kind, qty, amount, net: (1, kind, "btc", " cad", qty, D(1), amount, None, net, None, None, EXPORTED)
    moves = _moves(
        spark,
        order_lines=[
            order(" btc-xrp", "limit_buy ", "100", "0.1", "2"), order(" btc-xrp", "limit_buy ", "100", "0.1", "2", LATER), order("BTC-XRP", "MARKET_SELL", "40", None, "1"),
            order("BTC", "LIMIT_BUY", "5", "0", "3"), order("BTC-XRP", "SWAP", "9", "0", "9"), order("BTC-XRP", "LIMIT_BUY", "1,000", "0", "9"), order("BTC-XRP", "LIMIT_BUY", "7", "free", "9"), order(None, "LIMIT_BUY", "7", "0", "9"),
        ],
        transfers=[(1, "Deposit", "x", "xrp", "3 ", EXPORTED), (1, "withdrawal", None, "XRP", "63", EXPORTED), (1, "gift", None, "XRP", "1", EXPORTED), (1, "deposit", None, "XRP", None, EXPORTED)],
        wallet_legs=[(1, None, "h", "anything", "-0.00000000000001", "usd", None, None, None, EXPORTED), (1, None, "h", None, "1e5", "USD", None, None, None, EXPORTED)],
        typed_trades=[trade("BUY", None, D(10), D(2)), trade("sell", D(1), None, D(4)), trade("sell", None, D(1), D(4))],
    )
    found = {tuple(r)[:3]: tuple(r)[3:] for r in balances.venue_balances(moves).collect()}
    assert found == {
        (1, "orders", "XRP"): (D(0), 4), (1, "orders", "BTC"): (D("0.9"), 3), (1, "wallet", "USD"): (D("-1e-14"), 1),
        (1, "broker", "BTC"): (D(1), 2), (1, "broker", "CAD"): (D(-6), 2),
    }
    idle = Counter((r["source"], r["reason"]) for r in balances.idle_lines(moves).collect())
    assert idle == Counter([
        ("order_lines", "type: invalid"), ("order_lines", "quantity: invalid"), ("order_lines", "commission: invalid"), ("order_lines", "market: missing"),
        ("transfers", "type: invalid"), ("transfers", "quantity: missing"), ("wallet_legs", "amount: invalid"), ("typed_trades", "quantity: missing"),
    ])
    assert balances.venue_balances(_moves(spark)).count() == 0


def test_provisional_book_counts_earlier_times(spark):
    row = lambda hours, kind, qty, settle: (1, "orders", None, START + dt.timedelta(hours=hours), "XRP", "BTC", kind, D(qty), None, None, D(settle))
    ledger = spark.createDataFrame([row(0, "buy", 3, 9), row(0, "buy", 1, 1), row(30, "sell", 1, 4), row(60, "sell", 2, 5)], LEDGER_SCHEMA)
    found = [(r["book_before"], r["book_after"]) for r in costbase.provisional_book(ledger).orderBy("ts", "settle").collect()]
    # Before the last sale 4 - 1 units are held and 10 - 4 was invested.
    assert found == [(D(0), D(1)), (D(0), D(9)), (D(10), D("7.5")), (D(6), D(2))]


def test_other_trades_are_rejected_with_a_reason(spark):
    trade = lambda kind, date: (1, kind, "btc", "cad", D(1), D(1), D(1), None, D(1), None, date, EXPORTED)
    raw = spark.createDataFrame([trade("buy", "03/01/2018 10:00:00"), trade("swap", "03/01/2018 10:00:00"), trade(None, "03/01/2018 10:00:00"), trade("swap", "soon")], RAW_SCHEMAS["typed_trades"])
    assert sorted(r["reason"] for r in broker.rejected_trades(raw).collect()) == ["date: invalid", "type: invalid", "type: missing"]
