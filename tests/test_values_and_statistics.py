"""Values, positions, quote-book gains, column updates and statistics against plain Python on small tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from acbflow.operators import ledger
from acbflow.operators.costbase import Policy, cost_base
from acbflow.operators.valuation import value_ledger
from acbflow.schemas import LEDGER_SCHEMA, PRICE_TABLE_SCHEMA
from acbflow.session import materialize
from tests.conftest import D

UTC = dt.timezone.utc
START = dt.datetime(2018, 3, 1, tzinfo=UTC)
WIDE = Context(prec=100, rounding=ROUND_HALF_UP)
BOUGHT, SOLD = D("1000.1234567890123456"), D("400.5")


def hour(n: int) -> dt.datetime:
    return START + dt.timedelta(hours=n)


def rounded(x: Decimal, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), context=WIDE)


@pytest.fixture(scope="module")
def prices(spark):
    rows = [
        ("BTC", "USD", hour(0), D("9000.5"), 3600), ("BTC", "USD", hour(10), D(12000), 3600),
        ("USD", "CAD", hour(0), D("1.25"), 86400), ("XRP", "BTC", hour(0), D("0.00002"), 3600), ("XRP", "BTC", hour(20), D("0.5"), 3600),
    ]
    return spark.createDataFrame(rows, PRICE_TABLE_SCHEMA)


@pytest.fixture(scope="module")
def valued(spark, prices):
    row = lambda venue, ref, at, asset, quote, kind, qty, price, settle: (1, venue, ref, hour(at), asset, quote, kind, qty, price, None, settle)
    rows = [
        row("orders", "first", 0, "LTC", "BTC", "buy", D(1), D("0.01"), D("0.01")),
        row("orders", "bought", 10, "XRP", "BTC", "buy", BOUGHT, D("0.00002"), D("0.02")),
        row("orders", "sold", 11, "XRP", "BTC", "sell", SOLD, D("0.00003"), D("0.012")),
        row("wallet", "paid in", 12, "XRP", "BTC", "deposit", D(10), D("0.00002"), D("0.0002")),
        row("broker", None, 13, "BTC", "CAD", "buy", D("0.1"), D(15000), D(1500)),
        row("orders", "other market", 14, "ADA", "ETH", "buy", D(5), D("0.001"), D("0.005")),
    ]
    return materialize(value_ledger(spark.createDataFrame(rows, LEDGER_SCHEMA), prices))


def test_ledger_values_use_the_rates_before_each_row(valued):
    found = {r["ref"]: (r["quote_usd"], r["usd_cad"], r["unit_usd"], r["settle_usd"], r["status"]) for r in valued.collect()}
    early = rounded(D("0.00002") * D("9000.5"), 6)
    assert found == {
        "first": (None, None, None, None, "unpriced"),  # a quote of the same instant does not count
        "bought": (D("9000.5"), D("1.25"), early, rounded(WIDE.multiply(BOUGHT, early), 16), "ok"),
        "sold": (D(12000), D("1.25"), D("0.36"), D("144.18"), "ok"),
        "paid in": (D(12000), D("1.25"), D("0.24"), D("2.4"), "ok"),
        None: (D("0.8"), D("1.25"), D(12000), D(1200), "ok"),
        "other market": (D(12000), D("1.25"), D(12), D(60), "non_btc_quote"),
    }


def test_settlements_enter_the_usd_book_unrounded(spark):
    least = D("1e-16")
    quotes = [("BTC", "USD", hour(0), D("0.4"), 3600), ("USD", "CAD", hour(0), D(1), 3600)]
    row = lambda at, kind, qty, settle: (1, "orders", str(at), hour(at), "XRP", "BTC", kind, D(qty), D(1), None, settle)
    rows = [*(row(at, "buy", 1, least) for at in (1, 2, 3)), row(4, "sell", 1, least), row(5, "buy", 1, least), row(6, "buy", 1, None), row(7, "buy", 1, least)]
    costed = cost_base(value_ledger(spark.createDataFrame(rows, LEDGER_SCHEMA), spark.createDataFrame(quotes, PRICE_TABLE_SCHEMA)), Policy(usd_from_settle=True))
    books = [(r["book_before_usd"], r["book_after_usd"]) for r in costed.orderBy("ts").collect()]
    # 0.4, 0.8 and 1.2 units of the last place; the sale leaves 0.8, rounded to 1.
    assert books == [(0, 0), (0, least), (least, least), (least, least), (least, least), (least, None), (None, None)]


def test_updates_replace_columns_of_known_rows_only(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (None, "c", 30)], "id long, name string, n int")
    updates = spark.createDataFrame([(1, None), (4, 40)], "id long, n int")
    once = ledger.merge_columns(target, updates, ["id"], ["n"])
    assert once.schema == target.schema
    want = Counter([(1, "a", None), (2, "b", 20), (None, "c", 30)])
    assert Counter(map(tuple, once.collect())) == want
    assert Counter(map(tuple, ledger.merge_columns(once, updates, ["id"], ["n"]).collect())) == want


@pytest.fixture(scope="module")
def sales():
    """Sales made up for the test; some have no gain."""
    pick = random.Random(8)
    at = lambda: dt.datetime(pick.choice((2017, 2018)), pick.randrange(1, 13), 5, tzinfo=UTC)
    gain = lambda: None if pick.random() < 0.1 else D(pick.randrange(-500, 900)) / 100
    return [(pick.randrange(12), pick.choice(("orders", "wallet")), pick.choice(("XRP", "ETH")), at(), f"s{i}", D(9), D(1), gain(), D(2)) for i in range(300)]


@pytest.fixture(scope="module")
def gains(spark, sales):
    cents = "decimal(38,2)"
    return spark.createDataFrame(sales, f"account long, venue string, asset string, ts timestamp, ref string, proceeds_usd {cents}, cost_usd {cents}, gain_usd {cents}, gain_cad {cents}")
