"""Values that need every digit, and lines that must not reach the ledgers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from acbflow.functions.numbers import exact_quotient
from acbflow.functions.times import parse_epoch_seconds
from acbflow.operators.blocked import blocked_cost_base
from acbflow.operators.costbase import cost_base
from acbflow.operators.orders import consolidate_fills, loadable, normalize_order_lines
from acbflow.schemas import RAW_SCHEMAS
from tests.conftest import EXPORTED, D
from tests.test_costbase import T0, VALUED


@pytest.mark.parametrize("n, d, want", [("1", "1.3345", "0.74934432"), ("100", "3", "33.33333333"), ("2", "3", "0.66666667"), ("-1", "8", "-0.125"), ("1", "0", None)])
def test_quotient_has_eight_true_places(spark, n, d, want):
    row = spark.range(1).select(exact_quotient(F.lit(D(n)).cast("decimal(38,16)"), F.lit(D(d)).cast("decimal(38,16)"), 8)).first()
    assert row[0] == (None if want is None else Decimal(want))


def test_epoch_out_of_range_is_null(spark):
    rows = spark.createDataFrame([("1514764800000000000",), ("1514764800",), ("x",)], "t string").select(parse_epoch_seconds("t").isNull())
    assert [r[0] for r in rows.collect()] == [True, False, True]


def test_rejected_fills_add_nothing_to_their_order(spark):
    line = lambda order, qty, total: (1, order, "BTC-XRP", "LIMIT_BUY", qty, "0.00002", "0.1", total, "11/2/2017 8:00:00 AM", "11/2/2017 9:00:00 AM", EXPORTED)
    raw = spark.createDataFrame([line("mixed", "600", "1"), line("mixed", "88,701.15", "5"), line("bad", "1,0", "7")], RAW_SCHEMAS["order_lines"])
    rows = consolidate_fills(loadable(normalize_order_lines(raw))).select("order_id", "qty", "fee", "total").collect()
    assert [tuple(r) for r in rows] == [("mixed", D(600), D("0.1"), D(1))]


def test_blockwise_books_cross_arrow_batches(spark):
    rows = []
    for account in range(3):
        for i in range(60):
            kind, qty = ("sell", 3) if i % 4 == 3 else ("buy", 7 + i % 5)
            rows.append((account, "orders", f"r{i:03}", T0 + dt.timedelta(hours=i), "XRP", "BTC", kind, D(qty), D("0.0001"), D("0.0007") * (i + 1), D(9000), D("1.3"), D("0.9"), D("6.3") * (i + 1), "ok"))
    valued = spark.createDataFrame(rows, VALUED)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        books = lambda df: {(r["account"], r["ref"]): (r["book_after"], r["book_after_usd"]) for r in df.collect()}
        exact, blocked = books(cost_base(valued)), books(blocked_cost_base(valued))
    finally:
        spark.conf.set(size, before)
    assert exact.keys() == blocked.keys()
    assert all(abs(a - b) < Decimal("1e-13") for k in exact for a, b in zip(exact[k], blocked[k]))


def test_blockwise_scan_keeps_rows_without_a_time_and_makes_no_call_per_pool(spark):
    row = lambda ref, day, kind, qty: (1, "orders", ref, None if day is None else T0 + dt.timedelta(days=day), "XRP", "BTC", kind, D(qty), D("0.1"), D(qty), D(9000), D("1.3"), D(900), D(qty), "ok")
    rows = [row("r0", None, "buy", 4), row("r1", 0, "buy", 6), row("r2", 30, "sell", 5), row("r3", 60, "buy", 2)]
    blocked = blocked_cost_base(spark.createDataFrame(rows, VALUED))
    books = {r["ref"]: (r["qty_before"], r["book_after"]) for r in blocked.collect()}
    assert books == {"r0": (D(0), D(4)), "r1": (D(4), D(10)), "r2": (D(10), D(5)), "r3": (D(5), D(7))}
    plan = blocked._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroupsInPandas" not in plan
