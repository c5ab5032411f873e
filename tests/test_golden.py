"""Raw golden inputs to costed ledger, gains per sale and yearly totals, computed by hand."""

from __future__ import annotations

from decimal import Decimal

from acbflow.plans import gains
from tests.conftest import D


def _by_ref(rows):
    out = {}
    for r in rows:
        key = r["ref"] if r["ref"] is not None else f"{r['asset']}-{r['kind']}"
        out[key] = r
    return out


def test_costed_ledger(spark, golden_dir):
    rows = _by_ref(gains.cost_base_ledger(spark, golden_dir).collect())
    expected = {
        # ref: asset, kind, qty, settle, quote_usd, unit_usd, qty_before, book_after, book_after_usd
        "BTC-deposit": ("BTC", "deposit", 0.5, 0.5, 10000, 10000, 0, 0.5, 5000),
        "ETH-deposit": ("ETH", "deposit", 2, 0.1, 10000, 500, 0, 0.1, 1000),
        "ETH-withdrawal": ("ETH", "withdrawal", 0.5, 0.025, 12500, 625, 2, 0.125, 1312.5),
        "o1": ("XRP", "buy", 1000, 0.02005, 10000, 0.2, 0, 0.02005, 200),
        "o2": ("XRP", "buy", 1000, 0.0401, 12000, 0.48, 1000, 0.06015, 680),
        "o3": ("XRP", "sell", 500, 0.029925, 12500, 0.75, 2000, 0.0451125, 510),
        "o4": ("XRP", "sell", 600, 0.05985, 15000, 1.5, 1500, 0.0270675, 306),
        "h1": ("XRP", "buy", 1000, 0.02, 10000, 0.2, 0, 0.02, 200),
        "h2": ("XRP", "sell", 250, 0.01004, 12500, 0.5, 1000, 0.015, 150),
        "h3": ("XRP", "sell", 250, 0.025, 15000, 1.5, 750, 0.01, 100),
    }
    assert set(rows) == set(expected)
    for ref, (asset, kind, qty, settle, qusd, unit, before, book, book_usd) in expected.items():
        r = rows[ref]
        assert (r["asset"], r["kind"]) == (asset, kind), ref
        assert r["qty"] == D(qty), ref
        assert r["settle"] == D(settle), ref
        assert r["quote_usd"] == D(qusd), ref
        assert r["unit_usd"] == D(unit), ref
        assert r["qty_before"] == D(before), ref
        assert r["book_after"] == D(book), ref
        assert r["book_after_usd"] == D(book_usd), ref
        assert r["status"] == "ok", ref


def test_gains_per_sale(spark, golden_dir):
    rows = _by_ref(gains.realized_gains_per_sale(spark, golden_dir).collect())
    expected = {
        "o3": ("0.75", "375.00", "170.00", "205.00", "186.09", "0.96", "262.40"),
        "o4": ("1.50", "900.00", "204.00", "696.00", "627.08", "1.80", "835.20"),
        "h2": ("0.50", "125.00", "50.00", "75.00", "63.00", "0.64", "96.00"),
        "h3": ("1.50", "375.00", "50.00", "325.00", "300.00", "1.80", "390.00"),
    }
    assert set(rows) == set(expected)
    cols = ["unit_price_usd", "proceeds_usd", "cost_usd", "gain_usd", "quote_gain_usd", "unit_price_cad", "gain_cad"]
    for ref, values in expected.items():
        assert [rows[ref][c] for c in cols] == [Decimal(v) for v in values], ref


def test_yearly_gains(spark, golden_dir):
    rows = {(r["year"], r["asset"]): r for r in gains.yearly_gains(spark, golden_dir).collect()}
    assert rows[(2017, "XRP")]["gain_usd"] == Decimal("280.00")
    assert rows[(2017, "XRP")]["gain_cad"] == Decimal("358.40")
    assert rows[(2018, "XRP")]["gain_usd"] == Decimal("1021.00")
    assert rows[(2018, "XRP")]["gain_cad"] == Decimal("1225.20")
    assert rows[(2017, "XRP")]["sales"] == 2 and rows[(2017, "XRP")]["null_gains"] == 0
    assert len(rows) == 2
