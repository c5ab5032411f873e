"""The ACB scan: hand-checked edge cases and a randomized check against a plain recurrence."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampType

from acbflow.operators.costbase import CROSS_VENUE, DEFAULT, Policy, cost_base

UTC = dt.timezone.utc
T0 = dt.datetime(2018, 1, 1, tzinfo=UTC)
D16 = DecimalType(30, 16)

VALUED = StructType(
    [
        StructField("account", LongType()),
        StructField("venue", StringType()),
        StructField("ref", StringType()),
        StructField("ts", TimestampType()),
        StructField("asset", StringType()),
        StructField("quote", StringType()),
        StructField("kind", StringType()),
        StructField("qty", D16),
        StructField("price", D16),
        StructField("settle", D16),
        StructField("quote_usd", D16),
        StructField("usd_cad", D16),
        StructField("unit_usd", D16),
        StructField("settle_usd", D16),
        StructField("status", StringType()),
    ]
)


def row(ref, minutes, kind, qty, settle, account=1, venue="orders", asset="XRP", settle_usd=None):
    s = Decimal(str(settle))
    usd = s if settle_usd is None else Decimal(str(settle_usd))
    return (account, venue, ref, T0 + dt.timedelta(minutes=minutes), asset, "BTC", kind, Decimal(str(qty)), Decimal(1), s,
            Decimal(1), Decimal(1), Decimal(1), usd, "ok")


def books(spark, rows, policy=DEFAULT):
    out = cost_base(spark.createDataFrame(rows, VALUED), policy).collect()
    return {r["ref"]: r for r in out}


def test_full_sale_then_rebuy(spark):
    b = books(spark, [row("a", 0, "buy", 10, 100), row("b", 1, "sell", 10, 150), row("c", 2, "buy", 1, 7)])
    assert [b[k]["book_after"] for k in "abc"] == [Decimal(100), Decimal(0), Decimal(7)]


def test_sale_rounds_to_16_places(spark):
    b = books(spark, [row("a", 0, "buy", 3, 1), row("b", 1, "sell", 1, 1)])
    assert b["b"]["book_after"] == Decimal("0.6666666666666667")


def test_tied_sells_sequence_and_strict(spark):
    rows = [row("a", 0, "buy", 10, 100), row("b", 5, "sell", 5, 60), row("c", 5, "sell", 5, 60)]
    b = books(spark, rows)
    assert (b["b"]["book_after"], b["c"]["book_after"]) == (Decimal(50), Decimal(0))
    s = books(spark, rows, Policy(ties="strict"))
    assert (s["b"]["book_after"], s["c"]["book_after"]) == (Decimal(50), Decimal(25))


def test_opening_sell_and_oversell(spark):
    b = books(spark, [row("a", 0, "sell", 5, 100)])
    assert b["a"]["status"] == "oversold" and b["a"]["book_before"] == 0 and b["a"]["book_after"] == 100
    b = books(spark, [row("a", 0, "buy", 10, 100), row("b", 1, "sell", 15, 10)])
    assert b["b"]["status"] == "oversold" and b["b"]["book_after"] == Decimal(-50)


def test_null_amount_poisons_the_rest(spark):
    rows = [row("a", 0, "buy", 10, 100), row("b", 1, "buy", 1, 1), row("c", 2, "sell", 1, 1)]
    rows[1] = rows[1][:13] + (None, "unpriced")
    b = books(spark, rows)
    assert b["a"]["book_after_usd"] == 100 and b["b"]["book_after_usd"] is None and b["c"]["book_after_usd"] is None
    assert b["c"]["book_after"] is not None


def test_withdrawal_adds_by_default_and_removes_as_disposal(spark):
    rows = [row("a", 0, "deposit", 2, 0.1), row("b", 1, "withdrawal", 0.5, 0.025)]
    assert books(spark, rows)["b"]["book_after"] == Decimal("0.125")
    d = books(spark, rows, Policy(disposal_kinds=("sell", "withdrawal")))
    assert d["b"]["book_after"] == Decimal("0.075") and d["b"]["qty_before"] == 2


def test_cross_venue_pool(spark):
    rows = [row("a", 0, "buy", 10, 100, venue="orders"), row("b", 1, "sell", 5, 1, venue="wallet")]
    assert books(spark, rows)["b"]["status"] == "oversold"
    assert books(spark, rows, CROSS_VENUE)["b"]["book_after"] == Decimal(50)


def _recurrence(rows):
    """Plain recurrence over one pool's rows in ledger order."""
    out, book, held, first = {}, None, Decimal(0), True
    for r in sorted(rows, key=lambda r: (r[3], r[6] == "sell", r[2])):
        kind, qty, amount = r[6], r[7], r[9]
        if first:
            after, first = amount, False
        elif kind == "sell":
            after = None if book is None or held == 0 else (book * (held - qty) / held).quantize(Decimal("1e-16"), ROUND_HALF_UP)
        else:
            after = None if book is None else book + amount
        out[r[2]] = (held, after)
        book = after
        held += -qty if kind == "sell" else qty
    return out


def test_matches_plain_recurrence_on_random_pools(spark):
    rnd = random.Random(5)
    rows = []
    for account in range(6):
        held = Decimal(0)
        for i in range(60):
            if held > 0 and rnd.random() < 0.4:
                q = (held * Decimal(rnd.randrange(1, 100)) / 100).quantize(Decimal("1e-8"))
                kind, held = "sell", held - q
            else:
                q = Decimal(rnd.randrange(1, 10**6)) / 10**4
                kind, held = "buy", held + q
            amount = Decimal(rnd.randrange(1, 10**9)) / 10**8
            rows.append(row(f"{account}-{i:03d}", i * 7 + rnd.randrange(0, 3), kind, q, amount, account=account))
    # Many small partitions: the result must not depend on how rows are split.
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        got = books(spark, rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    for account in range(6):
        ref = _recurrence([r for r in rows if r[0] == account])
        for k, (held, after) in ref.items():
            assert got[k]["qty_before"] == held, k
            assert got[k]["book_after"] == after, k


def test_cost_is_conserved_without_oversell(spark):
    """Cost added equals cost released plus the final book, and a full sale leaves 0 (made-up trades)."""
    from hypothesis import given, settings
    from hypothesis import strategies as st

    trades = st.lists(st.tuples(st.booleans(), st.integers(1, 10**6), st.integers(1, 10**8)), min_size=1, max_size=25)

    @settings(max_examples=8, deadline=None)
    @given(trades)
    def check(steps):
        rows, held = [], Decimal(0)
        for i, (sell, q, a) in enumerate(steps):
            qty = Decimal(q) / 100
            if sell and held > 0 and i > 0:
                qty = min(qty, held)
                rows.append(row(f"r{i:02d}", i, "sell", qty, Decimal(a) / 10**4))
                held -= qty
            else:
                rows.append(row(f"r{i:02d}", i, "buy", qty, Decimal(a) / 10**4))
                held += qty
        b = books(spark, rows)
        added = sum(r[9] for r in rows if r[6] == "buy")
        released = sum(b[r[2]]["book_before"] - b[r[2]]["book_after"] for r in rows if r[6] == "sell")
        last = b[max(b)]["book_after"]
        sells = sum(1 for r in rows if r[6] == "sell")
        assert abs(added - released - last) <= Decimal("1e-16") * max(sells, 1)
        if held == 0:
            assert last == 0

    check()
