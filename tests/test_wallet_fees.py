"""A transaction's fee counts once, with its first leg, when that is asked for."""

from __future__ import annotations

from acbflow.operators.prices import price_table
from acbflow.operators.wallet import activity, fee_once_settled_legs, normalize_wallet_legs, wallet_rows
from acbflow.schemas import RAW_SCHEMAS
from tests.conftest import EXPORTED, D


def test_fee_counts_with_the_first_leg(spark):
    leg = lambda time, ref, kind, amount: (1, time, ref, kind, amount, "XRP", None, None, None, EXPORTED)
    raw = [
        leg("Jan 02, 2018, 9:00", "h1", "exchange", "-100"), leg("Jan 02, 2018, 9:00", "h1", "exchange", "50"), leg("Jan 02, 2018, 9:05", "h1", "exchange", "-7"),
        leg("Jan 02, 2018, 9:05", "h1", "ripple_network_fee", "-2"), leg("Jan 02, 2018, 9:00", "h2", "payment", "-10"), leg("Jan 02, 2018, 9:00", "h2", "ripple_network_fee", "-2"),
        leg("Jan 02, 2018, 9:30", "h3", "exchange", "-0"), leg("Jan 02, 2018, 9:20", "h3", "exchange", "4"), leg("Jan 02, 2018, 9:20", "h3", "ripple_network_fee", "-1"),
    ]
    points = spark.sql("select 'XRP' asset, 'BTC' quote, timestamp '2018-01-01' ts, cast(0.5 as decimal(30,20)) price, 3600 resolution_s")
    legs = normalize_wallet_legs(spark.createDataFrame(raw, RAW_SCHEMAS["wallet_legs"]))
    rows = wallet_rows(activity(fee_once_settled_legs(legs, price_table(points)))).collect()
    # The last row settles for nothing without its transaction's fee, but stays, as it usually carries that.
    assert {(r["ts"].strftime("%H:%M"), r["kind"], r["qty"], r["fee"], r["settle"]) for r in rows} == {
        ("09:00", "buy", D(50), D(2), D(26)), ("09:00", "sell", D(110), D(2), D(56)), ("09:05", "sell", D(7), D(0), D("3.5")), ("09:20", "buy", D(4), D(1), D("2.5")), ("09:30", "sell", D(0), D(0), D(0)),
    }
