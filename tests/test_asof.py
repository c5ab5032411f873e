"""The strict as-of join against a brute-force search, on rows the test builds."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampType

from acbflow.operators.asof import asof_join

UTC = dt.timezone.utc
BASE = dt.datetime(2018, 1, 1, tzinfo=UTC)

LEFT = StructType([StructField("id", LongType()), StructField("asset", StringType()), StructField("ts", TimestampType())])
QUOTES = StructType(
    [StructField("asset", StringType()), StructField("ts", TimestampType()), StructField("price", DecimalType(30, 20))]
)


def _data(seed: int):
    rnd = random.Random(seed)
    quotes = {}
    for asset in ("XRP", "ETH"):
        # Dense early, then a long gap, then sparse: empty buckets must be bridged.
        times = sorted({rnd.randrange(0, 500) * 600 for _ in range(60)} | {rnd.randrange(4000, 4100) * 3600 for _ in range(5)})
        quotes[asset] = [(BASE + dt.timedelta(seconds=s), Decimal(rnd.randrange(1, 10**6)) / 10**8) for s in times]
    left = []
    for i in range(400):
        asset = rnd.choice(["XRP", "ETH", "LTC"])
        if rnd.random() < 0.3 and quotes.get(asset):
            t = rnd.choice(quotes[asset])[0]  # exactly at a quote: must not match it
        else:
            t = BASE + dt.timedelta(seconds=rnd.randrange(-3600, 4200 * 3600))
        left.append((i, asset, None if i % 97 == 0 else t))
    return left, quotes


def _naive(t):
    return None if t is None else t.astimezone(UTC).replace(tzinfo=None)


def _expected(left, quotes):
    out = {}
    for i, asset, t in left:
        best = None
        for qt, qp in quotes.get(asset, []):
            if t is not None and qt < t and (best is None or qt > best[0]):
                best = (qt, qp)
        out[i] = None if best is None else (_naive(best[0]), best[1])
    return out


@pytest.mark.parametrize("bucket_seconds", [600, 3600, 86400 * 30])
def test_matches_brute_force(spark, bucket_seconds):
    left, quotes = _data(7)
    ldf = spark.createDataFrame(left, LEFT)
    qdf = spark.createDataFrame([(a, t, p) for a, rows in quotes.items() for t, p in rows], QUOTES)
    out = asof_join(ldf, {"q": qdf}, by=["asset"], bucket_seconds=bucket_seconds).collect()
    assert len(out) == len(left)
    expected = _expected(left, quotes)
    for r in out:
        e = expected[r["id"]]
        if e is None:
            assert r["q_ts"] is None and r["q_price"] is None, r
        else:
            assert r["q_ts"] == e[0] and r["q_price"] == e[1], r


def test_several_slots_one_pass(spark):
    left, quotes = _data(11)
    ldf = spark.createDataFrame([(i, "X", t) for i, _, t in left], LEFT)
    slots = {
        "x": spark.createDataFrame([(t, p) for t, p in quotes["XRP"]], "ts timestamp, price decimal(30,20)"),
        "e": spark.createDataFrame([(t, p) for t, p in quotes["ETH"]], "ts timestamp, price decimal(30,20)"),
    }
    out = {r["id"]: r for r in asof_join(ldf, slots).collect()}
    ex = _expected([(i, "XRP", t) for i, _, t in left], quotes)
    ee = _expected([(i, "ETH", t) for i, _, t in left], quotes)
    for i, r in out.items():
        assert (r["x_ts"], r["x_price"]) == (ex[i] or (None, None))
        assert (r["e_ts"], r["e_price"]) == (ee[i] or (None, None))


def test_plan_has_no_nested_loop_join(spark):
    left, quotes = _data(3)
    ldf = spark.createDataFrame(left, LEFT)
    qdf = spark.createDataFrame([(a, t, p) for a, rows in quotes.items() for t, p in rows], QUOTES)
    plan = asof_join(ldf, {"q": qdf}, by=["asset"])._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_lookup_without_keys_leaves_rows_where_they_are(spark):
    left, quotes = _data(5)
    series = spark.createDataFrame(quotes["XRP"], "ts timestamp, price decimal(30,20)")
    rows = spark.createDataFrame(left, LEFT).repartition("id")
    plan = asof_join(rows, {"q": series})._jdf.queryExecution().executedPlan().toString()
    # The rows meet the quotes in the partitions that they came in.
    assert "Exchange hashpartitioning(id" in plan[: plan.index("BroadcastExchange")]
    assert plan[: plan.index("BroadcastExchange")].count("Exchange") == 1
