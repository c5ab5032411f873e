"""Gains when both sides of a trade are booked.

Buying a coin with BTC or ETH also sells that BTC or ETH. Each such trade gets a counter
row in the pool of its quote currency. Holdings of a pool stop at 0: coins sold beyond
them came from outside and have no cost here.

Each pool is walked once in ledger order, in Arrow batches with the pool's state carried
across them, so memory stays at one batch.
"""

from __future__ import annotations

from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acbflow.functions.arrowdec import div_half_up, from_unscaled, unscaled
from acbflow.functions.numbers import exact_product
from acbflow.functions.times import year_of
from acbflow.operators.costbase import DEFAULT, pool_order
from acbflow.schemas import BROKER, CENTS, MONEY, ORDERS, POSITION_KINDS, QTY, TRADE_KINDS

COINS = ("BTC", "ETH")
CENT = 10**14  # in units of the 16th place


def two_sided_ledger(valued: DataFrame) -> DataFrame:
    """Position rows of a valued ledger with a counter row for each trade against BTC or ETH."""
    rows = valued.filter(F.col("kind").isin(*POSITION_KINDS)).select("account", "venue", "asset", "ts", "ref", "kind", "qty", "settle", "price", "quote", "settle_usd", "quote_usd")
    traded = rows.filter(
        F.col("kind").isin(*TRADE_KINDS) & F.col("venue").isin(ORDERS, BROKER) & F.col("quote").isin(*COINS) & (F.col("quote") != F.col("asset"))
    )
    other = F.when(F.col("kind") == "buy", "sell").otherwise("buy")
    counter = traded.withColumns({
        "asset": F.col("quote"), "kind": other, "qty": F.col("settle").cast(QTY),
        "settle_usd": exact_product(F.col("settle"), F.col("quote_usd"), 16).cast(MONEY),
    })
    return rows.unionByName(counter).drop("quote_usd")


def _sales(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gain of every sale; rows arrive sorted by pool and ledger order. ``held`` and ``book`` are the pool's."""
    pool, held, book = None, 0, 0
    for batch in batches:
        keys = list(zip(*(batch.column(c).to_pylist() for c in ("account", "venue", "asset"))))
        kinds = batch.column("kind").to_pylist()
        at, gains, uncovered = [], [], []
        for i, (key, kind, qty, amount) in enumerate(zip(keys, kinds, unscaled(batch.column("qty"), 16), unscaled(batch.column("settle_usd"), 16))):
            if key != pool:
                pool, held, book = key, 0, 0
            qty = qty or 0
            if kind != "sell":
                held += qty
                book = None if book is None or amount is None else book + amount
                continue
            if held == 0:
                cost = 0
            else:
                cost = None if book is None else div_half_up(book * min(qty, held), held)
                book = None if book is None else book - cost
            at.append(i)
            gains.append(None if cost is None or amount is None else div_half_up(amount - cost, CENT) * CENT)
            uncovered.append(qty > held)
            held = max(held - qty, 0)
        taken = batch.take(pa.array(at, pa.int64()))
        yield pa.RecordBatch.from_arrays([*(taken.column(c) for c in ("account", "asset", "ts")), from_unscaled(gains, 16), pa.array(uncovered, pa.bool_())], ["account", "asset", "ts", "gain_usd", "uncovered"])


def two_sided_gains(ledger: DataFrame) -> DataFrame:
    """Yearly gains per account and asset of a two-sided ledger."""
    pool = list(DEFAULT.pool)
    rows = ledger.repartition(*pool).sortWithinPartitions(*pool, *pool_order(DEFAULT))
    sales = rows.mapInArrow(_sales, "account long, asset string, ts timestamp, gain_usd decimal(38,16), uncovered boolean")
    return sales.groupBy("account", year_of("ts").cast("int").alias("year"), "asset").agg(
        F.sum(F.col("gain_usd").cast(CENTS)).cast(CENTS).alias("gain_usd"),
        F.count(F.lit(1)).alias("sales"),
        F.count_if("uncovered").alias("uncovered"),
        F.count_if(F.col("gain_usd").isNull()).alias("null_gains"),
    )
