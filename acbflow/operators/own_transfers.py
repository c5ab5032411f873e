"""Pairs exchange transfers with the wallet payments at their other end.

A withdrawal arrives in the wallet as an incoming payment, a deposit leaves it as an
outgoing one, within a day and with up to one percent lost on the way. Equal transfers
and equal payments are counted first, so a group of copies never meets another one row by
row. Quantities are compared within bands of two percent, which keeps accounts with many
transfers a day from joining all of them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acbflow.functions.numbers import parse_decimal
from acbflow.functions.text import clean, lower_clean
from acbflow.functions.times import WALLET_TIME, parse_time
from acbflow.operators.orders import normalize_transfers
from acbflow.schemas import SUM16, SUM20

BAND = math.log(1.02)  # wider than the one percent that may be lost, so at most the next band matters


def _band(qty: str) -> F.Column:
    return F.floor(F.log(F.col(qty).cast("double")) / BAND)


def match_own_transfers(transfers: DataFrame, wallet_legs: DataFrame) -> DataFrame:
    """One row for each transfer line with its candidates: ``matched``, ``ambiguous`` or ``unmatched``.

    Takes raw lines, each pulled once. A transfer is matched if it has one candidate, which is
    no other transfer's candidate.
    """
    kinds = ["account", "kind", "asset"]
    sent = normalize_transfers(transfers).filter(F.col("ts").isNotNull() & F.col("qty").isNotNull())
    sent = sent.groupBy(*kinds, F.to_date("ts").alias("day"), F.col("qty").cast(SUM16).alias("qty")).agg(F.count(F.lit(1)).alias("copies"))

    amount = parse_decimal("amount", 30, 20)
    legs = wallet_legs.filter(lower_clean("type") == "payment").select(
        F.col("account_id").alias("account"),
        F.when(amount > 0, F.lit("withdrawal")).when(amount < 0, F.lit("deposit")).alias("kind"),
        F.upper(clean("asset")).alias("asset"),
        parse_time("time", WALLET_TIME).alias("ts"),
        F.abs(amount).cast(SUM20).alias("leg_qty"),
        clean("hash").alias("ref"),
    ).filter(F.col("kind").isNotNull() & F.col("ts").isNotNull())
    legs = legs.groupBy(*kinds, F.to_date("ts").alias("leg_day"), "leg_qty").agg(F.count(F.lit(1)).alias("legs"), F.min("ref").alias("ref"), F.min("ts").alias("leg_ts"))

    near_days = F.explode(F.sequence(F.date_sub("leg_day", 1), F.date_add("leg_day", 1))).alias("day")
    near_bands = F.explode(F.sequence(_band("leg_qty") - 1, _band("leg_qty") + 1)).alias("band")
    offered = legs.select("*", near_days).select("*", near_bands)
    out, into = (F.when(F.col("kind") == "withdrawal", a).otherwise(b) for a, b in ((F.col("qty"), F.col("leg_qty")), (F.col("leg_qty"), F.col("qty"))))
    # Spark compares decimals of different scales exactly; 99 and 100 keep both sides whole.
    arrives = (into <= out) & (into.cast("decimal(35,20)") * 100 >= out.cast("decimal(35,20)") * 99)
    pairs = sent.filter(F.col("qty") > 0).withColumn("band", _band("qty")).join(offered, [*kinds, "day", "band"]).filter(arrives)
    claims = pairs.groupBy(*kinds, "leg_day", "leg_qty").agg(F.sum("copies").alias("claims"))
    found = pairs.join(claims, [*kinds, "leg_day", "leg_qty"]).groupBy(*kinds, "day", "qty").agg(
        F.sum("legs").alias("candidates"), F.max("claims").alias("claims"), F.min("ref").alias("ref"), F.min("leg_ts").alias("leg_ts")
    )
    rows = sent.join(found, [*kinds, "day", "qty"], "left").withColumn("candidates", F.coalesce("candidates", F.lit(0)).cast("long"))
    matched = (F.col("candidates") == 1) & (F.col("claims") == 1)
    status = F.when(F.col("candidates") == 0, "unmatched").when(matched, "matched").otherwise("ambiguous")
    return rows.select(
        "account", "kind", "day", "asset", "qty", "candidates", status.alias("status"),
        F.when(matched, F.col("ref")).alias("wallet_ref"), F.when(matched, F.col("leg_ts")).alias("wallet_ts"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy"),
    ).drop("_copy")
