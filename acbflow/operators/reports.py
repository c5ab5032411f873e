"""Reports over the costed ledger: gains per sale, per year, per venue, and positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from acbflow.functions.numbers import d37, exact_product
from acbflow.functions.times import year_of
from acbflow.operators.windows import line_numbers
from acbflow.schemas import CENTS, SUM16

_WIDE = DecimalType(38, 16)


def _cents(c: F.Column) -> F.Column:
    return F.round(c, 2).cast(CENTS)


def _mul_cents(a: F.Column, b: F.Column) -> F.Column:
    """``round(a * b, 2)`` from unrounded inputs, exact for rates with up to 8 places."""
    return exact_product(
        a, b, 2, a_type=DecimalType(13, 8), b_type=DecimalType(24, 16), more=[(DecimalType(9, 4), DecimalType(28, 16))]
    )


def realized_gains(costed: DataFrame, *kept: str) -> DataFrame:
    """One row per sale: unit price, proceeds, released cost and gain in USD and CAD; columns ``kept`` stay too.

    Each money column is rounded to cents on its own from unrounded inputs, so shown
    proceeds minus shown cost can miss the shown gain by a cent.
    """
    sells = costed.filter(F.col("kind") == "sell")
    cost = d37(d37("book_before_usd") - d37("book_after_usd"))
    gain = F.col("settle_usd") - cost
    quote_cost = d37(d37("book_before") - d37("book_after"))
    return sells.select(
        "account",
        "venue",
        "asset",
        "ts",
        "ref",
        _cents(F.col("unit_usd")).alias("unit_price_usd"),
        _cents(F.col("settle_usd")).alias("proceeds_usd"),
        _cents(cost).alias("cost_usd"),
        _cents(gain).alias("gain_usd"),
        _mul_cents(F.col("quote_usd"), (F.col("settle") - quote_cost).cast(_WIDE)).alias("quote_gain_usd"),
        _mul_cents(F.col("usd_cad"), F.col("unit_usd")).alias("unit_price_cad"),
        _mul_cents(F.col("usd_cad"), gain.cast(_WIDE)).alias("gain_cad"),
        "status",
        *kept,
    )


def _gain_totals(gains: DataFrame, keys: list[str]) -> DataFrame:
    return (
        gains.withColumn("year", year_of("ts"))
        .groupBy(*keys)
        .agg(
            F.sum("gain_usd").cast(CENTS).alias("gain_usd"),
            F.sum("gain_cad").cast(CENTS).alias("gain_cad"),
            F.count(F.lit(1)).alias("sales"),
            F.sum(F.when(F.col("gain_usd").isNull(), 1).otherwise(0)).cast("long").alias("null_gains"),
        )
    )


def yearly_gains(gains: DataFrame) -> DataFrame:
    """Gains per account, calendar year and asset across venues; NULL gains stay counted."""
    return _gain_totals(gains, ["account", "year", "asset"]).select(
        "account", F.col("year").cast(IntegerType()), "asset", "gain_usd", "gain_cad", "sales", "null_gains"
    )


def gain_by_venue_asset(gains: DataFrame) -> DataFrame:
    """Subtotals per account, venue, year and asset; summing over venues gives ``yearly_gains``."""
    return _gain_totals(gains, ["account", "venue", "year", "asset"]).select(
        "account", "venue", F.col("year").cast(IntegerType()), "asset", "gain_usd", "gain_cad", "sales"
    )


def quote_basis_gains(costed: DataFrame) -> DataFrame:
    """Per sale, proceeds, cost and gain of the quote-currency book at the sale's BTC/USD rate."""
    sells = costed.filter(F.col("kind") == "sell")
    quote_cost = d37(d37("book_before") - d37("book_after"))
    return sells.select(
        "account",
        "venue",
        "asset",
        "ts",
        "ref",
        _mul_cents(F.col("quote_usd"), F.col("settle").cast(_WIDE)).alias("proceeds_usd"),
        _mul_cents(F.col("quote_usd"), quote_cost).alias("cost_usd"),
        _mul_cents(F.col("quote_usd"), (F.col("settle") - quote_cost).cast(_WIDE)).alias("gain_usd"),
    )


def cad_book_gains(costed: DataFrame) -> DataFrame:
    """CAD gain of each sale from the CAD book: ``settle_cad - released CAD cost``."""
    gain = d37("settle_cad") - d37(d37("book_before_cad") - d37("book_after_cad"))
    return costed.withColumn("gain_cad", F.when(F.col("kind") == "sell", _cents(gain)))



def oversold_pools(costed: DataFrame, policy) -> DataFrame:
    """Pools with a disposal beyond holdings or an opening disposal, and the first such row.

    One aggregation per pool: partial aggregates combine before the shuffle, so a hot
    pool never gathers its rows in one place.
    """
    from acbflow.operators.costbase import pool_order_key

    pool = list(policy.pool)
    disposal = F.col("kind").isin(*policy.disposal_kinds)
    q = F.coalesce(F.col("qty"), F.lit(0))
    after = d37("qty_before") + F.when(disposal, -q).otherwise(q)
    bad = F.col("status") == "oversold"
    key = pool_order_key(policy)
    grouped = costed.groupBy(*pool).agg(
        F.min(F.when(bad, F.struct(key.alias("k"), F.col("ts").alias("ts"), F.col("ref").alias("ref")))).alias("_first"),
        F.sum(F.when(bad, 1).otherwise(0)).cast("long").alias("rows"),
        F.min(after).cast(SUM16).alias("min_holdings"),
        F.max(F.when(F.col("book_after") < 0, True).otherwise(False)).alias("negative_book"),
    )
    return grouped.filter(F.col("rows") > 0).select(
        *pool,
        F.col("_first.ts").alias("first_ts"),
        F.col("_first.ref").alias("first_ref"),
        "rows",
        "min_holdings",
        "negative_book",
    )


REPORT_COLUMNS = ["account", "line", "section", "year", "venue", "asset", "ts", "ref", "proceeds_usd", "cost_usd", "gain_usd", "gain_cad"]


def gain_loss_report(costed: DataFrame) -> DataFrame:
    """Each account's report as numbered lines: its sales by venue, asset and time, then its yearly totals.

    Sales at the same time stand in ledger order. The totals sum the shown gains, so an
    account's sale lines of a year and asset add up to its total line.
    """
    rest = ("qty", "settle", "quote", "price", "fee")
    gains = realized_gains(costed, *rest).withColumn("year", year_of("ts")).withColumn("_day", F.to_date("ts"))
    order = [F.col(c).asc_nulls_first() for c in ("ts", "ref", *rest)]
    sales = line_numbers(gains, ["account"], ["venue", "asset", "_day"], order, "line").withColumn("section", F.lit("sale"))
    counts = gains.groupBy("account").agg(F.count(F.lit(1)).alias("_sales"))
    place = F.row_number().over(Window.partitionBy("account").orderBy("year", "asset"))
    totals = yearly_gains(gains).withColumn("_place", place).join(counts, "account")
    totals = totals.withColumn("line", F.col("_sales") + F.col("_place")).withColumn("section", F.lit("total"))
    lines = sales.select(*REPORT_COLUMNS).unionByName(totals.select(*[c for c in REPORT_COLUMNS if c in totals.columns]), allowMissingColumns=True)
    return lines.withColumn("year", F.col("year").cast(IntegerType()))


def gains_schedule(cad_gains: DataFrame) -> DataFrame:
    """CAD proceeds, cost and gain of all sales per account, tax year and asset, with a total for each year.

    Takes the rows of ``cad_book_gains``. Amounts are rounded for each sale; a sale without a gain enters no sum.
    """
    sells = cad_gains.filter(F.col("kind") == "sell").withColumn("tax_year", year_of("ts"))
    known = lambda c: F.when(F.col("gain_cad").isNotNull(), _cents(c))
    sells = sells.withColumn("_proceeds", known(F.col("settle_cad"))).withColumn("_cost", known(d37("book_before_cad") - d37("book_after_cad")))
    grouped = sells.groupingSets([["account", "tax_year", "asset"], ["account", "tax_year"]], "account", "tax_year", "asset")
    return grouped.agg(
        F.sum("_proceeds").cast(CENTS).alias("proceeds_cad"),
        F.sum("_cost").cast(CENTS).alias("cost_cad"),
        F.sum("gain_cad").cast(CENTS).alias("gain_cad"),
        F.count(F.lit(1)).alias("sales"),
        F.count_if(F.col("gain_cad").isNull()).alias("null_gains"),
    ).withColumn("tax_year", F.col("tax_year").cast(IntegerType()))


def changed_years(filed: DataFrame, now: DataFrame, before_year: int) -> DataFrame:
    """Groups of two ``yearly_gains`` reports before a year whose gains or number of sales differ."""
    key, values = ["account", "year", "asset"], ["gain_usd", "gain_cad", "sales"]
    side = lambda df, name: df.filter(F.col("year") < before_year).select(*key, F.struct(*values).alias(name))
    both = side(filed, "filed").join(side(now, "now"), key, "full")
    sales = lambda name: F.coalesce(F.col(f"{name}.sales"), F.lit(0)).cast("long")
    differs = sales("filed") != sales("now")
    for c in ("gain_usd", "gain_cad"):
        differs = differs | ~F.col(f"filed.{c}").eqNullSafe(F.col(f"now.{c}"))
    none = F.lit(0).cast(CENTS)
    return both.filter(differs).select(
        *key,
        F.col("filed.gain_cad").alias("filed_gain_cad"),
        F.col("now.gain_cad").alias("gain_cad"),
        (F.coalesce("now.gain_cad", none) - F.coalesce("filed.gain_cad", none)).cast(CENTS).alias("change_cad"),
        sales("filed").alias("filed_sales"),
        sales("now").alias("sales"),
    )
