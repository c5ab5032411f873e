"""Jobs that value the ledger, run the cost base under each policy and report gains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acbflow.functions.times import hours_between, year_of
from acbflow.operators import costbase, ledger, losses, reports, two_sided
from acbflow.operators.asof import asof_join, pair_series
from acbflow.operators.costbase import COSTED_COLUMNS, CROSS_VENUE, DEFAULT, WITHDRAWAL_DISPOSAL, Policy
from acbflow.operators.valuation import VALUED_COLUMNS
from acbflow.plans import build
from acbflow.plans.tables import store_for
from acbflow.plans.venues import SEQUENCED_LEDGER_SQL
from acbflow.schemas import BROKER, ORDERS, QUOTE_PRICE, SUM16
from acbflow.session import materialize

POLICY_COLUMNS = [
    "account", "venue", "asset", "ts", "ref", "kind", "qty_before",
    "book_before", "book_after", "book_before_usd", "book_after_usd", "status",
]


# -- valuation


def value_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger row with USD and CAD rates, USD values and a status."""
    t = build.tables(spark, data_dir)
    return build.valued(t).select(*VALUED_COLUMNS)


def value_ledger_own_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row valued through its own quote currency instead of assuming BTC."""
    t = build.tables(spark, data_dir)
    v = build.valued(t, policy=Policy(own_quote=True))
    return v.select(
        "account", "venue", "ref", "ts", "asset", "quote", "kind", "quote_usd", "unit_usd",
        F.col("settle_usd").cast(SUM16), "status",
    )


def asof_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every ledger row, the latest BTC/USD quote strictly before it, however old."""
    t = build.tables(spark, data_dir)
    p = build.prices(t)
    looked = asof_join(build.combined(t, p), {"btc_usd": pair_series(p, "BTC", "USD")})
    return looked.select(
        "account", "venue", "ref", "ts", "asset", "kind",
        F.col("btc_usd_ts").alias("quote_ts"), F.col("btc_usd_price").cast(QUOTE_PRICE).alias("quote_price"),
    )


def stale_quote_usage(spark: SparkSession, data_dir: str, max_age_hours: float = 24.0) -> DataFrame:
    """Age of the BTC/USD quote valuing each row, per venue and year, with stale counts."""
    looked = asof_price_lookup(spark, data_dir)
    age = hours_between(F.col("ts"), F.col("quote_ts"))
    return (
        looked.withColumn("year", year_of("ts"))
        .withColumn("_age", age)
        .groupBy("venue", "year")
        .agg(
            F.count("quote_ts").alias("rows"),
            F.sum(F.when(F.col("_age") > max_age_hours, 1).otherwise(0)).cast("long").alias("stale_rows"),
            F.sum(F.when(F.col("quote_ts").isNull(), 1).otherwise(0)).cast("long").alias("unmatched"),
            F.max("_age").alias("max_age_hours_seen"),
        )
    )


def unpriced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows that cannot be valued, naming the first missing rate."""
    t = build.tables(spark, data_dir)
    v = build.valued(t)
    needs_btc = (F.col("venue") != BROKER) | (F.col("quote") == "BTC")
    missing = (
        F.when(F.col("price").isNull(), F.lit("asset_btc"))
        .when(needs_btc & F.col("btc_usd_ts").isNull(), F.lit("btc_usd"))
        .when(F.col("usd_cad").isNull(), F.lit("usd_cad"))
        .otherwise(F.lit("btc_usd"))
    )
    return v.filter((F.col("status") == "unpriced") | F.col("usd_cad").isNull()).select(
        "account", "venue", "ref", "ts", "asset", "kind", missing.alias("missing")
    )


def non_btc_quote_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows valued as if quoted in BTC although their market is not, per account and market."""
    t = build.tables(spark, data_dir)
    return (
        build.valued(t)
        .filter(F.col("status") == "non_btc_quote")
        .groupBy("account", "venue", "quote", "asset")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum("settle").cast(SUM16).alias("settle_sum"),
        )
    )


# -- cost base


def _costed(t, policy: Policy = DEFAULT, keep: bool = True) -> DataFrame:
    return build.costed(t, policy, keep)


def cost_base_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The moving-average cost base per (account, venue, asset) in BTC and USD.

    The costed ledger is written once and read back, so reports on it never recompute it.
    """
    t = build.tables(spark, data_dir)
    out = _costed(t).select(*COSTED_COLUMNS)
    return store_for(spark, data_dir).write(out, "costed_ledger", sort_by=["account", "venue", "asset", "ts"])


def cost_base_cross_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cost base with one pool per account and asset across all venues."""
    return _costed(build.tables(spark, data_dir), CROSS_VENUE, keep=False).select(*POLICY_COLUMNS)


def cost_base_withdrawals_as_disposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cost base with withdrawals removing average cost instead of adding."""
    return _costed(build.tables(spark, data_dir), WITHDRAWAL_DISPOSAL, keep=False).select(*POLICY_COLUMNS)


def cost_base_fee_once_per_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cost base counting each wallet transaction's fee once."""
    return _costed(build.tables(spark, data_dir), Policy(fee_once_per_hash=True), keep=False).select(*POLICY_COLUMNS)


def cost_base_wallet_fee_reduces_proceeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cost base with wallet fees subtracted from sale proceeds."""
    return _costed(build.tables(spark, data_dir), Policy(wallet_fee_reduces_proceeds=True), keep=False).select(*POLICY_COLUMNS)


def cost_base_usd_from_settle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cost base with the USD book run from fee-inclusive settlements at BTC/USD."""
    return _costed(build.tables(spark, data_dir), Policy(usd_from_settle=True), keep=False).select(*POLICY_COLUMNS)


def cost_base_cad_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """A third book in CAD, and CAD gains of sales from CAD cost."""
    costed = _costed(build.tables(spark, data_dir), Policy(cad_book=True))
    return reports.cad_book_gains(costed).select(
        "account", "venue", "asset", "ts", "ref", "kind", "settle_cad", "book_before_cad", "book_after_cad", "gain_cad"
    )


def oversold_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pools where a sale exceeds holdings or opens the pool, with the first offending row."""
    return reports.oversold_pools(_costed(build.tables(spark, data_dir)), DEFAULT)


def cost_base_strict_oversell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Costed rows of pools that never oversell; the others are stored as a side output."""
    t = build.tables(spark, data_dir)
    costed = materialize(_costed(t))
    bad = reports.oversold_pools(costed, DEFAULT)
    store_for(spark, data_dir).write(bad, "oversold_pools")
    keys = ["account", "venue", "asset"]
    return costed.join(bad.select(*keys), on=keys, how="left_anti").select(*POLICY_COLUMNS)


def blocked_cost_base_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cost base by composing per-block affine book updates, for very large pools."""
    from acbflow.operators.blocked import blocked_cost_base

    t = build.tables(spark, data_dir)
    rows = ["account", "venue", "asset", "ts", "ref", "kind", "qty", "price", "quote", "settle", "settle_usd", "status"]
    return blocked_cost_base(build.valued(t).select(*rows)).select(
        "account", "venue", "asset", "ts", "ref", "kind", "qty_before", "book_after", "book_after_usd", "status"
    )


# -- windows over the ledger


def _sequenced(t) -> DataFrame:
    return ledger.assign_sequence(build.combined(t))


def holdings_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings of each pool just before each row, in sequence order."""
    t = build.tables(spark, data_dir)
    return costbase.holdings_before(_sequenced(t)).select("account", "venue", "asset", "seq", "ts", "kind", "qty", "qty_before")


def holdings_before_strict_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings before each row counting strictly earlier times only."""
    t = build.tables(spark, data_dir)
    return costbase.holdings_before(_sequenced(t), ties="strict").select(
        "account", "venue", "asset", "seq", "ts", "kind", "qty", "qty_before"
    )


def net_invested_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net quote amount invested in each pool strictly before each row's time."""
    t = build.tables(spark, data_dir)
    return costbase.net_invested_before(_sequenced(t)).select("account", "venue", "asset", "seq", "ts", "net_before")


def provisional_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order venue's provisional book: one ACB step on the net invested amount."""
    t = build.tables(spark, data_dir)
    orders_only = ledger.assign_sequence(build.combined(t).filter(F.col("venue") == ORDERS))
    return costbase.provisional_book(orders_only).select(
        "account", "venue", "asset", "seq", "ts", "kind", "book_before", "book_after"
    )


# -- gains


def realized_gains_per_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale's proceeds, released cost and gain in USD and CAD."""
    t = build.tables(spark, data_dir)
    return build.gains(t)


def yearly_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realized gains per account, calendar year and asset across venues."""
    t = build.tables(spark, data_dir)
    return reports.yearly_gains(build.gains(t))


def gain_by_venue_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain subtotals per account, venue, year and asset."""
    t = build.tables(spark, data_dir)
    return reports.gain_by_venue_asset(build.gains(t))


def quote_basis_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale, the quote-currency book's proceeds, cost and gain at the sale's BTC/USD rate."""
    t = build.tables(spark, data_dir)
    return reports.quote_basis_gains(_costed(t))


def gain_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The finished report: every account's sales in order, then its yearly totals, as numbered lines.

    It is stored so that each account's lines lie together, in order.
    """
    t = build.tables(spark, data_dir)
    lines = reports.gain_loss_report(build.costed(t)).repartitionByRange("account", "line")
    return store_for(spark, data_dir).write(lines, "gain_loss_report", sort_by=["account", "line"])


def acb_schedule_by_tax_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """CAD proceeds, cost and gain per account, tax year and asset, as a capital-gains schedule lists them."""
    costed = _costed(build.tables(spark, data_dir), Policy(cad_book=True))
    return reports.gains_schedule(reports.cad_book_gains(costed))


def superficial_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose loss is denied because the asset was bought within 30 days and is still held."""
    costed = _costed(build.tables(spark, data_dir), Policy(cad_book=True))
    return losses.superficial_losses(reports.cad_book_gains(costed))


def two_sided_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly gains when BTC or ETH spent on another coin counts as sold; the two-sided ledger is stored."""
    valued = build.valued(build.tables(spark, data_dir), policy=Policy(own_quote=True))
    ledger = store_for(spark, data_dir).write(two_sided.two_sided_ledger(valued), "two_sided_ledger")
    return two_sided.two_sided_gains(ledger)


POLICIES = {
    "default": DEFAULT,
    "cross_venue": CROSS_VENUE,
    "withdrawal_disposal": WITHDRAWAL_DISPOSAL,
    "cross_venue_withdrawal_disposal": Policy(pool=("account", "asset"), disposal_kinds=("sell", "withdrawal")),
}


def yearly_gains_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly gains under each pool and withdrawal policy, side by side.

    The valued ledger does not depend on these policies. It is shuffled once, by columns
    that are part of every pool.
    """
    t = build.tables(spark, data_dir)
    valued = build.valued(t).drop("btc_usd_ts", "usd_cad_ts").repartition("account", "asset")
    out = None
    for name, policy in POLICIES.items():
        part = reports.yearly_gains(reports.realized_gains(costbase.cost_base(valued, policy, by_pool=True)))
        part = part.select(F.lit(name).alias("policy"), *part.columns)
        out = part if out is None else out.unionByName(part)
    return out



# The same results as DuckDB SQL over the raw tables (registered as views under their names); the tests compare both.
HOLDINGS_BEFORE_SQL = (
    "WITH rows AS (SELECT * FROM (" + SEQUENCED_LEDGER_SQL + r""") WHERE kind IN ('buy', 'sell', 'deposit', 'withdrawal'))
SELECT account, venue, asset, seq, ts, kind, qty,
    CAST(coalesce(sum(CASE WHEN kind = 'sell' THEN -coalesce(qty, 0) ELSE coalesce(qty, 0) END) OVER (
        PARTITION BY account, venue, asset ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
        AS DECIMAL(38, 16)) AS qty_before
FROM rows
"""
)

NET_INVESTED_BEFORE_SQL = (
    "WITH rows AS (SELECT * FROM (" + SEQUENCED_LEDGER_SQL + r""") WHERE kind IN ('buy', 'sell', 'deposit', 'withdrawal'))
SELECT account, venue, asset, seq, ts,
    CAST(coalesce(sum(CASE WHEN kind = 'sell' THEN -coalesce(settle, 0) ELSE coalesce(settle, 0) END) OVER (
        PARTITION BY account, venue, asset ORDER BY epoch_us(ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
        AS DECIMAL(38, 16)) AS net_before
FROM rows
"""
)
