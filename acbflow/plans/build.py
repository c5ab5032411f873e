"""Shared stages of the jobs: from raw tables to prices, ledgers, valuation and books.

Each stage is a lazy DataFrame plan; nothing is collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from acbflow.operators import broker, orders, wallet
from acbflow.operators.costbase import DEFAULT, Policy, cost_ledger
from acbflow.operators.ledger import combine_ledgers
from acbflow.operators.prices import price_candidates, price_table, union_bars
from acbflow.operators.reports import realized_gains
from acbflow.operators.valuation import value_ledger
from acbflow.plans.stages import stage
from acbflow.schemas import LEDGER_COLUMNS, LEDGER_TABLES, PRICE_TABLES
from acbflow.session import use_utc
from acbflow.sources.tables import Tables


def tables(spark: SparkSession, data_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, data_dir)


def bars(t: Tables) -> DataFrame:
    return union_bars(t.price_bars, t.major_bars)


def candidates(t: Tables) -> DataFrame:
    return price_candidates(bars(t), t.price_downloads, t.fx_rates)


def prices(t: Tables) -> DataFrame:
    """The price table, stored once per session and inputs: every as-of lookup reads it."""
    return stage(t, "prices", PRICE_TABLES, {}, lambda: price_table(candidates(t)))


@dataclass
class Ledgers:
    orders: DataFrame
    wallet: DataFrame
    broker: DataFrame

    def combined(self) -> DataFrame:
        return combine_ledgers(self.orders, self.wallet, self.broker)


def wallet_consolidated(t: Tables, p: DataFrame, policy: Policy = DEFAULT, keep: bool = True) -> DataFrame:
    """Consolidated wallet rows with their activity flag, stored once per session and inputs."""
    params = {"fee_once_per_hash": policy.fee_once_per_hash, "wallet_fee_reduces_proceeds": policy.wallet_fee_reduces_proceeds}

    def make() -> DataFrame:
        legs, times = wallet.distinct_legs(t.wallet_legs), wallet.leg_times(t.wallet_legs)
        if policy.fee_once_per_hash:
            rows = wallet.fee_once_settled_legs(legs, p, times=times)
        else:
            rows = wallet.consolidate_legs(
                wallet.settled_legs(legs, p, fee_reduces_sell_proceeds=policy.wallet_fee_reduces_proceeds, times=times)
            )
        return wallet.activity(rows)

    return stage(t, "wallet_consolidated", ("wallet_legs", *PRICE_TABLES), params, make, keep)


def order_ledger(t: Tables, p: DataFrame, keep: bool = True) -> DataFrame:
    """The order exchange's ledger, stored once per session and inputs."""
    return stage(
        t, "ledger_orders", ("order_lines", "transfers", *PRICE_TABLES), {},
        lambda: orders.order_ledger(t.order_lines, t.transfers, p).select(*LEDGER_COLUMNS), keep,
    )


def wallet_ledger(t: Tables, p: DataFrame, policy: Policy = DEFAULT, keep: bool = True) -> DataFrame:
    return wallet.wallet_rows(wallet_consolidated(t, p, policy, keep)).select(*LEDGER_COLUMNS)


def broker_ledger(t: Tables, keep: bool = True) -> DataFrame:
    """The broker's ledger, stored once per session and inputs."""
    return stage(t, "ledger_broker", ("typed_trades",), {}, lambda: broker.broker_ledger(t.typed_trades).select(*LEDGER_COLUMNS), keep)


def ledgers(t: Tables, p: DataFrame, policy: Policy = DEFAULT, keep: bool = True) -> Ledgers:
    return Ledgers(orders=order_ledger(t, p, keep), wallet=wallet_ledger(t, p, policy, keep), broker=broker_ledger(t, keep))


def combined(t: Tables, p: DataFrame | None = None, policy: Policy = DEFAULT) -> DataFrame:
    """The union of the three stored venue ledgers."""
    p = prices(t) if p is None else p
    return ledgers(t, p, policy).combined()


def valued(t: Tables, p: DataFrame | None = None, policy: Policy = DEFAULT) -> DataFrame:
    p = prices(t) if p is None else p
    return value_ledger(combined(t, p, policy), p, own_quote=policy.own_quote)


def costed(t: Tables, policy: Policy = DEFAULT, keep: bool = True) -> DataFrame:
    """The costed ledger of one policy, stored once per session and inputs; every report reads it.

    Jobs that read it once and need it stored for no other take it without ``keep``.
    """

    def make() -> DataFrame:
        p = prices(t)
        return costed_from(combined(t, p, policy), p, policy)

    return stage(t, "costed", (*LEDGER_TABLES, *PRICE_TABLES), {"policy": repr(policy)}, make, keep)


def costed_from(ledger: DataFrame, p: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """The costed ledger from an already combined ledger and price table."""
    return cost_ledger(ledger, p, policy)


def gains(t: Tables, policy: Policy = DEFAULT) -> DataFrame:
    """Gains per sale, read from the costed ledger where that is stored."""
    return realized_gains(costed(t, policy, keep=False))
