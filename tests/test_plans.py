"""Physical plans: no nested-loop joins or cartesian products, filters and pruning reach the scan."""

from __future__ import annotations

import datetime as dt
import re

from acbflow.operators import orders, wallet
from acbflow.operators.costbase import cost_base, cost_ledger
from acbflow.plans import build, gains


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_valuation_and_cost_base_plans(spark, golden_dir):
    t = build.tables(spark, golden_dir)
    costed = cost_base(build.valued(t))
    plan = _plan(costed)
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    # One shuffle by pool feeds both holdings windows and the scan.
    scan_part = plan[: plan.index("Exchange hashpartitioning(_asof_bucket")] if "_asof_bucket" in plan else plan
    assert scan_part.count("REPARTITION_BY_COL") == 1


def test_pair_filters_reach_the_scan(spark, golden_dir):
    plan = _plan(gains.asof_price_lookup(spark, golden_dir))
    assert "PushedFilters: [IsNotNull(asset), IsNotNull(quote), EqualTo(asset,BTC), EqualTo(quote,USD)]" in plan


def test_fills_and_legs_are_shuffled_once_before_they_are_merged(spark, golden_dir):
    t = build.tables(spark, golden_dir)
    lines = orders.order_ledger(t.order_lines, t.transfers.limit(0), build.prices(t)).filter("ref IS NOT NULL")
    assert _plan(lines).count("Exchange hashpartitioning(account_id") == 1
    legs = wallet.distinct_legs(t.wallet_legs)
    plan = _plan(wallet.attach_fees(wallet.trade_legs(legs), wallet.fees_by_ref(legs)))
    assert plan.count("Exchange hashpartitioning") == plan.count("REPARTITION_BY_COL") == 2


def test_ledger_is_shuffled_by_pool_before_it_is_valued(spark, golden_dir):
    t = build.tables(spark, golden_dir)
    plan = _plan(cost_ledger(build.combined(t), build.prices(t)))
    shuffle = plan.index("REPARTITION_BY_COL")
    assert plan.count("REPARTITION_BY_COL") == 1 and plan.count("Exchange hashpartitioning(account") == 1
    assert "AS settle_usd" in plan[:shuffle] and "AS settle_usd" not in plan[shuffle:]


def test_legs_and_their_fees_are_shuffled_once(spark, golden_dir):
    t = build.tables(spark, golden_dir)
    legs, times = wallet.distinct_legs(t.wallet_legs), wallet.leg_times(t.wallet_legs)
    assert _plan(wallet.settled_legs(legs, build.prices(t), times=times)).count("Exchange hashpartitioning(account") == 1
