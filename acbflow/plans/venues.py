"""Jobs that normalize the venues' exports into ledger rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acbflow.operators import balances, broker, ledger, orders, own_transfers, wallet
from acbflow.plans import build
from acbflow.plans.prices import BUILD_PRICE_TABLE_SQL
from acbflow.plans.tables import store_for
from acbflow.schemas import LEDGER_TABLES, PRICE_TABLES, QUOTE_PRICE, SUM16
from acbflow.sources.rejects import REJECT_SOURCES, load_rejects as rejects_of
from acbflow.sources.store import input_fingerprint
from acbflow.sources.tables import table_path


# -- order exchange


def normalize_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fill line parsed: market split, kind, close time and numbers."""
    t = build.tables(spark, data_dir)
    return orders.normalize_order_lines(t.order_lines)


def consolidate_order_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """An order's fill lines merged into one row (repeated lines are not removed here)."""
    t = build.tables(spark, data_dir)
    return orders.consolidate_fills(orders.normalize_order_lines(t.order_lines))


def price_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's merged deposits and withdrawals valued in BTC at the latest earlier price."""
    t = build.tables(spark, data_dir)
    merged = orders.merge_transfers(orders.normalize_transfers(ledger.dedupe_lines(t.transfers)))
    return orders.price_transfers(merged, build.prices(t)).select(
        "account", "kind", "ts", "asset", "quote", "qty", "price", F.col("settle").cast(SUM16)
    )


def build_order_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order exchange's ledger, stored with its rejects."""
    t = build.tables(spark, data_dir)
    store = store_for(spark, data_dir)
    fp = input_fingerprint(spark, [table_path(data_dir, n) for n in ("order_lines", "transfers", *PRICE_TABLES)])
    store.write(rejects_of(t.order_lines, "order_lines").unionByName(rejects_of(t.transfers, "transfers")), "order_rejects", fp)
    return build.order_ledger(t, build.prices(t))


# -- wallet


def _wallet_legs(t):
    return wallet.normalize_wallet_legs(ledger.dedupe_lines(t.wallet_legs))


def normalize_wallet_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each wallet leg parsed: minute time, kind from type and sign, absolute quantity."""
    t = build.tables(spark, data_dir)
    return wallet.normalize_wallet_legs(t.wallet_legs).select("account", "ref", "ts", "asset", "quote", "kind", "qty")


def wallet_fees_by_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network fee total of each wallet transaction."""
    t = build.tables(spark, data_dir)
    return wallet.fees_by_ref(_wallet_legs(t))


def attach_wallet_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-fee leg with its transaction's whole fee."""
    t = build.tables(spark, data_dir)
    legs = _wallet_legs(t)
    return wallet.attach_fees(legs, wallet.fees_by_ref(legs)).select("account", "ref", "ts", "asset", "kind", "qty", "fee")


def price_wallet_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """XRP buy and sell legs priced at the latest XRP/BTC quote strictly before them."""
    t = build.tables(spark, data_dir)
    legs = _wallet_legs(t).filter((F.col("asset") == wallet.WALLET_ASSET) & F.col("kind").isin("buy", "sell"))
    return wallet.price_legs(legs, build.prices(t)).select(
        "account", "ref", "ts", "kind", "qty", F.col("price").cast(QUOTE_PRICE), "price_ts"
    )


def consolidate_wallet_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """XRP legs sharing minute, side and price merged into one row."""
    t = build.tables(spark, data_dir)
    return build.wallet_consolidated(t, build.prices(t)).select(
        "account", "ts", "kind", F.col("price").cast(QUOTE_PRICE), "asset", "qty", "fee", "settle", "legs", "ref"
    )


def active_wallet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated wallet rows flagged active, or dropped as unpriced or zero."""
    t = build.tables(spark, data_dir)
    return build.wallet_consolidated(t, build.prices(t)).select(
        "account", "ts", "kind", F.col("price").cast(QUOTE_PRICE), "asset", "settle", "active", "dropped_reason"
    )


def build_wallet_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wallet's ledger, stored with its rejects and the legs dropped as unpriced or zero."""
    t = build.tables(spark, data_dir)
    store = store_for(spark, data_dir)
    fp = input_fingerprint(spark, [table_path(data_dir, n) for n in ("wallet_legs", *PRICE_TABLES)])
    store.write(rejects_of(t.wallet_legs, "wallet_legs"), "wallet_rejects", fp)
    consolidated = build.wallet_consolidated(t, build.prices(t))
    store.write(consolidated.filter(~F.col("active")), "wallet_dropped", fp)
    return build.wallet_ledger(t, build.prices(t))


# -- broker


def normalize_typed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The broker's trades parsed: time, pair, side, quantity and settlement."""
    t = build.tables(spark, data_dir)
    return broker.normalize_typed_trades(t.typed_trades)


def build_typed_trade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The broker's ledger, stored with the trades that did not parse."""
    t = build.tables(spark, data_dir)
    store = store_for(spark, data_dir)
    fp = input_fingerprint(spark, [table_path(data_dir, "typed_trades")])
    store.write(broker.rejected_trades(t.typed_trades), "broker_rejects", fp)
    return build.broker_ledger(t)


# -- whole ledger


def venue_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each account should hold in every currency at each venue; lines that move nothing are stored with the reason."""
    t = build.tables(spark, data_dir)
    moves = balances.line_moves(*(getattr(t, name) for name in LEDGER_TABLES))
    fp = input_fingerprint(spark, [table_path(data_dir, n) for n in LEDGER_TABLES])
    store_for(spark, data_dir).write(balances.idle_lines(moves), "idle_lines", fp)
    return balances.venue_balances(moves)


def match_own_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange transfers with the wallet payment at their other end, where there is exactly one."""
    t = build.tables(spark, data_dir)
    return own_transfers.match_own_transfers(ledger.dedupe_lines(t.transfers), ledger.dedupe_lines(t.wallet_legs))


def combine_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union of the three venue ledgers in the common shape."""
    t = build.tables(spark, data_dir)
    return build.ledgers(t, build.prices(t)).combined()


def assign_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows numbered per account and venue in the stable ledger order."""
    t = build.tables(spark, data_dir)
    return ledger.assign_sequence(build.combined(t)).select(
        "account", "venue", "ref", "ts", "asset", "kind", "qty", "settle", "seq"
    )


def dedupe_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines pulled more than once, collapsed with their copy count and pull times."""
    t = build.tables(spark, data_dir)
    out = None
    for name in LEDGER_TABLES:
        part = ledger.export_line_copies(getattr(t, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row that does not load cleanly, with source table and reason."""
    t = build.tables(spark, data_dir)
    out = None
    for name in REJECT_SOURCES:
        part = rejects_of(getattr(t, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def merge_ledger_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert re-priced transfers into the stored order ledger by (account, venue, seq).

    The merged table is written as a new version of the stored ledger and published
    atomically; if the merge fails, the stored ledger stays as it was.
    """
    t = build.tables(spark, data_dir)
    store = store_for(spark, data_dir, "merge")
    p = build.prices(t)
    target = ledger.assign_sequence(orders.order_ledger(t.order_lines, t.transfers, p)).select(
        "account", "venue", "seq", "ts", "asset", "kind", "ref", "qty", F.col("price").cast(QUOTE_PRICE), F.col("settle").cast(SUM16)
    )
    stored = store.write(target, "order_ledger")
    transfers = stored.filter(F.col("ref").isNull() & F.col("kind").isin("deposit", "withdrawal"))
    merged = orders.merge_transfers(orders.normalize_transfers(ledger.dedupe_lines(t.transfers)))
    repriced = orders.price_transfers(merged, p)
    updates = transfers.select("account", "venue", "seq", "ts", "asset", "kind").join(
        repriced.select("account", "kind", "ts", "asset", "price", "settle"), on=["account", "kind", "ts", "asset"]
    )
    out = ledger.merge_columns(stored, updates.select("account", "venue", "seq", "price", "settle"), ["account", "venue", "seq"], ["price", "settle"])
    written = store.write(out, "order_ledger")
    return written.select("account", "venue", "seq", "ts", "asset", "kind", "qty", "price", "settle")


# The same results as DuckDB SQL over the raw tables (registered as views under their names); the tests compare both.
NORMALIZE_TYPED_TRADES_SQL = r"""
WITH t AS (
    SELECT account_id AS account, try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y %H:%M:%S') AS ts,
        upper(regexp_replace(currency_to, '^\s+|\s+$', '', 'g')) AS asset,
        upper(regexp_replace(currency_from, '^\s+|\s+$', '', 'g')) AS quote,
        lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS kind,
        quantity, price, amount, fee, net
    FROM typed_trades
)
SELECT account, ts, asset, quote, kind,
    CAST(CASE WHEN kind = 'buy' THEN net WHEN kind = 'sell' THEN quantity END AS DECIMAL(30, 16)) AS qty,
    CAST(price AS DECIMAL(30, 16)) AS price, CAST(fee AS DECIMAL(20, 8)) AS fee,
    CAST(CASE WHEN kind = 'buy' THEN amount WHEN kind = 'sell' THEN net END AS DECIMAL(30, 16)) AS settle
FROM t
"""

WALLET_FEES_BY_HASH_SQL = r"""
WITH lines AS (
    SELECT DISTINCT account_id, time, hash, type, amount, asset, issuer_address, issuer_name, balance FROM wallet_legs
), legs AS (
    SELECT account_id AS account, regexp_replace(hash, '^\s+|\s+$', '', 'g') AS ref,
        lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS type,
        regexp_replace(amount, '^\s+|\s+$', '', 'g') AS amount
    FROM lines
)
SELECT account, ref, CAST(sum(abs(CAST(amount AS DECIMAL(30, 20)))) AS DECIMAL(38, 20)) AS fee, count(*) AS fee_legs
FROM legs
WHERE type = 'ripple_network_fee' AND regexp_full_match(amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
GROUP BY account, ref
"""

NORMALIZE_ORDER_LINES_SQL = r"""
WITH t AS (
    SELECT account_id AS account,
        regexp_replace(order_id, '^\s+|\s+$', '', 'g') AS order_id,
        upper(regexp_replace(market, '^\s+|\s+$', '', 'g')) AS market,
        regexp_replace(type, '^\s+|\s+$', '', 'g') AS type,
        regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS q,
        regexp_replace("limit", '^\s+|\s+$', '', 'g') AS u,
        regexp_replace(commission, '^\s+|\s+$', '', 'g') AS f,
        regexp_replace(price, '^\s+|\s+$', '', 'g') AS p,
        regexp_replace(closed, '^\s+|\s+$', '', 'g') AS c
    FROM order_lines
)
SELECT account, order_id,
    regexp_extract(market, '[^-]*$') AS asset,
    split_part(market, '-', 1) AS quote,
    CASE WHEN type = 'LIMIT_BUY' THEN 'buy' WHEN type = 'LIMIT_SELL' THEN 'sell' ELSE lower(type) END AS kind,
    CASE WHEN type IN ('LIMIT_BUY', 'LIMIT_SELL') THEN try_strptime(c, '%m/%d/%Y %I:%M:%S %p')
         ELSE try_strptime(c, '%m/%d/%Y') END AS ts,
    CASE WHEN regexp_full_match(q, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(q AS DECIMAL(30, 16)) END AS qty,
    CASE WHEN regexp_full_match(u, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(u AS DECIMAL(30, 16)) END AS unit_price,
    CASE WHEN regexp_full_match(f, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f AS DECIMAL(20, 8)) END AS fee,
    CASE WHEN regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(p AS DECIMAL(30, 16)) END AS total
FROM t
"""

CONSOLIDATE_ORDER_FILLS_SQL = (
    "WITH lines AS (" + NORMALIZE_ORDER_LINES_SQL + r""")
SELECT account, order_id, kind, ts, asset, quote,
    CAST(sum(qty) AS DECIMAL(38, 16)) AS qty,
    max(unit_price) AS unit_price,
    CAST(sum(coalesce(fee, 0)) AS DECIMAL(38, 8)) AS fee,
    CAST(sum(total) AS DECIMAL(38, 16)) AS total,
    count(*) AS fills
FROM lines
WHERE ts IS NOT NULL
GROUP BY account, order_id, kind, ts, asset, quote
"""
)

DEDUPE_EXPORT_LINES_SQL = r"""
SELECT 'order_lines' AS source,
    concat_ws(',', coalesce(CAST(account_id AS VARCHAR), ''), coalesce(order_id, ''), coalesce(market, ''), coalesce(type, ''),
        coalesce(quantity, ''), coalesce("limit", ''), coalesce(commission, ''), coalesce(price, ''), coalesce(opened, ''),
        coalesce(closed, '')) AS line_text,
    count(*) AS copies, min(exported_at) AS first_exported, max(exported_at) AS last_exported
FROM order_lines GROUP BY account_id, order_id, market, type, quantity, "limit", commission, price, opened, closed
UNION ALL
SELECT 'transfers',
    concat_ws(',', coalesce(CAST(account_id AS VARCHAR), ''), coalesce(type, ''), coalesce(date, ''), coalesce(asset, ''),
        coalesce(quantity, '')),
    count(*), min(exported_at), max(exported_at)
FROM transfers GROUP BY account_id, type, date, asset, quantity
UNION ALL
SELECT 'wallet_legs',
    concat_ws(',', coalesce(CAST(account_id AS VARCHAR), ''), coalesce(time, ''), coalesce(hash, ''), coalesce(type, ''),
        coalesce(amount, ''), coalesce(asset, ''), coalesce(issuer_address, ''), coalesce(issuer_name, ''), coalesce(balance, '')),
    count(*), min(exported_at), max(exported_at)
FROM wallet_legs GROUP BY account_id, time, hash, type, amount, asset, issuer_address, issuer_name, balance
UNION ALL
SELECT 'typed_trades',
    concat_ws(',', coalesce(CAST(account_id AS VARCHAR), ''), coalesce(type, ''), coalesce(currency_to, ''),
        coalesce(currency_from, ''), coalesce(CAST(quantity AS VARCHAR), ''), coalesce(CAST(price AS VARCHAR), ''),
        coalesce(CAST(amount AS VARCHAR), ''), coalesce(CAST(fee AS VARCHAR), ''), coalesce(CAST(net AS VARCHAR), ''),
        coalesce(time, ''), coalesce(date, '')),
    count(*), min(exported_at), max(exported_at)
FROM typed_trades GROUP BY account_id, type, currency_to, currency_from, quantity, price, amount, fee, net, time, date
"""

PRICE_TRANSFERS_SQL = (
    "WITH prices AS (" + BUILD_PRICE_TABLE_SQL + r"""), lines AS (
    SELECT DISTINCT account_id, type, date, asset, quantity FROM transfers
), parsed AS (
    SELECT account_id AS account, lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS kind,
        CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
             THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') END AS ts,
        upper(regexp_replace(asset, '^\s+|\s+$', '', 'g')) AS asset,
        CASE WHEN regexp_full_match(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(30, 16)) END AS qty
    FROM lines
), merged AS (
    SELECT account, kind, ts, asset, CAST(sum(qty) AS DECIMAL(38, 16)) AS qty
    FROM parsed WHERE ts IS NOT NULL AND qty IS NOT NULL
    GROUP BY account, kind, ts, asset
), btc AS (
    SELECT asset, ts, price FROM prices WHERE quote = 'BTC'
), priced AS (
    SELECT m.account, m.kind, m.ts, m.asset, 'BTC' AS quote, m.qty,
        CAST(CASE WHEN m.asset = 'BTC' THEN 1 ELSE b.price END AS DECIMAL(30, 20)) AS price
    FROM merged m ASOF LEFT JOIN btc b ON m.asset = b.asset AND m.ts > b.ts
)
SELECT account, kind, ts, asset, quote, qty, price,
    CAST(round(CAST(qty AS DECIMAL(24, 12)) * CAST(price AS DECIMAL(13, 8)), 16) AS DECIMAL(38, 16)) AS settle
FROM priced
"""
)

PRICE_WALLET_LEGS_SQL = (
    "WITH prices AS (" + BUILD_PRICE_TABLE_SQL + r"""), lines AS (
    SELECT DISTINCT account_id, time, hash, type, amount, asset, issuer_address, issuer_name, balance FROM wallet_legs
), parsed AS (
    SELECT account_id AS account, regexp_replace(hash, '^\s+|\s+$', '', 'g') AS ref,
        try_strptime(regexp_replace(time, '^\s+|\s+$', '', 'g'), '%b %d, %Y, %H:%M') AS ts,
        upper(regexp_replace(asset, '^\s+|\s+$', '', 'g')) AS asset,
        lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS type,
        CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(30, 20)) END AS amount
    FROM lines
), legs AS (
    SELECT account, ref, ts, CASE WHEN amount > 0 THEN 'buy' ELSE 'sell' END AS kind, CAST(abs(amount) AS DECIMAL(30, 20)) AS qty
    FROM parsed
    WHERE asset = 'XRP' AND type IN ('exchange', 'payment')
), xrp AS (
    SELECT ts, price FROM prices WHERE asset = 'XRP' AND quote = 'BTC'
)
SELECT l.account, l.ref, l.ts, l.kind, l.qty, x.price AS price, x.ts AS price_ts
FROM legs l ASOF LEFT JOIN xrp x ON l.ts > x.ts
"""
)

_DISTINCT_ORDER_LINES = (
    '(SELECT DISTINCT account_id, order_id, market, type, quantity, "limit", commission, price, opened, closed FROM order_lines)'
)

BUILD_ORDER_LEDGER_SQL = (
    "WITH fills AS ("
    + NORMALIZE_ORDER_LINES_SQL.replace("FROM order_lines", "FROM " + _DISTINCT_ORDER_LINES)
    + "), transfers_priced AS ("
    + PRICE_TRANSFERS_SQL
    + r"""), orders_rows AS (
    SELECT account, order_id, kind, ts, asset, quote,
        sum(qty) AS qty, max(unit_price) AS price, sum(coalesce(fee, 0)) AS fee, sum(total) AS total
    FROM fills WHERE ts IS NOT NULL AND qty IS NOT NULL AND unit_price IS NOT NULL AND total IS NOT NULL
    GROUP BY account, order_id, kind, ts, asset, quote
)
SELECT account, 'orders' AS venue, order_id AS ref, ts, asset, quote, kind,
    CAST(qty AS DECIMAL(30, 16)) AS qty, CAST(price AS DECIMAL(30, 16)) AS price, CAST(fee AS DECIMAL(20, 8)) AS fee,
    CAST(CASE WHEN kind = 'sell' THEN total - fee ELSE total + fee END AS DECIMAL(30, 16)) AS settle
FROM orders_rows
UNION ALL
SELECT account, 'orders', NULL, ts, asset, quote, kind, CAST(qty AS DECIMAL(30, 16)), CAST(price AS DECIMAL(30, 16)),
    CAST(NULL AS DECIMAL(20, 8)), CAST(settle AS DECIMAL(30, 16))
FROM transfers_priced
"""
)

BUILD_WALLET_LEDGER_SQL = (
    "WITH prices AS (" + BUILD_PRICE_TABLE_SQL + r"""), lines AS (
    SELECT DISTINCT account_id, time, hash, type, amount, asset, issuer_address, issuer_name, balance FROM wallet_legs
), parsed AS (
    SELECT account_id AS account, regexp_replace(hash, '^\s+|\s+$', '', 'g') AS ref,
        try_strptime(regexp_replace(time, '^\s+|\s+$', '', 'g'), '%b %d, %Y, %H:%M') AS ts,
        upper(regexp_replace(asset, '^\s+|\s+$', '', 'g')) AS asset,
        lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS type,
        CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(30, 20)) END AS amount
    FROM lines
), fees AS (
    SELECT account, ref, sum(abs(amount)) AS fee FROM parsed
    WHERE type = 'ripple_network_fee' AND amount IS NOT NULL GROUP BY account, ref
), legs AS (
    SELECT p.account, p.ref, p.ts, p.asset, CASE WHEN p.amount > 0 THEN 'buy' ELSE 'sell' END AS kind,
        abs(p.amount) AS qty, coalesce(f.fee, 0) AS fee
    FROM parsed p LEFT JOIN fees f ON p.account = f.account AND p.ref = f.ref
    WHERE p.asset = 'XRP' AND p.type IN ('exchange', 'payment') AND p.ts IS NOT NULL AND p.amount IS NOT NULL
), xrp AS (
    SELECT ts, price FROM prices WHERE asset = 'XRP' AND quote = 'BTC'
), priced AS (
    SELECT l.*, x.price,
        round(CAST(l.qty + l.fee AS DECIMAL(24, 12)) * CAST(x.price AS DECIMAL(13, 8)), 20) AS settle
    FROM legs l ASOF LEFT JOIN xrp x ON l.ts > x.ts
), consolidated AS (
    SELECT account, ts, kind, price, asset, sum(qty) AS qty, sum(fee) AS fee,
        CASE WHEN count(*) = count(settle) THEN round(sum(settle), 16) END AS settle, max(ref) AS ref
    FROM priced GROUP BY account, ts, kind, price, asset
)
SELECT account, 'wallet' AS venue, ref, ts, asset, 'BTC' AS quote, kind, CAST(qty AS DECIMAL(30, 16)) AS qty,
    CAST(price AS DECIMAL(30, 16)) AS price, CAST(fee AS DECIMAL(20, 8)) AS fee, CAST(settle AS DECIMAL(30, 16)) AS settle
FROM consolidated
WHERE settle IS NOT NULL AND settle <> 0
"""
)

BUILD_TYPED_TRADE_LEDGER_SQL = (
    "WITH trades AS ("
    + NORMALIZE_TYPED_TRADES_SQL.replace(
        "FROM typed_trades",
        "FROM (SELECT DISTINCT account_id, type, currency_to, currency_from, quantity, price, amount, fee, net, time, date"
        " FROM typed_trades)",
    )
    + r""")
SELECT account, 'broker' AS venue, CAST(NULL AS VARCHAR) AS ref, ts, asset, quote, kind, qty, price, fee, settle
FROM trades WHERE ts IS NOT NULL AND kind IN ('buy', 'sell')
"""
)

COMBINE_LEDGERS_SQL = (
    "SELECT * FROM (" + BUILD_ORDER_LEDGER_SQL + ") UNION ALL SELECT * FROM (" + BUILD_WALLET_LEDGER_SQL
    + ") UNION ALL SELECT * FROM (" + BUILD_TYPED_TRADE_LEDGER_SQL + ")"
)

NORMALIZE_WALLET_LEGS_SQL = r"""
WITH parsed AS (
    SELECT account_id AS account, regexp_replace(hash, '^\s+|\s+$', '', 'g') AS ref,
        try_strptime(regexp_replace(time, '^\s+|\s+$', '', 'g'), '%b %d, %Y, %H:%M') AS ts,
        upper(regexp_replace(asset, '^\s+|\s+$', '', 'g')) AS asset,
        lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS type,
        CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(30, 20)) END AS amount
    FROM wallet_legs
)
SELECT account, ref, ts, asset, 'BTC' AS quote,
    CASE WHEN type IN ('exchange', 'payment') THEN CASE WHEN amount > 0 THEN 'buy' ELSE 'sell' END
         WHEN type = 'ripple_network_fee' THEN 'fee' ELSE 'unknown' END AS kind,
    CAST(abs(amount) AS DECIMAL(30, 20)) AS qty
FROM parsed
"""

ATTACH_WALLET_FEES_SQL = (
    "WITH legs AS ("
    + NORMALIZE_WALLET_LEGS_SQL.replace(
        "FROM wallet_legs",
        "FROM (SELECT DISTINCT account_id, time, hash, type, amount, asset, issuer_address, issuer_name, balance FROM wallet_legs)",
    )
    + r"""), fees AS (
    SELECT account, ref, sum(qty) AS fee FROM legs WHERE kind = 'fee' AND qty IS NOT NULL GROUP BY account, ref
)
SELECT l.account, l.ref, l.ts, l.asset, l.kind, l.qty, CAST(coalesce(f.fee, 0) AS DECIMAL(38, 20)) AS fee
FROM legs l LEFT JOIN fees f ON l.account = f.account AND l.ref = f.ref
WHERE l.kind <> 'fee'
"""
)

_WALLET_CONSOLIDATION = BUILD_WALLET_LEDGER_SQL[: BUILD_WALLET_LEDGER_SQL.index("\nSELECT account, 'wallet' AS venue")].replace(
    "max(ref) AS ref\n", "max(ref) AS ref, count(*) AS legs\n"
)

CONSOLIDATE_WALLET_LEGS_SQL = _WALLET_CONSOLIDATION + r"""
SELECT account, ts, kind, CAST(price AS DECIMAL(30, 20)) AS price, asset, CAST(qty AS DECIMAL(38, 20)) AS qty,
    CAST(fee AS DECIMAL(38, 20)) AS fee, CAST(settle AS DECIMAL(38, 16)) AS settle, legs, ref
FROM consolidated
"""

ACTIVE_WALLET_ROWS_SQL = _WALLET_CONSOLIDATION + r"""
SELECT account, ts, kind, CAST(price AS DECIMAL(30, 20)) AS price, asset, CAST(settle AS DECIMAL(38, 16)) AS settle,
    settle IS NOT NULL AND settle <> 0 AS active,
    CASE WHEN settle IS NULL THEN 'unpriced' WHEN settle = 0 THEN 'zero' END AS dropped_reason
FROM consolidated
"""

SEQUENCED_LEDGER_SQL = (
    "WITH ledger AS (" + COMBINE_LEDGERS_SQL + r""")
SELECT *, row_number() OVER (
    PARTITION BY account, venue
    ORDER BY ts ASC NULLS FIRST, CASE WHEN kind = 'sell' THEN 1 ELSE 0 END, ref ASC NULLS FIRST, asset ASC NULLS FIRST,
        qty ASC NULLS FIRST, settle ASC NULLS FIRST, quote ASC NULLS FIRST, kind ASC NULLS FIRST, price ASC NULLS FIRST,
        fee ASC NULLS FIRST) AS seq
FROM ledger
"""
)

ASSIGN_SEQUENCE_SQL = (
    "SELECT account, venue, ref, ts, asset, kind, qty, settle, seq FROM (" + SEQUENCED_LEDGER_SQL + ")"
)

VENUE_BALANCES_SQL = r"""
WITH orders AS (
    SELECT DISTINCT account_id, order_id, market, type, quantity, "limit", commission, price, opened, closed FROM order_lines
), parsed_orders AS (
    SELECT row_number() OVER () AS line, account_id AS account,
        upper(regexp_replace(market, '^\s+|\s+$', '', 'g')) AS market,
        CASE WHEN regexp_matches(type, 'BUY\s*$', 'i') THEN 1 WHEN regexp_matches(type, 'SELL\s*$', 'i') THEN -1 END AS side,
        TRY_CAST(CASE WHEN regexp_full_match(quantity, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN trim(quantity) END AS DECIMAL(30, 16)) AS q,
        TRY_CAST(CASE WHEN regexp_full_match(price, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN trim(price) END AS DECIMAL(30, 16)) AS p,
        CASE WHEN commission IS NULL THEN 0
             ELSE TRY_CAST(CASE WHEN regexp_full_match(commission, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN trim(commission) END AS DECIMAL(30, 16)) END AS f
    FROM orders
), transfer_lines AS (
    SELECT DISTINCT account_id, type, date, asset, quantity FROM transfers
), legs AS (
    SELECT DISTINCT account_id, time, hash, type, amount, asset, issuer_address, issuer_name, balance FROM wallet_legs
), trades AS (
    SELECT DISTINCT account_id, lower(trim(type)) AS kind, type, currency_to, currency_from, quantity, price, amount, fee, net, time, date FROM typed_trades
), numbered_trades AS (
    SELECT row_number() OVER () AS line, * FROM trades
    WHERE kind = 'buy' AND net IS NOT NULL AND amount IS NOT NULL OR kind = 'sell' AND net IS NOT NULL AND quantity IS NOT NULL
), moves AS (
    SELECT account, 'orders' AS venue, 'o' || line AS line, regexp_extract(market, '[^-]*$') AS currency, side * q AS amount
    FROM parsed_orders WHERE side * q * 0 + p * 0 + f * 0 IS NOT NULL
    UNION ALL
    SELECT account, 'orders', 'o' || line, split_part(market, '-', 1), -side * p - f FROM parsed_orders WHERE side * q * 0 + p * 0 + f * 0 IS NOT NULL
    UNION ALL
    SELECT account_id, 'orders', 't' || row_number() OVER (), asset,
        CASE lower(trim(type)) WHEN 'deposit' THEN 1 WHEN 'withdrawal' THEN -1 END
        * TRY_CAST(CASE WHEN regexp_full_match(quantity, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN trim(quantity) END AS DECIMAL(30, 16))
    FROM transfer_lines
    UNION ALL
    SELECT account_id, 'wallet', 'w' || row_number() OVER (), asset,
        TRY_CAST(CASE WHEN regexp_full_match(amount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN trim(amount) END AS DECIMAL(30, 16))
    FROM legs
    UNION ALL
    SELECT account_id, 'broker', 'b' || line, currency_to, CASE kind WHEN 'buy' THEN net ELSE -quantity END FROM numbered_trades
    UNION ALL
    SELECT account_id, 'broker', 'b' || line, currency_from, CASE kind WHEN 'buy' THEN -amount ELSE net END FROM numbered_trades
)
SELECT account, venue, upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) AS currency, CAST(sum(amount) AS DECIMAL(38, 16)) AS balance,
    count(DISTINCT line) AS lines
FROM moves
WHERE amount IS NOT NULL AND trim(currency) <> ''
GROUP BY ALL
"""
