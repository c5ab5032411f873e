"""Adjusted cost base (ACB): a moving-average book per pool, in exact decimals.

For each pool (by default account, venue and asset) rows are walked in ledger
order. With ``B`` the book carried from the previous row, ``H`` the holdings
before the row, ``q`` its quantity and ``a`` its amount:

* the pool's first row, of any kind: book before 0, after ``a``;
* a later disposal (sell): before ``B``, after ``round(B * (H - q) / H, 16)``,
  NULL when ``H`` is 0;
* any other later row: before ``B``, after ``B + a``.

The rounded book feeds the next row, and a NULL makes the book NULL from then
on. The rule runs once per amount column (quote-currency settlement, USD, and
optionally CAD) in the same pass.

Holdings before each row are a JVM window sum. Only the book recurrence, whose
per-step rounding no window function can express, runs in Python: rows are
hash-partitioned by pool and sorted, then streamed through ``mapInArrow`` in
Arrow batches with the state of the current pool carried across batches, so
memory stays at one batch and pools run in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, StructField, StructType

from acbflow.functions.arrowdec import div_half_up, from_unscaled, unscaled
from acbflow.functions.numbers import d37, exact_product
from acbflow.operators.ledger import acquisitions_first
from acbflow.operators.valuation import value_ledger
from acbflow.operators.windows import running_sum_before
from acbflow.schemas import POSITION_KINDS, SUM16

BOOK = DecimalType(38, 16)


@dataclass(frozen=True)
class Policy:
    """Accounting choices. The defaults reproduce the original job's answers.

    * ``pool``: columns that share one book; ``("account", "asset")`` pools across venues.
    * ``disposal_kinds``: kinds that remove average cost; add ``"withdrawal"`` to treat
      withdrawals as removals at average cost with no gain.
    * ``ties``: ``"sequence"`` lets rows tied in time see each other in ledger order;
      ``"strict"`` counts holdings over strictly earlier times only.
    * ``usd_from_settle``: run the USD book from settlements times BTC/USD (fees included)
      instead of quantity times unit price.
    * ``cad_book``: carry a third book in CAD.
    * ``own_quote``: value rows through their own quote currency.
    * ``fee_once_per_hash`` / ``wallet_fee_reduces_proceeds``: wallet fee treatments.
    """

    pool: tuple[str, ...] = ("account", "venue", "asset")
    disposal_kinds: tuple[str, ...] = ("sell",)
    ties: str = "sequence"
    usd_from_settle: bool = False
    cad_book: bool = False
    own_quote: bool = False
    fee_once_per_hash: bool = False
    wallet_fee_reduces_proceeds: bool = False

    def with_(self, **kw) -> "Policy":
        return replace(self, **kw)


DEFAULT = Policy()
CROSS_VENUE = Policy(pool=("account", "asset"))
WITHDRAWAL_DISPOSAL = Policy(disposal_kinds=("sell", "withdrawal"))


def pool_order(policy: Policy) -> list[F.Column]:
    """Order of rows within a pool: time, acquisitions before sells, [venue,] ref, qty, settle.

    The trailing columns only separate rows equal in all of those, so the order is total.
    """
    cols = [F.col("ts").asc_nulls_first(), acquisitions_first()]
    if "venue" not in policy.pool:
        cols.append(F.col("venue").asc_nulls_first())
    cols += [F.col(c).asc_nulls_first() for c in ("ref", "qty", "settle", "price", "quote", "kind", "settle_usd")]
    return cols


def pool_order_key(policy: Policy) -> F.Column:
    """The pool order as one sortable struct, for ``min``/``max`` aggregations."""
    fields = [F.col("ts").alias("ts"), acquisitions_first().alias("side")]
    if "venue" not in policy.pool:
        fields.append(F.col("venue").alias("venue"))
    fields += [F.col(c).alias(c) for c in ("ref", "qty", "settle", "price", "quote", "kind", "settle_usd")]
    return F.struct(*fields)


def _book_scan(amounts: list[str], usd_from_settle: bool = False):
    """Build the per-partition scan; rows arrive sorted by pool and ledger order.

    Values are handled as exact integers scaled by 10^16, read from and written to
    Arrow's decimal buffers directly. With ``usd_from_settle`` the USD book takes in
    each settlement times its rate with all places, and is rounded by sales only.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book_type = pa.decimal128(38, 16)
        books = [None] * len(amounts)
        for batch in batches:
            n = batch.num_rows
            first = batch.column("_first").to_pylist()
            disposal = batch.column("_disposal").to_pylist()
            held = unscaled(batch.column("qty_before"), 16)
            qty = unscaled(batch.column("qty"), 16)
            arrays = list(batch.columns)
            fields = list(batch.schema)
            for k, name in enumerate(amounts):
                if usd_from_settle and name == "settle_usd":
                    unit = 10**16
                    factors = zip(unscaled(batch.column("settle"), 16), unscaled(batch.column("quote_usd"), 16))
                    amount = [None if a is None or b is None else a * b for a, b in factors]
                else:
                    unit = 1
                    amount = unscaled(batch.column(name), 16)
                before = [None] * n
                after = [None] * n
                book = books[k]
                for i in range(n):
                    if first[i]:
                        b0 = 0
                        b1 = amount[i]
                    else:
                        b0 = book
                        if disposal[i]:
                            h, q = held[i], qty[i]
                            if book is None or h is None or q is None or h == 0:
                                b1 = None
                            else:
                                b1 = div_half_up(book * (h - q), h * unit) * unit
                        elif book is None or amount[i] is None:
                            b1 = None
                        else:
                            b1 = book + amount[i]
                    before[i] = b0
                    after[i] = b1
                    book = b1
                books[k] = book
                if unit > 1:
                    before, after = ([None if b is None else div_half_up(b, unit) for b in values] for values in (before, after))
                arrays.append(from_unscaled(before, 16))
                arrays.append(from_unscaled(after, 16))
                fields.append(pa.field(f"book_before{_suffix(name)}", book_type))
                fields.append(pa.field(f"book_after{_suffix(name)}", book_type))
            yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema(fields))

    return scan


def _suffix(amount_col: str) -> str:
    return "" if amount_col == "settle" else amount_col[len("settle"):]


def with_amounts(valued: DataFrame, policy: Policy) -> DataFrame:
    """Add the amount columns the policy books: ``settle_usd`` variants and ``settle_cad``."""
    out = valued
    if policy.usd_from_settle:
        out = out.withColumn(
            "settle_usd",
            exact_product(F.col("settle"), F.col("quote_usd"), 16, a_type=DecimalType(24, 16), b_type=DecimalType(13, 8)).cast(
                DecimalType(30, 16)
            ),
        )
    if policy.cad_book:
        out = out.withColumn(
            "settle_cad",
            exact_product(F.col("settle_usd"), F.col("usd_cad"), 16, a_type=DecimalType(28, 16), b_type=DecimalType(9, 4)).cast(
                SUM16
            ),
        )
    return out


def cost_ledger(ledger: DataFrame, prices: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """The costed ledger from ledger rows that are not valued yet.

    They are shuffled by pool first and valued where they then lie, so that the shuffle
    carries neither rates nor values.
    """
    rows = ledger.filter(F.col("kind").isin(*POSITION_KINDS))
    valued = value_ledger(rows.repartition(*policy.pool), prices, own_quote=policy.own_quote, times=rows)
    return cost_base(valued.drop("btc_usd_ts", "usd_cad_ts"), policy, by_pool=True)


def cost_base(valued: DataFrame, policy: Policy = DEFAULT, *, by_pool: bool = False) -> DataFrame:
    """The costed ledger: holdings and books before and after every position row.

    Input is a valued ledger (``value_ledger``). Output keeps its columns and adds
    ``qty_before``, ``book_before``/``book_after`` for each amount, and sets
    ``status`` to ``oversold`` on a disposal that exceeds holdings or opens a pool.
    With ``by_pool`` the rows are already partitioned by the pool's columns or some of them.
    """
    amounts = ["settle", "settle_usd"] + (["settle_cad"] if policy.cad_book else [])
    rows = with_amounts(valued.filter(F.col("kind").isin(*POSITION_KINDS)), policy)
    pool = list(policy.pool)
    order = pool_order(policy)
    disposal = F.col("kind").isin(*policy.disposal_kinds)
    q = F.coalesce(F.col("qty"), F.lit(0))
    signed = F.when(disposal, -q).otherwise(q)

    w = Window.partitionBy(*pool).orderBy(*order)
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    # One shuffle by pool; the windows and the scan below reuse it.
    staged = (rows if by_pool else rows.repartition(*pool)).withColumn("_disposal", disposal.cast(BooleanType())).withColumn("_signed", signed)
    staged = staged.withColumn("_first", F.row_number().over(w) == 1)
    if policy.ties == "strict":
        earlier = Window.partitionBy(*pool).orderBy(F.unix_micros("ts")).rangeBetween(Window.unboundedPreceding, -1)
        held = F.sum("_signed").over(earlier)
    else:
        held = F.sum("_signed").over(prior)
    staged = staged.withColumn("qty_before", F.coalesce(held, F.lit(0)).cast(BOOK))
    # The scan must see each pool's rows in ledger order in one task.
    staged = staged.sortWithinPartitions(*pool, *order)

    out_fields = list(staged.schema.fields)
    for a in amounts:
        out_fields.append(StructField(f"book_before{_suffix(a)}", BOOK))
        out_fields.append(StructField(f"book_after{_suffix(a)}", BOOK))
    costed = staged.mapInArrow(_book_scan(amounts, policy.usd_from_settle), StructType(out_fields))
    oversold = F.col("_disposal") & (F.col("_first") | (d37("qty_before") < F.coalesce(F.col("qty"), F.lit(0))))
    costed = costed.withColumn("status", F.when(oversold, F.lit("oversold")).otherwise(F.col("status")))
    return costed.drop("_signed", "_first", "_disposal")


COSTED_COLUMNS = [
    "account", "venue", "asset", "ts", "ref", "kind", "qty", "settle", "settle_usd", "quote_usd", "usd_cad",
    "unit_usd", "qty_before", "book_before", "book_after", "book_before_usd", "book_after_usd", "status",
]


def holdings_before(ledger: DataFrame, *, ties: str = "sequence", pool: tuple[str, ...] = ("account", "venue", "asset")) -> DataFrame:
    """Holdings of each pool just before each row (rows carry ``seq``), computed blockwise."""
    rows = ledger.filter(F.col("kind").isin(*POSITION_KINDS))
    q = F.coalesce(F.col("qty"), F.lit(0))
    signed = F.when(F.col("kind") == "sell", -q).otherwise(q)
    out = running_sum_before(
        rows, list(pool), signed, "qty_before", order=[F.col("ts").asc_nulls_first(), F.col("seq")], strict_time=ties == "strict"
    )
    return out.withColumn("qty_before", F.col("qty_before").cast(BOOK))


def net_invested_before(ledger: DataFrame, pool: tuple[str, ...] = ("account", "venue", "asset")) -> DataFrame:
    """Signed settlement of strictly earlier times: costs minus proceeds; 0 if none."""
    rows = ledger.filter(F.col("kind").isin(*POSITION_KINDS))
    s = F.coalesce(F.col("settle"), F.lit(0))
    signed = F.when(F.col("kind") == "sell", -s).otherwise(s)
    out = running_sum_before(rows, list(pool), signed, "net_before", strict_time=True)
    return out.withColumn("net_before", F.col("net_before").cast(BOOK))


def provisional_book(ledger: DataFrame, pool: tuple[str, ...] = ("account", "venue", "asset")) -> DataFrame:
    """One cost-base step applied to the net invested amount instead of the carried book.

    Holdings and net investment both count strictly earlier times only. Agrees with
    the true book up to a pool's first sale. All arithmetic stays in the JVM; the
    16-place quotient is exact because the operands are narrowed to fit.
    """
    rows = ledger.filter(F.col("kind").isin(*POSITION_KINDS))
    q = F.coalesce(F.col("qty"), F.lit(0))
    s = F.coalesce(F.col("settle"), F.lit(0))
    sell = F.col("kind") == "sell"
    staged = running_sum_before(rows, list(pool), F.when(sell, -q).otherwise(q), "_h", strict_time=True)
    staged = running_sum_before(staged, list(pool), F.when(sell, -s).otherwise(s), "book_before", strict_time=True)
    staged = staged.withColumn("book_before", F.col("book_before").cast(BOOK))
    after = F.when(sell, exact_ratio_step(F.col("book_before"), F.col("_h").cast(BOOK), F.col("qty").cast(BOOK))).otherwise(
        d37("book_before") + d37("settle")
    )
    return staged.withColumn("book_after", after.cast(BOOK)).drop("_h")


@F.pandas_udf(BOOK)
def exact_ratio_step(book: pd.Series, held: pd.Series, qty: pd.Series) -> pd.Series:
    """``round(book * (held - qty) / held, 16)`` half away from zero; NULL when held is 0.

    Row-local exact decimal arithmetic in Arrow batches; Spark's own decimal
    division would drop digits at these precisions.
    """
    from decimal import ROUND_HALF_UP, Context, Decimal

    ctx = Context(prec=120, rounding=ROUND_HALF_UP)
    step = Decimal("1e-16")
    out = []
    for b, h, q in zip(book, held, qty):
        if b is None or h is None or q is None or pd.isna(b) or pd.isna(h) or pd.isna(q) or h == 0:
            out.append(None)
        else:
            out.append(ctx.divide(ctx.multiply(b, ctx.subtract(h, q)), h).quantize(step, context=ctx))
    return pd.Series(out, dtype=object)
