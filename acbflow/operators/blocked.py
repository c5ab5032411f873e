"""Cost base for very large pools by composing per-block affine book updates.

The exact scan (``costbase.cost_base``) walks each pool in one task, because every
sale's book is rounded to 16 places before the next row sees it. For a pool too
large for one task, each step can be written as an affine map of the carried book
``B``, without the per-step rounding:

* first row of the pool: ``B -> a``             (m = 0, c = a)
* disposal:              ``B -> B * (H - q) / H`` (m = (H - q) / H, c = 0)
* other row:             ``B -> B + a``           (m = 1, c = a)

Affine maps compose, so the scan runs as a two-level prefix computation
(Blelloch, 1990):

1. Rows are cut into blocks of one pool and one time bucket. Holdings before each
   row are the block's incoming holdings (a prefix sum over per-block totals) plus
   a local running sum.
2. Each block's maps are composed into one map, in parallel over blocks.
3. Per pool, the block maps are folded in order to give each block's incoming book.
   This touches one row per block, not per ledger row.
4. Each block replays its rows from its incoming book, in parallel.

Books carry 60 significant digits and are rounded to 16 places only on output, so
they differ from the exact scan by at most one unit in the 16th place per sale.
Pools with any oversold row take the exact scan, since their books can grow and
the drift bound would not hold.
"""

from __future__ import annotations

from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from acbflow.functions.numbers import d37
from acbflow.operators.costbase import BOOK, DEFAULT, Policy, cost_base, pool_order
from acbflow.operators.windows import block_of
from acbflow.schemas import POSITION_KINDS

DEFAULT_BLOCK_SECONDS = 7 * 86_400
_PREC = 60
AMOUNTS = ("settle", "settle_usd")


def _map_of(first, disposal, held, qty, amount, D):
    """(m, c, poison) of one row; poison means the book becomes NULL."""
    if first:
        return (D(0), amount, amount is None) if amount is not None else (D(0), D(0), True)
    if disposal:
        if held is None or qty is None or held == 0:
            return D(1), D(0), True
        return (held - qty) / held, D(0), False
    if amount is None:
        return D(1), D(0), True
    return D(1), amount, False


def _compose(acc, step):
    """``step`` after ``acc``; a reset (m = 0) clears earlier poison."""
    m0, c0, p0 = acc
    m1, c1, p1 = step
    if m1 == 0:
        return m1, c1, p1
    return m1 * m0, m1 * c0 + c1, p0 or p1


def _block_maps(pool: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from decimal import Context, Decimal, setcontext

        setcontext(Context(prec=_PREC))
        current = None
        state = None
        out_rows = []

        def flush():
            if current is not None:
                row = list(current)
                for m, c, p in state:
                    row += [str(m), str(c), p]
                out_rows.append(row)

        for batch in batches:
            cols = {n: batch.column(n).to_pylist() for n in (*pool, "_block", "_first", "_disposal", "qty_before", "qty", *AMOUNTS)}
            for i in range(batch.num_rows):
                key = tuple(cols[n][i] for n in (*pool, "_block"))
                if key != current:
                    flush()
                    current = key
                    state = [(Decimal(1), Decimal(0), False) for _ in AMOUNTS]
                for k, a in enumerate(AMOUNTS):
                    step = _map_of(cols["_first"][i], cols["_disposal"][i], cols["qty_before"][i], cols["qty"][i], cols[a][i], Decimal)
                    state[k] = _compose(state[k], step)
            if len(out_rows) >= 4096:
                yield _rows_to_batch(out_rows, pool)
                out_rows = []
        flush()
        if out_rows:
            yield _rows_to_batch(out_rows, pool)

    return run


def _rows_to_batch(rows, pool):
    names = [*pool, "_block"] + [f"{x}_{a}" for a in AMOUNTS for x in ("m", "c", "p")]
    columns = list(zip(*rows))
    arrays = []
    for name, values in zip(names, columns):
        if name.startswith("p_"):
            arrays.append(pa.array(values, type=pa.bool_()))
        elif name.startswith(("m_", "c_")):
            arrays.append(pa.array(values, type=pa.string()))
        elif name == "_block":
            arrays.append(pa.array(values, type=pa.int64()))
        else:
            arrays.append(pa.array(values))
    return pa.RecordBatch.from_arrays(arrays, names=names)


def _fold_blocks(pool: list[str]):
    """Incoming book of every block: one row per block, sorted by pool and block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from decimal import Context, Decimal, setcontext

        setcontext(Context(prec=_PREC))
        current, books = None, {}
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in pool)))
            maps = {a: list(zip(*(batch.column(f"{x}_{a}").to_pylist() for x in ("m", "c", "p")))) for a in AMOUNTS}
            out = {a: [] for a in AMOUNTS}
            for i, key in enumerate(keys):
                if key != current:
                    current, books = key, {a: Decimal(0) for a in AMOUNTS}
                for a in AMOUNTS:
                    book = books[a]
                    out[a].append(None if book is None else str(book))
                    m, c, p = maps[a][i]
                    m, c = Decimal(m), Decimal(c)
                    if p:
                        book = None
                    elif m == 0:
                        book = c
                    elif book is not None:
                        book = m * book + c
                    books[a] = book
            columns = [batch.column(c) for c in (*pool, "_block")] + [pa.array(out[a], pa.string()) for a in AMOUNTS]
            yield pa.RecordBatch.from_arrays(columns, names=[*pool, "_block", *[f"in_{a}" for a in AMOUNTS]])

    return run


def _replay():
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from decimal import ROUND_HALF_UP, Context, Decimal, setcontext

        setcontext(Context(prec=_PREC))
        step16 = Decimal("1e-16")
        book_type = pa.decimal128(38, 16)
        carried = {a: (None, None) for a in AMOUNTS}  # a block may go on in the next batch
        for batch in batches:
            n = batch.num_rows
            block = batch.column("_block").to_pylist()
            keys = batch.column("_key").to_pylist()
            first = batch.column("_first").to_pylist()
            disposal = batch.column("_disposal").to_pylist()
            held = batch.column("qty_before").to_pylist()
            qty = batch.column("qty").to_pylist()
            arrays, fields = list(batch.columns), list(batch.schema)
            for a in AMOUNTS:
                incoming = batch.column(f"in_{a}").to_pylist()
                amount = batch.column(a).to_pylist()
                after = [None] * n
                cur_key, book = carried[a]
                for i in range(n):
                    if (keys[i], block[i]) != cur_key:
                        cur_key = (keys[i], block[i])
                        book = None if incoming[i] is None else Decimal(incoming[i])
                    m, c, p = _map_of(first[i], disposal[i], held[i], qty[i], amount[i], Decimal)
                    if m == 0:
                        book = None if p else c
                    elif p or book is None:
                        book = None
                    else:
                        book = m * book + c
                    after[i] = None if book is None else book.quantize(step16, rounding=ROUND_HALF_UP)
                carried[a] = cur_key, book
                arrays.append(pa.array(after, type=book_type))
                fields.append(pa.field(f"book_after_{a}", book_type))
            yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema(fields))

    return run


def blocked_cost_base(
    valued: DataFrame, policy: Policy = DEFAULT, block_seconds: int = DEFAULT_BLOCK_SECONDS
) -> DataFrame:
    """Same rows and columns as ``cost_base`` (books after each row), computed blockwise.

    The rows are shuffled once, by block. Every later step reads that shuffle again, and
    only tables with one row per block go back and forth between pools and blocks.
    """
    pool = list(policy.pool)
    block = [*pool, "_block"]
    # Each step sorts the rows anew. All columns take part, so ties fall alike and all steps share one shuffle.
    order = [*pool_order(policy), *[F.col(c).asc_nulls_first() for c in valued.columns]]
    disposal = F.col("kind").isin(*policy.disposal_kinds)
    q = F.coalesce(F.col("qty"), F.lit(0))
    rows = valued.filter(F.col("kind").isin(*POSITION_KINDS)).withColumn("_block", block_of("ts", block_seconds)).repartition(*block)
    within = Window.partitionBy(*block).orderBy(*order)
    local = F.coalesce(F.sum("_signed").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    staged = (
        rows.withColumn("_disposal", disposal.cast(BooleanType()))
        .withColumn("_signed", F.when(disposal, -q).otherwise(q))
        .withColumn("_rn", F.row_number().over(within))
        .withColumn("_local", local.cast(BOOK))
    )

    # 1. Holdings entering each block, and whether any disposal of the pool exceeds them: one row per block.
    blocks = staged.groupBy(*block).agg(
        F.sum("_signed").alias("_bq"),
        F.min(F.when(F.col("_disposal"), d37("_local") - q)).alias("_least"),
        F.max(F.col("_disposal") & (F.col("_rn") == 1)).alias("_opens"),
    )
    by_block = Window.partitionBy(*pool).orderBy("_block")
    entering = F.coalesce(F.sum("_bq").over(by_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.withColumn("_q_in", entering.cast(BOOK)).withColumn("_first_block", F.row_number().over(by_block) == 1)
    oversold = (F.col("_first_block") & F.col("_opens")) | F.coalesce(d37("_q_in") + d37("_least") < 0, F.lit(False))
    blocks = blocks.withColumn("_bad", F.max(oversold).over(Window.partitionBy(*pool)))
    held = (
        staged.join(blocks.select(*block, "_q_in", "_first_block", "_bad"), on=block)
        .withColumn("qty_before", (d37("_q_in") + d37("_local")).cast(BOOK))
        .withColumn("_first", F.col("_first_block") & (F.col("_rn") == 1))
        .drop("_signed", "_local", "_q_in", "_first_block")
    )

    # Pools with an oversold row take the exact scan.
    exact = cost_base(held.filter("_bad").select(*valued.columns), policy)
    good = held.filter("NOT _bad").drop("_bad")

    # 2. One affine map per block.
    keys = [StructField(n, good.schema[n].dataType) for n in pool] + [StructField("_block", LongType())]
    map_fields = list(keys)
    for a in AMOUNTS:
        map_fields += [StructField(f"m_{a}", StringType()), StructField(f"c_{a}", StringType()), StructField(f"p_{a}", BooleanType())]
    needed = [*block, "_rn", "_first", "_disposal", "qty_before", "qty", *AMOUNTS]
    maps = good.select(*needed).sortWithinPartitions(*block, "_rn").mapInArrow(_block_maps(pool), StructType(map_fields))

    # 3. Fold block maps per pool: one row per block.
    fold_schema = StructType(keys + [StructField(f"in_{a}", StringType()) for a in AMOUNTS])
    incoming = maps.repartition(*pool).sortWithinPartitions(*block).mapInArrow(_fold_blocks(pool), fold_schema)

    # 4. Replay each block from its incoming book.
    replay_in = good.join(incoming, on=block).withColumn("_key", F.to_json(F.struct(*pool)))
    out_fields = list(replay_in.schema.fields) + [StructField(f"book_after_{a}", BOOK) for a in AMOUNTS]
    replayed = replay_in.sortWithinPartitions(*block, "_rn").mapInArrow(_replay(), StructType(out_fields))
    blocked = replayed.select(
        *valued.columns,
        "qty_before",
        F.col("book_after_settle").alias("book_after"),
        F.col("book_after_settle_usd").alias("book_after_usd"),
    )
    return blocked.unionByName(exact.select(*blocked.columns))
