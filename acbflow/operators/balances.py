"""What the export lines of each venue add up to, to compare with the venue's own figures.

Every line moves one currency or two: what comes in is added and what is paid is taken.
Balances rest on the lines as exported, not on the ledger, so they also cover what the
ledger leaves out, such as wallet legs in other assets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acbflow.functions.numbers import parse_decimal
from acbflow.functions.text import clean, is_blank, lower_clean, upper_clean
from acbflow.operators.ledger import dedupe_lines
from acbflow.schemas import BROKER, ORDERS, SUM16, WALLET
from acbflow.sources.rejects import row_text


def _number(name: str) -> Column:
    return parse_decimal(name, 36, 20)


def _line_moves(raw: DataFrame, venue: str, source: str, needed: dict[str, Column], moves: list[tuple[Column, Column]]) -> DataFrame:
    """Each distinct line with its movements, or with the first ``needed`` column that has no usable value."""
    found = [F.when(~F.coalesce(ok, F.lit(False)), F.concat(F.lit(f"{name}: "), F.when(is_blank(F.col(name).cast("string")), F.lit("missing")).otherwise(F.lit("invalid")))) for name, ok in needed.items()]
    each = F.array(*[F.struct(currency.alias("currency"), amount.cast("decimal(38,20)").alias("amount")) for currency, amount in moves])
    if len(moves) == 2:  # both sides in one currency are one movement
        (first, added), (second, more) = moves
        both = F.array(F.struct(first.alias("currency"), (added + more).cast("decimal(38,20)").alias("amount")))
        each = F.when(first == second, both).otherwise(each)
    lines = dedupe_lines(raw)
    return lines.select(
        F.col("account_id").alias("account"), F.lit(venue).alias("venue"), F.lit(source).alias("source"),
        F.coalesce(*found).alias("reason"), each.alias("moves"), row_text(lines).alias("row_text"),
    )


def line_moves(order_lines: DataFrame, transfers: DataFrame, wallet_legs: DataFrame, typed_trades: DataFrame) -> DataFrame:
    """account, venue, source, reason, moves (currency and amount) and row_text of every distinct export line.

    ``reason`` is null where the line moves something.
    """
    side, market = upper_clean("type"), upper_clean("market")
    asset, quote = F.substring_index(market, "-", -1), F.substring_index(market, "-", 1)
    buys, sells = side.endswith("BUY"), side.endswith("SELL")
    quantity, total = _number("quantity"), _number("price")
    commission = F.when(F.col("commission").isNull(), F.lit(0).cast("decimal(36,20)")).otherwise(_number("commission"))
    orders = _line_moves(
        order_lines, ORDERS, "order_lines",
        {"market": (asset != "") & (quote != ""), "type": buys | sells, "quantity": quantity.isNotNull(), "commission": commission.isNotNull(), "price": total.isNotNull()},
        [(asset, F.when(buys, quantity).otherwise(-quantity)), (quote, F.when(buys, -(total + commission)).otherwise(total - commission))],
    )

    kind, ticker = lower_clean("type"), upper_clean("asset")
    moved = _line_moves(
        transfers, ORDERS, "transfers",
        {"type": kind.isin("deposit", "withdrawal"), "asset": ticker != "", "quantity": quantity.isNotNull()},
        [(ticker, F.when(kind == "deposit", quantity).otherwise(-quantity))],
    )
    legs = _line_moves(wallet_legs, WALLET, "wallet_legs", {"amount": _number("amount").isNotNull(), "asset": ticker != ""}, [(ticker, _number("amount"))])

    bought, paid = upper_clean("currency_to"), upper_clean("currency_from")
    trades = _line_moves(
        typed_trades, BROKER, "typed_trades",
        {
            "type": kind.isin("buy", "sell"), "currency_to": bought != "", "currency_from": paid != "",
            "quantity": (kind == "buy") | F.col("quantity").isNotNull(), "amount": (kind == "sell") | F.col("amount").isNotNull(), "net": F.col("net").isNotNull(),
        },
        [(bought, F.when(kind == "buy", F.col("net")).otherwise(-F.col("quantity"))), (paid, F.when(kind == "buy", -F.col("amount")).otherwise(F.col("net")))],
    )
    return reduce(DataFrame.unionByName, [orders, moved, legs, trades])


def idle_lines(moves: DataFrame) -> DataFrame:
    """Lines that move nothing, with the reason."""
    return moves.filter(F.col("reason").isNotNull()).select("account", "venue", "source", "reason", "row_text")


def venue_balances(moves: DataFrame) -> DataFrame:
    """One row per account, venue and currency; sums are combined before the shuffle, so a busy account is no burden."""
    single = moves.filter(F.col("reason").isNull()).select("account", "venue", F.inline("moves"))
    return single.groupBy("account", "venue", "currency").agg(F.sum("amount").cast(SUM16).alias("balance"), F.count(F.lit(1)).alias("lines"))
