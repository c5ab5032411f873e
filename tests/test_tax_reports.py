"""Reports for tax returns against plain versions on small random ledgers."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from acbflow.functions.numbers import exact_product
from acbflow.operators import own_transfers, reports, two_sided
from acbflow.plans import gains
from acbflow.schemas import RAW_SCHEMAS
from tests.conftest import EXPORTED, D

START = dt.datetime(2018, 11, 1, tzinfo=dt.timezone.utc)
CENT, STEP = Decimal("0.01"), Decimal("1e-16")
naive = lambda t: t.replace(tzinfo=None)
rounded = lambda x, step=CENT: x.quantize(step, rounding=ROUND_HALF_UP)


def test_report_lines(spark):
    pick = random.Random(2)
    rows = []
    for i in range(300):
        ts = START + dt.timedelta(hours=12 * pick.randrange(200))
        book = D(pick.randrange(1000)) / 7
        rows.append((pick.choice([1, 1, 1, 2]), pick.choice(["orders", "wallet"]), pick.choice(["XRP", "BTC", "eth"]), ts, pick.choice(["a", "b", None]), pick.choice(["sell", "sell", "buy"]),
                     D(i + 1), D(1), "BTC", D(1), None, None if i % 20 == 0 else D(pick.randrange(900)) / 3, D(2), D("1.25"), D(3), D(0), D(0), rounded(book, STEP), D(0), "ok"))
    num = "decimal(30,16)"
    costed = spark.createDataFrame(rows, f"account long, venue string, asset string, ts timestamp, ref string, kind string, qty {num}, settle {num}, quote string, price {num}, fee decimal(20,8),"
                                   f" settle_usd {num}, quote_usd {num}, usd_cad {num}, unit_usd {num}, book_before decimal(38,16), book_after decimal(38,16), book_before_usd decimal(38,16), book_after_usd decimal(38,16), status string")
    lines = reports.gain_loss_report(costed.repartition(5)).orderBy("account", "line").collect()
    for account in (1, 2):
        own = [r for r in lines if r["account"] == account]
        assert [r["line"] for r in own] == list(range(1, len(own) + 1))
        sales, totals = ([r for r in own if r["section"] == s] for s in ("sale", "total"))
        assert own == sales + totals
        sold = sorted((r for r in rows if r[0] == account and r[5] == "sell"), key=lambda r: (r[1], r[2], r[3], r[4] is not None, r[4] or "", r[6]))
        assert [(r["venue"], r["asset"], r["ts"], r["ref"]) for r in sales] == [(r[1], r[2], naive(r[3]), r[4]) for r in sold]
        assert [(r["year"], r["asset"]) for r in totals] == sorted({(r[3].year, r[2]) for r in sold})
        sums = defaultdict(list)
        for r in sales:
            sums[r["year"], r["asset"]].append(r["gain_usd"])
        assert all(r["gain_usd"] == (sum(g for g in sums[r["year"], r["asset"]] if g is not None) if any(g is not None for g in sums[r["year"], r["asset"]]) else None) for r in totals)
    assert reports.gain_loss_report(costed.limit(0)).count() == 0


def test_schedule_totals_each_year(spark):
    rows = [(1, "XRP", START, "sell", D("10.005"), D("7.001"), D(3), D("6.01")), (1, "BTC", START, "sell", D(5), D(1), D(0), D(4)), (1, "BTC", START, "sell", None, D(1), None, None), (1, "BTC", START, "buy", D(9), D(9), D(9), None), (2, "BTC", START, "withdrawal", D(9), D(9), D(9), None)]
    table = spark.createDataFrame(rows, "account long, asset string, ts timestamp, kind string, settle_cad decimal(38,16), book_before_cad decimal(38,16), book_after_cad decimal(38,16), gain_cad decimal(38,2)")
    found = {r["asset"]: tuple(r)[3:] for r in reports.gains_schedule(table).collect()}
    assert found == {"XRP": (D("10.01"), D("4.00"), D("6.01"), 1, 0), "BTC": (D(5), D(1), D(4), 2, 1), None: (D("15.01"), D(5), D("10.01"), 3, 1)}


def test_own_transfers(spark):
    pick = random.Random(9)
    day = lambda n: dt.date(2018, 3, 1) + dt.timedelta(days=n)
    moves = [(pick.choice([1, 2]), pick.choice(["deposit", "Withdrawal "]), day(pick.randrange(60)).strftime("%m/%d/%Y"), pick.choice(["XRP", " btc"]), str(pick.choice([5, 10, 100, "99.9", "0.0001", 7]))) for _ in range(150)]
    moves += [moves[0], moves[0], (1, "deposit", "05/05/2018", "XRP", "0"), (1, "deposit", "x", "XRP", "5"), (1, "deposit", "05/05/2018", "XRP", None), (3, "withdrawal", "05/05/2018", "XRP", "1000")]
    legs = [(pick.choice([1, 2]), (dt.datetime(2018, 3, 1) + dt.timedelta(minutes=pick.randrange(60 * 1440))).strftime("%b %d, %Y, %H:%M"), f"h{i}", pick.choice(["payment", "Payment", "exchange"]),
             str(pick.choice([1, -1]) * D(pick.choice(["5", "4.95", "4.9499", "10", "99", "100", "99.9", "0.000099", "7.07"]))), pick.choice(["XRP", "BTC"])) for i in range(150)]
    legs += [(3, "May 05, 2018, 10:00", "h", "payment", "990", "XRP")]
    sent = [(a, k.strip().lower(), dt.datetime.strptime(d, "%m/%d/%Y").date(), c.strip().upper(), D(q)) for a, k, d, c, q in moves if q and "/" in d]
    paid = [(a, dt.datetime.strptime(t, "%b %d, %Y, %H:%M"), h, D(q), c) for a, t, h, kind, q, c in legs if kind.lower() == "payment"]

    def meets(s, p):
        out, into = (s[4], p[3]) if s[1] == "withdrawal" else (-p[3], s[4])
        return s[0] == p[0] and s[3] == p[4] and abs((p[1].date() - s[2]).days) <= 1 and out > 0 and into > 0 and out * D("0.99") <= into <= out

    near = [[j for j, p in enumerate(paid) if meets(s, p)] for s in sent]
    used = Counter(j for n in near for j in n)
    want = Counter()
    for s, n in zip(sent, near):
        one = len(n) == 1 and used[n[0]] == 1
        want[(*s, len(n), "matched" if one else "ambiguous" if n else "unmatched", *((paid[n[0]][2], paid[n[0]][1]) if one else (None, None)))] += 1
    transfers = spark.createDataFrame([(*m, EXPORTED) for m in moves], RAW_SCHEMAS["transfers"])
    wallet = spark.createDataFrame([(a, t, h, k, q, c, None, None, None, EXPORTED) for a, t, h, k, q, c in legs], RAW_SCHEMAS["wallet_legs"])
    found = Counter(map(tuple, own_transfers.match_own_transfers(transfers, wallet).collect()))
    assert found == want and len({k[6] for k in want}) == 3


def test_two_sided_gains(spark):
    pick = random.Random(11)
    rows = [(pick.choice([1, 2]), pick.choice(["orders", "wallet", "broker"]), pick.choice(["XRP", "BTC"]), START + dt.timedelta(hours=i // 2), str(i), pick.choice(["buy", "sell", "deposit", "withdrawal", "fee"]),
             D(pick.randrange(1, 999)) / 8, None if i % 90 == 0 else D(pick.randrange(1, 999)) / 16, D(1), pick.choice(["BTC", "ETH", "USD"]), None if i % 70 == 69 else rounded(D(pick.randrange(9999)) / 7, STEP), rounded(D(pick.randrange(9999)) / 7, STEP)) for i in range(500)]
    num = "decimal(30,16)"
    valued = spark.createDataFrame(rows, f"account long, venue string, asset string, ts timestamp, ref string, kind string, qty {num}, settle {num}, price {num}, quote string, settle_usd {num}, quote_usd {num}")
    booked = [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[10]) for r in rows if r[5] != "fee"]
    for a, venue, asset, ts, ref, kind, qty, settle, _, quote, _, rate in rows:
        if kind in ("buy", "sell") and venue != "wallet" and quote in ("BTC", "ETH") and quote != asset:
            booked.append((a, venue, quote, ts, ref, "sell" if kind == "buy" else "buy", settle, None if settle is None else rounded(settle * rate, STEP)))
    pools, sums = defaultdict(list), defaultdict(lambda: [None, 0, 0, 0])
    for r in booked:
        pools[r[:3]].append(r)
    for (account, _, asset), own in pools.items():
        held, book = D(0), D(0)
        for r in sorted(own, key=lambda r: (r[3], r[5] == "sell", r[4])):
            qty = r[6] or D(0)
            if r[5] != "sell":
                held, book = held + qty, None if book is None or r[7] is None else book + r[7]
                continue
            cost = D(0) if held == 0 else None if book is None else rounded(book * min(qty, held) / held, STEP)
            total = sums[account, r[3].year, asset]
            gain = None if cost is None or r[7] is None else rounded(r[7] - cost)
            total[0] = total[0] if gain is None else gain + (total[0] or 0)
            total[1], total[2], total[3] = total[1] + 1, total[2] + (qty > held), total[3] + (gain is None)
            book = book if held == 0 or book is None else book - cost
            held = max(held - qty, D(0))
    found = {tuple(r)[:3]: list(r)[3:] for r in two_sided.two_sided_gains(two_sided.two_sided_ledger(valued)).collect()}
    assert found == dict(sums)


@pytest.mark.parametrize("scale, kinds", [(16, "decimal(30,16)"), (6, "decimal(30,16)"), (20, "decimal(38,20)")])
def test_products_keep_every_place(spark, scale, kinds):
    pick = random.Random(scale)
    places = 20 if scale == 20 else 16
    number = lambda whole, fraction: pick.choice([1, -1]) * (D(pick.randrange(10**whole)) + D(pick.randrange(10**fraction)).scaleb(-fraction))
    rows = [(number(pick.randint(1, 9), places), number(pick.randint(1, 7), 8 if scale == 20 else pick.choice([8, 16]))) for _ in range(500)]
    rows += [(D("0.1234567890123456"), D("0.05123456")), (D("0.5"), D("1e-8"))]
    import decimal

    with decimal.localcontext() as exact:
        exact.prec = 90
        want = [rounded(a * b, D(1).scaleb(-scale)) for a, b in rows]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], f"i int, a {kinds}, b decimal(30,16)")
    assert [r[0] for r in table.orderBy("i").select(exact_product(F.col("a"), F.col("b"), scale)).collect()] == want
