"""Reading price files and saved API responses from made-up files in their native layouts."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

from acbflow.operators.prices import bar_prices, download_bars, fx_prices
from acbflow.session import use_utc
from acbflow.sources.files import CORRUPT, pack_files, read_bar_files, read_download_files, read_fx_files, read_order_files, read_wallet_files


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_bar_and_fx_files(spark):
    use_utc(spark)
    d = tempfile.mkdtemp(prefix="acbflow-files-")
    bars = _write(d, "btc_usd_day.csv", "open,high,low,close,volume,time\n9900,10200,9800,10100,1,1509494400\r\nbad,1,1,1,1,1509494400\n")
    fx = _write(d, "usd_cad.csv", "date,rate\n2017-11-01,1.25\n2017-11-02,Bank holiday\n")
    points = bar_prices(read_bar_files(spark, bars, "BTC", "USD", "day")).collect()
    assert [(p["asset"], p["quote"], p["price"]) for p in points] == [("BTC", "USD", Decimal("10000"))]
    assert points[0]["ts"] == dt.datetime(2017, 11, 1)
    rates = fx_prices(read_fx_files(spark, fx)).collect()
    assert [(r["ts"], r["price"]) for r in rates] == [(dt.datetime(2017, 11, 1), Decimal("1.25"))]


def test_saved_api_responses(spark):
    use_utc(spark)
    d = tempfile.mkdtemp(prefix="acbflow-json-")
    ok = {"Response": "Success", "Message": "", "TimeFrom": 1509494400, "TimeTo": 1509498000,
          "Data": [{"time": 1509494400, "open": 1, "high": 2, "low": 1, "close": 2, "volumefrom": 3, "volumeto": 4},
                   {"time": 1509498000, "open": 0, "high": 0, "low": 0, "close": 0, "volumefrom": 0, "volumeto": 0}]}
    err = {"Response": "Error", "Message": "rate limit", "Data": []}
    _write(d, "a.json", json.dumps(ok, indent=1))
    _write(d, "b.json", json.dumps(err, indent=1))
    rows = download_bars(read_download_files(spark, d, "xrp", "btc", "histohour", 3)).collect()
    assert len(rows) == 1
    assert (rows[0]["asset"], rows[0]["quote"], rows[0]["resolution_s"], rows[0]["close"]) == ("XRP", "BTC", 10800, 2.0)


def test_packed_exports_read_like_plain_files(spark):
    """Many small exports lie in few files, and their rows are those of the same exports stored one by one. The lines are made up."""
    use_utc(spark)
    d = tempfile.mkdtemp(prefix="acbflow-packed-")
    header = "time,hash,type,amount,asset,issuer_address,issuer_name,balance\n"
    lines = [
        '"Nov 02, 2017, 9:15",h1,payment, 1000 ,XRP,,"",1\n',
        '"two\nlines",h2,"a \\"quoted\\" word",-1,XRP,"x\r","back\\\\",2\n',
        "too,few\n",
    ]
    files = []
    for account in range(60):
        folder = f"account_id={account}/exported_at=2018-02-01 00%3A00%3A00"
        os.makedirs(f"{d}/plain/{folder}")
        text = header + "".join(lines[: account % 3 + 1])
        with open(f"{d}/plain/{folder}/export.csv", "w", encoding="utf-8", newline="") as f:
            f.write(text)
        files.append((f"{folder.replace('%3A', ':')}/export.csv", bytearray(text.encode())))
    pack_files(spark.createDataFrame(files, "path string, content binary").coalesce(2), f"{d}/packed")
    assert len([n for n in os.listdir(f"{d}/packed") if n.startswith("part-")]) == 2
    plain, packed = (sorted(map(repr, read_wallet_files(spark, f"{d}/{n}", packed=n == "packed").collect())) for n in ("plain", "packed"))
    assert len(packed) == 120
    assert packed == plain
    assert sum(f"{CORRUPT}='too,few'" in row for row in packed) == 20


def test_packed_exports_keep_their_encoding(spark):
    use_utc(spark)
    path = f"{tempfile.mkdtemp(prefix='acbflow-packed-')}/orders"
    text = "order_id,market,type,quantity,limit,commission,price,opened,closed\n\u00f61,BTC-XRP,LIMIT_BUY,600,1,2,3,,\n"
    pack_files(spark.createDataFrame([("account_id=7/exported_at=2018-02-01 06:00:00/export.csv", bytearray(text.encode("utf-16")))], "path string, content binary"), path)
    row = read_order_files(spark, path, packed=True).first()
    assert (row["order_id"], row["closed"], row["account_id"], row["exported_at"]) == ("\u00f61", None, 7, dt.datetime(2018, 2, 1, 6))
