"""Readers of the venues' native export files, binding columns by position.

The venue and pull of a file travel in its path (``account_id=<n>/exported_at=<t>``),
the way the exports are filed; Spark's partition discovery turns them into
columns. Every reader passes a fixed schema, keeps text exactly as written
(no trimming), reads empty fields as NULL, and keeps rows that fail to parse in
``_corrupt_record``.

Most exports hold a line or two, so there are nearly as many files as lines. Such
collections are packed: a few sequence files hold each export's content under its
path, and the readers take them with ``packed=True``.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from acbflow.schemas import RAW_SCHEMAS

CORRUPT = "_corrupt_record"
# Quoted empty fields ("") are read as this marker and turned back into "", so
# that only unquoted empty fields become NULL.
_EMPTY = "\u0001empty\u0001"
PATH_COLUMNS = ("account_id", "exported_at")

# Positional layouts of the export files (the header, if any, is skipped, not read).
ORDER_FILE_COLUMNS = ("order_id", "market", "type", "quantity", "limit", "commission", "price", "opened", "closed")
TRANSFER_FILE_COLUMNS = ("type", "date", "asset", "quantity")
WALLET_FILE_COLUMNS = ("time", "hash", "type", "amount", "asset", "issuer_address", "issuer_name", "balance")
BROKER_FILE_COLUMNS = ("type", "currency_to", "currency_from", "quantity", "price", "amount", "fee", "net", "time", "date")


def file_schema(table: str, columns: tuple[str, ...]) -> StructType:
    raw = RAW_SCHEMAS[table]
    fields = [StructField(c, raw[c].dataType) for c in columns]
    fields.append(StructField(CORRUPT, StringType()))
    fields += [StructField(c, raw[c].dataType) for c in PATH_COLUMNS]
    return StructType(fields)


def pack_files(files: DataFrame, path: str) -> None:
    """Store files, given as ``path`` and ``content``, in a few sequence files."""
    files.select("path", "content").rdd.map(lambda f: (f[0], bytearray(f[1]))).saveAsSequenceFile(path)


# One line of a CSV file; quoted values may hold line breaks, and quotes after a backslash.
_LINE = re.compile(r'(?:[^"\n]++|"(?:[^"\\]++|\\.)*+"?)++\n?|\n', re.DOTALL)


def _lines(content: Column, encoding: str, header: bool) -> Column:
    """The lines of a file without their line ends and without the header."""

    @F.pandas_udf("array<string>")
    def split(contents: pd.Series) -> pd.Series:
        return contents.map(lambda c: [line.removesuffix("\n") for line in _LINE.findall(bytes(c).decode(encoding, "replace"))[int(header) :]])

    return split(content)


def _packed_csv(spark: SparkSession, path: str, schema: StructType, options: dict) -> DataFrame:
    """Rows of packed CSV files, parsed as those of plain files are; path columns come from each file's own path."""
    files = spark.createDataFrame(spark.sparkContext.sequenceFile(path), "path string, content binary")
    lines = files.select("path", F.explode(_lines(F.col("content"), options.pop("encoding", "UTF-8"), options.pop("header"))).alias("line"))
    inside = StructType([f for f in schema.fields if f.name not in PATH_COLUMNS])
    parsed = F.from_csv("line", inside.simpleString(), {k: str(v) for k, v in {**options, "lineSep": "\n"}.items()})
    named = [F.regexp_extract("path", f"(?:^|/){c}=([^/]*)", 1).try_cast(schema[c].dataType).alias(c) for c in PATH_COLUMNS]
    return lines.select(parsed.alias("row"), *named).select("row.*", *PATH_COLUMNS)


def _csv(spark: SparkSession, path: str, schema: StructType, packed: bool = False, **options) -> DataFrame:
    options |= {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "emptyValue": _EMPTY,
        "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    }
    df = _packed_csv(spark, path, schema, options) if packed else spark.read.schema(schema).options(basePath=path, **options).csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType) and f.name != CORRUPT
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def read_order_files(spark: SparkSession, path: str, encoding: str = "UTF-16", packed: bool = False) -> DataFrame:
    """Order-history CSV with a header and optional quotes, in the export's encoding.

    Multi-byte encodings are read with ``multiLine`` (one task per file), which
    also keeps quoted line breaks inside values.
    """
    return _csv(spark, path, file_schema("order_lines", ORDER_FILE_COLUMNS), packed, header=True, encoding=encoding, multiLine=True)


def read_transfer_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Headerless tab-separated deposits and withdrawals: type, date, asset, quantity."""
    return _csv(spark, path, file_schema("transfers", TRANSFER_FILE_COLUMNS), packed, header=False, sep="\t", multiLine=True)


def read_wallet_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Wallet CSV with a header; times contain commas and are quoted."""
    return _csv(spark, path, file_schema("wallet_legs", WALLET_FILE_COLUMNS), packed, header=True, multiLine=True)


def read_broker_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Broker trade CSV with a header; amounts bind as exact decimals."""
    return _csv(spark, path, file_schema("typed_trades", BROKER_FILE_COLUMNS), packed, header=True, multiLine=True)


READERS = {
    "order_lines": read_order_files,
    "transfers": read_transfer_files,
    "wallet_legs": read_wallet_files,
    "typed_trades": read_broker_files,
}


def as_table(df: DataFrame, table: str) -> DataFrame:
    """Rows read from files in the column order of the stored table."""
    return df.select(*[f.name for f in RAW_SCHEMAS[table].fields])


# -- price files

BAR_FILE_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ("open", "high", "low", "close", "volume", "time")]
    + [StructField(CORRUPT, StringType())]
)
FX_FILE_SCHEMA = StructType([StructField("date", StringType()), StructField("rate", StringType()), StructField(CORRUPT, StringType())])


def read_bar_files(
    spark: SparkSession, paths: str | list[str], asset: str, quote: str, resolution: str, layout: str = "epoch"
) -> DataFrame:
    """Six-column OHLCV CSV files with a header, in the bar-table layout.

    The pair is not in the file; it comes from the caller (the file's name). Rows
    come out with the same columns as the ``price_bars`` table, so every bar
    operator applies.
    """
    df = (
        spark.read.schema(BAR_FILE_SCHEMA)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(paths)
    )
    return df.select(
        F.lit(asset).alias("asset"),
        F.lit(quote).alias("quote"),
        F.lit(resolution).alias("resolution"),
        F.lit(layout).alias("layout"),
        "open", "high", "low", "close", "volume", "time",
    )


def read_fx_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Date and rate CSV files with a header, in the ``fx_rates`` layout."""
    df = spark.read.schema(FX_FILE_SCHEMA).option("header", True).option("mode", "PERMISSIVE").option(
        "columnNameOfCorruptRecord", CORRUPT
    ).csv(paths)
    return df.select("date", "rate")


FILED_BAR_COLUMNS = ("asset", "quote", "resolution", "layout")


def _read_filed(spark: SparkSession, folder: str, columns: tuple[str, ...], path_columns: tuple[str, ...] = ()) -> DataFrame:
    """CSV files below a folder, with ``file`` and the columns named in their paths. All values are text, as written."""
    schema = StructType([StructField(c, StringType()) for c in (*columns, CORRUPT, *path_columns)])
    options = {
        "header": True, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "basePath": folder, "multiLine": True,
        "lineSep": "\n", "escape": '"', "emptyValue": _EMPTY, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    }
    rows = spark.read.schema(schema).options(**options).csv(folder)
    text = [F.when(F.col(c) == _EMPTY, F.lit("")).otherwise(F.col(c)).alias(c) for c in columns]
    return rows.select(*path_columns, *text, CORRUPT, F.col("_metadata.file_path").alias("file"))


def read_filed_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bar files filed as ``asset=<a>/quote=<q>/resolution=<hour|day>/layout=<epoch|iso>/*.csv``.

    The files hold open, high, low, close, volume and time under a header line that is skipped.
    """
    return _read_filed(spark, folder, ("open", "high", "low", "close", "volume", "time"), FILED_BAR_COLUMNS)


def read_filed_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Files of dates and CAD per USD under a header line that is skipped."""
    return _read_filed(spark, folder, ("date", "rate"))


def read_download_files(spark: SparkSession, paths: str | list[str], fsym: str, tsym: str, endpoint: str, aggregate: int = 1) -> DataFrame:
    """Saved price-API JSON responses (``Response``, ``Message``, ``Data`` list of bars).

    Each file is one response; rows come out in the ``price_downloads`` layout so
    ``download_bars`` flattens them. The pair and endpoint come from the caller.
    """
    from pyspark.sql.types import ArrayType, DoubleType, LongType

    bar = StructType([StructField(c, LongType() if c == "time" else DoubleType()) for c in
                      ("time", "open", "high", "low", "close", "volumefrom", "volumeto")])
    schema = StructType(
        [
            StructField("Response", StringType()),
            StructField("Message", StringType()),
            StructField("TimeFrom", LongType()),
            StructField("TimeTo", LongType()),
            StructField("Data", ArrayType(bar)),
        ]
    )
    df = spark.read.schema(schema).option("multiLine", True).json(paths)
    return df.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("download_id"),
        F.lit(fsym).alias("fsym"),
        F.lit(tsym).alias("tsym"),
        F.lit(endpoint).alias("endpoint"),
        F.lit(aggregate).alias("aggregate"),
        F.lit(None).cast("string").alias("exchange"),
        F.col("Response").alias("response"),
        F.coalesce(F.col("Message"), F.lit("")).alias("message"),
        F.col("TimeFrom").alias("time_from"),
        F.col("TimeTo").alias("time_to"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("Data").alias("data"),
    )
