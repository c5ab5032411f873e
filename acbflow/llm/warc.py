"""Metadata and plain-text records derived from web archive responses.

Every response gives two records that refer back to it: ``metadata`` (the source
headers, title, language and outgoing links as warc-fields) and ``conversion``
(the page's text). Both keep the response's target, date and payload digest, and
carry the digest and length of their own block. Record ids follow from the
response's id, so that a repeated run names the same records.

Nulls and odd rows: a null or empty payload gives records with an empty text; a
null target or date leaves that header out; responses without an id get one from
target and payload; repeated responses give repeated records.
"""

from __future__ import annotations

import html
import re
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every pattern below is tried so that no text is read again from each place where a tag may begin:
# a page of any length takes time in proportion to it, however broken its tags are.
# A head may lack its end tag, so only what it can hold is hidden: the title and these elements.
HIDDEN = re.compile(r"<!--|<(script|style|template|noscript|title)\b", re.I)
ENDS = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "template", "noscript", "title")} | {None: re.compile("-->")}
BREAKS = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|title|blockquote|pre|hr|dd|dt)\b[^>]*>", re.I)
TAGS = re.compile(r"</?[a-zA-Z!?][^>]*>")
BLANKS = re.compile(r"[^\S\n]+")
LINES = re.compile(r"\s*\n\s*")
FACTS = re.compile(r"<(title|html|a)\b([^>]*)>", re.I)
TITLE_END = re.compile(r"</title", re.I)
LANGUAGE = re.compile(r"\blang\s*=\s*[\"']?([\w-]+)", re.I)
TARGET = re.compile(r"\bhref\s*=\s*[\"']?([^\"'\s>]+)", re.I)


def _without_hidden(page: str) -> str:
    """A space in place of comments and of elements that a reader doesn't see. Those without an end reach to the page's end, but for titles."""
    shown, at, start, titles = [], 0, 0, True
    while found := HIDDEN.search(page, at):
        name = found[1] and found[1].lower()
        at = found.end()
        if name == "title":
            tag_end = page.find(">", at) if titles else -1
            if tag_end < 0:
                titles = False
                continue
            at = tag_end + 1
            if page[tag_end - 1] == "/":
                continue
        end = ENDS[name].search(page, at)
        if name == "title" and not end:
            titles = False  # nor has any later one an end
            continue
        shown += [page[start : found.start()], " "]
        at = start = end.end() if end else len(page)
    return "".join([*shown, page[start:]])


def page_text(page: str) -> str:
    """What a reader sees, one block a line."""
    page = _without_hidden(page)
    last = page.rfind(">") + 1  # no tag ends after it
    shown = TAGS.sub("", BREAKS.sub("\n", page[:last])) + page[last:]
    return LINES.sub("\n", BLANKS.sub(" ", html.unescape(shown))).strip()


def page_fields(page: str) -> str:
    """Title, language and outgoing links as warc-fields."""
    one_line = lambda s: " ".join(html.unescape(s).split())
    title, language, links = None, None, []
    for tag in FACTS.finditer(page, 0, page.rfind(">") + 1):
        name = tag[1].lower()
        if name == "title" and title is None:
            end = TITLE_END.search(page, tag.end())
            title = [("title", page[tag.end() : end.start()])] if end else []
        elif name == "html" and not language:
            language = [("language", m[1]) for m in [LANGUAGE.search(tag[2])] if m]
        elif name == "a":
            links += [("outlink", m[1]) for m in [TARGET.search(tag[2])] if m]
    return "".join(f"{k}: {one_line(v)}\r\n" for k, v in [*(title or []), *(language or []), *links])


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [p or "" for p in batch.column(batch.num_columns - 1).to_pylist()]
        made = [pa.array([f(p) for p in pages], pa.string()) for f in (page_fields, page_text)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], [*batch.schema.names[:-1], "fields", "text"])


def record_id(*parts: Column) -> Column:
    digits = F.md5(F.concat_ws("\n", *parts).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def responses(pages: DataFrame, page_id: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """A table of fetched pages as response records."""
    return pages.select(
        record_id(F.lit("response"), F.col(page_id).cast("string"), F.col(url)).alias("record_id"),
        F.col(url).alias("target_uri"),
        F.lit(None).cast("string").alias("date"),
        F.create_map(F.lit("Content-Type"), F.lit("text/html; charset=utf-8"), F.lit("Content-Length"), F.octet_length(F.coalesce(payload, F.lit(""))).cast("string")).alias("headers"),
        F.col(payload).alias("payload"),
    )


def derivatives(source: DataFrame) -> DataFrame:
    """Two records for each response (record_id, target_uri, date, headers, payload).

    Columns: record_id, type, refers_to, target_uri, payload_digest, block_digest, header (the
    record's header lines) and block.
    """
    body = F.coalesce("payload", F.lit(""))
    digest = lambda c: F.concat(F.lit("sha256:"), F.sha2(c, 256))
    lines = F.array_join(F.transform(F.map_entries(F.coalesce("headers", F.create_map().cast("map<string,string>"))), lambda e: F.concat(F.lit("source-"), F.lower(e["key"]), F.lit(": "), F.coalesce(e["value"], F.lit("")), F.lit("\r\n"))), "")
    known = source.select(
        F.coalesce("record_id", record_id(F.lit("response"), F.col("target_uri"), body)).alias("refers_to"),
        "target_uri", F.col("date").cast("string").alias("date"), lines.alias("source"), digest(body).alias("payload_digest"), body.alias("payload"),
    )
    read = known.mapInArrow(_read_pages, "refers_to string, target_uri string, date string, source string, payload_digest string, fields string, text string")
    kinds = F.array(
        F.struct(F.lit("metadata").alias("type"), F.lit("application/warc-fields").alias("content_type"), F.concat("source", "fields").alias("block")),
        F.struct(F.lit("conversion").alias("type"), F.lit("text/plain; charset=utf-8").alias("content_type"), F.col("text").alias("block")),
    )
    made = read.select("refers_to", "target_uri", "date", "payload_digest", F.inline(kinds))
    made = made.withColumn("record_id", record_id(F.col("type"), F.col("refers_to"))).withColumn("block_digest", digest(F.col("block")))
    field = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.col("type")), field("WARC-Record-ID", F.col("record_id")), field("WARC-Refers-To", F.col("refers_to")),
        field("WARC-Target-URI", F.col("target_uri")), field("WARC-Date", F.col("date")), field("WARC-Payload-Digest", F.col("payload_digest")),
        field("WARC-Block-Digest", F.col("block_digest")), field("Content-Type", F.col("content_type")), field("Content-Length", F.octet_length("block").cast("string")),
    )
    return made.select("record_id", "type", "refers_to", "target_uri", "payload_digest", "block_digest", header.alias("header"), "block")
