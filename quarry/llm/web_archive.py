"""WARC archives of web pages: writing with revisit records, and reading with verified boundaries.

Archives are plain WARC files, written by Spark's text writer: a record is one row, and the blank
lines that end it are the row separator. Reading splits files at every ``WARC/1.1`` line, also
inside large files. Payloads may hold that line too, so each place is only a candidate. A
candidate's header tells where its successor would start. Following these links from the start
of a file, in jumps of doubling length, reaches exactly the true records; candidates inside
payloads are never reached and are joined to the record that holds them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import cut_lineage, scratch_path

MAGIC, BLANK = "WARC/1.1\r\n", "\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads from this size on are stored once; later pages refer to the first.
LEAST_REVISIT = 0
#: Digests of repeated payloads (under 100 bytes each) that are sent to every task; more are joined
#: by a shuffle of the pages.
SENT_DIGESTS = 500_000
HEX32, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32: every five hex digits make four base32 digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), HEX32, BASE32)


def write_warc(pages: DataFrame, path: str, least: int = LEAST_REVISIT) -> None:
    """Write one record for each row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

    Of equal payloads of at least ``least`` bytes, the row with the smallest ``page_id`` is a
    response with the payload, and the others are revisits that refer to it. A null ``html`` is an
    empty payload. Repeated rows give repeated records, rows without id are always responses.
    """
    pages = pages.select("page_id", F.coalesce(F.col("url"), F.lit("")).alias("url"),
                         F.coalesce(F.col("html"), F.lit("")).alias("html"))
    pages = pages.withColumn("digest", base32_sha1(F.col("html").cast("binary")))
    first = cut_lineage(pages.filter(F.octet_length("html") >= least).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    pages = pages.join(F.broadcast(first) if first.count() <= SENT_DIGESTS else first, "digest", "left")
    revisit = F.col("first") != F.col("page_id")
    revisit = F.coalesce(revisit, F.lit(False))
    uri = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit(BLANK))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    name = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    record = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), name, F.lit(">\r\nWARC-Date: 1970-01-01T00:00:00Z"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {REVISIT}\r\nWARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("block").cast("string"),
        F.lit("\r\nWARC-Target-URI: "), uri, F.lit(BLANK), F.col("block"))
    pages.withColumn("block", block).select(record.alias("value")).write.option("lineSep", BLANK).text(path)


def true_records(candidates: pd.DataFrame) -> pd.DataFrame:
    """Which candidates of one file are records, and which record holds each of the others.

    ``size`` is a candidate's length up to the next one, ``span`` the length that its header gives
    (-1 without a header). The empty piece before the first ``WARC/1.1`` line is left out.
    """
    candidates = candidates.sort_values(["block", "row"], ignore_index=True)
    if candidates["block"][0] == 0 and candidates["size"][0] == len(MAGIC):
        candidates = candidates[1:].reset_index(drop=True)
    size = candidates["size"].to_numpy()
    start = np.cumsum(size) - size
    end, last = start + candidates["span"].to_numpy(), len(start)
    jump = np.searchsorted(start, end)
    fits = (candidates["span"].to_numpy() > 0) & (np.append(start, size.sum())[np.minimum(jump, last)] == end)
    jump = np.append(np.where(fits, jump, last), last)
    reached = np.zeros(last + 1, bool)
    reached[0] = True
    while True:
        more = reached.copy()
        more[jump[reached]] = True
        if (jump == last).all():
            reached = more
            break
        reached, jump = more, jump[jump]
    owner = np.maximum.accumulate(np.where(reached[:-1], np.arange(last), 0))
    candidates["record"] = owner
    candidates["parts"] = np.bincount(owner, minlength=last)[owner]
    candidates["whole"] = fits[owner]
    return candidates[["file", "block", "row", "record", "parts", "whole"]]


def _header(value: Column, name: str) -> Column:
    return F.regexp_extract(F.substring_index(value, BLANK, 1), rf"(?:^|\r\n){name}: ([^\r\n]*)", 1)


def _after(value: Column) -> Column:
    """What follows the first blank line."""
    return F.substr(value, F.instr(value, BLANK) + len(BLANK))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Return ``page_id``, ``record_type``, ``refers_to``, ``url``, ``payload_bytes``,
    ``payload_digest`` and ``payload`` of every record (null payload for revisits).

    Records cut off at the end of a file are left out. Length and digest of a response come from
    its payload, those of a revisit from its header.
    """
    pieces = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    head = F.octet_length(F.substring_index("value", BLANK, 1))
    length = F.expr("try_cast(declared as bigint)")
    sized = pieces.withColumn("declared", _header(F.col("value"), "Content-Length")).select(
        "file", "block", "value", (F.octet_length("value") + len(MAGIC)).cast("long").alias("size"),
        F.coalesce(len(MAGIC) + head + 2 * len(BLANK) + length, F.lit(-1)).alias("span"))
    # Where each piece is as long as its header says, all are records. One empty piece is the start of the file.
    odd = cut_lineage(sized.groupBy("file").agg(
        F.count_if((F.col("value") != "") & (F.col("size") != F.col("span"))).alias("wrong"), F.count_if(F.col("value") == "").alias("empty")
    ).filter("wrong > 0 or empty > 1").select("file"))
    records = pieces.filter("value <> ''")
    if odd.isEmpty():
        records = records.select("value")
    else:
        # File names are few: sent to every task, they leave the payloads where they are.
        records = records.join(F.broadcast(odd), "file", "left_anti").select("value")
        # Pieces of the other files are numbered once, in a copy: Spark may cut the files elsewhere when it reads them again.
        copy = scratch_path(spark, "archive-pieces")
        sized.join(odd, "file", "left_semi").withColumn("row", F.monotonically_increasing_id()).write.parquet(copy)
        stored = spark.read.parquet(copy)
        found = stored.select("file", "block", "row", "size", "span").groupBy("file").applyInPandas(
            true_records, "file string, block long, row long, record long, parts long, whole boolean")
        parts = stored.select("file", "block", "row", "value").join(found.filter("whole"), ["file", "block", "row"])
        held = parts.filter("parts > 1").groupBy("file", "record").agg(
            F.sort_array(F.collect_list(F.struct("block", "row", "value"))).alias("pieces"))
        records = records.unionByName(parts.filter("parts = 1").select("value")).unionByName(
            held.select(F.array_join(F.transform("pieces", lambda x: x["value"]), MAGIC).alias("value")))
    body = _after(_after(F.col("value")))
    records = records.select(
        *(_header(F.col("value"), name).alias(name) for name in ("WARC-Type", "WARC-Target-URI", "WARC-Payload-Digest")),
        F.regexp_extract(_header(F.col("value"), "WARC-Record-ID"), ":page:(.*)>", 1).alias("id"),
        F.regexp_extract(_header(F.col("value"), "WARC-Refers-To"), ":page:(.*)>", 1).alias("first"),
        _header(_after(F.col("value")), "Content-Length").alias("length"),
        F.substr(body, F.lit(1), F.length(body) - len(BLANK)).alias("body"))
    stored = F.col("WARC-Type") == "response"
    return records.select(
        F.expr("try_cast(id as bigint)").alias("page_id"),
        F.col("WARC-Type").alias("record_type"),
        F.expr("try_cast(first as bigint)").alias("refers_to"),
        F.col("WARC-Target-URI").alias("url"),
        F.when(stored, F.octet_length("body").cast("long")).otherwise(F.expr("try_cast(length as bigint)")).alias("payload_bytes"),
        F.when(stored, base32_sha1(F.col("body").cast("binary"))).otherwise(
            F.regexp_replace("WARC-Payload-Digest", "^sha1:", "")).alias("payload_digest"),
        F.when(stored, F.col("body")).alias("payload"))


def archive_report(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to a new archive in the shared folder, read it back, and describe each record."""
    spark = pages.sparkSession
    path = scratch_path(spark, "web-archive")
    write_warc(pages, path)
    return read_warc(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
