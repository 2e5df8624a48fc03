"""Web archives: writing pages as WARC records and reading them back.

Archives are written with Spark's text writer. A record is one line of it, and
what ends a record in the format, two line breaks, is the line separator. They
are read with the text reader, cut at each ``WARC/1.0`` line, so large archives
are split over many tasks. A page may hold such a line itself, and what follows
it there can look just like a record.

Which lines start a record is settled by boundary chains. Each candidate names
the byte where its successor must start: its own place plus the length of its
header and content. Records are those that the start of the file leads to.
Pointer jumping finds them: each round doubles how far every pointer reaches
and marks what the marked ones point to, so an archive of n records takes about
log2(n) rounds over narrow rows. Candidates that no chain reaches are pieces of
the record before them and are put back into its payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import stored
from ledgerline.sources.sinks import run_folder

START = "WARC/1.0\r\n"
BREAK = "\r\n\r\n"
# Payloads of fewer bytes are written in full even when they repeat.
LEAST_REVISIT_BYTES = 100
# Records in an archive, at most.
ARCHIVE_RECORDS = 2_000


def _one_line(value: Column) -> Column:
    """A header value without control characters, which would end its line."""
    return F.regexp_replace(F.coalesce(value, F.lit("")), r"\p{Cntrl}", " ")


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``pages(page_id, url, html)`` with payload, digest and the page that a repeated payload refers to.

    Of equal payloads of at least 100 bytes the one with the smallest page_id
    is the response; the others refer to it, those without a page_id too. Copies
    that share the smallest page_id, or have none at all, are all responses, since
    nothing else could name one of them. Only repeated digests are joined,
    from a written table, so Spark can broadcast a small one and split the
    copies of a page that fill one key of a large one.
    """
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"),
                          F.octet_length(payload).cast("long").alias("payload_bytes"))
    repeated = stored(hashed.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1").select(
        "digest", "first"), "repeated-payloads")
    return hashed.join(repeated, "digest", "left").select(
        "page_id", "url", "payload", "digest", "payload_bytes",
        F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one record for each row of ``pages(page_id, url, html)`` to WARC files in ``folder``.

    A revisit has no content of its own. It names the digest and the length of
    its payload and the record that holds it.
    """
    marked = mark_revisits(pages)
    revisit = F.col("refers_to").isNotNull()
    content = F.when(revisit, "").otherwise(F.col("payload"))
    lines = [
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), _one_line(F.col("url"))),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.concat(F.lit("WARC-Payload-Length: "), F.col("payload_bytes").cast("string")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        F.concat(F.lit("Content-Length: "), F.octet_length(content).cast("string")),
    ]
    record = F.concat(F.lit(START), F.concat_ws("\r\n", *lines), F.lit(BREAK), content)
    (marked.select(record.alias("value")).write.option("lineSep", BREAK)
     .option("maxRecordsPerFile", ARCHIVE_RECORDS).text(folder))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(file, part, line, value)``: what follows each start line up to the next, in the order of ``line``."""
    return stored(spark.read.option("lineSep", START).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("line"), "value"), "archive-lines")


def _candidates(lines: DataFrame) -> DataFrame:
    """``(file, line, at, next)``: the byte where each line's start mark begins, and where its successor must.

    A reader task knows where its part of a file begins but not how long the
    line is that it skips there. So places are summed up from the lengths of
    the lines before: first in a part, then over the parts of a file.
    """
    header = F.substring_index("value", BREAK, 1)
    length = F.regexp_extract(header, r"(?mi)^Content-Length:[ \t]*(\d{1,18})\s*$", 1).try_cast("long")
    sized = stored(lines.select("file", "part", "line", (F.octet_length("value") + len(START)).cast("long").alias("size"),
                                (len(START) + F.octet_length(header) + 2 * len(BREAK) + length).alias("record_size")),
                   "archive-places")
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = sized.groupBy("file", "part").agg(F.sum("size").alias("size")).select(
        "file", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("begins"))
    earlier = Window.partitionBy("file", "part").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum("size").over(earlier), F.lit(0))
    at = F.col("begins") + F.col("within") - len(START)
    return stored(sized.withColumn("within", within).join(begins, ["file", "part"]).select(
        "file", "line", at.alias("at"), (at + F.col("record_size")).alias("next")), "archive-candidates")


def reachable(links: DataFrame) -> DataFrame:
    """The rows ``(file, at)`` of ``links(file, at, next)`` that a chain from the start of their file reaches."""
    jumps = stored(links.select("file", "at", "next", (F.col("at") == 0).alias("reached")), "boundary-chain")
    before = jumps.where("reached").count()
    while True:
        hits = jumps.where("reached").select("file", F.col("next").alias("at"), F.lit(True).alias("hit"))
        onward = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("further"))
        jumps = stored(jumps.join(hits.distinct(), ["file", "at"], "left").join(onward, ["file", "next"], "left").select(
            "file", "at", F.col("further").alias("next"), (F.col("reached") | F.col("hit").isNotNull()).alias("reached")),
            "boundary-chain")
        after = jumps.where("reached").count()
        if after == before:
            return jumps.where("reached").select("file", "at")
        before = after


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``(file, header, payload)`` for each record of the WARC files in ``folder``.

    Payloads move between tasks only where a record was cut in pieces.
    """
    lines = _lines(spark, folder)
    candidates = _candidates(lines)
    found = reachable(candidates.select("file", "at", "next"))
    order = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    owned = stored(candidates.join(found.withColumn("own", F.col("at")), ["file", "at"], "left").select(
        "file", "line", "at", F.last("own", ignorenulls=True).over(order).alias("record")), "archive-owners")
    # What stands before the first record of a file belongs to none.
    split = owned.where("at <> record").select("file", "record").distinct()
    pieces = stored(owned.where("record is null").select("file", "line", "at", "record").union(
        owned.join(split, ["file", "record"], "left_semi").select("file", "line", "at", "record")), "archive-pieces")
    whole = lines.join(pieces.select("file", "line"), ["file", "line"], "left_anti").select("file", "value")
    joined = lines.join(pieces.where("record is not null"), ["file", "line"]).groupBy("file", "record").agg(
        F.array_sort(F.collect_list(F.struct("at", "value"))).alias("pieces")).select(
        "file", F.array_join("pieces.value", START).alias("value"))
    header = F.substring_index("value", BREAK, 1)
    content = F.substring("value", F.length(header) + len(BREAK) + 1, F.length("value"))
    return whole.union(joined).select(
        "file", header.alias("header"), F.substring(content, F.lit(1), F.length(content) - len(BREAK)).alias("payload"))


def _field(name: str) -> Column:
    return F.regexp_extract("header", rf"(?mi)^{name}:[ \t]*(.*?)\s*$", 1)


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives in ``folder`` say of each page: payload size and digest, record type, and reference.

    Size and digest of a response are those of the payload that was read; a
    revisit has them in its header.
    """
    revisit = _field("WARC-Type") == "revisit"
    page = r"<urn:page:(-?\d+)>"
    return read_archives(spark, folder).select(
        F.regexp_extract(_field("WARC-Record-ID"), page, 1).try_cast("long").alias("page_id"),
        F.when(revisit, _field("WARC-Payload-Length").try_cast("long")).otherwise(
            F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.regexp_extract(_field("WARC-Payload-Digest"), "sha256:([0-9a-f]+)", 1)).otherwise(
            F.sha2("payload", 256)).alias("payload_digest"),
        _field("WARC-Type").alias("record_type"),
        F.regexp_extract(_field("WARC-Refers-To"), page, 1).try_cast("long").alias("refers_to"),
        _field("WARC-Target-URI").alias("url"))


def archived(pages: DataFrame) -> DataFrame:
    """Write ``pages(page_id, url, html)`` to archives in the shared folder and read them back."""
    folder = run_folder(pages.sparkSession, "archives")
    write_archives(pages, folder)
    return page_records(pages.sparkSession, folder)
