"""A content-addressed WARC archive.

Two stores make up an archive. ``headers`` keeps the exact header bytes of every record; ``payloads``
keeps each distinct payload once, addressed by its SHA-256. Joining them on the digest gives back the
original records byte for byte, and a payload is accepted only if its digest still verifies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.common import table
from closingbell.session import fresh_location

# Payloads under this many bytes are stored as responses: a revisit record would not be smaller.
MIN_REVISIT_BYTES = 100
CRLF = "\r\n"


def _header(name: str, value: Column | str) -> Column:
    return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit(CRLF))


def _record_id(page_id: Column) -> Column:
    """A stable urn:uuid made from the page id's digest."""
    h = F.md5(F.coalesce(page_id.cast("string"), F.lit("null")).cast("binary"))
    cuts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cuts), F.lit(">"))


def archive_pages(pages: DataFrame, root: str, date: str = "1970-01-01T00:00:00Z",
                  min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Writes a WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``) under ``root``.

    Of equal payloads of at least ``min_revisit_bytes`` the one with the smallest page_id is a response
    and the others are revisits that refer to it; smaller payloads are all responses, and so are rows that
    repeat the first page_id. Every payload is stored once, whatever ids its rows have. Null html is an
    empty payload; a null url leaves its header empty, and line breaks in a url are percent-encoded.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("bytes"))
    first = (rows.filter(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
             .filter("copies > 1").drop("copies"))
    rows = rows.join(first, "digest", "left")
    revisit = F.col("first_id").isNotNull() & (F.col("first_id") != F.coalesce("page_id", F.col("first_id") - 1))
    url = F.coalesce(F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")), F.lit(""))
    header = F.concat(
        F.lit("WARC/1.1" + CRLF),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _record_id(F.col("page_id"))),
        _header("WARC-Date", date),
        _header("WARC-Target-URI", url),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, _header("WARC-Refers-To", _record_id(F.col("first_id")))).otherwise(""),
        F.when(revisit, _header("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
        .otherwise(""),
        _header("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string")))
    rows.select("page_id", F.when(revisit, F.col("first_id")).alias("refers_to"), "digest",
                header.cast("binary").alias("header")).write.parquet(f"{root}/headers")
    # Ids and digests decide which payloads are stored, and the bytes follow by a join on them. Payloads are grouped
    # only if several rows would store them: small ones, and those of rows that repeat a page_id or have none.
    several = (F.count(F.lit(1)) > 1) | (F.min("bytes") < min_revisit_bytes)
    keep = rows.filter(~revisit).groupBy("page_id", "digest").agg(several.alias("several"))
    payload = pages.select("page_id", F.sha2(html, 256).alias("digest"), html.cast("binary").alias("payload"))
    chosen = payload.join(keep, payload["page_id"].eqNullSafe(keep["page_id"]) & (payload["digest"] == keep["digest"])) \
        .select(payload["digest"], "payload", "several")
    chosen.filter("not several").drop("several").write.parquet(f"{root}/payloads")
    chosen.filter("several").groupBy("digest").agg(F.first("payload").alias("payload")) \
        .write.mode("append").parquet(f"{root}/payloads")


def read_records(spark: SparkSession, root: str) -> DataFrame:
    """The archive's records: ``page_id``, ``header``, ``payload``, ``payload_bytes``, ``refers_to``, ``verified``.

    ``payload`` is the full payload, also for revisits.
    """
    headers = spark.read.schema("page_id long, refers_to long, digest string, header binary").parquet(f"{root}/headers")
    payloads = spark.read.schema("digest string, payload binary").parquet(f"{root}/payloads")
    # Length and digest are taken where a payload is read, so a reader of these alone moves no payloads.
    checked = payloads.withColumn("payload_bytes", F.octet_length("payload").cast("long")) \
        .withColumn("verified", F.sha2("payload", 256) == F.col("digest"))
    return headers.join(checked, "digest", "left").select(
        "page_id", "header", "payload", "payload_bytes", "refers_to", "verified")


def record_bytes(records: DataFrame) -> DataFrame:
    """Complete WARC records as they stand in a .warc file: ``page_id`` and ``record``."""
    gap = F.lit(CRLF).cast("binary")
    revisit = F.col("header").cast("string").contains(f"{CRLF}WARC-Type: revisit{CRLF}")
    block = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    return records.select("page_id", F.concat("header", gap, block, gap, gap).alias("record"))


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every page, reads the archive back and reports what each record holds."""
    root = fresh_location(spark, "warc")
    archive_pages(table(spark, tables_dir, "pages"), root)
    header = F.col("header").cast("string")
    return read_records(spark, root).select(
        "page_id", "payload_bytes",
        F.regexp_extract(header, r"\r\nWARC-Payload-Digest: sha256:([0-9a-f]{64})", 1).alias("payload_digest"),
        F.regexp_extract(header, r"\r\nWARC-Type: (\w+)", 1).alias("record_type"), "refers_to", "verified")
