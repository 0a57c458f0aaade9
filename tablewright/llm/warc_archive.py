"""A content-addressed web archive in WARC form.

Every page becomes a WARC record. Payloads are stored once, under their SHA-256 digest; the
exact header of each record is stored beside them, and a join gives back the whole record.
The first page with a payload is a ``response``, later ones are ``revisit`` records that
refer to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32(digest: Column) -> Column:
    """Hexadecimal text of a multiple of 20 bits in RFC 4648's base 32, without padding."""
    fives = F.regexp_extract_all(digest, F.lit("([0-9A-Fa-f]{5})"), 1)
    digits = F.transform(fives, lambda five: F.lpad(F.conv(five, 16, 32), 4, "0"))
    return F.translate(F.array_join(digits, ""), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a null; line breaks in a value would end the line and are encoded."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def write_archive(pages: DataFrame, folder: str, captured_at: str, revisit_from_bytes: int = 0) -> None:
    """Write ``pages (page_id, url, html)`` as an archive in a new ``folder``.

    The payload is the html in UTF-8, empty for null. Of records with equal payloads of at
    least ``revisit_from_bytes`` bytes the one with the smallest ``page_id`` is the response
    (null ids come last, then urls decide, and of repeated rows one); smaller payloads make
    responses only. ``captured_at`` is the records' WARC-Date, such as ``2024-01-31T00:00:00Z``.
    Further columns of ``pages`` are not archived. An empty table makes an empty archive.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    stored = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha256", F.sha2("payload", 256))
    stored.select("sha256", "payload").dropDuplicates(["sha256"]).write.parquet(f"{folder}/payloads")

    # Repeated rows are counted and told apart by a running number.
    captures = (stored.groupBy("page_id", "url", "sha256", F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("bytes"))
                .agg(F.count("*").alias("copies")))
    place = F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", F.col("url").isNull().alias("no_url"), "url")
    first = captures.groupBy("sha256").agg(F.min(place).alias("first"))
    original = place.eqNullSafe(F.col("first")) & (F.col("copy") == 0) | (F.col("bytes") < revisit_from_bytes)
    records = (captures.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
               .join(first, "sha256").withColumn("revisit", ~original))

    def name(page: Column, copy: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("unknown")), F.lit(":"), copy.cast("string"), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    revisit = F.col("revisit")
    header = F.concat(
        F.lit("WARC/1.1\r\n"), _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", name(F.col("page_id"), F.col("copy"))), _field("WARC-Date", F.lit(captured_at)),
        _field("WARC-Target-URI", F.col("url")), _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.col("sha1")))),
        _field("WARC-Refers-To", F.when(revisit, name(F.col("first.page_id"), F.lit(0)))),
        _field("WARC-Profile", F.when(revisit, F.lit(REVISIT))), F.lit("Content-Type: application/http;msgtype=response\r\n"),
        _field("Content-Length", F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))), F.lit("\r\n"), http)
    records.select("sha256", header.alias("header")).write.parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: its header's fields, the payload it stands for, and its exact bytes.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to`` (the response's page id, for
    revisits), ``payload_bytes``, ``payload_digest`` (base 32 SHA-1), ``payload`` and ``record``.
    Each payload is checked against the digest it is stored under; a damaged one is an error.
    """
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("sha256")))
    payloads = (spark.read.schema("sha256 string, payload binary").parquet(f"{folder}/payloads")
                .withColumn("payload", F.when(F.sha2("payload", 256) == F.col("sha256"), F.col("payload")).otherwise(damaged))
                .withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": base32(F.sha1("payload"))}))
    records = spark.read.schema("sha256 string, header string").parquet(f"{folder}/records")

    def field(pattern: str) -> Column:
        return F.nullif(F.regexp_extract("header", f"\n{pattern}\r\n", 1), F.lit(""))

    kind = field("WARC-Type: ([^\r]*)")
    body = F.when(kind == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.join(payloads, "sha256").select(
        field("WARC-Record-ID: <urn:page:(-?[0-9]+):[^\r]*").cast("long").alias("page_id"), field("WARC-Target-URI: ([^\r]*)").alias("url"),
        kind.alias("record_type"), field("WARC-Refers-To: <urn:page:(-?[0-9]+):[^\r]*").cast("long").alias("refers_to"),
        "payload_bytes", "payload_digest", "payload",
        F.concat(F.encode("header", "UTF-8"), body, F.lit(b"\r\n\r\n")).alias("record"))
