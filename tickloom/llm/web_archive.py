"""A content-addressed web archive: WARC record headers in one table, each payload once in another.

Payloads are named by their SHA-256.  Of the records with equal payloads one is the response and
the others are revisits that refer to it.  Reading joins headers and payloads again and checks
every payload against its name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.skew import attach

# A payload of more records than this is read once per so many records, each time by another task.
_RECORDS_PER_READ = 1000
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a payload in upper-case base32, as WARC digests are written."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _one_line(value: Column) -> Column:
    """Line breaks end a header field, so those in a value are percent-encoded."""
    return F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def _header(archived_at: str) -> Column:
    """The header block of a record, from its columns."""
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    uri = lambda value: F.concat(F.lit("<urn:record:"), value.cast("string"), F.lit(">"))
    revisit = F.col("record_type") == "revisit"
    parts = [F.lit("WARC/1.1\r\n"), field("WARC-Type", F.col("record_type")),
             field("WARC-Record-ID", uri(F.coalesce(F.col("id").cast("string"), F.lit("none")))),
             field("WARC-Date", F.lit(archived_at)), field("WARC-Target-URI", _one_line(F.col("url"))),
             field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
             F.when(revisit, field("WARC-Profile", F.lit(_REVISIT))), F.when(revisit, field("WARC-Refers-To", uri(F.col("keep_id")))),
             field("Content-Type", F.lit("text/html; charset=utf-8")),
             field("Content-Length", F.when(revisit, "0").otherwise(F.col("bytes").cast("string"))), F.lit("\r\n")]
    return F.concat(*[F.coalesce(part, F.lit("")) for part in parts])


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  least_bytes: int = 0, archived_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page into the new folder ``folder``.

    Of pages with equal payloads of at least ``least_bytes`` the one with the largest id is the
    response.  A null page has an empty payload, a null url no target field.  Rows that repeat id,
    url and page are one record.
    """
    payload = F.encode(F.coalesce(F.col(html_col).cast("string"), F.lit("")), "UTF-8")
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    named = source.withColumn("content", F.sha2("payload", 256))
    records = (named.select("id", "url", "content", base32_sha1(F.col("payload")).alias("digest"), F.length("payload").alias("bytes"))
               .distinct().checkpoint())
    groups = records.groupBy("content").agg(F.max("id").alias("keep_id"), F.count("*").alias("copies"))
    response = F.col("id").eqNullSafe(F.col("keep_id")) | (F.col("bytes") < least_bytes)
    typed = (attach(records, groups, "content", "copies")
             .withColumn("record_type", F.when(response, "response").otherwise("revisit")))
    reads = F.ceil(F.col("copies") / _RECORDS_PER_READ).cast("int")
    part = F.pmod(F.xxhash64("id"), reads).cast("int")
    typed.select("id", "content", part.alias("part"), _header(archived_at).alias("header")).write.parquet(f"{folder}/headers")
    # The join's keys also tell repeated rows apart, so payloads are shuffled once.
    owner = F.coalesce(F.col("id").cast("string"), F.lit("none"))
    kept = groups.select("content", F.coalesce(F.col("keep_id").cast("string"), F.lit("none")).alias("owner"), reads.alias("reads"))
    (named.select("content", owner.alias("owner"), "payload").join(kept, ["owner", "content"])
     .dropDuplicates(["owner", "content"]).select("content", "reads", "payload").write.parquet(f"{folder}/payloads"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its full payload: id, header, payload and what both say.

    ``payload_bytes`` and ``payload_digest`` are measured on the stored payload.  Reading fails if
    a payload does not match its name.
    """
    sound = F.sha2("payload", 256) == F.col("content")
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        "content", F.explode(F.expr("sequence(0, reads - 1)")).alias("part"), "payload", F.length("payload").cast("long").alias("payload_bytes"),
        F.when(sound, base32_sha1(F.col("payload"))).otherwise(F.raise_error(F.lit("damaged payload"))).alias("payload_digest"))
    headers = spark.read.parquet(f"{folder}/headers")
    field = lambda name: F.nullif(F.regexp_extract("header", f"(?md)^{name}: ([^\r\n]*)", 1), F.lit(""))
    refers = F.regexp_extract(field("WARC-Refers-To"), "^<urn:record:(.*)>$", 1)
    return headers.join(payloads, ["content", "part"]).select(
        "id", "header", "payload", "payload_bytes", "payload_digest", field("WARC-Type").alias("record_type"),
        field("WARC-Target-URI").alias("url"), refers.cast(headers.schema["id"].dataType).alias("refers_to"))
