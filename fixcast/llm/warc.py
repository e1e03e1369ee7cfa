"""Web archives (WARC 1.1) in which a payload that several pages share is stored once.

Payload digests are shuffled without the pages. Of the pages with one digest, the smallest id keeps
the response, and the others become revisit records that refer to it. Archives are written by
Spark's own text writer: a record is one string, and the separator between rows is the
blank line that ends a WARC record. So they can lie wherever Spark can write. Reading goes
by each record's Content-Length, as payloads may hold anything. ``restore`` gives back all pages
with their payloads, those of revisits too.

Defined results: a null payload is empty. Payloads under ``min_bytes`` are always responses.
Rows that repeat a page id give one record each, and exact repeats of the original's row are
responses like it; pages without an id are left out.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fixcast.llm.joins import lookup

#: Payload bytes in one archive, about, as a task reads an archive whole. A larger page has one of its own.
ARCHIVE_BYTES = 64 << 20
SCHEMA = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
EPOCH = "1970-01-01T00:00:00Z"


def _header(*lines: Column | str) -> Column:
    return F.concat(*[x if isinstance(x, Column) else F.lit(x) for x in lines])


def resolve_revisits(pages: DataFrame, min_bytes: int = 100, archives: int = 0) -> DataFrame:
    """``pages (page_id, url, payload)`` with ``digest``, ``bytes`` and ``refers_to``,
    the page whose payload is the same, or null where the payload is to be stored.

    The pages are dealt out to ``archives`` partitions at least, of which small ones may be joined."""
    measured = pages.withColumn("digest", F.sha2("payload", 256)).withColumn("bytes", F.octet_length("payload").cast("long"))
    headers = measured.where(F.col("bytes") >= min_bytes).select("page_id", "digest")
    originals = headers.groupBy("digest").agg(F.min("page_id").alias("original"), F.max("page_id").alias("latest"))
    originals = originals.where(F.col("latest") != F.col("original")).select("digest", "original")
    revisits = lookup(headers, originals, ["digest"], "page_id").where(F.col("original") != F.col("page_id"))
    revisits = revisits.select("page_id", "digest", F.col("original").alias("refers_to")).distinct()
    # The join deals the pages out to this many partitions itself. Fewer would shuffle all payloads twice.
    if archives > int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        measured = measured.repartition(archives, "page_id", "digest")  # the join needs the same keys
    return measured.join(revisits.hint("shuffle_hash"), ["page_id", "digest"], "left")


def record(date: str = EPOCH) -> Column:
    """The WARC record of a resolved page, without the blank line that ends it."""
    revisit = F.col("refers_to").isNotNull()
    http = _header("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ", F.col("bytes").cast("string"), "\r\n\r\n")
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    # a line break within an address would end the header line
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ")
    return _header(
        "WARC/1.1\r\nWARC-Type: ", F.when(revisit, "revisit").otherwise("response"),
        "\r\nWARC-Record-ID: <urn:page:", F.col("page_id").cast("string"), ">\r\nWARC-Date: ", date, "\r\nWARC-Target-URI: ", url,
        "\r\nWARC-Payload-Digest: sha256:", F.col("digest"),
        F.when(revisit, _header(
            "\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:",
            F.col("refers_to").cast("string"), ">",
        )).otherwise(""),
        "\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: ", F.octet_length(block).cast("string"), "\r\n\r\n", block,
    )


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write ``pages`` as gzipped, deduplicated archives to the new folder ``folder``."""
    payload = F.coalesce(F.col(f"`{payload_col}`"), F.lit(""))
    rows = pages.select(F.col(f"`{id_col}`").cast("long").alias("page_id"), F.col(f"`{url_col}`").alias("url"), payload.alias("payload"))
    rows = rows.where("page_id is not null")
    total = rows.agg(F.sum(F.octet_length("payload").cast("long"))).first()[0] or 0
    writer = resolve_revisits(rows, archives=total // ARCHIVE_BYTES + 1).select(record().alias("value")).write
    writer.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def _unpacked(content: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """The archive's bytes in pieces; a gzip file may have many members."""
    while content:
        unzip = zlib.decompressobj(wbits=31)
        piece = unzip.decompress(content, size)
        while piece:
            yield piece
            piece = unzip.decompress(unzip.unconsumed_tail, size)
        content = unzip.unused_data


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a gzipped archive."""
    held, pieces = bytearray(), _unpacked(content)

    def fill(enough) -> bool:
        while not enough():
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while fill(lambda: b"\r\n\r\n" in held):
        end = held.index(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in held[:end].decode().split("\r\n")[1:])
        stop = end + 4 + int(fields["Content-Length"])
        if not fill(lambda stop=stop: len(held) >= stop + 4):
            raise ValueError(f"archive ends within record {fields.get('WARC-Record-ID')}")
        yield fields, bytes(held[end + 4 : stop])
        del held[: stop + 4]


def _page_number(record_id: str) -> int:
    return int(record_id.removeprefix("<urn:page:").removesuffix(">"))


def _described(fields: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    size = int(http.rpartition(b": ")[2])
    if fields["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    refers = fields.get("WARC-Refers-To")
    return _page_number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], size, digest, fields["WARC-Type"], refers and _page_number(refers)


def read_archives(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """One row per record below ``folder``; every stored payload is checked against its digest.

    With ``payloads`` there is a column ``payload``, null for revisits.
    """
    schema = SCHEMA + ", payload string" * payloads
    names = [c.split()[0] for c in schema.split(", ")]

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for content in files["content"]:
                rows, size = [], 0
                for fields, block in parse_archive(content):
                    stored = (block.partition(b"\r\n\r\n")[2].decode() if fields["WARC-Type"] == "response" else None,)
                    rows.append(_described(fields, block) + stored * payloads)
                    size += len(block) * payloads
                    if size > ARCHIVE_BYTES // 8:
                        yield _frame(rows, names)
                        rows, size = [], 0
                yield _frame(rows, names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    return files.mapInPandas(records, schema)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=names, dtype=object)
    # from objects, as a column with nulls would else hold floats and lose digits
    return out.assign(refers_to=pd.array(out["refers_to"].tolist(), dtype="Int64"))


def restore(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, url, payload`` of every page below ``folder``: revisits get their original's payload."""
    rows = read_archives(spark, folder, payloads=True)
    stored = rows.where("record_type = 'response'")
    revisits = rows.where("record_type = 'revisit'").select("page_id", "url", "payload_digest", "refers_to")
    asked = revisits.select("payload_digest", F.col("refers_to").alias("page_id")).distinct()
    originals = stored.join(asked, ["payload_digest", "page_id"], "left_semi").dropDuplicates(["payload_digest"]).select("payload_digest", "payload")
    back = lookup(revisits, originals, ["payload_digest"], "page_id")
    return stored.select("page_id", "url", "payload").unionByName(back.select("page_id", "url", "payload"))


def archive_and_read(pages: DataFrame, root: str) -> DataFrame:
    """Write ``pages`` to a new folder below ``root`` and read the records back."""
    folder = f"{root}/warc-{uuid.uuid4().hex}"
    write_archives(pages, folder)
    return read_archives(pages.sparkSession, folder)
