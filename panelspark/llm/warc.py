"""Write web archives (WARC 1.1, ISO 28500), make them seekable, and read them through an index.

An archive compressed as a single gzip stream is not splittable, so one task must read it from the start.
``normalise_archives`` decompresses it once and writes each record as a separate gzip member, with a sidecar index of
offsets. Any record can then be fetched with one range read, and many tasks can read one archive in parallel.
"""

import gzip
import hashlib
import io
import json
import re
import zlib
from collections import deque
from collections.abc import Iterator
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    format_string,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    sha2,
    struct,
    substring,
    unhex,
    unix_millis,
    when,
    xxhash64,
)

from panelspark.errors import InvalidInputError
from panelspark.llm.storage import create_file, open_file, qualify_path
from panelspark.llm.tables import estimate_num_partitions
from panelspark.llm.words import slices_by_weight
from panelspark.operators.skew import SaltPlan, plan_salts, salted_join
from panelspark.session import shuffle_cleanup
from panelspark.sources import filesystem
from panelspark.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_tables,
)

MIN_REVISIT_BYTES = 1000
RECORDS_PER_ARCHIVE = 100_000
TASK_BYTES = 64 << 20
INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = (
    "archive string, offset bigint, length bigint, record_bytes bigint, record_id string, url string, "
    "source_version string"
)

_RECORD_END = b"\r\n\r\n"
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_BLOCK_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Maps each output column to its WARC header.
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "page_id": "warc-page-id",
    "refers_to_record": "warc-refers-to",
}


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    date: str = "1970-01-01T00:00:00Z",
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per row to a new folder of archives, each gzipped as a single stream by Spark's text writer.

    The payload is the UTF-8 HTML, or empty for null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the row with the largest id is a response, and the others are revisits that refer to it. Rows with a
    null id are always responses, and duplicate rows are all written. A null URL becomes ``about:blank``, and line
    breaks in URLs are percent-encoded. Other columns are ignored. Empty input produces an archive with no records.
    """
    spark = pages.sparkSession
    html = coalesce(col(html_column).cast("string"), lit(""))
    df = pages.select(
        col(id_column).alias("id"),
        col(url_column).cast("string").alias("url"),
        html.alias("html"),
    )
    df = df.withColumn("content", unhex(sha2("html", 256)))
    with scratch_tables(spark) as materializer, shuffle_cleanup(spark):
        candidates = materializer(
            df.filter(octet_length("html") >= min_revisit_bytes).select("id", "content")
        )
        digest_counts = candidates.groupBy("content").agg(
            F.max("id").alias("original"), count("*").alias("n")
        )
        duplicates = materializer(digest_counts.filter("n > 1"))
        joined = salted_join(
            candidates,
            duplicates,
            SaltPlan(duplicates, ["content"], col("n")),
            xxhash64("id"),
        )
        revisits = materializer(
            joined.filter("id < original")
            .select("id", "content", "original")
            .distinct()
        )
        records = df.join(revisits, ["id", "content"], "left").select(
            _format_record(date)
        )
        options = {
            "maxRecordsPerFile": RECORDS_PER_ARCHIVE,
            "zlib.compress.level": "BEST_SPEED",
        }
        records.write.options(**options).text(
            folder, compression="gzip", lineSep=_RECORD_END.decode()
        )


def normalise_archives(
    spark: SparkSession,
    source: str,
    target: str,
    level: int = 1,
    skip_damaged: bool = False,
) -> DataFrame:
    """Rewrite every archive under ``source`` into ``target``, with one gzip member per record and a sidecar index.

    A source may be single-member gzip, multi-member gzip or uncompressed. It is streamed once, in blocks, so neither
    archives nor records need to fit in memory. Record bytes are preserved. Files are written atomically, index last.
    Task retries and job reruns skip completed archives whose source size and modification time are unchanged.

    The index has one JSON line per record, in ``INDEX_SCHEMA``. Returns each ``source`` with the name of its new
    ``archive`` and its ``n_records``, which may be 0. A corrupt or truncated archive raises an error with its path.
    With ``skip_damaged`` it is skipped instead, and its row contains only ``source`` and ``error``.
    """
    target = qualify_path(spark, target)
    fields = {
        "source": pa.string(),
        "archive": pa.string(),
        "n_records": pa.int64(),
        "error": pa.string(),
    }

    def process_file(path: str, version: str) -> dict:
        # Hash the path to avoid collisions between archives with the same name in different folders.
        stem = path.rpartition("/")[2].partition(".")[0]
        digest = hashlib.sha256(path.encode()).hexdigest()
        archive = f"{stem}-{digest[:16]}.warc.gz"
        try:
            n_records = _count_completed_records(
                target, archive, version
            ) or _normalise_archive(path, target, archive, version, level)
        except InvalidInputError as error:
            if not skip_damaged:
                raise
            return {"source": path, "error": str(error)}
        return {"source": path, "archive": archive, "n_records": n_records}

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [process_file(**file) for file in batch.to_pylist()], pa.schema(fields)
            )

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
    )
    files = files.select(
        "path",
        concat_ws("@", "length", unix_millis("modificationTime")).alias("version"),
    )
    return materialize(
        files.mapInArrow(
            normalise, "source string, archive string, n_records bigint, error string"
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes in a folder of normalised archives into one DataFrame."""
    paths = filesystem.filter_existing_paths(spark, [folder])
    return spark.read.schema(INDEX_SCHEMA).json(
        paths, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records referenced by rows of ``read_index``. Filter the index first to reduce I/O.

    Returns ``record_id``, ``record_type``, ``url``, ``page_id`` (as a string), ``refers_to_record`` and ``payload``,
    the record's content block without HTTP headers. Each task fetches about ``TASK_BYTES``, in 1 MiB offset ranges.
    """
    spark = index.sparkSession
    folder = qualify_path(spark, folder)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [
                *((name, pa.string()) for name in _HEADER_COLUMNS),
                ("payload", pa.binary()),
            ]
        )
        for batch in batches:
            for chunk in slices_by_weight(
                batch["record_bytes"].to_numpy(), _BATCH_BYTES
            ):
                yield pa.RecordBatch.from_pylist(
                    list(_fetch_records(folder, batch[chunk].to_pylist())), schema
                )

    entries, metrics = materialize_with_metrics(
        index.select("archive", "offset", "length", "record_bytes"),
        n_bytes=F.sum("length"),
    )
    n_partitions = estimate_num_partitions(spark, metrics["n_bytes"] or 0, TASK_BYTES)
    partitioned = entries.repartition(
        n_partitions, "archive", floor(col("offset") / _BLOCK_BYTES)
    )
    schema = ", ".join(
        [*(f"{name} string" for name in _HEADER_COLUMNS), "payload binary"]
    )
    return partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        fetch, schema
    )


def summarise_payloads(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1), ``record_type`` and ``refers_to`` per record.

    A revisit takes the size, digest and page id of the response it refers to, or nulls if that response is missing.
    """
    summary = struct(
        "page_id",
        F.length("payload").cast("bigint").alias("n_bytes"),
        sha1("payload").alias("digest"),
    )
    summaries = materialize(
        records.select(
            "record_id", "record_type", "refers_to_record", summary.alias("own")
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = summaries.filter(is_revisit)
    non_revisits = summaries.filter(~is_revisit)
    originals = non_revisits.select(
        col("record_id").alias("refers_to_record"), col("own").alias("full")
    )
    referenced_ids = revisits.select("refers_to_record").distinct()
    originals = materialize(
        originals.join(referenced_ids, "refers_to_record").distinct()
    )
    salt_plan = plan_salts(revisits, ["refers_to_record"])
    revisits = salted_join(
        revisits, originals, salt_plan, xxhash64("record_id"), "left"
    )
    return revisits.unionByName(non_revisits.withColumn("full", col("own"))).select(
        "own.page_id",
        col("full.n_bytes").alias("payload_bytes"),
        col("full.digest").alias("payload_digest"),
        "record_type",
        when(is_revisit, col("full.page_id")).alias("refers_to"),
    )


def _format_record(date: str) -> Column:
    """Format a WARC record without its trailing line breaks. Headers with null values are omitted."""
    is_revisit = col("original").isNotNull()
    block = concat_ws(
        "",
        format_string(_HTTP_HEADER_TEMPLATE, octet_length("html")),
        when(~is_revisit, col("html")),
    )
    url = regexp_replace(regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": coalesce(url, lit("about:blank")),
        "WARC-Page-ID": col("id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("html")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(block),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    ]
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), block)


def _record_id(id_column: str) -> Column:
    """Build a name-based UUID from the page id and content hash, so a revisit can derive its original's record id."""
    digest = md5(concat_ws(" ", col(id_column).cast("string"), F.hex("content")))
    groups = [
        substring(digest, start, length)
        for start, length in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
    ]
    return format_string("<urn:uuid:%s-%s-3%s-8%s-%s>", *groups)


def _count_completed_records(target: str, archive: str, version: str) -> int:
    """Return the record count if the archive was fully written and indexed from this source version, otherwise 0."""
    try:
        with (
            open_file(f"{target}/{archive}{INDEX_SUFFIX}") as index,
            open_file(f"{target}/{archive}") as file,
        ):
            for n_records, last_line in deque(
                enumerate(io.BufferedReader(index, _BLOCK_BYTES), start=1), maxlen=1
            ):
                entry = json.loads(last_line)
                if (
                    entry.get("source_version") == version
                    and entry["offset"] + entry["length"] == file.size()
                ):
                    return n_records
    except FileNotFoundError:
        pass
    return 0


def _normalise_archive(
    path: str, target: str, archive: str, version: str, level: int
) -> int:
    """Write one archive and its index, and return the number of records."""
    n_records = 0
    with (
        open_file(path) as file,
        create_file(f"{target}/{archive}{INDEX_SUFFIX}") as index,
        create_file(f"{target}/{archive}") as output,
    ):
        stream = io.BufferedReader(file, _BLOCK_BYTES)
        if stream.peek(2).startswith(b"\x1f\x8b"):
            stream = io.BufferedReader(
                gzip.GzipFile(fileobj=stream, mode="rb"), _BLOCK_BYTES
            )
        try:
            while raw_headers := _read_headers(stream):
                entry = _copy_record(raw_headers, stream, output, level)
                index.write(
                    json.dumps(
                        {"archive": archive, **entry, "source_version": version}
                    ).encode()
                    + b"\n"
                )
                n_records += 1
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise InvalidInputError(
                f"Archive {path} is damaged after {n_records} records: {error}"
            ) from error
    return n_records


def _read_headers(stream: BinaryIO) -> bytes:
    """Read the next record's headers, including the terminating blank line. Return empty bytes at EOF."""
    lines = []
    while line := stream.readline(_BLOCK_BYTES):
        if not lines and not line.strip():
            continue
        if not lines and not line.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        lines.append(line)
        if line in (b"\r\n", b"\n") and lines[-2].endswith(b"\n"):
            return b"".join(lines)
    if lines:
        raise EOFError("the headers are cut off")
    return b""


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    fields = (
        line.partition(":")
        for line in _HEADER_FOLD_PATTERN.sub(
            " ", raw_headers.decode(errors="replace")
        ).split("\n")[1:]
    )
    return {name.lower(): value.strip(" \t\r") for name, _, value in fields}


def _copy_record(
    raw_headers: bytes, stream: BinaryIO, output: pa.NativeFile, level: int
) -> dict:
    """Write the record that begins with ``raw_headers`` as one gzip member, and return its index entry."""
    headers = _parse_headers(raw_headers)
    offset = output.tell()
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record has no usable Content-Length")
    remaining = content_length = int(headers["content-length"])
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    output.write(compressor.compress(raw_headers))
    while remaining and (block := stream.read(min(remaining, _BLOCK_BYTES))):
        output.write(compressor.compress(block))
        remaining -= len(block)
    if stream.read(len(_RECORD_END)) != _RECORD_END:
        raise ValueError("a record does not end where its Content-Length says")
    output.write(compressor.compress(_RECORD_END) + compressor.flush())
    return {
        "offset": offset,
        "length": output.tell() - offset,
        "record_bytes": len(raw_headers) + content_length + len(_RECORD_END),
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
    }


def _fetch_records(folder: str, entries: list[dict]) -> Iterator[dict]:
    for archive, members in groupby(entries, lambda entry: entry["archive"]):
        with open_file(f"{folder}/{archive}") as file:
            for member in members:
                record = io.BytesIO(
                    zlib.decompress(
                        file.read_at(member["length"], member["offset"]), _GZIP_WBITS
                    )
                )
                headers = _parse_headers(_read_headers(record))
                block = record.read(int(headers["content-length"]))
                is_http = headers.get("content-type", "").startswith("application/http")
                payload = block.partition(_RECORD_END)[2] if is_http else block
                yield {
                    **{
                        column: headers.get(name)
                        for column, name in _HEADER_COLUMNS.items()
                    },
                    "payload": payload,
                }
