"""Write web pages to WARC archives with payload deduplication, and read the archives back.

Executors stream the files through ``pyarrow.fs``, so paths must be on storage accessible to every executor.
"""

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from outskirts.filesystem import HadoopPath
from outskirts.llm import batches
from outskirts.llm.warc_records import encode_record, labelled_digest, read_records
from outskirts.plans.joins import lookup_join
from outskirts.plans.scratch import materialize

MIN_REVISIT_BYTES = 1000

RECORD_SCHEMA = "path string, offset long, headers map<string, string>, payload binary, problem string"

# Non-alphanumeric characters that may appear unescaped in a URI.
_URI_PUNCTUATION = "!#$%&'()*+,-./:;=?@[]_~"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    max_file_bytes: int = 1 << 30,
    compression_level: int = 3,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``; return each file's ``path`` and ``n_records``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id becomes a response
    record and the others become revisit records that refer to it. A null ``html`` is written as an empty payload
    and a null ``url`` as ``about:blank``. Null ids sort lowest, and duplicate rows are all written with the same
    record type. Other columns are ignored.

    Each task attempt writes its own files. The returned manifest, stored in ``folder/_manifest``, lists only files
    from successful attempts, so readers that use it see no missing or duplicate records after an executor failure.
    The write fails if the folder already has a manifest.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digest = F.when(
        F.length("payload") >= min_revisit_bytes, F.unhex(F.sha2("payload", 256))
    )
    hashed = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    ).withColumn("content", digest)

    groups = hashed.groupBy("content").agg(
        F.max("page_id").alias("original_id"), F.count("content").alias("n")
    )
    records = lookup_join(
        hashed, groups.where("n > 1").drop("n"), ["content"], "left"
    ).drop("content")
    write_partition = partial(
        _write_files,
        folder=HadoopPath(spark, folder).qualified(),
        date=datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        max_file_bytes=max_file_bytes,
        level=compression_level,
    )
    batches.map_batches(
        records, write_partition, "path string, n_records long"
    ).write.parquet(f"{folder}/_manifest/files")
    return list_committed_archives(spark, folder)


def list_committed_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files that :func:`write_archives` committed to a folder."""
    return spark.read.schema("path string, n_records long").parquet(
        f"{folder}/_manifest/files"
    )


def find_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` of each file matching a glob pattern. Use this for archives written by other tools."""
    return spark.createDataFrame(
        pa.table({"path": pa.array(HadoopPath(spark, pattern).glob(), pa.string())})
    )


def read_archives(files: DataFrame, max_record_bytes: int = 1 << 30) -> DataFrame:
    """Read every record from the files listed in ``path``, with its ``headers`` (lowercase names) and ``payload``.

    Files are distributed across tasks and each is read sequentially. ``problem`` is null if the record's framing
    and digests are valid. Corrupt data and records larger than ``max_record_bytes`` produce a row with the
    ``problem`` and its ``offset``, and the rest of the file is still read. An empty file produces no rows.
    """
    paths = files.select("path").dropna()
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    read_partition = partial(
        _read_files, schema=schema, max_record_bytes=max_record_bytes
    )
    return batches.map_batches(
        paths.repartition(max(paths.count(), 1)), read_partition, RECORD_SCHEMA
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Return the size and hex SHA-1 of the full page payload for each record written by :func:`write_archives`.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``. A revisit
    takes its size and digest from the response it refers to, or nulls if that response is missing from ``records``.
    A record with a non-null ``problem`` fails the job.
    """
    headers = F.col("headers")
    error = F.raise_error(
        F.format_string("%s at byte %d: %s", "path", "offset", "problem")
    )
    entries = materialize(
        records.select(
            headers["warc-page-id"].cast("long").alias("page_id"),
            F.when(F.isnull("problem"), headers["warc-type"])
            .otherwise(error)
            .alias("record_type"),
            F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "response_id"
            ),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
        )
    )
    responses = entries.where("record_type = 'response'")
    revisits = entries.where("record_type = 'revisit'").select(
        "page_id", "record_type", "response_id"
    )
    originals = responses.join(
        revisits.select("response_id").distinct(), "response_id", "semi"
    )
    originals = (
        originals.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    pages = responses.unionByName(
        lookup_join(revisits, originals, ["response_id"], "left"),
        allowMissingColumns=True,
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _encode_page_record(page: dict[str, Any], date: str, level: int) -> bytes:
    digest = labelled_digest(page["payload"])
    is_revisit = page["original_id"] not in (None, page["page_id"])

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}').urn}>"

    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URI_PUNCTUATION),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        headers["WARC-Refers-To"] = make_record_id(page["original_id"])
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return encode_record(
        headers,
        http_header % len(page["payload"]) + (b"" if is_revisit else page["payload"]),
        level,
    )


def _write_files(
    rows: batches.Batches, folder: str, date: str, max_file_bytes: int, level: int
) -> batches.Batches:
    pages = (
        page
        for batch in rows
        for part in batches.iter_slices(batch["payload"])
        for page in batch[part].to_pylist()
    )
    members = (_encode_page_record(page, date, level) for page in pages)
    filesystem, root = _resolve_filesystem(folder)
    for first_member in members:
        filesystem.create_dir(root)
        filename = f"pages-{uuid.uuid4().hex}.warc.gz"
        n_records = 1
        with filesystem.open_output_stream(
            f"{root}/{filename}", compression=None, buffer_size=1 << 20
        ) as file:
            size = file.write(first_member)
            while size < max_file_bytes and (member := next(members, None)):
                size, n_records = size + file.write(member), n_records + 1
        yield pa.record_batch(
            {"path": [f"{folder}/{filename}"], "n_records": [n_records]}
        )


def _read_files(
    rows: batches.Batches, schema: pa.Schema, max_record_bytes: int
) -> batches.Batches:
    def iter_records() -> Iterator[dict[str, Any]]:
        for path in (path for batch in rows for path in batch["path"].to_pylist()):
            filesystem, location = _resolve_filesystem(path)
            with filesystem.open_input_file(location) as file:
                yield from (
                    {"path": path, **record._asdict()}
                    for record in read_records(file, max_record_bytes)
                )

    buffer, buffered_bytes = [], 0
    for record in iter_records():
        buffer.append(record)
        buffered_bytes += len(record["payload"] or b"")
        if buffered_bytes >= batches.SLICE_BYTES or len(buffer) >= batches.SLICE_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path (unescaped, with ``s3a://`` for S3) to a PyArrow filesystem and path."""
    return FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe=":/@") if ":/" in path else path
    )
