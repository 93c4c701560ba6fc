"""Distributed WARC archive reader and writer. Output is deterministic: the same pages produce byte-identical files.

Each task writes to a temporary file and renames it on completion, so a retry overwrites it with identical bytes.
The manifest defines which files belong to the archive and is committed last.
"""

from __future__ import annotations

import gzip
import hashlib
import itertools
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortloom.llm.key_ranges import sample_range_bounds, range_index
from cohortloom.llm.texts import filter_valid_ids, limit_arrow_batch_size, sanitize_text
from cohortloom.llm.warc_records import (
    Capture,
    encode_capture_record,
    encode_warcinfo_record,
    read_captures,
)
from cohortloom.operators.joins import lookup_join
from cohortloom.scratch import pin, materialize_with_metrics
from cohortloom.sources import files

MANIFEST_SCHEMA = "file string, records long, bytes long, sha256 string, first_page_id long, last_page_id long"
CAPTURES_SCHEMA = (
    "page_id long, url string, payload binary, payload_bytes long, payload_digest string, refers_to long, "
    "refers_to_url string, file string"
)
HEADER_BYTES = 500
BUFFERED_BYTES = 4 << 20
ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class ArchiveLayout:
    """Shard and file size settings for an archive.

    Pages are range-partitioned by ID into shards of about ``shard_bytes`` uncompressed, or smaller if needed to reach
    ``min_shards``. A shard rolls over to a new file when the next record would push the compressed file size past
    ``file_bytes``. Only a single-page file can exceed that limit.
    """

    shard_bytes: int = 512 << 20
    min_shards: int = 16
    file_bytes: int = 100 << 20


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
    layout: ArchiveLayout = ArchiveLayout(),
) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) to an empty directory in ascending ID order and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID becomes the
    response record and the others become revisit records. PyArrow must be able to access ``archive_dir`` from the
    executors as well.

    A null ``html`` is stored as an empty payload. A null or empty ``url`` is read back as null, and spaces and control
    characters in URLs are percent-encoded. Rows with duplicate IDs each get a record. Rows without an ID are dropped.
    """
    spark = pages.sparkSession
    archive_dir = files.qualify_path(spark, archive_dir)
    if files.glob_paths(spark, archive_dir, "*"):
        raise FileExistsError(f"{archive_dir} is not empty")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    valid_pages = filter_valid_ids(pages, "page_id").select(
        "page_id",
        sanitize_text("url"),
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha1(payload).alias("payload_digest"),
    )
    record_size = F.col("payload_bytes") + HEADER_BYTES
    metadata, metrics = materialize_with_metrics(
        valid_pages.drop("payload"), bytes=F.coalesce(F.sum(record_size), F.lit(0))
    )
    bounds = sample_range_bounds(
        metadata,
        "page_id",
        record_size,
        min(layout.shard_bytes, metrics["bytes"] / layout.min_shards),
    )

    is_revisit = F.col("page_id") < F.col("refers_to")
    captures = lookup_join(
        valid_pages,
        _find_revisit_targets(metadata, min_revisit_bytes),
        "payload_digest",
        "left",
    ).withColumns(
        {
            "payload": F.when(is_revisit, None).otherwise(F.col("payload")),
            "refers_to": F.when(is_revisit, F.col("refers_to")),
        }
    )
    sharded_df = captures.select(
        range_index(F.col("page_id"), bounds).alias("shard"), *Capture._fields
    )
    sorted_df = sharded_df.repartitionById(
        len(bounds) + 1, "shard"
    ).sortWithinPartitions("page_id", "payload_digest", "url")
    manifest_schema = to_arrow_schema(StructType.fromDDL(MANIFEST_SCHEMA))

    def write_partition(batches):
        for shard, shard_rows in itertools.groupby(
            _iter_rows(batches), key=lambda row: row[0]
        ):
            entries = _write_shard(
                archive_dir,
                shard,
                (Capture(*row[1:]) for row in shard_rows),
                date,
                layout.file_bytes,
            )
            yield pa.RecordBatch.from_pylist(list(entries), manifest_schema)

    limit_arrow_batch_size(sorted_df).mapInArrow(
        write_partition, MANIFEST_SCHEMA
    ).write.json(f"{archive_dir}/manifest")
    files.touch(spark, f"{archive_dir}/_COMMITTED")
    return read_manifest(spark, archive_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the manifest, which lists each file's record count, size, SHA-256 checksum and page ID range."""
    if not files.glob_paths(spark, archive_dir, "_COMMITTED"):
        raise FileNotFoundError(f"{archive_dir} holds no committed archive")
    return spark.read.schema(MANIFEST_SCHEMA).json(
        f"{files.escape_glob(archive_dir)}/manifest", mode="FAILFAST"
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read records from the files in the manifest and add ``record_type``. Missing or modified files raise an error.

    A revisit record has a null ``payload``, the original payload's size and digest, and the response's page ID in
    ``refers_to``.
    """
    archive_dir, schema = files.qualify_path(spark, archive_dir), to_arrow_schema(
        StructType.fromDDL(CAPTURES_SCHEMA)
    )

    def read_partition(batches):
        for name, sha256 in _iter_rows(batches):
            for captures in _batch_captures(_read_file(archive_dir, name, sha256)):
                yield pa.record_batch(
                    [*map(list, zip(*captures, strict=True)), [name] * len(captures)],
                    schema=schema,
                )

    manifest = read_manifest(spark, archive_dir)
    total_bytes = manifest.agg(F.sum("bytes")).first()[0] or 0
    num_partitions = max(
        math.ceil(total_bytes / ArchiveLayout.file_bytes),
        spark.sparkContext.defaultParallelism,
    )
    records = (
        manifest.select("file", "sha256")
        .repartition(num_partitions)
        .mapInArrow(read_partition, CAPTURES_SCHEMA)
    )
    return records.withColumn(
        "record_type", F.when(F.isnull("refers_to"), "response").otherwise("revisit")
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Rebuild pages (``page_id``, ``url``, ``html``) from records, resolving each revisit to its response's payload."""
    records = pin(records)
    responses = records.where(F.isnull("refers_to"))
    revisits = records.where(F.isnotnull("refers_to"))
    revisit_targets = lookup_join(
        responses,
        revisits.select("payload_digest").distinct(),
        "payload_digest",
        "left_semi",
    )
    html = F.col("payload").cast("string").alias("html")
    restored = lookup_join(
        revisits,
        revisit_targets.select("payload_digest", html).distinct(),
        "payload_digest",
    )
    return responses.select("page_id", "url", html).union(
        restored.select("page_id", "url", "html")
    )


def _find_revisit_targets(metadata: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the highest page ID and its URL for each duplicated payload of at least ``min_revisit_bytes``."""
    by_digest = metadata.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy(
        "payload_digest"
    )
    id_ranges = by_digest.agg(
        F.min("page_id").alias("first"), F.max(F.struct("page_id", "url")).alias("last")
    )
    duplicates = id_ranges.where("first < last.page_id")
    return duplicates.selectExpr(
        "payload_digest", "last.page_id AS refers_to", "last.url AS refers_to_url"
    )


def _write_shard(
    archive_dir: str,
    shard: int,
    captures: Iterable[Capture],
    date: str,
    max_file_bytes: int,
) -> Iterator[dict]:
    """Write a shard's files sequentially, yielding a manifest entry for each."""
    fs, root = _resolve_filesystem(archive_dir)
    fs.create_dir(root)
    records = (
        (capture.page_id, encode_capture_record(capture, date)) for capture in captures
    )
    page_id, record = next(records)
    for file_index in itertools.count():
        name = f"part-{shard:06d}-{file_index:05d}.warc.gz"
        temp_path = f"{root}/_{name}.{uuid.uuid4().hex}.open"
        warcinfo = encode_warcinfo_record(name, date)
        entry = {
            "file": name,
            "records": 0,
            "bytes": len(warcinfo),
            "first_page_id": page_id,
        }
        digest = hashlib.sha256(warcinfo)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=BUFFERED_BYTES
        ) as stream:
            stream.write(warcinfo)
            while record and (
                not entry["records"] or entry["bytes"] + len(record) <= max_file_bytes
            ):
                stream.write(record)
                digest.update(record)
                entry.update(
                    records=entry["records"] + 1,
                    bytes=entry["bytes"] + len(record),
                    last_page_id=page_id,
                )
                page_id, record = next(records, (None, None))
        fs.move(temp_path, f"{root}/{name}")
        yield entry | {"sha256": digest.hexdigest()}
        if not record:
            return


class _ChecksumReader:
    """Stream wrapper that computes a SHA-256 checksum of the bytes read."""

    def __init__(self, stream: pa.NativeFile):
        self.stream = stream
        self.digest = hashlib.sha256()

    def read(self, size: int) -> bytes:
        data = self.stream.read(size)
        self.digest.update(data)
        return data


def _read_file(archive_dir: str, name: str, expected_sha256: str) -> Iterator[Capture]:
    fs, root = _resolve_filesystem(archive_dir)
    with fs.open_input_stream(
        f"{root}/{name}", compression=None, buffer_size=BUFFERED_BYTES
    ) as stream:
        reader = _ChecksumReader(stream)
        yield from read_captures(gzip.GzipFile(fileobj=reader, mode="rb"))
    if reader.digest.hexdigest() != expected_sha256:
        raise ValueError(f"{name} is not the file that the manifest lists")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path. Hadoop leaves local paths unescaped."""
    return FileSystem.from_uri(uri.removeprefix("file:").replace("s3a://", "s3://", 1))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, ROWS_PER_BATCH).columns
                ),
                strict=True,
            )


def _batch_captures(captures: Iterable[Capture]) -> Iterator[list[Capture]]:
    batch, batch_bytes = [], 0
    for capture in captures:
        batch.append(capture)
        batch_bytes += HEADER_BYTES + len(capture.payload or b"")
        if batch_bytes >= BUFFERED_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
