import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from cohortloom.llm import queries
from cohortloom.llm.warc import (
    ArchiveLayout,
    read_archive,
    restore_pages,
    write_archive,
)
from tests.llm.support import generate_random_text, table, with_conflicting_columns
from tests.support import failing_publication, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_FILES_LAYOUT = ArchiveLayout(shard_bytes=60_000, min_shards=1, file_bytes=8000)
MANY_PAGES = [
    (n, f"https://example.org/{n}", generate_random_text(n % 150, 200))
    for n in range(200)
]


def read_archives(directory) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(directory).glob("*.warc.gz"))
    }


def members(data: bytes):
    """Yield the WARC headers and content block of each gzip member, without using the library's reader."""
    while data:
        decompressor = zlib.decompressobj(31)
        raw_headers, _, body = decompressor.decompress(data).partition(b"\r\n\r\n")
        version, *fields = raw_headers.decode().split("\r\n")
        assert version == "WARC/1.1" and body.endswith(b"\r\n\r\n")
        yield dict(field.split(": ", 1) for field in fields), body[:-4]
        data = decompressor.unused_data


def test_round_trips_generated_pages(spark, data_dir):
    pages = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    payloads = sorted((page["page_id"], page["html"].encode()) for page in pages)
    expected = [
        (page_id, len(data), hashlib.sha1(data).hexdigest(), "response", None)
        for page_id, data in payloads
    ]
    assert collect_sorted_rows(queries.archive_round_trip(spark, data_dir)) == expected


def test_round_trips_edge_case_pages_and_revisit_records(spark, tmp_path, any_scale):
    large, small = "é" * 500, "x" * 999
    # Synthetic payload that mimics a WARC record boundary.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    rows = [
        (1, "a", large),
        (9, "b", large),
        (4, "c", large),
        (2, "d", small),
        (3, "e", small),
        (-5, None, fake_boundary),
    ]
    rows += [
        (6, "twice", ""),
        (6, "twice", ""),
        (7, "long", generate_random_text(0, 900_000)),
    ]
    pages = table(
        spark,
        PAGES_SCHEMA,
        [*rows, (8, "line\r\nbreak: é", None), (None, "lost", large)],
    )
    archive_dir = f"{tmp_path}/odd name"
    write_archive(with_conflicting_columns(pages), archive_dir)
    records = read_archive(spark, archive_dir)
    revisits = records.filter("record_type = 'revisit'").select(
        "page_id", "refers_to", "payload", "payload_bytes"
    )
    assert collect_sorted_rows(revisits) == [(1, 9, None, 1000), (4, 9, None, 1000)]
    assert collect_sorted_rows(restore_pages(records)) == sorted(
        [*rows, (8, "line%0D%0Abreak:%20é", "")]
    )


def test_files_are_sorted_size_limited_well_formed_and_deterministic(spark, tmp_path):
    manifest = write_archive(
        table(spark, PAGES_SCHEMA, MANY_PAGES),
        f"{tmp_path}/first",
        layout=SMALL_FILES_LAYOUT,
    ).collect()
    write_archive(
        table(spark, PAGES_SCHEMA, MANY_PAGES[::-1]).repartition(7),
        f"{tmp_path}/again",
        layout=SMALL_FILES_LAYOUT,
    )
    files = read_archives(tmp_path / "first")
    assert files == read_archives(tmp_path / "again") and not list(
        tmp_path.glob("*/*.open")
    )
    assert {row.file: (row.bytes, row.sha256) for row in manifest} == {
        name: (len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    }
    assert (
        max(map(len, files.values())) <= 8000
        and 2 < len({name[:11] for name in files}) < len(files) / 2
    )

    records = [record for data in files.values() for record in members(data)]
    for headers, block in records:
        assert headers["Content-Length"] == str(len(block))
        assert (
            headers["WARC-Block-Digest"]
            == f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}"
        )
    captures = {
        headers["WARC-Record-ID"]: headers
        for headers, _ in records
        if headers["WARC-Type"] != "warcinfo"
    }
    assert [headers["WARC-Target-URI"] for headers in captures.values()] == [
        url for _, url, _ in MANY_PAGES
    ]
    originals = [
        captures[capture["WARC-Refers-To"]]
        for capture in captures.values()
        if capture["WARC-Type"] == "revisit"
    ]
    assert [int(headers["WARC-Page-ID"]) for headers in originals] == list(
        range(150, 200)
    )


def test_reads_only_committed_and_uncorrupted_archives(spark, tmp_path):
    pages = table(spark, PAGES_SCHEMA, MANY_PAGES[:3])
    with failing_publication("before"), pytest.raises(InterruptedError):
        write_archive(pages, f"{tmp_path}/stopped")
    with pytest.raises(FileNotFoundError, match="committed"):
        read_archive(spark, f"{tmp_path}/stopped")
    with pytest.raises(FileExistsError):
        write_archive(pages, f"{tmp_path}/stopped")

    write_archive(pages, f"{tmp_path}/done")
    (path,) = (tmp_path / "done").glob("*.warc.gz")
    path.with_name("part-left-by-a-lost-task.warc.gz").write_bytes(path.read_bytes())
    assert read_archive(spark, f"{tmp_path}/done").count() == 3
    # Corrupt the archive by overwriting the start of a payload.
    path.write_bytes(
        gzip.compress(
            gzip.decompress(path.read_bytes()).replace(
                MANY_PAGES[0][2][:9].encode(), b"?" * 9
            )
        )
    )
    with pytest.raises(PythonException, match="damaged"):
        read_archive(spark, f"{tmp_path}/done").count()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_archive(table(spark, PAGES_SCHEMA, []), str(tmp_path)).isEmpty()
    assert read_archive(spark, str(tmp_path)).isEmpty()
