"""Exact round-trip tests for WARC archives. All pages and archives, valid or corrupt, are synthetic."""

import gzip
import hashlib
import json

import pytest
from pyspark.errors import PySparkException

from panelspark.llm import warc
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import get_file_mtimes, collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(record_id: int, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:{record_id}>\r\ncontent-length: {len(block)}"
    return b"%b\r\n\r\n%b\r\n\r\n" % (header.encode(), block)


def round_trip(pages_df, base_dir):
    spark = pages_df.sparkSession
    seekable_dir = f"{base_dir}/seek able"
    warc.write_archives(pages_df, f"{base_dir}/whole")
    warc.normalise_archives(spark, f"{base_dir}/whole", seekable_dir)
    return warc.read_records(warc.read_index(spark, seekable_dir), seekable_dir)


def test_round_trip_preserves_pages_and_stores_large_duplicates_as_revisits(
    spark, tmp_path
):
    at_limit = "é" * 500
    below_limit = "x" * 999
    embedded_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    texts = [
        *EDGE_CASE_TEXTS,
        embedded_header,
        below_limit,
        below_limit,
        at_limit,
        at_limit,
        at_limit,
    ]
    rows = [
        (i, [None, "http://a.example/\r\nX: é"][i % 2], text)
        for i, text in enumerate(texts)
    ]
    rows += [rows[-1], rows[-2], (None, None, at_limit)]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(2), "content", "original"
    )
    records_df = round_trip(pages_df, tmp_path)

    expected = []
    for page_id, _, text in rows:
        payload = (text or "").encode()
        original_id = len(texts) - 1
        is_duplicate = text == at_limit and page_id not in (None, original_id)
        type_and_original = (
            ("revisit", str(original_id)) if is_duplicate else ("response", None)
        )
        page_id_str = None if page_id is None else str(page_id)
        expected.append(
            (
                page_id_str,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_original,
            )
        )
    assert sorted(
        collect_sorted_rows(warc.summarise_payloads(records_df)), key=str
    ) == sorted(expected, key=str)
    assert {row.url for row in records_df.collect()} == {
        "about:blank",
        "http://a.example/%0D%0AX: é",
    }
    assert (
        collect_sorted_rows(records_df.filter("record_type = 'revisit'"), "payload")
        == [(b"",)] * 3
    )


@pytest.mark.parametrize(
    "pack",
    [
        gzip.compress,
        bytes,
        lambda data: gzip.compress(data[:70]) + gzip.compress(data[70:]),
    ],
)
def test_writes_each_record_as_gzip_member_at_indexed_offset(spark, tmp_path, pack):
    blocks = [b"", bytes(range(256)) * 9_000, b"WARC/1.0\r\n\r\n"]
    records = [
        make_warc_record(record_id, block) for record_id, block in enumerate(blocks)
    ]
    (tmp_path / "in put").mkdir()
    (tmp_path / "in put" / "crawl 1.warc.gz").write_bytes(pack(b"".join(records)))

    for _ in range(2):
        (report,) = warc.normalise_archives(
            spark, f"{tmp_path}/in put", f"{tmp_path}/out"
        ).collect()
    archive = (tmp_path / "out" / report.archive).read_bytes()
    index_path = tmp_path / "out" / f"{report.archive}{warc.INDEX_SUFFIX}"
    entries = [json.loads(line) for line in index_path.read_text().splitlines()]
    assert report.n_records == 3 and len(list((tmp_path / "out").iterdir())) == 2
    assert [
        gzip.decompress(archive[entry["offset"] :][: entry["length"]])
        for entry in entries
    ] == records
    assert gzip.decompress(archive) == b"".join(records)

    index_entry_df = warc.read_index(spark, f"{tmp_path}/out").filter(
        "record_id = '<urn:x:1>'"
    )
    assert collect_sorted_rows(
        warc.read_records(index_entry_df, f"{tmp_path}/out"), "payload"
    ) == [(blocks[1],)]


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(make_warc_record(0, b"text" * 99))[:-12],
        make_warc_record(0, b"text")[:-5],
        b"<html>",
    ],
)
def test_corrupt_archive_raises_with_filename_and_is_not_indexed(
    spark, tmp_path, content
):
    (tmp_path / "broken.warc").write_bytes(content)
    with pytest.raises(PySparkException, match="broken.warc is damaged"):
        warc.normalise_archives(spark, f"{tmp_path}/broken.warc", f"{tmp_path}/out")
    assert warc.read_index(spark, f"{tmp_path}/out").isEmpty()
    assert not get_file_mtimes(tmp_path / "out")


def test_skip_damaged_reports_corrupt_archives_and_processes_valid_ones(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "broken.warc").write_bytes(
        make_warc_record(0, b"whole") + make_warc_record(1, b"cut off")[:-6]
    )
    (tmp_path / "in" / "sound.warc").write_bytes(make_warc_record(2, b"text"))
    reports_df = warc.normalise_archives(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", skip_damaged=True
    )

    corrupt, valid = reports_df.orderBy("source").collect()
    assert (corrupt.archive, corrupt.n_records) == (
        None,
        None,
    ) and "damaged after 1 records" in corrupt.error
    assert (valid.n_records, valid.error) == (1, None) and len(
        get_file_mtimes(tmp_path / "out")
    ) == 2
    assert collect_sorted_rows(
        warc.read_index(spark, f"{tmp_path}/out"), "record_id"
    ) == [("<urn:x:2>",)]


def test_rerun_rewrites_only_changed_or_incomplete_archives(spark, tmp_path):
    source, target = tmp_path / "in", tmp_path / "out"
    source.mkdir()
    for record_id, name in enumerate(["same", "changed", "unindexed", "shortened"]):
        (source / f"{name}.warc.gz").write_bytes(
            gzip.compress(make_warc_record(record_id, name.encode()) * 2)
        )
    warc.normalise_archives(spark, str(source), str(target))
    (source / "changed.warc.gz").write_bytes(make_warc_record(1, b"new"))
    next(target.glob(f"unindexed*{warc.INDEX_SUFFIX}")).unlink()
    next(target.glob("shortened*.gz")).write_bytes(b"")
    mtimes_before = get_file_mtimes(target)

    assert collect_sorted_rows(
        warc.normalise_archives(spark, str(source), str(target)), "n_records"
    ) == [(1,), (2,), (2,), (2,)]
    unchanged_files = [
        path.name for path, _ in mtimes_before.items() & get_file_mtimes(target).items()
    ]
    assert [name.partition("-")[0] for name in unchanged_files] == ["same"] * 2
    payloads = collect_sorted_rows(
        warc.read_records(warc.read_index(spark, str(target)), str(target)), "payload"
    )
    assert [payload for (payload,) in payloads] == sorted(
        [b"new", *[b"same", b"shortened", b"unindexed"] * 2]
    )


def test_parses_folded_headers(spark, tmp_path):
    (tmp_path / "folded.warc").write_bytes(
        make_warc_record(0, b"text").replace(b": ", b":\r\n\t")
    )
    warc.normalise_archives(spark, f"{tmp_path}/folded.warc", f"{tmp_path}/out")
    records_df = warc.read_records(
        warc.read_index(spark, f"{tmp_path}/out"), f"{tmp_path}/out"
    )
    assert collect_sorted_rows(records_df, "record_id", "record_type", "payload") == [
        ("<urn:x:0>", "resource", b"text")
    ]


def test_empty_input_returns_no_records(spark, tmp_path):
    assert warc.summarise_payloads(
        round_trip(spark.createDataFrame([], PAGE_SCHEMA), tmp_path)
    ).isEmpty()
