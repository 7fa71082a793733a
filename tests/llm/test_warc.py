import hashlib
from random import Random

import pytest
import zstandard

from clickflow.llm import task_files
from clickflow.llm.seekable_zstd import FrameReader
from clickflow.llm.warc import (
    BundleLayout,
    fetch_records,
    read_warc,
    read_warc_index,
    write_warc,
)
from clickflow.llm.warc_records import format_record, parse_record
from clickflow.sources.frames import create_small_dataframe
from tests.llm.support import sort_rows, generate_text, add_conflicting_columns
from tests.support import large_scale_plans

SCHEMA = "page_id bigint, url string, html string"
URL = "https://example.org/a"
COPIED = "<p>copy</p>\r\n\r\nWARC/1.1\r\n" * 9
JUST_ENOUGH = "é" * 50
TOO_SMALL = "x" * 99

# (page_id, url, html, expected refers_to), where refers_to is set only for revisit records.
PAGES = [
    *[(k, URL, generate_text(Random(k), 200), None) for k in range(100, 200)],
    *[(k, URL, COPIED, 10) for k in range(60, 10, -1)],
    *[(10, URL, COPIED, None), (10, URL, COPIED, None), (None, URL, COPIED, 10)],
    *[(2, URL, JUST_ENOUGH, 1), (1, URL, JUST_ENOUGH, None)],
    *[(3, URL, TOO_SMALL, None), (4, None, TOO_SMALL, None)],
    *[
        (5, URL, None, None),
        (6, URL, "", None),
        (7, URL + "/é", "long " * 400_000, None),
    ],
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("warc") / "out"
    pages_df = add_conflicting_columns(
        create_small_dataframe(spark, [page[:3] for page in PAGES], SCHEMA), "payload"
    )
    with large_scale_plans(spark):
        write_warc(
            pages_df,
            str(output_dir),
            layout=BundleLayout(frame_bytes=1000, bundle_bytes=3000),
        )
    return output_dir


def test_round_trip_with_revisits_on_edge_cases(spark, archive):
    records = read_warc(spark, str(archive)).collect()
    expected = []
    for page_id, url, html, refers_to in PAGES:
        payload = (html or "").encode()
        record_type = "revisit" if refers_to else "response"
        metadata = (len(payload), hashlib.sha256(payload).hexdigest(), refers_to)
        expected.append(
            (record_type, page_id, url, *metadata, None if refers_to else payload)
        )
    assert sort_rows((*row[1:7], row.payload) for row in records) == sort_rows(expected)
    responses = {
        row.record_id: row.page_id for row in records if row.record_type == "response"
    }
    assert all(responses.get(row.refers_to_record) == row.refers_to for row in records)


def test_index_locates_records_in_standard_zstd_frames(spark, archive):
    index = read_warc_index(spark, str(archive)).collect()
    assert len({row.bundle for row in index}) > 8 and any(
        row.offset and row.frame for row in index
    )
    for path in (archive / "bundles").iterdir():
        bundle = FrameReader(task_files.open_file(str(path)))
        frames = [bundle.frame(frame_index) for frame_index in range(bundle.n_frames)]
        decompressor = zstandard.ZstdDecompressor()
        reader = decompressor.stream_reader(path.read_bytes(), read_across_frames=True)
        assert reader.read() == b"".join(frames)
        for row in (row for row in index if row.bundle == path.name):
            record, end = parse_record(frames[row.frame], row.offset)
            assert (record.record_id, end) == (row.record_id, row.offset + row.length)


def test_fetches_records_by_id(spark, archive):
    valid_ids_df = (
        read_warc_index(spark, str(archive))
        .filter("page_id IN (2, 150)")
        .select("record_id")
    )
    invalid_ids_df = create_small_dataframe(
        spark, [(None,), ("urn:uuid:unknown",)], "record_id string"
    )
    fetched_df = fetch_records(
        valid_ids_df.union(valid_ids_df).union(invalid_ids_df), str(archive)
    )
    assert sorted(row.page_id for row in fetched_df.collect()) == [2, 150]


def test_prevents_url_header_injection_and_detects_payload_corruption():
    digest = hashlib.sha256(b"page").hexdigest()
    date = "2020-01-01T00:00:00Z"
    _, data = format_record(1, "a\r\nWARC-Type: revisit", b"page", digest, None, date)
    record, _ = parse_record(data, 0)
    assert (record.record_type, record.url) == (
        "response",
        "a%0D%0AWARC-Type:%20revisit",
    )
    with pytest.raises(ValueError, match="digest"):
        parse_record(data.replace(b"page", b"cage"), 0)


def test_empty_input(spark, tmp_path):
    write_warc(create_small_dataframe(spark, [], SCHEMA), str(tmp_path / "out"))
    assert read_warc(spark, str(tmp_path / "out")).collect() == []
