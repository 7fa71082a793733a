"""Tests for reading and listing landing files. The malformed lines are synthetic."""

import gzip
import random
import string

import pytest
from pyspark.sql.types import StructType

from clickflow.operators.lines import number_lines
from clickflow.sources.delimited import (
    read_csv,
    read_tsv,
    source_file_id,
    source_folder,
)
from clickflow.sources.landing import file_manifest, get_max_file_size
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)

THREE_COLUMN_SCHEMA = StructType.fromJson(
    {
        "fields": [
            {"name": n, "type": "string", "nullable": True, "metadata": {}}
            for n in "abc"
        ]
    }
)
SPECIAL_CHARACTERS = "aZ0 #\\'\x00\x01\x0b\x1f\x7f\x85\xa0é\u2028\ufeff\U0001f600"


def generate_random_text(rng: random.Random, characters: str) -> str:
    return "".join(rng.choices(characters, k=rng.randrange(6)))


def pad_fields(fields: list[str]) -> tuple:
    return tuple(field or None for field in [*fields, "", ""][:3])


def test_tsv_without_schema_keeps_all_columns_when_first_line_is_short(spark, tmp_path):
    (tmp_path / "1.tsv").write_text("2\t3\n1\t\tx\n4\t5\t6\t7\n")
    df = read_tsv(spark, str(tmp_path))
    assert df.columns == ["_c0", "_c1", "_c2", "_c3"]
    assert collect_sorted_rows(df) == [
        ("1", None, "x", None),
        ("2", "3", None, None),
        ("4", "5", "6", "7"),
    ]


def test_tsv_preserves_raw_text_and_skips_only_blank_lines(spark, tmp_path):
    (tmp_path / "1.tsv").write_text('#\n\n \t\t \n"q\t 7 \tNULL\r\n\t\t\tbeyond\n')
    assert collect_sorted_rows(read_tsv(spark, str(tmp_path), THREE_COLUMN_SCHEMA)) == [
        (None, None, None),
        ('"q', " 7 ", "NULL"),
        ("#", None, None),
    ]


def test_tsv_parsing_matches_str_split_on_random_lines(spark, tmp_path):
    rng = random.Random(1)
    lines = [
        "first",
        *(
            generate_random_text(rng, SPECIAL_CHARACTERS + '\t\t\t",')
            for _ in range(5000)
        ),
    ]
    (tmp_path / "1.tsv").write_bytes("".join(f"{line}\n" for line in lines).encode())
    expected = [
        pad_fields(line.split("\t")) for line in lines if line.strip(string.whitespace)
    ]
    assert_same_rows(
        collect_sorted_rows(read_tsv(spark, str(tmp_path), THREE_COLUMN_SCHEMA)),
        expected,
    )


def test_random_csv_fields_round_trip(spark, tmp_path):
    rng = random.Random(2)

    def maybe_quote(field: str) -> str:
        return f'"{field}"' if "," in field or rng.random() < 0.3 else field

    records = [
        [
            generate_random_text(rng, SPECIAL_CHARACTERS + "\t,")
            for _ in range(rng.randint(1, 4))
        ]
        for _ in range(5000)
    ]
    lines = [",".join(map(maybe_quote, record)) for record in records]
    (tmp_path / "1.csv.gz").write_bytes(
        gzip.compress("\n".join(["a,b,c", *lines]).encode())
    )
    expected = [
        pad_fields(r)
        for r, line in zip(records, lines)
        if line.strip(string.whitespace)
    ]
    assert_same_rows(collect_sorted_rows(read_csv(spark, str(tmp_path))), expected)


def test_tsv_rows_include_source_file_metadata(spark, tmp_path):
    (tmp_path / "train").mkdir()
    (tmp_path / "train" / "12.tsv").write_text("x\n")
    (tmp_path / "train" / "day_0").write_text("y\n")
    df = read_tsv(
        spark,
        str(tmp_path),
        THREE_COLUMN_SCHEMA,
        keep=[source_folder(), source_file_id()],
    )
    assert collect_sorted_rows(df.drop("b", "c")) == [
        ("x", "train", 12),
        ("y", "train", None),
    ]


def test_lines_are_numbered_across_file_splits_without_shuffle(spark, tmp_path):
    for name, n_lines in {"1.tsv": 3000, "2.tsv": 5}.items():
        (tmp_path / name).write_text(
            "".join(f"{n}\t{name}\n\n" for n in range(1, n_lines + 1))
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        raw_df = read_tsv(spark, str(tmp_path), THREE_COLUMN_SCHEMA)
        assert raw_df.rdd.getNumPartitions() > 10
        numbered_df = number_lines(raw_df)
        assert "hashpartitioning" not in get_physical_plan(
            numbered_df
        ) and "Scan text" in get_physical_plan(numbered_df)
        rows = numbered_df.collect()
    assert len(rows) == 3005 and all(int(row.a) == row.row_no for row in rows)
    with pytest.raises(Exception, match="no longer split"):
        numbered_df.select("row_no").collect()


def test_gzip_csv_reads_column_names_from_header(spark, tmp_path):
    with gzip.open(tmp_path / "1.csv.gz", "wt") as file:
        file.write('key,zone,n\n02,"a, b", 1\n\n  \n3,""\n4,z,5,surplus\nkey,zone,n\n')
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [("key", "string"), ("zone", "string"), ("n", "string")]
    assert get_physical_plan(df).count(") Scan ") == 1
    assert collect_sorted_rows(df) == [
        ("02", "a, b", " 1"),
        ("3", None, None),
        ("4", "z", "5"),
        ("key", "zone", "n"),
    ]


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path)).collect()


def test_manifest_lists_relative_paths_and_excludes_marker_files(spark, tmp_path):
    landing_dir = tmp_path / "my landing é"
    (landing_dir / "train" / "day=1").mkdir(parents=True)
    assert get_max_file_size(spark, str(landing_dir)) == 0
    for name in (
        "top.tsv",
        "train/a b.tsv",
        "train/day=1/2.tsv",
        "train/_SUCCESS",
        "train/.x",
    ):
        (landing_dir / name).write_text("é\n", encoding="utf-8")
    assert get_max_file_size(spark, str(landing_dir)) == 3
    assert collect_sorted_rows(file_manifest(spark, f"{landing_dir}/")) == [
        ("top.tsv", None, 3),
        ("train/a b.tsv", "train", 3),
        ("train/day=1/2.tsv", "train", 3),
    ]
