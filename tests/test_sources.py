"""Tests for file I/O, record validation and storage. The corrupt records are synthetic."""

from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from fitwright import storage
from fitwright.operators.frames import create_local_df
from fitwright.sources import files
from fitwright.sources.news import validate_news
from fitwright.sources.pages import validate_pages
from fitwright.sources.quarantine import filter_valid, quarantine
from fitwright.sources.rentals import (
    COLUMNS,
    validate_rentals,
    validate_requests,
    read_rental_csv,
)
from fitwright.sources.tables import read_table
from tests.odd_tables import make_page_line, request_record
from tests.support import get_physical_plan, collect_sorted_rows


def make_lines_df(spark, lines):
    return create_local_df(spark, enumerate(lines), "line_id bigint, line string")


def test_text_lines_round_trip(spark, tmp_path):
    bom_line = "\N{ZERO WIDTH NO-BREAK SPACE}x"
    lines = [
        bom_line,
        "",
        " a\t",
        "",
        bom_line,
        '"𠀥\x00',
        "\x85\N{LINE SEPARATOR}",
        "z" * 200_000,
    ]
    files.write_text_lines(make_lines_df(spark, lines), str(tmp_path / "lines"))
    actual_df = files.read_text_lines(spark, str(tmp_path / "lines")).orderBy("line_id")
    assert [row.line for row in actual_df.collect()] == lines


def test_line_ids_are_ordered_by_file_name_and_position(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"1\r\n2")
    (tmp_path / "b.txt").write_bytes(b"3\n4\n5\n")
    actual_df = files.read_text_lines(spark, str(tmp_path)).orderBy("line_id")
    assert [row.line for row in actual_df.collect()] == list("12345")


def test_csv_values_round_trip(spark, tmp_path):
    values = [" a ", "0,5", '"', 'a "b"', "\\", '\\"', "a\nb", "#", "\t", "𠀥", None]
    input_df = create_local_df(
        spark, [(value, "x", value) for value in values], "a string, b string, c string"
    )
    files.write_header_csv(input_df.repartition(3), str(tmp_path / "cells"))
    actual_df = files.read_header_csv(
        spark, str(tmp_path / "cells"), ["a", "b", "c"], multi_line=True
    )
    assert collect_sorted_rows(actual_df) == [
        (*row, None) for row in collect_sorted_rows(input_df)
    ]


def test_invalid_rental_csv_rows_are_quarantined_with_reasons(spark, tmp_path):
    rows = [
        request_record(1),
        request_record(2, temp="0,5"),
        request_record(3, temp='"0,5"'),
        "4,2024-03-02",
        request_record(5, instant="five"),
    ]
    (tmp_path / "hours.csv").write_text("\n".join([",".join(COLUMNS), *rows]))
    records_df = read_rental_csv(spark, str(tmp_path / "hours.csv"))
    validated_df = validate_rentals(records_df)
    result = quarantine(
        validated_df, str(tmp_path / "bad"), records_df.columns, ["instant"]
    )
    assert (result.count(), collect_sorted_rows(result.kept)) == (5, [(1,)])
    reasons = dict(
        spark.read.parquet(str(tmp_path / "bad")).select("instant", "reason").collect()
    )
    assert reasons == {
        2: "malformed",
        3: "bad_temp",
        4: "malformed",
        None: "bad_instant",
    }


def test_rejects_csv_with_mismatched_header(spark, tmp_path):
    (tmp_path / "hours.csv").write_text(
        f"{','.join(reversed(COLUMNS))}\n{request_record(1)}"
    )
    with pytest.raises(Py4JJavaError, match="header"):
        read_rental_csv(spark, str(tmp_path)).collect()


def test_page_rejection_reasons(spark):
    valid_line = make_page_line(1, 1)
    cases = {
        f" {valid_line}\t": (None, 27, None),
        "\t ": ("blank", 0, None),
        '""': ("field_count", 1, None),
        f"{valid_line}\tx": ("field_count", 28, None),
        make_page_line(1, "?", f3="n/a", f9=""): ("bad_feature", 27, 7),
        make_page_line(1, "?", f3="?"): ("unlabelled", 27, 26),
        make_page_line(1, 2): ("bad_label", 27, 26),
    }
    validated_rows = validate_pages(make_lines_df(spark, cases)).collect()
    assert {
        row.line: (row.reason, row.n_fields, row.bad_field) for row in validated_rows
    } == cases


def test_news_rejection_reasons_and_labels(spark):
    cases = {
        "k\tt\tu\tp\tm": (None, 3),
        "k\tt\tu\tp\tM\ts": (None, -1),
        "k\tt\tu\tp\t\ts": (None, -1),
        "k\tt\tu\tp\t\t": ("too_few_fields", None),
        "": ("too_few_fields", None),
    }
    validated_rows = validate_news(make_lines_df(spark, cases)).collect()
    assert {row.line: (row.reason, row.label) for row in validated_rows} == cases


def test_request_rejection_reasons(spark):
    cases = {
        request_record(1) + ",,": None,
        request_record(1, hr="noon"): None,
        request_record(1, cnt=""): "malformed",
        request_record(1, hum="?"): "bad_number",
        None: "malformed",
    }
    requests_df = create_local_df(
        spark, [(record,) for record in cases], "raw_record string"
    )
    assert (
        dict(validate_requests(requests_df).select("raw_record", "reason").collect())
        == cases
    )


def test_lines_are_split_once_and_unused_columns_are_pruned(spark, small_tables):
    pages_df = filter_valid(
        validate_pages(read_table(spark, small_tables, "page_lines"))
    )
    news_df = filter_valid(
        validate_news(read_table(spark, small_tables, "news_lines"))
    ).select("title")
    rentals_df = filter_valid(
        validate_rentals(read_table(spark, small_tables, "rental_hours"))
    )
    assert (
        get_physical_plan(pages_df).count("split(")
        == get_physical_plan(news_df).count("split(")
        == 1
    )
    assert "publisher" not in get_physical_plan(news_df)
    assert "casual" not in get_physical_plan(rentals_df.select("raw_features", "label"))


def test_quarantine_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        quarantine(
            validate_news(make_lines_df(spark, [""])),
            str(tmp_path),
            ["line"],
            ["title"],
        )
    assert (tmp_path / "precious").read_text() == "keep"


def test_small_files_are_partitioned_for_parallelism(spark, large_tables):
    lines_df = read_table(spark, large_tables, "news_lines")
    assert lines_df.rdd.getNumPartitions() >= min(
        spark.sparkContext.defaultParallelism, 8
    )


def test_json_io_and_glob_treat_directory_names_literally(spark, tmp_path):
    directory = f"{tmp_path}/a [1] {{b,c}}*"
    storage.write_json(spark, f"{directory}/x.json", {"é": [0.1]})
    assert storage.read_json(spark, f"{directory}/x.json") == {"é": [0.1]}
    assert storage.glob(spark, directory, "*.json") == [f"file:{directory}/x.json"]
    assert storage.glob(spark, f"{tmp_path}/absent", "x") == []


def test_output_paths_are_under_checkpoint_dir(spark):
    assert storage.new_output_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/x-"
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
