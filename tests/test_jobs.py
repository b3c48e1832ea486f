"""End-to-end job tests covering alternative input formats, side outputs, saved models and the CLI."""

import json
import logging

import pytest

from fitwright import cli
from fitwright.plans import (
    analysis,
    news,
    news_sql,
    pages,
    pages_sql,
    rentals,
    rentals_sql,
    vectors,
)
from fitwright.sources.files import write_header_csv
from fitwright.sources.rentals import COLUMNS
from fitwright.sources.tables import scan_table
from tests.odd_tables import (
    is_training_key,
    make_news_line,
    make_edge_case_tables,
    make_page_line,
    make_valid_tables,
    request_record,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)


def write_lines(path, table_name):
    lines = [row[-1] for row in make_edge_case_tables()[table_name]]
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return lines


def test_page_job_reads_text_files_and_quarantines_lines_unchanged(
    spark, odd_folder, tmp_path
):
    write_lines(tmp_path / "pages.tsv", "page_lines")
    report_df = pages.page_classification_job(
        spark, str(tmp_path / "pages.tsv"), str(tmp_path)
    )
    assert_matches_sql(report_df, pages_sql.CLASSIFICATION_REPORT, odd_folder)

    lines = dict(make_edge_case_tables()["page_lines"])
    rejected_rows = run_sql(pages_sql.REJECTED_LINES, odd_folder).to_pylist()
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "line", "reason"
    )
    assert_same_rows(
        collect_sorted_rows(quarantine_df),
        [(lines[r["line_id"]], r["reason"]) for r in rejected_rows],
    )


def test_news_job_reads_text_files_and_reports_requested_findings(
    spark, odd_folder, tmp_path, caplog
):
    lines = write_lines(tmp_path / "news.tsv", "news_lines")
    with caplog.at_level(logging.INFO, "fitwright"):
        report_df = news.news_classification_job(
            spark,
            str(tmp_path / "news.tsv"),
            str(tmp_path),
            "Doctor, on VIRUS",
            "Stocks",
        )
    assert_matches_sql(report_df, news_sql.SMOOTHING_SWEEP, odd_folder)
    findings = json.loads((tmp_path / "findings.json").read_text())
    assert (findings["n_lines"], findings["first_line"]) == (len(lines), lines[0])
    assert len(findings["predictions"]) == len(findings["synonyms"]) == 10
    assert "title_class: 'health'" in caplog.text
    incomplete_rows = [(line,) for line in lines if line.rstrip("\t").count("\t") < 4]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select("line")
    assert_same_rows(collect_sorted_rows(quarantine_df), incomplete_rows)


def test_solvers_agree_on_pages(spark, medium_tables):
    rows = pages.page_solver_comparison(spark, medium_tables).collect()
    metrics_by_solver = {row.solver: row[2:] for row in rows}
    reference_pdf = (
        run_sql(pages_sql.CLASSIFIER_COMPARISON, medium_tables)
        .to_pandas()
        .set_index("model")
    )
    for model, solver in [("logistic", "lbfgs"), ("svm", "owlqn")]:
        expected = tuple(reference_pdf.loc[model, ["accuracy", "area_pr", "area_roc"]])
        assert metrics_by_solver[f"{model}_descent"] == pytest.approx(expected)
        assert metrics_by_solver[f"{model}_{solver}"] == pytest.approx(
            expected, abs=0.02
        )


def test_demand_report(spark, odd_folder, tmp_path):
    records_df = scan_table(spark, odd_folder, "rental_hours")
    report_df = rentals.compare_demand_models(records_df, str(tmp_path))
    n_valid = len(run_sql(rentals_sql.TYPED_RECORDS, odd_folder))
    findings = json.loads((tmp_path / "findings.json").read_text())
    lowest_ids = sorted(row[0] for row in make_edge_case_tables()["rental_hours"])[:5]
    assert findings["n_records"] == records_df.count()
    assert [row["instant"] for row in findings["first_records"]] == lowest_ids
    assert len(findings["predictions"]) == 10
    assert (
        spark.read.parquet(str(tmp_path / "quarantine")).count()
        == records_df.count() - n_valid
    )

    errors_by_model = {row.model: row for row in report_df.collect()}
    assert set(errors_by_model) == {"linear_one_hot", "tree_raw", "tree_one_hot"}
    assert {row.n_train + row.n_test for row in errors_by_model.values()} == {n_valid}
    errors_by_value = run_sql(rentals_sql.LINEAR_ERRORS, odd_folder).to_pylist()
    overall_errors = [
        tuple(row.values())[2:] for row in errors_by_value if row["feature"] == "all"
    ]
    assert_same_rows([errors_by_model["linear_one_hot"][2:]], overall_errors)


def test_demand_job_reads_csv_files(spark, small_tables, tmp_path):
    write_header_csv(
        scan_table(spark, small_tables, "rental_hours"), str(tmp_path / "hours")
    )
    csv_report_df = rentals.rental_demand_job(spark, str(tmp_path / "hours"))
    assert_same_rows(
        collect_sorted_rows(csv_report_df),
        collect_sorted_rows(rentals.rental_demand_job(spark, small_tables)),
    )


def test_first_line_comes_from_first_file_regardless_of_size(spark, tmp_path):
    for name, keys in [("a.tsv", [9, 8]), ("b.tsv", range(100, 300))]:
        (tmp_path / name).write_text(
            "".join(f"{make_news_line(key, 'bank', 'b')}\n" for key in keys)
        )
    news.news_classification_job(spark, str(tmp_path / "*.tsv"), str(tmp_path / "out"))
    findings = json.loads((tmp_path / "out/findings.json").read_text())
    assert findings["first_line"] == make_news_line(9, "bank", "b")


def test_first_records_come_from_first_file_regardless_of_size(spark, tmp_path):
    for name, keys in [("a.csv", [903, 901, 902]), ("b.csv", range(100, 200))]:
        (tmp_path / name).write_text(
            "\n".join([",".join(COLUMNS), *map(request_record, keys)])
        )
    rentals.rental_demand_job(spark, str(tmp_path / "*.csv"), str(tmp_path / "out"))
    findings = json.loads((tmp_path / "out/findings.json").read_text())
    assert [row["instant"] for row in findings["first_records"]] == [
        903,
        901,
        902,
        100,
        101,
    ]


def test_weights_for_100000_topics_are_not_inlined_in_physical_plan(spark, tmp_path):
    """Numeric features carry no signal here; four frequent topics determine half of the labels."""
    template = (
        make_page_line(0, 0, "{topic}").replace('{""title"":""a""}', "").split("\t")
    )
    template = "\t".join([template[0], "{key}", *template[2:-1], "{label}"])
    topics = (key if key < 100_000 else f"common{key % 4}" for key in range(200_000))
    rows = [
        (key, template.format(key=key, topic=t, label=key % 2))
        for key, t in enumerate(topics)
    ]
    report_df = pages.page_added_topic_feature(
        spark, write_tables(tmp_path, {"page_lines": rows})
    )
    assert len(get_physical_plan(report_df)) < 50_000
    metrics = {
        row.feature_set: (row.n_features, row.accuracy) for row in report_df.collect()
    }
    assert metrics == {
        "numeric": (22, pytest.approx(0.5, abs=0.02)),
        "numeric_and_topic": (100_026, pytest.approx(0.75, abs=0.02)),
    }


def test_scoring_requires_only_saved_model_and_input_feed(spark, odd_folder, tmp_path):
    feeds = {
        name: make_edge_case_tables()[name]
        for name in ("rental_requests", "headline_feed")
    }
    folder = write_tables(tmp_path, feeds)
    cli.main(["train_demand_model", odd_folder, f"{folder}/demand"])
    cli.main(["train_title_classifier", odd_folder, f"{folder}/titles"])
    scored_df = rentals.score_requests(spark, folder, f"{folder}/demand")
    assert_matches_sql(
        scored_df.withColumn("loaded_prediction", scored_df.prediction),
        rentals_sql.SCORED_REQUESTS,
        odd_folder,
    )
    labelled_df = news.label_headlines(spark, folder, f"{folder}/titles")
    assert_matches_sql(labelled_df, news_sql.LABELLED_HEADLINES, odd_folder)


def test_sample_preserves_column_values(spark, medium_tables):
    records = {
        row[0]: row[1:]
        for row in collect_sorted_rows(scan_table(spark, medium_tables, "rental_hours"))
    }
    sample = collect_sorted_rows(rentals.rental_sample(spark, medium_tables))
    assert abs(len(sample) - 0.01 * len(records)) < 4 * (0.01 * len(records)) ** 0.5
    assert all(records[row[0]] == row[2:] for row in sample)


@pytest.mark.parametrize("tables", ["odd_folder", "medium_tables"])
def test_dictionary_sizes_are_close_to_exact_counts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    tokens = [
        token
        for row in news.news_tokens(spark, folder).collect()
        for token in row.tokens
    ]
    codes = run_sql(news_sql.CATEGORY_CODES, folder)
    values_by_feature = {
        name: codes[f"{name}_idx"].drop_null().to_pylist()
        for name in ("story", "publisher")
    }
    values_by_feature["token"] = tokens
    estimates = news.approx_dictionary_sizes(spark, folder).collect()
    assert {row.feature: row[1:] for row in estimates} == {
        name: (len(values), pytest.approx(len(set(values)), rel=0.02))
        for name, values in values_by_feature.items()
    }


@pytest.mark.parametrize(
    "query",
    [
        pages.approx_curve_areas,
        pages.page_solver_comparison,
        rentals.rental_demand_job,
        rentals.rental_sample,
        rentals.approx_bin_thresholds,
        rentals.rental_tree_models,
        rentals.rental_tree_predictions,
        rentals.rental_sweep_tree_params,
        news.news_synonyms_job,
        news.news_all_synonyms,
        vectors.approx_vector_neighbours,
        analysis.sentence_analysis_job,
        analysis.segment_in_context,
        analysis.recognize_unlisted_names,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_tables_give_empty_results(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


def test_tree_reports_return_all_rows_when_test_split_is_empty(spark, tmp_path):
    folder = write_tables(
        tmp_path, make_valid_tables(list(filter(is_training_key, range(12))))
    )
    for query, n_rows in [
        (rentals.rental_demand_job, 3),
        (rentals.rental_sweep_tree_params, 12),
    ]:
        report_df = query(spark, folder).select("n_test", "rmse", "n_invalid")
        assert collect_sorted_rows(report_df) == [(0, None, 0)] * n_rows


def test_cli_passes_options_and_saves_results(spark, odd_folder, tmp_path):
    output_dir = str(tmp_path / "sweep")
    options = ["--step-sizes", "0.02", "0.2", "--save-to", output_dir]
    cli.main(["rental_sweep_step_size", odd_folder, *options])
    assert collect_sorted_rows(spark.read.parquet(output_dir).select("step_size")) == [
        (0.02,),
        (0.2,),
    ]


def test_cli_runs_streaming_job(spark, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    input_dir = write_tables(
        tmp_path / "inbox", {"page_lines": make_edge_case_tables()["page_lines"]}
    )
    cli.main(["follow_scaler_refresh", str(tmp_path / "output"), "--inbox", input_dir])
    assert "n_nonzero" in capsys.readouterr().out


def test_every_job_has_help():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_jobs())
