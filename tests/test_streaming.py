"""Tests for streaming restarts, crash recovery and late data. The invalid records are synthetic."""

import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fitwright.operators.frames import create_local_df
from fitwright.plans import pages_sql
from fitwright.plans.news import train_title_classifier
from fitwright.plans.rentals import train_demand_model
from fitwright.sources.tables import scan_table
from fitwright.storage import write_json
from fitwright.streaming import news, news_sql, pages, rentals, rentals_sql
from fitwright.streaming.tables import BatchFolders, BatchTable, sum_by_keys
from tests.odd_tables import (
    make_edge_case_tables,
    make_page_line,
    make_rental_row,
    request_record,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    settings,
)


@pytest.fixture(scope="module")
def models(spark, odd_folder, tmp_path_factory):
    """Train and save the models the jobs need, and return their paths by source table."""
    model_dir = tmp_path_factory.mktemp("models")
    train_demand_model(spark, odd_folder, str(model_dir / "demand"))
    train_title_classifier(spark, odd_folder, str(model_dir / "titles"))
    return {
        "rental_requests": [str(model_dir / "demand")],
        "headline_feed": [str(model_dir / "titles")],
    }


@pytest.fixture
def create(spark, models, tmp_path):
    """Return a job factory that reuses the same output path to simulate a restart."""
    return lambda job_cls: job_cls(
        spark, str(tmp_path / "output"), *models.get(job_cls.table, [])
    )


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes input rows and runs a job until all input is processed."""
    input_dir = tmp_path / "inbox"

    def run(job, rows=None):
        if rows is not None:
            batch_dir = input_dir / str(len(list(input_dir.glob("*"))))
            batch_dir.mkdir(parents=True)
            write_tables(batch_dir, {job.table: rows})
        job.start(str(input_dir)).awaitTermination()
        return job

    return run


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (rentals.RentalScoring, rentals_sql.REQUEST_SCORES),
        (rentals.HourlyErrors, rentals_sql.HOURLY_ERRORS),
        (news.ArticleClasses, news_sql.ARTICLE_CLASSES),
        (news.ClassCounts, news_sql.HOURLY_CLASS_COUNTS),
        (news.BayesRefresh, news_sql.REFRESHED_MODEL),
        (pages.ScalerRefresh, pages_sql.FEATURE_SUMMARY),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_result_matches_sql_with_out_of_order_input_and_crash_after_write(
    job, sql, create, deliver, odd_folder
):
    class CrashingJob(job):
        def process(self, batch_df, batch_id):
            super().process(batch_df, batch_id)
            raise RuntimeError("lost power")

    rows = make_edge_case_tables()[job.table][::-1]
    deliver(create(job), rows[:50])
    with pytest.raises(StreamingQueryException, match="lost power"):
        deliver(create(CrashingJob), rows[50:80])
    assert_matches_sql(deliver(create(job), rows[80:]).result(), sql, odd_folder)


@pytest.mark.parametrize(
    "query", [pages.stream_scaler_refresh, news.stream_class_counts]
)
def test_replay_to_same_output_is_idempotent(spark, odd_folder, tmp_path, query):
    first_result = collect_sorted_rows(query(spark, odd_folder, str(tmp_path)))
    assert (
        first_result
        and collect_sorted_rows(query(spark, odd_folder, str(tmp_path))) == first_result
    )


def test_crash_between_table_commits_causes_no_data_loss(create, deliver, monkeypatch):
    def fail_commit(*_):
        raise RuntimeError("lost power")

    requests = [(1, None, request_record(1)), (2, None, "1;2"), (2, None, "1;2")]
    job = create(rentals.RentalScoring)
    monkeypatch.setattr(
        job, "quarantine", type("Broken", (), {"commit": fail_commit})()
    )
    with pytest.raises(StreamingQueryException, match="lost power"):
        deliver(job, requests)
    job = deliver(create(rentals.RentalScoring), requests)
    assert collect_sorted_rows(job.scores.read().select("request_id")) == [(1,)]
    assert collect_sorted_rows(job.quarantine.read()) == [(2, "malformed", "1;2")]


def test_deduplication_uses_rocksdb_and_leaves_session_conf_unchanged(
    spark, create, deliver
):
    job = deliver(create(rentals.RentalScoring), [(1, None, None)] * 500)
    assert collect_sorted_rows(job.result()) == [(1, "malformed", None, None)]
    assert (
        "RocksDBStateStoreProvider"
        in Path(job.output, "checkpoint/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_scaler_statistics_are_current_after_every_batch(create, deliver):
    assert collect_sorted_rows(deliver(create(pages.ScalerRefresh), []).result()) == []
    initial_scaler = deliver(
        create(pages.ScalerRefresh), [(1, make_page_line(1, 0, f0="1"))]
    ).scaler()
    assert (
        deliver(create(pages.ScalerRefresh), [(2, "no point")]).scaler()
        == initial_scaler
    )
    updated_scaler = deliver(
        create(pages.ScalerRefresh), [(3, make_page_line(1, 0, f0="3"))]
    ).scaler()
    assert (initial_scaler.means[0], initial_scaler.deviations[0]) == (1, 0)
    assert (updated_scaler.means[0], updated_scaler.deviations[0]) == (2, 2**0.5)


def test_online_model_adapts_to_demand_drift_and_tolerates_outliers(create, deliver):
    def make_high_demand_request(key):
        return (
            key,
            datetime(2025, 1, 1),
            request_record(key, cnt=2 * int(make_rental_row(key)[-1])),
        )

    outliers = [
        (-1, None, request_record(1, cnt="-1")),
        (-2, None, request_record(2, temp="1e9")),
    ]
    deliver(
        create(rentals.OnlineRegression),
        list(map(make_high_demand_request, range(200))),
    )
    job = deliver(
        create(rentals.OnlineRegression),
        list(map(make_high_demand_request, range(150, 400))),
    )
    metrics = {(row.batch_id, row.model): row for row in job.result().collect()}
    assert metrics[0, "online"][2:] == metrics[0, "unchanged"][2:]
    assert metrics[0, "online"].n_scored == metrics[1, "online"].n_scored == 200
    assert metrics[1, "online"].rmse < 0.6 * metrics[1, "unchanged"].rmse

    weights_before = job.current_model().linear.weights
    job = deliver(create(rentals.OnlineRegression), outliers)
    assert job.result().where("batch_id = 2").first().n_scored == 2
    assert math.dist(job.current_model().linear.weights, weights_before) < math.hypot(
        *weights_before
    )


def test_online_regression_processes_every_request_in_order(
    spark, odd_folder, tmp_path
):
    report_df = rentals.stream_online_regression(
        spark, odd_folder, str(tmp_path / "out")
    )
    requests_df = scan_table(spark, odd_folder, "rental_requests")
    online_metrics = report_df.where("model = 'online'").toPandas()
    assert (
        online_metrics.n_scored + online_metrics.n_quarantined
    ).sum() == requests_df.distinct().count()
    quarantined_df = spark.read.parquet(str(tmp_path / "out/quarantine/*/*")).select(
        "request_id", "status"
    )
    statuses = run_sql(rentals_sql.REQUEST_SCORES, odd_folder).to_pylist()
    assert dict(quarantined_df.collect()) == {
        r["request_id"]: r["status"] for r in statuses if r["status"] != "ok"
    }
    assert quarantined_df.count() == online_metrics.n_quarantined.sum()
    batch_paths = sorted((tmp_path / "out/inbox").glob("batch-*/*"))
    request_ids = [
        key
        for path in batch_paths
        for key in sorted(pq.read_table(path)["request_id"].to_pylist())
    ]
    assert request_ids == sorted(request_ids)

    requests_df.repartition(5).write.parquet(str(tmp_path / "rental_requests.parquet"))
    repartitioned_dir = write_tables(
        tmp_path, {"rental_hours": make_edge_case_tables()["rental_hours"]}
    )
    assert_same_rows(
        collect_sorted_rows(rentals.stream_online_regression(spark, repartitioned_dir)),
        collect_sorted_rows(report_df),
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (pages.stream_scaler_refresh, pages_sql.FEATURE_SUMMARY),
        (news.stream_bayes_refresh, news_sql.REFRESHED_MODEL),
    ],
    ids=["scaler", "bayes"],
)
def test_partially_committed_input_batch_is_not_double_counted(
    spark, odd_folder, tmp_path, query, sql
):
    def fail_on_last_input_batch(session, path, content):
        if "inbox/batch-00000002" in path:
            raise RuntimeError("lost power")
        write_json(session, path, content)

    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            RuntimeError, match="lost power"
        ):
            patch.setattr(
                "fitwright.streaming.tables.write_json", fail_on_last_input_batch
            )
            query(spark, odd_folder, str(tmp_path))
        for _ in range(2):
            assert_matches_sql(query(spark, odd_folder, str(tmp_path)), sql, odd_folder)
    assert len(list(tmp_path.glob("inbox/batch-00000002/*"))) == 2
    assert not list(tmp_path.rglob("_SUCCESS"))


@pytest.mark.parametrize("merge", [None, sum_by_keys("key")], ids=["appended", "keyed"])
def test_compaction_limits_directories_read(spark, tmp_path, merge):
    schema = "key int, n bigint"
    table = BatchTable(spark, str(tmp_path), schema, merge, fan_in=2)
    expected = Counter()
    for batch_id in range(9):
        rows = [(0, 1), (batch_id + 1, 10)]
        expected.update(dict(rows))
        for _ in range(2):
            table.commit(batch_id, create_local_df(spark, rows, schema))
        assert dict(sum_by_keys("key")(table.read()).collect()) == expected
        input_dirs = {path.rsplit("/", 1)[0] for path in table.read().inputFiles()}
        assert len(input_dirs) == (batch_id + 1).bit_count()
    assert table.read().count() == (10 if merge else 18)


def test_uncommitted_batch_is_not_visible_to_readers(spark, tmp_path):
    def write_and_fail(path):
        spark.range(5).write.parquet(path)
        raise RuntimeError("lost power")

    with pytest.raises(RuntimeError):
        BatchFolders(spark, str(tmp_path)).publish(0, write_and_fail)
    table = BatchTable(spark, str(tmp_path), "id bigint")
    assert table.read().count() == 0
    table.commit(0, spark.range(5))
    assert table.read().count() == 5
