import os
from collections import Counter
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tablelab.cars import streams
from tablelab.execution import SHUFFLE_PARTITIONS, run_concurrently
from tablelab.models.design import Design, NumericPredictor
from tablelab.models.linear import LinearModel
from tablelab.plans.catalog import JOBS, STATEMENTS
from tablelab.streaming import sinks
from tablelab.streaming.pinning import load_or_fit_model
from tablelab.streaming.sinks import CsvSink, ParquetSink, SnapshotSink
from tablelab.streaming.sources import FileSourceOptions
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import assert_matches_sql, assert_same_rows, connect_duckdb, setting


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def deliver_file(directory, filename, *records):
    directory.mkdir(exist_ok=True)
    hidden_path = directory / f".{filename}"
    hidden_path.write_text("\n".join(["mpg,cyl,disp", *records]))
    return hidden_path.rename(directory / filename)


def run_until_caught_up(spark, sink, stream):
    sink.start(stream, follow=False).awaitTermination()
    return sink.read(spark, stream.schema)


@pytest.mark.parametrize("kind", [CsvSink, ParquetSink])
def test_files_arriving_before_during_or_between_runs_are_processed_exactly_once(
    spark, inbox, tmp_path, kind
):
    sink = kind(str(tmp_path / "out"))
    stream = streams.engine_figures(
        spark, str(inbox), FileSourceOptions(max_file_age_days=None)
    )
    deliver_file(inbox, "before.csv", "1,4,100", "NA,,?")
    query = sink.start(stream)
    try:
        deliver_file(inbox, "during.csv", "1,4,100")
        query.processAllAvailable()
    finally:
        query.stop()
    os.utime(deliver_file(inbox, "stamped_long_ago.csv", "3"), (1e6, 1e6))
    expected = [
        (1.0, 4.0, 100.0),
        (None, None, None),
        (1.0, 4.0, 100.0),
        (3.0, None, None),
    ]
    assert_same_rows(run_until_caught_up(spark, sink, stream), expected)


def test_failed_batch_is_uncommitted_and_counted_once_on_retry(
    monkeypatch, spark, inbox, tmp_path
):
    sink = SnapshotSink(str(tmp_path / "out"))
    stream = streams.daily_totals(spark, str(inbox))
    deliver_file(inbox / "written_day=2024-03-09", "a.csv", "10,4")
    expected_before = [(date(2024, 3, 9), 4.0, 1, 10.0)]
    assert_same_rows(run_until_caught_up(spark, sink, stream), expected_before)

    deliver_file(inbox / "written_day=2024-03-09", "b.csv", "20,4")
    deliver_file(inbox / "written_day=2024-03-01", "late.csv", "NA,6")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(sinks, "make_marker", None)
        run_until_caught_up(spark, sink, stream)
    assert_same_rows(sink.read(spark, stream.schema), expected_before)

    expected_after = [
        (date(2024, 3, 9), 4.0, 2, 30.0),
        (date(2024, 3, 1), 6.0, 1, None),
    ]
    assert_same_rows(run_until_caught_up(spark, sink, stream), expected_after)


def test_restart_reuses_saved_model(spark, tmp_path):
    def make_model(slope):
        return LinearModel(
            Design((NumericPredictor("hp", "hp"),)),
            "identity",
            2,
            True,
            [0.0, slope],
            [None] * 2,
        )

    sink = ParquetSink(str(tmp_path))
    assert load_or_fit_model(spark, sink, lambda: make_model(1.0)) == make_model(1.0)
    assert load_or_fit_model(spark, sink, lambda: make_model(2.0)) == make_model(1.0)


def test_ignores_files_older_than_max_file_age(spark, inbox, tmp_path):
    sink = ParquetSink(str(tmp_path / "out"))
    stream = streams.engine_figures(
        spark, str(inbox), FileSourceOptions(max_file_age_days=30)
    )
    deliver_file(inbox, "new.csv", "1")
    run_until_caught_up(spark, sink, stream)
    for age_days, record in ((29, "2"), (31, "3")):
        late_file = deliver_file(inbox, f"{age_days}.csv", record)
        os.utime(late_file, (0, late_file.stat().st_mtime - age_days * 86400))
    assert_same_rows(
        run_until_caught_up(spark, sink, stream).select("mpg"), [(1.0,), (2.0,)]
    )


def test_stream_config_is_isolated_from_parent_session(spark, inbox):
    with setting(spark, SHUFFLE_PARTITIONS, 100):
        conf = streams.daily_totals(spark, str(inbox)).sparkSession.conf
        assert (conf.get(SHUFFLE_PARTITIONS), spark.conf.get(SHUFFLE_PARTITIONS)) == (
            "16",
            "100",
        )
    assert spark.getActiveSession()._jsparkSession.equals(spark._jsparkSession)


def test_all_streaming_jobs_resume_from_existing_output(spark, tmp_path):
    names = [name for name in JOBS if "stream" in name]
    tables = make_edge_case_tables()

    def run_job(name):
        return JOBS[name](spark, str(tmp_path), str(tmp_path / name)).toArrow()

    def run_all_jobs():
        write_tables(tmp_path, tables)
        return dict(
            zip(
                names,
                run_concurrently(spark, [partial(run_job, name) for name in names]),
            )
        )

    def to_rows(table):
        return [tuple(row.values()) for row in table.to_pylist()]

    first_run, rerun = run_all_jobs(), run_all_jobs()
    for name in names:
        assert_same_rows(to_rows(rerun[name]), to_rows(first_run[name]))

    # Redeliver one file per archive under a new name and remove the models' original training data.
    for archive in ("car_files", "profile_files"):
        overrides = {"file_id": 99, "arrived_at": tables[archive][5]["arrived_at"]}
        tables[archive].append(tables[archive][4] | overrides)
    old_profiles, tables["cars"] = tables["member_profiles"], []
    tables["member_profiles"] = [old_profiles[0] | {"profile_id": 999}]
    final_run = run_all_jobs()

    write_tables(
        tmp_path, tables | {"member_profiles": old_profiles + tables["member_profiles"]}
    )
    for name in names:
        if name in STATEMENTS:
            assert_matches_sql(
                final_run[name], connect_duckdb(str(tmp_path)), STATEMENTS[name]
            )
        else:
            before = Counter(to_rows(first_run[name]))
            after = Counter(to_rows(final_run[name]))
            assert after > before and after.keys() == before.keys()
