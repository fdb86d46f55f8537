"""Streaming results match batch results for any micro-batch split, including after a replay."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from chartstats.sources.landing import land_files
from chartstats.sources.tables import stream_table
from chartstats.sources.versioned import VersionedTable
from chartstats.streaming import batches, entries, entries_sql, exports, exports_sql
from tests.helpers import (
    append_to_table,
    assert_same_rows,
    csv_line,
    run_duckdb,
    export_lines,
    collect_sorted_tuples,
    utc,
    write_files,
    write_tables,
    read_written_shards,
)
from tests.odd_tables import build_edge_case_tables

TABLES = build_edge_case_tables(seed=2)


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path / "data", export_files=TABLES["export_files"])


@pytest.fixture
def run_with_restarts(spark, data_dir, out, monkeypatch):
    """Run a job on three input batches. The second fails after all its writes and is replayed."""

    def failing_for_each_batch(stream, output_dir, name, apply):
        def apply_and_fail(batch_df, batch_id):
            apply(batch_df, batch_id)
            raise InterruptedError

        return batches.for_each_batch(stream, output_dir, name, apply_and_fail)

    def run(job, table, input_batches=None):
        first, second, third = input_batches or [TABLES[table][i::3] for i in range(3)]
        append_to_table(data_dir, table, first)
        job(spark, data_dir, out)
        append_to_table(data_dir, table, second)
        with monkeypatch.context() as patch:
            patch.setattr(exports, "for_each_batch", failing_for_each_batch)
            patch.setattr(entries, "for_each_batch", failing_for_each_batch)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                job(spark, data_dir, out)
        append_to_table(data_dir, table, third)
        return job(spark, data_dir, out)

    return run


def test_country_profile(run_with_restarts, data_dir):
    profile_df = run_with_restarts(exports.stream_country_profile, "export_lines")
    assert_same_rows(
        profile_df, run_duckdb(data_dir, exports_sql.STREAM_COUNTRY_PROFILE_SQL)
    )


def test_feed_health(spark, run_with_restarts, data_dir, out):
    health_df = run_with_restarts(exports.stream_feed_health, "export_lines")
    assert_same_rows(
        health_df, run_duckdb(data_dir, exports_sql.STREAM_FEED_HEALTH_SQL)
    )
    bad_lines = collect_sorted_tuples(
        spark.read.parquet(f"{out}/bad_lines"), "file_id", "byte_offset", "line"
    )
    assert (
        len(bad_lines)
        == len(set(bad_lines))
        == sum(row.n_bad for row in health_df.collect())
    )
    assert set(bad_lines) <= set(TABLES["export_lines"])


def test_late_file_metadata_reassigns_counts_to_feed(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path / "late", export_lines=export_lines({1: [csv_line(), "x"]})
    )
    assert collect_sorted_tuples(
        exports.stream_feed_health(spark, data_dir, out), "feed"
    ) == [(None,)]
    append_to_table(data_dir, "export_files", [(1, "a.csv", "north", utc(2024, 1, 1))])
    health_df = exports.stream_feed_health(spark, data_dir, out)
    assert collect_sorted_tuples(health_df, "feed", "n_good", "n_bad") == [
        ("north", 1, 1)
    ]


def test_daily_profile(spark, run_with_restarts, data_dir, out):
    profile_df = run_with_restarts(entries.stream_daily_profile, "chart_entries")
    assert_same_rows(
        profile_df, run_duckdb(data_dir, entries_sql.STREAM_DAILY_PROFILE_SQL)
    )
    late_ids = collect_sorted_tuples(
        spark.read.parquet(f"{out}/late_entries"), "entry_id"
    )
    assert (
        len(late_ids)
        == len(set(late_ids))
        == sum(row.n_late for row in profile_df.collect())
        > 0
    )


def test_daily_profile_recovers_from_failure_between_table_writes(
    spark, data_dir, out, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    append_to_table(data_dir, "chart_entries", TABLES["chart_entries"][::2])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(entries, "append_batch", interrupt)
        entries.stream_daily_profile(spark, data_dir, out)

    append_to_table(data_dir, "chart_entries", TABLES["chart_entries"])
    profile_df = entries.stream_daily_profile(spark, data_dir, out)
    assert_same_rows(
        profile_df, run_duckdb(data_dir, entries_sql.STREAM_DAILY_PROFILE_SQL)
    )
    n_late = sum(row.n_late for row in profile_df.collect())
    assert spark.read.parquet(f"{out}/late_entries").count() == n_late


def test_landed_files_are_appended_to_shards(spark, tmp_path, out):
    data_dir = str(tmp_path / "landed")
    for text in ("a\r\n\nb", "c\nd"):
        land_files(spark, write_files(tmp_path, text), data_dir)
        exports.stream_append_shards(spark, data_dir, out, lines_per_shard=4)
    assert read_written_shards(f"{out}/shards") == {1: ["a\r", "", "b", "c"], 2: ["d"]}


def test_current_entries(run_with_restarts, data_dir):
    current_df = run_with_restarts(entries.stream_current_entries, "chart_entries")
    assert_same_rows(
        current_df, run_duckdb(data_dir, entries_sql.STREAM_CURRENT_ENTRIES_SQL)
    )


def test_shards_resume_without_gaps_or_duplicates(run_with_restarts, out):
    files = {
        file_id: [f"{file_id}-{i}\r" if i % 4 else "" for i in range(11)]
        for file_id in (7, 3, 5, 1)
    }
    input_batches = [
        export_lines({file_id: files[file_id] for file_id in file_ids}, step=2**21)
        for file_ids in ([7], [3, 5], [1])
    ]
    sharded_df = run_with_restarts(
        lambda *args: exports.stream_append_shards(*args, lines_per_shard=15),
        "export_lines",
        input_batches,
    )
    input_rows = sum(input_batches, [])
    assert sorted(
        collect_sorted_tuples(
            sharded_df, "pos", "shard", "file_id", "byte_offset", "line"
        )
    ) == [(pos, pos // 15 + 1, *row) for pos, row in enumerate(input_rows)]
    lines = [line for *_, line in input_rows]
    assert read_written_shards(f"{out}/shards") == {
        1: lines[:15],
        2: lines[15:30],
        3: lines[30:],
    }


def test_running_stream_publishes_after_every_batch(spark, data_dir, out):
    lines_df = stream_table(spark, data_dir, "export_lines", files_per_batch=1)
    query = exports.maintain_country_profile(lines_df, out).start()
    try:
        for i in range(2):
            append_to_table(
                Path(out) / "staging", "export_lines", TABLES["export_lines"][i::2]
            )
            (staged_file,) = Path(out).glob("staging/*/*.parquet")
            staged_file.rename(
                Path(data_dir) / "export_lines.parquet" / f"arrived-{i}.parquet"
            )
            query.processAllAvailable()
            published_df = VersionedTable.open(spark, f"{out}/country_profile").read()
            expected = run_duckdb(data_dir, exports_sql.STREAM_COUNTRY_PROFILE_SQL)
            assert_same_rows(published_df.select(expected.column_names), expected)
    finally:
        query.stop()
