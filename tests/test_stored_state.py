"""Jobs that persist tables between runs: idempotency and recovery from interrupted runs."""

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import PySparkException

from chartstats.operators.aggregation import group_sum_count
from chartstats.operators.parsing import filter_valid_lines
from chartstats.plans.archive import profiles, tracks, upkeep
from chartstats.plans.exports import loading, quality, summaries, uploads
from chartstats.plans.shared_sql import CURRENT_ENTRIES_CTE
from chartstats.schema import MEASURES
from chartstats.sources import versioned
from chartstats.sources.filesystem import Journal
from chartstats.sources.tables import read_table
from chartstats.sources.versioned import VersionedTable
from tests.helpers import (
    HEADER,
    append_to_table,
    assert_same_rows,
    csv_line,
    run_duckdb,
    make_entry,
    export_lines,
    make_lines_df,
    read_text_lines,
    collect_sorted_tuples,
    utc,
    work_done,
    write_files,
    write_tables,
)


def test_rewrite_replaces_only_files_with_matching_keys(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "odd [name]"), "id BIGINT")
    table.append(spark.range(0, 3, numPartitions=1))
    untouched_files = set(table.read().inputFiles())
    table.append(spark.range(10, 13, numPartitions=1))
    snapshot_df = table.read()

    table.rewrite(spark.range(11, 12), lambda df: df.filter("id != 11"))
    assert sorted(collect_sorted_tuples(table.read())) == [
        (0,),
        (1,),
        (2,),
        (10,),
        (12,),
    ]
    assert untouched_files < set(table.read().inputFiles())
    assert snapshot_df.count() == 6
    assert len(table.superseded_files()) == 1


def test_append_reads_only_affected_date_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "on DATE, id BIGINT", date_column="on")
    df = spark.range(4).selectExpr(
        "date_add('2024-01-01', nullif(int(id), 3)) AS on", "id"
    )
    table.append(df)
    # Corrupt an unrelated partition so that any attempt to read it fails.
    (unrelated_file,) = tmp_path.glob("data/*/day=2024-01-03/*.parquet")
    original_bytes = unrelated_file.read_bytes()
    unrelated_file.write_bytes(b"?" * len(original_bytes))
    for _ in range(2):
        table.append(df.filter("id IN (0, 3)"))
    unrelated_file.write_bytes(original_bytes)
    assert sorted(row.id for row in table.read().collect()) == [0, 0, 0, 1, 2, 3, 3, 3]
    assert len(table.read().inputFiles()) == len(table.superseded_files()) == 4


def test_appended_files_are_compacted(spark, out, monkeypatch):
    monkeypatch.setattr(versioned, "_MAX_APPENDED_PIECES", 2)
    table = VersionedTable(spark, out, "id BIGINT")
    for batch_id in range(5):
        table.append(spark.range(1, numPartitions=1), batch_id)
    assert table.read().count() == 5 and len(table.read().inputFiles()) <= 2


def test_failed_overwrite_preserves_previous_version(spark, out):
    table = VersionedTable(spark, out, "id BIGINT")
    table.overwrite(spark.range(2))
    with pytest.raises(PySparkException):
        table.overwrite(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stop')) AS id")
        )
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]


def test_append_is_idempotent_per_batch_id(spark, out):
    table = VersionedTable(spark, out, "id BIGINT")
    for batch_id in (0, 0, 1, 1):
        table.append(spark.range(1), batch_id)
    assert table.read().count() == 2


def test_journal_rejects_conflicting_append(spark, out):
    journal = Journal(spark, out)
    base_entry = journal.append({}, after=None)
    journal.append({"by": "first"}, after=base_entry)
    with pytest.raises(FileExistsError):
        journal.append({"by": "second"}, after=base_entry)
    assert journal.latest()["by"] == "first"


def test_journal_returns_latest_entry(spark, out):
    journal = Journal(spark, out)
    for number in range(1, 19):
        journal.append({"number": number}, after=journal.latest())
        assert journal.latest() == {"number": number, "version": number}


def test_upsert_summaries_replaces_rows_of_reprocessed_files(spark, out):
    summaries.upsert_summaries(
        make_lines_df(spark, dict.fromkeys([1, 2, 3], [csv_line()])), out
    )
    updates_df = make_lines_df(spark, {1: [csv_line(country="BR")] * 2, 2: ["junk"]})
    stored_df = summaries.upsert_summaries(updates_df, out)
    assert collect_sorted_tuples(stored_df, "file_id", "country", "n") == [
        (1, "BR", 2),
        (3, "IE", 1),
    ]


def test_merged_summaries_can_be_merged_again(spark):
    lines_df = make_lines_df(spark, {i: [csv_line(tempo=i)] * i for i in (1, 2, 3)})
    per_file_df = group_sum_count(filter_valid_lines(lines_df), ["file_id", "country"])
    odd_df, even_df = (
        summaries.merge_summaries(per_file_df.filter(f"file_id % 2 = {i}"))
        for i in (1, 0)
    )
    merged_df = summaries.merge_summaries(odd_df.unionByName(even_df))
    assert collect_sorted_tuples(merged_df, "country", "n_files", "n", "sum_tempo") == [
        ("IE", 3, 6, 14)
    ]


def test_incremental_profile(spark, tmp_path, out, monkeypatch):
    data_dir = write_tables(tmp_path / "data")

    def add_export(file_id, name, day, *tempos):
        append_to_table(
            data_dir, "export_files", [(file_id, name, None, utc(2024, 1, day))]
        )
        lines = [csv_line(tempo=tempo) for tempo in tempos]
        append_to_table(data_dir, "export_lines", export_lines({file_id: lines}))

    def run():
        profile_df = summaries.incremental_country_profile(
            spark, data_dir, out, n_runs=1
        )
        return collect_sorted_tuples(profile_df, "n_files", "n", "avg_tempo")

    def interrupt(*_):
        raise InterruptedError

    add_export(5, "a.csv", 2, "NaN")
    add_export(6, "b.csv", 2, 10)
    assert math.isnan(run()[0][2])

    # Ingested files are not read again, so this line must never affect the profile.
    append_to_table(data_dir, "export_lines", [(6, 999, csv_line(tempo=1000))])
    add_export(1, "a.csv", 3, 20, 30)
    add_export(9, "a.csv", 1, 500)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "append", interrupt)
        run()
    assert run() == [(2, 3, 20)]

    output_paths = set((tmp_path / "out").rglob("*"))
    assert run() == [(2, 3, 20)]
    assert set((tmp_path / "out").rglob("*")) == output_paths

    add_export(2, "a.csv", 3)
    assert run() == [(1, 1, 10)]


def test_load_files_is_idempotent(spark, tmp_path, out):
    first, second = write_files(
        tmp_path, f"{HEADER}\n\n{csv_line()}", csv_line(title="Other")
    )
    for paths in ([first], [second, first]):
        loaded_df = loading.load_files(spark, paths, out)
    assert collect_sorted_tuples(loaded_df, "record_no", "title") == [
        (0, "Other"),
        (1, "Song"),
    ]
    rejected_df = VersionedTable.open(spark, f"{out}/rejected").read()
    assert collect_sorted_tuples(rejected_df, "record_no", "reason", "line") == [
        (0, "not_numeric", HEADER)
    ]


def test_load_chart_table_scans_lines_twice(spark, tmp_path, out):
    lines = export_lines({1: [csv_line(title="long " * 20)] * 3000})
    data_dir = write_tables(tmp_path / "data", export_lines=lines)
    with work_done(spark) as metrics:
        loading.load_chart_table(spark, data_dir, out)
    assert metrics["rows_read"] == pytest.approx(2 * len(lines), abs=50)


def test_records_are_numbered_across_blocks_with_malformed_lines(
    spark, tmp_path, either_plan
):
    # Synthetic data: stray quotes, null and duplicate lines, and a line with a null offset.
    long_line = csv_line(title="long " * 20)
    malformed_line = csv_line(title='12" mix')
    lines = [
        long_line,
        None,
        "",
        "short",
        malformed_line,
        long_line,
        None,
        "",
        malformed_line,
        "\r",
        long_line,
        malformed_line,
        long_line,
    ]
    rows = [
        *export_lines({1: lines}, step=2**21),
        (1, 0, long_line),
        (2, None, long_line),
        (2, 0, long_line),
    ]
    data_dir = write_tables(tmp_path / "data", export_lines=rows)
    typed_df = loading.type_records(read_table(spark, data_dir, "export_lines"))
    assert collect_sorted_tuples(
        typed_df.dropna(subset="byte_offset"), "file_id", "record_no", "line_no"
    ) == [
        *(
            (1, record_no, line_no)
            for record_no, line_no in enumerate([1, 2, 4, 5, 10, 11])
        ),
        (2, 1, 2),
    ]


def test_load_files_handles_duplicate_paths_and_emptied_files(spark, tmp_path, out):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    unclosed_lines = [csv_line(title='12" mix'), *[csv_line()] * 3]
    (path,) = write_files(input_dir, "\n".join([csv_line()] * 3 + unclosed_lines))
    assert loading.load_files(spark, [str(input_dir), path], out).count() == 3
    rejected_table = VersionedTable.open(spark, f"{out}/rejected")
    assert [
        row.line for row in rejected_table.read().orderBy("line_offset").collect()
    ] == unclosed_lines

    write_files(input_dir, "")
    assert (
        loading.load_files(spark, [path], out).count()
        == rejected_table.read().count()
        == 0
    )


def test_upsert_exports_is_idempotent(spark, tmp_path, out):
    changes = [csv_line(tempo=2), csv_line(tempo=3), csv_line(daily_rank=2, tempo=4)]
    data_dir = write_tables(
        tmp_path / "data",
        chart_entries=[
            make_entry(1),
            make_entry(2, chart_date=date(2024, 2, 1), country=" BR"),
        ],
        export_lines=export_lines({1: changes}),
    )
    merged_df = loading.upsert_exports(spark, data_dir, out)
    assert collect_sorted_tuples(merged_df, "action", "country", "tempo") == [
        ("inserted", "IE", 4),
        ("kept", " BR", 1),
        ("updated", "IE", 3),
    ]
    loading.upsert_exports(spark, data_dir, out)
    assert collect_sorted_tuples(
        loading.get_slot_table(spark, out).read()
    ) == collect_sorted_tuples(merged_df.drop("action"))


def test_merge_shuffles_each_row_once_and_splits_skewed_partition(
    spark, out, as_if_large
):
    slots_df = spark.range(4000).selectExpr(
        "'top' AS chart_code",
        "date_add('2024-01-01', if(id < 2000, 0, int(id % 10))) AS chart_date",
        "int(id) AS daily_rank",
        "'t1' AS track_id",
        "'IE' AS country",
        "id AS plays",
        *(f"1D AS {name}" for name in MEASURES),
    )
    table = loading.get_slot_table(spark, out)
    table.overwrite(slots_df.filter("plays < 3000"))
    with work_done(spark) as metrics:
        merged_rows = loading.apply_changes(
            table, slots_df.filter("plays >= 2500")
        ).collect()
    assert Counter(row.action for row in merged_rows) == {
        "kept": 2500,
        "updated": 500,
        "inserted": 1000,
    }
    assert metrics["rows_shuffled"] == pytest.approx(3000 + 1500, abs=50)
    file_counts = Counter(path.split("/")[-2] for path in table.read().inputFiles())
    n_dates, n_ranges = 10, 8
    assert (
        file_counts["day=2024-01-01"] >= n_ranges / 2
        and file_counts.total() < n_dates + n_ranges
    )


def test_actions_reflect_latest_merge_and_nulls_overwrite_values(spark, tmp_path, out):
    null_fields = dict.fromkeys(["track_id", "country", "plays", *MEASURES])
    archive = [
        make_entry(1),
        make_entry(1),
        make_entry(2, daily_rank=2, **null_fields),
        make_entry(3, chart_date=None),
    ]
    lines = [csv_line(plays=""), csv_line(daily_rank=2), csv_line(chart_code=""), ""]
    data_dir = write_tables(
        tmp_path / "data",
        chart_entries=archive,
        export_lines=[*export_lines({1: lines, 2: lines}), (3, 0, None)],
    )
    merged_df = loading.upsert_exports(spark, data_dir, out)
    table = VersionedTable.open(spark, f"{out}/slots")
    unchanged_rows = [("kept", 100), ("kept", None)]
    for new_lines, action in (
        ([csv_line(chart_date="2024-02-01", plays=7)], "inserted"),
        ([], "kept"),
    ):
        result_df = loading.apply_changes(
            table, loading.slot_changes(make_lines_df(spark, {4: new_lines}))
        )
        assert Counter(collect_sorted_tuples(result_df, "action", "plays")) == Counter(
            [(action, 7), *unchanged_rows]
        )
    assert collect_sorted_tuples(merged_df, "action", "plays") == [
        ("updated", 100),
        ("updated", None),
    ]
    assert "action" not in table.read().columns


def test_prepartitioned_rows_with_null_date_are_read_back(spark, out):
    table = VersionedTable(spark, out, "on DATE, id BIGINT", date_column="on")
    df = spark.range(1).selectExpr("date(NULL) AS on", "id")
    table.rewrite(df.select("on"), df.union, arranged=True)
    assert collect_sorted_tuples(table.read_around(df.select("on"))) == [(None, 0)]


@pytest.mark.parametrize(
    ("job", "dataset"),
    [
        (quality.quarantine_bad_lines, "quarantine"),
        (tracks.track_measure_history, "track_history"),
        (summaries.merge_sum_count, "merged_summary"),
    ],
)
def test_rerun_does_not_duplicate_output(spark, odd_dir, out, job, dataset):
    for _ in range(2):
        result_df = job(spark, odd_dir, out)
    stored_df = spark.read.parquet(f"{out}/{dataset}")
    assert_same_rows(stored_df, result_df.select(stored_df.columns).toArrow())


def test_compacted_archive_contains_all_current_rows(spark, odd_dir, out):
    upkeep.current_entries_profile(spark, odd_dir, out)
    expected = run_duckdb(odd_dir, f"WITH {CURRENT_ENTRIES_CTE} FROM current_rows")
    assert_same_rows(spark.read.parquet(f"{out}/current_entries"), expected)


def test_rejected_uploads_are_listed_with_reason(spark, tmp_path, out):
    # Synthetic uploads; all but the last are deliberately invalid.
    bodies = [
        None,
        "\r\n",
        '"open',
        " Country,duration,ENERGY,loudness\nIE,1,2,3",
        HEADER,
    ]
    data_dir = write_tables(tmp_path / "data", upload_texts=list(enumerate(bodies)))
    uploads.upload_profile_by_header(spark, data_dir, out)
    rejected_df = spark.read.parquet(f"{out}/rejected_uploads")
    reasons = ["no_body", "no_records", "unclosed_header", "missing_names"]
    assert collect_sorted_tuples(rejected_df, "upload_id", "reason") == list(
        enumerate(reasons)
    )
    assert (
        rejected_df.filter("upload_id = 3").first().missing_names == "speechiness,tempo"
    )


def test_imputation_changes_only_missing_measures(spark, odd_dir, out):
    fill_values = {
        row[:2]: row[2]
        for row in upkeep.fill_missing_measures(spark, odd_dir, out).collect()
    }
    expected = [
        tuple(
            fill_values.get((row.entry_id, name), value)
            for name, value in row.asDict().items()
        )
        for row in read_table(spark, odd_dir, "chart_entries").collect()
    ]
    assert collect_sorted_tuples(spark.read.parquet(f"{out}/filled_entries")) == sorted(
        expected, key=repr
    )


def test_measure_reports_are_written_in_line_order(
    spark, odd_dir, empty_dir, out, as_if_large
):
    rows = sorted(profiles.format_key_values(spark, odd_dir, out).collect())
    for measure in MEASURES:
        title, *body = [row for row in rows if row.title == measure]
        assert read_text_lines(f"{out}/reports/title={measure}") == [
            row.line for row in (title, *body)
        ]
        for row in body:
            country, _, mean = row.line.rpartition(": ")
            assert (country, float(mean)) == (row.country, row.mean)

    profiles.format_key_values(spark, empty_dir, out)
    assert read_text_lines(f"{out}/reports") == sorted(
        f"{measure}:" for measure in MEASURES
    )
