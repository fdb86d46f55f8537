"""Reading and landing text files."""

import gzip

import pytest

from chartstats.sources import text
from chartstats.sources.landing import land_files
from chartstats.sources.tables import read_table
from tests.helpers import (
    export_lines,
    session_settings,
    collect_sorted_tuples,
    write_files,
    write_tables,
)


def test_offsets_are_independent_of_input_splits(spark, tmp_path, either_plan):
    files = {
        0: ["é\r", "", "a\rb", "last"],
        1: [f"{i}ü" * (i % 4) for i in range(1, 20_002)],
    }
    paths = write_files(tmp_path, *("\n".join(lines) for lines in files.values()))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "20000",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "700",
    }
    with session_settings(spark, small_split_conf):
        lines_df = text.scan_ordered_lines(spark, paths)
        assert sorted(collect_sorted_tuples(lines_df)) == export_lines(files)
        assert collect_sorted_tuples(lines_df.filter("line = 'last'")) == [
            (0, 9, "last")
        ]


def test_path_order_is_preserved_and_directories_use_natural_sort(spark, tmp_path):
    input_dir = tmp_path / "day=1"
    input_dir.mkdir()
    for name in ("part 10.csv", "part 9 [50%].csv", "ü+.csv"):
        (input_dir / name).write_text(name, encoding="utf-8")
    gzip_path = tmp_path / "z.csv.gz"
    gzip_path.write_bytes(gzip.compress(b"a\nb\n"))
    lines_df = text.scan_ordered_lines(
        spark, [str(gzip_path), str(input_dir), str(gzip_path)]
    )
    assert collect_sorted_tuples(lines_df) == export_lines(
        {
            0: ["a", "b"],
            1: ["part 9 [50%].csv"],
            2: ["part 10.csv"],
            3: ["ü+.csv"],
            4: ["a", "b"],
        }
    )
    assert (
        text.scan_lines(spark, [str(gzip_path), str(input_dir), str(gzip_path)]).count()
        == 7
    )


@pytest.mark.parametrize(
    "patterns", [[""], ["/[0-4]*", "/[5-9]*"]], ids=["folder", "patterns"]
)
def test_many_files_are_listed_and_read_by_few_tasks(spark, tmp_path, patterns):
    files = {i: [f"line of {i}"] for i in range(300)}
    for i, (line,) in files.items():
        (tmp_path / f"{3 * i:03}").mkdir()
        (tmp_path / f"{3 * i:03}" / "part-0").write_text(line)
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    original_conf = spark.conf.getAll
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        paths = [f"{tmp_path}{pattern}" for pattern in patterns]
        lines_df = text.scan_ordered_lines(spark, paths, in_parts=True)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(collect_sorted_tuples(lines_df)) == export_lines(files)
    assert spark.conf.getAll == original_conf
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(tmp_path.name))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert (
        0 < sum(stage.numCompletedTasks for stage in stages if stage) < len(files) / 2
    )


@pytest.mark.parametrize("name", ["absent.csv", "_hidden.csv"])
def test_missing_or_hidden_file_raises(spark, tmp_path, name):
    (tmp_path / "_hidden.csv").write_text("a")
    with pytest.raises(FileNotFoundError, match=name):
        text.scan_lines(spark, [str(tmp_path / name)])


def test_bom_is_preserved_and_counted_in_offsets_and_parts_are_concatenated(
    spark, tmp_path
):
    paths = write_files(tmp_path, "\ufeffa\nb", "\ufeff", "", "c\n")
    files = {0: ["\ufeffa", "b"], 1: ["\ufeff"], 3: ["c"]}
    assert sorted(
        collect_sorted_tuples(text.scan_ordered_lines(spark, paths))
    ) == export_lines(files)
    concatenated_df = text.scan_ordered_lines(spark, paths, in_parts=True)
    assert sorted(collect_sorted_tuples(concatenated_df)) == export_lines(
        {0: sum(files.values(), [])}
    )


def test_records_do_not_span_files(spark, tmp_path):
    paths = write_files(tmp_path, 'a,"b\r\nc"\r\n\r\n"open', 'shut",d\n')
    assert collect_sorted_tuples(text.scan_csv(spark, paths)) == [
        (0, 0, 1, 2, True, ["a", "b\nc"]),
        (0, 1, 4, 1, False, None),
        (1, 0, 1, 1, False, None),
    ]


def test_land_files_assigns_new_ids_and_is_idempotent(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", export_lines=[(7, 0, "old")])
    first, second = write_files(tmp_path, "a\nb", "c")
    for _ in range(2):
        file_log_df = land_files(spark, [first, second], data_dir, feed="north")
    assert collect_sorted_tuples(file_log_df, "file_id", "file_name", "feed") == [
        (8, "export 2.csv", "north"),
        (9, "export 1.csv", "north"),
    ]

    land_files(spark, write_files(tmp_path, "corrected"), data_dir)
    assert sorted(
        collect_sorted_tuples(read_table(spark, data_dir, "export_lines"))
    ) == export_lines({7: ["old"], 8: ["a", "b"], 9: ["c"], 10: ["corrected"]})
    assert read_table(spark, data_dir, "export_files").count() == 3
