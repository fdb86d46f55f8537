"""Test the output of the merging and sharding jobs."""

from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from chartstats.operators import ordering
from chartstats.operators.sharding import assign_shards
from chartstats.plans.archive.upkeep import shard_sorted_entries
from chartstats.plans.exports import chained, shards
from chartstats.plans.exports.manifest import shard_manifest
from chartstats.sources.filesystem import Folder
from chartstats.sources.sinks import write_shards
from chartstats.sources.tables import read_table
from chartstats.sources.text import read_shards
from tests.helpers import (
    HEADER,
    csv_line,
    export_lines,
    make_lines_df,
    read_text_lines,
    collect_sorted_tuples,
    write_files,
    write_tables,
    read_written_shards,
)

# Two synthetic input texts, then the expected equal-sized, trimmed shards, separated by "|".
EQUAL_SHARD_CASES = {
    "even": ("h\na1\na2\na3", "h\nb1\nb2\nb3\n\n", "h\na1|a2\na3|h\nb1|b2\nb3"),
    "remainder": (
        "h\na1\na2\na3\na4",
        "h\nb1\nb2\nb3\nb4",
        "h\na1|a2\na3|a4\nh|b1\nb2",
    ),
    "final line feed": (
        "h\na1\na2\na3\na4\n",
        "h\nb1\nb2\nb3\nb4",
        "h\na1|a2\na3|a4\nh|b1\nb2",
    ),
    "too few lines": ("x", "y", ""),
    "CRLF": ("a\r\nb\r\nc\r\nd", "e\r\nf\r\ng\r\nh", "a\r\nb|c\r\nd|e\r\nf|g\r\nh"),
    "padded edges": ("\ta\t\n\tb\t\n\nc", "d\n\ne\nf", "a\t\n\tb|c|d|e\nf"),
    "blank shard": ("a\n \nc", "d", "a||c|d"),
}


def group_ordered_values(rows):
    """Group (key, order, value) rows into a dict mapping each key to its ordered values."""
    groups = defaultdict(list)
    for key, _, value in sorted(rows):
        groups[key].append(value)
    return groups


def collect_merged_lines(spark, data_dir):
    rows = read_table(spark, data_dir, "export_lines").collect()
    return {row[:2]: row.line for row in sorted(rows)}


@pytest.mark.parametrize("case", EQUAL_SHARD_CASES)
def test_shard_files_writes_equal_shards(spark, tmp_path, out, case):
    *texts, expected = EQUAL_SHARD_CASES[case]
    shards.shard_files(spark, write_files(tmp_path, *texts), out)
    assert read_written_shards(f"{out}/shards") == {
        shard: text.split("\n")
        for shard, text in enumerate(expected.split("|"), 1)
        if text
    }


@pytest.mark.parametrize(
    ("n_lines", "n_shards"), [(2, 4), (1003, 4), (1003, 7), (50, 1)]
)
def test_lossless_sharding_preserves_all_lines(
    spark, out, either_plan, n_lines, n_shards
):
    lines = [f" {i}\r" if i % 5 else "" for i in range(1, n_lines)] + [" "]
    files = {-1: lines[:1], 2: lines[1:900], 1 << 50: lines[900:]}
    shards.shard_lines(
        make_lines_df(spark, files, step=200_000), out, n_shards, lossless=True
    )
    written_shards = [
        lines for _, lines in sorted(read_written_shards(f"{out}/shards").items())
    ]
    assert sum(written_shards, []) == lines
    assert all(len(shard) == n_lines // n_shards for shard in written_shards[:-1])


def test_file_ids_and_offsets_support_full_int64_range(spark, tmp_path, out):
    boundary_values = [-(2**63), -1, 0, 2**63 - 1]
    rows = [
        (file_id, offset, f"{file_id} {offset}")
        for file_id in boundary_values
        for offset in boundary_values
    ]
    data_dir = write_tables(tmp_path / "data", export_lines=rows[::-1])
    shards.merge_and_shard(spark, data_dir, out)
    assert read_text_lines(f"{out}/shards") == [line for *_, line in rows]


def test_single_large_file_is_written_by_multiple_tasks(spark, out):
    lines_df = make_lines_df(spark, {1: list(map(str, range(400)))}, step=200_000)
    shards.shard_lines(lines_df, out, n_shards=1, lossless=False)
    assert len(list(Path(out).rglob("part-*"))) == spark.sparkContext.defaultParallelism
    assert read_text_lines(out) == list(map(str, range(400)))


def test_existing_shards_are_overwritten_unless_an_input_is_missing(
    spark, tmp_path, out
):
    long_file, short_file = write_files(tmp_path, "a\nb\nc\nd", "x")
    shards.shard_files(spark, [long_file], out)
    with pytest.raises(FileNotFoundError):
        shards.shard_files(spark, [short_file, str(tmp_path / "absent.csv")], out)
    assert read_written_shards(f"{out}/shards") == {
        1: ["a"],
        2: ["b"],
        3: ["c"],
        4: ["d"],
    }

    unrelated_file = Path(out) / "notes.txt"
    unrelated_file.write_text("mine")
    shards.shard_files(spark, [short_file], out, lossless=True)
    assert read_written_shards(f"{out}/shards") == {4: ["x"]}
    assert unrelated_file.exists()


def test_failed_write_preserves_existing_shards(spark, tmp_path, out):
    df = spark.range(8).selectExpr("id AS pos", "1 AS shard", "string(id) AS line")
    write_shards(df.filter("pos < 2"), out, arranged=True)
    failing_df = df.selectExpr(
        "pos", "shard", "if(pos < 7, line, raise_error('stop')) AS line"
    )
    with pytest.raises(PySparkException):
        write_shards(failing_df, out, arranged=True)
    assert read_written_shards(out) == {1: ["0", "1"]}

    write_shards(df.filter("pos = 5"), out, arranged=True)
    assert read_written_shards(out) == {1: ["5"]}
    assert read_text_lines(tmp_path / "_replaced") == ["0", "1"]


def test_rows_are_written_in_order_regardless_of_partitioning(spark, out, as_if_large):
    df = spark.range(103).selectExpr(
        "id AS pos", "103L AS n_rows", "string(id) AS line"
    )
    write_shards(assign_shards(df.repartition(5), n_shards=2), out)
    expected_lines = list(map(str, range(103)))
    assert read_written_shards(out) == {1: expected_lines[:51], 2: expected_lines[51:]}


def test_shard_by_bytes(spark, odd_dir, out, as_if_large):
    assignments = shards.shard_by_bytes(spark, odd_dir, out).collect()
    lines = collect_merged_lines(spark, odd_dir)
    expected = group_ordered_values(
        (row.shard, row.shard_offset, lines[row[:2]]) for row in assignments
    )
    assert read_written_shards(f"{out}/shards") == expected
    assert read_text_lines(f"{out}/shards") == list(lines.values())


def test_shard_by_country_avoids_partition_path_collisions(
    spark, odd_dir, out, as_if_large
):
    assignments = shards.shard_by_country(spark, odd_dir, out).collect()
    lines = collect_merged_lines(spark, odd_dir)
    partition_dirs = list(Path(out).glob("shards/country_key=*"))
    assert len({partition_dir.name.lower() for partition_dir in partition_dirs}) == len(
        partition_dirs
    )

    def decode_country(partition_dir):
        key = partition_dir.name.removeprefix("country_key=")
        return bytes.fromhex(key[4:]).decode() if key.startswith("hex-") else key

    written_shards = {
        (decode_country(partition_dir), shard): shard_lines
        for partition_dir in partition_dirs
        for shard, shard_lines in read_written_shards(partition_dir).items()
    }
    assert {"", "ie", "IE", "a/b"} <= {country for country, _ in written_shards}
    assert written_shards == group_ordered_values(
        ((row.country, row.shard), row.pos, lines[row[3:]]) for row in assignments
    )


@pytest.mark.parametrize("part_bytes", [10_000, 1 << 26])
def test_shard_by_country_avoids_write_skew(
    spark, tmp_path, out, monkeypatch, either_plan, part_bytes
):
    monkeypatch.setattr(ordering, "_BYTES_PER_PART", part_bytes, raising=False)
    countries = ["IE"] * 8 + [first + second for first in "ABCD" for second in "XYZ"]
    files = {
        i: [csv_line(country=key, plays=i) for key in countries] for i in range(40)
    }
    data_dir = write_tables(tmp_path / "data", export_lines=export_lines(files))
    shards.shard_by_country(spark, data_dir, out)
    bytes_by_task = Counter()
    for part_file in Path(out).rglob("part-*"):
        bytes_by_task[part_file.name.split("-")[1]] += part_file.stat().st_size
    assert max(bytes_by_task.values()) < min(part_bytes, 0.27 * bytes_by_task.total())
    for key in set(countries):
        expected_lines = [
            line for lines in files.values() for line in lines if f",{key}," in line
        ]
        assert read_text_lines(f"{out}/shards/country_key={key}") == expected_lines


def test_record_shards_start_with_the_header(spark, odd_dir, out, as_if_large):
    expected = group_ordered_values(
        shards.shard_records_with_header(spark, odd_dir, out).collect()
    )
    assert [records[0] for records in expected.values()] == [HEADER] * 4
    assert read_written_shards(f"{out}/shards") == {
        shard: "\n".join(records).split("\n") for shard, records in expected.items()
    }


def test_distinct_merge_is_written_in_order(spark, odd_dir, out, as_if_large):
    merged_rows = sorted(shards.merge_exports_distinct(spark, odd_dir, out).collect())
    expected = "\n".join([HEADER, *(row.record for row in merged_rows)])
    assert read_text_lines(f"{out}/merged") == expected.split("\n")


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        ([HEADER, "", HEADER], [HEADER]),
        (["b", "a", "b\r"], ["b", "a"]),
        (["a", HEADER], [HEADER, "a"]),
    ],
    ids=["header only", "no header", "late header"],
)
def test_distinct_merge_header_handling(spark, tmp_path, out, lines, expected):
    data_dir = write_tables(tmp_path / "data", export_lines=export_lines({1: lines}))
    shards.merge_exports_distinct(spark, data_dir, out)
    assert read_text_lines(f"{out}/merged") == expected


def test_sorted_entry_shards_preserve_all_columns_and_sort_order(
    spark, odd_dir, out, as_if_large
):
    shard_sorted_entries(spark, odd_dir, out)
    entries_df = read_table(spark, odd_dir, "chart_entries")
    parts = [pq.ParquetFile(path).read() for path in sorted(Path(out).rglob("part-*"))]
    assert [pos for part in parts for pos in part["pos"].to_pylist()] == [
        *range(entries_df.count())
    ]
    assert entries_df.exceptAll(
        spark.read.parquet(f"{out}/shards").select(entries_df.columns)
    ).isEmpty()


def test_chained_job_resumes_and_detects_changed_input(
    spark, tmp_path, out, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    def run_job(paths):
        profiles_df = chained.shard_then_profile_files(spark, paths, out, n_shards=2)
        return collect_sorted_tuples(profiles_df, "shard", "n_good", "avg_tempo")

    paths = write_files(
        tmp_path, "\n".join(csv_line(tempo=tempo) for tempo in (1, 2, 6))
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(chained, "summarise_shards", raise_interrupted)
        run_job(paths)
    with monkeypatch.context() as patch:
        patch.setattr(chained, "shard_lines", raise_interrupted)
        assert run_job(paths) == [(0, 3, 3), (1, 1, 1), (2, 2, 4)]

    assert run_job(write_files(tmp_path, csv_line(tempo=9))) == [(0, 1, 9), (2, 1, 9)]


def test_manifest_reports_data_loss_from_equal_sharding(spark, tmp_path, out):
    lines = export_lines(
        {1: ["a", "b", "c", "d\r", "e", "e", "f", "g", "left", "over"]}
    )
    data_dir = write_tables(tmp_path / "data", export_lines=lines)
    shards.merge_and_shard(spark, data_dir, out)
    assert collect_sorted_tuples(shard_manifest(spark, data_dir, out)) == [
        (1, 2, 4, 0, 0, 0),
        (2, 2, 4, 1, 1, 1),
        (3, 2, 4, 0, 0, 0),
        (4, 2, 4, 2, 0, 0),
    ]


def test_manifest_accepts_bom_and_flags_reordered_lines(spark, tmp_path, out):
    lines = ["\ufeffa", "b", "\ufeffc", "d"]
    data_dir = write_tables(tmp_path / "data", export_lines=export_lines({1: lines}))
    assert collect_sorted_tuples(shard_manifest(spark, data_dir, out, 2)) == [
        (n, 2, 7, 0, 0, 0) for n in (1, 2)
    ]

    shards.shard_lines(
        make_lines_df(spark, {1: [*lines[:2], *lines[:1:-1]]}), out, 2, lossless=True
    )
    assert collect_sorted_tuples(shard_manifest(spark, data_dir, out, 2))[1] == (
        2,
        2,
        7,
        0,
        0,
        2,
    )


def test_files_with_bom_round_trip_byte_for_byte(spark, tmp_path, out):
    texts = ["\ufeffa\nb\n", "c\n", "\ufeff\nd\n", "\ufeff\ufeffe\n"]
    shards.shard_files(spark, write_files(tmp_path, *texts), out, lossless=True)
    assert "\n".join([*read_text_lines(f"{out}/shards"), ""]) == "".join(texts)


def test_overwrite_interrupted_between_renames_is_recovered(spark, out, monkeypatch):
    df = spark.range(2).selectExpr("id AS pos", "1 AS shard", "string(id) AS line")
    write_shards(df.filter("pos = 0"), out)
    original_rename = Folder.rename

    def fail_on_final_rename(folder, old, new):
        if new == "out":
            raise InterruptedError
        original_rename(folder, old, new)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename", fail_on_final_rename)
        write_shards(df.filter("pos = 1"), out)
    assert collect_sorted_tuples(read_shards(spark, out)) == [("1", 1, 1)]
