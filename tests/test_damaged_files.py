"""Tests for input files with stray quotes or invalid UTF-8. All corruption is synthetic."""

import gzip
import random
from pathlib import Path

import pytest

from chartstats.errors import RejectedInput
from chartstats.plans.exports.encoding import validate_files
from chartstats.plans.exports.profiles import profile_files
from chartstats.plans.exports.recovery import recover_files, recover_records
from chartstats.plans.exports.shards import shard_files
from tests import plain_csv
from tests.helpers import (
    csv_line,
    make_lines_df,
    session_settings,
    read_text_lines,
    collect_sorted_tuples,
    work_done,
    write_files,
)

# Truncated sequence, lone continuation byte, overlong encoding, surrogate, out-of-range code point.
INVALID_UTF8_SEQUENCES = [
    b"\xc3",
    b"a\x80",
    b"\xc0\xaf",
    b"\xed\xa0\x80",
    b"\xf4\x90\x80\x80",
]


def test_recovery_matches_reference_parser(spark, out, either_plan):
    rng = random.Random(0)
    choices = [
        "a,b",
        "",
        'x,"open',
        'shut",y',
        '12" mix',
        '"',
        '"a","b"',
        '","',
        'a""b',
        r"\"",
    ]
    files = {file_id: rng.choices(choices, k=3 * file_id) for file_id in range(1, 30)}
    expected = {
        file_id: plain_csv.recover_records_reference(lines)
        for file_id, lines in files.items()
    }
    actual = recover_records(make_lines_df(spark, files, step=2**20), out)
    expected_rows = [
        (file_id, i * 2**20, *rest)
        for file_id in files
        for i, *rest in expected[file_id]
    ]
    assert sorted(collect_sorted_tuples(actual)) == expected_rows
    stray_quote_rows = [
        (file_id, offset, text)
        for file_id, offset, _, is_stray, _, text in expected_rows
        if is_stray
    ]
    assert (
        sorted(collect_sorted_tuples(spark.read.parquet(f"{out}/strays")))
        == stray_quote_rows
    )
    for file_id, file_records in expected.items():
        recovered_lines = [
            line for row in file_records if not row[2] for line in row[-1].split("\n")
        ]
        assert read_text_lines(f"{out}/recovered/file_id={file_id}") == recovered_lines


def test_recovered_files_pass_strict_profiling(spark, tmp_path, out):
    stray_quote_line = csv_line(title='12" mix', tempo=99)
    lines = [
        stray_quote_line,
        csv_line(tempo=2),
        csv_line(title='"a\r\nb"', tempo=4),
        stray_quote_line,
    ]
    recover_files(spark, write_files(tmp_path, "\r\n".join(lines)), out)
    profile = profile_files(spark, [f"{out}/recovered"], strict=True, in_parts=True)
    assert collect_sorted_tuples(profile, "avg_tempo") == [(3,)]


def test_invalid_lines_are_located_and_saved_as_raw_bytes(spark, tmp_path, out):
    paths = write_files(tmp_path, "", "\ufeffa\n\ufffd\r\n\n", "")
    Path(paths[0]).write_bytes(
        b"\n".join(["é".encode(), *INVALID_UTF8_SEQUENCES, b"end"])
    )
    assert collect_sorted_tuples(
        validate_files(spark, paths, out).drop("file_name")
    ) == [
        (0, 23, 7, 6, 5, 2, 3),
        (1, 11, 3, 2, 0, None, None),
        (2, 0, 0, 0, 0, None, None),
    ]
    invalid_lines = (
        spark.read.parquet(f"{out}/invalid_lines").orderBy("line_no").collect()
    )
    assert [(row.line_no, row.content) for row in invalid_lines] == list(
        enumerate(INVALID_UTF8_SEQUENCES, 2)
    )
    assert all(row.file_name.endswith(paths[0]) for row in invalid_lines)


@pytest.mark.parametrize(
    ("last_line", "n_read_again"), [(b"fine", 0), (INVALID_UTF8_SEQUENCES[0], 1000)]
)
def test_only_files_with_invalid_lines_are_read_twice(
    spark, tmp_path, out, last_line, n_read_again
):
    paths = write_files(tmp_path, "a,b\n" * 9000, "")
    Path(paths[1]).write_bytes(b"a,b\n" * 999 + last_line)
    with work_done(spark) as metrics:
        validate_files(spark, paths, out).collect()
    assert metrics["rows_read"] == pytest.approx(10000 + n_read_again, abs=50)


def test_validation_handles_boms_empty_files_and_duplicate_paths(
    spark, tmp_path, out, either_plan
):
    paths = write_files(tmp_path, "\ufeff", "\ufeffé\na", "\n\n", "", "")
    Path(paths[4]).write_bytes("\ufeff".encode() + b"\xc3\n\xc3\n")
    gzip_path = tmp_path / "packed.gz"
    gzip_path.write_bytes(gzip.compress(b"a\n\xc3"))
    expected = [
        (3, 1, 1, 0, None, None),
        (7, 2, 1, 0, None, None),
        (2, 2, 0, 0, None, None),
        (0, 0, 0, 0, None, None),
        (7, 2, 2, 2, 1, 0),
    ]
    for path, last_row in (
        (gzip_path, (gzip_path.stat().st_size, 2, 1, 1, 2, 2)),
        (paths[4], expected[4]),
    ):
        report = validate_files(spark, [*paths, str(path)], out).drop("file_name")
        assert collect_sorted_tuples(report) == [
            (i, *row) for i, row in enumerate([*expected, last_row])
        ]


@pytest.mark.parametrize("n_clean", [300, 9000])
def test_skipping_valid_part_files_preserves_invalid_line_positions(
    spark, tmp_path, out, n_clean
):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "part-0").write_bytes(b"abc\n" * n_clean)
    (input_dir / "part-1").write_bytes(b"abc\nab\xc3\n" * 500)
    # With openCostInBytes set to 0, the split size scales with the total input size.
    small_split_conf = {
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "77",
    }
    with session_settings(spark, small_split_conf):
        conf_before = spark.conf.getAll
        validate_files(spark, [str(input_dir)], out, in_parts=True)
        assert spark.conf.getAll == conf_before
    positions = collect_sorted_tuples(
        spark.read.parquet(f"{out}/invalid_lines"), "line_no", "byte_offset"
    )
    assert sorted(positions) == [
        (n_clean + i + 1, 4 * (n_clean + i)) for i in range(1, 1000, 2)
    ]


@pytest.mark.parametrize(
    ("job", "options"),
    [(profile_files, {}), (profile_files, {"all_keys": True}), (shard_files, {})],
)
def test_strict_mode_rejects_invalid_utf8(spark, tmp_path, out, job, options):
    path = tmp_path / "latin1.csv"
    path.write_bytes(f"{csv_line()}\n{csv_line(title='Café')}".encode("latin-1"))
    with pytest.raises(RejectedInput, match="UTF-8"):
        job(spark, [str(path)], out, strict=True, **options)
    assert not Path(out).exists()
