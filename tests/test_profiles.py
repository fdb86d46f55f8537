"""Test the record and line country profiles end to end, using synthetic songs with exact means."""

import re
from pathlib import Path

import pytest

from chartstats.errors import RejectedInput
from chartstats.operators import records
from chartstats.plans.exports import steps, steps_sql
from chartstats.plans.exports.profiles import (
    assess_records,
    profile_files,
    report_line_profile,
    report_record_profile,
)
from chartstats.schema import MEASURES
from chartstats.workspace import get_shared_dir
from tests.helpers import (
    HEADER,
    csv_line,
    run_duckdb,
    make_lines_df,
    read_text_lines,
    collect_sorted_tuples,
    write_files,
)

SONGS = [
    ("US", 180000, 0.25, -8, 0.0625, 90),
    ("IE", 200000, 0.5, -6, 0.125, 120),
    ("BR", 150000, 1, -3.5, 0.5, 140),
    ("IE", 100000, 0.75, -4, 0.25, 100),
    ("BR", 150000, 1, -3.5, 0.5, 140),
    ("BR", 300000, 0.25, -5, 0.125, 110),
]
BR, IE, US = REPORT = [
    "Country: BR. duration: 200000.0. Energy: 0.75. Loudness: -4.0. "
    "Speechiness: 0.375. Tempo: 130.0",
    "Country: IE. duration: 150000.0. Energy: 0.625. Loudness: -5.0. "
    "Speechiness: 0.1875. Tempo: 110.0",
    "Country: US. duration: 180000.0. Energy: 0.25. Loudness: -8.0. "
    "Speechiness: 0.0625. Tempo: 90.0",
]
EXPECT_FAILURE = None


def make_song_lines(**first_row_overrides):
    rows = [dict(zip(("country", *MEASURES), song)) for song in SONGS]
    rows[0].update(first_row_overrides)
    return "\n".join([HEADER, *(csv_line(**row) for row in rows)]).split("\n")


# Strict-mode cases: (input lines, expected record profile report, expected line profile report).
CASES = {
    "doubled quotes": (make_song_lines(title='"a ""x"", b"'), REPORT, REPORT),
    "backslashes": (make_song_lines(title=r'"a \"x\", b"'), REPORT, REPORT),
    "quoted line break": (make_song_lines(title='"a\nb"'), REPORT, EXPECT_FAILURE),
    "extra field and CRLF": (
        [f"{line},x\r" for line in make_song_lines()],
        REPORT,
        REPORT,
    ),
    "quote in a number": (make_song_lines(tempo='"""90"""'), EXPECT_FAILURE, REPORT),
    "empty measure": (make_song_lines(tempo=""), EXPECT_FAILURE, EXPECT_FAILURE),
    "NaN": (make_song_lines(tempo="NaN"), *[[BR, IE, US.replace("90.0", "NaN")]] * 2),
    "large mean": (
        make_song_lines(tempo="1e7"),
        *[[BR, IE, US.replace("90.0", "1.0E7")]] * 2,
    ),
    "short row": (
        [*make_song_lines(), csv_line().rsplit(",", 5)[0]],
        EXPECT_FAILURE,
        EXPECT_FAILURE,
    ),
    "bad worldwide row": (
        [*make_song_lines(), csv_line(country="", tempo="abc")],
        REPORT,
        EXPECT_FAILURE,
    ),
    "repeated header": ([*make_song_lines(), f" {HEADER}\t"], REPORT, REPORT),
    "upper-case header": ([*make_song_lines(), HEADER.upper()], REPORT, EXPECT_FAILURE),
    "blank line": (
        [*make_song_lines()[:3], "", *make_song_lines()[3:]],
        REPORT,
        EXPECT_FAILURE,
    ),
    "unclosed quote": ([*make_song_lines(), 'x,"cut'], EXPECT_FAILURE, EXPECT_FAILURE),
    "no header": (make_song_lines()[1:], REPORT, [BR, IE]),
    "header only": ([HEADER], [], []),
}


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("by_line", [False, True], ids=["records", "lines"])
def test_report_in_strict_mode(spark, tmp_path, case, by_line):
    lines = CASES[case][0]
    expected = CASES[case][1 + by_line]
    report = report_line_profile if by_line else report_record_profile
    if expected is EXPECT_FAILURE:
        with pytest.raises(RejectedInput):
            report(make_lines_df(spark, {1: lines}), str(tmp_path), strict=True)
        assert not list(tmp_path.iterdir())
    else:
        report(make_lines_df(spark, {1: lines}), str(tmp_path), strict=True)
        report_lines = read_text_lines(tmp_path / "report")
        assert (sorted(report_lines) if by_line else report_lines) == expected


def test_record_and_line_profiles_normalize_keys_differently(spark, out, either_plan):
    keys = ["IE", " IE ", "ie", "", " ", "COUNTRY"]
    rows = [csv_line(country=key, duration=100 + 200 * i) for i, key in enumerate(keys)]
    lines_df = make_lines_df(spark, {1: [HEADER, *rows, HEADER]})

    record_profile = report_record_profile(lines_df, out).collect()
    assert [row[:2] for row in record_profile] == [
        (" ", 900),
        (" IE ", 300),
        ("IE", 100),
        ("ie", 500),
    ]
    assert read_text_lines(f"{out}/report") == [row.line for row in record_profile]

    line_profile = dict(
        collect_sorted_tuples(
            report_line_profile(lines_df, out), "country", "avg_duration"
        )
    )
    assert line_profile == {"IE": 200, "ie": 500, "": 800, "COUNTRY": 1100}


def test_rejected_records_are_quarantined_with_source_location(spark, tmp_path, out):
    invalid_line = csv_line(energy="high", tempo="")
    paths = write_files(
        tmp_path, "\n".join(make_song_lines()), f'{HEADER}\n{invalid_line}\n"cut\noff'
    )
    profile_files(spark, paths, out)
    assert read_text_lines(f"{out}/report") == REPORT
    unclosed_offset = len(HEADER) + len(invalid_line) + 2
    assert collect_sorted_tuples(spark.read.parquet(f"{out}/quarantine")) == [
        (1, len(HEADER) + 1, 1, "not_numeric", 14, len(HEADER) + 1, invalid_line),
        (1, unclosed_offset, 2, "unbalanced", None, unclosed_offset, '"cut'),
        (1, unclosed_offset, 2, "unbalanced", None, unclosed_offset + 5, "off"),
    ]

    with pytest.raises(
        RejectedInput, match=f"File 1, byte {len(HEADER) + 1}: not_numeric"
    ):
        profile_files(spark, paths, out, strict=True)
    assert read_text_lines(f"{out}/report") == REPORT


def test_every_line_of_an_unclosed_record_is_quarantined(spark, out, either_plan):
    unclosed_lines = [
        csv_line(title='12" mix'),
        "",
        *(csv_line(plays=i) for i in range(999)),
    ]
    report_record_profile(
        make_lines_df(spark, {1: [*make_song_lines(), *unclosed_lines]}), out
    )
    assert read_text_lines(f"{out}/report") == REPORT
    quarantine_rows = (
        spark.read.parquet(f"{out}/quarantine").orderBy("line_offset").collect()
    )
    assert [row.line for row in quarantine_rows] == unclosed_lines
    assert {row[:3] for row in quarantine_rows} == {
        (1, quarantine_rows[0].line_offset, 1001)
    }


def test_outlines_shorten_long_records_without_changing_validation(spark, monkeypatch):
    stray_quote_line = csv_line(title='12" mix')
    n_repeats = 40
    files = [
        [stray_quote_line, *[csv_line()] * n_repeats, stray_quote_line],
        [
            stray_quote_line,
            *[csv_line(title='"a, b"'), csv_line(), csv_line(), csv_line()] * 99,
            stray_quote_line,
        ],
        csv_line(title='"' + "verse\n" * n_repeats + '"', tempo=7).split("\n"),
        csv_line(tempo='"' + " \n" * n_repeats + "8" + "\n" * n_repeats + '"').split(
            "\n"
        ),
        csv_line(tempo='"' + "\n" * n_repeats + '""\n9\n"').split("\n"),
        csv_line(tempo='"' + "\n" * n_repeats + '1\n\n2\n"').split("\n"),
        csv_line(country='"' + "".join(f"{i}\n" for i in range(n_repeats)) + '"').split(
            "\n"
        ),
    ]
    padded_files = ([first, *[""] * 20, *rest] for first, *rest in files)
    lines_df = make_lines_df(spark, dict(enumerate(padded_files)))
    columns = [
        "file_id",
        "n_lines",
        "reason",
        "bad_field",
        "nvl2(reason, '', country)",
        *MEASURES,
    ]
    expected = collect_sorted_tuples(assess_records(lines_df).selectExpr(*columns))
    assert [row[-1] for row in expected if not row[2]] == [1, 7, 8, 1]

    monkeypatch.setattr(records, "_OUTLINE_LINES", 25)
    assert (
        collect_sorted_tuples(assess_records(lines_df).selectExpr(*columns)) == expected
    )
    for row in records.Records(lines_df).read_outlines().collect():
        assert row.record.count("\n") < row.n_lines / 2


def test_line_profile_does_not_materialize_input_files(spark, tmp_path, out):
    invalid_line = csv_line(energy="high")
    text = "\ufeff" + "\n".join([*make_song_lines(), HEADER, ""])
    shared_dir = Path(get_shared_dir(spark))
    paths_before = set(shared_dir.iterdir())
    profile_files(spark, write_files(tmp_path, text + invalid_line), out, all_keys=True)
    assert set(shared_dir.iterdir()) == paths_before
    assert sorted(read_text_lines(f"{out}/report")) == REPORT
    quarantine_df = spark.read.parquet(f"{out}/quarantine")
    assert collect_sorted_tuples(quarantine_df) == [
        (0, len(text.encode()), "not_numeric", 14, invalid_line)
    ]


def test_header_is_read_from_first_nonempty_file(spark, tmp_path, out):
    paths = write_files(tmp_path, "", HEADER, "\n".join(make_song_lines()[1:] * 50))
    profile_files(spark, paths, out, all_keys=True, strict=True)
    assert sorted(read_text_lines(f"{out}/report")) == REPORT

    assert profile_files(spark, paths[:1], out, all_keys=True).isEmpty()
    assert read_text_lines(f"{out}/report") == []


@pytest.mark.parametrize("report", [report_record_profile, report_line_profile])
def test_custom_column_positions(spark, out, report):
    positions = {name: i for i, name in enumerate([*reversed(MEASURES), "country"])}
    lines_df = make_lines_df(
        spark, {1: [",".join(positions), "5,4,3,2,1,IE", "5,4,3,2,1"]}
    )
    assert collect_sorted_tuples(
        report(lines_df, out, positions=positions).drop("line")
    ) == [("IE", 1, 2, 3, 4, 5)]


def test_written_report_parses_to_expected_means(spark, odd_dir, out):
    report_df = steps.write_report(spark, odd_dir, out)
    report_lines = read_text_lines(f"{out}/report")
    assert sorted(row.line for row in report_df.collect()) == sorted(report_lines)

    expected = run_duckdb(odd_dir, steps_sql.SORT_BY_KEY_SQL).to_pylist()
    for line, row in zip(report_lines, expected, strict=True):
        country, *means = re.split(r"\. \w+: ", line.removeprefix("Country: "))
        assert [country, *map(float, means)] == pytest.approx(
            list(row.values()), nan_ok=True
        )
