"""Test the repair of CSV records with fields shifted by missing quotes. All songs are synthetic."""

from chartstats.plans.exports.repair import (
    repair_shifted_records,
    repaired_country_profile,
)
from chartstats.plans.shared_sql import LINES_CTE
from tests import plain_csv
from tests.helpers import (
    HEADER,
    csv_line,
    run_duckdb,
    export_lines,
    collect_sorted_tuples,
    write_tables,
)


def test_known_titles_resolve_title_artist_boundary(spark, tmp_path, either_plan):
    lines = [
        csv_line(track_id="known", title='"Yes, No"'),
        csv_line(
            track_id="known", title="Yes, No", artists="A, B", album="One, Two", tempo=7
        ),
        csv_line(track_id="new", title="Up, Down", artists="C, D", country="")
        + ",checked",
        csv_line(
            track_id="tight",
            artists="E,F",
            popularity="?",
            release_date="",
            country=" BR",
        ),
        csv_line(track_id="album", title='"two\nlines"', album="1,2,3"),
    ]
    data_dir = write_tables(
        tmp_path, export_lines=export_lines({1: "\n".join(lines).split("\n")})
    )
    columns = [
        "track_id",
        "n_stray_commas",
        "title",
        "artists",
        "album",
        "country",
        "tempo",
    ]
    assert collect_sorted_tuples(repair_shifted_records(spark, data_dir), *columns) == [
        ("album", 2, "two\nlines", "Band", "1,2,3", "IE", 1),
        ("known", 3, "Yes, No", "A, B", "One, Two", "IE", 7),
        ("new", 2, "Up, Down", "C, D", "Album", "", 1),
        ("tight", 1, "Song", "E,F", "Album", "BR", 1),
    ]


def test_repair_skips_unshifted_records(spark, tmp_path):
    lines = [
        f"{HEADER},note",
        csv_line() + ",1,2,3",
        csv_line(release_date="soon") + ",",
        csv_line(tempo="fast", release_date="") + ",4",
        csv_line(artists="A, B", tempo="fast"),
        csv_line(artists="A, B")[:-12],
        "," * 40,
        "",
        '"cut',
    ]
    data_dir = write_tables(tmp_path, export_lines=export_lines({1: lines}))
    assert repair_shifted_records(spark, data_dir).isEmpty()
    profile_df = repaired_country_profile(spark, data_dir)
    assert collect_sorted_tuples(profile_df, "country", "n", "n_repaired") == [
        ("IE", 2, 0)
    ]


def test_repair_restores_sample_records_with_quotes_removed(
    spark, sample_dir, tmp_path
):
    originals = run_duckdb(
        sample_dir,
        f"""WITH {LINES_CTE} SELECT DISTINCT fields FROM good
        WHERE contains(fields[2] || fields[3] || fields[12], ',') AND NOT contains(line, '""')
          AND NOT contains(line, '\\"') AND regexp_full_match(fields[13], '[0-9-]{{10}}')
          AND NOT contains(array_to_string(fields[4:11] || fields[13:], ''), ',')""",
    )["fields"].to_pylist()
    lines = export_lines({1: [",".join(fields) for fields in originals]}, step=1)
    data_dir = write_tables(tmp_path, export_lines=lines)

    repaired_rows = sorted(repair_shifted_records(spark, data_dir).collect())
    assert len(repaired_rows) >= 0.999 * len(originals) > 1000
    fields_by_offset = {
        row.byte_offset: plain_csv.fields(row.repaired_record) for row in repaired_rows
    }
    assert all(fields[3:] == originals[i][3:] for i, fields in fields_by_offset.items())
    assert sum(
        fields == originals[i] for i, fields in fields_by_offset.items()
    ) >= 0.98 * len(originals)

    profile_rows = repaired_country_profile(spark, data_dir).collect()
    assert sum(row.n_repaired for row in profile_rows) == len(repaired_rows)
