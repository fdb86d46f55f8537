"""Repairs records whose fields were shifted by unquoted commas.

Only the title, artists and album are free text. They split a record into two groups of typed
fields: rank to duration, and release date to time signature. Each group is realigned using the
shift with the fewest type mismatches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chartstats.functions import values
from chartstats.functions.csv import unquote_all
from chartstats.functions.sql import exprs
from chartstats.operators import parsing
from chartstats.operators.aggregation import MEAN_EXPRS
from chartstats.operators.columns import compute_once
from chartstats.operators.joins import join_lookup
from chartstats.operators.records import Records, classify_records
from chartstats.schema import (
    FIELD_POSITIONS,
    FIELD_TYPES,
    MEASURES,
    MERGED_ORDER,
    PROFILE_POSITIONS,
)
from chartstats.sources.sinks import write_table
from chartstats.sources.tables import read_table
from chartstats.workspace import checkpoint, materialize, resolve_output_dir

_FIELD_NAMES = list(FIELD_TYPES)
_ALBUM_POSITION = FIELD_POSITIONS["album"]
_FIELDS_BETWEEN_ARTISTS_AND_ALBUM = _FIELD_NAMES[
    FIELD_POSITIONS["artists"] + 1 : _ALBUM_POSITION
]
_FIELDS_AFTER_ALBUM = _FIELD_NAMES[_ALBUM_POSITION + 1 :]
_MIN_FIELD_COUNT = max(PROFILE_POSITIONS.values()) + 1

# Regex per field type. Strings are omitted because they would match at any position.
_TYPE_PATTERNS = {
    "INT": values.INTEGER,
    "BIGINT": values.INTEGER,
    "DOUBLE": values.NUMBER,
    "DATE": values.DATE,
    "BOOLEAN": values.BOOLEAN,
}
_MAX_TYPE_MISMATCHES_PER_GROUP = 1


def repair_shifted_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair records shifted by unquoted commas and write them to ``repaired``.

    Returns one row per repaired record, with its country, measures and correctly quoted text in
    ``repaired_record``. Types cannot determine whether a comma belongs to the title or the artists,
    so the title is looked up in intact records of the same track (``title_from`` 'track').
    Without a match, it ends at the first comma not followed by a space (``title_from`` 'spacing').
    """
    records = _parse_data_records(
        Records(read_table(spark, data_dir, "export_lines")).read()
    )
    shifted = checkpoint(realign_records(records).filter("second_shift > 0"))
    repaired = _restore_text_fields(shifted, _build_title_lookup(records, shifted))
    return write_table(repaired, f"{resolve_output_dir(spark, output_dir)}/repaired")


def repaired_country_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profile per trimmed country after realigning shifted records.

    ``n_repaired`` counts how many of a country's ``n`` records were realigned. If two stray quotes
    merge over 1000 lines into one record, only its start and end are searched for typed fields.
    """
    outlines = Records(read_table(spark, data_dir, "export_lines")).read_outlines()
    return (
        realign_records(_parse_data_records(outlines))
        .groupBy("country")
        .agg(
            *exprs(
                "count(*) AS n", "count_if(second_shift > 0) AS n_repaired", *MEAN_EXPRS
            )
        )
    )


def realign_records(records: DataFrame) -> DataFrame:
    """Return valid records with the country and measures read from their corrected positions.

    ``first_shift`` and ``second_shift`` count the extra commas before each group of typed fields.
    Both are 0 unless shifting gives a clearly better match to the expected types.
    """
    max_shift = f"size(raw_fields) - {_MIN_FIELD_COUNT}"
    # Check one anchor field per group so that nearly all records skip the shift search.
    is_candidate = f"{max_shift} > 0 AND NOT ({_matches_type_sql('is_explicit')} AND {_matches_type_sql('release_date')})"
    first_match = _best_shift_sql(_FIELDS_BETWEEN_ARTISTS_AND_ALBUM, "0", max_shift)
    second_match = _best_shift_sql(_FIELDS_AFTER_ALBUM, "first.shift", max_shift)
    is_within_tolerance = (
        f"greatest(first.misfits, second.misfits) <= {_MAX_TYPE_MISMATCHES_PER_GROUP}"
    )
    scored = compute_once(
        records, {"first": f"if({is_candidate}, {first_match}, NULL)"}
    )
    aligned = compute_once(
        scored, {"second": f"if(first IS NULL, NULL, {second_match})"}
    ).selectExpr(
        "* EXCEPT (first, second)",
        f"if({is_within_tolerance}, first.shift, 0) AS first_shift",
        f"if({is_within_tolerance}, second.shift, 0) AS second_shift",
    )
    positions = {
        name: f"{position} + {'first_shift' if position < _ALBUM_POSITION else 'second_shift'}"
        for name, position in PROFILE_POSITIONS.items()
    }
    fields = parsing.clean_profile_fields(parsing.project_positions(aligned, positions))
    return fields.filter(parsing.HAS_MEASURES)


def _parse_data_records(records: DataFrame) -> DataFrame:
    data_records = classify_records(records).filter("kind = 'data'")
    parsed = parsing.split_fields(data_records, "record").select(
        *MERGED_ORDER, "raw_fields"
    )
    return parsing.project_positions(parsed, {"track_id": FIELD_POSITIONS["track_id"]})


def _matches_type_sql(name: str, shift: str = "0", or_empty: bool = False) -> str:
    """Build a SQL predicate that type-checks the value at a field's position plus ``shift``."""
    raw_field = f"nvl(get(raw_fields, {FIELD_POSITIONS[name]} + {shift}), '')"
    pattern = _TYPE_PATTERNS[FIELD_TYPES[name]] + ("|" if or_empty else "")
    return values.matches_pattern(raw_field, f'"?+(?:{pattern})"?+')


def _best_shift_sql(field_names: Sequence[str], min_shift: str, max_shift: str) -> str:
    """Build SQL for the shift with the fewest type mismatches; empty fields match any type."""
    typed_fields = [name for name in field_names if FIELD_TYPES[name] in _TYPE_PATTERNS]
    n_mismatches = " + ".join(
        f"int(NOT {_matches_type_sql(name, 'shift', or_empty=True)})"
        for name in typed_fields
    )
    score_lambda = f"shift -> struct({n_mismatches} AS misfits, shift AS shift)"
    return f"array_min(transform(sequence({min_shift}, {max_shift}), {score_lambda}))"


def _build_title_lookup(records: DataFrame, shifted: DataFrame) -> DataFrame:
    """Return each shifted track's most frequent title among records with an unshifted rank."""
    intact = parsing.project_positions(
        records.filter(_matches_type_sql("daily_rank")),
        {"title": FIELD_POSITIONS["title"]},
    )
    return (
        intact.groupBy("track_id", "title")
        .count()
        .join(shifted.select("track_id").distinct(), "track_id", "semi")
        .groupBy("track_id")
        .agg(*exprs("max(struct(count, title)).title AS known_title"))
    )


def _restore_text_fields(shifted: DataFrame, titles: DataFrame) -> DataFrame:
    """Reconstruct the title, artists and album, and serialize each record back to CSV."""

    def join_tokens(start: str, n_tokens: str) -> str:
        return f"array_join(slice(pieces, {start} + 1, {n_tokens}), ',')"

    def find_title_length(condition: str) -> str:
        return f"get(filter(sequence(1, first_shift + 1), n -> {condition}), 0)"

    def quote_field(text: str) -> str:
        return f"""concat('"', replace({text}, '"', '""'), '"')"""

    length_by_track = find_title_length(f"{join_tokens('1', 'n')} = known_title")
    length_by_spacing = find_title_length("NOT startswith(raw_fields[n + 1], ' ')")
    fields = f"""concat(
        array(raw_fields[0], {quote_field('title')}, {quote_field('artists')}),
        slice(raw_fields, {FIELD_POSITIONS['daily_rank'] + 1} + first_shift, {len(_FIELDS_BETWEEN_ARTISTS_AND_ALBUM)}),
        array({quote_field('album')}),
        slice(raw_fields, {_ALBUM_POSITION + 2} + second_shift, size(raw_fields)))"""
    return (
        join_lookup(shifted, materialize(titles), ["track_id"], "left")
        .selectExpr("*", f"{unquote_all('raw_fields')} AS pieces")
        .selectExpr("*", f"{length_by_track} AS known_length")
        .selectExpr(
            "*", f"coalesce(known_length, {length_by_spacing}, 1) AS title_length"
        )
        .selectExpr(
            "*",
            f"{join_tokens('1', 'title_length')} AS title",
            f"{join_tokens('1 + title_length', 'first_shift + 2 - title_length')} AS artists",
            f"{join_tokens(f'{_ALBUM_POSITION} + first_shift', 'second_shift - first_shift + 1')} AS album",
        )
        .selectExpr(
            *MERGED_ORDER,
            "second_shift AS n_stray_commas",
            "track_id",
            "title",
            "artists",
            "album",
            "if(known_length IS NULL, 'spacing', 'track') AS title_from",
            "country",
            *MEASURES,
            f"array_join({fields}, ',') AS repaired_record",
        )
    )
