"""The layout of a chart export and the schemas of the stored tables."""

from collections.abc import Iterable

# Export record fields in positional order, mapped to their types after loading.
FIELD_TYPES = {
    "track_id": "STRING",
    "title": "STRING",
    "artists": "STRING",
    "daily_rank": "INT",
    "chart_code": "STRING",
    "plays": "BIGINT",
    "country": "STRING",
    "chart_date": "DATE",
    "popularity": "INT",
    "is_explicit": "BOOLEAN",
    "duration": "DOUBLE",
    "album": "STRING",
    "release_date": "DATE",
    "danceability": "DOUBLE",
    "energy": "DOUBLE",
    "pitch_class": "INT",
    "loudness": "DOUBLE",
    "is_major": "BOOLEAN",
    "speechiness": "DOUBLE",
    "acousticness": "DOUBLE",
    "instrumentalness": "DOUBLE",
    "liveness": "DOUBLE",
    "valence": "DOUBLE",
    "tempo": "DOUBLE",
    "time_signature": "INT",
}
FIELD_POSITIONS = {name: position for position, name in enumerate(FIELD_TYPES)}

# The audio features that make up a profile, in report order.
MEASURES = ("duration", "energy", "loudness", "speechiness", "tempo")
PROFILE_POSITIONS = {name: FIELD_POSITIONS[name] for name in ("country", *MEASURES)}

# Composite key identifying one rank in one chart on one day.
SLOT_KEY = ("chart_code", "chart_date", "daily_rank")

# Sorting lines by these columns is equivalent to concatenating the export files in order.
MERGED_ORDER = ("file_id", "byte_offset")


def field_schema(field_names: Iterable[str]) -> str:
    """Return the DDL schema string for the given export fields."""
    return ", ".join(f"{name} {FIELD_TYPES[name]}" for name in field_names)


TABLE_SCHEMAS = {
    "export_lines": "file_id BIGINT, byte_offset BIGINT, line STRING",
    "export_files": "file_id BIGINT, file_name STRING, feed STRING, arrived_at TIMESTAMP",
    "upload_texts": "upload_id BIGINT, body STRING",
    "chart_entries": f"entry_id BIGINT, {field_schema(FIELD_TYPES)}, loaded_at TIMESTAMP",
    "markets": "country STRING, market_name STRING, world_region STRING",
}
