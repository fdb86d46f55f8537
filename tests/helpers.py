"""Helpers for building small input tables and comparing results."""

import math
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from chartstats.plans.shared_sql import ENTRIES_CTE
from chartstats.schema import FIELD_TYPES, TABLE_SCHEMAS
from chartstats.workspace import SMALL_TABLE_SETTING

HEADER = ",".join(FIELD_TYPES)

LARGE_DATA_SETTINGS = {
    SMALL_TABLE_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

# Default values for a synthetic chart entry.
_DEFAULT_ENTRY = {
    "track_id": "t1",
    "title": "Song",
    "artists": "Band",
    "daily_rank": 1,
    "chart_code": "top",
    "plays": 100,
    "country": "IE",
    "chart_date": date(2024, 1, 1),
    "popularity": 50,
    "is_explicit": False,
    "duration": 1.0,
    "album": "Album",
    "release_date": date(2023, 1, 1),
    "danceability": 0.5,
    "energy": 1.0,
    "pitch_class": 3,
    "loudness": 1.0,
    "is_major": True,
    "speechiness": 1.0,
    "acousticness": 0.25,
    "instrumentalness": 0.0,
    "liveness": 0.125,
    "valence": 0.75,
    "tempo": 1.0,
    "time_signature": 4,
}


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def csv_line(**overrides):
    """Build a CSV export line, writing overrides verbatim without quoting or escaping."""
    return ",".join(str(value) for value in {**_DEFAULT_ENTRY, **overrides}.values())


def make_entry(entry_id, **overrides):
    return {
        "entry_id": entry_id,
        **_DEFAULT_ENTRY,
        "loaded_at": utc(2024, 1, 2),
        **overrides,
    }


def export_lines(files, step=None):
    """Build export_lines rows from {file_id: lines}; ``step`` sets a fixed offset increment."""
    rows = []
    for file_id, lines in files.items():
        offset = 0
        for line in lines:
            rows.append((file_id, offset, line))
            offset += step or len(line.encode()) + 1
    return rows


def make_arrow_table(schema, rows):
    columns = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_lines_df(spark, files, step=None):
    rows = export_lines(files, step)
    return spark.createDataFrame(make_arrow_table(TABLE_SCHEMAS["export_lines"], rows))


def write_tables(data_dir, **tables):
    """Write each input table as a Parquet directory; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        append_to_table(data_dir, name, tables.get(name, []))
    return str(data_dir)


def append_to_table(data_dir, name, rows):
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(TABLE_SCHEMAS[name], rows), part_path)


def write_files(directory, *texts):
    paths = [
        Path(directory) / f"export {len(texts) - i}.csv" for i in range(len(texts))
    ]
    for path, text in zip(paths, texts):
        path.write_bytes(text.encode())
    return [str(path) for path in paths]


def read_text_lines(directory):
    """Return the lines of a text dataset, reading its part files in path order."""
    content = b"".join(
        path.read_bytes() for path in sorted(Path(directory).rglob("part-*"))
    )
    return content.decode().split("\n")[:-1]


def read_written_shards(directory):
    shards = Path(directory).glob("shard=*")
    return {
        int(shard.name.removeprefix("shard=")): read_text_lines(shard)
        for shard in shards
    }


def run_duckdb(data_dir, sql):
    """Run DuckDB SQL over the input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            table_path = Path(data_dir) / f"{name}.parquet"
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        return pa.table(connection.sql(sql))


def query_archive(data_dir, sql):
    """Query the archive's shared CTEs, such as ``used``, and return a pandas DataFrame."""
    return run_duckdb(data_dir, f"WITH {ENTRIES_CTE} {sql}").to_pandas()


def collect_sorted_tuples(df, *columns):
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=repr)


def assert_same_rows(df, expected):
    """Assert that ``df`` matches an Arrow table, ignoring row order and float summation error."""
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def work_done(spark):
    """Collect ``rows_read`` (from files) and ``rows_shuffled`` for Spark jobs run in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage.inputRecords(), rows_shuffled=stage.shuffleWriteRecords()
        )


def _sorted_rows(table):
    def normalize_timezone(value):
        return value.astimezone(timezone.utc) if isinstance(value, datetime) else value

    key_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    rows = [tuple(map(normalize_timezone, row.values())) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: repr([row[i] for i in key_indices]))


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b and type(a) is type(b)
