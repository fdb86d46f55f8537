"""Read text files into the schema of the ``export_lines`` table.

LF is the only line separator, so the CR in CRLF files is preserved, as are invalid UTF-8 bytes.
Spark's reader strips a leading byte order mark (BOM). It is detected as three bytes not accounted
for by any line, and restored. Compressed files are decompressed, and their BOM is not restored.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from functools import reduce
from itertools import groupby
from urllib.parse import unquote

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf, regexp_replace, xxhash64

from chartstats.functions.sql import exprs
from chartstats.operators.columns import compute_once
from chartstats.operators.ordering import running_totals
from chartstats.operators.records import read_csv_records
from chartstats.sources.filesystem import escape_glob
from chartstats.sources.sinks import commit_pending_overwrite
from chartstats.workspace import Materialized, create_local_df, materialize

# Line position columns produced by ``TextFiles.scan`` and required by ``TextFiles.locate``.
SCAN_COLUMNS = (
    "path",
    "mention",
    "file_size",
    "split",
    "split_size",
    "scan_id",
    "bytes",
)

_SPLIT_KEY = ["path", "mention", "file_size", "split", "split_size"]
_UTF8_BOM = "string(X'EFBBBF')"
_COMPRESSED_SUFFIX_PATTERN = r"\.(?i:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"

# Spark may report the same file as "file:/a" or "file:///a".
_SCHEME_SLASHES = ":/+"

_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 4

_SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"
_MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"


class TextFiles:
    """An ordered collection of text files, each with a zero-based ``file_id``.

    With ``ids_from_paths``, the id is a hash of the path instead, so it is stable across runs, and
    duplicate paths are read once. With ``in_parts``, consecutive files in the same directory are
    treated as parts of one logical file, matching the layout of this library's writers.
    ``opened`` is a text DataFrame over exactly these files, if Spark has already listed them.
    """

    def __init__(
        self,
        spark: SparkSession,
        uris: Sequence[str],
        ids_from_paths: bool = False,
        in_parts: bool = False,
        opened: DataFrame | None = None,
    ) -> None:
        keys = [re.sub(_SCHEME_SLASHES, ":/", uri) for uri in uris]
        self._spark = spark
        self._opened = {} if opened is None else {tuple(uris): opened}
        self._uris = dict(zip(keys, uris))
        self._mentions = Counter()
        self._marks = None
        self._is_narrowed = False
        parts = enumerate(self._uris if ids_from_paths else keys)
        files = groupby(
            parts, lambda part: (0, part[1].rpartition("/")[0]) if in_parts else part
        )
        listing_rows = []
        for file_index, ((_, name), file_parts) in enumerate(files):
            for part_no, key in file_parts:
                file_id = _hash_path(name) if ids_from_paths else file_index
                listing_rows.append(
                    (key, self._mentions[key], part_no, file_id, unquote(name))
                )
                self._mentions[key] += 1
        schema = (
            "key STRING, mention INT, part_no INT, file_id BIGINT, file_name STRING"
        )
        self._listing = create_local_df(spark, listing_rows, schema)

    @classmethod
    def at(
        cls, spark: SparkSession, paths: Sequence[str], **options: bool
    ) -> "TextFiles":
        """Open the files matched by ``list_files``. A single directory or glob is listed once."""
        uris, text_df = _resolve_paths(spark, paths)
        return cls(spark, uris, opened=text_df, **options)

    def names(self) -> DataFrame:
        """Return the ``file_id`` and ``file_name`` of every file, including empty ones."""
        return self._listing.select("file_id", "file_name").distinct()

    def first_line(self) -> str | None:
        """Return the first line of the first non-empty file, as read by ``scan``."""
        for uri in self._uris.values():
            if first_row := self._scan([uri], 0).where("split = 0").first():
                return first_row.line
        return None

    def scan(self) -> DataFrame:
        """Read each ``line`` with ``SCAN_COLUMNS`` in one pass, once per occurrence of its file."""
        scans = []
        for occurrence in range(max(self._mentions.values(), default=1)):
            uris = [
                uri
                for key, uri in self._uris.items()
                if self._mentions[key] > occurrence
            ]
            scans.append(self._scan(uris, occurrence))
        return reduce(DataFrame.union, scans)

    def splits(self, also: Sequence[str] = ()) -> Materialized:
        """Compute file_id, file_size, n_lines and has_mark per non-empty ``split`` in one pass.

        ``also`` lists extra aggregates over the rows of ``scan``, whose lines exclude the BOM.
        """
        splits = self._measure(self.scan(), also)
        if splits.totals.n_files < self._mentions.total() and (
            bom_only_df := self._lone_marks()
        ):
            self._marks = bom_only_df
            splits = self._measure(self._scan_with_marks(), also)
        return splits

    def lines(self, splits: Materialized | None = None) -> DataFrame:
        """Return the exact lines with the columns added by ``locate``, without materializing them.

        Pass the result of ``splits`` to skip the pass that computes split statistics.
        """
        splits = splits or self.splits()
        return _add_line_positions(self._scan_with_marks(), splits, self._is_narrowed)

    @contextmanager
    def narrowed(self, splits: Materialized, predicate: str) -> Iterator["TextFiles"]:
        """Prune files with no split matching ``predicate`` from a second pass run in the block.

        The remaining files keep their ids and splits. Nothing is pruned if a file is listed twice,
        because each occurrence has a separate scan with its own split size.
        """
        if self._mentions.total() > len(self._uris):
            yield self
            return
        matching_rows = splits.rows.where(predicate).select("path").distinct().collect()
        keys = {re.sub(_SCHEME_SLASHES, ":/", row.path) for row in matching_rows}
        pruned = copy(self)
        pruned._uris = {key: uri for key, uri in self._uris.items() if key in keys}
        pruned._is_narrowed = True
        with _override_split_size(self._spark, splits.totals.cut_size):
            yield pruned

    def locate(self, scan_df: DataFrame) -> DataFrame:
        """Add file_id, one-based ``line_no`` and ``byte_offset``, and restore BOMs in ``line``.

        ``scan_df`` must contain every row of ``scan`` in read order. The first pass computes split
        statistics, and the second derives positions from each split's start. Byte offsets require
        a cumulative sum in Python; ``rough_offset`` gives the same ordering without that cost.
        """
        return _add_line_positions(scan_df, self._measure(scan_df))

    def _scan(self, uris: Sequence[str], occurrence: int) -> DataFrame:
        if (key := tuple(uris)) not in self._opened:
            self._opened[key] = _open_text(self._spark, to_literal_paths(uris))
        return self._opened[key].selectExpr(
            "_metadata.file_path AS path",
            f"{occurrence} AS mention",
            "_metadata.file_size",
            "_metadata.file_block_start AS split",
            "_metadata.file_block_length AS split_size",
            "monotonically_increasing_id() AS scan_id",
            "octet_length(value) + 1L AS bytes",
            "value AS line",
        )

    def _scan_with_marks(self) -> DataFrame:
        return self.scan().unionByName(self._marks) if self._marks else self.scan()

    def _lone_marks(self) -> DataFrame | None:
        """Return an empty line for each BOM-only file, since Spark reads no rows from them."""
        files_df = _open_binary(self._spark, to_literal_paths(self._uris.values()))
        bom_only_df = files_df.where("length = 3 AND content = X'EFBBBF'")
        paths_df = bom_only_df.selectExpr("_metadata.file_path AS path")
        bom_files = materialize(_join_file_listing(paths_df, self._listing, ["key"]))
        position_exprs = "3L", "0L", "3L", "0L", "1L"
        lines_df = bom_files.rows.selectExpr(
            "path", "mention", *position_exprs, "''"
        ).toDF(*SCAN_COLUMNS, "line")
        return lines_df if bom_files.n_rows else None

    def _measure(self, scan_df: DataFrame, also: Sequence[str] = ()) -> Materialized:
        splits_df = scan_df.groupBy(*_SPLIT_KEY).agg(
            *exprs(
                "sum(bytes) AS n_read",
                "count(*) AS n_lines",
                "min(scan_id) AS first_id",
                *also,
            )
        )
        # Assuming an LF after every line overcounts by at most one byte.
        unread_bytes = "file_size - sum(n_read) OVER (PARTITION BY path, mention)"
        has_bom = f"split = 0 AND {unread_bytes} >= 2 AND NOT path RLIKE r'{_COMPRESSED_SUFFIX_PATTERN}' AS has_mark"
        return materialize(
            _join_file_listing(splits_df, self._listing, ["key", "mention"])
            .selectExpr("*", has_bom)
            .selectExpr("* EXCEPT (n_read)", "n_read + if(has_mark, 3, 0) AS n_bytes"),
            "count_if(split = 0) AS n_files",
            "max(if(split_size < file_size, split_size, NULL)) AS cut_size",
        )


def list_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """List the files matching ``paths`` in the given order. Raise if a path matches nothing.

    Files within a directory or glob are sorted by name in natural sort order.
    """
    return _resolve_paths(spark, paths)[0]


def to_literal_paths(uris: Sequence[str]) -> list[str]:
    """Convert URIs from ``list_files`` to glob-escaped paths that match only those files."""
    return [escape_glob(unquote(uri)) for uri in uris]


def scan_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text files into an unordered ``line`` column, once per occurrence of each file."""
    return TextFiles.at(spark, paths).lines().select("line")


def scan_ordered_lines(
    spark: SparkSession, paths: Sequence[str], **options: bool
) -> DataFrame:
    """Read text files as ``file_id``, ``byte_offset`` and ``line``; see ``TextFiles``.

    All inputs are fully read before this returns, so a missing or unreadable file fails the job
    before any output is overwritten.
    """
    return (
        TextFiles.at(spark, paths, **options)
        .lines()
        .select("file_id", "byte_offset", "line")
    )


def scan_csv(spark: SparkSession, paths: Sequence[str], **options: bool) -> DataFrame:
    """Read CSV records, including headers, using ``records.read_csv_records``."""
    return read_csv_records(
        scan_lines_with_sort_keys(TextFiles.at(spark, paths, **options))
    )


def scan_lines_with_sort_keys(files: TextFiles) -> DataFrame:
    """Like ``scan_ordered_lines``, but offsets are approximate and only valid as sort keys."""
    return files.lines().selectExpr("file_id", "rough_offset AS byte_offset", "line")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``sinks.write_report`` into a ``line`` column."""
    return _open_part_files(spark, path).lines().select("line")


def read_shards(spark: SparkSession, path: str, exactly: bool = True) -> DataFrame:
    """Read the output of ``sinks.write_shards`` as ``line``, ``shard`` and ``line_no``.

    ``exactly=False`` reads in a single pass, but drops BOMs and omits line numbers.
    """
    shard_expr = r"int(regexp_extract(path, r'.*/shard=([0-9]+)/')) AS shard"
    if exactly:
        return (
            _open_part_files(spark, path)
            .lines()
            .selectExpr("line", shard_expr, "line_no")
        )
    return _open_part_files(spark, path).scan().selectExpr("line", shard_expr)


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the order, names, sizes and modification times of the input files."""
    files = list_files(spark, paths)
    files_df = _open_binary(spark, to_literal_paths(files))
    summary = files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return hashlib.sha256(repr((files, summary[0])).encode()).hexdigest()


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Limit file listing to a few tasks per core, unless the session already sets a limit.

    By default Spark launches one task per path, which costs far more than the listing itself.
    """
    if spark.conf.get(_LISTING_TASKS_SETTING, None) is not None:
        yield
        return
    n_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    spark.conf.set(_LISTING_TASKS_SETTING, n_tasks)
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_TASKS_SETTING)


@contextmanager
def _override_split_size(spark: SparkSession, size: int | None) -> Iterator[None]:
    """Pin the input split size to ``size`` bytes, or to the session maximum if not given.

    Otherwise Spark reduces the split size for smaller inputs.
    """
    original_conf = {
        key: spark.conf.get(key, None)
        for key in (_SPLIT_SIZE_SETTING, _MIN_SPLITS_SETTING)
    }
    spark.conf.set(_MIN_SPLITS_SETTING, 1)
    if size:
        spark.conf.set(_SPLIT_SIZE_SETTING, size)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _open_text(spark: SparkSession, paths: list[str]) -> DataFrame:
    with _limit_listing_parallelism(spark):
        return spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)


def _open_binary(spark: SparkSession, paths: list[str]) -> DataFrame:
    with _limit_listing_parallelism(spark):
        return spark.read.format("binaryFile").load(paths)


def _resolve_paths(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[list[str], DataFrame | None]:
    """Return the matching file URIs, plus their text DataFrame if only one path was given."""
    if isinstance(paths, str) or not paths:
        raise ValueError("Give a list of at least one input path")
    files = []
    for path in paths:
        uris, text_df = _resolve_path(spark, str(path))
        if not uris:
            raise FileNotFoundError(f"No readable file at {path}")
        files += uris
    return files, text_df if len(paths) == 1 else None


def _resolve_path(spark: SparkSession, path: str) -> tuple[list[str], DataFrame | None]:
    def natural_sort_key(uri: str) -> list[str | int]:
        return [
            int(part) if i % 2 else part
            for i, part in enumerate(re.split("([0-9]+)", uri))
        ]

    try:
        text_df = _open_text(spark, [path])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return [], None
    return sorted(text_df.inputFiles(), key=natural_sort_key), text_df


def _open_part_files(spark: SparkSession, path: str) -> TextFiles:
    if not commit_pending_overwrite(spark, path):
        raise FileNotFoundError(f"Nothing has been written to {path}")
    uris, text_df = _resolve_path(spark, escape_glob(path))
    return TextFiles(spark, uris, in_parts=True, opened=text_df)


def _join_file_listing(
    df: DataFrame, listing_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    keyed_df = df.withColumn("key", regexp_replace("path", _SCHEME_SLASHES, ":/"))
    return keyed_df.join(listing_df.drop("file_name"), list(join_keys)).drop("key")


def _add_line_positions(
    scan_df: DataFrame, splits: Materialized, is_pruned: bool = False
) -> DataFrame:
    offsets_df = running_totals(
        splits, ["part_no", "split"], ["n_bytes", "n_lines"], ["file_id"]
    )
    error_expr = (
        "raise_error(concat(path, ' changed, or was split anew, between two passes'))"
    )
    # scan_id is only stable across scans of the same set of files.
    position_expr = "in_split.lines" if is_pruned else "scan_id - first_id"
    index_expr = (
        f"if({position_expr} BETWEEN 0 AND n_lines - 1, {position_expr}, {error_expr})"
    )
    line_expr = f"if({position_expr} = 0 AND has_mark, concat({_UTF8_BOM}, line), line)"
    joined_df = scan_df.withColumn("in_split", _offset_in_split()).join(
        splits.bounding(offsets_df).broadcast_if_small(), _SPLIT_KEY, "left"
    )
    return compute_once(joined_df, {"index": index_expr, "line": line_expr}).selectExpr(
        *(name for name in scan_df.columns if name != "line"),
        "file_id",
        "n_lines_before + index + 1 AS line_no",
        "n_bytes_before + in_split.bytes + if(index > 0 AND has_mark, 3, 0) AS byte_offset",
        "n_bytes_before + index * (n_bytes div n_lines) AS rough_offset",
        "line",
    )


def _hash_path(path: str) -> int:
    return int.from_bytes(hashlib.sha256(path.encode()).digest()[:8], "big") >> 1


def _offset_in_split() -> Column:
    """Compute offsets in read order, sending two numbers per line to Python instead of the text."""

    @pandas_udf("bytes long, lines long")
    def compute_offsets(
        batches: Iterator[tuple[pd.Series, pd.Series]],
    ) -> Iterator[pd.DataFrame]:
        current_split, split_totals = None, 0
        for split, size in batches:
            sizes = pd.DataFrame({"bytes": size, "lines": 1})
            end_offsets = sizes.groupby(split).cumsum()
            end_offsets.loc[split == current_split] += split_totals
            current_split = split.iloc[-1]
            split_totals = end_offsets.iloc[-1]
            yield end_offsets - sizes

    # Mark the UDF as nondeterministic to prevent predicate pushdown past it.
    return compute_offsets.asNondeterministic()(xxhash64("path", "split"), "bytes")
