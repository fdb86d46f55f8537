"""Corpus tables, each stored as a Parquet file or directory at ``<data_dir>/<name>.parquet``.

* ``documents``: doc_id, text, lang, source, n_chars
* ``labels``: doc_id, quality and toxic as 0 or 1, for a subset of the documents
* ``benchmark``: item_id, text
* ``pages``: page_id, url, html
* ``conversations``: conv_id, turn, role, text
"""

from pyspark.sql import DataFrame, SparkSession

from chartstats.sources.filesystem import escape_glob
from chartstats.sources.tables import table_path


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table using its stored schema."""
    return spark.read.parquet(escape_glob(table_path(data_dir, table_name)))
