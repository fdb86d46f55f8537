"""Format results as report lines.

Numbers use Spark's string representation of a double (``150000.0``, ``1.0E7``, ``NaN``), which
round-trips to the same value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chartstats.operators.ordering import running_totals
from chartstats.workspace import create_local_df, materialize

# Format string for a profile's report line. Only the duration label is lower-case.
PROFILE_LINE = (
    "Country: %s. duration: %s. Energy: %s. Loudness: %s. Speechiness: %s. Tempo: %s"
)
_PROFILE_VALUES = (
    "country, avg_duration, avg_energy, avg_loudness, avg_speechiness, avg_tempo"
)


def format_profile(profile: DataFrame) -> DataFrame:
    """Add the report ``line`` to rows with a country and its five means."""
    return profile.selectExpr(
        "*", f"format_string('{PROFILE_LINE}', {_PROFILE_VALUES}) AS line"
    )


def format_key_values(
    df: DataFrame, titles: Sequence[str], key: str, value: str
) -> DataFrame:
    """Format one report per title from rows of ``title``, key and value.

    ``line_no`` 0 is the title line, which is emitted even for an empty report. The
    ``<key>: <value>`` lines follow in key order.
    """
    entries = materialize(df.selectExpr("title", key, value, "1 AS entries"))
    body_df = running_totals(entries, [key], ["entries"], within=["title"]).selectExpr(
        "title",
        "int(entries_before + 1) AS line_no",
        key,
        value,
        f"concat({key}, ': ', string({value})) AS line",
    )
    headings_df = create_local_df(
        df.sparkSession, zip(titles), "title STRING"
    ).selectExpr("title", "0 AS line_no", "concat(title, ':') AS line")
    return body_df.unionByName(headings_df, allowMissingColumns=True)
