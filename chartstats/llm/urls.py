"""Allow or block URLs by pattern rules, evaluating only a few regular expressions per URL.

Each rule is indexed by whichever of its literal tokens occurs in the fewest URLs. An equi-join on
a URL's tokens finds its candidate rules, and only those regular expressions are evaluated.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from chartstats.llm.frames import to_valid_text, with_struct_fields
from chartstats.operators.joins import join_lookup
from chartstats.workspace import materialize

_TOKEN = "[A-Za-z0-9]"

# Added to every address's tokens as the join key for rules that have no literal token.
_CATCH_ALL_TOKEN = ""


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Return the id, ``host``, ``path``, best matching ``rule`` and ``verdict`` for each page row.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is
    ASCII-lowercased. The path follows, up to ``?`` or ``#``. Both are empty for a null URL or one
    without ``://``.

    ``rules`` has a ``rule`` such as ``example.com/ads/`` and its ``verdict``. A rule matches its
    host and all subdomains (any host, if it names none) by path prefix. ``*`` matches any sequence
    of characters within the host or the path. The longest rule takes precedence; ties go to
    "block", then to the lexicographically last rule. If no rule matches, the rule is null and the
    verdict is ``default``.

    Rules with a null rule or verdict are ignored, and duplicate rules count once. Duplicate pages
    and null ids are preserved, other columns are ignored, and either table may be empty. The rules
    are broadcast only if they are small; otherwise the join salts their frequent tokens.
    """
    parsed_urls = pages.select(
        col(id_column).alias("id"), *_extract_host_and_path(to_valid_text(url_column))
    )
    parsed_urls = parsed_urls.withColumn("address", concat("host", "path"))
    distinct_tokens = array_distinct(
        regexp_extract_all("address", lit(f"{_TOKEN}+"), 0)
    )
    url_tokens = parsed_urls.select(
        "address",
        explode(array_append(distinct_tokens, _CATCH_ALL_TOKEN)).alias("token"),
    )
    precedence = "struct(length(rule), verdict = 'block', rule, verdict)"
    best_matches = (
        join_lookup(url_tokens, materialize(index_rules(rules, url_tokens)), ["token"])
        .filter("regexp_like(address, regex)")
        .groupBy("address")
        .agg(expr(f"max({precedence}) AS winner"))
    )
    return join_lookup(
        parsed_urls, materialize(best_matches), ["address"], "left"
    ).select(
        col("id").alias(id_column),
        "host",
        "path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its ``regex`` and its least frequent ``token`` in ``url_tokens``."""
    rule_tokens = _compile_rules(rules).select(
        "rule", "verdict", "regex", explode_outer("literals").alias("token")
    )
    rule_tokens = rule_tokens.fillna({"token": _CATCH_ALL_TOKEN})
    candidate_tokens = materialize(rule_tokens.select("token").distinct())
    occurrences = url_tokens.select("token")
    if candidate_tokens.is_small:
        occurrences = occurrences.join(
            candidate_tokens.broadcast_if_small(), "token", "left_semi"
        )
    token_counts = materialize(occurrences.groupBy("token").count())
    return (
        join_lookup(rule_tokens, token_counts, ["token"], "left")
        .groupBy("rule", "verdict", "regex")
        .agg(
            expr(
                "min_by(token, struct(coalesce(count, 0), -length(token), token)) AS token"
            )
        )
    )


def _extract_host_and_path(url: Column) -> list[Column]:
    return [
        _ascii_lower(regexp_extract(url, "://([^/?#]*)", 1)).alias("host"),
        regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"),
    ]


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Add the ``regex`` for host plus path, and the ``literals`` that every match must contain."""

    def escape_regex(pattern: Column) -> Column:
        return regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")

    host = _ascii_lower(substring_index("rule", "/", 1))
    path = regexp_extract("rule", "(?s)/.*", 0)
    host_regex = when(host == "", "[^/]*").otherwise(
        concat(
            lit(r"(?:[^/]*\.)?"), regexp_replace(escape_regex(host), r"\*+", "[^/]*")
        )
    )
    # Atomic groups take each segment's first match without backtracking, for linear-time matching.
    path_regex = regexp_replace(escape_regex(path), r"\*+([^*]*)", "(?>.*?$1)")
    regex = concat(lit(r"(?s)\A"), host_regex, lit("(?![^/])"), path_regex)
    # Skip tokens next to a wildcard or at the end of the path: they may be part of a longer token.
    whole_token_regex = f"(?<!{_TOKEN}|[*]){_TOKEN}++(?=[^*])"
    normalized_rule = concat(host, when(path == "", "/").otherwise(path))
    literals = regexp_extract_all(normalized_rule, lit(whole_token_regex), 0)
    valid_rules = rules.select("rule", "verdict").dropna()
    return with_struct_fields(
        valid_rules, struct(regex.alias("regex"), literals.alias("literals"))
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
