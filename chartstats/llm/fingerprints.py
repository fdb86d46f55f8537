"""Weighted MinHash document fingerprints, using only built-in Spark expressions.

Implements consistent weighted sampling from Ioffe, "Improved Consistent Sampling, Weighted Minhash
and L1 Sketching" (2010). The probability that two texts match on a sample equals their generalised
Jaccard similarity: the sum of the per-term minimum weights divided by the sum of the maximums.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    expr,
    length,
    lit,
    regexp_extract_all,
    try_divide,
    zip_with,
)

from chartstats.functions.sql import exprs
from chartstats.llm.frames import to_valid_text

# Gamma variates use inverse transform sampling from a quantile lookup table. Spark's logarithm is
# slow, and sampling directly would need three calls per term and sample.
_QUANTILE_BITS = 14
_UNIFORM_BITS = 64 - 2 * _QUANTILE_BITS
_DIGITS_PER_SAMPLE = 4


def fingerprint(
    docs: DataFrame,
    key_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    n_samples: int = 64,
    term_words: int = 2,
) -> DataFrame:
    """Return each document's ``key_cols`` and ``fingerprint``, with four hex digits per sample.

    A term is a shingle of ``term_words`` lowercased words, weighted by its frequency. A shorter
    text is a single term, so null, empty and blank texts have the same fingerprint. Terms are
    counted within each row and aggregated map-side, so only one row per document is shuffled.

    Rows with the same key, including null keys, are merged into one. If their texts differ, each
    term takes its maximum weight. Other columns are ignored, and empty input returns no rows.
    """
    key_aliases = [f"key_{i}" for i in range(len(key_cols))]
    terms_df = _compute_term_weights(
        docs.select(*key_cols, to_valid_text(text_col)).toDF(*key_aliases, "text"),
        term_words,
    )
    sampling_input_df = terms_df.select(
        *key_aliases,
        "term",
        "weight",
        expr("if(weight = 1, 0D, ln(weight)) AS log_weight"),
        _gamma_quantiles(docs.sparkSession, "quantile").alias("gamma"),
        _gamma_quantiles(docs.sparkSession, "ln(quantile)").alias("log_gamma"),
    )
    # The minimum depends only on the selected term and its level, so it identifies that pair.
    min_exprs = [f"min({_log_rank(i)}) AS sample_{i}" for i in range(n_samples)]
    samples_sql = ", ".join(f"sample_{i}" for i in range(n_samples))
    hex_digits_sql = (
        f"right(lpad(hex(xxhash64(sample)), 16, '0'), {_DIGITS_PER_SAMPLE})"
    )
    fingerprint_sql = f"lower(array_join(transform(array({samples_sql}), sample -> {hex_digits_sql}), ''))"
    samples_df = sampling_input_df.groupBy(*key_aliases).agg(*exprs(*min_exprs))
    return samples_df.selectExpr(*key_aliases, fingerprint_sql).toDF(
        *key_cols, "fingerprint"
    )


def fingerprint_similarity(left: str | Column, right: str | Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null."""
    sample_pattern = lit(f".{{{_DIGITS_PER_SAMPLE}}}")
    samples = [
        regexp_extract_all(column, sample_pattern, 0) for column in (left, right)
    ]
    matches = zip_with(*samples, lambda a, b: a.eqNullSafe(b).cast("int"))
    n_matches = aggregate(matches, lit(0), lambda acc, x: acc + x)
    return try_divide(n_matches * _DIGITS_PER_SAMPLE, length(left))


def _compute_term_weights(docs: DataFrame, term_words: int) -> DataFrame:
    """Explode ``text`` into (term, weight) rows by run-length encoding its sorted term hashes."""
    words_sql = ", ".join(f"get(words, i + {offset})" for offset in range(term_words))
    starts_sql = f"sequence(0, greatest(size(words) - {term_words}, 0))"
    terms_sql = f"sort_array(transform({starts_sql}, i -> xxhash64({words_sql})))"
    run_ends_sql = (
        "filter(sequence(1, size(terms)), i -> NOT get(terms, i) <=> terms[i - 1])"
    )
    return (
        docs.selectExpr(
            "* EXCEPT (text)", r"regexp_extract_all(lower(text), r'\S+', 0) AS words"
        )
        .selectExpr("* EXCEPT (words)", f"{terms_sql} AS terms")
        .selectExpr("*", f"{run_ends_sql} AS ends")
        .selectExpr("*", "posexplode_outer(ends) AS (run, stop)")
        .selectExpr(
            "* EXCEPT (terms, ends, run, stop)",
            "coalesce(terms[stop - 1], 0) AS term",
            "coalesce(stop - get(ends, run - 1), stop, 1) AS weight",
        )
    )


def _log_rank(sample_index: int) -> str:
    """Return SQL for the paper's ln(a), deriving this sample's r, c and beta from one term hash."""
    term_hash = f"xxhash64({sample_index}, term)"
    mask = (1 << _QUANTILE_BITS) - 1
    r = f"get(gamma, int({term_hash} & {mask}))"
    log_c = f"get(log_gamma, int(shiftright({term_hash}, {_QUANTILE_BITS}) & {mask}))"
    beta = f"(shiftrightunsigned({term_hash}, {2 * _QUANTILE_BITS}) * {0.5**_UNIFORM_BITS!r}D)"
    # Most terms occur once, in which case the level is 0 and the division can be skipped.
    level = f"if(weight = 1, 0D, floor(log_weight / {r} + {beta}))"
    return f"{log_c} - {r} * ({level} - {beta} + 1)"


def _gamma_quantiles(spark: SparkSession, value_sql: str) -> Column:
    """Return a scalar subquery collecting ``value_sql`` at evenly spaced Gamma(2, 1) quantiles.

    The quantile x at probability p satisfies x - ln(1 + x) = -ln(1 - p), solved by Newton's method.
    """
    n_quantiles = 1 << _QUANTILE_BITS
    newton_step_sql = "x - (x - log1p(x) - target) * (1 + x) / x"
    quantile_sql = f"aggregate(sequence(1, 8), target + sqrt(2 * target), (x, step) -> {newton_step_sql})"
    return (
        spark.range(n_quantiles, numPartitions=1)
        .selectExpr(f"-log1p(-(id + 0.5D) / {n_quantiles}) AS target")
        .selectExpr(f"{quantile_sql} AS quantile")
        .selectExpr(f"sort_array(collect_list({value_sql}))")
        .scalar()
    )
