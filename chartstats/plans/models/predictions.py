"""Models trained on older archive data and evaluated on a time-based holdout set."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, try_element_at

from chartstats.functions.sql import (
    double_literal,
    exprs,
    linear_combination,
    per_measure,
)
from chartstats.functions.values import all_finite
from chartstats.operators.entries import filter_profile_entries
from chartstats.operators.joins import join_lookup
from chartstats.operators.moments import MOMENT_EXPRS, Moments
from chartstats.plans.archive.timelines import daily_series
from chartstats.schema import MEASURES
from chartstats.sources.models import load_model, save_model
from chartstats.sources.tables import read_table
from chartstats.workspace import checkpoint, materialize, resolve_output_dir

_HOLDOUT_DAYS = 28
_POPULARITY_MODEL = "popularity_model"
_REGION_MODEL = "region_model"

# Daily charts repeat the same tracks, so covariance estimates are noisier than the sample size
# suggests. Shrink them halfway towards the covariance of independent measures.
_COVARIANCE_SHRINKAGE = 0.5


def popularity_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each track's mean popularity from its five measures using least squares.

    Tracks that first charted in the archive's last four weeks are held out from training. The
    model is saved for ``predict_popularity``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    valid_entry_id_expr = f"if({all_finite(MEASURES)}, entry_id, NULL)"
    track_stats_df = checkpoint(
        read_table(spark, data_dir, "chart_entries")
        .selectExpr("*", f"{valid_entry_id_expr} AS measured_id")
        .groupBy("track_id")
        .agg(
            *exprs(
                "avg(popularity) AS actual",
                "min(chart_date) AS first_date",
                "max(chart_date) AS last_date",
                *per_measure("max_by({m}, measured_id) AS {m}"),
            )
        )
    )
    tracks_df = _add_holdout_flag(track_stats_df, "first_date", "last_date").dropna()

    train_df = tracks_df.filter("NOT held_out")
    target_cov_expr = (
        f"array({', '.join(per_measure('covar_pop({m}, actual)'))}) AS with_target"
    )
    stats = train_df.selectExpr(
        *MOMENT_EXPRS, "avg(actual) AS target", target_cov_expr
    ).first()
    model = {}
    if stats.n:
        moments = Moments.from_row(stats)
        standardised_weights = np.linalg.pinv(moments.correlation, 1e-10) @ (
            moments.scales * stats.with_target
        )
        weights = standardised_weights * moments.scales
        model = {
            "weights": weights,
            "intercept": stats.target - weights @ moments.means,
        }
    save_model(spark, f"{output_dir}/{_POPULARITY_MODEL}", model)
    predictions_df = predict_popularity(tracks_df, output_dir)
    return predictions_df.select("track_id", "held_out", "actual", "predicted")


def predict_popularity(tracks_df: DataFrame, output_dir: str) -> DataFrame:
    """Add a ``predicted`` column from the five measures; null if the training set was empty."""
    model = load_model(tracks_df.sparkSession, f"{output_dir}/{_POPULARITY_MODEL}")
    prediction_expr = (
        linear_combination(MEASURES, model["weights"], model["intercept"])
        if model
        else "double(NULL)"
    )
    return tracks_df.selectExpr("*", f"{prediction_expr} AS predicted")


def chart_region_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify daily charts by world region using linear discriminant analysis (LDA).

    The features are the chart's five measure means. The last four weeks of charts are held out
    from training, and holdout accuracy shows how distinctive regional taste is. The model is saved
    for ``predict_region``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    key_cols = ["country", "chart_code", "chart_date"]
    regions_df = (
        read_table(spark, data_dir, "markets")
        .select("country", "world_region")
        .dropna()
    )
    means_df = (
        filter_profile_entries(read_table(spark, data_dir, "chart_entries"))
        .dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(*exprs(*per_measure("avg({m}) AS {m}")))
    )
    charts_df = checkpoint(join_lookup(means_df, materialize(regions_df), ["country"]))
    charts_df = _add_holdout_flag(charts_df, "chart_date", "chart_date")

    stats_df = (
        charts_df.filter("NOT held_out")
        .groupBy("world_region")
        .agg(*exprs(*MOMENT_EXPRS))
    )
    region_stats = sorted(stats_df.collect())
    model = _fit_discriminants(
        {row.world_region: Moments.from_row(row) for row in region_stats}
    )
    save_model(spark, f"{output_dir}/{_REGION_MODEL}", model)
    return predict_region(charts_df, output_dir).select(
        *key_cols, "world_region", "held_out", "predicted_region"
    )


def predict_region(charts_df: DataFrame, output_dir: str) -> DataFrame:
    """Add a ``predicted_region`` column. The five measure columns must hold per-chart means."""
    model = load_model(charts_df.sparkSession, f"{output_dir}/{_REGION_MODEL}")
    if not model:
        return charts_df.selectExpr("*", "string(NULL) AS predicted_region")
    score_exprs = [
        linear_combination(MEASURES, *params)
        for params in zip(model["weights"], model["intercepts"])
    ]
    argmax = expr("int(array_position(scores, array_max(scores)))")
    return (
        charts_df.selectExpr("*", f"array({', '.join(score_exprs)}) AS scores")
        .withColumn(
            "predicted_region", try_element_at(lit(model["regions"].tolist()), argmax)
        )
        .drop("scores")
    )


def profile_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 7, smoothing: float = 0.8
) -> DataFrame:
    """Backtest a forecast of each market's latest daily means, returning forecasts and actuals.

    The forecast is the exponentially smoothed level at the end of the preceding history. Charts
    change slowly, so the latest day carries most of the weight. A market needs a history at least
    as long as the ``horizon``.
    """
    window = "PARTITION BY country, measure"
    weight_expr = f"if(age >= 0, pow({double_literal(1 - smoothing)}, age), 0)"
    level_expr = f"try_divide(sum(weight * day_mean) OVER ({window}), sum(weight) OVER ({window}))"
    return (
        daily_series(spark, data_dir)
        .selectExpr(
            "*",
            f"row_number() OVER ({window} ORDER BY chart_date DESC) - {horizon + 1} AS age",
            f"count(*) OVER ({window}) AS n_dates",
        )
        .selectExpr("*", f"{weight_expr} AS weight")
        .selectExpr("*", f"{level_expr} AS forecast")
        .filter(f"age < 0 AND n_dates >= {2 * horizon}")
        .selectExpr(
            "country", "chart_date", "measure", "day_mean AS actual", "forecast"
        )
    )


def _add_holdout_flag(df: DataFrame, date_col: str, reference_col: str) -> DataFrame:
    """Add ``held_out``: true if ``date_col`` is in the holdout window up to max(reference_col)."""
    max_day = df.selectExpr(f"coalesce(max(unix_date({reference_col})), 0)").first()[0]
    return df.selectExpr(
        "*", f"unix_date({date_col}) > {max_day - _HOLDOUT_DAYS} AS held_out"
    )


def _fit_discriminants(class_stats: dict[str, Moments]) -> dict:
    """Fit a linear discriminant per class from class means, sizes and the pooled covariance."""
    if not class_stats:
        return {}
    sizes = np.array([moments.n for moments in class_stats.values()])
    priors = sizes / sizes.sum()
    means = np.array([moments.means for moments in class_stats.values()])
    pooled_cov = np.tensordot(
        priors, [moments.covariance for moments in class_stats.values()], axes=1
    )
    global_mean = priors @ means
    stddevs = np.sqrt(np.diag(pooled_cov) + priors @ (means - global_mean) ** 2)
    has_variance = stddevs > 1e-12 * np.abs(global_mean)
    scales = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=has_variance)

    centres = (means - global_mean) * scales
    weighted_cov = (1 - _COVARIANCE_SHRINKAGE) * pooled_cov * np.outer(scales, scales)
    coefs = centres @ np.linalg.inv(
        weighted_cov + _COVARIANCE_SHRINKAGE * np.eye(len(MEASURES))
    )
    weights = coefs * scales
    intercepts = (
        np.log(priors) - (coefs * centres).sum(axis=1) / 2 - weights @ global_mean
    )
    return {"regions": list(class_stats), "weights": weights, "intercepts": intercepts}
