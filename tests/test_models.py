"""Test models against brute-force implementations, or against a baseline on held-out rows."""

from datetime import date
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from chartstats.operators.kmeans import kmeans
from chartstats.plans.archive.distributions import sigma_clipped_profile
from chartstats.plans.models import countries, predictions, recommendations, sound
from chartstats.schema import MEASURES, field_schema
from chartstats.workspace import create_local_df
from tests.helpers import query_archive, make_entry, collect_sorted_tuples, write_tables

MEASURE_COLUMNS = list(MEASURES)
MARKET_ENTRIES_SQL = "FROM used JOIN markets USING (country)"
TRACKS_SQL = """FROM measured WHERE track_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY entry_id DESC) = 1
    ORDER BY track_id"""
MARKETS = [(code, code, "North") for code in ("AA", "BB", "IE")]


def z_scores(df):
    return (df - df.mean()) / df.std(ddof=0)


def pairwise_distances(points):
    values = points.to_numpy()
    distances = np.linalg.norm(values[:, None] - values, axis=2)
    return pd.DataFrame(distances, points.index, points.index)


def country_distances(data_dir):
    profiles = (
        query_archive(data_dir, MARKET_ENTRIES_SQL)
        .groupby("country")[MEASURE_COLUMNS]
        .mean()
    )
    return pairwise_distances(z_scores(profiles))


def load_track_features(data_dir):
    return z_scores(
        query_archive(data_dir, TRACKS_SQL).set_index("track_id")[MEASURE_COLUMNS]
    )


def find_five_nearest_neighbours(distances):
    return [
        (query_id, rank, neighbour_id, pytest.approx(row[neighbour_id], abs=1e-9))
        for query_id, row in distances.iterrows()
        for rank, neighbour_id in enumerate(
            row.drop(query_id).round(9).sort_values(kind="stable").index, 1
        )
        if rank <= 5
    ]


def test_similar_countries(spark, any_dir):
    result = sorted(collect_sorted_tuples(countries.similar_countries(spark, any_dir)))
    assert result == find_five_nearest_neighbours(country_distances(any_dir))


def test_similar_tracks(spark, any_dir):
    result = sorted(collect_sorted_tuples(sound.similar_tracks(spark, any_dir)))
    assert result == find_five_nearest_neighbours(
        pairwise_distances(load_track_features(any_dir))
    )


def test_country_clusters(spark, any_dir):
    distances = country_distances(any_dir).to_dict()
    clusters = [[code] for code in distances]
    while len(clusters) > 6:
        a, b = min(
            combinations(clusters, 2),
            key=lambda pair: round(
                np.mean([distances[x][y] for x in pair[0] for y in pair[1]]), 9
            ),
        )
        clusters.remove(b)
        a += b
    expected = sorted(
        (code, min(cluster), len(cluster)) for cluster in clusters for code in cluster
    )
    assert (
        sorted(collect_sorted_tuples(countries.country_clusters(spark, any_dir)))
        == expected
    )


def test_models_handle_zero_variance_measures(spark, tmp_path):
    rows = [
        make_entry(
            i,
            track_id=f"t{i}",
            country=["AA", "BB", "BB", "BB", "IE"][i % 5],
            energy=0.1,
        )
        for i in range(35)
    ]
    data_dir = write_tables(tmp_path, chart_entries=rows, markets=MARKETS)
    assert set(
        collect_sorted_tuples(countries.similar_countries(spark, data_dir), "distance")
    ) == {(0,)}
    assert set(
        collect_sorted_tuples(sound.similar_tracks(spark, data_dir), "distance")
    ) == {(0,)}
    assert set(
        collect_sorted_tuples(
            sound.track_sound_clusters(spark, data_dir).drop("track_id")
        )
    ) == {(0, 0)}
    assert sound.measure_principal_components(spark, data_dir).isEmpty()
    assert set(
        collect_sorted_tuples(
            predictions.popularity_regression(spark, data_dir), "predicted"
        )
    ) == {(None,)}
    regions = predictions.chart_region_classifier(spark, data_dir)
    assert set(collect_sorted_tuples(regions, "held_out", "predicted_region")) == {
        (True, None)
    }


def test_date_adjusted_profile(spark, any_dir):
    rows = query_archive(any_dir, f"{MARKET_ENTRIES_SQL} WHERE chart_date IS NOT NULL")
    by_country_date = rows.groupby(["country", "chart_date"])
    counts = by_country_date.size().unstack(fill_value=0)
    n = counts.to_numpy()
    result = (
        countries.date_adjusted_profile(spark, any_dir)
        .toPandas()
        .sort_values("country")
    )
    for measure, group in result.groupby("measure"):
        # Initialising the date effects to 0 keeps their mean at 0 during the alternating updates.
        sums = by_country_date[measure].sum().unstack(fill_value=0).to_numpy()
        date_effects = np.zeros(n.shape[1])
        for _ in range(5000):
            adjusted_means = (sums.sum(axis=1) - n @ date_effects) / n.sum(axis=1)
            date_effects = (sums.sum(axis=0) - adjusted_means @ n) / n.sum(axis=0)
        assert list(group.country) == list(counts.index)
        assert list(group.n) == list(n.sum(axis=1))
        assert list(group.raw_mean) == pytest.approx(sums.sum(axis=1) / n.sum(axis=1))
        assert list(group.adjusted_mean) == pytest.approx(adjusted_means, rel=1e-8)
    assert len(result) == 5 * len(counts)


def clip(values):
    """Sigma-clip in exact arithmetic. Return the inliers and how many passes removed outliers."""
    remaining = list(map(Fraction, values))
    for n_passes in range(10):
        mean = sum(remaining) / len(remaining)
        squared_threshold = (
            9 * sum((value - mean) ** 2 for value in remaining) / len(remaining)
        )
        inliers = [
            value for value in remaining if (value - mean) ** 2 <= squared_threshold
        ]
        if len(inliers) == len(remaining):
            return remaining, n_passes
        remaining = inliers
    return remaining, 10


def assert_clipped_exactly(spark, data_dir):
    expected = []
    for country, rows in query_archive(data_dir, MARKET_ENTRIES_SQL).groupby("country"):
        for measure in sorted(MEASURES):
            inliers, n_passes = clip(rows[measure])
            mean = pytest.approx(float(sum(inliers) / len(inliers)), rel=1e-10)
            expected.append((country, measure, len(rows), len(inliers), n_passes, mean))
    assert (
        sorted(collect_sorted_tuples(sigma_clipped_profile(spark, data_dir)))
        == expected
    )


def test_sigma_clipping(spark, any_dir):
    assert_clipped_exactly(spark, any_dir)


def test_sigma_clipping_at_threshold_and_iteration_limit(spark, tmp_path):
    exactly_three_sigma = [0.1] * 9 + [0.7]
    one_outlier_per_pass = [1.0, 1.5] * 10 + [100.0**i for i in range(1, 14)]
    tempos = [("AA", x) for x in exactly_three_sigma] + [
        ("BB", x) for x in one_outlier_per_pass
    ]
    rows = [
        make_entry(i, country=country, tempo=tempo)
        for i, (country, tempo) in enumerate(tempos)
    ]
    assert_clipped_exactly(
        spark, write_tables(tmp_path, chart_entries=rows, markets=MARKETS)
    )


def test_sound_clusters(spark, any_dir, out):
    points = load_track_features(any_dir)
    result = (
        sound.track_sound_clusters(spark, any_dir, out).toPandas().set_index("track_id")
    )
    labels = result.cluster_no[points.index]
    centroids = points.groupby(labels).mean()
    assert list(centroids.index) == list(range(8)) and len(result) == len(points)

    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(points)), labels]
    assert list(result.distance[points.index]) == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.99

    tracks = query_archive(any_dir, TRACKS_SQL)[["track_id", *MEASURES]]
    tracks_df = create_local_df(
        spark, tracks.itertuples(index=False), field_schema(tracks.columns)
    )
    assignments = (
        sound.assign_sound_clusters(tracks_df, out).toPandas().set_index("track_id")
    )
    assert list(assignments.cluster_no[points.index]) == list(distances.argmin(axis=1))


def test_kmeans_finds_small_distant_clusters(spark):
    rng = np.random.default_rng(0)
    true_labels = np.repeat(np.arange(5), [3000, 3000, 500, 3, 1])
    centroids = np.array([(0, 0), (12, 0), (0, 15), (300, 300), (-900, 0)])
    points = centroids[true_labels] + rng.normal(size=(len(true_labels), 2))
    rows = zip(true_labels, *(points - points.mean(axis=0)).T)
    points_df = create_local_df(spark, rows, "truth BIGINT, x DOUBLE, y DOUBLE")
    clustered_df, _ = kmeans(points_df, ["x", "y"], 5)
    pairs = set(collect_sorted_tuples(clustered_df, "truth", "cluster_no"))
    assert len(pairs) == len({cluster for _, cluster in pairs}) == 5


def test_principal_components(spark, any_dir):
    result = sound.measure_principal_components(spark, any_dir).toPandas()
    loadings = result.pivot(index="measure", columns="component", values="loading").loc[
        MEASURE_COLUMNS
    ]
    eigenvalues = result.groupby("component").eigenvalue.first()
    assert eigenvalues.is_monotonic_decreasing
    assert np.allclose(result.variance_share, result.eigenvalue / 5)
    assert np.allclose(loadings.T @ loadings, np.eye(5))
    assert np.allclose(
        loadings * eigenvalues @ loadings.T, load_track_features(any_dir).corr()
    )
    assert np.allclose(loadings.max(), loadings.abs().max())


def test_popularity_regression_matches_least_squares(spark, sample_dir, out):
    tracks = query_archive(
        sample_dir,
        f"""SELECT * FROM ({TRACKS_SQL}) JOIN (
            SELECT track_id, avg(popularity) AS actual,
                   (SELECT max(chart_date) FROM entries) - min(chart_date) < 28 AS held_out
            FROM entries GROUP BY track_id HAVING actual IS NOT NULL AND held_out IS NOT NULL
        ) USING (track_id) ORDER BY track_id""",
    )
    design_matrix = z_scores(tracks[MEASURE_COLUMNS]).assign(intercept=1)
    weights = np.linalg.lstsq(
        design_matrix[~tracks.held_out], tracks.actual[~tracks.held_out]
    )[0]
    result = (
        predictions.popularity_regression(spark, sample_dir, out)
        .orderBy("track_id")
        .toPandas()
    )
    assert list(result.track_id) == list(tracks.track_id)
    assert list(result.held_out) == list(tracks.held_out) and result.held_out.any()
    assert np.allclose(result.actual, tracks.actual)
    assert np.allclose(result.predicted, design_matrix @ weights)


def test_region_classifier_outperforms_nearest_centroid_baseline(
    spark, large_sample_dir
):
    key_columns = ["country", "chart_code", "chart_date", "world_region"]
    charts = (
        query_archive(large_sample_dir, MARKET_ENTRIES_SQL)
        .groupby(key_columns)[MEASURE_COLUMNS]
        .mean()
        .reset_index()
    )
    result = (
        predictions.chart_region_classifier(spark, large_sample_dir)
        .orderBy(key_columns)
        .toPandas()
    )
    assert result[key_columns].equals(charts[key_columns])
    held_out = charts.chart_date > charts.chart_date.max() - pd.Timedelta(days=28)
    assert list(result.held_out) == list(held_out)

    scaled = charts[MEASURE_COLUMNS] / charts[~held_out][MEASURE_COLUMNS].std()
    centroids = scaled[~held_out].groupby(charts.world_region).mean()
    distances = np.linalg.norm(
        scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    is_baseline_correct = (
        centroids.index[distances.argmin(axis=1)] == charts.world_region
    )
    is_correct = result.predicted_region == result.world_region
    assert is_correct[held_out].mean() > is_baseline_correct[held_out].mean()


def test_forecast_error_is_comparable_to_naive_baseline(spark, sample_dir):
    daily = query_archive(sample_dir, "FROM daily ORDER BY chart_date")
    series = daily.groupby(["country", "measure"]).filter(lambda days: len(days) >= 14)
    series = series.groupby(["country", "measure"])
    last_observed = (
        series.nth(-8).set_index(["country", "measure"]).day_mean.rename("baseline")
    )
    expected = series.tail(7).join(last_observed, on=["country", "measure"])

    forecast = predictions.profile_forecast(spark, sample_dir).toPandas()
    joined = forecast.merge(expected)
    assert len(joined) == len(forecast) == len(expected)
    assert np.allclose(joined.actual, joined.day_mean)
    errors = (
        joined[["forecast", "baseline"]]
        .sub(joined.actual, axis=0)
        .abs()
        .groupby(joined.measure)
    )
    assert (errors.forecast.mean() <= 1.05 * errors.baseline.mean()).all()


def test_forecast_does_not_leak_held_out_data(spark, tmp_path):
    rows = [
        make_entry(
            100 * n + day,
            country=code,
            chart_date=date(2024, 1, 2 * day),
            tempo=1 + (day > 7),
        )
        for code, n in (("AA", 14), ("BB", 13))
        for day in range(1, n + 1)
    ]
    data_dir = write_tables(tmp_path, chart_entries=rows, markets=MARKETS)
    result = predictions.profile_forecast(spark, data_dir)
    tempo_rows = collect_sorted_tuples(
        result.where("measure = 'tempo'"), "country", "actual", "forecast"
    )
    assert tempo_rows == [("AA", 2, pytest.approx(1))] * 7


def test_recommendations_match_cooccurrence_scores(spark, odd_dir, either_plan):
    pairs = query_archive(odd_dir, "FROM entries WHERE country <> ''")
    charted = pd.crosstab(pairs.track_id, pairs.country).clip(upper=1)
    scores = (charted / (charted.sum() + 20) @ (charted.T @ charted)).round(9)
    expected = [
        (country, rank, track_id, pytest.approx(score))
        for country, country_scores in scores.where(
            (charted == 0) & (scores > 0)
        ).items()
        for rank, (track_id, score) in enumerate(
            sorted(
                country_scores.dropna().items(), key=lambda item: (-item[1], item[0])
            )[:10],
            1,
        )
    ]
    result = recommendations.recommend_tracks_for_country(spark, odd_dir)
    assert (
        sorted(collect_sorted_tuples(result, "country", "place", "track_id", "score"))
        == expected
    )


def test_recommendation_recall_exceeds_popularity_baseline(spark, large_sample_dir):
    pairs = query_archive(
        large_sample_dir,
        f"SELECT DISTINCT country, track_id {MARKET_ENTRIES_SQL} WHERE track_id IS NOT NULL ORDER BY ALL",
    )
    held_out = pairs.sample(frac=0.2, random_state=0)
    train = pairs.drop(held_out.index)
    train_df = create_local_df(
        spark, train.itertuples(index=False), "country STRING, track_id STRING"
    )
    recommended_pairs = set(
        collect_sorted_tuples(
            recommendations.recommend_tracks(train_df, 10), "country", "track_id"
        )
    )

    tracks_by_popularity = train.track_id.value_counts().index
    baseline_pairs = {
        (country, track_id)
        for country, charted_tracks in train.groupby("country").track_id
        for track_id in tracks_by_popularity[
            ~tracks_by_popularity.isin(charted_tracks)
        ][:10]
    }
    held_out_pairs = set(held_out.itertuples(index=False, name=None))
    assert len(recommended_pairs & held_out_pairs) > len(
        baseline_pairs & held_out_pairs
    )
