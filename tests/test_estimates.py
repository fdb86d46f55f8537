"""Test that estimates match the exact values within their error bounds."""

import numpy as np
import pytest

from chartstats.plans.archive import estimates
from chartstats.schema import MEASURES
from tests.helpers import query_archive, make_entry, collect_sorted_tuples, write_tables


def test_approx_quantiles_are_within_rank_tolerance(spark, any_dir):
    values = (
        query_archive(any_dir, "FROM used_values").groupby(["country", "measure"]).value
    )
    result = estimates.approx_measure_quantiles(spark, any_dir).toPandas()
    assert len(result) == values.ngroups * len(estimates.PERCENTILES)
    for group_key, rows in result.sort_values("pct").groupby(["country", "measure"]):
        sorted_values = np.sort(values.get_group(group_key))
        ranks = rows.pct / 100 * len(sorted_values)
        tolerance = 0.002 * len(sorted_values) + 1
        assert (
            set(rows.n) == {len(sorted_values)}
            and rows.estimate.is_monotonic_increasing
        )
        assert (
            np.searchsorted(sorted_values, rows.estimate, "left") <= ranks + tolerance
        ).all()
        assert (
            np.searchsorted(sorted_values, rows.estimate, "right") >= ranks - tolerance
        ).all()


@pytest.mark.parametrize("tables", ["odd_dir", "large_sample_dir"])
def test_approx_distinct_tracks_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = query_archive(
        data_dir,
        """SELECT country, date_trunc('month', chart_date)::DATE AS month, count(*) AS n_rows,
                  count(DISTINCT track_id) AS n_tracks
        FROM entries WHERE country <> '' AND track_id IS NOT NULL AND chart_date IS NOT NULL
        GROUP BY CUBE (country, month)""",
    )
    result = estimates.approx_distinct_tracks(spark, data_dir).collect()
    assert {row[:3]: row[3] for row in result} == {
        row[:3]: pytest.approx(row[3], rel=0.03, abs=1)
        for row in exact.itertuples(index=False)
    }


def test_sample_is_stratified_by_country(spark, any_dir, out):
    rows = query_archive(any_dir, "FROM used")
    result = (
        estimates.sampled_country_profile(spark, any_dir, out)
        .toPandas()
        .set_index("country")
    )
    assert len(result) == rows.country.nunique()
    for country, group in rows.groupby("country"):
        assert list(result.loc[country, ["n", "n_sampled"]]) == [
            len(group),
            min(len(group), 1000),
        ]
        for name in MEASURES:
            tolerance = 0.13 * group[name].std(ddof=0) * (len(group) > 1000) + 1e-6
            assert result.loc[country, f"avg_{name}"] == pytest.approx(
                group[name].mean(), abs=tolerance
            )

    sample = spark.read.parquet(f"{out}/sample").toPandas()
    assert list(sample.columns) == list(rows.columns)
    sample_counts = sample.entry_id.value_counts()
    assert sample_counts.sum() == result.n_sampled.sum()
    assert (sample_counts <= rows.entry_id.value_counts()[sample_counts.index]).all()


@pytest.mark.parametrize("tracks_per_block", [10_000, 100])
def test_bootstrap_matches_analytic_standard_error(
    spark, large_sample_dir, monkeypatch, tracks_per_block
):
    monkeypatch.setattr(estimates, "_TRACKS_PER_BLOCK", tracks_per_block)
    exact = query_archive(
        large_sample_dir,
        """SELECT country, measure, count(*) AS n_tracks, any_value(overall) AS exact_mean,
                  sqrt(sum(pow(total - n * overall, 2))) / sum(n)::DOUBLE AS error
        FROM (SELECT country, measure, count(*) AS n, sum(value) AS total,
                     sum(total) OVER series / sum(n) OVER series AS overall
              FROM market_values WHERE track_id IS NOT NULL GROUP BY country, measure, track_id
              WINDOW series AS (PARTITION BY country, measure))
        GROUP BY ALL""",
    )
    result = (
        estimates.bootstrap_profile_error(spark, large_sample_dir)
        .toPandas()
        .merge(exact)
    )
    assert len(result) == len(exact) and np.allclose(result["mean"], result.exact_mean)
    large_groups = result[result.n_tracks >= 30]
    is_close = (large_groups.std_error / large_groups.error).between(0.8, 1.2)
    assert (
        is_close
        & large_groups["mean"].between(large_groups.ci_low, large_groups.ci_high)
    ).mean() >= 0.97


def test_bootstrap_is_deterministic_and_handles_single_track(spark, odd_dir):
    first, second = (
        estimates.bootstrap_profile_error(spark, odd_dir) for _ in range(2)
    )
    assert collect_sorted_tuples(first) == collect_sorted_tuples(second)
    for row in first.where("country = 'ZZ'").collect():
        assert row[2:] == pytest.approx((1, row.mean, 0, row.mean, row.mean), abs=1e-9)


def test_bootstrap_resamples_across_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(estimates, "_TRACKS_PER_BLOCK", 1)
    rows = [make_entry(i, track_id=f"t{i}", tempo=float(i)) for i in range(60)]
    data_dir = write_tables(
        tmp_path, chart_entries=rows, markets=[("IE", "Ireland", None)]
    )
    result = estimates.bootstrap_profile_error(spark, data_dir, 2000).where(
        "measure = 'tempo'"
    )
    assert result.first().std_error == pytest.approx(
        np.std(range(60)) / 60**0.5, rel=0.06
    )
