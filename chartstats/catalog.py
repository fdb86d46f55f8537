"""Registry of jobs that can be run by name, grouped by topic."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from chartstats.plans.archive import (
    comparisons,
    distributions,
    estimates,
    publishing,
    timelines,
    tracks,
    upkeep,
)
from chartstats.plans.archive import profiles as archive_profiles
from chartstats.plans.exports import (
    chained,
    encoding,
    loading,
    manifest,
    overlap,
    profiles,
    quality,
    recovery,
    repair,
    shards,
    steps,
    summaries,
    uploads,
)
from chartstats.plans.models import countries, predictions, recommendations, sound
from chartstats.sources import landing
from chartstats.streaming import entries as entry_streams
from chartstats.streaming import exports as export_streams

Job = Callable[..., DataFrame]

# Jobs that read text files. Signature: (spark, paths, ...).
FILE_JOBS: list[Job] = [
    profiles.profile_files,
    shards.shard_files,
    chained.shard_then_profile_files,
    loading.load_files,
    landing.land_files,
    encoding.validate_files,
    recovery.recover_files,
]

# Jobs that return a report, which the CLI prints line by line.
REPORTING_JOBS: list[Job] = [
    profiles.profile_files,
    profiles.country_profile,
    profiles.country_profile_all_keys,
]

# Jobs that read the input tables. Signature: (spark, data_dir, ...).
TABLE_JOBS: dict[str, list[Job]] = {
    "Profiles of the exports": [
        profiles.country_profile,
        profiles.country_profile_all_keys,
        profiles.profile_variant_diff,
        repair.repaired_country_profile,
        summaries.group_sum_count,
        summaries.merge_sum_count,
        summaries.incremental_country_profile,
        uploads.upload_profile_by_header,
    ],
    "Checking the exports": [
        quality.validate_numeric,
        quality.flag_malformed_lines,
        quality.quarantine_bad_lines,
        quality.export_file_audit,
        quality.field_census,
        quality.export_dialects,
        overlap.export_overlap,
        overlap.overlapping_export_groups,
        overlap.export_version_diff,
    ],
    "Loading": [
        uploads.split_lines,
        loading.scan_csv_records,
        loading.load_chart_table,
        loading.preview_upsert,
        loading.upsert_exports,
        repair.repair_shifted_records,
    ],
    "Merging and sharding": [
        shards.merge_and_shard,
        shards.merge_and_shard_lossless,
        shards.shard_by_bytes,
        shards.shard_by_country,
        shards.shard_records_with_header,
        shards.merge_exports_distinct,
        chained.shard_then_profile,
        manifest.shard_manifest,
    ],
    "Upkeep of the archive": [
        upkeep.country_key_audit,
        upkeep.current_entries_profile,
        upkeep.shard_sorted_entries,
        upkeep.fill_missing_measures,
        timelines.chart_coverage_gaps,
        tracks.track_measure_history,
    ],
    "Publishing the archive": [
        publishing.chart_movements,
        publishing.export_archive_csv,
    ],
    "Profiles of the archive": [
        archive_profiles.format_key_values,
        archive_profiles.profile_rollup,
        archive_profiles.rolling_country_profile,
        archive_profiles.play_weighted_profile,
        archive_profiles.distinct_track_profile,
        archive_profiles.artist_profile,
        distributions.sigma_clipped_profile,
        countries.date_adjusted_profile,
    ],
    "Behind the means": [
        distributions.country_measure_distribution,
        distributions.measure_histograms,
        distributions.measure_correlations,
        distributions.measure_outliers,
        timelines.country_measure_trend,
        timelines.profile_shift_days,
        tracks.top_tracks_per_country,
        tracks.track_chart_runs,
        tracks.profile_change_sources,
    ],
    "Comparing countries": [
        comparisons.country_metric_ranking,
        comparisons.country_variance_share,
        comparisons.country_vs_worldwide,
        comparisons.country_track_overlap,
        countries.similar_countries,
        countries.country_clusters,
    ],
    "Estimates": [
        estimates.approx_measure_quantiles,
        estimates.approx_distinct_tracks,
        estimates.sampled_country_profile,
        estimates.bootstrap_profile_error,
    ],
    "Models": [
        sound.similar_tracks,
        sound.track_sound_clusters,
        sound.measure_principal_components,
        predictions.popularity_regression,
        predictions.chart_region_classifier,
        predictions.profile_forecast,
        recommendations.recommend_tracks_for_country,
    ],
    "Streams": [
        export_streams.stream_country_profile,
        export_streams.stream_feed_health,
        export_streams.stream_append_shards,
        entry_streams.stream_daily_profile,
        entry_streams.stream_current_entries,
    ],
    "Single steps": [
        steps.parse_csv_lines,
        steps.project_positions,
        steps.drop_header_lines,
        steps.drop_header_keys,
        steps.drop_empty_keys,
        steps.trim_columns,
        steps.strip_quotes,
        steps.cast_measures,
        steps.group_means,
        steps.sort_by_key,
        steps.format_profile,
        steps.write_report,
        steps.concat_ordered,
        steps.assign_shards,
        steps.trim_shard_edges,
        steps.write_shards,
    ],
}
