"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from chartstats.operators.sharding import assign_shards, concat_ordered
from chartstats.plans.archive import profiles as archive_profiles
from chartstats.plans.exports import (
    loading,
    profiles,
    quality,
    shards,
    steps,
    summaries,
    uploads,
)
from chartstats.plans.models import recommendations
from chartstats.sources.tables import read_table
from chartstats.sources.text import scan_ordered_lines
from chartstats.workspace import materialize
from tests.helpers import csv_line, session_settings, write_files

# The JVM interprets larger methods instead of JIT-compiling them, which is several times slower.
MAX_JIT_METHOD_BYTES = 8000

PARSERS = {
    "lines": profiles.assess_lines,
    "records": profiles.assess_records,
    "typed records": loading.type_records,
    "slot changes": loading.slot_changes,
}


@pytest.fixture
def explain(spark, capsys):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "999",
    }

    def capture_plan(df, mode="simple"):
        with session_settings(spark, settings):
            df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def lines(spark, sample_dir):
    return read_table(spark, sample_dir, "export_lines")


def max_method_code_size(generated_code):
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))


@pytest.mark.parametrize(
    "job", [quality.validate_numeric, quality.flag_malformed_lines, uploads.split_lines]
)
def test_line_checks_run_in_one_jvm_stage_within_jit_limit(
    spark, sample_dir, explain, job
):
    assert not re.search("Exchange|Python", explain(job(spark, sample_dir)))
    assert (
        max_method_code_size(explain(job(spark, sample_dir), "codegen"))
        < MAX_JIT_METHOD_BYTES
    )


@pytest.mark.parametrize("parser", PARSERS)
def test_parsers_run_in_jvm_within_jit_limit(lines, explain, parser):
    parsed_df = PARSERS[parser](lines)
    assert not re.search("Python|Cartesian|NestedLoop", explain(parsed_df))
    assert max_method_code_size(explain(parsed_df, "codegen")) < MAX_JIT_METHOD_BYTES


def test_record_parsing_with_stray_quotes_stays_within_jit_limit(
    spark, tmp_path, explain
):
    # Synthetic input: two stray quotes merge three lines into one multiline record.
    stray_quote_line = csv_line(title='12" mix')
    paths = write_files(
        tmp_path,
        "\n".join([stray_quote_line, csv_line(title="long " * 20), stray_quote_line]),
    )
    assessed_df = profiles.assess_records(scan_ordered_lines(spark, paths))
    assert max_method_code_size(explain(assessed_df, "codegen")) < MAX_JIT_METHOD_BYTES


def test_profile_splits_lines_once_and_shuffles_only_partial_aggregates(
    spark, sample_dir, explain
):
    plan = explain(steps.group_means(spark, sample_dir))
    assert plan.count("regexp_extract_all") == plan.count("Exchange") == 1
    assert "partial_avg" in plan.partition("Exchange")[2]


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, sample_dir, explain):
    plan = explain(archive_profiles.play_weighted_profile(spark, sample_dir))
    scan = plan.partition("PushedFilters")[2]
    assert "GreaterThan(plays,0)" in scan and "title" not in scan


def test_sharding_shuffles_line_text_once(lines, explain, either_plan):
    plan = explain(assign_shards(concat_ordered(lines)), "formatted")
    assert len(re.findall(r"\) Exchange\nInput .*\bline#", plan)) == 1


def test_reusing_written_shards_does_not_reshuffle(lines, explain, out):
    assert "Exchange" not in explain(shards.shard_lines(lines, out, 4, lossless=False))


def test_recommendations_do_not_join_tracks_with_votes(spark, sample_dir, explain):
    plan = explain(
        recommendations.recommend_tracks_for_country(spark, sample_dir), "formatted"
    )
    assert not re.search(r"(In|Out)put .*(track_id#.*\bvote#|\bvote#.*track_id#)", plan)


def test_pending_file_id_filter_is_pushed_down(spark, lines, explain):
    pending_files = materialize(spark.range(0, 3000, 100).toDF("file_id"))
    scan = explain(summaries._filter_lines_by_files(pending_files, lines)).partition(
        "PushedFilters"
    )[2]
    assert "In(file_id, [" in scan


def test_scan_reads_only_pending_files_with_noncontiguous_ids(spark, out):
    lines_df = spark.range(4000, numPartitions=1).selectExpr(
        "id div 100 AS file_id", "id AS byte_offset", "'a,b' AS line"
    )
    lines_df.write.option("maxRecordsPerFile", 100).parquet(out)
    pending_files = materialize(spark.range(0, 40, 3).toDF("file_id"))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        filtered_df = summaries._filter_lines_by_files(
            pending_files, spark.read.parquet(out)
        )
        assert len(filtered_df.collect()) == 1400
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 1400


def test_record_profile_does_not_shuffle_single_line_records(
    lines, explain, either_plan
):
    plan = explain(profiles.assess_records(lines))
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan.partition("FileScan")[0]


def test_large_plans_avoid_broadcasts_and_send_only_subtotals_to_one_partition(
    lines, explain, as_if_large
):
    for df in (concat_ordered(lines), loading.type_records(lines)):
        plan = explain(df)
        assert "Broadcast" not in plan
        for exchange_child in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
            assert re.search(r"HashAggregate\(keys=\[_range#\d+\]", exchange_child)
