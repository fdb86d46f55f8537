import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartstats.llm.decontamination import (
    find_contamination,
    remove_contamination,
    replace_hit_spans,
)
from chartstats.llm.fm_index import FMIndex, suffix_array
from chartstats.llm.jobs import benchmark_contamination
from chartstats.llm.jobs_sql import BENCHMARK_CONTAMINATION_SQL
from chartstats.workspace import create_local_df
from tests.helpers import assert_same_rows, collect_sorted_tuples
from tests.llm.corpora import (
    collect_by_id,
    make_docs_df,
    run_duckdb,
    get_executed_plan,
    random_text,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
SYMBOLS = st.integers(1, 3)


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())


@settings(max_examples=200, deadline=None)
@given(st.lists(SYMBOLS, max_size=150), st.lists(SYMBOLS, min_size=1, max_size=4))
def test_fm_index_finds_all_occurrences(text, pattern):
    terminated = [*text, 0]
    expected_suffix_array = sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    assert suffix_array(np.array(terminated)).tolist() == expected_suffix_array
    index = FMIndex(np.array(text))
    _, positions = index.find(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    assert sorted(positions) == [
        i for i in range(len(text)) if text[i : i + len(pattern)] == pattern
    ]


def test_corpus_contamination_matches_reference_sql(spark, corpus_dir):
    result_df = benchmark_contamination(spark, corpus_dir)
    expected = run_duckdb(corpus_dir, BENCHMARK_CONTAMINATION_SQL)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(result_df.drop("hit_spans"), expected)
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("ArrowEvalPython") == 1
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 200, "block_bytes": 120}])
def test_hits_match_brute_force_at_any_shard_and_block_size(spark, sizes):
    rng = random.Random(2)

    def make_text(count):
        return "".join(rng.choice("aBé7c") + rng.choice(" _,\n") for _ in range(count))

    items = [
        (i + 5, make_text(count)) for i, count in enumerate([2, 3, 3, 4, 4, 6, 9, 9, 0])
    ]
    texts = [make_text(rng.randint(0, 60)) for _ in range(80)]
    benchmark_df = create_local_df(spark, items, ITEMS_SCHEMA)
    result_df = find_contamination(
        make_docs_df(spark, texts), benchmark_df, window_words=4, **sizes
    )
    for row in result_df.withColumn("rest", replace_hit_spans()).collect():
        words, hit_indices, item_ids = split_words(row.text), set(), set()
        for item_id, item in items:
            item, width = split_words(item), min(4, len(split_words(item)))
            ngrams = [
                item[i : i + width] for i in range(len(item) - width + 1) if width
            ]
            for start in range(len(words)):
                if words[start : start + width] in ngrams:
                    hit_indices.update(range(start, start + width))
                    item_ids.add(str(item_id))
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_indices),
            sorted(item_ids),
        )
        assert split_words(row.rest) == [
            word for i, word in enumerate(words) if i not in hit_indices
        ]
        assert len(row.hit_spans) == sum(i - 1 not in hit_indices for i in hit_indices)


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 200, "block_bytes": 200}])
def test_removes_nested_benchmark_items(spark, sizes):
    items = [(i, random_text(i, 10)) for i in range(4)]
    nested = ""
    for _, item in items:
        nested = f"{item[:39]} {nested} {item[40:]}"
    head = items[1][1][:39]
    tail = items[1][1][40:]
    full_item = items[0][1]
    texts = [
        f"Früh, {nested}. Spät",
        nested,
        f"{head} {full_item}",
        f"{full_item} {tail}",
        None,
        "",
    ]
    docs_df = (
        make_docs_df(spark, texts)
        .coalesce(1)
        .selectExpr("*", "'x' AS n_removed", "1 AS n_hit")
    )
    benchmark_df = create_local_df(spark, items, ITEMS_SCHEMA)
    cleaned_df = remove_contamination(docs_df, benchmark_df, **sizes)
    assert cleaned_df.columns == ["doc_id", "text", "n_removed", "n_left"]
    assert collect_sorted_tuples(cleaned_df) == [
        (0, "Früh, \n. Spät", 40, 2),
        (1, "\n", 40, 0),
        (2, f"{head} \n", 10, 5),
        (3, f"\n {tail}", 10, 5),
        (4, None, 0, 0),
        (5, "", 0, 0),
    ]
    assert remove_contamination(docs_df.limit(0), benchmark_df, **sizes).count() == 0


def test_removal_matches_recursive_reference(spark):
    rng = random.Random(3)
    items = ["a b c", "c a", "b b d", "d d a"]
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 60))) for _ in range(300)]

    def remove_hits(words):
        hit_indices = {
            start + offset
            for item in map(str.split, items)
            for start in range(len(words))
            if words[start : start + len(item)] == item
            for offset in range(len(item))
        }
        return (
            remove_hits([word for i, word in enumerate(words) if i not in hit_indices])
            if hit_indices
            else words
        )

    benchmark_df = create_local_df(spark, enumerate(items), ITEMS_SCHEMA)
    cleaned_df = remove_contamination(make_docs_df(spark, texts), benchmark_df)
    actual = {row.doc_id: row.text.split() for row in cleaned_df.collect()}
    assert actual == {i: remove_hits(text.split()) for i, text in enumerate(texts)}
    assert (
        "Exchange" not in get_executed_plan(cleaned_df)
        and get_executed_plan(cleaned_df).count("ArrowEvalPython") == 1
    )


def test_handles_edge_case_rows(spark):
    passage = random_text(1, 12)
    head, tail = passage[:47], passage[48:]
    texts = [
        None,
        "",
        head,
        tail,
        passage.upper(),
        "x " * 400_000 + passage,
        "lone",
        "lone",
    ]
    items = [
        (1, passage),
        (1, passage),
        (10, passage),
        (2, None),
        (3, "?!"),
        (None, "Lone."),
    ]
    docs_df = (
        make_docs_df(spark, texts)
        .coalesce(1)
        .selectExpr("*", "1 AS n_hit", "2 AS b", "3 AS span")
    )
    benchmark_df = create_local_df(spark, items, ITEMS_SCHEMA)
    rows = collect_by_id(find_contamination(docs_df, benchmark_df))
    assert [
        (rows[i].n_words, rows[i].n_hit, rows[i].item_ids) for i in range(len(texts))
    ] == [
        *[(0, 0, [])] * 2,
        *[(6, 0, [])] * 2,
        (12, 12, ["1", "10"]),
        (400_012, 12, ["1", "10"]),
        *[(1, 1, [])] * 2,
    ]
    assert find_contamination(docs_df.limit(0), benchmark_df).count() == 0
    for subset_df, items_df in (
        (docs_df.limit(5), benchmark_df.limit(0)),
        (docs_df.limit(2), benchmark_df),
    ):
        assert set(
            collect_sorted_tuples(find_contamination(subset_df, items_df), "n_hit")
        ) == {(0,)}
