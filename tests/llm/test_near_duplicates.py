import random
from itertools import combinations

import numpy as np
from pyspark.sql.functions import col

from chartstats.llm import near_duplicates as linking
from chartstats.llm.jobs import near_duplicates
from chartstats.llm.minhash import MinHash
from chartstats.llm.near_duplicates import find_near_duplicate_groups
from chartstats.workspace import create_local_df
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    DOCS_SCHEMA,
    make_docs_df,
    random_text,
    random_words,
    spaced_words,
    read_table_rows,
)


def get_shingles(text):
    words = spaced_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_duplicates_brute_force(texts):
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        n_common = len(shingles[a] & shingles[b])
        if n_common and 100 * n_common >= 75 * (
            len(shingles[a]) + len(shingles[b]) - n_common
        ):
            merged_group = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged_group, merged_group))
    rows = [
        (i, len(shingles[i]), min(group), i == min(group))
        for i, group in groups.items()
    ]
    return sorted(rows, key=repr)


def make_edge_case_texts():
    """Build transitive duplicates, near-threshold variants and texts that only share a passage."""
    rng = random.Random(4)
    words = random_words(1, 400)
    texts = [" ".join(words[start : start + 100]) for start in range(0, 120, 10)]
    for _ in range(60):
        variant = random_words(2, 150)
        for position in rng.sample(range(150), 3):
            variant[position] = str(rng.random())
        texts.append(" ".join(variant))
    texts += [
        f"{random_text(3, 80)} {random_text(100 + i, rng.randint(8, 30))}"
        for i in range(60)
    ]
    texts += texts[:3]
    rng.shuffle(texts)
    return texts


def test_corpus_duplicates_match_brute_force(spark, corpus_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(corpus_dir, "documents")
    }
    assert collect_sorted_tuples(
        near_duplicates(spark, corpus_dir)
    ) == find_duplicates_brute_force(texts)


def test_finds_duplicate_pairs_missed_by_bucket_leaders(
    spark, either_plan, monkeypatch
):
    monkeypatch.setattr(linking, "_BLOCK_MEMBERS", 8)
    texts = make_edge_case_texts()
    groups_df = find_near_duplicate_groups(make_docs_df(spark, texts))
    assert collect_sorted_tuples(groups_df) == find_duplicates_brute_force(
        dict(enumerate(texts))
    )


def test_candidate_pair_prioritization_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(linking, "_LIKELIEST", 1)
    words = random_words(9, 400)
    texts = [" ".join(words[start : start + 100]) for start in range(150)]
    # Single-sample bands create large LSH buckets, so comparing against leaders misses many pairs.
    minhash = MinHash(n_bands=12, band_samples=1)
    groups_df = find_near_duplicate_groups(make_docs_df(spark, texts), scheme=minhash)
    assert collect_sorted_tuples(groups_df) == find_duplicates_brute_force(
        dict(enumerate(texts))
    )


def test_odd_sketch_estimates_high_similarity_accurately(spark):
    minhash, rows = MinHash(), []
    for seed in range(300):
        words = random_words(seed, 260)
        shift = (1, 10, 28)[seed % 3]
        texts = " ".join(words[:200]), " ".join(words[shift : 200 + shift])
        rows.append((*texts, (196 - shift) / (196 + shift)))
    pairs_df = create_local_df(spark, rows, "a STRING, b STRING, exact DOUBLE")
    sketches_df = pairs_df.select(
        "exact", *(minhash.sketch(col(c)).sketch.alias(c) for c in "ab")
    )
    exact, estimate = np.array(
        sketches_df.select("exact", minhash.estimate("a", "b")).collect()
    ).T
    assert abs(np.mean(estimate - exact)) < 0.005
    assert (
        np.std(estimate[exact > 0.98]) < 0.01 and np.std(estimate[exact == 0.75]) < 0.04
    )
    assert 0.5 < minhash.least_estimate() < estimate.min()


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = random_text(5, 120_000)
    texts = [None, "", " \n", "Two words", "two\tWORDS", "two\xa0words", "É", "é"]
    texts += [
        random_text(6, 79),
        random_text(6, 104),
        random_text(7, 78),
        random_text(7, 104),
    ]
    texts += [long_text, f"{long_text} {random_text(8, 50_000)}", f"{long_text} more"]
    rows = [*enumerate(texts), (4, texts[4]), (None, texts[3])]
    docs_df = create_local_df(spark, rows, DOCS_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS size", "3 AS kept"
    )
    expected = [
        *find_duplicates_brute_force(dict(enumerate(texts))),
        (4, 1, 3, False),
        (None, 1, None, True),
    ]
    assert {(9, 100, 8, False), (11, 100, 11, True)} <= set(expected)
    assert collect_sorted_tuples(find_near_duplicate_groups(docs_df)) == sorted(
        expected, key=repr
    )
    assert find_near_duplicate_groups(docs_df.limit(0)).count() == 0
