import random
from collections import Counter

import numpy as np
import pytest

from chartstats.llm.fingerprints import fingerprint, fingerprint_similarity
from chartstats.llm.jobs import document_fingerprints
from chartstats.workspace import create_local_df
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_native_plan,
    collect_by_id,
    make_docs_df,
    random_text,
    random_words,
    read_table_rows,
)


def test_collision_rate_estimates_weighted_jaccard_similarity(spark):
    rng, texts, expected = random.Random(3), [], []
    for pair_index in range(400):
        words = random_words(pair_index, rng.choice([1, 3, 30]))
        counts_a = Counter({word: rng.randint(1, 9) for word in words})
        counts_b = Counter({word: rng.randint(1, 20) for word in words}) + Counter(
            ["x"] * (pair_index % 9)
        )
        texts += [" ".join(counts.elements()) for counts in (counts_a, counts_b)]
        expected.append((counts_a & counts_b).total() / (counts_a | counts_b).total())
    rows = collect_by_id(fingerprint(make_docs_df(spark, texts), term_words=1))
    pairs = [
        (rows[i].fingerprint, rows[i + 1].fingerprint) for i in range(0, len(texts), 2)
    ]
    actual = (
        create_local_df(spark, pairs, "a STRING, b STRING")
        .select(fingerprint_similarity("a", "b"))
        .collect()
    )
    expected, errors = np.array(expected), np.ravel(actual) - expected
    binomial_variance = np.mean(expected * (1 - expected) / 64)
    assert abs(errors.mean()) < 4 * np.sqrt(binomial_variance / len(errors))
    assert errors.var() == pytest.approx(binomial_variance, rel=0.25)


def test_identical_corpus_texts_have_same_fingerprint(spark, corpus_dir):
    result_df = document_fingerprints(spark, corpus_dir)
    rows = collect_by_id(result_df)
    docs = read_table_rows(corpus_dir, "documents")
    text_fingerprints = {(doc["text"], rows[doc["doc_id"]].fingerprint) for doc in docs}
    assert len(text_fingerprints) == len({doc["text"] for doc in docs}) < len(rows)
    assert len({digest for _, digest in text_fingerprints}) > 0.9 * len(
        text_fingerprints
    )
    assert_native_plan(result_df)


def test_handles_edge_case_rows(spark):
    prefix = random_text(1, 100_000)
    texts = [
        None,
        "",
        " \n",
        "Word",
        "word",
        "a b",
        "b a",
        prefix,
        f"{prefix} {random_text(2, 100_000)}",
    ]
    docs_df = create_local_df(
        spark, [*enumerate(texts), (5, "a b"), (None, "a b")], DOCS_SCHEMA
    )
    docs_df = docs_df.selectExpr("*", "1 AS fingerprint", "2 AS term", "3 AS key_0")
    rows = fingerprint(docs_df).collect()
    fingerprints = dict(rows)
    assert len(rows) == len(texts) + 1 and {
        len(digest) for digest in fingerprints.values()
    } == {256}
    assert (
        fingerprints[0]
        == fingerprints[1]
        == fingerprints[2]
        != fingerprints[3]
        == fingerprints[4]
    )
    assert fingerprints[None] == fingerprints[5] != fingerprints[6]
    pairs_df = create_local_df(
        spark,
        [(fingerprints[7], fingerprints[8]), (fingerprints[7], None)],
        "a STRING, b STRING",
    )
    prefix_similarity, null_similarity = (
        row[0] for row in pairs_df.select(fingerprint_similarity("a", "b")).collect()
    )
    assert 0.3 < prefix_similarity < 0.7 and null_similarity is None
    assert fingerprint(docs_df.limit(0)).count() == 0
