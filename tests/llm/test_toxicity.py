import random

import numpy as np

from chartstats.llm.jobs import document_toxicity
from chartstats.llm.tables import read_corpus
from chartstats.llm.toxicity import score_toxicity, train_chain
from chartstats.workspace import create_local_df
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    DOCS_SCHEMA,
    collect_by_id,
    make_docs_df,
    random_text,
    read_table_rows,
)

# The offensive words in this file are made up for the tests.
LABELS_SCHEMA = "doc_id BIGINT, rude INT, toxic INT"


def test_held_out_precision_and_recall(spark, large_sample_dir):
    docs = read_corpus(spark, large_sample_dir)
    labels = read_corpus(spark, large_sample_dir, "labels").selectExpr(
        "*", "1 - quality AS poor"
    )
    chain = train_chain(docs, labels.filter("doc_id % 4 > 0"), ["poor", "toxic"])
    scored = score_toxicity(docs.join(labels.filter("doc_id % 4 = 0"), "doc_id"), chain)
    outcomes = scored.selectExpr("toxic = 1", "p_toxic > 0.5", "quality = 1")
    is_toxic, is_flagged, is_intact = np.array(outcomes.collect()).T
    assert (
        is_flagged[is_toxic & is_intact].mean() >= 0.95
        and is_toxic[is_flagged].mean() >= 0.98
    )
    # Some corrupted texts are labelled toxic although they no longer contain an offensive word.
    assert is_flagged[is_toxic].mean() >= 0.9


def test_every_document_is_scored(spark, corpus_dir):
    rows = collect_by_id(document_toxicity(spark, corpus_dir))
    assert len(rows) == len(read_table_rows(corpus_dir, "documents"))
    labels = read_table_rows(corpus_dir, "labels")
    assert (
        np.mean([rows[label["doc_id"]].is_toxic == label["toxic"] for label in labels])
        > 0.9
    )


def test_chained_classifier_uses_upstream_predictions(spark):
    texts = [
        f"{random_text(i, 20)} {['', '', 'grumbo', 'snarf'][i % 4]}" for i in range(200)
    ]
    # Texts containing "snarf" have a null toxic label, so toxicity must be inferred from "rude".
    labels = [(i, int(i % 4 > 1), [0, 0, 1, None][i % 4]) for i in range(200)]
    texts[2:200:4] = [
        f"{random_text(i, 20)} {'abcdefghij'[i % 10]}grum" for i in range(50)
    ]
    docs = make_docs_df(spark, texts)
    chain = train_chain(
        docs, create_local_df(spark, labels, LABELS_SCHEMA), ["rude", "toxic"]
    )
    rows = collect_by_id(
        score_toxicity(make_docs_df(spark, ["you SNARF!", "you there"]), chain)
    )
    assert chain.link_weights[1, 0] > 1 and not np.triu(chain.link_weights).any()
    assert rows[0].p_toxic > 0.9 and rows[1].p_toxic < 0.1


def test_overfitted_upstream_classifier_gets_low_weight(spark):
    rng = random.Random(5)
    # The labels are random, so the first classifier can fit them but cannot generalise.
    texts = [random_text(i, 150, letters="abcdefg", length=4) for i in range(150)]
    labels = [(i, label, label) for i in range(150) for label in [rng.randint(0, 1)]]
    docs = make_docs_df(spark, texts)
    chain = train_chain(
        docs, create_local_df(spark, labels, LABELS_SCHEMA), ["rude", "toxic"]
    )
    rows = collect_by_id(score_toxicity(docs, chain))
    assert np.mean([(rows[i].p_rude > 0.5) == rude for i, rude, _ in labels]) > 0.95
    assert chain.link_weights[1, 0] < 1


def test_handles_edge_case_rows(spark):
    rows = [(i, f"{random_text(i, 5)} {'snarf' * (i % 4 == 0)}") for i in range(60)]
    rows += [
        rows[0],
        (60, None),
        (61, ""),
        (None, "snarf"),
        (62, "fine " * 500_000 + "snarf"),
    ]
    labels = [(i, None, int(i % 4 == 0)) for i in range(60)]
    labels += [(0, None, 0), (60, None, 0), (61, None, None), (None, 1, 1), (999, 1, 1)]
    docs = create_local_df(spark, rows, DOCS_SCHEMA).selectExpr(
        "*", "1 AS p_toxic", "2 AS toxic", "3 AS id"
    )
    labels_df = create_local_df(spark, labels, LABELS_SCHEMA)
    chain = train_chain(docs, labels_df, ["rude", "toxic"], max_examples=50)
    scored = score_toxicity(docs, chain)
    flagged_ids = [row.doc_id for row in scored.filter("p_toxic > 0.5").collect()]
    assert sorted(flagged_ids, key=str) == sorted(
        [0, *range(0, 60, 4), None, 62], key=str
    )
    assert (
        scored.count() == len(rows)
        and score_toxicity(docs.limit(0), chain).count() == 0
    )
    untrained_chain = train_chain(docs.limit(0), labels_df, ["rude", "toxic"])
    assert set(
        collect_sorted_tuples(
            score_toxicity(docs, untrained_chain), "p_rude", "p_toxic"
        )
    ) == {(0.5, 0.5)}


def test_training_deduplicates_by_doc_id(spark):
    docs = make_docs_df(
        spark, [f"{random_text(i, 20)} {'snarf' * (i < 10)}" for i in range(40)]
    )
    labels = docs.selectExpr("doc_id", "doc_id < 10 AS toxic")
    duplicates = docs.filter("doc_id = 3").selectExpr(
        "doc_id", "explode(array_repeat(text, 500))"
    )
    baseline, with_duplicates = (
        train_chain(df, labels, ["toxic"]) for df in (docs, docs.union(duplicates))
    )
    assert (
        with_duplicates.terms.to_pylist()
        == baseline.terms.to_pylist()
        == ["snar", "snarf", "snarf "]
    )
    assert with_duplicates.term_weights.tolist() == baseline.term_weights.tolist()
