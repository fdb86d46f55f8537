import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from chartstats.llm.jobs import language_model_scores
from chartstats.llm.suffix_tree import score_texts, train_suffix_tree
from chartstats.workspace import create_local_df
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    DOCS_SCHEMA,
    collect_by_id,
    make_docs_df,
    spaced_words,
    read_table_rows,
)

END = None


class ReferenceSuffixTree:
    """Dictionary-based reference implementation of the suffix tree language model."""

    def __init__(self, texts, min_share=2e-5):
        self.after = defaultdict(Counter)
        for text in texts:
            for history, token in self.steps(text):
                for start in range(len(history) + 1):
                    self.after[history[start:]][token] += 1
        self.n = {context: counts.total() for context, counts in self.after.items()}
        min_count = max(5, min_share * self.n[()])
        selected_contexts = [
            c for c, n in self.n.items() if c and n >= min_count and self.gain(c) >= 5
        ]
        self.states = {
            context[start:]
            for context in selected_contexts
            for start in range(len(context))
        }

    @staticmethod
    def steps(text):
        tokens = [END, *spaced_words(text), END]
        return [
            (tuple(tokens[max(i - 3, 0) : i]), tokens[i]) for i in range(1, len(tokens))
        ]

    def gain(self, context):
        counts = self.after[context]
        parent_counts = self.after[context[1:]]
        n, n_parent = self.n[context], self.n[context[1:]]
        return sum(
            (
                c
                * math.log(
                    (c - 1) / (n - 1) / (parent_counts[token] - 1) * (n_parent - 1)
                )
                if c > 1
                else math.log(len(counts) / n)
            )
            for token, c in counts.items()
        )

    def probability(self, context, token):
        if not context:
            return (self.after[()][token] + 0.5) / (
                self.n[()] + 0.5 * (len(self.after[()]) + 1)
            )
        backoff_prob = self.probability(context[1:], token)
        if context not in self.states:
            return backoff_prob
        counts = self.after[context]
        return (max(counts[token] - 1, 0) + len(counts) * backoff_prob) / self.n[
            context
        ]

    def figures(self, text):
        ngrams = self.steps(text)
        return (
            len(ngrams),
            sum(token in self.after[()] for _, token in ngrams),
            pytest.approx(
                sum(math.log10(self.probability((), t)) for _, t in ngrams), rel=1e-8
            ),
            pytest.approx(
                sum(math.log10(self.probability(*ngram)) for ngram in ngrams), abs=1e-3
            ),
        )


def patterned(seed):
    """Generate random text in which "open" determines the word two positions later."""
    rng = random.Random(seed)
    phrases = ["open the door", "shut the gate", *"pqrstu"]
    return " ".join(rng.choices(phrases, k=rng.randint(0, 60)))


def test_corpus_scores_match_reference_model(spark, corpus_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(corpus_dir, "documents")
    }
    held_out_ids = {i for i in texts if zlib.crc32(str(i).encode()) % 5 == 1}
    reference = ReferenceSuffixTree(
        text for i, text in texts.items() if i not in held_out_ids
    )
    rows = collect_by_id(language_model_scores(spark, corpus_dir))
    assert set(rows) == set(texts)
    for i, row in rows.items():
        assert (row.held_out, row.train_tokens) == (i in held_out_ids, reference.n[()])
        assert (
            row.n_tokens,
            row.n_known,
            row.base_score,
            row.score,
        ) == reference.figures(texts[i])
    assert sum(rows[i].score - rows[i].base_score for i in held_out_ids) > 0


def test_retains_only_informative_contexts(spark):
    texts = [patterned(seed) for seed in range(300)]
    reference = ReferenceSuffixTree(texts, min_share=0.002)
    model = train_suffix_tree(
        make_docs_df(spark, texts).repartition(7), min_share=0.002
    )
    assert model.n_contexts == len(reference.states)
    assert (b"open", b"the") in reference.states and (
        b"p",
        b"open",
        b"the",
    ) not in reference.states
    for state in reference.states:
        total_prob = sum(
            reference.probability(state, token)
            for token in [*reference.after[()], b"unseen"]
        )
        assert total_prob == pytest.approx(1)
    assert model.followers.filter("last_lane > lane").count() > 0

    eval_texts = ["open the door", "open the gate", *map(patterned, range(300, 340))]
    rows = collect_by_id(
        score_texts(make_docs_df(spark, eval_texts).repartition(5), model)
    )
    assert [rows[i][1:] for i in range(len(eval_texts))] == [
        reference.figures(text) for text in eval_texts
    ]
    assert rows[0].score > rows[1].score + 2


def test_handles_edge_case_rows(spark):
    texts = [None, "", " \t", "A\xa0b É", "la " * 150_000 + "end", "x y", "x y"]
    docs_df = make_docs_df(spark, texts).selectExpr(
        "*", "1 AS id", "2 AS score", "3 AS lane"
    )
    reference = ReferenceSuffixTree(texts)
    model = train_suffix_tree(docs_df)
    eval_rows = [
        *enumerate(texts),
        (None, "é new"),
        (-5, "x"),
        (-5, "x"),
        (2**63 - 1, "y"),
    ]
    rows = collect_by_id(
        score_texts(create_local_df(spark, eval_rows, DOCS_SCHEMA), model)
    )
    assert rows.pop(-5).n_tokens == 4
    assert {i: row[1:] for i, row in rows.items()} == {
        i: reference.figures(text) for i, text in eval_rows if i != -5
    }
    assert score_texts(docs_df.limit(0), model).count() == 0
    untrained_scores_df = score_texts(docs_df, train_suffix_tree(docs_df.limit(0)))
    assert set(
        collect_sorted_tuples(untrained_scores_df, "n_known", "base_score", "score")
    ) == {(0, 0, 0)}
