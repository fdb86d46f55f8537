import numpy as np
import pytest

from chartstats.llm.jobs import document_languages
from chartstats.llm.language import identify_languages, train_language_model
from chartstats.llm.viterbi import decode_spans
from chartstats.workspace import create_local_df
from tests.llm.corpora import collect_by_id, make_docs_df, random_text, read_table_rows

LABELLED_SCHEMA = "text STRING, lang STRING"

# Three synthetic languages, distinguished by their alphabets.
LETTERS = {"aa": "abcdefgh", "bb": "efghijklm", "cc": "бвгдежз"}


def make_sentence(lang, n_words, seed=0):
    return random_text(f"{lang}{seed}", n_words, letters=LETTERS[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [(make_sentence(lang, 2000, seed=1), lang) for lang in LETTERS]
    rows += [(None, "aa"), ("unlabelled", None), ("123", "dd")]
    return train_language_model(create_local_df(spark, rows, LABELLED_SCHEMA))


@pytest.mark.parametrize("spread, penalty", [(30, 40), (2, 50), (1, 5), (30, 0)])
def test_path_scores_match_reference_viterbi(spread, penalty):
    offsets = np.array([0, 0, 1, 700, 700, 705, 1500])
    scores = -np.random.default_rng(spread).integers(0, spread, (3, 1500), np.int32)
    starts, labels = decode_spans(scores, offsets, penalty)
    path = np.repeat(labels, np.diff(np.append(starts, 1500)))
    for start, end in zip(offsets, offsets[1:]):
        best_scores = np.zeros(3)
        for emission_scores in scores[:, start:end].T:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + emission_scores
            )
        doc_path = path[start:end]
        n_switches = np.count_nonzero(np.diff(doc_path))
        assert (
            scores[doc_path, np.arange(start, end)].sum() - penalty * n_switches
            == best_scores.max()
        )


def test_held_out_accuracy(spark, sample_dir):
    rows = collect_by_id(document_languages(spark, sample_dir))
    docs = read_table_rows(sample_dir, "documents")
    is_correct = [
        rows[d["doc_id"]].lang_pred == d["lang"]
        for d in docs
        if rows[d["doc_id"]].held_out
    ]
    assert len(rows) == len(docs) and len(is_correct) > len(docs) / 5
    assert np.mean(is_correct) >= 0.98
    assert all(0 <= row.score <= 1 for row in rows.values())


def test_splits_mixed_text_at_language_boundaries(spark, model):
    segments = [
        ("aa", make_sentence("aa", 30)),
        ("cc", make_sentence("cc", 1)),
        ("bb", make_sentence("bb", 60)),
    ]
    text = "😀 " + "! ".join(sentence for _, sentence in segments)
    row = identify_languages(make_docs_df(spark, [text]), model).first()
    assert [
        (span.lang, text[span.start : span.end]) for span in row.lang_spans
    ] == segments
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(60 / 91))


def test_switch_penalty_ignores_single_foreign_word_in_same_script(spark, model):
    docs_df = make_docs_df(
        spark, [f"{make_sentence('aa', 9)} klmijk {make_sentence('aa', 9)}"]
    )
    assert len(identify_languages(docs_df, model).first().lang_spans) == 1
    assert (
        len(identify_languages(docs_df, model, switch_penalty=1).first().lang_spans)
        == 3
    )


def test_handles_edge_case_rows(spark, model):
    assert sorted(model.languages) == ["aa", "bb", "cc"]
    texts = [
        None,
        "",
        "12 + \u0301",
        "漢字",
        "ABCD",
        "ABCD",
        (make_sentence("bb", 500) + " ") * 700,
    ]
    docs_df = make_docs_df(spark, texts).selectExpr(
        "*", "1 AS score", "2 AS lang_pred", "3 AS `a.b`"
    )
    rows = collect_by_id(identify_languages(docs_df, model))
    assert [rows[i][2:] for i in range(3)] == [(3, "und", 0, [])] * 3
    assert (rows[3].lang_pred, rows[3].score) == (model.languages[0], 0)
    assert rows[4].lang_pred == "aa" and rows[4][1:] == rows[5][1:]
    assert (rows[6].lang_pred, rows[6].lang_spans[-1].end) == ("bb", len(texts[6]) - 1)
    assert identify_languages(docs_df.limit(0), model).count() == 0


def test_empty_training_set_and_max_languages_limit(spark):
    labelled_df = create_local_df(
        spark, [("one", "aa"), ("two", "bb")], LABELLED_SCHEMA
    )
    row = identify_languages(
        labelled_df, train_language_model(labelled_df.limit(0))
    ).first()
    assert (row.lang_pred, row.score) == ("und", 0)
    with pytest.raises(ValueError, match="languages"):
        train_language_model(labelled_df, max_languages=1)
