import random
from collections import defaultdict

import pytest

from chartstats.llm.jobs import paragraph_token_counts
from chartstats.llm.token_counts import (
    ALLOCATION_RULES,
    count_tokens,
    concat_fields,
    paragraph_sections,
)
from chartstats.workspace import create_local_df
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import DOCS_SCHEMA, read_table_rows

SECTIONED_DOCS_SCHEMA = (
    f"{DOCS_SCHEMA}, sections ARRAY<STRUCT<name: STRING, start: INT, end: INT>>"
)


def reference_token_share(rule, token_span, section_span):
    if rule == "proportional":
        return len(set(token_span) & set(section_span)) / len(token_span)
    return (
        token_span[{"first": 0, "last": -1, "middle": (len(token_span) - 1) // 2}[rule]]
        in section_span
    )


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_token_allocation_matches_tokenizers_library_offsets(
    spark, tokenizer, library_tokenizer, rule
):
    rng = random.Random(rule)
    fragments = [" information", "é", "😀", "漢", " the", "\n", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(30)]
    bounds = [sorted(rng.choices(range(-3, 70), k=2)) for _ in range(6)]
    rows = [
        (i, text, [("part", *pair) for pair in bounds]) for i, text in enumerate(texts)
    ]
    result_rows = count_tokens(
        create_local_df(spark, rows, SECTIONED_DOCS_SCHEMA), tokenizer, "sections", rule
    ).collect()
    assert len(result_rows) == len(texts) * len(bounds)
    for row in result_rows:
        token_spans = [
            range(*span) for span in library_tokenizer.encode(texts[row.doc_id]).offsets
        ]
        section_span = range(*bounds[row.section_no])
        overlaps = [
            reference_token_share("proportional", span, section_span)
            for span in token_spans
        ]
        assert row.n_tokens == pytest.approx(
            sum(reference_token_share(rule, span, section_span) for span in token_spans)
        )
        assert row.n_inside == overlaps.count(1)
        assert row.n_crossing == sum(0 < overlap < 1 for overlap in overlaps)
        assert row.doc_tokens == len(token_spans)


def test_paragraphs_cover_text_and_token_counts_sum_to_total(
    spark, corpus_dir, library_tokenizer
):
    sections_by_doc = defaultdict(list)
    for row in (
        paragraph_token_counts(spark, corpus_dir).orderBy("section_no").collect()
    ):
        sections_by_doc[row.doc_id].append(row)
    for doc in read_table_rows(corpus_dir, "documents"):
        sections = sections_by_doc[doc["doc_id"]]
        assert (
            "".join(doc["text"][row.start : row.end] for row in sections) == doc["text"]
        )
        assert [row.section for row in sections] == ["lead"] + ["body"] * (
            len(sections) - 1
        )
        assert sum(row.n_tokens for row in sections) == len(
            library_tokenizer.encode(doc["text"])
        )


def test_token_spanning_two_fields_is_counted_once(spark, tokenizer):
    fields_df = create_local_df(
        spark, [(1, "hel", None, "lo")], "doc_id INT, a STRING, b STRING, c STRING"
    )
    concatenated_df = concat_fields(fields_df, ["a", "b", "c"], separator="")
    counts_df = count_tokens(concatenated_df, tokenizer, "sections", "proportional")
    assert collect_sorted_tuples(counts_df, "section", "n_tokens") == [
        ("a", 0.6),
        ("b", 0.0),
        ("c", 0.4),
    ]


def test_handles_edge_case_rows(spark, tokenizer):
    rows = [
        (1, None, [("a", 0, 5)]),
        (2, "one two", None),
        (
            3,
            "one two",
            [None, (None, 3, None), ("reversed", 5, 1), ("no start", None, 3)],
        ),
        (4, " word" * 500_000, [("all", 0, 2**31 - 1)]),
        *[(None, "", [])] * 2,
    ]
    docs_df = create_local_df(spark, rows, SECTIONED_DOCS_SCHEMA).selectExpr(
        "*", "1 AS n_tokens", "2 AS id", "3 AS col"
    )
    counts_df = count_tokens(docs_df, tokenizer, "sections")
    assert collect_sorted_tuples(
        counts_df, "doc_id", "section_no", "n_tokens", "doc_tokens"
    ) == [
        (1, 0, 0, 0),
        (2, None, 0, 2),
        *[(3, section_no, 0, 2) for section_no in range(4)],
        (4, 0, 500_000, 500_000),
        *[(None, None, 0, 0)] * 2,
    ]
    assert count_tokens(docs_df.limit(0), tokenizer, paragraph_sections()).count() == 0
    with pytest.raises(ValueError, match="rule"):
        count_tokens(docs_df, tokenizer, "sections", "nearest")
