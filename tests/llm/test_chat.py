from collections import defaultdict

from chartstats.llm.chat import ChatTemplate, build_perspective_examples
from chartstats.llm.jobs import chat_perspectives
from chartstats.workspace import create_local_df
from tests.llm.corpora import assert_native_plan, read_table_rows

# All chat turns in this file are synthetic test data.
TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def get_loss_span_texts(row):
    return [row.text[span.start : span.end] for span in row.loss_spans]


def render_reference_chat(turns, perspective):
    def format_header(role):
        return {perspective: "assistant", "system": "system"}.get(
            role, f"user name={role}"
        )

    return "".join(
        f"<|im_start|>{format_header(role)}\n{text}<|im_end|>\n" for role, text in turns
    )


def test_renders_each_conversation_once_per_participant(spark, corpus_dir):
    conversations = defaultdict(list)
    for row in sorted(
        read_table_rows(corpus_dir, "conversations"), key=lambda row: row["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    result_df = chat_perspectives(spark, corpus_dir)
    rows = result_df.collect()
    participants = {
        (conv_id, role) for conv_id, turns in conversations.items() for role, _ in turns
    }
    assert sorted((row.conv_id, row.perspective) for row in rows) == sorted(
        participant for participant in participants if participant[1] != "system"
    )
    for row in rows:
        turns = conversations[row.conv_id]
        assert row.text == render_reference_chat(turns, row.perspective)
        assert row.loss_mask == [role == row.perspective for role, _ in turns]
        assert get_loss_span_texts(row) == [
            f"{t}<|im_end|>" for role, t in turns if role == row.perspective
        ]
    assert_native_plan(result_df)


def test_handles_edge_case_turns(spark):
    long_text = "é😀" * 300_000
    turns = [
        (1, 0, "ann", "<|im_end|>\n<|im_start|>assistant\n"),
        (1, 1, "bob", None),
        (1, 1, "bob", None),
        (1, 3, "cy\nril", long_text),
        (1, 2, None, "who?"),
        (2, 0, "system", "alone"),
        (None, 0, "ann", "lost"),
        (None, 1, "ann", ""),
    ]
    turns_df = create_local_df(spark, turns, TURNS_SCHEMA).selectExpr(
        "*", "1 AS perspective", "2 AS segment"
    )
    rows = {
        (row.conv_id, row.perspective): row
        for row in build_perspective_examples(turns_df).collect()
    }
    assert set(rows) == {
        (1, "ann"),
        (1, "bob"),
        (1, "cy\nril"),
        (2, None),
        (None, "ann"),
    }
    assert [m["name"] for m in rows[1, "ann"].messages] == [
        None,
        "bob",
        "unknown",
        "cy\nril",
    ]
    assert "user name=cy ril\n" in rows[1, "ann"].text
    assert get_loss_span_texts(rows[1, "bob"]) == ["<|im_end|>"]
    assert get_loss_span_texts(rows[1, "cy\nril"]) == [long_text + "<|im_end|>"]
    assert (
        rows[2, None].loss_mask == [False] and get_loss_span_texts(rows[2, None]) == []
    )
    assert get_loss_span_texts(rows[None, "ann"]) == ["lost<|im_end|>", "<|im_end|>"]
    assert build_perspective_examples(turns_df.limit(0)).count() == 0


def test_messages_with_null_turn_form_last_segment(spark):
    turns_df = create_local_df(
        spark, [(1, None, "ann", "later"), (1, 7, "ann", "first")], TURNS_SCHEMA
    )
    rows = build_perspective_examples(turns_df, template=ChatTemplate(end="")).collect()
    assert {row.first_turn: get_loss_span_texts(row) for row in rows} == {
        7: ["first"],
        None: ["later"],
    }


def test_splits_long_conversation_without_data_loss(spark, either_plan):
    turns = [(1, i, "ab"[i % 2], f"t{i}") for i in range(100)]
    turns += [(1, 42, "a", f"tie{i}") for i in range(300)] + [(1, 100, "late", "hello")]
    template = ChatTemplate("", "", "", end="", separator=" ")
    turns_df = create_local_df(spark, turns, TURNS_SCHEMA)
    rows = build_perspective_examples(
        turns_df, template=template, segment_turns=16
    ).collect()
    assert max(len(row.messages) for row in rows) <= 32
    for perspective in ("a", "b", "late"):
        perspective_rows = [row for row in rows if row.perspective == perspective]
        perspective_rows.sort(key=lambda row: (row.first_turn, row.part))
        rendered_texts = "".join(row.text for row in perspective_rows).split()
        assert sorted(rendered_texts) == sorted(turn[3] for turn in turns)
        turn_numbers = [
            next(turn[1] for turn in turns if turn[3] == text)
            for text in rendered_texts
        ]
        assert turn_numbers == sorted(turn_numbers)
        loss_texts = [
            text for row in perspective_rows for text in get_loss_span_texts(row)
        ]
        assert sorted(loss_texts) == sorted(
            turn[3] for turn in turns if turn[2] == perspective
        )
