"""Test CSV field and record parsing against the character-by-character reference parser."""

import itertools
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chartstats.functions import csv
from chartstats.operators import parsing, records
from chartstats.workspace import create_local_df
from tests import plain_csv
from tests.helpers import csv_line, make_lines_df, collect_sorted_tuples

# All strings up to length six over the dialect's special characters and one non-ASCII letter.
SHORT_TEXTS = [
    "".join(chars)
    for length in range(7)
    for chars in itertools.product('",\\é\r', repeat=length)
]


def parsed(spark, lines):
    parsed_df = parsing.parse_csv_lines(make_lines_df(spark, {1: lines})).selectExpr(
        "line", csv.unquote_all("raw_fields"), csv.is_unbalanced("line")
    )
    return {
        line: (fields, is_unbalanced)
        for line, fields, is_unbalanced in parsed_df.collect()
    }


def assert_records_match(spark, files, step=None):
    actual = records.read_csv_records(make_lines_df(spark, files, step))
    expected = [
        (file_id, *row)
        for file_id, lines in files.items()
        for row in plain_csv.records(lines)
    ]
    assert collect_sorted_tuples(actual) == sorted(expected, key=repr)


def test_all_short_lines_match_reference_parser(spark):
    actual = parsed(spark, SHORT_TEXTS)
    for line in SHORT_TEXTS:
        fields = plain_csv.fields(line.removesuffix("\r"))
        assert actual[line] == (fields, fields is None), repr(line)


@pytest.mark.parametrize(
    ("line", "fields"),
    [
        ('x,"a ""b"", c",y', ["x", 'a "b", c', "y"]),
        (r'x,"a \"b\", c",y', ["x", 'a "b", c', "y"]),
        (r'"a\\",b\c', [r"a\\", r"b\c"]),
        (' "a,b" ,,\r', [' "a,b" ', "", ""]),
        ('"a\u2028b",\x85', ["a\u2028b", "\x85"]),
        ('x,"open', None),
    ],
)
def test_parses_quoted_and_escaped_fields(spark, line, fields):
    assert parsed(spark, [line])[line][0] == fields


def test_long_lines_do_not_cause_regex_stack_overflow(spark):
    lines = ['"' + 'a"",\\"' * 50_000 + '"', '"a",' * 50_000, "\\" * 100_001 + '",']
    lines.append('"' + "," * 100_000)
    actual = parsed(spark, lines)
    assert [actual[line][0] for line in lines] == [
        plain_csv.fields(line) for line in lines
    ]


@pytest.mark.parametrize(
    "step", [None, 10**15], ids=["true offsets", "a block per line"]
)
def test_parses_records_across_block_boundaries(spark, either_plan, step):
    rng = random.Random(0)
    choices = [csv_line()] * 6 + [
        'a,"open',
        'shut",b\r',
        "",
        "\r",
        "x,y",
        csv_line(title='"'),
    ]
    assert_records_match(
        spark,
        {file_id: rng.choices(choices, k=40 * file_id) for file_id in range(12)},
        step,
    )


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.text('",\\a \r', max_size=5), max_size=8), min_size=20, max_size=40
    )
)
def test_arbitrary_text_matches_reference_parser(spark, files):
    assert_records_match(spark, dict(enumerate(files)), step=20_000)


def test_unclosed_record_keeps_only_first_line(spark):
    lines = make_lines_df(spark, {1: ["a", 'b,"open\r', *[csv_line()] * 500], 2: ["c"]})
    assert collect_sorted_tuples(
        records.read_records(lines), "record", "n_lines", "is_closed"
    ) == [
        ("a", 1, True),
        ('b,"open', 501, False),
        ("c", 1, True),
    ]


def test_split_records_matches_reference_parser(spark):
    texts = ["".join(chars) for chars in itertools.product('"\\a\r\n', repeat=5)]
    bodies = create_local_df(spark, zip(texts), "body STRING")
    for body, raw_records in bodies.selectExpr(
        "body", csv.split_records("body")
    ).collect():
        expected = [record[-1] for record in plain_csv.records(body.split("\n"))]
        assert [
            plain_csv.fields(raw_record) for raw_record in raw_records
        ] == expected, repr(body)


def test_split_lines(spark):
    bodies = [None, "", "\n\n", "\na\n\nb\r\n \n\n"]
    lines = parsing.split_lines(
        create_local_df(spark, enumerate(bodies), "id INT, body STRING"), "body"
    )
    last_body_rows = [(3, *line) for line in enumerate(["", "a", "", "b\r", " "])]
    assert collect_sorted_tuples(lines) == [(1, 0, ""), *last_body_rows]
