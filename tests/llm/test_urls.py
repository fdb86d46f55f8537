import random
import re

from chartstats.llm.jobs import url_verdicts
from chartstats.llm.jobs_sql import URL_VERDICTS_SQL
from chartstats.llm.urls import filter_urls, index_rules
from chartstats.workspace import create_local_df
from tests.helpers import assert_same_rows, collect_sorted_tuples
from tests.llm.corpora import assert_native_plan, run_duckdb

PAGES_SCHEMA = "page_id BIGINT, url STRING"
RULES_SCHEMA = "rule STRING, verdict STRING"


def matches_rule(rule, host, path):
    rule_host, slash, rule_path = rule.partition("/")
    host_pattern = re.escape(rule_host.lower()).replace(r"\*", ".*") or ".*"
    path_pattern = re.escape(slash + rule_path).replace(r"\*", ".*")
    return re.fullmatch(rf"(.*\.)?{host_pattern}", host) and re.match(
        path_pattern, path
    )


def test_verdicts_match_sql(spark, sample_dir):
    result = url_verdicts(spark, sample_dir)
    assert_same_rows(result, run_duckdb(sample_dir, URL_VERDICTS_SQL))
    assert_native_plan(result)


def test_indexed_lookup_matches_brute_force(spark, either_plan):
    rng = random.Random(1)

    def random_address(segments):
        host = ".".join(rng.choices(segments, k=rng.randint(0, 3)))
        return host + "".join(
            f"/{p}" for p in rng.choices([*segments, ""], k=rng.randint(0, 3))
        )

    segments = ["ad", "ads", "bad", "x-ad", "Ad", "a+b", "é"]
    rule_segments = [*segments, "*", "a*", "*d"]
    rules = {
        (random_address(rule_segments), rng.choice(["allow", "block"]))
        for _ in range(150)
    }
    pages = [(i, f"http://{random_address(segments)}?ad/ads") for i in range(600)]
    rows = filter_urls(
        create_local_df(spark, pages, PAGES_SCHEMA),
        create_local_df(spark, rules, RULES_SCHEMA),
    ).collect()
    assert len(rows) == len(pages)
    for row in rows:
        matches = [
            (len(r), v == "block", r, v)
            for r, v in rules
            if matches_rule(r, row.host, row.path)
        ]
        assert (row.rule, row.verdict) == max(matches, default=(0, 0, None, "allow"))[
            2:
        ]


def test_rules_are_indexed_by_rarest_complete_token(spark):
    rules = [
        ("example.com/ads/top", "block"),
        ("*ample.com/", "block"),
        ("*/x*", "block"),
    ]
    tokens = [("com",)] * 9 + [("example",)] * 3 + [("ads",)] * 5
    index = index_rules(
        create_local_df(spark, rules, RULES_SCHEMA),
        create_local_df(spark, tokens, "token STRING"),
    )
    assert dict(collect_sorted_tuples(index, "rule", "token")) == {
        "example.com/ads/top": "example",
        "*ample.com/": "com",
        "*/x*": "",
    }


def test_handles_edge_case_urls_and_rules(spark):
    long_path = "/a" * 200_000
    urls = [
        None,
        "",
        "a.net/",
        "HTTP://A.NET/X?y#z",
        "x://a.net?/",
        "x://internet/",
        "x://É.net/",
    ]
    pages = [
        *enumerate(urls),
        (7, f"x://a.net{long_path}"),
        (None, "x://net/"),
        (None, "x://net/"),
    ]
    pages_df = create_local_df(spark, pages, PAGES_SCHEMA).selectExpr(
        "*", "1 AS host", "2 AS rule", "3 AS token"
    )
    rules = [
        ("net/", "allow"),
        ("net/", "block"),
        ("net/", "block"),
        (None, "block"),
        ("/", None),
    ]
    rules_df = create_local_df(spark, [*rules, ("net/*a*a*a*b", "allow")], RULES_SCHEMA)
    assert collect_sorted_tuples(filter_urls(pages_df, rules_df)) == [
        (0, "", "", None, "allow"),
        (1, "", "", None, "allow"),
        (2, "", "", None, "allow"),
        (3, "a.net", "/X", "net/", "block"),
        (4, "a.net", "", None, "allow"),
        (5, "internet", "/", None, "allow"),
        (6, "É.net", "/", "net/", "block"),
        (7, "a.net", long_path, "net/", "block"),
        *[(None, "net", "/", "net/", "block")] * 2,
    ]
    assert filter_urls(pages_df.limit(0), rules_df).count() == 0
    without_rules = filter_urls(pages_df, rules_df.limit(0), default="block")
    assert collect_sorted_tuples(without_rules, "rule", "verdict") == [
        (None, "block")
    ] * len(pages)
