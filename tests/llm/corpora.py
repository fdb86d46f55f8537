"""Helpers for building small test corpora. All generated text is synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from chartstats.workspace import create_local_df

DOCS_SCHEMA = "doc_id BIGINT, text STRING"


def make_docs_df(spark, texts):
    return create_local_df(spark, enumerate(texts), DOCS_SCHEMA)


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb(data_dir, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def random_words(seed, count, letters="abcdefghijklmnopqrstuvwxyz", length=7):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=length)) for _ in range(count)]


def random_text(seed, count, **options):
    return " ".join(random_words(seed, count, **options))


def spaced_words(text):
    return (text or "").encode().lower().split()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(df)
    )
