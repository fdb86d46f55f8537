import pytest

import corpus_pipeline
from chartstats.workspace import create_local_df
from tests.llm.corpora import collect_by_id, random_text

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
CONFLICTING_COLUMNS = ("score", "kept", "row", "n_hit", "p_toxic", "decoded", "count")
BENCHMARK_PASSAGE = random_text("benchmark", 30)

# "snarf" is a synthetic stand-in for a toxic word.
TEXTS = {
    **{i: f"{random_text(i, 40)} {'snarf' * (i < 10)}" for i in range(40)},
    40: f"{random_text(40, 40)} Snarf!",
    41: None,
    42: "",
    43: "1 + 2",
    44: "漢字だけの文",
    45: f"{random_text(20, 40)} too",
    46: f"{random_text(46, 40)} {BENCHMARK_PASSAGE}. The end",
    47: BENCHMARK_PASSAGE,
    48: random_text(48, 60_000),
    None: random_text("no id", 40),
}


def write_corpus(spark, data_dir, texts):
    rows = [(i, text, None if i == 21 else "en", None, 7) for i, text in texts]
    extra_columns = [f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS]
    labels = [(i, None, int(i < 10)) for i in range(40)]
    tables = {
        "documents": create_local_df(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
            "*", *extra_columns
        ),
        "labels": create_local_df(
            spark, labels, "doc_id BIGINT, quality INT, toxic INT"
        ),
        "benchmark": create_local_df(
            spark, [(1, BENCHMARK_PASSAGE)], "item_id BIGINT, text STRING"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return tables["documents"]


def test_each_stage_processes_previous_stage_output(
    spark, tmp_path, out, library_tokenizer
):
    docs_df = write_corpus(spark, tmp_path, [*TEXTS.items(), (22, TEXTS[22])])
    encoded_df = corpus_pipeline.run(spark, str(tmp_path), out)
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    previous_rows, expected_dropped_ids = collect_by_id(docs_df), [
        {*range(10), 40},
        {41, 42, 43, 44},
        {45},
        {47},
    ]
    for stage_number, (name, dropped_ids) in enumerate(
        zip(stage_names, expected_dropped_ids), start=1
    ):
        stage_df = spark.read.parquet(f"{out}/{stage_number}_{name}")
        stage_rows = collect_by_id(stage_df)
        assert (
            stage_df.dtypes == docs_df.dtypes
            and set(previous_rows) - set(stage_rows) == dropped_ids
        )
        changed_ids = {i for i in stage_rows if stage_rows[i] != previous_rows[i]}
        assert changed_ids == ({46} if name == "decontamination" else set())
        previous_rows = stage_rows
    assert previous_rows[46].text == f"{random_text(46, 40)} \n. The end"
    assert previous_rows[46].n_chars == len(previous_rows[46].text)
    assert encoded_df.count() == len(previous_rows)
    for doc_id, row in collect_by_id(encoded_df).items():
        assert row.token_ids == library_tokenizer.encode(previous_rows[doc_id].text).ids
        assert (row.n_tokens, row.round_trips, row.decoded) == (
            len(row.token_ids),
            True,
            "decoded",
        )


def test_handles_empty_corpus_and_does_not_overwrite_output(spark, tmp_path, out):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path), out).count() == 0
    with pytest.raises(Exception, match="already exists"):
        corpus_pipeline.run(spark, str(tmp_path), out)
