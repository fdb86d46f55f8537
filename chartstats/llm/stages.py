"""Pipeline stages that turn raw documents into training tokens. Each takes (spark, docs, data_dir).

``docs`` has the columns doc_id, text, lang and n_chars. Every stage except ``tokenize`` preserves
its input columns and, unless noted, their values, even if their names collide with an operator's
output columns. Duplicate rows are evaluated identically, and empty input produces empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, max_by, size, struct, when

from chartstats.llm import bpe
from chartstats.llm.decontamination import remove_contamination
from chartstats.llm.frames import in_small_batches, to_valid_text, with_struct_fields
from chartstats.llm.jobs import TOXICITY_THRESHOLD, train_toxicity_chain
from chartstats.llm.language import identify_languages, train_language_model
from chartstats.llm.near_duplicates import find_near_duplicate_groups
from chartstats.llm.tables import read_corpus
from chartstats.llm.toxicity import score_toxicity
from chartstats.operators.joins import join_lookup
from chartstats.sources.filesystem import escape_glob
from chartstats.workspace import materialize, resolve_output_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Trains a classifier chain on the labelled documents and drops documents it scores as toxic.

    Null and empty texts are kept unless most texts with no informative terms are labelled toxic.
    If there are no labels, all documents are kept.
    """
    scored = score_toxicity(_wrap_rows(docs), train_toxicity_chain(docs, data_dir))
    return scored.filter(col("p_toxic") <= TOXICITY_THRESHOLD).select("row.*")


@in_small_batches
def drop_unidentified(
    spark: SparkSession, docs: DataFrame, data_dir: str, min_score: float = 0.25
) -> DataFrame:
    """Drops documents that don't match any language present in the ``lang`` column.

    A text is dropped if it is null, has no letters, or its predicted language scores below
    ``min_score`` (e.g. an unknown script). A null or incorrect ``lang`` alone never drops a
    document. If no document has a ``lang``, only texts with no letters are dropped.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(to_valid_text("text").rlike(r"\p{L}"))
    predictions = identify_languages(_wrap_rows(docs), model)
    return predictions.filter(col("score") >= min_score).select("row.*")


@in_small_batches
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicates documents, keeping the lowest id in each near-duplicate group.

    Texts with no words and rows with a null id are never grouped and are kept. If multiple rows
    share a kept id, only the one whose text sorts last is retained.
    """
    duplicate_ids = materialize(
        find_near_duplicate_groups(docs)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
        .drop("count"),
        "count_if(kept) AS n_repeated",
    )
    flagged = join_lookup(_wrap_rows(docs), duplicate_ids, ["doc_id"], "left")
    deduplicated = flagged.filter("kept IS NULL").select("row")
    if duplicate_ids.totals.n_repeated:
        max_text_row = max_by("row", to_valid_text("text"))
        deduplicated = deduplicated.union(
            flagged.filter("kept").groupBy("doc_id").agg(max_text_row).drop("doc_id")
        )
    return deduplicated.select("row.*")


@in_small_batches
def cut_benchmark_text(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replaces each benchmark passage with a newline and recomputes ``n_chars`` for changed rows.

    No benchmark n-gram remains, including any that a removal would create. Documents that lose all
    their words are dropped. All others are kept, including null and empty texts.
    """
    cleaned = remove_contamination(
        _wrap_rows(docs), read_corpus(spark, data_dir, "benchmark")
    )
    retained = cleaned.filter("n_removed = 0 OR n_left > 0")
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return retained.select(row.alias("row")).select("row.*")


@in_small_batches
def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces ``text`` with ``token_ids``, ``n_tokens`` and a ``round_trips`` decoding check.

    Existing columns with those names are overwritten. Null and empty texts produce no tokens.
    """
    encoded = with_struct_fields(
        _wrap_rows(docs), bpe.round_trip(spark, bpe.Tokenizer.load())
    )
    row = (
        col("row")
        .withField("token_ids", col("token_ids"))
        .withField("n_tokens", size("token_ids").cast("long"))
        .withField("round_trips", col("decoded") == to_valid_text("text"))
        .dropFields("text")
    )
    return encoded.select(row.alias("row")).select("row.*")


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Runs the named stages in order, each reading the previous stage's Parquet output.

    Each stage's output is written to a new ``<number>_<name>`` directory under ``output_dir``.
    """
    docs = read_corpus(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    for number, (name, stage) in enumerate(stages, start=1):
        result = stage(spark, docs, data_dir)
        path = f"{base_dir}/{number}_{name}"
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(escape_glob(path))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Selects the id, text and a ``row`` struct that protects input columns from overwrites."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
