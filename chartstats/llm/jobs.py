"""Jobs that apply each operator to a full corpus table. Every job takes (spark, data_dir)."""

import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, lit

from chartstats.llm import bpe
from chartstats.llm.arrays import struct_array
from chartstats.llm.chat import build_perspective_examples
from chartstats.llm.decontamination import find_contamination
from chartstats.llm.fingerprints import fingerprint
from chartstats.llm.frames import in_small_batches, with_struct_fields
from chartstats.llm.language import identify_languages, train_language_model
from chartstats.llm.near_duplicates import find_near_duplicate_groups
from chartstats.llm.suffix_tree import score_texts, train_suffix_tree
from chartstats.llm.tables import read_corpus
from chartstats.llm.token_counts import count_tokens, paragraph_sections
from chartstats.llm.toxicity import ClassifierChain, score_toxicity, train_chain
from chartstats.llm.urls import filter_urls
from chartstats.workspace import create_local_df

# A document is flagged as toxic if its predicted probability exceeds this threshold.
TOXICITY_THRESHOLD = 0.5

# Default URL rules, as (host + path prefix, verdict) pairs.
URL_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with that participant's loss mask."""
    return build_perspective_examples(read_corpus(spark, data_dir, "conversations"))


@in_small_batches
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", _in_fold(2, of=4))
    model = train_language_model(docs.filter("NOT held_out"))
    predictions_df = identify_languages(docs, model)
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "lang_spans"
    )


@in_small_batches
def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning the SHA-256 of its token ids and decoded text."""

    @arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def compute_digests(round_trip: pa.Array) -> pa.Array:
        def sha256(values: Iterable) -> pa.Array:
            return pa.array(
                [hashlib.sha256(value).hexdigest() for value in values], pa.string()
            )

        token_ids, decoded_texts = round_trip.flatten()
        return struct_array(
            n_tokens=token_ids.value_lengths().cast(pa.int64()),
            ids_sha256=sha256(ids.values.to_numpy().astype("<u4") for ids in token_ids),
            decoded_sha256=sha256(text.as_buffer() for text in decoded_texts),
        )

    round_trip = bpe.round_trip(spark, bpe.Tokenizer.load())
    digests_df = with_struct_fields(
        read_corpus(spark, data_dir), compute_digests(round_trip)
    )
    return digests_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


@in_small_batches
def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag one document per group to keep."""
    return find_near_duplicate_groups(read_corpus(spark, data_dir))


@in_small_batches
def paragraph_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens by paragraph."""
    return count_tokens(
        read_corpus(spark, data_dir), bpe.Tokenizer.load(), paragraph_sections()
    )


@in_small_batches
def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for low quality and then for toxicity, and flag the toxic ones."""
    docs = read_corpus(spark, data_dir)
    return score_toxicity(docs, train_toxicity_chain(docs, data_dir)).select(
        "doc_id",
        (col("p_toxic") > TOXICITY_THRESHOLD).alias("is_toxic"),
        "p_toxic",
        "p_low_quality",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each page as allowed or blocked based on its URL."""
    rules = create_local_df(spark, URL_RULES, "rule STRING, verdict STRING")
    return filter_urls(read_corpus(spark, data_dir, "pages"), rules)


@in_small_batches
def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the benchmark items found in each document and list the spans to remove."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(read_corpus(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "hit_spans",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weighted MinHash fingerprint for each document, for estimating similarity."""
    return fingerprint(read_corpus(spark, data_dir))


@in_small_batches
def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a suffix tree language model trained on 80% of the documents."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(1, of=5)
    model = train_suffix_tree(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def train_toxicity_chain(docs: DataFrame, data_dir: str) -> ClassifierChain:
    """Train a classifier chain on the corpus's low-quality and toxicity labels."""
    labels = read_corpus(docs.sparkSession, data_dir, "labels")
    labels = labels.selectExpr("doc_id", "quality = 0 AS low_quality", "toxic")
    return train_chain(docs, labels, ["low_quality", "toxic"])


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold
