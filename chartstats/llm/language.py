"""Identifies the language of a text, and of each span in a mixed-language text.

Each word's candidates are limited to the languages that use its script. Character n-grams score
the word for each candidate, and the Viterbi algorithm selects the highest-scoring label sequence,
applying a penalty for every language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from chartstats.llm.arrays import (
    grouped_array,
    mix_hashes,
    lengths_to_offsets,
    offsets_to_row_indices,
    lookup_indices,
    struct_array,
)
from chartstats.llm.frames import broadcast_model, to_valid_text, with_struct_fields
from chartstats.llm.texts import (
    CHUNK_BYTES,
    Texts,
    Words,
    build_character_mask,
    chunk_slices,
    map_chunks,
)
from chartstats.llm.viterbi import decode_spans
from chartstats.workspace import checkpoint, collect_at_most

UNDETERMINED = "und"

# Unicode ranges for each script. Letters outside these ranges share one catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_N_SCRIPTS = len(SCRIPT_RANGES) + 2

# Each language's count vector has one slot per n-gram hash bucket, followed by one per script.
_N_BUCKETS = 1 << 16
_N_COUNTS = _N_BUCKETS + _N_SCRIPTS
_SMOOTHING = 0.01

# Scores are quantized to integer units of 1/16 nat so the best path is independent of batching.
_UNITS_PER_NAT = 16
_MAX_NATS_PER_WORD = 8
_EXCLUDED_SCORE = -(1 << 20)

_RESULT_SCHEMA = """lang_pred string, score double,
    lang_spans array<struct<start: bigint, end: bigint, lang: string, confidence: double>>"""


class _Alphabet:
    """Lookup tables of word characters and their scripts, indexed by code point."""

    def __init__(self) -> None:
        self.is_letter = build_character_mask(r"\p{L}")
        self.scripts = np.ones(len(self.is_letter), np.uint8)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=2):
            for low, high in ranges:
                self.scripts[low : high + 1] = script_id
        self.scripts[~build_character_mask(r"[\p{L}\p{M}]")] = 0


class _WordFeatures:
    """Vocabulary features: script and letter count per word, and n-gram buckets per character."""

    def __init__(self, words: Words, alphabet: _Alphabet) -> None:
        vocabulary = Texts(words.folded_vocabulary())
        code_points = vocabulary.code_points()
        self.offsets = vocabulary.characters_before()[vocabulary.offsets]
        self.scripts = alphabet.scripts[code_points[self.offsets[:-1]]]
        self.n_letters = np.diff(
            lengths_to_offsets(alphabet.is_letter[code_points])[self.offsets]
        )
        unigrams = code_points.astype(np.uint64)
        prev_chars = np.roll(unigrams, 1)
        next_chars = np.roll(unigrams, -1)
        prev_chars[self.offsets[:-1]] = next_chars[self.offsets[1:] - 1] = ord(" ")
        bigrams = unigrams | prev_chars << 21
        ngrams = (unigrams, bigrams, bigrams | next_chars << 42)
        self.buckets = [
            mix_hashes(ngram).view(np.int64) & _N_BUCKETS - 1 for ngram in ngrams
        ]


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram bucket log probabilities and script usage flags."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray
    alphabet: _Alphabet


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    min_script_share: float = 0.02,
    max_languages: int = 512,
) -> LanguageModel:
    """Trains a model by counting character 1-, 2- and 3-grams and scripts in labelled texts.

    A language is a candidate for any script that makes up at least ``min_script_share`` of its
    letters. Counts are pre-aggregated within each task, so skew towards one language adds no cost.
    The model takes 256 KiB per language regardless of corpus size. To bound the broadcast size,
    more than ``max_languages`` distinct labels raises an error.

    Rows with no label or no letters are ignored, and duplicate rows are counted each time. Empty
    input produces a model with no languages.
    """
    alphabet = _Alphabet()
    alphabet_broadcast = broadcast_model(docs.sparkSession, alphabet)
    counts = checkpoint(
        docs.select(
            col(language).cast("string").alias("lang"),
            to_valid_text(text).alias("text"),
        )
        .filter("lang IS NOT NULL")
        .mapInArrow(
            lambda batches: _count_ngrams_and_scripts(
                batches, alphabet_broadcast.value
            ),
            "lang string, slot bigint, n bigint",
        )
        .groupBy("lang", "slot")
        .agg(F.sum("n").alias("n"))
    )
    totals = collect_at_most(
        counts.groupBy("lang").sum("n"), max_languages, "languages"
    )
    languages = [lang for lang, _ in sorted(totals, key=lambda row: (-row[1], row[0]))]
    labels, slots, slot_counts = (
        column.combine_chunks() for column in counts.toArrow().columns
    )
    count_matrix = np.zeros((len(languages), _N_COUNTS), np.float32)
    count_matrix[
        lookup_indices(labels, pa.array(languages, labels.type)), slots.to_numpy()
    ] = slot_counts.to_numpy()
    ngram_freqs, script_shares = (
        part / part.sum(axis=1, keepdims=True).clip(1)
        for part in np.hsplit(count_matrix, [_N_BUCKETS])
    )
    # Use the same smoothing floor for every language so unseen n-grams don't bias the prediction.
    log_probabilities = np.log((1 - _SMOOTHING) * ngram_freqs + _SMOOTHING / _N_BUCKETS)
    return LanguageModel(
        languages, log_probabilities, script_shares >= min_script_share, alphabet
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Adds or replaces the ``lang_pred``, ``score`` and ``lang_spans`` columns.

    Each span covers code points [start, end) from its first word to its last. ``switch_penalty``
    is in nats, and each word penalizes a language that uses its script by at most 8 nats.
    ``lang_pred`` is the language with the most letters; ties go to the one with the most training
    text. ``score`` is its share of all letters, weighted by span confidence. Letters in a script
    unknown to the model don't exclude any language, but they lower the score.

    Null texts and texts with no letters get "und", a score of 0 and no spans, as do all texts if
    the model has no languages. Preserves all rows, including duplicates, and needs no shuffle.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    penalty = round(switch_penalty * _UNITS_PER_NAT)
    chunk_bytes = 8 * CHUNK_BYTES // max(8, len(model.languages))

    @arrow_udf(_RESULT_SCHEMA)
    def identify(texts: pa.Array) -> pa.Array:
        return map_chunks(
            lambda chunk: _predict_languages(chunk, model_broadcast.value, penalty),
            texts,
            chunk_bytes,
        )

    return with_struct_fields(docs, identify(to_valid_text(text)))


def _count_ngrams_and_scripts(
    batches: Iterator[pa.RecordBatch], alphabet: _Alphabet
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = np.zeros(_N_COUNTS)
            for row_slice in chunk_slices(texts):
                chunk = Texts(texts[row_slice])
                words = chunk.words(chunk.classify(alphabet.scripts))
                features = _WordFeatures(words, alphabet)
                word_counts = np.bincount(words.ids) * (features.n_letters > 0)
                char_weights = word_counts[offsets_to_row_indices(features.offsets)]
                for buckets in features.buckets:
                    counts += np.bincount(buckets, char_weights, _N_COUNTS)
                letter_counts = word_counts * features.n_letters
                counts[_N_BUCKETS:] += np.bincount(
                    features.scripts, letter_counts, _N_SCRIPTS
                )
            slots = np.flatnonzero(counts)
            labels = pa.repeat(language, len(slots))
            yield pa.record_batch(
                {"lang": labels, "slot": slots, "n": counts[slots].astype(int)}
            )


def _score_words(features: _WordFeatures, model: LanguageModel) -> np.ndarray:
    """Scores each vocabulary word per language, relative to the word's best candidate language."""
    scores = np.zeros((len(model.languages), len(features.scripts)), np.float32)
    for row, log_probs in zip(scores, model.log_probabilities):
        char_scores = sum(log_probs[buckets] for buckets in features.buckets) / len(
            features.buckets
        )
        row[:] = np.add.reduceat(char_scores, features.offsets[:-1])
    is_candidate = model.uses_script[:, features.scripts]
    is_informative = is_candidate.any(axis=0) & (features.n_letters > 0)
    scores -= scores.max(axis=0, where=is_candidate, initial=-np.inf)
    quantized = np.rint(scores.clip(-_MAX_NATS_PER_WORD, 0) * _UNITS_PER_NAT).astype(
        np.int32
    )
    return np.where(is_candidate, quantized, _EXCLUDED_SCORE) * is_informative


def _predict_languages(chunk: pa.Array, model: LanguageModel, penalty: int) -> pa.Array:
    texts = Texts(chunk if model.languages else pa.repeat("", len(chunk)))
    languages = pa.array([*model.languages, UNDETERMINED])
    words = texts.words(texts.classify(model.alphabet.scripts))
    features = _WordFeatures(words, model.alphabet)
    scores = _score_words(features, model).take(words.ids, axis=1)
    starts, labels = decode_spans(scores, words.offsets, penalty)
    ends = np.append(starts, len(words.ids))[1:]
    row_indices = np.searchsorted(words.offsets, starts, "right") - 1

    span_scores = (
        np.add.reduceat(scores, starts, axis=1, dtype=np.int64) / _UNITS_PER_NAT
    )
    confidence = np.exp(
        span_scores[labels, np.arange(len(labels))] - np.logaddexp.reduce(span_scores)
    )
    is_known_script = model.uses_script.any(axis=0)[features.scripts]
    letter_counts, weighted_counts = np.zeros((2, len(chunk), len(languages)))
    n_known_letters = np.add.reduceat(
        (features.n_letters * is_known_script)[words.ids], starts
    )
    np.add.at(
        letter_counts,
        (row_indices, labels),
        np.add.reduceat(features.n_letters[words.ids], starts),
    )
    np.add.at(weighted_counts, (row_indices, labels), n_known_letters * confidence)
    n_letters = letter_counts.sum(axis=1)
    predictions = np.where(
        n_letters > 0, letter_counts.argmax(axis=1), len(model.languages)
    )

    char_offsets = texts.characters_before()
    text_starts = char_offsets[texts.offsets[row_indices]]
    spans = struct_array(
        start=char_offsets[words.byte_starts[starts]] - text_starts,
        end=char_offsets[words.byte_ends[ends - 1]] - text_starts,
        lang=languages.take(labels),
        confidence=confidence,
    )
    has_letters = n_letters[row_indices] > 0
    return struct_array(
        lang_pred=languages.take(predictions),
        score=weighted_counts[np.arange(len(chunk)), predictions] / n_letters.clip(1),
        lang_spans=grouped_array(
            row_indices[has_letters], len(chunk), spans.filter(has_letters)
        ),
    )
