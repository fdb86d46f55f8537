"""Predict toxicity categories with a chain of sparse linear classifiers.

Each classifier (link) uses term presence and the probabilities from earlier links as features.
Training uses out-of-fold probabilities, so each link weights its predecessors by how they perform
on unseen texts. Follows Read et al., "Classifier Chains for Multi-label
Classification" (2009).
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_set,
    desc,
    explode_outer,
    row_number,
    xxhash64,
)

from chartstats.functions.sql import exprs
from chartstats.llm.arrays import (
    distinct_pairs,
    grouped_array,
    offsets_to_row_indices,
    lookup_indices,
    struct_array,
)
from chartstats.llm.frames import (
    broadcast_model,
    get_shuffle_partitions,
    to_valid_text,
    with_struct_fields,
)
from chartstats.llm.texts import Texts, map_chunks
from chartstats.workspace import checkpoint

# A word's terms are the word itself and its prefixes of these lengths, to match inflected forms.
_STEM_LENGTHS = (4, 5, 6, 7)

# A term that occurs at least twice, and in at least this fraction of a text's words, also emits a
# second term with the marker appended.
_RECURRENT_SHARE = 0.005
_RECURRENT_MARK = "+"

_MAX_SWEEPS = 200
_CONVERGENCE_TOLERANCE = 1e-3

# A sparse feature column: the example indices and values of its nonzero entries.
_SparseFeature = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category parameters: a bias, one weight per term and one per earlier category."""

    categories: list[str]
    terms: pa.Array
    biases: np.ndarray
    term_weights: np.ndarray
    link_weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of each category for each text."""
        text_idx, term_idx, _ = _extract_text_terms(texts, self.terms)
        probs = np.zeros((len(self.categories), len(texts)))
        for link, weights in enumerate(self.term_weights):
            term_margins = self.biases[link] + np.bincount(
                text_idx, weights[term_idx], len(texts)
            )
            probs[link] = _sigmoid(term_margins + self.link_weights[link] @ probs)
        return probs


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples: int = 20_000,
    terms_per_link: int = 256,
    n_folds: int = 3,
    penalty: float = 0.05,
) -> ClassifierChain:
    """Fit a chain over ``categories``, which name 0/1 columns of ``labels``, in that order.

    Up to ``max_examples`` labelled documents are sampled by id hash, and their text is not
    truncated. Spark counts their terms and selects the ``terms_per_link`` most predictive of the
    category for each link and fold. Only the sparse example-term matrix of the selected terms is
    collected to fit the logistic regressions, with ``penalty`` on both the L1 and L2 norms.
    Term weights are constrained to be non-negative, so benign words cannot offset toxic ones.

    A null label excludes the example from that link only. Duplicate labels for an id resolve to the
    maximum, and rows that share an id form one example with the union of their terms. Null ids are
    dropped. With no examples, every probability is 0.5.
    """
    label_columns = [f"y{link}" for link in range(len(categories))]
    texts = docs.select(
        col(id_column).alias("id"), to_valid_text(text_column).alias("text")
    )
    sampled_labels = checkpoint(
        labels.select(
            id_column, *(col(name).cast("boolean").cast("int") for name in categories)
        )
        .toDF("id", *label_columns)
        .dropna(how="all", subset=label_columns)
        .groupBy("id")
        .agg(*(F.max(column).alias(column) for column in label_columns))
        .join(texts.groupBy("id").count(), "id")
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
        .withColumn(
            "example", row_number().over(Window.orderBy(xxhash64("id"), "id")) - 1
        )
    )
    label_table = (
        sampled_labels.select("example", "count", *label_columns)
        .toArrow()
        .sort_by("example")
    )
    targets = np.array(
        [label_table[column].fill_null(-1).to_numpy() for column in label_columns]
    )
    has_duplicate_ids = (label_table["count"].to_numpy() > 1).any()

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.distinct() if has_duplicate_ids else df

    examples = checkpoint(
        deduplicate(texts.join(broadcast(sampled_labels), "id")).repartition(
            get_shuffle_partitions(docs.sparkSession), "example", "text"
        )
    )
    example_terms = deduplicate(
        examples.select("example", *label_columns, _explode_terms())
    )
    selected_terms = _select_terms(example_terms, targets, n_folds, terms_per_link)
    terms = pa.array(sorted(set().union(*selected_terms.values())), pa.string())
    features_by_term = dict(
        zip(terms.to_pylist(), _build_term_features(examples, terms))
    )

    n_links, n_examples = targets.shape
    example_idx = np.arange(n_examples)
    chain = ClassifierChain(
        list(categories),
        terms,
        np.zeros(n_links),
        np.zeros((n_links, len(terms))),
        np.zeros((n_links, n_links)),
    )
    out_of_fold_probs = np.zeros((n_links, n_examples))
    for link, target in enumerate(targets):
        link_features = [(example_idx, probs) for probs in out_of_fold_probs[:link]]
        for fold in _get_holdout_folds(link, n_links, n_folds):
            holdout_mask = example_idx % n_folds == fold
            term_features = [
                features_by_term[term] for term in selected_terms[link, fold]
            ]
            weights, margins = _fit_logistic_regression(
                link_features,
                term_features,
                target,
                (target >= 0) & ~holdout_mask,
                penalty,
            )
            out_of_fold_probs[link, holdout_mask] = _sigmoid(margins[holdout_mask])
        term_idx = lookup_indices(
            pa.array(selected_terms[link, n_folds], pa.string()), terms
        )
        chain.biases[link] = weights[0]
        chain.link_weights[link, :link] = weights[1 : 1 + link]
        chain.term_weights[link, term_idx] = weights[1 + link :]
    return chain


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, text_column: str = "text"
) -> DataFrame:
    """Add a probability column ``p_<category>`` per category, replacing any of the same name.

    Texts are never truncated. Null or empty text is scored as having no terms. All rows are kept,
    including duplicates, and no shuffle is needed.
    """
    chain_bc = broadcast_model(docs.sparkSession, chain)
    output_columns = [f"p_{category}" for category in chain.categories]

    @arrow_udf(", ".join(f"`{name}` double" for name in output_columns))
    def score(texts: pa.Array) -> pa.Array:
        def score_chunk(chunk: pa.Array) -> pa.Array:
            return struct_array(
                **dict(zip(output_columns, chain_bc.value.probabilities(chunk)))
            )

        return map_chunks(score_chunk, texts)

    return with_struct_fields(docs, score(to_valid_text(text_column)))


def _get_holdout_folds(link: int, n_links: int, n_folds: int) -> range:
    """Return the folds to hold out for a link. The last, ``n_folds``, holds out nothing."""
    return range(0 if link < n_links - 1 else n_folds, n_folds + 1)


def _extract_text_terms(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return distinct (text, term) index pairs and the vocabulary: ``terms``, or else all terms."""
    words = Texts(texts).bare_words()
    terminated_words = pc.binary_join_element_wise(words.folded_vocabulary(), " ", "")
    stems = (
        pc.utf8_slice_codeunits(terminated_words, 0, length) for length in _STEM_LENGTHS
    )
    word_forms = pa.concat_arrays([terminated_words, *stems])
    base_terms = (
        word_forms if terms is None else pc.utf8_rtrim(terms, _RECURRENT_MARK)
    ).unique()
    terms_by_word = (
        lookup_indices(word_forms, base_terms)
        .reshape(1 + len(_STEM_LENGTHS), len(terminated_words))
        .copy()
    )
    terms_by_word[1:][terms_by_word[1:] == terms_by_word[0]] = -1
    has_term = (terms_by_word >= 0).any(axis=0)[words.ids]
    term_idx = terms_by_word[:, words.ids[has_term]]
    keys = (offsets_to_row_indices(words.offsets)[has_term] << 32 | term_idx)[
        term_idx >= 0
    ]
    keys, counts = np.unique(keys, return_counts=True)
    is_recurrent = (counts > 1) & (
        counts >= _RECURRENT_SHARE * np.diff(words.offsets)[keys >> 32]
    )
    keys = np.sort(np.concatenate([keys, keys[is_recurrent] + len(base_terms)]))

    all_terms = pa.concat_arrays(
        [base_terms, pc.binary_join_element_wise(base_terms, _RECURRENT_MARK, "")]
    )
    terms = all_terms if terms is None else terms
    term_idx = lookup_indices(all_terms, terms)[keys & 0xFFFFFFFF]
    return (keys >> 32)[term_idx >= 0], term_idx[term_idx >= 0], terms


def _explode_terms(vocabulary: pa.Array | None = None) -> Column:
    """Explode each text into one row per ``term``, or a single null term if it has none."""

    @arrow_udf("array<string>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        def extract_chunk_terms(chunk: pa.Array) -> pa.Array:
            text_idx, term_idx, terms = _extract_text_terms(chunk, vocabulary)
            return grouped_array(text_idx, len(chunk), terms.take(term_idx))

        return map_chunks(extract_chunk_terms, texts)

    return explode_outer(extract_terms("text")).alias("term")


def _select_terms(
    example_terms: DataFrame, targets: np.ndarray, n_folds: int, n_terms: int
) -> dict[tuple[int, int], list[str]]:
    """Select the terms whose presence best predicts the category (G-test), by link and holdout."""
    count_exprs, gain_exprs = [], []
    for link, target in enumerate(targets):
        for fold in _get_holdout_folds(link, len(targets), n_folds):
            train_labels = target[np.arange(len(target)) % n_folds != fold]
            base_rate = ((train_labels == 1).sum() + 0.5) / (
                (train_labels >= 0).sum() + 1
            )
            pos_col = f"yes_{link}_{fold}"
            neg_col = f"no_{link}_{fold}"
            for name, label in ((pos_col, 1), (neg_col, 0)):
                count_exprs.append(
                    f"count_if(y{link} = {label} AND fold != {fold}) AS {name}"
                )
            gain = f"""if({pos_col} >= 2 AND {pos_col} > ({pos_col} + {neg_col}) * {base_rate}D,
                {pos_col} * ln({pos_col} / ({pos_col} + {neg_col}) / {base_rate}D)
                + {neg_col} * ln(greatest({neg_col}, 1) / ({pos_col} + {neg_col}) / {1 - base_rate}D), NULL)"""
            gain_exprs.append(f"struct({link} AS link, {fold} AS fold, {gain} AS gain)")
    rank_window = Window.partitionBy("link", "fold").orderBy(desc("gain"), "term")
    top_terms = (
        example_terms.withColumn("fold", col("example") % n_folds)
        .groupBy("term")
        .agg(*exprs(*count_exprs))
        .selectExpr("term", f"inline(array({', '.join(gain_exprs)}))")
        .dropna()
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= n_terms)
    )
    selected_terms = defaultdict(list)
    for row in sorted(top_terms.collect(), key=lambda row: row.place):
        selected_terms[row.link, row.fold].append(row.term)
    return selected_terms


def _build_term_features(examples: DataFrame, terms: pa.Array) -> list[_SparseFeature]:
    by_example = examples.select("example", _explode_terms(terms)).groupBy("example")
    example_terms = by_example.agg(collect_set("term").alias("terms")).toArrow()
    example_idx = (
        example_terms["example"]
        .take(pc.list_parent_indices(example_terms["terms"]))
        .to_numpy()
    )
    term_idx = lookup_indices(
        pc.list_flatten(example_terms["terms"]).combine_chunks().cast(terms.type), terms
    )
    term_idx, example_idx = distinct_pairs(term_idx, example_idx)
    bounds = np.searchsorted(term_idx, np.arange(1, len(terms)))
    return [(rows, np.ones(len(rows))) for rows in np.split(example_idx, bounds)]


def _fit_logistic_regression(
    link_features: list[_SparseFeature],
    term_features: list[_SparseFeature],
    target: np.ndarray,
    train_mask: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression on ``train_mask`` by coordinate descent with damped Newton steps.

    Return the bias followed by the feature weights, and the margins of all examples.
    """
    features = [
        (np.arange(len(target)), np.ones(len(target))),
        *link_features,
        *term_features,
    ]
    weights = np.zeros(len(features))
    margins = np.zeros(len(target))
    full_set = active_set = range(len(features))
    for _ in range(_MAX_SWEEPS):
        max_step = 0.0
        for feature_idx in active_set:
            rows, values = features[feature_idx]
            probs = _sigmoid(margins[rows])
            train_values = values * train_mask[rows]
            curvature = (probs * (1 - probs) * values) @ train_values + 1e-3
            unregularized = (
                weights[feature_idx] + (target[rows] - probs) @ train_values / curvature
            )
            shrinkage = penalty / curvature if feature_idx else 0
            regularized = (
                np.sign(unregularized)
                * max(abs(unregularized) - shrinkage, 0)
                / (1 + shrinkage)
            )
            constrained = (
                max(regularized, 0) if feature_idx > len(link_features) else regularized
            )
            step = min(max(constrained - weights[feature_idx], -1), 1)
            weights[feature_idx] += step
            margins[rows] += step * values
            max_step = max(max_step, abs(step))
        if max_step >= _CONVERGENCE_TOLERANCE:
            active_set = np.flatnonzero(weights).tolist()
        elif active_set is full_set:
            break
        else:
            active_set = full_set
    return weights, margins


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
