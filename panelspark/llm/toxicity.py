"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Abusive text often mentions identity groups, so a naive classifier learns to treat the identity terms themselves as
toxic. To reduce this bias, each labelled sentence containing an identity term is paired with counterfactuals that
substitute other terms from the same category, and the loss penalizes the logit difference within each pair. This
greatly reduces false positives on neutral mentions of a group.

The model is a logistic regression on word unigrams, stems and bigrams. Feature weights are constrained to be
non-negative, so that an insult is not outweighed by harmless words around it.
"""

import math
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, greatest, lit, log, xxhash64

from panelspark.llm.boosting import sigmoid
from panelspark.llm.hash_index import HashIndex
from panelspark.llm.labelled import sample_labelled_docs
from panelspark.llm.tables import estimate_num_partitions
from panelspark.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    chunk_batches,
    combine_hashes,
    list_array,
    apply_text_udf,
    mix64,
)
from panelspark.sources.scratch import materialize_with_metrics, scratch_tables

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "straight",
        "heterosexual",
        "homosexual",
        "queer",
        "transgender",
        "nonbinary",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "protestant",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "protestants",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "latino",
        "hispanic",
        "arab",
        "african",
        "european",
        "indigenous",
    ),
    (
        "mexican",
        "chinese",
        "indian",
        "american",
        "nigerian",
        "brazilian",
        "turkish",
        "german",
    ),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)

MAX_TRAINING_ROWS = 20_000
MAX_FEATURES = 20_000
MAX_TRAINING_CELLS = 2_000_000
MAX_SWAPS = 50_000
STEM_BYTES = (4, 6)
SWAPS_PER_SENTENCE = 3

# A feature must be positively associated with the toxic class at the 1% significance level of a G-test.
# The threshold gets stricter as the number of toxic examples grows.
_MIN_CHI_SQUARED = 6.63
_L1, _L2 = 0.1, 0.05
_TRAINING_STEPS = 300
_TYPICAL_WORD_COUNT = 300


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model for toxicity.

    ``weights`` holds one weight per entry in ``features``, followed by the text length weight and the intercept.
    """

    features: HashIndex
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability that each text is toxic."""
        rows, columns, values = _build_design_matrix(texts, self.features)
        return sigmoid(np.bincount(rows, values * self.weights[columns], len(texts)))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    pairing: float = 10.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_rows: int = MAX_TRAINING_ROWS,
    max_cells: int = MAX_TRAINING_CELLS,
    max_swaps: int = MAX_SWAPS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit the classifier with balanced class weights on up to ``max_rows`` documents from ``sample_labelled_docs``.

    Feature counting and selection, counterfactual generation and encoding run in Spark. The driver collects a sparse
    matrix of at most ``MAX_FEATURES`` feature columns and ``max_cells`` nonzero counts, plus at most ``max_swaps``
    distinct counterfactual deltas.

    ``pairing`` weights the mean squared logit difference of counterfactual pairs relative to the mean loss. Set it
    to 0 to disable the penalty. With no labels, every text scores 0.5. With only one class, the model always predicts
    that class.
    """
    spark = docs.sparkSession
    with scratch_tables(spark) as materializer:
        sample = sample_labelled_docs(
            docs, labels, label, max_rows, materializer, id_column, text_column
        )
        sample = sample.repartition(
            estimate_num_partitions(spark, max_rows, 5_000), "id"
        )
        sample, metrics = materialize_with_metrics(
            sample, materializer, toxic=count_if(col("label") == 1), all=F.count("*")
        )
        features = HashIndex(
            _select_features(
                sample, metrics["toxic"], metrics["all"] - metrics["toxic"], max_cells
            )
        )

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in chunk_batches(batches):
                yield _to_record_batch(
                    chunk["label"], *_build_design_matrix(chunk["text"], features)
                )
                originals, counterfactuals = generate_counterfactuals(
                    chunk["text"], identity_terms
                )
                yield _to_record_batch(
                    pa.nulls(len(counterfactuals), pa.int32()),
                    *_compute_counterfactual_deltas(
                        originals, counterfactuals, features
                    ),
                )

        training_df = sample.mapInArrow(
            encode, "label int, columns array<int>, values array<float>"
        )
        training_df = (
            training_df.groupBy(*training_df.columns)
            .count()
            .withColumn("order", xxhash64(*training_df.columns))
        )
        # Sort labelled documents first so that the limit only drops counterfactual rows.
        training_df = training_df.orderBy(col("label").isNull(), "order").limit(
            metrics["all"] + max_swaps
        )
        return ToxicityModel(
            features, _fit(training_df.toArrow(), len(features), pairing)
        )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    Each row is scored independently on its full text, without a shuffle. Null texts are scored as empty strings,
    duplicate rows are preserved, and empty input produces empty output.
    """
    score = apply_text_udf(
        lambda texts: pa.array(model.scores(texts)), "double", col(text_column)
    )
    return docs.withColumn("score", score).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def generate_counterfactuals(
    texts: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> tuple[pa.Array, pa.Array]:
    """Return aligned arrays of the sentences that contain identity terms and their counterfactuals.

    A counterfactual replaces each identity term with another from the same category.
    """
    term_lookup = {
        term.encode(): (terms, index)
        for terms in identity_terms
        for index, term in enumerate(terms)
    }
    words = Words(texts, NOT_ALPHANUMERIC, lower=True)
    is_identity_term = np.isin(
        words.hashes(), Words(pa.array(list(term_lookup), pa.binary())).hashes()
    )
    word_pattern = re.compile(b"[^%b]+" % re.escape(NOT_ALPHANUMERIC))

    def swap_identity_terms(sentence: bytes, shift: int) -> bytes:
        def replace_term(match: re.Match) -> bytes:
            if match[0] not in term_lookup:
                return match[0]
            terms, index = term_lookup[match[0]]
            return terms[
                (index + 1 + shift % max(len(terms) - 1, 1)) % len(terms)
            ].encode()

        return word_pattern.sub(replace_term, sentence)

    originals, counterfactuals = [], []
    for row in np.unique(words.owners()[is_identity_term]):
        text = words.raw[words.offsets[row] : words.offsets[row + 1]]
        for sentence in dict.fromkeys(re.split(rb"[.!?\n]", text)):
            if not term_lookup.keys().isdisjoint(word_pattern.findall(sentence)):
                originals += [sentence] * SWAPS_PER_SENTENCE
                counterfactuals += [
                    swap_identity_terms(sentence, zlib.crc32(sentence) + i)
                    for i in range(SWAPS_PER_SENTENCE)
                ]
    return pa.array(originals, pa.large_binary()), pa.array(
        counterfactuals, pa.large_binary()
    )


def _hash_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of all unigrams, stems and bigrams."""
    rows, hashes = words.owners(), words.hashes()
    yield rows, hashes
    for stem_length in STEM_BYTES:
        is_long_enough = words.lengths >= stem_length
        yield rows[is_long_enough], mix64(
            words.lanes(words.starts[is_long_enough], stem_length)
        )
    is_same_text = rows[1:] == rows[:-1]
    yield rows[1:][is_same_text], combine_hashes(hashes[:-1], hashes[1:])[is_same_text]


def _select_features(
    sample: DataFrame, n_toxic: int, n_clean: int, max_cells: int
) -> np.ndarray:
    """Return the hashes of the features most associated with the toxic class, ranked by G-test statistic."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words = Words(chunk["text"], NOT_ALPHANUMERIC, lower=True)
            for rows, hashes in _hash_features(words):
                unique_hashes, feature_indices = np.unique(
                    hashes.view(np.int64), return_inverse=True
                )
                feature_indices, rows = np.divmod(
                    np.unique_counts(feature_indices * words.n_texts + rows).values,
                    words.n_texts,
                )
                toxic_counts = np.bincount(
                    feature_indices[chunk["label"].to_numpy()[rows] == 1],
                    minlength=len(unique_hashes),
                )
                yield pa.record_batch(
                    {
                        "feature": unique_hashes,
                        "toxic": toxic_counts,
                        "clean": np.bincount(feature_indices) - toxic_counts,
                    }
                )

    def log_likelihood(n_positive: Column, n_negative: Column) -> Column:
        terms = [
            count * log(greatest(count, lit(1)))
            for count in (n_positive, n_negative, n_positive + n_negative)
        ]
        return terms[0] + terms[1] - terms[2]

    toxic_count = col("toxic")
    clean_count = col("clean")
    split_log_likelihood = log_likelihood(toxic_count, clean_count) + log_likelihood(
        n_toxic - toxic_count, n_clean - clean_count
    )
    min_g_statistic = max(_MIN_CHI_SQUARED, 2 * math.log(n_toxic + 1))
    ranked_features = (
        sample.mapInArrow(
            count_doc_frequencies, "feature bigint, toxic bigint, clean bigint"
        )
        .groupBy("feature")
        .agg(F.sum(toxic_count).alias("toxic"), F.sum(clean_count).alias("clean"))
        .withColumn(
            "evidence",
            2 * (split_log_likelihood - log_likelihood(lit(n_toxic), lit(n_clean))),
        )
        .filter(
            (toxic_count * n_clean > clean_count * n_toxic)
            & (col("evidence") >= min_g_statistic)
        )
        .orderBy(desc("evidence"), "feature")
        .limit(MAX_FEATURES)
        .toArrow()
    )
    cumulative_cells = np.cumsum(
        ranked_features["toxic"].to_numpy() + ranked_features["clean"].to_numpy()
    )
    return (
        ranked_features["feature"]
        .to_numpy()[cumulative_cells <= max_cells]
        .view(np.uint64)
    )


def _build_design_matrix(
    texts: pa.Array, features: HashIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode texts as a sparse design matrix in COO format, sorted by row, with log-scaled counts."""
    words = Words(texts, NOT_ALPHANUMERIC, lower=True)
    n_columns = len(features) + 2
    row_ends = n_columns * np.arange(1, words.n_texts + 1)
    flat_indices = [row_ends - 2, row_ends - 1]
    for rows, hashes in _hash_features(words):
        feature_indices = features.find(hashes)
        flat_indices.append(
            rows[feature_indices >= 0] * n_columns
            + feature_indices[feature_indices >= 0]
        )
    flat_indices, counts = np.unique_counts(np.concatenate(flat_indices))
    rows, columns = np.divmod(flat_indices, n_columns)
    values = np.log1p(counts)
    values[columns == n_columns - 2] = np.log1p(words.counts / _TYPICAL_WORD_COUNT)
    values[columns == n_columns - 1] = 1.0
    return rows, columns, values


def _compute_counterfactual_deltas(
    originals: pa.Array, counterfactuals: pa.Array, features: HashIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the design matrix of the counterfactuals minus that of the originals, in COO format."""
    n_columns = len(features) + 2
    original_matrix = _build_design_matrix(originals, features)
    counterfactual_matrix = _build_design_matrix(counterfactuals, features)
    rows, columns = (
        np.concatenate(arrays)
        for arrays in zip(counterfactual_matrix[:2], original_matrix[:2])
    )
    flat_indices, inverse_indices = np.unique(
        rows * n_columns + columns, return_inverse=True
    )
    deltas = np.bincount(
        inverse_indices,
        np.concatenate([counterfactual_matrix[2], -original_matrix[2]]),
        len(flat_indices),
    )
    return *np.divmod(flat_indices[deltas != 0], n_columns), deltas[deltas != 0]


def _to_record_batch(
    labels: pa.Array, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    list_columns = (
        list_array(array, rows, len(labels))
        for array in (columns.astype(np.int32), values.astype(np.float32))
    )
    return pa.record_batch([labels, *list_columns], ["label", "columns", "values"])


def _fit(training_data: pa.Table, n_features: int, pairing: float) -> np.ndarray:
    """Minimize the loss with projected Adam, keeping feature weights non-negative.

    Rows with a null label are counterfactual deltas.
    """
    weights = np.zeros(n_features + 2)
    if not len(training_data):
        return weights
    columns, values = (
        training_data[name].combine_chunks() for name in ("columns", "values")
    )
    rows = columns.value_parent_indices().to_numpy()
    columns = columns.flatten().to_numpy().astype(np.intp)
    values = values.flatten().to_numpy()
    labels = training_data["label"].fill_null(2).to_numpy()
    counts = training_data["count"].to_numpy()
    label_counts = np.bincount(labels, counts, 3)
    sample_weights = (
        counts
        * (
            label_counts[:2].sum()
            * np.array([0.5, 0.5, 2 * pairing])
            / np.maximum(label_counts, 1)
        )[labels]
    )

    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _TRAINING_STEPS + 1):
        logits = np.bincount(rows, values * weights[columns], len(training_data))
        errors = sample_weights * np.where(
            labels == 2, logits, sigmoid(logits) - labels
        )
        gradient = np.bincount(columns, values * errors[rows], len(weights))
        gradient[:-2] += _L1 + _L2 * weights[:-2]
        gradient[-2] += weights[-2]
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= 0.5 * (1 - step / _TRAINING_STEPS) * direction
        weights[:-2] = np.maximum(weights[:-2], 0)
    return weights
