"""Classify document quality with gradient-boosted trees over character, word and line statistics.

The features use no language-specific vocabulary, so one model works for a multilingual corpus. They capture common
signs of low-quality text: navigation menus, symbols, excessive capitalization, and repeated words or lines.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from panelspark.llm.boosting import GradientBoostedTrees, fit_boosted_trees
from panelspark.llm.labelled import sample_labelled_docs
from panelspark.llm.words import (
    Words,
    chunk_batches,
    combine_hashes,
    apply_text_udf,
    run_starts,
)
from panelspark.sources.scratch import scratch_tables

MAX_TRAINING_ROWS = 50_000

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "beyond_ascii": bytes(range(128, 256)),
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "brackets": b"()[]{}<>",
    "symbols": b"#$%&*+/=@\\^_`|~",
}


def compute_document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute statistics over each full text, keyed by name. Null texts count as empty, and 0/0 ratios are 0."""
    words = Words(texts)
    text_indices = words.owners()
    hashes = words.hashes()
    n_bytes = np.diff(words.offsets) - 1

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, words.n_texts) / np.maximum(
            words.counts, 1
        )

    statistics = {
        "n_bytes": n_bytes,
        "n_words": words.counts,
        "mean_word_bytes": average_over_words(words.lengths),
        "word_bytes_variance": average_over_words(words.lengths**2)
        - average_over_words(words.lengths) ** 2,
        "single_byte_words": average_over_words(words.lengths == 1),
        "short_words": average_over_words((words.lengths > 1) & (words.lengths < 4)),
        "long_words": average_over_words(words.lengths > 20),
    }
    bin_indices = (
        np.repeat(256 * np.arange(words.n_texts), n_bytes + 1)
        + words.data[: words.offsets[-1]]
    )
    byte_counts = np.bincount(bin_indices, minlength=256 * words.n_texts).reshape(
        -1, 256
    )
    for name, byte_values in _BYTE_CLASSES.items():
        statistics[name] = byte_counts[:, list(byte_values)].sum(axis=1) / np.maximum(
            n_bytes, 1
        )
    byte_probs = byte_counts / (n_bytes[:, None] + 1)
    statistics["byte_entropy"] = -(
        byte_probs * np.log2(np.where(byte_probs > 0, byte_probs, 1))
    ).sum(axis=1)

    statistics["doubled_words"] = average_over_words(~run_starts(text_indices, hashes))
    statistics["repeated_words"], statistics["commonest_word"] = (
        _compute_repetition_ratios(hashes, text_indices, words.n_texts)
    )
    in_same_text = text_indices[2:] == text_indices[:-2]
    trigrams = combine_hashes(combine_hashes(hashes[:-2], hashes[1:-1]), hashes[2:])
    statistics["repeated_triples"], _ = _compute_repetition_ratios(
        trigrams[in_same_text], text_indices[2:][in_same_text], words.n_texts
    )
    return statistics | _compute_line_statistics(words, text_indices, hashes)


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    n_trees: int = 100,
    depth: int = 4,
    learning_rate: float = 0.15,
    n_bins: int = 255,
    max_rows: int = MAX_TRAINING_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> GradientBoostedTrees:
    """Train the quality classifier on at most ``max_rows`` documents from ``sample_labelled_docs``.

    Features are computed on the executors, so no text is collected to the driver. With no labels, the model scores
    every text 0.5. With a single class, it always predicts that class.
    """
    feature_names = list(compute_document_statistics(pa.array([""])))

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            yield pa.record_batch(
                [chunk["label"], *_build_feature_matrix(chunk["text"]).T],
                ["label", *feature_names],
            )

    with scratch_tables(docs.sparkSession) as materialize_temp:
        sample = sample_labelled_docs(
            docs, labels, label, max_rows, materialize_temp, id_column, text_column
        )
        training_data = sample.mapInArrow(
            extract_features,
            ", ".join(["label int", *(f"{name} double" for name in feature_names)]),
        ).toArrow()
    training_data = training_data.sort_by(
        [(name, "ascending") for name in training_data.column_names]
    )
    features = np.column_stack(
        [training_data[name].to_numpy() for name in feature_names]
    )
    return fit_boosted_trees(
        features,
        training_data["label"].to_numpy(),
        n_trees,
        depth,
        learning_rate,
        n_bins,
    )


def score_quality(
    docs: DataFrame,
    model: GradientBoostedTrees,
    threshold: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace the columns ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``).

    Each row is scored independently from its full text, without a shuffle. Null texts are scored as empty,
    duplicate rows are preserved, and empty input returns an empty DataFrame.
    """
    scored = docs.withColumn("score", _score(model, text_column))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_quality_documents(
    docs: DataFrame,
    model: GradientBoostedTrees,
    threshold: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows for which ``score_quality`` predicts 1, with their columns unchanged."""
    return docs.filter(_score(model, text_column) >= threshold)


def _score(model: GradientBoostedTrees, text_column: str) -> Column:
    return apply_text_udf(
        lambda texts: pa.array(model.predict(_build_feature_matrix(texts))),
        "double",
        col(text_column),
    )


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_document_statistics(texts).values())).astype(
        np.float64
    )


def _compute_line_statistics(
    words: Words, text_indices: np.ndarray, hashes: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute line statistics for each text, ignoring lines with no words."""
    is_line_start = np.append(run_starts(text_indices), True)
    is_line_start[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    bounds = np.flatnonzero(is_line_start)
    line_text_indices = text_indices[bounds[:-1]]
    n_lines = np.bincount(line_text_indices, minlength=words.n_texts)
    ends_sentence = np.isin(words.data[words.ends[bounds[1:] - 1] - 1], list(b'.!?"'))
    return {
        "words_per_line": words.counts / np.maximum(n_lines, 1),
        "lines_ending_sentences": np.bincount(
            line_text_indices, ends_sentence, words.n_texts
        )
        / np.maximum(n_lines, 1),
        "repeated_lines": _compute_repetition_ratios(
            np.add.reduceat(hashes, bounds[:-1]), line_text_indices, words.n_texts
        )[0],
    }


def _compute_repetition_ratios(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of items that repeat an earlier one and the most frequent item's fraction."""
    hash_bits = np.uint64(63 - n_texts.bit_length())
    item_keys, counts = np.unique_counts(
        text_indices.astype(np.uint64) << hash_bits
        | hashes >> (np.uint64(64) - hash_bits)
    )
    item_text_indices = (item_keys >> hash_bits).astype(np.intp)
    max_counts = np.zeros(n_texts, counts.dtype)
    np.maximum.at(max_counts, item_text_indices, counts)
    n_items = np.maximum(np.bincount(text_indices, minlength=n_texts), 1)
    return (
        np.bincount(item_text_indices, counts - 1, n_texts) / n_items,
        max_counts / n_items,
    )
