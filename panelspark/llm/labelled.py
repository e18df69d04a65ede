"""Holdout splits and size-limited training samples for the text classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64

from panelspark.operators.bounded import broadcast_if_small
from panelspark.sources.scratch import Materializer, materialize_with_count


def in_fold(doc_id: Column, n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id as a string, modulo ``n_folds``, equals ``fold``."""
    return crc32(doc_id.cast("string").cast("binary")) % n_folds == fold


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    materializer: Materializer,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Sample ``id``, ``text`` and ``label`` for up to ``max_rows`` documents, with at most half that many per class.

    Sampling uses a hash of the id, so it is deterministic. Null ids and labels other than 0 and 1 are ignored. Rows
    are deduplicated by id, keeping the maximum label and the lexicographically greatest text.
    """
    texts = docs.select(
        col(id_column).alias("id"), col(text_column).cast("string").alias("text")
    )
    targets = labels.select(
        col(id_column).alias("id"), col(label_column).try_cast("double").alias("label")
    )
    targets = targets.filter(col("label").isin(0, 1)).join(texts, "id", "left_semi")
    targets = materializer(
        targets.groupBy("id").agg(F.max("label").cast("int").alias("label"))
    )
    negatives, positives = (
        targets.filter(col("label") == value)
        .orderBy(xxhash64("id"), "id")
        .limit(max_rows // 2)
        for value in (0, 1)
    )
    sampled = texts.join(
        broadcast_if_small(
            *materialize_with_count(negatives.union(positives), materializer)
        ),
        "id",
    )
    return sampled.groupBy("id", "label").agg(F.max("text").alias("text"))
