"""Jobs that run each operator with production settings on a full table from a corpus directory.

The directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each stored as
``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_sort,
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    size,
)

from panelspark.llm import warc
from panelspark.llm.boosting import GradientBoostedTrees
from panelspark.llm.decontamination import find_contamination
from panelspark.llm.embedding_dedup import find_embedding_duplicates
from panelspark.llm.labelled import in_fold
from panelspark.llm.mixing import mix_sources
from panelspark.llm.quality import score_quality, train_quality
from panelspark.llm.simhash import find_simhash_components
from panelspark.llm.substrings import remove_repeated_spans
from panelspark.llm.tables import read_table
from panelspark.llm.tokens import count_tokens
from panelspark.llm.toxicity import score_toxicity, train_toxicity
from panelspark.llm.url_filter import apply_url_rules
from panelspark.operators.bounded import create_literal_df
from panelspark.sources.scratch import cleans_up, scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sample one epoch of documents in random order, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, source_dir, "documents"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity. One third is marked ``held_out`` and excluded from training."""
    docs = _read_texts(spark, source_dir)
    is_holdout = in_fold(col("doc_id"), n_folds=3, fold=1)
    model = train_toxicity(
        docs, read_table(spark, source_dir, "labels").filter(~is_holdout)
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_holdout.alias("held_out"), "score", "predicted"
    )


def build_quality_model(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> GradientBoostedTrees:
    """Train the quality classifier on the labelled ``docs``, excluding the 20% holdout set."""
    return train_quality(
        docs, read_table(spark, source_dir, "labels").filter(~_is_quality_holdout())
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for quality. One fifth is marked ``held_out`` and excluded from training."""
    docs = _read_texts(spark, source_dir)
    scored = score_quality(docs, build_quality_model(spark, docs, source_dir))
    return scored.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


@cleans_up
def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_simhash_components(_read_texts(spark, source_dir))


@cleans_up
def archived_pages(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and summarise each record read back through the index.

    If ``output_dir`` is set, the seekable archives and their indexes are saved there.
    """
    with scratch_folder(spark) as scratch_dir:
        seekable_dir = output_dir or scratch_dir
        with scratch_folder(spark) as monolithic_dir:
            warc.write_archives(read_table(spark, source_dir, "pages"), monolithic_dir)
            warc.normalise_archives(spark, monolithic_dir, seekable_dir)
        summary = warc.summarise_payloads(
            warc.read_records(warc.read_index(spark, seekable_dir), seekable_dir)
        )
    return summary.withColumns(
        {name: col(name).cast("bigint") for name in ("page_id", "refers_to")}
    )


def token_counts(
    spark: SparkSession, source_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window.

    The tokenizer defaults to ``TOKENIZER_FILE`` in the directory set by the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return count_tokens(_read_texts(spark, source_dir), tokenizer_path).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each page's verdict under ``URL_RULES``. Pages that match no rule are allowed."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_table(spark, source_dir, "pages"), rules)


@cleans_up
def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and group, marking the minimum id in each group as ``kept``."""
    return find_embedding_duplicates(read_table(spark, source_dir, "embeddings"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and a SHA-256 of the remaining text."""
    deduped = remove_repeated_spans(_read_texts(spark, source_dir), keep_layout=False)
    digest = sha2(coalesce("text", lit("")), 256)
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's contaminated word count, with the count and SHA-256 of the matched benchmark item ids."""
    item_ids = array_sort(array_compact("matches.item_id"))
    return find_contamination(
        _read_texts(spark, source_dir), read_table(spark, source_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size(item_ids).cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def _read_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents").select("doc_id", "text")


def _is_quality_holdout() -> Column:
    return in_fold(col("doc_id"), n_folds=5, fold=0)
