"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"[^\x20\x09-\x0D]+")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "One",
    "two\x0bWORDS",
    "ÉCOLE école\u00a0ΟΔΟΣ 日本語 🙂 nul\x00byte e\u0301",
    "x" * 70_000,
    "again " * 3_000,
]
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "doc",
    "node",
    "spans",
    "found",
    "label",
    "draw",
    "rate",
    "_salt",
    "_cut_0",
    "odd.name",
)

_SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ra", "té", "vo", "an", "ß")


def generate_prose(n_words: int, seed: int) -> str:
    """Generate sentences of random pseudo-words from the given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    ids = list(range(len(texts))) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3, "doc_id")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def preserves_conflicting_columns(df: DataFrame) -> bool:
    return {row[name] for row in df.collect() for name in CONFLICTING_COLUMNS} == {
        "mine"
    }
