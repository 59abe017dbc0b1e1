"""Helpers for building test documents. All generated words are synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.builders import create_df

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "word",
    "bit",
    "salt",
    "count",
    "score",
    "kept",
    "key",
    "start",
    "toxic",
    "a.b",
    "tail",
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = [
    "ka",
    "lo",
    "mir",
    "ten",
    "su",
    "ra",
    "vé",
    "no",
    "bi",
    "ost",
    "ul",
    "de",
    "ñu",
    "fa",
    "gor",
]


def generate_words(seed: object, count: int) -> list[str]:
    """Generate ``count`` synthetic words deterministically from ``seed``."""
    rng = Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def text(seed: object, count: int) -> str:
    return " ".join(generate_words(seed, count))


def replace_words_at(
    words: list[str], positions: Iterable[int], tag: object = ""
) -> list[str]:
    positions = set(positions)
    return [
        f"edit{tag}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-4, "One"),
    (-5, "oNE"),
    (-6, "twice the same"),
    (-6, "twice the same"),
    (-7, "a lesser text"),
    (-7, "the greater text"),
    (-7, None),
    (None, "a row without an id"),
    (-8, "É 𠮷\x00 İ J̌ 😀 " * 30),
    (2**62, text("long", 60_000)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a two-partition DataFrame of (doc_id, text, source), with extra columns to expose name collisions."""
    docs = create_df(spark, "doc_id long, text string, source string", rows)
    return docs.repartition(2).select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def texts_by_doc_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Map each non-null ``doc_id`` to its lexicographically greatest text, treating null text as empty."""
    texts: dict[int, str] = {}
    for doc_id, doc_text, *_ in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), doc_text or "")
    return texts


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def split_words(doc_text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", doc_text.translate(_TO_LOWER))
