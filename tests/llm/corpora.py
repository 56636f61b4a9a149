"""Helpers for building test corpora. All words and documents are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba ke lo mi nu pra sé to vi zen dor fi gu han".split()

# Output and intermediate column names used by the operators, included to catch name collisions.
CLASHING_NAMES = """
    key document row score scores quality keep features fingerprint leader component_id leaks overlap lines
    removed_lines place _position text_hash start length offset ids turns held_out count good page fold number
""".split()


class TextGenerator:
    """Generates reproducible synthetic text in which a few words are common and most are rare."""

    def __init__(self, seed: int = 0) -> None:
        self.draw = random.Random(seed)

    def words(self, count: int) -> list[str]:
        return [
            "".join(self.draw.choices(_SYLLABLES, k=self.draw.randint(1, 4)))
            for _ in range(count)
        ]

    def sentence(self, num_words: int = 10) -> str:
        return " ".join(self.words(num_words)).capitalize() + "."

    def text(self, num_sentences: int = 8) -> str:
        sentences = (
            self.sentence(self.draw.randint(5, 15)) + self.draw.choice(" \n")
            for _ in range(num_sentences)
        )
        return "".join(sentences).strip()


def table(
    spark: SparkSession, rows: Iterable[Sequence], **columns: pa.DataType
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
    )


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame with partly null metadata and a column for each of ``CLASHING_NAMES``."""
    extra_columns = {
        "lang": F.when(F.col("doc_id") % 3 != 0, "en"),
        "source": F.concat(F.lit("site"), F.col("doc_id") % 4),
        "n_chars": F.length("text").cast("bigint"),
        **dict.fromkeys(CLASHING_NAMES, F.lit("mine")),
    }
    return (
        table(spark, rows, doc_id=pa.int64(), text=pa.string())
        .coalesce(3)
        .withColumns(extra_columns)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, unusual characters, a very long text and word, and duplicate rows and IDs."""
    generator = TextGenerator(99)
    duplicate_text = generator.text()
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\n\x0b\x0c\r"),
        (None, generator.text()),
        (None, None),
        (1004, duplicate_text),
        (1004, duplicate_text),
        (1005, generator.text()),
        (1005, generator.text()),
        (-(2**63), "One"),
        (2**63 - 1, "Two WORDS"),
        (
            1006,
            "ÉCOLE Σοφός İz é ́x y\x1cz\x85 漢字 😀 a\x00b it's <|endoftext|> <|ENDOFTEXT|> 1234",
        ),
        (1007, generator.text(3000)),
        (1008, "x" * 20_000),
    ]


def decode_token_ids(binary: bytes) -> list[int]:
    return np.frombuffer(binary, "<u4").tolist()
