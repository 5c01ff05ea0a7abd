"""Builders for small document DataFrames. All texts in these tests are synthetic."""

import re
from collections.abc import Iterable
from functools import cache
from random import Random

import numpy as np
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from legible.frames import create_literal_df
from legible.llm.tokenizing import resolve_tokenizer_path
from tests.examples import get_physical_plan

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
CLASHING_NAMES = (
    *(
        "row",
        "key",
        "ids",
        "size",
        "length",
        "offset",
        "node",
        "block",
        "word",
        "count",
        "score",
    ),
    *(
        "kept",
        "keep_id",
        "survives",
        "n_words",
        "failure_bits",
        "spans",
        "toxic",
        "text_hash",
    ),
    *("sequence_id", "__salt", "__word", "a.b"),
)

# Text fragments that tokenizers and word splitters often mishandle.
_EDGE_CASE_FRAGMENTS = (
    *(
        "a",
        "The",
        "the",
        "ing",
        "it's",
        "'ll",
        "12",
        ".",
        ";",
        "?!",
        "é",
        "é",
        "ß",
        "İ",
        "Σ",
    ),
    *(" word", " Éé", " ÿµ", "×", ",", "..."),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\r",
        "\t",
        "\x0b",
        "\x1c",
        "\x00",
        "\x85",
        "\xa0",
        " ",
        "　",
    ),
    *("▁", "日本", "\U0001f600", "\U0001d11e", "�", "<|endoftext|>", "<s>", "<0x41>"),
)
edge_case_texts = st.lists(
    st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


def prose(seed: int, n_words: int, vocabulary: int = 2000) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = Random(seed)
    syllables = [a + b for a in "bdfgklmnprstv" for b in "aeiou"]

    def sample_word() -> str:
        high, low = divmod(rng.randrange(vocabulary), len(syllables))
        return syllables[high % len(syllables)] + syllables[low]

    return "".join(
        sample_word() + (".\n" if i % 12 == 11 else " ") for i in range(n_words)
    )


EDGE_CASE_ROWS: list[Row] = [
    (1, prose(1, 80)),
    (2, None),
    (3, ""),
    (4, " \t\r\n"),
    (5, "One"),
    (6, prose(2, 30_000)),
    (7, "x" * 50_000),
    (8, prose(3, 60)),
    (8, prose(3, 60)),
    (9, prose(4, 70)),
    (9, prose(5, 70)),
    (None, prose(6, 90)),
    (None, None),
    (-5, "Ünïcode\xa0stays 日本語 \U0001f600 ▁whole\x00"),
    (2**62, prose(1, 80)),
]


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to test for name collisions."""
    docs = create_literal_df(spark, rows, "doc_id long, text string").repartition(3)
    return docs.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def read_document_rows(spark: SparkSession, folder: str) -> list[Row]:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return [tuple(row) for row in docs.select("doc_id", "text").collect()]


def split_on_whitespace(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def is_native(df: DataFrame) -> bool:
    """Return whether the physical plan runs without Python on the executors."""
    return not re.search("Python|Pandas|Arrow", get_physical_plan(df))


def encode_with_reference_tokenizer(
    name: str, text: str | None, end_id: int
) -> np.ndarray:
    """Encode the full text with the ``tokenizers`` library and append ``end_id``."""
    token_ids = (
        _load_reference_tokenizer(name).encode(text or "", add_special_tokens=False).ids
    )
    return np.array([*token_ids, end_id], "<u4")


@cache
def _load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))
