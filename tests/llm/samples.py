"""Synthetic texts and document DataFrames for tests."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "...",
    "one",
    "Two WORDS",
    "nul\x00inside and \x1f a no-break space\u0085",
    "İstanbul KELVIN K ΣΟΦΟΣ. Straße ÉTÉ é ́",
    "漢字だけの文章です。" * 9 + " 🙂🙂 𝔘𝔫𝔦",
    "x" * 5000,
    "   three  spaces\n\n\nand lines   ",
]


def generate_prose(seed: object, num_words: int) -> str:
    """Generate sentences of synthetic words that vary with the seed."""
    rng = random.Random(str(seed))
    syllables = "ba de ki lo mu ran ten sil vor ash el ion qua".split()

    def generate_word() -> str:
        punctuation = rng.choices(["", ",", ".", ".\n"], [30, 2, 2, 1])[0]
        return "".join(rng.choices(syllables, k=rng.randint(1, 4))) + punctuation

    return " ".join(generate_word() for _ in range(num_words))


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def with_edge_case_rows(texts: list[str | None]) -> list[tuple[int | None, str | None]]:
    """Enumerate the given and edge-case texts; add a duplicate row, duplicate id and two null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    null_id_rows = [(None, texts[0]), (None, generate_prose("no id", 30))]
    return [*rows, rows[0], (1, generate_prose("shared id", 30)), *null_id_rows]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], conflicting_names: str = ""
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with dummy columns to expose column name collisions."""
    dummy_columns = {
        name: F.lit("unrelated")
        for name in f"key row words count {conflicting_names}".split()
    }
    return (
        make_df(spark, "doc_id bigint, text string", rows)
        .repartition(3)
        .withColumns(dummy_columns)
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
