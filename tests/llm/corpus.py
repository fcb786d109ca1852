"""Small synthetic test corpora in invented languages."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "north": "ka ri mo tu sen val kor ä ni hu".split(),
    "south": "la ci que ña do bre os pe il ga".split(),
    "east": "ра ни ко ве ст ло ми ду за пы".split(),
}

_CORPUS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """text_hash words keys key row count size weight kept score fingerprint mask spans start
end features probability path chars item_id rule epoch position part number turns a.b""".split()


def generate_text(seed, n_words: int, lang: str = "north") -> str:
    """Generate words of one to four syllables, weighted toward short words, twelve per line."""
    rng = random.Random(seed)
    lengths = rng.choices((1, 2, 3, 4), (5, 3, 2, 1), k=n_words)
    words = ["".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words_of((text or "").translate(_ASCII_LOWER))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame of up to three partitions from ``(doc_id, text[, lang[, source]])`` rows."""
    defaults = (None, None, "north", "web")
    records = [
        dict(zip(_CORPUS_SCHEMA.names, (*row, *defaults[len(row) :]))) for row in rows
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(records, _CORPUS_SCHEMA))
    return df.coalesce(3).withColumn("n_chars", F.length("text").cast("bigint"))


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def by_id(result: DataFrame) -> dict:
    return {row["doc_id"]: row for row in result.toArrow().to_pylist()}


LONG_DOC_ID = 909

EDGE_CASE_ROWS = [
    (900, None, None, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r "),
    (903, "One"),
    (904, "ÉCOLE Straße 😊 x\x1cy \x00 12"),
    (905, generate_text("unlabelled", 40), None, None),
    (906, generate_text("repeated", 40)),
    (906, generate_text("repeated", 40)),
    (None, generate_text("no id", 40)),
    (-(2**63), generate_text("lowest id", 40)),
    (908, "x" * 200_000),
    (LONG_DOC_ID, generate_text("long", 30_000)),
]
