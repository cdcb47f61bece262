"""Small synthetic text corpora for tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": ["th", "er", "ing", "wh", "ly", "ou", "sh", "ed"],
    "de": ["sch", "ung", "ü", "keit", "ei", "ß", "zu", "ge"],
    "fr": ["eau", "é", "oi", "que", "ç", "ment", "è", "aux"],
}


def generate_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = generate_text(rng, 1)
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


# Nulls, blanks, duplicate keys and rows, unusual characters, and very long words and documents.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n\t\r\n "),
    (903, "?! ... --"),
    (904, "One and the same row."),
    (904, "One and the same row."),
    (904, "Another text under that key."),
    (None, "A text without a key."),
    (None, None),
    (
        905,
        "  ▁naïve 漢字 🙂  x\x00y \n\n\n z\u0085 <s> <|endoftext|>\n\n<|endoftext|>it's 12.5,a.  ",
    ),
    (906, "ab" * 1500),
    (907, generate_text(random.Random(0), 30_000)),
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    """row document node tile bucket digest size bands firsts remaining copy serial word
count score spans n_lines n_tokens n_words item_ids lang_pred piece_ids key label lot origin
content file start a.b""".split()
)


def table(spark: SparkSession, rows: list[tuple], clashing: bool = False) -> DataFrame:
    """Create a DataFrame from tuples of `doc_id`, `text` and optionally `lang`."""
    types = {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    docs = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(types, row)) for row in rows], pa.schema(types))
    )
    return (
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")))
        if clashing
        else docs
    )
