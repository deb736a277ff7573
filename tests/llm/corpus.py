"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ka ki ku ma mi mu na ni ta to ra ro".split(),
    "bb": "sch ber gen ung lich heit ver ein zer öl".split(),
    "cc": "да не ло ви ст ра ко ми ту же".split(),
}

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "block component content count digest draw fingerprint hashes ids keep_id kept key label "
    "length mask matches members offset part rank row rows score shard size slot suspect trained "
    "words"
).split()


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "oNE"),
    (6, "two Words"),
    (7, "École ÉCOLE İß x y 😀 漢字 \x00 \x1c"),
    (8, "école École İß x y 😀 漢字 \x00 \x1c"),
    (9, generate_text(9, 30_000)),
    (10, generate_text(10, 40)),
    (10, generate_text(10, 40)),
    (None, generate_text(11, 25)),
    (-(2**63), "1234 ... 56"),
    (2**63 - 1, " padded  with\n\nspace "),
]


def make_documents_df(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns to test name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def lowered(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowered(text))


def rows_equal(actual, expected) -> bool:
    return sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )


def edit_distance_last_row(pattern, text, free_start: bool) -> list[int]:
    """Return the last row of the Levenshtein dynamic programming table."""
    row = [0] * (len(text) + 1) if free_start else list(range(len(text) + 1))
    for pattern_symbol in pattern:
        next_row = [row[0] + 1]
        for column, text_symbol in enumerate(text):
            next_row.append(
                min(
                    row[column] + (pattern_symbol != text_symbol),
                    row[column + 1] + 1,
                    next_row[-1] + 1,
                )
            )
        row = next_row
    return row
