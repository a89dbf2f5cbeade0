"""Small synthetic text corpora for tests."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(
    seed: int, n_words: int, syllables: str = "ta re mi son lu ké vor an is ol"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"new{rng.randrange(5)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, ""),
    (904, "One"),
    (905, "one\n"),
    (906, "no break \x1c İß ΟΔΟΣ é 漢字 🙂 nul\x00byte <|endoftext|> it's 3.14"),
    (907, "x" * 30_000),
    (908, prose(908, 60)),
    (908, prose(908, 60)),
    (908, prose(909, 60)),
    (None, prose(910, 60)),
    (None, None),
    (-(2**63), "12 34 ... !!"),
]
LONG_ROW = (999, prose(999, 320_000))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add an ``extra`` column, a column with a dotted name, and columns that may collide with output or temporary ones."""
    names = {
        "extra",
        "a.b",
        "key",
        "row",
        "count",
        "bucket",
        "result",
        "item",
        "partition",
        *names,
    }
    return df.withColumns({name: lit("mine") for name in sorted(names)})
