"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemrank.runtime import create_literal_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion".split(),
    "de": "en ch ung ein ge sch keit ver pf tz ä ö ß".split(),
    "nl": "en ch ing een ge sch heid ver ij aa oo ui".split(),
    "fr": "é è le ai ou que ment eau eux tre oi ç".split(),
    "es": "ci as os ez que mente ado ll rr ñ ó ja".split(),
}
# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "counts",
    "decision",
    "Decision_",
    "text_hash",
    "block",
    "shard",
    "score",
    "copies",
    "line",
    "a.b",
)


def prose(seed: int, words: int = 80, language: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    random_words = (
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 3, 4])))
        for _ in range(words)
    )
    return " ".join(
        word + "." * (index % 11 == 10) for index, word in enumerate(random_words)
    )


def perturb_text(text: str, num_edits: int, seed: int = 0) -> str:
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"changed{seed}x{index}"
    return " ".join(words)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and very long texts, unusual characters, extreme ids and duplicate ids and rows."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (-4, "One"),
        (-5, "a\x00b   😀 漢字 İSTANBUL é x"),
        (-6, prose(-6, 60_000)),
        (-7, "x" * 300_000),
        (-8, prose(1008)),
        (-8, prose(1008)),
        (-8, prose(1009)),
        (None, prose(1010)),
        (None, None),
        (2**63 - 1, prose(1011)),
        (-(2**63), prose(1011)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a ``(doc_id, text, *extra_schema)`` DataFrame, plus columns that collide with the operators' own."""
    df = create_literal_df(spark, rows, f"doc_id bigint, text string{extra_schema}")
    return df.withColumns({name: F.lit("clash") for name in CLASHING_COLUMNS})


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or "*").collect()))
