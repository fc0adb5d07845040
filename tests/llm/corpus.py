"""Small document tables for tests. All text is synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = {
    "north": ["sk", "or", "ul", "fj", "ek", "vin", "tr", "ø"],
    "south": ["la", "mi", "ro", "ne", "ci", "pa", "ñe", "tu"],
    "east": ["до", "ми", "ка", "ру", "не", "шо", "ль", "ве"],
}

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *(
        "digest",
        "salt",
        "row",
        "kept",
        "size",
        "name",
        "node",
        "copies",
        "rate",
        "score",
    ),
    *("toxic", "quality", "n_tokens", "count", "position", "secrets", "words", "a.b"),
]


def prose(seed: int, n_words: int = 80, language: str = "south") -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words)]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )


def replace_words(text: str, positions: list[int], tag: object) -> str:
    words = text.split()
    for position in positions:
        words[position] = f"edit{tag}x{position}"
    return " ".join(words)


LONG_TEXT = prose(1, 45_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "1234 ?!"),
    (5, "Two words"),
    (6, "two   WORDS\n"),
    (7, "TWO WORDS"),
    (8, prose(8)),
    (8, prose(8)),
    (9, prose(9)),
    (9, prose(10, language="east")),
    (None, prose(11, language="north")),
    (None, prose(8)),
    (None, None),
    (-5, "Ünïcode 😀 İ ß\x00 <|endoftext|> don't"),
    (10, "ünïcode 😀 İ ß\x00 <|endoftext|> don't"),
    (11, LONG_TEXT),
    (2**62, replace_words(LONG_TEXT, [44_999], 0)),
]


def documents(
    spark, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns that expose column name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))
