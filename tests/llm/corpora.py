"""Small test corpora. All text is synthetic."""

from collections import Counter
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardledger.sources.literals import create_literal_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
PASSTHROUGH_COLUMNS = (
    "key",
    "_facts",
    "_words",
    "_copy",
    "_part",
    "_0",
    "bytes",
    "line",
    "leaf",
    "count",
    "slot",
    "a.b",
)

_SYLLABLES = (
    "an",
    "ber",
    "co",
    "dé",
    "en",
    "fi",
    "gu",
    "ha",
    "il",
    "jo",
    "kü",
    "la",
    "mo",
    "ñe",
    "or",
    "th",
)


def generate_text(num_words: int, seed: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, null and duplicate IDs, and a duplicate row."""
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\n\r\n"),
        (1004, "x"),
        (1005, generate_text(15_000, 1005)),
        (1006, generate_text(60, 1006)),
        (1006, generate_text(60, 1006)),
        (1007, generate_text(50, 1007)),
        (1007, generate_text(50, 1008)),
        (None, generate_text(40, 1009)),
        (None, None),
        (-5, "Ünï 😀 ΣΑΣ\x0bend\x1f"),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    *conflicting_columns: str,
    more: str = "",
) -> DataFrame:
    """Build a DataFrame of `doc_id`, `text` and the DDL columns in `more`.

    `PASSTHROUGH_COLUMNS` and `conflicting_columns` are appended with a sentinel value.
    """
    docs = create_literal_df(
        spark, rows, f"doc_id long, text string{more and ', '}{more}"
    ).repartition(3)
    return docs.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in (*PASSTHROUGH_COLUMNS, *conflicting_columns)
        ),
    )


def collect_checked_results(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns, asserting that column names are unique and passthrough columns are unchanged."""
    assert max(Counter(name.lower() for name in df.columns).values()) == 1
    rows = df.collect()
    assert all(row[name] == "mine" for row in rows for name in PASSTHROUGH_COLUMNS)
    return [tuple(row[name] for name in columns) for row in rows]
