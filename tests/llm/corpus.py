"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key",
    "Size",
    "count",
    "shard",
    "score",
    "spans",
    "_given_0",
    "_range",
    "a.b`c",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Ünï çödé 😀 漢字 x y\x1cz\x00",
    "twice the same row",
]


def random_words(seed: int, n_words: int, vocab_size: int = 5_000) -> list[str]:
    """Generate ``n_words`` synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def random_text(seed: int, n_words: int) -> str:
    """Generate a single line of ``n_words`` synthetic words."""
    return " ".join(random_words(seed, n_words))


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple]:
    """Assign IDs to texts; append edge-case texts, a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], "same id, other text"),
        (None, "no id"),
        (None, None),
    ]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, extra columns and ``CONFLICTING_COLUMNS``."""
    df = spark.createDataFrame(rows, f"doc_id long, text string{extra_schema}")
    return df.select("*", *(lit("given").alias(name) for name in CONFLICTING_COLUMNS))


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the DataFrame's optimized plan requires a Python worker."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
