"""Small test corpora. All words and malformed rows are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """start length end anchor digest node root fingerprint score label key position tokens template row
    spans cut shard host count size content vector rank item_id dropped_id""".split()


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words from a vocabulary large enough to avoid accidentally repeated sequences."""
    rng = random.Random(seed)
    syllables = [onset + vowel for onset in "bdfgklmnprst" for vowel in "aeiouéü"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def prose(seed: int, count: int) -> str:
    """Generate a single line of `count` words."""
    return " ".join(generate_words(seed, count))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns named like the operators' internal ones, to test for name collisions."""
    return df.withColumns(
        {
            name: lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` rows, with conflicting columns added."""
    return with_conflicting_columns(table(spark, rows, "doc_id bigint, text string"))


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame backed by a local relation, which Spark scans without Python workers."""
    return spark.createDataFrame(
        spark.createDataFrame(rows, schema).coalesce(1).toArrow(), schema
    )


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, a duplicate row, a duplicate ID and a null ID."""
    texts = [None, "", " \t\n", "x" * 70_000, prose(first_id, 30_000), "twice"]
    return [
        *enumerate(texts, first_id),
        (first_id + 5, "twice"),
        (first_id + 5, "once"),
        (None, "no id"),
    ]


def deduplicate_texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Map each non-null ID to its maximum text, matching the operators that require unique IDs."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
