"""Small synthetic corpora for the tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their own intermediate and result columns.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "KEY_",
        "rank",
        "copies",
        "digest",
        "affected",
        "p",
        "size",
        "spans",
        "start",
    ),
    *("fingerprint", "n_words", "score", "origin", "matches", "draw", "segment", "a.b"),
)


def create_docs_df(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with those the operators use."""
    extra_cols = [lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return spark.createDataFrame(list(rows), schema).select("*", *extra_cols)


def table(folder: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as a list of tuples."""
    rows = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns)).to_pylist()
    return [tuple(row.values()) for row in rows]


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random words. A small vocabulary produces repeated n-grams."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_edge_case_documents() -> list[tuple]:
    """Build rows with null, empty, blank, non-ASCII or long text and null, negative or duplicate ids."""
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\x0b\x0c"),
        (1004, "Ünï ÇÖDE x 😀 日本語\x00nul   end"),
        (1005, generate_text(1005, 60_000)),
        (1006, generate_text(1006, 70)),
        (1006, generate_text(1006, 70)),
        (1006, generate_text(1007, 70)),
        (None, generate_text(1008, 70)),
        (-(2**62), "one"),
        (2**62, "Two words"),
    ]
