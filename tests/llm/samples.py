"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row ROW_ size key copies decided score kept label start n_words digest shard words host weight quality
    toxic item spans _salt _group with.dot""".split()


def prose(seed: object, num_words: int) -> str:
    """Generate lines of synthetic words. Texts from different seeds have no phrases in common."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    )
    return "".join(
        word + ("\n" if i % 17 == 16 else " ") for i, word in enumerate(words)
    ).rstrip()


def replace_words(text: str, positions: Sequence[int], seed: object = 0) -> str:
    words = text.split()
    for position in positions:
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Sequence[tuple | str | None], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from `(doc_id, text, source)` tuples, or from texts, using their index as `doc_id`."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row, "web")
        for doc_id, row in enumerate(rows)
    ]
    row_type = pa.struct(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_struct_array(pa.array(rows, row_type))
    return spark.createDataFrame(table).repartition(partitions, "doc_id")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def read_sample_rows(sample_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()


EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c ", "web"),
    (4, prose("long", 30_000), "books"),
    (5, prose("twice", 80), "web"),
    (5, prose("twice", 80), "web"),
    (6, prose("one of two", 60), None),
    (6, prose("two of two", 70), "books"),
    (None, prose("no id", 90), "web"),
    (None, None, None),
    (-(2**63), "Ünï cödé 😀 wörds\x00 ΑΣ", "ü"),
    (2**63 - 1, "x" * 5000, "web"),
]
