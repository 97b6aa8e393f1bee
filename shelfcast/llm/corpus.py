"""Shared corpus utilities: the word pattern, unique row keys, and row filtering and replication."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    lit,
    struct,
    xxhash64,
)

from shelfcast.llm.staging import with_join_hint, stage
from shelfcast.operators.ordering import number_rows

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def _unique_column_name(docs: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


@dataclass(frozen=True)
class Corpus:
    """A DataFrame of documents and the name of a unique `key` column that follows `doc_id` order."""

    docs: DataFrame
    key: str

    @classmethod
    def of(cls, docs: DataFrame) -> Corpus:
        """Create a corpus keyed by `doc_id`, or by a surrogate key if any id is null or duplicated.

        The surrogate key is a materialised row number, ordered by `doc_id` (nulls last) and then by row hash.
        """
        invalid_ids = (
            docs.groupBy("doc_id")
            .count()
            .filter(col("doc_id").isNull() | (col("count") > 1))
        )
        if not invalid_ids.count():
            return cls(docs, "doc_id")
        key = _unique_column_name(docs, "row")
        quoted_cols = (f"`{name.replace('`', '``')}`" for name in docs.columns)
        row_hash = xxhash64(struct(*quoted_cols).cast("string"))
        return cls(
            number_rows(docs, [asc_nulls_last("doc_id"), row_hash], key).rows, key
        )

    def select(self, *columns: Column | str) -> DataFrame:
        """Select the key, aliased as `row`, followed by `columns`."""
        return self.docs.select(col(self.key).cast("long").alias("row"), *columns)

    def with_copies(self, copy_counts: DataFrame) -> DataFrame:
        """Replicate documents per `copy_counts` (`row`, `copies`), keeping all columns. Unlisted rows appear once."""
        row_col = _unique_column_name(self.docs, "decided")
        copies_col = _unique_column_name(self.docs, "copies")
        overrides = stage(
            copy_counts.filter(col("copies") != 1)
            .select("row", "copies")
            .toDF(row_col, copies_col),
            "decisions",
        )
        joined = self.docs.join(
            with_join_hint(overrides),
            col(self.key).cast("long") == col(row_col),
            "left",
        )
        repeats = array_repeat(lit(0), coalesce(col(copies_col).cast("int"), lit(1)))
        temp_cols = {row_col, copies_col, self.key} - {"doc_id"}
        return joined.withColumn(copies_col, explode(repeats)).drop(*temp_cols)

    def without(self, rejected: DataFrame) -> DataFrame:
        """Drop the documents listed in `rejected`, keeping all columns. `rejected` must be unique on `row`."""
        return self.with_copies(rejected.select("row", lit(0).alias("copies")))
