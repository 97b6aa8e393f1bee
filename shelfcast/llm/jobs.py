"""Jobs that run the corpus operators on the full tables in a data directory.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, toxic), `benchmark` (item_id, text) and
`pages` (page_id, url, html). A job returns one row per document or page, with digests in place of long values,
so that two runs are easy to compare. The operators themselves return the texts, spans and files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    to_json,
    transform,
    trim,
)

from shelfcast.errors import OptionError
from shelfcast.llm.decontamination import ContaminationConfig, detect_contamination
from shelfcast.llm.mixing import MixConfig, plan_mix
from shelfcast.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from shelfcast.llm.quality import evaluate_quality
from shelfcast.llm.secret_scan import PATTERNS, find_secrets
from shelfcast.llm.sharding import BalanceConfig, assign_shards
from shelfcast.llm.substrings import deduplicate_substrings
from shelfcast.llm.token_files import read_token_files, write_token_files
from shelfcast.llm.toxicity import SampleLimit, Scorer, fit_toxicity, score_toxicity
from shelfcast.llm.wrappers import extract_articles
from shelfcast.sources.storage import new_scratch_dir

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def resolve_tokenizer_path(tokenizer_file: str | None = None) -> str:
    if not tokenizer_file and "TOKENIZER_DIR" not in os.environ:
        raise OptionError(
            f"name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER_FILE}"
        )
    return tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE
    )


def export_tokens(
    docs_df: DataFrame, output_dir: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write token files for `docs_df`, then read them back and return a summary row per document."""
    token_dir = output_dir or new_scratch_dir(docs_df.sparkSession, "tokens")
    write_token_files(
        docs_df, token_dir, resolve_tokenizer_path(tokenizer_file), EOS_TOKEN_ID
    )
    tokens_df = read_token_files(docs_df.sparkSession, token_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the token ids of all documents as bit-packed binary files, and read them back.

    Returns each document's offset in the token stream, its token count and a checksum of its ids.
    """
    return export_tokens(read(spark, data_dir, "documents"), output_dir, tokenizer_file)


def secret_spans(
    spark: SparkSession, data_dir: str, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Locate passwords, keys and other random-looking tokens in every document.

    Returns the match count per known pattern, a digest of those matches, and all spans as `kind:start:end`.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    known_kinds = [pattern.kind for pattern in PATTERNS]
    return find_secrets(
        read(spark, data_dir, "documents"), PATTERNS, false_discovery_rate
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(
    spark: SparkSession, data_dir: str, recipe: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many copies of each document are needed for the sources to reach their target weights."""
    return plan_mix(read(spark, data_dir, "documents"), recipe)


def quality_verdicts(
    spark: SparkSession, data_dir: str, sample_size: int = 2000
) -> DataFrame:
    """Compute quality metrics for every document and flag whether it passes the quality rules.

    `base_failed` flags documents that fail either of two rules: too short, or mostly repeated phrases.
    """
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = evaluate_quality(
        read(spark, data_dir, "documents"),
        measures=metric_cols,
        sample_size=sample_size,
    )
    base_failed = (col("n_words") < 50) | (
        100 * col("n_repeat_words") > 50 * col("n_words")
    )
    return quality_df.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept"
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, balance: BalanceConfig = BalanceConfig()
) -> DataFrame:
    """Assign documents to shards of roughly equal size, co-locating identical texts where they fit.

    `law` records that the shards are balanced by bytes. `grown_shard` is null because a document's shard is not
    derived from its id, so it cannot be predicted for a larger shard count.
    """
    sharded_df = assign_shards(read(spark, data_dir, "documents"), balance=balance)
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return cluster_near_duplicates(read(spark, data_dir, "documents"), similarity)


def benchmark_leaks(
    spark: SparkSession,
    data_dir: str,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Say for every document whether it holds a benchmark item, and list the matches as JSON."""
    leaks_df = detect_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), search
    )
    return leaks_df.withColumn("matches", to_json("matches"))


def repeated_passages(
    spark: SparkSession,
    data_dir: str,
    min_words: int = 20,
    measure_longest: bool = True,
) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence.

    Returns the original and removed word counts, a digest of the remaining words, and the longest repeat's length.
    """
    deduped_df = deduplicate_substrings(
        read(spark, data_dir, "documents"),
        min_words,
        None if measure_longest else min_words,
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest, "longest_repeat")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from every web page using per-host wrapper induction."""
    articles_df = extract_articles(read(spark, data_dir, "pages"))
    return articles_df.withColumn("n_chars", length("text").cast("long"))


def _is_holdout() -> Column:
    """Flag a deterministic 25% of the documents, whose labels are held out for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_toxicity_scorer(
    spark: SparkSession, folder: str, bound: SampleLimit = SampleLimit()
) -> Scorer:
    """Train on the labelled documents in a data directory, excluding the holdout set."""
    return fit_toxicity(
        read(spark, folder, "documents"),
        read(spark, folder, "labels").filter(~_is_holdout()),
        bound,
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, bound: SampleLimit = SampleLimit()
) -> DataFrame:
    """Train the toxicity model and score every document. Labels of `held_out` documents are not used."""
    scored_df = score_toxicity(
        read(spark, data_dir, "documents"),
        train_toxicity_scorer(spark, data_dir, bound),
    )
    return scored_df.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )
