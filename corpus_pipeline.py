"""Build training token files from raw documents: filter toxicity, deduplicate, decontaminate, mix and tokenize.

Each stage consumes the output of the previous one. All but the last return input rows unmodified, including any
extra columns. Null or empty text passes the three filters and is dropped during mixing. Long text is not truncated,
rows with a duplicate or null `doc_id` are treated as separate documents, and empty input produces empty output.
See each operator's docstring for its tie-breaking rules.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable
from functools import partial, reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from shelfcast.cli import main
from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.jobs import (
    EOS_TOKEN_ID,
    export_tokens,
    resolve_tokenizer_path,
    train_toxicity_scorer,
    read,
)
from shelfcast.llm.mixing import mix_sources
from shelfcast.llm.near_duplicates import drop_near_duplicates
from shelfcast.llm.staging import RunCheckpoint, ScratchDir, stage
from shelfcast.llm.token_files import write_token_files
from shelfcast.llm.toxicity import drop_toxic
from shelfcast.sources.tables import fingerprint_files


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in `sf_dir`."""
    return drop_toxic(docs, train_toxicity_scorer(spark, sf_dir))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest `doc_id` in each cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Repeated rows keep their `doc_id`."""
    return mix_sources(docs)


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row's token ids to binary files, and return the offset, length and checksum of each."""
    return export_tokens(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("token_output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents. The token files and the result lie under `spark.checkpoint.dir`."""
    docs = read(spark, sf_dir, "documents")
    with ScratchDir(spark, "corpus-stages") as scratch:
        for _, stage_fn in STAGES:
            docs = scratch.stage(stage_fn(spark, docs, sf_dir))
        return stage(docs, "token-index")


def prepare_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Convert the documents in `data_dir` to token files, checkpointing each stage under `output_dir`.

    A rerun resumes at the first incomplete stage, or starts over if an input table or the tokenizer has changed.
    Returns one row per `step` with the `stage` name, the number of output `documents` and the output `folder`.
    Step 0 is the input, and the last folder contains the token files.
    """
    tokenizer_file = resolve_tokenizer_path(tokenizer_file)
    table_paths = [
        f"{data_dir}/{table}.parquet" for table in ("documents", "labels", "benchmark")
    ]
    tokenizer_hash = hashlib.sha256(Path(tokenizer_file).read_bytes()).hexdigest()
    checkpoint = RunCheckpoint(
        spark, output_dir, f"{fingerprint_files(spark, *table_paths)} {tokenizer_hash}"
    )

    def write_stage(
        stage_fn: Callable[[SparkSession, DataFrame, str], DataFrame],
        docs: DataFrame,
        path: str,
    ) -> None:
        stage_fn(spark, docs, data_dir).write.parquet(path, compression="zstd")

    def add_summary(name: str, path: str, count_df: DataFrame) -> None:
        summaries.append(
            count_df.select(lit(len(summaries)), lit(name), "*", lit(path))
        )

    *filter_stages, (final_stage, _) = STAGES
    docs, summaries = spark.read.parquet(table_paths[0]), []
    add_summary("input", table_paths[0], docs.agg(count("*")))
    for name, stage_fn in filter_stages:
        path = checkpoint.output_of(name, partial(write_stage, stage_fn, docs))
        docs = spark.read.parquet(path)
        add_summary(name, path, docs.agg(count("*")))
    path = checkpoint.output_of(
        final_stage,
        partial(
            write_token_files, docs, tokenizer_file=tokenizer_file, end_id=EOS_TOKEN_ID
        ),
    )
    add_summary(
        final_stage,
        path,
        spark.read.parquet(f"{path}/manifest").agg(zeroifnull(F.sum("n_documents"))),
    )
    return (
        reduce(DataFrame.union, summaries)
        .toDF("step", "stage", "documents", "folder")
        .orderBy("step")
    )


if __name__ == "__main__":
    sys.exit(main(commands={"prepare_corpus": prepare_corpus}))
