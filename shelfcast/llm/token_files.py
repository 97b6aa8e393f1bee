"""Store a corpus as binary files of token ids in `doc_id` order, for random access by a training data loader.

Documents never span files. All numbers are little-endian:

    header      the magic bytes `SCPFOR01` and the document count (8 bytes)
    documents   per document: id (8 bytes), id validity flag (1 byte), end offset in tokens (8 bytes)
    tokens      patched frame-of-reference blocks and their index, as described in `pfor`

The `manifest` Parquet table in the same directory lists each file with its global token offset. It is written
last and is the source of truth, so orphaned files from failed or retried tasks are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, col, lit, xxhash64

from shelfcast.errors import DataQualityError, StorageError
from shelfcast.llm.corpus import text_or_empty
from shelfcast.llm.grouping import with_running_total
from shelfcast.llm.pfor import PackedSequence, pack
from shelfcast.llm.staging import ScratchDir
from shelfcast.llm.tokenizing import BroadcastEncoder
from shelfcast.llm.words import split_batches, to_utf8_bytes
from shelfcast.sources.storage import HadoopDirectory
from shelfcast.sources.tasks import reach_folder, spread

_MAGIC = b"SCPFOR01"
_HEADER_BYTES = len(_MAGIC) + 8
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<i8")])
_BATCH_BYTES = 256 << 10


class TokenFile:
    """A parsed token file. `documents` holds each document's end offset, and `tokens.read` decodes any id range."""

    def __init__(self, data: bytes):
        if not data.startswith(_MAGIC):
            raise DataQualityError("this is not a token file")
        n_documents = int.from_bytes(data[len(_MAGIC) : _HEADER_BYTES], "little")
        self.documents = np.frombuffer(
            data, _DOCUMENT_DTYPE, n_documents, _HEADER_BYTES
        )
        self.tokens = PackedSequence(
            memoryview(data)[_HEADER_BYTES + self.documents.nbytes :]
        )

    @staticmethod
    def build(
        doc_ids: Sequence[int | None], end_offsets: Sequence[int], tokens: np.ndarray
    ) -> bytes:
        documents = np.array(
            [
                (doc_id or 0, doc_id is not None, end)
                for doc_id, end in zip(doc_ids, end_offsets)
            ],
            _DOCUMENT_DTYPE,
        )
        return (
            _MAGIC
            + len(documents).to_bytes(8, "little")
            + documents.tobytes()
            + pack(tokens)
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    tokens_per_file: int = 4_000_000,
) -> DataFrame:
    """Tokenize each `text` in full, append `end_id`, write the ids to a new `folder` and return the manifest.

    Files roll over after the document that reaches `tokens_per_file`, so long texts are never split.
    Null or empty text produces only `end_id`. Every row is written: rows with the same `doc_id` are adjacent and
    ordered by text hash, and null ids sort last. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    output_dir = HadoopDirectory(spark, folder)
    if output_dir.has("manifest"):
        raise StorageError(
            f"{folder} already holds token files; choose another location"
        )
    encoder = BroadcastEncoder(spark, Path(tokenizer_file).read_text(encoding="utf-8"))
    write = partial(
        _write_partition,
        encoder=encoder,
        end_id=end_id,
        url=output_dir.create().url,
        limit=tokens_per_file,
    )

    sort_keys = [asc_nulls_last("doc_id"), asc("digest")]
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    texts = (
        texts.withColumn("digest", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with ScratchDir(spark, "token-files") as scratch:
        file_stats = scratch.stage(
            texts.mapInArrow(write, "file string, n_documents long, n_tokens long")
        )
        manifest = with_running_total(
            file_stats, lit(0), ["file"], col("n_tokens"), "start", scratch
        )
        manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    encoder: BroadcastEncoder,
    end_id: int,
    url: str,
    limit: int,
) -> Iterator[pa.RecordBatch]:
    """Write one sorted partition. File names sort in document order and are unique per task attempt."""
    filesystem, path = reach_folder(url)
    for file_index, (doc_ids, end_offsets, tokens) in enumerate(
        _encode_file_chunks(batches, encoder, end_id, limit)
    ):
        filename = f"tokens-{TaskContext.get().partitionId():08}-{file_index:06}-{uuid.uuid4().hex[:12]}.pfor"
        with filesystem.open_output_stream(f"{path}/{filename}") as stream:
            stream.write(
                TokenFile.build(doc_ids, end_offsets, np.frombuffer(tokens, np.uint32))
            )
        yield pa.record_batch(
            {
                "file": [filename],
                "n_documents": [len(end_offsets)],
                "n_tokens": end_offsets[-1:],
            }
        )


def _encode_file_chunks(
    batches: Iterator[pa.RecordBatch],
    encoder: BroadcastEncoder,
    end_id: int,
    limit: int,
) -> Iterator[tuple[list[int | None], list[int], bytearray]]:
    end_id_bytes = np.uint32(end_id).tobytes()
    doc_ids, end_offsets, tokens = [], [], bytearray()
    for batch in split_batches(batches, _BATCH_BYTES):
        token_ids, counts = encoder.local().encode(to_utf8_bytes(batch["text"]))
        for doc_id, doc_tokens in zip(
            batch["doc_id"].to_pylist(), np.split(token_ids, np.cumsum(counts))
        ):
            tokens += doc_tokens.tobytes() + end_id_bytes
            doc_ids.append(doc_id)
            end_offsets.append(len(tokens) // len(end_id_bytes))
            if end_offsets[-1] >= limit:
                yield doc_ids, end_offsets, tokens
                doc_ids, end_offsets, tokens = [], [], bytearray()
    if doc_ids:
        yield doc_ids, end_offsets, tokens


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens`, `ids` (little-endian uint32)."""
    manifest = spread(spark.read.parquet(f"{folder}/manifest"), "file")
    read = partial(_read_files, url=HadoopDirectory(spark, folder).url)
    return manifest.mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], url: str
) -> Iterator[pa.RecordBatch]:
    filesystem, path = reach_folder(url)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with filesystem.open_input_file(f"{path}/{entry['file']}") as stream:
            token_file = TokenFile(stream.read())
        offsets = np.concatenate([[0], token_file.documents["end"]])
        tokens = token_file.tokens.read().astype("<u4", copy=False)
        buffers = [None, pa.py_buffer(offsets * tokens.itemsize), pa.py_buffer(tokens)]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    token_file.documents["doc_id"].copy(),
                    mask=~token_file.documents["has_id"],
                ),
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), len(token_file.documents), buffers
                ).cast(pa.binary()),
            }
        )
