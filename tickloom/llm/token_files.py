"""Store a corpus as flat binary files of token ids that a training job can memory-map.

The output directory contains a Parquet ``manifest`` and two files for each shard it lists:

``<shard>.bin``
    The concatenated token ids of the shard's documents: little-endian, 16-bit if the vocabulary fits, otherwise 32-bit.
``<shard>.idx``
    A header, then two Elias-Fano sequences: the document offsets, and the document ids relative to the first.

Tasks write their shards directly, under names unique to each attempt. A shard becomes visible only after Spark commits
the manifest that lists it, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tickloom.llm.elias_fano import EliasFano
from tickloom.llm.expressions import clean_text
from tickloom.llm.tokens import ID_TYPE, EncodedBatch, SharedTokenizer
from tickloom.llm.words import to_binary_array, sizes_to_offsets, runs
from tickloom.operators.series import Series, running_sum
from tickloom.sources.files import Folder

_MAGIC = b"TLOOMEF1"
# Magic bytes, bytes per token id, number of documents with a null doc_id (stored first), and the first non-null doc_id.
_HEADER = "<8sBIq"
_MANIFEST_SCHEMA = (
    "task long, number long, shard string, n_documents long, n_tokens long"
)
_TOKENS_PER_BATCH = 2**21
# A doc_id with more rows than this may be split across several tasks.
_SKEWED_ID_THRESHOLD = 100


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 2**27,
) -> None:
    """Write each document's token ids, followed by ``end_id``, in ascending ``doc_id`` order.

    A shard is closed soon after it reaches ``shard_tokens``, always at a document boundary. A null or empty text yields
    only the end token. Every input row is written: null ids come first, and rows with the same id are ordered by text
    hash. Other columns are ignored. The write fails if the directory already has a manifest. Empty input produces an
    empty manifest and no shards.
    """
    spark = documents.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    base_uri = Folder(spark, path).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = tokenizer.encode(batches, end_id)
        for shard_index, first_chunk in enumerate(encoded):
            id_bytes = 2 if max(tokenizer.encoder.largest_id, end_id) < 2**16 else 4
            partition_id = TaskContext.get().partitionId()
            shard = f"{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex}"
            sizes = _write_shard(
                f"{base_uri}/{shard}",
                chain([first_chunk], encoded),
                id_bytes,
                shard_tokens,
            )
            entry = {
                "task": partition_id,
                "number": shard_index,
                "shard": shard,
                "n_documents": len(sizes),
                "n_tokens": sizes.sum(),
            }
            yield pa.RecordBatch.from_pylist([entry])

    cleaned = documents.select(col("doc_id").cast("long"), clean_text().alias("text"))
    _sort_documents(cleaned).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    ).write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token offset across all shards), ``n_tokens`` and ``ids``."""
    base_uri = Folder(spark, path).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = TokenShard(f"{base_uri}/{entry['shard']}")
            for doc_range in runs(
                np.diff(shard.bounds(0, len(shard))), _TOKENS_PER_BATCH
            ):
                offsets = shard.bounds(doc_range.start, doc_range.stop)
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids(doc_range.start, doc_range.stop),
                        "start": entry["stop"] - entry["n_tokens"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(
                            shard.ids(doc_range.start, doc_range.stop).astype(ID_TYPE),
                            offsets - offsets[0],
                        ),
                    }
                )

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    with_offsets = (
        Series.of(manifest, [], ["task", "number"])
        .running(stop=running_sum("n_tokens"))
        .to_frame()
    )
    partitioned = with_offsets.repartition(max(manifest.count(), 1))
    return partitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenShard:
    """Random access to a shard's documents by position. Does not require a Spark session."""

    def __init__(self, uri: str):
        """Load the shard's index. ``uri`` is the location of the shard's files without the extension."""
        self._files, self._stem = _resolve_filesystem(uri)
        with self._files.open_input_file(f"{self._stem}.idx") as index_file:
            header = index_file.read(struct.calcsize(_HEADER))
            magic, self._id_bytes, self._unnamed, self._first_id = struct.unpack(
                _HEADER, header
            )
            if magic != _MAGIC:
                raise ValueError(f"{uri}.idx is not an index of token ids")
            self._bounds = EliasFano.read(index_file)
            self._doc_ids = EliasFano.read(index_file)

    def __len__(self) -> int:
        return self._bounds.count - 1

    def bounds(self, start: int, stop: int) -> np.ndarray:
        """Return the start offsets of the documents in ``[start, stop)``, followed by the end offset of the last."""
        return self._bounds.select(start, stop + 1).astype(np.int64)

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        relative_ids = self._doc_ids.select(
            max(start - self._unnamed, 0), max(stop - self._unnamed, 0)
        )
        null_ids = pa.nulls(stop - start - len(relative_ids), pa.int64())
        return pa.concat_arrays(
            [null_ids, pa.array(relative_ids.view(np.int64) + self._first_id)]
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the concatenated token ids of the documents in ``[start, stop)``."""
        token_start, token_end = (
            int(self.bounds(position, position)[0]) for position in (start, stop)
        )
        with self._files.open_input_file(f"{self._stem}.bin") as data_file:
            buffer = data_file.read_at(
                (token_end - token_start) * self._id_bytes, token_start * self._id_bytes
            )
        return np.frombuffer(buffer, f"<u{self._id_bytes}", token_end - token_start)


def _sort_documents(df: DataFrame) -> DataFrame:
    """Sort by id and text hash. Unless ids are skewed, partition by id alone so that range sampling reads no text."""
    sort_keys = ["doc_id", xxhash64("text")]
    is_balanced = (
        df.groupBy("doc_id")
        .count()
        .where(col("count") > _SKEWED_ID_THRESHOLD)
        .isEmpty()
    )
    return df.repartitionByRange(
        *(sort_keys[:1] if is_balanced else sort_keys)
    ).sortWithinPartitions(*sort_keys)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the file system and path of a URI, mapping Hadoop's ``s3a`` and ``s3n`` schemes to Arrow's ``s3``."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_shard(
    uri: str, chunks: Iterator[EncodedBatch], id_bytes: int, shard_tokens: int
) -> np.ndarray:
    """Write chunks until the shard is full or the input is exhausted, and return each document's token count."""
    filesystem, stem = _resolve_filesystem(uri)
    doc_ids, sizes = [], []
    with filesystem.open_output_stream(f"{stem}.bin") as data_file:
        for chunk in chunks:
            data_file.write(chunk.ids.astype(f"<u{id_bytes}"))
            # Concatenating copies the ids, which would otherwise keep their whole batch of texts in memory.
            doc_ids.append(pa.concat_arrays([chunk.doc_ids]))
            sizes.append(np.diff(chunk.bounds))
            if data_file.tell() >= shard_tokens * id_bytes:
                break

    non_null_ids = pa.concat_arrays(doc_ids).drop_null().to_numpy()
    sizes = np.concatenate(sizes)
    first_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    with filesystem.open_output_stream(f"{stem}.idx") as index_file:
        index_file.write(
            struct.pack(
                _HEADER, _MAGIC, id_bytes, len(sizes) - len(non_null_ids), first_id
            )
        )
        index_file.write(EliasFano.of(sizes_to_offsets(sizes)).to_bytes())
        index_file.write(
            EliasFano.of((non_null_ids - first_id).view(np.uint64)).to_bytes()
        )
    return sizes
