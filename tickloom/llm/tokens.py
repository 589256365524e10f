"""Encode full texts as token ids using any tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickloom.llm.plain_words import PlainWordEncoder, is_plain
from tickloom.llm.word_cache import WordCache, interleave
from tickloom.llm.words import Words, arrow_to_numpy, sizes_to_offsets, iter_chunks

# Token id columns are binary: packed little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 2**20
_REMEMBERED_WORDS = 500_000
_WORDS_PER_CALL = 256

# A tokenizer is assumed to ignore whitespace if encoding this text whole and word by word gives the same ids.
_WHITESPACE_PROBE = (
    " It's 12 a.m.,\n\nsaid\tZoë:  (née O'Hara)\r\n東京 - x\x0b\x0cend. "
)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class EncodedBatch:
    """A batch of tokenized documents. Document ``i`` is ``ids[bounds[i]:bounds[i + 1]]``, including its end token."""

    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


class SharedTokenizer:
    """A tokenizer file that is read once and broadcast, so executors do not need a local copy."""

    def __init__(self, spark: SparkSession, path: str):
        self._shared: Broadcast = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )

    @property
    def encoder(self) -> Encoder:
        """The per-process encoder. It is stored in the broadcast value, so its cache is reused across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]

    def encode(
        self, batches: Iterable[pa.RecordBatch], end_id: int
    ) -> Iterator[EncodedBatch]:
        """Encode ``(doc_id, text)`` rows in order, in megabyte-scale chunks, appending ``end_id`` to each document."""
        for batch in batches:
            for chunk in iter_chunks(batch["text"], _CHUNK_BYTES):
                ids, offsets = self.encoder.encode(batch["text"][chunk])
                yield EncodedBatch(
                    batch["doc_id"][chunk],
                    np.insert(ids, offsets[1:], end_id),
                    offsets + range(len(offsets)),
                )


class Encoder:
    """Encodes text without special tokens, truncation or padding.

    If the tokenizer ignores whitespace, each distinct word in a chunk is tokenized only once, and words found in the
    fixed-size cache are not tokenized again.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._plain = (
            PlainWordEncoder(self._tokenizer)
            if PlainWordEncoder.suits(json.loads(definition))
            else None
        )
        self._cache = WordCache(_REMEMBERED_WORDS, self._encode_words)
        per_word_ids = self._encode_words(
            pa.array(_WHITESPACE_PROBE.split())
        ).values.to_pylist()
        self._ignores_spacing = (
            per_word_ids
            == self._tokenizer.encode(_WHITESPACE_PROBE, add_special_tokens=False).ids
        )
        self.largest_id = max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and their offsets: the start of each text, then the total token count."""
        if not self._ignores_spacing:
            encoded = [
                np.array(
                    self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
                )
                for text in arrow_to_numpy(texts)
            ]
            return np.concatenate([np.empty(0, ID_TYPE), *encoded]), sizes_to_offsets(
                [len(ids) for ids in encoded]
            )

        words = Words.of(texts)
        per_word_ids = self._cache.ids_of(words.vocabulary).take(words.codes)
        return per_word_ids.values.to_numpy(), per_word_ids.offsets.to_numpy()[
            words.bounds
        ].astype(np.int64)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        if self._plain is None:
            return self._tokenize(words)
        plain = is_plain(words)
        return interleave(
            plain,
            self._plain.encode(words.filter(plain)),
            self._tokenize(words.filter(~plain)),
        )

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        ids, sizes = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = arrow_to_numpy(words[start : start + _WORDS_PER_CALL]).tolist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
            sizes.append(
                np.bincount(
                    np.array(encoding.word_ids, np.intp), minlength=len(batch)
                ).tolist()
            )
        offsets = sizes_to_offsets(list(chain.from_iterable(sizes))).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.concatenate([np.empty(0, ID_TYPE), *ids])
        )
