"""Fast path for encoding plain words, which make up most prose, with lowercasing, word-based BPE tokenizers.

A plain word consists of Latin letters and at most one trailing punctuation mark. For these words, normalization and
pre-tokenization reduce to lowercasing, splitting off the punctuation and applying the byte-to-Unicode mapping. These
steps run in batches, leaving only the BPE merges to the ``tokenizers`` library.
"""

from __future__ import annotations

import codecs

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from tickloom.llm.words import arrow_to_numpy, sizes_to_offsets, get_binary_buffers

_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_PUNCTUATION}]?$"
_WORDS_PER_CALL = 256
_END_OF_WORD_SUFFIX = "</w>"

# Normalizers that leave plain words unchanged, and pre-tokenizers whose effect on plain words is known.
_NOOP_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFKC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_PRETOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRETOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Byte-level vocabularies map these bytes to code points starting at U+0100, and all others to their Latin-1 characters.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def is_plain(words: pa.Array) -> np.ndarray:
    return arrow_to_numpy(pc.match_substring_regex(words, _PLAIN_WORD))


class PlainWordEncoder:
    """Encodes plain words directly with a tokenizer's BPE model. Use ``suits`` to check that the tokenizer is compatible."""

    def __init__(self, tokenizer: Tokenizer):
        self._model_only = Tokenizer(tokenizer.model)
        self._model_only.pre_tokenizer = CharDelimiterSplit(_BYTE_TO_UNICODE[ord(" ")])
        vocabulary = self._model_only.get_vocab()
        self._ends_piece = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_piece[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(_END_OF_WORD_SUFFIX)
            ]
        ] = True

    @staticmethod
    def suits(config: dict) -> bool:
        """Check whether a tokenizer config is compatible with the fast path.

        It must use the supported normalizers and pre-tokenizers, end every pre-token with the end-of-word suffix, and
        have no added tokens that could match plain words.
        """
        normalizer = config.get("normalizer") or {}
        model = config["model"]
        steps = [
            step
            for step in normalizer.get("normalizers", [normalizer])
            if step not in _NOOP_NORMALIZERS
        ]
        return (
            steps == [{"type": "Lowercase"}]
            and (config.get("pre_tokenizer") or {}).get("pretokenizers")
            == _PRE_TOKENIZERS
            and model.get("end_of_word_suffix") == _END_OF_WORD_SUFFIX
            and not model.get("continuing_subword_prefix")
            and all(
                character + _END_OF_WORD_SUFFIX in model["vocab"]
                for character in _BYTE_TO_UNICODE
            )
            and all(
                set(token["content"]) & set("<|[")
                for token in config.get("added_tokens", [])
            )
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each word."""
        data, word_offsets = get_binary_buffers(
            pc.binary_join_element_wise(pc.utf8_lower(words), "", " ")
        )
        batch_offsets = word_offsets[_WORDS_PER_CALL::_WORDS_PER_CALL]
        token_ids = np.concatenate(
            [self._merge(batch.tobytes()) for batch in np.split(data, batch_offsets)]
        )
        pretoken_counts = 1 + np.isin(
            data[word_offsets[1:] - 2], list(_PUNCTUATION.encode())
        )
        pretoken_offsets = np.append(0, np.flatnonzero(self._ends_piece[token_ids]) + 1)
        return pa.ListArray.from_arrays(
            pretoken_offsets[sizes_to_offsets(pretoken_counts)].astype(np.int32),
            token_ids,
        )

    def _merge(self, words: bytes) -> np.ndarray:
        for punctuation in map(str.encode, _PUNCTUATION):
            words = words.replace(punctuation, b" " + punctuation)
        byte_level_text, _ = codecs.charmap_decode(words, "strict", _BYTE_TO_UNICODE)
        return np.array(
            self._model_only.encode_batch_fast(
                [byte_level_text], add_special_tokens=False
            )[0].ids,
            np.uint32,
        )
