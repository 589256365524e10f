import json
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tickloom.llm.plain_words import PlainWordEncoder, is_plain
from tickloom.llm.tokens import tokenizer_file

WORD_BPE = "word_bpe_49k.json"


def load_tokenizer_definition(name: str) -> dict:
    return json.loads(Path(tokenizer_file(name)).read_text("utf-8"))


def test_short_plain_word_ids_match_reference_tokenizer():
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_BPE))
    characters = [chr(code) for code in range(0x180)]
    candidates = pa.array(
        [
            c1 + c2 + suffix
            for c1 in characters
            for c2 in characters
            for suffix in ("", "er?")
        ]
    )
    words = candidates.filter(is_plain(candidates))
    expected = [
        tokenizer.encode(word, add_special_tokens=False).ids
        for word in words.to_pylist()
    ]
    encoder = PlainWordEncoder(tokenizer)
    assert len(words) > 25_000
    for count in (0, 1, 256, len(words)):
        assert encoder.encode(words[:count]).to_pylist() == expected[:count]


@pytest.mark.parametrize(
    "change",
    [
        {"normalizer": None},
        {
            "normalizer": {
                "type": "Sequence",
                "normalizers": [{"type": "NFD"}, {"type": "Lowercase"}],
            }
        },
        {"pre_tokenizer": {"type": "Whitespace"}},
        {"added_tokens": [{"content": "ing"}]},
    ],
)
def test_rejects_incompatible_tokenizer(change):
    definition = load_tokenizer_definition(WORD_BPE)
    assert PlainWordEncoder.suits(definition)
    assert not PlainWordEncoder.suits(definition | change)
