import base64
import hashlib
import sys
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.compare import data_dir
from tests.llm.corpus import (
    documents,
    create_df,
    sorted_rows,
    edge_case_rows,
    random_text,
)
from tickloom.llm import pair_merging
from tickloom.llm.byte_bpe import ByteBpe, Codec, decode_documents, encode_documents
from tickloom.llm.pair_merging import Ranks
from tickloom.llm.pretokens import PreTokenizer, character_classes
from tickloom.llm.queries import BYTE_RANKS, byte_bpe_round_trip
from tickloom.llm.tokens import tokenizer_file

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHAR_CATEGORIES = character_classes()
RANKS = Ranks.read(tokenizer_file(BYTE_RANKS))
CODEC = Codec(RANKS, CHAR_CATEGORIES)


def build_reference_encoding(ranks: Ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks.ids, special_tokens={}
    )


REFERENCE_ENCODING = build_reference_encoding(RANKS)


def pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_texts(texts: list[str], codec: Codec = CODEC) -> list[list[int]]:
    ids, _, bounds = codec.encode(pa.array(["sliced away", *texts], pa.string())[1:])
    return [ids[start:end].tolist() for start, end in pairwise(bounds)]


@pytest.fixture(scope="module")
def bpe(spark):
    return ByteBpe(spark, tokenizer_file(BYTE_RANKS))


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in product("'srel1! \n", repeat=size)
    ]
    concatenated = "".join(texts)
    pieces = [
        concatenated[start:end]
        for start, end in pairwise(
            PreTokenizer(CHAR_CATEGORIES).piece_bounds(pa.array(texts)).tolist()
        )
    ]
    assert pieces == [piece for text in texts for piece in regex.findall(PATTERN, text)]


def test_character_classes_match_tiktoken_for_all_code_points():
    # Make every byte pair a token so that the IDs reveal each pre-token boundary.
    tokens = [
        bytes(token) for size in (1, 2) for token in product(range(256), repeat=size)
    ]
    ranks = Ranks.of({token: rank for rank, token in enumerate(tokens)})
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [prefix.join(["", *characters]) for prefix in ("\na", "\n1", "\n!")]
    assert encode_texts(texts, Codec(ranks, CHAR_CATEGORIES)) == list(
        map(build_reference_encoding(ranks).encode_ordinary, texts)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.text("ab'stlrev 12\n\t \x1c\x85é東😀.", max_size=200), max_size=6
    )
)
def test_token_ids_match_tiktoken_for_arbitrary_texts(texts):
    assert encode_texts(texts) == list(map(REFERENCE_ENCODING.encode_ordinary, texts))


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", max_size=150), max_size=8),
)
def test_merges_match_tiktoken_for_arbitrary_rank_order(tokens, texts):
    vocab = [*map(str.encode, tokens), *(bytes([byte]) for byte in range(256))]
    ranks = Ranks.of({token: 2 * rank for rank, token in enumerate(vocab)})
    texts = [*texts, *tokens, "aab" * 40]
    assert encode_texts(texts, Codec(ranks, CHAR_CATEGORIES)) == list(
        map(build_reference_encoding(ranks).encode_ordinary, texts)
    )


def test_merge_results_are_reused_until_cache_is_full(monkeypatch):
    original_merge = pair_merging._merge_in_rounds
    merge_counts = []
    monkeypatch.setattr(
        pair_merging,
        "_merge_in_rounds",
        lambda *args: merge_counts.append(len(args[1])) or original_merge(*args),
    )
    codec = Codec(RANKS, CHAR_CATEGORIES)
    texts = [" zqxa zqxb zqxa"] * 3
    results = [encode_texts(texts, codec), encode_texts(texts, codec)]
    monkeypatch.setattr(pair_merging, "_CACHED_PIECES", 1)
    assert results == [encode_texts(texts, codec)] * 2 and merge_counts == [2, 0, 2]


def test_rejects_vocabulary_with_missing_bytes(tmp_path):
    (tmp_path / "ranks").write_bytes(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="every byte"):
        Ranks.read(str(tmp_path / "ranks"))


def test_edge_case_rows_round_trip(spark, bpe):
    rows = [
        *edge_case_rows(0, "She'll say <|endoftext|>  twice. "),
        (50, random_text(300_000, 1)),
        (51, " " * 20_000 + "x"),
    ]
    result_df = decode_documents(encode_documents(documents(spark, rows), bpe), bpe)

    def build_expected_row(doc_id, text):
        ids = REFERENCE_ENCODING.encode_ordinary(text)
        offsets = np.cumsum(
            [0, *map(len, REFERENCE_ENCODING.decode_tokens_bytes(ids))]
        )[:-1]
        return doc_id, len(ids), pack_ids(ids), pack_ids(offsets), text.encode()

    assert sorted_rows(result_df) == sorted_rows(
        build_expected_row(doc_id, text or "") for doc_id, text in rows
    )
    assert decode_documents(encode_documents(documents(spark, []), bpe), bpe).isEmpty()


def test_decodes_arbitrary_byte_ranges(spark, bpe):
    text = "Grüße aus 東京, it's 12:30."
    byte_ranges = [
        (start, end) for start in range(-1, 36, 3) for end in (None, 0, 5, 14, 15, 99)
    ]
    ranges_df = create_df(
        spark,
        [(1, *byte_range) for byte_range in byte_ranges],
        "doc_id long, start int, end int",
    )
    encoded_df = encode_documents(documents(spark, [(1, text)]), bpe).join(
        ranges_df, "doc_id"
    )
    decoded_df = decode_documents(encoded_df, bpe, col("start"), col("end")).select(
        "start", "end", "decoded"
    )
    assert sorted_rows(decoded_df) == sorted_rows(
        (start, end, text.encode()[max(start, 0) : end]) for start, end in byte_ranges
    )


def test_invalid_ids_or_offsets_decode_to_null(spark, bpe):
    ids = REFERENCE_ENCODING.encode_ordinary("one two")
    cases = [
        (pack_ids(ids), pack_ids([0, 3]), b"one two"),
        (pack_ids(ids), None, b"one two"),
        (pack_ids(ids), pack_ids([0, 4]), None),
        (pack_ids(ids), pack_ids([0]), None),
        (pack_ids([*ids, 2**32 - 1]), None, None),
        (b"odd", None, None),
        (None, pack_ids([0]), None),
    ]
    df = create_df(spark, cases, "ids binary, offsets binary, wanted binary")
    assert all(row.decoded == row.wanted for row in decode_documents(df, bpe).collect())
    assert (
        decode_documents(df.drop("offsets"), bpe).where("decoded IS NOT NULL").count()
        == 4
    )
    other_bpe = ByteBpe(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    assert (
        decode_documents(
            encode_documents(documents(spark, [(1, random_text(50, 2))]), bpe),
            other_bpe,
        )
        .first()
        .decoded
        is None
    )


def test_job_matches_tiktoken_digests_without_shuffle(spark):
    def compute_digests(row):
        ids = REFERENCE_ENCODING.encode_ordinary(row["text"] or "")
        hashes = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_ids(ids), REFERENCE_ENCODING.decode_bytes(ids))
        )
        return row["doc_id"], len(ids), *hashes

    sf_dir = data_dir("sf0.01")
    result_df = byte_bpe_round_trip(spark, sf_dir)
    assert sorted_rows(result_df) == sorted_rows(
        map(compute_digests, pq.read_table(f"{sf_dir}/documents.parquet").to_pylist())
    )
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
