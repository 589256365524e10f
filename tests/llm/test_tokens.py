"""Tests for tokenization and the two operators built on it: sequence packing and binary token files."""

import io
import zlib
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.builders import configured
from tests.compare import data_dir
from tests.llm.corpus import documents, sorted_rows, edge_case_rows, random_text
from tickloom.llm import tokens
from tickloom.llm.elias_fano import EliasFano
from tickloom.llm.frames import read_table
from tickloom.llm.packing import assemble_sequences, pack_documents
from tickloom.llm.packing_plan import plan_packing
from tickloom.llm.queries import TOKENIZER, packed_pieces, token_file_contents
from tickloom.llm.token_files import TokenShard, read_token_files, write_token_files
from tickloom.llm.tokens import Encoder, tokenizer_file


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER))
    return lambda text, end_id: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_pieces(rows: list[tuple], encode, capacity: int) -> list[tuple]:
    encoded = [(doc_id, encode(text, 1)) for doc_id, text in rows]
    pieces = [
        (doc_id, i, ids[i : i + capacity])
        for doc_id, ids in encoded
        for i in range(0, len(ids), capacity)
    ]
    return [
        (doc_id, start // capacity, start, len(ids), as_bytes(ids))
        for doc_id, start, ids in pieces
    ]


def count_valid_sequences(pieces: list, capacity: int) -> int:
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    sequences = [
        list(group)
        for _, group in groupby(sorted_pieces, lambda piece: piece.sequence_id)
    ]
    for sequence in sequences:
        *offsets, total_length = accumulate(
            (piece.length for piece in sequence), initial=0
        )
        assert [
            piece.offset for piece in sequence
        ] == offsets and total_length <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_on_arbitrary_text(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 20)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = Encoder(Path(tokenizer_file(name)).read_text())
    edge_cases = st.sampled_from(
        [*" \t\n\x0b\x1c\x85 ́Σİ'sa1", "<|endoftext|>", "<|ENDOFTEXT|>", "'ll", "IT'S"]
    )

    @settings(deadline=None, max_examples=300, database=None)
    @given(
        st.lists(st.lists(edge_cases | st.text(max_size=3)).map("".join), max_size=4)
    )
    def check_encoding(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ] == expected

    check_encoding()


@settings(deadline=None, max_examples=300, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_packing_plan_assigns_each_piece_once_within_capacity(counts):
    assigned_counts = Counter()
    for pattern, repeats in plan_packing(
        np.array([counts.get(length, 0) for length in range(41)])
    ):
        assert (
            repeats > 0
            and 0 < sum(length * count for length, count in pattern.items()) <= 40
        )
        assigned_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert assigned_counts == counts


def test_exact_fit_packing_beats_best_fit_decreasing_worst_case():
    # Best-fit decreasing needs 11 sequences here.
    plan = plan_packing(np.bincount([51, 27, 26, 23, 23] * 6, minlength=101))
    assert sum(repeats for _, repeats in plan) == 9


def test_packing_job_matches_reference_and_minimizes_sequence_count(spark, encode):
    sf_dir = data_dir("sf0.01")
    rows = read_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    pieces = packed_pieces(spark, sf_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(rows, encode, 4096)
    ]
    assert sorted_rows(piece[:5] for piece in pieces) == sorted_rows(expected)
    assert count_valid_sequences(pieces, 4096) == -(
        -sum(piece.length for piece in pieces) // 4096
    )


def test_packing_job_reads_checksums_and_prunes_token_ids_column(spark, capsys):
    packed_pieces(spark, data_dir("sf0.001")).explain("formatted")
    plan = capsys.readouterr().out
    assert "ids_crc32:bigint" in plan and "ids:binary" not in plan


def test_packing_handles_edge_cases_and_many_duplicates(spark, encode):
    rows = [(i, "a " * i) for i in range(70)] + [
        (100 + i, "same text") for i in range(300)
    ]
    rows += edge_case_rows(500, random_text(40, 1))
    packed_df = pack_documents(
        documents(spark, rows), tokenizer_file(TOKENIZER), end_id=1, capacity=32
    )
    pieces = packed_df.collect()
    assert sorted_rows(piece[:5] for piece in pieces) == sorted_rows(
        reference_pieces(rows, encode, 32)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(range(count_valid_sequences(pieces, 32)))
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**64 - 1)),
    st.integers(1, 40),
    st.data(),
)
def test_elias_fano_selects_any_range(values, repeats, data):
    values = sorted(values * repeats)
    encoded = EliasFano.read(
        io.BytesIO(EliasFano.of(np.array(values, np.uint64)).to_bytes())
    )
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert encoded.select(start, stop).tolist() == values[start:stop]


def test_elias_fano_size_is_near_optimal():
    offsets = np.random.default_rng(0).integers(1, 2000, 100_000).cumsum()
    assert (
        8 * len(EliasFano.of(offsets).to_bytes()) / len(offsets) < np.log2(1000) + 2.2
    )


def test_token_file_job_round_trip_matches_reference_tokenizer(spark, encode):
    sf_dir = data_dir("sf0.001")
    rows = sorted(
        read_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    )
    encoded = [encode(row.text, 2) for row in rows]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (row.doc_id, start, len(ids), zlib.crc32(as_bytes(ids)))
        for row, ids, start in zip(rows, encoded, starts)
    ]
    assert sorted(map(tuple, token_file_contents(spark, sf_dir).collect())) == expected


def test_rows_with_duplicate_ids_are_all_written_in_deterministic_order(
    spark, encode, tmp_path
):
    rows = [(7, text) for text in ("one", "two words", "and three words")]
    outputs = []
    for name, input_rows in (("forward", rows), ("backward", rows[::-1])):
        write_token_files(
            documents(spark, input_rows),
            f"{tmp_path}/{name}",
            tokenizer_file(TOKENIZER),
            end_id=2,
        )
        outputs.append(sorted_rows(read_token_files(spark, f"{tmp_path}/{name}")))
    assert outputs[0] == outputs[1]
    assert {ids for *_, ids in outputs[0]} == {
        as_bytes(encode(text, 2)) for _, text in rows
    }


def test_skewed_doc_id_is_split_across_shards(spark, encode, tmp_path):
    rows = [(7, random_text(length, 5)) for length in range(400)] + [
        (1, "before"),
        (9, "after"),
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_token_files(
            documents(spark, rows),
            f"{tmp_path}/files",
            tokenizer_file(TOKENIZER),
            end_id=2,
        )
    actual = read_token_files(spark, f"{tmp_path}/files").orderBy("start").collect()
    assert (
        max(
            len(TokenShard(index.with_suffix("").as_uri()))
            for index in tmp_path.glob("files/*.idx")
        )
        < 100
    )
    assert [row.doc_id for row in actual] == sorted(doc_id for doc_id, _ in rows)
    assert Counter(bytes(row.ids) for row in actual) == Counter(
        as_bytes(encode(text, 2)) for _, text in rows
    )


def test_token_files_preserve_order_of_edge_case_rows_across_shards(
    spark, encode, tmp_path, monkeypatch
):
    monkeypatch.setattr(tokens, "_CHUNK_BYTES", 500)
    rows = [(-(2**63), "first"), (2**63 - 1, "last"), *edge_case_rows(0, "twice")]
    rows += [(1000 - 3 * i, random_text(i, i)) for i in range(80)]
    path = str(tmp_path / "token files")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_token_files(
            documents(spark, rows),
            path,
            tokenizer_file(TOKENIZER),
            end_id=70_000,
            shard_tokens=300,
        )
    shards = sorted(Path(path).glob("*.idx"))
    assert len(shards) > 12
    # An orphan file from a lost executor is not in the manifest, so the reader should ignore it.
    Path(path, "000000-0000-abandoned.bin").write_bytes(b"cut short")

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    encoded = [encode(text, 70_000) for _, text in rows]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (row[0], start, len(ids), as_bytes(ids))
        for row, ids, start in zip(rows, encoded, starts)
    ]
    assert sorted_rows(read_token_files(spark, path)) == sorted_rows(expected)
    last_shard = TokenShard(shards[-1].with_suffix("").as_uri())
    assert last_shard.ids(len(last_shard) - 1, len(last_shard)).tolist() == encoded[-1]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            documents(spark, rows), path, tokenizer_file(TOKENIZER), end_id=2
        )


def test_empty_input_produces_no_pieces_or_shards(spark, tmp_path):
    empty_df = documents(spark, [])
    tokenizer_path = tokenizer_file(TOKENIZER)
    assert pack_documents(empty_df, tokenizer_path, end_id=1).collect() == []
    write_token_files(empty_df, str(tmp_path), tokenizer_path, end_id=2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
