"""Tests that the max-plus scan matches SentencePiece BPE ids and finds an optimal unigram path for any chunk size."""

import functools
import itertools

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stridemill.frames import create_local_dataframe
from stridemill.llm import queries
from stridemill.llm.pieces import decode_pieces, encode_pieces
from stridemill.llm.pieces.codec import PieceEncoder
from stridemill.llm.pieces.scan import (
    find_best_states,
    split_into_chunks,
    compute_transfers,
)
from stridemill.llm.tokens.encoding import read_vocabulary, vocabulary_path
from tests.llm.support import EDGE_CASE_ROWS, sort_nulls_first, make_corpus
from tests.support import collect_sorted_rows

MODEL_PATH = vocabulary_path("piece_bpe_32k.model")
# Appending this protobuf field to a serialized model sets its model type to unigram.
UNIGRAM_TYPE_OVERRIDE = b"\x12\x02\x18\x01"
FRAGMENTS = [" ", " " * 23, "\n", "a" * 41, "the", "international", "ization", "=" * 19]
FRAGMENTS += ["é", "🦩", "字", "0", "<s>", "▁"]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=4), min_size=15, max_size=60
).map("".join)


def encode_in_chunks(encoder: PieceEncoder, text: str, chunk_bytes: int) -> list[int]:
    chunks = split_into_chunks(
        encoder.model, encoder.model.normalize(text), chunk_bytes
    )
    transfers = compute_transfers(encoder.model, chunks)
    overhangs = [
        transfer.overhangs[state]
        for transfer, state in zip(
            transfers, find_best_states([transfer.matrix for transfer in transfers])
        )
    ]
    spans = [
        c.window[c.begin + start_offset : c.end + end_offset]
        for c, start_offset, end_offset in zip(chunks, [0, *overhangs], overhangs)
    ]
    return encoder.backtrace(pa.array(spans, pa.binary())).flatten().to_pylist()


def test_bpe_ids_match_sentencepiece_for_any_chunk_size():
    encoder = PieceEncoder(read_vocabulary(MODEL_PATH))
    processor = SentencePieceProcessor(model_file=MODEL_PATH)

    @given(TEXTS, st.integers(1, 90))
    @settings(deadline=None, max_examples=60)
    def check(text, chunk_bytes):
        assert encode_in_chunks(encoder, text, chunk_bytes) == processor.encode(text)
        assert encoder.encode(pa.array([text]))[0].as_py() == processor.encode(text)

    check()


def test_unigram_path_is_optimal_for_any_chunk_size():
    model_proto = read_vocabulary(MODEL_PATH) + UNIGRAM_TYPE_OVERRIDE
    encoder = PieceEncoder(model_proto)
    processor = SentencePieceProcessor(model_proto=model_proto)
    scores = {
        processor.id_to_piece(piece_id): processor.get_score(piece_id)
        for piece_id in range(259, 32_000)
    }

    def compute_viterbi_score(text: str) -> float:
        best_scores = [0.0]
        for end in range(1, len(text) + 1):
            path_scores = [
                best_scores[start] + scores[text[start:end]]
                for start in range(max(end - 16, 0), end)
                if text[start:end] in scores
            ]
            best_scores.append(max(path_scores, default=best_scores[-1]))
        return best_scores[-1]

    @given(TEXTS, st.integers(1, 90))
    @settings(deadline=None, max_examples=40)
    def check(text, chunk_bytes):
        ids = encode_in_chunks(encoder, text, chunk_bytes)
        assert processor.decode(ids) == text.replace("▁", " ")
        assert sum(map(processor.get_score, ids)) == compute_viterbi_score(
            processor.normalize(text)
        )

    check()


@pytest.mark.parametrize("n_chunks", [1, 2, 5, 6])
def test_product_tree_finds_optimal_state_sequence(n_chunks):
    rng = np.random.default_rng(n_chunks)
    matrices = [rng.normal(size=(3 if i else 1, 3)) for i in range(n_chunks)]

    def score_path(states):
        return sum(
            matrix[transition]
            for matrix, transition in zip(matrices, itertools.pairwise((0, *states)))
        )

    assert tuple(find_best_states(matrices)) == max(
        itertools.product(range(3), repeat=n_chunks), key=score_path
    )


def test_chunked_encoding_round_trips_edge_case_documents(spark):
    processor = SentencePieceProcessor(model_file=MODEL_PATH)
    docs_df = make_corpus(spark, EDGE_CASE_ROWS).withColumns(
        {"ids": F.lit("mine"), "row": F.lit(1), "a.b": F.lit(2)}
    )
    decoded_df = decode_pieces(
        encode_pieces(docs_df, MODEL_PATH, giant_bytes=400, chunk_bytes=150), MODEL_PATH
    )
    expected = [
        (row[0], row[1] or "", processor.encode(row[1] or ""), 1, 2)
        for row in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(
        decoded_df, "doc_id", "text", "ids", "row", "`a.b`"
    ) == sort_nulls_first(expected)


def test_decoding_handles_null_control_and_invalid_ids(spark):
    processor = SentencePieceProcessor(model_file=MODEL_PATH)
    word_ids = processor.encode("word")
    truncated_ids = processor.encode("🦩")[:2]
    rows = enumerate(
        [None, [1, *word_ids, 2], [*word_ids, 99_999, None], truncated_ids]
    )
    decoded_df = decode_pieces(
        create_local_dataframe(spark, rows, "doc_id bigint, ids array<int>"), MODEL_PATH
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "text") == [
        (0, ""),
        (1, "word"),
        (2, "word ⁇  ⁇ "),
        (3, "�"),
    ]


def test_empty_corpus_has_no_pieces(spark):
    assert (
        decode_pieces(
            encode_pieces(make_corpus(spark, []), MODEL_PATH), MODEL_PATH
        ).count()
        == 0
    )


def test_sample_corpus_ids_match_sentencepiece(spark, data_dir):
    encode = functools.partial(
        SentencePieceProcessor(model_file=MODEL_PATH).encode, num_threads=1
    )
    docs = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    encoded = zip(docs["doc_id"], encode([text or "" for text in docs["text"]]))
    assert collect_sorted_rows(queries.piece_ids(spark, data_dir)) == [
        (doc_id, len(ids), ids, True) for doc_id, ids in encoded
    ]
