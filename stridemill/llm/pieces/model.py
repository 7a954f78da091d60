"""Lookup tables for lattice search, built from a SentencePiece model."""

import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from stridemill.llm.batches import (
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    get_value_lengths,
)

SPACE_MARK = "▁"

_PAIR_CACHE_SIZE = 1 << 21


class PieceModel:
    """A unigram or BPE model with byte fallback. Texts and pieces are UTF-8 bytes with plain spaces."""

    def __init__(self, model_proto: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model_proto)
        # The unknown piece never appears on a path, so its id is the sentinel for "no previous piece".
        self.nothing = processor.unk_id()
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        piece_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        regular_ids = [
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        ]
        self._texts = {
            piece_id: processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            for piece_id in regular_ids
        }
        self._score_of = {
            text: processor.get_score(piece_id)
            for piece_id, text in self._texts.items()
        }
        if (
            self.nothing in self.byte_ids
            or not set("".join(self._score_of)) <= self._score_of.keys()
        ):
            raise ValueError(
                "expected a model with byte fallback in which every character of a piece is a piece"
            )

        bytes_by_id = {
            piece_id: text.encode() for piece_id, text in self._texts.items()
        }
        self._index_pieces(bytes_by_id)
        bytes_by_id |= {
            int(piece_id): bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        bytes_by_id[self.nothing] = processor.decode([self.nothing]).encode()
        self._spellings = pa.array(
            [bytes_by_id.get(piece_id, b"") for piece_id in piece_ids], pa.binary()
        )
        self.sizes = get_value_lengths(self._spellings)
        self.scores = np.array(
            [processor.get_score(piece_id) for piece_id in piece_ids]
        )
        self.adds_space = processor.normalize("a") != "a"
        self._is_bpe = not _is_unigram_model(processor)
        self._forget_pairs()

    def normalize(self, text: str) -> bytes:
        """Apply the model's normalisation and return UTF-8 bytes with plain spaces."""
        return self._processor.normalize(text).replace(SPACE_MARK, " ").encode()

    def free_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: true where no piece can cross the boundary before that byte."""
        can_split = np.ones(len(data), bool)
        can_split[1:] = self._never_joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
        return can_split

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each trie node by one byte, returning 0 (the root) where there is no matching child."""
        return self._trie.get_indexer(nodes << 8 | next_bytes) + 1

    def weights(self, previous_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the transition weight of each piece given its previous piece."""
        if not self._is_bpe:
            return self.scores[pieces]
        pairs = previous_pieces.astype(np.int64) << 32 | pieces
        if len(self._pairs) > _PAIR_CACHE_SIZE:
            self._forget_pairs()
        indices = np.searchsorted(self._pairs, pairs)
        if len(cache_misses := pairs[self._pairs[indices] != pairs]):
            new_pairs = np.unique(cache_misses)
            insert_at = np.searchsorted(self._pairs, new_pairs)
            self._weights = np.insert(
                self._weights,
                insert_at,
                [self._weight(*divmod(int(pair), 1 << 32)) for pair in new_pairs],
            )
            self._pairs = np.insert(self._pairs, insert_at, new_pairs)
            indices += np.searchsorted(new_pairs, pairs)
        return self._weights[indices]

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes. Control pieces are omitted, and invalid ids decode as the unknown piece."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.sizes)), flat_ids, self.nothing
        )
        data, offsets = flatten_bytes(self._spellings.take(flat_ids))
        return binary_array(data, offsets[sizes_to_offsets(get_value_lengths(ids))])

    def _index_pieces(self, bytes_by_id: dict[int, bytes]) -> None:
        children, piece_by_node = {}, {}
        self._never_joined = np.ones(1 << 16, bool)
        self._never_joined[
            [
                a << 8 | b
                for piece in bytes_by_id.values()
                for a, b in itertools.pairwise(piece)
            ]
        ] = False
        for piece_id, piece in bytes_by_id.items():
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            piece_by_node[node] = piece_id
        self._trie = pd.Index(list(children))
        self.piece_at = np.array(
            [piece_by_node.get(node, -1) for node in range(len(children) + 1)], np.int32
        )

    def _forget_pairs(self) -> None:
        self._pairs, self._weights = np.array([np.iinfo(np.int64).max]), np.zeros(1)

    def _weight(self, previous_piece: int, piece: int) -> float:
        """Return the piece's score if BPE merging the pair's characters, best score first, reproduces it, else -inf."""
        expected = [
            self._texts[piece_id]
            for piece_id in (previous_piece, piece)
            if piece_id in self._texts
        ]
        symbols = list("".join(expected))
        while True:
            bigrams = enumerate(map("".join, itertools.pairwise(symbols)))
            merges = [
                (-self._score_of[text], index, text)
                for index, text in bigrams
                if text in self._score_of
            ]
            if not merges:
                return self.scores[piece] if symbols == expected else -np.inf
            _, index, text = min(merges)
            symbols[index : index + 2] = [text]


def _is_unigram_model(processor: SentencePieceProcessor) -> bool:
    """Return whether the model supports n-best encoding, which only unigram models do."""
    try:
        processor.nbest_encode("a", nbest_size=1)
    except RuntimeError:
        return False
    return True
