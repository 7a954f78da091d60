"""Encode texts with a ``tokenizers`` vocabulary, caching the token ids of each distinct word."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stridemill.errors import SizeLimitExceededError
from stridemill.llm.batches import (
    binary_array,
    split_ranges_by_size,
    flatten_bytes,
    list_array,
    cache_per_worker,
    get_value_lengths,
)
from stridemill.llm.words import is_white_space

TOKEN_IDS_TYPE = pa.list_(pa.int32())
MAX_VOCABULARY_BYTES = 128 << 20
MEMO_BYTES = 64 << 20

_BYTES_PER_CALL = 64 << 10
# Covers the whitespace, letters and punctuation for which tokenizers disagree on word boundaries.
_PROBE_TEXT = "It's one of the  two.\n\n  Three\t4 5 \n é ü,  x (y) \u0301z ΟΔΟΣ 字 \r\nend. a,b;c:d?! e#f$g%h&i**"
_ENDS_WORD = np.isin(np.arange(256), list(b".,;:?!#$%&*"))


def vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file on the driver, after checking that it is small enough to broadcast."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise SizeLimitExceededError(
            f"{path} has more than {MAX_VOCABULARY_BYTES:,} bytes"
        )
    return Path(path).read_bytes()


class CachedWordEncoder:
    """Encodes texts that are split into independent words, using a bounded cache of token ids per word."""

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.ListArray], max_cache_bytes: int
    ):
        self._encode_words = encode_words
        self._memo_bytes = max_cache_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> pa.ListArray:
        """Return token ids for each text in ``data`` delimited by ``offsets``; ``is_word_start`` is a per-byte mask."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._memo_bytes:
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(words.take(misses))]
            )
            self._words = pa.concat_arrays([self._words, words.take(misses)])
        return self._ids.take(cache_indices)


class TextEncoder:
    """Produces the tokenizer's ids for whole texts, without added special tokens, padding or truncation.

    Most tokenizers encode each word independently. When a probe text confirms this,
    only uncached words are passed to the tokenizer.
    """

    def __init__(self, vocabulary: bytes):
        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        self._memo = CachedWordEncoder(self._encode_whole, MEMO_BYTES)
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self.by_word = self._cuts_are_harmless(
            " ".join([_PROBE_TEXT, *added_tokens, "end"])
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return (
            self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encoded = [pa.array([], TOKEN_IDS_TYPE)]
        for rows in split_ranges_by_size(get_value_lengths(texts), _BYTES_PER_CALL):
            strings = (
                texts[rows].cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            encoded.append(
                pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(encoded)

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        return self._memo.encode(data, offsets, _find_word_starts(data))

    def _cuts_are_harmless(self, probe: str) -> bool:
        """Check that the tokenizer splits the probe at every word boundary and that per-word encoding gives the same ids."""
        probe_array = pa.array([probe])
        data, _ = flatten_bytes(probe_array)
        words = [
            word.tobytes().decode()
            for word in np.split(data, np.flatnonzero(_find_word_starts(data)))
        ]
        encodings = self._tokenizer.encode_batch(
            [probe, *words], add_special_tokens=False
        )
        probe_word_count, *split_word_counts = (
            len(set(encoding.word_ids)) for encoding in encodings
        )
        return probe_word_count == sum(split_word_counts) and self._encode_by_word(
            probe_array
        ).equals(self._encode_whole(probe_array))


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Flag word starts: whitespace after a visible character, a space before a letter, or punctuation after a letter."""
    is_letter = (data | 32) - np.uint8(97) < 26
    starts = np.zeros(len(data), bool)
    starts[1:] = (data[:-1] - np.uint8(33) < 94) & is_white_space(data[1:]) | is_letter[
        :-1
    ] & _ENDS_WORD[data[1:]]
    starts[:-1] |= (data[:-1] == 32) & is_letter[1:]
    return starts


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], TextEncoder]:
    """Broadcast a tokenizer file and return a getter for its encoder, so executors need no local copy of the file."""
    return cache_per_worker(
        spark, _build_single_threaded_encoder, read_vocabulary(tokenizer_path)
    )


def _build_single_threaded_encoder(vocabulary: bytes) -> TextEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(vocabulary)
