"""Spark jobs that encode text to piece ids and decode them back to text.

Ids use more memory than their text, so both directions lower the session's default Arrow batch size.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridemill.functions.numeric import quoted
from stridemill.llm.batches import (
    flatten_bytes,
    apply_arrow_kernel,
    cache_per_worker,
    configure_arrow_batch_size,
    slice_batches,
)
from stridemill.llm.corpus import materialize, text_or_empty
from stridemill.llm.pieces.lattice import LATTICE_BYTES, best_paths
from stridemill.llm.pieces.model import PieceModel
from stridemill.llm.pieces.scan import (
    Chunk,
    find_best_states,
    split_into_chunks,
    compute_transfers,
)
from stridemill.llm.tokens.encoding import CachedWordEncoder, read_vocabulary

LARGE_TEXT_BYTES = 1 << 15
CHUNK_BYTES = 1 << 12

_CHUNKS_TYPE = pa.list_(
    pa.struct({"window": pa.binary(), "begin": pa.int32(), "end": pa.int32()})
)
_CHUNK_KEY = ["row", "chunk_no"]
_MEMO_BYTES, _SLICE_BYTES = 8 << 20, 1 << 20


class PieceEncoder:
    """Encoder that splits text at boundaries no piece can cross and caches the best path of each distinct segment."""

    def __init__(self, model_proto: bytes):
        self.model = PieceModel(model_proto)
        self._memo = CachedWordEncoder(partial(best_paths, self.model), _MEMO_BYTES)

    def backtrace(self, normalized: pa.Array) -> pa.ListArray:
        """Return the piece ids of normalised texts, or of spans that start and end on piece boundaries."""
        data, offsets = flatten_bytes(normalized)
        return self._memo.encode(data, offsets, self.model.free_cuts(data))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Normalise and encode each text as a single chunk, so no boundary states need to be selected."""
        return self.backtrace(
            pa.array(map(self.model.normalize, texts.to_pylist()), pa.binary())
        )


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    giant_bytes: int = LARGE_TEXT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace ``text`` with its piece ``ids``. Null or empty text yields an empty array.

    For a BPE model the ids match the SentencePiece library; for a unigram model they form a
    highest-scoring segmentation. Texts larger than ``giant_bytes`` are split into chunks and processed
    in parallel. Only the small transfer matrices and the final ids are regrouped by document.
    """
    configure_arrow_batch_size(docs.sparkSession)
    get_encoder = cache_per_worker(
        docs.sparkSession, PieceEncoder, read_vocabulary(model_path)
    )
    passthrough_cols = [quoted(name) for name in docs.drop("text", "ids").columns]
    rows = docs.select(
        F.struct(*passthrough_cols).alias("others"), text_or_empty().alias("text")
    )
    is_large = F.octet_length("text") > giant_bytes
    ids = apply_arrow_kernel(
        lambda texts: get_encoder().encode(texts),
        F.col("text"),
        "array<int>",
        _SLICE_BYTES,
    )
    encoded_small = rows.where(~is_large).select("others", ids.alias("ids"))
    return encoded_small.union(
        _encode_in_chunks(rows.where(is_large), get_encoder, chunk_bytes)
    ).select("others.*", "ids")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column holding the original text as normalised by the model.

    Null ids decode to an empty string. The model's whitespace marker, U+2581, always decodes to a
    space, and byte pieces that are not valid UTF-8 decode to U+FFFD.
    """
    configure_arrow_batch_size(encoded.sparkSession)
    model_proto = read_vocabulary(model_path)
    get_model = cache_per_worker(encoded.sparkSession, PieceModel, model_proto)
    decoded = encoded.withColumn(
        "text",
        apply_arrow_kernel(lambda ids: get_model().spell(ids), F.col("ids"), "binary"),
    )
    has_added_space = F.lit(PieceModel(model_proto).adds_space) & (
        F.substring("text", 1, 1) == F.lit(b" ")
    )
    content = F.when(has_added_space, F.substr("text", F.lit(2))).otherwise(
        F.col("text")
    )
    return decoded.withColumn("text", F.make_valid_utf8(content.cast("string")))


def _encode_in_chunks(
    large_docs: DataFrame, get_encoder: Callable[[], PieceEncoder], chunk_bytes: int
) -> DataFrame:
    def split_texts(texts: pa.Array) -> pa.Array:
        model = get_encoder().model
        return pa.array(
            [
                split_into_chunks(model, model.normalize(text), chunk_bytes)
                for text in texts.to_pylist()
            ],
            _CHUNKS_TYPE,
        )

    def compute_batch_transfers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "window", 4 * LATTICE_BYTES):
            transfers = compute_transfers(
                get_encoder().model,
                [Chunk(**row) for row in batch.select(Chunk._fields).to_pylist()],
            )
            columns = {
                "matrix": [t.matrix.ravel() for t in transfers],
                "overhangs": [t.overhangs for t in transfers],
            }
            yield pa.record_batch({name: batch[name] for name in _CHUNK_KEY} | columns)

    chunk_lists = apply_arrow_kernel(
        split_texts,
        F.col("text"),
        "array<struct<window: binary, begin: int, end: int>>",
    )
    with_row_ids = large_docs.select(
        F.monotonically_increasing_id().alias("row"),
        "others",
        chunk_lists.alias("chunks"),
    )
    exploded = with_row_ids.select(
        "row", "others", F.posexplode_outer("chunks").alias("chunk_no", "chunk")
    )
    # Materializing the chunks also keeps the row ids stable across task retries.
    chunks = materialize(
        exploded.select(
            *_CHUNK_KEY,
            "chunk.*",
            F.when(F.col("chunk_no") == 0, F.col("others")).alias("others")
        )
    )

    transfer_schema = (
        "row bigint, chunk_no int, matrix array<double>, overhangs array<bigint>"
    )
    by_document = (
        chunks.drop("others")
        .mapInArrow(compute_batch_transfers, transfer_schema)
        .groupBy("row")
    )
    boundaries = by_document.applyInArrow(
        _select_boundary_states,
        "row bigint, chunk_no int, skipped bigint, overhang bigint",
    )
    span_start = F.col("begin") + F.col("skipped")
    span = F.substring(
        "window", span_start + 1, F.col("end") + F.col("overhang") - span_start
    )
    ids = apply_arrow_kernel(
        lambda spans: get_encoder().backtrace(spans), span, "array<int>", _SLICE_BYTES
    )
    encoded_chunks = chunks.join(boundaries, _CHUNK_KEY).select(
        "row", "others", F.struct("chunk_no", ids.alias("ids")).alias("part")
    )
    concatenated_ids = F.flatten(F.sort_array(F.collect_list("part"))["ids"]).alias(
        "ids"
    )
    return (
        encoded_chunks.groupBy("row")
        .agg(F.first("others", ignorenulls=True).alias("others"), concatenated_ids)
        .drop("row")
    )


def _select_boundary_states(summaries: pa.Table) -> pa.Table:
    summaries = summaries.sort_by("chunk_no")
    candidate_overhangs = summaries["overhangs"].to_numpy()
    matrices = [
        matrix.reshape(-1, len(ends))
        for matrix, ends in zip(summaries["matrix"].to_numpy(), candidate_overhangs)
    ]
    overhangs = [
        int(ends[state])
        for ends, state in zip(candidate_overhangs, find_best_states(matrices))
    ]
    boundaries = {"skipped": [0, *overhangs[:-1]], "overhang": overhangs}
    return pa.table({name: summaries[name] for name in _CHUNK_KEY} | boundaries)
