"""Store a corpus as one concatenated array of token ids, split into shards that a trainer can memory-map.

========================  ===========================================================================
``shards/NAME.ids``       token ids of consecutive documents as little-endian unsigned integers
``shards/NAME.index``     document boundaries and ``doc_id`` values, both Elias-Fano encoded
``written/``              Parquet: shard metadata reported by successful tasks
``manifest/``             Parquet: the same metadata plus ``start``, each shard's global token offset
========================  ===========================================================================

Every task attempt writes to unique file names, and only shards listed in the manifest are read.
Orphaned files from failed or duplicate attempts are therefore ignored.
"""

import itertools
import struct
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridemill.llm.batches import (
    binary_array,
    split_ranges_by_size,
    sizes_to_offsets,
    get_value_lengths,
    slice_batches,
)
from stridemill.llm.corpus import text_or_empty, with_running_totals
from stridemill.llm.tokens.elias_fano import EliasFano
from stridemill.llm.tokens.encoding import TextEncoder, broadcast_encoder
from stridemill.sources import files

SHARD_TOKENS = 1 << 28
SHARD_DOCUMENTS = 1 << 20

_TOKENS_PER_READ = 1 << 20
_MAGIC = b"EFI1"
# Magic bytes, bytes per token id, number of null doc_ids, minimum doc_id.
_INDEX_HEADER = "<4sBIq"
_SHARD_STATS_SCHEMA = "part bigint, shard_no bigint, name string, n_docs bigint, n_tokens bigint, index_bytes bigint"


class _EncodedSlice(NamedTuple):
    shard_no: int
    doc_ids: pa.Array
    sizes: np.ndarray
    ids: np.ndarray


class TokenShard:
    """Random-access reader for one shard, identified by its absolute path or URI without the file extension."""

    def __init__(self, uri: str):
        self._storage, self._path = files.arrow_location(uri)
        with self._storage.open_input_file(f"{self._path}.index") as index_file:
            header = index_file.read(struct.calcsize(_INDEX_HEADER))
            magic, self.id_bytes, self._unnamed, self._first_id = struct.unpack(
                _INDEX_HEADER, header
            )
            if magic != _MAGIC:
                raise ValueError(f"{uri}.index is not the index of a token shard")
            self._boundaries = EliasFano.read(index_file)
            self._id_steps = EliasFano.read(index_file)

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def offsets(self, start: int, stop: int) -> np.ndarray:
        """Return the shard-relative token offsets of documents ``start`` to ``stop - 1``, plus the end offset."""
        return self._boundaries.select(start, stop + 1).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids of documents ``start`` to ``stop - 1``."""
        token_start, token_end = (
            int(self.offsets(doc_index, doc_index)[0]) for doc_index in (start, stop)
        )
        with self._storage.open_input_file(f"{self._path}.ids") as ids_file:
            content = ids_file.read_at(
                (token_end - token_start) * self.id_bytes, token_start * self.id_bytes
            )
        return np.frombuffer(content, f"<u{self.id_bytes}", token_end - token_start)

    def doc_ids(self) -> pa.Array:
        """Return the ``doc_id`` of every document in the shard."""
        non_null_ids = (
            self._id_steps.select(0, self._id_steps.count).view(np.int64)
            + self._first_id
        )
        return pa.concat_arrays(
            [pa.nulls(self._unnamed, pa.int64()), pa.array(non_null_ids)]
        )


def write_token_shards(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Encode every text, append ``end_id``, write the token ids in ``doc_id`` order and return the manifest.

    ``output_dir`` must be new and accessible to all executors. Token ids use two bytes if the vocabulary
    fits, otherwise four. A null or empty text is stored as just ``end_id``. Null ``doc_id`` values sort
    first. Rows with a duplicate ``doc_id`` are all written, ordered by a hash of their text.
    """
    if not 0 <= end_id < 1 << 31:
        raise ValueError("end_id must be a non-negative 32-bit integer")
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_path)
    shard_dir = files.make_folder(spark, f"{output_dir}/shards")

    def write_partition(batches):
        id_bytes = 2 if max(encoder().n_ids - 1, end_id) < 1 << 16 else 4
        encoded = _encode_slices(batches, encoder(), end_id, shard_tokens)
        for shard_no, slices in itertools.groupby(
            encoded, lambda encoded_slice: encoded_slice.shard_no
        ):
            shard_key = {"part": TaskContext.get().partitionId(), "shard_no": shard_no}
            name = f"{shard_key['part']:07}-{shard_no:04}-{uuid.uuid4().hex}"
            stats = _write_shard(f"{shard_dir}/{name}", slices, id_bytes)
            yield pa.RecordBatch.from_pylist([{**shard_key, "name": name, **stats}])

    sort_keys = ("doc_id", F.xxhash64("text"))
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    # Use the source partition id as a tiebreaker so duplicate rows can be split across range partitions.
    partitioned_df = (
        texts_df.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys, "origin")
        .drop("origin")
    )
    partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, _SHARD_STATS_SCHEMA
    ).write.parquet(f"{output_dir}/written")

    shard_stats_df = spark.read.schema(_SHARD_STATS_SCHEMA).parquet(
        f"{output_dir}/written"
    )
    offsets_df = with_running_totals(
        shard_stats_df, F.col("part"), {"part_end": F.col("n_tokens")}
    )
    tokens_to_partition_end = F.sum("n_tokens").over(
        Window.partitionBy("part").orderBy(F.desc("shard_no"))
    )
    offsets_df.withColumn("start", F.col("part_end") - tokens_to_partition_end).drop(
        "part_end"
    ).write.parquet(f"{output_dir}/manifest")
    return spark.read.parquet(f"{output_dir}/manifest")


def read_token_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, global offset ``start``, ``n_tokens``, and ``ids`` as uint32 bytes."""
    manifest = spark.read.parquet(f"{input_dir}/manifest").select("name", "start")
    shard_dir = files.glob_paths(spark, f"{input_dir}/shards")[0]

    def read_partition(batches):
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            yield from _read_shard_documents(
                TokenShard(f"{shard_dir}/{entry['name']}"), entry["start"]
            )

    shards_df = manifest.repartitionByRange(max(manifest.count(), 1), "start")
    return shards_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _encode_slices(
    batches, encoder: TextEncoder, end_id: int, shard_tokens: int
) -> Iterator[_EncodedSlice]:
    shard_no = n_tokens = n_docs = 0
    for batch in slice_batches(batches, "text", min(shard_tokens, 4 << 20)):
        if n_tokens >= shard_tokens or n_docs >= SHARD_DOCUMENTS:
            shard_no, n_tokens, n_docs = shard_no + 1, 0, 0
        encoded = encoder.encode(batch["text"])
        sizes = get_value_lengths(encoded)
        token_ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(sizes), end_id)
        n_tokens = n_tokens + len(token_ids)
        n_docs = n_docs + len(batch)
        # Copy the doc_id column so the batch can be freed, since it shares a buffer with the texts.
        yield _EncodedSlice(
            shard_no, pa.concat_arrays([batch["doc_id"]]), sizes + 1, token_ids
        )


def _write_shard(
    uri: str, slices: Iterable[_EncodedSlice], id_bytes: int
) -> dict[str, int]:
    filesystem, path = files.arrow_location(uri)
    doc_ids, sizes = [], []
    with filesystem.open_output_stream(f"{path}.ids") as stream:
        for encoded_slice in slices:
            stream.write(encoded_slice.ids.astype(f"<u{id_bytes}").tobytes())
            doc_ids.append(encoded_slice.doc_ids)
            sizes.append(encoded_slice.sizes)
    doc_ids = pa.concat_arrays(doc_ids)
    boundaries = sizes_to_offsets(np.concatenate(sizes))
    non_null_ids = doc_ids.drop_null().to_numpy()
    first_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    header = struct.pack(_INDEX_HEADER, _MAGIC, id_bytes, doc_ids.null_count, first_id)
    index_sections = (
        EliasFano.encode(values).to_bytes()
        for values in (boundaries, (non_null_ids - first_id).view(np.uint64))
    )
    with filesystem.open_output_stream(f"{path}.index") as stream:
        index_bytes = stream.write(b"".join([header, *index_sections]))
    return {
        "n_docs": len(doc_ids),
        "n_tokens": int(boundaries[-1]),
        "index_bytes": index_bytes,
    }


def _read_shard_documents(
    shard: TokenShard, shard_start: int
) -> Iterator[pa.RecordBatch]:
    doc_ids = shard.doc_ids()
    for doc_range in split_ranges_by_size(
        np.diff(shard.offsets(0, len(shard))), _TOKENS_PER_READ
    ):
        offsets = shard.offsets(doc_range.start, doc_range.stop)
        token_ids = binary_array(
            shard.ids(doc_range.start, doc_range.stop).astype("<u4"),
            4 * (offsets - offsets[0]),
        )
        columns = {
            "doc_id": doc_ids[doc_range],
            "start": shard_start + offsets[:-1],
            "n_tokens": np.diff(offsets),
        }
        yield pa.record_batch({**columns, "ids": token_ids})
