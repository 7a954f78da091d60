"""Detect benchmark contamination in documents using only built-in Spark functions.

An item matches a passage of the same length if the Jaccard similarity of their word shingles,
weighted by character length, meets the threshold. If a shared shingle aligns the item across the
start or end of the text, the passage is truncated at that boundary.

The exhaustive search has no false negatives. It looks up every shingle of a text in an index of item
shingles. The fraction of the item's weight present in a passage is an upper bound on the similarity,
so only passages whose bound meets the threshold are verified.

The fingerprint search is not slowed by items with many common phrases, but it misses some edited copies:

1. Compute a 60-bit SimHash of the word bigrams (Charikar, 2002) in sliding windows over each
   document, with window sizes based on the item lengths. Bit counts are stored as prefix sums, so a
   window of any size costs one subtraction.
2. Split each fingerprint into blocks. Two fingerprints within Hamming distance ``radius`` have a block
   that differs in at most ``radius // blocks`` bits (Norouzi, Punjani and Fleet, 2012). The index lists
   every such variant of the items' blocks, so an equi-join finds every fingerprint within the radius.
3. For each match, align the full item with a passage and verify their similarity.

Windows start at a fixed stride and use a fixed set of sizes, up to 60 bigrams. An item is indexed at
all offsets, using the largest size for which every copy must contain a window. It is also indexed
at half that size with half the radius, to detect copies in which one half was edited.
"""

import itertools
import math
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridemill.frames import null_safe_join
from stridemill.llm.corpus import (
    MAX_BROADCAST_KEYS,
    shields_columns,
    materialize,
    text_or_empty,
)
from stridemill.llm.expressions import let, array_sum

FINGERPRINT_BITS = 60
MAX_INDEX_ROWS = 2_000_000

# Window sizes, as multiples of the stride.
_LADDER = (1, 2, 3, 4, 6, 8, 10, 15, 20)
# Six integers pack ten 6-bit counters each. Carries cancel on subtraction, and tiles are small enough to avoid overflow.
_LANES = 6
_COUNTER_MASK = sum(1 << bit for bit in range(0, FINGERPRINT_BITS, _LANES))
_TILE_PAIRS = 360
_LARGEST_STEP, _LARGEST_SIZE = 6, 60


@dataclass(frozen=True)
class LeakSearchConfig:
    """Matching criteria for benchmark items. ``radius`` and ``blocks`` apply only when ``exhaustive`` is false."""

    radius: int = 7
    blocks: int = 4
    shingle_words: int = 3
    min_similarity: float = 0.5
    min_item_words: int = 5
    exhaustive: bool = True

    def __post_init__(self):
        if (
            self.radius < 0
            or not 2 <= self.blocks <= 9
            or self.shingle_words < 1
            or self.min_item_words < 2
        ):
            raise ValueError(
                "expected a radius of 0 or more, 2 to 9 blocks, and items of at least two words"
            )

    @property
    def block_bits(self) -> int:
        """The number of bits per fingerprint block."""
        return math.ceil(FINGERPRINT_BITS / self.blocks)

    def with_keys(self, windows: DataFrame) -> DataFrame:
        """Return one row per ``fingerprint`` block, with a join ``key`` namespaced by block index and ``rung``."""
        block_value = F.expr(
            f"shiftright(fingerprint, block * {self.block_bits}) & {(1 << self.block_bits) - 1}"
        )
        key_prefix = F.shiftleft(
            F.col("rung").cast("bigint") * self.blocks + F.col("block"), self.block_bits
        )
        blocks = windows.withColumn("block", F.explode(F.lit(list(range(self.blocks)))))
        return blocks.withColumn("key", key_prefix.bitwiseOR(block_value)).drop("block")

    def flips(self, radius: int) -> Column:
        """Return every XOR mask by which the closest block of two fingerprints within ``radius`` can differ."""
        bit_combinations = (
            itertools.combinations(range(self.block_bits), n)
            for n in range(radius // self.blocks + 1)
        )
        return F.lit(
            [
                sum(1 << bit for bit in bits)
                for bits in itertools.chain(*bit_combinations)
            ]
        ).cast("array<bigint>")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
    max_index_rows: int = MAX_INDEX_ROWS,
) -> DataFrame:
    """Return the best match per document and item: ``doc_id, text_hash, item_id, similarity, first_word``.

    Text is tokenized into lowercase alphanumeric words, so punctuation, case and whitespace are ignored.
    Items with fewer than ``min_item_words`` words, including null ones, are skipped because they could
    match by chance. Duplicate rows in either table count once. The index is broadcast; if it exceeds
    ``max_index_rows`` rows, it is split into shards that each require a pass over the documents.
    """
    items = benchmark.select(
        "item_id", F.xxhash64("item_id", "text").alias("item"), _words().alias("words")
    )
    items = materialize(
        items.where(F.size("words") >= search.min_item_words).distinct()
    )
    n_bigrams = F.size("words") - 1
    min_bigrams, max_bigrams = (
        count or 1 for count in items.agg(F.min(n_bigrams), F.max(n_bigrams)).first()
    )
    if search.exhaustive:
        passages = _find_passages_by_shingles(
            docs,
            items,
            min(search.shingle_words, min_bigrams + 1),
            search,
            max_index_rows,
        )
    else:
        passages = _find_passages_by_fingerprints(
            docs, items, min_bigrams, max_bigrams, search, max_index_rows
        )

    candidates = passages.join(items, "item")
    scored = candidates.withColumn(
        "similarity", weighted_similarity("passage", "words", search.shingle_words)
    )
    best_match = F.max(
        F.struct("similarity", (-F.col("first_word")).alias("earliness"))
    ).alias("best")
    leaks = scored.groupBy("doc_id", "text_hash", "item_id").agg(best_match)
    leaks = leaks.select(
        "*", "best.similarity", (-F.col("best.earliness")).alias("first_word")
    ).drop("best")
    return materialize(leaks.where(F.col("similarity") >= search.min_similarity))


@shields_columns
def with_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids`` and their maximum ``similarity`` (0 if none match)."""
    leaks = find_leaks(docs, benchmark, search).withColumnRenamed(
        "text_hash", "_text_hash"
    )
    summary = F.struct(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    leaks_by_doc = leaks.groupBy("doc_id", "_text_hash").agg(summary.alias("_found"))
    leaks_by_doc = (
        F.broadcast(leaks_by_doc)
        if leaks.count() <= MAX_BROADCAST_KEYS
        else leaks_by_doc
    )
    hashed_docs = docs.withColumn("_text_hash", F.xxhash64(text_or_empty()))
    result_columns = {
        "contaminated": F.col("_found").isNotNull(),
        "item_ids": F.coalesce("_found.item_ids", F.array()),
        "similarity": F.coalesce("_found.similarity", F.lit(0.0)),
    }
    joined = null_safe_join(hashed_docs, leaks_by_doc, ["doc_id", "_text_hash"], "left")
    return joined.withColumns(result_columns).drop("_text_hash", "_found")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the documents that match no benchmark item, with their columns unchanged."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return (
        with_leaks(packed, benchmark, search)
        .where(~F.col("contaminated"))
        .select("row.*")
    )


def window_fingerprints(
    texts: DataFrame, stride: int, sizes: list[int], margin: int = 0
) -> DataFrame:
    """Compute a SimHash for each sliding window over ``words``, with the given ``stride`` and ``sizes`` (in bigrams).

    Each row has the window's ``start``, ``size``, ``rung`` (its index into ``sizes``) and ``fingerprint``.
    Texts are processed in tiles; ``context`` contains the tile's words plus ``margin`` words on each
    side, beginning at word offset ``context_start``.
    """
    tile_stride = _TILE_PAIRS - max(sizes) + stride
    tiles = texts.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.size("words"), F.lit(tile_stride)))
    )
    tiles = tiles.withColumn(
        "context_start", F.greatest(F.col("tile") - margin, F.lit(0))
    )
    tiles = tiles.withColumn(
        "context",
        F.slice("words", F.col("context_start") + 1, _TILE_PAIRS + 1 + 2 * margin),
    )
    tile_words = F.slice(
        "context", F.col("tile") - F.col("context_start") + 1, _TILE_PAIRS + 1
    )
    tiles = tiles.drop("words").withColumn(
        "sums", let(tile_words, lambda words: _running_bit_counts(words, stride))
    )

    n_starts = F.least(F.size("sums"), F.lit(tile_stride // stride))
    starts = tiles.withColumn("at", F.explode(F.sequence(F.lit(0), n_starts - 1)))
    windows = starts.select(
        "*",
        F.posexplode(F.lit([size // stride for size in sizes])).alias("rung", "steps"),
    )
    end = F.col("at") + F.col("steps")
    window_columns = {
        "before": F.col("sums")[F.col("at")],
        "after": F.col("sums")[end],
        "size": F.col("steps") * stride,
    }
    windows = windows.where(end < F.size("sums")).withColumns(window_columns)
    result_columns = {
        "start": F.col("tile") + F.col("at") * stride,
        "fingerprint": _majority_bits(),
    }
    return windows.withColumns(result_columns).drop(
        "tile", "sums", "at", "steps", "before", "after"
    )


def weighted_similarity(left: str, right: str, shingle_words: int) -> Column:
    """Compute the Jaccard similarity of two word arrays' shingle sets, weighted by character length."""

    def build_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        )
        return F.transform(
            starts,
            lambda start: F.array_join(F.slice(words, start, shingle_words), " "),
        )

    def sum_lengths(shingles: Column) -> Column:
        return array_sum(F.transform(shingles, lambda shingle: F.length(shingle)))

    def compute_jaccard(pair: Column) -> Column:
        return F.try_divide(
            sum_lengths(F.array_intersect(pair[0], pair[1])),
            sum_lengths(F.array_union(pair[0], pair[1])),
        )

    return let(F.transform(F.array(left, right), build_shingles), compute_jaccard)


def _words() -> Column:
    return F.array_remove(F.split(F.lower(text_or_empty()), r"\P{LD}+"), "")


def _split_index(index: DataFrame, max_index_rows: int) -> list[DataFrame]:
    index = materialize(index)
    n_shards = max(math.ceil(index.count() / max_index_rows), 1)
    return [
        index.where(F.pmod(F.xxhash64(*index.columns), F.lit(n_shards)) == shard_id)
        for shard_id in range(n_shards)
    ]


def _find_passages_by_shingles(
    docs: DataFrame,
    items: DataFrame,
    words_per_key: int,
    search: LeakSearchConfig,
    max_index_rows: int,
) -> DataFrame:
    texts = docs.select(
        "doc_id", F.xxhash64(text_or_empty()).alias("text_hash"), "text"
    )
    probes = _with_shingle_keys(
        texts.withColumn("words", _words()).drop("text"), words_per_key, words_per_key
    ).drop("words")
    shards = _split_index(
        _build_shingle_index(items, words_per_key, search.shingle_words), max_index_rows
    )
    hits = reduce(
        DataFrame.union,
        (
            materialize(probes.join(F.broadcast(shard), "key").drop("key"))
            for shard in shards
        ),
    )
    starts = materialize(_find_candidate_starts(hits, search.min_similarity))
    starts = (
        F.broadcast(starts)
        if starts.select(F.explode("places")).count() <= max_index_rows
        else starts
    )

    candidate_docs = (
        null_safe_join(texts, starts, ["doc_id", "text_hash"])
        .withColumn("words", _words())
        .drop("text")
    )
    spans = candidate_docs.select("doc_id", "text_hash", "words", F.inline("places"))
    first_word = F.greatest("start", F.lit(0))
    passage = F.slice(
        "words", first_word + 1, F.col("item_words") + F.col("start") - first_word
    )
    return materialize(
        spans.select(
            "doc_id",
            "text_hash",
            "item",
            first_word.alias("first_word"),
            passage.alias("passage"),
        )
    )


def _with_shingle_keys(
    texts: DataFrame, words_per_key: int, shingle_words: int
) -> DataFrame:
    """Return one row per shingle, with its offset ``at`` and a join ``key`` hashed from its first ``words_per_key`` words."""
    offsets = F.sequence(
        F.lit(0), F.greatest(F.size("words") - shingle_words, F.lit(0))
    )
    key = F.xxhash64(*(F.get("words", F.col("at") + i) for i in range(words_per_key)))
    return texts.withColumn("at", F.explode(offsets)).withColumns(
        {"key": key, "n_words": F.size("words")}
    )


def _build_shingle_index(
    items: DataFrame, words_per_key: int, shingle_words: int
) -> DataFrame:
    shingle = F.array_join(F.slice("words", F.col("at") + 1, shingle_words), " ")
    shingles = _with_shingle_keys(items, words_per_key, shingle_words).withColumn(
        "shingle", shingle
    )
    weight = F.length("shingle")
    item_weights = (
        shingles.select("item", "shingle")
        .distinct()
        .groupBy("item")
        .agg(F.sum(weight).alias("item_weight"))
    )
    by_key = shingles.groupBy("key", "item", F.col("n_words").alias("item_words"))
    offsets = F.sort_array(F.collect_set("at")).alias("offsets")
    return by_key.agg(F.max(weight).alias("weight"), offsets).join(item_weights, "item")


def _find_candidate_starts(hits: DataFrame, min_similarity: float) -> DataFrame:
    """Collect each text's candidate passages into ``places``: those whose similarity upper bound meets the threshold.

    A ``start`` may be negative. Starts are processed in item-length tiles; each needs only its own hits and the next tile's.
    """
    item_length = F.col("item_words")
    hit_tile = F.floor(F.col("at") / F.col("item_words")).cast("int")

    def meets_threshold(hit_array: Column) -> Column:
        return array_sum(hit_array["weight"]) / F.col("item_weight") >= min_similarity

    def is_candidate(start: Column) -> Column:
        passage_hits = F.filter(
            "hits", lambda hit: hit["at"].between(start, start + item_length - 1)
        )
        in_bounds = start.between(
            0, F.greatest(F.col("n_words") - item_length, F.lit(0))
        )
        is_aligned = F.exists(
            passage_hits,
            lambda hit: F.array_contains(hit["offsets"], hit["at"] - start),
        )
        return meets_threshold(passage_hits) & (in_bounds | is_aligned)

    tiled_hits = hits.withColumn("tile", F.explode(F.array(hit_tile - 1, hit_tile)))
    tiles = tiled_hits.groupBy(
        "doc_id", "text_hash", "n_words", "item", "item_words", "item_weight", "tile"
    )
    tiles = tiles.agg(
        F.collect_set(F.struct("at", "weight", "offsets")).alias("hits")
    ).where(meets_threshold(F.col("hits")))
    starts = F.filter(
        F.sequence(F.col("tile") * item_length, (F.col("tile") + 1) * item_length - 1),
        is_candidate,
    )
    by_text = tiles.withColumn("start", F.explode(starts)).groupBy(
        "doc_id", "text_hash"
    )
    return by_text.agg(
        F.collect_list(F.struct("item", "item_words", "start")).alias("places")
    )


def _find_passages_by_fingerprints(
    docs: DataFrame,
    items: DataFrame,
    min_bigrams: int,
    max_bigrams: int,
    search: LeakSearchConfig,
    max_index_rows: int,
) -> DataFrame:
    stride = min(_LARGEST_STEP, (min_bigrams + 1) // 2)
    sizes = [
        stride * factor
        for factor in _LADDER
        if stride * factor <= min(max_bigrams - stride + 1, _LARGEST_SIZE)
    ]
    shards = _split_index(
        _build_fingerprint_index(items, stride, sizes, search), max_index_rows
    )
    texts = docs.select(
        "doc_id",
        F.xxhash64(text_or_empty()).alias("text_hash"),
        _words().alias("words"),
    )
    probes = search.with_keys(
        window_fingerprints(texts, stride, sizes, margin=max_bigrams)
    )
    return reduce(
        DataFrame.union,
        (materialize(_align_passages(probes, shard)) for shard in shards),
    )


def _running_bit_counts(words: Column, stride: int) -> Column:
    """Compute per-bit prefix sums of the bigram hashes, starting at zero with one entry every ``stride`` bigrams."""

    def build_lanes(count_fn) -> Column:
        return F.struct(
            *(count_fn(lane).alias(f"lane{lane}") for lane in range(_LANES))
        )

    def append_sum(acc: Column, group: Column) -> Column:
        def sum_lane(prev: Column, lane: int) -> Column:
            bits = (
                F.shiftright(group[f"hash{i}"], lane).bitwiseAND(_COUNTER_MASK)
                for i in range(stride)
            )
            return reduce(add, bits, prev[f"lane{lane}"])

        return F.concat(
            acc,
            F.transform(
                F.slice(acc, -1, 1),
                lambda prev: build_lanes(lambda lane: sum_lane(prev, lane)),
            ),
        )

    def hash_bigrams(group_words: Column) -> Column:
        return F.struct(
            *(
                F.xxhash64(group_words[i], group_words[i + 1]).alias(f"hash{i}")
                for i in range(stride)
            )
        )

    placeholders = F.array_repeat(
        F.lit(0), F.floor((F.size(words) - 1) / stride).cast("int")
    )
    groups = F.transform(
        F.transform(
            placeholders, lambda _, i: F.slice(words, i * stride + 1, stride + 1)
        ),
        hash_bigrams,
    )
    return F.aggregate(
        groups, F.array(build_lanes(lambda lane: F.lit(0).cast("bigint"))), append_sum
    )


def _majority_bits() -> Column:
    """Return the bits set in more than half of a window's hashes. The bias pushes only those counters above 31."""
    bias = (31 - F.shiftright("size", 1)).cast("bigint") * _COUNTER_MASK
    counts = (
        F.col("after")[f"lane{lane}"] - F.col("before")[f"lane{lane}"] + bias
        for lane in range(_LANES)
    )
    bits = (
        F.shiftleft(F.shiftright(count, 5).bitwiseAND(_COUNTER_MASK), lane)
        for lane, count in enumerate(counts)
    )
    return reduce(lambda acc, x: acc.bitwiseOR(x), bits)


def _build_fingerprint_index(
    items: DataFrame, stride: int, sizes: list[int], search: LeakSearchConfig
) -> DataFrame:
    def has_largest_size_within(n_bigrams: Column) -> Column:
        eligible_sizes = (
            F.when(n_bigrams >= size + stride - 1, size) for size in reversed(sizes)
        )
        return F.col("size") == F.coalesce(*eligible_sizes, F.lit(sizes[0]))

    is_full_size, is_half_size = map(
        has_largest_size_within, (F.col("item_words") - 1, F.col("item_words") / 2 - 1)
    )
    windows = window_fingerprints(
        items.select("item", "words", F.size("words").alias("item_words")), 1, sizes
    )
    xor_masks = F.when(is_full_size, search.flips(search.radius)).otherwise(
        search.flips(search.radius // 2)
    )
    keyed_windows = search.with_keys(windows.where(is_full_size | is_half_size))
    return keyed_windows.withColumn("flip", F.explode(xor_masks)).select(
        F.col("key").bitwiseXOR(F.col("flip")).alias("key"),
        F.col("fingerprint").alias("item_fingerprint"),
        F.when(is_full_size, search.radius)
        .otherwise(search.radius // 2)
        .alias("radius"),
        F.col("start").alias("offset"),
        "item",
        "item_words",
    )


def _align_passages(probes: DataFrame, index: DataFrame) -> DataFrame:
    hamming_distance = F.bit_count(
        F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    )
    hits = probes.join(F.broadcast(index), "key").where(
        hamming_distance <= F.col("radius")
    )
    item_start = F.col("start") - F.col("offset")
    first_word = F.greatest(item_start, F.lit(0))
    passage = F.slice(
        "context",
        first_word - F.col("context_start") + 1,
        F.col("item_words") + item_start - first_word,
    )
    passages = hits.withColumns({"first_word": first_word, "passage": passage})
    return passages.select(
        "doc_id", "text_hash", "item", "first_word", "passage"
    ).distinct()
