"""Group near-duplicate documents.

Compute signatures, deduplicate identical shingle sets, find candidates by LSH banding, verify the
candidate pairs, and compute connected components.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridemill.functions.numeric import quoted
from stridemill.llm.batches import apply_arrow_kernel, with_text_results
from stridemill.llm.corpus import (
    broadcast_keys_if_small,
    shields_columns,
    materialize,
    text_or_empty,
)
from stridemill.llm.near_duplicates.components import connected_components
from stridemill.llm.near_duplicates.linking import (
    BLOCK_SETS,
    find_verified_edges,
    find_candidate_groups,
)
from stridemill.llm.near_duplicates.signatures import SIGNATURE_SCHEMA, Resemblance

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
# Ids are not necessarily unique, so documents use a composite key of id and text hash.
_DOCUMENT_KEY = ["doc_id", "_text_hash"]


def near_duplicate_groups(
    docs: DataFrame,
    resemblance: Resemblance = Resemblance(),
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept`` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. Identical shingle sets are deduplicated first,
    so even copies that make up a third of the corpus cost no more to match than a single document.
    Null texts and texts with no words never match. Neither do rows with a null id, which get a null
    component and are kept. Rows that share an id are grouped independently by their text.
    """
    assignments = _with_group_representatives(docs, resemblance, block_sets)
    assignments = assignments.select(
        "doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id")
    )
    return assignments.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


@shields_columns
def drop_near_duplicates(
    docs: DataFrame, resemblance: Resemblance = Resemblance()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with its columns unchanged.

    Ties on id within a group are broken by hash. Unrelated texts that share an id
    are all kept, as are rows with a null id.
    """
    assignments = _with_group_representatives(docs, resemblance, BLOCK_SETS).where(
        F.col("doc_id").isNotNull()
    )
    is_leader = F.bool_or(F.struct(*_DOCUMENT_KEY) == F.col("leader"))
    key_stats = assignments.groupBy(*_DOCUMENT_KEY).agg(
        is_leader.alias("kept"), F.count("*").alias("rows")
    )
    duplicates = materialize(key_stats.where(~F.col("kept") | (F.col("rows") > 1)))
    hashed = _with_text_hash(docs)
    columns = [quoted(name) for name in docs.columns]
    unique_docs = hashed.join(
        broadcast_keys_if_small(duplicates.select(*_DOCUMENT_KEY)),
        _DOCUMENT_KEY,
        "anti",
    ).select(*columns)
    tied_keys = duplicates.where("kept").select(*_DOCUMENT_KEY)
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = hashed.join(
        broadcast_keys_if_small(tied_keys), _DOCUMENT_KEY, "semi"
    ).withColumn("_row", F.struct(*columns))
    selected_row = F.min_by("_row", F.xxhash64(F.col("_row").cast("string"))).alias(
        "chosen"
    )
    return unique_docs.union(
        tied_docs.groupBy(*_DOCUMENT_KEY).agg(selected_row).select("chosen.*")
    )


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_text_hash", F.xxhash64(text_or_empty()))


def _with_group_representatives(
    docs: DataFrame, resemblance: Resemblance, block_sets: int
) -> DataFrame:
    """Return each row's document key, ``n_shingles`` and ``leader`` (the smallest document key in its group)."""
    texts = _with_text_hash(docs.select(F.col("doc_id").cast("bigint"), "text"))
    signatures = materialize(
        with_text_results(texts, resemblance.sign, SIGNATURE_SCHEMA).drop("text")
    )
    doc_key = F.struct(*_DOCUMENT_KEY)
    is_matchable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    aggregations = F.min(doc_key).alias("first"), F.first("buckets").alias("buckets")
    unique_sets = (
        signatures.where(is_matchable).groupBy(*_DIGEST_COLUMNS).agg(*aggregations)
    )
    # Materializing also keeps the generated node ids stable across later task retries.
    unique_sets = materialize(
        unique_sets.withColumn("node", F.monotonically_increasing_id())
    )

    candidates = find_candidate_groups(
        unique_sets.select("node", F.explode("buckets").alias("bucket"))
    )
    candidates = materialize(
        unique_sets.select("node", "first.*").join(candidates, "node")
    )
    candidate_sets = _with_shingles(candidates, texts, resemblance)
    components = connected_components(
        find_verified_edges(candidate_sets, resemblance.percent, block_sets)
    )

    leaders = materialize(
        components.join(candidates, "node")
        .groupBy("component")
        .agg(F.min(doc_key).alias("leader"))
    )
    set_leaders = unique_sets.join(
        components.join(broadcast_keys_if_small(leaders), "component"), "node", "left"
    )
    set_leaders = materialize(
        set_leaders.select(
            *_DIGEST_COLUMNS, F.coalesce("leader", "first").alias("leader")
        )
    )
    leader = F.when(is_matchable, F.col("leader")).otherwise(doc_key).alias("leader")
    return signatures.join(set_leaders, _DIGEST_COLUMNS, "left").select(
        *_DOCUMENT_KEY, "n_shingles", leader
    )


def _with_shingles(
    candidates: DataFrame, texts: DataFrame, resemblance: Resemblance
) -> DataFrame:
    """Attach each candidate's full shingle set. Deduplicate by node, since duplicate rows would land in the same tile."""
    shingles = apply_arrow_kernel(
        resemblance.shingle_sets, text_or_empty(), "array<bigint>"
    ).alias("shingles")
    shingled = texts.join(broadcast_keys_if_small(candidates), _DOCUMENT_KEY).select(
        "node", "neighbourhood", shingles
    )
    shingled = materialize(
        shingled.withColumn("n_shingles", F.size("shingles").cast("bigint"))
    )
    return (
        materialize(shingled.dropDuplicates(["node"]))
        if shingled.count() > candidates.count()
        else shingled
    )
