"""Deterministic hash-based sampling.

Each row's id is hashed with the seed and a salt that names the sample, and the rows with the lowest
hashes are selected. Unlike ``DataFrame.sample``, this selects the same rows however the input is
ordered, partitioned or recomputed. Samples with different salts are independent. Ids must be
unique; the hash is one-to-one on integer ids, so their hashes never collide.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridemill.errors import DataQualityError
from stridemill.frames import broadcast_if_small, null_safe_join, with_expressions
from stridemill.functions.numeric import number
from stridemill.layout import READING_ID, SEED
from stridemill.operators.ranking import with_running_total
from stridemill.workspace import materialize

MAX_SINGLE_PARTITION_ROWS = 100_000
_LOWEST_TICKET = -(2**63)
_HIGHEST_TICKET = 2**63 - 1
# Hashes are uniform, so the cutoff hash lies within this many standard deviations of its expected
# value; the probability of a larger deviation is below 1e-20.
_BAND_DEVIATIONS = 10
_DUPLICATE_IDS_MESSAGE = "an exact sample needs unique ids"


def sampling_hash(salt: str, id_column: str = READING_ID, seed: int = SEED) -> Column:
    """Hash each row's id with the seed and salt. The result is uniform over all 64-bit integers."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), id_column)


def hash_threshold(fraction: float) -> int:
    """Return the value below which ``fraction`` of all hashes fall."""
    return min(_LOWEST_TICKET + int(fraction * 2**64), _HIGHEST_TICKET)


def in_bernoulli_sample(
    fraction: float, salt: str = "sample", id_column: str = READING_ID, seed: int = SEED
) -> Column:
    """Return a predicate that selects each row independently with probability ``fraction``.

    The same rate applies in every stratum, so stratified sampling needs no shuffle.
    """
    _check_fraction(fraction)
    return sampling_hash(salt, id_column, seed) <= hash_threshold(fraction)


def in_fixed_sample(
    rows: DataFrame,
    size: int,
    salt: str,
    id_column: str = READING_ID,
    seed: int = SEED,
    total: int | None = None,
) -> Column:
    """Return a predicate that selects exactly ``min(size, total)`` of ``rows``, uniformly and without replacement."""
    if size < 0:
        raise ValueError("size must not be negative")
    total = rows.count() if total is None else total
    if size == 0 or size >= total:
        return F.lit(size > 0)
    hashes = rows.select(sampling_hash(salt, id_column, seed).alias("_ticket"))
    hashes_with_bounds = _with_hash_bounds(
        hashes.withColumns({"_size": F.lit(total), "_quota": F.lit(size)})
    )
    cutoffs = _hash_cutoffs(hashes_with_bounds, ["_quota"], size).collect()
    if not cutoffs:
        raise DataQualityError(_DUPLICATE_IDS_MESSAGE)
    return sampling_hash(salt, id_column, seed) <= cutoffs[0]["_last"]


def sample_n(
    rows: DataFrame,
    size: int,
    salt: str,
    id_column: str = READING_ID,
    seed: int = SEED,
    total: int | None = None,
) -> DataFrame:
    """Return the rows selected by :func:`in_fixed_sample`. A small sample takes one scan and yields one partition."""
    total = rows.count() if total is None else total
    if not 0 < size <= min(MAX_SINGLE_PARTITION_ROWS, total - 1):
        return rows.where(in_fixed_sample(rows, size, salt, id_column, seed, total))
    oversample_size = size + _BAND_DEVIATIONS * (size**0.5 + _BAND_DEVIATIONS)
    row_hash = sampling_hash(salt, id_column, seed)
    return (
        rows.where(row_hash <= hash_threshold(oversample_size / total))
        .orderBy(row_hash)
        .limit(size)
    )


def mark_stratified(
    rows: DataFrame,
    fraction: float = 0.1,
    by: Sequence[str] = ("activity",),
    exact: bool = False,
    id_column: str = READING_ID,
    seed: int = SEED,
) -> DataFrame:
    """Add ``in_sample``, true for about ``fraction`` of each stratum.

    With ``exact``, exactly ``fraction * n`` of a stratum's n rows are selected, rounded half to even.
    Only a narrow range of hashes around each cutoff is ranked, so a skewed stratum is not a bottleneck.
    """
    if not exact:
        return rows.withColumn(
            "in_sample", in_bernoulli_sample(fraction, "stratified", id_column, seed)
        )

    _check_fraction(fraction)
    row_hash = sampling_hash("stratified", id_column, seed)
    quota_sql = f"bigint(bround(_size * CAST('{fraction!r}' AS DECIMAL(16, 15))))"
    sizes = (
        rows.groupBy(*by)
        .agg(F.count("*").alias("_size"))
        .withColumn("_quota", F.expr(quota_sql))
    )
    strata = materialize(_with_hash_bounds(sizes))
    n_strata, max_quota = strata.agg(F.count("*"), F.max("_quota")).first()

    hashes_with_bounds = null_safe_join(
        rows.select(*by, row_hash.alias("_ticket")),
        broadcast_if_small(strata, n_strata),
        by,
    )
    cutoffs = broadcast_if_small(
        _hash_cutoffs(hashes_with_bounds, by, max_quota or 0), n_strata
    )
    validated_cutoffs = null_safe_join(strata, cutoffs, by, "left").select(
        *by,
        F.when(
            F.col("_quota") > 0,
            F.coalesce("_last", F.raise_error(_DUPLICATE_IDS_MESSAGE)),
        ).alias("_last"),
    )
    return (
        null_safe_join(
            rows, broadcast_if_small(materialize(validated_cutoffs), n_strata), by
        )
        .withColumn("in_sample", F.coalesce(row_hash <= F.col("_last"), F.lit(False)))
        .drop("_last")
    )


def _check_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie in 0..1")


def _with_hash_bounds(groups: DataFrame) -> DataFrame:
    """Add ``_from`` and ``_to``, the lower and upper bounds on the ``_quota``-th lowest of ``_size`` hashes."""

    def build_bound_sql(sign: str) -> str:
        fraction_sql = f"(_quota {sign} {_BAND_DEVIATIONS} * (sqrt(_quota) + {_BAND_DEVIATIONS})) / _size"
        overflow_bound = _LOWEST_TICKET if sign == "-" else _HIGHEST_TICKET
        return f"coalesce(try_cast(({fraction_sql} - 0.5D) * {number(2**64)} AS BIGINT), {overflow_bound}L)"

    return with_expressions(
        groups, {"_from": build_bound_sql("-"), "_to": build_bound_sql("+")}
    )


def _hash_cutoffs(
    hashes_with_bounds: DataFrame, by: Sequence[str], max_quota: int
) -> DataFrame:
    """Compute ``_last`` per group: the inclusive hash cutoff that selects exactly ``_quota`` rows."""
    hash_counts = (
        hashes_with_bounds.where("_ticket <= _to")
        .groupBy(
            *dict.fromkeys([*by, "_quota"]),
            F.greatest("_ticket", "_from").alias("_last"),
        )
        .count()
    )
    max_candidate_rows = 4 * _BAND_DEVIATIONS * (max_quota**0.5 + _BAND_DEVIATIONS)
    ranked = with_running_total(
        hash_counts, F.col("count"), ["_last"], by, max_candidate_rows
    )
    return ranked.where("running_total = _quota").select(*by, "_last")
