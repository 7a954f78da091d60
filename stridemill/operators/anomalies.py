"""Combine two detectors into one anomaly score, flag the highest-scoring readings, and report on them."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridemill.frames import run_concurrently, repartition_if_small
from stridemill.functions.numeric import number, percent, quoted
from stridemill.layout import CLUSTER_ID, FEATURES, READING_ID, SEED
from stridemill.operators.features import Bounds, fit_ranges
from stridemill.operators.isolation import (
    ROWS_PER_TREE,
    NUM_TREES,
    IsolationForest,
    fit_forest,
)
from stridemill.operators.lof import NUM_NEIGHBOURS, LocalOutlierFactor, Scorer
from stridemill.operators.quantiles import approximate_quantiles, exact_quantiles
from stridemill.operators.ranking import with_running_total, with_percentage
from stridemill.operators.sampling import mark_stratified
from stridemill.operators.summaries import count_by
from stridemill.workspace import materialize, materialize_columns

DETECTOR_SCORES = ("iso_score", "lof_score")
SCORES = ("anomaly_score", *DETECTOR_SCORES)
# Labels used for the three thresholds in tables.
SCORE_NAMES = ("iso", "lof", "combined")

# Fraction of readings to flag, and the maximum number of top anomalies to publish.
TAIL_FRACTION = 0.05
MAX_PUBLISHED_RECORDS = 500
# Avoids division by zero during normalisation when all scores are equal.
RANGE_FLOOR = 1e-9
# Exclusive lower bounds on the score for medium and high severity.
MEDIUM_SEVERITY, HIGH_SEVERITY = 0.6, 0.8
# Caps the partition count, because a single task merges the top-N rows of every partition.
_MAX_TOP_LISTS = 4_000


class Thresholds(NamedTuple):
    """Anomaly thresholds. Detector scores are anomalous below the threshold, the combined score above it."""

    iso_threshold: float | None
    lof_threshold: float | None
    combined_threshold: float | None


class Detectors(NamedTuple):
    """Fitted isolation forest and local outlier factor (LOF) models."""

    forest: IsolationForest
    lof: Scorer

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``lof_score`` and ``iso_score`` to a DataFrame containing the unscaled features.

        The forest runs first so it shares the Python worker that routes rows to the sharded neighbour search.
        Running it after the search would require a second worker per task.
        """
        scored_df = self.lof(
            self.forest.score(repartition_if_small(df)).drop("mean_path")
        )
        return scored_df.select(
            *map(quoted, scored_df.drop("iso_score").columns), "iso_score"
        )


@dataclass(frozen=True)
class DetectorSettings:
    """Detector training settings: the sample fraction per activity and the model hyperparameters."""

    sample_fraction: float = 0.1
    exact_sample: bool = False
    trees: int = NUM_TREES
    rows_per_tree: int = ROWS_PER_TREE
    neighbours: int = NUM_NEIGHBOURS
    neighbour_slack: float = 0.0
    tail: float = TAIL_FRACTION
    seed: int = SEED


class DetectionResult(NamedTuple):
    """Scored and flagged rows, with the thresholds, forest nodes and score ranges used to produce them."""

    rows: DataFrame
    thresholds: Thresholds
    forest: DataFrame
    ranges: Bounds


def detect_anomalies(
    df: DataFrame,
    settings: DetectorSettings = DetectorSettings(),
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize_columns,
) -> DetectionResult:
    """Fit both detectors on the unscaled features of a stratified sample, then score and flag every row.

    ``materialize_fn`` writes the rows once, with their detector scores. The combined score and the
    anomaly flag are projections over that result.
    """
    marked_df = mark_stratified(
        df, settings.sample_fraction, exact=settings.exact_sample, seed=settings.seed
    )
    sample_df = materialize(marked_df.where("in_sample").select(READING_ID, *FEATURES))
    lof = LocalOutlierFactor(settings.neighbours, slack=settings.neighbour_slack)
    scorer, nodes = run_concurrently(
        df.sparkSession,
        lambda: lof.fit_scorer(sample_df),
        lambda: materialize(
            fit_forest(
                sample_df,
                FEATURES,
                settings.trees,
                settings.rows_per_tree,
                seed=settings.seed,
            )
        ),
    )
    scored_df = materialize_fn(
        Detectors(IsolationForest.load(nodes), scorer).score(marked_df)
    )
    ranges = fit_ranges(scored_df, DETECTOR_SCORES)
    blended_df = blend_scores(scored_df, ranges=ranges)
    thresholds = fit_thresholds(blended_df, settings.tail)
    return DetectionResult(
        flag_anomalies(blended_df, thresholds.combined_threshold),
        thresholds,
        nodes,
        ranges,
    )


def normalized_scores(
    ranges: Bounds, columns: Sequence[str] = DETECTOR_SCORES
) -> list[Column]:
    """Min-max scale each score column to [0, 1]."""
    bounds = (ranges.get(name, (0, 0)) for name in columns)
    return [
        (F.col(name) - lo) / (hi - lo + RANGE_FLOOR)
        for name, (lo, hi) in zip(columns, bounds)
    ]


def blend_scores(
    scored_df: DataFrame,
    columns: Sequence[str] = DETECTOR_SCORES,
    ranges: Bounds | None = None,
) -> DataFrame:
    """Add ``anomaly_score``: one minus the mean normalised detector score, so that 1 is most anomalous.

    Omitting ``ranges`` triggers a scan of ``scored_df``, so it should already be materialized.
    """
    ranges = fit_ranges(scored_df, columns) if ranges is None else ranges
    return scored_df.withColumn(
        "anomaly_score", 1 - sum(normalized_scores(ranges, columns)) / len(columns)
    )


def fit_thresholds(
    blended_df: DataFrame, tail_fraction: float = TAIL_FRACTION, rank_error: float = 0.0
) -> Thresholds:
    """Compute the quantile threshold that separates the most anomalous ``tail_fraction`` of each score.

    Quantiles are exact by default, or approximated in a single scan if ``rank_error`` is positive.
    """
    probabilities = (tail_fraction, 1 - tail_fraction)
    if rank_error:
        quantiles = approximate_quantiles(blended_df, SCORES, probabilities, rank_error)
    else:
        quantiles = exact_quantiles(blended_df, SCORES, probabilities)
    if not quantiles:
        return Thresholds(None, None, None)
    return Thresholds(
        quantiles["iso_score"][0],
        quantiles["lof_score"][0],
        quantiles["anomaly_score"][1],
    )


def flag_anomalies(blended_df: DataFrame, threshold: float | None) -> DataFrame:
    """Add ``is_anomaly``. The comparison is strict, so ties can leave less than the tail fraction flagged."""
    return blended_df.withColumn(
        "is_anomaly", F.col("anomaly_score") > F.lit(threshold)
    )


def flag_tail(blended_df: DataFrame, tail_fraction: float = TAIL_FRACTION) -> DataFrame:
    """Apply :func:`flag_anomalies` at the exact combined threshold, without computing the detector thresholds."""
    (threshold,) = exact_quantiles(
        blended_df, ["anomaly_score"], [1 - tail_fraction]
    ).get("anomaly_score", [None])
    return flag_anomalies(blended_df, threshold)


def flag_detectors(scored_df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add the per-detector anomaly flags ``iso_flag`` and ``lof_flag``."""
    return scored_df.withColumns(
        {
            "iso_flag": F.col("iso_score") < F.lit(thresholds.iso_threshold),
            "lof_flag": F.col("lof_score") < F.lit(thresholds.lof_threshold),
        }
    )


def summarize(flagged_df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return one row with the thresholds, the reading count, and the anomaly count and percentage."""
    threshold_exprs = (
        f"{'double(NULL)' if x is None else number(x)} AS {name}"
        for name, x in thresholds._asdict().items()
    )
    counts = flagged_df.agg(
        F.count("*").alias("n"), F.count_if("is_anomaly").alias("total_anomalies")
    )
    return counts.selectExpr(
        *threshold_exprs, "*", f"{percent('total_anomalies', 'n')} AS anomaly_pct"
    )


def _anomaly_sort_order() -> list[Column]:
    return [F.desc("anomaly_score"), F.asc(READING_ID)]


def get_top_anomalies(
    flagged_df: DataFrame, n: int = MAX_PUBLISHED_RECORDS
) -> DataFrame:
    """Return the top ``n`` anomalies by score, with ``rank_no`` and ``total_anomalies`` (counted before the limit)."""
    anomalies = flagged_df.where("is_anomaly")
    top_df = anomalies.coalesce(_MAX_TOP_LISTS).orderBy(_anomaly_sort_order()).limit(n)
    sorted_rows = F.sort_array(
        F.collect_list(
            F.struct(-F.col("anomaly_score"), READING_ID, F.struct("*").alias("row"))
        )
    )
    return (
        top_df.agg(sorted_rows["row"].alias("rows"))
        .select(F.posexplode("rows"))
        .select("col.*", (F.col("pos") + 1).alias("rank_no"))
        .withColumn("total_anomalies", anomalies.agg(F.count("*")).scalar())
    )


def format_anomaly_records(df: DataFrame, *leading_columns: str) -> DataFrame:
    """Select the published anomaly columns: labels, cluster, and scores and features rounded to six decimals."""
    rounded_exprs = (f"round({name}, 6) AS {name}" for name in (*SCORES, *FEATURES))
    return df.selectExpr(
        *map(quoted, leading_columns), "activity", "subject", CLUSTER_ID, *rounded_exprs
    )


@dataclass(frozen=True)
class AnomalyFilter:
    """Optional predicates combined with AND. ``None`` disables a predicate; zero is a valid cluster or activity."""

    cluster: int | None = None
    activity: int | None = None
    min_score: float = 0.0

    def __post_init__(self):
        if not 0 <= self.min_score <= 1:
            raise ValueError("min_score must lie in 0..1")

    def matches(self, cluster: Column, activity: Column, score: Column) -> Column:
        """Build the filter condition for the given columns."""
        condition = F.lit(True)
        if self.cluster is not None:
            condition &= cluster == self.cluster
        if self.activity is not None:
            condition &= activity == self.activity
        if self.min_score > 0:
            condition &= score >= self.min_score
        return condition


def search(
    flagged_df: DataFrame, anomaly_filter: AnomalyFilter = AnomalyFilter()
) -> DataFrame:
    """Return matching anomalies by descending score, with ``rank_no``, ``matched`` and ``total_anomalies``."""
    anomalies = flagged_df.where("is_anomaly")
    condition = anomaly_filter.matches(
        F.col(CLUSTER_ID), F.col("activity"), F.col("anomaly_score")
    )
    return (
        with_running_total(anomalies.where(condition), F.lit(1), _anomaly_sort_order())
        .withColumnsRenamed({"running_total": "rank_no", "group_total": "matched"})
        .withColumn("total_anomalies", anomalies.agg(F.count("*")).scalar())
    )


def with_severity(
    df: DataFrame,
    medium_threshold: float = MEDIUM_SEVERITY,
    high_threshold: float = HIGH_SEVERITY,
) -> DataFrame:
    """Add ``score_pct``, the score as an integer percentage, and ``severity`` (low, medium or high)."""
    score = F.col("anomaly_score")
    severity = (
        F.when(score > high_threshold, "high")
        .when(score > medium_threshold, "medium")
        .otherwise("low")
    )
    return df.withColumns(
        {"score_pct": F.round(100 * score).cast("int"), "severity": severity}
    )


def compute_anomaly_rates(
    flagged_df: DataFrame, dimensions: Mapping[str, str]
) -> DataFrame:
    """Compute anomaly rates per dimension value in one shuffle. ``dimensions`` maps dimension names to columns."""
    dimension_columns = (
        F.col(column).cast("string").alias(name) for name, column in dimensions.items()
    )
    return (
        flagged_df.select("is_anomaly", "anomaly_score", *dimension_columns)
        .unpivot(
            ["is_anomaly", "anomaly_score"], list(dimensions), "dimension", "member"
        )
        .groupBy("dimension", "member")
        .agg(
            F.count("*").alias("n"),
            F.count_if("is_anomaly").alias("anomalies"),
            F.max("anomaly_score").alias("top"),
        )
        .selectExpr(
            "dimension",
            "member",
            "n",
            "anomalies",
            f"{percent('anomalies', 'n')} AS anomaly_pct",
            "top AS max_score",
        )
    )


def compute_detector_agreement(
    flagged_df: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return the row count and percentage for each combination of the detector flags and ``is_anomaly``."""
    return with_percentage(
        count_by(
            flag_detectors(flagged_df, thresholds), "iso_flag", "lof_flag", "is_anomaly"
        )
    )
