"""Read, validate and export releases: the six JSON result sets that an analysis publishes.

An archive stores releases as a table of ``release_id``, ``file_name`` and ``file_text``. A release is
valid if all six files are present and each contains complete, strict JSON.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stridemill.errors import IncompleteModelError
from stridemill.frames import broadcast_if_small
from stridemill.functions.strict_json import is_json
from stridemill.layout import FEATURES
from stridemill.sources import files
from stridemill.workspace import materialize

RELEASE_ID = "release_id"

# Schemas of the result sets, each stored as NAME.json.
_RECORD = ", ".join(
    f"{name}: double" for name in ("anomaly_score", "iso_score", "lof_score", *FEATURES)
)
RESULT_SCHEMAS = {
    "cluster_stats": (
        "map<string, struct<cluster_id: bigint, size: bigint, pct: double, feature_means: map<string, double>, "
        "top_activities: array<struct<activity: int, count: bigint>>>>"
    ),
    "anomalies": (
        "struct<total_anomalies: bigint, "
        f"records: array<struct<activity: int, subject: string, cluster: bigint, {_RECORD}>>>"
    ),
    "anomaly_thresholds": "struct<iso_threshold: double, lof_threshold: double, combined_threshold: double>",
    "centroids": "map<string, map<string, double>>",
    "iqr_bounds": "map<string, array<double>>",
    "experiment_results": "array<struct<algo: string, k: int, silhouette: double, wssse: double>>",
}
RESULT_FILES = {name: f"{name}.json" for name in RESULT_SCHEMAS}

_ARCHIVE = pa.schema(
    {RELEASE_ID: pa.int64(), "file_name": pa.string(), "file_text": pa.string()}
)
_RELEASES_PER_TASK = 1_000


def _result_files(archive: DataFrame) -> DataFrame:
    return archive.where(F.col("file_name").isin(*RESULT_FILES.values()))


def _parse_result(name: str) -> Column:
    return F.when(
        F.col("file_name") == RESULT_FILES[name],
        F.from_json("file_text", RESULT_SCHEMAS[name]),
    )


def load_releases(archive: DataFrame, projections: Mapping[str, Column]) -> DataFrame:
    """Return one row per release, with a column per projection and missing or invalid file names in ``unusable``.

    Each projection references one result set as a column and must be null when that column is null.
    Projections are evaluated per file, so only their values are shuffled, not the raw JSON text.
    """
    required_files = list(RESULT_FILES.values())
    valid_file_name = F.when(
        F.col("file_name").isin(required_files) & is_json(F.col("file_text")),
        F.col("file_name"),
    )
    per_file = archive.withColumns(
        {name: _parse_result(name) for name in RESULT_SCHEMAS}
    ).select(
        RELEASE_ID,
        valid_file_name.alias("_usable"),
        *(expr.alias(name) for name, expr in projections.items()),
    )
    return per_file.groupBy(RELEASE_ID).agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in projections),
        F.array_except(F.lit(required_files), F.collect_list("_usable")).alias(
            "unusable"
        ),
    )


def filter_valid_releases(releases: DataFrame) -> DataFrame:
    """Return the loaded releases that have no missing or invalid files."""
    return releases.where("size(unusable) = 0").drop("unusable")


def load_valid_releases(
    archive: DataFrame, projections: Mapping[str, Column]
) -> DataFrame:
    """Load releases with :func:`load_releases` and keep only the valid ones."""
    return filter_valid_releases(load_releases(_result_files(archive), projections))


def file_statuses(archive: DataFrame) -> DataFrame:
    """Return ``status`` (ok, invalid or missing), size, checksum and release validity per release and result file."""
    required_files = list(RESULT_FILES.values())
    status = F.when(is_json(F.col("file_text")), "ok").otherwise("invalid")
    size = F.octet_length("file_text")
    checksum = F.xxhash64(RELEASE_ID, "file_name", "file_text")
    entry = F.struct(
        "file_name",
        F.struct(
            status.alias("status"), size.alias("n_bytes"), checksum.alias("checksum")
        ),
    )
    files_by_release = (
        archive.select(
            RELEASE_ID,
            F.when(F.col("file_name").isin(required_files), entry).alias("_entry"),
        )
        .groupBy(RELEASE_ID)
        .agg(F.map_from_entries(F.collect_list("_entry")).alias("_files"))
    )
    return files_by_release.withColumn(
        "file_name", F.explode(F.lit(required_files))
    ).selectExpr(
        RELEASE_ID,
        "file_name",
        "coalesce(_files[file_name].status, 'missing') AS status",
        "bigint(_files[file_name].n_bytes) AS n_bytes",
        "_files[file_name].checksum AS checksum",
        f"size(map_filter(_files, (name, file) -> file.status = 'ok')) = {len(required_files)} AS is_sound",
    )


def export_releases(archive: DataFrame, export_dir: str) -> DataFrame:
    """Export the valid releases unchanged to ``export_dir`` and return the file statuses.

    Tasks write the files to ``export_dir/VERSION/RELEASE_ID/`` and verify them by re-parsing. The version
    name is a content hash, so the export is idempotent. A journal entry referencing the version and its
    manifest commits it atomically: a failed run leaves the current export unchanged, and a release that
    has become invalid is excluded from the next version. Old versions are left to a retention policy.
    """
    spark = archive.sparkSession
    statuses = materialize(file_statuses(archive))
    n_files, checksum = (
        statuses.where("is_sound").agg(F.count("*"), F.bit_xor("checksum")).first()
    )
    valid_ids = statuses.where(
        F.col("is_sound") & (F.col("file_name") == RESULT_FILES["centroids"])
    ).select(RELEASE_ID)
    version = f"edition-{(checksum or 0) % 2**64:016x}"
    version_uri = files.make_folder(spark, f"{export_dir}/{version}")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = files.arrow_location(version_uri)
        if fs.get_file_info(base_path).type == pyarrow.fs.FileType.NotFound:
            raise OSError(f"{version_uri} is not shared with the executors")
        for batch in batches:
            for release_id, file_name, text in zip(*batch.to_pydict().values()):
                _write_atomically(
                    fs, f"{base_path}/{release_id}", file_name, text.encode()
                )
            yield batch.select([RELEASE_ID])

    n_releases = n_files // len(RESULT_FILES)
    valid_files = _result_files(archive).join(
        broadcast_if_small(valid_ids, n_releases), RELEASE_ID, "left_semi"
    )
    valid_files.select(RELEASE_ID, "file_name", "file_text").mapInArrow(
        write_partition, f"{RELEASE_ID} bigint"
    ).count()
    journal = _version_journal(spark, export_dir)
    if (journal.latest() or {}).get("edition") != version:
        manifest_path = f"_manifests/{uuid.uuid4().hex}"
        valid_ids.write.parquet(f"{export_dir}/{manifest_path}")
        journal.append(
            {"edition": version, "manifest": manifest_path, "n_releases": n_releases}
        )
    return statuses.drop("checksum").withColumnRenamed("is_sound", "exported")


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the current export as an archive table. Tasks read the files of the releases listed in its manifest."""
    version_info = _current_version(spark, export_dir)
    (version_uri,) = files.glob_paths(spark, f"{export_dir}/{version_info['edition']}")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = files.arrow_location(version_uri)

        def read_text(release_id: int, file_name: str) -> str | None:
            with suppress(FileNotFoundError), fs.open_input_stream(
                f"{base_path}/{release_id}/{file_name}"
            ) as stream:
                return stream.read().decode(errors="replace")

        for release_id in (
            release_id
            for batch in batches
            for release_id in batch[RELEASE_ID].to_pylist()
        ):
            rows = (
                (release_id, file_name, read_text(release_id, file_name))
                for file_name in RESULT_FILES.values()
            )
            yield pa.record_batch(list(zip(*rows)), schema=_ARCHIVE)

    n_partitions = max(
        version_info["n_releases"] // _RELEASES_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    manifest = spark.read.parquet(
        f"{export_dir}/{version_info['manifest']}"
    ).repartition(n_partitions, RELEASE_ID)
    return manifest.mapInArrow(read_partition, from_arrow_schema(_ARCHIVE))


def release_folder(spark: SparkSession, export_dir: str, release_id: int) -> str:
    """Return a release's directory in the current export, without checking that it exists."""
    return f"{export_dir}/{_current_version(spark, export_dir)['edition']}/{release_id}"


def _version_journal(spark: SparkSession, export_dir: str) -> files.Journal:
    return files.Journal(spark, f"{export_dir}/_editions")


def _current_version(spark: SparkSession, export_dir: str) -> dict:
    if (version_info := _version_journal(spark, export_dir).latest()) is None:
        raise IncompleteModelError(f"nothing has been exported to {export_dir}")
    return version_info


def _write_atomically(
    fs: pyarrow.fs.FileSystem, directory: str, file_name: str, content: bytes
) -> None:
    """Write via a temporary file per task attempt, so a failed or retried task never publishes a partial file."""
    temp_path = f"{directory}/.{file_name}.{TaskContext.get().taskAttemptId()}"
    fs.create_dir(directory)
    with fs.open_output_stream(temp_path) as stream:
        stream.write(content)
    with fs.open_input_stream(temp_path) as stream:
        json.loads(stream.read())
    fs.move(temp_path, f"{directory}/{file_name}")


def _read_whole_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    df = spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
    return df.selectExpr(
        "_metadata.file_path", "_metadata.file_name", "value AS file_text"
    )


def read_results_folder(
    spark: SparkSession, results_dir: str, release_id: int
) -> DataFrame:
    """Read a directory's files as an archive table containing the single release ``release_id``."""
    release_id_col = F.lit(release_id).cast("bigint").alias(RELEASE_ID)
    return _read_whole_files(spark, results_dir).select(
        release_id_col, "file_name", "file_text"
    )


def write_result(
    spark: SparkSession, results_dir: str, name: str, document: object
) -> None:
    """Write a result set, overwriting any existing file."""
    files.write_json(spark, f"{results_dir}/{RESULT_FILES[name]}", document)


def read_results(
    spark: SparkSession, results_dir: str, names: Sequence[str] = tuple(RESULT_SCHEMAS)
) -> Row:
    """Read the named result sets using their schemas. Raises an error listing any missing or unreadable files."""
    paths = [f"{results_dir}/{RESULT_FILES[name]}" for name in names]
    if missing := [path for path in paths if not files.exists(spark, path)]:
        raise IncompleteModelError(f"missing result files: {missing}")
    parsed = (
        _read_whole_files(spark, paths)
        .where(is_json(F.col("file_text")))
        .select(*map(_parse_result, names))
        .collect()
    )
    results = {
        name: value
        for row in parsed
        for name, value in zip(names, row)
        if value is not None
    }
    if unreadable := [path for name, path in zip(names, paths) if name not in results]:
        raise IncompleteModelError(f"unreadable result files: {unreadable}")
    return Row(**results)
