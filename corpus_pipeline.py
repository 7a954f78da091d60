"""Pipeline that cleans raw documents and tokenizes them into a training corpus of SentencePiece ids.

Each stage reads the previous stage's output and is persisted as Parquet in the shared directory,
so a downstream failure does not recompute it. Stages preserve their input schema, except the last,
which replaces ``text`` with ``ids`` and ``n_pieces``. Empty input produces empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridemill.llm.corpus import read_benchmark, read_documents
from stridemill.llm.decontamination import drop_contaminated
from stridemill.llm.near_duplicates import drop_near_duplicates
from stridemill.llm.pieces import encode_pieces
from stridemill.llm.quality import drop_low_quality
from stridemill.llm.queries import PIECE_MODEL
from stridemill.llm.secret_scan import (
    SecretClassifier,
    labelled_findings,
    redact_secrets,
)
from stridemill.llm.tokens.encoding import vocabulary_path
from stridemill.session import build_session
from stridemill.workspace import scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and outlier documents, including all those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group (80% five-word shingle overlap). Rows with no words or no id are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item from ``sf_dir``. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder. No rows are dropped, and texts without secrets are unchanged."""
    return redact_secrets(docs, SecretClassifier.fit(labelled_findings(docs)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row's text as SentencePiece ids. Null or empty text produces no ids."""
    return encode_pieces(docs, vocabulary_path(PIECE_MODEL)).withColumn(
        "n_pieces", F.size("ids").cast("bigint")
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output under a new ``output_dir``."""
    base_dir = output_dir or scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the piece ids of a clean training corpus."
    )
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the table of each stage")
    arguments = parser.parse_args()
    print(
        f"{run(build_session(), arguments.data_dir, arguments.output).count():,} documents encoded"
    )
