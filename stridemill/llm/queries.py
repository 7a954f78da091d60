"""Predefined queries that each apply one operator to all documents in a data directory."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridemill.llm.corpus import read_benchmark, read_documents, text_or_empty
from stridemill.llm.decontamination import with_leaks
from stridemill.llm.language_model import MaskedLanguageModel
from stridemill.llm.near_duplicates import Resemblance, near_duplicate_groups
from stridemill.llm.pieces import decode_pieces, encode_pieces
from stridemill.llm.pseudonyms import pseudonymize
from stridemill.llm.quality import judge_quality
from stridemill.llm.repeats import remove_repeats
from stridemill.llm.secret_scan import SecretClassifier, labelled_findings, with_secrets
from stridemill.llm.secret_scan.scanning import KINDS, MODEL_KIND
from stridemill.llm.tokens.encoding import vocabulary_path
from stridemill.llm.tokens.lengths import length_histogram, with_token_counts
from stridemill.llm.tokens.shards import read_token_shards, write_token_shards
from stridemill.workspace import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.stridemill.pseudonyms.secret"
DEMO_KEY = "a public key, for trials only"


def token_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token id shards, then read them back and report each document's offset and checksum."""
    shard_dir = output_dir or scratch_path(spark, "tokens")
    write_token_shards(
        read_documents(spark, data_dir),
        shard_dir,
        vocabulary_path(WORD_TOKENIZER),
        END_ID,
    )
    return read_token_shards(spark, shard_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and check them against the thresholds for its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = judge_quality(read_documents(spark, data_dir), keep_text=False)
    return evaluated.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("reasons"),
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document token counts, with the number of tokens retained at each context length."""
    return length_histogram(
        with_token_counts(
            read_documents(spark, data_dir), vocabulary_path(WORD_TOKENIZER)
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the matching items."""
    flagged = with_leaks(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    items = F.array_join(F.col("item_ids").cast("array<string>"), ",")
    return flagged.select("doc_id", "contaminated", "similarity", items.alias("items"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share 80% of their four-word shingles, and keep the first of each group."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), Resemblance(shingle_words=4)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and report removal statistics per document."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the secret classifier on the corpus, and list each document's full match spans as ``kind:start:end``."""
    docs = read_documents(spark, data_dir)
    scanned = with_secrets(docs, SecretClassifier.fit(labelled_findings(docs)))

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def to_sortable_entry(span: Column) -> Column:
        text = F.concat_ws(":", span["kind"], span["match_start"], span["end"])
        return F.struct(
            span["match_start"],
            F.array_position(F.lit(list(KINDS)), span["kind"]),
            text.alias("text"),
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["text"], ","
        )

    rule_spans = F.filter("secrets", lambda span: span["kind"] != MODEL_KIND)
    summaries = F.sha2(format_spans(rule_spans), 256).alias(
        "base_sha256"
    ), format_spans(F.col("secrets")).alias("spans")
    return scanned.select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        *summaries,
        count_secrets(MODEL_KIND),
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in every document, using the key from the Spark session config."""
    if (key := spark.conf.get(PSEUDONYM_KEY_CONF, DEMO_KEY)) == DEMO_KEY:
        warnings.warn(
            f"{PSEUDONYM_KEY_CONF} is not set, so anyone can reverse these pseudonyms",
            stacklevel=2,
        )
    pseudonymized = pseudonymize(read_documents(spark, data_dir), key.encode())
    pii_columns = F.size("pii").cast("bigint").alias("n_pii"), F.array_join(
        "pii.kind", ","
    ).alias("kinds")
    return pseudonymized.select("doc_id", "text", *pii_columns)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text as SentencePiece ids, and check whether they round-trip to the original text."""
    model_path = vocabulary_path(PIECE_MODEL)
    texts = read_documents(spark, data_dir).select(
        "doc_id", "text", F.xxhash64(text_or_empty()).alias("text_hash")
    )
    decoded = decode_pieces(encode_pieces(texts, model_path), model_path)
    round_trip = (F.xxhash64("text") == F.col("text_hash")).alias("round_trip")
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_pieces"), "ids", round_trip
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on the whole corpus, and score every document with it."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return MaskedLanguageModel.fit(docs).score(docs).drop("text")
