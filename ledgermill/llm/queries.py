"""Queries that run each operator, with its production settings, on a full table of a corpus directory.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``) and
``embeddings.parquet`` (``vec_id``, ``embedding``). The results are compact reports: counts and checksums replace
the texts, spans and token ids that the operators return, so that two runs are cheap to compare.
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from ledgermill.llm import quality
from ledgermill.llm.credentials import find_secrets
from ledgermill.llm.embedding_duplicates import link_similar_vectors
from ledgermill.llm.language import identify_languages, train_language_model
from ledgermill.llm.license_templates import FAMILY_NAMES
from ledgermill.llm.licenses import find_licenses
from ledgermill.llm.mixing import Mixture, plan_mix
from ledgermill.llm.near_duplicates import cluster_near_duplicates
from ledgermill.llm.packing import SequenceCapacity, pack_pieces
from ledgermill.llm.pii import find_personal_data
from ledgermill.llm.repeats import remove_repeats
from ledgermill.llm.tokens import tokenize_into_pieces
from ledgermill.operators.sizing import repartition_small_scan

TRAINING_MIXTURE = Mixture(weights=(1, 2, 3), scale=1.0, max_epochs=3)
TOKENIZER_FILE = "byte_bpe_50k.json"
NUM_FOLDS = 5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from a corpus directory."""
    return repartition_small_scan(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's high-confidence secret counts and checksum, and all spans, including linked parts."""
    return _build_span_report(
        find_secrets(read_documents(spark, data_dir)), ("assign", "access", "hex")
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's high-confidence PII counts and checksum, and all detected spans."""
    return _build_span_report(
        find_personal_data(read_documents(spark, data_dir)),
        ("email", "ip", "card", "phone"),
    )


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions a license family, all matched license labels, and the highest score."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    matches = col("matches")
    family_matches = F.filter(
        matches, lambda match: match["template"] < len(FAMILY_NAMES)
    )
    return find_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(family_matches).cast("long").alias("n_base"),
        array_min(family_matches["start"]).alias("first_word"),
        array_max(family_matches["start"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, failure bits, and results under the minimal and standard policies."""
    evaluated = quality.apply_policy(
        quality.evaluate_rules(read_documents(spark, data_dir))
    )
    report = evaluated.withColumn("base_failed", ~quality.MINIMAL.accepts())
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return report.select(
        *leading_cols, *(name for name in report.columns if name not in leading_cols)
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that each policy would keep with and without each quality rule."""
    return quality.rule_ablations(
        quality.evaluate_rules(read_documents(spark, data_dir))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count, its source's size and target, and the number of words sampled from it."""
    plan = plan_mix(read_documents(spark, data_dir), TRAINING_MIXTURE)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of five folds is ``held_out`` of training to measure accuracy.

    A document with a null id belongs to no fold: it is neither used for training nor held out.
    """
    docs = read_documents(spark, data_dir)
    fold = crc32(col("doc_id").cast("string")) % NUM_FOLDS
    predictions = identify_languages(docs, train_language_model(docs.filter(fold != 0)))
    return predictions.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per document the bytes and spans removed as repeats of 400+ bytes, and the remaining text's checksum."""
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return remove_repeats(read_documents(spark, data_dir), min_bytes=400).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, the cluster size, and whether the document is retained."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's edge count at cosine similarity >= 0.95, its component, and whether it is retained."""
    return link_similar_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), threshold=0.95
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the `packing_manifest` for all documents."""
    return packing_manifest(read_documents(spark, data_dir), tokenizer_dir)


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Report each document piece's token id checksum and its position in a sequence of 2,048 tokens.

    ``tokenizer_dir`` contains `TOKENIZER_FILE` and defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    capacity = SequenceCapacity()
    pieces = tokenize_into_pieces(
        docs,
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        capacity.tokens,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )
