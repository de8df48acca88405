"""Queries that run each operator over a full table in a dataset directory, using production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from reelroute.llm import (
    decontamination,
    language_id,
    packing,
    pii,
    quality,
    secret_scan,
    token_counts,
    toxicity,
    url_filter,
)
from reelroute.llm.jaccard import join
from reelroute.workspace import checkpoint

URL_RULES = (
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)
TOKEN_LIMIT = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def detect_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a span hash for the core kinds, all spans, and the maximum score."""
    pii_df = pii.with_pii(read_table(spark, data_dir, "documents"))
    report_cols = _span_report(
        col("pii"), [recognizer.kind for recognizer in pii.CORE_RECOGNIZERS]
    )
    return pii_df.select(
        "doc_id", *report_cols, array_max("pii.score").alias("top_score")
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, 3)
    )
    predictions = language_id.with_language(
        docs, language_id.fit(docs.filter(~col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_char", "rejected"
    )


def classify_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its longest matching URL rule, falling back to its host's link graph scores."""
    classified = url_filter.with_url_verdicts(
        read_table(spark, data_dir, "pages"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def assess_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, failed rules and filter decision, using ``source`` as the host."""
    metrics_df = quality.with_quality_metrics(read_table(spark, data_dir, "documents"))
    return quality.with_quality_flags(
        checkpoint(metrics_df.select("doc_id", "source", *quality.METRICS))
    ).select(
        "doc_id",
        *quality.METRICS,
        arrays_overlap("failed_rules", lit(list(quality.CORE_RULES))).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_rejected",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with benchmark passages and a hash of the matching item IDs."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.with_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def detect_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a span hash for known patterns, all spans, and the maximum novelty."""
    secrets_df = secret_scan.with_secrets(read_table(spark, data_dir, "documents"))
    report_cols = _span_report(col("secrets"), list(secret_scan.SECRET_PATTERNS))
    return secrets_df.select(
        "doc_id", *report_cols, array_max("secrets.novelty").alias("top_novelty")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents whose three-word shingles have Jaccard similarity of at least 0.9."""
    return join.similarity_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and locate toxic passages, holding out one fifth of the labels from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, 5)
    passages = transform(
        "passages", lambda passage: concat_ws(":", passage["start"], passage["end"])
    )
    return toxicity.with_toxicity(
        docs, toxicity.fit(docs, labels.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        array_join(passages, ",").alias("passages"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a packing plan that assigns all document tokens to training sequences of 512 to 8,192 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(
        token_counts.with_token_counts(docs, token_counts.resolve_model_path())
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte count, token count and number of characters that fit within the token limit."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.with_token_counts(
        docs, token_counts.resolve_model_path(), budgets=[TOKEN_LIMIT]
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        col("chars_within")[0].alias("chars_within_limit"),
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. CRC32 keeps the split portable; null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _span_report(all_spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Return a span count for each of ``kinds``, a hash of those spans, and all spans as ``kind:start:end``."""

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(all_spans, lambda span: span["kind"].isin(*selected_kinds))

    def serialize(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    counts = [
        size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds
    ]
    return [
        *counts,
        sha2(serialize(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        serialize(all_spans).alias("spans"),
    ]
