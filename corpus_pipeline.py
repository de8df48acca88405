"""Pipeline from raw documents to packed training sequences, built on the ``reelroute.llm`` subpackage.

Each stage takes a Spark session, the previous stage's output and the dataset directory. Every stage except the last
preserves the columns of ``documents``.

``python corpus_pipeline.py DATA OUT`` persists each stage's output and materializes the training sequences.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelroute.llm import (
    decontamination,
    packing,
    quality,
    secret_scan,
    sequences,
    token_counts,
)
from reelroute.llm.jaccard import join
from reelroute.llm.queries import read_table
from reelroute.session import build_session
from reelroute.sources import folders
from reelroute.workspace import ScratchSpace, new_work_folder, work_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) or come from a mostly failing source."""
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per cluster at 5-gram Jaccard similarity 0.8. Texts with no words are kept."""
    return join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Other documents are unchanged."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with tags and recompute ``n_chars``. No rows are dropped; rows without secrets are unchanged."""
    return secret_scan.redact_secrets(docs, length="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the packing plan, with one row per document chunk. Documents without tokens are not assigned a sequence."""
    return packing.pack_documents(
        token_counts.with_token_counts(docs, token_counts.resolve_model_path())
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each in the shared directory. Only the final output is kept."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (name, last_stage) = STAGES
    output_path = new_work_folder(spark, name)
    with ScratchSpace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        last_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)


def prepare_corpus(
    spark: SparkSession, data_dir: str, out_dir: str
) -> dict[str, DataFrame]:
    """Write each stage's output and the final ``sequences`` under ``out_dir``, and return all tables by name.

    Each directory is published atomically, so an interrupted run resumes after its last completed stage. Existing
    output is never overwritten, and output built from a different ``data_dir`` raises ``ValueError``.
    """
    tables, provenance = {}, {"data_dir": data_dir}

    def publish(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        folder = f"{out_dir}/{name}"
        if not folders.exists(spark, folder):
            with work_scope(spark), folders.publishing(spark, folder) as staging_dir:
                compute().write.parquet(staging_dir)
                folders.write_summary(spark, staging_dir, provenance)
        elif folders.read_summary(spark, folder) != provenance:
            raise ValueError(f"{folder} was not made from {data_dir}")
        tables[name] = spark.read.parquet(folder)
        return tables[name]

    results = [read_table(spark, data_dir, "documents")]
    for name, stage in STAGES:
        results.append(publish(name, partial(stage, spark, results[-1], data_dir)))
    *_, docs, plan = results
    tokenized_docs = token_counts.with_token_ids(
        docs, token_counts.resolve_model_path()
    )
    publish("sequences", partial(sequences.fill_sequences, plan, tokenized_docs))
    return tables


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "out_dir", help="gets a folder per stage; name it again to go on after a stop"
    )
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        tables = prepare_corpus(spark, args.data_dir, args.out_dir)
        print(json.dumps({name: table.count() for name, table in tables.items()}))


if __name__ == "__main__":
    main()
