"""Preprocess raw documents into training tokens.

The pipeline filters out toxic documents, near duplicates and benchmark-contaminated documents, in
that order, then redacts PII and tokenizes the remaining text. Each stage takes a SparkSession, the
previous stage's output DataFrame and the input table directory.

The three filter stages leave retained rows unchanged, including any extra columns. Null text is
treated as empty, so null and blank documents form a single duplicate group. Identical rows are
deduplicated to one row. Every stage supports empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.llm import byte_bpe, decontamination, pii, simhash, toxicity
from tickwarden.llm.columns import sanitized_text
from tickwarden.llm.queries import BYTE_RANKS_FILE, toxicity_training_labels
from tickwarden.llm.tables import read_table, get_tokenizer_path
from tickwarden.session import build_session
from tickwarden.sources.folders import Folder, WorkFolder
from tickwarden.sources.scratch import truncate_lineage, get_shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    model = toxicity.fit_toxicity(docs, toxicity_training_labels(spark, sf_dir))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the document with the smallest ID."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark items."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with entity type placeholders and recompute ``n_chars``."""
    redacted_df = pii.redact_pii(docs, pii.bootstrap_tagger(docs))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the IDs decode to the text)."""
    ranks = byte_bpe.read_ranks(get_tokenizer_path(BYTE_RANKS_FILE))
    token_ids = F.col("token_ids")
    round_trip = byte_bpe.decode(token_ids, ranks) == sanitized_text().cast("binary")
    # Validating the materialized token IDs also avoids running two Python workers per task.
    return truncate_lineage(byte_bpe.encode(docs, ranks)).withColumns(
        {"n_tokens": F.size(token_ids).cast("long"), "round_trip": round_trip}
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table.

    Each stage's output is written to the cluster's shared directory and read back. It is deleted
    once the next stage's output has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    shared_dir = Folder(spark, get_shared_dir(spark))
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_dir = WorkFolder(shared_dir, name)
        stage_dir.remove_at_exit()
        stage_df.write.mode("append").parquet(stage_dir.path)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(stage_df.schema).parquet(stage_dir.path)
        previous_dir = stage_dir
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "source", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new Parquet folder for the encoded documents")
    parser.add_argument(
        "--master", help="Spark master, such as local[8], unless already given"
    )
    args = parser.parse_args()
    run(build_session(args.master), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
