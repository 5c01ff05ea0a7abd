"""Five-stage pipeline that turns raw documents into packed token sequences for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Results are materialized as Parquet under ``spark.checkpoint.dir``, so losing an executor only
recomputes part of one stage. Every stage except the last preserves the document columns.

    spark-submit corpus_pipeline.py FOLDER OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from legible.llm import exact_dedup, jaccard, quality
from legible.llm.pii import scanning
from legible.llm.queries import build_packed_tokens
from legible.llm.shingles import SimilarityConfig
from legible.session import start_session
from legible.sources.scratch import materialize, materialize_and_clean_up


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the standard quality policy."""
    return quality.filter_by_quality(docs, quality.STANDARD_POLICY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (five-word shingles, Jaccard >= 0.8)."""
    return jaccard.drop_near_duplicates(docs, SimilarityConfig(words=5, threshold=0.8))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present."""
    redacted = scanning.redact(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk's token ids and position in its sequence."""
    return build_packed_tokens(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""

    def run_stages() -> DataFrame:
        docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
        *cleaning_stages, (_, final_stage) = STAGES
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_and_clean_up(spark, run_stages)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed tokens")
    options = parser.parse_args()
    run(start_session(), options.folder).write.parquet(options.output)


if __name__ == "__main__":
    main()
