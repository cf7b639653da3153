"""Corpus pipeline: filter by quality, deduplicate, decontaminate, redact secrets and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the lake directory containing ``documents``
and ``benchmark``, and processes the full output of the previous stage. All stages except the last preserve
their input columns. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake.llm.bpe import Vocabulary, bpe_encode
from forecast_lake.llm.decontamination import drop_contaminated, find_overlaps
from forecast_lake.llm.documents import read_corpus, resolve_tokenizer_path
from forecast_lake.llm.jaccard_join import JaccardConfig, drop_near_duplicates
from forecast_lake.llm.quality import drop_junk, fit_quality_model
from forecast_lake.llm.queries import BYTE_TOKENIZER
from forecast_lake.llm.secret_scans import redact_secrets
from forecast_lake.session import get_session
from forecast_lake.sinks.tables import publish
from forecast_lake.workspace import new_temp_path, scratch_tables


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents and drop those it rejects, including null and blank texts."""
    return drop_junk(docs, fit_quality_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on five-word shingles, keeping one lowest-id row per cluster."""
    return drop_near_duplicates(docs, JaccardConfig(words=5, percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(
        docs, find_overlaps(docs, read_corpus(spark, sf_dir, "benchmark"))
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. All rows and nulls are preserved."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the BPE ``token_ids`` and their count, ``n_tokens``. Null text produces no tokens."""
    encoded = docs.withColumn(
        "token_ids",
        bpe_encode("text", Vocabulary.load(resolve_tokenizer_path(BYTE_TOKENIZER))),
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("quality_classifier", keep_prose),
    ("ngram_jaccard_join", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", hide_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result in the shared directory.

    The final stage overwrites the table at ``out`` (default: a new directory). Intermediate tables are then deleted.
    """
    docs = read_corpus(spark, sf_dir)
    *intermediate_stages, (final_name, final_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for name, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return publish(
            final_stage(spark, docs, sf_dir), out or new_temp_path(spark, final_name)
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--lake",
        required=True,
        help="folder that holds documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--out", required=True, help="folder of the table of encoded documents"
    )
    args = parser.parse_args()
    run(get_session("corpus-pipeline"), args.lake, args.out)
