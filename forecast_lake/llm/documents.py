"""Read corpus tables and join per-document findings back to their source documents."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    split_by_keys,
)
from forecast_lake.operators.rows import union_by_name, unique_column_name

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(
    spark: SparkSession, lake_path: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from the data lake using its declared schema."""
    return spark.read.schema(CORPUS_TABLES[table_name]).parquet(
        f"{lake_path}/{table_name}.parquet"
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def doc_key() -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids. Duplicate rows share a key."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def join_findings(
    df: DataFrame,
    findings: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    join_key: Column | None = None,
) -> DataFrame:
    """Left join ``findings`` and add the columns ``build_columns`` derives from each finding (a struct, null if unmatched).

    ``findings`` must be materialized and have at most one row per ``key``. It is matched on ``join_key``,
    which defaults to :func:`doc_key`, and broadcast if it is small. Otherwise only rows that may have a
    match are shuffled, and the rest bypass the join.
    """
    finding_col = unique_column_name(df, "found")
    key_col = unique_column_name(df, "key")
    lookup = broadcast_if_small(findings).select(
        F.col("key").alias(key_col), F.struct("*").alias(finding_col)
    )
    join_key = doc_key() if join_key is None else join_key
    if is_broadcastable(findings):
        joined = df.join(lookup, join_key == F.col(key_col), "left")
    else:
        candidates, unmatched = split_by_keys(df, join_key, findings.select("key"))
        joined = union_by_name(
            [candidates.join(lookup, join_key == F.col(key_col), "left"), unmatched]
        )
    return joined.withColumns(build_columns(F.col(finding_col))).drop(
        finding_col, key_col
    )


def filter_by_findings(
    docs: DataFrame, findings: DataFrame, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Keep the documents whose finding (null if unmatched) satisfies ``predicate``."""
    filter_col = unique_column_name(docs, "stays")
    return (
        join_findings(docs, findings, lambda finding: {filter_col: predicate(finding)})
        .filter(filter_col)
        .drop(filter_col)
    )
