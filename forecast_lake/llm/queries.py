"""Queries that run each operator on a lake's full ``documents`` table, replacing large outputs with digests."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake.llm.batches import batch_udf
from forecast_lake.llm.bpe import Vocabulary, bpe_decode, bpe_encode
from forecast_lake.llm.collocations import (
    build_phrase_graph,
    score_phrases,
    get_top_phrases,
)
from forecast_lake.llm.decontamination import measure_contamination
from forecast_lake.llm.documents import read_corpus, resolve_tokenizer_path
from forecast_lake.llm.expressions import text_or_empty
from forecast_lake.llm.jaccard_join import JaccardConfig, find_jaccard_components
from forecast_lake.llm.language_id import fit_language_model, identify_language
from forecast_lake.llm.minhash_dedup import MinHashConfig, minhash_components
from forecast_lake.llm.quality import fit_quality_model, score_quality
from forecast_lake.llm.secret_scans import BASE_RULES, find_secrets
from forecast_lake.llm.sharding import assign_shards
from forecast_lake.llm.token_counts import TokenizerFile, count_tokens
from forecast_lake.operators.rows import with_pushdown_barrier
from forecast_lake.workspace import new_temp_path

SHARDS = 24
TOKEN_LIMIT = 2048
PHRASES_PER_LANGUAGE = 2000
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def benchmark_contamination(spark: SparkSession, lake: str) -> DataFrame:
    """Count each document's words covered by 10-grams from benchmark items, and summarize the matching items."""
    contamination = measure_contamination(
        read_corpus(spark, lake), read_corpus(spark, lake, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        _count("hit_words").alias("n_hit"),
        _count("item_ids").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_components(spark: SparkSession, lake: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 90 percent."""
    components = find_jaccard_components(
        read_corpus(spark, lake), JaccardConfig(words=3, percent=90)
    )
    return components.select("doc_id", "n_shingles", "component_id")


def bpe_round_trip(
    spark: SparkSession, lake: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the text decoded from them."""
    vocabulary = Vocabulary.load(resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))

    def hash_token_ids(rows: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest()
                for row in rows
            ],
            pa.string(),
        )

    encoded = read_corpus(spark, lake).select(
        "doc_id", with_pushdown_barrier(bpe_encode("text", vocabulary).alias("ids"))
    )
    return encoded.select(
        "doc_id",
        _count("ids").alias("n_tokens"),
        batch_udf(hash_token_ids, "string")("ids").alias("ids_sha256"),
        F.sha2(bpe_decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def mixed_shards(spark: SparkSession, lake: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards with equal row counts, stratified by source.

    ``size`` is the stored record size: the text plus an 8-byte id. ``grown_shard`` is null because it would
    require key-based assignment, whereas these shards are balanced by row count.
    """
    text = text_or_empty()
    size = F.octet_length(text).cast("bigint") + 8
    records = read_corpus(spark, lake).select(
        "doc_id", "source", size.alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(records, SHARDS, content="text_crc32").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def predicted_languages(spark: SparkSession, lake: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the ``held_out`` third of the corpus."""
    docs = read_corpus(spark, lake).withColumn(
        "held_out", F.expr("crc32(CAST(doc_id AS STRING)) % 3 <=> 1")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def cached_token_counts(
    spark: SparkSession,
    lake: str,
    tokenizer_dir: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, flagging those over 2,048 tokens. Uses a new ``cache`` by default."""
    tokenizer = TokenizerFile.load(
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    docs = read_corpus(spark, lake).withColumn(
        "n_bytes", F.octet_length(text_or_empty()).cast("bigint")
    )
    counted = count_tokens(
        docs,
        tokenizer,
        cache or new_temp_path(spark, "token-cache"),
        only=["doc_id", "n_bytes"],
    )
    return counted.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, lake: str) -> DataFrame:
    """Return each document's quality score and ``keep`` flag from a model trained only on heuristic votes."""
    docs = read_corpus(spark, lake)
    return score_quality(docs, fit_quality_model(docs)).select(
        "doc_id", "quality_score", "keep"
    )


def secret_spans(spark: SparkSession, lake: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the base rules' matches."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(read_corpus(spark, lake)).select(
        "doc_id",
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, lake: str) -> DataFrame:
    """Cluster documents at 80 percent Jaccard similarity on four-word shingles, and mark which one is ``kept``."""
    components = minhash_components(
        read_corpus(spark, lake), MinHashConfig(words=4, percent=80)
    )
    return components.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def phrase_collocations(spark: SparkSession, lake: str) -> DataFrame:
    """Return each language's top 2,000 bigram and trigram collocations that occur at least ten times."""
    return get_top_phrases(
        score_phrases(build_phrase_graph(read_corpus(spark, lake))),
        PHRASES_PER_LANGUAGE,
    )


def _count(array: Column | str) -> Column:
    return F.size(array).cast("bigint")
