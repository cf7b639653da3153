from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from forecast_lake.llm import queries
from forecast_lake.llm.documents import read_corpus
from forecast_lake.workspace import materialize
from tests.llm.corpora import (
    CLASHING_NAMES,
    LEAKED_SENTENCE,
    Corpus,
    make_edge_case_benchmark,
    make_edge_case_documents,
    generate_prose,
    add_clashing_columns,
)
from tests.llm.test_quality import spoiled
from tests.support.compare import collect_rows

QUERIES = [
    queries.benchmark_contamination,
    queries.near_duplicate_components,
    queries.bpe_round_trip,
    queries.mixed_shards,
    queries.predicted_languages,
    queries.cached_token_counts,
    queries.quality_scores,
    queries.secret_spans,
]


def test_pipeline_filters_bad_documents_redacts_secrets_and_preserves_clean_text(
    spark, tmp_path, tokenizer_dir
):
    clean_texts = [generate_prose(seed, 100) for seed in range(100, 160)]
    # The password is a fake test value.
    text_with_secret = f"{generate_prose(7, 60)} password: hunter2hunter2 and so on."
    texts_to_drop = [
        clean_texts[0],
        clean_texts[1] + " Extra.",
        f"{generate_prose(8, 60)} {LEAKED_SENTENCE}.",
        None,
        "",
        *map(spoiled, range(12)),
    ]
    docs = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate([*clean_texts, text_with_secret, *texts_to_drop])
    ]
    lake = Corpus.write(
        tmp_path, documents=docs + docs[2:4], benchmark=make_edge_case_benchmark()
    )

    rows = sorted(
        collect_rows(corpus_pipeline.run(spark, lake.path)),
        key=lambda row: row["doc_id"],
    )
    assert [row["text"] for row in rows] == [
        *clean_texts,
        f"{generate_prose(7, 60)} [REDACTED] and so on.",
    ]
    reference_tokenizer = Tokenizer.from_file(
        f"{tokenizer_dir}/{queries.BYTE_TOKENIZER}"
    )
    for row in rows:
        assert row["token_ids"] == reference_tokenizer.encode(row["text"]).ids
        assert (row["n_chars"], row["n_tokens"]) == (
            len(row["text"]),
            len(row["token_ids"]),
        )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_preserves_columns(
    spark, tmp_path, name, stage
):
    lake = Corpus.write(
        tmp_path,
        documents=make_edge_case_documents(),
        benchmark=make_edge_case_benchmark(),
    )
    docs_df = add_clashing_columns(read_corpus(spark, lake.path))
    result_df = materialize(stage(spark, docs_df, lake.path), name)
    assert result_df.columns == docs_df.columns + (
        ["token_ids", "n_tokens"] if name == "bpe_encoding" else []
    )
    rows = collect_rows(result_df)
    assert all(row[column] == column for row in rows for column in CLASHING_NAMES)

    dropped_ids = Counter(doc["doc_id"] for doc in lake["documents"]) - Counter(
        row["doc_id"] for row in rows
    )
    if name == "quality_classifier":
        assert {10_000, 10_001, 10_002, 10_003} <= set(dropped_ids) and not {
            -5,
            10_012,
            2**62,
        } & set(dropped_ids)
    elif name == "ngram_jaccard_join":
        assert dropped_ids == Counter([10_000, 10_005, 10_013, 10_014, 10_017, None])
    elif name == "benchmark_decontamination":
        assert dropped_ids == Counter([10_014, 10_014, 10_016, None, 2**62])
    else:
        assert not dropped_ids


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_corpus_returns_empty_result(spark, empty_corpus, query):
    assert collect_rows(query(spark, empty_corpus.path)) == []
