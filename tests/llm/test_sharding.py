import re
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from forecast_lake.llm.queries import SHARDS, mixed_shards
from forecast_lake.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import collect_and_check, add_clashing_columns
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.plans import plan_of


def assert_shards_balanced_and_contiguous(rows, num_shards):
    shard_sizes = Counter(row["shard"] for row in rows)
    assert (
        set(shard_sizes) <= set(range(num_shards))
        and max(shard_sizes.values())
        - min(shard_sizes[shard] for shard in range(num_shards))
        <= 1
    )
    assert {(row["shard"], row["slot"]) for row in rows} == {
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    }


def create_documents_df(spark, num_rows, source_expr):
    return add_clashing_columns(
        spark.range(num_rows).selectExpr(
            "id AS doc_id", "'same' AS text", f"{source_expr} AS source"
        )
    )


def test_each_shard_matches_corpus_source_distribution(spark, corpus):
    result_df = mixed_shards(spark, corpus.path)
    assert not re.search("Python|Arrow|SinglePartition", plan_of(result_df))
    rows = collect_rows(result_df)
    assert_shards_balanced_and_contiguous(rows, SHARDS)
    encoded_docs = [
        (doc["doc_id"], (doc["text"] or "").encode()) for doc in corpus["documents"]
    ]
    expected = Counter(
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded_docs
    )
    assert (
        Counter(
            (r["doc_id"], r["size"], r["text_crc32"], r["law"], r["grown_shard"])
            for r in rows
        )
        == expected
    )

    source_by_doc_id = {doc["doc_id"]: doc["source"] for doc in corpus["documents"]}
    shard_source_counts = Counter(
        (row["shard"], source_by_doc_id[row["doc_id"]]) for row in rows
    )
    for source, total in Counter(doc["source"] for doc in corpus["documents"]).items():
        assert all(
            abs(shard_source_counts[shard, source] - total / SHARDS) < 2
            for shard in range(SHARDS)
        )


def test_assignment_is_deterministic_per_seed_and_interleaves_sources(spark, configure):
    docs_df = create_documents_df(
        spark, 3001, "CASE WHEN id % 10 < 7 THEN 'hot' WHEN id % 10 < 9 THEN '' END"
    )
    baseline_rows = collect_and_check(assign_shards(docs_df, 7, seed=1))
    assert_shards_balanced_and_contiguous(baseline_rows, 7)
    is_hot = [
        row["source"] == "hot"
        for row in sorted(baseline_rows, key=lambda row: (row["shard"], row["slot"]))
    ]
    assert all(abs(sum(is_hot[start : start + 20]) - 14) <= 2 for start in range(2980))

    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        collect_and_check(assign_shards(docs_df.repartition(5), 7, seed=1))
        == baseline_rows
    )
    assert collect_and_check(assign_shards(docs_df, 7, seed=2)) != baseline_rows


def test_single_row_sources_are_distributed_across_shards(spark):
    rows = collect_rows(
        assign_shards(
            create_documents_df(spark, 800, "IF(id < 400, 'big', string(id))"), 4
        )
    )
    singleton_counts = Counter(row["shard"] for row in rows if row["source"] != "big")
    assert all(70 < singleton_counts[shard] < 130 for shard in range(4))


def test_handles_fewer_rows_than_shards(spark):
    assert_shards_balanced_and_contiguous(
        collect_rows(assign_shards(create_documents_df(spark, 3, "'a'"), 24)), 24
    )


def test_writes_each_shard_in_slot_order(spark, out):
    write_shards(
        assign_shards(create_documents_df(spark, 100, "string(id % 3)"), 2), out
    )
    for shard in (0, 1):
        files = sorted(Path(out, f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(50))


def test_shards_match_even_split_of_global_sort_by_fractional_rank(spark):
    docs_df = create_documents_df(
        spark,
        500,
        "CASE WHEN id % 10 < 6 THEN 'hot' WHEN id % 10 < 9 THEN string(id % 7) END",
    )
    hash_exprs = ["xxhash64(3, doc_id, text) AS draw", "xxhash64(3, source) AS phase"]
    rows, fractional_ranks = (
        collect_rows(docs_df.selectExpr("doc_id", "source", *hash_exprs)),
        [],
    )
    for source in {row["source"] for row in rows}:
        source_rows = sorted(
            (row for row in rows if row["source"] == source),
            key=lambda row: row["draw"] % 2**64,
        )
        fractional_ranks += [
            ((rank + row["phase"] % 2**64 / 2**64) / len(source_rows), row["doc_id"])
            for rank, row in enumerate(source_rows)
        ]
    shard_ids = [i * 7 // len(rows) for i in range(len(rows))]
    expected = [
        (doc_id, shard_ids[i], i - shard_ids.index(shard_ids[i]))
        for i, (_, doc_id) in enumerate(sorted(fractional_ranks))
    ]
    assert_rows_equal(
        assign_shards(docs_df, 7, seed=3).select("doc_id", "shard", "slot"), expected
    )
