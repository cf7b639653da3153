import random

import numpy as np
import pyarrow as pa
import pytest

from forecast_lake.llm import batches, hyperminhash, minhash_dedup
from forecast_lake.llm.minhash_dedup import (
    MinHashConfig,
    drop_minhash_duplicates,
    minhash_components,
)
from forecast_lake.llm.queries import near_duplicate_documents
from tests.llm.corpora import collect_and_check, make_documents_df, generate_prose
from tests.llm.test_jaccard_join import (
    expected_components,
    generate_near_duplicate_texts,
    extract_shingles,
)
from tests.support.compare import assert_rows_equal


def random_hashes(rng, count):
    return rng.integers(0, 2**64, count, np.uint64)


def estimate_similarity(left, right):
    registers = hyperminhash.build_sketches([left, right])
    probabilities = hyperminhash.leading_zero_probabilities(
        np.array([len(left), len(right)])
    )
    return hyperminhash.estimate_jaccard(
        registers[0], probabilities[0], registers[1:], probabilities[1:]
    )[0][0]


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    hashes = random_hashes(np.random.default_rng(1), 400)
    expected = [0] * 256
    for value in sorted(map(int, hashes), key=lambda value: -(value % 2**52)):
        bits = f"{value % 2**52:052b}"
        zeros = bits.index("1")
        expected[value >> 56] = (zeros + 1) * 1024 + int(
            bits[zeros + 1 : zeros + 11], 2
        )
    assert hyperminhash.build_sketches([hashes, hashes[:0]]).tolist() == [
        expected,
        [0] * 256,
    ]


@pytest.mark.parametrize("size", [10, 300, 20_000])
def test_estimates_are_unbiased_and_similar_pairs_share_an_lsh_band(size):
    rng, estimates = np.random.default_rng(size), []
    for _ in range(200):
        union = random_hashes(rng, size)
        left = union[: size * 9 // 10]
        right = union[size // 10 :]
        estimates.append(estimate_similarity(left, right))
        keys = hyperminhash.compute_band_keys(
            hyperminhash.build_sketches([left, right, random_hashes(rng, size)]),
            MinHashConfig().rows,
        )
        assert (keys[0] == keys[1]).any() and not (keys[0] == keys[2]).any()
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)


def test_bias_correction_matches_observed_random_collisions():
    rng, size = np.random.default_rng(2), 5000
    registers = hyperminhash.build_sketches(
        [random_hashes(rng, size) for _ in range(300)]
    )
    mean_collisions = np.mean(
        [(registers[i + 1 :] == registers[i]).sum(axis=1).mean() for i in range(150)]
    )
    (probabilities,) = hyperminhash.leading_zero_probabilities(np.array([size]))
    assert mean_collisions == pytest.approx(
        probabilities @ probabilities * 256 / 1024, rel=0.1
    )
    hashes = random_hashes(rng, size)
    assert (1 - estimate_similarity(hashes, hashes)) * 256 == pytest.approx(
        mean_collisions, rel=0.1
    )


@pytest.mark.parametrize("at_once", [2, 9, 10**6])
@pytest.mark.parametrize("words", [1, 3])
def test_encoded_shingle_sets_preserve_intersection_sizes(monkeypatch, at_once, words):
    monkeypatch.setattr(minhash_dedup, "_BYTES_AT_ONCE", at_once)
    monkeypatch.setattr(minhash_dedup, "_RUNS_AT_ONCE", at_once)
    texts = [" A b  c d\n", "a b c", "a b", "a\tb", "a", "b c d a b c d", "É é é é"]
    encoded_sets = list(
        map(set, minhash_dedup._build_exact_shingle_sets(pa.array(texts), words))
    )
    reference_sets = [extract_shingles(text, words) for text in texts]
    assert [len(a & b) for a in encoded_sets for b in encoded_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


def test_exact_shingle_sets_of_long_near_duplicates_use_bounded_memory():
    text = " ".join(
        map(str, np.random.default_rng(0).integers(10_000, 30_000, 1_500_000))
    )
    texts = pa.array([text, f"{text} one more"])
    default_pool = pa.default_memory_pool()
    tracking_pool = pa.proxy_memory_pool(default_pool)
    pa.set_memory_pool(tracking_pool)
    try:
        shorter, longer = minhash_dedup._build_exact_shingle_sets(texts, 4)
    finally:
        pa.set_memory_pool(default_pool)
    assert (
        len(np.intersect1d(shorter, longer, assume_unique=True))
        == len(shorter)
        == len(longer) - 2
        == 1_499_997
    )
    assert tracking_pool.max_memory() < 4 * texts.nbytes


def test_components_match_brute_force(spark, corpus):
    ids, texts = (
        [doc[name] for doc in corpus["documents"]] for name in ("doc_id", "text")
    )
    expected = [
        (*row, row[0] == row[2])
        for row in expected_components(ids, texts, MinHashConfig(4, 80))
    ]
    assert_rows_equal(near_duplicate_documents(spark, corpus.path), expected)


def test_finds_edges_between_non_hub_documents_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "_SHINGLES_PER_BLOCK", 1500)
    monkeypatch.setattr(batches, "_CHARS_AT_ONCE", 25)
    texts = generate_near_duplicate_texts(1, 500)
    config = MinHashConfig(words=2, percent=85)
    result = minhash_components(make_documents_df(spark, texts), config).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert_rows_equal(result, expected_components(range(len(texts)), texts, config))


def test_large_near_duplicate_cluster_is_connected_through_its_hub(spark, monkeypatch):
    original = generate_prose(3, 150).split()
    edit_positions = random.Random(3).choices(range(150), k=1500)
    variants = [
        [*original[:pos], f"edit{i}", *original[pos + 1 :]]
        for i, pos in enumerate(edit_positions)
    ]
    texts = list(map(" ".join, [original] * 500 + variants))
    tile_row_counts = []
    original_in_tiles = minhash_dedup._in_tiles

    def spy_in_tiles(bucket_members, materializer):
        tiles = original_in_tiles(bucket_members, materializer)
        tile_row_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(minhash_dedup, "_in_tiles", spy_in_tiles)
    assert_rows_equal(
        minhash_components(make_documents_df(spark, texts))
        .groupBy("component_id")
        .count(),
        [(0, 2000)],
    )
    hub_pass_count, remaining_count = tile_row_counts
    assert hub_pass_count < 10 * len(variants) and remaining_count == 0


def test_deduplication_keeps_other_columns_blank_texts_and_first_document_per_component(
    spark,
):
    texts = [
        generate_prose(1, 80),
        None,
        generate_prose(1, 80).upper(),
        "",
        generate_prose(1, 80) + " more",
        None,
        generate_prose(2, 80),
    ]
    assert [
        row["doc_id"]
        for row in collect_and_check(
            drop_minhash_duplicates(make_documents_df(spark, texts))
        )
    ] == [0, 1, 3, 5, 6]


def test_empty_table_returns_no_rows(spark, empty_corpus):
    assert_rows_equal(near_duplicate_documents(spark, empty_corpus.path), [])


@pytest.mark.parametrize("settings", [{"words": 0}, {"percent": 0}, {"percent": 101}])
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MinHashConfig(**settings)
