import random
from itertools import combinations

import pytest

from forecast_lake.llm import jaccard_join
from forecast_lake.llm.jaccard_join import (
    JaccardConfig,
    find_jaccard_components,
    find_jaccard_pairs,
)
from forecast_lake.llm.queries import near_duplicate_components
from tests.llm.corpora import make_documents_df, generate_prose
from tests.support.compare import assert_rows_equal


def extract_shingles(text, length):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + length])
        for i in range(max(len(words) - length + 1, bool(words)))
    )


def find_similar_pairs(sets, threshold_percent):
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_percent * max(
            len(left), len(right)
        ):
            if 100 * len(left & right) >= threshold_percent * len(left | right):
                yield a, b


def expected_components(ids, texts, config):
    sets = [extract_shingles(text, config.words) for text in texts]
    components = [{i} for i in range(len(sets))]
    for a, b in find_similar_pairs(sets, config.percent):
        if components[a] is not components[b]:
            components[a] |= components[b]
            for member in components[b]:
                components[member] = components[a]
    component_ids = [
        min({ids[member] for member in component} - {None}, default=None)
        for component in components
    ]
    return list(zip(ids, map(len, sets), component_ids))


def generate_near_duplicate_texts(seed, count):
    """Repeatedly mutate texts over a tiny vocabulary to produce chains, threshold ties and many near misses."""
    rng = random.Random(seed)
    texts = [rng.choices("abcdefghijkl", k=rng.randint(1, 60)) for _ in range(12)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                "abcdefghijkl", k=rng.randint(0, 2)
            )
        texts.append(words)
    return [" ".join(words) for words in texts]


def test_components_match_brute_force(spark, corpus):
    ids, texts = (
        [doc[name] for doc in corpus["documents"]] for name in ("doc_id", "text")
    )
    assert_rows_equal(
        near_duplicate_components(spark, corpus.path),
        expected_components(ids, texts, JaccardConfig(3, 90)),
    )


def test_finds_edges_between_non_hub_documents(spark):
    texts = generate_near_duplicate_texts(1, 500)
    config = JaccardConfig(words=2, percent=85, fragments=3)
    result = find_jaccard_components(make_documents_df(spark, texts), config).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert_rows_equal(result, expected_components(range(len(texts)), texts, config))


def test_pairs_and_equivalence_classes_cover_all_edges(spark):
    texts = generate_near_duplicate_texts(2, 300) + [None, ""]
    sets = [extract_shingles(text, 2) for text in texts]
    pairs, members = find_jaccard_pairs(
        make_documents_df(spark, texts), JaccardConfig(words=2, percent=75)
    )
    expected = {
        tuple(sorted((sets.index(sets[a]), sets.index(sets[b]))))
        for a, b in find_similar_pairs(sets, 75)
    }
    overlaps = [(a, b, len(sets[a] & sets[b])) for a, b in expected if a != b]
    assert_rows_equal(
        pairs,
        [
            (a, b, overlap, overlap / len(sets[a] | sets[b]))
            for a, b, overlap in overlaps
        ],
    )
    assert_rows_equal(
        members,
        [
            (i, sets.index(shingles) if shingles else None)
            for i, shingles in enumerate(sets)
        ],
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(3)
    original = generate_prose(3, 150).split()
    texts = [" ".join(original)] * 600
    for i in range(1500):
        words = list(original)
        for pos in rng.sample(range(150), rng.randint(1, 6)):
            words[pos] = f"edit{i}"
        texts.append(" ".join(words))
    candidate_counts = []
    original_verify = jaccard_join._VerticalJoin.verify

    def spy_verify(join, pairs):
        candidate_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(jaccard_join._VerticalJoin, "verify", spy_verify)
    result = find_jaccard_components(make_documents_df(spark, texts)).filter(
        "component_id = 0"
    )
    sets = [extract_shingles(text, 5) for text in texts]
    assert (
        result.count()
        >= sum(5 * len(sets[0] & other) >= 4 * len(sets[0] | other) for other in sets)
        > 1200
    )
    assert sum(candidate_counts) < 40 * len(texts)


@pytest.mark.parametrize(
    "settings", [{"words": 0}, {"percent": 0}, {"percent": 101}, {"fragments": 0}]
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        JaccardConfig(**settings)


def test_templated_pages_avoid_all_pairs_verification(spark, monkeypatch):
    rng = random.Random(4)
    template = generate_prose(4, 200).split()
    pages = [
        [
            f"v{rng.randrange(4)}" if n % 10 == 5 else word
            for n, word in enumerate(template)
        ]
        for _ in range(400)
    ]
    texts = list(map(" ".join, pages + [page[:-2] for page in pages[:20]]))
    config = JaccardConfig(3, 90)
    candidate_counts = []
    original_verify = jaccard_join._VerticalJoin.verify

    def spy_verify(join, pairs):
        candidate_counts.append(pairs.select("left", "right").distinct().count())
        return original_verify(join, pairs)

    monkeypatch.setattr(jaccard_join._VerticalJoin, "verify", spy_verify)
    result = find_jaccard_components(make_documents_df(spark, texts), config).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert_rows_equal(result, expected_components(range(len(texts)), texts, config))
    assert sum(candidate_counts) < 0.05 * len(texts) * (len(texts) - 1) / 2
