import base64
import random
import string
from dataclasses import replace

import numpy as np
import pytest

from forecast_lake.llm import text_profiles
from forecast_lake.llm.batches import hash_ngrams
from forecast_lake.llm.documents import read_corpus
from forecast_lake.llm.quality import (
    ABSTAIN,
    FEATURE_BITS,
    GOOD,
    JUNK,
    LABELING_FUNCTIONS,
    LabelModel,
    QualityModel,
    drop_junk,
    fit_quality_model,
    score_quality,
)
from forecast_lake.llm.queries import quality_scores
from tests.llm.corpora import collect_and_check, make_documents_df, generate_prose
from tests.support.compare import collect_rows


def spoiled(seed):
    """Generate junk text by corrupting prose in one of four ways, selected by the seed."""
    words = generate_prose(seed, 80).split()
    corrupted_texts = (
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words[:3] for _ in range(30)),
    )
    return corrupted_texts[seed % 4]


def test_predictions_match_held_out_labels(spark, corpus, sample_corpus):
    rows = collect_rows(quality_scores(spark, corpus.path))
    assert len(rows) == len(corpus["documents"]) and all(
        0 <= row["quality_score"] <= 1 for row in rows
    )
    keep_by_doc_id = {row["doc_id"]: row["keep"] for row in rows}
    for quality, min_recall in ((1, 0.99), (0, 0.95)):
        labeled_ids = [
            label["doc_id"]
            for label in sample_corpus["labels"]
            if label["quality"] == quality
        ]
        assert (
            np.mean([keep_by_doc_id[doc_id] == quality for doc_id in labeled_ids])
            >= min_recall
        )


def test_label_model_recovers_labeling_function_accuracies():
    rng = np.random.default_rng(0)
    false_positive_rates = np.array([0.02, 0.1, 0.3, 0.05, 0.5])
    true_positive_rates = np.array([0.9, 0.7, 0.8, 0.3, 0.5])
    is_good = rng.random(100_000) < 0.7
    votes = np.where(
        rng.random((100_000, 5))
        < np.where(is_good[:, None], false_positive_rates, true_positive_rates),
        JUNK,
        GOOD,
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracies() == pytest.approx(
        0.7 * (1 - false_positive_rates) + 0.3 * true_positive_rates, abs=0.02
    )


def test_drops_all_junk_types_when_one_type_dominates(spark):
    texts = [
        "Kalo.",
        "Mi. Ren.",
        *(generate_prose(seed, 1 + seed) for seed in range(198)),
    ]
    texts += [spoiled(seed) for seed in range(40)] + [spoiled(0)] * 120
    docs_df = make_documents_df(spark, [*texts, None, "", " \n"])
    filtered_df = drop_junk(docs_df, fit_quality_model(docs_df, training_rows=300))
    assert filtered_df.columns == docs_df.columns
    assert [row["doc_id"] for row in collect_and_check(filtered_df)] == list(range(200))


@pytest.mark.parametrize(
    "texts", [[generate_prose(seed, 60) for seed in range(50)], ["Short.", "Too short"]]
)
def test_keeps_all_non_null_texts_in_clean_corpus(spark, texts):
    docs_df = make_documents_df(spark, [*texts, None])
    rows = collect_and_check(score_quality(docs_df, fit_quality_model(docs_df)))
    assert [row["keep"] for row in rows] == [True] * len(texts) + [False]
    assert rows[-1]["quality_score"] == 0


def test_rejects_unseen_junk_types_and_keeps_multilingual_prose(spark, sample_corpus):
    rng = random.Random(0)

    def generate_random_words(alphabet):
        return " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(400)
        )

    # Synthetic junk generated for this test.
    junk_texts = [
        encode(rng.randbytes(6000)).decode()
        for encode in (base64.b64encode, base64.encodebytes)
    ]
    junk_texts += [
        "".join(rng.choices(string.punctuation, k=5000)),
        "a" * 30_000,
        "buy,now," * 2000,
        "あ" * 5000,
    ]
    junk_texts += [
        rng.randbytes(2000).hex(),
        *map(
            generate_random_words,
            (string.punctuation, string.digits, "bcdfghjklmnpqrstvwxz"),
        ),
    ]
    good_texts = [
        "The weather will stay warm through the week, with 25 degrees on Friday. Rain, if any, comes at night.",
        "今週は晴れの日が続き、金曜日には気温が25度まで上がる見込みです。雨が降るとしても夜間に限られるでしょう。"
        "週末は風がやや強まり、山沿いでは霧が出やすくなります。外出の際には、朝晩の冷え込みに注意してください。"
        "来週の初めには前線が近づくため、広い範囲で天気が崩れそうです。",
        "本周天气持续晴暖，周五最高气温将升至二十五度。即使有雨，也只会在夜间出现。周末风力略有增强，山区容易起雾。",
        "สัปดาห์นี้อากาศจะอบอุ่นและแห้งตลอดทั้งสัปดาห์ หากมีฝนก็จะตกเฉพาะในเวลากลางคืน ช่วงสุดสัปดาห์ลมจะแรงขึ้น",
        "Погода всю неделю останется тёплой и сухой. Ветер слабый, местами туман, но к вечеру небо прояснится.",
        "W Szczebrzeszynie chrząszcz brzmi w trzcinie, a przez cały tydzień będzie ciepło, sucho i bezwietrznie.",
    ]
    model = fit_quality_model(read_corpus(spark, sample_corpus.path))
    rows = collect_and_check(
        score_quality(make_documents_df(spark, junk_texts + good_texts), model)
    )
    assert [row["keep"] for row in rows] == [False] * len(junk_texts) + [True] * len(
        good_texts
    )


def test_hashed_features_alone_detect_held_out_junk(spark):
    model = fit_quality_model(
        make_documents_df(
            spark,
            [
                *(generate_prose(seed, 80) for seed in range(200)),
                *map(spoiled, range(40)),
            ],
        )
    )
    held_out_df = make_documents_df(
        spark,
        [
            *(generate_prose(seed, 80) for seed in range(500, 520)),
            *map(spoiled, range(500, 520)),
        ],
    )
    filtered_df = drop_junk(held_out_df, replace(model, alarms=0 * model.alarms))
    assert [row["doc_id"] for row in collect_and_check(filtered_df)] == list(range(20))


def test_label_model_matches_reference_expectation_maximization():
    votes = (
        np.random.default_rng(1)
        .choice([ABSTAIN, GOOD, JUNK], (60, 3), p=[0.2, 0.6, 0.2])
        .tolist()
    )
    posteriors = [(0, 0)] * len(votes)
    for _ in range(100):
        likelihoods = []
        for class_idx, prior in enumerate((0.002, 0.4)):
            weighted_votes = [
                (posterior[class_idx], row) for posterior, row in zip(posteriors, votes)
            ]
            class_likelihoods = [sum(weight for weight, _ in weighted_votes) + 1] * len(
                votes
            )
            for labeler_idx in range(3):
                junk_vote_weight = (
                    sum(
                        weight
                        for weight, row in weighted_votes
                        if row[labeler_idx] == JUNK
                    )
                    + 20 * prior
                )
                junk_vote_rate = junk_vote_weight / (
                    sum(
                        weight
                        for weight, row in weighted_votes
                        if row[labeler_idx] != ABSTAIN
                    )
                    + 20
                )
                class_likelihoods = [
                    likelihood
                    * (1, 1 - junk_vote_rate, junk_vote_rate)[row[labeler_idx]]
                    for likelihood, row in zip(class_likelihoods, votes)
                ]
            likelihoods.append(class_likelihoods)
        posteriors = [
            (good / (good + junk), junk / (good + junk))
            for good, junk in zip(*likelihoods)
        ]
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.posterior(np.array(votes)) == pytest.approx(
        [good for good, _ in posteriors]
    )


@pytest.mark.parametrize("chars_per_stretch", [16, 10_000])
def test_log_odds_are_linear_in_trigrams_regardless_of_chunk_size(
    spark, monkeypatch, chars_per_stretch
):
    monkeypatch.setattr(text_profiles, "_CHARS_PER_STRETCH", chars_per_stretch)
    texts = [generate_prose(1, 60), spoiled(0), "日本語。" * 20 + "Über-3", "x"]
    weights = np.zeros(2**FEATURE_BITS)
    weights[1::2] = np.random.default_rng(2).normal(size=len(weights) // 2)
    hashes = hash_ngrams(
        np.arange(len(text_profiles.TRIGRAMS), dtype=np.uint64), 1
    ).tolist()
    weight_by_trigram = {
        trigram: weights[trigram_hash >> 64 - FEATURE_BITS | 1]
        for trigram, trigram_hash in zip(text_profiles.TRIGRAMS, hashes)
    }
    model = QualityModel(
        LABELING_FUNCTIONS, None, 0.5, weights, np.zeros(len(LABELING_FUNCTIONS))
    )
    for text, row in zip(
        texts, collect_and_check(score_quality(make_documents_df(spark, texts), model))
    ):
        char_classes = "  " + "".join(map(text_profiles.class_of, text))
        log_odds = 0.5 + sum(
            weight_by_trigram[char_classes[i : i + 3]] for i in range(len(text))
        ) / (len(text) + 20)
        assert row["quality_score"] == pytest.approx(1 / (1 + np.exp(-log_odds)))
