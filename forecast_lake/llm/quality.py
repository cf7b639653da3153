"""Score document quality with weak supervision, without hand-labeled data.

Overlapping heuristic labeling functions (LFs) vote on every document. Expectation-maximization estimates each
LF's accuracy from their agreement (Dawid and Skene, 1979) and converts the votes into the probability that a
document is good. These soft labels train a logistic regression scorer on hashed word and character shapes, which
generalizes to documents on which the LFs abstain or that fall just under their thresholds.

A training sample cannot cover every kind of junk, so junk votes are also features of the scorer, penalized at
least as heavily as in the label model. All weights are non-positive, so no feature can offset evidence of junk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_lake.llm.batches import batch_udf, lengths_to_offsets
from forecast_lake.llm.expressions import text_or_empty
from forecast_lake.llm.text_profiles import (
    CharacterClassifier,
    TextProfile,
    Tally,
    iter_profiles,
)
from forecast_lake.workspace import scratch_tables

TRAINING_ROWS = 10_000
FEATURE_BITS = 14
# Distinct vote patterns are collected to the driver. This bounds their number regardless of corpus size.
MAX_LABELING_FUNCTIONS = 20

ABSTAIN, GOOD, JUNK = range(3)
_EM_STEPS = 100
_DESCENT_STEPS, _STEP_SIZE = 300, 4
# Pseudocounts added to each text's word and character totals, so that very short texts provide little evidence.
_NEUTRAL_UNITS = (3, 20)
# Priors on how often an LF votes junk on good and on junk documents, and their strength in documents.
_PRIOR_FLAGS_GOOD = 0.002
_PRIOR_FLAGS_JUNK = 0.4
_PRIOR_DOCUMENTS = 20


@dataclass(frozen=True)
class LabelingFunction:
    """A heuristic that votes junk if the fraction of units flagged by ``tally`` exceeds ``limit``, and good otherwise.

    Units are the words, characters or bytes that ``tally`` counts. It abstains on texts with fewer than ``min_units``.
    """

    name: str
    tally: Callable[[TextProfile], Tally]
    limit: float
    min_units: int


# Matches the shape of an ordinary word or number, with optional surrounding punctuation.
_PLAIN_WORD_PATTERN = r"""^["'(]?(A?a|A$|0)([-'.,][Aa0]+)*["').,:;!?]{0,2}$"""
LABELING_FUNCTIONS = (
    LabelingFunction(
        "symbols",
        lambda text: text.of_words(text.shaped(r"[#$%&*+<=>\\^_{|}~]")),
        0.2,
        5,
    ),
    LabelingFunction(
        "runs_of_marks", lambda text: text.of_words(text.shaped(r"([^.'])\1")), 0.2, 5
    ),
    LabelingFunction(
        "exclamations", lambda text: text.of_words(text.shaped(r"[!?]")), 0.3, 5
    ),
    LabelingFunction(
        "capitals",
        lambda text: text.of_words(text.shaped("A") & ~text.shaped("a")),
        0.4,
        5,
    ),
    LabelingFunction(
        "bare_marks", lambda text: text.of_words(~text.shaped(r"[Aa0]")), 0.2, 5
    ),
    LabelingFunction(
        "unlike_words",
        lambda text: text.of_words(~text.shaped(_PLAIN_WORD_PATTERN)),
        0.3,
        10,
    ),
    LabelingFunction("echoes", lambda text: text.of_words(text.echoes), 0.25, 5),
    LabelingFunction(
        "stuck_words",
        lambda text: text.of_words(text.echoes & text.ends_known_phrase),
        0.1,
        10,
    ),
    LabelingFunction(
        "repeated_phrases", lambda text: text.of_words(text.ends_known_phrase), 0.5, 10
    ),
    LabelingFunction("few_letters", lambda text: text.of_characters("[0.*]"), 0.6, 40),
    LabelingFunction("digits", lambda text: text.of_characters("0"), 0.45, 40),
    LabelingFunction(
        "jumbled", lambda text: text.of_characters("[vc]A|0[vcA]"), 0.15, 40
    ),
    LabelingFunction(
        "long_words", lambda text: text.of_characters("[^ u]", among="."), 0.96, 100
    ),
    LabelingFunction(
        "few_vowels", lambda text: text.of_characters("c", among="[vcau]"), 0.85, 60
    ),
    LabelingFunction(
        "consonant_runs",
        lambda text: text.of_characters("ccc", among="[vcau]{3}"),
        0.65,
        60,
    ),
    LabelingFunction("stuck_characters", TextProfile.stuck_characters, 0.4, 40),
    LabelingFunction("redundant", TextProfile.redundant_bytes, 0.9, 400),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a document is good, and each LF's rate of junk votes on good and on junk documents."""

    good_share: float
    flags_good: np.ndarray
    flags_junk: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model by expectation-maximization on distinct rows of ``votes`` and their document ``counts``."""
        flagged, voted = votes == JUNK, votes != ABSTAIN

        def estimate_flag_rate(weights: np.ndarray, prior: float) -> np.ndarray:
            return (weights @ flagged + prior * _PRIOR_DOCUMENTS) / (
                weights @ voted + _PRIOR_DOCUMENTS
            )

        n_good = n_junk = np.zeros(len(votes))
        for _ in range(_EM_STEPS):
            good_prior = (n_good.sum() + 1) / (n_good.sum() + n_junk.sum() + 2)
            model = cls(
                good_prior,
                estimate_flag_rate(n_good, _PRIOR_FLAGS_GOOD),
                estimate_flag_rate(n_junk, _PRIOR_FLAGS_JUNK),
            )
            n_good = counts * model.posterior(votes)
            n_junk = counts - n_good
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of votes."""
        return _sigmoid(self.log_odds(votes))

    def log_odds(self, votes: np.ndarray) -> np.ndarray:
        junk_vote_weights = np.log(self.flags_good / self.flags_junk)
        good_vote_weights = np.log((1 - self.flags_good) / (1 - self.flags_junk))
        prior = np.log(self.good_share / (1 - self.good_share))
        return (
            prior
            + (votes == JUNK) @ junk_vote_weights
            + (votes == GOOD) @ good_vote_weights
        )

    def accuracies(self) -> np.ndarray:
        """Return the estimated fraction of correct votes for each LF."""
        return (
            self.good_share * (1 - self.flags_good)
            + (1 - self.good_share) * self.flags_junk
        )


@dataclass(frozen=True)
class QualityModel:
    """The logistic regression scorer, with the LFs and the label model that produced its training labels.

    A text's log odds are the ``intercept``, plus the dot product of ``weights`` and its hashed feature frequencies,
    plus the penalty in ``alarms`` for each LF that votes junk.
    """

    labellers: Sequence[LabelingFunction]
    labels: LabelModel
    intercept: float
    weights: np.ndarray
    alarms: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    lfs: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    training_rows: int = TRAINING_ROWS,
) -> QualityModel:
    """Fit the label model to the votes on all documents, then train the scorer on a sample.

    Sampling is hash-based and selects at most ``training_rows`` documents, each with at most
    ``2 ** FEATURE_BITS`` features. If there are no votes, the scorer accepts every text that contains a word.
    """
    if len(lfs) > MAX_LABELING_FUNCTIONS:
        raise ValueError(f"there may be up to {MAX_LABELING_FUNCTIONS} labellers")
    pattern_counts = (
        docs.groupBy(_vote_pattern(lfs).alias("pattern"))
        .count()
        .toArrow()
        .sort_by("pattern")
    )
    counts = pattern_counts["count"].to_numpy()
    label_model = LabelModel.fit(_decode_votes(pattern_counts["pattern"], lfs), counts)

    uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / float(2**53)
    sampled = docs.select("text", uniform_hash.alias("draw")).filter(
        F.col("draw") < training_rows / max(int(counts.sum()), 1)
    )
    examples = sampled.select(
        "draw", _build_training_example(lfs).alias("example")
    ).select("draw", "example.*")
    with scratch_tables(docs.sparkSession) as materialize:
        sample = (
            materialize(examples, "examples")
            .orderBy("draw")
            .limit(training_rows)
            .toArrow()
        )
    sample = sample.filter(pa.array(sample["pattern"].to_numpy() != 0))
    return QualityModel(
        lfs,
        label_model,
        *_fit_scorer(sample, _decode_votes(sample["pattern"], lfs), label_model),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``quality_score`` from 0 to 1, and a ``keep`` flag for scores of at least ``threshold``.

    Identical texts get identical scores, texts that are null or have no words score 0, and empty input returns
    no rows. Texts are processed in full, in chunks of 262,144 characters; repetition is only detected
    within a chunk.
    """
    return docs.withColumn("quality_score", _score(model)).withColumn(
        "keep", F.col("quality_score") >= threshold
    )


def drop_junk(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that :func:`score_quality` would keep."""
    return docs.filter(_score(model) >= threshold)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class _BatchAnalysis:
    """The LF ``votes`` for a batch of texts and, optionally, their hashed features.

    The features form a sparse COO matrix, with indices in ``rows`` and ``buckets`` and frequencies in ``shares``.
    """

    def __init__(
        self,
        texts: pa.Array,
        classifier: CharacterClassifier,
        lfs: Sequence[LabelingFunction],
        with_features: bool,
    ):
        lf_counts = np.zeros((len(texts), 2, len(lfs)))
        self.sizes = np.zeros((len(texts), 2))
        cells = [np.empty(0, np.int64)]
        counts = [np.empty(0, np.int64)]
        for text_indices, profile in iter_profiles(texts, classifier):
            np.add.at(
                lf_counts, text_indices, np.array([lf.tally(profile) for lf in lfs]).T
            )
            if with_features:
                np.add.at(self.sizes, text_indices, profile.sizes())
                rows, buckets, feature_counts = profile.hashed_counts(FEATURE_BITS)
                cells.append(text_indices[rows] << FEATURE_BITS | buckets)
                counts.append(feature_counts)
        n_flagged = lf_counts[:, 0]
        n_units = lf_counts[:, 1]
        raw_votes = np.where(
            n_flagged / np.maximum(n_units, 1) > [lf.limit for lf in lfs], JUNK, GOOD
        )
        self.votes = np.where(
            n_units < [lf.min_units for lf in lfs], ABSTAIN, raw_votes
        )

        cells, cell_indices = np.unique(np.concatenate(cells), return_inverse=True)
        self.rows = cells >> FEATURE_BITS
        self.buckets = cells & (1 << FEATURE_BITS) - 1
        totals = (self.sizes + _NEUTRAL_UNITS)[self.rows, self.buckets % 2]
        self.shares = np.bincount(cell_indices, np.concatenate(counts)) / totals

    def patterns(self) -> pa.Array:
        """Encode each text's votes as a base-3 integer with one digit per LF."""
        return pa.array(self.votes @ 3 ** np.arange(self.votes.shape[1]))


def _read(
    lfs: Sequence[LabelingFunction],
    build_output: Callable[[_BatchAnalysis], pa.Array],
    return_type: str,
    features: bool,
) -> Column:
    def analyze_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = CharacterClassifier()
        for texts in batches:
            yield build_output(_BatchAnalysis(texts, classifier, lfs, features))

    return batch_udf(analyze_batches, return_type)(text_or_empty())


def _vote_pattern(lfs: Sequence[LabelingFunction]) -> Column:
    return _read(lfs, _BatchAnalysis.patterns, "bigint", features=False)


def _decode_votes(
    patterns: pa.ChunkedArray, lfs: Sequence[LabelingFunction]
) -> np.ndarray:
    return patterns.to_numpy()[:, None] // 3 ** np.arange(len(lfs)) % 3


def _build_training_example(lfs: Sequence[LabelingFunction]) -> Column:
    def build_examples(analysis: _BatchAnalysis) -> pa.Array:
        offsets = pa.array(
            lengths_to_offsets(
                np.bincount(analysis.rows, minlength=len(analysis.votes))
            ),
            pa.int32(),
        )
        features = analysis.buckets.astype(np.int16), analysis.shares.astype(np.float32)
        fields = [
            analysis.patterns(),
            *(pa.ListArray.from_arrays(offsets, values) for values in features),
        ]
        return pa.StructArray.from_arrays(fields, ["pattern", "buckets", "shares"])

    return _read(
        lfs,
        build_examples,
        "pattern bigint, buckets array<smallint>, shares array<float>",
        features=True,
    )


def _fit_scorer(
    sample: pa.Table, votes: np.ndarray, label_model: LabelModel
) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit a logistic regression to the soft labels using projected gradient descent with momentum.

    Each example is also trained on without its junk-vote features, or the hashed features would have nothing left
    to learn. The intercept is capped at the label model's log odds for a text on which every LF votes good.
    """
    buckets, frequencies = (
        sample[name].combine_chunks() for name in ("buckets", "shares")
    )
    rows = buckets.value_parent_indices().to_numpy()
    targets = label_model.posterior(votes)
    flagged = votes == JUNK
    buckets = buckets.flatten().to_numpy().astype(np.intp)
    frequencies = frequencies.flatten().to_numpy()

    (all_good_log_odds,) = label_model.log_odds(np.full((1, votes.shape[1]), GOOD))
    single_vote_penalties = (
        label_model.log_odds(np.where(np.eye(votes.shape[1]), JUNK, GOOD))
        - all_good_log_odds
    )
    upper_bounds = np.concatenate(
        [
            [all_good_log_odds],
            np.zeros(1 << FEATURE_BITS),
            np.minimum(single_vote_penalties, 0),
        ]
    )
    parameters = upper_bounds.copy()
    momentum = np.zeros(len(upper_bounds))
    intercept, weights, penalties = np.split(parameters, [1, 1 + (1 << FEATURE_BITS)])
    for _ in range(_DESCENT_STEPS if len(targets) else 0):
        base_log_odds = intercept + np.bincount(
            rows, weights[buckets] * frequencies, len(targets)
        )
        errors_with_votes = _sigmoid(base_log_odds + flagged @ penalties) - targets
        errors = errors_with_votes + _sigmoid(base_log_odds) - targets
        weight_gradient = np.bincount(buckets, errors[rows] * frequencies, len(weights))
        gradient = np.concatenate(
            [[errors.sum()], weight_gradient, errors_with_votes @ flagged]
        ) / len(targets)
        momentum = 0.95 * momentum + gradient
        np.minimum(parameters - _STEP_SIZE * momentum, upper_bounds, out=parameters)
    return float(intercept[0]), weights, penalties


def _score(model: QualityModel) -> Column:
    def score_batch(analysis: _BatchAnalysis) -> pa.Array:
        feature_scores = np.bincount(
            analysis.rows,
            model.weights[analysis.buckets] * analysis.shares,
            len(analysis.votes),
        )
        log_odds = (
            model.intercept + feature_scores + (analysis.votes == JUNK) @ model.alarms
        )
        return pa.array(np.where(analysis.sizes[:, 0] > 0, _sigmoid(log_odds), 0.0))

    return _read(model.labellers, score_batch, "double", features=True)
