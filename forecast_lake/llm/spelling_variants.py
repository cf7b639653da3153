"""Group a vocabulary's rare spelling variants under frequent words at edit distance 1.

Neighbours are found by scanning a sorted word list. Each letter of a candidate adds a row to the edit distance
matrix, in which only the three cells around the diagonal can stay below 2. Adjacent words reuse the rows of
their longest common prefix (LCP), and once a prefix reaches distance 2, all words with that prefix are pruned.

Blocking keeps the vocabulary distributed. A single edit leaves one half of a word unchanged, so words of similar
length that share a half form a block, and an oversized block is split recursively on the halves
of the remaining half. Any two neighbours share at least one block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_lake.llm.batches import (
    rows_to_batches,
    iter_key_groups,
    limit_arrow_batch_size,
)
from forecast_lake.llm.expressions import lower_ascii, split_into_chunks, text_or_empty
from forecast_lake.operators.joins import skew_join
from forecast_lake.operators.rows import with_pushdown_barrier, union_by_name
from forecast_lake.operators.sizes import shuffle_partitions
from forecast_lake.workspace import Materializer, materialize, scratch_tables

# ASCII and Latin-1 Supplement letters.
LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 7
WORDS_PER_BLOCK = 512

# A row of the edit distance matrix: distances to the query prefixes that are one shorter, equal and one longer.
DistanceRow = tuple[int, int, int]
_DISTANCE_CAP = 2
_FIRST_ROW: DistanceRow = (_DISTANCE_CAP, 0, 1)
_PAIR_SCHEMA = pa.schema(
    {"word": pa.string(), "n": pa.int64(), "near": pa.string(), "near_n": pa.int64()}
)


def extract_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, with A to Z lowercased.

    Null or empty texts yield no rows, duplicate rows are not deduplicated, and texts may be of any length.
    """
    chunks = docs.select(
        "doc_id",
        F.explode(
            split_into_chunks(text_or_empty(), f"[{LETTERS}]", f"[^{LETTERS}]")
        ).alias("part"),
    )
    words = F.regexp_extract_all(
        lower_ascii(F.col("part")), F.lit(f"[{LETTERS}]{{{min_length},}}+"), 0
    )
    return chunks.select("doc_id", F.explode(words).alias("word"))


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = 2
) -> DataFrame:
    """Build the vocabulary: each ``word`` of at least ``min_length`` code points with its count ``n >= min_count``."""
    words = occurrences.select(with_pushdown_barrier("word")).filter(
        F.length("word") >= min_length
    )
    return (
        words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def find_similar_words(
    vocabulary: DataFrame, words_per_list: int = WORDS_PER_BLOCK
) -> DataFrame:
    """Pair each ``word`` and its count ``n`` with every neighbour ``near`` and its count ``near_n``.

    Words are neighbours if they differ by exactly one inserted, deleted or substituted code point. The
    vocabulary is handled as in :func:`group_variants`.
    """
    with scratch_tables(vocabulary.sparkSession) as materialize_temp:
        return materialize(
            _find_similar_words(
                materialize_temp(_merge_word_counts(vocabulary), "vocabulary"),
                words_per_list,
                materialize_temp,
            ),
            "near-words",
        )


def group_variants(
    vocabulary: DataFrame, ratio: int = 10, words_per_list: int = WORDS_PER_BLOCK
) -> DataFrame:
    """Return each ``word`` with its preferred ``form``, ``root``, count ``n``, neighbour count ``n_near`` and ``form_n``.

    The form is the most frequent neighbour, with ties broken by ascending code-point order, provided it is at least
    ``ratio`` times as frequent as the word; otherwise it is null. The root is found by following forms
    transitively; a word without a form is its own root.

    Only ``word`` and ``n`` are read. Counts of duplicate words are summed, null words and words without a
    positive count are dropped, and an empty vocabulary yields no rows.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    with scratch_tables(vocabulary.sparkSession) as materialize_temp:
        words = materialize_temp(_merge_word_counts(vocabulary), "vocabulary")
        best_neighbour = F.min(
            F.struct((-F.col("near_n")).alias("minus_n"), "near")
        ).alias("best")
        neighbour_stats = (
            _find_similar_words(words, words_per_list, materialize_temp)
            .groupBy("word")
            .agg(F.count("*").alias("n_near"), best_neighbour)
        )
        meets_ratio = f"-best.minus_n DIV {ratio} >= n"
        forms = words.join(neighbour_stats, "word", "left").selectExpr(
            "word",
            f"IF({meets_ratio}, best.near, NULL) AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            f"IF({meets_ratio}, -best.minus_n, NULL) AS form_n",
        )
        forms = materialize_temp(forms, "forms")
        forms_with_roots = forms.join(
            _resolve_transitive_roots(forms, materialize_temp), "word", "left"
        )
        variants = forms_with_roots.selectExpr(
            "word",
            "form",
            "coalesce(root, form, word) AS root",
            "n",
            "n_near",
            "form_n",
        )
        return materialize(variants, "spelling-variants")


def _merge_word_counts(vocabulary: DataFrame) -> DataFrame:
    return (
        vocabulary.dropna(subset="word")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .filter("n > 0")
    )


def _resolve_transitive_roots(
    forms: DataFrame, materialize_temp: Materializer
) -> DataFrame:
    """Resolve the ``root`` of each word whose form has a form of its own.

    Counts grow geometrically along a chain, so few iterations are needed. The join key is a word's direct form,
    and the alphabet size bounds how many words can share one, which limits skew.
    """
    edges = forms.select("word", "form").dropna()
    ancestors, levels = edges, []
    while not levels or not ancestors.isEmpty():
        ancestors = materialize_temp(
            edges.join(ancestors.toDF("form", "root"), "form").select("word", "root"),
            "ancestors",
        )
        levels.append(ancestors.withColumn("steps", F.lit(len(levels))))
    return (
        union_by_name(levels)
        .groupBy("word")
        .agg(F.max_by("root", "steps").alias("root"))
    )


def _find_similar_words(
    words: DataFrame, words_per_list: int, materialize_temp: Materializer
) -> DataFrame:
    limit_arrow_batch_size(words.sparkSession)
    entries = _build_candidate_blocks(words, words_per_list, materialize_temp).select(
        "list", "word", "n", "searches"
    )
    sorted_entries = entries.repartition(
        shuffle_partitions(words), "list"
    ).sortWithinPartitions("list", "word")
    pairs = sorted_entries.mapInArrow(
        _scan_blocks, "word string, n bigint, near string, near_n bigint"
    )
    reversed_pair = "struct(near AS word, near_n AS n, word AS near, n AS near_n)"
    symmetric_pairs = pairs.selectExpr(
        f"inline(array(struct(word, n, near, near_n), {reversed_pair}))"
    )
    return symmetric_pairs.repartition("word").distinct()


def _build_candidate_blocks(
    words: DataFrame, words_per_list: int, materialize_temp: Materializer
) -> DataFrame:
    """Assign words to candidate blocks, each holding words of one length and words one letter longer.

    Words in a block are identical outside a window, which starts at position ``at`` and spans ``width`` letters of
    the shorter words, which act as queries. A block can remain oversized only with a one-letter window, in which
    case the alphabet size bounds it.
    """
    entries = words.selectExpr(
        "word", "n", "1 AS at", "explode(array(true, false)) AS searches"
    )
    entries = entries.withColumn(
        "width", F.expr("length(word) - int(NOT searches)")
    ).filter("width >= 0")
    entries = entries.withColumn("list", F.xxhash64("width"))
    final_blocks = []
    while True:
        entries = _split_windows(entries)
        oversized_blocks = materialize_temp(
            entries.filter("width > 1")
            .groupBy("list")
            .count()
            .filter(F.col("count") > words_per_list),
            "long",
        )
        if oversized_blocks.isEmpty():
            return union_by_name([*final_blocks, entries])
        entries = materialize_temp(
            skew_join(
                entries,
                oversized_blocks,
                ["list"],
                "word",
                "left",
                counts=oversized_blocks,
            ),
            "entries",
        )
        final_blocks.append(entries.filter("count IS NULL").drop("count"))
        entries = entries.filter("count IS NOT NULL")


def _split_windows(entries: DataFrame) -> DataFrame:
    """Emit each entry twice, keyed by each half of its window in turn, with the other half as the new window."""
    head_width = "(width DIV 2)"
    tail_width = "(width - width DIV 2)"
    head = f"substring(word, at, {head_width})"
    tail = f"substring(word, at + {head_width} + int(NOT searches), {tail_width})"
    keyed_by_head = f"struct(xxhash64(list, 'head', {head}) AS list, int(at + {head_width}) AS at, int({tail_width}) AS width)"
    keyed_by_tail = f"struct(xxhash64(list, 'tail', {tail}) AS list, at, int({head_width}) AS width)"
    return entries.selectExpr(
        "word", "n", "searches", f"inline(array({keyed_by_head}, {keyed_by_tail}))"
    )


def _next_row(row: DistanceRow, matches: tuple[bool, bool, bool]) -> DistanceRow:
    """Compute the next matrix row, given whether the new letter matches the query's letter at each cell."""
    shorter = min(row[0] + (not matches[0]), row[1] + 1, _DISTANCE_CAP)
    same_length = min(row[1] + (not matches[1]), row[2] + 1, shorter + 1, _DISTANCE_CAP)
    return (
        shorter,
        same_length,
        min(row[2] + (not matches[2]), same_length + 1, _DISTANCE_CAP),
    )


# Only 27 rows are possible, so transitions are precomputed, indexed by state and a bitmask of the three matches.
_AUTOMATON_STATES = list(product(range(_DISTANCE_CAP + 1), repeat=3))
_AUTOMATON_TRANSITIONS = [
    [
        _AUTOMATON_STATES.index(_next_row(row, matches))
        for matches in product((False, True), repeat=3)
    ]
    for row in _AUTOMATON_STATES
]
_START = _AUTOMATON_STATES.index(_FIRST_ROW)
_HOPELESS = _AUTOMATON_STATES.index((_DISTANCE_CAP,) * 3)


class SortedWordBlock:
    """Sorted distinct words with an LCP array and skip pointers, so a scan can reuse states and prune ranges."""

    def __init__(self, words: list[str]):
        self.words = words
        self._lcp = [0, *(len(commonprefix(pair)) for pair in zip(words, words[1:])), 0]
        # For each word, the index of the next word with a smaller LCP. All words in between share its LCP.
        self._range_end = [len(words)] * len(words)
        stack = []
        for index, lcp in enumerate(self._lcp):
            while stack and self._lcp[stack[-1]] > lcp:
                self._range_end[stack.pop()] = index
            stack.append(index)

    def near(self, word: str) -> Iterator[int]:
        """Yield the indices of the words at edit distance exactly 1 from ``word``."""
        words = self.words
        lcp = self._lcp
        range_end = self._range_end
        letters = [None, *word, None, None, None]
        states, index = [_START] * (len(word) + 3), 0
        while index < len(words):
            candidate, depth = words[index], lcp[index]
            state = states[depth]
            for letter in candidate[depth:]:
                match_bits = (letter == letters[depth]) * 4 + (
                    letter == letters[depth + 1]
                ) * 2
                state = _AUTOMATON_TRANSITIONS[state][
                    match_bits + (letter == letters[depth + 2])
                ]
                depth += 1
                if state == _HOPELESS:
                    index += 1
                    while lcp[index] >= depth:
                        index = range_end[index]
                    break
                states[depth] = state
            else:
                if (
                    abs(len(word) - depth) <= 1
                    and _AUTOMATON_STATES[state][len(word) - depth + 1] == 1
                ):
                    yield index
                index += 1


def _scan_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find each block's neighbour pairs, with the shorter word first, or in sort order if the lengths are equal."""

    def iter_pairs() -> Iterator[tuple]:
        for entries in iter_key_groups(batches, "list"):
            if len(entries) > 1:
                words, counts, is_query = (
                    entries[name].to_pylist() for name in ("word", "n", "searches")
                )
                block = SortedWordBlock(words)
                for query_index in filter(is_query.__getitem__, range(len(words))):
                    for match_index in block.near(words[query_index]):
                        if match_index > query_index or not is_query[match_index]:
                            yield words[query_index], counts[query_index], words[
                                match_index
                            ], counts[match_index]

    return rows_to_batches(iter_pairs(), _PAIR_SCHEMA)
