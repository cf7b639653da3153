"""Extract collocations using a weighted de Bruijn graph of the corpus.

Only the highest-order n-grams are counted directly. Each is an edge from its prefix node to its suffix node,
weighted by its count. A node's count is its total outgoing edge weight plus the number of text segments that
end at it, and the nodes are in turn the edges of the next lower-order graph. This gives exact counts for all
shorter n-grams. Counts are additive, so each task builds local graphs from its own texts, and these are
summed in a single shuffle in which frequent nodes don't cause partition skew.

A unary node, whose occurrences all share one incoming edge and one outgoing edge, is redundant. Paths through
unary nodes are compacted into a single edge labeled with the full passage, and phrases are read from the result.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_lake.llm import expressions
from forecast_lake.llm.batches import (
    each_text,
    hash_words,
    rebatch_by_size,
    limit_arrow_batch_size,
    lengths_to_offsets,
)
from forecast_lake.llm.expressions import let, split_into_chunks, text_or_empty
from forecast_lake.operators.joins import lookup_join, skew_join
from forecast_lake.operators.rows import get_top_n_per_key, union_by_name
from forecast_lake.operators.sizes import shuffle_partitions, source_bytes
from forecast_lake.workspace import Materializer, materialize, scratch_tables

UNDETERMINED_LANGUAGE = "und"
SCORE_SCALE = 1_000_000

# Characters that end a text segment. Phrases never span segments.
_PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"
_LETTER = f"[^ \t{_PHRASE_DELIMITERS}]"
_GAP = f"[ \t{_PHRASE_DELIMITERS}]"
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t{_PHRASE_DELIMITERS}".encode(),
    f"{string.ascii_lowercase} ".encode() + b"\n" * len(_PHRASE_DELIMITERS),
)
_PHRASE_KEY = ["lang", "phrase"]

_BYTES_PER_GRAPH = 3 * 1024 * 1024
# Input file bytes per hash bin. Scaling the bin count with input size bounds the distinct phrases per bin.
_BYTES_PER_BIN = 1024 * 1024
_KEYS_BETWEEN_MERGES = 1_000_000
_SPLITS_PER_TASK = 256


@dataclass(frozen=True)
class PhraseGraph:
    """A compacted graph of the frequent phrases of up to ``longest`` words, per ``lang``.

    Both DataFrames have ``phrase`` and ``count`` columns. ``paths`` holds the text of each maximal unary path
    (``longest`` words or more). ``nodes`` holds the shorter phrases that are not internal to a path, including
    the empty phrase, whose count is the total word count.
    """

    longest: int
    paths: DataFrame
    nodes: DataFrame

    def edges(self) -> DataFrame:
        """Expand the paths into phrases of ``longest`` words."""
        return self.paths.select(
            "lang", F.explode(_phrase_ngrams(self.longest)).alias("phrase"), "count"
        )

    def inner_nodes(self) -> DataFrame:
        """Return the nodes removed by compaction. Each has the same count as its path."""
        inner_ngrams = let(
            _phrase_ngrams(self.longest - 1),
            lambda nodes: F.slice(nodes, 2, F.size(nodes) - 2),
        )
        return self.paths.select(
            "lang", F.explode(inner_ngrams).alias("phrase"), "count"
        )


def build_phrase_graph(
    docs: DataFrame, longest: int = 3, min_count: int = 10
) -> PhraseGraph:
    """Count phrases across all texts and build a compacted graph of those with at least ``min_count`` occurrences.

    ASCII letters are lowercased. Texts are split into segments on ``.,;:!?`` and line breaks, then into words on
    spaces and tabs. Occurrences may overlap. A null ``lang`` becomes ``und`` and null text has no words. Texts are
    never truncated, and duplicate rows are counted each time. Only ``lang`` and ``text`` are read.
    """
    if longest < 2 or min_count < 1:
        raise ValueError(
            "a phrase has at least two words, and min_count must be positive"
        )
    limit_arrow_batch_size(docs.sparkSession)
    lang = F.url_encode(F.coalesce("lang", F.lit(UNDETERMINED_LANGUAGE))).alias("lang")
    chunks = docs.select(
        lang,
        F.explode(
            split_into_chunks(text_or_empty(), _LETTER, _GAP, overlap=longest - 1)
        ).alias("part"),
    )
    num_bins = min(
        max(source_bytes(docs) // _BYTES_PER_BIN, 4 * shuffle_partitions(docs)),
        2**31 - 1,
    )
    build_graphs = partial(
        _build_local_graphs,
        longest=longest,
        own_words=expressions.WORDS_PER_STRETCH,
        bins=num_bins,
    )
    with scratch_tables(docs.sparkSession) as materialize_temp:
        binned_counts = chunks.mapInArrow(
            build_graphs, "bin int, keys string, counts array<int>"
        )
        counts = materialize_temp(
            _aggregate_frequent_phrases(binned_counts, min_count), "counts"
        )
        edges = counts.filter(_first_words(longest - 1) != F.col("phrase"))
        nodes = counts.filter(_first_words(longest - 1) == F.col("phrase"))
        unary_nodes = materialize_temp(
            _find_unary_nodes(edges, nodes, longest), "joints"
        )
        paths = materialize(
            _compact_paths(edges, unary_nodes, materialize_temp), "phrase-paths"
        )
        return PhraseGraph(
            longest,
            paths,
            materialize(
                nodes.join(unary_nodes, _PHRASE_KEY, "left_anti"), "phrase-nodes"
            ),
        )


def score_phrases(graph: PhraseGraph, subsumed_percent: int = 50) -> DataFrame:
    """Return each multi-word phrase with its ``lang``, count ``a``, ``score`` and supporting counts.

    Each split of a phrase into left and right parts, with counts ``l`` and ``r``, scores ``a * a / (l * r)`` in
    millionths, rounded down. The minimum score is used, with ties going to the earliest split. ``n`` is the total
    word count for the language. The arithmetic is exact for counts below 10 ** 16.

    A phrase is dropped if a longer phrase containing it has at least ``subsumed_percent`` percent of its count.
    This always applies to the inner nodes of a path.
    """
    if not 0 <= subsumed_percent <= 100:
        raise ValueError("subsumed_percent must be from 0 to 100")
    with scratch_tables(graph.paths.sparkSession) as materialize_temp:
        candidates = materialize_temp(
            graph.edges().union(graph.nodes.filter(F.col("phrase").contains(" "))),
            "candidates",
        )
        retained_phrases = _drop_subsumed_phrases(
            candidates, graph.longest, subsumed_percent
        )
        words = F.split("phrase", " ")
        split_pos = F.col("cut")
        part_exprs = (
            F.array_join(F.slice(words, *span), " ")
            for span in ((1, split_pos), (split_pos + 1, graph.longest))
        )
        splits = retained_phrases.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.size(words) - 1))
        )
        split_parts = materialize_temp(
            splits.select(
                "*", F.posexplode(F.array(*part_exprs)).alias("side", "part")
            ),
            "sides",
        )
        part_counts = graph.nodes.union(graph.inner_nodes()).toDF(
            "lang", "part", "count"
        )
        parts_with_counts = skew_join(
            split_parts, part_counts, ["lang", "part"], "phrase"
        ).repartition(*_PHRASE_KEY)
        split_counts = parts_with_counts.groupBy(*_PHRASE_KEY, "a", "cut").agg(
            F.min_by("count", "side").alias("l"), F.max_by("count", "side").alias("r")
        )
        score = F.expr(
            f"CAST(a AS DECIMAL(38)) * a * {SCORE_SCALE} DIV (CAST(l AS DECIMAL(38)) * r)"
        ).alias("score")
        min_scores = split_counts.groupBy(*_PHRASE_KEY, "a").agg(
            F.min(F.struct(score, "cut", "l", "r")).alias("weakest")
        )
        word_totals = materialize_temp(
            graph.nodes.filter("phrase = ''").selectExpr("lang", "count AS n"), "totals"
        )
        scored = lookup_join(min_scores, word_totals, ["lang"], "phrase")
        return materialize(
            scored.select(
                *_PHRASE_KEY, "a", "weakest.l", "weakest.r", "n", "weakest.score"
            ),
            "phrases",
        )


def get_top_phrases(scored: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` phrases per language with their ``rank``, ordered by score, then count, then byte order."""
    # Spark only pushes small rank limits below the shuffle, so salt each language and rank in stages to limit skew.
    top_phrases = scored
    num_buckets = shuffle_partitions(scored)
    while True:
        salted = top_phrases.withColumn(
            "share", F.pmod(F.xxhash64("phrase"), F.lit(num_buckets))
        )
        top_phrases = get_top_n_per_key(
            salted, ["lang", "share"], [F.desc("score"), F.desc("a"), "phrase"], top_n
        )
        if num_buckets == 1:
            return top_phrases.selectExpr(
                "lang", "bigint(position) AS rank", *scored.drop("lang").columns
            )
        num_buckets = math.ceil(num_buckets / _SPLITS_PER_TASK)


def _first_words(n: int) -> Column:
    return F.substring_index("phrase", " ", n)


def _last_words(n: int) -> Column:
    return F.substring_index("phrase", " ", -n)


def _phrase_ngrams(n: int) -> Column:
    """Return the word n-grams of the ``phrase`` column."""

    def build_ngrams(words: Column) -> Column:
        starts = expressions.index_range(F.size(words) - n + 1)
        return F.transform(
            starts,
            lambda start: F.concat_ws(" ", *(words[start + i] for i in range(n))),
        )

    return let(F.split("phrase", " "), build_ngrams)


def _build_local_graphs(
    batches: Iterable[pa.RecordBatch], longest: int, own_words: int, bins: int
) -> Iterator[pa.RecordBatch]:
    """Build a local graph for every few megabytes of text, emitting one row of ``keys`` and ``counts`` per ``bin``.

    Most phrases occur only once, so one row per phrase would make the shuffle several times larger than the corpus.
    """
    for batch in rebatch_by_size(batches, _BYTES_PER_GRAPH):
        for keys, hashes, counts in _count_phrases(batch, longest, own_words):
            bin_ids = (hashes % np.uint64(bins)).astype(np.min_scalar_type(bins))
            order = np.argsort(bin_ids, kind="stable")
            unique_bins, bin_sizes = np.unique(bin_ids, return_counts=True)
            offsets = pa.array(lengths_to_offsets(bin_sizes), pa.int32())
            keys, counts = (
                pa.ListArray.from_arrays(offsets, values.take(order))
                for values in (keys, counts)
            )
            yield pa.record_batch(
                {
                    "bin": unique_bins.astype(np.int32),
                    "keys": pc.binary_join(keys, "\n"),
                    "counts": counts,
                }
            )


def _count_phrases(
    batch: pa.RecordBatch, longest: int, own_words: int
) -> Iterator[tuple]:
    """Yield phrase keys, hashes and counts for each length from ``longest`` down to 0. Keys start with the language."""
    words, segment_ids, chunk_ids = _tokenize_parts(batch["part"])
    langs = batch["lang"].dictionary_encode()
    word_hashes = _hash_word_array(words.dictionary)
    starts = np.flatnonzero(
        np.arange(len(words)) - lengths_to_offsets(np.bincount(chunk_ids))[chunk_ids]
        < own_words
    )
    segment_ids = np.concatenate([segment_ids, np.full(longest, -1)])

    # Extend each phrase one word at a time until it has ``longest`` words or its segment ends.
    keys = langs.dictionary
    hashes = _hash_word_array(langs.dictionary)
    phrase_ids = langs.indices.to_numpy()[chunk_ids[starts]]
    levels, radix = [], np.int64(len(word_hashes) + 1)
    for length in range(longest):
        can_extend = segment_ids[starts + length] == segment_ids[starts]
        terminal_counts = np.bincount(phrase_ids[~can_extend], minlength=len(keys))
        starts = starts[can_extend]
        transitions = (
            phrase_ids[can_extend] * radix + words.indices.to_numpy()[starts + length]
        )
        transitions, phrase_ids = np.unique(transitions, return_inverse=True)
        prefix_ids, word_ids = np.divmod(transitions, radix)
        levels.append((keys, hashes, terminal_counts, prefix_ids))
        keys = pc.binary_join_element_wise(
            keys.take(prefix_ids), words.dictionary.take(word_ids), " "
        )
        hashes = hashes[prefix_ids] * np.uint64(31) ^ word_hashes[word_ids]

    counts = np.bincount(phrase_ids).astype(np.int32)
    yield keys, hashes, counts
    for keys, hashes, terminal_counts, prefix_ids in reversed(levels):
        counts = (np.bincount(prefix_ids, counts, len(keys)) + terminal_counts).astype(
            np.int32
        )
        yield keys, hashes, counts


def _tokenize_parts(
    chunks: pa.Array,
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return the dictionary-encoded words in order, with the segment index and chunk index of each."""
    normalized = pa.array(
        [chunk.encode().translate(_NORMALIZATION_TABLE) for chunk in each_text(chunks)],
        pa.string(),
    )
    segments = pc.split_pattern(normalized, "\n")
    tokens = pc.split_pattern(segments.flatten(), " ")
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    segment_ids = tokens.value_parent_indices().filter(is_word).to_numpy()
    return (
        words.dictionary_encode(),
        segment_ids,
        segments.value_parent_indices().to_numpy()[segment_ids],
    )


def _hash_word_array(words: pa.Array) -> np.ndarray:
    return hash_words(words.cast(pa.binary()).to_numpy(zero_copy_only=False))


def _aggregate_frequent_phrases(binned_counts: DataFrame, min_count: int) -> DataFrame:
    """Sum the partial counts in each bin, keeping the empty phrase and phrases that reach ``min_count``."""

    def sum_by_key(tables: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(tables)
            .group_by("key", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return totals.rename_columns({"count_sum": "count"})

    def aggregate_bin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_unmerged = [], 0
        for batch in batches:
            keys = pc.split_pattern(batch["keys"], "\n").flatten()
            counts = batch["counts"].flatten()
            buffer.append(pa.table({"key": keys, "count": counts.cast(pa.int64())}))
            if (num_unmerged := num_unmerged + len(keys)) > _KEYS_BETWEEN_MERGES:
                buffer, num_unmerged = [sum_by_key(buffer)], 0
        totals = sum_by_key(buffer)
        is_empty = pc.invert(pc.match_substring(totals["key"], " "))
        yield from totals.filter(
            pc.or_(pc.greater_equal(totals["count"], min_count), is_empty)
        ).to_batches()

    # Bins are equally sized, so round-robin assignment balances tasks better than hash partitioning.
    repartitioned = binned_counts.repartitionById(
        shuffle_partitions(binned_counts), "bin"
    )
    counts = repartitioned.groupBy("bin").applyInArrow(
        aggregate_bin, "key string, count bigint"
    )
    lang, phrase = (F.get(F.split("key", " ", 2), i) for i in range(2))
    return counts.select(
        F.url_decode(lang).alias("lang"),
        F.coalesce(phrase, F.lit("")).alias("phrase"),
        "count",
    )


def _find_unary_nodes(edges: DataFrame, nodes: DataFrame, longest: int) -> DataFrame:
    """Find nodes whose count equals that of one incoming edge (``enters``) and one outgoing edge (``leaves``)."""

    def key_edges_by_node(node: Column, direction: str) -> DataFrame:
        return edges.select(
            "lang", node.alias("phrase"), "count", F.col("phrase").alias(direction)
        )

    endpoints = {
        "enters": _last_words(longest - 1),
        "leaves": _first_words(longest - 1),
    }
    combined = union_by_name(
        [
            nodes.withColumn("is_all", F.lit(True)),
            *map(key_edges_by_node, endpoints.values(), endpoints),
        ]
    )
    node_edges = combined.groupBy(*_PHRASE_KEY, "count").agg(
        *(F.max(name).alias(name) for name in ("is_all", *endpoints))
    )
    return node_edges.dropna().select(*_PHRASE_KEY, *endpoints)


def _compact_paths(
    edges: DataFrame, unary_nodes: DataFrame, materialize_temp: Materializer
) -> DataFrame:
    """Merge edges connected by ``unary_nodes`` into maximal paths and build the text of each path.

    Pointer doubling resolves each edge to the ``head`` of its path. Cycles are impossible because flow must
    enter a path somewhere. Every occurrence traverses the entire path, so no path is longer than a document.
    """
    pointers = unary_nodes.selectExpr(
        "lang", "leaves AS phrase", "enters AS head", "1L AS steps", "true AS moved"
    )
    while not pointers.filter("moved").isEmpty():
        next_hops = pointers.selectExpr(
            "lang", "phrase AS head", "head AS further", "steps AS more"
        )
        doubled = (
            pointers.filter("moved")
            .join(next_hops, ["lang", "head"], "left")
            .selectExpr(
                *_PHRASE_KEY,
                "coalesce(further, head) AS head",
                "steps + coalesce(more, 0) AS steps",
                "more <=> steps AS moved",
            )
        )
        pointers = materialize_temp(
            doubled.union(pointers.filter("NOT moved")), "pointers"
        )
    edges_with_heads = edges.join(pointers, _PHRASE_KEY, "left")
    appended_word = F.when(
        F.col("steps") > 0, F.struct("steps", _last_words(1).alias("word"))
    )
    by_path = edges_with_heads.groupBy(
        "lang", F.coalesce("head", "phrase").alias("head"), "count"
    )
    paths = by_path.agg(F.sort_array(F.collect_list(appended_word)).alias("added"))
    return paths.select(
        "lang", F.concat_ws(" ", "head", "added.word").alias("phrase"), "count"
    )


def _drop_subsumed_phrases(
    candidates: DataFrame, longest: int, percent: int
) -> DataFrame:
    """Drop candidates contained in a longer one with at least ``percent`` of their count. Alias ``count`` as ``a``."""
    parent_phrases = candidates.withColumnRenamed("count", "around")
    subphrases = (
        parent_phrases.filter(_first_words(length) != F.col("phrase")).withColumn(
            "phrase", F.explode(_phrase_ngrams(length))
        )
        for length in range(2, longest)
    )
    candidate_counts = candidates.selectExpr(
        *_PHRASE_KEY, "count AS a", "bigint(NULL) AS around"
    )
    counts = (
        union_by_name([candidate_counts, *subphrases])
        .groupBy(*_PHRASE_KEY)
        .agg(F.max("a").alias("a"), F.max("around").alias("around"))
    )
    return counts.filter(
        f"a IS NOT NULL AND (around IS NULL OR 100 * around < {percent} * a)"
    ).drop("around")
