"""An exact Jaccard self-join of word shingle sets, using vertical partitioning.

Based on Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics" (ICDE 2017):

1. Group documents with identical sets into equivalence classes, so exact duplicates add no further cost.
2. Prune classes with too many unique shingles to match any other class.
3. Sort the remaining shingles globally by ascending frequency and range-partition them into fragments.
   The part of a set that falls in one fragment is a segment.
4. Generate candidate pairs from shingles that occur early enough in both sets (prefix and position filters).
   Parity bitmaps then prune most of the dissimilar pairs, such as pages that only share a template
   (Sandes, Teodoro and Melo, "Bitmap Filter: Speeding up Exact Set Similarity Joins", 2017).
5. Verify each candidate pair by summing its per-fragment overlaps.

The filters have no false negatives. Shingles are compared by hash; see :mod:`forecast_lake.llm.shingles`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecast_lake.llm.documents import doc_key, filter_by_findings
from forecast_lake.llm.expressions import text_or_empty
from forecast_lake.llm.shingles import summarize_shingle_set, shingle_set
from forecast_lake.operators.components import merge_components
from forecast_lake.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    split_by_keys,
    skew_join,
)
from forecast_lake.operators.rows import unique_column_name
from forecast_lake.operators.sizes import shuffle_partitions
from forecast_lake.workspace import Materializer, materialize, scratch_tables

# Percentage of the set by which the ``head`` prefix exceeds the number of shingles a match may lack,
# so that a set with a little boilerplate still has enough unique shingles in its prefix to be pruned.
_PREFIX_MARGIN = 10
_BITMAP_WORDS = 8
_PAIR_COLUMNS = ["left", "right", "left_size", "right_size"]


@dataclass(frozen=True)
class JaccardConfig:
    """Join settings: ``words`` per shingle, minimum Jaccard similarity in ``percent``, and number of ``fragments``."""

    words: int = 5
    percent: int = 80
    fragments: int = 8

    def __post_init__(self):
        if self.words < 1 or self.fragments < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"words and fragments must be positive, and percent from 1 to 100: {self}"
            )

    def links(self, overlap: Column) -> Column:
        """Check whether sets of ``left_size`` and ``right_size`` sharing ``overlap`` shingles meet the threshold."""
        return 100 * overlap >= self.percent * (
            F.col("left_size") + F.col("right_size") - overlap
        )


def find_jaccard_pairs(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the mapping from documents to sets.

    A class of identical sets is identified by its minimum ``doc_id``. The first DataFrame has the ``left`` and
    ``right`` classes with their ``overlap`` and ``jaccard``; the second has each row's ``doc_id`` and ``class_id``,
    which is null for text with no words. A cluster of near-duplicates produces a quadratic number of pairs;
    :func:`find_jaccard_components` groups the documents without enumerating every pair.
    """
    with scratch_tables(docs.sparkSession) as materializer:
        join = _VerticalJoin(docs, config, materializer)
        matches = join.verify(
            join.pairs_between(
                join.postings, join.postings, F.col("left") < F.col("right")
            )
        )
        for side in ("left", "right"):
            class_ids = join.suspects.select(
                F.col("set_id").alias(side),
                F.col("first.key.doc_id").alias(f"{side}_id"),
            )
            matches = skew_join(
                matches, class_ids, [side], "right" if side == "left" else "left"
            )
        pairs = matches.selectExpr(
            "least(left_id, right_id) AS `left`",
            "greatest(left_id, right_id) AS `right`",
            "overlap",
            "overlap / (left_size + right_size - overlap) AS jaccard",
        )
        members = join.documents_with(join.classes).selectExpr(
            "key.doc_id", "first.key.doc_id AS class_id"
        )
        return materialize(pairs, "jaccard-pairs"), materialize(
            members, "jaccard-classes"
        )


def find_jaccard_components(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Also returns the row's ``key`` and ``is_first``, which marks the component's representative. Text with no words
    never matches. A row with a null id matches normally, but is the representative only if all ids are null.

    Sets are first compared with one hub set per shingle, which connects a cluster of near-duplicates in
    linear time. After that, only pairs that are still in different components need to be compared.
    """
    with scratch_tables(docs.sparkSession) as materializer:
        join = _VerticalJoin(docs, config, materializer)
        labels = merge_components(join.verify(join.pairs_with_hubs()))
        labels = merge_components(join.verify(join.pairs_across(labels)), labels)

        matched = materializer(
            labels.join(join.suspects, F.col("node") == F.col("set_id")), "linked"
        )
        min_doc = F.min("first").alias("first")
        representatives = matched.groupBy("component").agg(min_doc)
        merged = skew_join(
            matched.drop("first"), representatives, ["component"], "node"
        ).select("digest", "first")
        per_class = (
            merged.union(join.classes.select("digest", "first"))
            .groupBy("digest")
            .agg(min_doc)
        )
        representative_key = F.coalesce("first.key", "key")
        components = join.documents_with(per_class).select(
            "key.doc_id",
            F.col("size").alias("n_shingles"),
            representative_key["doc_id"].alias("component_id"),
            "key",
            (F.col("key") == representative_key).alias("is_first"),
        )
        return materialize(components, "jaccard-components")


def drop_near_duplicates(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep one representative row per component of :func:`find_jaccard_components`, even if it is duplicated."""
    key_counts = (
        find_jaccard_components(docs, config).groupBy("key", "is_first").count()
    )
    duplicate_keys = materialize(
        key_counts.filter("NOT is_first OR count > 1"), "near-duplicates"
    )
    unique_docs = filter_by_findings(
        docs, duplicate_keys, lambda finding: finding.isNull()
    )
    if duplicate_keys.filter("is_first").isEmpty():
        return unique_docs
    key_col = unique_column_name(docs, "key")
    repeated_docs = filter_by_findings(
        docs, duplicate_keys, lambda finding: finding["is_first"]
    )
    return unique_docs.union(
        repeated_docs.withColumn(key_col, doc_key())
        .dropDuplicates([key_col])
        .drop(key_col)
    )


class _VerticalJoin:
    """Holds a join's intermediate tables, and generates and verifies candidate ``left``-``right`` pairs of sets."""

    def __init__(self, docs: DataFrame, config: JaccardConfig, persist: Materializer):
        self.similarity, self.keep = config, persist
        summary = summarize_shingle_set(
            text_or_empty(), config.words, 100 - config.percent + _PREFIX_MARGIN
        )
        self.sets = persist(
            docs.select(doc_key().alias("key"), summary.alias("set")).select(
                "key", "set.*"
            ),
            "sets",
        )
        self.classes = persist(self._classes(), "classes")
        self.suspects = persist(self._suspects(), "suspects")
        self.shingles = self._shingles(docs)
        self.segments = persist(self._segments(), "segments")
        self.bitmaps = persist(self._bitmaps(), "bitmaps")
        self.postings = self._postings()

    def documents_with(self, per_class: DataFrame) -> DataFrame:
        """Join each document's ``key`` and ``size`` to its representative (``first``) in ``per_class``, on digest."""
        representatives = per_class.select("digest", "first")
        return skew_join(
            self.sets.drop("head"), representatives, ["digest"], "key", "left"
        )

    def pairs_with_hubs(self) -> DataFrame:
        """Pair each set with the hub of each of its prefix shingles: the set in which that shingle occurs earliest."""
        hub = F.max(
            F.struct(F.col("rest") / F.col("size"), "set_id", "size", "rest")
        ).alias("hub")
        hubs = (
            self.postings.groupBy("rank")
            .agg(hub, F.count("*").alias("count"))
            .filter("count > 1")
        )
        right = _alias_join_side(
            hubs.select("rank", "hub.set_id", "hub.size", "hub.rest"), "right"
        )
        pairs = skew_join(
            _alias_join_side(self.postings, "left"),
            right,
            ["rank"],
            "left",
            counts=hubs,
        )
        pairs = pairs.filter(self._may_link() & (F.col("left") != F.col("right")))
        pairs = self.keep(pairs.select(*_PAIR_COLUMNS).distinct(), "spokes")
        hub_bitmaps = self.bitmaps.toDF("right", "right_bits")
        pairs_per_hub = pairs.groupBy("right").count()
        pairs = skew_join(
            self._with_bitmap(pairs, "left"),
            hub_bitmaps,
            ["right"],
            "left",
            counts=pairs_per_hub,
        )
        return pairs.filter(self._bitmaps_allow_link())

    def pairs_across(self, labels: DataFrame) -> DataFrame:
        """Return all candidate pairs whose sets are in different components.

        For each shingle, only the sets outside its largest component are on the probe side of the join.
        """
        labelled = self.postings.join(
            labels.toDF("set_id", "component"), "set_id", "left"
        )
        labelled = labelled.withColumn("component", F.coalesce("component", "set_id"))
        sizes = labelled.groupBy("rank", "component").count()
        largest = F.max(F.struct("count", "component"))["component"].alias("largest")
        shared = sizes.groupBy("rank").agg(
            largest, F.sum("count").alias("count"), F.count("*").alias("components")
        )
        shared = self.keep(shared.filter("components > 1"), "mixed")
        members = skew_join(
            labelled,
            shared.select("rank", "largest"),
            ["rank"],
            "set_id",
            counts=shared,
        )
        # Sort the largest component last, so that each pair is generated in only one direction.
        sort_key = F.when(
            F.col("component") == F.col("largest"), 2**63 - 1
        ).otherwise(F.col("component"))
        members = self.keep(members.withColumn("place", sort_key), "members")
        probe_postings = members.filter("component != largest")
        return self.pairs_between(
            probe_postings, members, F.col("left_place") < F.col("right_place")
        )

    def pairs_between(
        self, left: DataFrame, right: DataFrame, condition: Column
    ) -> DataFrame:
        """Join two posting lists and return the candidate pairs that satisfy ``condition``.

        The position filter runs once per group of postings with the same size and position, not once per set,
        so a set that fails it for a large group is never joined to that group's members.
        """
        keys = ["rank", "right_size", "right_rest"]
        left = _alias_join_side(left, "left")
        right = _alias_join_side(right, "right")
        probes = skew_join(left, right.groupBy(*keys).count(), ["rank"], "left").filter(
            self._may_link()
        )
        probes = self.keep(probes, "probes")
        key_counts = probes.groupBy(*keys).agg(F.sum("count").alias("count"))
        probes = self._with_bitmap(probes.drop("count"), "left")
        right = self._with_bitmap(right, "right")
        return skew_join(right, probes, keys, "right", counts=key_counts).filter(
            condition & self._bitmaps_allow_link()
        )

    def verify(self, candidate_pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, with their ``overlap`` summed across fragments."""
        pairs = self.keep(candidate_pairs.select(*_PAIR_COLUMNS).distinct(), "pairs")
        segment_pairs = pairs
        for side, other_side, keys in (
            ("right", "left", ["right"]),
            ("left", "right", ["left", "fragment"]),
        ):
            segments = self.segments.select("set_id", "fragment", "ranks").toDF(
                side, "fragment", f"{side}_ranks"
            )
            segment_pairs = skew_join(
                segment_pairs,
                segments,
                keys,
                other_side,
                counts=pairs.groupBy(side).count(),
            )
        partial_overlap = F.size(F.array_intersect("left_ranks", "right_ranks"))
        overlaps = segment_pairs.groupBy(*_PAIR_COLUMNS).agg(
            F.sum(partial_overlap).alias("overlap")
        )
        return self.keep(
            overlaps.filter(self.similarity.links(F.col("overlap"))), "links"
        )

    def _may_link(self) -> Column:
        """Build the position filter: at the first shared shingle, the shorter suffix (``rest``) bounds the overlap."""
        return self.similarity.links(F.least("left_rest", "right_rest"))

    def _with_bitmap(self, postings: DataFrame, side: str) -> DataFrame:
        return postings.join(
            broadcast_if_small(self.bitmaps).toDF(side, f"{side}_bits"), side
        )

    def _bitmaps(self) -> DataFrame:
        """Build a parity bitmap for each candidate set, in which every shingle flips one bit."""
        mask_sql = f"IF(shiftright(shingle, 6) % {_BITMAP_WORDS} = {{}}, shiftleft(1L, int(shingle % 64)), 0)".format
        words = (F.bit_xor(F.expr(mask_sql(word))) for word in range(_BITMAP_WORDS))
        return self.shingles.groupBy("set_id").agg(F.array(*words).alias("bits"))

    def _bitmaps_allow_link(self) -> Column:
        """Build the bitmap filter: the Hamming distance is a lower bound on the size of the symmetric difference."""
        hamming_sql = " + ".join(
            f"bit_count(left_bits[{word}] ^ right_bits[{word}])"
            for word in range(_BITMAP_WORDS)
        )
        return self.similarity.links(
            F.expr(f"(left_size + right_size - ({hamming_sql})) DIV 2")
        )

    def _classes(self) -> DataFrame:
        """Return one row per distinct non-empty set, with a ``set_id`` and its representative document (``first``)."""
        min_doc = F.min(F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")).alias(
            "first"
        )
        classes = (
            self.sets.filter("size > 0")
            .groupBy("digest", "size")
            .agg(min_doc, F.first("head").alias("head"))
        )
        return classes.withColumn("set_id", F.monotonically_increasing_id())

    def _suspects(self) -> DataFrame:
        """Return the candidate sets: the classes that may match another class.

        A match lacks at most ``100 - percent`` percent of a set, so the first k shared shingles
        are in both ``head`` prefixes, where k is the margin of the smaller set.
        """
        prefixes = self.classes.select("set_id", F.explode("head").alias("shingle"))
        frequencies = prefixes.groupBy("shingle").agg(
            F.count("*").alias("sets"), F.min("set_id").alias("set_id")
        )
        unique_counts = (
            frequencies.filter("sets = 1")
            .groupBy("set_id")
            .agg(F.count("*").alias("own"))
        )
        classes = self.classes.withColumn("head", F.size("head")).join(
            unique_counts, "set_id", "left"
        )
        margin = f"size * {self.similarity.percent} DIV 100 * {_PREFIX_MARGIN} DIV 100"
        return classes.filter(f"head - coalesce(own, 0) > {margin}").select(
            "set_id", "digest", "size", "first"
        )

    def _shingles(self, docs: DataFrame) -> DataFrame:
        """Return one row per candidate set and ``shingle``, without shuffling the text of other documents."""
        lookup = broadcast_if_small(self.suspects).select("first.key", "set_id", "size")
        if not is_broadcastable(self.suspects):
            docs, _ = split_by_keys(docs, doc_key(), self.suspects.select("first.key"))
        texts = (
            docs.select(doc_key().alias("key"), "text")
            .join(lookup, "key")
            .drop("key")
            .dropDuplicates(["set_id"])
        )
        shingles = shingle_set(text_or_empty(), self.similarity.words).alias("shingles")
        sets = self.keep(texts.select("set_id", "size", shingles), "shingles")
        return sets.select("set_id", "size", F.explode("shingles").alias("shingle"))

    def _segments(self) -> DataFrame:
        """Return the sorted shingle ``ranks`` and suffix length (``rest``) per candidate set and ``fragment``."""
        shingles = self.shingles
        num_partitions = max(
            shuffle_partitions(self.shingles), self.similarity.fragments
        )
        # Shingles unique to one set sort first. They cannot contribute to an overlap, so they need no rank.
        shared = shingles.groupBy("shingle").count().filter("count > 1")
        ordered = shared.repartitionByRange(
            num_partitions, "count", "shingle"
        ).sortWithinPartitions("count", "shingle")
        fragment = F.expr(
            f"spark_partition_id() * {self.similarity.fragments}L DIV {num_partitions}"
        )
        rank_columns = {"rank": F.monotonically_increasing_id(), "fragment": fragment}
        shingle_ranks = self.keep(ordered.withColumns(rank_columns), "order")

        ranked = skew_join(
            shingles,
            shingle_ranks.drop("count"),
            ["shingle"],
            "set_id",
            counts=shingle_ranks,
        )
        by_segment = ranked.repartition("set_id").groupBy("set_id", "size", "fragment")
        suffix_window = Window.partitionBy("set_id").orderBy(F.desc("fragment"))
        segments = by_segment.agg(F.sort_array(F.collect_list("rank")).alias("ranks"))
        return segments.withColumn("rest", F.sum(F.size("ranks")).over(suffix_window))

    def _postings(self) -> DataFrame:
        """Build the prefix index: one row per shingle whose suffix (``rest``) is long enough to meet the threshold."""
        prefix_length = F.expr(
            f"CAST(rest - (size * {self.similarity.percent} + 99) DIV 100 + 1 AS INT)"
        )
        prefix = F.posexplode(F.slice("ranks", 1, prefix_length)).alias("at", "rank")
        postings = self.segments.filter(prefix_length > 0).select(
            "set_id", "size", "rest", prefix
        )
        return postings.selectExpr("rank", "set_id", "size", "rest - at AS rest")


def _alias_join_side(postings: DataFrame, side: str) -> DataFrame:
    """Alias the posting columns for one side of the self-join."""
    aliased = (
        F.col(name).alias(f"{side}_{name}")
        for name in ("size", "rest", "place")
        if name in postings.columns
    )
    return postings.select("rank", F.col("set_id").alias(side), *aliased)
