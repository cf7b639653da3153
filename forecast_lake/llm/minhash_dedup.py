"""Cluster near-duplicate documents with HyperMinHash sketches, verifying every match on the full texts.

1. Sketch each text before any shuffle. Texts with the same words collapse into one equivalence class, so
   exact duplicates add no comparisons.
2. Assign classes whose registers agree in a band to the same locality-sensitive hashing (LSH) bucket.
3. Compare each class with the hubs of its buckets, which connects a large cluster in linear time.
4. In buckets that still span several components, compare the classes outside the largest with the rest.

Each comparison starts with a Jaccard estimate. Only the texts of sets that pass it are shuffled, and an edge
requires their exact shingle overlap to meet the threshold. Buckets are partitioned into tiles of bounded size,
and each tile emits a spanning forest, so candidate pairs are never materialized.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128

from forecast_lake.llm import hyperminhash
from forecast_lake.llm.batches import (
    rows_to_batches,
    batch_udf,
    iter_key_groups,
    each_text,
    hash_ngrams,
    hash_words,
    batch_texts,
    to_list_array,
    lengths_to_offsets,
    iter_word_chunks,
)
from forecast_lake.llm.documents import doc_key, filter_by_findings
from forecast_lake.llm.expressions import text_or_empty
from forecast_lake.operators.components import merge_components
from forecast_lake.operators.joins import (
    hint_sort_merge_join,
    prefilter_by_keys,
    split_by_keys,
    skew_join,
)
from forecast_lake.operators.sizes import shuffle_partitions
from forecast_lake.workspace import Materializer, materialize, scratch_tables

# Limit the probability that LSH banding or the Jaccard estimate misses a pair exactly at the threshold.
_FALSE_NEGATIVE_RATE = 1e-5
_STANDARD_ERRORS = 4.6
# A tile pairs one block of probe sets with one block of target sets. These are the approximate
# block size and the cost of one sketch, both in shingles.
_SHINGLES_PER_BLOCK = 256 * 1024
_SHINGLES_PER_SKETCH = 256
_BYTES_AT_ONCE = 4 * 1024 * 1024
_RUNS_AT_ONCE = 512 * 1024
_MAX_POSITION = 2**63 - 1


@dataclass(frozen=True)
class MinHashConfig:
    """The shingle length in ``words``, and the minimum Jaccard similarity for a match in ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 5 <= self.percent <= 100:
            raise ValueError(
                f"words must be positive, and percent from 5 to 100: {self}"
            )

    @property
    def rows(self) -> int:
        """The largest number of registers per band that meets the target false negative rate."""
        buckets = hyperminhash.BUCKETS
        threshold = self.percent / 100
        return max(
            rows
            for rows in range(1, buckets + 1)
            if (1 - threshold**rows) ** (buckets // rows) <= _FALSE_NEGATIVE_RATE
        )


def minhash_components(
    docs: DataFrame, resemblance: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component), ``kept`` (true for
    the component's first document) and ``key`` for every input row.

    Words are split on ASCII whitespace and compared with A to Z lowercased. A text shorter than the shingle
    length forms a single shingle. Null or blank texts match nothing and are kept, and texts are never truncated.
    Duplicate rows get the same result. A row with a null id is matched as usual, but comes first only if no row
    in its component has an id. Other columns are ignored, and empty input returns no rows.

    There are no false positives. A pair exactly at the threshold is missed about once in 100,000 times, and
    more similar pairs far less often.
    """
    with scratch_tables(docs.sparkSession) as keep:
        sketched = docs.select(
            doc_key().alias("key"),
            _sketch_text(text_or_empty(), resemblance).alias("sketch"),
        )
        sketches = keep(sketched.select("key", "sketch.*"), "sketches")
        classes = keep(_classes(sketches), "classes")
        find_edges = partial(_find_verified_edges, docs, classes, resemblance, keep)

        members = keep(_find_bucket_members(classes, keep), "members")
        labels = merge_components(find_edges(_group_by_hub(members)))
        labels = merge_components(
            find_edges(_group_cross_component_candidates(members, labels, keep)), labels
        )

        labeled = _with_component(classes.select("set_id", "digest", "first"), labels)
        first_docs = labeled.groupBy("component").agg(
            F.min("first").alias("first"), F.count("*").alias("count")
        )
        first_docs = keep(first_docs, "firsts")
        per_class = skew_join(
            labeled.drop("first"),
            first_docs.drop("count"),
            ["component"],
            "set_id",
            counts=first_docs,
        )
        per_doc = skew_join(
            sketches, per_class.select("digest", "first"), ["digest"], "key", "left"
        )
        first_key = F.coalesce("first.key", "key")
        components = per_doc.select(
            "key.doc_id",
            F.col("size").alias("n_shingles"),
            first_key["doc_id"].alias("component_id"),
            (F.col("key") == first_key).alias("kept"),
            "key",
        )
        return materialize(components, "minhash-components")


def drop_minhash_duplicates(
    docs: DataFrame, resemblance: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that :func:`minhash_components` marks as kept, with all their columns."""
    duplicate_keys = (
        minhash_components(docs, resemblance)
        .filter("NOT kept")
        .select("key")
        .distinct()
    )
    return filter_by_findings(
        docs,
        materialize(duplicate_keys, "resembling"),
        lambda finding: finding.isNull(),
    )


def _sketch_text(text: Column, resemblance: MinHashConfig) -> Column:
    """Return a struct of the shingle set's ``size``, a 128-bit ``digest`` of the words, ``registers`` and ``bands``."""
    words = resemblance.words
    percent = resemblance.percent
    rows_per_band = resemblance.rows

    def hash_text(text: str) -> tuple[np.ndarray, bytes]:
        hasher = xxh3_128()
        hashes = [np.empty(0, np.uint64)]
        for chunk in iter_word_chunks(text.encode().lower()):
            hasher.update(b" ".join(chunk) + b" ")
            hashes.append(hash_words(chunk))
        hashes = np.concatenate(hashes)
        return (
            _sorted_unique(hash_ngrams(hashes, min(words, len(hashes) or 1))),
            hasher.digest(),
        )

    def sketch_batch(texts: list[str]) -> pa.StructArray:
        shingle_sets, digests = zip(*map(hash_text, texts))
        sizes = np.array(list(map(len, shingle_sets)))
        registers = hyperminhash.build_sketches(shingle_sets)
        bands = hyperminhash.compute_band_keys(registers, rows_per_band)
        # A set so small that it only matches an identical set has little entropy in its registers,
        # so mix its own hash into the band keys.
        for i in np.flatnonzero(100 * sizes < percent * (sizes + 1)):
            bands[i] ^= shingle_sets[i].sum().view(np.int64)
        packed = pa.array([row.tobytes() for row in registers], pa.binary())
        fields = [
            pa.array(sizes),
            pa.array(digests, pa.binary()),
            packed,
            to_list_array(bands, np.int64),
        ]
        return pa.StructArray.from_arrays(
            fields, ["size", "digest", "registers", "bands"]
        )

    def sketch_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(map(sketch_batch, batch_texts(each_text(texts)))))

    return batch_udf(
        sketch_texts,
        "size bigint, digest binary, registers binary, bands array<bigint>",
    )(text)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _classes(sketches: DataFrame) -> DataFrame:
    """Deduplicate sketches to one row per distinct word sequence, with a ``set_id`` and its ``first`` document."""
    first_doc = F.min(F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")).alias(
        "first"
    )
    sketch_cols = (F.first(name).alias(name) for name in ("size", "registers", "bands"))
    classes = sketches.filter("size > 0").groupBy("digest").agg(first_doc, *sketch_cols)
    return classes.withColumn("set_id", F.monotonically_increasing_id())


def _find_bucket_members(classes: DataFrame, keep: Materializer) -> DataFrame:
    """Return the members of every ``bucket`` that holds more than one set, along with the bucket's ``hub``.

    The hub is the member whose shared buckets, across all bands, have the largest total size.
    """
    banded = classes.select(
        "set_id", "size", F.posexplode("bands").alias("band", "bucket")
    )
    bucket_sizes = keep(banded.groupBy("bucket").count().filter("count > 1"), "buckets")
    colliding = skew_join(
        prefilter_by_keys(banded, bucket_sizes, ["bucket"]),
        bucket_sizes,
        ["bucket"],
        "set_id",
        counts=bucket_sizes,
    )
    members = keep(colliding, "in-company")
    collision_counts = members.groupBy("set_id").agg(F.sum("count").alias("company"))
    hub = F.max(F.struct("company", "set_id", "size")).alias("hub")
    hubs = members.join(collision_counts, "set_id").groupBy("bucket").agg(hub)
    return skew_join(
        members.drop("count"), hubs, ["bucket"], "set_id", counts=bucket_sizes
    )


def _with_component(sets: DataFrame, labels: DataFrame) -> DataFrame:
    labeled = sets.join(labels.toDF("set_id", "component"), "set_id", "left")
    return labeled.withColumn("component", F.coalesce("component", "set_id"))


def _group_by_hub(members: DataFrame) -> DataFrame:
    """Build one comparison ``group`` per hub from the sets in all its buckets. The hub is the only probe."""
    hub_expr = "struct(hub.set_id AS set_id, hub.size AS size, hub.set_id AS place)"
    member_expr = f"struct(set_id, size, {_MAX_POSITION} AS place)"
    candidates = members.filter("set_id != hub.set_id").selectExpr(
        "hub.set_id AS group", f"inline(array({hub_expr}, {member_expr}))"
    )
    return candidates.distinct().selectExpr("*", "0 AS band", "set_id AS component")


def _group_cross_component_candidates(
    members: DataFrame, labels: DataFrame, keep: Materializer
) -> DataFrame:
    """Build one comparison ``group`` per bucket whose non-hub members span several components.

    The sets outside the bucket's largest component are the probes.
    """
    non_hubs = _with_component(
        members.filter("set_id != hub.set_id").drop("hub"), labels
    )
    largest = F.max(F.struct("count", "component"))["component"].alias("largest")
    sizes = non_hubs.groupBy("bucket", "component").count()
    mixed_buckets = sizes.groupBy("bucket").agg(
        largest, F.sum("count").alias("count"), F.count("*").alias("components")
    )
    mixed_buckets = keep(mixed_buckets.filter("components > 1"), "mixed")
    candidates = skew_join(
        non_hubs,
        mixed_buckets.select("bucket", "largest"),
        ["bucket"],
        "set_id",
        counts=mixed_buckets,
    )
    position_expr = f"IF(component = largest, {_MAX_POSITION}, set_id) AS place"
    return candidates.selectExpr(
        "bucket AS group", "set_id", "size", position_expr, "band", "component"
    )


def _in_tiles(seats: DataFrame, keep: Materializer) -> DataFrame:
    """Hash-partition each group's probes into row blocks and all its sets into column blocks.

    A ``tile`` pairs one row block (the probes, flagged ``searches``) with one column block (the targets,
    flagged ``listed``).
    """
    seats = keep(seats.withColumn("searches", F.col("place") != _MAX_POSITION), "seats")

    def count_blocks(predicate: str) -> Column:
        weight = f"sum(size + {_SHINGLES_PER_SKETCH}) FILTER (WHERE {predicate})"
        return F.expr(
            f"least(ceil({weight} / {_SHINGLES_PER_BLOCK}), count_if({predicate}))"
        )

    grid_shapes = seats.groupBy("group").agg(
        count_blocks("searches").alias("rows"), count_blocks("true").alias("columns")
    )
    assigned = skew_join(seats, grid_shapes, ["group"], "set_id").selectExpr(
        "*",
        "pmod(xxhash64(set_id), rows) AS row",
        "pmod(xxhash64(set_id), columns) AS column",
    )
    row_cells = "filter(transform(sequence(0, columns - 1), c -> row * columns + c), cell -> searches)"
    column_cells = "transform(sequence(0, rows - 1), r -> r * columns + column)"
    return assigned.selectExpr(
        "*", f"explode(array_union({row_cells}, {column_cells})) AS cell"
    ).selectExpr(
        "xxhash64(group, cell) AS tile",
        "set_id",
        "place",
        "band",
        "component",
        "searches AND cell DIV columns = row AS searches",
        "cell % columns = column AS listed",
    )


def _find_verified_edges(
    docs: DataFrame,
    classes: DataFrame,
    resemblance: MinHashConfig,
    keep: Materializer,
    seats: DataFrame,
) -> DataFrame:
    """Return verified (``left``, ``right``) edges that suffice to connect each group's probes with their matches."""

    def partition_by_tile(df: DataFrame) -> DataFrame:
        return df.repartition(shuffle_partitions(df), "tile").sortWithinPartitions(
            "tile", "set_id"
        )

    sketches = classes.select("set_id", "first.key", "size", "registers", "bands")
    tiles = partition_by_tile(
        _in_tiles(seats, keep).join(hint_sort_merge_join(sketches), "set_id")
    )
    candidates = keep(
        tiles.mapInArrow(
            partial(_filter_candidate_members, resemblance=resemblance), tiles.schema
        ),
        "promising",
    )

    candidate_docs, _ = split_by_keys(docs, doc_key(), candidates.select("key"))
    texts = candidate_docs.select(
        doc_key().alias("key"), text_or_empty().alias("text")
    ).dropDuplicates(["key"])
    with_texts = partition_by_tile(candidates.join(hint_sort_merge_join(texts), "key"))
    verify = partial(_find_spanning_edges, resemblance=resemblance)
    return keep(with_texts.mapInArrow(verify, "`left` bigint, `right` bigint"), "links")


class _Tile:
    """Compares the sets in one tile, given as one row of ``seats`` each.

    A pair is compared only in the first band it shares, with the set of lower ``place`` as the probe.
    """

    def __init__(self, seats: pa.RecordBatch, resemblance: MinHashConfig):
        self.seats, self.resemblance = seats, resemblance
        self.components = seats["component"].to_numpy().copy()
        self.searching = np.flatnonzero(seats["searches"])
        self._listed = np.flatnonzero(seats["listed"])
        self._places = seats["place"].to_numpy()
        self._sizes = seats["size"].to_numpy()
        self._registers = np.frombuffer(
            b"".join(seats["registers"].to_pylist()), np.uint16
        ).reshape(len(seats), -1)
        self._chances = hyperminhash.leading_zero_probabilities(self._sizes)
        bands = seats["bands"].flatten().to_numpy().reshape(len(seats), -1)
        self._earlier_bands = bands[:, : seats["band"].to_numpy().min()]

    def promising(self, at: int) -> np.ndarray:
        """Return the indices of targets in other components that may match set ``at``, by estimated similarity."""
        targets = self._listed
        threshold = self.resemblance.percent / 100
        targets = targets[
            (self._places[targets] > self._places[at])
            & (self.components[targets] != self.components[at])
        ]
        targets = targets[
            (self._earlier_bands[targets] != self._earlier_bands[at]).all(axis=1)
        ]
        if not len(targets):
            return targets
        estimates, n_used = hyperminhash.estimate_jaccard(
            self._registers[at],
            self._chances[at],
            self._registers[targets],
            self._chances[targets],
        )
        # Finite population correction: the used sketch buckets sample the union without replacement,
        # so estimates for small sets have lower variance.
        correction = np.maximum(
            1 - n_used * (1 + threshold) / (self._sizes[at] + self._sizes[targets]), 0
        )
        return targets[
            estimates + 1 / n_used
            >= threshold
            - _STANDARD_ERRORS
            * np.sqrt(threshold * (1 - threshold) * correction / n_used)
        ]

    def spanning_links(self) -> Iterator[tuple[int, int]]:
        """Merge components that match by exact Jaccard similarity, yielding one edge per merge."""
        shingle_sets = _build_exact_shingle_sets(
            self.seats["text"], self.resemblance.words
        )
        sizes = np.array(list(map(len, shingle_sets)))
        set_ids = self.seats["set_id"].to_pylist()
        in_probe = np.zeros(max(shingles[-1] for shingles in shingle_sets) + 1, bool)
        for probe in self.searching:
            if not len(targets := self.promising(probe)):
                continue
            in_probe[shingle_sets[probe]] = True
            is_shared = in_probe[
                np.concatenate([shingle_sets[target] for target in targets])
            ]
            in_probe[shingle_sets[probe]] = False
            overlaps = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[targets])[:-1], dtype=np.int64
            )
            matches = targets[
                100 * overlaps
                >= self.resemblance.percent * (sizes[probe] + sizes[targets] - overlaps)
            ]
            matched_components, first_indices = np.unique(
                self.components[matches], return_index=True
            )
            self.components[np.isin(self.components, matched_components)] = (
                self.components[probe]
            )
            yield from (
                (set_ids[probe], set_ids[target]) for target in matches[first_indices]
            )


def _build_exact_shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted, collision-free integer ids."""
    word_ids, counts = _encode_words(texts)
    # Pad each text with zeros so that a short text still forms one full shingle.
    word_ids = np.insert(
        word_ids + 1, np.repeat(lengths_to_offsets(counts)[1:], words - 1), 0
    )
    shingles = _encode_ngrams(word_ids, words)
    starts = lengths_to_offsets(counts + words - 1).tolist()
    return [
        _sorted_unique(shingles[start : start + max(count - words + 1, 1)])
        for start, count in zip(starts, counts)
    ]


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode all words, returning their ids in order and the word count of each text."""
    encoded, counts = [], []
    for chunk in _slice_by_bytes(texts):
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(pc.ascii_lower(chunk))
        )
        encoded.append(word_lists.flatten().dictionary_encode())
        counts.append(word_lists.value_lengths().to_numpy())
    unified = pa.chunked_array(encoded).unify_dictionaries()
    return np.concatenate(
        [chunk.indices.to_numpy() for chunk in unified.chunks]
    ), np.concatenate(counts)


def _slice_by_bytes(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of at most ``_BYTES_AT_ONCE`` bytes. A larger text gets a slice of its own."""
    if texts.nbytes <= _BYTES_AT_ONCE or len(texts) == 1:
        yield texts
    else:
        yield from _slice_by_bytes(texts[: len(texts) // 2])
        yield from _slice_by_bytes(texts[len(texts) // 2 :])


def _encode_ngrams(word_ids: np.ndarray, n: int) -> np.ndarray:
    """Assign each n-gram of ``word_ids`` an integer id that only identical n-grams share.

    A dictionary of distinct n-grams takes on the order of a hundred bytes per entry. To limit memory use, the
    n-grams are hash-partitioned, which keeps identical ones together, and encoded one partition at a time.
    """
    n_ngrams = len(word_ids) - n + 1
    vocab_size = np.int64(word_ids.max() + 1)
    n_partitions = -(-n_ngrams // _RUNS_AT_ONCE)
    partition_ids = np.zeros(n_ngrams, np.min_scalar_type(n_partitions))
    for start in range(0, n_ngrams, _RUNS_AT_ONCE) if n_partitions > 1 else []:
        chunk = word_ids[start : start + _RUNS_AT_ONCE + n - 1].astype(np.uint64)
        partition_ids[start : start + _RUNS_AT_ONCE] = hash_ngrams(
            chunk, n
        ) % np.uint64(n_partitions)

    ngram_ids = np.empty(n_ngrams, np.int32)
    next_id = 0
    for partition in range(n_partitions):
        starts = np.flatnonzero(partition_ids == partition)
        local_ids = np.zeros(len(starts), np.int32)
        for offset in range(n):
            local_ids = (
                pa.array(local_ids * vocab_size + word_ids[offset:][starts])
                .dictionary_encode()
                .indices.to_numpy()
            )
        ngram_ids[starts] = local_ids + next_id
        next_id += local_ids.max(initial=-1) + 1
    return ngram_ids


def _filter_candidate_members(
    batches: Iterable[pa.RecordBatch], resemblance: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the members of each tile that belong to at least one candidate pair."""
    for members in iter_key_groups(batches, "tile"):
        tile = _Tile(members, resemblance)
        is_candidate = np.zeros(len(members), bool)
        for probe in tile.searching:
            if len(targets := tile.promising(probe)):
                is_candidate[probe] = is_candidate[targets] = True
        if is_candidate.any():
            yield members.filter(is_candidate)


def _find_spanning_edges(
    batches: Iterable[pa.RecordBatch], resemblance: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    edges = (
        edge
        for members in iter_key_groups(batches, "tile")
        for edge in _Tile(members, resemblance).spanning_links()
    )
    return rows_to_batches(edges, pa.schema({"left": pa.int64(), "right": pa.int64()}))
