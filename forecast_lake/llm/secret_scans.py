"""Find and redact credentials in documents using a trigram index.

Each rule's regex is converted to a Boolean query over trigrams. The postings for those trigrams are intersected
per document, and the regex then runs only on the documents that satisfy its query. A rule with no required
trigrams runs on every document. In both cases the result is the same as a full scan.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_lake.llm.documents import doc_key, join_findings
from forecast_lake.llm.expressions import (
    index_range,
    let,
    lower_ascii,
    prefix_scan,
    text_or_empty,
)
from forecast_lake.llm.trigram_queries import (
    MATCH_ALL,
    TrigramQuery,
    build_trigram_query,
)
from forecast_lake.operators.rows import with_pushdown_barrier, unique_column_name
from forecast_lake.workspace import materialize

PLACEHOLDER = "[REDACTED]"

_CHARS_INDEXED_AT_ONCE = 64 * 1024
# Spark scans a string from the start to reach an offset, so redaction works on chunks of this length.
_CHARS_PER_PIECE = 1024


@dataclass(frozen=True)
class Rule:
    """Detects one ``kind`` of secret as the leftmost non-overlapping matches of a Java regex ``pattern``.

    A match is dropped if its capture ``group`` has fewer than ``min_length`` characters. The pattern must not
    match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# The published formats of PEM private keys, JSON Web Tokens, and GitHub and Slack tokens.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----",
    ),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def build_trigram_index(
    docs: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index from each three-byte ``trigram`` to the ``key`` of every document containing it.

    The full index is several times larger than the corpus, so it is only worthwhile if stored and reused across
    many rule sets. For a single rule set, pass its trigrams as ``only``. Very long texts may produce duplicate rows.
    """
    keyed = docs.select(doc_key().alias("key"), "text")
    chunks = keyed.select(
        "key",
        F.explode(_pieces(text_or_empty(), _CHARS_INDEXED_AT_ONCE, overlap=2)).alias(
            "piece"
        ),
    )
    if only is None:
        chunks = chunks.select(
            with_pushdown_barrier(
                "key", lower_ascii(F.col("piece")).cast("binary").alias("piece")
            )
        )
        offsets = index_range(F.length("piece") - 2)
        trigrams = F.transform(
            offsets, lambda offset: F.substring("piece", offset + 1, 3).cast("string")
        )
    else:
        # The trie-based regex finds all requested trigrams in a single pass.
        matches = F.regexp_extract_all(
            "piece", F.lit(f"(?i)(?=({_build_trie_pattern(only) or '(?!)'}))"), 1
        )
        trigrams = F.transform(
            F.array_distinct(matches), lambda trigram: F.lower(trigram)
        )
    postings = chunks.select(
        F.explode_outer(F.array_distinct(trigrams)).alias("trigram"), "key"
    ).dropna(subset="trigram")
    return postings.withColumn("trigram", F.col("trigram").cast("binary"))


def find_candidates(postings: DataFrame, queries: dict[int, TrigramQuery]) -> DataFrame:
    """Return the ``key`` of each document that satisfies any of the ``queries``, with their ids in ``rules``."""
    query_trigrams = set().union(*(query.trigrams() for query in queries.values()))
    doc_trigrams = (
        postings.filter(
            F.col("trigram").isin(
                [trigram.encode() for trigram in sorted(query_trigrams)]
            )
        )
        .groupBy("key")
        .agg(F.collect_set(F.col("trigram").cast("string")).alias("held"))
    )

    def build_predicate(query: TrigramQuery | str) -> Column:
        if isinstance(query, str):
            return F.array_contains("held", query)
        return reduce(
            operator.and_ if query.needs_all else operator.or_,
            map(build_predicate, query.parts),
        )

    rule_ids = F.array(
        *(F.when(build_predicate(query), rule_id) for rule_id, query in queries.items())
    ).cast("array<int>")
    return doc_trigrams.select(
        "key", with_pushdown_barrier(F.array_compact(rule_ids).alias("rules"))
    ).filter(F.size("rules") > 0)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    postings: DataFrame | None = None,
    into: str = "secrets",
) -> DataFrame:
    """Add column ``into`` with each document's secrets as spans of ``kind``, ``start`` and ``end``.

    Spans are sorted by start, then by rule. Each covers a full match, using zero-based code point offsets with an
    exclusive end. Spans from different rules may overlap. Null or empty texts have no spans. Pass ``postings`` to
    reuse a stored index of the same documents. Texts may be of any length, and empty input returns no rows.
    """
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    indexed_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    if postings is None:
        postings = build_trigram_index(
            docs, set().union(*(query.trigrams() for query in indexed_queries.values()))
        )
    candidates = materialize(
        find_candidates(postings, indexed_queries), "secret-candidates"
    )

    def build_columns(finding: Column) -> dict[str, Column]:
        def find_spans(rule_id: int, rule: Rule) -> Column:
            is_candidate = (
                F.array_contains(finding["rules"], rule_id)
                if rule_id in indexed_queries
                else F.lit(True)
            )
            return F.when(
                is_candidate, _find_rule_spans(text_or_empty(), rule_id, rule)
            )

        spans = F.flatten(
            F.array_compact(
                F.array(
                    *(find_spans(rule_id, rule) for rule_id, rule in enumerate(rules))
                )
            )
        )
        fields = ("kind", "start", "end")
        return {
            into: F.transform(
                F.sort_array(spans),
                lambda span: F.struct(*(span[f].alias(f) for f in fields)),
            )
        }

    return join_findings(docs, candidates, build_columns)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace the secrets in ``text`` with ``placeholder``, merging overlapping or adjacent spans.

    Documents without secrets are unchanged.
    """
    secrets_col = unique_column_name(docs, "secrets")
    spans = F.col(secrets_col)

    def extract_substring(chunks: Column, start: Column, end: Column) -> Column:
        first_chunk, last_chunk = (
            F.floor(position / _CHARS_PER_PIECE).cast("int")
            for position in (start, end)
        )
        joined_chunks = F.array_join(
            F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
        )
        return F.substring(joined_chunks, start % _CHARS_PER_PIECE + 1, end - start)

    def redact(chunks: Column, running_max_ends: Column) -> Column:
        # Each gap runs from the furthest end of the preceding spans to the start of the next span.
        gap_starts = F.array_prepend(running_max_ends, 0)

        def extract_gap(start: Column, index: Column) -> Column:
            is_first_or_last = (index == 0) | (index == F.size(spans))
            end = F.coalesce(
                F.get(spans, index)["start"], F.size(chunks) * _CHARS_PER_PIECE
            )
            return F.when(
                is_first_or_last | (start < end), extract_substring(chunks, start, end)
            )

        return F.array_join(F.transform(gap_starts, extract_gap), placeholder)

    text_chunks = _pieces(text_or_empty(), _CHARS_PER_PIECE)
    redacted = let(
        text_chunks,
        lambda chunks: redact(chunks, prefix_scan(spans["end"], F.greatest)),
    )
    scanned = find_secrets(docs, rules, into=secrets_col)
    return scanned.withColumn(
        "text", F.when(F.size(spans) > 0, redacted).otherwise(F.col("text"))
    ).drop(secrets_col)


def _pieces(text: Column, chunk_size: int, overlap: int = 0) -> Column:
    """Split ``text`` into chunks of ``chunk_size`` characters, each extended ``overlap`` characters into the next."""
    chunks = F.regexp_extract_all(
        text, F.lit(f"(?s)(?=(.{{1,{chunk_size + overlap}}}+)).{{1,{chunk_size}}}+"), 1
    )
    return F.when(F.octet_length(text) <= chunk_size, F.array(text)).otherwise(chunks)


def _build_trie_pattern(words: Collection[str]) -> str:
    """Build a trie-based regex for equal-length ``words`` that rejects most positions with a single lookup."""
    first_chars = sorted({word[0] for word in words if word})
    branches = [
        re.escape(char)
        + _build_trie_pattern([word[1:] for word in words if word[0] == char])
        for char in first_chars
    ]
    return (
        f"(?=[{re.escape(''.join(first_chars))}])(?:{'|'.join(branches)})"
        if len(first_chars) > 1
        else "".join(branches)
    )


def _find_rule_spans(text: Column, rule_id: int, rule: Rule) -> Column:
    """Return the rule's spans in ``text``, or null if its pattern does not match.

    Spark does not return match offsets, so they are computed as a cumulative sum of gap and match lengths.
    """
    pattern = F.lit(rule.pattern)

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            operator.add,
        )
        hits = F.arrays_zip(
            matches, ends, F.regexp_extract_all(text, pattern, rule.group)
        )
        hits = hits.cast("array<struct<match: string, end: int, secret: string>>")
        return F.transform(
            F.filter(hits, lambda hit: F.length(hit["secret"]) >= rule.min_length),
            lambda hit: F.struct(
                (hit["end"] - F.length(hit["match"])).alias("start"),
                F.lit(rule_id).alias("rule"),
                hit["end"].alias("end"),
                F.lit(rule.kind).alias("kind"),
            ),
        )

    return let(
        F.regexp_extract_all(text, pattern, 0),
        lambda matches: F.when(F.size(matches) > 0, build_spans(matches)),
    )
