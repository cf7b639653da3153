"""Check each URL capture against the blocklist rules in effect when it was fetched.

A blocklist is a change log with columns ``list_name``, ``domain``, ``path``, ``listed`` (true adds the rule, false
removes it) and ``effective_at``. A rule matches its domain and all subdomains. Unless its path is
null or empty, it is restricted to that path and its subpaths. Host matching ignores case, user info, port and
trailing dot; paths are matched exactly, segment by segment.

The log is converted to validity intervals, and the point-in-time lookup runs as a binned equi-join. Each interval
is assigned to the one or two cells it overlaps in a time grid whose cell size is close to the interval's length.
A capture therefore joins to only a few intervals per rule, however often the rule has changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecast_lake.llm.documents import join_findings
from forecast_lake.llm.expressions import index_range
from forecast_lake.operators.joins import MAX_BROADCAST_BYTES, skew_join
from forecast_lake.operators.rows import with_pushdown_barrier
from forecast_lake.workspace import materialize, scratch_tables

_RULE_KEY = ("list_name", "domain", "path")
_URL_PATTERN = r"\A\s*+(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?+(?:[^/?#]*@)?(\[[^\]/]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#\s]*+)"
# Cell size grows by a factor of 2**_BITS_PER_GRID per grid level. Times are in microseconds.
_BITS_PER_GRID = 6
_COARSEST_GRID = 60
# Each rule's entries are sorted within spans of about 12 days.
_SPAN_BITS = 40
# Estimated broadcast size of an interval, excluding its strings.
_BYTES_PER_INTERVAL = 128


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the half-open intervals ``[valid_from, valid_to)`` during which each rule is listed.

    An interval runs from an addition to the rule's next entry; ``valid_to`` is null if there is none.
    Additions take precedence on timestamp ties. Entries missing a domain, timestamp or ``listed`` are ignored,
    and a null ``list_name`` is treated as an empty string.
    """
    changes = (
        entries.select(
            F.coalesce("list_name", F.lit("")).alias("list_name"),
            F.array_join(_split_host_labels(F.trim("domain")), ".").alias("domain"),
            F.array_join(_segments(F.coalesce("path", F.lit(""))), "/").alias("path"),
            F.col("effective_at").alias("valid_from"),
            "listed",
        )
        .dropna()
        .filter(F.col("domain") != "")
        .groupBy(*_RULE_KEY, "valid_from")
        .agg(F.max("listed").alias("listed"))
        .withColumn("span", F.shiftright(_to_epoch_micros("valid_from"), _SPAN_BITS))
    )
    # Avoid sorting a whole rule in one task: partition by span and close each with the next span's first entry.
    next_span_start = F.lead("valid_from").over(
        Window.partitionBy(*_RULE_KEY).orderBy("span")
    )
    span_starts = changes.groupBy(*_RULE_KEY, "span").agg(
        F.min("valid_from").alias("valid_from")
    )
    span_ends = span_starts.withColumn("valid_from", next_span_start).dropna()
    valid_to = F.lead("valid_from").over(
        Window.partitionBy(*_RULE_KEY, "span").orderBy("valid_from")
    )
    intervals = changes.unionByName(span_ends, allowMissingColumns=True).withColumn(
        "valid_to", valid_to
    )
    return intervals.filter("listed").select(*_RULE_KEY, "valid_from", "valid_to")


def flag_blocked_captures(
    captures: DataFrame, entries: DataFrame, capture_id: str = "page_id"
) -> DataFrame:
    """Add a ``blocked`` flag and the matching ``blocked_by`` rules, based on each row's ``url`` and ``fetched_at``.

    ``blocked_by`` holds sorted structs of ``list_name``, ``domain``, ``path`` and ``valid_from``. A capture
    with no host or no timestamp matches nothing. Duplicate rows get the same result.
    """
    key = F.struct(
        F.col(capture_id).alias("id"),
        F.xxhash64("url", _to_epoch_micros("fetched_at")).alias("capture_hash"),
    )
    with scratch_tables(captures.sparkSession) as write_scratch:
        binned_intervals = write_scratch(
            _bin_intervals(build_validity_intervals(entries)), "intervals"
        )
        row_bytes = (
            2 * F.octet_length("target")
            + F.octet_length("list_name")
            + _BYTES_PER_INTERVAL
        )
        max_depths = (
            F.max(F.size(parts))
            for parts in (_split_host_labels(F.col("domain")), _segments(F.col("path")))
        )
        total_bytes, max_labels, max_segments = (
            value or 0
            for value in binned_intervals.agg(F.sum(row_bytes), *max_depths).first()
        )

        def join_lookup(df: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
            if total_bytes <= MAX_BROADCAST_BYTES:
                return df.join(F.broadcast(lookup), keys)
            return skew_join(df, lookup, keys, "key")

        probes = _expand_url_join_keys(
            captures.select(
                key.alias("key"), "url", _to_epoch_micros("fetched_at").alias("at")
            ),
            max_labels,
            max_segments,
        )
        probes = join_lookup(
            probes, binned_intervals.select("target", "grid").distinct(), ["target"]
        )
        probes = probes.withColumn("cell", F.expr("shiftright(at, grid)"))
        matches = join_lookup(
            probes, binned_intervals, ["target", "grid", "cell"]
        ).filter("at BETWEEN first AND last")
        rules = F.sort_array(F.collect_set(F.struct(*_RULE_KEY, "valid_from"))).alias(
            "rules"
        )
        matched_rules = materialize(matches.groupBy("key").agg(rules), "url-verdicts")

    def build_output_columns(finding: Column) -> dict[str, Column]:
        return {
            "blocked_by": F.coalesce(finding["rules"], F.array()),
            "blocked": finding.isNotNull(),
        }

    return join_findings(captures, matched_rules, build_output_columns, key)


def _to_epoch_micros(time_col: str) -> Column:
    """Convert to epoch microseconds. Timezone-naive values are read as UTC, regardless of the session time zone."""
    has_timezone = F.typeof(time_col) == "timestamp"
    as_utc = F.concat(
        F.col(time_col).cast("timestamp_ntz").cast("string"), F.lit("Z")
    ).cast("timestamp")
    return F.unix_micros(
        F.when(has_timezone, F.col(time_col).cast("timestamp")).otherwise(as_utc)
    )


def _split_host_labels(host: Column) -> Column:
    return F.array_remove(F.split(F.lower(host), r"\."), "")


def _segments(path: Column) -> Column:
    return F.array_remove(F.split(path, "/"), "")


def _bin_intervals(intervals: DataFrame) -> DataFrame:
    """Bin each interval in the finest ``grid`` whose cell size fits it, adding its ``first`` and ``last`` microsecond."""
    last_micros = F.coalesce(_to_epoch_micros("valid_to"), F.lit(2**_COARSEST_GRID)) - 1
    with_bounds = intervals.withColumns(
        {"first": _to_epoch_micros("valid_from"), "last": last_micros}
    )
    grid = F.ceil(F.log2(F.expr("last - first + 1")) / _BITS_PER_GRID) * _BITS_PER_GRID
    return (
        with_bounds.withColumns(
            {
                "target": F.concat_ws("/", "domain", "path"),
                "grid": F.least(grid, F.lit(_COARSEST_GRID)),
            }
        )
        .withColumn("grid", F.col("grid").cast("int"))
        .withColumn(
            "cell",
            F.explode(
                F.expr("sequence(shiftright(first, grid), shiftright(last, grid))")
            ),
        )
    )


def _expand_url_join_keys(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each URL into one join key per domain suffix and path prefix, up to ``max_labels`` and ``max_segments``."""
    host = _split_host_labels(F.regexp_extract("url", _URL_PATTERN, 1))
    path = _segments(F.regexp_extract("url", _URL_PATTERN, 2))
    url_parts = captures.select(
        "key", "at", with_pushdown_barrier(host.alias("host"), path.alias("path"))
    )
    domain = F.array_join(F.slice("host", -F.col("up") - 1, F.col("up") + 1), ".")
    return (
        url_parts.withColumn(
            "up", F.explode(index_range(F.least(F.size("host"), F.lit(max_labels))))
        )
        .withColumn(
            "down",
            F.explode(index_range(F.least(F.size("path"), F.lit(max_segments)) + 1)),
        )
        .select(
            "key",
            "at",
            F.concat_ws(
                "/", domain, F.array_join(F.slice("path", 1, "down"), "/")
            ).alias("target"),
        )
    )
