"""Allow and block URLs by host and path rules, as a sort-merge range join using built-in functions.

With its labels reversed, a host shares a prefix with all its subdomains, and the keys with a given
prefix form an interval in sort order. These intervals are either nested or disjoint, so a sweep
line over the sorted endpoints and URLs can track the active rules on a stack. One sweep matches
URLs to rule hosts, and a second matches the rule paths for each of those hosts. Neither the rules
nor the URLs of a single host have to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.guards import InputError
from tidebook.llm.frames import ascii_lower, with_lookup_columns
from tidebook.operators.joins import union_by_name
from tidebook.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# This byte never occurs in UTF-8, so appending it gives an upper bound for all keys with a prefix.
_INTERVAL_END = b"\xff"

_PUSH, _LOOK, _POP = 1, 0, -1


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matched ``rule`` and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` ("allow" or "block"). A rule matches URLs on
    its host or any subdomain whose path starts with the rule's path. The match with the longest
    combined host and path takes precedence; ties go to the longer host, then to "block". If no rule
    matches, ``rule`` is null and the verdict is ``default``. Host matching is ASCII
    case-insensitive, and path matching is case-sensitive.

    A null URL, or one without ``://``, has an empty host and path. Duplicate pages are preserved.
    Rules without a host or verdict are ignored, and a rule without a path covers the whole host.
    """
    rules = rules.select(
        ascii_lower("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    ).where((F.col("host") != "") & F.col("verdict").isNotNull())
    max_path_length, invalid_verdict_count = rules.agg(
        F.zeroifnull(F.max(F.length("path"))),
        F.count_if(~F.col("verdict").isin(ALLOW, BLOCK)),
    ).first()
    if invalid_verdict_count or default not in (ALLOW, BLOCK):
        raise InputError(f"a verdict must be {ALLOW!r} or {BLOCK!r}")

    url = F.coalesce("url", F.lit(""))
    url_parts = {
        "host": ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)),
        "path": F.regexp_extract(url, _HOST_AND_PATH, 2),
    }
    parsed = pages.withColumns(url_parts)
    # Characters beyond the longest rule path cannot affect the verdict, so truncate and deduplicate.
    address = F.struct("host", F.substring("path", 1, max_path_length).alias("path"))
    decisions = _resolve_rules(
        parsed.select(address.alias("address")).distinct(), rules
    )

    def build_verdict_columns(decision: Column) -> dict[str, Column]:
        verdict = F.coalesce(decision["verdict"], F.lit(default))
        return {"rule": decision["rule"], "verdict": verdict}

    return with_lookup_columns(parsed, address, decisions, build_verdict_columns)


def match_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each ``point`` with a ``stack`` of its matching prefixes' values, shortest prefix first.

    ``points`` has a string ``key`` and a ``point``; ``prefixes`` has a unique ``key`` and a
    ``value``. Both are range-partitioned together, and the partitions are swept in parallel.
    """
    position = F.col("key").cast("binary")
    end = F.concat(position, F.lit(_INTERVAL_END))
    endpoints = F.array(
        F.struct(position.alias("position"), F.lit(_PUSH).alias("step")),
        F.struct(end.alias("position"), F.lit(_POP).alias("step")),
    )
    events = union_by_name(
        prefixes.select("key", "value", F.inline(endpoints)),
        points.select(position.alias("position"), F.lit(_LOOK).alias("step"), "point"),
    )
    sort_keys = [F.col("position"), F.desc("step")]
    partitioned = events.repartitionByRange(*sort_keys, F.xxhash64("point"))
    events = materialize(
        partitioned.withColumn("range", F.spark_partition_id()), "sweep"
    )

    # Initialise each partition's stack by replaying pushes for intervals still open at its start.
    open_prefixes = (
        events.where(F.col("step") != _LOOK)
        .groupBy("key", "value")
        .agg(F.min("range").alias("first"), F.max("range").alias("last"))
        .where(F.col("first") < F.col("last"))
        .select(
            position.alias("position"),
            F.lit(_PUSH).alias("step"),
            "value",
            F.explode(F.sequence(F.col("first") + 1, "last")).alias("range"),
        )
    )
    events = union_by_name(events, open_prefixes)
    window = (
        Window.partitionBy("range")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.sum("step").over(window).cast("int").alias("depth")
    max_depth = (
        events.where(F.col("step") != _LOOK)
        .select(depth)
        .agg(F.max("depth"))
        .first()[0]
    )

    def get_stack_value(level: int) -> Column:
        """Return the last value pushed at ``level``. Pops only decrement the depth."""
        is_push = (F.col("step") == _PUSH) & (F.col("depth") == level)
        return F.last(F.when(is_push, F.col("value")), ignorenulls=True).over(window)

    stack_values = F.array(
        *(get_stack_value(level) for level in range(1, (max_depth or 1) + 1))
    )
    return (
        events.select("*", depth)
        .withColumn("stack", F.slice(stack_values, 1, F.col("depth")))
        .where(F.col("step") == _LOOK)
        .select("point", "stack")
    )


def _resolve_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``key``, ``rule`` and ``verdict`` for each address that matches a rule."""
    host, path = F.col("host"), F.col("path")
    host_matches = match_prefixes(
        addresses.select(
            _host_key(F.col("address.host")), F.col("address").alias("point")
        ),
        rules.select(_host_key(host), host.alias("value")).distinct(),
    ).select("point", F.explode("stack").alias("host"))

    # Rules are ranked by these fields in order; "block" sorts after "allow".
    precedence = F.struct(
        F.length(F.concat(host, path)).alias("length"),
        F.length(host).alias("host_length"),
        "verdict",
        F.concat(host, path).alias("rule"),
    )
    path_matches = match_prefixes(
        host_matches.select(_path_key(host, F.col("point.path")), "point"),
        rules.groupBy(_path_key(host, path)).agg(F.max(precedence).alias("value")),
    )
    return (
        path_matches.where(F.size("stack") > 0)
        .groupBy(F.col("point").alias("key"))
        .agg(F.max(F.array_max("stack")).alias("best"))
        .select("key", "best.rule", "best.verdict")
    )


def _host_key(host: Column) -> Column:
    """Convert ``www.example.org`` to ``org.example.www.``; the final dot marks a label boundary."""
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")
    ).alias("key")


def _path_key(host: Column, path: Column) -> Column:
    """Concatenate host and path with a delimiter that cannot occur in either URL component."""
    return F.concat(host, F.lit("?"), path).alias("key")
