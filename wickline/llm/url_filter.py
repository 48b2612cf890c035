"""URL filtering against allowlists and blocklists of any size.

Rules and blocklisted URLs are stored as canonical keys in a blocked Bloom filter. Each URL probes the filter with
every key that could match it, and skips the join if all of them miss. Only the possible hits go through an exact
hash join with the keys, which removes false positives and selects the longest matching rule.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.bloom import BlockedBloomFilter
from wickline.operators.joins import LookupTable
from wickline.scratch import materialize

RULE_SCHEMA = "verdict string, host string, path string"
ALLOW, BLOCK = "allow", "block"
MAX_RULE_LENGTH = 2048
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    filter_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased, and the path
    continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule (``RULE_SCHEMA``) matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest matching rule determines the verdict; ties are broken by the longer host, then in favour of ``block``.
    Rules without a host are ignored, and a null path matches all paths. If no rule matches, ``rule`` is null and
    the URL is blocked only if it is in ``blocked_urls`` (column ``url``), ignoring scheme, fragment and host case.

    ``filter_bytes`` caps the size of the Bloom filter and never affects a verdict. Ids are passed through,
    even if null or duplicated. Empty input returns no rows, and empty lists allow every URL.
    """
    entries = _build_rule_entries(rules)
    if blocked_urls is not None:
        blocklist = blocked_urls.select(
            _canonical_url_key(F.col("url")).alias("key"), F.lit(BLOCK).alias("verdict")
        )
        entries = entries.unionByName(
            blocklist.filter(F.col("key").isNotNull()), allowMissingColumns=True
        )
    ranked_rule = F.struct(
        F.length("rule").alias("length"), "depth", "verdict", "rule", "path_length"
    )
    entries = materialize(
        entries.groupBy("key").agg(F.max(ranked_rule).alias("ruling"))
    )
    bloom = BlockedBloomFilter.of(entries.select("key"), max_bytes=filter_bytes)

    url = F.col("url")
    parsed = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url")
    ).withColumns({"host": _extract_host(url), "path": _extract_url_part(url, 2)})
    keys = F.array_compact(
        F.array_append(_candidate_rule_keys(entries), _canonical_url_key(url))
    )
    probed_pages = materialize(
        parsed.withColumn("keys", keys).select(
            "page_id", "host", "path", bloom.possible(F.col("keys")).alias("hits")
        )
    )
    candidates = probed_pages.filter(F.size("hits") > 0)
    # Deduplicate before the join, so pages with the same possible hits (e.g. from one site) share one lookup.
    lookup_keys = (
        candidates.select("hits").distinct().withColumn("key", F.explode("hits"))
    )
    matches = LookupTable(entries, ["key"], stored=True).join(
        lookup_keys, spread_by="hits"
    )
    best_matches = LookupTable(
        matches.groupBy("hits").agg(F.max("ruling").alias("ruling")), ["hits"]
    )
    return (
        best_matches.join(candidates, "left", spread_by="page_id")
        .unionByName(probed_pages.filter(F.size("hits") == 0), allowMissingColumns=True)
        .select(
            "page_id",
            "host",
            "path",
            "ruling.rule",
            F.coalesce("ruling.verdict", F.lit(ALLOW)).alias("verdict"),
        )
    )


def _build_rule_entries(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule = F.concat(host, path)
    is_valid = (
        F.col("verdict").isin(ALLOW, BLOCK)
        & (F.length(rule) <= MAX_RULE_LENGTH)
        & path.rlike("^(/|$)")
    )
    error_message = f"A rule must allow or block, start its path with a slash and fit {MAX_RULE_LENGTH} characters: "
    return rules.filter(host != "").select(
        rule.alias("key"),
        rule.alias("rule"),
        F.when(is_valid, F.col("verdict"))
        .otherwise(F.raise_error(F.concat(F.lit(error_message), rule)))
        .alias("verdict"),
        F.size(F.split(host, r"\.")).alias("depth"),
        F.length(path).alias("path_length"),
    )


def _candidate_rule_keys(entries: DataFrame) -> Column:
    """Build the keys of all rules that could match ``host`` and ``path``, one per distinct rule shape.

    A shape is a (host label count, path length) pair, so the maximum rule length bounds the number of shapes.
    """
    distinct_shapes = (
        entries.filter(F.col("ruling.rule").isNotNull())
        .select("ruling.depth", "ruling.path_length")
        .distinct()
    )
    shapes = F.from_json(
        F.lit(str(sorted(map(list, distinct_shapes.collect())))), "array<array<int>>"
    )

    def build_key(shape: Column) -> Column:
        host_suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape[0]
        )
        return F.concat(host_suffix, F.left("path", shape[1]))

    return F.array_distinct(F.transform(shapes, build_key))


def _canonical_url_key(url: Column) -> Column:
    """Return the canonical URL with a trailing ``#`` to avoid collisions with rule keys, or null if it has no host."""
    path = F.coalesce(F.nullif(_extract_url_part(url, 2), F.lit("")), F.lit("/"))
    return F.concat(
        F.nullif(_extract_host(url), F.lit("")),
        path,
        _extract_url_part(url, 3),
        F.lit("#"),
    )


def _extract_host(url: Column) -> Column:
    return _lower_ascii(_extract_url_part(url, 1))


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
