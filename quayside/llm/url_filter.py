"""URL filtering with a small set of allow/block rules and a blocklist of any size.

A blocked Bloom filter of the canonical blocklist URLs is broadcast and rules out most pages
map-side. Only the possible hits are shuffled, for an exact hash join with the blocklist.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_sort,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    rtrim,
    shiftright,
    split,
    struct,
    when,
    xxhash64,
)

from quayside.frames import column, with_column_evaluated_once
from quayside.llm.corpus import ascii_lower, materialize
from quayside.operators.joins import salted_join

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# User and password, a leading "www.", a trailing dot, and the default ports.
_HOST_STRIP_PATTERN = r"(?s)\A(?:.*@)?(?:www\.)?|\.?(?::80|:443|:)?\z"
# Query parameters that only track the traffic source.
_TRACKING_PARAM_PATTERN = r"(?i)\A(?:utm_[a-z]+|gclid|fbclid|msclkid)(?:=|\z)"

# A block is one cache line of eight 64-bit words, and a URL sets one bit in each word.
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(
                f"A rule's verdict is allow or block, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        host_suffix = ascii_lower(lit(f".{self.host}"))
        return concat(lit("."), host).endswith(host_suffix) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and a slash, ``?`` or ``#``, lowercasing A-Z."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host, up to a ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, user, ``www.``, default port, trailing slash, fragment and tracking
    parameters, and sorts the remaining query parameters.
    """
    host = nullif(regexp_replace(url_host(url), _HOST_STRIP_PATTERN, ""), lit(""))
    params = array_remove(split(_extract_url_part(url, 3), "&"), "")
    query = array_join(
        array_sort(
            F.filter(params, lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN))
        ),
        "&",
    )
    path = rtrim(url_path(url), lit("/"))
    return concat(host, concat_ws("?", path, nullif(query, lit(""))))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Iterable[Rule] = (),
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    bits_per_url: int = 16,
    filter_bytes: int = 32 << 20,
) -> DataFrame:
    """Allow or block each page by its longest matching rule, falling back to ``blocklist``.

    ``blocklist`` has a ``url`` column. Returns, for every row of ``pages``: ``page_id``, ``host``,
    ``path``, ``rule`` (or null), ``verdict``, ``canonical_url``, ``possible_hit`` (Bloom filter
    match) and ``listed`` (exact match). The filter is capped at ``filter_bytes``; a larger
    blocklist sends more false positives to the join but doesn't change the verdicts.

    A URL that is null or lacks ``://`` has an empty host and path, is never listed and is allowed.
    Between rules of equal length, block takes precedence. The blocklist is deduplicated, duplicate
    pages are preserved, either input may be empty, and other columns are ignored.
    """
    blocked_urls = blocklist.select(canonical_url(col("url")).alias("canonical_url"))
    blocked_urls = materialize(blocked_urls.distinct().dropna())
    required_blocks = math.ceil(blocked_urls.count() * bits_per_url / _BLOCK_BITS)
    block_index, masks = _bloom_filter_bits(
        max(1, min(required_blocks, 8 * filter_bytes // _BLOCK_BITS))
    )
    bloom_filter = blocked_urls.groupBy(block_index.alias("block")).agg(
        array(*map(bit_or, masks)).alias("words")
    )

    urls = pages.select(
        column(id_column).alias("page_id"), column(url_column).alias("url")
    )
    urls = with_column_evaluated_once(urls, "canonical_url", canonical_url(col("url")))
    bit_checks = [col("words")[i].bitwiseAND(mask) != 0 for i, mask in enumerate(masks)]
    is_possible_hit = coalesce(
        reduce(and_, bit_checks, col("canonical_url").isNotNull()), lit(False)
    )
    probed = materialize(
        urls.join(broadcast(bloom_filter), block_index == col("block"), "left")
        .withColumn("possible_hit", is_possible_hit)
        .drop("block", "words")
    )

    lookup = blocked_urls.withColumn("listed", lit(True))
    candidates = probed.where("possible_hit")
    verified = salted_join(
        candidates, lookup, ["canonical_url"], "left", strategy="shuffle_hash"
    )
    classified = verified.unionByName(
        probed.where("NOT possible_hit"), allowMissingColumns=True
    )
    classified = classified.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    classified = classified.withColumn("ruling", _match_longest_rule(rules)).fillna(
        {"listed": False}
    )
    blocklist_verdict = when(col("listed"), "block").otherwise("allow")
    return classified.select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        coalesce("ruling.verdict", blocklist_verdict).alias("verdict"),
        "canonical_url",
        "possible_hit",
        "listed",
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))


def _bloom_filter_bits(num_blocks: int) -> tuple[Column, list[Column]]:
    """Return the block index of ``canonical_url`` and its bit mask for each word of that block."""
    bit_hash = xxhash64(lit("bits"), "canonical_url")
    positions = (
        shiftright(bit_hash, 6 * i).bitwiseAND(63) for i in range(_BLOCK_WORDS)
    )
    one = lit(1).cast("bigint")
    masks = [
        call_function("shiftleft", one, position.cast("int")) for position in positions
    ]
    return pmod(xxhash64("canonical_url"), num_blocks), masks


def _match_longest_rule(rules: Iterable[Rule]) -> Column:
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    rule_matches = [
        when(
            rule.fits(col("host"), col("path")),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted_rules
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
