"""Classify URLs against a blocklist and host/path rules using a blocked Bloom filter.

Each URL expands to a few lookup keys: its canonical form, and every combination of a parent domain
and a parent directory. Tasks probe a broadcast Bloom filter of all blocklist and rule keys. Only
candidate matches go through an exact hash join, which removes false positives, so the blocklist
can be of any size and URLs ruled out by the filter are never shuffled.
"""

import math
import string

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfold.llm import bloom
from recordfold.llm.words import list_array
from recordfold.operators.joins import MAX_BROADCAST_ROWS
from recordfold.scratch import materialize, materialize_with_count, scratch_table

KEYS_PER_SHARD = 1_000_000
# Query parameters used only for traffic attribution.
TRACKING_PARAMETER = "^(utm_[^=]*|fbclid|gclid|msclkid)(=|$)"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index), F.lit(""))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text after the first `://` up to `/`, `?` or `#`, or ''."""
    return _lower_ascii(_extract_url_part(url, 1))


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, `www.`, default port, fragment, tracking parameters, and repeated
    or trailing slashes, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = F.regexp_replace(_extract_url_part(url, 2), "/(?=/|$)", "")
    query_params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER),
    )
    query = F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def _page_key(canonical: Column) -> Column:
    """Build a page key. Hosts never contain `#`, so the prefix avoids collisions with rule keys."""
    return F.concat(F.lit("#"), canonical)


def _get_url_depths() -> tuple[Column, Column]:
    """Return the number of labels in `host` and the number of slashes in `path`."""
    return F.regexp_count("host", F.lit(r"\.")) + 1, F.regexp_count("path", F.lit("/"))


def _build_filter_entries(blocklist: DataFrame, rules: DataFrame) -> DataFrame:
    """Union blocklisted pages and rules with their join keys. A rule's key is host + directory."""
    pages = (
        blocklist.select(_page_key(canonical_url(F.col("url"))).alias("key"))
        .dropna()
        .distinct()
    )
    rules = rules.select(
        _lower_ascii(F.col("host")).alias("host"), "path", "verdict"
    ).dropna()
    directory = F.regexp_extract("path", "(?s)^.*/", 0)
    rules = rules.withColumns(
        {"key": F.concat("host", directory), "rule": F.concat("host", "path")}
    )
    return rules.unionByName(
        pages.withColumn("verdict", F.lit("block")), allowMissingColumns=True
    )


def _build_lookup_keys(max_labels: int, max_slashes: int) -> Column:
    """Build a URL's lookup keys, up to the maximum host and path depth of the rules."""
    n_labels, n_slashes = _get_url_depths()
    domains = F.transform(
        F.sequence(F.lit(1), F.least(n_labels, F.lit(max_labels))),
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )

    def get_directory(depth: Column) -> Column:
        path_prefix = F.call_function(
            "substring_index", F.col("path"), F.lit("/"), depth
        )
        return F.when(depth > 0, F.concat(path_prefix, F.lit("/"))).otherwise("")

    dirs = F.transform(
        F.sequence(F.lit(0), F.least(n_slashes, F.lit(max_slashes))), get_directory
    )
    prefixes = F.transform(
        domains, lambda host: F.transform(dirs, lambda d: F.concat(host, d))
    )
    return F.array_compact(
        F.array_append(F.flatten(prefixes), _page_key(F.col("canonical_url")))
    )


def _broadcast_bloom_filter(
    entries: DataFrame, n_entries: int, bits_per_key: float
) -> Broadcast:
    def build_shard(group_key: tuple, table: pa.Table) -> pa.Table:
        blocks = bloom.build_shard(
            table["hash"].to_numpy().view(np.uint64), bits_per_key
        )
        return pa.table({"shard": [group_key[0].as_py()], "blocks": [blocks]})

    n_shards = max(1, math.ceil(n_entries / KEYS_PER_SHARD))
    hashes = entries.select(F.xxhash64("key").alias("hash")).distinct()
    groups = hashes.withColumn("shard", F.pmod("hash", F.lit(n_shards))).groupBy(
        "shard"
    )
    with scratch_table(
        groups.applyInArrow(build_shard, "shard long, blocks binary"), "bloom"
    ) as shards:
        filter_data = bloom.concatenate(shards, "blocks", n_shards)
    return entries.sparkSession.sparkContext.broadcast(filter_data)


def _filter_candidate_keys(keys: Column, bloom_broadcast: Broadcast) -> Column:
    @F.arrow_udf("array<boolean>")
    def probe(hash_lists: pa.Array) -> pa.Array:
        bloom_filter = bloom.BlockedBloom(*bloom_broadcast.value)
        hashes = hash_lists.flatten().to_numpy()
        hits = bloom_filter.may_hold(
            hashes.view(np.uint64), hashes % (len(bloom_filter.starts) - 1)
        )
        return list_array(hits, hash_lists.value_lengths().to_numpy())

    hit_mask = probe(F.transform(keys, lambda key: F.xxhash64(key)))
    return F.array_compact(
        F.zip_with(hit_mask, keys, lambda is_hit, key: F.when(is_hit, key))
    )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: DataFrame,
    bits_per_key: float = 16,
    max_filter_bytes: int = 256 << 20,
) -> DataFrame:
    """Map `pages` (page_id, url) to rows of page_id, host, path, rule, verdict and canonical_url.

    A row of `rules` (host, path, verdict) matches URLs on its host or any subdomain by path prefix.
    The longest matching rule applies, with `block` taking precedence on ties. If no rule matches,
    `rule` is null and the verdict is `block` if the URL has the same canonical form as a `url` in
    `blocklist`, otherwise `allow`. The Bloom filter is capped at `max_filter_bytes`: a larger list
    gets fewer bits per key, which sends more URLs to the join but does not affect the results.

    A URL that is null or lacks `://` has an empty host and path and is allowed. Blocklist rows and
    rules containing nulls are ignored. Duplicate pages produce duplicate rows, and empty lists
    block nothing. URLs are never truncated, extra columns are ignored, and empty input produces
    no rows.
    """
    entries, n_entries = materialize_with_count(
        _build_filter_entries(blocklist, rules), "url-list"
    )
    bits_per_key = min(bits_per_key, 8 * max_filter_bytes / max(1, n_entries))
    bloom_broadcast = _broadcast_bloom_filter(entries, n_entries, bits_per_key)
    max_labels, max_slashes = entries.agg(*map(F.max, _get_url_depths())).first()

    url = F.col("url")
    parsed = pages.select(
        F.monotonically_increasing_id().alias("row"),
        "page_id",
        extract_host(url).alias("host"),
        _extract_url_part(url, 2).alias("path"),
        canonical_url(url).alias("canonical_url"),
    )
    keyed = parsed.withColumn(
        "keys", _build_lookup_keys(max_labels or 1, max_slashes or 0)
    )
    probed = materialize(
        keyed.withColumn(
            "keys", _filter_candidate_keys(F.col("keys"), bloom_broadcast)
        ),
        "urls",
    )

    entry = F.struct(F.length("rule").alias("length"), "verdict", "rule", "path")
    lookup = entries.select("key", entry.alias("entry"))
    lookup = lookup.hint(
        "broadcast" if n_entries <= MAX_BROADCAST_ROWS else "shuffle_hash"
    )
    is_match = F.col("entry.rule").isNull() | F.col("path").startswith(
        F.col("entry.path")
    )
    checked_candidates = (
        probed.withColumn("key", F.explode("keys"))
        .join(lookup, "key", "left")
        .groupBy(parsed.columns)
        .agg(F.max(F.when(is_match, F.col("entry"))).alias("entry"))
    )
    unmatched = probed.filter(F.size("keys") == 0).drop("keys")
    verdict = F.coalesce("entry.verdict", F.lit("allow")).alias("verdict")
    return checked_candidates.unionByName(unmatched, allowMissingColumns=True).select(
        "page_id", "host", "path", "entry.rule", verdict, "canonical_url"
    )
