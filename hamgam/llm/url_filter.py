"""URL filtering against allowlists and blocklists of any size, using only column functions and joins.

Each URL is expanded into the few rule keys that could match it. A blocked Bloom filter of the rules drops nearly
all candidates before the shuffle, and an exact hash join removes the remaining false positives. Pages that
match no rule are rarely shuffled, regardless of how many other pages match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    inline,
    left,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hamgam.llm.columns import ascii_lower
from hamgam.llm.frames import prefix_columns, restore_columns
from hamgam.operators.bloom import BlockedBloom
from hamgam.operators.joins import join_sparse
from hamgam.sources.folders import materialize

ALLOW = "allow"
BLOCK = "block"

URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETER_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|$)"

# Join key of the rule table. `whole` is true for an exact URL match and false for a path prefix rule.
RULE_KEY = ["host", "path", "whole"]


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if null or without `://`."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if null or without `://`."""
    return _extract_url_part(url, 2)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    bits_per_entry: float = 16,
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to a DataFrame with a `url` column.

    A row of `rules` (host, path, verdict) matches its host and all subdomains by path prefix. The longest matching
    rule sets the verdict; ties go to the longer host, then to BLOCK. If no rule matches, `rule` is null and the
    verdict is BLOCK only if `blocked_urls` (url) contains the same canonical URL. Canonicalisation ignores the
    scheme, `www.`, default ports, trailing slashes, tracking parameters, parameter order and the fragment.

    Null and malformed URLs are allowed. Duplicate rows get the same verdict. A null rule path matches all paths, and
    entries without a host or verdict are ignored. Empty lists allow all URLs. Existing output columns are overwritten.
    """
    rule_table = materialize(_build_rule_table(rules, blocked_urls))
    key_hash = xxhash64(*RULE_KEY)
    candidates = _candidate_rule_keys(
        pages.select("url").filter(col("url").isNotNull()), rule_table
    )
    bloom_hits = BlockedBloom.of(rule_table, key_hash, bits_per_entry).possible_hits(
        candidates, key_hash
    )
    matches = bloom_hits.distinct().join(rule_table.hint("shuffle_hash"), RULE_KEY)

    rule = when(~col("whole"), concat("host", "path")).alias("rule")
    best_match = F.max(struct(F.length(rule), F.length("host"), "verdict", rule))
    verdicts = materialize(
        matches.groupBy("url").agg(
            best_match["rule"].alias("rule"), best_match["verdict"].alias("verdict")
        )
    )

    url = col("own_url")
    joined = join_sparse(
        prefix_columns(pages, "url"), verdicts, ["url"], "left", 2 * octet_length("url")
    )
    verdict = coalesce("verdict", lit(ALLOW))
    return restore_columns(
        joined,
        host=url_host(url),
        path=url_path(url),
        rule=col("rule"),
        verdict=verdict,
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, URL_PATTERN, group_index), lit(""))


def _build_rule_key(host: Column, path: Column, whole: bool) -> Column:
    return struct(host.alias("host"), path.alias("path"), lit(whole).alias("whole"))


def _canonical_url_key(url: Column) -> Column:
    host = regexp_replace(url_host(url), r"^www\.|\.?(:80|:443)?\z", "")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = nullif(array_join(array_sort(parameters), "&"), lit(""))
    return _build_rule_key(
        host, concat_ws("?", rtrim(url_path(url), lit("/")), query), whole=True
    )


def _build_rule_table(rules: DataFrame, blocked_urls: DataFrame | None) -> DataFrame:
    rule_key = _build_rule_key(
        ascii_lower(col("host")), coalesce("path", lit("")), whole=False
    )
    entries = rules.select(rule_key.alias("entry"), "verdict")
    if blocked_urls is not None:
        entries = entries.union(
            blocked_urls.select(_canonical_url_key(col("url")), lit(BLOCK))
        )
    valid_entries = entries.select("entry.*", "verdict").filter(
        (col("host") != "") & col("verdict").isNotNull()
    )
    return valid_entries.groupBy(*RULE_KEY).agg(F.max("verdict").alias("verdict"))


def _candidate_rule_keys(urls: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Explode each `url` into RULE_KEY candidates: its canonical URL and its (host suffix, path prefix) pairs.

    Only label counts and path lengths that occur in a rule are generated, so the longest rule bounds both sets.
    """
    is_prefix_rule = ~col("whole")
    depths, lengths, has_exact_urls = rule_table.agg(
        collect_set(when(is_prefix_rule, size(split("host", r"\.")))),
        collect_set(when(is_prefix_rule, F.length("path"))),
        bool_or("whole"),
    ).first()

    def filter_up_to(limit: Column, values: list[int]) -> Column:
        return F.filter(
            lit(sorted(values)).cast("array<int>"), lambda value: value <= limit
        )

    url = col("url")
    labels = col("labels")
    path = col("path")
    hosts = transform(
        filter_up_to(size(labels), depths),
        lambda depth: array_join(F.slice(labels, -depth, depth), "."),
    )
    paths = transform(
        filter_up_to(F.length(path), lengths), lambda length: left(path, length)
    )
    keys = flatten(
        transform(
            hosts,
            lambda suffix: transform(
                paths, lambda prefix: _build_rule_key(suffix, prefix, False)
            ),
        )
    )
    if has_exact_urls:
        keys = array_append(keys, _canonical_url_key(url))
    parsed = urls.select(
        url, split(url_host(url), r"\.").alias("labels"), url_path(url).alias("path")
    )
    return parsed.select(url, inline(keys))
