"""Detect credentials in text, and distinguish live secrets from examples by how many owners share them.

A value shared by many owners is treated as an example copied from documentation. A random-looking value with a single
owner is probably live. Matched values are hashed before they leave the task that found them.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    inline,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from hamgam.llm.columns import text_key, whole_text
from hamgam.llm.frames import DOCUMENT_KEY, restore_columns, join_document_results
from hamgam.operators.joins import join_dimension
from hamgam.sources.folders import materialize

LIVE = "live"
WEAK = "weak"
SHARED = "shared"
EXAMPLE = "example"

CANDIDATE_SCHEMA = "start long, rank int, kind string, end long, value_start long, value_hash binary, looks_live boolean"
SECRET_BYTES = 112


@dataclass(frozen=True)
class Detector:
    """A regex, valid in both Python and RE2, ending in a `value` group that must be at least `min_length` long."""

    kind: str
    pattern: str
    min_length: int


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    Detector("access", r"(?P<value>AKIA[A-Z0-9]+)", 16),
    Detector("hex", r"(?P<value>[0-9a-f]{32,})", 32),
)
# Vendor-prefixed tokens, JSON web tokens, bearer headers, passwords in URLs, and private key bodies.
DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "vendor",
        r"\b(?P<value>(?:gh[oprsu]_|glpat-|xox[abprs]-|[rs]k_live_|sk-|AIza)[A-Za-z0-9_-]+)",
        24,
    ),
    Detector(
        "jwt",
        r"\b(?P<value>eyJ[A-Za-z0-9_-]{8,1000}\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+)",
        32,
    ),
    Detector("bearer", r"Bearer (?P<value>[A-Za-z0-9+/_.=~-]+)", 20),
    Detector("url", r"://[A-Za-z0-9_.-]+:(?P<value>[A-Za-z0-9+_.=%!-]+)@", 8),
    Detector("key", r"PRIVATE KEY-----\s+(?P<value>[A-Za-z0-9+/=\r\n]+)", 64),
)
# Common placeholders for real credentials.
PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|placeholder|change_?me|your|password|secret|xxxx",
    re.IGNORECASE,
)
MIN_BITS_PER_CHARACTER = 3.0


def scan_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    detectors: tuple[Detector, ...] = DETECTORS,
    min_example_owners: int = 3,
    min_example_repositories: int = 20,
) -> DataFrame:
    """Add `secrets`: each detector's leftmost non-overlapping matches, sorted by start and then by detector order.

    Each secret has a `kind`, the match's `start`, `end` and `value_start` as code point offsets, the distinct counts of
    the `repository` and `owner` columns across all rows containing the same value, and a `verdict`:

    - EXAMPLE: at least `min_example_owners` owners, or multiple owners and `min_example_repositories` repositories;
    - SHARED: multiple owners, but below those thresholds;
    - LIVE: a single owner, and the value looks random;
    - WEAK: a single owner, and the value is a placeholder or has low entropy.

    Null owners count as one owner, and an owner's null repositories as one repository. Duplicate rows do not affect
    the counts. A null doc_id is treated like any other id. Null or empty text yields an empty array, and an existing
    `secrets` column is overwritten.
    """
    scan_udf = arrow_udf(
        lambda texts: _find_batch_candidates(texts, detectors),
        f"array<struct<{CANDIDATE_SCHEMA}>>",
    )
    ownership_cols = xxhash64(owner).alias("owner"), xxhash64(repository).alias(
        "repository"
    )
    candidates = materialize(
        docs.select(
            "doc_id",
            text_key().alias("text_key"),
            *ownership_cols,
            inline(scan_udf(whole_text())),
        )
    )

    n_owners = col("n_owners")
    n_repositories = col("n_repositories")
    verdict = (
        when(
            (n_owners >= min_example_owners)
            | ((n_owners > 1) & (n_repositories >= min_example_repositories)),
            EXAMPLE,
        )
        .when(n_owners > 1, SHARED)
        .when(col("looks_live"), LIVE)
        .otherwise(WEAK)
    )
    secret = struct(
        "start",
        "rank",
        "kind",
        "end",
        "value_start",
        n_repositories,
        n_owners,
        verdict.alias("verdict"),
    )
    with_counts = join_dimension(
        candidates, _aggregate_ownership(candidates), "value_hash"
    )
    findings = with_counts.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set(secret)).alias("secrets")
    )
    joined = join_document_results(docs, findings, SECRET_BYTES * size("secrets"))
    return restore_columns(
        joined, secrets=transform(coalesce("secrets", array()), _without_rank)
    )


def _aggregate_ownership(candidates: DataFrame) -> DataFrame:
    """Count repositories and owners per value. Each step combines map-side, so hot keys do not overload a task."""
    ownership = candidates.select("value_hash", "owner", "repository").distinct()
    by_owner = ownership.groupBy("value_hash", "owner").count()
    return by_owner.groupBy("value_hash").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )


def _without_rank(secret: Column) -> Column:
    return secret.dropFields("rank")


def _find_batch_candidates(
    texts: pa.Array, detectors: tuple[Detector, ...]
) -> pa.Array:
    candidates = [[] for _ in range(len(texts))]
    for rank, detector in enumerate(detectors):
        # Prefilter the batch with the much faster RE2, so Python only scans texts that have a match.
        has_match = pc.match_substring_regex(texts, detector.pattern).to_numpy(
            zero_copy_only=False
        )
        for row in np.flatnonzero(has_match):
            candidates[row].extend(_find_candidates(texts[row].as_py(), detector, rank))
    fields = {
        "start": pa.int64(),
        "rank": pa.int32(),
        "kind": pa.string(),
        "end": pa.int64(),
        "value_start": pa.int64(),
        "value_hash": pa.binary(),
        "looks_live": pa.bool_(),
    }
    return pa.array(candidates, pa.list_(pa.struct(fields)))


def _find_candidates(text: str, detector: Detector, rank: int) -> Iterator[tuple]:
    for match in re.finditer(detector.pattern, text, re.ASCII):
        value = match["value"]
        if len(value) >= detector.min_length:
            value_hash = hashlib.sha256(value.encode()).digest()
            yield match.start(), rank, detector.kind, match.end(), match.start(
                "value"
            ), value_hash, _looks_random(value)


def _looks_random(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= MIN_BITS_PER_CHARACTER and not PLACEHOLDER_PATTERN.search(value)
