"""Secret scanning that classifies credentials by how many owners and repositories contain them.

A key published by many unrelated owners is treated as a documentation example. A key with a single
owner is probably real, however many repositories contain it. Tasks emit only hashes of the values.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillstream.llm.corpus import select_texts_with_id, map_blocks
from tillstream.operators.joins import lookup_join
from tillstream.storage.scratch import materialize


class SecretRule(NamedTuple):
    """A regex whose last group captures a candidate value of at least `min_length` characters."""

    kind: str
    pattern: str
    min_length: int


# Patterns whose matches are always reported.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        12,
    ),
    SecretRule("access", r"(AKIA[A-Z0-9]+)", 18),
    SecretRule("hex", r"([0-9a-f]{16,})", 16),
)
# Well-known token formats whose matches are reported unless classified as examples.
EXTRA_RULES = (
    SecretRule(
        "vendor",
        r"\b((?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]+)",
        20,
    ),
    SecretRule("bearer", r"\bBearer\x20+([A-Za-z0-9+/_.=~-]+)", 20),
    SecretRule("url", r"://[^\x00-\x20/:@]+:([^\x00-\x20/@]+)@", 8),
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\r\n]+)", 64
    ),
)
RULES = BASE_RULES + EXTRA_RULES
# Keywords that identify a value as a placeholder.
_PLACEHOLDER_PATTERN = re.compile(
    "example|sample|dummy|change_?me|placeholder|your[_-]|xxxx", re.I
)
_MIN_ENTROPY_BITS = 2.5

_CANDIDATE_SCHEMA = (
    "doc_id bigint, owner string, repository string, kind string, start bigint, end bigint, "
    "value_start bigint, value_end bigint, value_sha256 string, looks_random boolean"
)


def find_secrets(
    documents: DataFrame,
    owner: str = "owner",
    repository: str = "repository",
    min_example_owners: int = 3,
    min_example_repos: int = 5,
) -> DataFrame:
    """Scan documents for secrets and return one row per finding.

    Each row has the `doc_id`, `kind` and offsets of the match, plus the value's hash, owner and
    repository counts, and verdict. `start` and `end` delimit the full match, and `value_start` and
    `value_end` the part to redact. Offsets are in code points and end-exclusive.

    `owner` and `repository` name the columns that identify a document's source. A value is an
    `example` if it has at least `min_example_owners` owners and `min_example_repos` repositories.
    Otherwise it is a `placeholder` if it doesn't look random, `live` if it has one owner, and
    `shared` if it has several.

    Rows without an id are dropped, null and empty texts have no findings, and long texts are not
    truncated. All null owners count as one, as do an owner's null repositories. Duplicate rows do
    not affect the result. Other columns are ignored, and empty input returns an empty result.
    """
    texts = select_texts_with_id(documents, owner=owner, repository=repository)
    texts = texts.withColumns(
        {name: col(name).cast("string") for name in texts.columns[2:]}
    )
    candidates = materialize(map_blocks(texts, _scan_block, _CANDIDATE_SCHEMA, 1 << 22))

    # Each step partially aggregates before its shuffle, so very common values don't cause skew.
    sources = candidates.select("value_sha256", "owner", "repository").distinct()
    counts = sources.groupBy("value_sha256", "owner").count().groupBy("value_sha256")
    counts = counts.agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )

    n_owners = col("n_owners")
    n_repositories = col("n_repositories")
    verdict = (
        when(
            (n_owners >= min_example_owners) & (n_repositories >= min_example_repos),
            "example",
        )
        .when(~col("looks_random"), "placeholder")
        .when(n_owners == 1, "live")
        .otherwise("shared")
    )
    findings = lookup_join(
        candidates.drop("owner", "repository").distinct(), counts, "value_sha256"
    )
    findings = findings.withColumn("verdict", verdict).drop("looks_random")
    is_base_rule = col("kind").isin([rule.kind for rule in BASE_RULES])
    return findings.where(is_base_rule | (col("verdict") != "example"))


def _scan_block(block: pa.RecordBatch) -> list:
    """Prefilter texts with one linear-time regex search, then extract spans from the few hits."""
    combined_pattern = "|".join(rule.pattern for rule in RULES)
    block = block.filter(pc.match_substring_regex(block["text"], combined_pattern))
    candidates = [
        (
            row,
            rule.kind,
            *match.span(),
            *match.span(match.re.groups),
            *_hash_and_classify(value),
        )
        for row, text in enumerate(block["text"].to_pylist())
        for rule in RULES
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(value := match.groups()[-1]) >= rule.min_length
    ]
    rows, *match_columns = zip(*candidates) if candidates else [()] * 8
    return [
        *block.drop_columns("text").take(pa.array(rows, pa.int64())).columns,
        *match_columns,
    ]


def _hash_and_classify(value: str) -> tuple[str, bool]:
    """Return the value's SHA-256 hash and whether the value looks random."""
    char_probs = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in char_probs)
    is_placeholder = (
        entropy < _MIN_ENTROPY_BITS
        or value.isdigit()
        or _PLACEHOLDER_PATTERN.search(value)
    )
    return sha256(value.encode()).hexdigest(), not is_placeholder
