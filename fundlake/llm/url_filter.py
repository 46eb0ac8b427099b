"""URL filtering with allow/block rules and path templates learned per host.

Spark normalises and counts all URL paths: ids and numbers become placeholders, and segments that
are rare on their host become wildcards. The result is the path's *shape*. Each host's tree of
shapes is merged into templates (see `url_tree` and `url_merging`). A template is blocked if its
smoothed bad-label rate reaches a threshold. URLs from large hosts are salted to avoid skew, so
they are never all processed in one task.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    length,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    translate,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from fundlake.llm.batches import temp_column_name
from fundlake.llm.url_merging import with_templates
from fundlake.llm.url_tree import WILDCARD
from fundlake.session import written

_Number = Column | float

ALLOW, BLOCK = "allow", "block"

# Keywords found in the hostnames of gambling, pharmacy spam, adult and tracking sites.
SPAM_WORDS = (
    "casino",
    "bets",
    "poker",
    "pills",
    "viagra",
    "porn",
    "xxx",
    "ads",
    "tracker",
)

_ID_PATTERN = r"(?<![0-9A-Za-z-])(?=[A-Fa-f-]*+[0-9])(?=[0-9-]*+[A-Fa-f])[0-9A-Fa-f-]{12,}+(?![A-Za-z])"
_JUNK_SYMBOL_SHARE = 0.08

# A key gets one salt per 1/_PARTS of all URLs, or per _FEWEST_PER_PART URLs if that is larger.
_PARTS, _FEWEST_PER_PART = 1024, 1000


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Settings for template learning.

    A segment is kept if at least ``min_support`` URLs on its host have it at that depth; others
    become wildcards. Branches are not merged if their label rates differ by ``z`` standard errors.
    ``smoothing`` is the pseudocount that shrinks a template's bad-label rate towards its host's,
    and a host's towards the global rate. A tree with more than ``shapes`` shapes of the same
    length is split across tasks, which does not affect the result.
    """

    min_support: int = 3
    shapes: int = 1000
    z: float = 2.0
    smoothing: float = 2.0


class SaltedLookup(NamedTuple):
    """A lookup table unique on ``keys``; ``salts`` is the number of salt values for each key."""

    rows: DataFrame
    keys: Sequence[str]
    salts: Column

    def added_to(self, df: DataFrame) -> DataFrame:
        """Left-join ``df``, whose rows should be distinct, to this lookup on the salted keys."""
        replicated_df = self.rows.withColumn(
            "salt", explode(sequence(lit(0), self.salts - 1))
        )
        salted_df = df.withColumn("salt", pmod(xxhash64(*df.columns), self.salts))
        return salted_df.join(replicated_df, [*self.keys, "salt"], "left").drop("salt")


class UrlModel(NamedTuple):
    """Lookups for host purity, supported segments, and each shape's template and purity."""

    hosts: SaltedLookup
    literals: SaltedLookup
    templates: SaltedLookup


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    host = coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit(""))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule; block rules win ties."""
    candidates = [lit(None).cast("struct<name: string, verdict: string>")]
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        candidates.append(
            when(is_match, struct(name.alias("name"), verdict.alias("verdict")))
        )
    return coalesce(*candidates)


def seed_label(url: Column, html: Column, rules: Sequence[Rule] = ()) -> Column:
    """Derive a weak label for unlabelled pages: true if the page is likely bad.

    Signals in order of precedence are a matching rule, a spam word in the host, and the symbol
    ratio of the visible text. The label is null if none of these is available.
    """
    host = extract_host(url)
    visible_text = regexp_replace(
        html, r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&\w++;", ""
    )
    symbol_count = length(visible_text) - length(
        regexp_replace(visible_text, r"[|#$%&*!@^~=]+", "")
    )
    return coalesce(
        match_rule(host, extract_path(url), rules)["verdict"] == BLOCK,
        when(host.rlike(rf"\b(?:{'|'.join(SPAM_WORDS)})\b"), True),
        try_divide(symbol_count, length(visible_text)) > _JUNK_SYMBOL_SHARE,
    )


def _split_path(path: Column) -> Column:
    return split(
        regexp_replace(regexp_replace(path, _ID_PATTERN, "{id}"), "[0-9]+", "{n}"), "/"
    )


def _hash_segments(segments: Column) -> Column:
    return unhex(sha2(array_join(segments, "/"), 256))


def _explode_segments(paths_df: DataFrame) -> DataFrame:
    return paths_df.select("*", posexplode("segments").alias("depth", "segment")).drop(
        "segments"
    )


def _with_shapes(paths_df: DataFrame, literals: SaltedLookup) -> DataFrame:
    """Replace ``segments`` with ``digest`` and ``shape`` columns. Input rows must be distinct."""
    segment = col("segment")
    paths_df = paths_df.withColumn("digest", _hash_segments(col("segments")))
    name = when((segment == "") | col("supported"), segment).otherwise(WILDCARD)
    names = sort_array(collect_list(struct("depth", name.alias("name"))))["name"]
    return (
        literals.added_to(_explode_segments(paths_df))
        .groupBy(paths_df.drop("segments").columns)
        .agg(array_join(names, "/").alias("shape"))
    )


def _build_salted_lookup(df: DataFrame, *keys: str) -> SaltedLookup:
    """Build a lookup salted by ``urls`` count. Fewer than ``_PARTS`` keys get multiple salts."""
    df = written(df)
    key_hash = xxhash64(*keys)
    url_count = col("urls")
    urls_per_salt = max(
        (df.agg(F.sum(url_count)).first()[0] or 0) / _PARTS, _FEWEST_PER_PART
    )
    hot_keys_df = df.where(url_count > urls_per_salt).select(
        key_hash, ceil(url_count / urls_per_salt)
    )
    hot_key_salts = np.array(hot_keys_df.collect(), np.int64).reshape(-1, 2)
    num_salts = coalesce(map_from_arrays(*map(lit, hot_key_salts.T))[key_hash], lit(1))
    return SaltedLookup(df.drop("urls"), keys, num_salts)


def learn_templates(
    pages: DataFrame,
    is_bad: Column,
    settings: TreeSettings = TreeSettings(),
    url_column: str = "url",
) -> UrlModel:
    """Learn per-host path templates from all rows, including duplicates.

    Rows where ``is_bad`` is null contribute only their path.
    """
    url = col(url_column)
    sums = [F.sum(name).alias(name) for name in ("urls", "labelled", "bad")]
    paths_df = written(
        pages.select(extract_host(url), _split_path(extract_path(url)), is_bad)
        .toDF("host", "segments", "bad")
        .groupBy("host", "segments")
        .agg(
            count("*").alias("urls"),
            count("bad").alias("labelled"),
            count_if("bad").alias("bad"),
        )
    )
    totals = paths_df.agg(*sums).fillna(0).first()
    global_prior = (totals.bad + 1) / (totals.labelled + 2)

    def smooth_rate(
        bad_count: _Number, labelled_count: _Number, prior: _Number
    ) -> _Number:
        return (bad_count + settings.smoothing * prior) / (
            labelled_count + settings.smoothing
        )

    segment_keys = ("host", "depth", "segment")
    support_df = (
        _explode_segments(paths_df)
        .groupBy(*segment_keys)
        .agg(sums[0], lit(True).alias("supported"))
    )
    literals = _build_salted_lookup(
        support_df.where(col("urls") >= settings.min_support), *segment_keys
    )
    host_purity = smooth_rate(F.sum("bad"), F.sum("labelled"), global_prior).alias(
        "host_purity"
    )
    hosts = _build_salted_lookup(
        paths_df.groupBy("host").agg(sums[0], host_purity), "host"
    )

    shapes_df = _with_shapes(paths_df, literals).groupBy("host", "shape").agg(*sums)
    merged_df = hosts.added_to(with_templates(shapes_df, settings.z, settings.shapes))
    purity = smooth_rate(*map(col, ("bad", "labelled", "host_purity")))
    templates_df = merged_df.select(
        "host", "shape", "urls", "template", purity.alias("purity")
    )
    return UrlModel(
        hosts, literals, _build_salted_lookup(templates_df, "host", "shape")
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    *,
    url_column: str = "url",
    block_threshold: float = 0.7,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict``.

    A matching rule takes precedence. Otherwise a URL is blocked if ``purity``, its template's
    smoothed bad-label rate, is at least ``block_threshold``. URLs without a template fall back to
    the host's purity; URLs on unknown hosts have null purity and are allowed. A null URL, or one
    without ``://``, gets an empty host and path and is classified as usual.
    """
    url = col(url_column)
    match_column = temp_column_name()
    pages = pages.withColumns({"host": extract_host(url), "path": extract_path(url)})
    host, path = col("host"), col("path")
    salt = pmod(xxhash64(url), model.hosts.salts)
    segments = _split_path(path)
    paths_df = pages.select(
        host, salt.alias("part"), segments.alias("segments")
    ).distinct()
    matches_df = model.templates.added_to(
        model.hosts.added_to(_with_shapes(paths_df, model.literals))
    )
    join_condition = (
        (host == col(f"{match_column}.host"))
        & (salt == col(f"{match_column}.part"))
        & (_hash_segments(segments) == col(f"{match_column}.digest"))
    )
    rule = match_rule(host, path, rules)
    purity = coalesce(f"{match_column}.purity", f"{match_column}.host_purity")
    model_verdict = when(purity >= block_threshold, BLOCK).otherwise(ALLOW)
    return (
        pages.join(
            matches_df.select(struct("*").alias(match_column)), join_condition, "left"
        )
        .withColumns(
            {
                "rule": rule["name"],
                "template": col(f"{match_column}.template"),
                "purity": purity,
                "verdict": coalesce(rule["verdict"], model_verdict),
            }
        )
        .drop(match_column)
    )
