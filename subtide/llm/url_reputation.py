"""URL filtering by explicit rules, falling back to host reputation when no rule matches.

Reputation is an empirical Bayes estimate of a host's bad-page rate. A beta prior is propagated from all pages
to the public suffix, the registered domain and the host. Hosts with few labelled pages shrink towards related
hosts, while those with many rely on their own data. A host is blocked only if its rate is credibly high.

Only built-in Spark functions are used. Pages are aggregated to per-host counts before any shuffle, and joins
on host, domain or suffix are salted for hot keys.
"""

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    try_divide,
    when,
)

from subtide.functions.columns import ColumnOrName, case_when
from subtide.functions.text import ascii_lower
from subtide.operators.joins import salted_join
from subtide.session import checkpointed

# Common two-label public suffixes. For all other hosts the suffix is the last label.
LONG_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "github.io",
    "gouv.fr",
    "gov.uk",
    "org.au",
    "org.uk",
)

# Words typical of gambling, pharmacy, loan and adult spam.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "cialis",
    "jackpot",
    "payday",
    "pills",
    "porn",
    "viagra",
    "xxx",
)
MAX_SYMBOL_SHARE = 0.04

MAX_BAD_SHARE = 0.5
CONFIDENCE = 0.95

# Bounds on each level's prior weight, as a pseudo-count of pages. The minimum also applies if data is insufficient.
MIN_PRIOR_WEIGHT = 2.0
MAX_PRIOR_WEIGHT = 1000.0

_LEVELS = ("all", "suffix", "domain", "site")


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a host and its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def split_url(url: ColumnOrName) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path. Both are empty if the URL is null or lacks ``://``."""
    url, pattern = coalesce(url, lit("")), r"://([^/?#]*)([^?#]*)"
    return ascii_lower(regexp_extract(url, pattern, 1)), regexp_extract(url, pattern, 2)


def looks_bad(html: ColumnOrName) -> Column:
    """Heuristically flag an unlabelled page whose text has a high symbol ratio or contains a spam word.

    Too noisy for filtering individual pages, but informative when aggregated by host. Null if there is no text.
    """
    text = regexp_replace(
        html, r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w++;", " "
    )
    n_symbols = regexp_count(text, lit(r"[#*$%|!]"))
    is_spam = text.rlike(rf"(?i)(?<![a-z])(?:{'|'.join(SPAM_WORDS)})(?![a-z])")
    return when(
        text.rlike(r"\S"), (n_symbols > MAX_SYMBOL_SHARE * length(text)) | is_spam
    )


def host_reputation(
    labels: DataFrame,
    url_col: str = "url",
    bad_col: str = "is_bad",
    confidence: float = CONFIDENCE,
    long_suffixes: Sequence[str] = LONG_SUFFIXES,
) -> DataFrame:
    """Estimate the bad-page rate of each ``site``: a host without user info, port or trailing dot.

    Returns ``domain``, ``suffix``, ``n_labelled``, ``n_bad``, ``bad_share`` (the posterior mean) and
    ``bad_share_floor`` (the lower credible bound at ``confidence``) per site. A row with a null label adds its
    site to the output without contributing evidence. Labelled rows are not deduplicated.
    """
    is_bad = col(bad_col).cast("boolean")
    site_labels = labels.select(
        _site(split_url(url_col)[0]).alias("site"), is_bad.alias("is_bad")
    )
    counts = [count("is_bad").alias("site_n"), count_if("is_bad").alias("site_bad")]
    sites = checkpointed(
        site_labels.groupBy("site")
        .agg(*counts)
        .withColumns(_extract_domain_and_suffix(long_suffixes))
    )

    def sum_counts(level: str) -> list[Column]:
        return [
            F.sum(f"site_{metric}").alias(f"{level}_{metric}")
            for metric in ("n", "bad")
        ]

    global_counts = sites.agg(*sum_counts("all")).first().asDict()
    hierarchy = sites.withColumns(
        {name: lit(total or 0) for name, total in global_counts.items()}
    )
    for level in ("domain", "suffix"):
        hierarchy = salted_join(
            hierarchy, sites.groupBy(level).agg(*sum_counts(level)), level
        )
    hierarchy = checkpointed(hierarchy)

    posterior = _with_posterior(hierarchy, _estimate_prior_weights(hierarchy))
    bad_rate = col("mean")
    # The log-odds of a beta variable are approximately normal.
    margin = NormalDist().inv_cdf(confidence) / sqrt(
        col("weight") * bad_rate * (1 - bad_rate)
    )
    return posterior.select(
        "site",
        "domain",
        "suffix",
        col("site_n").alias("n_labelled"),
        col("site_bad").alias("n_bad"),
        bad_rate.alias("bad_share"),
        (bad_rate / (bad_rate + (1 - bad_rate) * exp(margin))).alias("bad_share_floor"),
    )


def evaluate_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = MAX_BAD_SHARE,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and ``bad_share_floor``.

    The longest matching rule applies, with ties going to the longer host and then to ``block``. If no rule
    matches, a page is blocked when its host's ``bad_share_floor`` exceeds ``max_bad_share``, based on the ``url``
    and ``is_bad`` columns of ``labels``. Without any labels, no host is blocked by reputation.

    Null or malformed URLs of any length map to the empty host, which is scored like any other. Duplicate rows
    get identical verdicts, null ids are preserved, other columns are ignored, and empty input yields empty
    output.
    """
    unlabelled = pages.select(col(url_col).alias("url"), lit(None).alias("is_bad"))
    reputation = host_reputation(labels.select("url", "is_bad").union(unlabelled))
    metric_cols = ["bad_share", "bad_share_floor"]

    host, path = split_url(url_col)
    parsed = pages.select(
        col(id_col).alias("id"), host.alias("host"), path.alias("path")
    )
    parsed = parsed.withColumns(
        {"site": _site(col("host")), "fitting": _match_longest_rule(rules)}
    )
    reputation_verdict = when(
        col("bad_share_floor") > max_bad_share, "block"
    ).otherwise("allow")
    return salted_join(
        parsed, reputation.select("site", *metric_cols), "site", "left"
    ).select(
        col("id").alias(id_col),
        "host",
        "path",
        col("fitting.name").alias("rule"),
        coalesce("fitting.verdict", reputation_verdict).alias("verdict"),
        *metric_cols,
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    branches = [(lit(False), lit(None).cast("struct<name: string, verdict: string>"))]
    for rule in sorted(
        rules,
        key=lambda r: (len(r.host + r.path), len(r.host), r.verdict),
        reverse=True,
    ):
        matches_host = concat(lit("."), "host").endswith(f".{rule.host}")
        rule_struct = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        branches.append((matches_host & col("path").startswith(rule.path), rule_struct))
    return case_when(branches)


def _site(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?:\d*+\z|\.\z", "")


def _extract_domain_and_suffix(long_suffixes: Sequence[str]) -> dict[str, Column]:
    """Extract the registered domain and public suffix of ``site``. An IP address is its own domain, with no suffix."""

    def last_labels(n_labels: int) -> Column:
        return substring_index("site", ".", -n_labels)

    suffix, domain = last_labels(1), last_labels(2)
    for n_labels in sorted(
        {long_suffix.count(".") + 1 for long_suffix in long_suffixes}
    ):
        is_listed = last_labels(n_labels).isin(list(long_suffixes))
        suffix = when(is_listed, last_labels(n_labels)).otherwise(suffix)
        domain = when(is_listed, last_labels(n_labels + 1)).otherwise(domain)
    is_ip_address = col("site").rlike(r"\A(?:[\d.]++\z|\[)")
    return {
        "domain": when(is_ip_address, col("site")).otherwise(domain),
        "suffix": when(is_ip_address, "").otherwise(suffix),
    }


def _counts(level: str) -> tuple[Column, Column]:
    return col(f"{level}_n").cast("double"), col(f"{level}_bad").cast("double")


def _estimate_prior_weights(hierarchy: DataFrame) -> dict[str, float]:
    """Estimate each level's beta prior weight from the variance between sibling groups (Kleinman, 1973).

    The intraclass correlation is the variance around the parent's rate in excess of sampling variance, divided
    by the maximum possible excess. Each site contributes its proportional part of its group's term.
    """
    correlations = []
    for parent, level in zip(_LEVELS, _LEVELS[1:]):
        (parent_n, parent_n_bad), (n, n_bad) = _counts(parent), _counts(level)
        parent_rate = parent_n_bad / parent_n
        site_fraction = col("site_n") / n
        sampling_var = parent_rate * (1 - parent_rate) * (1 - n / parent_n)
        excess_var = F.sum(
            site_fraction * (F.pow(n_bad - n * parent_rate, 2) / n - sampling_var)
        )
        correlations.append(
            try_divide(excess_var, F.sum(site_fraction * sampling_var * (n - 1))).alias(
                level
            )
        )
    estimates = (
        hierarchy.filter(col("site_n") > 0)
        .agg(*correlations)
        .fillna(1.0)
        .first()
        .asDict()
    )
    min_correlation = 1 / (MAX_PRIOR_WEIGHT + 1)
    return {
        level: max(1 / max(value, min_correlation) - 1, MIN_PRIOR_WEIGHT)
        for level, value in estimates.items()
    }


def _with_posterior(hierarchy: DataFrame, prior_weights: dict[str, float]) -> DataFrame:
    """Add each site's beta posterior as ``mean`` and ``weight`` (effective sample size in pages).

    Each level excludes the pages of the level below to avoid double counting. The effective prior weight is
    less than both the level's prior weight and the sample size behind the prior mean.
    """
    n, n_bad = _counts("all")
    hierarchy = hierarchy.withColumns({"mean": (n_bad + 1) / (n + 2), "weight": n + 2})
    for level, child in zip(_LEVELS[1:], (*_LEVELS[2:], None)):
        n, n_bad = _counts(level)
        if child:
            n = n - col(f"{child}_n")
            n_bad = n_bad - col(f"{child}_bad")
        prior = 1 / (1 / prior_weights[level] + 1 / col("weight"))
        hierarchy = hierarchy.withColumns(
            {"mean": (prior * col("mean") + n_bad) / (prior + n), "weight": prior + n}
        )
    return hierarchy
