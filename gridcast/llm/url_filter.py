"""URL filtering by explicit allow/block rules, falling back to host reputation.

Reputation uses a hierarchical beta-binomial model: a host's bad-page rate has a beta prior centered on the rate
of its registered domain, the domain's on that of its public suffix, and the suffix's on the global rate. The
prior strength at each level is estimated from the data. A host with few labelled pages is thus shrunk toward
its domain's rate, and is blocked only when the lower bound of its posterior exceeds the threshold.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.columns import ascii_lower
from gridcast.scratch import materialize

ALLOW, BLOCK = "allow", "block"
MAX_BAD_RATE = 0.25

# Common multi-label public suffixes. Any top-level domain is also treated as a suffix.
MULTI_LABEL_SUFFIXES = (
    *(
        "ac.jp",
        "ac.uk",
        "co.in",
        "co.jp",
        "co.kr",
        "co.nz",
        "co.uk",
        "co.za",
        "com.ar",
        "com.au",
        "com.br",
    ),
    *(
        "com.cn",
        "com.mx",
        "com.tr",
        "com.tw",
        "gov.uk",
        "ne.jp",
        "net.au",
        "org.au",
        "org.uk",
    ),
)

# Bounds on prior strength, in equivalent labelled pages. The minimum is the fallback if it cannot be estimated.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0
# Standard normal quantile for a one-sided 95% bound.
_Z_SCORE_95 = 1.6448536269514722
_HOST_AND_PATH_REGEX = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow/block rule matching a lowercase `host`, all its subdomains, and the URL path prefix `path`."""

    verdict: str
    host: str
    path: str = ""


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = MAX_BAD_RATE,
) -> DataFrame:
    """Add `host`, `path`, the matched `rule`, `verdict`, and the host's `bad_rate` and `bad_rate_bound`.

    The longest matching rule applies, and block rules win ties. If no rule matches, a URL is blocked when its
    lower bound in `reputation` exceeds `max_bad_rate`. A null URL or one without `://` has an empty host and
    path, has no reputation, and is allowed. Every row is classified, including duplicates. Existing columns are
    preserved unless an output column has the same name. Empty input produces empty output.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [F.lit(None).cast("array<string>")]
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_matches.append(
            F.when(is_match, F.lit([rule.host + rule.path, rule.verdict]))
        )
    best_match = F.coalesce(*rule_matches)
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    output_columns = {
        "host": host,
        "path": path,
        "rule": best_match[0],
        "verdict": F.coalesce(best_match[1], reputation_verdict),
        "bad_rate": F.col("bad_rate"),
        "bad_rate_bound": F.col("bad_rate_bound"),
    }
    row = F.col("row")
    for name, value in output_columns.items():
        row = row.withField(name, value)
    parsed = pages.select(
        F.struct("*").alias("row"),
        _extract_host().alias("host"),
        _extract_url_part(2).alias("path"),
    )
    return (
        parsed.join(reputation, "host", "left").select(row.alias("row")).select("row.*")
    )


def compute_host_reputation(
    pages: DataFrame,
    is_bad: Column,
    multi_label_suffixes: Collection[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Return one materialized row per `host`, with its posterior `bad_rate` and a 95% lower bound.

    `is_bad` is null for unlabelled pages; a host with no labelled pages gets its prior. All labelled rows are
    counted, including duplicates. Hosts that differ only in userinfo, port or a trailing dot are normalized to
    one site. Pages are aggregated to counts before any shuffle, so hot hosts do not cause skew.
    """
    counts = pages.groupBy(_extract_host().alias("host")).agg(
        F.count(is_bad).alias("labelled"), F.count_if(is_bad).alias("bad")
    )
    hosts = materialize(
        _with_domain_hierarchy(counts.filter("host != ''"), multi_label_suffixes)
    )
    num_labelled, num_bad = hosts.agg(F.sum("labelled"), F.sum("bad")).first()
    global_rate = ((num_bad or 0) + 0.5) / ((num_labelled or 0) + 1)

    posterior = None
    for level, parent_cols in (
        ("suffix", []),
        ("domain", ["suffix"]),
        ("site", ["domain"]),
    ):
        nodes = hosts.groupBy(*parent_cols, level).agg(
            *(F.sum(name).alias(name) for name in ("labelled", "bad"))
        )
        prior_strength = estimate_prior_strength(nodes, parent_cols)
        if posterior is None:
            nodes = nodes.withColumn("prior_rate", F.lit(global_rate))
        else:
            nodes = nodes.join(
                posterior.select(*parent_cols, F.col("bad_rate").alias("prior_rate")),
                parent_cols,
            )
        effective_n = F.col("labelled") + prior_strength
        rate = (F.col("bad") + prior_strength * F.col("prior_rate")) / effective_n
        lower_bound = _wilson_lower_bound(rate, effective_n)
        posterior = materialize(
            nodes.select(
                level, rate.alias("bad_rate"), lower_bound.alias("bad_rate_bound")
            )
        )
    return materialize(
        hosts.join(posterior, "site").select(
            "host", "domain", "suffix", *posterior.columns
        )
    )


def estimate_prior_strength(nodes: DataFrame, parent_cols: Sequence[str]) -> float:
    """Estimate the strength of the parent prior, in equivalent labelled pages, by the method of moments.

    Under a beta-binomial with intraclass correlation r, the expected chi-square of k siblings with n pages
    each and N in total is (k - 1) + r * (N - sum(n^2) / N - (k - 1)). The prior strength is 1 / r - 1.
    """
    labelled = F.col("labelled").cast("double")
    bad = F.col("bad").cast("double")
    total = F.sum(labelled)
    dof = F.count("*") - 1
    rate = F.sum(bad) / F.sum(labelled)
    chi_square = F.try_divide(
        F.sum(bad * bad / labelled) - total * rate * rate, rate * (1 - rate)
    )
    denominator = total - F.sum(labelled * labelled) / total - dof
    by_parent = nodes.filter("labelled > 0").groupBy(*parent_cols)
    by_parent = by_parent.agg(
        (chi_square - dof).alias("excess"), denominator.alias("room")
    ).dropna()
    correlation = by_parent.agg(F.try_divide(F.sum("excess"), F.sum("room"))).first()[0]
    if correlation is None:
        return WEAKEST_PRIOR
    return max(WEAKEST_PRIOR, 1 / max(correlation, 1 / (STRONGEST_PRIOR + 1)) - 1)


def _wilson_lower_bound(rate: Column, effective_n: Column) -> Column:
    """Return the Wilson approximation to the 5% quantile of a beta with this mean and effective sample size."""
    margin = _Z_SCORE_95 * F.sqrt(effective_n * rate * (1 - rate) + _Z_SCORE_95**2 / 4)
    return (effective_n * rate + _Z_SCORE_95**2 / 2 - margin) / (
        effective_n + _Z_SCORE_95**2
    )


def _with_domain_hierarchy(
    hosts: DataFrame, multi_label_suffixes: Collection[str]
) -> DataFrame:
    """Add `site`, `domain` and `suffix`. An IP address is its own domain and has an empty suffix."""
    site, num_suffix_labels = F.col("site"), F.lit(1)
    for num_labels in sorted(
        {suffix.count(".") + 1 for suffix in multi_label_suffixes}
    ):
        is_known_suffix = F.substring_index(site, ".", -num_labels).isin(
            *multi_label_suffixes
        )
        num_suffix_labels = F.when(is_known_suffix, num_labels).otherwise(
            num_suffix_labels
        )

    def get_last_labels(num_labels: Column) -> Column:
        return F.call_function("substring_index", site, F.lit("."), -num_labels)

    is_ip_address = site.rlike(r"^(?:[0-9.]+$|\[)")
    return hosts.withColumn(
        "site", F.regexp_replace("host", r"^.*@|\.?(?::[0-9]*)?$", "")
    ).withColumns(
        {
            "domain": F.when(is_ip_address, site).otherwise(
                get_last_labels(num_suffix_labels + 1)
            ),
            "suffix": F.when(is_ip_address, "").otherwise(
                get_last_labels(num_suffix_labels)
            ),
        }
    )


def _extract_host() -> Column:
    return ascii_lower(_extract_url_part(1))


def _extract_url_part(group: int) -> Column:
    return F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_REGEX, group), F.lit(""))
