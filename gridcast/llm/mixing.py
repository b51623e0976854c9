"""Sample a corpus to target mixture weights over a domain, language and source hierarchy.

The token budget is allocated top-down in proportion to the weights. If a node has too few tokens, its
shortfall is redistributed to its siblings, and only what they cannot cover moves to the parent's siblings.
Each leaf then samples its documents epoch by epoch, in a seeded order, until its budget is exhausted.

`plan_mixture` uses only token counts and computes one hash cutoff per leaf. `sample_mixture` applies the
cutoffs as a filter, so the texts are never sorted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.ordered import OrderedGroups
from gridcast.scratch import materialize

LEVELS = ("domain", "lang", "source")
WILDCARD = "*"
UNKNOWN = "unknown"


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling configuration for a corpus mixture.

    `domains` maps each source to its domain. `weights` maps node paths to weights relative to their siblings,
    e.g. `("web",)`, `("web", "en")` or `(WILDCARD, WILDCARD, "forum")`. The last matching path takes
    precedence, the default weight is 1, and a weight of 0 excludes the node. The budget is `tokens` if set,
    otherwise the fraction `share` of the corpus. No document is sampled more than `max_epochs` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    share: float = 1.0
    tokens: int | None = None
    max_epochs: int = 1
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.max_epochs < 1
            or min([self.share, self.tokens or 0, *self.weights.values()]) < 0
        ):
            raise ValueError(
                "A mixture needs at least one epoch, and no negative weight or budget"
            )


def plan_mixture(token_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return one row per leaf with its `available` tokens, `budget`, `full_epochs` and partial-epoch `cut`.

    `token_counts` must have `doc_id`, `lang`, `source` and `n_tokens`. It is read twice, so materialize it
    first. `cut` is the largest sampling hash at which the running token total stays within the budget, or
    null if there is none. Null names and the domains of unmapped sources default to UNKNOWN, and null token
    counts to 0. Leaves without tokens are dropped.
    """
    token_counts = token_counts.select(
        "doc_id",
        *_leaf_columns(config),
        F.coalesce("n_tokens", F.lit(0)).alias("tokens")
    )
    leaves = token_counts.groupBy(*LEVELS).agg(F.sum("tokens").alias("available"))
    leaves = materialize(leaves.filter("available > 0"))
    corpus_tokens = leaves.agg(F.sum("available")).first()[0] or 0
    total_budget = (
        round(config.share * corpus_tokens) if config.tokens is None else config.tokens
    )
    budgets = _allocate_leaf_budgets(leaves, total_budget, config).withColumn(
        "full_epochs", F.expr("budget div available")
    )
    budgets = materialize(budgets)

    tokens_by_hash = (
        token_counts.join(budgets.filter("budget % available > 0"), list(LEVELS))
        .groupBy(
            *LEVELS,
            _sampling_hash(F.col("doc_id"), F.col("full_epochs"), config).alias("draw")
        )
        .agg(
            F.sum("tokens").alias("tokens"),
            F.expr("max(budget % available) AS remainder"),
        )
    )
    running_totals = (
        OrderedGroups.of(materialize(tokens_by_hash), LEVELS, ["draw"])
        .with_sums("tokens")
        .rows
    )
    cutoffs = (
        running_totals.filter("tokens_so_far <= remainder")
        .groupBy(*LEVELS)
        .agg(F.max("draw").alias("cut"))
    )
    return materialize(budgets.join(cutoffs, list(LEVELS), "left"))


def sample_mixture(
    docs: DataFrame, plan: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return one row per sampled document and epoch, adding `domain`, `epoch` and the sampling hash `draw`.

    Sort a leaf by `epoch` and `draw` to get its read order. Rows in a leaf with the same `doc_id`, including
    null, have the same hashes and are kept or dropped together. The text is not inspected. Existing columns
    are preserved unless an added column has the same name. Empty input returns an empty DataFrame.
    """
    joined = docs.select(F.struct("*").alias("row"), *_leaf_columns(config)).join(
        plan, list(LEVELS)
    )
    doc_id = F.col("row.doc_id")
    full_epochs = F.col("full_epochs")
    sampling_hash = _sampling_hash(doc_id, F.col("epoch"), config)
    sampled = joined.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), full_epochs.cast("int")))
    ).filter((F.col("epoch") < full_epochs) | (sampling_hash <= F.col("cut")))
    row = (
        F.col("row")
        .withField("domain", F.col("domain"))
        .withField("epoch", F.col("epoch"))
    )
    return sampled.select(row.withField("draw", sampling_hash).alias("row")).select(
        "row.*"
    )


def _allocate_leaf_budgets(
    leaves: DataFrame, total_budget: int, config: MixtureConfig
) -> DataFrame:
    """Allocate the total budget level by level, capping each node at the capacity of its subtree."""
    paths = [LEVELS[: depth + 1] for depth in range(len(LEVELS))]
    included_leaves = leaves.filter(
        F.least(*(_node_weight(path, config) for path in paths)) > 0
    )
    parents = None
    for path in paths:
        nodes = included_leaves.groupBy(*path).agg(
            F.sum("available").alias("available")
        )
        if parents is None:
            nodes = nodes.withColumn("budget", F.lit(total_budget))
        else:
            nodes = nodes.join(parents.drop("available"), list(path[:-1]))
        parents = _allocate_sibling_budgets(nodes, path, config)
    return parents


def _allocate_sibling_budgets(
    nodes: DataFrame, path: Sequence[str], config: MixtureConfig
) -> DataFrame:
    """Replace the parent's `budget` with each node's allocation, rounded to whole tokens.

    Uses weighted water-filling: siblings saturate in ascending order of capacity / weight. Each node gives a
    candidate rate (tokens per unit of weight) by assuming that all preceding siblings are saturated and the
    rest split the remaining budget. The actual rate is the maximum of these candidates.
    """
    weight = _node_weight(path, config)
    capacity = F.col("available") * config.max_epochs
    sibling_window = Window.partitionBy(*path[:-1]).orderBy(capacity / weight, path[-1])
    running_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    saturated_tokens = F.sum(capacity).over(running_window) - capacity
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    allocation = F.least(capacity, weight * F.max("rate").over(full_window))
    cumulative_allocation = F.sum("part").over(running_window)
    rounded_allocation = F.floor(cumulative_allocation + 0.5) - F.floor(
        cumulative_allocation - F.col("part") + 0.5
    )
    return (
        nodes.withColumn(
            "rate", (F.col("budget") - saturated_tokens) / remaining_weight
        )
        .withColumn("part", allocation)
        .select(
            *path, "available", F.least(rounded_allocation, capacity).alias("budget")
        )
    )


def _leaf_columns(config: MixtureConfig) -> list[Column]:
    sources = list(config.domains)
    domains = list(config.domains.values())
    domain_by_source = F.map_from_arrays(
        F.lit(sources).cast("array<string>"), F.lit(domains).cast("array<string>")
    )
    columns = (
        F.try_element_at(domain_by_source, F.col("source")),
        F.col("lang"),
        F.col("source"),
    )
    return [
        F.coalesce(column, F.lit(UNKNOWN)).alias(level)
        for column, level in zip(columns, LEVELS, strict=True)
    ]


def _node_weight(path: Sequence[str], config: MixtureConfig) -> Column:
    candidates = []
    for pattern, weight in reversed(list(config.weights.items())):
        if len(pattern) == len(path):
            expected = [
                F.col(level) if name == WILDCARD else F.lit(name)
                for level, name in zip(path, pattern)
            ]
            candidates.append(
                F.when(F.array(*path) == F.array(*expected), float(weight))
            )
    return F.coalesce(*candidates, F.lit(1.0))


def _sampling_hash(doc_id: Column, epoch: Column, config: MixtureConfig) -> Column:
    return F.xxhash64(F.lit(config.seed), epoch.cast("bigint"), doc_id)
