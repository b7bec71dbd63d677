"""Mix sources to target weights by allocating a token budget hierarchically.

The levels of the tree are columns: by default domain, language and source. Allocation needs only
one token total per leaf, and sampling only one cutoff per leaf, so no text is shuffled.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import named
from starmart.llm.expressions import nested_literal, text_or_empty, unique_column_name
from starmart.llm.prefix_sums import running_totals
from starmart.runtime.workspace import stage_as_table

Path = tuple[str | None, ...]

_PLAN_SCHEMA = (
    "array<struct<path:array<string>,leaf:int,budget:bigint,epochs:int,cut_at:bigint>>"
)


@dataclass(frozen=True)
class Share:
    """A node's weight relative to its siblings, and its children's shares keyed by column value.

    Unlisted children, including null, default to the weight `others`. Weight 0 excludes a node.
    """

    weight: float = 1
    children: Mapping[str | None, "Share"] = field(default_factory=dict)
    others: float = 1

    def __post_init__(self) -> None:
        if min(self.weight, self.others) < 0:
            raise ValueError("weights cannot be negative")

    def of(self, value: str | None) -> "Share":
        """Return the share of the child with the given value."""
        return self.children.get(value) or Share(self.others)


def word_count(text: str = "text") -> Column:
    """Count whitespace-separated words as an approximation of the token count."""
    return F.regexp_count(text_or_empty(text), F.lit(r"\S+"))


def _allocate_by_weight(
    budget: int, weights: Sequence[Fraction], capacities: Sequence[int]
) -> list[int]:
    """Allocate whole tokens by weight, redistributing any excess over capacity proportionally."""
    allocations = [0] * len(weights)
    remaining_weight = sum(weights)
    for child in sorted(
        range(len(weights)), key=lambda child: capacities[child] / weights[child]
    ):
        allocations[child] = min(
            capacities[child], round(budget * weights[child] / remaining_weight)
        )
        budget -= allocations[child]
        remaining_weight -= weights[child]
    return allocations


def _has_positive_weight(target: Share, path: Path) -> bool:
    return target.weight > 0 and (
        not path or _has_positive_weight(target.of(path[0]), path[1:])
    )


def allocate_budget(
    budget: int, target: Share, capacities: Mapping[Path, int]
) -> dict[Path, int]:
    """Allocate tokens to each leaf that is not excluded, up to its capacity.

    A node keeps its full allocation as long as any leaf below it has spare capacity. A shortfall is
    therefore covered by siblings first, and by an ancestor's siblings only once those are exhausted.
    """
    if () in capacities:
        return {(): min(budget, capacities[()])}
    branches: dict[str | None, dict[Path, int]] = defaultdict(dict)
    for path in sorted(capacities, key=repr):
        if _has_positive_weight(target, path):
            branches[path[0]][path[1:]] = capacities[path]
    weights = [Fraction(target.of(value).weight) for value in branches]
    allocations = _allocate_by_weight(
        budget, weights, [sum(leaves.values()) for leaves in branches.values()]
    )
    return {
        (value, *path): tokens
        for (value, leaves), branch_budget in zip(branches.items(), allocations)
        for path, tokens in allocate_budget(
            branch_budget, target.of(value), leaves
        ).items()
    }


def _collect_available_tokens(
    token_counts: DataFrame, max_leaves: int
) -> dict[Path, int]:
    totals = (
        token_counts.groupBy("path")
        .agg(F.sum("tokens"))
        .limit(max_leaves + 1)
        .collect()
    )
    if len(totals) > max_leaves:
        raise ValueError(
            f"over {max_leaves} leaves: group rare sources, or raise max_leaves"
        )
    return {tuple(path): tokens for path, tokens in totals if tokens}


def _build_sampling_plan(
    token_counts: DataFrame,
    available_tokens: Mapping[Path, int],
    budgets: Mapping[Path, int],
) -> DataFrame:
    """Return each leaf `path` with its `budget`, full `epochs` and partial-epoch cutoff `last_draw`."""
    leaves, offset = [], 0
    for leaf_id, (path, budget) in enumerate(budgets.items()):
        epochs, remainder = divmod(budget, available_tokens[path])
        leaves.append(
            {"path": path, "leaf": leaf_id, "budget": budget, "epochs": epochs}
        )
        if remainder:
            leaves[-1]["cut_at"] = offset + remainder
            offset += available_tokens[path]
    plan = token_counts.sparkSession.range(1, numPartitions=1).select(
        F.inline(nested_literal(leaves, _PLAN_SCHEMA))
    )

    # Concatenate the partial epochs, so that one global running total handles leaves of any size.
    candidates = token_counts.join(
        F.broadcast(plan.filter(F.col("cut_at").isNotNull())), "path"
    )
    draws = candidates.select(
        "leaf", "cut_at", "tokens", F.xxhash64("lot", "epochs").alias("draw")
    )
    totals = running_totals(draws, [F.col("leaf"), F.col("draw")], F.col("tokens"))
    remaining_tokens = F.col("row.cut_at") - F.col("weight_before")
    cutoffs = totals.filter(remaining_tokens.between(1, F.col("weight")))
    cutoffs = cutoffs.select("row.leaf", F.col("row.draw").alias("last_draw"))
    return stage_as_table(plan.join(F.broadcast(cutoffs), "leaf", "left"), "mixture")


def mix_to_weights(
    documents: DataFrame,
    target: Share,
    *,
    budget_tokens: int | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    levels: Sequence[str | Column] = ("domain", "lang", "source"),
    tokens: Column | None = None,
    identity: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
    max_leaves: int = 100_000,
) -> DataFrame:
    """Sample documents to match the target weights, returning one row per document and epoch.

    Each row has a zero-based `epoch`, the document's `tokens` and its leaf's `budget`.

    The total budget is `budget_tokens` if given, otherwise `budget_share` of all tokens, capped at
    `max_epochs` passes over the included leaves. Each leaf fills its budget with full epochs, then
    with the shortest prefix of one more epoch that covers the remainder. That epoch's order depends
    only on the seed, the epoch number and the `identity` columns. `tokens` defaults to `word_count`.

    Null is treated as a regular value at each level. A document with no tokens, such as a null or
    empty text, uses no budget and is sampled in order like any other, unless its leaf has no tokens
    at all. Documents are never truncated. Rows with the same identity are kept or dropped together.
    Empty input gives empty output, and more than `max_leaves` leaves raises `ValueError`.
    Input columns with the output names are replaced; all others are kept.
    """
    level_cols = (named(level) if isinstance(level, str) else level for level in levels)
    path = F.array(*(column.cast("string") for column in level_cols))
    tokens = F.greatest(word_count() if tokens is None else tokens, F.lit(0)).cast(
        "bigint"
    )
    identity_hash = F.xxhash64(F.lit(seed), *map(named, identity))
    token_counts = documents.select(
        path.alias("path"), identity_hash.alias("lot"), tokens.alias("tokens")
    )
    token_counts = stage_as_table(token_counts, "token-counts")

    available_tokens = _collect_available_tokens(token_counts, max_leaves)
    budget = (
        round(budget_share * sum(available_tokens.values()))
        if budget_tokens is None
        else budget_tokens
    )
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "the budget cannot be negative, and max_epochs must be at least 1"
        )
    capacities = {leaf: total * max_epochs for leaf, total in available_tokens.items()}
    plan = _build_sampling_plan(
        token_counts, available_tokens, allocate_budget(budget, target, capacities)
    )

    temp_col = unique_column_name(documents, "leaf")
    leaf = F.col(temp_col)
    in_partial_epoch = F.xxhash64(identity_hash, leaf["epochs"]) <= leaf["last_draw"]
    num_epochs = leaf["epochs"] + F.when(in_partial_epoch, 1).otherwise(0)
    # Safe to broadcast: the plan has at most `max_leaves` rows.
    leaves = F.broadcast(plan.select(F.struct("*").alias(temp_col)))
    joined = documents.join(leaves, path == leaf["path"])
    return (
        joined.withColumns(
            {"tokens": tokens, "budget": leaf["budget"], temp_col: num_epochs}
        )
        .withColumn(
            "epoch", F.explode(F.when(leaf > 0, F.sequence(F.lit(0), leaf - 1)))
        )
        .drop(temp_col)
    )
