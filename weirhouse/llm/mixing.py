"""Mix data sources to target weights using hierarchical token budgets.

The corpus is modelled as a tree, for example domain > language > source. A node's
capacity is its token count times the maximum number of epochs. Each node splits
its budget among its children by weight. Budget that exceeds a child's capacity is
redistributed to its siblings first, and only then to the parent's siblings.

Each leaf then samples its documents in seeded epochs until its budget is met. Only
the last epoch can be partial, so two numbers define a leaf's selection: the number
of full epochs and the hash cutoff for the partial one. Texts are never sorted.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.llm.rows import pack_rows, running_sum_by_hash, unpack_rows
from weirhouse.operators.joins import lookup_join
from weirhouse.storage import materialize, materialize_with_metrics


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree: a grouping column and the relative weights of its values.

    Unlisted and null values use the ``default`` weight. A weight of 0 excludes a node.
    """

    name: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError("weights cannot be negative")

    def node(self) -> Column:
        return (F.col(self.name) if isinstance(self.name, str) else self.name).cast(
            "string"
        )

    def weight_of(self, name: Column) -> Column:
        weights = F.from_json(
            F.lit(json.dumps(dict(self.weights))), "map<string, double>"
        )
        return F.coalesce(weights[name], F.lit(float(self.default)))


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture levels and token budget: ``tokens`` if set, otherwise a ``share`` of the corpus."""

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.levels or min(self.tokens or 0, self.share, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs a level, and a budget and epochs of at least 0"
            )


def estimate_token_count(text: Column | str) -> Column:
    """Estimate tokens as the whitespace-delimited word count plus one end-of-document token."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint") + 1


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokens: Column | None = None,
    epoch_column: str | None = "epoch",
) -> DataFrame:
    """Return each row once per epoch that samples it, with a 0-based ``epoch_column`` if set.

    ``tokens`` is the per-row token count. It defaults to :func:`estimate_token_count`,
    which gives 1 for null and empty texts. Null or negative counts are treated as 0.
    A leaf exceeds its budget by less than one document, regardless of length. If the
    corpus cannot fill the budget, all of it is sampled for ``max_epochs``.

    Null is treated as a regular node. Each epoch is ordered by a hash of seed, epoch, id
    and text, so rows with a null id are included and duplicate rows are selected together.
    Other columns are preserved regardless of name. Empty input returns no rows.
    """
    path = F.array(*(level.node() for level in config.levels))
    row_hash = F.xxhash64(id_column, text_column)
    num_tokens = F.greatest(
        estimate_token_count(text_column) if tokens is None else tokens, F.lit(0)
    )
    token_counts = materialize(
        pack_rows(docs, path=path, identity=row_hash, tokens=num_tokens).drop("row")
    )
    cutoffs = _compute_epoch_cutoffs(
        token_counts,
        materialize(compute_leaf_budgets(token_counts, config)),
        config.seed,
    )

    packed = lookup_join(
        pack_rows(docs, path=path, identity=row_hash), cutoffs, ["path"]
    )
    in_partial_epoch = F.coalesce(
        _partial_epoch_sort_key(config.seed) <= F.col("stop"), F.lit(False)
    )
    selected = packed.withColumn(
        "reads", F.col("whole_epochs") + in_partial_epoch.cast("int")
    ).filter("reads > 0")
    epochs = F.sequence(F.lit(0), F.col("reads") - 1)
    row = (
        F.col("row").withField(epoch_column, F.col("epoch"))
        if epoch_column
        else F.col("row")
    )
    return unpack_rows(
        selected.withColumn("epoch", F.explode(epochs)).withColumn("row", row)
    )


def compute_leaf_budgets(token_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each leaf's token budget from rows of ``path`` and ``tokens``.

    Returns ``path``, ``stock`` (available tokens) and ``budget``.
    """
    leaves, metrics = materialize_with_metrics(
        token_counts.groupBy("path").agg(F.sum("tokens").alias("stock")),
        total=F.sum("stock"),
    )
    weights = [
        level.weight_of(F.col("path")[depth])
        for depth, level in enumerate(config.levels)
    ]
    leaves = leaves.filter(F.least("stock", *weights) > 0)
    total_budget = (
        config.share * (metrics["total"] or 0)
        if config.tokens is None
        else config.tokens
    )

    budgets = None
    for depth, weight in enumerate(weights):
        nodes = (
            leaves.groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg(F.sum("stock").alias("stock"))
            .withColumns({"parent": F.slice("path", 1, depth), "weight": weight})
        )
        if budgets is None:
            with_parent_budget = nodes.withColumn("funds", F.lit(float(total_budget)))
        else:
            with_parent_budget = nodes.join(
                budgets.selectExpr("path AS parent", "budget AS funds"), "parent"
            )
        budgets = _allocate_budgets(with_parent_budget, config.max_epochs)
    return budgets.withColumn("budget", F.round("budget").cast("bigint"))


def _allocate_budgets(nodes: DataFrame, max_epochs: float) -> DataFrame:
    """Split each parent's budget (``funds``) by weight, capping each child at its capacity.

    Children saturate in order of capacity per unit weight. For each child, assuming
    that all earlier siblings are saturated gives a candidate budget per unit weight
    for the rest. The highest candidate is the actual allocation rate.
    """
    capacity = F.col("stock") * float(max_epochs)
    weight = F.col("weight")
    sibling_window = Window.partitionBy("parent").orderBy(capacity / weight, "path")
    running_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = F.col("funds") - F.sum(capacity).over(running_window) + capacity
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    with_rate = nodes.withColumn("rate", remaining_budget / remaining_weight)
    budget = F.least(capacity, weight * F.max("rate").over(full_window))
    return with_rate.select("path", "stock", budget.alias("budget"))


def _partial_epoch_sort_key(seed: int) -> Column:
    """Return the hash that orders documents within their leaf's final, partial epoch."""
    return F.xxhash64(F.lit(seed), "whole_epochs", "identity")


def _compute_epoch_cutoffs(
    token_counts: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Compute each leaf's ``whole_epochs`` and the hash cutoff (``stop``) that meets its budget."""
    epoch_plans = budgets.selectExpr(
        "path", "int(budget div stock) whole_epochs", "budget % stock rest"
    )
    candidates = lookup_join(token_counts, epoch_plans.filter("rest > 0"), ["path"])
    cumulative = running_sum_by_hash(
        candidates.withColumn("draw", _partial_epoch_sort_key(seed)), ["path"], "tokens"
    )
    cutoffs = (
        cumulative.filter("end - tokens < rest")
        .groupBy("path")
        .agg(F.max("draw").alias("stop"))
    )
    return materialize(epoch_plans.join(cutoffs, "path", "left").drop("rest"))
