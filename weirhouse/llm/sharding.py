"""Balanced sharding that co-locates linked documents using label propagation.

Linked documents are first distributed evenly across shards. In each pass, every
node proposes a move to the shard with most of its neighbours, and the moves that
reduce the edge cut most are accepted, subject to quotas. Unlinked documents are
then used to balance the shard sizes. See Ugander and Backstrom, "Balanced Label
Propagation for Partitioning Massive Graphs" (2013).

Implemented with joins and aggregations. Only totals per shard pair are collected to the driver.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.rows import pack_rows, running_sum_by_hash, unpack_rows
from weirhouse.operators.joins import lookup_join
from weirhouse.storage import materialize, materialize_with_metrics, publish

# Caps the size of the quota table, which has one entry per shard pair.
MAX_SHARDS = 1_024


def links_within_groups(
    df: DataFrame, group_column: str, id_column: str = "doc_id"
) -> DataFrame:
    """Link each row to its group's minimum id, producing at most one edge per row.

    Rows with a null id or group produce no edge.
    """
    members = df.select(
        F.col(id_column).alias("member"), F.col(group_column).alias("group")
    )
    hubs = members.groupBy("group").agg(
        F.min("member").alias("hub"), F.count("member").alias("n")
    )
    linked = lookup_join(
        members, materialize(hubs.filter("n > 1").drop("n")), ["group"]
    )
    return linked.filter("member != hub").select("member", "hub")


def assign_shards(
    df: DataFrame,
    links: DataFrame,
    num_shards: int,
    id_column: str = "doc_id",
    size_column: str = "size",
    slack: float = 0.02,
    max_passes: int = 12,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its contiguous 0-based index in shuffled order.

    ``links`` is an edge list with two id columns. To reduce the edge cut, a shard may
    exceed the mean size by the fraction ``slack``, give or take a few documents. A
    connected component larger than that fills one shard and is split.

    Rows that share an id move together if that id has edges. Rows with a null id have
    no edges, and null or negative sizes count as 0. Edges are deduplicated; self-loops
    and edges to null or unknown ids are ignored. Ties are broken by a hash of the id,
    so the result does not depend on partitioning. Other columns are preserved
    regardless of name. Empty input returns no rows.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"shards must be from 1 to {MAX_SHARDS}, not {num_shards}")
    size = F.greatest(F.col(size_column).cast("bigint"), F.lit(0))
    docs, doc_metrics = materialize_with_metrics(
        pack_rows(df, node=F.col(id_column), size=size),
        total=F.coalesce(F.sum("size"), F.lit(0)),
    )
    symmetric_edges = (
        links.toDF("a", "b")
        .filter("a != b")
        .selectExpr("stack(2, a, b, b, a) AS (node, other)")
    )
    edges = materialize(symmetric_edges.distinct())
    degrees = edges.groupBy("node").agg(F.count("*").alias("degree"))
    nodes, linked_metrics = materialize_with_metrics(
        docs.groupBy("node").agg(F.sum("size").alias("size")).join(degrees, "node"),
        total=F.coalesce(F.sum("size"), F.lit(0)),
    )

    assignments = materialize(
        _assign_by_cumulative_size(
            nodes, [linked_metrics["total"] / num_shards] * num_shards
        )
    )
    capacity = doc_metrics["total"] / num_shards * (1 + slack)
    shard_sizes = _get_shard_sizes(assignments, num_shards)
    for _ in range(max_passes):
        if (
            moves := _plan_moves(
                assignments, edges, [capacity - used for used in shard_sizes]
            )
        ) is None:
            break
        with_targets = assignments.join(moves.select("node", "target"), "node", "left")
        shard = F.coalesce("target", "shard").alias("shard")
        assignments = materialize(with_targets.select("node", "size", "degree", shard))
        shard_sizes = _get_shard_sizes(assignments, num_shards)

    docs_with_shard = materialize(
        lookup_join(docs, assignments.select("node", "shard"), ["node"], "left")
    )
    allocations = _allocate_spare_capacity(
        shard_sizes, doc_metrics["total"] - linked_metrics["total"]
    )
    unlinked = materialize(
        _assign_by_cumulative_size(
            docs_with_shard.filter("shard IS NULL").drop("shard"), allocations
        )
    )
    all_docs = docs_with_shard.filter("shard IS NOT NULL").unionByName(unlinked)
    numbered = running_sum_by_hash(
        _with_shuffle_key(all_docs, "slot"), ["shard"], F.lit(1)
    )
    return unpack_rows(numbered.withColumn("slot", F.col("end") - 1), "shard", "slot")


def write_shards(df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory, partitioned by shard.

    Each shard is written by multiple tasks. Reading its files in name order yields slot order.
    """
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    publish(sorted_df, path, ["shard"])


def _with_shuffle_key(df: DataFrame, salt: str) -> DataFrame:
    """Add ``draw``, a deterministic hash sort key that gives a different order for each salt."""
    hash_input = F.coalesce(F.col("node").cast("string"), F.struct("*").cast("string"))
    return df.withColumn("draw", F.xxhash64(F.lit(salt), hash_input))


def _array_literal(values: Sequence[float]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<double>")


def _assign_by_cumulative_size(
    df: DataFrame, allocations: Sequence[float]
) -> DataFrame:
    """Accumulate sizes in hash order and assign each row to the shard containing its midpoint."""
    cumulative = running_sum_by_hash(_with_shuffle_key(df, "shard"), [], "size")
    midpoint = F.col("end") - F.col("size") / 2
    preceding_bounds = F.filter(
        _array_literal([*accumulate(allocations[:-1])]), lambda bound: bound <= midpoint
    )
    return cumulative.select(*df.columns, F.size(preceding_bounds).alias("shard"))


def _get_shard_sizes(assignments: DataFrame, num_shards: int) -> list[int]:
    shard_sizes = dict(assignments.groupBy("shard").sum("size").collect())
    return [shard_sizes.get(shard, 0) for shard in range(num_shards)]


def _allocate_spare_capacity(
    shard_sizes: Sequence[int], unassigned_size: int
) -> list[float]:
    """Distribute ``unassigned_size`` so that the smallest shards reach the same size."""
    target_size = min(
        (unassigned_size + total) / count
        for count, total in enumerate(accumulate(sorted(shard_sizes)), 1)
    )
    return [max(target_size - size, 0) for size in shard_sizes]


def _plan_moves(
    assignments: DataFrame, edges: DataFrame, free_capacity: Sequence[float]
) -> DataFrame | None:
    """Return the nodes to move in this pass with their ``target``, or ``None`` if none move."""
    proposals = materialize(_propose_moves(assignments, edges))
    if proposals.isEmpty():
        return None
    candidates = materialize(
        proposals.join(_find_deferred_nodes(proposals, edges), "node", "left_anti")
    )
    accepted = _select_moves_within_quota(candidates, free_capacity)
    return None if accepted.isEmpty() else accepted


def _propose_moves(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Propose moving each node to the ``target`` shard with most of its neighbours.

    Only moves with a positive ``gain`` (reduction in cut edges) are returned.
    """
    neighbours = assignments.selectExpr(
        "node AS other", "shard AS target", "degree AS crowd"
    )
    edges_by_target = lookup_join(edges, neighbours, ["other"]).groupBy(
        "node", "target"
    )
    neighbour_counts = edges_by_target.agg(
        F.count("*").alias("count"), F.max("crowd").alias("crowd")
    )
    same_shard_count = F.sum(
        F.when(F.col("target") == F.col("shard"), F.col("count")).otherwise(0)
    )
    best_moves = (
        neighbour_counts.join(assignments, "node")
        .groupBy("node", "size", "shard")
        .agg(
            F.max_by("target", F.struct("count", F.xxhash64("node", "target"))).alias(
                "target"
            ),
            (F.max("count") - same_shard_count).alias("gain"),
            F.max("crowd").alias("crowd"),
        )
    )
    return best_moves.filter("gain > 0")


def _find_deferred_nodes(proposals: DataFrame, edges: DataFrame) -> DataFrame:
    """Find nodes whose move conflicts with a neighbour's higher-gain move.

    Moves conflict when one node enters the shard the other is leaving. Deferring one stops
    neighbours from swapping shards forever and ensures that every pass reduces the edge cut.
    """
    moves = proposals.select("node", F.struct("shard", "target", "gain").alias("mine"))
    move_pairs = lookup_join(
        lookup_join(edges, moves, ["node"]), moves.toDF("other", "theirs"), ["other"]
    )
    conflicts = move_pairs.filter(
        "mine.target = theirs.shard OR theirs.target = mine.shard"
    )
    is_lower_priority = (
        "theirs.gain > mine.gain OR theirs.gain = mine.gain AND other < node"
    )
    return conflicts.filter(is_lower_priority).select("node").distinct()


def _select_moves_within_quota(
    candidates: DataFrame, free_capacity: Sequence[float]
) -> DataFrame:
    """Select the highest-gain moves that fit each shard pair's quota.

    Ties favour small groups, since a very large group will be split anyway.
    """
    totals = candidates.groupBy("shard", "target").sum("size").collect()
    requested_sizes = {(source, target): size for source, target, size in totals}
    quotas = _compute_move_quotas(requested_sizes, free_capacity)
    if all(quotas[shard_pair] >= size for shard_pair, size in requested_sizes.items()):
        return candidates
    shards = range(len(free_capacity))
    quota_table = _array_literal(
        [quotas.get((source, target), 0) for source in shards for target in shards]
    )
    # Rank on a log scale to keep the number of distinct ranks small, even for large values.
    ranks = {"gain": -F.ceil(2 * F.log2("gain")), "crowd": F.ceil(F.log2("crowd"))}
    ranked = _with_shuffle_key(candidates, "move").withColumns(ranks)
    cumulative = running_sum_by_hash(ranked, ["shard", "target"], "size", [*ranks])
    quota = quota_table[F.col("shard") * len(free_capacity) + F.col("target")]
    return materialize(cumulative.filter(F.col("end") <= quota))


def _compute_move_quotas(
    requested_sizes: dict[tuple[int, int], int], free_capacity: Sequence[float]
) -> dict[tuple[int, int], float]:
    """Compute shard-pair quotas: the size offset by reverse moves plus a share of free capacity.

    An overloaded shard has negative free capacity, so it receives less than it sends.
    """
    inbound_sizes = Counter()
    for (_, target), size in requested_sizes.items():
        inbound_sizes[target] += size
    return {
        (source, target): min(size, requested_sizes.get((target, source), 0))
        + free_capacity[target] * size / max(inbound_sizes[target], 1)
        for (source, target), size in requested_sizes.items()
    }
