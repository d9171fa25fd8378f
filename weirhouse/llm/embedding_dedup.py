"""Near-duplicate embedding detection using tiled int8 products with rigorous error bounds.

1. Deduplicate identical vectors. Normalise each distinct vector to unit length,
   quantise it to int8 codes, and store the norm of its quantisation error.
2. Partition the space into Voronoi cells around sampled pivots. Assign each vector
   to its nearest (home) cell, and replicate it to cells whose boundary is within
   half the link distance. For any linked pair, at least one vector is present in
   the other's home cell, so no link is missed.
3. Hash each cell's residents and visitors (replicas) into tiles of bounded size.
   The product of their codes plus the error terms is an upper bound on each cosine.
4. Fetch full vectors only for candidate pairs that may reach the threshold, and
   verify only those pairs in double precision.

Pairs are never shuffled: each tile pair emits a link count and one edge per vector.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.arrays import RaggedArray, union_components
from weirhouse.operators.graphs import connected_components
from weirhouse.operators.joins import lookup_join
from weirhouse.operators.sizing import task_count
from weirhouse.storage import materialize, materialize_with_metrics

# Covers the floating-point rounding in the bounds themselves, which stays under 1e-6.
_ROUNDING_TOLERANCE = 1e-5
_PIVOT_BYTES = 1 << 22
_BLOCK_ELEMENTS = 1 << 20
_TILE_PAIR_KEYS = ["dimension", "cell", "first_tile", "second_tile"]
_QUANTISED_SCHEMA = "codes binary, scale float, error float"


@dataclass(frozen=True)
class QuantisedVectors:
    """Unit vectors approximated as ``codes * scales``, with L2 error bounded by ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> QuantisedVectors:
        scales = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
        codes = np.rint(unit_vectors / scales[:, None])
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        return cls(codes.astype(np.int8), scales, errors.astype(np.float32))

    @classmethod
    def read(cls, rows: pa.Table | pa.RecordBatch) -> QuantisedVectors:
        codes = np.frombuffer(b"".join(rows["codes"].to_pylist()), np.int8).reshape(
            len(rows), -1
        )
        return cls(
            _as_floats(codes), rows["scale"].to_numpy(), rows["error"].to_numpy()
        )

    def __getitem__(self, rows: slice | np.ndarray) -> QuantisedVectors:
        return QuantisedVectors(self.codes[rows], self.scales[rows], self.errors[rows])

    def highest_cosines(self, other: QuantisedVectors) -> np.ndarray:
        """Return pairwise upper bounds on the cosine similarity of the original vectors.

        By Cauchy-Schwarz, errors with norms e and f change the dot product of unit
        vectors by at most e + f + ef, which is (1 + e)(1 + f) - 1.
        """
        upper_bounds = _as_floats(self.codes) @ _as_floats(other.codes).T
        upper_bounds *= self.scales[:, None]
        upper_bounds *= other.scales
        upper_bounds += np.outer(1 + self.errors, 1 + other.errors)
        upper_bounds -= 1 - _ROUNDING_TOLERANCE
        return upper_bounds


def _as_floats(codes: np.ndarray) -> np.ndarray:
    """Cast codes to the narrowest float type in which BLAS computes their dot products exactly."""
    return codes.astype(
        np.float32 if codes.shape[1] * 127**2 < 2**24 else np.float64, copy=False
    )


@dataclass(frozen=True)
class _PivotIndex:
    """Quantised pivots keyed by vector dimension. A dimension without pivots has a single cell."""

    pivots: dict[int, np.ndarray]
    threshold: float

    def count(self, dimension: int) -> int:
        return len(self.pivots[dimension]) if dimension in self.pivots else 1

    def locate(self, vectors: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's home cell and a membership mask of its home and replica cells.

        All sums are over integers, so the result is deterministic across tasks.
        """
        num_rows, dimension = vectors.codes.shape
        if dimension not in self.pivots:
            return np.zeros(num_rows, int), np.ones((num_rows, 1), bool)
        pivots = self.pivots[dimension]
        norms = np.sqrt(np.einsum("ij,ij->i", pivots, pivots), dtype=np.float64)
        similarities = (vectors.codes @ pivots.T) / norms * vectors.scales[:, None]
        home_cells = similarities.argmax(axis=1)
        pivot_cosines = (
            (pivots[home_cells] @ pivots.T) / norms / norms[home_cells, None]
        )
        pivot_distances = np.sqrt(np.maximum(2 - 2 * pivot_cosines, 0))
        radius = math.sqrt(2 - 2 * self.threshold) / 2 + vectors.errors[:, None]
        # The similarity margin divided by the pivot distance is the distance to the cell boundary.
        margin = similarities.max(axis=1, keepdims=True) - similarities
        return home_cells, margin <= radius * pivot_distances + _ROUNDING_TOLERANCE


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    cell_rows: int = 2_048,
    tile_rows: int = 8_192,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``threshold`` into connected components.

    Returns each row's integer id, ``n_links`` (the number of directly linked rows),
    ``component_id`` (the smallest id in its component) and ``kept`` (whether it has that id).
    ``cell_rows`` and ``tile_rows`` tune performance and never affect the result.

    Vectors that are null, empty or zero, or contain a null or non-finite element,
    are never linked, nor are pairs of different dimensions. Duplicate rows count
    as ordinary copies of a vector. A row with a null id has no links, has a null
    ``component_id`` and is kept. Other columns are ignored, and empty input
    returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"a cosine lies between -1 and 1, unlike {threshold}")
    is_valid = F.col(id_column).isNotNull() & _is_finite_nonzero(F.col(vector_column))
    rows = vectors.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.when(is_valid, F.col(vector_column)).alias("vector"),
    )
    distinct_df, metrics = materialize_with_metrics(
        _deduplicate_vectors(rows), count=F.count("*"), dimension=F.max("dimension")
    )
    num_pivots = min(
        math.ceil(metrics["count"] / cell_rows),
        _PIVOT_BYTES // (metrics["dimension"] or 1),
    )
    cells = _PivotIndex(_sample_pivots(distinct_df, num_pivots), threshold)

    tiles_df = _explode_tile_pairs(distinct_df, cells, tile_rows)
    candidate_schema = tiles_df.drop("codes", "scale", "error").schema
    candidates_df = _apply_per_tile_pair(
        tiles_df, partial(_filter_candidates, threshold), candidate_schema
    )
    verified_df = materialize(
        _apply_per_tile_pair(
            candidates_df.join(distinct_df.drop("dimension", "digest"), "number"),
            partial(_verify_candidates, cells),
            "number bigint, links bigint, node bigint, linked_to bigint",
        )
    )

    link_counts_df = verified_df.groupBy("number").agg(F.sum("links").alias("links"))
    components_df = (
        distinct_df.join(link_counts_df, "number", "left")
        .join(
            connected_components(verified_df.select("node", "linked_to")),
            "node",
            "left",
        )
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(component, node) AS component",
        )
    )
    component = F.coalesce("component", "id")
    return lookup_join(
        rows.select("id", _vector_digest()), components_df, ["digest"], "left"
    ).select(
        F.col("id").alias(id_column),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark orders NaN above infinity, and a null element makes the whole predicate null.
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return is_finite & F.exists(vector, lambda x: x != 0)


def _vector_digest() -> Column:
    """Return a 128-bit hash of the vector for use as a join key."""
    hashes = (F.xxhash64(F.lit(salt), "vector").alias(salt) for salt in ("high", "low"))
    return F.struct(*hashes).alias("digest")


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    """Deduplicate and quantise vectors, adding their count (``copies``) and minimum id (``node``)."""
    distinct_df = (
        rows.filter("vector IS NOT NULL")
        .groupBy("vector")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"))
        .withColumn("dimension", F.size("vector"))
    )

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_by_dimension(batches):
            quantised = QuantisedVectors.of(_to_unit_vectors(batch))
            codes = RaggedArray.with_lengths(
                quantised.codes.ravel(), batch["dimension"].to_numpy()
            )
            new_columns = {
                "codes": codes.to_binary(),
                "scale": quantised.scales,
                "error": quantised.errors,
            }
            yield pa.record_batch(
                {**dict(zip(batch.column_names, batch.columns)), **new_columns}
            )

    quantised_df = distinct_df.mapInArrow(
        quantise, f"{distinct_df.schema.toDDL()}, {_QUANTISED_SCHEMA}"
    )
    return quantised_df.select(
        "*", _vector_digest(), F.monotonically_increasing_id().alias("number")
    )


def _split_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dimension in pc.unique(batch["dimension"]):
            yield batch.filter(pc.equal(batch["dimension"], dimension))


def _to_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = (
        pc.list_flatten(rows["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
    # Dividing by the largest component first keeps the squares from overflowing.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _iter_row_blocks(rows: int, width: int) -> Iterator[slice]:
    """Return row slices that split a matrix with ``width`` columns into blocks of bounded size."""
    step = max(_BLOCK_ELEMENTS // max(width, 1), 1)
    return (slice(start, start + step) for start in range(0, rows, step))


def _sample_pivots(distinct_df: DataFrame, num_pivots: int) -> dict[int, np.ndarray]:
    sample_df = (
        distinct_df.orderBy("digest")
        .limit(num_pivots)
        .select("dimension", "codes", "scale", "error")
    )
    return {
        rows["dimension"][0].as_py(): QuantisedVectors.read(rows).codes
        for rows in _split_by_dimension([sample_df.toArrow()])
    }


def _explode_tile_pairs(
    distinct_df: DataFrame, cells: _PivotIndex, tile_rows: int
) -> DataFrame:
    """Replicate each quantised vector once for every tile pair it belongs to."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in _split_by_dimension(batches):
            for block in _iter_row_blocks(
                len(batch), cells.count(batch["dimension"][0].as_py())
            ):
                yield batch[block], *cells.locate(QuantisedVectors.read(batch[block]))

    def count_per_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(int)
        for rows, home_cells, membership in assign_cells(batches):
            num_residents = np.bincount(home_cells, minlength=membership.shape[1])
            counts[rows["dimension"][0].as_py()] += np.stack(
                [num_residents, membership.sum(0) - num_residents]
            )
        for dimension, (num_residents, num_visitors) in counts.items():
            cell_ids = np.arange(len(num_residents))
            columns = [
                np.full(len(cell_ids), dimension, np.int32),
                cell_ids,
                num_residents,
                num_visitors,
            ]
            yield pa.record_batch(columns, ["dimension", "cell", "living", "visiting"])

    def replicate_to_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, home_cells, membership in assign_cells(batches):
            row_indices, cell_ids = np.nonzero(membership)
            assigned = rows.take(row_indices).append_column("cell", pa.array(cell_ids))
            yield assigned.append_column("home", pa.array(home_cells[row_indices]))

    quantised_df = distinct_df.select("number", "dimension", "codes", "scale", "error")
    counts_df = quantised_df.mapInArrow(
        count_per_cell, "dimension int, cell bigint, living bigint, visiting bigint"
    )
    tile_counts_df = counts_df.groupBy("dimension", "cell").agg(
        F.ceil(F.sum("living") / tile_rows).alias("resident_tiles"),
        F.ceil(F.sum("visiting") / tile_rows).alias("visitor_tiles"),
    )
    tile_counts_df = materialize(tile_counts_df.filter("resident_tiles > 0"))
    assigned_df = quantised_df.mapInArrow(
        replicate_to_cells, f"{quantised_df.schema.toDDL()}, cell bigint, home bigint"
    )
    is_resident = F.col("cell") == F.col("home")

    # Resident tiles are numbered first and pair with all tiles; visitor tiles pair only with them.
    resident_tiles = F.col("resident_tiles")
    visitor_tiles = F.col("visitor_tiles")
    row_hash = F.hash("number")
    tile = F.when(is_resident, F.pmod(row_hash, resident_tiles))
    num_partners = F.when(is_resident, resident_tiles + visitor_tiles).otherwise(
        resident_tiles
    )
    tile_pairs_df = lookup_join(
        assigned_df, tile_counts_df, ["dimension", "cell"]
    ).select(
        *assigned_df.columns,
        tile.otherwise(resident_tiles + F.pmod(row_hash, visitor_tiles)).alias("tile"),
        F.explode(F.sequence(F.lit(0), num_partners - 1)).alias("partner"),
    )
    return tile_pairs_df.withColumns(
        {
            "first_tile": F.least("tile", "partner"),
            "second_tile": F.greatest("tile", "partner"),
        }
    ).drop("partner")


def _apply_per_tile_pair(
    rows: DataFrame, func: Callable[[pa.Table], pa.Table], schema
) -> DataFrame:
    # Use a fixed partition count because tile pairs are small in bytes but CPU-intensive.
    repartitioned_df = rows.repartition(task_count(rows.sparkSession), *_TILE_PAIR_KEYS)
    return repartitioned_df.groupBy(*_TILE_PAIR_KEYS).applyInArrow(
        lambda tiles: func(tiles), schema
    )


def _find_candidate_pairs(
    tiles: pa.Table, quantised: QuantisedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of pairs across two tiles whose similarity may reach the threshold."""
    left, right = (
        np.flatnonzero(pc.equal(tiles["tile"], tiles[side]).to_numpy())
        for side in ("first_tile", "second_tile")
    )
    is_same_tile = tiles["first_tile"][0] == tiles["second_tile"][0]
    right_vectors = quantised[right]
    for block in _iter_row_blocks(len(left), len(right)):
        candidates = np.flatnonzero(
            quantised[left[block]].highest_cosines(right_vectors) >= threshold
        )
        src = left[block][candidates // len(right)]
        dst = right[candidates % len(right)]
        unique_pairs = src < dst if is_same_tile else slice(None)
        yield src[unique_pairs], dst[unique_pairs]


def _filter_candidates(threshold: float, tiles: pa.Table) -> pa.Table:
    """Return the rows of a tile pair that appear in at least one candidate pair."""
    is_candidate = np.zeros(len(tiles), bool)
    for src, dst in _find_candidate_pairs(
        tiles, QuantisedVectors.read(tiles), threshold
    ):
        is_candidate[src] = is_candidate[dst] = True
    return tiles.drop_columns(["codes", "scale", "error"]).filter(is_candidate)


def _verify_candidates(cells: _PivotIndex, tiles: pa.Table) -> pa.Table:
    """Verify a tile pair's candidates and return each linked vector's link count and local root."""
    quantised = QuantisedVectors.read(tiles)
    unit_vectors = _to_unit_vectors(tiles)
    copies = tiles["copies"].to_numpy()
    is_duplicate_pair = _build_duplicate_pair_check(cells, tiles, quantised)
    link_counts = np.zeros(len(tiles), np.int64)
    roots = np.arange(len(tiles))
    for src_rows, dst_rows in _find_candidate_pairs(tiles, quantised, cells.threshold):
        is_new = ~is_duplicate_pair(src_rows, dst_rows)
        src_rows = src_rows[is_new]
        dst_rows = dst_rows[is_new]
        for block in _iter_row_blocks(len(src_rows), unit_vectors.shape[1]):
            src, dst = src_rows[block], dst_rows[block]
            is_linked = (
                np.einsum("ij,ij->i", unit_vectors[src], unit_vectors[dst])
                >= cells.threshold
            )
            src, dst = src[is_linked], dst[is_linked]
            np.add.at(link_counts, src, copies[dst])
            np.add.at(link_counts, dst, copies[src])
            union_components(roots, src, dst)
    nodes = tiles["node"]
    link_columns = {"links": link_counts, "node": nodes, "linked_to": nodes.take(roots)}
    return pa.table({"number": tiles["number"], **link_columns}).filter(link_counts > 0)


def _build_duplicate_pair_check(
    cells: _PivotIndex, tiles: pa.Table, quantised: QuantisedVectors
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a predicate that flags pairs counted in a lower-numbered cell.

    A pair occurs twice when each vector is replicated to the other's home cell.
    """
    home_cells, home_indices = np.unique(tiles["home"].to_numpy(), return_inverse=True)
    blocks = _iter_row_blocks(len(tiles), cells.count(quantised.codes.shape[1]))
    membership = np.vstack(
        [cells.locate(quantised[block])[1][:, home_cells] for block in blocks]
    )
    membership &= home_cells < tiles["cell"][0].as_py()
    return lambda resident_rows, other_rows: membership[
        resident_rows, home_indices[other_rows]
    ]
