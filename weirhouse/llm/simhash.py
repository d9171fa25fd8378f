"""Near-duplicate text detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance ``r`` share a variant that is at most
``ceil(r / 2)`` bits from each. Every fingerprint therefore emits all variants within
that distance, and fingerprints whose variants collide are verified as candidate pairs.

At radius 3 there are 2,081 variants per fingerprint. They are partitioned by their low
bits, the *bucket*. All variants of a fingerprint in the same bucket are shuffled as one
row and expanded by the receiving task, which reduces the shuffle to 79 rows per
fingerprint. Oversized buckets are split on additional bits to handle any skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.arrays import union_components
from weirhouse.llm.rows import map_texts, pack_rows, row_key, unpack_rows
from weirhouse.operators.graphs import connected_components
from weirhouse.operators.joins import lookup_join, split_by_bloom_filter
from weirhouse.operators.routing import union_all
from weirhouse.operators.sizing import is_small, task_count
from weirhouse.storage import materialize, materialize_with_metrics

_BITS = 64
_SEED = 42
_BITS_PER_SPLIT = 12
_SHINGLES_PER_BATCH = 65_535


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's ``bigint`` fingerprint by a bitwise majority vote of its shingle hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. A shingle is
    ``shingle_words`` words joined by spaces, or all words of a shorter text, and
    is hashed using XXH64 with seed 42. Null or blank text returns 0.
    All shingles are used regardless of text length, and tied bits are set to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprint_bits = [
            _majority_bits(text.encode(), shingle_words) for text in texts.to_pylist()
        ]
        return pa.array(np.packbits(fingerprint_bits, axis=1).view(np.int64).ravel())

    return map_texts(compute_fingerprints, "bigint", text)


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_votes = np.zeros(_BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_votes += 2 * bit_counts.astype(np.int64) - len(batch)
    return bit_votes > 0


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, :func:`simhash` ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id``
    is the minimum id in the connected component. Null and empty texts have fingerprint
    0 and are matched normally. Duplicate input rows produce duplicate output rows.
    Rows with a null id are grouped but ignored when choosing the component id. Other
    columns are ignored. Empty input returns no rows.
    """
    assignments = _assign_representatives(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return assignments.select(
        F.col("key.id").alias(id_column),
        "fingerprint",
        F.col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate each :func:`group_by_simhash` group, keeping one row with the minimum id.

    Exact duplicates are kept at most once, and a row with a null id is kept only if its
    group has no non-null id. All columns are preserved regardless of name. Empty input
    returns no rows.
    """
    assignments = _assign_representatives(
        docs, shingle_words, max_distance, id_column, text_column
    )
    is_representative = (F.col("key") == F.col("keeper")).alias("is_keeper")
    duplicate_keys, metrics = materialize_with_metrics(
        assignments.groupBy("key", is_representative)
        .count()
        .where("NOT is_keeper OR count > 1"),
        repeated=F.count_if("is_keeper"),
    )
    candidates = pack_rows(docs, key=row_key(id_column, text_column))
    non_duplicates = None
    if not is_small(duplicate_keys):
        # Too many keys to broadcast, so use a Bloom filter to shuffle only possible matches.
        candidates, non_duplicates = split_by_bloom_filter(
            candidates, duplicate_keys, ["key"]
        )
    deduplicated = union_all(
        candidates.join(duplicate_keys.select("key"), "key", "left_anti"),
        non_duplicates,
    )
    if metrics["repeated"]:
        exact_duplicates = candidates.join(
            duplicate_keys.where("is_keeper"), "key", "left_semi"
        ).groupBy("key")
        first_row = F.min_by("row", F.col("row").cast("string"))
        deduplicated = deduplicated.unionByName(
            exact_duplicates.agg(first_row.alias("row"))
        )
    return unpack_rows(deduplicated)


def _assign_representatives(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and group representative's key (``keeper``)."""
    doc_fingerprints = materialize(
        docs.select(
            row_key(id_column, text_column).alias("key"),
            simhash(text_column, shingle_words).alias("fingerprint"),
        )
    )
    min_key = F.min_by("key", F.struct(F.isnull("key.id"), "key"))
    distinct = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(min_key.alias("key"))
    )
    components = materialize(
        distinct.join(group_fingerprints(distinct, max_distance), "fingerprint")
    )
    representatives = components.groupBy("component").agg(min_key.alias("keeper"))
    with_representative = lookup_join(
        components.drop("key"), representatives, ["component"]
    )
    groups = distinct.join(with_representative, "fingerprint", "left").select(
        "fingerprint", F.coalesce("keeper", "key").alias("keeper")
    )
    return lookup_join(doc_fingerprints, groups, ["fingerprint"])


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, max_bucket_variants: int = 2_000_000
) -> DataFrame:
    """Label each distinct ``fingerprint`` that has a near match with its ``component``.

    A task expands at most ``max_bucket_variants`` variants at once. This limit
    controls resource usage and does not affect the result.
    """
    max_flips = math.ceil(max_distance / 2)
    if max_distance < 0 or _hamming_ball_size(_BITS, max_flips) > max_bucket_variants:
        raise ValueError(
            f"a bucket cannot hold the variants for the distance {max_distance}"
        )
    num_partitions = task_count(fingerprints.sparkSession)
    bucketed = fingerprints.select(
        "fingerprint", F.lit(0).cast("bigint").alias("bucket")
    )
    bucketed = bucketed.repartition(num_partitions, "fingerprint")
    finalized = []
    for previous_bits in range(0, _BITS, _BITS_PER_SPLIT):
        bits = min(previous_bits + _BITS_PER_SPLIT, _BITS)
        bucketed = _split_buckets(bucketed, previous_bits, bits, max_flips)
        oversized, num_oversized = _find_oversized_buckets(
            bucketed, bits, max_flips, max_bucket_variants
        )
        within_limit = (
            bucketed.join(oversized, "bucket", "left_anti")
            if num_oversized
            else bucketed
        )
        finalized.append(within_limit.withColumn("bits", F.lit(bits)))
        if not num_oversized:
            break
        bucketed = materialize(bucketed.join(oversized, "bucket", "left_semi"))

    buckets = (
        union_all(*finalized)
        .repartition(num_partitions, "bucket")
        .groupBy("bits", "bucket")
    )
    members = buckets.agg(F.collect_list("fingerprint").alias("members"))
    edges = members.mapInArrow(
        partial(_link_buckets, max_distance), "first bigint, second bigint"
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(math.comb(bits, flips) for flips in range(radius + 1))


def _build_flip_masks(low: int, high: int, flips: int) -> np.ndarray:
    """Return all XOR masks that flip exactly ``flips`` bits in the range ``[low, high)``."""
    bit_combinations = combinations([1 << bit for bit in range(low, high)], flips)
    return np.fromiter(map(sum, bit_combinations), np.uint64)


def _count_flipped_bits(bits: int) -> Column:
    """Return the Hamming distance between a row's bucket and the low ``bits`` of its fingerprint."""
    low_mask = -1 if bits == _BITS else (1 << bits) - 1
    return F.expr(f"bit_count((fingerprint ^ bucket) & {low_mask}L)")


def _split_buckets(
    df: DataFrame, previous_bits: int, bits: int, max_flips: int
) -> DataFrame:
    """Extend bucket keys to ``bits`` bits, emitting one row per key within ``max_flips`` flips."""
    masks_by_flips = [
        _build_flip_masks(previous_bits, bits, flips).view(np.int64)
        for flips in range(max_flips + 1)
    ]
    allowed_masks = [
        np.concatenate(masks_by_flips[: max_flips - used_flips + 1])
        for used_flips in range(max_flips + 1)
    ]
    masks = F.from_json(
        F.lit(str([group.tolist() for group in allowed_masks])), "array<array<bigint>>"
    )
    new_bits_mask = np.uint64((1 << bits) - (1 << previous_bits)).view(np.int64)
    exploded = df.withColumn(
        "mask", F.explode(masks[_count_flipped_bits(previous_bits)])
    )
    return exploded.selectExpr(
        "fingerprint", f"bucket | ((fingerprint ^ mask) & {new_bits_mask}L) bucket"
    )


def _find_oversized_buckets(
    df: DataFrame, bits: int, max_flips: int, limit: int
) -> tuple[DataFrame, int]:
    """Return the buckets that expand to more than ``limit`` variants, and their count."""
    variant_counts = F.lit(
        [
            _hamming_ball_size(_BITS - bits, max_flips - used_flips)
            for used_flips in range(max_flips + 1)
        ]
    )
    bucket_sizes = df.groupBy("bucket").agg(
        F.sum(variant_counts[_count_flipped_bits(bits)]).alias("variants")
    )
    oversized = bucket_sizes.where(F.col("variants") > limit).select("bucket")
    materialized, metrics = materialize_with_metrics(oversized, buckets=F.count("*"))
    return materialized, metrics["buckets"]


def _link_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the verified fingerprint pairs in each batch of buckets."""
    flip_counts = range(math.ceil(max_distance / 2) + 1)
    for batch in batches:
        bit_widths, buckets = batch["bits"].to_pylist(), batch[
            "bucket"
        ].to_numpy().view(np.uint64)
        masks = {
            bits: [_build_flip_masks(bits, _BITS, flips) for flips in flip_counts]
            for bits in set(bit_widths)
        }
        edges = []
        for bits, bucket, member_list in zip(bit_widths, buckets, batch["members"]):
            members = member_list.values.to_numpy().view(np.uint64)
            used_flips = np.bitwise_count(
                (members ^ bucket) & np.uint64((1 << bits) - 1)
            )
            pairs = _find_colliding_pairs(members, used_flips, masks[bits])
            edges.append(
                _build_spanning_forest(
                    pairs[:, np.bitwise_count(pairs[0] ^ pairs[1]) <= max_distance]
                )
            )
        yield pa.record_batch(
            [*_build_spanning_forest(np.hstack(edges)).view(np.int64)],
            ["first", "second"],
        )


def _find_colliding_pairs(
    members: np.ndarray, used_flips: np.ndarray, masks: Sequence[np.ndarray]
) -> np.ndarray:
    """Expand a bucket's variants and pair each variant's source fingerprints with its nearest one.

    One pair per emitted variant is enough. Two matching fingerprints share a variant
    that is at most half the radius, rounded down, from one of them. The variant's nearest
    source is at least as close, so it is within the radius of all the other sources.
    """
    free_bits_mask = (
        np.bitwise_or.reduce(np.concatenate(masks)) if len(masks) > 1 else ~np.uint64(0)
    )
    variants, sources = [], []
    for distance in range(len(masks)):
        for flips in range(distance + 1):
            indices = np.flatnonzero(used_flips == distance - flips).astype(np.int32)
            variants.append(
                ((members[indices] & free_bits_mask)[:, None] ^ masks[flips]).ravel()
            )
            sources.append(np.repeat(indices, len(masks[flips])))
    # Codes follow first appearance, and variants are ordered by distance from their source.
    codes = pd.factorize(np.concatenate(variants))[0]
    sources = np.concatenate(sources)
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    collisions = np.flatnonzero(~is_first)
    nearest_sources = sources[is_first][codes[collisions]].astype(np.int64)
    pair_keys = np.unique(nearest_sources * len(members) + sources[collisions])
    return members[np.stack(np.divmod(pair_keys, len(members)))]


def _build_spanning_forest(pairs: np.ndarray) -> np.ndarray:
    """Reduce ``pairs`` to at most one edge per fingerprint, preserving connected components."""
    nodes, endpoints = np.unique(pairs.ravel(), return_inverse=True)
    roots = np.arange(len(nodes))
    union_components(roots, *endpoints.reshape(pairs.shape))
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
