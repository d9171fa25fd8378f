"""Subtractable document fingerprints based on invertible Bloom lookup tables (IBLTs).

Each paragraph digest is added to three cells of a small table, or sketch. Subtracting
the sketches of two versions cancels their shared paragraphs. A digest can be recovered
from any *pure* cell (one holding a single digest), and removing it from its other
cells may make those pure too. This *peeling* recovers the full symmetric difference,
regardless of text length, as long as the difference is small enough for the sketch.
Otherwise, the comparison is retried with a larger sketch.

See Eppstein et al., "What's the Difference? Efficient Set Reconciliation without
Prior Context" (2011).
"""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.arrays import RaggedArray, splitmix64
from weirhouse.llm.rows import map_texts
from weirhouse.storage import materialize_with_metrics

DEFAULT_CELLS = 24

# Number of equal-sized subtables per sketch. Each digest maps to one cell in each subtable.
_NUM_SUBTABLES = 3
_GROWTH_FACTOR = 4
# Each cell holds a count, a sum of digests and a sum of digest hashes, all modulo 2^64.
_COUNT, _DIGEST, _CHECK = range(3)
_CELL_BYTES = 24
_PARAGRAPH_PATTERN = re.compile(r"[^\n]{500}[^\n]*?(?:[.!?] |[。！？])|[^\n]+")
_DIFFERENCE_SCHEMA = (
    "struct<removed array<bigint>, added array<bigint>, likeness double, cells int>"
)


def paragraph_digests(text: str) -> set[int]:
    """Return an unsigned 64-bit digest per paragraph, with a distinct digest for each repeat.

    A paragraph is a non-empty line. Long lines are also split at the first sentence
    boundary after 500 characters, so that text without line breaks can be compared.
    """
    counts = Counter(_PARAGRAPH_PATTERN.findall(text))
    return {
        xxhash.xxh64_intdigest(paragraph.encode(), occurrence)
        for paragraph, count in counts.items()
        for occurrence in range(count)
    }


def fingerprint(text: Column | str, cells: int = DEFAULT_CELLS) -> Column:
    """Return a Base64-encoded sketch of the text with ``cells`` cells. Null is treated as empty.

    Texts with the same paragraphs, in any order, have the same fingerprint.
    """
    _validate_cell_count(cells)

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        sketches = _build_sketches(_hash_paragraphs(texts), cells).astype("<u8")
        return pa.array(
            [base64.b64encode(sketch).decode() for sketch in sketches], pa.string()
        )

    return map_texts(fingerprint_batch, "string", text)


def fingerprint_difference(old: Column | str, new: Column | str) -> Column:
    """Compute the difference between two equal-sized fingerprints without reading the texts.

    Returns a struct of the ``removed`` and ``added`` paragraph digests as signed
    integers, the ``likeness`` (Jaccard similarity of the paragraphs, 1 for two
    empty texts) and the number of ``cells`` used. The struct is null if the
    difference is too large to peel. A null fingerprint represents an empty text.
    """

    def diff_batch(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        sketches = [
            base64.b64decode(text)
            for text in old_batch.to_pylist() + new_batch.to_pylist()
        ]
        sizes = {len(sketch) for sketch in sketches if sketch} or {
            DEFAULT_CELLS * _CELL_BYTES
        }
        if len(sizes) > 1:
            raise ValueError("fingerprints of different sizes cannot be subtracted")
        buffer = b"".join(sketch or bytes(*sizes) for sketch in sketches)
        return _subtract_sketches(
            *np.frombuffer(buffer, "<u8").reshape(2, len(old_batch), -1, 3)
        ).to_arrow()

    return map_texts(diff_batch, _DIFFERENCE_SCHEMA, old, new)


def text_difference(
    old: Column | str, new: Column | str, cells: int = DEFAULT_CELLS
) -> Column:
    """Compute the :func:`fingerprint_difference` struct from two texts. The result is never null.

    Pairs that fail to peel are retried with four times as many cells until they
    succeed. Null text is treated as empty.
    """
    _validate_cell_count(cells)

    def diff_batch(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        versions = _hash_paragraphs(old_batch), _hash_paragraphs(new_batch)
        pending, num_cells, rows, results = np.arange(len(old_batch)), cells, [], []
        while len(pending):
            diffs = _subtract_sketches(
                *(
                    _build_sketches(digests.take(pending), num_cells)
                    for digests in versions
                )
            )
            rows.append(pending[diffs.peeled])
            results.append(diffs.to_arrow().drop_null())
            pending, num_cells = pending[~diffs.peeled], num_cells * _GROWTH_FACTOR
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(rows)))

    return map_texts(diff_batch, _DIFFERENCE_SCHEMA, old, new)


def compare_versions(
    df: DataFrame, text_column: str, versions: Sequence[str], cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Compare ``text_column`` with each of the columns named in ``versions``.

    Adds ``fingerprint``, plus ``NAME_fingerprint`` and ``NAME_difference`` for each
    version; see :func:`text_difference`. Rows are processed independently with no
    shuffle, so duplicates are preserved and empty input returns no rows. Texts are
    never truncated. Existing columns with the same names are overwritten.
    """
    new_columns = {"fingerprint": fingerprint(text_column, cells)}
    for name in versions:
        new_columns[f"{name}_fingerprint"] = fingerprint(name, cells)
        new_columns[f"{name}_difference"] = text_difference(text_column, name, cells)
    return df.withColumns(new_columns)


def compare_snapshots(
    old: DataFrame,
    new: DataFrame,
    cells: int = DEFAULT_CELLS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's ``difference`` between two corpus snapshots, one row per id.

    The initial join uses only fingerprints. Texts are fetched only for documents
    that fail to peel, which are retried with larger sketches. A document missing
    from a snapshot is treated as empty there. Rows with a null id are dropped, and
    duplicate ids are resolved by keeping the text with the smallest hash.
    """

    def join_snapshots(snapshots: Sequence[DataFrame], value: Column) -> DataFrame:
        old_df, new_df = (
            df.select("id", value.alias("value"), F.xxhash64("text").alias("hash"))
            .groupBy("id")
            .agg(F.min_by("value", "hash").alias(name))
            for df, name in zip(snapshots, ("old", "new"))
        )
        return old_df.join(new_df, "id", "full")

    columns = [F.col(id_column).alias("id"), F.col(text_column).alias("text")]
    snapshots = [df.select(*columns).dropna(subset="id") for df in (old, new)]
    fingerprints_df = join_snapshots(snapshots, fingerprint("text", cells))
    diff_df, metrics = materialize_with_metrics(
        fingerprints_df.select(
            "id", fingerprint_difference("old", "new").alias("difference")
        ),
        failed=F.count_if(F.isnull("difference")),
    )
    if metrics["failed"]:
        failed_df = diff_df.filter("difference IS NULL").select("id")
        texts_df = join_snapshots(
            [df.join(failed_df, "id", "left_semi") for df in snapshots], F.col("text")
        )
        retried_df = texts_df.select(
            "id", text_difference("old", "new", cells * _GROWTH_FACTOR)
        )
        diff_df = diff_df.filter("difference IS NOT NULL").union(retried_df)
    return diff_df.withColumnRenamed("id", id_column)


def _validate_cell_count(cells: int) -> None:
    if cells <= 0 or cells % _NUM_SUBTABLES:
        raise ValueError(
            f"cells must be a positive multiple of {_NUM_SUBTABLES}, not {cells}"
        )


def _hash_paragraphs(texts: pa.Array) -> RaggedArray:
    return RaggedArray.of(
        [paragraph_digests(text) for text in texts.to_pylist()], np.uint64
    )


def _build_sketches(digests: RaggedArray, cells: int) -> np.ndarray:
    sketches = np.zeros((len(digests), cells, 3), np.uint64)
    _insert(
        sketches,
        digests.owners,
        digests.values,
        np.ones(len(digests.values), np.uint64),
    )
    return sketches


def _insert(
    sketches: np.ndarray, rows: np.ndarray, digests: np.ndarray, signs: np.ndarray
) -> None:
    """Add digests to their cells in place. A sign of 1 inserts, and -1 (modulo 2^64) removes."""
    cells = sketches.shape[1]
    width = cells // _NUM_SUBTABLES
    sums = sketches.reshape(-1)
    entries = np.stack(
        [signs, signs * digests, signs * splitmix64(digests)], axis=1
    ).ravel()
    for subtable in range(_NUM_SUBTABLES):
        cell = subtable * width + (
            splitmix64(digests, cells + subtable) % width
        ).astype(np.int64)
        np.add.at(
            sums, (3 * (rows * cells + cell)[:, None] + np.arange(3)).ravel(), entries
        )


@dataclass(frozen=True)
class _Differences:
    removed: RaggedArray
    added: RaggedArray
    old_paragraphs: np.ndarray
    peeled: np.ndarray
    cells: int

    def to_arrow(self) -> pa.Array:
        intersection_size = self.old_paragraphs - self.removed.lengths
        union_size = self.old_paragraphs + self.added.lengths
        fields = {
            "removed": self.removed.to_lists(),
            "added": self.added.to_lists(),
            "likeness": np.divide(
                intersection_size,
                union_size,
                out=np.ones(len(union_size)),
                where=union_size > 0,
            ),
            "cells": np.full(len(union_size), self.cells, np.int32),
        }
        failed = pa.array(~self.peeled)
        return pa.StructArray.from_arrays([*fields.values()], [*fields], mask=failed)


def _subtract_sketches(old: np.ndarray, new: np.ndarray) -> _Differences:
    """Subtract a batch of sketch pairs and peel the results to recover their differences."""
    sketches = old - new
    rows, digests, signs = _peel(sketches)
    order = np.lexsort([digests, rows])

    def select_by_sign(sign: int) -> RaggedArray:
        indices = order[signs[order] == sign]
        return RaggedArray.with_lengths(
            digests[indices], np.bincount(rows[indices], minlength=len(old))
        )

    paragraph_counts = old[:, :, _COUNT].sum(axis=1).astype(np.int64) // _NUM_SUBTABLES
    peeled = ~sketches.any(axis=(1, 2))
    return _Differences(
        select_by_sign(1), select_by_sign(-1), paragraph_counts, peeled, old.shape[1]
    )


def _peel(sketches: np.ndarray) -> np.ndarray:
    """Peel sketches in place as far as possible. Return the recovered rows, digests and signs."""
    recovered = []
    # Every pass but the last permanently empties a cell, which bounds the number of passes.
    for _ in range(sketches.shape[1]):
        # Process one subtable at a time so a digest in two pure cells is recovered only once.
        for subtable in np.split(sketches, _NUM_SUBTABLES, axis=1):
            rows, cells = np.nonzero(np.abs(subtable[:, :, _COUNT].view(np.int64)) == 1)
            sums = subtable[rows, cells]
            signs = sums[:, _COUNT]
            digests = sums[:, _COUNT] * sums[:, _DIGEST]
            is_pure = signs * splitmix64(digests) == sums[:, _CHECK]
            _insert(sketches, rows[is_pure], digests[is_pure], -signs[is_pure])
            recovered.append(
                np.stack([rows, digests.view(np.int64), signs.view(np.int64)])[
                    :, is_pure
                ]
            )
        if not any(entries.size for entries in recovered[-_NUM_SUBTABLES:]):
            break
    return np.hstack(recovered)
