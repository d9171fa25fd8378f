import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    reference_connected_components,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame
from weirhouse.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    group_by_simhash,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def make_corpus():
    rows = [
        (seed, prose(seed // 4, 400) + " end" * (seed % 4), "en", "web")
        for seed in range(40)
    ]
    return [*rows, (None, rows[0][1], "en", "web"), *make_edge_case_documents()]


@pytest.mark.parametrize(
    "distance, bucket_variants", [(3, 2_000_000), (3, 6_000), (2, 10**6)]
)
def test_groups_match_brute_force_comparison(spark, distance, bucket_variants):
    rng, fingerprints = random.Random(distance), set()
    for base in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]:
        variants = [base]
        for _ in range(150 if base == 0 else 4):
            flipped_bits = rng.sample(range(64), rng.randint(1, 5))
            variants.append(
                rng.choice(variants[:8]) ^ sum(1 << bit for bit in flipped_bits)
            )
        fingerprints.update(variants)
    df = frame(
        spark, "fingerprint bigint", [(to_signed_int64(fp),) for fp in fingerprints]
    )
    actual = dict(group_fingerprints(df, distance, bucket_variants).collect())
    expected = reference_groups(fingerprints, distance)
    label_pairs = {
        (actual.get(to_signed_int64(fp), to_signed_int64(fp)), expected[fp])
        for fp in fingerprints
    }
    assert (
        len(label_pairs)
        == len({actual_label for actual_label, _ in label_pairs})
        == len(set(expected.values()))
    )


def test_group_by_simhash_returns_reference_fingerprint_and_min_doc_id(spark):
    rows = make_corpus()
    fingerprints = [reference_simhash(row[1]) for row in rows]
    groups = reference_groups(fingerprints, 3)
    min_id_by_group = {}
    for doc_id, fp in sorted(
        (r[0], fp) for r, fp in zip(rows, fingerprints) if r[0] is not None
    ):
        min_id_by_group.setdefault(groups[fp], doc_id)
    assert len(set(groups.values())) < len(set(fingerprints))
    expected = [
        (row[0], to_signed_int64(fp), min_id_by_group.get(groups[fp]))
        for row, fp in zip(rows, fingerprints)
    ]
    assert_rows_equal(
        group_by_simhash(with_conflicting_columns(frame(spark, DOCUMENT_SCHEMA, rows))),
        expected,
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, either_size):
    rows = make_corpus()
    docs_df = with_conflicting_columns(frame(spark, DOCUMENT_SCHEMA, rows))
    groups = reference_groups([reference_simhash(row[1]) for row in rows], 3)
    first_row_by_group = {}
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        first_row_by_group.setdefault(groups[reference_simhash(row[1])], row)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "lang", "source"),
        first_row_by_group.values(),
    )


def test_empty_input_returns_no_rows(spark):
    assert group_by_simhash(frame(spark, DOCUMENT_SCHEMA, [])).collect() == []
