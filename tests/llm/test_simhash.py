from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from orderlog.llm import queries
from orderlog.llm.simhash import (
    find_close_pairs,
    group_fingerprints,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    split_words,
    generate_text,
    rows_equal,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(text)
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
        for i in shingle_starts
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(
        64, dtype=np.uint64
    ) & np.uint64(1)
    return sum(
        1 << bit
        for bit, votes in enumerate(bits.sum(axis=0))
        if 2 * votes > len(hashes)
    )


def brute_force_clusters(rows: list[tuple[int | None, int]], radius: int):
    clusters: list[set[int]] = []
    for _, fingerprint in rows:
        connected = [
            c
            for c in clusters
            if any((fingerprint ^ other).bit_count() <= radius for other in c)
        ]
        clusters = [c for c in clusters if c not in connected] + [
            {fingerprint}.union(*connected)
        ]
    for cluster in clusters:
        members = [row for row in rows if row[1] in cluster]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((*member, min_doc_id) for member in members)


def generate_nearby_fingerprints(seed: int, count: int) -> list[int]:
    """Generate fingerprints by repeatedly flipping up to four bits of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(fingerprints) < count:
        bits_to_flip = rng.sample(range(64), rng.randint(0, 4))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    return fingerprints


def to_unsigned(rows):
    return [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in rows
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_sliced_search_matches_brute_force_hamming_search(radius):
    fingerprints = generate_nearby_fingerprints(radius, 330)
    bucket_ends = np.repeat([1, 64, 128, 131, 330], [1, 63, 64, 3, 199])
    actual = zip(
        *(
            indices.tolist()
            for indices in find_close_pairs(
                np.array(fingerprints, np.uint64), bucket_ends, radius
            )
        )
    )
    candidate_pairs = ((i, j) for i in range(330) for j in range(i + 1, bucket_ends[i]))
    expected = (
        (i, j)
        for i, j in candidate_pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    )
    assert rows_equal(actual, expected)


def test_clusters_match_brute_force_with_oversized_buckets(spark, scratch, either_join):
    rows = list(enumerate(generate_nearby_fingerprints(1, 300) + [5] * 150, -7))
    signed_rows = [
        (doc_id, fingerprint - (fingerprint >> 63 << 64))
        for doc_id, fingerprint in rows
    ]
    fingerprints_df = spark.createDataFrame(
        signed_rows, "doc_id long, fingerprint long"
    )
    clusters_df = group_fingerprints(fingerprints_df, scratch, radius=2, bucket_limit=6)
    assert rows_equal(to_unsigned(clusters_df.collect()), brute_force_clusters(rows, 2))


def test_clusters_edge_case_rows_and_near_duplicate(spark, scratch):
    rows = [
        *EDGE_CASE_ROWS,
        (20, generate_text(20, 3000)),
        (21, generate_text(20, 3000).upper() + " postscript"),
    ]
    actual = to_unsigned(
        find_near_duplicates(make_documents_df(spark, rows), scratch).collect()
    )
    assert rows_equal(
        actual,
        brute_force_clusters(
            [(doc_id, reference_simhash(text)) for doc_id, text in rows], 2
        ),
    )
    assert {row[0]: row[2] for row in actual}[21] == 20


def test_sample_document_clusters_match_brute_force(spark, sample_dir):
    docs = queries.read(spark, sample_dir, "documents").collect()
    clustered_rows = brute_force_clusters(
        [(row.doc_id, reference_simhash(row.text)) for row in docs], 2
    )
    expected = (
        (doc_id, f"{fingerprint:016x}", min_doc_id)
        for doc_id, fingerprint, min_doc_id in clustered_rows
    )
    assert rows_equal(queries.near_copies(spark, sample_dir).collect(), expected)
