import random

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    create_docs_df,
    make_edge_case_documents,
    generate_text,
    table,
)
from tierforge.llm import hamming_trie
from tierforge.llm.queries import simhash_groups
from tierforge.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    fingerprint_components,
    near_duplicate_groups,
)


def clustered_fingerprints(num_clusters: int, cluster_size: int) -> list[int]:
    """Return sorted, distinct fingerprints within Hamming distance 7 of random cluster centres."""
    rng, values = random.Random(5), set()
    for _ in range(num_clusters):
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            values.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(8)))
            )
    return sorted(values)


def test_fingerprints_match_brute_force():
    for text in [text for _, text in make_edge_case_documents()] + [
        "a b c d",
        generate_text(1, 70_000, 2),
    ]:
        assert fingerprint((text or "").encode()) == brute_force.simhash(text)


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_trie_join_finds_each_near_pair_within_a_trie_once(distance, monkeypatch):
    monkeypatch.setattr(hamming_trie, "_FRONTIER", 50)
    values = clustered_fingerprints(4, 80)
    tries = hamming_trie.Tries(np.array(values, np.uint64), np.array([0, 1, 100]))
    pairs = [sorted(pair) for a, b in tries.near_pairs(distance) for pair in zip(a, b)]
    assert sorted(pairs) == [
        [a, b]
        for a in range(1, len(values))
        for b in range(a + 1, len(values) if a >= 100 else 100)
        if (values[a] ^ values[b]).bit_count() <= distance
    ]


@pytest.mark.parametrize("max_subtree", [10_000, 60])
def test_components_match_brute_force_even_when_oversized_subtrees_are_split(
    spark, max_subtree
):
    values = [value - 2**63 for value in clustered_fingerprints(2, 300)]
    values += [(1 << 3 * hops) - 1 for hops in range(21)]
    fingerprints = spark.createDataFrame(
        [(value,) for value in values * 2], "fingerprint long"
    )
    groups = {}
    for value, component_id in fingerprint_components(
        fingerprints, 3, max_subtree
    ).collect():
        groups.setdefault(component_id, set()).add(value)
    assert set(map(frozenset, groups.values())) == brute_force.hamming_components(
        values, 3
    )


def test_deduplication_keeps_one_document_per_group(spark):
    text = generate_text(1, 3000)
    docs = create_docs_df(
        spark,
        [
            (9, text),
            (3, f"{text} more"),
            (5, text.upper()),
            *make_edge_case_documents(),
        ],
    )
    groups = near_duplicate_groups(docs).select("doc_id", "component_id").collect()
    assert len(groups) == docs.count()
    assert {row for row in groups if row[0] != row[1]} == {
        (9, 3),
        (5, 3),
        (1002, 1001),
        (1003, 1001),
    }
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected_ids = [None, -(2**62), 3, 1001, 1004, 1005, 1006, 1006, 2**62]
    assert [
        row["doc_id"] for row in deduplicated.orderBy("doc_id").collect()
    ] == expected_ids


def test_handles_empty_table(spark):
    assert near_duplicate_groups(create_docs_df(spark, [])).count() == 0


def test_report_matches_brute_force(spark, medium_dir):
    docs = table(medium_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in docs}
    expected = []
    for component in brute_force.hamming_components(fingerprints.values(), 3):
        members = [
            doc_id for doc_id, value in fingerprints.items() if value in component
        ]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(members)) for doc_id in members
        ]
    assert_same_rows(simhash_groups(spark, medium_dir).collect(), expected)
