from functools import partial
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    create_docs_df,
    make_edge_case_documents,
    generate_text,
    table,
)
from tierforge.llm.benchmark_blocks import BenchmarkBlocks
from tierforge.llm.decontamination import contamination, decontaminate, longest_matches
from tierforge.llm.phrase_chains import PhrasePositions, find_longest_chains
from tierforge.llm.queries import benchmark_contamination
from tierforge.llm.suffix_array import sort_suffixes
from tierforge.llm.words import byte_class, split_words

BENCHMARK_SCHEMA = "item_id long, text string"
CHAINS = st.lists(
    st.lists(st.integers(0, 1), min_size=1, max_size=20), min_size=1, max_size=4
)


@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert sort_suffixes(np.array(symbols)).tolist() == expected


@settings(deadline=None)
@given(CHAINS, CHAINS)
def test_longest_chains_match_brute_force(queries, targets):
    def to_positions(chains: list[list[int]]) -> PhrasePositions:
        phrase_ids = np.array([phrase for chain in chains for phrase in (*chain, -1)])
        return PhrasePositions(
            np.flatnonzero(phrase_ids >= 0), phrase_ids[phrase_ids >= 0]
        )

    def suffixes(chains: list[list[int]]) -> list[list[int]]:
        return [chain[start:] for chain in chains for start in range(len(chain))]

    targets = [*targets, [0], [1]]
    lcp_matrix = [
        [len(commonprefix([a, b])) for b in suffixes(targets)]
        for a in suffixes(queries)
    ]
    lengths, indices = find_longest_chains(to_positions(queries), to_positions(targets))
    assert list(zip(lengths, indices)) == [
        (max(row), row.index(max(row))) for row in lcp_matrix
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_contamination_matches_brute_force_for_single_and_multiple_blocks(
    spark, block_bytes
):
    docs = [
        (doc_id, generate_text(doc_id, 150, vocabulary=2)) for doc_id in range(40)
    ] + make_edge_case_documents()
    items = [
        (item_id, generate_text(100 + item_id, 25, vocabulary=2))
        for item_id in range(12)
    ]
    items += [
        (20, None),
        (21, ""),
        (22, "?!"),
        (23, "TWO, words"),
        (23, "one"),
        items[0],
    ]
    items += [
        (None, generate_text(1006, 20)),
        (24, generate_text(1005, 60_000)[-200:]),
        (25, "😀 日本語"),
    ]
    result = contamination(
        create_docs_df(spark, docs),
        create_docs_df(spark, items, BENCHMARK_SCHEMA),
        block_bytes=block_bytes,
    )
    rows = result.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    assert_same_rows(rows, list(brute_force.contamination(docs, items)))
    assert sum(row["n_hit"] > 0 for row in rows) > 20


def test_flags_five_percent_overlap_and_locates_longest_match(spark):
    item = [f"q{n}" for n in range(30)]
    docs = [
        (1, f"{generate_text(1, 247)} {' '.join(item[:13])}"),
        (2, f"{generate_text(2, 248)} {' '.join(item[:13])}"),
        (3, " ".join(item[:12])),
        (4, " ".join(item[12:24])),
        (5, f"{'; '.join(item[:14])} x {'-'.join(item[5:]).upper()}"),
        (None, " ".join(item)),
        (6, None),
        (6, None),
    ]
    docs = create_docs_df(spark, docs).coalesce(1)
    items = create_docs_df(spark, [(7, " ".join(item))], BENCHMARK_SCHEMA)
    result = contamination(docs, items).select(
        "doc_id", "contaminated", "longest_match"
    )
    assert {row[0]: row[1:] for row in result.collect()} == {
        1: (True, (13, 247, "7")),
        2: (False, (13, 248, "7")),
        3: (False, None),
        4: (False, None),
        5: (True, (25, 15, "7")),
        None: (True, (30, 0, "7")),
        6: (False, None),
    }
    clean_docs = decontaminate(docs, items)
    assert clean_docs.columns == docs.columns
    assert sorted(row["doc_id"] for row in clean_docs.collect()) == [2, 3, 4, 6, 6]


def test_multi_block_benchmark_returns_same_matches_in_single_pass(spark):
    docs = create_docs_df(
        spark,
        [(doc_id, generate_text(doc_id, 150, vocabulary=2)) for doc_id in range(20)],
    )
    items = create_docs_df(
        spark,
        [(n, generate_text(100 + n % 6, 25, vocabulary=2)) for n in range(12)],
        BENCHMARK_SCHEMA,
    )
    for search in (contamination, longest_matches):
        result = search(docs, items, block_bytes=200)
        assert (
            result._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow")
            == 1
        )
        assert_same_rows(result.collect(), search(docs, items).collect())


def test_small_benchmark_uses_single_block_regardless_of_partitioning(spark):
    items = create_docs_df(
        spark, [(n, generate_text(n, 20)) for n in range(30)] * 2, BENCHMARK_SCHEMA
    ).repartition(7)
    tokenize = partial(split_words, word_bytes=byte_class(rb"\S"))
    (block,) = BenchmarkBlocks.store(items, tokenize, block_bytes=1 << 20)
    assert block.item_ids.to_pylist() == sorted(map(str, range(30)))
    assert block.words.counts.tolist() == [20] * 30


def test_finds_longest_match_per_suffix_across_shards(spark):
    docs = [(n, generate_text(n, 60, vocabulary=3)) for n in range(12)]
    item = generate_text(99, 30, vocabulary=3).split()
    expected = []
    for start in range(len(item)):
        matches = [
            (-length, doc_id, pos)
            for length in range(3, len(item) - start + 1)
            for doc_id, text in docs
            for pos, ngram in enumerate(brute_force.windows(text.split(), length))
            if ngram == tuple(item[start : start + length])
        ]
        if matches:
            expected.append(("5", start, -min(matches)[0], *min(matches)[1:]))
    items = create_docs_df(spark, [(5, " ".join(item))], BENCHMARK_SCHEMA)
    assert_same_rows(
        longest_matches(create_docs_df(spark, docs[::-1]), items, 3).collect(), expected
    )


def test_fully_matches_long_items_including_single_word_repeats(spark):
    long_text = generate_text(1, 40_000)
    repeated_text = "la " * 40_000
    docs = create_docs_df(
        spark, [(1, f"a preface {long_text}"), (2, f"oh {repeated_text} la")]
    )
    items = create_docs_df(
        spark,
        [(9, long_text), (8, f"{long_text} more"), (7, repeated_text)],
        BENCHMARK_SCHEMA,
    )
    rows = (
        contamination(docs, items).select("doc_id", "n_hit", "longest_match").collect()
    )
    assert sorted(rows) == [
        (1, 40_000, (40_000, 2, "8")),
        (2, 40_001, (40_000, 1, "7")),
    ]


def test_handles_empty_inputs(spark):
    assert (
        contamination(
            create_docs_df(spark, []),
            create_docs_df(spark, [(1, "a")], BENCHMARK_SCHEMA),
        ).count()
        == 0
    )
    for items in ([], [(1, "?!")]):
        (row,) = contamination(
            create_docs_df(spark, [(1, "a")]),
            create_docs_df(spark, items, BENCHMARK_SCHEMA),
        ).collect()
        assert (row["n_words"], row["n_hit"], row["contaminated"]) == (1, 0, False)


def test_contamination_report_matches_brute_force(spark, medium_dir):
    docs = table(medium_dir, "documents", "doc_id", "text")
    items = table(medium_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            brute_force.sha256(",".join(ids)),
            0 < n_hit >= n_words / 20,
        )
        for doc_id, n_words, n_hit, ids in brute_force.contamination(docs, items)
    ]
    rows = benchmark_contamination(spark, medium_dir).collect()
    assert_same_rows([row[:6] for row in rows], expected)
    assert any(row["contaminated"] for row in rows)
