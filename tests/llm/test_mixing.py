import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.brute_force import split_words
from tests.llm.corpora import (
    create_docs_df,
    make_edge_case_documents,
    generate_text,
    table,
)
from tierforge.llm.apportionment import compute_capped_targets, allocate_shard_quotas
from tierforge.llm.mixing import mix_documents, named_weights, plan_mix
from tierforge.llm.queries import source_mix, plan_standard_mix

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {"hot": 1, "b": 1, None: 4}


def redistribute_budget(sizes: dict, weights: dict, budget: float) -> dict:
    """Allocate the budget by weight, cap sources at twice their size and redistribute the excess."""
    targets = {}
    while remaining := sizes.keys() - targets.keys():
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            s: 2 * sizes[s] for s in remaining if scale * weights[s] > 2 * sizes[s]
        }
        targets |= capped or {source: scale * weights[source] for source in remaining}
    return targets


@pytest.fixture(scope="module")
def corpus(spark):
    sources = ["hot", "hot", "hot", "hot", "b", None, "unwanted"]
    return create_docs_df(
        spark,
        [(n, generate_text(n, n % 90), sources[n % 7]) for n in range(420)],
        DOCS_SCHEMA,
    )


def build_mix_plan(docs, seed: int = 1):
    return plan_mix(
        docs,
        named_weights(WEIGHTS),
        0.8,
        2,
        block_tokens=16,
        shard_blocks=50,
        seed=seed,
    )


@pytest.fixture(scope="module")
def mix(corpus):
    return build_mix_plan(corpus)


@pytest.mark.parametrize("ratio", [0.5, 1.5, 1.9, 3.0])
def test_capped_targets_match_iterative_redistribution(spark, ratio):
    rng = random.Random(2)
    sizes = {str(n): int(rng.paretovariate(1) * 100) * (n > 0) for n in range(25)}
    weights = {source: rng.randint(1, 5) for source in sizes}
    rows = [(source, sizes[source], weights[source]) for source in sizes]
    sources = spark.createDataFrame(
        rows, "source string, source_size long, weight long"
    )
    targets = dict(
        compute_capped_targets(sources, ratio, 2).select("source", "target").collect()
    )
    assert targets == pytest.approx(
        redistribute_budget(sizes, weights, ratio * sum(sizes.values()))
    )


@pytest.mark.parametrize(
    "targets", [[530, 240, 230], [9000] + [55] * 40, [7] * 30 + [300, 300, 2]]
)
def test_shard_quotas_match_sequential_sainte_lague_allocation(spark, targets):
    allocated = [0] * len(targets)
    expected = Counter()
    for block in range(round(sum(targets) / 10)):
        selected = max(
            range(len(targets)),
            key=lambda n: Fraction(targets[n], 2 * allocated[n] + 1),
        )
        allocated[selected] += 1
        expected[block // 7, f"{selected:02d}"] += 1
    rows = [(f"{index:02d}", float(target)) for index, target in enumerate(targets)]
    quotas = allocate_shard_quotas(
        spark.createDataFrame(rows, "source string, target double"), 10, 7
    )
    assert {
        (row["shard"], row["source"]): row["quota"] for row in quotas.collect()
    } == expected


def test_shards_match_quotas_and_tokens_repeat_only_after_full_epoch(mix):
    documents = mix.documents.collect()
    shard_tokens, use_counts = Counter(), Counter()
    for span in mix.slices.collect():
        shard_tokens[span["shard"], span["source"]] += span["end"] - span["start"]
        use_counts.update(
            (span["doc_id"], pos) for pos in range(span["start"], span["end"])
        )
    quotas = {
        (row["shard"], row["source"]): 16 * row["quota"] for row in mix.quotas.collect()
    }
    mismatched = [key for key in quotas if shard_tokens[key] != quotas[key]]
    assert shard_tokens.keys() == quotas.keys() and [
        source for _, source in mismatched
    ] in ([], [None])
    for source, expected_counts in {
        "hot": {0, 1},
        "b": {1, 2},
        "unwanted": {0},
    }.items():
        rows = [row for row in documents if row["source"] == source]
        assert {
            use_counts[row["doc_id"], pos] for row in rows for pos in range(row["size"])
        } == expected_counts
        assert sum(row["taken"] for row in rows) == pytest.approx(
            rows[0]["target"], abs=16
        )
        assert sum(row["taken"] != row["copies"] * row["size"] for row in rows) <= 2


def test_sampling_depends_on_seed_but_not_partitioning(corpus, mix):
    def collect_sample(plan) -> dict:
        return dict(plan.documents.select("doc_id", "taken").collect())

    assert (
        collect_sample(build_mix_plan(corpus.repartition(7)))
        == collect_sample(mix)
        != collect_sample(build_mix_plan(corpus, seed=2))
    )


def test_document_copy_counts_match_plan(corpus, mix):
    mixed_docs = mix_documents(corpus, mix)
    expected_copies = dict(
        mix.documents.where("copies > 0").select("doc_id", "copies").collect()
    )
    assert mixed_docs.columns == corpus.columns
    assert Counter(row["doc_id"] for row in mixed_docs.collect()) == expected_copies


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (*row, "void" if not split_words(row[1]) else None)
        for row in make_edge_case_documents()
    ]
    plan = plan_standard_mix(
        create_docs_df(spark, rows, DOCS_SCHEMA)
    ).documents.collect()
    total = sum(row["size"] for row in plan)
    assert len(plan) == len(set(rows)) and total == sum(
        len(split_words(r[1])) for r in set(rows)
    )
    assert all(row["taken"] <= 2 * row["size"] for row in plan)
    assert sum(row["taken"] for row in plan) == pytest.approx(1.5 * total, abs=64)
    assert (
        plan_standard_mix(create_docs_df(spark, [], DOCS_SCHEMA)).documents.count() == 0
    )


def test_source_mix_report_meets_targets(spark, medium_dir):
    docs = table(medium_dir, "documents", "doc_id", "text", "source")
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(split_words(text))
    weights = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted(sizes))}
    targets = redistribute_budget(sizes, weights, 1.5 * sizes.total())
    sampled_tokens = Counter()
    rows = source_mix(spark, medium_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (i, len(split_words(t))) for i, t, _ in docs
    )
    for row in rows:
        assert (
            row["source_size"] == sizes[row["source"]]
            and row["taken"] <= 2 * row["size"]
        )
        assert row["target"] == pytest.approx(targets[row["source"]])
        sampled_tokens[row["source"]] += row["taken"]
    assert sampled_tokens == pytest.approx(targets, abs=64)
