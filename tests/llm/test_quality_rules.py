import numpy as np
from pyspark.sql.functions import expr

from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    create_docs_df,
    make_edge_case_documents,
    generate_text,
    table,
)
from tierforge.llm.corpus import read_table, store
from tierforge.llm.decision_list import DecisionList, learn_decision_list
from tierforge.llm.quality_rules import (
    apply_quality_rules,
    learn_quality_rules,
    text_statistics,
)
from tierforge.llm.queries import quality_verdicts

BASE_FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LABEL_SCHEMA = "doc_id long, quality int"


def test_statistics_match_brute_force_on_repetitive_and_edge_case_rows(spark):
    docs = [
        (n, generate_text(n, 2 * n, vocabulary=2)) for n in range(40)
    ] + make_edge_case_documents()
    docs += [
        (50, "a\na\n \n \na \n\na\r\n#<a>|"),
        (51, "x " * 8),
        (52, "x " * 9),
        (53, "y " * 50_000),
    ]
    rows = (
        text_statistics(create_docs_df(spark, docs))
        .select("doc_id", *BASE_FEATURES)
        .collect()
    )
    assert_same_rows(
        rows, [(id_, *brute_force.text_statistics(text)) for id_, text in docs]
    )


def test_base_rule_threshold_boundaries(spark):
    repeated_text = f"{generate_text(1, 15)} {generate_text(1, 15)}"
    texts = [
        generate_text(2, 19),
        generate_text(2, 20),
        f"{repeated_text} {generate_text(3, 70)}",
        f"{repeated_text} {generate_text(3, 69)}",
        None,
    ]
    classified = apply_quality_rules(
        text_statistics(create_docs_df(spark, enumerate(texts))), DecisionList((), True)
    )
    assert [row["kept"] for row in classified.collect()] == [
        False,
        True,
        True,
        False,
        False,
    ]


def test_conjunctions_are_recovered_from_noisy_labels_and_pruned(spark):
    rng = np.random.default_rng(0)
    features = rng.random((6000, 4))
    true_labels = ~(
        (features[:, 0] > 0.7) & (features[:, 1] <= 0.4) | (features[:, 2] > 0.9)
    )
    noisy_labels = true_labels ^ (rng.random(len(true_labels)) < 0.03)
    model = learn_decision_list("abcd", features[:4000], noisy_labels[:4000].tolist())
    top_rules = [
        {(condition.feature, condition.above) for condition in rule.tests}
        for rule in model.rules[:2]
    ]
    assert {("c", True)} in top_rules and {("a", True), ("b", False)} in top_rules
    assert len(model.rules) <= 4

    holdout = spark.createDataFrame(features[4000:].tolist(), list("abcd"))
    predictions = np.array(
        holdout.select(model.verdict(), expr(model.to_sql())).collect()
    )
    assert (predictions[:, 0] == true_labels[4000:]).mean() > 0.98
    assert (predictions[:, 0] == predictions[:, 1]).all()


def test_uninformative_training_data_produces_no_rules():
    assert learn_decision_list("a", [[1.0]] * 10, [True, False] * 5) == DecisionList(
        (), True
    )
    assert learn_decision_list("a", [[1.0], [2.0]], [False, False]) == DecisionList(
        (), False
    )


def test_handles_conflicting_or_null_labels_and_empty_tables(spark):
    docs = [
        (n, generate_text(n, 30).replace(" ", " " if n % 3 else "$$ "))
        for n in range(60)
    ]
    statistics = text_statistics(
        create_docs_df(spark, docs + docs[:5] + [(None, None)])
    )
    labels = [(n, 1) for n in range(50)] + [(n, 0) for n in range(0, 50, 3)]
    rules = learn_quality_rules(
        statistics, create_docs_df(spark, labels + [(None, 0), (1, None)], LABEL_SCHEMA)
    )
    retained_ids = {
        row["doc_id"]
        for row in apply_quality_rules(statistics, rules).where("kept").collect()
    }
    assert retained_ids == {n for n in range(60) if n % 3}
    assert learn_quality_rules(
        statistics, create_docs_df(spark, [], LABEL_SCHEMA)
    ) == DecisionList((), True)
    assert (
        apply_quality_rules(text_statistics(create_docs_df(spark, [])), rules).count()
        == 0
    )


def test_held_out_accuracy(spark, medium_dir):
    statistics = store(
        text_statistics(read_table(spark, medium_dir, "documents")), "statistics"
    )
    labels = read_table(spark, medium_dir, "labels")
    rules = learn_quality_rules(statistics, labels.where("doc_id % 3 > 0"))
    holdout = apply_quality_rules(statistics, rules).join(
        labels.where("doc_id % 3 = 0"), "doc_id"
    )
    rows = holdout.where("NOT base_failed").collect()
    assert np.mean([row["kept"] == row["quality"] for row in rows]) > 0.97
    assert not all(row["kept"] for row in rows)


def test_report_matches_brute_force(spark, medium_dir):
    expected = []
    for doc_id, text in table(medium_dir, "documents", "doc_id", "text"):
        counts = brute_force.text_statistics(text)
        expected.append(
            (doc_id, *counts, counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        )
    rows = quality_verdicts(spark, medium_dir).collect()
    assert_same_rows([row[:7] for row in rows], expected)
    assert not any(row["kept"] and row["base_failed"] for row in rows)
