import random
import zlib

import numpy as np
import pytest

from tests.llm.corpora import create_docs_df, table
from tierforge.llm.language_id import (
    MAX_LANGUAGES,
    fit_language_model,
    identify_languages,
    filter_identified_documents,
)
from tierforge.llm.queries import language_predictions

LABELLED_SCHEMA = "doc_id long, text string, lang string"

# Syllables for synthetic languages. "two" is written in two scripts.
SYLLABLES = {
    "one": "ka ki ku ta to na ni mo".split(),
    "two": "sch ber ung ein lich ver".split(),
    "two-cyrillic": "про сто вер ный ско".split(),
    "foreign": "zyx qwj pfh xxq jjy".split(),
}


def generate_language_text(variant: str, seed: int, n_words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[variant], k=2)) for _ in range(n_words)
    )


def make_training_rows() -> list[tuple]:
    variants = ["one", "one", "two", "two-cyrillic"] * 30
    rows = [
        (n, generate_language_text(variant, n, 2 + n), variant[:3])
        for n, variant in enumerate(variants)
    ]
    edge_cases = [
        (None, None, "nil"),
        (1, "", "nil"),
        (2, "123", "nil"),
        (3, generate_language_text("foreign", 0), None),
    ]
    return rows + edge_cases + rows[:3]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_docs_df(spark, make_training_rows(), LABELLED_SCHEMA),
        sample_per_language=40,
    )


def test_fits_separate_centroid_per_language_script(spark, model):
    docs = [
        (1, generate_language_text("one", 500)),
        (2, generate_language_text("two", 501)),
        (3, generate_language_text("two-cyrillic", 502).upper()),
    ]
    rows = (
        identify_languages(create_docs_df(spark, docs), model)
        .orderBy("doc_id")
        .collect()
    )
    assert model.languages == ("one", "two")
    assert [row["lang_pred"] for row in rows] == ["one", "two", "two"]
    assert all(0.85 < row["score"] <= 1 and not row["rejected"] for row in rows)


def test_rejects_unknown_language_and_non_alphabetic_text_but_not_short_or_long_text(
    spark, model
):
    docs = [
        (1, generate_language_text("foreign", 1) + " kaki"),
        (2, None),
        (3, ""),
        (4, "12 + 3 😀"),
        (5, "kata"),
    ]
    docs += [
        (
            6,
            generate_language_text("two", 6, 50)
            + " "
            + generate_language_text("one", 6, 200_000),
        ),
        (None, generate_language_text("two", 7)),
    ] * 2
    docs = create_docs_df(spark, docs)
    rows = identify_languages(docs, model).collect()
    predictions = {row["doc_id"]: (row["lang_pred"], row["rejected"]) for row in rows}
    assert len(rows) == 9 and predictions == {
        1: ("one", True),
        **dict.fromkeys((2, 3, 4), ("und", True)),
        **dict.fromkeys((5, 6), ("one", False)),
        None: ("two", False),
    }
    assert {row["score"] for row in rows if row["lang_pred"] == "und"} == {0}
    filtered_docs = filter_identified_documents(docs, model)
    assert filtered_docs.columns == docs.columns and filtered_docs.count() == 5


def test_model_is_independent_of_row_order(spark, model):
    shuffled = create_docs_df(
        spark, make_training_rows()[::-1], LABELLED_SCHEMA
    ).repartition(3)
    refit_model = fit_language_model(shuffled, sample_per_language=40)
    assert np.array_equal(refit_model.centroids, model.centroids)
    assert np.array_equal(refit_model.min_cosine, model.min_cosine)


def test_handles_empty_inputs_and_rejects_too_many_labels(spark, model):
    assert identify_languages(create_docs_df(spark, []), model).count() == 0
    empty_model = fit_language_model(create_docs_df(spark, [], LABELLED_SCHEMA))
    rows = identify_languages(
        create_docs_df(spark, [(1, "kata"), (2, None)]), empty_model
    ).collect()
    assert rows == [(1, "und", 0, False), (2, "und", 0, True)]
    over_limit_rows = [(n, "kata", str(n)) for n in range(MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError):
        fit_language_model(create_docs_df(spark, over_limit_rows, LABELLED_SCHEMA))


def test_held_out_accuracy_and_false_rejection_rate(spark, medium_dir):
    labels = dict(table(medium_dir, "documents", "doc_id", "lang"))
    quality = dict(table(medium_dir, "labels", "doc_id", "quality"))
    rows = language_predictions(spark, medium_dir).collect()
    held_out = [row for row in rows if row["held_out"]]
    assert len(rows) == len(labels)
    assert {row[0] for row in held_out} == {
        i for i in labels if zlib.crc32(b"%d" % i) % 3 == 1
    }
    assert np.mean([row["lang_pred"] == labels[row[0]] for row in held_out]) > 0.96
    assert np.mean([row["rejected"] for row in rows if quality.get(row[0])]) < 0.01
