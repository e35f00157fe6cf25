import itertools
import random
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import create_docs_df, table
from tierforge.llm import crf
from tierforge.llm.bilstm import Network
from tierforge.llm.pii import detect_pii, fit_tagger, redact_pii
from tierforge.llm.pii_rules import KINDS, is_valid, find_candidate_spans
from tierforge.llm.queries import personal_data

# All addresses and numbers in this file are synthetic test data.
FRAGMENTS = [*"a_@.. -+()é0", "b.c", "1.2", "255", "256", "+1 555", "4111 1111", "1111"]
WORDS = (
    "the of and write to call me or Please. note, (see) that at 12 2024 is on\n".split(
        " "
    )
)


def generate_filler_text(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(WORDS, k=num_words))


def generate_fake_pii(rng: random.Random, kind: str) -> str:
    def random_digits(count: int) -> str:
        return "".join(rng.choices("0123456789", k=count))

    name = "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9)))
    return {
        "email": f"{name}@mail.example.com",
        "ip": ".".join(str(rng.randrange(256)) for _ in range(4)),
        "card": random_digits(16),
        "phone": f"+1 ({random_digits(3)}) 555-{random_digits(4)}",
    }[kind]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(1)
    texts = [
        f"{generate_filler_text(rng, 20)} a {generate_fake_pii(rng, k)} a {generate_filler_text(rng, 20)}"
        for k in KINDS * 100
    ]
    return fit_tagger(create_docs_df(spark, enumerate([*texts, None, ""])))


def find_valid_spans(text: str) -> list[tuple]:
    return [span for span in find_candidate_spans(text) if is_valid(text, span)]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_rules_match_reference_patterns(text):
    assert find_valid_spans(text) == brute_force.find_pii(text)


def test_rules_handle_very_long_character_runs():
    text = f"{'a' * 500_000}@ {'7' * 500_000}.1.1.1 {'1-' * 200_000} a@b.c_d@e.f"
    assert [text[start:end] for _, start, end in find_valid_spans(text)] == [
        "a@b.c",
        "_d@e.f",
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [param.shape for param in vars(Network.initial(3, 2, 3, rng)).values()]
    network = Network(*(rng.normal(0, 0.5, shape) for shape in shapes))
    symbols = rng.integers(97, 100, (6, 4))
    tags = rng.integers(3, size=(6, 4))
    _, gradients = network.loss_and_gradients(symbols, tags)
    for name, weights in vars(network).items():
        step = rng.normal(0, 1e-6, weights.shape)
        net_plus, net_minus = (
            replace(network, **{name: weights + sign * step}) for sign in (1, -1)
        )
        loss_delta = (
            net_plus.loss_and_gradients(symbols, tags)[0]
            - net_minus.loss_and_gradients(symbols, tags)[0]
        )
        assert loss_delta / 2 == pytest.approx(
            (getattr(gradients, name) * step).sum(), rel=1e-4
        )


def test_viterbi_finds_best_path_and_prefilter_skips_only_entity_free_windows():
    rng, num_skipped = np.random.default_rng(0), 0
    for _ in range(60):
        emissions = rng.normal([3, 0, 0], 1, (9, 3))
        transitions = rng.normal(size=(3, 3))
        decoded = crf.viterbi_decode(emissions, np.array([3, 1, 5]), transitions)
        for window, tags in zip(np.split(emissions, [3, 4]), np.split(decoded, [3, 4])):
            paths = np.array(list(itertools.product(range(3), repeat=len(window))))
            path_scores = window[range(len(window)), paths].sum(1) + transitions[
                paths[:, :-1], paths[:, 1:]
            ].sum(1)
            assert tags.tolist() == paths[path_scores.argmax()].tolist()
            if not crf.may_contain_entity(window[:, :, None], transitions)[0]:
                num_skipped += 1
                assert not tags.any()
    assert 10 < num_skipped < 170


def test_tagger_finds_unseen_spans_across_window_boundaries(tagger):
    rng, texts, expected = random.Random(2), [], []
    for start, kind in zip(range(180, 300), KINDS * 30):
        value = generate_fake_pii(rng, kind)
        texts.append(
            f"{generate_filler_text(rng, 200)[: start - 3]} a {value} a {generate_filler_text(rng, 60)}"
        )
        expected.append([(kind, start, start + len(value))])
    predicted = tagger.find(texts)
    assert (
        np.mean(
            [
                spans == expected_spans
                for spans, expected_spans in zip(predicted, expected)
            ]
        )
        > 0.9
    )
    assert [tagger.find([text])[0] for text in texts[:5]] == predicted[:5]


def test_tagger_detects_pii_missed_by_rules(spark, tagger):
    text = (
        "call me on (415) 555-0134 or write to joe[at]mail.example.com and note that "
        "4111111111111112 is the note of 4111111111111111 and that"
    )
    (row,) = detect_pii(create_docs_df(spark, [(1, text)]), tagger).collect()
    assert [
        (kind, text[start:end], by_rule) for kind, start, end, by_rule in row["spans"]
    ] == [
        ("phone", "(415) 555-0134", False),
        ("email", "joe[at]mail.example.com", False),
        ("card", "4111111111111112", False),
        ("card", "4111111111111111", True),
    ]


def test_redaction_handles_edge_case_rows(spark, tagger):
    long_text = "write to me or call " * 30_000
    rows = [
        (1, None),
        (2, ""),
        (None, "😀 to 10.0.0.1"),
        *[(3, f"{long_text}joe@example.com")] * 2,
    ]
    docs = create_docs_df(spark, rows)
    redacted = redact_pii(docs, tagger)
    assert redacted.columns == docs.columns
    expected = [None, "", "😀 to [IP]", f"{long_text}[EMAIL]", f"{long_text}[EMAIL]"]
    assert [row["text"] for row in redacted.collect()] == expected


def test_tagger_learns_custom_entity_type_from_labels(spark):
    rng = random.Random(3)
    rows = [(None, None), ("a", [None, ("x", None, 1), ("x", 0, 9)])]
    for _ in range(100):
        prefix = f"{generate_filler_text(rng, 12)} "
        rows.append(
            (
                f"{prefix}#AB-7 {generate_filler_text(rng, 12)}",
                [("badge", len(prefix), len(prefix) + 5)],
            )
        )
    schema = "text string, marks array<struct<kind: string, start: int, end: int>>"
    badge_tagger = fit_tagger(
        create_docs_df(spark, rows, schema), spans="marks", steps=100
    )
    assert badge_tagger.find(["call me or #AB-7 and write"]) == [[("badge", 11, 16)]]


def test_rules_apply_without_training_data(spark):
    untrained_tagger = fit_tagger(create_docs_df(spark, []))
    assert detect_pii(create_docs_df(spark, []), untrained_tagger).count() == 0
    (row,) = detect_pii(
        create_docs_df(spark, [(1, "to a@b.c")]), untrained_tagger
    ).collect()
    assert row["spans"] == [("email", 3, 8, True)]


def test_report_matches_brute_force_with_low_false_positive_rate(spark, medium_dir):
    docs = dict(table(medium_dir, "documents", "doc_id", "text"))
    expected = [
        brute_force.span_report(doc_id, brute_force.find_pii(text), KINDS)
        for doc_id, text in docs.items()
    ]
    rows = personal_data(spark, medium_dir).collect()
    assert_same_rows([row[:6] for row in rows], expected)
    assert (
        np.mean(
            [
                bool(row["spans"])
                for row in rows
                if not find_candidate_spans(docs[row[0]])
            ]
        )
        < 0.005
    )
