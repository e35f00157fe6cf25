from unittest import mock

import pytest

from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    create_docs_df,
    make_edge_case_documents,
    generate_text,
    table,
)
from tierforge.llm import substring_dedup
from tierforge.llm.queries import repeated_passages
from tierforge.llm.substring_dedup import remove_duplicate_substrings


def assert_equals_brute_force(spark, docs, window, **options):
    rows = remove_duplicate_substrings(
        create_docs_df(spark, docs), window, **options
    ).collect()
    actual = [(*row[:3], brute_force.split_words(row["text"])) for row in rows]
    expected = brute_force.deduplicate_substrings(docs, window)
    assert_same_rows(
        actual,
        [
            (id_, n, n - len(retained_words), retained_words)
            for id_, n, retained_words in expected
        ],
    )
    return rows


@pytest.mark.parametrize("window, vocabulary", [(1, 900), (7, 4), (12, 2)])
def test_dense_overlapping_duplicates_match_brute_force(spark, window, vocabulary):
    docs = [((37 * n) % 61, generate_text(n, 3 * n, vocabulary)) for n in range(70)]
    rows = assert_equals_brute_force(spark, docs, window, bucket_bytes=1000)
    assert (
        0 < sum(row["n_removed"] for row in rows) < sum(row["n_words"] for row in rows)
    )


def test_finds_all_duplicates_when_common_phrases_overflow_buckets(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    common_phrase = generate_text(1, 20)
    docs = [
        ((37 * n) % 83, f"{generate_text(n, 30, vocabulary=3)} {common_phrase}")
        for n in range(90)
    ]
    with mock.patch.object(substring_dedup, "_OVERFLOW", 0):
        rows = assert_equals_brute_force(spark, docs, 9)
    assert len({row["n_removed"] for row in rows}) > 5


def test_finds_all_duplicates_with_skewed_doc_ids(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    docs = [
        (n if n % 3 else 40, generate_text(n % 50, 30, vocabulary=3)) for n in range(90)
    ]
    with mock.patch.object(substring_dedup, "_OVERFLOW", 0):
        rows = assert_equals_brute_force(spark, docs, 9)
    assert len({row["n_removed"] for row in rows if row["doc_id"] == 40}) > 2


def test_removes_50_word_but_not_49_word_duplicates_at_every_offset(spark):
    docs = []
    for offset in range(26):
        for first_id, length in ((0, 50), (100, 49)):
            passage = generate_text(1000 * length + offset, length)
            docs.insert(
                0,
                (
                    first_id + offset,
                    f"{generate_text(first_id + offset, offset)} {passage} a",
                ),
            )
            docs.append((500 + first_id + offset, f"b {passage} c"))
    rows = assert_equals_brute_force(spark, docs, 50)
    assert {row["doc_id"] for row in rows if row["n_removed"]} == set(range(500, 526))


def test_finds_first_occurrence_when_many_earlier_documents_share_its_prefix(spark):
    prefix = generate_text(1, 30)
    suffix = generate_text(2, 20)
    docs = [(n, f"{prefix} {generate_text(10 + n, 30)}") for n in range(60)]
    docs = [
        (70, f"{prefix} {suffix}"),
        *docs,
        (80, f"{prefix} {suffix} gap {prefix} {suffix}"),
    ]
    rows = assert_equals_brute_force(spark, docs, 50)
    assert [(row["doc_id"], row["text"]) for row in rows if row["n_removed"]] == [
        (80, "gap ")
    ]


def test_duplicate_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    docs = [
        (1, "a b c d"),
        (2, "c d e"),
        (3, " x\n\ny a  b\tc d e\nz "),
        (4, None),
        (5, "a b c"),
    ]
    rows = (
        remove_duplicate_substrings(create_docs_df(spark, docs), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row["text"] for row in rows] == ["a b c d", "c d e", " x\n\ny z ", None, ""]
    assert rows[2]["repeats"] == [(2, 7)]


def test_handles_edge_case_rows_and_empty_table(spark):
    duplicates = [
        (2000, generate_text(1005, 60_000)),
        (2001, generate_text(1007, 70)),
        (2001, generate_text(1008, 70)),
    ]
    duplicates += [
        (None, generate_text(1006, 70)),
        (1, "x " * 200),
        (2, "x " * 300),
        (2, "y " + "x " * 60),
    ]
    assert_equals_brute_force(spark, make_edge_case_documents() + duplicates, 50)
    assert remove_duplicate_substrings(create_docs_df(spark, [])).count() == 0


def test_report_matches_brute_force(spark, medium_dir):
    docs = table(medium_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            num_words,
            num_words - len(retained_words),
            brute_force.sha256(" ".join(retained_words)),
        )
        for doc_id, num_words, retained_words in brute_force.deduplicate_substrings(
            docs
        )
    ]
    assert_same_rows(
        [row[:4] for row in repeated_passages(spark, medium_dir).collect()], expected
    )
