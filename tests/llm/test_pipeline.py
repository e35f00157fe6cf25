import shutil
from collections import Counter

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import create_docs_df, make_edge_case_documents, table
from tierforge.llm.corpus import read_table, store
from tierforge.llm.token_files import read_tokens

COLUMNS = ("doc_id", "text", "lang", "source")
SCHEMA = "doc_id long, text string, lang string, source string"


def test_each_stage_correctly_transforms_previous_stage_output(spark, medium_dir):
    rows = table(medium_dir, "documents", *COLUMNS)
    benchmark_items = table(medium_dir, "benchmark", "item_id", "text")
    rows += [(*row, None, None) for row in make_edge_case_documents()] + rows[:20]
    rows += [
        (None, rows[0][1][::2] + rows[0][1], None, None),
        (5000, benchmark_items[0][1], None, None),
    ]
    docs = create_docs_df(spark, rows, SCHEMA)
    outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = store(stage(spark, docs, medium_dir), name)
        assert result.dtypes == docs.dtypes
        outputs.append([tuple(row) for row in result.select(*COLUMNS).collect()])
        docs = result
    identified, deduplicated, decontaminated, mixed = outputs

    assert set(identified) <= set(rows) and len(identified) > 0.9 * len(rows)
    assert not {1001, 1002, 1003, 1005} & {row[0] for row in identified}

    fingerprints = {row: brute_force.simhash(row[1]) for row in identified}
    groups = brute_force.hamming_components(fingerprints.values(), 3)
    representatives = [
        min(
            (row for row in fingerprints if fingerprints[row] in group),
            key=lambda r: (r[0] is not None, r[0]),
        )
        for group in groups
    ]
    assert Counter(deduplicated) == Counter(representatives) and len(
        deduplicated
    ) < len(set(identified))

    overlaps = brute_force.contamination(
        [row[:2] for row in deduplicated], benchmark_items
    )
    contaminated_ids = {
        doc_id
        for doc_id, num_words, num_matched, _ in overlaps
        if 0 < num_matched >= num_words / 20
    }
    assert 5000 in contaminated_ids and set(decontaminated) == {
        row for row in deduplicated if row[0] not in contaminated_ids
    }

    def count_words(stage_rows: list[tuple]) -> int:
        return sum(len(brute_force.split_words(row[1])) for row in stage_rows)

    assert set(mixed) <= set(decontaminated) and set(Counter(mixed).values()) == {1, 2}
    assert abs(count_words(mixed) / count_words(decontaminated) - 1.5) < 0.02

    token_rows = corpus_pipeline.STAGES[-1][1](spark, docs, medium_dir).collect()
    assert Counter(row["doc_id"] for row in token_rows) == Counter(
        row[0] for row in mixed
    )


def test_end_to_end_run_writes_contiguous_token_stream(spark, small_dir, tmp_path):
    rows = (
        corpus_pipeline.run(spark, small_dir, str(tmp_path)).orderBy("start").collect()
    )
    assert (
        rows
        == read_tokens(spark, str(tmp_path), with_ids=False).orderBy("start").collect()
    )
    assert [row["doc_id"] for row in rows] == sorted(row["doc_id"] for row in rows)
    end_offsets = [row["start"] + row["n_tokens"] for row in rows]
    assert len(rows) > 100 and [row["start"] for row in rows] == [0, *end_offsets[:-1]]


def test_empty_corpus_produces_empty_output(spark, small_dir, tmp_path):
    empty_docs = read_table(spark, small_dir, "documents").limit(0)
    empty_docs.write.parquet(f"{tmp_path}/documents.parquet")
    shutil.copy(f"{small_dir}/benchmark.parquet", tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
