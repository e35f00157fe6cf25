"""Tests that operators run without unnecessary Python UDFs or skewed tasks."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    least,
    length,
    lit,
    when,
    xxhash64,
)

from tests.llm.corpora import create_docs_df, generate_text
from tierforge.llm import corpus, queries, substring_dedup
from tierforge.llm.__main__ import main
from tierforge.llm.sampling import bottom_k_per_group, downsample_groups


def formatted_conversations(spark, data_dir):
    return queries.conversation_digests(
        corpus.read_table(spark, data_dir, "conversations")
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.linked_secrets,
        queries.quality_verdicts,
        queries.source_mix,
        formatted_conversations,
    ],
)
def test_plans_contain_no_python_udfs_or_cross_joins(
    spark, small_dir, monkeypatch, query
):
    captured_dfs, materialize = [], corpus.materialize
    monkeypatch.setattr(
        corpus,
        "materialize",
        lambda df, label: captured_dfs.append(df) or materialize(df, label),
    )
    captured_dfs.append(query(spark, small_dir))
    plans = "\n".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    assert len(captured_dfs) > 1 and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plans
    )


def test_select_documents_shuffles_text_once(spark, small_dir, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = corpus.read_table(spark, small_dir, "documents")
    key = corpus.document_key()
    selected_keys = corpus.store(
        docs.select(key.alias("key"), lit(2).alias("copies")), "chosen"
    )
    plan = (
        corpus.select_documents(docs, key, selected_keys)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 2 and "row_number(), 1, Partial" in plan


def test_passage_shared_by_all_documents_is_looked_up_once_per_chunk(
    spark, monkeypatch
):
    lookup_sizes = []
    resolve = substring_dedup._resolve

    def resolve_spy(packed, *args):
        lookups = packed.where(col("role") != int(substring_dedup._Role.SETTLED))
        lookup_sizes.append(lookups.agg(F.sum(length("entries"))).first()[0])
        return resolve(packed, *args)

    monkeypatch.setattr(substring_dedup, "_resolve", resolve_spy)
    docs = create_docs_df(spark, [(n, generate_text(1, 100)) for n in range(3000)])
    num_removed = (
        substring_dedup.remove_duplicate_substrings(docs)
        .agg(F.sum("n_removed"))
        .first()[0]
    )
    assert num_removed == 2999 * 100 and max(lookup_sizes) < 10_000


def test_sample_is_bounded_before_ranking_and_counts_duplicates_once(spark):
    df = spark.range(60_000).select(
        when(col("id") < 10, "rare").otherwise("common").alias("sort"),
        least("id", lit(40_000)).alias("value"),
    )
    sampled = downsample_groups(df, "sort", xxhash64("value"), limit=500, max_groups=2)
    assert sampled.distinct().count() < 1000
    group_sizes = (
        bottom_k_per_group(sampled, "sort", 500)
        .groupBy("sort")
        .agg(count_distinct("value"))
    )
    assert dict(group_sizes.collect()) == {"rare": 10, "common": 500}


def test_cli_runs_report(spark, small_dir, tmp_path):
    main(
        ["linked_secrets", "--tables", small_dir, "--output", f"{tmp_path}/found"],
        spark,
    )
    documents = corpus.read_table(spark, small_dir, "documents")
    assert spark.read.parquet(f"{tmp_path}/found").count() == documents.count()


def test_cli_formats_conversations(spark, small_dir, tmp_path):
    main(
        ["chat_transcripts", "--tables", small_dir, "--output", f"{tmp_path}/chats"],
        spark,
    )
    (num_turns,) = spark.read.parquet(f"{tmp_path}/chats").agg(F.sum("n_turns")).first()
    assert num_turns == corpus.read_table(spark, small_dir, "conversations").count()
