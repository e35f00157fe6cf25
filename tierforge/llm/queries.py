"""Queries that run the corpus operators with production settings on the tables in a directory.

Each report has one row per document. Lists and texts are reduced to digests, so that two runs or
two implementations can be compared cheaply.
"""

import hashlib
import itertools
import os
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    flatten,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from tierforge.llm import chat_format, pii_rules, secret_scan
from tierforge.llm.batches import Columns, map_batches
from tierforge.llm.corpus import read_table, repartition_small_corpus, store
from tierforge.llm.decontamination import contamination
from tierforge.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from tierforge.llm.mixing import MixPlan, plan_mix, round_robin_weights
from tierforge.llm.pii import detect_pii, fit_tagger
from tierforge.llm.quality_rules import (
    apply_quality_rules,
    learn_quality_rules,
    text_statistics,
)
from tierforge.llm.simhash import near_duplicate_groups
from tierforge.llm.substring_dedup import remove_duplicate_substrings
from tierforge.llm.token_files import read_tokens, write_tokens
from tierforge.operators.joins import broadcast_if_small, join_null_safe
from tierforge.session import scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0

_SECTION_ORDER = ("unnumbered", "segment", "section")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by 13-grams from benchmark items."""
    overlaps = contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlaps.select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        col("longest_match.words").alias("longest_match_words"),
        col("longest_match.start").alias("longest_match_start"),
        col("longest_match.item_id").alias("longest_match_item"),
    )


def linked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-confidence credential matches and list all detected spans per document."""
    kinds = [rule.name for rule in secret_scan.HIGH_CONFIDENCE_RULES]
    detections = secret_scan.find_secrets(_read_documents(spark, data_dir))
    return _build_span_report(
        detections, F.filter("spans", lambda span: span["kind"].isin(kinds)), kinds
    )


def token_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's location and checksum."""
    return write_and_list_tokens(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages that occur earlier in the corpus."""
    single_spaced = regexp_replace(
        coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " "
    )
    return remove_duplicate_substrings(_read_documents(spark, data_dir)).select(
        *("doc_id", "n_words", "n_removed"),
        sha2(trim(single_spaced), 256).alias("kept_sha256"),
        size("repeats").cast("long").alias("n_repeats"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents pass the base rules and the rules learned from ``labels``."""
    statistics = store(
        text_statistics(_read_documents(spark, data_dir)), "text-statistics"
    )
    rules = learn_quality_rules(statistics, read_table(spark, data_dir, "labels"))
    return apply_quality_rules(statistics, rules).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "rule"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` third."""
    docs = _read_documents(spark, data_dir)
    predictions = identify_languages(docs, train_language_model(docs))
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix."""
    return plan_standard_mix(_read_documents(spark, data_dir)).documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule-based PII matches and list all detected spans per document."""
    docs = _read_documents(spark, data_dir)
    detections = detect_pii(docs, fit_tagger(docs))
    return _build_span_report(
        detections, F.filter("spans", lambda span: span["by_rule"]), pii_rules.KINDS
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format ``conversations`` as training text with loss masks and token counts."""
    turns = chat_format.text_turns(read_table(spark, data_dir, "conversations"))
    return chat_format.format_conversations(turns)


def conversation_digests(
    conversations: DataFrame, gather_chars: int = 16 << 20
) -> DataFrame:
    """Format and store plain-text conversations, then compute digests from the stored output.

    Spark's SHA-256 needs the full text in one row. Conversations with more than ``gather_chars``
    formatted characters are streamed through ``hashlib`` instead, which gives the same digests.
    """
    formatted_df = chat_format.format_conversations(
        chat_format.text_turns(conversations)
    )
    formatted_text = col("formatted")
    turns = transform(
        chat_format.read_turns(formatted_text),
        lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n")),
    )
    sections = store(formatted_df, "formatted-conversations").select(
        *("conv_id", "segment", "section", "n_tokens"),
        col("segment").isNull().alias("unnumbered"),
        turns.alias("turns"),
        chat_format.read_loss_texts(formatted_text, col("loss_spans")).alias("trained"),
        length(formatted_text).alias("formatted_chars"),
    )
    sizes = sections.groupBy("conv_id").agg(F.sum("formatted_chars").alias("chars"))
    long_ids = store(
        sizes.where(col("chars") > gather_chars).drop("chars"), "long-conversations"
    )
    if long_ids.isEmpty():
        return _gathered_digests(sections)
    short_sections, long_sections = (
        join_null_safe(sections, broadcast_if_small(long_ids), ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return _gathered_digests(short_sections).unionByName(
        _compute_streaming_digests(long_sections)
    )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identifier on the labelled documents, holding out a third for evaluation."""
    return fit_language_model(docs.where(~_is_held_out()))


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus in at most two epochs, cycling source weights 3, 1, 2."""
    return plan_mix(
        docs, round_robin_weights([3, 1, 2]), budget_ratio=1.5, max_epochs=2
    )


def write_and_list_tokens(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token dataset and read back its document listing from the written files.

    ``folder`` defaults to a path in the shared scratch folder, and ``tokenizer_dir`` to the
    ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_tokens(docs, folder, tokenizer_path, END_ID)
    return read_tokens(spark, folder, with_ids=False)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_corpus(read_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def _gathered_digests(sections: DataFrame) -> DataFrame:
    section = struct(*_SECTION_ORDER, "turns", "trained")
    conversations = sections.groupBy("conv_id").agg(
        sort_array(collect_list(section)).alias("sections"),
        F.sum("formatted_chars").alias("formatted_chars"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    all_turns = flatten("sections.turns")
    loss_text = array_join(flatten("sections.trained"), "")
    return conversations.select(
        "conv_id",
        size(all_turns).cast("long").alias("n_turns"),
        sha2(array_join(all_turns, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_tokens",
    )


def _compute_streaming_digests(sections: DataFrame) -> DataFrame:
    """Compute conversation digests incrementally, holding one batch in memory per task.

    Spark sorts the sections and spills to disk if needed.
    """
    hash_cols = ("turns_sha256", "loss_sha256")
    sum_cols = ("n_turns", "loss_chars", "formatted_chars", "n_tokens")

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, group in itertools.groupby(rows, lambda row: row["conv_id"]):
            hashers, totals = {
                name: hashlib.sha256() for name in hash_cols
            }, dict.fromkeys(sum_cols, 0)
            for row in group:
                for name in hash_cols:
                    hashers[name].update(row[name])
                for name in sum_cols:
                    totals[name] += row[name]
            digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
            record = {"conv_id": conv_id, **digests, **totals}
            yield {name: [value] for name, value in record.items()}

    loss_text = array_join("trained", "")
    sorted_sections = sections.repartition("conv_id").sortWithinPartitions(
        "conv_id", *_SECTION_ORDER
    )
    digest_inputs = sorted_sections.select(
        *("conv_id", "formatted_chars", "n_tokens"),
        size("turns").alias("n_turns"),
        length(loss_text).alias("loss_chars"),
        array_join("turns", "").cast("binary").alias("turns_sha256"),
        loss_text.cast("binary").alias("loss_sha256"),
    )
    fields = [f"conv_id {sections.schema['conv_id'].dataType.simpleString()}"]
    fields += [f"{name} string" for name in hash_cols] + [
        f"{name} long" for name in sum_cols
    ]
    return map_batches(digest_inputs, compute_digests, ", ".join(fields))


def _build_span_report(
    detections: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        matching = F.filter("base", lambda span: span["kind"] == kind)
        return size(matching).cast("long").alias(f"n_{kind}")

    def serialize_spans(spans_col: str) -> Column:
        entries = transform(
            spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return detections.withColumn("base", base_spans).select(
        "doc_id",
        *map(count_spans, kinds),
        sha2(serialize_spans("base"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )
