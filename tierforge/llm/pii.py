"""PII detection and redaction using regex rules, plus a BiLSTM-CRF tagger for cases they miss.

The tagger is trained on labelled spans, or on the rules' candidate matches if no labels are given.
Training data is augmented with different contexts and formats, so the tagger also detects mistyped
card numbers, phone numbers without a country code, obfuscated addresses and similar variants.
Detection runs in a single pass with no shuffle, and the model weights are a few kilobytes.
"""

import random
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from tierforge.llm.batches import Columns, map_chunks, make_text_udf
from tierforge.llm.corpus import store
from tierforge.llm.pii_rules import (
    KINDS,
    is_valid,
    generate_format_variants,
    find_candidate_spans,
)
from tierforge.llm.sampling import bottom_k_per_group, downsample_groups
from tierforge.llm.span_tagger import Span, SpanTagger

MAX_KINDS = 32

_EXAMPLE_LENGTH = 80
_CHUNK_BYTES = 1 << 20
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_FINDINGS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_rule: boolean>>"
_HARD_NEGATIVE_PATTERN = re.compile(r"[0-9@(\[]")


def fit_tagger(
    docs: DataFrame,
    spans: str | None = None,
    examples_per_kind: int = 600,
    hidden_size: int = 12,
    steps: int = 400,
    seed: int = 7,
) -> SpanTagger:
    """Train a tagger on ``text`` and the (kind, start, end) labels in the column ``spans``.

    If ``spans`` is None, the rules' candidate matches are used as weak labels. Short examples are
    extracted from every text: positives around each span, hard negatives around unlabelled digits
    and symbols, and plain text. For each category, the ``examples_per_kind`` distinct examples with
    the smallest hashes are collected, so training is deterministic and its runtime is independent
    of corpus size.

    Null texts, null lists and spans with a null or invalid field provide no labels. A tagger
    trained without any spans predicts none. More than ``MAX_KINDS`` kinds is an error.
    """
    label_cols = (
        [] if spans is None else [col(spans).cast(_SPANS_SCHEMA).alias("spans")]
    )
    examples_df = map_chunks(
        docs.select("text", *label_cols),
        lambda chunks: map(_extract_batch_examples, chunks),
        f"sort string, text string, spans {_SPANS_SCHEMA}",
    )
    example_hash = xxhash64(lit(seed), "text", "spans")
    downsampled_df = downsample_groups(
        store(examples_df, "span-examples"),
        "sort",
        example_hash,
        examples_per_kind,
        MAX_KINDS + 2,
    )
    sample_df = bottom_k_per_group(downsampled_df, "sort", examples_per_kind)
    rows = sorted(sample_df.collect(), key=lambda row: (row["sort"], row["rank"]))
    train_examples = [
        (row["text"], [Span(*span) for span in row["spans"]]) for row in rows
    ]
    train_examples += _augment_examples(
        train_examples, examples_per_kind, random.Random(seed)
    )
    return SpanTagger.fit(train_examples, hidden_size, steps, seed)


def detect_pii(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Return ``doc_id`` and ``spans``, a list of (kind, start, end, by_rule), for each input row.

    The list includes every valid rule match and every tagger span not contained in one. It is
    sorted by start, then by kind. Offsets are in code points, and the end is exclusive.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows and null
    ids are preserved. Empty input returns no rows. Other columns are ignored.
    """
    detect = partial(_detect_batch, tagger)
    detect_udf = make_text_udf(
        docs.sparkSession, detect, f"spans {_FINDINGS_SCHEMA}", _CHUNK_BYTES
    )
    return docs.select("doc_id", detect_udf("text")["spans"].alias("spans"))


def redact_pii(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace each span found by ``detect_pii`` with a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans share one placeholder. Null texts, other columns and all rows are preserved.
    """
    redact_udf = make_text_udf(
        docs.sparkSession, partial(_redact_batch, tagger), "text string", _CHUNK_BYTES
    )
    return docs.withColumn("text", redact_udf("text")["text"])


def _detect_batch(tagger: SpanTagger, texts: pa.Array) -> Columns:
    texts = texts.fill_null("").to_pylist()
    kind_order = {
        kind: rank for rank, kind in enumerate(dict.fromkeys(KINDS + tagger.kinds))
    }
    findings = []
    for text, tagger_spans in zip(texts, tagger.find(texts)):
        rule_spans = [
            span for span in find_candidate_spans(text) if is_valid(text, span)
        ]
        candidates = [(*span, True) for span in rule_spans] + [
            (*span, False) for span in tagger_spans
        ]
        spans, max_rule_end = [], 0
        for kind, start, end, by_rule in sorted(candidates, key=lambda span: span[1]):
            if by_rule or end > max_rule_end:
                spans.append((kind, start, end, by_rule))
            if by_rule:
                max_rule_end = max(max_rule_end, end)
        findings.append(
            sorted(spans, key=lambda span: (span[1], kind_order[span[0]], span[2]))
        )
    return {"spans": findings}


def _redact_batch(tagger: SpanTagger, texts: pa.Array) -> Columns:
    redacted = []
    for text, spans in zip(texts.to_pylist(), _detect_batch(tagger, texts)["spans"]):
        parts, cursor = [], 0
        for kind, start, end, _ in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        redacted.append(text and "".join(parts) + text[cursor:])
    return {"text": redacted}


def _extract_batch_examples(chunk: pa.RecordBatch) -> Columns:
    examples = []
    for row in chunk.to_pylist():
        if text := row["text"]:
            if "spans" in row:
                labels = [Span(**span) for span in row["spans"] or [] if span]
                spans = [
                    s
                    for s in labels
                    if None not in s and 0 <= s.start < s.end <= len(text)
                ]
            else:
                spans = find_candidate_spans(text)
            examples += _generate_examples(
                text, sorted(spans, key=lambda span: span.start)
            )
    columns = ("sort", "text", "spans")
    return {
        name: [example[i] for example in examples] for i, name in enumerate(columns)
    }


def _generate_examples(
    text: str, spans: list[Span]
) -> Iterator[tuple[str, str, list[Span]]]:
    text_hash = zlib.crc32(text.encode())
    yield "plain", *_extract_excerpt(text, spans, text_hash % len(text), text_hash)
    for i, span in enumerate(spans):
        nearby_spans = spans[max(i - _EXAMPLE_LENGTH, 0) : i + _EXAMPLE_LENGTH]
        midpoint = (span.start + span.end) // 2
        yield f"span {span.kind}", *_extract_excerpt(
            text, nearby_spans, midpoint, text_hash + i
        )
    boundaries = [
        0,
        *(offset for span in spans for offset in (span.start, span.end)),
        len(text),
    ]
    for start, end in zip(boundaries[::2], boundaries[1::2]):
        if match := _HARD_NEGATIVE_PATTERN.search(text, start, end):
            yield "lookalike", *_extract_excerpt(text, spans, match.start(), text_hash)
            break


def _extract_excerpt(
    text: str, spans: list[Span], anchor: int, jitter: int
) -> tuple[str, list[Span]]:
    """Return a short excerpt with offset ``anchor`` in its middle half, and the excerpt's spans."""
    excerpt_start = max(
        anchor - _EXAMPLE_LENGTH // 4 - jitter % (_EXAMPLE_LENGTH // 2), 0
    )
    excerpt_end = excerpt_start + _EXAMPLE_LENGTH
    overlapping = [
        span for span in spans if span.start < excerpt_end and span.end > excerpt_start
    ]
    return text[excerpt_start:excerpt_end], [
        Span(kind, start - excerpt_start, end - excerpt_start)
        for kind, start, end in overlapping
    ]


def _augment_examples(
    examples: list[tuple], examples_per_kind: int, rng: random.Random
) -> list[tuple]:
    """Generate synthetic examples by inserting labelled values between words of negative examples.

    About a third of the values are reformatted. Without augmentation, the model would overfit to
    the surrounding context when there are few spans.
    """
    values_by_kind = defaultdict(list)
    for text, spans in examples:
        for kind, start, end in spans:
            if start >= 0 and end <= len(text):
                values_by_kind[kind].append(text[start:end])
    contexts = [text for text, spans in examples if not spans] or [""]
    augmented = []
    for kind in sorted(values_by_kind) * examples_per_kind:
        value = rng.choice(values_by_kind[kind])
        if rng.random() < 1 / 3:
            value = rng.choice(generate_format_variants(kind, value) or [value])
        context = rng.choice(contexts)[: max(_EXAMPLE_LENGTH - len(value) - 1, 0)]
        start = rng.choice([0, *(match.end() for match in re.finditer(r"\s", context))])
        text = f"{context[:start]}{value} {context[start:]}"
        augmented.append((text, [Span(kind, start, start + len(value))]))
    return augmented
