import math
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    create_docs_df,
    make_edge_case_documents,
    generate_text,
    table,
)
from tierforge.llm import token_files, tokenizing
from tierforge.llm.elias_fano import EliasFano
from tierforge.llm.queries import token_dataset
from tierforge.llm.token_files import (
    TokenShard,
    read_manifest,
    read_tokens,
    write_tokens,
)

# Text fragments that exercise tokenizer word-boundary edge cases when concatenated.
FRAGMENTS = [*"ab1.,'!é😀\t\r\n   \u0085 　", "'s", "ll", " the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return tokenizing.TextEncoder(Path(vocabulary).read_text())


def encode_texts(encoder, texts) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9)))
def test_elias_fano_round_trips_sorted_sequences(values):
    values = sorted(values)
    encoded, end = EliasFano.from_bytes(
        data := b"x" + EliasFano.encode(values).to_bytes(), 1
    )
    assert encoded.decode().tolist() == list(encoded) == values and end == len(data)


def test_elias_fano_has_near_optimal_size_and_supports_random_access():
    values = np.cumsum(np.random.default_rng(1).geometric(1 / 1500, 20_000))
    encoded = EliasFano.encode(values)
    assert (
        8 * len(encoded.to_bytes()) / len(values)
        < math.log2(values[-1] / len(values)) + 2.2
    )
    assert all(
        encoded[index] == values[index] for index in (0, 255, 256, 257, 12_345, 19_999)
    )
    assert encoded.decode(250, 1030).tolist() == values[250:1030].tolist()
    with pytest.raises(ValueError):
        EliasFano.encode([2, 1])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
)
def test_piecewise_encoding_matches_full_text_encoding(encoder, encode, texts):
    assert encode_texts(encoder, texts) == list(map(encode, texts))


def test_encoding_matches_reference_with_full_cache_or_other_tokenizer(
    encoder, encode, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_PIECES", 20)
    texts = [generate_text(seed, 50, 80) for seed in range(3)]
    assert [encode_texts(encoder, [text])[0] for text in texts] == list(
        map(encode, texts)
    )
    word_bpe_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    expected = (
        Tokenizer.from_str(word_bpe_json)
        .encode("Hello,  World.", add_special_tokens=False)
        .ids
    )
    assert encode_texts(
        tokenizing.TextEncoder(word_bpe_json), ["Hello,  World.", None]
    ) == [expected, []]


def test_edge_case_rows_round_trip_in_order(
    spark, tmp_path, vocabulary, encode, monkeypatch
):
    monkeypatch.setattr(token_files, "_ENCODE_BYTES", 200)
    docs = make_edge_case_documents() + [(n, generate_text(n, 30)) for n in range(40)]
    output_dir = f"{tmp_path}/a b"
    write_tokens(
        create_docs_df(spark, docs),
        output_dir,
        vocabulary,
        end_id=70_000,
        shard_tokens=300,
    )
    rows = read_tokens(spark, output_dir).orderBy("start").collect()
    expected = [(doc_id, [*encode(text), 70_000]) for doc_id, text in docs]
    assert_same_rows([(row["doc_id"], row["ids"]) for row in rows], expected)
    assert [row["doc_id"] for row in rows] == [
        None,
        *sorted(i for i, _ in docs if i is not None),
    ]
    assert [row["start"] for row in rows] == [
        0,
        *np.cumsum([row["n_tokens"] for row in rows])[:-1],
    ]

    manifest = read_manifest(spark, output_dir).orderBy("start").collect()
    assert len(manifest) > 8
    shards = [TokenShard(output_dir, entry["name"]) for entry in manifest]
    assert [ids.tolist() for shard in shards for ids in shard] == [
        row["ids"] for row in rows
    ]
    with pytest.raises(AnalysisException):
        write_tokens(create_docs_df(spark, docs), output_dir, vocabulary, end_id=0)


def test_ignores_files_from_failed_task_attempts(
    spark, tmp_path, vocabulary, monkeypatch
):
    map_chunks = token_files.map_chunks

    def map_chunks_failing_once(df, task, *options):
        def run(chunks):
            yield from task(chunks)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("The executor is lost")

        return map_chunks(df, run, *options)

    monkeypatch.setattr(token_files, "map_chunks", map_chunks_failing_once)
    write_tokens(
        create_docs_df(spark, [(n, "a") for n in range(9)]),
        str(tmp_path),
        vocabulary,
        end_id=0,
    )
    rows = read_tokens(spark, str(tmp_path)).select("doc_id", "start").collect()
    assert sorted(rows) == [(n, 2 * n) for n in range(9)]
    assert (
        len(list(tmp_path.glob("*.bin")))
        == 2 * read_manifest(spark, str(tmp_path)).count()
    )


def test_handles_empty_table(spark, tmp_path, vocabulary):
    write_tokens(create_docs_df(spark, []), str(tmp_path), vocabulary, end_id=0)
    assert read_tokens(spark, str(tmp_path)).count() == 0


def test_report_matches_reference_tokenizer(spark, medium_dir, encode):
    expected, start = [], 0
    for doc_id, text in sorted(table(medium_dir, "documents", "doc_id", "text")):
        ids = np.array([*encode(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert_same_rows(token_dataset(spark, medium_dir).collect(), expected)
