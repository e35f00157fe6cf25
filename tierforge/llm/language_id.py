"""Nearest-centroid language identification with multiple TF-IDF centroids per language.

Each text is encoded as an L2-normalized vector of hashed character 2- to 4-grams. Spherical k-means
fits several centroids per language to capture different styles and scripts. A text is assigned the
language of the centroid with the highest cosine similarity, and is rejected if that similarity is
far below that of training texts of the same language and length.

Model size depends on the number of languages, not on the size of the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, least, stddev_pop, xxhash64

from tierforge.llm.arrays import (
    build_list_array,
    lengths_to_parent_indices,
    run_start_mask,
)
from tierforge.llm.batches import Columns, map_chunks, map_groups, make_text_udf
from tierforge.llm.expressions import expand_struct
from tierforge.llm.sampling import bottom_k_per_group, downsample_groups

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_LENGTHS = (2, 3, 4)
_FEATURE_BITS = 16
_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 128 << 10
_NGRAM_BATCH_SIZE = 1 << 13
_KMEANS_ITERATIONS = 8

# A text's length bucket (``length_class``) is the bit length of its letter count.
_NUM_LENGTH_BUCKETS = 32
_MIN_BUCKET_SAMPLES = 5


class _SparseVectors(NamedTuple):
    """Sparse text vectors in COO format, sorted by row, plus the letter count of each text."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    letters: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Language centroids and their rejection thresholds.

    ``centroids`` has one column per centroid, and ``owners`` maps each to its language index.
    ``min_cosine`` has one row per language and one column per length bucket.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    min_cosine: np.ndarray

    def classify(self, texts: pa.Array) -> Columns:
        vectors = _compute_tfidf_vectors(texts, self.idf)
        length_bucket = np.frexp(vectors.letters)[1]
        has_letters = vectors.letters > 0
        lang_index = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        is_outlier = False
        if self.languages:
            similarities = _cosine_similarities(vectors, len(texts), self.centroids)
            lang_index = np.where(
                has_letters, self.owners[similarities.argmax(axis=1)], -1
            )
            score = similarities.max(axis=1).clip(0, 1).round(4)
            is_outlier = (score == 0) | (
                score < self.min_cosine[lang_index, length_bucket]
            )
        return {
            "lang_pred": np.array([*self.languages, UNDETERMINED], object)[lang_index],
            "score": score,
            "rejected": is_outlier | ~has_letters,
            "length_class": length_bucket,
        }

    def prediction(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a struct column of ``lang_pred``, ``score``, ``rejected`` and ``length_class``."""
        broadcast_model = spark.sparkContext.broadcast(self)
        schema = "lang_pred string, score double, rejected boolean, length_class int"
        classify_udf = make_text_udf(
            spark,
            lambda texts: broadcast_model.value.classify(texts),
            schema,
            _CHUNK_BYTES,
        )
        return classify_udf(text)


def fit_language_model(
    labelled_df: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    min_cosine_ratio: float = 0.5,
    max_deviations: float = 4.0,
) -> LanguageModel:
    """Fit a model on rows with a ``lang`` label and at least one letter in ``text``.

    Centroids are fitted on a hash-based sample of at most ``sample_per_language`` distinct texts
    per language. Document frequencies and rejection thresholds use all rows. A text is rejected if
    its cosine similarity is both below ``min_cosine_ratio`` times the mean for its language and
    length, and more than ``max_deviations`` standard deviations below that mean.

    Null or empty texts and null labels are skipped. With no valid rows, the model has no languages.
    More than ``MAX_LANGUAGES`` languages is an error. Other columns are ignored.
    """
    spark = labelled_df.sparkSession
    is_valid = col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    train_df = labelled_df.where(is_valid).select(col("lang").cast("string"), "text")
    downsampled_df = downsample_groups(
        train_df, "lang", xxhash64("text"), sample_per_language, MAX_LANGUAGES
    )
    idf = _compute_idf(train_df)
    sample = bottom_k_per_group(
        _vectorize_texts(downsampled_df, idf), "lang", sample_per_language
    )
    fit_group = partial(_fit_centroids, centroids_per_language)
    centroid_rows = map_groups(
        sample, "lang", fit_group, "lang string, centroid binary"
    ).collect()
    centroid_rows = sorted((lang, bytes(centroid)) for lang, centroid in centroid_rows)
    languages = tuple(dict.fromkeys(lang for lang, _ in centroid_rows))
    centroids = np.frombuffer(
        b"".join(centroid for _, centroid in centroid_rows), np.float32
    )
    model = LanguageModel(
        languages,
        idf,
        np.ascontiguousarray(centroids.reshape(-1, _FEATURES).T),
        np.array([languages.index(lang) for lang, _ in centroid_rows], np.int64),
        np.zeros((len(languages), _NUM_LENGTH_BUCKETS)),
    )

    scored_df = train_df.select("lang", expand_struct(model.prediction(spark)))
    mean = avg("score")
    stddev = stddev_pop("score")
    threshold = least(min_cosine_ratio * mean, mean - max_deviations * stddev)
    bucket_stats = (
        scored_df.where(col("lang") == col("lang_pred"))
        .groupBy("lang", "length_class")
        .agg(count("*").alias("size"), F.round(threshold, 6).alias("limit"))
        .collect()
    )
    thresholds = [
        _interpolate_thresholds([row for row in bucket_stats if row["lang"] == lang])
        for lang in languages
    ]
    return replace(model, min_cosine=np.reshape(thresholds, model.min_cosine.shape))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` per row.

    Predictions use the full text and no other column. Rejected texts still report their nearest
    language. Texts that are null or have no letters are rejected as ``und`` with score 0. A model
    with no languages predicts ``und`` for every text and rejects only those that are null or have
    no letters. Ties are broken by language sort order. Duplicate rows are preserved, and empty
    input returns no rows.
    """
    predictions_df = docs.select(
        "doc_id", expand_struct(model.prediction(docs.sparkSession))
    )
    return predictions_df.drop("length_class")


def filter_identified_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows of ``docs`` that ``identify_languages`` does not reject, unchanged."""
    return docs.where(~model.prediction(docs.sparkSession)["rejected"])


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps letter code points to themselves and all others to 0."""
    codes = np.arange(0x110000, dtype=np.uint32)
    return codes * np.strings.isalpha(codes.view("U1"))


def _count_ngrams(texts: pa.Array) -> _SparseVectors:
    """Count hashed n-grams after lowercasing and collapsing non-letter runs to one separator."""
    padded = [f" {text or ''} " for text in pc.utf8_lower(texts).to_pylist()]
    codes = _build_letter_table()[
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    ]
    key_type = np.min_scalar_type(max(len(texts), 1) << _FEATURE_BITS)
    rows = np.repeat(np.arange(len(texts), dtype=key_type), list(map(len, padded)))
    is_letter = codes != 0
    keep_mask = is_letter | run_start_mask(is_letter, rows)
    codes, rows = codes[keep_mask], rows[keep_mask]

    keys = []
    hashes = codes * _HASH_MULTIPLIER
    row_bits = rows << _FEATURE_BITS
    for length in _NGRAM_LENGTHS:
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ codes[length - 1 :]
        ) * _HASH_MULTIPLIER
        start_row = row_bits[: len(hashes)]
        end_row = row_bits[length - 1 :]
        keys.append((start_row | hashes >> 32 - _FEATURE_BITS)[start_row == end_row])
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(run_start_mask(keys))
    unique_keys = keys[run_starts].astype(np.int64)
    letter_counts = np.add.reduceat(
        codes != 0, np.flatnonzero(run_start_mask(rows)), dtype=np.int64
    )
    counts = np.diff(run_starts, append=len(keys))
    return _SparseVectors(
        unique_keys >> _FEATURE_BITS, unique_keys & _FEATURES - 1, counts, letter_counts
    )


def _compute_tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> _SparseVectors:
    ngrams = _count_ngrams(texts)
    values = (1 + np.log(ngrams.values.astype(np.float32))) * idf[ngrams.features]
    norms = np.sqrt(np.bincount(ngrams.rows, values * values)).astype(np.float32)
    return ngrams._replace(values=values / norms[ngrams.rows])


def _cosine_similarities(
    vectors: _SparseVectors, num_rows: int, centroids: np.ndarray
) -> np.ndarray:
    similarities = np.zeros((num_rows, centroids.shape[1]))
    row_offsets = np.searchsorted(vectors.rows, np.arange(num_rows + 1)).tolist()
    for row in range(num_rows):
        for start in range(row_offsets[row], row_offsets[row + 1], _NGRAM_BATCH_SIZE):
            batch = slice(start, min(start + _NGRAM_BATCH_SIZE, row_offsets[row + 1]))
            similarities[row] += vectors.values[batch] @ centroids.take(
                vectors.features[batch], axis=0
            )
    return similarities


def _compute_idf(df: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights, using an extra feature to count documents in the same pass."""

    def count_doc_freqs(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_freqs = np.zeros(_FEATURES + 1, np.int64)
        for chunk in chunks:
            doc_freqs[:-1] += np.bincount(
                _count_ngrams(chunk["text"]).features, minlength=_FEATURES
            )
            doc_freqs[-1] += len(chunk)
        yield {
            "feature": np.flatnonzero(doc_freqs),
            "holders": doc_freqs[doc_freqs > 0],
        }

    counts_df = map_chunks(
        df.select("text"), count_doc_freqs, "feature long, holders long", _CHUNK_BYTES
    )
    totals = (
        counts_df.groupBy("feature").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_freqs = np.zeros(_FEATURES + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["holders"].to_numpy()
    return (np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1])) + 1).astype(np.float32)


def _vectorize_texts(sampled_df: DataFrame, idf: np.ndarray) -> DataFrame:
    """Convert texts to TF-IDF vectors, which have a bounded size regardless of text length."""

    def vectorize(chunk: pa.RecordBatch) -> Columns:
        vectors = _compute_tfidf_vectors(chunk["text"], idf)
        return {
            "lang": chunk["lang"],
            "draw": chunk["draw"],
            "features": build_list_array(vectors.rows, len(chunk), vectors.features),
            "values": build_list_array(vectors.rows, len(chunk), vectors.values),
        }

    schema = "lang string, draw double, features array<int>, values array<float>"
    return map_chunks(
        sampled_df, lambda chunks: map(vectorize, chunks), schema, _CHUNK_BYTES
    )


def _fit_centroids(clusters: int, sample: pa.Table) -> Columns:
    """Run spherical k-means on one language's sample, initializing clusters by text length."""
    sample = sample.sort_by("rank").combine_chunks()
    sizes = pc.list_value_length(sample["features"]).to_numpy()
    features, values = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("features", "values")
    )
    vectors = _SparseVectors(lengths_to_parent_indices(sizes), features, values, sizes)
    assignments = np.argsort(np.argsort(sizes, kind="stable")) * clusters // len(sizes)
    for _ in range(_KMEANS_ITERATIONS):
        flat_indices = assignments[vectors.rows] * _FEATURES + features
        sums = np.bincount(flat_indices, values, clusters * _FEATURES).reshape(
            clusters, _FEATURES
        )
        sums = sums[np.unique(assignments)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-12)
        centroid_columns = np.ascontiguousarray(centroids.T, np.float32)
        assignments = _cosine_similarities(
            vectors, len(sizes), centroid_columns
        ).argmax(axis=1)
    return {
        "lang": [sample["lang"][0].as_py()] * len(centroids),
        "centroid": [centroid.astype(np.float32).tobytes() for centroid in centroids],
    }


def _interpolate_thresholds(bucket_stats: list) -> np.ndarray:
    """Interpolate a similarity threshold for each length bucket from those with enough samples."""
    reliable_buckets = [
        row for row in bucket_stats if row["size"] >= _MIN_BUCKET_SAMPLES
    ] or bucket_stats
    points = sorted(
        (row["length_class"], max(row["limit"], 0)) for row in reliable_buckets
    )
    return np.interp(np.arange(_NUM_LENGTH_BUCKETS), *zip((0, 0), *points))
