"""An exact edit-distance join that avoids a cross join.

Two strings within k edits share a deletion variant: a string obtained by deleting at most k
characters from each. Every string is expanded into the signatures of its variants, the sides are
joined on signature, and edit distance is computed only for the resulting candidate pairs. Equal
variants always have equal signatures, so there are no false negatives.

A signature is a sum of hashes, one per character bigram. It is therefore order-sensitive, and a
deletion changes it by a delta that depends only on the deleted character and its two neighbours.
Characters are bucketed into classes, which bounds the number of distinct deltas, and thus of
signatures per string, regardless of its length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat,
    count,
    explode,
    flatten,
    greatest,
    levenshtein,
    lit,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    transform,
    when,
    xxhash64,
)

from tierforge.operators.joins import join_dimension, prevent_broadcast

# Bucket counts for hashing single characters and, more coarsely, pairs of adjacent characters.
_CHARACTER_CLASSES, _NEIGHBOUR_CLASSES = 60, 5


def find_similar_texts(
    left: DataFrame, right: DataFrame, max_distance: int
) -> DataFrame:
    """Return all distinct string pairs within ``max_distance`` edits, with their ``distance``.

    Each side must have one string column, and their names must differ. An edit inserts, deletes or
    replaces one code point. Keep ``max_distance`` small: the cost per string grows steeply with it.
    """
    pair_columns = [*left.columns, *right.columns]
    # Depending on an aggregate stops Spark from computing the distance once per shared signature.
    distance = when(count("*") > 0, levenshtein(*pair_columns, max_distance))
    candidates = candidate_pairs(left, right, max_distance)
    distances = candidates.groupBy(*pair_columns).agg(distance.alias("distance"))
    return distances.where(col("distance") >= 0)


def candidate_pairs(left: DataFrame, right: DataFrame, max_distance: int) -> DataFrame:
    """Return candidate string pairs, with one row per shared signature."""
    signatures = (
        prevent_broadcast(_deletion_signatures(side, max_distance))
        for side in (left, right)
    )
    return join_dimension(*signatures, ["signature"]).drop("signature")


def _deletion_signatures(texts: DataFrame, max_deletions: int) -> DataFrame:
    """Return the signatures of each distinct string with up to ``max_deletions`` deletions."""
    text = col(*texts.columns)
    codes = col("_codes")

    def hash_bigram(left_index: Column, right_index: Column) -> Column:
        pair_hash = xxhash64(
            *(codes[index] % _NEIGHBOUR_CLASSES for index in (left_index, right_index))
        )
        char_hash = xxhash64(codes[right_index] % _CHARACTER_CLASSES)
        return shiftright(pair_hash, 24) + shiftright(char_hash, 24)

    def start_indices(num_bigrams: int) -> Column:
        return F.slice(
            sequence(lit(0), size(codes)),
            1,
            greatest(size(codes) - num_bigrams, lit(0)),
        )

    def deletion_deltas(length: int) -> Column:
        """Return the distinct signature deltas from deleting ``length`` adjacent characters."""

        def delta_at(index: Column) -> Column:
            removed = sum(
                hash_bigram(index + step, index + step + 1)
                for step in range(length + 1)
            )
            return hash_bigram(index, index + length + 1) - removed

        return array_distinct(transform(start_indices(length + 1), delta_at))

    def pairwise_sums(totals: str, deltas: str) -> Column:
        return flatten(transform(totals, lambda a: transform(deltas, lambda b: a + b)))

    # The input is small until it is expanded, so Spark would otherwise use too few partitions.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    characters = regexp_extract_all(text, lit("(?s)."), 0)
    sentinel = array(lit(-1))
    run_lengths = range(1, max_deletions + 1)
    base_signature = aggregate(
        start_indices(1),
        lit(0).cast("long"),
        lambda acc, i: acc + hash_bigram(i, i + 1),
    )
    signatures = (
        texts.dropna()
        .distinct()
        .repartition(num_partitions, xxhash64(text))
        .withColumn(
            "_codes", concat(sentinel, transform(characters, F.ascii), sentinel)
        )
        .withColumns(
            {
                "_less_0": array(base_signature),
                **{f"_run_{length}": deletion_deltas(length) for length in run_lengths},
            }
        )
    )
    for deletions in run_lengths:
        variants = (
            pairwise_sums(f"_less_{deletions - length}", f"_run_{length}")
            for length in run_lengths[:deletions]
        )
        signatures = signatures.withColumn(
            f"_less_{deletions}", array_distinct(concat(*variants))
        )
    all_signatures = concat(*(f"_less_{deletions}" for deletions in (0, *run_lengths)))
    return signatures.select(text, explode(all_signatures).alias("signature"))
