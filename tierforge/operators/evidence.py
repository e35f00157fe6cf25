"""Weighing how closely two records agree: Fellegi-Sunter linkage with graded comparisons.

Pairs have a struct column for each side, ``left`` and ``right``, and each record has an ``id``.
"""

import itertools
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tierforge.operators.cleaning import union_all
from tierforge.operators.joins import join_dimension, prevent_broadcast
from tierforge.operators.linkage import pack_pair_side
from tierforge.operators.summaries import summarize

# By default each record meets about this many strangers, to see how nearly they agree by chance.
RANDOM_PAIRS_PER_RECORD = 8


@dataclass(frozen=True)
class Comparison:
    """A pair's ``closeness``, null if unknown, and the rising ``steps`` that cut it into levels.

    ``value``, if given, is a text of each record. A pair with equal ones must be at the closest
    level, and the closeness must be unknown just where either is null.
    """

    closeness: Column
    steps: tuple[float, ...]
    value: Column | None = None

    def level(self, closeness: Column) -> Column:
        return sum((closeness >= step).cast("int") for step in self.steps)


@dataclass(frozen=True)
class SimilarityBound:
    """A ``closeness`` that no pair of a group exceeds, and whether some pair's may be unknown."""

    closeness: Column
    may_be_unknown: Column


@dataclass(frozen=True)
class EvidenceModel:
    """Log odds of a match: ``prior``, plus the weight of each comparison's level, if known."""

    comparisons: Mapping[str, Comparison]
    weights: Mapping[str, list[float]]
    prior: float

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add each comparison's closeness under its name, and ``log_odds``."""
        total = sum(map(self._weight, self.comparisons), lit(self.prior))
        return _compare_pairs(pairs, self.comparisons).withColumn("log_odds", total)

    def ceiling(
        self, groups: DataFrame, ceilings: Mapping[str, SimilarityBound]
    ) -> DataFrame:
        """Add the columns of ``score``, each with a value that no pair of the group exceeds."""

        def most(name: str) -> Column:
            return greatest(
                self._weight(name), when(ceilings[name].may_be_unknown, 0.0)
            )

        closest = {
            name: replace(comparison, closeness=ceilings[name].closeness)
            for name, comparison in self.comparisons.items()
        }
        total = sum(map(most, self.comparisons), lit(self.prior))
        return _compare_pairs(groups, closest).withColumn("log_odds", total)

    def ranking(self) -> list[Column]:
        """Scored pairs, best first. Within the same levels, the closer pair comes first."""
        return [desc(name) for name in ("log_odds", *self.comparisons)]

    def agreements(self) -> Column:
        """The names of the comparisons that speak for a scored pair."""
        return concat_ws(
            ",", *(when(self._weight(name) > 0, name) for name in self.comparisons)
        )

    def _weight(self, name: str) -> Column:
        level = self.comparisons[name].level(col(name))
        return coalesce(get(lit(self.weights[name]), level), lit(0.0))


def fit_evidence(
    left: DataFrame,
    right: DataFrame,
    matches: DataFrame,
    comparisons: Mapping[str, Comparison],
    strangers: int = RANDOM_PAIRS_PER_RECORD,
) -> EvidenceModel:
    """Weigh each level by how much more common it is among ``matches`` than among all pairs.

    For a comparison with a ``value``, the pairs with equal and with unequal ones are counted
    exactly from its frequencies. How unequal pairs spread over the levels is estimated from about
    ``strangers`` right records per left one; as many as there are right records make that exact
    too. A closer level never weighs less than one that is less close.
    """
    if strangers < 1:
        raise ValueError("A record must be compared with at least one stranger")
    partners = right.count()

    def lots(records: DataFrame, side: str) -> DataFrame:
        lot = pmod(xxhash64(lit(side), f"{side}.id"), max(partners // strangers, 1))
        return pack_pair_side(records, side).withColumn("lot", lot)

    drawn = join_dimension(lots(left, "left"), lots(right, "right"), ["lot"])
    pairs = union_all(
        matches.select("left", "right", lit(True).alias("is_match")),
        drawn.select("left", "right", lit(False).alias("is_match")),
    )
    values = array(*(lit(each.value).cast("string") for each in comparisons.values()))
    for side in ("left", "right"):
        fields = pairs.select(struct("*").alias("_pair"), f"{side}.*")
        pairs = fields.select("_pair.*", values.alias(f"{side}_values"))
    levels = array(
        *(comparison.level(col(name)) for name, comparison in comparisons.items())
    )
    equal = get("left_values", col("pos")) == get("right_values", col("pos"))
    seen = _compare_pairs(pairs, comparisons).select("*", posexplode(levels))
    tallies = seen.groupBy("is_match", equal.eqNullSafe(True), "pos", "col").count()
    counts = Counter({row[:4]: row[4] for row in tallies.collect()})
    exact = _pair_counts(left, right, values)

    weights = {}
    for number, (name, comparison) in enumerate(comparisons.items()):
        levels = range(len(comparison.steps) + 1)
        among_matches, by_chance = (
            [counts[kind, False, number, level] for level in levels]
            for kind in (True, False)
        )
        if number in exact:
            all_known, all_equal = exact[number]
            spread = by_chance if any(by_chance) else [1, *by_chance[1:]]
            by_chance = [
                (all_known - all_equal) * count / sum(spread) for count in spread
            ]
            by_chance[-1] += all_equal
            among_matches[-1] += counts[True, True, number, levels[-1]]
        weights[name] = _level_weights(among_matches, by_chance)
    return EvidenceModel(comparisons, weights, -math.log(max(partners, 1)))


def _pair_counts(
    left: DataFrame, right: DataFrame, values: Column
) -> dict[int, tuple[int, int]]:
    """By position in ``values``: how many of all pairs have it on both sides, and have it equal."""
    held = union_all(
        left.select(posexplode(values), lit(True).alias("is_left")),
        right.select(posexplode(values), lit(False).alias("is_left")),
    )
    sides = {"ours": count_if("is_left"), "theirs": count_if(~col("is_left"))}
    totals = (
        summarize(held.dropna(), ["pos", "col"], sides)
        .groupBy("pos")
        .agg(F.sum("ours"), F.sum("theirs"), F.sum(col("ours") * col("theirs")))
    )
    return {
        number: (ours * theirs, equal)
        for number, ours, theirs, equal in totals.collect()
    }


def _level_weights(among_matches: list[int], by_chance: list[float]) -> list[float]:
    """A level that never occurs has half the weight of the next closer one, if that is positive."""
    scale = sum(among_matches) / max(sum(by_chance), 1)
    weights = [0.0]
    for matches, strangers in reversed(list(zip(among_matches, by_chance))):
        measured = math.log((matches + 0.5) / (strangers * scale + 0.5))
        weights.append(
            measured if matches or strangers else min(weights[-1], weights[-1] / 2)
        )
    return list(itertools.accumulate(weights[:0:-1], max))


def compute_word_idf(records: DataFrame, texts: Sequence[str]) -> DataFrame:
    """The inverse document frequency of each ``word`` within each of the word lists ``texts``."""
    holders = summarize(
        _explode_words(records, texts), ["text", "word"], {"holders": F.count("*")}
    )
    rarity = log((records.agg(F.count("*")).scalar() + 1) / col("holders"))
    return holders.select("text", "word", rarity.alias("rarity"))


def add_idf_weights(
    records: DataFrame, rarities: DataFrame, texts: Sequence[str]
) -> DataFrame:
    """Turn each of the word lists ``texts`` into a list of (``word``, ``rarity``)."""
    rated = join_dimension(
        prevent_broadcast(_explode_words(records, texts)), rarities, ["text", "word"]
    )
    entry = struct("word", "rarity")
    lists = {
        name: sort_array(collect_list(when(col("text") == name, entry)))
        for name in texts
    }
    weighed = join_dimension(
        records.drop(*texts), summarize(rated, ["id"], lists), ["id"], "left"
    )
    return weighed.withColumns({name: coalesce(name, array()) for name in texts})


def word_similarity(ours: Column, theirs: Column) -> Column:
    """The cosine of two lists from ``weigh_words``; null if either is empty."""
    shared = word_squared_norm(array_intersect(ours, theirs))
    return try_divide(shared, sqrt(word_squared_norm(ours) * word_squared_norm(theirs)))


def word_similarity_upper_bound(
    ours: Column, shareable: Column, least_mass: Column
) -> Column:
    """No list of ``least_mass`` or more is more similar if it shares only ``shareable`` words."""
    own = word_squared_norm(ours)
    shared = word_squared_norm(shareable)
    # A list also weighs at least what it shares. That bound rounds otherwise, hence the margin.
    by_shared = sqrt(try_divide(shared, own)) * (1 + 1e-9)
    by_least = try_divide(shared, sqrt(own * least_mass))
    return when(least_mass.isNotNull(), least(by_shared, by_least))


def word_squared_norm(words: Column) -> Column:
    """The squared length of a list from ``weigh_words``."""
    return aggregate(words, lit(0.0), lambda total, word: total + word["rarity"] ** 2)


def _explode_words(records: DataFrame, texts: Sequence[str]) -> DataFrame:
    lists = records.unpivot("id", list(texts), "text", "words")
    return lists.select("id", "text", explode("words").alias("word"))


def _compare_pairs(
    pairs: DataFrame, comparisons: Mapping[str, Comparison]
) -> DataFrame:
    # Through a generator, each closeness is computed once however often it is used.
    values = (
        comparison.closeness.alias(name) for name, comparison in comparisons.items()
    )
    return pairs.select("*", inline(array(struct(*values))))
