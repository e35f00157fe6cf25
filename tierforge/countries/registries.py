"""Data quality audits for the World Bank and REST Countries registries and their crosswalk."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, levenshtein, lit

from tierforge.countries.models import BANK_ONLY, with_crosswalk_key
from tierforge.functions.text import lower_trim, plain_name, strip_to_null
from tierforge.operators.cleaning import classify, filter_valid_rows, union_all
from tierforge.operators.graph import connected_components, build_star_edges
from tierforge.operators.joins import (
    flag_orphans,
    join_dimension,
    find_missing_keys,
    semi_join,
)
from tierforge.operators.similarity import find_similar_texts
from tierforge.operators.snapshots import row_changes
from tierforge.operators.summaries import summarize
from tierforge.session import materialize

BANK_CODE = "world_bank_iso3"
REST_CODE = "rest_countries_alpha_3"
PAIR_KEY = (BANK_CODE, REST_CODE)

# Attributes common to both registries, mapped to their column name in each.
_REST_ATTRIBUTE_COLUMNS = {
    "name": "name_common",
    "alpha_2": "alpha_2",
    "capital": "capital",
}
_BANK_ATTRIBUTE_COLUMNS = {"name": "name", "alpha_2": "iso2", "capital": "capital_city"}


def detect_registry_changes(raw_rest: DataFrame) -> DataFrame:
    """Return the codes added, removed or changed between consecutive REST Countries snapshots."""
    tracked_columns = [
        name
        for name in raw_rest.columns
        if name not in ("alpha_3", "ingested_at", "dt")
    ]
    return row_changes(raw_rest, "alpha_3", tracked_columns)


def find_attribute_conflicts(
    bank: DataFrame, rest: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Return conflicting attribute values for countries matched across the staged registries.

    ``is_cosmetic`` flags values that differ only in case or surrounding spaces. Both sides are
    deduplicated before the join to prevent fan-out.
    """

    def unpivot_attributes(
        df: DataFrame, keys: list[Column], columns: Mapping[str, str], value_column: str
    ):
        renamed = df.select(
            *keys,
            *(col(source).alias(attribute) for attribute, source in columns.items())
        )
        unpivoted = renamed.unpivot(
            renamed.columns[: len(keys)], list(columns), "attribute", value_column
        )
        return unpivoted.dropna().distinct()

    bank_keys = [col("iso3").alias(BANK_CODE), col("sought_key").alias(REST_CODE)]
    bank_value = col("bank_value")
    rest_value = col("rest_value")
    return (
        join_dimension(
            unpivot_attributes(
                with_crosswalk_key(bank, crosswalk),
                bank_keys,
                _BANK_ATTRIBUTE_COLUMNS,
                "bank_value",
            ),
            unpivot_attributes(
                rest,
                [col("alpha_3").alias(REST_CODE)],
                _REST_ATTRIBUTE_COLUMNS,
                "rest_value",
            ),
            [REST_CODE, "attribute"],
        )
        .where(rest_value != bank_value)
        .select(*PAIR_KEY, "attribute", rest_value, bank_value)
        .withColumn("is_cosmetic", lower_trim(rest_value) == lower_trim(bank_value))
    )


def evaluate_crosswalk_rules(
    bank: DataFrame, rest: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Classify each crosswalk rule by its outcome when applied to the staged registries."""
    countries = filter_valid_rows(bank, ["iso3"]).select("iso3").distinct()
    target_counts = summarize(
        with_crosswalk_key(countries, crosswalk).withColumnRenamed(
            "sought_key", "target"
        ),
        ["target"],
        {"seekers": count("*")},
    )
    rules = crosswalk.select(BANK_CODE, strip_to_null(col(REST_CODE)).alias("target"))
    rules = flag_orphans(rules, countries.toDF(BANK_CODE), BANK_CODE, "no_country")
    rules = flag_orphans(
        rules, rest.select("alpha_3").toDF("target"), "target", "no_target"
    )
    rules = join_dimension(rules, target_counts, ["target"], "left")
    outcomes = {
        "unused": col("no_country"),
        "no_equivalent": col("target").isNull(),
        "dangling": col("no_target"),
        "collision": col("seekers") > 1,
        "redundant": col("target") == col(BANK_CODE),
    }
    return classify(rules, "outcome", outcomes, "remap").select(
        BANK_CODE, "target", "outcome"
    )


def find_crosswalk_candidates(countries: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return pairs of unmatched countries with similar normalized names or the same alpha-2 code.

    ``countries`` is the ``int_countries`` table. World Bank countries that already have a crosswalk
    rule are excluded. Matching is exhaustive, so every qualifying pair is returned.
    ``name_distance`` is the minimum edit distance between the two codes' names.
    """
    is_unmatched_bank = (col("match_status") == BANK_ONLY) & ~col("has_crosswalk_rule")
    is_unmatched_rest = col(BANK_CODE).isNull() & col(REST_CODE).isNotNull()
    unmatched = materialize(
        countries.where(is_unmatched_bank | is_unmatched_rest).select(
            *PAIR_KEY, "alpha_2", plain_name(col("country_name")).alias("name")
        ),
        "unmatched-countries",
    )

    def select_distinct(code: str, column: str, alias: str) -> DataFrame:
        return unmatched.select(code, col(column).alias(alias)).dropna().distinct()

    bank_names = select_distinct(BANK_CODE, "name", "left")
    rest_names = select_distinct(REST_CODE, "name", "right")
    similar_names = find_similar_texts(
        bank_names.select("left"), rest_names.select("right"), max_distance
    )
    name_matches = join_dimension(
        join_dimension(similar_names, bank_names, ["left"]), rest_names, ["right"]
    )
    name_matches = materialize(
        summarize(name_matches, PAIR_KEY, {"distance": F.min("distance")}), "near-names"
    )

    alpha_2_codes = (select_distinct(code, "alpha_2", "alpha_2") for code in PAIR_KEY)
    code_matches = (
        join_dimension(*alpha_2_codes, ["alpha_2"]).select(*PAIR_KEY).distinct()
    )
    # Only pairs matched by alpha-2 code alone still need an edit distance.
    code_only_matches = join_dimension(
        find_missing_keys(code_matches, name_matches, PAIR_KEY), bank_names, [BANK_CODE]
    )
    code_only_matches = join_dimension(code_only_matches, rest_names, [REST_CODE])
    candidates = union_all(
        name_matches,
        code_matches.withColumn("same_code", lit(True)),
        code_only_matches.select(
            *PAIR_KEY, levenshtein("left", "right").alias("distance")
        ),
    )
    aggregations = {
        "name_distance": F.min("distance"),
        "same_short_code": count("same_code") > 0,
    }
    return summarize(candidates, PAIR_KEY, aggregations)


def group_linked_codes(
    raw_bank: DataFrame, raw_rest: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Group the codes from all snapshots into families that have identified the same country.

    A family is a connected component whose edges are shared numeric codes and crosswalk rules.
    """
    bank_codes = filter_valid_rows(
        raw_bank, ["iso3"], exclude_flag="is_aggregate"
    ).select("iso3")
    valid_rest = filter_valid_rows(raw_rest, ["alpha_3"])
    codes = valid_rest.select(col("alpha_3").alias("code")).union(bank_codes).distinct()

    numeric_code_edges = build_star_edges(
        valid_rest.where(col("numeric_code") != ""), "alpha_3", "numeric_code"
    )
    crosswalk_edges = crosswalk.select(
        BANK_CODE, strip_to_null(col(REST_CODE)).alias(REST_CODE)
    )
    for endpoint in PAIR_KEY:
        crosswalk_edges = semi_join(crosswalk_edges, codes.toDF(endpoint), [endpoint])
    return connected_components(
        codes, numeric_code_edges.union(crosswalk_edges), "family_key", "family_size"
    )
