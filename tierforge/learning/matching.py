"""Probabilistic record linkage of countries by their attributes rather than their join keys."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    conv,
    floor,
    greatest,
    least,
    lit,
    log2,
    size,
    struct,
    transform,
    upper,
    when,
)

from tierforge.countries.models import with_crosswalk_key
from tierforge.functions.conditions import first_matching_label
from tierforge.functions.geo import (
    AXES,
    to_cartesian,
    great_circle_km,
    is_valid_coordinate,
)
from tierforge.functions.numeric import safe_ratio
from tierforge.functions.text import spelling_keys, strip_to_null
from tierforge.learning.regression import logistic
from tierforge.operators.cleaning import filter_valid_rows, union_all
from tierforge.operators.evidence import (
    RANDOM_PAIRS_PER_RECORD,
    SimilarityBound,
    Comparison,
    fit_evidence,
    add_idf_weights,
    word_squared_norm,
    compute_word_idf,
    word_similarity,
    word_similarity_upper_bound,
)
from tierforge.operators.joins import join_dimension
from tierforge.operators.latest import latest_non_null, latest_per_key
from tierforge.operators.linkage import pack_pair_side
from tierforge.operators.partner_search import (
    Blocking,
    block_might_contain,
    find_top_matches,
)
from tierforge.session import materialize, run_concurrently

_TEXT_COLUMNS = ("name_words", "capital_words")
_AREA_KM = 1000.0


def review_matches(
    bank_df: DataFrame,
    rest_df: DataFrame,
    crosswalk_df: DataFrame,
    population_df: DataFrame,
    top: int = 3,
    strangers: int = RANDOM_PAIRS_PER_RECORD,
) -> DataFrame:
    """Flag doubtful matches, and rank candidates for them and for unmatched World Bank countries.

    The model is trained on the countries matched by code. It compares the IDF-weighted words of
    the name and capital, the short code, the distance and the population ratio. ``population_df``
    holds the staged rows of the population indicator. ``finding`` is one of:

    - 'doubtful_match': currently matched by code, but with a match probability below 0.5;
    - 'candidate': one of the ``top`` candidates, by ``rank``, supported by the evidence;
    - 'no_candidate': no candidate is supported by the evidence.

    The candidates are the same as from scoring every REST Countries record, however skewed the
    words, codes or locations are. Countries whose crosswalk rule has no equivalent are skipped.

    Chance agreement rates for identical names, capitals and short codes are computed exactly.
    Those for partial word overlap, distances and ratios are estimated from about ``strangers``
    random pairs per World Bank country. Set it to the REST Countries row count for exact rates.
    """
    valid_population_df = population_df.where(col("value") > 0)
    latest_df = latest_non_null(valid_population_df, ["country_iso3"], "value", "year")
    enriched_df = join_dimension(
        with_crosswalk_key(bank_df, crosswalk_df),
        latest_df.select(
            col("country_iso3").alias("iso3"), col("value").alias("population")
        ),
        ["iso3"],
        "left",
    )
    bank_renames = {"iso3": "id", "iso2": "short_code", "capital_city": "capital"}
    rest_renames = {"alpha_3": "id", "alpha_2": "short_code", "name_common": "name"}
    profile_dfs = run_concurrently(
        bank_df.sparkSession,
        lambda: _profiles(enriched_df.withColumnsRenamed(bank_renames), "sought_key"),
        lambda: _profiles(rest_df.withColumnsRenamed(rest_renames)),
    )
    idf_df = materialize(
        compute_word_idf(union_all(*profile_dfs), _TEXT_COLUMNS), "word-rarities"
    )
    weighting_jobs = (
        partial(materialize, add_idf_weights(df, idf_df, _TEXT_COLUMNS), "words")
        for df in profile_dfs
    )
    left_df, right_df = run_concurrently(bank_df.sparkSession, *weighting_jobs)

    code_pairs_df = join_dimension(
        pack_pair_side(left_df, "left")
        .withColumn("code", col("left.sought_key"))
        .dropna(subset=["code"]),
        pack_pair_side(right_df, "right").withColumn("code", col("right.id")),
        ["code"],
        "left",
    )
    is_matched = col("right").isNotNull()
    model = fit_evidence(
        left_df,
        right_df,
        code_pairs_df.where(is_matched),
        _build_comparisons(),
        strangers,
    )

    unresolved_df = model.score(code_pairs_df).where(
        ~is_matched | (col("log_odds") < 0)
    )
    unresolved_df = materialize(unresolved_df, "open-matches")
    ranked_df = find_top_matches(
        unresolved_df.select("left.*"), right_df, model, _build_blocking(), top
    )
    candidates_df = ranked_df.withColumn("id", col("left.id")).drop("left")
    proposals_df = join_dimension(
        unresolved_df.select("left", "left.id"), candidates_df, ["id"], "left"
    )
    finding_conditions = {
        "no_candidate": ~is_matched,
        "doubtful_match": col("rank").isNull(),
    }
    return union_all(unresolved_df.where(is_matched), proposals_df).select(
        col("left.id").alias("world_bank_iso3"),
        col("right.id").alias("rest_countries_alpha_3"),
        first_matching_label(finding_conditions, "candidate").alias("finding"),
        "rank",
        when(is_matched, logistic(col("log_odds"))).alias("match_probability"),
        model.agreements().alias("agrees_on"),
        col("left.name").alias("bank_name"),
        col("right.name").alias("rest_name"),
        _distance_km().alias("distance_km"),
        _population_ratio().alias("population_ratio"),
    )


def _profiles(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Build one profile per country code, preferring populated rows when deduplicating."""
    latitude = col("latitude")
    longitude = col("longitude")
    position = when(
        is_valid_coordinate(latitude, longitude), to_cartesian(latitude, longitude)
    )
    columns = [
        "id",
        "name",
        "short_code",
        "capital",
        "latitude",
        "longitude",
        "population",
        *extra_columns,
    ]
    deduplicated_df = latest_per_key(
        filter_valid_rows(rows, ["id"]).select(columns), ["id"], order_by=[]
    )
    profiles_df = deduplicated_df.select(
        "id",
        "name",
        col("population").cast("double"),
        position.alias("position"),
        *extra_columns,
        upper(strip_to_null(col("short_code"))).alias("short_code"),
        spelling_keys(col("name")).alias("name_words"),
        spelling_keys(col("capital")).alias("capital_words"),
    )
    return materialize(profiles_df, "country-profiles")


def _build_blocking() -> Blocking:
    """Block by location and population, with per-block upper bounds for ``_build_comparisons``."""
    left, block = col("left"), col("block")

    def build_key(field: str, value: Column) -> Column:
        return concat(lit(f"{field} "), value)

    def build_word_keys(field: str) -> Column:
        return transform(field, lambda entry: build_key(field, entry["word"]))

    def build_word_bound(field: str) -> SimilarityBound:
        candidate_words = F.filter(
            left[field],
            lambda entry: block_might_contain(build_key(field, entry["word"])),
        )
        upper_bound = word_similarity_upper_bound(
            left[field], candidate_words, block[field]["low"]
        )
        return SimilarityBound(upper_bound, block[field]["lacks"])

    def clamp_to_block(measure: str, value: Column) -> Column:
        low = block[measure]["low"]
        high = block[measure]["high"]
        return when(low.isNotNull(), least(greatest(value, low), high))

    code_might_match = block_might_contain(
        build_key("short_code", left["short_code"])
    ).cast("double")
    has_codes = left["short_code"].isNotNull() & block["short_code"]["low"].isNotNull()
    nearest_point = struct(
        *(clamp_to_block(axis, left["position"][axis]).alias(axis) for axis in AXES)
    )
    ratio = safe_ratio(
        clamp_to_block("population", left["population"]), left["population"]
    )
    return Blocking(
        keys=concat(
            *map(build_word_keys, _TEXT_COLUMNS),
            array(build_key("short_code", col("short_code"))),
        ),
        order=[_z_order(), col("position"), col("population")],
        measures={
            **{
                field: when(size(field) > 0, word_squared_norm(col(field)))
                for field in _TEXT_COLUMNS
            },
            **{axis: col("position")[axis] for axis in AXES},
            "short_code": col("short_code"),
            "population": when(col("population") > 0, col("population")),
        },
        ceilings={
            "spelling": build_word_bound("name_words"),
            "short_code": SimilarityBound(
                when(has_codes, code_might_match), block["short_code"]["lacks"]
            ),
            "capital": build_word_bound("capital_words"),
            "area": SimilarityBound(
                -great_circle_km(left["position"], nearest_point), block["x"]["lacks"]
            ),
            "size": SimilarityBound(-F.abs(log2(ratio)), block["population"]["lacks"]),
        },
    )


def _z_order() -> Column:
    """Return a Z-order key over location and population, so similar countries sort together."""

    def spread_bits(coordinate: Column) -> Column:
        quantized = least(greatest(floor(coordinate * 2**11), lit(0)), lit(2**15 - 1))
        # Parsing binary digits as hexadecimal spaces them four bits apart.
        return conv(F.bin(quantized), 16, 10).cast("long")

    scaled_position = (col("position")[axis] / _AREA_KM + 8 for axis in AXES)
    coordinates = [*scaled_position, log2("population") / 2]
    return sum(
        spread_bits(coordinate) * 2**bit for bit, coordinate in enumerate(coordinates)
    )


def _distance_km() -> Column:
    return great_circle_km(col("left.position"), col("right.position"))


def _population_ratio() -> Column:
    return safe_ratio(col("right.population"), col("left.population"))


def _build_comparisons() -> dict[str, Comparison]:
    name_similarity, capital_similarity = (
        word_similarity(col("left")[c], col("right")[c]) for c in _TEXT_COLUMNS
    )
    same_code = col("left.short_code") == col("right.short_code")
    full_name, full_capital = (
        when(size(field) > 0, array_join(col(field)["word"], " "))
        for field in _TEXT_COLUMNS
    )
    return {
        "spelling": Comparison(name_similarity, (0.25, 0.5, 0.75, 0.99), full_name),
        "short_code": Comparison(same_code.cast("double"), (1.0,), col("short_code")),
        "capital": Comparison(
            capital_similarity, (0.25, 0.5, 0.75, 0.99), full_capital
        ),
        "area": Comparison(-_distance_km(), (-2000.0, -500.0, -100.0)),
        "size": Comparison(-F.abs(log2(_population_ratio())), (-2.0, -0.5, -0.15)),
    }
