"""Tests for the ML models: holdout accuracy, data leakage and edge cases."""

import itertools
import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, when

from tests.comparison import assert_matches_sql, assert_same_rows, connect
from tests.datasets import (
    make_timestamp,
    bank_country,
    create_df,
    make_indicator,
    location,
    make_reading,
    make_rest_country,
    make_sources,
    collect_sorted_rows,
)
from tierforge.countries.duckdb_sql import COUNTRY_MODELS
from tierforge.countries.models import STG_REST_COUNTRIES, STG_WORLD_BANK_COUNTRIES
from tierforge.countries.queries import CountryData
from tierforge.learning import matching, queries
from tierforge.learning.climate import cluster_climates
from tierforge.learning.matching import review_matches
from tierforge.learning.poverty import impute_poverty
from tierforge.learning.rain import forecast_rain
from tierforge.learning.ranges import temperature_bands
from tierforge.learning.regression import fit_probability
from tierforge.operators.evidence import fit_evidence
from tierforge.operators.linkage import pack_pair_side
from tierforge.sources import Sources
from tierforge.weather.duckdb_sql import WEATHER_MODEL_CTES
from tierforge.weather.models import (
    STG_WEATHER_HOURLY,
    deduplicate_readings,
    get_valid_temperatures,
)

USABLE_READINGS_SQL = """FROM hourly WHERE city NOTNULL AND abs(temperature_c) <= 60
            AND observed_at = date_trunc('hour', observed_at)"""


@pytest.mark.parametrize(
    "query",
    [
        queries.poverty_imputation_model,
        queries.weather_learned_ranges,
        queries.rain_next_day_model,
        queries.city_climate_clusters,
        queries.country_match_model,
        queries.weather_feed_fault_model,
    ],
    ids=lambda query: query.__name__,
)
def test_models_return_no_rows_for_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(1.0, 0.3)], [0.3]),
        ([(1.0, 1.0), (2.0, 1.0)], [1.0, 1.0]),
        ([(None, 0.0), (None, 1.0)], [0.5, 0.5]),
        ([(1.0, 0.0), (2.0, 1.0)], [0.0, 1.0]),
    ],
    ids=["one example", "one label", "no feature", "separable"],
)
def test_regression_handles_degenerate_training_data(spark, rows, expected):
    train_df = create_df(spark, "x double, y double", rows).withColumn("twin", col("x"))
    predictions_df = train_df.select(fit_probability(train_df, ["x", "twin"], col("y")))
    assert [row[0] for row in predictions_df.collect()] == pytest.approx(
        expected, abs=0.05
    )


def test_poverty_model_beats_mean_baseline_on_holdout_years(spark, damaged_dir):
    result_df = queries.poverty_imputation_model(spark, damaged_dir)
    examples_sql = f"""WITH {COUNTRY_MODELS}
        SELECT country_iso3, year,
               max(value) FILTER (column_name = 'poverty_pct' AND value BETWEEN 0 AND 100)
                   AS poverty_pct,
               poverty_pct NOTNULL AND year <= 2021 AS is_training
        FROM published GROUP BY country_iso3, year
        HAVING count(*) FILTER (column_name IN ('gdp_usd', 'population') AND value > 0) = 2"""
    assert_matches_sql(
        result_df.drop("predicted_poverty_pct"), examples_sql, damaged_dir
    )

    pdf = result_df.toPandas()
    holdout = pdf[~pdf.is_training & pdf.poverty_pct.notna()]
    baseline_mae = (
        (holdout.poverty_pct - pdf[pdf.is_training].poverty_pct.mean()).abs().mean()
    )
    assert len(holdout) >= 80 and pdf.predicted_poverty_pct.between(0, 100).all()
    assert (
        holdout.poverty_pct - holdout.predicted_poverty_pct
    ).abs().mean() <= 0.6 * baseline_mae


def test_holdout_labels_do_not_leak_into_poverty_model(spark):
    def predict(holdout_label):
        rows = [(str(n), 2020, 10.0**n, 1.0, 90.0 / n, None, None) for n in range(1, 6)]
        schema = """country_iso3 string, year int, gdp_usd double, population double,
                    poverty_pct double, inflation_pct double, life_expectancy_years double"""
        df = create_df(
            spark, schema, [*rows, ("1", 2022, 50.0, 1.0, holdout_label, 1.0, 70.0)]
        )
        return collect_sorted_rows(
            impute_poverty(df, 2021), "country_iso3", "year", "predicted_poverty_pct"
        )

    assert_same_rows(predict(0.0), predict(100.0))


def test_temperature_bands_are_narrow_and_cover_most_holdout_readings(
    spark, damaged_dir
):
    bands = queries.weather_learned_ranges(spark, damaged_dir).toPandas()
    connection = connect(damaged_dir)
    connection.register("bands", bands)
    usable_cte = f"""WITH {WEATHER_MODEL_CTES}, usable AS (
        SELECT *, hour(observed_at) AS hour_of_day,
               observed_at < '2026-01-22' AS trains {USABLE_READINGS_SQL})"""
    expected = connection.sql(f"""{usable_cte}
        SELECT city, hour_of_day, count(*) FILTER (trains), count(*) FILTER (NOT trains),
               low_c, high_c,
               count(*) FILTER (NOT trains AND (temperature_c < low_c OR temperature_c > high_c))
        FROM usable LEFT JOIN bands USING (city, hour_of_day)
        GROUP BY ALL HAVING count(*) FILTER (trains) >= 14""")
    assert_same_rows(list(bands.itertuples(index=False)), expected.fetchall())
    stddev_sql = (
        f"{usable_cte} SELECT stddev_pop(temperature_c) FROM usable WHERE trains"
    )
    [(train_stddev,)] = connection.sql(stddev_sql).fetchall()
    assert len(bands) >= 1000 and (bands.low_c <= bands.high_c).all()
    assert bands.test_outside.sum() <= 0.15 * bands.test_readings.sum()
    assert (bands.high_c - bands.low_c).mean() <= 2.2 * train_stddev


def test_temperature_band_bounds_ignore_outliers_and_holdout_readings(spark):
    temperatures = {day: 20.0 for day in range(1, 21)} | {21: 60.0, 25: 20.0, 26: -30.0}
    rows = [
        make_reading("A", make_timestamp(day), temperature_2m=value)
        for day, value in temperatures.items()
    ]
    valid_df = get_valid_temperatures(
        STG_WEATHER_HOURLY.read(make_sources(spark, weather_hourly=rows))
    )
    assert collect_sorted_rows(temperature_bands(valid_df, queries.FIRST_TEST_DAY)) == [
        ("A", 0, 21, 2, 20.0, 20.0, 1)
    ]


def test_rain_model_beats_base_rate_without_future_leakage(spark, damaged_dir):
    forecasts_df = queries.rain_next_day_model(spark, damaged_dir)
    examples_sql = f"""WITH {WEATHER_MODEL_CTES}
        SELECT d.city, d.observed_date, d.hours_with_precipitation > 0 AS rained
        FROM daily d JOIN daily e ON e.city = d.city AND e.observed_date = d.observed_date - 1"""
    test_sql = f"{examples_sql} WHERE d.observed_date >= '2026-01-22'"
    assert (
        assert_matches_sql(forecasts_df.drop("rain_probability"), test_sql, damaged_dir)
        >= 500
    )

    base_rate_sql = f"SELECT avg(rained::INT) FROM ({examples_sql}) WHERE observed_date < '2026-01-22'"
    (base_rate,), pdf = (
        connect(damaged_dir).sql(base_rate_sql).fetchall()[0],
        forecasts_df.toPandas(),
    )
    assert pdf.rain_probability.between(0, 1).all()
    brier_score, baseline_brier_score = (
        ((p - pdf.rained) ** 2).mean() for p in (pdf.rain_probability, base_rate)
    )
    assert brier_score <= 0.9 * baseline_brier_score

    cutoff = lit(queries.FIRST_TEST_DAY + timedelta(days=3))
    perturbed_rain = when(col("observed_date") >= cutoff, 9.0).otherwise(
        col("precipitation_mm")
    )
    hourly_df = deduplicate_readings(
        STG_WEATHER_HOURLY.read(Sources(spark, damaged_dir))
    )
    perturbed_df = forecast_rain(
        hourly_df.withColumn("precipitation_mm", perturbed_rain), queries.FIRST_TEST_DAY
    )
    forecasts_through_cutoff = (
        df.where(col("observed_date") <= cutoff).drop("rained")
        for df in (forecasts_df, perturbed_df)
    )
    assert_same_rows(*(df.collect() for df in forecasts_through_cutoff))


def test_climate_clusters_are_compact_and_ordered_by_temperature(spark, damaged_dir):
    result_df = queries.city_climate_clusters(spark, damaged_dir)
    profiles_sql = f"""WITH {WEATHER_MODEL_CTES}
        SELECT city, avg(temperature_c) AS temperature_avg_c,
               avg(relative_humidity_pct) AS humidity_avg_pct, avg(wind_speed_kmh) AS wind_avg_kmh,
               avg((precipitation_mm > 0)::INT) AS rainy_share
        FROM hourly
        WHERE city NOTNULL AND abs(temperature_c) <= 60 AND relative_humidity_pct BETWEEN 0 AND 100
          AND precipitation_mm >= 0 AND wind_speed_kmh >= 0
        GROUP BY city HAVING count(*) >= 168"""
    assert (
        assert_matches_sql(result_df.drop("cluster"), profiles_sql, damaged_dir) >= 50
    )

    pdf = result_df.toPandas()
    features = pdf.drop(columns=["city", "cluster"])
    scaled = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    centroids = np.array(
        [scaled[pdf.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == pdf.cluster) >= 0.95
    assert (
        squared_distances[np.arange(len(pdf)), pdf.cluster].sum()
        <= 0.5 * (scaled**2).sum()
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


@pytest.mark.parametrize(
    ("temperatures", "clusters"),
    [
        ([5], [0]),
        ([5, 5], [0, 0]),
        ([30, 5], [1, 0]),
        ([0, 1, 15, 16, 30, 45], [0, 0, 1, 1, 2, 3]),
    ],
)
def test_climate_clustering_handles_few_or_identical_cities(
    spark, temperatures, clusters
):
    rows = [
        make_reading(str(n), make_timestamp(1), temperature_2m=t)
        for n, t in enumerate(temperatures)
    ]
    dirty_rows = [
        make_reading(None, make_timestamp(1)),
        make_reading("0", make_timestamp(2), temperature_2m=-999.0),
        *rows,
    ]
    dirty_rows.append(make_reading("no gauge", make_timestamp(1), precipitation=None))
    hourly_df = deduplicate_readings(
        STG_WEATHER_HOURLY.read(make_sources(spark, weather_hourly=rows + dirty_rows))
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(cluster_climates(hourly_df, min_readings=1))
    ] == clusters


def test_review_matches_handles_duplicates_nulls_and_crosswalk_exclusions(spark):
    names = ["Bolda", "Cremo", "Dusk", "Fenwal", "Gortz", "Jumpa", "Kwist", "Lunvar"]
    countries = [(name.upper(), name, name[:2], f"Port {name}") for name in names]
    rest = [
        make_rest_country(c, name_common=n, alpha_2=s, capital=p)
        for c, n, s, p in countries
    ]
    bank = [
        bank_country(c, name=n, iso2=s, capital_city=p) for c, n, s, p in countries[1:]
    ]
    recoded = bank_country("XXX", name="BOLLDA, Rep.", capital_city=" port bolda")
    edge_cases = [
        bank_country(None),
        bank_country("BARE", name=None),
        bank_country("NIL", name="Dusk"),
    ]
    sources = make_sources(
        spark,
        rest_countries=[*rest, *rest, make_rest_country("VOID", name_common=None)],
        world_bank_countries=[*bank, recoded, recoded, *edge_cases],
        country_code_crosswalk=[("NIL", "", "no equivalent")],
    )
    findings_df = review_matches(
        STG_WORLD_BANK_COUNTRIES.read(sources),
        STG_REST_COUNTRIES.read(sources),
        sources.read("country_code_crosswalk"),
        sources.read("world_bank_indicators").limit(0),
    )
    assert [row[:4] for row in collect_sorted_rows(findings_df)] == [
        ("BARE", None, "no_candidate", None),
        ("XXX", "BOLDA", "candidate", 1),
    ]


def test_review_matches_recovers_masked_matches_and_flags_swapped_codes(
    spark, medium_dir
):
    data = CountryData(spark, medium_dir)
    codes_sql = f"""WITH {COUNTRY_MODELS}
        SELECT country_key FROM countries GROUP BY ALL
        HAVING count(*) = 1 AND bool_and(match_status = 'ambas' AND NOT has_crosswalk_rule)
        ORDER BY 1"""
    matched = [code for (code,) in connect(medium_dir).sql(codes_sql).fetchall()]
    masked, swapped = matched[:30], matched[30:40]
    code_mapping = {code: code.lower() for code in masked} | dict(
        zip(swapped, reversed(swapped))
    )
    population_df = data.indicators.where(
        col("indicator_id") == data.catalog.ids_by_column["population"]
    )
    rest_df = data.rest.replace(code_mapping, subset=["alpha_3"])
    rows = review_matches(data.bank, rest_df, data.crosswalk, population_df).collect()

    top_matches = {
        row.world_bank_iso3: row.rest_countries_alpha_3
        for row in rows
        if row["rank"] == 1
    }
    assert (
        sum(
            top_matches.get(code) == new_code for code, new_code in code_mapping.items()
        )
        >= 38
    )
    flagged = {row.world_bank_iso3 for row in rows if row.finding == "doubtful_match"}
    assert flagged >= set(swapped)
    assert len(flagged & set(matched[40:])) <= 0.05 * len(matched[40:])


def test_matching_uses_full_names_and_matches_close_values_across_grid_boundaries(
    spark,
):
    def make_pair(code, name, **coords):
        return make_rest_country(code, name_common=name, **coords), bank_country(
            code, name=name, **coords
        )

    words = ["".join(letters) for letters in itertools.product("bfgk", "lmn", "stv")]
    known_pairs = [
        make_pair(
            word,
            f"{word} {['Republic', 'Islands'][n % 2]}",
            latitude=2.0 * n,
            longitude=5.0 * n,
        )
        for n, word in enumerate(words, 1)
    ]
    populations = {word: 2**n for n, word in enumerate(words, 5)}
    rest = [row | {"population": populations[row["alpha_3"]]} for row, _ in known_pairs]
    rest += [
        make_pair(name, name)[0]
        for name in ("A Czech Republic", "Chad", "Faroe Islands")
    ]
    rest.append(
        make_rest_country(
            "EDGE", latitude=-0.001, longitude=-0.001, population=2**20 - 1
        )
    )
    bank = [row for _, row in known_pairs] + [
        bank_country("X1", name="Republic of Chad")
    ]
    bank += [
        bank_country("X2", name="Cook Islands"),
        make_pair("X3", None, latitude=0.0, longitude=0.0)[1],
    ]
    indicators = [
        make_indicator(code, "POP", 2020, population)
        for code, population in {**populations, "X3": 2**20}.items()
    ]
    sources = make_sources(
        spark,
        rest_countries=rest,
        world_bank_countries=bank,
        world_bank_indicators=indicators,
    )
    findings_df = queries.country_match_model(spark, sources)
    assert collect_sorted_rows(
        findings_df, "world_bank_iso3", "rest_countries_alpha_3", "rank", "agrees_on"
    ) == [
        ("X1", "Chad", 1, "spelling"),
        ("X2", None, None, ""),
        ("X3", "EDGE", 1, "area,size"),
    ]


def test_ranked_candidates_match_cross_join_scoring_on_skewed_data(spark, monkeypatch):
    rng, captured = random.Random(5), []
    words = [
        "".join(letters)
        for letters in itertools.product("bfgk", "lmnr", "stvz", "cdpq")
    ]

    def generate_country(index):
        fields = {
            "name": rng.choice(words),
            "capital": rng.choice(words),
            "code": f"S{index}",
        }
        fields |= {
            "latitude": rng.uniform(-60, 60),
            "longitude": rng.uniform(-180, 180),
        }
        fields["people"] = rng.choice([0, *[int(2 ** rng.uniform(10, 28))] * 20])
        if index % 3 == 0:
            fields |= {
                "name": f"{fields['name']} Islands",
                "capital": "Port",
                "code": "ZZ",
            }
            fields |= {"latitude": 20 + rng.randrange(5) / 100, "longitude": 20.0}
            return fields | {"people": 1_500_000 + rng.randrange(4)}
        return {
            name: None if rng.random() < 0.1 else value
            for name, value in fields.items()
        }

    rest, bank, indicators = [], [], []
    for index in range(600):
        name, capital, code, latitude, longitude, population = generate_country(
            index
        ).values()
        key = f"C{index:03}"
        coords = {"latitude": latitude, "longitude": longitude}
        rest_fields = {
            "name_common": name,
            "capital": capital,
            "alpha_2": code,
            "population": population,
        }
        rest.append(make_rest_country(key, **rest_fields, **coords))
        population = population and population * rng.choice([1, 1, 1, 1.05, 1.3, 3])
        if index % 7 == 0:
            name, capital, code = "Islands", "Elsewhere", "YY"
        if index >= 450:
            key, name = f"X{index}", rng.choice([name, "Islands", "Unheard", None])
            capital = rng.choice([capital, None])
            code = rng.choice([code, None])
        bank.append(
            bank_country(key, name=name, capital_city=capital, iso2=code, **coords)
        )
        indicators.append(make_indicator(key, "POP", 2020, population))

    def fit_evidence_spy(left, right, *args):
        captured.extend([left, right, fit_evidence(left, right, *args)])
        return captured[-1]

    monkeypatch.setattr(matching, "fit_evidence", fit_evidence_spy)
    sources = make_sources(
        spark,
        rest_countries=rest,
        world_bank_countries=bank,
        world_bank_indicators=indicators,
    )
    findings = queries.country_match_model(spark, sources).collect()
    left_df, right_df, model = captured
    reviewed_df = left_df.where(
        col("id").isin([row.world_bank_iso3 for row in findings])
    )
    rank_window = Window.partitionBy("left.id").orderBy(*model.ranking(), "right.id")
    ranked_df = (
        model.score(
            pack_pair_side(reviewed_df, "left").crossJoin(
                pack_pair_side(right_df, "right")
            )
        )
        .where(col("log_odds") > model.prior)
        .withColumn("rank", row_number().over(rank_window))
    )
    expected = collect_sorted_rows(
        ranked_df.where(col("rank") <= 3), "left.id", "right.id", "rank"
    )
    actual = [(*row[:2], row["rank"]) for row in findings if row.finding == "candidate"]
    missing = set(expected) - set(actual)
    assert not missing, f"{len(missing)} of {len(expected)} ranked partners are missing"
    assert len(actual) == len(expected) > 200


def test_fault_model_detects_injected_faults_and_ignores_shared_heat_wave(spark):
    rng, days = np.random.default_rng(9), range(1, 31)

    def generate_reading(city, day, hour):
        phase = hour + 12 * (city == "inverted" and day == 25)
        heat_wave = 8 * (10 <= day <= 14)
        temp_c = (
            20 + 5 * math.sin(phase * math.pi / 12) + heat_wave + rng.normal(0, 0.6)
        )
        humidity = round(60 - 15 * math.sin(hour * math.pi / 12) + rng.normal(0, 3))
        stuck = {
            "stuck briefly": day == 5 and 3 <= hour <= 14,
            "stuck always": True,
            "stuck mostly": day <= 20,
            "stuck off the hour": day in (3, 4),
        }
        offsets = {"drifting": -6, "drifting far": 30, "drifting sparsely": 6}
        temp_c += {"drifting mostly": 15 * (day >= 9), "sound summit": -12}.get(city, 0)
        temp_c = (
            17.0
            if stuck.get(city)
            else temp_c + offsets.get(city, 0) * (20 <= day <= 23)
        )
        return make_reading(
            city,
            make_timestamp(day, hour + 0.5 * (city == "stuck off the hour")),
            temperature_2m=round(temp_c, 1),
            relative_humidity_2m=(
                71.0 if city == "damp" and day in (16, 17) else humidity
            ),
            latitude=-12.0 if city == "moved" and day in (7, 8) else -10.0,
        )

    expected = [
        (
            "damp",
            "relative_humidity_pct",
            "stuck",
            make_timestamp(16),
            make_timestamp(17, 23),
            48,
        ),
        (
            "drifting",
            "temperature_c",
            "drifting",
            make_timestamp(20),
            make_timestamp(23, 23),
            96,
        ),
        (
            "drifting far",
            "temperature_c",
            "drifting",
            make_timestamp(20),
            make_timestamp(23, 23),
            96,
        ),
        (
            "drifting mostly",
            "temperature_c",
            "drifting",
            make_timestamp(9),
            make_timestamp(30, 23),
            528,
        ),
        (
            "drifting sparsely",
            "temperature_c",
            "drifting",
            make_timestamp(20),
            make_timestamp(23, 21),
            32,
        ),
        (
            "inverted",
            "temperature_c",
            "misplaced",
            make_timestamp(25),
            make_timestamp(25, 23),
            24,
        ),
        ("moved", None, "misplaced", make_timestamp(7), make_timestamp(8, 23), 48),
        (
            "stuck always",
            "temperature_c",
            "stuck",
            make_timestamp(1),
            make_timestamp(30, 23),
            720,
        ),
        (
            "stuck briefly",
            "temperature_c",
            "stuck",
            make_timestamp(5, 3),
            make_timestamp(5, 14),
            12,
        ),
        (
            "stuck mostly",
            "temperature_c",
            "stuck",
            make_timestamp(1),
            make_timestamp(20, 23),
            480,
        ),
        (
            "stuck off the hour",
            "temperature_c",
            "stuck",
            make_timestamp(3, 0.5),
            make_timestamp(4, 23.5),
            48,
        ),
    ]
    cities = [row[0] for row in expected] + [
        f"sound {n}" for n in (*range(6), "summit")
    ]
    rows = [
        generate_reading(city, day, hour)
        for city in cities
        for day in days
        for hour in range(0, 24, 3 if city == "drifting sparsely" else 1)
    ]
    rows += [generate_reading("sound 0", 2, minute / 60) for minute in range(1, 1440)]
    dirty_rows = [
        make_reading(None, make_timestamp(1)),
        make_reading("lone", make_timestamp(1), latitude=None),
        make_reading("sound 5", None),
    ]
    locations = [location(city, day) for city in cities * 2 for day in days]
    sources = make_sources(
        spark, weather_hourly=dirty_rows + rows, weather_locations=locations
    )
    assert (
        collect_sorted_rows(
            queries.weather_feed_fault_model(spark, sources).drop("magnitude")
        )
        == expected
    )


def test_fault_model_flags_readings_copied_from_distant_city_but_not_their_source(
    spark,
):
    rng = np.random.default_rng(3)
    hours = list(itertools.product(range(1, 13), range(24)))
    latitudes = {"source": -10.0, "far": -20.0, "farther": -30.0, "once": 0.0}
    latitudes |= {"town": -5.0, "suburb": -5.01}

    def generate_measurements(city):
        return {
            "temperature_2m": round(30 + latitudes[city] / 5 + rng.normal(0, 0.6), 1),
            "relative_humidity_2m": round(rng.normal(60, 3), 1),
            "wind_speed_10m": round(rng.normal(10, 1), 1),
        }

    measurements = {
        (city, *hour): generate_measurements(city)
        for city in latitudes
        for hour in hours
    }

    def get_source_city(city, day, hour):
        is_copied = {
            "far": day <= 8,
            "farther": day == 11,
            "once": (day, hour) == (10, 0),
        }
        return "town" if city == "suburb" else "source" if is_copied.get(city) else city

    rows = [
        make_reading(
            city,
            make_timestamp(*hour),
            latitude=latitudes[city],
            **measurements[get_source_city(city, *hour), *hour],
        )
        for city, *hour in measurements
    ]
    sources = make_sources(spark, weather_hourly=rows, weather_locations=[])
    faults_df = queries.weather_feed_fault_model(spark, sources).withColumn(
        "magnitude", F.round("magnitude", -2)
    )
    assert collect_sorted_rows(faults_df) == [
        ("far", None, "misplaced", make_timestamp(1), make_timestamp(8, 23), 192, 1100),
        (
            "farther",
            None,
            "misplaced",
            make_timestamp(11),
            make_timestamp(11, 23),
            24,
            2200,
        ),
    ]
