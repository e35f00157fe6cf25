"""Test operators that avoid all-pairs comparison against brute-force reference implementations."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.datasets import create_df, collect_sorted_rows
from tierforge.operators.evidence import Comparison, fit_evidence
from tierforge.operators.graph import connected_components
from tierforge.operators.linkage import (
    LinkageModel,
    pack_pair_side,
    find_best_matches,
    fit_linkage,
)
from tierforge.operators.similarity import candidate_pairs, find_similar_texts
from tierforge.operators.spatial import build_proximity_edges


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )


def test_connected_components_of_chain_star_cycles_and_isolated_nodes(spark):
    rng = random.Random(5)
    chain = [(n, n + 1) for n in range(300)]
    star = [(400, n) for n in range(401, 600)]
    random_edges = [
        (rng.randrange(700, 900), rng.randrange(700, 900)) for _ in range(150)
    ]
    edges = [*chain, *star, *random_edges, *random_edges, (950, 950)]
    nodes_df = create_df(spark, "node int", [(n,) for n in range(1000)])
    components_df = connected_components(
        nodes_df, create_df(spark, "a int, b int", edges), "key", "size"
    )
    assert collect_sorted_rows(components_df) == brute_force_components(
        range(1000), edges
    )


def test_connected_components_without_edges(spark):
    nodes_df = create_df(spark, "node string", [("a",), ("",)])
    components_df = connected_components(
        nodes_df, create_df(spark, "a string, b string", []), "key", "size"
    )
    assert collect_sorted_rows(components_df) == [("", "", 1), ("a", "a", 1)]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize("max_distance", [1, 2])
def test_find_similar_texts_matches_brute_force_across_lengths(spark, max_distance):
    rng, alphabet = random.Random(6), "abé😀\n"

    def add_typos(word: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + rng.choice(["", *alphabet])
                + word[pos + rng.randint(0, 1) :]
            )
        return word

    lengths = [0, 1, 2, 3, 5, 8, 13, 39, 40, 41, 42, 43, 63, 64, 65, 66, 129, 200]
    words = ["".join(rng.choices(alphabet, k=length)) for length in lengths] + [
        "a" * 70
    ]
    left, right = ({add_typos(word) for word in words * 4} for _ in range(2))
    candidates = [
        (a, b) for a in left for b in right if abs(len(a) - len(b)) <= max_distance
    ]
    expected = [
        (a, b, dist)
        for a, b in candidates
        if (dist := edit_distance(a, b)) <= max_distance
    ]
    actual_df = find_similar_texts(
        create_df(spark, "a string", [(word,) for word in [*left, *left, None]]),
        create_df(spark, "b string", [(word,) for word in right]),
        max_distance,
    )
    assert collect_sorted_rows(actual_df) == sorted(expected)


def test_long_common_prefix_does_not_inflate_candidate_count(spark):
    rng = random.Random(7)
    sides = [
        {"".join(rng.choices("abcdefgh", k=8)) for _ in range(300)} for _ in range(2)
    ]

    def count_candidates(prefix: str) -> int:
        left_df, right_df = (
            create_df(spark, "s string", [(prefix + s,) for s in side])
            for side in sides
        )
        return (
            candidate_pairs(left_df.toDF("a"), right_df.toDF("b"), 2).distinct().count()
        )

    baseline_count = count_candidates("")
    prefixed_count = count_candidates("the democratic and federal republic of upper ")
    assert prefixed_count <= 2 * baseline_count < 300 * 300 / 10


def haversine_km(a, b) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point) for point in (a, b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


def test_proximity_edges_produce_same_components_as_brute_force(spark):
    rng, deg_per_km = random.Random(7), 1 / 111.195

    def sample_points(count, latitude, longitude, spread):
        return [
            (latitude + rng.uniform(0, spread), longitude + rng.uniform(0, spread))
            for _ in range(count)
        ]

    def make_parallel_lines(start_lon, gap_km):
        """Return two dense diagonal lines whose bounding boxes are closer than their points."""
        offset = gap_km * deg_per_km / math.sqrt(2)
        line = [
            (i * 0.004 * deg_per_km, start_lon + i * 0.004 * deg_per_km)
            for i in range(60)
        ]
        return line + [(lat + offset, lon - offset) for lat, lon in line]

    coords = [
        *sample_points(150, -20, -50, 13 * deg_per_km),
        *(
            (lat, (lon + 180) % 360 - 180)
            for lat, lon in sample_points(30, 10, 179.97, 6 * deg_per_km)
        ),
        *(
            (90 - rng.uniform(0, 3 * deg_per_km), rng.uniform(-180, 180))
            for _ in range(25)
        ),
        *make_parallel_lines(30, gap_km=1.002),
        *make_parallel_lines(40, gap_km=0.9995),
    ]
    points = [
        (f"city {index % (len(coords) - 5):03}", *coord)
        for index, coord in enumerate(coords)
    ]
    df = create_df(spark, "city string, latitude double, longitude double", points)
    edges = collect_sorted_rows(build_proximity_edges(df, "city", radius_km=1.0))

    cities = {city for city, *_ in points}
    pairs_in_radius = [
        (a[0], b[0])
        for a, b in itertools.combinations(points, 2)
        if haversine_km(a[1:], b[1:]) <= 1
    ]
    assert brute_force_components(cities, edges) == brute_force_components(
        cities, pairs_in_radius
    )
    assert len(edges) < 2 * len(points) < len(pairs_in_radius)


def test_find_best_matches_returns_exact_top_k_on_skewed_data(spark):
    rng = random.Random(8)
    model = LinkageModel(
        -3.0, {"a": 0.5, "b": 2.0, "c": 4.25}, {"a": -1.0, "b": -0.5, "c": -0.25}
    )

    def make_records(count):
        values = (["hot"] * 8 + ["x", None], ["p", "q", "r", None], [*"stuvwxyz", None])
        return [(f"{n:03}", *map(rng.choice, values)) for n in range(count)]

    def score(left_row, right_row):
        return sum(
            (model.agreeing if left_value == right_value else model.differing)[field]
            for field, left_value, right_value in zip(
                "abc", left_row[1:], right_row[1:]
            )
            if left_value is not None
        )

    left = [*make_records(40), ("999", None, None, None)]
    right = make_records(120)
    expected = []
    for left_row in left:
        candidates = [
            r for r in right if any(x == y and x for x, y in zip(left_row[1:], r[1:]))
        ]
        top_k = sorted(
            (-score(left_row, right_row), right_row[0]) for right_row in candidates
        )[:3]
        expected += [
            (left_row[0], rank, right_id) for rank, (_, right_id) in enumerate(top_k, 1)
        ]
    schema = "id string, a string, b string, c string"
    matches_df = find_best_matches(
        create_df(spark, schema, left), create_df(spark, schema, right), model, top=3
    )
    assert collect_sorted_rows(matches_df, "left.id", "rank", "right.id") == expected


def fit_weights(spark, rows, **options):
    records_df = create_df(spark, "id string, code string, size double", rows)
    matches_df = pack_pair_side(records_df, "left").withColumn("right", col("left"))
    same_code = (col("left.code") == col("right.code")).cast("double")
    comparisons = {
        "code": Comparison(same_code, (1.0,), col("code")),
        "size": Comparison(-F.abs(col("left.size") - col("right.size")), (-3.0,)),
    }
    return fit_evidence(
        records_df, records_df, matches_df, comparisons, **options
    ).weights


def brute_force_weights(values, is_match):
    agreements = [is_match(a, b) for a, b in itertools.product(values, repeat=2)]
    count = len(values)
    rate = sum(agreements) / len(agreements)
    likelihood_ratios = [
        0.5 / (count * (1 - rate) + 0.5),
        (count + 0.5) / (count * rate + 0.5),
    ]
    return pytest.approx(list(map(math.log, likelihood_ratios)))


def test_chance_agreement_rate_is_computed_over_all_pairs(spark):
    codes = [str(n % 280) for n in range(300)]
    rows = [(str(n), code, None) for n, code in enumerate([*codes, None, None])]
    assert fit_weights(spark, rows)["code"] == brute_force_weights(codes, str.__eq__)


def test_similarity_level_weights_are_exact_when_sample_covers_all_pairs(spark):
    sizes = [float(n) for n in range(100)]
    weights = fit_weights(
        spark, [(str(size), None, size) for size in sizes], strangers=100
    )
    assert weights["size"] == brute_force_weights(sizes, lambda a, b: abs(a - b) <= 3)


def test_high_cardinality_field_has_higher_agreement_weight(spark):
    records_df = create_df(
        spark,
        "id string, rare string, common string, constant string, absent string",
        [(str(n), str(n), str(n % 4), "same", None) for n in range(100)],
    )
    matches_df = pack_pair_side(records_df, "left").withColumn("right", col("left"))
    model = fit_linkage(records_df, records_df, matches_df, records_df.columns[1:])
    assert model.prior == pytest.approx(-math.log(100))
    assert model.agreeing["rare"] > 8
    assert model.agreeing["common"] == pytest.approx(math.log(4), abs=0.05)
    assert all(
        model.agreeing[field] > model.differing[field] for field in model.agreeing
    )
