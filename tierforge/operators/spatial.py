"""Build a proximity graph using a spatial grid instead of comparing all pairs of points.

Space is divided into cubes small enough that all points in a cube are within the radius of each
other, so only connections between neighbouring cubes need checking. Bounding boxes prune most
pairs and one sample point per cube confirms most of the rest; only unresolved cubes are subdivided
and checked again. A dense area therefore needs one edge per member, and the result is exact.
"""

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    when,
)

from tierforge.functions.geo import (
    AXES,
    chord_km,
    arc_to_chord_km,
    to_cartesian,
    to_grid_cell,
)
from tierforge.operators.graph import build_star_edges
from tierforge.operators.joins import join_dimension, find_missing_keys
from tierforge.operators.summaries import summarize
from tierforge.session import materialize

# A cube's diagonal is just under the radius, so points within it are at most two cubes apart.
_SEARCH_RADIUS_CUBES = 2
_SPLIT_FACTOR = 4
# Cubes with at most this many points are split directly into individual points.
_SMALL_CUBE_POINTS = 16
# Positions that agree to a micrometre are treated as the same point.
_POINT_TOLERANCE_KM = 1e-9


def build_proximity_edges(
    points: DataFrame, owner_column: str, radius_km: float
) -> DataFrame:
    """Return edges whose connected components group owners with points within ``radius_km``.

    ``points`` must have non-null ``owner_column``, ``latitude`` and ``longitude`` columns.
    """
    if radius_km <= 0:
        raise ValueError(f"The radius must be positive, got {radius_km}")
    max_chord_km = arc_to_chord_km(radius_km)
    position = to_cartesian(col("latitude"), col("longitude"))
    cube_points = points.select(
        col(owner_column).alias("owner"), position.alias("position")
    ).withColumn("cube", _cube(lit(0.999 * max_chord_km / math.sqrt(3))))
    edges = [build_star_edges(cube_points, "owner", "cube")]
    pairs = _neighbouring_cubes(cube_points)
    while True:
        pairs = materialize(
            pairs.where(
                _bbox_distance_km(col("a"), col("b")) <= max_chord_km
            ).withColumn(
                "touch", chord_km(col("a.sample"), col("b.sample")) <= max_chord_km
            ),
            "cube-pairs",
        )
        edges.append(pairs.where("touch").select("a_owner", "b_owner"))
        can_subdivide = greatest("a.cube.side", "b.cube.side") > _POINT_TOLERANCE_KM
        unresolved = find_missing_keys(
            pairs.where(can_subdivide), edges[-1], ["a_owner", "b_owner"]
        )
        if unresolved.isEmpty():
            return reduce(lambda acc, df: acc.union(df), edges)
        cube_points, pairs = _subdivide_cubes(cube_points, unresolved)


def _cube(side_km: Column) -> Column:
    return to_grid_cell(col("position"), side_km).withField("side", side_km)


def _cube_summary() -> Column:
    """Aggregate a cube's points into a count, a bounding box and one sample point."""
    position = col("position")
    return struct(
        "cube",
        count("*").alias("points"),
        struct(*(F.min(position[axis]).alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(position[axis]).alias(axis) for axis in AXES)).alias("high"),
        F.min(position).alias("sample"),
    )


def _bbox_distance_km(a: Column, b: Column) -> Column:
    """Return the minimum distance between the bounding boxes of two cube summaries."""
    gaps = [
        greatest(
            a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis], lit(0.0)
        )
        for axis in AXES
    ]
    return sqrt(sum(gap * gap for gap in gaps))


def _neighbouring_cubes(cube_points: DataFrame) -> DataFrame:
    """Return candidate cube pairs as summaries ``a`` and ``b``, each with its minimum owner.

    Cubes are joined on blocks of 4 x 4 x 4. A cube's search range overlaps exactly two blocks per
    axis, so it probes eight blocks, each with at most 64 cubes.
    """
    cubes = summarize(
        cube_points, ["cube"], {"outline": _cube_summary(), "owner": F.min("owner")}
    )

    def block_key(*offsets: int) -> Column:
        indices = (col("cube")[axis] + offset for axis, offset in zip(AXES, offsets))
        blocks = (floor(index / (2 * _SEARCH_RADIUS_CUBES)) for index in indices)
        return struct(*(index.alias(axis) for axis, index in zip(AXES, blocks)))

    corners = itertools.product(
        (-_SEARCH_RADIUS_CUBES, _SEARCH_RADIUS_CUBES), repeat=len(AXES)
    )
    probe_block = explode(array(*itertools.starmap(block_key, corners)))
    probes = cubes.select("outline", "owner", probe_block).toDF("a", "a_owner", "block")
    cubes_by_block = cubes.select("outline", "owner", block_key(0, 0, 0)).toDF(
        "b", "b_owner", "block"
    )
    pairs = join_dimension(probes, cubes_by_block, ["block"]).drop("block")
    return pairs.where(col("a_owner") < col("b_owner"))


def _subdivide_cubes(
    cube_points: DataFrame, unresolved: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Subdivide the cubes in unresolved pairs and return their points and the child cube pairs."""
    parent_cubes = (
        unresolved.select(inline(array("a", "b"))).select("cube", "points").distinct()
    )
    side_km = when(col("points") <= _SMALL_CUBE_POINTS, _POINT_TOLERANCE_KM).otherwise(
        greatest(col("cube.side") / _SPLIT_FACTOR, lit(_POINT_TOLERANCE_KM))
    )
    cube_points = materialize(
        join_dimension(cube_points, parent_cubes, ["cube"])
        .select("position", col("cube").alias("parent"), _cube(side_km).alias("cube"))
        .distinct(),
        "cube-points",
    )
    child_cubes = summarize(
        cube_points, ["parent", "cube"], {"part": _cube_summary()}
    ).drop("cube")
    pairs = unresolved.drop("touch")
    for endpoint in ("a", "b"):
        pairs = join_dimension(
            pairs.withColumn("parent", col(endpoint)["cube"]), child_cubes, ["parent"]
        )
        pairs = pairs.withColumn(endpoint, col("part")).drop("parent", "part")
    return cube_points, pairs
