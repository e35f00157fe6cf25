"""Spatial clustering of city names to detect misspellings and districts monitored twice."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierforge.functions.geo import is_valid_coordinate
from tierforge.operators.graph import connected_components
from tierforge.operators.joins import flag_orphans
from tierforge.operators.spatial import build_proximity_edges
from tierforge.session import materialize


def group_cities_by_site(
    raw_df: DataFrame, locations_df: DataFrame, radius_km: float = 1.0
) -> DataFrame:
    """Assign a site to each city that has valid coordinates in either raw table.

    Sites are connected components: two cities share a site if any of their coordinates are within
    ``radius_km`` of each other, or if they are linked transitively through other cities.
    """
    columns = ["city", "latitude", "longitude"]
    is_valid = col("city").isNotNull() & is_valid_coordinate(
        col("latitude"), col("longitude")
    )
    coordinates_df = raw_df.select(columns).union(locations_df.select(columns))
    points_df = materialize(coordinates_df.where(is_valid).distinct(), "city-points")
    edges_df = build_proximity_edges(points_df, "city", radius_km)
    sites_df = connected_components(
        points_df.select("city").distinct(), edges_df, "site_key", "site_size"
    )
    return flag_orphans(sites_df, locations_df, "city", "unlisted").select(
        *sites_df.columns, (~col("unlisted")).alias("is_listed")
    )
