"""Geospatial nearest-neighbour search."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, floor, sequence

from ridelake.functions.geo import to_cartesian_metres, distance_km
from ridelake.operators.joins import lookup
from ridelake.operators.keys import first_per_key

_AXES = ("_x", "_y", "_z")


def join_nearest_site(
    points_df: DataFrame,
    sites_df: DataFrame,
    radius_m: int,
    *,
    row_id: str,
    tie_break: Sequence[str],
) -> DataFrame:
    """Return the nearest site's columns and ``distance_m``, in whole metres, for each ``row_id``.

    Both DataFrames need a non-null ``point``. If no site is within the radius, the columns are null.

    Uses a 3D grid index with cells as wide as the search sphere. Each site is replicated to the up
    to eight cells its sphere overlaps, so a point only joins to the sites in its own cell. Sites are
    deduplicated by location, so the cost per point scales with site density, not total site count.
    """
    padded_radius = radius_m + 1
    site_cols = [name for name in sites_df.columns if name != "point"]
    index_df = first_per_key(sites_df, ["point"], tie_break).withColumnRenamed(
        "point", "_site"
    )
    for axis, coord in zip(_AXES, to_cartesian_metres("_site")):
        low, high = (
            floor((coord + offset) / (2 * padded_radius))
            for offset in (-padded_radius, padded_radius)
        )
        index_df = index_df.withColumn(axis, explode(sequence(low, high)))
    grid_cell = [
        floor(coord / (2 * padded_radius)) for coord in to_cartesian_metres("point")
    ]
    candidates_df = lookup(
        points_df.withColumns(dict(zip(_AXES, grid_cell))),
        index_df,
        _AXES,
        row_id=row_id,
    )
    distance_m = floor(distance_km("point", "_site") * 1000 + 0.5).cast("int")
    distances_df = candidates_df.select(
        row_id, *site_cols, distance_m.alias("distance_m")
    )
    nearest_df = first_per_key(distances_df, [row_id], ["distance_m", *tie_break])
    return nearest_df.selectExpr(
        row_id,
        *(
            f"IF(distance_m <= {radius_m}, {name}, NULL) AS {name}"
            for name in [*site_cols, "distance_m"]
        ),
    )
