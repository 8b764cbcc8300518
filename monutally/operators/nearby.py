"""Places near each other on the globe: nearest neighbours, and groups connected by short distances.

Positions are placed in a grid of cubes over the unit sphere, so that nearness does not depend on the latitude or on
the date line, and Spark joins equal cells instead of comparing all pairs.
"""

from __future__ import annotations

from functools import reduce
from math import asin, inf, sin, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monutally.operators.components import connected_components
from monutally.session import materialize

EARTH_RADIUS_KM = 6371.0
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
#: First search radius for nearest neighbours, and how it grows. It is smaller where targets are crowded: there, a target
#: shares its cell with so many, itself included, on average.
FIRST_RADIUS_KM = 10.0
LEAST_RADIUS_KM = 0.01
TARGETS_IN_CELL = 4
RADIUS_GROWTH = 4
#: Cells meet their neighbours in blocks this many cells wide: a cell reaches about three blocks, but 62 later neighbours.
CELLS_IN_BLOCK = 8
_AXES = ("x", "y", "z")
_CORNERS = [(x, y, z) for x in (-1, 1) for y in (-1, 1) for z in (-1, 1)]


def unpictured_ids(monuments: DataFrame) -> DataFrame:
    """Column ``id``: each distinct catalogue id that has a picture in none of its rows."""
    listed = monuments.where(F.col("id").isNotNull()).groupBy("id").agg(F.count("image").alias("pictures"))
    return listed.where(F.col("pictures") == 0).select("id")


def usable_coordinates(frame: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """``frame`` with ``lat`` and ``lon`` as numbers, both null unless both can be used.

    Text must be a plain decimal number; latitudes lie within -90 to 90 and longitudes within -180 to 180.
    """
    types = dict(frame.dtypes)

    def degrees(name: str, most: int) -> Column:
        value = F.col(name)
        number = F.when(value.rlike(PLAIN_DECIMAL), value.try_cast("double")) if types[name] == "string" else value
        return F.when(F.abs(number) <= most, number.cast("double"))

    both = degrees(lat, 90).isNotNull() & degrees(lon, 180).isNotNull()
    return frame.withColumns({lat: F.when(both, degrees(lat, 90)), lon: F.when(both, degrees(lon, 180))})


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance on a sphere of the Earth's mean radius."""
    across = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    along = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), across + along)))


def _on_sphere(positions: DataFrame) -> DataFrame:
    """Add the point of the unit sphere at ``lat`` and ``lon`` as x, y and z."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return positions.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _chord(km: float) -> float:
    """Straight distance on the unit sphere between points that are ``km`` apart on the Earth."""
    return 2 * sin(min(km / (2 * EARTH_RADIUS_KM), asin(1.0)))


def _cell(side: float, shifts: tuple[int, int, int] = (0, 0, 0)) -> Column:
    axes = zip(_AXES, shifts, strict=True)
    return F.struct(*((F.floor(F.col(axis) / side) + shift).alias(axis) for axis, shift in axes))


def _around(reach: int) -> list[tuple[int, int, int]]:
    steps = range(-reach, reach + 1)
    return [(x, y, z) for x in steps for y in steps for z in steps]


def on_grid(positions: DataFrame, km: float) -> DataFrame:
    """Add ``cell``, the cell of ``lat`` and ``lon`` in a grid, and ``reach``, all cells that may hold places within ``km``.

    Cells are four times as wide as that distance, so that most places reach few cells.
    """
    reach = _chord(km) * (1 + 1e-9)
    ends = [F.struct(*(F.floor((F.col(axis) + s * reach) / (4 * reach)).alias(axis) for axis, s in zip(_AXES, signs, strict=True))) for signs in _CORNERS]
    return _on_sphere(positions).withColumns({"cell": _cell(4 * reach), "reach": F.array_distinct(F.array(*ends))}).drop(*_AXES)


def _first_radius(goals: DataFrame) -> float:
    """A radius at which a target shares its cell with few others, so that the pairs compared grow with the positions."""
    radius = FIRST_RADIUS_KM
    while radius > LEAST_RADIUS_KM:
        cells = goals.groupBy(_cell(_chord(radius)).alias("cell")).agg(F.count("*").cast("double").alias("n"))
        shared = cells.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0]
        if shared is None or shared <= TARGETS_IN_CELL:
            break
        radius /= RADIUS_GROWTH
    return radius


def nearest(positions: DataFrame, targets: DataFrame, target_id: str) -> DataFrame:
    """Columns ``lat``, ``lon``, ``nearest`` and ``distance_km`` for each distinct position, at any distance.

    Both sides have numeric ``lat`` and ``lon``; rows without them are left out. Of equally near targets, the one with
    the smallest ``target_id`` counts. The radius of the search grows until it covers the distance to what was found,
    so every round only looks for positions that are far from all targets so far.
    """
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    left = materialize(_on_sphere(positions.where(located).select("lat", "lon").distinct()), "positions")
    distinct = targets.where(located).groupBy("lat", "lon").agg(F.min(target_id).alias("target"))
    goals = materialize(_on_sphere(distinct), "targets").withColumnsRenamed({"lat": "to_lat", "lon": "to_lon"})
    found, radius = [], _first_radius(goals)
    while not left.isEmpty():
        side = _chord(radius)
        whole_globe = side >= 2
        cells = F.explode(F.array(*(_cell(side, shifts) for shifts in _around(1))))
        apart = distance_km(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"))
        met = (
            left.select("lat", "lon", cells.alias("cell"))
            .join(goals.select("to_lat", "to_lon", "target", _cell(side).alias("cell")), "cell")
            .groupBy("lat", "lon")
            .agg(F.min(F.struct(apart.alias("distance_km"), "target")).alias("best"))
        )
        # All targets within the side of a cell were among those compared.
        sure = met.where(F.col("best.distance_km") <= (inf if whole_globe else radius * (1 - 1e-9)))
        found.append(materialize(sure, "nearest"))
        if whole_globe:
            break
        left = materialize(left.join(found[-1], ["lat", "lon"], "left_anti"), "positions")
        radius *= RADIUS_GROWTH
    if not found:
        return left.select("lat", "lon", F.lit(None).cast(targets.schema[target_id].dataType).alias("nearest"), F.lit(0.0).alias("distance_km"))
    return reduce(DataFrame.union, found).select("lat", "lon", F.col("best.target").alias("nearest"), "best.distance_km")


def groups_within(positions: DataFrame, km: float) -> DataFrame:
    """Columns ``id``, ``group_id`` and ``members``: ids connected by steps of at most ``km``, and how many there are.

    ``positions`` has the columns id, lat and lon. An id may have several positions and stands at each. ``group_id`` is
    the smallest id of the group.

    All positions in a cell are near each other, as its diagonal is ``km``. So only whether two cells hold a near pair
    matters, never which: see ``_near_cells``. The work grows with the cells in use, however crowded they are.
    """
    side = _chord(km) / sqrt(3) * (1 - 1e-9)
    points = materialize(
        _on_sphere(positions.where("id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL").select("id", "lat", "lon").distinct())
        .withColumn("cell", _cell(side)),
        "group-positions",
    )
    homes = points.groupBy("id").agg(F.min("cell").alias("home"))
    same_id = points.select("id", "cell").distinct().join(homes, "id").where(F.col("cell") != F.col("home"))
    links = _near_cells(points.select("lat", "lon", *_AXES).distinct(), km, side).union(same_id.select("home", "cell"))
    groups = connected_components(links.toDF("a", "b"))
    placed = materialize(
        homes.join(groups, F.col("home") == F.col("node"), "left").select("id", F.coalesce("component", "home").alias("group")),
        "grouped-ids",
    )
    named = placed.groupBy("group").agg(F.min("id").alias("group_id"), F.count("*").alias("members"))
    return placed.join(named, "group").select("id", "group_id", "members")


def _boxes(positions: DataFrame, side: float) -> DataFrame:
    """Each cell in use with the cell of twice its side around it, the box its positions fill, and one of them."""
    bounds = [f(axis).alias(f"{name}_{axis}") for axis in _AXES for name, f in (("low", F.min), ("high", F.max))]
    boxes = positions.groupBy(_cell(side).alias("cell")).agg(F.min(F.struct("lat", "lon")).alias("one"), *bounds)
    around = F.struct(*(F.floor(F.col(f"cell.{axis}") / 2).alias(axis) for axis in _AXES))
    return boxes.select("cell", around.alias("around"), F.struct("one", *(c for c in boxes.columns if "_" in c)).alias("box"))


def _block(cell: str, shifts: tuple[int, int, int] = (0, 0, 0)) -> Column:
    """The block of ``CELLS_IN_BLOCK`` cells a side that holds a cell, or the one so many cells away."""
    axes = zip(_AXES, shifts, strict=True)
    return F.struct(*(F.floor((F.col(f"{cell}.{axis}") + shift) / CELLS_IN_BLOCK).alias(axis) for axis, shift in axes))


def _later_blocks() -> Column:
    """The blocks of all neighbours after ``cell``, up to two cells away: none lies before it on the first axis."""
    return F.array_distinct(F.array(*(_block("cell", (x, y, z)) for x in (0, 2) for y in (-2, 2) for z in (-2, 2))))


def _near(km: float) -> Column:
    """Whether boxes ``a`` and ``b`` hold positions within ``km``; null if it takes a closer look."""
    apart = distance_km(F.col("a.one.lat"), F.col("a.one.lon"), F.col("b.one.lat"), F.col("b.one.lon"))
    gaps, size = F.lit(0.0), F.lit(0.0)
    for axis in _AXES:
        low_a, high_a, low_b, high_b = (F.col(f"{side}.{end}_{axis}") for side in "ab" for end in ("low", "high"))
        gaps += F.pow(F.greatest(low_b - high_a, low_a - high_b, F.lit(0.0)), 2)
        size += high_a - low_a + high_b - low_b
    return F.when(apart <= km, True).when((F.sqrt(gaps) > _chord(km) * (1 + 1e-9)) | (size == 0), False)


def _near_cells(positions: DataFrame, km: float, side: float) -> DataFrame:
    """Columns ``a`` and ``b``: pairs of different cells that hold two positions at most ``km`` apart.

    One position of each cell often settles it, and so does the gap between the boxes that their positions fill. The
    other pairs are cut into cells of half the side, until a near pair turns up or none is left that could be one.
    """
    boxes = materialize(_boxes(positions, side), "cells")
    others = boxes.select(F.col("cell").alias("other"), F.col("box").alias("b"), _block("cell").alias("block"))
    beside = reduce(Column.__and__, (F.abs(F.col(f"cell.{axis}") - F.col(f"other.{axis}")) <= 2 for axis in _AXES))
    pairs = (
        boxes.select("cell", F.col("box").alias("a"), F.explode(_later_blocks()).alias("block"))
        .join(others, "block")
        .where(beside & (F.col("cell") < F.col("other")))
        .select(F.struct("cell", "other").alias("pair"), F.col("cell").alias("in_a"), F.col("other").alias("in_b"), _near(km).alias("near"))
    )
    found = []
    while True:
        judged = materialize(pairs.where("near IS NULL OR near"), "cell-pairs")
        found.append(judged.where("near").select("pair.cell", "pair.other").distinct())
        open_pairs = judged.where("near IS NULL").join(judged.where("near").select("pair").distinct(), "pair", "left_anti")
        if open_pairs.isEmpty():
            return reduce(DataFrame.union, found)
        side /= 2
        # Halving a cell's side is exact, so the smaller cells lie wholly within the larger ones.
        smaller = _boxes(positions, side)
        left = smaller.select(F.col("around").alias("in_a"), F.col("cell").alias("part_a"), F.col("box").alias("a"))
        right = smaller.select(F.col("around").alias("in_b"), F.col("cell").alias("part_b"), F.col("box").alias("b"))
        pairs = (
            open_pairs.select("pair", "in_a", "in_b")
            .join(left, "in_a")
            .join(right, "in_b")
            .select("pair", F.col("part_a").alias("in_a"), F.col("part_b").alias("in_b"), _near(km).alias("near"))
        )
