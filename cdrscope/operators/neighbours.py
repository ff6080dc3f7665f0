"""Places within a distance of each other: counts of marked neighbours, and groups of neighbours.

Places are put into cells of a grid in space, so nothing special happens at
the poles or at the 180th meridian. Two cells that lie wholly within the
distance count as a whole, whatever they hold: in a crowded office district
nearly all neighbours are counted that way. Only where the circle cuts a cell
are places compared one by one, and a crowded cell is split among tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdrscope.functions.geo import EARTH_RADIUS_METRES, haversine_metres
from cdrscope.operators.components import connected_components
from cdrscope.session import cut_lineage

#: Cells along the distance.
FINENESS = 8
AXES = ["x", "y", "z"]


def _cell(lat: Column, lon: Column, edge: float) -> list[Column]:
    phi, lam = F.radians(lat), F.radians(lon)
    place = [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]
    return [F.floor(p * EARTH_RADIUS_METRES / edge).cast("long").alias(a) for p, a in zip(place, AXES)]


def _blocks(cells: DataFrame, reach: int) -> DataFrame:
    """Cells with the block of FINENESS cells they lie in, and the blocks up to ``reach`` beside it."""
    for a in AXES:
        block = F.floor(F.col(a) / FINENESS)
        cells = cells.withColumn(f"block_{a}", F.explode(F.sequence(block - reach, block + reach)))
    return cells


def _near_cells(own: DataFrame, others: DataFrame, metres: float) -> DataFrame:
    """Pairs of cells that may hold neighbours; ``whole`` where all their places are.

    The axes of ``own`` get the prefix ``own_``; other columns stay.
    """
    edge = metres / FINENESS
    chord = 2 * EARTH_RADIUS_METRES * math.sin(metres / 2 / EARTH_RADIUS_METRES)
    own = _blocks(own, 0).withColumnsRenamed({a: f"own_{a}" for a in AXES})
    pairs = own.join(_blocks(others, 1), [f"block_{a}" for a in AXES])
    apart = [F.abs(F.col(a) - F.col(f"own_{a}")) for a in AXES]
    least = sum((F.greatest(d - 1, F.lit(0)) * edge) ** 2 for d in apart)
    most = sum(((d + 1) * edge) ** 2 for d in apart)
    # A millimetre covers rounding; cells that close to the limit are compared place by place.
    return pairs.where(least <= (chord + 0.001) ** 2).withColumn("whole", most <= (chord - 0.001) ** 2)


def neighbour_counts(places: DataFrame, key: str, marks: list[str], metres: float = 500.0,
                     lat: str = "lat", lon: str = "lon", block_places: int = 1000) -> DataFrame:
    """Per place, how many other places within ``metres`` carry each mark.

    ``places`` has one row per ``key``, its position in degrees, and a 0 or 1
    per mark. Returns key and the counts under the names of the marks, 0 where
    there is no neighbour. Distances are great-circle distances; a place is
    not its own neighbour. Positions must not be NULL.
    """
    edge = metres / FINENESS
    totals = [F.sum(m).cast("long").alias(m) for m in marks]
    marked = F.greatest(*[F.col(m) for m in marks], F.lit(0)) > 0

    # Places at one position are compared once.
    points = cut_lineage(places.groupBy(F.col(lat).alias("lat"), F.col(lon).alias("lon")).agg(*totals)
                         .select("*", *_cell(F.col("lat"), F.col("lon"), edge)))
    targets = points.where(marked).groupBy(*AXES).agg(
        *totals, F.ceil(F.count("*") / block_places).alias("parts"))

    near = cut_lineage(_near_cells(points.select(*AXES).distinct(), targets, metres))

    cells = near.where("whole").groupBy(*[F.col(f"own_{a}").alias(a) for a in AXES]).agg(*totals)
    whole = points.select("lat", "lon", *AXES).join(cells, AXES).select("lat", "lon", *marks)

    cut = near.where("not whole").select(
        *[F.col(f"own_{a}") for a in AXES], *AXES, F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    from_here = points.select("lat", "lon", *[F.col(a).alias(f"own_{a}") for a in AXES]).join(
        cut, [f"own_{a}" for a in AXES]).drop(*[f"own_{a}" for a in AXES])
    to_there = points.where(marked).join(targets.select(*AXES, "parts"), AXES).select(
        *AXES, *marks, F.pmod(F.xxhash64("lat", "lon"), "parts").alias("part"),
        F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"))
    within = haversine_metres(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon")) <= metres
    single = from_here.join(to_there, [*AXES, "part"]).where(within).select("lat", "lon", *marks)

    found = whole.union(single).groupBy("lat", "lon").agg(*[F.sum(m).alias(f"near_{m}") for m in marks])
    rows = places.select(key, F.col(lat).alias("lat"), F.col(lon).alias("lon"), *marks).join(found, ["lat", "lon"], "left")
    # A marked place has counted itself.
    return rows.select(key, *[(F.coalesce(f"near_{m}", F.lit(0)) - F.col(m)).cast("long").alias(m) for m in marks])


def neighbour_groups(places: DataFrame, key: str, metres: float = 500.0, lat: str = "lat", lon: str = "lon",
                     block_places: int = 1000) -> DataFrame:
    """key and site: the smallest key that chains of neighbours reach, itself included.

    ``places`` has one row per ``key`` and its position in degrees, never
    NULL. All places of a cell are neighbours, so cells are linked instead of
    places. Places are compared only between cells that nothing else connects.
    """
    edge = metres / FINENESS
    points = cut_lineage(places.select(key, F.col(lat).alias("lat"), F.col(lon).alias("lon"),
                                       *_cell(F.col(lat), F.col(lon), edge)))
    # A cell goes by its smallest key, and a group then by the smallest of its cells.
    cells = cut_lineage(points.groupBy(*AXES).agg(
        F.min(key).alias("b"), F.ceil(F.count(F.lit(1)) / block_places).alias("parts")))
    near = cut_lineage(_near_cells(cells.select(*AXES, F.col("b").alias("a")), cells, metres).where("a < b"))
    links = near.where("whole").select("a", "b")
    groups = cut_lineage(connected_components(links))
    group = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"group_{name}"))
    between = (near.where("not whole").join(group("a"), "a", "left").join(group("b"), "b", "left")
               .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")))
    cut = between.select("a", "b", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    spots = points.join(cells, AXES).select(F.col("b").alias("cell"), "lat", "lon", "parts").distinct()
    from_here = spots.select(F.col("cell").alias("a"), "lat", "lon").join(cut, "a")
    to_there = spots.select(F.col("cell").alias("b"), F.pmod(F.xxhash64("lat", "lon"), "parts").alias("part"),
                            F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"))
    within = haversine_metres(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon")) <= metres
    more = from_here.join(to_there, ["b", "part"]).where(within).select("a", "b").distinct()
    sites = connected_components(links.union(more))
    named = cells.join(sites, cells["b"] == sites["node"], "left").select(
        *AXES, F.coalesce("component", "b").alias("site"))
    return points.join(named, AXES).select(key, "site")
