"""Geo and behaviour clustering jobs over delivered call records.

* Geo: each kept row is a point (lat, lon); per subscriber, how many
  location clusters there are (k in 3..6 at the elbow of the k-means cost
  curve) and the cost at that k.
* Behaviour: each subscriber-week is a point of 18 weekday counts; per
  subscriber, how many kinds of working week there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdrscope.functions import iso_weekday, parse_coordinate, parse_event_time
from cdrscope.operators import kmeans
from cdrscope.operators.activity import PROFILE_COLUMNS, weekly_profile
from cdrscope.operators.filters import (
    exclude_price_category,
    subscriber_positions,
    valid_coordinates,
)
from cdrscope.operators.movement import timed_positions
from cdrscope.operators.neighbours import neighbour_counts, neighbour_groups
from cdrscope.operators.outliers import mark_outliers, weighted_outliers
from cdrscope.operators.stays import dwell_times
from cdrscope.session import cut_lineage
from cdrscope.sources.tables import KEY

GEO_FEATURES = ["lat", "lon"]


def geo_positions(records: DataFrame, invalid: str = "zero", key: str = KEY) -> DataFrame:
    """Points of the geo job: price band 4 and unknown bands dropped.

    ``invalid='zero'`` places an unreadable coordinate at 0.0 (the row
    stays); ``invalid='drop'`` drops rows with either coordinate unreadable.
    """
    rows = exclude_price_category(records).where(F.col(key).isNotNull())
    if invalid == "drop":
        rows = valid_coordinates(rows)
    elif invalid != "zero":
        raise ValueError(f"unknown handling of invalid coordinates: {invalid}")
    return subscriber_positions(rows, key)


def valid_positions(records: DataFrame, key: str = KEY) -> DataFrame:
    """(key, lat, lon) of rows with a key and both coordinates readable."""
    rows = valid_coordinates(records).where(F.col(key).isNotNull())
    return rows.select(
        key, parse_coordinate("LAT").alias("lat"), parse_coordinate("LON").alias("lon")
    )


def position_weights(positions: DataFrame, key: str = KEY) -> DataFrame:
    """Distinct positions per subscriber with their row counts."""
    return kmeans.weighted_points(positions, key, GEO_FEATURES)


def _as_geo_result(chosen: DataFrame, key: str) -> DataFrame:
    return chosen.select(
        key,
        F.col("k").cast("int").alias("number_geo_clusters"),
        F.col("cost").alias("geo_cluster_error"),
    )


def geo_cost_curve(positions: DataFrame, key: str = KEY, **opts) -> DataFrame:
    """Per subscriber and k = 2..6: cost and cost drop."""
    costs = kmeans.group_costs(position_weights(positions, key), key, GEO_FEATURES, **opts)
    return kmeans.cost_curve(costs, key)


def geo_clusters(records: DataFrame, invalid: str = "zero", key: str = KEY, **opts) -> DataFrame:
    """Number of location clusters per subscriber and the cost at that k."""
    curve = geo_cost_curve(geo_positions(records, invalid, key), key, **opts)
    return _as_geo_result(kmeans.elbow_select(curve, key), key)


def grouped_auto_kmeans(records: DataFrame, key: str = KEY, **opts) -> DataFrame:
    """Elbow choice per subscriber on its readable positions: k, cost, cost_drop."""
    curve = geo_cost_curve(valid_positions(records, key), key, **opts)
    return kmeans.elbow_select(curve, key)


def position_cluster_centres(records: DataFrame, key: str = KEY, **opts) -> DataFrame:
    """Centre and number of rows of each subscriber's position clusters."""
    points = position_weights(valid_positions(records, key), key)
    found = kmeans.cluster_summary(points, key, GEO_FEATURES, **opts)
    return found.select(key, "cluster", F.col("centre")[0].alias("lat"), F.col("centre")[1].alias("lon"), "weight")


def home_work_locations(records: DataFrame, night_hours: tuple[int, int] = (20, 7),
                        work_hours: tuple[int, int] = (9, 18), key: str = KEY, **opts) -> DataFrame:
    """Per subscriber, the position cluster most used on weekday nights and in working hours.

    Night starts at the first hour and ends before the second, across
    midnight. Ties go to the smaller cluster number. Subscribers with neither
    kind of row are left out.
    """
    time = parse_event_time("event_start_date")
    hour, workday = F.hour(time), iso_weekday(time) <= 5
    points = (
        valid_coordinates(records).where(F.col(key).isNotNull())
        .select(key, parse_coordinate("LAT").alias("lat"), parse_coordinate("LON").alias("lon"),
                (workday & ((hour >= night_hours[0]) | (hour < night_hours[1]))).alias("_night"),
                (workday & (hour >= work_hours[0]) & (hour < work_hours[1])).alias("_work"))
        .groupBy(key, *GEO_FEATURES)
        .agg(F.count(F.lit(1)).alias("weight"), F.count_if("_night").alias("home"), F.count_if("_work").alias("work")))
    found = kmeans.cluster_summary(points, key, GEO_FEATURES, totals=["home", "work"], **opts)

    def most_used(use: str) -> Column:
        order = F.when(F.col(use) > 0, F.struct(F.col(use), -F.col("cluster")))
        return F.max_by(F.struct("cluster", "centre", F.col(use).alias("events")), order).alias(use)

    def columns(use: str) -> list[Column]:
        place = F.col(use)
        return [place["cluster"].alias(f"{use}_cluster"), place["centre"][0].alias(f"{use}_lat"),
                place["centre"][1].alias(f"{use}_lon"),
                F.coalesce(place["events"], F.lit(0).cast("long")).alias(f"{use}_events")]

    places = found.groupBy(key).agg(most_used("home"), most_used("work"))
    return places.where("home is not null or work is not null").select(key, *columns("home"), *columns("work"))


def cell_dwell_times(records: DataFrame, key: str = KEY, **opts) -> DataFrame:
    """Per subscriber and position cluster: how often and how long it stayed there."""
    points = position_weights(valid_positions(records, key), key)
    clusters = kmeans.clustered_points(points, key, GEO_FEATURES, **opts)
    return dwell_times(timed_positions(records, key), clusters, key)


def staff_workplace_neighbours(records: DataFrame, labels: DataFrame, metres: float = 500.0, key: str = KEY,
                               **opts) -> DataFrame:
    """Per subscriber with a work place: labelled subscribers and known staff who work within ``metres``.

    ``labels`` has one label per key, 1 for staff. A subscriber is not its own
    neighbour, so its own label doesn't change its row.
    """
    work = home_work_locations(records, key=key, **opts).where("work_cluster is not null")
    places = cut_lineage(work.join(labels.select(key, "label"), key, "left").select(
        key, F.col("work_lat").alias("lat"), F.col("work_lon").alias("lon"),
        F.col("label").isNotNull().cast("long").alias("labelled_neighbours"),
        F.coalesce((F.col("label") == 1).cast("long"), F.lit(0)).alias("staff_neighbours")))
    return neighbour_counts(places, key, ["labelled_neighbours", "staff_neighbours"], metres)


def workplace_sites(records: DataFrame, labels: DataFrame, metres: float = 500.0, key: str = KEY, **opts) -> DataFrame:
    """Places where subscribers work, with the known staff at each.

    Two subscribers are at one site if a chain of work places, each at most
    ``metres`` from the next, leads from one to the other. A site goes by its
    smallest subscriber key and lies at the mean of its work places.
    """
    work = cut_lineage(home_work_locations(records, key=key, **opts).where("work_cluster is not null")
                       .select(key, "work_lat", "work_lon"))
    sites = neighbour_groups(work, key, metres, "work_lat", "work_lon")
    return (work.join(sites, key).join(labels.select(key, "label"), key, "left").groupBy("site").agg(
        F.avg("work_lat").alias("lat"), F.avg("work_lon").alias("lon"), F.count(F.lit(1)).alias("subscribers"),
        F.count("label").alias("labelled_subscribers"), F.count_if(F.col("label") == 1).alias("staff_subscribers")))


def geo_clusters_without_outliers(records: DataFrame, key: str = KEY, **opts) -> DataFrame:
    """Geo clusters after discarding each subscriber's most outlying tenth."""
    positions = valid_positions(exclude_price_category(records), key)
    kept = weighted_outliers(positions, key).where(~F.col("is_outlier")).select(key, *GEO_FEATURES, "weight")
    curve = kmeans.cost_curve(kmeans.group_costs(kept, key, GEO_FEATURES, **opts), key)
    return _as_geo_result(kmeans.elbow_select(curve, key), key)


def position_outliers(records: DataFrame, key: str = KEY, joint: bool = False) -> DataFrame:
    """Readable positions with their Gaussian score, per axis or joint, and outlier flag."""
    return mark_outliers(valid_positions(records, key), key, joint=joint)


def kmeans_cost(records: DataFrame, k: int = 5, key: str = KEY, **opts) -> DataFrame:
    """Cost of one k-means fit over all geo points of all subscribers together."""
    points = geo_positions(records, "zero", key).select(F.lit("all").alias("_g"), *GEO_FEATURES)
    weighted = kmeans.weighted_points(points, "_g", GEO_FEATURES)
    opts.setdefault("max_group_points", 0)
    costs = kmeans.group_costs(weighted, "_g", GEO_FEATURES, ks=[k], **opts)
    return costs.select("k", "cost")


def behaviour_points(records: DataFrame, by_year: bool = False, key: str = KEY) -> DataFrame:
    """Weighted 18-count weekly vectors per subscriber (NULL key dropped)."""
    profile = weekly_profile(records, key, week_rule="iso_year" if by_year else "iso")
    return kmeans.weighted_points(profile, key, PROFILE_COLUMNS)


def behaviour_cost_curves(records: DataFrame, by_year: bool = False, key: str = KEY, **opts) -> DataFrame:
    """Per subscriber and k = 2..6: cost and drop on weekly activity vectors.

    A subscriber has at most one point per week (53 a year), so every
    subscriber fits in one task and no size check is needed.
    """
    opts.setdefault("max_group_points", None)
    costs = kmeans.group_costs(behaviour_points(records, by_year, key), key, PROFILE_COLUMNS, **opts)
    return kmeans.cost_curve(costs, key)


def behaviour_clusters(records: DataFrame, by_year: bool = False, key: str = KEY, **opts) -> DataFrame:
    """Number of weekly working-pattern clusters per subscriber and its cost."""
    chosen = kmeans.elbow_select(behaviour_cost_curves(records, by_year, key, **opts), key)
    return chosen.select(
        key,
        F.col("k").cast("int").alias("number_beh_clusters"),
        F.col("cost").alias("beh_cluster_error"),
    )


def subscriber_features(records: DataFrame, key: str = KEY) -> DataFrame:
    """Geo and behaviour results side by side, one row per subscriber in either."""
    geo = geo_clusters(records, key=key)
    beh = behaviour_clusters(records, key=key)
    return geo.join(beh, key, "full_outer").select(
        key, "number_geo_clusters", "geo_cluster_error", "number_beh_clusters", "beh_cluster_error"
    )


def write_subscriber_features(records: DataFrame, path: str, mode: str = "errorifexists",
                              key: str = KEY) -> None:
    """Write the per-subscriber feature table as Parquet; by default fail if it exists."""
    subscriber_features(records, key).write.mode(mode).parquet(path)
