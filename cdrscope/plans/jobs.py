"""Ready-to-run jobs: each takes a session and the folder holding the tables.

Every function reads ``call_records``, ``ad_requests`` or ``seed_rows`` as
Parquet from ``folder`` and returns a DataFrame. Cluster, outlier, device,
TF-IDF and staff jobs run Spark jobs while that DataFrame is built.
Jobs pin the session time zone to UTC, because delivered times are UTC
wall-clock times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrscope.functions import (
    decimal_text_ok,
    epoch_seconds,
    iso_week,
    iso_weekday,
    parse_coordinate,
    parse_event_time,
    planar_distance,
)
from cdrscope.operators import (
    activity,
    anomalies,
    apps,
    approx,
    asof,
    baskets,
    contacts,
    cube,
    dedup,
    devices,
    filters,
    graph,
    kmeans,
    meetings,
    movement,
    reports,
    retention,
)
from cdrscope.operators import sessions as session_ops
from cdrscope.plans import clusters, staff
from cdrscope.session import cut_lineage, fresh_folder, tell_case, use_utc
from cdrscope.sources import ads, seeds, typed
from cdrscope.sources.tables import KEY, RECORD_COLUMNS, ad_requests, call_records, seed_rows


def _records(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return call_records(spark, folder)


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return ad_requests(spark, folder)


# Column-level conversions, one output row per delivered row.

def decimal_text_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each coordinate text is a decimal number with a fractional part."""
    return _records(spark, folder).select(
        "LAT", "LON", decimal_text_ok("LAT").alias("lat_ok"), decimal_text_ok("LON").alias("lon_ok")
    )


def parse_coordinates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinate texts as degrees; a comma reads as the decimal point.

    LAT and LON stay beside lat and lon, so the session is set to tell them apart.
    """
    return _records(tell_case(spark), folder).select(
        "LAT", "LON", parse_coordinate("LAT").alias("lat"), parse_coordinate("LON").alias("lon")
    )


def parse_event_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered event start text as a UTC timestamp."""
    return _records(spark, folder).select(
        "event_start_date", parse_event_time("event_start_date").alias("event_time")
    )


def iso_weekday_job(spark: SparkSession, folder: str) -> DataFrame:
    """Day of the week of each event, Monday = 1."""
    return _records(spark, folder).select(
        "event_start_date", iso_weekday(parse_event_time("event_start_date")).alias("weekday")
    )


def week_number_job(spark: SparkSession, folder: str) -> DataFrame:
    """ISO week number of each event, without its year."""
    return _records(spark, folder).select(
        "event_start_date", iso_week(parse_event_time("event_start_date")).alias("year_week")
    )


def epoch_seconds_job(spark: SparkSession, folder: str) -> DataFrame:
    """Unix seconds of each event time."""
    return _records(spark, folder).select(
        "event_start_date", epoch_seconds(parse_event_time("event_start_date")).alias("epoch_seconds")
    )


def planar_distance_job(spark: SparkSession, folder: str, ref_lat: float = 0.0,
                        ref_lon: float = 0.0) -> DataFrame:
    """Planar distance in degrees from each position to a reference point."""
    ok = decimal_text_ok("LAT") & decimal_text_ok("LON")
    dist = planar_distance(parse_coordinate("LAT"), parse_coordinate("LON"),
                           F.lit(float(ref_lat)), F.lit(float(ref_lon)))
    return _records(spark, folder).select(
        "LAT", "LON", F.when(ok, dist).otherwise(F.lit(0.0)).alias("distance")
    )


def typed_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered columns with their declared names and types."""
    return typed.typed_records(_records(spark, folder))


# Filters and projections.

def valid_coordinates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose both coordinates are decimal numbers."""
    return filters.valid_coordinates(_records(spark, folder))


def workdays_only_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records that fall on Monday to Friday."""
    return filters.workdays_only(_records(spark, folder))


def exclude_price_category_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records without handset price band '4' and without an unknown band."""
    return filters.exclude_price_category(_records(spark, folder))


def subscriber_positions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriber and position of every record, unreadable coordinates as 0.0."""
    return filters.subscriber_positions(_records(spark, folder))


def busiest_subscriber(records: DataFrame, key: str = KEY) -> DataFrame:
    """One-row table holding the subscriber with the most records."""
    counts = records.where(F.col(key).isNotNull()).groupBy(key).count()
    return counts.agg(F.max_by(key, F.struct("count", key)).alias(key))


def subscriber_slice_job(spark: SparkSession, folder: str, subscriber: str | None = None) -> DataFrame:
    """All records of one subscriber (by default the busiest one)."""
    records = _records(spark, folder)
    if subscriber is not None:
        return filters.subscriber_slice(records, subscriber)
    chosen = busiest_subscriber(records)
    return records.join(F.broadcast(chosen), KEY, "left_semi")


def distinct_subscribers_job(spark: SparkSession, folder: str) -> DataFrame:
    """The subscriber keys present in the records."""
    return filters.distinct_subscribers(_records(spark, folder))


def time_parse_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose event time cannot be read."""
    return typed.time_parse_quarantine(_records(spark, folder))


def cdr_typed_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records that have a subscriber key and a readable event time."""
    return typed.route_records(_records(spark, folder))[0]


def cdr_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct record once, with its first arrival."""
    return dedup.first_arrivals(_records(spark, folder))


# Weekly activity.

def weekly_activity_maps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscriber and week: weekday -> count maps, incoming and outgoing."""
    return activity.weekly_activity_maps(_records(spark, folder))


def weekly_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscriber and ISO week (years merged): 18 activity counts."""
    return activity.weekly_profile(_records(spark, folder))


def weekly_profile_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly profile per ISO week-based year and week."""
    return activity.weekly_profile(_records(spark, folder), week_rule="iso_year")


def weekly_profile_us_weeks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly profile with Sunday-start weeks, week 1 holding 1 January."""
    return activity.weekly_profile(_records(spark, folder), week_rule="us")


def assemble_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each subscriber-week's 18 counts as one unscaled feature vector."""
    return activity.assemble_features(activity.weekly_profile(_records(spark, folder)))


def approx_weekly_subscribers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct active subscribers per ISO week."""
    return approx.weekly_subscribers(_records(spark, folder))


def weekly_total_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of weekly event totals over subscriber-weeks."""
    return approx.total_quantiles(activity.weekly_profile(_records(spark, folder)))


# Movement and sessions.

def _movement(spark: SparkSession, folder: str, metric: str = "planar") -> DataFrame:
    return movement.movement_validation(_records(spark, folder), metric=metric)


def movement_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each position flagged if unreachable from the previous one at 343 per second."""
    return _movement(spark, folder)


def movement_validation_haversine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Movement validation with great-circle metres against 343 m/s."""
    return _movement(spark, folder, "haversine").select(
        KEY, "datetime", "lat", "lon", "time_delta", "dist_delta", "is_valid_coord"
    )


def previous_position_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each position with the subscriber's previous valid position."""
    return _movement(spark, folder).select(KEY, "datetime", "lat", "lon", "lat_previous", "lon_previous")


def time_delta_job(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds since the subscriber's previous valid event."""
    return _movement(spark, folder).select(KEY, "datetime", "lat", "lon", "time_delta")


def step_distance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Planar distance in degrees from the previous valid position."""
    return _movement(spark, folder).select(KEY, "datetime", "lat", "lon", "dist_delta")


def speed_check_job(spark: SparkSession, folder: str, max_speed: float = movement.MAX_SPEED) -> DataFrame:
    """Positions flagged when not reachable at the maximum speed."""
    steps = movement.movement_validation(_records(spark, folder), max_speed=max_speed)
    return steps.select(KEY, "datetime", "lat", "lon", "is_valid_coord")


def invalid_movement_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscriber: movement steps breaking the speed limit."""
    return movement.invalid_movement_summary(_movement(spark, folder))


def workday_export_rows(records: DataFrame) -> DataFrame:
    """Cleaned Monday-to-Friday records with movement columns.

    Rows with the same time and position (a record and its re-sent copy,
    say) are ordered by arrival, then by their other columns in table order,
    the file name last, so the previous-row columns are the same on every run.
    """
    rows = movement.timed_positions(records, keep_columns=True, workdays=True)
    ties = ["received_at", *(c for c in RECORD_COLUMNS if c not in (
        KEY, "event_start_date", "LAT", "LON", "received_at", "file_name")), "file_name"]
    steps = movement.movement_steps(rows, lat="LAT", lon="LON", tie_breakers=ties)
    return steps.select(
        *RECORD_COLUMNS, "datetime", "weekday", "lat_previous", "lon_previous",
        "time_delta", "dist_delta", "is_valid_coord",
    )


def workday_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that the workday export writes beside its input."""
    return workday_export_rows(_records(spark, folder))


def write_workday_export(records: DataFrame, input_path: str) -> str:
    """Write the workday rows as header CSV to ``<input>-workdays``; fail if it exists."""
    target = input_path.rstrip("/") + "-workdays"
    from cdrscope.sources.csv_io import WRITE_OPTIONS

    workday_export_rows(records).write.mode("errorifexists").options(**WRITE_OPTIONS).csv(target)
    return target


def call_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of activity separated by more than 300 idle seconds."""
    return session_ops.sessions(session_ops.timed_events(_records(spark, folder)))


def subscriber_activity_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscriber: events by kind, distinct other parties, minutes, MB and charges."""
    from cdrscope.operators.summary import activity_summary

    return activity_summary(_records(spark, folder))


def session_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscriber: number of sessions, their average and longest length, events per session."""
    return session_ops.session_features(call_sessions_job(spark, folder))


# Reports.

def coordinate_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: unreadable coordinates and event times."""
    return reports.coordinate_quality(_records(spark, folder))


def subscriber_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per tariff: the share of subscribers still active after each number of days."""
    return retention.survival_by_tariff(_records(spark, folder))


def traffic_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hours with unusually many or few events of a kind, for that hour of the week."""
    return anomalies.hourly_anomalies(dedup.first_arrivals(_records(spark, folder)))


def traffic_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    """Events and approximate subscribers by month, tariff and kind of event, with all totals."""
    path = fresh_folder(spark, "traffic-days")
    cube.add_days(_records(spark, folder), path)
    return cube.traffic_cube(spark.read.parquet(path))


def late_arrival_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: records arriving more than a day after their event."""
    return reports.late_arrivals(_records(spark, folder))


# Clustering.

def position_weights_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct geo-job positions per subscriber with their counts."""
    return clusters.position_weights(clusters.geo_positions(_records(spark, folder)))


def geo_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number of location clusters per subscriber and the cost at that k."""
    return clusters.geo_clusters(_records(spark, folder))


def read_delivered(spark: SparkSession, input_path: str, input_format: str = "csv") -> DataFrame:
    """Delivered call records: header CSV files (every column text) or Parquet."""
    from cdrscope.sources.csv_io import csv_scan

    use_utc(spark)
    if input_format == "csv":
        return csv_scan(spark, input_path)
    if input_format == "parquet":
        return spark.read.parquet(input_path)
    raise ValueError(f"unknown input format: {input_format}")


def write_geo_clusters(spark: SparkSession, input_path: str, output_path: str,
                       input_format: str = "csv") -> None:
    """Geo clusters from delivered records at ``input_path``, written as header CSV.

    Fails if ``output_path`` exists.
    """
    from cdrscope.sources.csv_io import csv_sink

    csv_sink(clusters.geo_clusters(read_delivered(spark, input_path, input_format)), output_path)


def geo_clusters_drop_invalid_job(spark: SparkSession, folder: str) -> DataFrame:
    """Geo clusters dropping rows with unreadable coordinates."""
    return clusters.geo_clusters(_records(spark, folder), invalid="drop")


def geo_clusters_without_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Geo clusters after discarding each subscriber's most outlying tenth."""
    return clusters.geo_clusters_without_outliers(_records(spark, folder))


def position_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Readable positions with Gaussian score and outlier flag."""
    return clusters.position_outliers(_records(spark, folder))


def position_outliers_multivariate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Readable positions with joint Gaussian score of both axes and outlier flag."""
    return clusters.position_outliers(_records(spark, folder), joint=True)


def grouped_auto_kmeans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscriber: elbow k, its cost and drop, on readable positions."""
    return clusters.grouped_auto_kmeans(_records(spark, folder))


def position_cluster_centres_job(spark: SparkSession, folder: str) -> DataFrame:
    """Centre and size of each subscriber's position clusters."""
    return clusters.position_cluster_centres(_records(spark, folder))


def home_work_locations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscriber: the position clusters most used on weekday nights and in working hours."""
    return clusters.home_work_locations(_records(spark, folder))


def cell_dwell_times_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscriber and position cluster: the time spent there between consecutive events."""
    return clusters.cell_dwell_times(_records(spark, folder))


def staff_workplace_neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscriber: known staff and other labelled subscribers who work at the same place."""
    return clusters.staff_workplace_neighbours(_records(spark, folder), seed_labels_load_job(spark, folder))


def workplace_sites_job(spark: SparkSession, folder: str) -> DataFrame:
    """Places where subscribers work, with the known staff at each."""
    return clusters.workplace_sites(_records(spark, folder), seed_labels_load_job(spark, folder))


def cost_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscriber and k = 2..6: geo cost and drop."""
    return clusters.geo_cost_curve(clusters.geo_positions(_records(spark, folder)))


def elbow_select_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscriber: the k chosen from its geo cost curve."""
    return kmeans.elbow_select(cost_curve_job(spark, folder), KEY)


def subscriber_gaussian_mixture_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscriber: a three-component Gaussian mixture over readable positions."""
    from cdrscope.operators.mixture import subscriber_mixtures

    return subscriber_mixtures(clusters.valid_positions(_records(spark, folder)))


def kmeans_cost_job(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """k-means cost of all geo points together."""
    return clusters.kmeans_cost(_records(spark, folder), k)


def behaviour_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number of weekly working-pattern clusters per subscriber."""
    return clusters.behaviour_clusters(_records(spark, folder))


def write_behaviour_clusters(spark: SparkSession, input_path: str, output_path: str,
                             input_format: str = "csv") -> None:
    """Behaviour clusters from delivered records at ``input_path``, written as header CSV.

    Fails if ``output_path`` exists.
    """
    from cdrscope.sources.csv_io import csv_sink

    csv_sink(clusters.behaviour_clusters(read_delivered(spark, input_path, input_format)), output_path)


def behaviour_clusters_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour clusters with weeks of different years kept apart."""
    return clusters.behaviour_clusters(_records(spark, folder), by_year=True)


def behaviour_cost_curves_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscriber and k = 2..6: cost and drop on weekly vectors."""
    return clusters.behaviour_cost_curves(_records(spark, folder))


def subscriber_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Geo and behaviour cluster results per subscriber."""
    return clusters.subscriber_features(_records(spark, folder))


# Ad requests and labels.

def ad_requests_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ad log with each logged request once."""
    return ads.ad_requests_once(_requests(spark, folder))


def app_usage_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscriber and app: distinct requests."""
    return apps.app_usage_counts(_requests(spark, folder))


def app_usage_tfidf_job(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF of apps per subscriber."""
    return apps.app_usage_tfidf(apps.app_usage_counts(_requests(spark, folder)))


def app_usage_hashed_tf_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed (16,384 buckets) app term frequencies with IDF weights."""
    return apps.app_usage_hashed_tfidf(apps.app_usage_counts(_requests(spark, folder)))


def ad_active_devices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Devices with at least 50 distinct ad requests."""
    return apps.active_devices(_requests(spark, folder))


def device_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """One activity profile per device of the ad log."""
    return devices.device_profiles(_requests(spark, folder))


def approx_app_users_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct subscribers per app."""
    return approx.app_users(_requests(spark, folder))


def ad_request_positions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each ad request with its subscriber's last position before it, from the call records."""
    requests = ads.ad_requests_once(_requests(spark, folder)).select("request_id", KEY, "request_ts")
    positions = movement.timed_positions(_records(spark, folder)).withColumnRenamed("datetime", "position_time")
    found = asof.last_before(requests, positions, KEY, "request_ts", "position_time", ["lat", "lon"])
    age = F.unix_micros(F.col("request_ts").cast("timestamp")) - F.unix_micros("position_time")
    return found.withColumn("age_seconds", F.floor(age / 1_000_000))


def device_subscriber_match_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ad devices of unknown owner with the subscriber most often at the same place at the same time."""
    requests = ads.ad_requests_once(_requests(spark, folder))
    return meetings.match_devices(requests, movement.timed_positions(_records(spark, folder)))


def session_overlaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscriber: how long app sessions and call sessions run at the same time."""
    times = _requests(spark, folder).where(F.col(KEY).isNotNull()).select(
        KEY, F.date_trunc("second", "request_ts").alias("event_time"))
    return session_ops.session_overlaps(session_ops.sessions(times), call_sessions_job(spark, folder), ("ad", "call"))


def seed_labels_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """One staff label per subscriber from the seed file."""
    use_utc(spark)
    return seeds.seed_labels(seed_rows(spark, folder))[0]


def staff_contact_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscriber: how many of its contacts are labelled and staff."""
    return contacts.staff_contact_features(_records(spark, folder), seed_labels_load_job(spark, folder))


def contact_triangles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per person in the contact graph: links, and how many of its contacts know each other."""
    return graph.contact_triangles(_records(spark, folder))


def contact_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of everyone in the contact graph."""
    return graph.contact_rank(_records(spark, folder))


def frequent_app_sets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of apps that at least 30 % of the subscribers use; their rules are written to a table."""
    sets, rules = baskets.frequent_app_sets(apps.app_usage_counts(_requests(spark, folder)))
    rules.write.parquet(fresh_folder(spark, "app-rules"))
    return sets


def chi_square_top_apps_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 apps most dependent on the staff label."""
    labels = seed_labels_load_job(spark, folder)
    return apps.chi_square_top_apps(apps.app_usage_counts(_requests(spark, folder)), labels)


def staff_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows of every eligible subscriber, labelled where known."""
    requests = _requests(spark, folder)
    labels = seed_labels_load_job(spark, folder)
    counts = apps.app_usage_counts(requests)
    cluster_features = clusters.subscriber_features(call_records(spark, folder))
    return staff.staff_features(counts, labels, cluster_features, requests)


def _staff_job(spark: SparkSession, folder: str, family: str) -> DataFrame:
    """Fit one model family, save it under the checkpoint folder, log its AUC."""
    features = cut_lineage(staff_features_job(spark, folder))
    model_path = fresh_folder(spark, f"staff-{family}")
    scores, fitted = staff.train_and_score(features, family, model_path)
    staff.report(fitted, model_path)
    return scores


def staff_logistic_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Regularised logistic regression scores of eligible subscribers."""
    return _staff_job(spark, folder, "logistic")


def staff_naive_bayes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes scores of eligible subscribers."""
    return _staff_job(spark, folder, "naive_bayes")


def staff_random_forest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest scores of eligible subscribers."""
    return _staff_job(spark, folder, "random_forest")


def staff_gbt_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient-boosted tree scores of eligible subscribers."""
    return _staff_job(spark, folder, "gbt")


def staff_prediction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores from the best of the four staff classifiers, reloaded from disk."""
    model_root = fresh_folder(spark, "staff-models")
    scores_path = fresh_folder(spark, "staff-scores")
    features = cut_lineage(staff_features_job(spark, folder))
    _, best = staff.predict_with_best(features, model_root, output_path=scores_path)
    staff.report(best, f"{model_root}/{best.family}")
    return spark.read.parquet(scores_path)


def staff_model_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The four staff classifiers side by side: held-out area under ROC and chosen settings."""
    path = fresh_folder(spark, "staff-report")
    staff.compare_models(cut_lineage(staff_features_job(spark, folder))).write.parquet(path)
    return spark.read.parquet(path)
