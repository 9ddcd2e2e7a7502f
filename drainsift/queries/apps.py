"""Queries on app usage and co-occurrence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainsift.functions.features import RATE_ONLY
from drainsift.functions.text import join_sorted
from drainsift.operators import app_groups, app_sets, sequences, usage
from drainsift.plans import usage as jobs
from drainsift.queries import sql_parts as sql
from drainsift.queries.inputs import Tables
from drainsift.sources import reports
from drainsift.workspace import scratch_path


def app_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rate records that each app appears in."""
    return usage.count_records_per_app(Tables(spark, data_dir).rates())


APP_COUNTS_SQL = sql.build_statement(
    sql.EXPLODED_APPS, "SELECT app, count(*) AS records FROM sightings GROUP BY app"
)


def sink_app_counts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the app counts as a JSON object and read them back."""
    path = scratch_path(spark, "counts") + "/counts.json"
    reports.write_counts_json(app_counts(spark, data_dir), path)
    return reports.read_counts_json(spark, path)


SINK_APP_COUNTS_JSON_SQL = APP_COUNTS_SQL


def app_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the JSON report of app counts and return its entries."""
    return jobs.app_counts_report(
        spark, Tables(spark, data_dir).rates_path, scratch_path(spark, "counts")
    )


APP_COUNTS_REPORT_SQL = APP_COUNTS_SQL


def sort_app_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the app counts by app name in descending order."""
    return usage.rank_by_name_desc(app_counts(spark, data_dir))


SORT_APP_COUNTS_SQL = (
    f"SELECT *, row_number() OVER (ORDER BY app DESC) AS place FROM ({APP_COUNTS_SQL})"
)


def sink_app_counts_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the app counts as TSV and read them back."""
    path = scratch_path(spark, "counts")
    reports.write_counts_tsv(
        app_counts(spark, data_dir).orderBy(F.desc("app")), path, escaped=True
    )
    return reports.read_counts_tsv(spark, path)


SINK_APP_COUNTS_TSV_SQL = APP_COUNTS_SQL


def app_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the TSV report of app counts and return its rows with their ranks."""
    return jobs.app_stats_report(
        spark, Tables(spark, data_dir).rates_path, scratch_path(spark, "counts")
    )


APP_STATS_REPORT_SQL = SORT_APP_COUNTS_SQL


def approx_popular_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find apps that appear in at least one percent of rate records, without counting the long tail of rare apps."""
    return usage.find_popular_apps(Tables(spark, data_dir).rates(), min_share=0.01)


APPROX_POPULAR_APPS_SQL = (
    f"FROM ({APP_COUNTS_SQL}) WHERE records * 100 >= (SELECT count(*) FROM drain_rates)"
)


def approx_app_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct devices that run each app, per month and overall."""
    return usage.estimate_distinct_devices(Tables(spark, data_dir).flat())


def daily_app_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and devices per app and day, with the app's share of daily active devices."""
    return usage.compute_daily_usage(Tables(spark, data_dir).flat())


DAILY_APP_USAGE_SQL = sql.build_statement(
    sql.EXPLODED_APPS,
    "days AS (SELECT end_time::DATE AS usage_day, count(DISTINCT uuid) AS active FROM flat GROUP BY ALL)",
    """SELECT usage_day, app, count(*) AS records, count(DISTINCT uuid) AS devices,
        devices / nullif(active, 0) AS device_share
    FROM sightings JOIN days ON usage_day = end_time::DATE GROUP BY usage_day, app, active""",
)


def top_apps_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most widely used apps on each device model."""
    return usage.top_apps_per_model(Tables(spark, data_dir).flat(), places=10)


TOP_APPS_PER_MODEL_SQL = sql.build_statement(
    sql.EXPLODED_APPS,
    """SELECT model, row_number() OVER (PARTITION BY model ORDER BY devices DESC, records DESC, app)::INT AS place,
        app, devices, records
    FROM (SELECT coalesce(model, 'unknown') AS model, app, count(DISTINCT uuid) AS devices, count(*) AS records
        FROM sightings GROUP BY 1, 2)
    QUALIFY place <= 10""",
)


def frequent_app_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently co-occurring pairs and triples of apps."""
    itemsets = app_sets.find_cooccurring_apps(Tables(spark, data_dir).rates())
    return itemsets.select(
        join_sorted("apps").alias("apps"),
        F.size("apps").alias("app_count"),
        "records",
        "lift",
    )


FREQUENT_APP_SETS_SQL = sql.build_statement(
    sql.FLAT,
    sql.mining_sql(
        "SELECT 0 AS cohort, NULL::VARCHAR AS rate_item, list_sort(apps) AS conditions FROM flat",
        largest=3,
    ),
    """SELECT whole.items AS apps, count(*)::INT AS app_count, whole.baskets AS records,
        whole.baskets / whole.n / product(alone.baskets / alone.n) AS lift
    FROM (SELECT *, unnest(members) AS app FROM itemsets WHERE len(members) > 1) whole
    JOIN itemsets alone ON alone.members = [app] GROUP BY whole.members, whole.items, whole.baskets, whole.n""",
)


def app_drain_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the apps and app combinations that predict the fleet-wide drain quartile."""
    rules = app_sets.mine_drain_rules(Tables(spark, data_dir).fleet(features=RATE_ONLY))
    return rules.select(
        join_sorted("antecedents").alias("apps"),
        "consequent",
        F.expr("baskets AS records"),
        "confidence",
    )


APP_DRAIN_RULES_SQL = sql.build_statement(
    sql.FLEET_BASKETS,
    sql.mining_sql(
        "SELECT cohort, rate_item, list_sort(apps) AS conditions FROM baskets",
        largest=3,
    ),
    "SELECT antecedents AS apps, consequent, baskets AS records, confidence FROM rules",
)


def app_process_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of app and process names that nearly always co-occur."""
    return app_groups.find_process_groups(Tables(spark, data_dir).rates())


APP_PROCESS_GROUPS_SQL = sql.build_statement(
    sql.EXPLODED_APPS,
    "counted AS (SELECT rate_id, app, count(*) OVER (PARTITION BY app) AS n FROM sightings)",
    """links AS MATERIALIZED (
        SELECT one.app, other.app AS partner FROM counted one JOIN counted other USING (rate_id)
        WHERE one.app != other.app GROUP BY one.app, other.app, one.n, other.n
        HAVING count(*) >= 5 AND 2 * count(*) >= one.n + other.n - count(*))""",
    """reached AS (
        SELECT app, app AS member FROM links
        UNION SELECT reached.app, partner FROM reached JOIN links ON links.app = member)""",
    """SELECT app, group_name, count(*) OVER (PARTITION BY group_name) AS group_size,
        (SELECT count(*) FROM links WHERE links.app = grouped.app) AS links
    FROM (SELECT app, min(member) AS group_name FROM reached GROUP BY app) grouped""",
)


def high_drain_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent sequences of app starts within a day, and count how often high drain follows."""
    patterns = sequences.mine_app_start_sequences(
        Tables(spark, data_dir).fleet(features=RATE_ONLY)
    )
    return patterns.withColumn("apps", F.array_join("apps", " > "))


HIGH_DRAIN_SEQUENCES_SQL = sql.build_statement(
    sql.FLEET_BASKETS,
    """dated AS (
        SELECT *, dense_rank() OVER (ORDER BY uuid, end_time::DATE) AS device_day,
            max(end_time) FILTER (rate_item = 'rate=q4') OVER (PARTITION BY uuid, end_time::DATE) AS last_high
        FROM baskets WHERE uuid IS NOT NULL AND end_time IS NOT NULL)""",
    """starts AS MATERIALIZED (
        SELECT device_day, last_high, end_time, app FROM (SELECT *, unnest(list_distinct(s2.apps)) AS app FROM dated)
        WHERE NOT coalesce(list_contains(s1.apps, app), false))""",
    """completed AS (
        SELECT device_day, last_high, [app] AS apps, min(end_time) AS done FROM starts GROUP BY ALL
        UNION ALL
        SELECT device_day, starts.last_high, list_append(apps, app), min(end_time)
        FROM completed JOIN starts USING (device_day) WHERE end_time > done AND len(apps) < 3 GROUP BY ALL)""",
    """SELECT array_to_string(apps, ' > ') AS apps, count(*) AS device_days,
        count(*) FILTER (done <= last_high) AS high_days
    FROM completed GROUP BY completed.apps
    HAVING count(*) >= greatest(5, ceil(0.01::DOUBLE * (SELECT max(device_day) FROM dated)))""",
)
