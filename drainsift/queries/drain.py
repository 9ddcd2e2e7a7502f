"""Queries that compare drain between apps, devices, models and conditions."""

from pyspark.sql import DataFrame, SparkSession

from drainsift.functions.features import STANDARD_FEATURES
from drainsift.operators import drain, registrations
from drainsift.queries import sql_parts as sql
from drainsift.queries.inputs import Tables


def app_drain_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drain rate quartiles for each app."""
    return drain.compute_app_quartiles(Tables(spark, data_dir).rates())


APP_DRAIN_QUARTILES_SQL = sql.build_statement(
    sql.EXPLODED_APPS,
    """SELECT app, records, rates[ceil(records / 4)::INT] AS cut1, rates[ceil(records / 2)::INT] AS cut2,
        rates[ceil(3 * records / 4)::INT] AS cut3
    FROM (SELECT app, count(*) AS records, list(rate ORDER BY rate) AS rates
        FROM sightings WHERE NOT isnan(rate) GROUP BY app)""",
)


def app_drain_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean drain with and without each app."""
    return drain.compare_app_drain(Tables(spark, data_dir).rates())


_SIDES_SQL = """count(*) FILTER (own) AS records, count(*) FILTER (NOT own) AS rest,
    avg(rate) FILTER (own) AS mean_own, avg(rate) FILTER (NOT own) AS mean_rest,
    1.96 * sqrt(var_samp(rate) FILTER (own) / records + var_samp(rate) FILTER (NOT own) / rest) AS margin,
    mean_own - mean_rest > margin AND min(rate) < max(rate) AS higher"""

APP_DRAIN_CONTRAST_SQL = sql.build_statement(
    sql.EXPLODED_APPS,
    "common AS (SELECT list(app) AS names FROM (SELECT app FROM sightings GROUP BY app HAVING count(*) >= 30))",
    f"""sides AS (
        SELECT app, {_SIDES_SQL}
        FROM (SELECT *, list_contains(apps, app) AS own
            FROM (SELECT rate, apps, unnest((FROM common)) AS app FROM flat WHERE rate BETWEEN 0 AND 1))
        GROUP BY app)""",
    """SELECT app, records, mean_own AS mean_with, mean_rest AS mean_without, margin,
        higher AS drains_more
    FROM sides WHERE records >= 30 AND rest >= 30""",
)


def device_app_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices where an app's mean drain is significantly higher than its mean across all other devices."""
    return drain.detect_device_anomalies(Tables(spark, data_dir).flat())


DEVICE_APP_ANOMALIES_SQL = sql.build_statement(
    sql.EXPLODED_APPS,
    "usable AS (SELECT uuid, app, rate FROM sightings WHERE uuid IS NOT NULL AND rate BETWEEN 0 AND 1)",
    f"""sides AS (
        SELECT device, app, {_SIDES_SQL}
        FROM (SELECT *, uuid = device AS own
            FROM usable JOIN (SELECT uuid AS device, app FROM usable GROUP BY ALL HAVING count(*) >= 10) USING (app))
        GROUP BY device, app)""",
    """SELECT device AS uuid, app, records, mean_own AS mean_device, mean_rest AS mean_others, margin
    FROM sides WHERE rest >= 10 AND higher""",
)


def condition_drain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median drain and the share of high-drain records for each individual condition."""
    return drain.summarise_conditions(Tables(spark, data_dir).fleet())


CONDITION_DRAIN_SUMMARY_SQL = sql.build_statement(
    sql.FLEET_BASKETS,
    """SELECT item, count(*) AS records, list(rate ORDER BY rate)[ceil(count(*) / 2)::INT] AS median_rate,
        avg((rate_item = 'rate=q4')::INT) AS high_share, avg((rate_item = 'rate=q1')::INT) AS low_share
    FROM (SELECT rate, rate_item, unnest(conditions) AS item FROM baskets WHERE rate_item IS NOT NULL) GROUP BY item""",
)


def feature_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mutual information between each feature and the app's drain quartile."""
    cohort = Tables(spark, data_dir).app()
    return drain.feature_information(cohort.baskets, cohort.features)


FEATURE_INFORMATION_SQL = sql.build_statement(
    sql.APP_BASKETS,
    """features AS (
        SELECT ['cpu', 'distance', 'temp', 'voltage', 'screen', 'mobileNetType', 'netType', 'wifiStrength', 'wifiSpeed']
    )""",
    """cells AS (
        SELECT feature, [item FOR item IN conditions IF starts_with(item, feature || '=')][1] AS item, rate_item,
            count(*) AS held
        FROM (SELECT rate_item, conditions, unnest((FROM features)) AS feature FROM baskets WHERE rate_item IS NOT NULL)
        GROUP BY ALL)""",
    """margins AS (
        SELECT *, sum(held) OVER (PARTITION BY feature) AS n, sum(held) OVER (PARTITION BY feature, item) AS with_item,
            sum(held) OVER (PARTITION BY feature, rate_item) AS with_rate
        FROM cells)""",
    """SELECT feature, coalesce(sum(held) FILTER (item IS NOT NULL), 0)::BIGINT AS labelled,
        greatest(0, sum(held / n * log2(held * n / (with_item * with_rate)))) AS bits
    FROM (SELECT unnest((FROM features)) AS feature) LEFT JOIN margins USING (feature) GROUP BY feature""",
)


def model_battery_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate drain and battery life for each device model and OS version."""
    return drain.estimate_battery_life(Tables(spark, data_dir).flat())


MODEL_BATTERY_LIFE_SQL = """
    SELECT coalesce(model, 'unknown') AS model, coalesce(os_version, 'unknown') AS os_version, count(*) AS records,
        count(DISTINCT s2.uuid) AS devices, avg(rate) AS mean_rate,
        list(rate ORDER BY rate)[ceil(count(*) / 2)::INT] AS median_rate,
        100 / nullif(median_rate, 0) / 3600 AS life_hours
    FROM drain_rates WHERE rate BETWEEN 0 AND 1 GROUP BY 1, 2"""


def os_change_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare drain on the same devices in the two weeks before and after an OS version change."""
    tables = Tables(spark, data_dir)
    return registrations.compare_drain_around_upgrades(
        tables.registrations(), tables.rates()
    )


OS_CHANGE_DRAIN_SQL = sql.build_statement(
    sql.FLAT,
    """winners AS (
        SELECT * FROM registrations WHERE uuid IS NOT NULL AND reg_time IS NOT NULL AND os_version IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY uuid, reg_time ORDER BY reg_id DESC) = 1)""",
    """changes AS (
        SELECT uuid, reg_time, lag(os_version) OVER (PARTITION BY uuid ORDER BY reg_time) AS old_version,
            os_version AS new_version
        FROM winners QUALIFY old_version != new_version)""",
    """compared AS (
        SELECT old_version, new_version, avg(rate) FILTER (end_time < reg_time) AS earlier,
            avg(rate) FILTER (end_time >= reg_time) AS later
        FROM changes JOIN flat USING (uuid)
        WHERE rate BETWEEN 0 AND 1
            AND end_time >= reg_time - INTERVAL 14 DAYS AND end_time < reg_time + INTERVAL 14 DAYS
        GROUP BY uuid, reg_time, old_version, new_version)""",
    """SELECT old_version, new_version, count(*) AS changes, avg(earlier) AS mean_before, avg(later) AS mean_after
    FROM compared WHERE earlier IS NOT NULL AND later IS NOT NULL GROUP BY ALL""",
)


def reading_quality_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and out-of-range readings for each device model."""
    return drain.profile_reading_quality(
        Tables(spark, data_dir).flat(), STANDARD_FEATURES
    )


READING_QUALITY_BY_MODEL_SQL = sql.build_statement(
    sql.FLAT,
    """checked AS (
        SELECT coalesce(model, 'unknown') AS model, entry[1] AS feature, nullif(entry[2], 'NaN') AS reading,
            entry[3] AS in_range
        FROM (SELECT model, unnest([
            ('cpu', cpu, cpu BETWEEN 0 AND 100), ('distance', distance, true),
            ('temp', temperature, temperature BETWEEN 5 AND 100), ('voltage', voltage, true),
            ('screen', screen, screen BETWEEN -1 AND 255),
            ('wifiStrength', wifi_strength, wifi_strength BETWEEN -100 AND 0),
            ('wifiSpeed', wifi_speed, wifi_speed >= 0)]) AS entry FROM flat))""",
    """SELECT model, feature, count(*) - count(reading) AS n_missing, count(reading) FILTER (NOT in_range) AS n_invalid,
        count(reading) FILTER (in_range) AS n_valid, min(reading) AS lowest, max(reading) AS highest
    FROM checked GROUP BY ALL""",
)
