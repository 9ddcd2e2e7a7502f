"""Queries that transform readings into baskets: cleaning, quantile binning and labelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainsift.functions import features
from drainsift.functions.features import STANDARD_FEATURES, build_item_array
from drainsift.operators import quantiles, records
from drainsift.operators.cohort import Cohort
from drainsift.plans import mining
from drainsift.queries import sql_parts as sql
from drainsift.queries.inputs import APP, Tables
from drainsift.sources.schemas import FLAT_SAMPLE
from drainsift.workspace import scratch_path


def flatten_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rate with the raw readings of its second sample."""
    return Tables(spark, data_dir).flat().select("rate_id", *FLAT_SAMPLE.names)


FLATTEN_RATES_SQL = sql.build_statement(
    sql.FLAT, f"SELECT rate_id, {sql.FLAT_COLUMNS} FROM flat"
)


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rate with invalid readings set to null and invalid network codes normalized."""
    return records.clean_records(Tables(spark, data_dir).flat(), "rate_id")


CLEAN_READINGS_SQL = sql.build_statement(
    sql.FLAT,
    f"""SELECT rate_id, if(isnan(rate), NULL, rate) AS rate, if(cpu BETWEEN 0 AND 100, cpu, NULL) AS cpu,
        {sql.MOVED} AS moved, if(temperature BETWEEN 5 AND 100, temperature, NULL) AS temperature,
        if(isnan(voltage), NULL, voltage) AS voltage, if(screen > -1 AND screen <= 255, screen, NULL) AS screen,
        coalesce(screen = -1, false) AS screen_auto, {sql.MOBILE_NETWORK} AS mobile_network, {sql.NETWORK} AS network,
        if(wifi_strength BETWEEN -100 AND 0, wifi_strength, NULL) AS wifi_strength,
        if(wifi_speed >= 0 AND NOT isnan(wifi_speed), wifi_speed, NULL) AS wifi_speed
    FROM flat""",
)


def mask_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five range-checked readings, with out-of-range values set to null."""
    bounded_features = [
        features.CPU,
        features.TEMPERATURE,
        features.SCREEN,
        features.WIFI_STRENGTH,
        features.WIFI_SPEED,
    ]
    masked_columns = [
        feature.valid_value().alias(feature.column) for feature in bounded_features
    ]
    return Tables(spark, data_dir).flat().select("rate_id", *masked_columns)


MASK_INVALID_SQL = f"""
    SELECT rate_id, cpu, temperature, if(screen_auto, -1, screen) AS screen, wifi_strength, wifi_speed
    FROM ({CLEAN_READINGS_SQL})"""


def label_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split screen brightness into a label for the auto-brightness sentinel and a numeric value to bin."""
    label = features.SCREEN.fixed_label()
    value = features.SCREEN.binned_value()
    return (
        Tables(spark, data_dir)
        .flat()
        .select("rate_id", label.alias("screen_label"), value.alias("screen"))
    )


LABEL_SENTINEL_SQL = f"""
    SELECT rate_id, if(screen_auto, 'auto', NULL) AS screen_label, screen FROM ({CLEAN_READINGS_SQL})"""


def label_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each rate by whether the device moved during its interval."""
    return (
        Tables(spark, data_dir)
        .flat()
        .select("rate_id", features.DISTANCE.label().alias("moved"))
    )


LABEL_THRESHOLD_SQL = f"SELECT rate_id, moved FROM ({CLEAN_READINGS_SQL})"


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rate's network types, with invalid codes mapped to ``unknown``."""
    labels = [
        feature.label().alias(feature.column)
        for feature in (features.MOBILE_NETWORK, features.NETWORK)
    ]
    return Tables(spark, data_dir).flat().select("rate_id", *labels)


NORMALIZE_CATEGORIES_SQL = (
    f"SELECT rate_id, mobile_network, network FROM ({CLEAN_READINGS_SQL})"
)


def quantile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantile cut points for all binned features over the full archive."""
    return quantiles.compute_exact_cuts(
        Tables(spark, data_dir).flat(), STANDARD_FEATURES.binned
    )


QUANTILE_CUTS_SQL = sql.build_statement(
    sql.FLEET_BASKETS, "SELECT feature, cut_no, n_values, cut FROM cuts"
)


def approx_quantile_cuts(
    spark: SparkSession, data_dir: str, rank_error: float = quantiles.DEFAULT_RANK_ERROR
) -> DataFrame:
    """Approximate the archive's quantile cut points in a single pass, within a relative rank error."""
    return quantiles.compute_approximate_cuts(
        Tables(spark, data_dir).flat(), STANDARD_FEATURES.binned, rank_error=rank_error
    )


def approx_cuts_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write approximate cut points per app to a lookup table and return them."""
    cuts_df = mining.approx_cuts_per_app(
        spark, Tables(spark, data_dir).rates_path, scratch_path(spark, "cuts")
    )
    return cuts_df.select("app", "feature", "cut_no", "n_values", "cut")


def quantile_profile(spark: SparkSession, data_dir: str, bins: int = 4) -> DataFrame:
    """Return one row of exact cut points for ``bins`` bins per numeric feature, including features with no values."""
    return quantiles.profile_features(
        Tables(spark, data_dir).flat(), STANDARD_FEATURES.numeric, bins
    )


QUANTILE_PROFILE_SQL = sql.build_statement(
    sql.FLAT,
    sql.baskets(sql.cohort_sql(), voltage_bins=4),
    """SELECT feature, coalesce(max(n_values), 0) AS n_values, max(cut) FILTER (cut_no = 1) AS cut1,
        max(cut) FILTER (cut_no = 2) AS cut2, max(cut) FILTER (cut_no = 3) AS cut3
    FROM unnest(['rate', 'cpu', 'distance', 'temp', 'voltage', 'screen', 'wifiStrength', 'wifiSpeed']) names(feature)
    LEFT JOIN cuts USING (feature) GROUP BY feature""",
)


def bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published bin edges that define labels q1 to q4 for the app."""
    edges_df = (
        Tables(spark, data_dir)
        .app()
        .bins()
        .selectExpr("explode(bins) AS (feature, edges)")
    )
    return edges_df.selectExpr("feature", "posexplode(edges) AS (edge_no, edge)")


BIN_EDGES_SQL = sql.build_statement(
    sql.APP_BASKETS,
    """legends(feature, legend, low, high) AS (VALUES
        ('rate', 'rate', 0, 1), ('cpu', 'cpu', 0, 100), ('temp', 'temperature', 5, 100), ('screen', 'screen', 0, 255),
        ('wifiStrength', 'wifiStrength', -100, 0), ('wifiSpeed', 'wifiSpeed', 0, 'Infinity'::DOUBLE))""",
    """SELECT legend AS feature, (generate_subscripts(edges, 1) - 1)::INT AS edge_no, unnest(edges) AS edge
    FROM (SELECT legend, [low::DOUBLE] || coalesce(found, []) || [high] AS edges
        FROM legends LEFT JOIN (SELECT feature, list(cut ORDER BY cut_no) AS found FROM cuts GROUP BY ALL)
        USING (feature))""",
)


def label_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rate's drain, CPU and voltage bins, using cut points from the full archive."""
    return (
        Tables(spark, data_dir)
        .fleet()
        .labelled.select("rate_id", "label_rate", "label_cpu", "label_voltage")
    )


LABEL_QUANTILE_SQL = sql.build_statement(
    sql.FLEET_BASKETS,
    """SELECT id AS rate_id, max(right(item, 2)) FILTER (item LIKE 'rate=%') AS label_rate,
        max(right(item, 2)) FILTER (item LIKE 'cpu=%') AS label_cpu,
        max(right(item, 2)) FILTER (item LIKE 'voltage=%') AS label_voltage
    FROM items GROUP BY id""",
)


def _format_baskets(cohort: Cohort) -> DataFrame:
    return cohort.labelled.select(
        "rate_id",
        F.array_join(build_item_array(cohort.features.all), ",").alias("items"),
    )


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each of the app's rates to a basket of ``feature=label`` items."""
    return _format_baskets(Tables(spark, data_dir).app())


BUILD_BASKETS_SQL = sql.build_statement(
    sql.APP_BASKETS, "SELECT rate_id, array_to_string(items, ',') AS items FROM baskets"
)


def exclude_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the app's baskets with an exclusion list, ignoring entries that do not name a condition feature."""
    included_features = STANDARD_FEATURES.excluding(
        " cpu,wifiSpeed,mobileNetType,rate,network "
    )
    return _format_baskets(Tables(spark, data_dir).app(features=included_features))


EXCLUDE_FEATURES_SQL = sql.build_statement(
    sql.APP_BASKETS,
    """SELECT id AS rate_id, string_agg(item, ',' ORDER BY place) AS items FROM items
    WHERE split_part(item, '=', 1) NOT IN ('cpu', 'wifiSpeed', 'mobileNetType') GROUP BY id""",
)


def saved_cuts_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare item frequencies in the app's archived and new rates under the same cut points, to show when to refit."""
    tables = Tables(spark, data_dir)
    return mining.saved_cuts_drift(
        spark, tables.rates_path, tables.samples_path, scratch_path(spark, "drift"), APP
    )


SAVED_CUTS_DRIFT_SQL = sql.build_statement(
    sql.FLAT,
    sql.SAMPLE_RATES,
    sql.flat("derived", "fresh"),
    sql.baskets(
        f"""SELECT 0 AS cohort, 'old ' || rate_id AS id, true AS fitted, {sql.FLAT_COLUMNS}
        FROM flat WHERE {sql.RUNS_APP}
        UNION ALL SELECT 0, 'new ' || rate_id, false, {sql.FLAT_COLUMNS} FROM fresh WHERE {sql.RUNS_APP}"""
    ),
    """SELECT item, count(*) FILTER (fitted) AS old_baskets, count(*) FILTER (NOT fitted) AS new_baskets,
        old_baskets / (SELECT nullif(count(*), 0) FROM baskets WHERE fitted) AS old_share,
        new_baskets / (SELECT nullif(count(*), 0) FROM baskets WHERE NOT fitted) AS new_share
    FROM (SELECT fitted, unnest(items) AS item FROM baskets) GROUP BY item""",
)
