"""Shared CTEs for the DuckDB versions of the queries, implemented independently of the Spark code."""

from drainsift.queries.inputs import APP


def build_statement(*parts: str) -> str:
    """Combine CTEs and a final ``SELECT`` into one statement."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def readings_sql(sample: str) -> str:
    """Return a select list that flattens a sample's nine readings into top-level columns."""
    fields = f"{sample}.android_fields"
    return f"""{fields}.cpu_usage AS cpu, {sample}.distance_traveled AS distance,
        {fields}.battery.temperature AS temperature, {fields}.battery.voltage AS voltage,
        {fields}.screen_brightness AS screen, {fields}.network_info.mobile_network_type AS mobile_network,
        {fields}.network_info.network_type AS network, {fields}.network_info.wifi_signal_strength AS wifi_strength,
        {fields}.network_info.wifi_link_speed AS wifi_speed"""


def flat(source: str = "drain_rates", cte_name: str = "flat") -> str:
    """Build a CTE of rates with deduplicated apps and the second sample's device, time and flattened readings."""
    return f"""{cte_name} AS (
        SELECT rate_id, s1, s2, s2.uuid AS uuid, s2.sample_time AS end_time, coalesce(list_distinct(apps), []) AS apps,
            model, os_version, rate, {readings_sql("s2")}
        FROM {source})"""


def trim_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing spaces and control characters."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses a string as a double, yielding null if it is not numeric."""
    pattern = r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"
    return f"CASE WHEN regexp_full_match({trim_sql(expr)}, '{pattern}') THEN TRY_CAST({trim_sql(expr)} AS DOUBLE) END"


FLAT = flat()
FLAT_COLUMNS = "rate, cpu, distance, temperature, voltage, screen, mobile_network, network, wifi_strength, wifi_speed"
RUNS_APP = f"list_contains(apps, '{APP}')"
EXPLODED_APPS = f"{FLAT}, sightings AS (SELECT unnest(apps) AS app, * EXCLUDE (s1, s2, apps) FROM flat)"

MOVED = "CASE WHEN isnan(distance) THEN NULL WHEN distance >= 100 THEN 'yes' WHEN distance < 100 THEN 'no' END"
MOBILE_NETWORK = "if(coalesce(mobile_network, 'null') IN ('null', '0', '16', '18', '19', '30'), 'unknown', mobile_network)"
NETWORK = "if(coalesce(network, 'null') = 'null', 'unknown', network)"


def baskets(
    records_sql: str, voltage_bins: int = 3, more_binned: str = "", more_fixed: str = ""
) -> str:
    """Build the ``cuts``, ``items`` and ``baskets`` CTEs from flat records with ``cohort``, ``id`` and ``fitted``."""
    return f"""records AS ({records_sql}),
    binned AS (
        SELECT cohort, id, fitted, entry[1] AS place, entry[2] AS feature, entry[3] AS bins, entry[4] AS reading
        FROM (SELECT cohort, id, fitted, unnest([
            (1, 'rate', 4, rate),
            (2, 'cpu', 4, if(cpu BETWEEN 0 AND 100, cpu, NULL)),
            (4, 'temp', 4, if(temperature BETWEEN 5 AND 100, temperature, NULL)),
            (5, 'voltage', {voltage_bins}, voltage),
            (6, 'screen', 4, if(screen > -1 AND screen <= 255, screen, NULL)),
            (9, 'wifiStrength', 4, if(wifi_strength BETWEEN -100 AND 0, wifi_strength, NULL)),
            (10, 'wifiSpeed', 4, if(wifi_speed >= 0, wifi_speed, NULL)), {more_binned}]) AS entry FROM records)
        WHERE NOT isnan(entry[4])),
    cuts AS (
        SELECT cohort, feature, cut_no::INT AS cut_no, n_values, reading AS cut
        FROM (SELECT *, row_number() OVER (PARTITION BY cohort, feature ORDER BY reading) AS reading_no,
                count(*) OVER (PARTITION BY cohort, feature) AS n_values
            FROM binned WHERE fitted) JOIN range(1, 4) numbers(cut_no) ON cut_no < bins
        WHERE reading_no = ceil(cut_no * n_values / bins)),
    items AS (
        SELECT cohort, id, place, feature || '=q' || (1 + count(*) FILTER (cut < reading)) AS item
        FROM binned LEFT JOIN cuts USING (cohort, feature) GROUP BY cohort, id, place, feature
        UNION ALL
        SELECT cohort, id, entry[1], entry[2]
        FROM (SELECT cohort, id, unnest([
            (3, 'distance=' || {MOVED}),
            (6, if(screen = -1, 'screen=auto', NULL)),
            (7, 'mobileNetType=' || {MOBILE_NETWORK}),
            (8, 'netType=' || {NETWORK}), {more_fixed}]) AS entry FROM records)
        WHERE entry[2] IS NOT NULL),
    baskets AS MATERIALIZED (
        SELECT * FROM records JOIN (
            SELECT cohort, id, list(item ORDER BY place) AS items, max(item) FILTER (place = 1) AS rate_item,
                list(item ORDER BY item) FILTER (place > 1) AS conditions
            FROM items GROUP BY ALL) USING (cohort, id))"""


def mining_sql(
    source: str = "SELECT cohort, rate_item, conditions FROM baskets",
    support: str = "0.01",
    confidence: str = "0.5",
    min_baskets: int = 1,
    largest: int = 99,
) -> str:
    """Build the per-cohort ``itemsets``, ``frequent_rules``, ``qualifying``, ``covers`` and ``rules`` CTEs."""
    return f"""mined AS (
        SELECT *, {confidence}::DOUBLE AS confident, count(*) OVER (PARTITION BY cohort) AS n,
            greatest({min_baskets}, ceil({support}::DOUBLE * count(*) OVER (PARTITION BY cohort))) AS enough
        FROM ({source})),
    held AS (
        SELECT cohort, n, enough, confident, rate_item, []::VARCHAR[] AS members, conditions AS rest FROM mined
        UNION ALL
        SELECT cohort, n, enough, confident, rate_item, list_append(members, rest[taken]), rest[taken + 1:]
        FROM (SELECT *, generate_subscripts(rest, 1) AS taken FROM held WHERE len(members) < {largest})
        QUALIFY count(*) OVER (PARTITION BY cohort, members, rest[taken]) >= enough),
    outcomes AS MATERIALIZED (
        SELECT cohort, n, enough, confident, members, rate_item AS consequent, count(*) AS baskets
        FROM held GROUP BY ALL),
    itemsets AS (
        SELECT cohort, n, members, array_to_string(members, ',') AS items, sum(baskets)::BIGINT AS baskets
        FROM outcomes WHERE len(members) > 0 GROUP BY ALL),
    frequent_rules AS (
        SELECT *, array_to_string(members, ',') AS antecedents,
            baskets / sum(baskets) OVER (PARTITION BY cohort, members) AS confidence
        FROM outcomes QUALIFY baskets >= enough AND consequent IS NOT NULL),
    qualifying AS (SELECT * FROM frequent_rules WHERE len(members) > 0 AND confidence >= confident),
    covers AS (
        SELECT cohort, consequent, own.members, general.members AS cover
        FROM qualifying own JOIN qualifying general USING (cohort, consequent, confidence)
        WHERE len(general.members) < len(own.members) AND list_has_all(own.members, general.members)),
    rules AS MATERIALIZED (SELECT * FROM qualifying ANTI JOIN covers USING (cohort, consequent, members))"""


def cohort_sql(predicate: str = "true", fitted: str = "true") -> str:
    """Return a query that selects one cohort's records as input to :func:`baskets`."""
    return f"SELECT 0 AS cohort, rate_id AS id, {fitted} AS fitted, * FROM flat WHERE {predicate}"


APP_BASKETS = f"{FLAT}, {baskets(cohort_sql(RUNS_APP))}"
APP_RULES = f"{APP_BASKETS}, {mining_sql()}"
FLEET_BASKETS = f"{FLAT}, {baskets(cohort_sql())}"
WITH_RATE_AS_ITEM = "SELECT cohort, NULL::VARCHAR AS rate_item, list_sort(items) AS conditions FROM baskets"

ANDROID = "android AS (SELECT * FROM device_samples WHERE length(uuid) <= 16)"


def pairs_sql(source: str) -> str:
    """Build the ``pairs`` CTE, which pairs each sample in ``source`` with the same device's previous sample."""
    return f"""pairs AS (
        SELECT sample_id AS pair_id, lag(upload) OVER (PARTITION BY uuid ORDER BY sample_time, sample_id) AS s1,
            upload AS s2
        FROM {source} upload QUALIFY s1 IS NOT NULL)"""


def derived_rates_sql(source: str, cte_name: str = "derived") -> str:
    """Build a CTE that computes drain rates from the pairs in ``source``, with an as-of join to registrations."""
    return f"""{cte_name} AS (
        SELECT pair_id AS rate_id, s1, s2,
            (s1.battery_level - s2.battery_level)
                / ((epoch_us(s2.sample_time) - epoch_us(s1.sample_time)) / 1e6) AS rate,
            list_sort(list_distinct(coalesce(s1.apps, []) || coalesce(s2.apps, []))) AS apps, model, os_version
        FROM {source} LEFT JOIN registrations known ON known.uuid = s2.uuid AND reg_time <= s2.sample_time
        WHERE s1.battery_state = 'discharging' AND s2.battery_state = 'discharging' AND s2.sample_time > s1.sample_time
        QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY reg_time DESC, reg_id DESC) = 1)"""


SAMPLE_RATES = f"{ANDROID}, {pairs_sql('android')}, {derived_rates_sql('pairs')}"

PARSED_LINES = f"""fields AS (
        SELECT *, {trim_sql("line_text")} AS line, string_split(line, ';') AS field FROM reading_lines),
    parsed AS (
        SELECT line_id, file_name, {parse_number_sql("field[1]")} AS rate, {parse_number_sql("field[2]")} AS cpu,
            {parse_number_sql("field[3]")} AS distance, {parse_number_sql("field[4]")} AS temperature, {parse_number_sql("field[5]")} AS voltage,
            {parse_number_sql("field[6]")} AS screen, field[7] AS mobile_network, field[8] AS network,
            {parse_number_sql("field[9]")} AS wifi_strength, {parse_number_sql("field[10]")} AS wifi_speed,
            CASE WHEN coalesce(line, '') = '' THEN 'blank' WHEN len(field) < 10 THEN 'short'
                WHEN list_count([rate, cpu, distance, temperature, voltage, screen, wifi_strength, wifi_speed]) < 8
                THEN 'bad_number' ELSE 'good' END AS kind
        FROM fields)"""
