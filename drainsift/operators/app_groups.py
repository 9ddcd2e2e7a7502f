"""Group process names that belong to the same app, based on co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drainsift.functions.readings import distinct_apps
from drainsift.operators.components import symmetrise_edges, connected_components
from drainsift.operators.lookup import LookupTable, lookup_join
from drainsift.session import repartition_by_keys
from drainsift.workspace import checkpoint

# Candidate generation for an app skips lists longer than this multiple of the app's mean list length.
_LONG_LIST_FACTOR = 4
# Number of app names per chunk when a list is split across tasks for candidate generation.
_NAMES_PER_CHUNK = 64

_PAIR_COLUMNS = ["app", "n", "partner", "partner_n"]


def find_similar_app_pairs(
    rates: DataFrame, min_records: int = 5, weight: str | None = None
) -> DataFrame:
    """Return (``app``, ``partner``) pairs with at least ``min_records`` shared records and Jaccard similarity >= 0.5.

    This is an exact filter-and-verify similarity join, which avoids counting every pair in each list.

    * Identical lists are deduplicated and weighted by their count.
    * A partner is at most twice as frequent, so each app is only compared with apps in that frequency range.
    * Each app skips its unusually long lists, which account for less than a quarter of its records. A partner shares at
      least half of its records, so it still appears in at least a quarter. Only the few apps that do become candidates.
    * Only the candidate pairs are then counted in the skipped lists.

    If ``weight`` is given, it names the column with the number of records each row represents.
    """
    app_lists = _with_frequent_members(_explode_app_lists(rates, weight), min_records)
    candidates = LookupTable(_generate_candidate_pairs(app_lists), ["app"], "n")
    long_list_members = app_lists.filter(
        "length > array_min(members.longest)"
    ).selectExpr("list_id", "records", "length", "inline(members)")
    skipped_occurrences = long_list_members.filter("length > longest").select(
        "app", "list_id", "records"
    )
    partner_occurrences = long_list_members.selectExpr("list_id", "app AS partner")
    long_list_matches = candidates.join(skipped_occurrences).join(
        partner_occurrences, ["list_id", "partner"], "left_semi"
    )
    return (
        candidates.rows.unionByName(
            long_list_matches.select(*_PAIR_COLUMNS, F.col("records").alias("shared"))
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
        .filter(f"shared >= {min_records} AND {_jaccard_threshold_sql('shared')}")
        .select("app", "partner")
    )


def find_process_groups(rates: DataFrame, min_records: int = 5) -> DataFrame:
    """Return each linked ``app`` with its degree (``links``) and the name and size of its connected component.

    Apps that occur in exactly the same lists are equivalent: they link to each other and have the same other
    neighbours. Only one representative per equivalence class enters the similarity join, so the edges among the
    thousands of processes in a single bundle are never materialised.
    """
    occurrences = _explode_app_lists(rates)
    app_digests, app_classes = _group_equivalent_apps(occurrences, min_records)
    representatives = lookup_join(
        occurrences,
        app_classes.selectExpr("node AS app", "n"),
        ["app"],
        "n",
        "left_semi",
    )
    representative_lists = representatives.groupBy("list_id", "records").agg(
        F.collect_list("app").alias("apps")
    )
    edges = checkpoint(
        find_similar_app_pairs(representative_lists, min_records, "records")
    )

    neighbours = lookup_join(
        symmetrise_edges(edges),
        app_classes.selectExpr("node AS neighbour", "twins", "n"),
        ["neighbour"],
        "n",
    )
    linked_classes = checkpoint(
        app_classes.join(
            neighbours.groupBy("node").agg(F.sum("twins").alias("others")),
            "node",
            "left",
        )
        .join(connected_components(edges), "node", "left")
        .selectExpr(
            "lists",
            "twins",
            "coalesce(component, node) AS group_name",
            "twins - 1 + nvl(others, 0) AS links",
        )
        .filter("links > 0")
    )
    group_sizes = linked_classes.groupBy("group_name").agg(
        F.sum("twins").alias("group_size")
    )
    classes_with_group_size = lookup_join(
        linked_classes, group_sizes, ["group_name"], "group_size"
    )
    return lookup_join(app_digests, classes_with_group_size, ["lists"], "twins").select(
        "app", "group_name", "group_size", "links"
    )


def _explode_app_lists(rates: DataFrame, weight: str | None = None) -> DataFrame:
    """Return one row per ``app`` in each distinct list, with the list's ``list_id``, ``records`` and ``length``."""
    record_count = F.sum(weight) if weight else F.count("*")
    app_lists = rates.groupBy(
        F.sort_array(distinct_apps(F.col("apps"))).alias("apps")
    ).agg(record_count.alias("records"))
    app_lists = checkpoint(
        app_lists.withColumn("list_id", F.monotonically_increasing_id())
    )
    return app_lists.selectExpr(
        "list_id", "records", "size(apps) AS length", "explode(apps) AS app"
    )


def _group_equivalent_apps(
    occurrences: DataFrame, min_records: int
) -> tuple[DataFrame, DataFrame]:
    """Group frequent apps that occur in exactly the same lists into equivalence classes.

    Returns two DataFrames: each ``app`` with a 128-bit digest of its ``lists``, and each digest with its smallest app
    name (``node``) and class size (``twins``).
    """
    digest = F.expr(
        "concat_ws(' ', bit_xor(xxhash64(1, list_id)), bit_xor(xxhash64(2, list_id))) AS lists"
    )
    app_digests = occurrences.groupBy("app").agg(digest, F.sum("records").alias("n"))
    app_digests = checkpoint(app_digests.filter(F.col("n") >= min_records))
    return app_digests, checkpoint(
        app_digests.groupBy("lists", "n").agg(
            F.min("app").alias("node"), F.count("*").alias("twins")
        )
    )


def _with_frequent_members(occurrences: DataFrame, min_records: int) -> DataFrame:
    """Return each distinct list with its ``records``, ``length`` and frequent ``members``, in ascending frequency.

    Each member is a struct of the ``app``, its record count ``n``, and ``longest``, the maximum list length used to
    generate its candidates.
    """
    max_list_length = F.expr(
        f"{_LONG_LIST_FACTOR} * sum(records * length) / sum(records) AS longest"
    )
    frequent_apps = (
        occurrences.groupBy("app")
        .agg(F.sum("records").alias("n"), max_list_length)
        .filter(F.col("n") >= min_records)
    )
    members = F.sort_array(F.collect_list(F.struct("n", "app", "longest"))).alias(
        "members"
    )
    return checkpoint(
        lookup_join(occurrences, frequent_apps, ["app"], "n")
        .groupBy("list_id", "records", "length")
        .agg(members)
    )


def _generate_candidate_pairs(app_lists: DataFrame) -> DataFrame:
    """Return pairs that would meet the Jaccard threshold if they also shared every record skipped by the rarer app."""
    chunk_sql = f"slice(members, 1, {_NAMES_PER_CHUNK})"
    chunks = (
        app_lists.selectExpr(
            "*", f"explode(sequence(1, size(members), {_NAMES_PER_CHUNK})) AS start"
        )
        .withColumn("members", F.expr("slice(members, start, size(members))"))
        .filter(f"length <= array_max({chunk_sql}.longest)")
    )
    return (
        repartition_by_keys(chunks, "list_id", "start")
        .selectExpr("*", f"posexplode({chunk_sql}) AS (place, member)")
        .filter("length <= member.longest")
        .selectExpr(
            "member.*",
            "records",
            "explode(slice(members, place + 2, size(members))) AS commoner",
        )
        .filter("commoner.n <= 2 * n")
        .selectExpr("*", "commoner.app AS partner", "commoner.n AS partner_n")
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("records").alias("shared"))
        .filter(_jaccard_threshold_sql(f"shared + n div {_LONG_LIST_FACTOR}"))
    )


def _jaccard_threshold_sql(overlap_sql: str) -> str:
    return f"2 * ({overlap_sql}) >= n + partner_n - ({overlap_sql})"
