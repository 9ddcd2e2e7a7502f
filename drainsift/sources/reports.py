"""Readers and writers for published reports: rules as JSON, and app counts as JSON or TSV.

Spark renders each rule or app as a separate line, so a full report is never held in a single row or in memory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drainsift.sources.files import Files, escape_glob

_RULE_SCHEMA = "antecedents array<string>, consequents array<string>, confidence double"
_REPORT_SUFFIX = "]}"
_STRIP_LEADING_COMMA = "trim(LEADING ',' FROM value)"


def rule_fields() -> list[Column]:
    """Return the report columns for a rule: ``antecedents``, ``consequents`` and ``confidence``."""
    return [
        F.col("antecedents"),
        F.array("consequent").alias("consequents"),
        F.col("confidence"),
    ]


def write_rule_report(
    header_df: DataFrame, sorted_rules_df: DataFrame, path: str
) -> None:
    """Write one JSON document: the columns of the single ``header_df`` row, then a ``rules`` array in input order."""
    prefix = header_df.select(_report_prefix(header_df.columns)).first()[0]
    lines_df = sorted_rules_df.select(F.to_json(F.struct(*rule_fields())))
    Files(header_df.sparkSession, path).write_document(
        path, lines_df, f"{prefix}\n", ",", f"{_REPORT_SUFFIX}\n"
    )


def write_rule_reports(
    headers_df: DataFrame, rules_df: DataFrame, key: str, folder: str
) -> None:
    """Write ``<key>.json`` for each header row, with that key's rules ordered by the 1-based ``place`` column."""
    document_id = F.col(key).alias("document")
    prefix = _report_prefix([column for column in headers_df.columns if column != key])
    rule_line = F.concat(
        F.when(F.col("place") > 1, ",").otherwise(""),
        F.to_json(F.struct(*rule_fields())),
    )
    lines_df = (
        headers_df.select(document_id, F.lit(0).alias("line_no"), prefix.alias("line"))
        .union(rules_df.select(document_id, "place", rule_line))
        .union(headers_df.select(document_id, F.lit(2**63 - 1), F.lit(_REPORT_SUFFIX)))
    )
    Files(headers_df.sparkSession, folder).write_documents(folder, lines_df, ".json")


def list_complete_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` of each fully written report in a folder, identified by its closing line."""
    return (
        spark.read.text(folder)
        .filter(F.col("value") == _REPORT_SUFFIX)
        .select("_metadata.file_name")
    )


def read_report_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read the rules from a report or a folder of reports, each with its source ``file_name``."""
    lines_df = spark.read.text(path).select(
        "_metadata.file_name", F.expr(_STRIP_LEADING_COMMA).alias("line")
    )
    rules_df = lines_df.filter(F.col("line").startswith('{"antecedents"'))
    return rules_df.select(
        "file_name", F.inline(F.array(F.from_json("line", _RULE_SCHEMA)))
    ).select(
        "file_name",
        "antecedents",
        F.get("consequents", 0).alias("consequent"),
        "confidence",
    )


def write_counts_json(counts_df: DataFrame, path: str) -> None:
    """Write a single JSON object that maps ``app`` to ``records``."""
    entry_json = F.to_json(F.create_map("app", "records"))
    lines_df = counts_df.select(entry_json.substr(F.lit(2), F.length(entry_json) - 2))
    Files(counts_df.sparkSession, path).write_document(
        path, lines_df, "{\n", ",", "}\n"
    )


def read_counts_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the app counts written by :func:`write_counts_json`."""
    entries_df = spark.read.text(path).filter(~F.col("value").isin("{", "}"))
    counts_df = _parse_app_counts(
        entries_df.select(F.expr(_STRIP_LEADING_COMMA).alias("value")), ":"
    )
    # Decode the app name as a JSON value, because the parser limits the length of keys.
    return counts_df.selectExpr(
        "from_json(concat('[', app, ']'), 'array<string>')[0] AS app", "records"
    )


def write_counts_tsv(
    sorted_counts_df: DataFrame, folder: str, escaped: bool = False
) -> None:
    """Write ``app`` and ``records`` as headerless, LF-terminated TSV part files, preserving the input order.

    App names are written verbatim by default, so a name containing a line feed spans multiple lines. If ``escaped`` is
    set, "%" and line feeds are encoded as "%25" and "%0A", so each entry takes exactly one line.
    """
    app_name = (
        F.expr(r"replace(replace(app, '%', '%25'), '\n', '%0A')")
        if escaped
        else F.col("app")
    )
    lines_df = sorted_counts_df.select(
        F.concat_ws("\t", app_name, F.col("records").cast("string"))
    )
    Files(sorted_counts_df.sparkSession, folder).write_parts(folder, lines_df)


def read_counts_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the app counts written by :func:`write_counts_tsv` with ``escaped=True``, splitting on the last tab."""
    part_paths = [
        escape_glob(part) for part in Files(spark, folder).listed_parts(folder)
    ]
    counts_df = _parse_app_counts(spark.read.text(part_paths, lineSep="\n"), "\t")
    return counts_df.withColumn(
        "app", F.expr(r"replace(replace(app, '%0A', '\n'), '%25', '%')")
    )


def _parse_app_counts(lines_df: DataFrame, separator: str) -> DataFrame:
    count_text = F.substring_index("value", separator, -1)
    app = F.left("value", F.length("value") - F.length(count_text) - 1)
    record_count = F.coalesce(
        count_text.try_cast("long"),
        F.raise_error(F.concat(F.lit("a line without a count: "), "value")),
    )
    return lines_df.select(app.alias("app"), record_count.alias("records"))


def _report_prefix(columns: list[str]) -> Column:
    """Build a report's JSON text up to and including the opening bracket of the ``rules`` array."""
    empty_report = F.to_json(
        F.struct(*columns, F.array().cast("array<int>").alias("rules"))
    )
    return F.left(empty_report, F.length(empty_report) - len(_REPORT_SUFFIX))
