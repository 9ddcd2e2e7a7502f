"""The ten-column delimited format for flat samples: no header, no quoting, extra fields ignored.

Spark's CSV reader is not used, because it strips quotes, skips blank lines and reads empty strings as null.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from drainsift.functions.text import all_numeric, trim_text
from drainsift.operators.lookup import lookup_join
from drainsift.sources import schemas
from drainsift.sources.records import read_records

FIELDS = schemas.FLAT_SAMPLE.names
_NUMERIC_FIELDS = [
    field.name for field in schemas.FLAT_SAMPLE if field.dataType == DoubleType()
]
_STRING_FIELDS = [name for name in FIELDS if name not in _NUMERIC_FIELDS]
_PARSE_ERRORS = ("blank", "short", "bad_number")


class BadLineError(ValueError):
    """Raised when a strict load cannot parse a line as a flat sample."""


def read_lines(
    spark: SparkSession, path: str, source_format: str = "text"
) -> DataFrame:
    """Read ``line_id``, ``file_name`` and ``line_text`` from ``text`` files or a ``parquet`` table of lines."""
    if source_format == "parquet":
        return read_records(spark, path, schemas.TEXT_LINE)
    if source_format != "text":
        raise ValueError(f"lines come as 'text' or 'parquet', not as {source_format!r}")
    return _read_numbered_lines(spark, path)


def parse_lines(lines_df: DataFrame, separator: str = ",") -> DataFrame:
    """Split each line into ``fields`` and set ``fault`` to ``blank``, ``short``, ``bad_number``, or null if valid."""
    if not separator:
        raise ValueError("the separator must not be empty")
    fields = F.split(
        trim_text(F.coalesce("line_text", F.lit(""))),
        re.escape(separator),
        len(FIELDS) + 1,
    )
    parse_error = (
        F.when(F.expr("fields = array('')"), "blank")
        .when(F.size("fields") < len(FIELDS), "short")
        .when(
            ~all_numeric(
                *[
                    F.expr(f"get(fields, {FIELDS.index(name)})")
                    for name in _NUMERIC_FIELDS
                ]
            ),
            "bad_number",
        )
    )
    # Wrap the split in a generator so predicate pushdown does not inline and re-evaluate it in downstream filters.
    return lines_df.withColumn("fields", F.explode(F.array(fields))).withColumn(
        "fault", parse_error
    )


def select_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines as typed flat samples, with the source location columns first."""
    cast_exprs = [
        f"try_cast(get(fields, {index}) AS {field.dataType.simpleString()}) AS {field.name}"
        for index, field in enumerate(schemas.FLAT_SAMPLE)
    ]
    return parsed_df.filter("fault IS NULL").selectExpr(
        "* EXCEPT (line_text, fields, fault)", *cast_exprs
    )


def select_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their source location, raw text and parse error."""
    return parsed_df.filter(F.col("fault").isNotNull()).select(
        "file_name", "line_id", "line_text", "fault"
    )


def require_valid_lines(parsed_df: DataFrame) -> None:
    """Raise :class:`BadLineError` if any lines are invalid, identifying one of them."""
    if invalid_row := select_invalid_lines(parsed_df).first():
        raise BadLineError(
            f"line {invalid_row.line_id} of {invalid_row.file_name} is not a flat sample ({invalid_row.fault})"
        )


def audit_files(parsed_df: DataFrame) -> DataFrame:
    """Report each file's line counts by parse result, first invalid line, and whether a strict load would succeed."""
    first_invalid_line = F.min(F.when(F.col("fault").isNotNull(), F.col("line_id")))
    return parsed_df.groupBy("file_name").agg(
        *[
            F.count_if(F.col("fault") == parse_error).alias(f"{parse_error}_lines")
            for parse_error in _PARSE_ERRORS
        ],
        F.count_if(F.col("fault").isNull()).alias("good_lines"),
        first_invalid_line.alias("first_bad_line"),
        (F.count("fault") == 0).alias("loadable"),
    )


def fits_format(separator: str) -> Column:
    """Return a predicate that no string field contains the separator or a line break, as the format has no quoting."""
    return ~F.concat_ws("\0", *_STRING_FIELDS).rlike(f"{re.escape(separator)}|[\r\n]")


def format_line(separator: str) -> Column:
    """Serialize a flat sample. The format has no nulls, so null numbers become ``NaN`` and null strings ``null``."""
    null_markers = {
        name: "NaN" if name in _NUMERIC_FIELDS else "null" for name in FIELDS
    }
    return F.concat_ws(
        separator,
        *[
            F.coalesce(F.col(name).cast("string"), F.lit(null_markers[name]))
            for name in FIELDS
        ],
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with per-file line numbers. A first pass counts lines per split to avoid shuffling the text."""
    split_keys = ["file_path", "file_block_start"]
    lines_df = spark.read.text(path).selectExpr(
        *[f"_metadata.{name}" for name in split_keys],
        "monotonically_increasing_id() AS seen",
        "value",
    )
    split_stats_df = lines_df.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.max("seen").alias("last_seen")
    )
    offsets_df = split_stats_df.selectExpr(
        *split_keys,
        "lines",
        "sum(lines) OVER (PARTITION BY file_path ORDER BY file_block_start) - last_seen AS shift",
    )
    joined_df = lookup_join(lines_df, offsets_df, split_keys, "lines")
    return joined_df.selectExpr(
        "seen + shift AS line_id", "file_path AS file_name", "value AS line_text"
    )
