"""Parsing externally delivered CSV files into typed records and rejected lines.

Spark's CSV reader silently repairs broken quoting and pads short lines. Every delivered line must
be accounted for, so each one is validated against the record format instead.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.parsing import parse_date, parse_decimal, nullify_missing_token
from holdfast.operators.ranking import with_row_numbers
from holdfast.sources.schemas import DELIVERED_LINES, Schema

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_PARSERS = {"string": str, "date": parse_date, "double": parse_decimal}


class ParsedDelivery(NamedTuple):
    """The accepted typed records, and the raw rejected lines with a `reason` column."""

    accepted: DataFrame
    rejected: DataFrame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of delivered files as numbered lines. Large files can be split across tasks."""
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_name AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS in_block",
        r"regexp_replace(value, r'\r\z', '') AS line_text",
    )
    numbered_df = with_row_numbers(lines_df, ["file_name"], ["block", "in_block"])
    return numbered_df.selectExpr("file_name", "position AS line_no", "line_text")


def parse_delivery(lines_df: DataFrame, schema: Schema) -> ParsedDelivery:
    """Split delivered lines into records matching `schema` and rejected lines, without a shuffle.

    Headers and empty lines are skipped. A line is rejected for broken quoting, for the wrong
    number of fields, or for a date or number that is present but cannot be parsed.
    """
    fields_df = lines_df.filter("line_no <> 1 AND line_text <> ''").selectExpr(
        *DELIVERED_LINES,
        # As a generator, the split runs once per line rather than once per filter that uses it.
        rf"""inline(array(struct(
            line_text RLIKE r'\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z' AS well_quoted,
            regexp_extract_all(line_text || ',', r'\G({_CSV_FIELD_PATTERN}),', 1) AS fields)))""",
    )
    unquoted_df = fields_df.selectExpr(
        "*",
        *(
            f"{_unquote_field_expr(f'get(fields, {i})')} AS {name}"
            for i, name in enumerate(schema)
        ),
    )
    parse_exprs = {name: _PARSERS[dtype](name) for name, dtype in schema.items()}
    parse_error_clauses = " ".join(
        f"WHEN {name} IS NOT NULL AND {expr} IS NULL THEN 'unreadable {name}'"
        for name, expr in parse_exprs.items()
        if schema[name] != "string"
    )
    validated_df = unquoted_df.selectExpr(
        "*",
        f"""CASE WHEN NOT well_quoted THEN 'broken quoting'
                 WHEN size(fields) <> {len(schema)} THEN 'wrong number of fields'
                 {parse_error_clauses} END AS reason""",
    )
    typed_columns = (f"{expr} AS {name}" for name, expr in parse_exprs.items())
    return ParsedDelivery(
        accepted=validated_df.filter("reason IS NULL").selectExpr(*typed_columns),
        rejected=validated_df.filter("reason IS NOT NULL").select(
            *DELIVERED_LINES, "reason"
        ),
    )


def _unquote_field_expr(field: str) -> str:
    unquoted_expr = (
        f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    )
    return nullify_missing_token(
        f"""IF(startswith({field}, '"'), {unquoted_expr}, {field})"""
    )
