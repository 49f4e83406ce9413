"""Tests for reading source tables and delivered files."""

import csv
import datetime
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from holdfast import CustomerBase, Store
from holdfast.operators.validation import filter_summary_to_known_customers
from holdfast.plans.ingestion import queries
from holdfast.sources import schemas
from holdfast.sources.deliveries import parse_delivery, read_lines
from holdfast.sources.tables import RAW_TABLES, InputFolder
from tests.support import (
    assert_rows_equal,
    configured,
    connect_duckdb,
    parse_date,
    make_raw_file_lines,
    make_snapshot_row,
    table,
    write_tables,
)


def test_csv_columns_are_matched_by_header(spark, tmp_path):
    (tmp_path / "calls.csv").write_text(
        "Call_Type,unique_customer_identifier,event_date,hold_time_seconds,talk_time_seconds\n"
        '"Tech, ""2nd"" line",a,2024-01-05,NA,61\n'
        "None,b,null,0,\n"
    )
    assert_rows_equal(
        InputFolder(spark, tmp_path).read("calls"),
        [
            ("a", parse_date("2024-01-05"), 'Tech, "2nd" line', 61.0, None),
            ("b", None, None, None, 0.0),
        ],
    )


# Synthetic reasons covering every character that requires CSV quoting.
CEASE_REASONS = [
    "moving house\nnext month",
    'said "no, thanks"\n\n',
    " back\\slash, é\\",
    "a\r\nb",
    '#"',
]


def write_csv(path, schema, rows):
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([schema, *rows])


def test_csv_and_parquet_sources_load_identical_rows(spark, tmp_path):
    ceases = [
        ("a", parse_date("2024-03-04"), None, reason, reason)
        for reason in CEASE_REASONS
    ]
    tables = {"customer_info": [make_snapshot_row("a", "2024-01-01")], "cease": ceases}
    write_tables(tmp_path / "parquet", tables)
    (tmp_path / "csv").mkdir()
    for name, schema in RAW_TABLES.items():
        write_csv(tmp_path / "csv" / f"{name}.csv", schema, tables.get(name, []))
    summaries = []
    for file_format in ("csv", "parquet"):
        output_dir = str(tmp_path / f"from_{file_format}")
        summaries.append(
            queries.load_raw_sources(spark, str(tmp_path / file_format), output_dir)
        )
        assert_rows_equal(Store(spark, output_dir).read("cease"), ceases)
    assert_rows_equal(*summaries)


def test_single_line_mode_fails_on_multiline_record(spark, tmp_path):
    inputs = InputFolder(spark, tmp_path, one_line_records=True)
    write_csv(
        tmp_path / "cease.csv", schemas.CEASE, [("a", None, None, 'one, "line"', None)]
    )
    assert inputs.read("cease").first().reason_description == 'one, "line"'
    write_csv(
        tmp_path / "cease.csv",
        schemas.CEASE,
        [("a", None, None, CEASE_REASONS[0], None)],
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        inputs.read("cease").select("unique_customer_identifier").collect()


def test_partial_and_invalid_dates_parse_as_null(spark, tmp_path):
    dates = ["2024", "2024-03", "2024-02-30", "2024-03-04", "2024-03-05 10:00:00"]
    write_csv(
        tmp_path / "cease.csv",
        schemas.CEASE,
        [("a", date, "", "", "") for date in dates],
    )
    cease_dates_df = (
        InputFolder(spark, tmp_path).read("cease").select("cease_placed_date")
    )
    assert_rows_equal(
        cease_dates_df,
        [(None,)] * 3 + [(parse_date("2024-03-04"),), (parse_date("2024-03-05"),)],
    )


def test_csv_integer_columns_accept_decimal_notation(spark, tmp_path):
    header = ",".join(schemas.CUSTOMER_INFO)
    (tmp_path / "customer_info.csv").write_text(
        f"{header}\na,2024-01-01,,,,-3.0,,,,,,12\n"
    )
    expected = make_snapshot_row("a", "2024-01-01", ooc_days=-3, tenure_days=12)
    assert_rows_equal(InputFolder(spark, tmp_path).read("customer_info"), [expected])


def test_mismatched_parquet_types_are_cast_to_schema(spark, tmp_path):
    values = ["a", datetime.datetime(2024, 1, 5, 23, 30), 1.5, "n/a"]
    arrow_table = pa.Table.from_pylist([dict(zip(schemas.DAILY_USAGE, values))])
    pq.write_table(arrow_table, tmp_path / "usage.parquet")
    usage_df = InputFolder(spark, tmp_path, cast_types=True).read("daily_usage")
    assert_rows_equal(usage_df, [("a", parse_date("2024-01-05"), "1.5", "n/a")])


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="cease"):
        InputFolder(spark, tmp_path).read("cease")


def test_validated_sources_can_replace_raw_sources(
    spark, like_a_cluster, awkward_dir, tmp_path
):
    (tmp_path / "calls").mkdir()  # Simulate a directory left by an interrupted write.
    summary_df = queries.load_raw_sources(spark, awkward_dir, str(tmp_path))
    raw = CustomerBase(spark, awkward_dir)
    validated = CustomerBase(spark, str(tmp_path))
    known_ids = {row[0] for row in raw.customer_info.collect()}
    for name in ("calls", "cease"):
        expected = [
            row for row in raw.inputs.read(name).collect() if row[0] in known_ids
        ]
        actual = validated.inputs.read(name).collect()
        assert Counter(map(repr, actual)) == Counter(map(repr, expected))
    for source in summary_df.collect():
        assert validated.inputs.read(source.source_name).count() == source.rows_kept
    assert_rows_equal(validated.master, raw.master)
    assert_rows_equal(
        validated.recent_usage,
        filter_summary_to_known_customers(raw.recent_usage, raw.customers),
    )


def test_rejected_lines_include_raw_text_and_reason(spark):
    # Synthetic, deliberately malformed lines.
    expected_reasons = {
        'a,2024-01-05,"Tech,1,1': "broken quoting",
        'a,2024-01-05,"Tech" ,1,1': "broken quoting",
        "a,2024-01-05,Tech,1": "wrong number of fields",
        "a,2024-01-05,Tech,1,1,": "wrong number of fields",
        "a,2023-02-29,Tech,1,1": "unreadable event_date",
        "a,2024-01-05,Tech,1,4 min": "unreadable hold_time_seconds",
    }
    valid_line = '" a ",2024-02-29,"""Tech"", é","NaN",-1.5'
    lines_df = table(
        spark,
        "calls_csv",
        make_raw_file_lines("f.csv", *expected_reasons, "", valid_line, valid_line),
    )
    accepted_df, rejected_df = parse_delivery(lines_df, schemas.CALLS)
    assert_rows_equal(
        rejected_df.select("line_text", "reason"), expected_reasons.items()
    )
    assert_rows_equal(
        accepted_df, [(" a ", parse_date("2024-02-29"), '"Tech", é', None, -1.5)] * 2
    )


@pytest.mark.parametrize("source", ["calls_csv", "cease_csv"])
def test_every_line_is_accepted_quarantined_or_skipped(
    spark, awkward_dir, tmp_path, source
):
    accepted_df = getattr(queries, f"read_{source}")(spark, awkward_dir, str(tmp_path))
    quarantined = (
        Store(spark, str(tmp_path)).read("quarantine").drop("reason").collect()
    )
    lines = InputFolder(spark, awkward_dir).read(source).collect()
    skipped = [line for line in lines if line.line_no == 1 or not line.line_text]
    assert quarantined and set(quarantined) <= set(lines)
    assert accepted_df.count() + len(quarantined) + len(skipped) == len(lines)


def test_files_are_split_into_numbered_lines(spark, tmp_path):
    (tmp_path / "unix.csv").write_bytes(b"header\none\n\ntwo\n")
    (tmp_path / "windows.csv").write_bytes(b"header\r\nthree")
    assert_rows_equal(
        read_lines(spark, str(tmp_path)).filter("line_no > 1"),
        [("unix.csv", 2, "one"), ("unix.csv", 3, ""), ("unix.csv", 4, "two")]
        + [("windows.csv", 2, "three")],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_source_profile_has_exact_row_counts_and_approximate_distinct_counts(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    date_columns = {
        "customer_info": "datevalue",
        "cease": "cease_placed_date",
        "calls": "event_date",
        "daily_usage": "calendar_date",
    }
    exact_counts_sql = " UNION ALL ".join(
        f"""SELECT '{source}', {period}, count(*), count(DISTINCT unique_customer_identifier)
            FROM {source} GROUP BY ALL"""
        for source, column in date_columns.items()
        for period in ("'all'", f"coalesce(strftime({column}, '%Y-%m'), 'undated')")
    )
    expected = sorted(connect_duckdb(data_dir).sql(exact_counts_sql).fetchall())
    profile = sorted(queries.approx_source_profile(spark, data_dir).collect())
    assert [row[:3] for row in profile] == [row[:3] for row in expected]
    for estimate, exact in zip(profile, expected):
        assert abs(estimate[3] - exact[3]) <= max(0.05 * exact[3], 2)


def test_source_profile_reports_empty_sources(spark, empty_dir):
    sources = "customer_info", "cease", "calls", "daily_usage"
    expected = [(source, "all", 0, 0) for source in sources]
    assert_rows_equal(queries.approx_source_profile(spark, empty_dir), expected)


def test_line_numbers_are_preserved_across_input_partitions(spark, tmp_path):
    (tmp_path / "large.csv").write_text("".join(f"line {n}\n" for n in range(1, 501)))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines_df = read_lines(spark, str(tmp_path))
    assert_rows_equal(lines_df, [("large.csv", n, f"line {n}") for n in range(1, 501)])
