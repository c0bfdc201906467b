"""Tests for parsing and ingesting CSV deliveries. All lines, including malformed ones, are synthetic."""

import csv
import datetime
import gzip
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.operators import deliveries
from riskloom.operators.features import packed
from riskloom.plans.features import deliveries_to_features
from riskloom.plans.ingest import ingest_deliveries, ingest_lines
from riskloom.session import setting
from riskloom.sources.local import create_local_df
from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    with_read_counter,
    get_physical_plan,
    to_row_tuples,
)

VALID_LINE = "t1,c1,2024-07-01T10:00:00Z,5,5,airtime,web,0"

EXPECTED_OUTCOMES = {
    VALID_LINE: "accepted",
    ",,,,,,,": "accepted",
    '"","","","","","","",""': "accepted",
    '#t2, c1 ,"2024-07-01 12:00:00+02:00","-1.5e1",+3,"a ""b"", c",x\x1fy,"+1"': "accepted",
    't3,c2,,,,"' + 'long, ""memo"" ' * 20_000 + '",web,': "accepted",
    "": "blank",
    "   ": "blank",
    "\t": "malformed",
    "t1,c1,2024-07": "malformed",
    VALID_LINE + ",": "malformed",
    't1,c1,,5,5,"open,web,0': "malformed",
    't1,c1,,5,5,"a"b,web,0': "malformed",
    't1,c1,,5,5,a"b,web,0': "malformed",
    't1,c1,,5,5, "a",web,0': "malformed",
    CSV_HEADER: "bad_time",
    "t1,c1,2024-02-30 00:00:00,x,x,airtime,web,x": "bad_time",
    "t1,c1,,NaN,x,airtime,web,x": "bad_amount",
    "t1,c1,,5,2 000,airtime,web,x": "bad_value",
    "t1,c1,,5,5,airtime,web,1.0": "bad_flag",
}


def test_each_line_gets_first_matching_outcome(table):
    parsed_df = deliveries.parse_lines(
        table([(line,) for line in EXPECTED_OUTCOMES], "line_text string")
    )
    assert (
        dict(to_row_tuples(parsed_df.select("line_text", "outcome")))
        == EXPECTED_OUTCOMES
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"é\\\t', max_size=5), min_size=8, max_size=8), min_size=20
    ),
    st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_csv_fields_round_trip(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
    lines_df = create_local_df(
        spark, zip(buffer.getvalue().splitlines()), "line_text string"
    )
    expected = [tuple(field or None for field in record) for record in records]
    assert_same_rows(deliveries.parse_lines(lines_df).select("texts.*"), expected)


def test_single_value_widens_inferred_column_type(table):
    lines = [CSV_HEADER, "1,1,,5,5,a,,0", "2,9223372036854775808,,5.5,?,a,,0"]
    parsed_df = deliveries.parse_lines(
        table(enumerate(lines, 1), "line_no int, line_text string")
    )
    report = {
        row[0]: row[2:] for row in to_row_tuples(deliveries.infer_types(parsed_df))
    }
    assert report["TransactionId"] == (0, 2, 0, 0, "bigint", "bigint")
    assert report["CustomerId"] == (0, 1, 1, 0, "double", "bigint")
    assert report["Value"] == (0, 1, 0, 1, "string", "bigint")
    assert report["ChannelId"] == (2, 0, 0, 0, "double", "double")


def test_parsing_uses_no_shuffle_or_python_udf(spark):
    lines_df = spark.range(1).selectExpr("'f' AS file_name", "string(id) AS line_text")
    plan = get_physical_plan(deliveries.accepted_rows(deliveries.parse_lines(lines_df)))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize("split_bytes", ["128m", "20k"])
def test_every_data_line_is_loaded_or_quarantined(spark, tmp_path, split_bytes):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "july +1%.csv").write_text(
        "\n".join([CSV_HEADER, *EXPECTED_OUTCOMES]), encoding="utf-8"
    )
    (input_dir / "packed.csv.gz").write_bytes(
        gzip.compress(f"\ufeff{CSV_HEADER}\r\n{VALID_LINE}\r\n".encode())
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        for _ in range(2):
            loaded_df = ingest_deliveries(spark, str(input_dir), f"{tmp_path}/out")
            accepted = to_row_tuples(loaded_df.drop("file_name"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    assert len(accepted) == 6
    expected_time = datetime.datetime(2024, 7, 1, 10)
    assert (
        "#t2",
        " c1 ",
        expected_time,
        -15.0,
        3.0,
        'a "b", c',
        "x\x1fy",
        1,
    ) in accepted
    assert accepted.count((None,) * 8) == 2
    rejected = {
        line: outcome
        for line, outcome in EXPECTED_OUTCOMES.items()
        if outcome not in ("accepted", "blank")
    }
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert_same_rows(
        quarantine_df, [("july +1%.csv", *reject) for reject in rejected.items()]
    )


def test_columns_are_matched_by_each_file_header(spark, tmp_path):
    def reverse_fields(line):
        return ",".join(reversed(line.split(",")))

    line = "t1,c1,,5,6,tv,web,0"
    files = {
        "usual.csv": [CSV_HEADER, line],
        "reversed.csv": [
            reverse_fields(CSV_HEADER),
            *[reverse_fields(line)] * 500,
            reverse_fields(CSV_HEADER),
        ],
        "wider.csv": [f'"Batch",{CSV_HEADER}', f"7,{line}", line],
        "incomplete.csv": [CSV_HEADER.replace("Amount", "amount"), line, ""],
        "headless.csv": ['a"b', line],
    }
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / name).write_text("\n".join(lines))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "4k"):
        loaded_df = ingest_deliveries(spark, f"{tmp_path}/in", f"{tmp_path}/out").drop(
            "file_name"
        )
    assert_same_rows(loaded_df, [("t1", "c1", None, 5.0, 6.0, "tv", "web", 0)] * 502)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine"),
        [
            ("reversed.csv", reverse_fields(CSV_HEADER), "bad_time"),
            ("wider.csv", line, "malformed"),
            ("incomplete.csv", line, "bad_header"),
            ("headless.csv", line, "bad_header"),
        ],
    )


def test_ingest_writes_both_tables_in_single_pass(table, tmp_path):
    rows = [
        ("a.csv", line_no, line)
        for line_no, line in enumerate([CSV_HEADER, VALID_LINE, "cut"], start=1)
    ]
    lines_df, rows_read = with_read_counter(
        table(rows, "file_name string, line_no int, line_text string")
    )
    output_tables = ingest_lines(lines_df, str(tmp_path))
    assert [df.count() for df in output_tables.values()] == [
        1,
        1,
    ] and rows_read.value == 3


def test_csv_to_features_pipeline_preserves_string_values(spark, tmp_path):
    lines = [
        CSV_HEADER,
        't1," a, ""b"" ",2024-07-03T01:00:00+02:00,10,10,tv,web,0',
        "t2,充值,2024-07-01T23:30:00Z,-5,5,TV,WEB,",
        "t3,lost,soon,1,1,radio,post,0",
    ]
    (tmp_path / "one.csv").write_text("\n".join(lines), encoding="utf-8")
    wide_df = deliveries_to_features(spark, f"{tmp_path}/one.csv", f"{tmp_path}/out")
    assert wide_df.columns[11:] == [
        "product_TV",
        "product_tv",
        "channel_WEB",
        "channel_web",
    ]
    assert_same_rows(
        packed(wide_df).select(
            "CustomerId", "recency", "monetary", "fraud_rate", "products"
        ),
        [(' a, "b" ', 0, 10.0, 0.0, [0, 1]), ("充值", 0, -5.0, 0.0, [1, 0])],
    )
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 1
