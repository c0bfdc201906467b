"""Tests for table I/O, scratch space and persisted state. The CSV data is synthetic."""

import datetime
import math
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from riskloom.schema import REQUESTS_SCHEMA, MissingColumnsError
from riskloom.session import setting
from riskloom.sources import storage
from riskloom.sources.local import TooManyRowsError, collect_bounded
from riskloom.sources.state import UpsertTable, VersionedState
from riskloom.sources.tables import (
    read_customers,
    read_table,
    read_transactions,
    write_csv,
)
from tests.support import CSV_HEADER, assert_same_rows, assert_same_table, to_row_tuples


def test_customer_csv_round_trips_values_and_column_names(spark, table, tmp_path):
    ids = [
        "",
        " padded ",
        'a,"b"',
        "two\r\nlines",
        "back\\slash\\",
        "#hash",
        "充值",
        "null",
        None,
    ]
    numbers = [0.1 + 0.2, -0.0, 1e-310, math.nan, math.inf, -math.inf, None, 1e22, 5.0]
    rows = [(key, number, 1.0, 2.0, 3.0) for key, number in zip(ids, numbers)]
    names = [
        "CustomerId",
        "monetary",
        "product_tv",
        "product_TV",
        'channel_ a.b,\r"c" ',
    ]
    df = table(rows, "a string, b double, c double, d double, e double").toDF(*names)
    assert_same_table(write_csv(df, f"{tmp_path}/out"), df)
    assert_same_table(read_customers(spark, f"{tmp_path}/out"), df)


def test_reads_customer_csv_written_by_external_tool(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b"CustomerId,age,monetary,is_high_risk\r\n7,30,-inf,1.0\r\n"
    )
    assert to_row_tuples(read_customers(spark, str(tmp_path))) == [
        ("7", 30, -math.inf, 1)
    ]


def test_large_customer_csv_is_split_into_multiple_partitions(spark, tmp_path):
    lines = ["CustomerId,monetary", *(f'"c,{i}",{i}' for i in range(20_000))]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "64k"):
        customers_df = read_customers(spark, str(tmp_path))
        assert customers_df.rdd.getNumPartitions() >= 4
        assert customers_df.agg(F.sum("monetary")).first()[0] == sum(range(20_000))


def test_request_csv_supports_multiline_body(spark, tmp_path):
    header = ",".join(REQUESTS_SCHEMA.names)
    (tmp_path / "a.csv").write_text(f'{header}\n1,,c,"{{\n ""a"": 1\n}}"\n2,,,x')
    expected = [(1, None, "c", '{\n "a": 1\n}'), (2, None, None, "x")]
    assert_same_rows(read_table(spark, str(tmp_path), REQUESTS_SCHEMA), expected)


def test_truncated_csv_row_raises_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{CSV_HEADER}\nt1,c1,,12\nt2,c1,,1,2,,,\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_transactions(spark, str(tmp_path), ["CustomerId", "Amount"]).collect()


def test_transactions_round_trip_through_csv_and_parquet(
    spark, odd_transactions, tmp_path
):
    write_csv(odd_transactions, f"{tmp_path}/text")
    odd_transactions.write.parquet(f"{tmp_path}/columns")
    assert_same_table(read_transactions(spark, f"{tmp_path}/text"), odd_transactions)
    assert_same_table(read_transactions(spark, f"{tmp_path}/columns"), odd_transactions)


def test_csv_columns_are_matched_by_name_and_naive_timestamps_are_utc(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Amount,Note,TransactionStartTime\n5,x,2024-07-01 10:00:00\n"
    )
    df = read_transactions(
        spark, f"{tmp_path}/a.csv", ["TransactionStartTime", "Amount"]
    )
    assert to_row_tuples(df) == [(datetime.datetime(2024, 7, 1, 10), 5.0)]


@pytest.mark.parametrize(
    "time",
    [
        "TIMESTAMP_NTZ '2024-07-01 10:00'",
        "'2024-07-01T13:00:00+03:00'",
        "'2024-07-01 10:00'",
    ],
)
def test_parquet_columns_are_cast_to_schema_types(spark, tmp_path, time):
    spark.sql(f"SELECT 7 AS CustomerId, {time} AS TransactionStartTime").write.save(
        f"{tmp_path}/t"
    )
    df = read_transactions(
        spark, f"{tmp_path}/t", ["CustomerId", "TransactionStartTime"]
    )
    assert to_row_tuples(df) == [("7", datetime.datetime(2024, 7, 1, 10))]


def test_csv_accepts_alternative_null_flag_and_timezone_formats(spark, tmp_path):
    lines = ["NA,c1,2024-07-01 13:00:00+03,-inf,N/A,,,1.0", "t2,c1,NaT,nan,1e3,,,null"]
    (tmp_path / "a.csv").write_text(
        "\n".join([CSV_HEADER, *lines, "t3,c1,2024-07-01,,,,,0"])
    )
    assert_same_rows(
        read_transactions(spark, str(tmp_path)).drop(
            "CustomerId", "ProductCategory", "ChannelId"
        ),
        [
            ("NA", datetime.datetime(2024, 7, 1, 10), -math.inf, None, 1),
            ("t2", None, math.nan, 1000.0, None),
            ("t3", datetime.datetime(2024, 7, 1), None, None, 0),
        ],
    )


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        (",,soon,,,,,", "TransactionStartTime is not a valid timestamp: soon"),
        (",,,12x0,,,,", "Amount is not a valid double: 12x0"),
        (",,,,,,,0.5", "FraudResult is not a valid int: 0.5"),
    ],
)
def test_parse_error_reports_column_and_value(spark, tmp_path, line, complaint):
    (tmp_path / "a.csv").write_text(f"{CSV_HEADER}\n{line}\n")
    with pytest.raises(Exception, match=complaint):
        read_transactions(spark, str(tmp_path)).collect()


def test_missing_columns_and_files_raise_descriptive_errors(spark, tmp_path):
    (tmp_path / "a.csv").write_text("CustomerId\nc1\n")
    with pytest.raises(MissingColumnsError, match="Amount"):
        read_transactions(spark, f"{tmp_path}/a.csv")
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_transactions(spark, f"{tmp_path}/nowhere")


def test_mismatched_csv_headers_raise_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{CSV_HEADER}\nt1,c1,,1,2,,,\n")
    swapped_header = CSV_HEADER.replace("Amount,Value", "Value,Amount")
    (tmp_path / "b.csv").write_text(f"{swapped_header}\nt2,c1,,2,1,,,\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_transactions(spark, str(tmp_path)).collect()


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(TooManyRowsError):
        collect_bounded(spark.range(4), 3, "rows")


def test_materialized_df_reads_from_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(5))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert_same_table(materialized_df, spark.range(5))


def test_scratch_cleanup_deletes_only_dirs_created_inside_context(spark):
    scratch = storage.ScratchSpace(spark)
    outside_dir = storage.create_scratch_folder(spark, "outside")
    with scratch.collecting():
        inside_dir = storage.create_scratch_folder(spark, "inside")
    after_dir = storage.create_scratch_folder(spark, "after")
    scratch.free()
    assert [
        storage.exists(spark, path) for path in (outside_dir, inside_dir, after_dir)
    ] == [True, False, True]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "trial"
        )


def test_state_applies_each_batch_once_and_ignores_interrupted_update(spark, tmp_path):
    def make_update(value):
        return lambda update: update.merge(
            "seen", spark.range(value, value + 1), lambda df: df
        )

    def fail_after_merge(update):
        make_update(99)(update)
        raise InterruptedError

    with pytest.raises(FileNotFoundError):
        VersionedState(spark, str(tmp_path)).read("seen")
    for batch_id in range(5):
        state = VersionedState(spark, str(tmp_path))
        assert state.apply(f"load/{batch_id}: a-b", make_update(batch_id))
        with pytest.raises(InterruptedError):
            state.apply("broken", fail_after_merge)
        assert not state.apply("load/0: a-b", make_update(0))
        assert sorted(to_row_tuples(state.read("seen"))) == [
            (i,) for i in range(batch_id + 1)
        ]


def test_upsert_table_appends_batches_and_compacts_periodically(spark, tmp_path):
    total = F.sum("n").alias("n")
    counts_table = UpsertTable(
        spark, str(tmp_path), lambda df: df.groupBy("id").agg(total)
    )
    counts_table.upsert("all", spark.range(20_000).selectExpr("id", "1L AS n"))
    for batch_id in range(1, 11):
        assert counts_table.upsert(
            str(batch_id), spark.range(1).selectExpr("id", "1L AS n")
        )
        assert not counts_table.upsert("1", spark.range(1).selectExpr("id", "1L AS n"))
        assert tuple(counts_table.read().selectExpr("count(*)", "max(n)").first()) == (
            20_000,
            batch_id + 1,
        )
        version, num_appends = divmod(batch_id, UpsertTable.PARTS)
        parts_df = spark.read.parquet(f"{tmp_path}/_version-{version}")
        assert tuple(parts_df.agg(count("*"), total).first()) == (
            20_000 + num_appends,
            20_000 + batch_id,
        )
    assert storage.find_first_data_file(spark, str(tmp_path)) is None


def test_upsert_table_accepts_empty_batches_including_first(spark, tmp_path):
    ids_table = UpsertTable(spark, str(tmp_path), lambda df: df.distinct())
    for batch_id, (num_rows, expected_count) in enumerate(
        [(0, 0), (0, 0), (2, 2), (0, 2), (3, 3)]
    ):
        ids_table.upsert(str(batch_id), spark.range(num_rows))
        assert ids_table.read().count() == expected_count
