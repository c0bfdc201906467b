"""Shared fixtures: the Spark session and small test datasets."""

import datetime

import pytest

from riskloom.schema import LOADED_TRANSACTIONS_SCHEMA
from riskloom.session import build_session
from riskloom.sources.local import create_local_df
from tests.support import get_data_folder, parse_utc


@pytest.fixture(scope="session")
def spark():
    """Local SparkSession with a time zone far from UTC, to catch time-zone-dependent results."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small():
    """Path to the smallest sample dataset."""
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium():
    """Path to a sample dataset with enough customers to evaluate a model."""
    return get_data_folder("sf0.01")


@pytest.fixture
def table(spark):
    """Factory for DataFrames with multiple partitions."""
    return lambda rows, schema: create_local_df(spark, rows, schema).repartition(3)


@pytest.fixture
def odd_transactions(table):
    """Synthetic transactions with nulls in every input column. The latest has no customer ID."""
    nan, inf = float("nan"), float("inf")
    rows = [
        ("t01", "c1", "2024-01-10 00:30", 100.0, 100.0, "airtime", "ChannelId_3", 0),
        ("t02", "c1", "2024-01-08 12:00", 300.0, 300.0, "airtime", "ChannelId_3", 1),
        (
            "t02",
            "c1",
            "2024-01-01 00:00",
            200.0,
            200.0,
            "financial_services",
            "ChannelId_2",
            0,
        ),
        ("t04", "c2", "2024-01-09 23:00", 50.0, 50.0, "airtime", "channelid_3", 0),
        (
            "t05",
            "c3",
            "2024-01-05 01:00",
            -40.0,
            40.0,
            "financial_services",
            "ChannelId_2",
            0,
        ),
        ("t06", "c3", "2024-01-03 09:30", 10.0, 10.0, "tv", None, 0),
        (None, "c4", "2024-01-02 02:00", 20.0, 20.0, "data_bundles", "kiosk.`v2`", 1),
        ("t08", "c4", "2024-01-01 06:00", nan, inf, "utility_bill", "kiosk.`v2`", 0),
        ("t09", "c5", None, None, None, None, "ChannelId_3", None),
        ("t10", None, "2024-01-10 01:00", 999.0, 999.0, "movies", "ChannelId_3", 0),
    ]
    load_date = datetime.date(2024, 1, 11)
    parsed_rows = [
        (*row[:2], row[2] and parse_utc(row[2]), *row[3:], load_date) for row in rows
    ]
    return table(parsed_rows, LOADED_TRANSACTIONS_SCHEMA)
