"""Queries that profile delivered CSV lines and report parse failures."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import deliveries
from riskloom.queries import inputs

_DECIMAL_SQL = """CASE
    WHEN regexp_full_match({0}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(try_cast({0} AS DOUBLE)) THEN try_cast({0} AS DOUBLE) END"""

PARSED_LINES_SQL = rf"""
WITH split AS (
    SELECT *, CASE WHEN line_no > 1
        AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){{8}}')
        THEN [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
              FOR f IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)] END AS t
    FROM transaction_lines),
clocked AS (
    SELECT *, regexp_extract(t[3], '^(\d{{4}}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d'
        || '(?:\.\d{{1,6}})?)(?:Z|([+-])(\d\d):([0-5]\d))?$', ['wall', 'sign', 'h', 'm']) AS clock
    FROM split),
typed AS (
    SELECT line_id, file_name, line_no, line_text, t, t[1] AS TransactionId, t[2] AS CustomerId,
        try_cast(clock.wall AS TIMESTAMP) - to_minutes(if(clock.sign = '-', -1, 1)
            * coalesce(60 * try_cast(clock.h AS INTEGER) + try_cast(clock.m AS INTEGER), 0))
            AS TransactionStartTime,
        {_DECIMAL_SQL.format("t[4]")} AS Amount, {_DECIMAL_SQL.format("t[5]")} AS Value,
        t[6] AS ProductCategory, t[7] AS ChannelId,
        if(regexp_full_match(t[8], '[+-]?[0-9]+'), try_cast(t[8] AS INTEGER), NULL) AS FraudResult
    FROM clocked)
SELECT *, CASE WHEN line_no = 1 THEN 'header' WHEN trim(line_text, ' ') = '' THEN 'blank'
    WHEN t IS NULL THEN 'malformed'
    WHEN t[3] IS NOT NULL AND TransactionStartTime IS NULL THEN 'bad_time'
    WHEN t[4] IS NOT NULL AND Amount IS NULL THEN 'bad_amount'
    WHEN t[5] IS NOT NULL AND Value IS NULL THEN 'bad_value'
    WHEN t[8] IS NOT NULL AND FraudResult IS NULL THEN 'bad_flag' ELSE 'accepted' END AS outcome
FROM typed
"""

ACCEPTED_TRANSACTIONS_SQL = f"""
SELECT TransactionId, CustomerId, TransactionStartTime, Amount, Value, ProductCategory, ChannelId,
       FraudResult
FROM ({PARSED_LINES_SQL}) WHERE outcome = 'accepted'
"""


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all delivered lines by file and parse outcome."""
    return deliveries.outcome_report(_read_parsed_lines(spark, data_dir))


CSV_REJECT_REPORT_SQL = f"""
SELECT file_name, outcome, count(*) AS line_count, min(line_no) AS first_line_no
FROM ({PARSED_LINES_SQL}) GROUP BY ALL
"""


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed line's timestamp and UTC date, flagging missing or invalid values."""
    return deliveries.time_report(_read_parsed_lines(spark, data_dir), "line_id")


PARSED_TIMESTAMPS_SQL = f"""
SELECT line_id, t[3] AS time_text,
       CASE WHEN t[3] IS NULL THEN 'missing' WHEN outcome = 'bad_time' THEN 'bad' ELSE 'ok' END
           AS status,
       TransactionStartTime, TransactionStartTime::DATE AS transaction_date
FROM ({PARSED_LINES_SQL}) WHERE t IS NOT NULL
"""


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each CSV column's values by type and infer the narrowest type that fits them all."""
    return deliveries.infer_types(_read_parsed_lines(spark, data_dir))


_NARROWEST_TYPE_SQL = """CASE WHEN bool_or({0} AND kind = 'text') THEN 'string'
    WHEN bool_or({0} AND kind = 'integer') AND NOT bool_or({0} AND kind = 'decimal') THEN 'bigint'
    ELSE 'double' END"""

CSV_COLUMN_TYPES_SQL = f"""
WITH fields AS (
    SELECT outcome = 'accepted' AS accepted, unnest(t) AS f, unnest(range(1, 9)) AS column_no
    FROM ({PARSED_LINES_SQL}) WHERE t IS NOT NULL),
kinds AS (
    SELECT *, CASE WHEN f IS NULL THEN 'empty'
        WHEN regexp_full_match(f, '[+-]?[0-9]+') AND try_cast(f AS BIGINT) IS NOT NULL
            THEN 'integer'
        WHEN {_DECIMAL_SQL.format("f")} IS NOT NULL THEN 'decimal' ELSE 'text' END AS kind
    FROM fields)
SELECT ['TransactionId', 'CustomerId', 'TransactionStartTime', 'Amount', 'Value',
        'ProductCategory', 'ChannelId', 'FraudResult'][column_no] AS column_name,
       column_no::INTEGER AS column_no,
       count(*) FILTER (kind = 'empty') AS empty_count,
       count(*) FILTER (kind = 'integer') AS integer_count,
       count(*) FILTER (kind = 'decimal') AS decimal_count,
       count(*) FILTER (kind = 'text') AS text_count,
       {_NARROWEST_TYPE_SQL.format("true")} AS inferred_type,
       {_NARROWEST_TYPE_SQL.format("accepted")} AS accepted_type
FROM kinds GROUP BY column_no
"""


def _read_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.parse_lines(inputs.read_delivered_lines(spark, data_dir))
