"""Tokenization and hashing helpers for Spark expressions and executor-side NumPy arrays."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

# Matches the same tokens as bytes.split() on UTF-8 text.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into an array of words."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def hex64(value: Column | str) -> Column:
    """Format the bits of a long as 16 lowercase hex digits."""
    return lower(lpad(F.hex(value), 16, "0"))


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``func``.

    Spark would otherwise re-evaluate it for each element in a higher-order function that uses it.
    """
    return transform(array(value), func)[0]


def apply_text_udf(
    func: Callable, return_type: str, text: Column | str, *extra_cols: Column | str
) -> Column:
    """Call ``func`` with each row's text as UTF-8 bytes, followed by its ``extra_cols`` values.

    Data is transferred in Arrow batches and converted to Python objects one row at a time.
    """
    return apply_row_udf(
        func, return_type, null_to_empty(text).cast("binary"), *extra_cols
    )


def apply_row_udf(func: Callable, return_type: str, *columns: Column | str) -> Column:
    """Apply ``func`` to the values of each row. ``return_type`` is a DDL type string."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        results = (func(*(value.as_py() for value in row)) for row in zip(*arrays))
        return pa.array(results, arrow_type, size=len(arrays[0]))

    return arrow_udf(apply, spark_type)(*columns)


def word_hashes(tokens: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each token."""
    return np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` words, given the output of ``word_hashes``.

    Each iteration doubles the window size, up to ``width``.
    """
    span = 1
    while span < width:
        step = min(span, width - span)
        mixed = hashes[:-step] * _ODD_MULTIPLIER
        hashes = (mixed ^ (mixed >> 32)) + hashes[step:]
        span = span + step
    return hashes.view(np.int64)


def interval_mask(
    length: int, starts: Sequence[int], ends: Sequence[int]
) -> np.ndarray:
    """Return a boolean mask of size ``length`` marking positions in any half-open interval."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0
