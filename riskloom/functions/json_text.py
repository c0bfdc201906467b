"""Strict parsing of numeric fields from JSON objects.

``from_json`` is unsuitable for validation: it ignores trailing text after the object and returns
null for missing fields, explicit nulls and wrongly typed values alike. Bodies are decoded in Arrow
batches instead, which is also faster than distinguishing those cases with variants or regexes.
"""

import json
import math
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, try_validate_utf8

from riskloom.functions.numbers import DECIMAL_PATTERN

_NUMERIC_STRING_RE = re.compile(f" *{DECIMAL_PATTERN} *")

_PARSE_RESULT_SCHEMA = (
    "struct<numbers: array<double>, defaulted: array<boolean>,"
    " faults: array<struct<field: string, reason: string>>, score: double>"
)

# Maps a feature matrix with one row per JSON body to one score per row.
Scorer = Callable[[np.ndarray], np.ndarray]


class NumberField(NamedTuple):
    """Specification of a numeric JSON field. Optional fields default to 0."""

    name: str
    required: bool
    whole: bool


def parse_numeric_fields(
    body: Column, fields: Sequence[NumberField], scorer: Scorer | None = None
) -> Column:
    """Parse and validate the numeric ``fields`` of a JSON body.

    Returns a struct of parsed values (``numbers``), default flags (``defaulted``) and validation
    errors (``faults``), all in field order, or null if the body is not exactly one JSON object.
    Valid values are finite numbers, strings containing one, and booleans. Keys match exactly and
    only at the top level, and a duplicate key takes its last value. If a ``scorer`` is given, each
    valid body gets a ``score`` in the same pass, avoiding a second round trip to Python.
    """

    @arrow_udf(_PARSE_RESULT_SCHEMA)
    def read_json_numbers(bodies: pa.Array) -> pa.Array:
        return _parse_batch(bodies.to_numpy(zero_copy_only=False), fields, scorer)

    # Mark the UDF nondeterministic so the optimizer doesn't repeat it in each filter on its result.
    return read_json_numbers.asNondeterministic()(try_validate_utf8(body))


def _parse_batch(
    bodies: np.ndarray, fields: Sequence[NumberField], scorer: Scorer | None
) -> pa.StructArray:
    names, is_required, must_be_integer = zip(*fields)
    numbers, is_absent, is_null, is_malformed = _decode(bodies, names)
    error_masks = {
        "absent": is_absent & is_required,
        "null": is_null,
        "not_number": ~np.isfinite(numbers),
        "not_whole": np.isfinite(numbers)
        & (np.rint(numbers) != numbers)
        & must_be_integer,
    }
    row_idx, field_idx, reason_idx = np.nonzero(np.dstack(list(error_masks.values())))
    errors = pa.StructArray.from_arrays(
        [pa.array(names).take(field_idx), pa.array(list(error_masks)).take(reason_idx)],
        ["field", "reason"],
    )
    is_valid = ~is_malformed & (np.bincount(row_idx, minlength=len(bodies)) == 0)
    row_offsets = np.arange(len(bodies) + 1)
    arrays = {
        "numbers": pa.ListArray.from_arrays(row_offsets * len(names), numbers.ravel()),
        "defaulted": pa.ListArray.from_arrays(
            row_offsets * len(names), is_absent.ravel()
        ),
        "faults": pa.ListArray.from_arrays(
            np.searchsorted(row_idx, row_offsets), errors
        ),
        "score": _score_valid_rows(numbers, is_valid, scorer),
    }
    return pa.StructArray.from_arrays(
        list(arrays.values()), list(arrays), mask=pa.array(is_malformed)
    )


def _score_valid_rows(
    numbers: np.ndarray, is_valid: np.ndarray, scorer: Scorer | None
) -> pa.Array:
    if scorer is None:
        return pa.nulls(len(numbers), pa.float64())
    scores = np.zeros(len(numbers))
    scores[is_valid] = scorer(numbers[is_valid])
    return pa.array(scores, mask=~is_valid)


def _decode(bodies: np.ndarray, names: Sequence[str]) -> tuple[np.ndarray, ...]:
    """Return the value matrix, its absent and null masks, and a per-body malformed mask."""
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_json_constant)
    shape = (len(bodies), len(names))
    numbers = []
    is_malformed = np.zeros(len(bodies), bool)
    is_absent, is_null = np.zeros((2, math.prod(shape)), bool)
    for row_idx, body in enumerate(bodies):
        try:
            record = decoder.decode(body or "")
        except (ValueError, RecursionError):
            record = None
        if not isinstance(record, dict):
            record, is_malformed[row_idx] = {}, True
        for name in names:
            value = record.get(name)
            if value is None:
                (is_null if name in record else is_absent)[len(numbers)] = True
                value = 0.0
            numbers.append(value if type(value) is float else _coerce_to_float(value))
    return (
        np.reshape(numbers, shape),
        is_absent.reshape(shape),
        is_null.reshape(shape),
        is_malformed,
    )


def _coerce_to_float(value: object) -> float:
    if isinstance(value, bool) or (
        isinstance(value, str) and _NUMERIC_STRING_RE.fullmatch(value)
    ):
        return float(value)
    return math.nan


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not standard JSON")
