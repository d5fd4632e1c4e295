"""Helpers for array expressions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    get,
    lit,
    sequence,
    size,
    struct,
    transform,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass the result to `func`.

    Spark otherwise re-evaluates an expression referenced inside an array lambda for every element,
    which makes the cost quadratic in page length.
    """
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def array_literal(values: Sequence[int | str], element_type: str) -> Column:
    """Build an array literal that is sent to Spark as a single JSON string, regardless of its length."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def run_length_encode(sorted_values: Column) -> Column:
    """Return the distinct values of a sorted array with their counts, as `array<struct<term, tf>>`."""

    def encode_runs(values: Column) -> Column:
        run_ends = F.filter(
            sequence(lit(1), size(values)),
            lambda end: ~get(values, end).eqNullSafe(get(values, end - 1)),
        )
        return let(
            run_ends,
            lambda ends: transform(
                ends, lambda end, run_index: build_entry(values, ends, end, run_index)
            ),
        )

    def build_entry(
        values: Column, run_ends: Column, end: Column, run_index: Column
    ) -> Column:
        start = coalesce(get(run_ends, run_index - 1), lit(0))
        return struct(
            get(values, end - 1).alias("term"), (end - start).cast("long").alias("tf")
        )

    return let(sorted_values, encode_runs)
