"""Small lookup tables embedded as literals to avoid a join."""

import json
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, crc32, from_json, get, lit, transform
from pyspark.sql.types import DataType


def array_literal(values: list, data_type: DataType | str) -> Column:
    """Build an array literal of any depth. Catalyst constant-folds it, avoiding per-row parsing."""
    json_str = json.dumps(values, separators=(",", ":"))
    return from_json(lit(json_str), data_type, {"mode": "FAILFAST"})


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a lambda.

    Catalyst inlines a column referenced only once, so a lambda would re-evaluate it per element.
    """
    return transform(array(value), lambda x: func(x))[0]


def dictionary(
    entries: Mapping[str, object], value_type: str
) -> Callable[[Column], Column]:
    """Build a constant-time lookup function for string keys; unknown and null keys return null.

    Spark map lookups are linear scans, so the entries are hashed into many small buckets.
    """
    buckets = [{} for _ in range(len(entries) // 4 + 1)]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    hash_table = array_literal(buckets, f"array<map<string,{value_type}>>")

    def look_up(key: Column) -> Column:
        bucket_idx = (crc32(key.cast("binary")) % len(buckets)).cast("int")
        return get(hash_table, bucket_idx)[key]

    return look_up
