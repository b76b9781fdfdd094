"""Array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, get, sort_array, struct, transform


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it inside a lambda."""
    return get(transform(array(value), func), 0)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that a downstream filter reuses the result instead of recomputing it."""
    return explode(array(value))


def last_per_key(entries: Column, key: str) -> Column:
    """Deduplicate an array of structs by the field ``key``, keeping the last occurrence and sorting by that field."""

    def keep_last_positions(positions: Column) -> Column:
        return F.filter(
            positions,
            lambda pos, i: ~pos["key"].eqNullSafe(get(positions, i + 1)["key"]),
        )

    def deduplicate(items: Column) -> Column:
        positions = sort_array(
            transform(
                items, lambda item, i: struct(item[key].alias("key"), i.alias("index"))
            )
        )
        return transform(
            bind_once(positions, keep_last_positions),
            lambda pos: get(items, pos["index"]),
        )

    return bind_once(entries, deduplicate)
