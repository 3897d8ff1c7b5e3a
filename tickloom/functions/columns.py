"""Small helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Return `value` as a column, looking it up by name if it is a string."""
    return F.col(value) if isinstance(value, str) else value


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `func`.

    Spark otherwise re-evaluates an expression at every reference, even per element in a lambda.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def scan_left(
    items: ColumnOrName, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Fold an array from the left and return every accumulator state, starting with `initial`.

    Each append copies the whole array. To limit copying, split the input into small chunks,
    compute the states at the chunk boundaries, and then scan each chunk independently.
    """

    def scan_in_chunks(values: Column) -> Column:
        chunk_size = F.ceil(F.cbrt(F.size(values) + 1))
        starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), chunk_size)
        chunks = F.transform(starts, lambda start: F.slice(values, start, chunk_size))
        start_states = _states(
            chunks, initial, lambda acc, chunk: F.aggregate(chunk, acc, merge)
        )
        chunk_states = F.zip_with(
            chunks,
            start_states,
            lambda chunk, acc: F.slice(_states(chunk, acc, merge), 2, chunk_size),
        )
        return F.concat(F.array(initial), F.flatten(F.array_compact(chunk_states)))

    return bind(to_column(items), scan_in_chunks)


def _states(
    items: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    return F.aggregate(
        items,
        F.array(initial),
        lambda states, item: F.array_append(
            states, merge(F.element_at(states, -1), item)
        ),
    )
