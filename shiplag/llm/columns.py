"""Helpers for normalising text columns and applying Arrow UDFs in slices of bounded size."""

import string
from collections.abc import Callable, Hashable, Iterator
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

SLICE_BYTES = 1 << 18


def text_or_empty(column: Column | str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    text = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def slices(batch: Rows, slice_bytes: int) -> Iterator[Rows]:
    """Split a batch into consecutive slices of about ``slice_bytes`` and at least one row each."""
    step = max(1, len(batch) * slice_bytes // max(batch.nbytes, 1))
    return (batch.slice(start, step) for start in range(0, len(batch), step))


def map_slices(
    column: Column,
    make_map_fn: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Map a column with the function that ``make_map_fn`` creates once per task.

    The function receives about ``slice_bytes`` per call, which bounds its memory use regardless of
    the session's Arrow batch size.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # A reused worker still holds Arrow memory from its previous task, which NumPy cannot use.
        pa.default_memory_pool().release_unused()
        map_fn = None
        for batch in batches:
            map_fn = map_fn or make_map_fn()
            yield from map(map_fn, slices(batch, slice_bytes))

    # Mark the expensive UDF nondeterministic so the optimiser does not inline it at every use.
    return F.arrow_udf(apply, return_type).asNondeterministic()(column)


class BoundedCache(dict):
    """Memoises ``compute`` for up to ``capacity`` short keys, clearing all entries when full."""

    LONGEST_KEY = 64

    def __init__(self, compute: Callable[[Any], Any], capacity: int = 600_000) -> None:
        super().__init__()
        self._compute = compute
        self._capacity = capacity

    def __missing__(self, key: Hashable) -> Any:
        value = self._compute(key)
        if len(key) <= self.LONGEST_KEY:
            if len(self) >= self._capacity:
                self.clear()
            self[key] = value
        return value
