"""Texts of Arrow columns as Python strings, a few at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

TEXTS_AT_ONCE = 256


def texts_of(column: pa.Array) -> Iterator[str | None]:
    """The values of a column, of which at most ``TEXTS_AT_ONCE`` are Python objects at a time unless the caller keeps them."""
    for start in range(0, len(column), TEXTS_AT_ONCE):
        yield from column.slice(start, TEXTS_AT_ONCE).to_pylist()
