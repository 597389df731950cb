"""Handling Arrow batches in Python workers with little memory."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def slices(batches: Iterator, rows: int = 512) -> Iterator:
    """The same values in shorter arrays or record batches, so that few texts at a time exist as Python objects."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
