"""Rows of Arrow batches, grouped by their leading columns."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa


def grouped_rows(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Runs of rows that agree in the first ``n_keys`` columns, as (key, rows).

    The batches must be sorted by those columns.  A run may span batches, and
    its rows are read one by one, so a long run takes no more memory than the
    caller keeps of it.
    """
    rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
    return groupby(rows, key=lambda row: row[:n_keys])
