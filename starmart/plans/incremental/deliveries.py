"""Filters that split raw rows into numbered batches by arrival time."""

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


def iter_batch_filters(cutoffs: Sequence[date]) -> Iterator[tuple[int, Column]]:
    """Yield each batch's 1-based id and filter condition. Every cutoff starts a new batch."""
    received_at = F.col("received_at")
    for batch_id, (start, end) in enumerate(
        pairwise([None, *sorted(cutoffs), None]), start=1
    ):
        start_filter = F.lit(True) if start is None else received_at >= F.lit(start)
        yield batch_id, (
            start_filter if end is None else start_filter & (received_at < F.lit(end))
        )
