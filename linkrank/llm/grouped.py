"""Handling sorted rows group by group inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that hold all rows of their groups, from batches sorted by the long column ``group``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        # The last group may go on in the next batch.
        group = batch.column("group").to_numpy()
        start = int(np.searchsorted(group, group[-1]))
        if held and (start or held[-1].column("group")[-1].as_py() != group[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        elif start:
            yield pa.Table.from_batches([batch.slice(0, start)])
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
