"""Reading sorted Arrow batches group by group, and links within a group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each group, from batches in which equal keys stand together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.zeros(batch.num_rows, dtype=bool)
        for key in keys:
            column = batch.column(key)
            new[1:] |= np.asarray(pc.not_equal(column[1:], column[:-1]))
            new[0] |= bool(held) and held[-1].column(key)[-1] != column[0]
        cuts = [*np.flatnonzero(new).tolist(), batch.num_rows]
        if held and cuts[0] == 0:
            yield pa.Table.from_batches(held)
            held = []
        start = 0
        for cut in cuts[:-1]:
            if cut:
                yield pa.Table.from_batches([*held, batch.slice(start, cut - start)])
                held, start = [], cut
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


class Forest:
    """Which members of a group are linked, directly or through others."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def link(self, a: int, b: int) -> bool:
        """Join two members' sets; False if they were in one already."""
        x, y = self.label[a], self.label[b]
        if x == y:
            return False
        self.label[self.label == max(x, y)] = min(x, y)
        return True
