"""Join rows with a table of counts whose most frequent keys most rows have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys sent to every executor, at about 50 bytes each.
MOST_BROADCAST = 2_000_000


def join_counted(rows: DataFrame, counts: DataFrame, keys: list[str], count: str,
                 most_broadcast: int = MOST_BROADCAST) -> DataFrame:
    """``rows`` joined with ``counts``, which has each of its ``keys`` once, and in
    ``count`` about how many rows have it.

    The most frequent keys are broadcast: as many powers of two of the count as hold at
    most ``most_broadcast`` keys.  Other rows are shuffled, and none of their keys is
    frequent, so no task gets a large share of them.  Both tables are read several times
    and should be stored ones.
    """
    power = F.floor(F.log2(count)).cast("int")
    cut = held = 0
    for size in counts.groupBy(power.alias("power")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("power")).collect():
        held += size.n
        if held > most_broadcast:
            cut = 2 ** (size.power + 1)
            break
    frequent = F.broadcast(counts.filter(F.col(count) >= cut))
    found = rows.join(frequent, keys)
    if not cut:
        return found
    rare = counts.filter(F.col(count) < cut).hint("merge")
    return found.unionByName(rows.join(frequent.select(keys), keys, "left_anti").join(rare, keys))
