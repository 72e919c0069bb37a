"""A table of marks for hashed keys, small enough to hand to every task.

The table has a fixed number of slots whatever the number of keys, so it can
be broadcast at any size of corpus.  Keys that share a slot share their marks:
a task may then keep a row that it could have skipped, never the reverse, and
the exact joins that follow drop it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots are numbered by the leading bits of a key's 64-bit hash.
SLOT_BITS = 23


def mark_table(keys: DataFrame) -> np.ndarray:
    """The marks of ``keys``, rows (key long, marks int) with marks below 256;
    a slot holds every mark of its keys."""
    slot = F.shiftrightunsigned("key", 64 - SLOT_BITS).cast("int").alias("slot")
    rows = keys.groupBy(slot).agg(F.bit_or("marks").cast("byte").alias("marks")).toArrow()
    table = np.zeros(1 << SLOT_BITS, np.uint8)
    table[rows["slot"].to_numpy()] = rows["marks"].to_numpy().view(np.uint8)
    return table


def marks_of(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The marks in the slots of these hashes."""
    return table[(hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]
