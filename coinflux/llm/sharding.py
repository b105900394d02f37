"""Place rows on shards through a table filled by permutations.

Every shard has its own order of preference over the slots of a table whose size
is a prime. The shards take turns, each claiming the next free slot of its
order, until the table is full. A row's key hashes to a slot, and the slot names
the shard. When a shard joins or leaves, most slots keep their shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinflux.llm.columns import without

#: A prime, over 100 times the number of shards that it serves evenly.
SLOTS = 65537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % i for i in range(2, int(n**0.5) + 1))


def fill_table(shards: Mapping[str, int], slots: int = SLOTS) -> list[str]:
    """The shard of every slot. ``shards`` gives each name's weight: the slots that it claims in a turn."""
    if not _is_prime(slots):
        raise ValueError(f"the number of slots must be prime, got {slots}")
    names = sorted(name for name, weight in shards.items() if weight > 0)
    if not names or len(names) > slots:
        raise ValueError("there must be between one shard and one shard per slot")
    order = {}
    for name in names:
        digest = hashlib.sha256(name.encode()).digest()
        offset, skip = int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1
        # A step that is no multiple of a prime visits every slot once.
        order[name] = iter(((offset + np.arange(slots, dtype=np.int64) * skip) % slots).tolist())
    table: list[str | None] = [None] * slots
    free = slots
    while free:
        for name in names:
            for _ in range(min(shards[name], free)):
                table[next(slot for slot in order[name] if table[slot] is None)] = name
                free -= 1
    return table


def place_on_shards(rows: DataFrame, key_cols: list[str], shards: Mapping[str, int], slots: int = SLOTS) -> DataFrame:
    """``rows`` with the ``slot`` of its key and the ``shard`` that owns the slot.

    Rows with equal keys share a shard; null is a key like any other. The table
    has one short row per slot, whatever the input's size, so every task gets it
    whole. Input columns named ``slot`` or ``shard`` are replaced.
    """
    table = rows.sparkSession.createDataFrame(list(enumerate(fill_table(shards, slots))), "slot int, shard string")
    slotted = without(rows, "slot", "shard").withColumn("slot", F.pmod(F.xxhash64(*key_cols), F.lit(slots)).cast("int"))
    return slotted.join(F.broadcast(table), "slot").select(*[f"`{c}`" for c in slotted.columns], "shard")
