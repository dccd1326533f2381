"""Place keys on shards through a lookup table that shards fill in turn.

Every shard has its own order of preference over the slots of a table of prime size. The
shards take turns, each claiming its best slot that is still free, until no slot
is. All shards then own equally many slots, give or take one, and when a shard
leaves or joins, few slots change owner. A row's key is hashed to a slot, and the
slot's owner is found by a broadcast join with the table, whose size is fixed.

A key is placed as a whole, so a frequent key fills its shard with its rows; place by a
unique key where shards must be even. A null key is a key like any other.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isoframe.sources.tables import table_path

#: A prime far above the number of shards, so that their shares of the slots are even.
SLOTS = 65_537
SHARDS = 256


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard that owns each slot."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards need different names, and each needs a slot")
    # Steps of any length visit all slots of a prime-sized table.
    hashes = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=16).digest(), "big") for name in shards]
    places, steps = [h % slots for h in hashes], [(h >> 64) % (slots - 1) + 1 for h in hashes]
    owners, free = [-1] * slots, slots
    while True:
        for shard, step in enumerate(steps):
            while owners[places[shard]] >= 0:
                places[shard] = (places[shard] + step) % slots
            owners[places[shard]] = shard
            free -= 1
            if not free:
                return owners


def place(rows: DataFrame, key: Column | str, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard`` that ``key`` gives them, in place of any so named."""
    owners = F.from_json(F.lit(json.dumps(fill_slots(shards, slots))), "array<int>")
    names = F.from_json(F.lit(json.dumps(shards)), "array<string>")
    table = rows.sparkSession.range(1).select(F.posexplode(owners).alias("slot", "owner")) \
        .select("slot", F.element_at(names, F.col("owner") + 1).alias("shard"))
    slot = F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")
    return rows.withColumn("slot", slot).drop("shard").join(F.broadcast(table), "slot")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document."""
    shards = [f"shard-{number:03d}" for number in range(SHARDS)]
    return place(spark.read.parquet(table_path(root, "documents")).select("doc_id"), "doc_id", shards) \
        .select("doc_id", "slot", "shard")
