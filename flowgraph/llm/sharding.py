"""Placing documents into shards by a hierarchical weighted hash tree.

Shards stand in racks and racks in regions.  A key descends from the root: at
each level every child draws a number from the hash of the key and the child's
name, scaled by the child's weight, and the least draw wins.  Children win in
proportion to their weights, and a change of weight moves keys only into the
children that grew or out of those that shrank.  So keys move only inside the
subtrees whose weights change, and no table of placements is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowgraph.llm.workspace import Workspace

#: Region name to rack name to shard number to weight.
ShardTree = dict[str, dict[str, dict[int, float]]]
#: The columns that say where a row went.
PLACES = ("region", "rack", "shard")


def even_tree(shards: int, racks: int, regions: int) -> ShardTree:
    """Shards 0 to ``shards - 1`` of equal weight, dealt evenly to ``racks`` racks in ``regions`` regions."""
    tree: ShardTree = {}
    for shard in range(shards):
        rack = shard * racks // shards
        region = rack * regions // racks
        tree.setdefault(f"region-{region}", {}).setdefault(f"rack-{rack}", {})[shard] = 1.0
    return tree


def with_own_region(tree: ShardTree, shard: int, weight: float = 1.0) -> ShardTree:
    """``tree`` and one more shard in a region of its own, so that keys move only into this shard.

    Inside an existing rack, the new shard would also make keys move between
    the other shards of its region.
    """
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _winner(key: Column, weights: dict[str, float]) -> Column:
    """The name with the least draw, as each wins in proportion to its weight."""
    draws = []
    for name, weight in weights.items():
        # The upper 53 bits of the hash, as a number between 0 and 1.
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(name), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.ln(uniform) / F.lit(float(weight))).alias("draw"), F.lit(name).alias("name")))
    return F.array_min(F.array(*draws))["name"]


def _case(column: str, branches: dict[str, Column]) -> Column:
    (first, value), *others = branches.items()
    picked = F.when(F.col(column) == first, value)
    for name, value in others:
        picked = picked.when(F.col(column) == name, value)
    return picked


def assign_shards(docs: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """``docs`` with the ``region``, ``rack`` and ``shard`` that the column ``key`` descends to.

    The key alone decides: rows with equal keys, and all rows with a null key,
    share a shard.  Shards without weight take no rows.  Columns of ``docs``
    that have the names of the new ones are replaced.
    """
    regions: dict[str, float] = {}
    racks: dict[str, dict[str, float]] = {}
    shards: dict[str, dict[str, float]] = {}
    for region, its_racks in tree.items():
        for rack, its_shards in its_racks.items():
            weights = {str(shard): weight for shard, weight in its_shards.items() if weight > 0}
            if weights:
                path = f"{region}/{rack}"
                shards[path] = weights
                racks.setdefault(region, {})[path] = sum(weights.values())
                regions[region] = regions.get(region, 0.0) + sum(weights.values())
    if not regions:
        raise ValueError("the tree needs a shard with a weight above 0")
    others = [docs[name] for name in docs.columns if name not in PLACES]
    found = docs.select(*others, docs[key].alias("_key"))
    found = found.withColumn("region", _winner(F.col("_key"), regions))
    found = found.withColumn("rack", _case("region", {name: _winner(F.col("_key"), part) for name, part in racks.items()}))
    shard = _case("rack", {name: _winner(F.col("_key"), part) for name, part in shards.items()})
    return found.withColumn("shard", shard.cast("int")).drop("_key")


def number_slots(placed: DataFrame) -> DataFrame:
    """``placed`` with ``slot``: the row's place in its ``shard``, from 0 without gaps.

    However many rows a shard has, none of them are sorted or counted in one task.
    """
    work = Workspace(placed.sparkSession, "sharding")
    row = F.struct(*[placed[name] for name in placed.columns if name != "slot"]).alias("row")
    # Each file holds its shards one after the other, so a place in the file gives a place in the shard.
    stored = work.keep(placed.select(row, "shard").sortWithinPartitions("shard"), "rows")
    stored = stored.select("row", "shard", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("place"))
    runs = stored.groupBy("shard", "file").agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    earlier = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")
    runs = work.keep(runs.select("shard", "file", shift.alias("shift")), "runs")
    return stored.join(runs, ["shard", "file"]).select("row.*", (F.col("place") + F.col("shift")).alias("slot"))


def write_shards(docs: DataFrame, tree: ShardTree, path: str, key: str = "doc_id") -> None:
    """Write ``docs`` to the new folder ``path``, with a sub-folder for each region, rack and shard."""
    assign_shards(docs, tree, key).write.partitionBy(*PLACES).parquet(path)
