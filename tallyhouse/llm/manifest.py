"""A Merkle manifest of a table: one digest that changes with any value of any row, and a proof for every row.

Every row is a leaf.  The leaves of a group, in order of their key, are hashed in pairs, those digests again, and so
on up to the group's root; the groups' roots are hashed up to the manifest's root in the same way.  To check a row
against the manifest one needs only its own values and its siblings on the way up.

Built levels are stored as rows that link to their parent.  A recursive query climbs them for all rows at once: it
appends the siblings and folds the row's digest with them.  One stored row covers eight levels, so a climb takes few
steps, and is stored once per 65,536 leaves below it, so no key of the climb's joins has more rows than that.
"""

from __future__ import annotations

import functools
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.materialize import Scratch, materialize

STEP = 8  # levels that one stored row covers
SPREAD = 16  # a stored row serves at most 2^16 leaves
BROADCAST_ROWS = 1 << 16  # a stored row takes about a kilobyte, so up to 64 MB are sent to every executor

PATH = "array<struct<before:string,after:string>>"


def fold_sql(path: str, digest: str) -> str:
    """The digest that ``digest`` and its siblings on ``path`` lead to."""
    return f"aggregate({path}, {digest}, (d, s) -> sha2(concat(s.before, d, s.after), 256))"


def siblings_sql(path: str) -> str:
    return f"unhex(array_join(transform({path}, s -> concat(s.before, s.after)), ''))"


# {leaves} and {nodes} are tables; JOIN is the way to join the nodes.
CLIMB_SQL = f"""
WITH RECURSIVE climb (run, step, place, key, leaf, folded, siblings) AS (
  SELECT run, 1, parent, key, digest, {fold_sql("path", "claimed")}, {siblings_sql("path")} FROM {{leaves}}
  UNION ALL
  SELECT /*+ JOIN(n) */ c.run, c.step + 1, n.parent, c.key, c.leaf, {fold_sql("n.path", "c.folded")}, concat(c.siblings, {siblings_sql("n.path")})
  FROM climb c JOIN {{nodes}} n ON n.run = c.run AND n.step = c.step AND n.place = c.place
)
SELECT run, key, leaf, folded, lower(hex(siblings)) AS siblings FROM climb WHERE place = -1 LIMIT ALL
"""


def digest(values: list[Column]) -> Column:
    """Lower-case hex SHA-256 of values in text form, each led by its length in bytes; ``-`` stands for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def climb_block(block: pd.DataFrame, levels: int) -> pd.DataFrame:
    """The paths of neighbouring nodes over the next ``levels``, and the node they meet in."""
    block = block.sort_values("place")
    level, paths = block["digest"].tolist(), [[] for _ in range(len(block))]
    for k in range(min(levels, (int(block["n"].iloc[0]) - 1).bit_length())):
        for i, path in enumerate(paths):
            j = i >> k
            path.append({"before": level[j - 1] if j % 2 else "", "after": "" if j % 2 else "".join(level[j + 1 : j + 2])})
        level = [sha256("".join(level[j : j + 2]).encode()).hexdigest() for j in range(0, len(level), 2)]
    return block.assign(path=paths, top=level[0])


def climb_step(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``nodes`` (run, place, n nodes in the run, digest, any others) with their paths, and the nodes these lead to."""
    levels, kinds = STEP, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
    blocks = nodes.groupBy("run", F.shiftright("place", levels).alias("_block"))
    paths = materialize(blocks.applyInPandas(lambda block: climb_block(block, levels), f"{kinds}, path {PATH}, top string"))
    above = paths.where(F.col("place") % (1 << STEP) == 0).select(
        "run", F.shiftright("place", STEP).alias("place"), F.ceil(F.col("n") / (1 << STEP)).alias("n"), F.col("top").alias("digest")
    )
    return paths, above


def number_leaves(leaves: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """``leaves`` (group, key, digest, any others) with ``run`` (their group's number) and ``place`` in it, and one row (run, group, n) per group.

    Leaves are stored in ranges of (group, key), so only the number of leaves per group and range is summed up.
    """
    in_order = leaves.repartitionByRange("group", "key", "digest").sortWithinPartitions("group", "key", "digest")
    stored = scratch.materialize(in_order.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    parts = stored.groupBy("group", part.alias("_part")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy("group").orderBy("_part")) - F.col("_n")
    groups = parts.groupBy("group").agg(F.sum("_n").alias("n")).withColumn("run", F.row_number().over(Window.orderBy("group")).cast("long") - 1)
    groups = materialize(groups.select("run", "group", "n"))
    parts = parts.select("group", "_part", (earlier - F.col("_first")).alias("_shift")).alias("p")
    parts = parts.join(groups.alias("g"), F.col("p.group").eqNullSafe(F.col("g.group"))).select("p.*", "run", "n")
    located = stored.alias("s").join(parts.alias("q"), F.col("s.group").eqNullSafe(F.col("q.group")) & (part == F.col("_part")))
    return located.select("run", (F.col("_at") + F.col("_shift")).alias("place"), "n", *[f"s.{c}" for c in leaves.columns if c != "group"]), groups


def upper_levels(nodes: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored rows that lead from ``nodes``, one step above the leaves, to the root; ``groups`` with their roots."""
    blocks = F.shiftright(F.col("n") - 1, SPREAD)  # the last block of leaves in a run
    sizes = groups.select("run", blocks.alias("last_block"))
    stored, subroots, step = [], [], 1
    largest = -(-groups.agg(F.max("n")).head()[0] >> STEP)
    while True:
        subroots.append(nodes.where("n = 1").select("run", F.lit(step).alias("step"), F.col("digest").alias("subroot")))
        if largest == 1:
            break
        paths, above = climb_step(nodes.where("n > 1"))
        rows = paths.select("run", F.lit(step).alias("step"), "place", "path")
        over = STEP * step - SPREAD
        if over > 0:  # one row for every block of leaves below the node
            end = F.least(F.shiftleft(F.col("place") + 1, over) - 1, F.col("last_block"))
            rows = rows.join(sizes, "run").withColumn("place", F.explode(F.sequence(F.shiftleft("place", over), end))).drop("last_block")
        stored.append(rows.withColumn("parent", F.shiftright("place", STEP if over <= -STEP else 0)))
        nodes, largest, step = above, -(-largest >> STEP), step + 1
    groups = materialize(groups.join(functools.reduce(DataFrame.unionByName, subroots), "run"))

    # the groups' roots are the leaves of one more run, whose paths are joined into one per group
    n, zero = groups.count(), F.lit(0).cast("long")
    ways = groups.select("run", F.col("run").alias("place"), F.array().cast(PATH).alias("path"))
    nodes = groups.select(zero.alias("run"), F.col("run").alias("place"), F.lit(n).cast("long").alias("n"), F.col("subroot").alias("digest"))
    while n > 1:
        paths, nodes = climb_step(nodes)
        ways = ways.join(paths.select("place", F.col("path").alias("_next")), "place").select(
            "run", F.shiftright("place", STEP).alias("place"), F.concat("path", "_next").alias("path")
        )
        n = -(-n >> STEP)
    last = groups.join(ways.select("run", "path"), "run").select(
        "run", "step", F.explode(F.sequence(zero, blocks)).alias("place"), "path", F.lit(-1).cast("long").alias("parent")
    )
    return materialize(functools.reduce(DataFrame.unionByName, stored, last)), groups.withColumn("root", F.lit(nodes.select("digest").head()[0]))


def prove_rows(docs: DataFrame, columns: list[str], group: str, key: str, claimed: dict[str, Column] | None = None) -> DataFrame:
    """The manifest of ``docs`` over ``columns``, and whether every row still matches it.

    ``claimed`` maps columns to the values that a row is said to have now; without it the rows are checked as they
    are.  Returns ``key``, ``leaf`` (the row's digest), ``subroot`` (its group's), ``root``, ``siblings`` (the digests
    that prove the row, from the leaf up), ``folded_root`` (what the claimed values lead to) and ``verified``.

    A null group is a group, before all others; null keys come first in their group.  Rows with one key are ordered by
    their digests, and equal rows are leaves each for itself.  Without rows there is nothing to prove.
    """
    spark = docs.sparkSession
    now = [(claimed or {}).get(c, F.col(c)) for c in columns]
    with Scratch(spark) as scratch:
        leaves = docs.select(
            F.col(group).alias("group"), F.col(key).alias("key"), digest([F.col(c) for c in columns]).alias("digest"), digest(now).alias("claimed")
        )
        numbered, groups = number_leaves(scratch.materialize(leaves), scratch)
        paths, above = climb_step(numbered)
    if groups.isEmpty():
        outputs = "leaf string, subroot string, root string, siblings string, folded_root string, verified boolean"
        return spark.createDataFrame([], f"`{key}` {leaves.schema['key'].dataType.simpleString()}, {outputs}")
    nodes, groups = upper_levels(above, groups)
    sql = CLIMB_SQL.replace("JOIN(n)", "BROADCAST(n)" if nodes.count() <= BROADCAST_ROWS else "MERGE(n)")
    climbed = spark.sql(sql, leaves=paths.withColumn("parent", F.shiftright("place", STEP)), nodes=nodes)
    return climbed.join(groups.select("run", "subroot", "root"), "run").select(
        F.col("key").alias(key), "leaf", "subroot", "root", "siblings", F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified")
    )
