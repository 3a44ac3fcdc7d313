"""Confirming all similar pairs among candidates that share index keys, without listing all pairs.

Items that share a key may be similar.  Each key has a hub, its most central
member, and every other member is compared with the hub only: a group of a million
copies takes a million comparisons.  Members similar to the hub are one component.
The few that are not may still be similar to another member, so those are compared
with all members of the hub's keys, in tiles of bounded size.  No link between
components is lost, and links inside a component that are already implied are not
listed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.materialize import materialize


def hub_pairs(postings: DataFrame) -> DataFrame:
    """Distinct (``hub``, ``id``) for all members of every key with two members or more.

    ``postings`` has rows (``key``, ``id``, ``rank``); the member of lowest rank, then id, is the hub.
    """
    hubs = postings.groupBy("key").agg(F.min(F.struct("rank", "id")).alias("_h"), F.min("id").alias("_a"), F.max("id").alias("_b"))
    hubs = hubs.where("_a < _b").select("key", F.col("_h.id").alias("hub"))
    return postings.join(hubs, "key").where("id != hub").select("hub", "id").distinct()


def possible_members(rows: DataFrame, wanted: DataFrame, bits: int = 20) -> DataFrame:
    """``rows`` without most of those whose ``id``, a hash, is not in ``wanted``; none that is there gets lost.

    Only the last ``bits`` bits of the wanted ids are sent to all executors, at most a million numbers however many ids
    there are.  Used before a join, this spares the shuffle most rows that would find no partner.
    """
    part = F.col("id").bitwiseAND(F.lit((1 << bits) - 1))
    return rows.join(F.broadcast(wanted.select(part.alias("_part")).distinct()), part == F.col("_part"), "left_semi")


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets, as arrays without repeated items, have at least ``percent`` in a hundred of all items in common."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return bool(100 * common >= percent * (len(a) + len(b) - common))


def sets_of_runs(texts: pd.Series, sets: Callable[[pd.Series], Iterable[np.ndarray]]) -> Iterator[np.ndarray]:
    """``sets`` of ``texts``, computed once for equal texts in a row, as the texts of hubs come."""
    new = texts.ne(texts.shift()).to_numpy(bool)
    found, items = iter(sets(texts[new].reset_index(drop=True))), None
    for changed in new:
        items = next(found) if changed else items
        yield items


def confirmed_links(pairs: DataFrame, texts: DataFrame, sets: Callable[[pd.Series], Iterable[np.ndarray]], percent: int, tile: int = 500) -> DataFrame:
    """Links (``a``, ``b``) that connect what similar pairs connect.

    ``pairs`` comes from :func:`hub_pairs`; ``texts`` has the ``text`` of each ``id``, which ``sets`` turns into its
    distinct items where a comparison needs them: texts are much smaller on their way through a shuffle.
    """

    @F.pandas_udf("boolean")
    def linked(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for ours, theirs in batches:
            yield pd.Series([similar(a, b, percent) for a, b in zip(sets(ours), sets_of_runs(theirs, sets))], dtype=bool)

    hubs = texts.select(F.col("id").alias("hub"), F.col("text").alias("hub_text"))
    tested = materialize(pairs.join(texts, "id").join(hubs, "hub").select("hub", "id", linked("text", "hub_text").alias("linked")))
    stars = tested.where("linked").select(F.col("id").alias("a"), F.col("hub").alias("b"))

    groups = tested.groupBy("hub").agg(F.count_if(~F.col("linked")).alias("_apart"), F.count(F.lit(1)).alias("_n")).where("_apart > 0 and _n > 1")
    members = tested.join(groups, "hub").withColumn("_rows", F.ceil(F.col("_apart") / tile)).withColumn("_columns", F.ceil(F.col("_n") / tile))
    place = F.xxhash64("id")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    left = members.where("not linked").select("hub", "id", "linked", F.lit(True).alias("left"), F.pmod(place, "_rows").alias("i"), every("_columns").alias("j"))
    right = members.select("hub", "id", "linked", F.lit(False).alias("left"), every("_rows").alias("i"), F.pmod(place, "_columns").alias("j"))
    kind = dict(pairs.dtypes)["id"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Search tile by tile; rows arrive sorted by tile, and a tile can go on in the next batch."""
        rest = None
        for part in batches:
            place, texts = pd.factorize(part["text"])  # most texts are in a tile twice
            items = list(sets(pd.Series(texts)))
            part = part.assign(items=[items[k] for k in place]).drop(columns="text")
            part = part if rest is None else pd.concat([rest, part], ignore_index=True)
            tile = part[["hub", "i", "j"]].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], (tile[1:] != tile[:-1]).any(axis=1)]))[: len(part)]
            if len(starts) > 1:
                yield tile_links(part.iloc[: starts[-1]], percent, starts[:-1])
            rest = part.iloc[starts[-1] :] if len(starts) else None
        if rest is not None:
            yield tile_links(rest, percent)

    tiles = left.unionByName(right).join(texts, "id").repartition("hub", "i", "j").sortWithinPartitions("hub", "i", "j")
    return stars.unionByName(tiles.mapInPandas(lambda batches: (x for x in search(batches) if len(x)), f"a {kind}, b {kind}"))


def tile_links(tiles: pd.DataFrame, percent: int, starts: Sequence[int] = (0,)) -> pd.DataFrame:
    """Similar pairs of a row marked ``left`` and one that is not, less those that earlier pairs imply.

    A tile begins at each of ``starts``; rows of different tiles are not compared.
    """
    columns = [tiles[c].to_numpy() for c in ("id", "items", "left", "linked")]
    found: list[tuple] = []
    for first, last in zip(starts, [*starts[1:], len(tiles)]):
        found += links_in_tile(*(c[first:last] for c in columns), percent)
    return pd.DataFrame(found, columns=["a", "b"], dtype=tiles["id"].dtype)


def links_in_tile(ids: np.ndarray, items: np.ndarray, is_left: np.ndarray, linked: np.ndarray, percent: int) -> list[tuple]:
    """The pairs of :func:`tile_links` in one tile.

    Rows marked ``linked`` count as connected from the start.  Only sets that can be similar are compared: those of
    about the same size, which lie next to each other, and not yet connected.
    """
    ids, node = np.unique(ids, return_inverse=True)
    is_left, linked = is_left.astype(bool), linked.astype(bool)
    sizes = np.array([len(x) for x in items], np.int64)
    group = np.arange(len(ids))
    group[node[linked]] = node[linked][:1]
    right = np.flatnonzero(~is_left & (sizes > 0))
    right = right[np.argsort(sizes[right], kind="stable")]
    lengths, others = sizes[right], node[right]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    everything = np.concatenate([items[k] for k in right]) if len(right) else np.empty(0)
    found: list[tuple] = []
    for k in np.flatnonzero(is_left & (sizes > 0)):
        own, size, me = items[k], sizes[k], node[k]
        low, high = np.searchsorted(lengths, -(-size * percent // 100)), np.searchsorted(lengths, size * 100 // percent, side="right")
        apart = group[others[low:high]] != group[me]
        if not apart.any():
            continue
        near, n = others[low:high][apart], lengths[low:high][apart]
        theirs = everything[ends[low] : ends[high]][np.repeat(apart, lengths[low:high])]
        at = np.minimum(np.searchsorted(own, theirs), size - 1)
        common = np.add.reduceat((own[at] == theirs).astype(np.int32), np.cumsum(n) - n)
        for other in near[100 * common >= percent * (size + n - common)]:
            if group[other] != group[me]:
                group[group == group[other]] = group[me]
                found.append((ids[me], ids[other]))
    return found
