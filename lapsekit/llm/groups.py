"""Working through groups of any size in bounded memory, and joining links into groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cells_of(member: Column, weight: Column, capacity: int) -> Column:
    """Cells in which a member of a group meets all others, as an array of integers.

    ``weight`` is that of the whole group.  A group up to ``capacity`` is one
    cell.  A larger one is dealt into blocks of half the capacity by a hash of
    its members, and each pair of blocks is a cell.
    """
    blocks = F.ceil(weight / F.lit(capacity / 2)).cast("int")
    own = F.pmod(F.xxhash64(member), blocks).cast("int")
    others = F.filter(F.sequence(F.lit(0), blocks - 1), lambda b: b != own)
    pairs = F.transform(others, lambda b: F.least(b, own) * blocks + F.greatest(b, own))
    return F.when(weight <= capacity, F.array(F.lit(0))).otherwise(pairs)


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Frames of whole groups from sorted batches, each with the positions where its groups start (and its length)."""
    held: list[pd.DataFrame] = []

    def cut(frame: pd.DataFrame) -> np.ndarray:
        changed = np.zeros(len(frame), bool)
        for k in keys:
            values = frame[k].to_numpy()
            changed[1:] |= values[1:] != values[:-1]
        changed[:1] = True
        return np.append(np.flatnonzero(changed), len(frame))

    for batch in batches:
        if batch.empty:
            continue
        last = int(cut(batch)[-2])
        if last == 0 and (not held or all((held[-1][k].iloc[-1] == batch[k].iloc[0]) for k in keys)):
            held.append(batch)
            continue
        frame = pd.concat([*held, batch.iloc[:last]], ignore_index=True)
        held = [batch.iloc[last:]]
        yield frame, cut(frame)
    if held:
        frame = pd.concat(held, ignore_index=True)
        yield frame, cut(frame)


def linked_to_first(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For items 0 to n - 1, the first item that each is connected to by links.

    ``near(i, others)`` tells which of ``others`` link with item ``i``.  Items
    that are connected already aren't compared again.
    """
    first = np.arange(n)
    left = np.arange(n)
    while len(left):
        root, left = left[0], left[1:]
        frontier = [root]
        while frontier and len(left):
            hit = near(int(frontier.pop()), left)
            reached, left = left[hit], left[~hit]
            first[reached] = root
            frontier += reached.tolist()
    return first


def connected(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Groups of linked nodes: ``node`` and ``root``, the smallest node it is connected to.

    ``links`` has two columns ``a`` and ``b``; nodes without a link to another
    node aren't returned.  Each round points every node's neighbours at the
    smallest one (first larger neighbours, then smaller ones), which at least
    halves long chains, and cuts lineage with a checkpoint.
    """

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        if larger:
            both = both.union(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        pointed = both.join(least, "u")
        out = pointed.where(F.col("v") > F.col("u")) if larger else pointed.where(F.col("v") != F.col("m"))
        out = out.select(F.col("v").alias("a"), F.col("m").alias("b"))
        return (out if larger else out.union(least.select(F.col("u").alias("a"), F.col("m").alias("b")))).where("a <> b").distinct()

    def mark(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    before = mark(edges)
    for _ in range(max_rounds):
        edges = star(star(edges, True), False).checkpoint()
        now = mark(edges)
        if now == before:
            break
        before = now
    else:
        raise RuntimeError("links did not settle into groups")
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
