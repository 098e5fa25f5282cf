"""Mixing sources to target weights by balanced sampling with the cube method.

Each source's documents are taken as often as its target asks: whole copies for all,
and one more for some. Which ones get it is decided by moving their probabilities
to 0 or 1 along directions that leave the expected words and documents unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from analogcast.llm.common import saved

# Documents that one task balances at once. Those with more than this fraction of
# their source's words are decided first, so there are fewer of them than this.
BLOCK = 1024
# Documents of a source that are decided together at the end, by trying all choices.
LAST = 12
SURE = 1e-9

_UNIT = "source string, size long, tie long, row long, chance double"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """``(source, source_size, target)`` from rows of ``(source, size)``.

    Sources take ``weights`` in turn, by code point, null last, and divide ``share`` times
    all sizes in proportion to them. No target exceeds ``repeats`` times its source:
    the excess goes to the others. That is a common level for target by weight, and the
    greatest that any set of full sources would leave to the rest. One task orders the
    sources, a row for each.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    full = repeats * F.col("source_size")
    by_need = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(full).over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - before
    return (totals.withColumn("weight", weight).withColumn("level", left / others)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least(full, F.col("level") * F.col("weight")).alias("target")))


def balance(size: np.ndarray, chance: np.ndarray, rng: np.random.Generator, leave: int = 2) -> np.ndarray:
    """Move chances to 0 or 1 with the expected words and documents unchanged; ``leave`` or fewer stay between.

    The largest undecided document moves first, and all others make up for it together.
    """
    chance = chance.astype(float)
    open_ = np.flatnonzero((chance > SURE) & (chance < 1 - SURE))
    open_ = open_[np.argsort(-size[open_], kind="stable")]
    while len(open_) > max(1, leave - 1):
        p, x = chance[open_], size[open_] - size[open_].mean()
        spread = max(x @ x, SURE)
        # How far each could move by itself, less its part along both totals. One that
        # outweighs all others together has to wait.
        free = np.flatnonzero(1 - 1 / len(x) - x * x / spread > 0.001)
        if not len(free):
            break
        move = -1 / len(x) - x * (x[free[0]] / spread)
        move[free[0]] += 1
        with np.errstate(divide="ignore", invalid="ignore"):
            room = np.where(move > 0, (1 - p) / move, np.where(move < 0, -p / move, np.inf)).min()
            back = np.where(move > 0, p / move, np.where(move < 0, (p - 1) / move, np.inf)).min()
        p = p + (room if rng.random() * (room + back) < back else -back) * move
        p[p < SURE], p[p > 1 - SURE] = 0, 1
        chance[open_] = p
        open_ = open_[(p > 0) & (p < 1)]
    return np.where(chance < SURE, 0, np.where(chance > 1 - SURE, 1, chance))


def land(size: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Decide the last few documents so that the words come nearest to the target.

    The number of documents taken stays within one of what was expected.
    """
    last = np.flatnonzero((chance > 0) & (chance < 1))
    choices = np.arange(1 << len(last))[:, None] >> np.arange(len(last)) & 1
    change = choices - chance[last]
    off = np.abs(change @ size[last]) + np.where(np.abs(change.sum(1)) <= 1, 0, np.inf)
    chance[last] = choices[np.argmin(off)]
    return chance


def _decide(units: DataFrame, blocks: DataFrame, seed: int) -> DataFrame:
    """Balance each source's documents in blocks; a source with a single block is finished.

    ``blocks(source, blocks)`` says how many there are. Blocks follow from the hash of id
    and text, and not from how Spark deals out the rows.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "tie"], ascending=[False, True], kind="stable")
        size = rows["size"].to_numpy(float)
        rng = np.random.default_rng([seed, *(int(rows[c].iloc[0]) for c in ("blocks", "block")),
                                     int(rows["tie"].iloc[0]) % (1 << 32)])
        whole = rows["blocks"].iloc[0] == 1
        chance = balance(size, rows["chance"].to_numpy(), rng, LAST if whole else 2)
        rows["chance"] = land(size, chance) if whole else chance
        return rows[["source", "size", "tie", "row", "chance"]]

    # Sources are few next to documents, so their table may be sent along or shuffled.
    counted = units.join(blocks, units["source"].eqNullSafe(blocks["source"])).drop(blocks["source"])
    return (counted.withColumn("block", F.pmod(F.xxhash64("tie", "blocks"), F.col("blocks")))
            .groupBy("source", "blocks", "block").applyInPandas(run, _UNIT))


def _decided(units: DataFrame, seed: int) -> DataFrame:
    """``(row, chance)`` for all units, with every chance 0 or 1."""
    done = None
    while True:
        blocks = units.groupBy("source").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        moved = saved(_decide(units, blocks, seed), "mix")
        settled = moved.where("chance in (0, 1)").select("source", "size", "row", "chance")
        done = settled if done is None else done.union(settled)
        units = moved.where("chance not in (0, 1)")
        if units.isEmpty():
            return done


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: int = 2,
                source_col: str = "source", id_col: str = "doc_id", text_col: str = "text", seed: int = 42,
                keep_text: bool = True) -> DataFrame:
    """Decide how often the mix takes each document, so that sources come near their targets.

    New columns: ``size`` (words), ``source_size``, ``target`` (words that the mix takes of
    the source, see :func:`source_targets`), ``copies`` (0 to ``repeats``) and ``taken``, the
    words of these copies. Besides the words, the number of documents taken is balanced.

    The same documents give the same mix in every run, whatever their partitions. Null and
    empty texts have size 0. Null is a source like any other, without special treatment.
    A text of any length is taken whole or not; where a source is little more than one
    document, its words can miss the target by half of that. Repeated rows are
    decided each for itself. An empty table gives an empty result, and columns of ``docs``
    named like a new one are replaced.
    """
    new = ["size", "source_size", "target", "copies", "taken"]
    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = docs.drop(*new)
    kept = kept.select(*[c for c in kept.columns if keep_text or c != text_col],
                       F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
                       F.xxhash64(id_col, text_col).alias("_tie"), F.monotonically_increasing_id().alias("_row"))
    rows = saved(kept, "sized")
    sizes = rows.select(F.col(source_col).cast("string").alias("source"), "size", F.col("_tie").alias("tie"),
                        F.col("_row").alias("row"))
    targets = saved(source_targets(sizes, weights, share, repeats), "targets")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    extra = targets.select("source", "source_size", F.floor(rate).alias("whole"), (rate % 1).alias("chance"))
    units = sizes.join(extra, sizes["source"].eqNullSafe(extra["source"])).drop(extra["source"])
    large = F.col("size") * BLOCK > F.col("source_size")
    some = F.col("chance") > 0
    heavy = saved(_decided(units.where(some & large).select("source", "size", "tie", "row", "chance"), seed), "mix-large")
    # What the large documents took too much or too little, the others make up for.
    spent = heavy.groupBy("source").agg(F.sum(F.col("size") * F.col("chance")).alias("spent"),
                                        F.sum("size").alias("heavy"))
    spent = spent.select(F.col("source").alias("of"), "spent", "heavy")
    rest = units.where(some & ~large).join(spent, F.col("source").eqNullSafe(F.col("of")), "left")
    wanted = F.col("chance") * F.col("source_size") - F.coalesce("spent", F.lit(0.0))
    chance = F.try_divide(wanted, F.col("source_size") - F.coalesce("heavy", F.lit(0)))
    light = _decided(rest.select("source", "size", "tie", "row",
                                 F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(chance, "chance"))).alias("chance")),
                     seed)
    more = heavy.union(light).select(F.col("row").alias("_row"), F.col("chance").cast("int").alias("more"))
    per_source = targets.join(extra.select(F.col("source").alias("of"), "whole"), F.col("source").eqNullSafe(F.col("of")))
    per_source = per_source.select(F.col("source").alias("_source"), "source_size", "target", "whole")
    copies = (F.col("whole") + F.coalesce("more", F.lit(0))).cast("int")
    return (rows.join(more, "_row", "left")
            .join(per_source, F.col(source_col).cast("string").eqNullSafe(F.col("_source")))
            .withColumn("copies", copies).withColumn("taken", F.col("size") * F.col("copies"))
            .select(*[c for c in kept.columns if c not in ("size", "_tie", "_row")], *new))
