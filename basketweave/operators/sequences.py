"""Frequent sequences: sets of items that many buyers take one after another.

A sequence is a list of item sets.  Someone supports it if they took all items
of each set at one time, with the times strictly rising along the list.

The sets that can stand in a frequent sequence are mined first: sets that
enough buyers took at one time.  From then on a set is a single number, and
each buyer's history is a list of such numbers with their times.  Sequences
grow by one set at a time.  Buyers are dealt into blocks, and each block
counts its supporters of all candidates: of a buyer only the earliest time at
which a sequence was complete matters, as anything that can follow it lies
beyond that time.  These times are kept in memory for one path of candidates,
so nothing is written for a buyer and a sequence.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketweave.functions.thresholds import support_threshold, validate_min_support
from basketweave.operators.baskets import ITEMS
from basketweave.operators.levels import (
    COUNT,
    ITEMSET,
    SUPPORT,
    candidate_join,
    candidate_prune,
    contained_candidates,
    item_universe,
    maybe_broadcast,
    restrict_baskets,
)
from basketweave.operators.ordering import with_positions
from basketweave.session import LevelStore

BUYER = "buyer"
TIME = "time"
SEQUENCE = "sequence"

#: Rows of history, and candidates, that one task counts at a time.
BLOCK_ROWS = 200_000
BLOCK_CANDIDATES = 100_000
_BUYER_BITS = 32


def _supported(held: DataFrame, key: str, least: int) -> DataFrame:
    """``(key, support_count)`` of what at least ``least`` buyers have; ``held`` has one row for each."""
    return held.groupBy(key).agg(F.count(F.lit(1)).alias(COUNT)).where(F.col(COUNT) >= least)


def sets_taken_together(baskets: DataFrame, least: int, store: LevelStore) -> DataFrame:
    """``buyer, time, itemset``: every set that ``least`` buyers took at one time, and when each buyer did.

    ``baskets`` has ``buyer``, ``time`` and sorted ``items``, one row for each time.
    """
    who = [BUYER, TIME]

    def kept(held: DataFrame) -> tuple[DataFrame, DataFrame, int]:
        """What is left of the sets that baskets hold, and the distinct sets."""
        frequent, n = store.save(_supported(held.select(BUYER, ITEMSET).distinct(), ITEMSET, least).select(ITEMSET), "taken-sets")
        return held.join(maybe_broadcast(frequent, n), ITEMSET, "left_semi").select(*who, ITEMSET), frequent, n

    singles, level, n = kept(baskets.select(*who, F.explode(F.transform(ITEMS, lambda x: F.array(x))).alias(ITEMSET)))
    found, size = [singles], 1
    work, _ = store.save(restrict_baskets(baskets, item_universe(level, []), n, [], 2), "baskets")
    while n:
        size += 1
        if size == 2:
            # pairs are taken from the baskets, never from all frequent items
            first = work.select(*who, F.posexplode(ITEMS).alias("_i", "_a"), ITEMS)
            held = first.select(*who, F.explode(F.transform(F.slice(ITEMS, F.col("_i") + 2, F.size(ITEMS)), lambda b: F.array("_a", b))).alias(ITEMSET))
        else:
            candidates, n = store.save(candidate_prune(candidate_join(level, [], size), level, [], size), "candidates")
            if not n:
                break
            held = contained_candidates(work, candidates, n, [], size, who)
        held, level, n = kept(held)
        found.append(held)
    return reduce(DataFrame.unionByName, found)


def _completed(done: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """The next time in ``taken`` after each one in ``done``, for buyers who have one; all sorted by buyer and time."""
    after = np.searchsorted(taken, done, side="right")
    done, after = done[after < len(taken)], after[after < len(taken)]
    following = taken[after]
    return following[following >> _BUYER_BITS == done >> _BUYER_BITS]


def _supporters(history: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
    """How many buyers of one block support each candidate."""
    buyer, buyers = pd.factorize(history[BUYER])
    at = (buyer.astype(np.int64) << _BUYER_BITS) + history[TIME].to_numpy(np.int64)
    taken = {number: np.sort(at[rows]) for number, rows in history.groupby("set").indices.items()}
    never = np.empty(0, np.int64)
    # candidates with a common start follow each other, so that it is looked up once
    sequences = sorted(map(tuple, candidates[SEQUENCE]))
    counts, last, done = [], (), [np.arange(len(buyers), dtype=np.int64) << _BUYER_BITS]
    for sequence in sequences:
        common = next((i for i, (a, b) in enumerate(zip(last, sequence)) if a != b), len(last))
        del done[common + 1 :]
        for number in sequence[common:]:
            done.append(_completed(done[-1], taken.get(number, never)))
        counts.append(len(done[-1]))
        last = sequence
    return pd.DataFrame({SEQUENCE: map(list, sequences), COUNT: np.array(counts, np.int64)})


def _count_supporters(histories: DataFrame, blocks: int, candidates: DataFrame, n_candidates: int) -> DataFrame:
    """``sequence, support_count`` of the candidates; ``histories`` has ``block, buyer, time, set``."""
    parts = 1 + n_candidates // BLOCK_CANDIDATES
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    start = F.slice(SEQUENCE, 1, F.size(SEQUENCE) - 1)
    dealt = candidates.select(SEQUENCE, F.pmod(F.xxhash64(start), F.lit(parts)).cast("int").alias("part"), every_block)
    work = histories.select("*", every_part).groupBy("block", "part").cogroup(dealt.groupBy("block", "part"))
    counted = work.applyInPandas(_supporters, f"{SEQUENCE} array<long>, {COUNT} long")
    return counted.groupBy(SEQUENCE).agg(F.sum(COUNT).alias(COUNT))


def frequent_sequences(
    purchases: DataFrame, min_support, buyer: str = BUYER, time: str = TIME, item: str = "item", store: LevelStore | None = None
) -> DataFrame:
    """All sequences that at least ``min_support`` of the buyers support: ``sequence, support_count, support``.

    ``purchases`` has one row for each item taken; rows with a null in one of
    the three columns are left out and repeated rows change nothing.  ``time``
    is anything with an order, such as a date; what carries the same time is
    taken together.  ``min_support`` is a share of the buyers up to 1, a number
    of buyers above it.  ``sequence`` lists the sets in order of time, each
    sorted.
    """
    s = validate_min_support(min_support)
    store = store or LevelStore()
    rows = purchases.select(F.col(buyer).alias(BUYER), F.col(time).alias(TIME), F.col(item).alias("item")).dropna()
    visits = rows.groupBy(BUYER, TIME).agg(F.array_sort(F.collect_set("item")).alias(ITEMS))
    number = F.row_number().over(Window.partitionBy(BUYER).orderBy(TIME))
    baskets, _ = store.save(visits.withColumn(TIME, number), "purchases")
    buyers = baskets.select(BUYER).distinct().count()
    least = max(1, support_threshold(s, buyers))

    taken, n_taken = store.save(sets_taken_together(baskets, least, store), "taken")
    sets = with_positions(_supported(taken.select(BUYER, ITEMSET).distinct(), ITEMSET, least), [F.col(ITEMSET)], "set")
    sets, n = store.save(sets, "sets")
    blocks = 1 + n_taken // BLOCK_ROWS
    block = F.pmod(F.xxhash64(BUYER), F.lit(blocks)).cast("int").alias("block")
    histories = taken.join(maybe_broadcast(sets, n), ITEMSET).select(block, BUYER, TIME, "set")

    level = sets.select(F.array("set").alias(SEQUENCE), COUNT)
    levels = [level]
    while n:
        # a longer sequence is worth a look if it is frequent without its first set and without its last
        ahead = level.select(F.slice(SEQUENCE, 2, F.size(SEQUENCE)).alias("_middle"), F.col(SEQUENCE).alias("_start"))
        behind = level.select(F.expr(f"slice({SEQUENCE}, 1, size({SEQUENCE}) - 1)").alias("_middle"), F.element_at(SEQUENCE, -1).alias("_last"))
        longer = ahead.join(behind, "_middle").select(F.concat("_start", F.array("_last")).alias(SEQUENCE))
        candidates, n_candidates = store.save(longer, "candidates")
        if not n_candidates:
            break
        counted = _count_supporters(histories, blocks, candidates, n_candidates)
        level, n = store.save(counted.where(F.col(COUNT) >= least), "sequences")
        levels.append(level)
    found = reduce(DataFrame.unionByName, levels).select(SEQUENCE, COUNT, F.posexplode(SEQUENCE).alias("_at", "set"))
    named = found.join(maybe_broadcast(sets.select("set", ITEMSET), sets.count()), "set").groupBy(SEQUENCE, COUNT).agg(
        F.array_sort(F.collect_list(F.struct("_at", ITEMSET)))[ITEMSET].alias("_sets")
    )
    return named.select(F.col("_sets").alias(SEQUENCE), COUNT, (F.col(COUNT) / F.lit(float(max(buyers, 1)))).alias(SUPPORT))
