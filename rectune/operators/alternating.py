"""Alternating least squares for many users and a catalogue whose equations fit into a task.

Ratings are packed once into blocks of users and stay where they are. In each round every task solves its users for the
current item factors and adds their products up to one equation an item. Only these sums travel, so what a round
moves depends on the catalogue, the rank and the number of blocks, not on the number of users or ratings.

Strong regularisation shrinks most directions of the factors to nothing within a few rounds. Rounds are worked out in axes of
their own, and directions too short to show in the result are left out, so later rounds cost and move less.

Models with other settings can share the packed ratings: a round is one job for all of them.

Repeated ratings of a pair are added up first. A pair then has a ``weight`` in the products and a ``target``; ``terms`` counts the
ratings that regularisation is scaled by:

* explicit: weight = terms = number of ratings, target = their sum;
* implicit: weight = ``alpha * |rating|``, target = ``1 + alpha * rating`` of positive ratings, which are also the terms.
  Packed ratings hold what doesn't depend on ``alpha``: the sum of ``|rating|`` and the number of positive ratings.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rectune.session import materialize

#: Numbers in the equations of all items, which every task holds at once.
MOST_CELLS = 1 << 25
#: Factor values that a task works on at once.
CELLS = 1 << 22
#: Bytes of sums from all blocks up to which they are added up without another stage.
FEW_BYTES = 1 << 25
#: Factor values of users solved together, few enough for a processor's cache.
CACHED = 1 << 17
#: Users up to which factors are worked out for these only.
MOST_WANTED = 1 << 20
#: Pairs in one packed row.
PACKED = 1 << 16
#: Length of a direction of the item factors, as a part of the longest one, from which it still shows in single precision (6e-8).
SHORTEST = 1e-10
#: Length below which factors are zero in single precision.
ZERO = 1e-50

BLOCK = "size int, users binary, terms binary, items binary, weights binary, targets binary"
SUMS = "model int, item int, part int, sums binary"


def most_items(rank: int) -> int:
    """The largest catalogue whose equations a task can hold."""
    return MOST_CELLS // (rank * (rank + 1))


def _pairs(ratings: DataFrame, implicit: bool) -> DataFrame:
    """Ratings added up for each pair; for implicit fits, ratings above zero by themselves."""
    rating, n = F.col("rating"), F.count(F.lit(1)).cast("double")
    if not implicit:
        return ratings.groupBy("user_id", "item_id").agg(n.alias("terms"), n.alias("weight"), F.sum(rating).alias("target"))
    liked = F.count_if(rating > 0).cast("double")
    found = ratings.groupBy("user_id", "item_id", (rating > 0).alias("_liked")).agg(liked.alias("terms"), F.sum(F.abs(rating)).alias("weight"), liked.alias("target"))
    return found.drop("_liked")


def _pack(batches: Iterator[pd.DataFrame], ids: np.ndarray) -> Iterator[pd.DataFrame]:
    """The pairs of a partition as rectangles: users with equally many items side by side."""
    frames = [df for df in batches if len(df)]
    if not frames:
        return
    df = pd.concat(frames, ignore_index=True)
    order = np.lexsort((df["item_id"], df["user_id"]))
    user, terms, weight, target = (df[c].to_numpy()[order] for c in ("user_id", "terms", "weight", "target"))
    item = np.searchsorted(ids, df["item_id"].to_numpy()[order]).astype(np.int32)
    first = np.flatnonzero(np.r_[True, user[1:] != user[:-1]])
    sizes, terms = np.diff(np.r_[first, len(user)]), np.add.reduceat(terms, first)
    for size in np.unique(sizes):
        same = np.flatnonzero(sizes == size)
        step = max(1, PACKED // size)
        for start in range(0, len(same), step):
            rows = same[start : start + step]
            cells = (first[rows, None] + np.arange(size)).ravel()
            yield pd.DataFrame({
                "size": [size], "users": [user[first[rows]].astype(np.int32).tobytes()], "terms": [terms[rows].tobytes()], "items": [item[cells].tobytes()],
                "weights": [weight[cells].astype(np.float32).tobytes()], "targets": [target[cells].astype(np.float32).tobytes()],
            })


def _blocks(batches: Iterator[pa.RecordBatch], alpha: float | None = None) -> Iterator[tuple]:
    """Users, terms, and the items, weights and targets with one row a user; ``alpha`` is that of an implicit fit."""
    kinds = (np.int32, np.float64, np.int32, np.float32, np.float32)
    for batch in batches:
        for row in range(batch.num_rows):
            size = batch.column(0)[row].as_py()
            users, terms, *cells = [np.frombuffer(batch.column(i + 1)[row].as_buffer(), kind) for i, kind in enumerate(kinds)]
            if alpha is not None:
                items, sizes, liked = cells
                weights = alpha * sizes
                cells = items, weights, np.where(liked > 0, liked + weights, np.float32(0))
            yield users, terms, *[c.reshape(-1, size) for c in cells]


class _Users:
    """Solves users' equations for fixed item factors."""

    def __init__(self, factors: np.ndarray, reg_param: float, implicit: bool):
        self.reg_param, self.axes, self.base = reg_param, None, 0.0
        if implicit:  # In the axes of the products of all items these are a diagonal matrix.
            self.base, self.axes = np.linalg.eigh(factors.T @ factors)
            factors, self.base = factors @ self.axes, np.maximum(self.base, 0.0)
        self.factors = factors
        self.products = factors @ factors.T if self.axes is None and len(factors) ** 2 <= CELLS else None

    def solve(self, terms: np.ndarray, items: np.ndarray, weights: np.ndarray, targets: np.ndarray) -> np.ndarray:
        step = max(1, CACHED // (items.shape[1] * self.factors.shape[1]))
        found = np.concatenate([self._solve(*[a[s : s + step] for a in (terms, items, weights, targets)]) for s in range(0, len(items), step)])
        return found if self.axes is None else found @ self.axes.T

    def _solve(self, terms, items, weights, targets) -> np.ndarray:
        size, rank = items.shape[1], self.factors.shape[1]
        root = np.sqrt(np.maximum(weights, 1e-24, dtype=np.float64))
        if size < rank and self.products is not None:  # the equation below with the same D for all factors
            left = self.products.ravel().take(items[:, :, None] * len(self.factors) + items[:, None])
            left *= root[:, :, None] * root[:, None]
            left[:, np.arange(size), np.arange(size)] += np.maximum(self.reg_param * terms[:, None], 1e-12)
            shares = np.linalg.solve(left, (targets / root)[..., None])[..., 0] * root
            return (shares[:, None] @ self.factors.take(items, axis=0))[:, 0]
        rows = self.factors[items] * root[..., None]
        right = (targets / root)[..., None]
        diagonal = np.broadcast_to(np.maximum(self.base + self.reg_param * terms[:, None], 1e-12), (len(items), rank))
        if size < rank:  # (D + R'R)^-1 R' = D^-1 R' (I + R D^-1 R')^-1: an equation for each item instead of each factor
            scaled = rows / diagonal[:, None]
            left = scaled @ rows.transpose(0, 2, 1)
            left[:, np.arange(size), np.arange(size)] += 1
            return (scaled.transpose(0, 2, 1) @ np.linalg.solve(left, right))[..., 0]
        left = rows.transpose(0, 2, 1) @ rows
        left[:, np.arange(rank), np.arange(rank)] += diagonal
        return np.linalg.solve(left, rows.transpose(0, 2, 1) @ right)[..., 0]


def _add(sums: np.ndarray, held: list[tuple]) -> None:
    """Add the products of solved users to the equations of their items."""
    solved = np.concatenate([x for x, *_ in held])
    sizes = np.concatenate([np.full(len(x), items.shape[1]) for x, items, *_ in held])
    item, weight, target = (np.concatenate([h[i].ravel() for h in held]) for i in (1, 2, 3))
    order = np.argsort(item.astype(np.uint16) if len(sums) <= 1 << 16 else item, kind="stable")
    user, target = np.repeat(np.arange(len(solved)), sizes)[order], target[order].astype(np.float64)
    root = None if (weight == 1).all() else np.sqrt(weight[order, None], dtype=np.float64)
    ends = np.cumsum(np.bincount(item, minlength=len(sums)))
    for i in np.flatnonzero(np.diff(np.r_[0, ends])):
        cells = slice(ends[i - 1] if i else 0, ends[i])
        rows = solved.take(user[cells], axis=0)
        sums[i, :, -1] += target[cells] @ rows
        if root is not None:
            rows *= root[cells]
        sums[i, :, :-1] += rows.T @ rows  # a matrix times itself takes half the work


def _item_sums(batches: Iterator[pa.RecordBatch], held, reg_param: float, implicit: bool, alpha: float | None = None, model: int = 0) -> Iterator[pa.RecordBatch]:
    """The part of each item's equation that comes from the users of a block."""
    factors = held.value
    n_items, rank = factors.shape
    users, sums, waiting, cells = _Users(factors, reg_param, implicit), np.zeros((n_items, rank, rank + 1)), [], 0
    seen, everyone = np.zeros(n_items, bool), np.zeros((rank, rank))
    for _, terms, items, weights, targets in _blocks(batches, alpha):
        solved = users.solve(terms, items, weights, targets)
        seen[items.ravel()] = True
        if implicit:
            everyone += solved.T @ solved
        waiting.append((solved, items, weights, targets))
        cells += items.size * rank
        if cells >= CELLS:
            _add(sums, waiting)
            waiting, cells = [], 0
    if waiting:
        _add(sums, waiting)
    if implicit and seen.any():
        sums[:, :, :rank] += everyone
        seen[:] = True
    upper, part = np.triu_indices(rank, 0, rank + 1), TaskContext.get().partitionId()
    found = np.flatnonzero(seen)
    step = max(1, CELLS // len(upper[0]))
    for start in range(0, len(found), step):
        some = found[start : start + step]
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), model), pa.int32()), pa.array(some, pa.int32()), pa.array(np.full(len(some), part), pa.int32()),
                                          pa.array([sums[i][upper].tobytes() for i in some], pa.binary())], ["model", "item", "part", "sums"])


def _solve_items(batches: Iterator[pa.RecordBatch], widths: dict[int, int], ridges) -> Iterator[pa.RecordBatch]:
    """Factors of items whose sums come sorted by model, item and block. ``widths`` has each model's number of factors."""
    upper = {model: np.triu_indices(width, 0, width + 1) for model, width in widths.items()}

    def solved(model: int, item: int, total: np.ndarray) -> tuple[int, int, bytes]:
        width = widths[model]
        both = np.zeros((width, width + 1))
        both[upper[model]] = total
        left = np.triu(both[:, :width]) + np.triu(both[:, :width], 1).T + ridges.value[model][item] * np.eye(width)
        return model, item, np.linalg.solve(left, both[:, width]).tobytes()

    def items() -> Iterator[tuple[int, int, bytes]]:
        last, total = None, None
        for batch in batches:
            for *key, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(3)):
                part = np.frombuffer(sums.as_buffer())
                if key != last:
                    if last is not None:
                        yield solved(*last, total)
                    last, total = key, part.copy()
                else:
                    total += part
        if last is not None:
            yield solved(*last, total)

    found = list(items())
    if found:
        models, numbers, factors = zip(*found)
        yield pa.RecordBatch.from_arrays([pa.array(models, pa.int32()), pa.array(numbers, pa.int32()), pa.array(factors, pa.binary())], ["model", "item", "factor"])


def _user_factors(batches: Iterator[pa.RecordBatch], held, wanted, reg_param: float, implicit: bool, alpha: float | None, model: int) -> Iterator[pa.RecordBatch]:
    solver = _Users(held.value, reg_param, implicit)
    for users, *equation in _blocks(batches, alpha):
        if wanted.value is not None:
            some = np.isin(users, wanted.value)
            users, equation = users[some], [a[some] for a in equation]
        if len(users):
            solved = solver.solve(*equation).astype(np.float32)
            ends = pa.array(np.arange(len(users) + 1) * solved.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(users), model), pa.int32()), pa.array(users), pa.ListArray.from_arrays(ends, pa.array(solved.ravel()))],
                                             ["model", "id", "features"])


def _shorten(factors: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factors in as few axes as show in the result. ``factors @ axes.T`` are the full ones, before and after."""
    left, lengths, turn = np.linalg.svd(factors, full_matrices=False)
    kept = lengths > max(SHORTEST * lengths[0], ZERO)
    return (factors, axes) if kept.sum() == factors.shape[1] else (left[:, kept] * lengths[kept], axes @ turn[kept].T)


def _few_users(pairs: DataFrame | None) -> np.ndarray | None:
    """The users of ``pairs``, or none if there are too many to tell every task."""
    if pairs is None:
        return None
    found = pairs.select("user_id").where("user_id IS NOT NULL").distinct().limit(MOST_WANTED + 1).toArrow().column(0).to_numpy()
    return found if len(found) <= MOST_WANTED else None


def fit(ratings: DataFrame, ids: np.ndarray, terms: np.ndarray, models: Sequence, scored: DataFrame | None = None) -> list[tuple[DataFrame, DataFrame]]:
    """User and item factors (``id``, ``features``) of ``user_id, item_id, rating`` rows, for the settings of each of ``models``.

    ``ids`` are the items in ascending order and ``terms`` the ratings that count for each one's regularisation. All models are
    explicit or all are implicit, and they have the same number of blocks. If only ``scored`` pairs will be scored, factors
    of other users may be left out. Sums are added in the order of blocks, so a rerun repeats the factors.
    """
    session, implicit, blocks_of = ratings.sparkSession, models[0].implicit, models[0].num_user_blocks
    context = session.sparkContext
    known, wanted = context.broadcast(ids), context.broadcast(_few_users(scored))
    pairs = _pairs(ratings.repartition(blocks_of, "user_id"), implicit)
    blocks = pairs.mapInPandas(lambda b: _pack(b, known.value), BLOCK).persist(StorageLevel.MEMORY_AND_DISK)
    ridges = context.broadcast([m.reg_param * terms for m in models])
    settings = [(m.reg_param, implicit, m.alpha if implicit else None, k) for k, m in enumerate(models)]
    factors = [np.random.default_rng(m.seed).standard_normal((len(ids), m.rank)) for m in models]
    factors, axes = [f / np.linalg.norm(f, axis=1, keepdims=True) for f in factors], [np.eye(m.rank) for m in models]

    def of_blocks(work, held: dict, schema: str) -> DataFrame:
        """The rows that ``work`` makes of every block for each model in ``held``, in one job."""
        return reduce(DataFrame.union, [blocks.mapInArrow(lambda b, k=k, h=h: work(b, h, *settings[k]), schema) for k, h in held.items()])

    try:
        for number in range(max(m.max_iter for m in models)):
            running = [k for k, m in enumerate(models) if number < m.max_iter and factors[k].shape[1]]
            for k in running:
                factors[k], axes[k] = _shorten(factors[k], axes[k])
            widths = {k: factors[k].shape[1] for k in running if factors[k].shape[1]}
            if not widths:
                break
            held = {k: context.broadcast(factors[k]) for k in widths}
            sums = of_blocks(_item_sums, held, SUMS)
            if blocks_of * len(ids) * sum(w * (w + 3) for w in widths.values()) * 4 <= FEW_BYTES:
                order = [(c, "ascending") for c in ("model", "item", "part")]
                solved = _solve_items(sums.toArrow().sort_by(order).to_batches(), widths, ridges)
            else:
                parts = min(models[0].num_item_blocks, 1 + len(ids) * sum(w**2 for w in widths.values()) // CELLS)
                by_item = sums.repartition(parts, "model", "item").sortWithinPartitions("model", "item", "part")
                solved = by_item.mapInArrow(lambda b, widths=widths: _solve_items(b, widths, ridges), "model int, item int, factor binary").toArrow().to_batches()
            for k in widths:
                factors[k] = np.zeros_like(factors[k])
            for batch in solved:
                for k, item, factor in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                    factors[k][item] = np.frombuffer(factor.as_buffer())
            for h in held.values():
                h.destroy()
        factors = [(f if f.shape[1] == m.rank else f @ a.T).astype(np.float32) for f, a, m in zip(factors, axes, models)]
        held = {k: context.broadcast(f.astype(np.float64)) for k, f in enumerate(factors)}
        users = materialize(of_blocks(lambda b, h, *s: _user_factors(b, h, wanted, *s), held, "model int, id int, features array<float>"))
        for h in held.values():
            h.destroy()
    finally:
        blocks.unpersist()
    items = [session.createDataFrame(list(zip(ids.tolist(), f.tolist())), "id int, features array<float>") for f in factors]
    return [(users.where(F.col("model") == k).drop("model"), i) for k, i in enumerate(items)]
