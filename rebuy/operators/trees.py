"""Boosted trees and forests on customer tables of any size.

The rows lie in blocks, one a task, and every task grows the same trees: to choose a split it
takes histograms of its own rows and adds up those of all tasks. A table that fits into one
block needs no exchange, so many fits run side by side. Larger ones run as a barrier stage, in
which Spark starts all tasks together and passes the histograms around. Such an exchange takes
a second, as long as a task needs for a level of several million rows, so blocks are large;
a task keeps one byte for each value. A forest's trees don't depend on each other, so if the
rows fit into one block, several tasks get a copy of them and grow a share of the trees each.

Gradients are rounded so that sums are exact in any order, and rows and features are drawn by
hashes. So reruns give the same trees, however the table is partitioned.
"""

from __future__ import annotations

import base64
import copy
import heapq
import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Values per feature between which splits are sought.
BINS = 64
# Order statistics of a block that go into the choice of these values.
POINTS = 4096
GRID = 2.0**30
BLOCK_ROWS = 4_000_000
# Forests of deep trees have millions of nodes, which the Spark driver holds while they score.
NODE = {"tree": np.int32, "feature": np.int16, "limit": np.float64, "left": np.int32, "value": np.float64,
        "gain": np.float64, "cover": np.float64}
SQL_TYPES = {np.int16: "smallint", np.int32: "int", np.float64: "double"}


@dataclass
class Growth:
    """How an ensemble is grown. Forests average trees on bootstrapped rows; others are boosted."""

    trees: int = 100
    depth: int = 30
    leaves: int | None = None
    rate: float = 0.1
    rows: float = 1.0
    columns: float = 1.0
    least_rows: float = 1
    least_split_rows: float = 2
    least_weight: float = 0.0
    l1: float = 0.0
    l2: float = 0.0
    least_gain: float = 0.0
    positive_weight: float = 1.0
    forest: bool = False
    seed: int = 42
    # Direction in which the score may go as a feature grows: -1 or 1, by the feature's position.
    directions: dict[int, int] = field(default_factory=dict)


def _uniform(draws: np.ndarray, n: int) -> np.ndarray:
    """A number in [0, 1) for each row in tree `n`, by mixing the row's own random bits."""
    with np.errstate(over="ignore"):
        x = draws + np.uint64(n + 1) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x >> np.uint64(11)) / 2.0**53


def _shrunk(total: np.ndarray, l1: float) -> np.ndarray:
    return np.sign(total) * np.maximum(np.abs(total) - l1, 0) if l1 else total


def _summed(keys: np.ndarray, stats: np.ndarray, times: np.ndarray | None, n: int) -> np.ndarray:
    """Gradient, curvature and count of the rows of each key below `n`."""
    sums = np.zeros(n, complex)
    np.add.at(sums, keys, stats)
    return np.stack([sums.real, sums.imag, np.bincount(keys, times, n)])


class Tree:
    """One tree while it grows: nodes with the best split and the rows of each."""

    def __init__(self, how: Growth, bins: np.ndarray, stats: list[np.ndarray], columns: np.ndarray, random, total):
        self.how, self.total, self.random, self.columns = how, total, random, columns
        # Rows that take part come first. The others only follow, to learn where they end.
        gradient, curve, times = stats
        taking = times > 0
        used = np.flatnonzero(taking)
        self.order = used if how.forest else np.concatenate([used, np.flatnonzero(~taking)])
        # Gradient and curvature of each row are one complex number, so that both are summed at once.
        self.stats, self.times = np.empty(len(used), complex), times.take(used) if how.forest else None
        self.stats.real, self.stats.imag = gradient.take(used), curve.take(used)
        # Two features share a number as well.
        self.pairs = []
        for first, second in zip(columns[::2].tolist(), [*columns[1::2].tolist(), None]):
            pair = bins[first] * np.uint16(BINS)
            if second is not None:
                pair += bins[second]
            self.pairs.append(pair.take(self.order))
        self.rows = {0: np.arange(len(self.order))}
        self.sums, self.depth, self.left, self.split, self.bounds, self.histograms = [], [], [], [], [], {}
        self.add(self.histogram(np.zeros(len(used), np.int64), 1), [0], [(-math.inf, math.inf)])

    def histogram(self, group: np.ndarray, n: int) -> np.ndarray:
        """Sums of all blocks by group of rows (negative: none), feature and bin."""
        return self.counted([np.flatnonzero(group == i) for i in range(n)])

    def counted(self, parts: list[np.ndarray]) -> np.ndarray:
        """Sums of all blocks by part, feature and bin. Each part lists its rows in order."""
        sums = np.zeros((len(parts), 2 * len(self.pairs), BINS, 3))
        parts = [rows[:np.searchsorted(rows, len(self.stats))] for rows in parts]
        # Pairs have many bins, which only pays where nodes are large. The others are counted together.
        large = [len(rows) > 2 * BINS**2 for rows in parts]
        for at in np.flatnonzero(large).tolist():
            some, n = self.picked(parts[at]), BINS**2
            stats, times = some(self.stats), some(self.times)
            for i, pair in enumerate(self.pairs):
                found = _summed(some(pair).astype(np.intp), stats, times, n).reshape(3, BINS, BINS)
                sums[at, 2 * i], sums[at, 2 * i + 1] = found.sum(2).T, found.sum(1).T
        small = np.flatnonzero(~np.array(large))
        if len(small):
            some, n = self.picked(np.concatenate([parts[at] for at in small])), len(small) * BINS
            stats, times = some(self.stats), some(self.times)
            starts = np.repeat(np.arange(0, n, BINS), [len(parts[at]) for at in small])
            for i, pair in enumerate(self.pairs):
                for j, bins in enumerate(divmod(some(pair), np.uint16(BINS))):
                    found = _summed(starts + bins, stats, times, n)
                    sums[small, 2 * i + j] = np.moveaxis(found.reshape(3, -1, BINS), 0, 2)
        return self.total(sums[:, :len(self.columns)])

    def picked(self, rows: np.ndarray):
        """Picks these rows' values. All rows that take part need no copy."""
        whole = len(rows) == len(self.stats)
        return lambda values: None if values is None else values[:len(rows)] if whole else values.take(rows)

    def parted(self, node: int) -> tuple[np.ndarray, np.ndarray]:
        """The node's rows on either side of its split."""
        rows, (_, feature, edge) = self.rows.pop(node), self.split[node]
        i, second = divmod(int(np.searchsorted(self.columns, feature)), 2)
        both = self.pairs[i].take(rows)
        lower = both % BINS <= edge if second else both < (edge + 1) * BINS
        return rows.take(np.flatnonzero(lower)), rows.take(np.flatnonzero(~lower))

    def value(self, sums: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.nan_to_num(-_shrunk(sums[..., 0], self.how.l1) / (sums[..., 1] + self.how.l2))

    def add(self, histograms: np.ndarray, depth: list[int], bounds: list[tuple[float, float]]):
        """New nodes, with the best split of each."""
        how, first, looked_at, features = self.how, len(self.sums), histograms, np.tile(self.columns, (len(depth), 1))
        if how.forest and how.columns < 1:
            # A forest draws features anew for each node.
            some = max(1, round(how.columns * len(self.columns)))
            drawn = self.random.random(features.shape).argpartition(some - 1, 1)[:, :some]
            looked_at = np.take_along_axis(histograms, drawn[:, :, None, None], 1)
            features = np.take_along_axis(features, drawn, 1)
        below = looked_at.cumsum(2)
        whole, lower = below[:, :1, -1:], below[:, :, :-1]
        upper = whole - lower
        with np.errstate(divide="ignore", invalid="ignore"):
            score = lambda s: _shrunk(s[..., 0], how.l1) ** 2 / (s[..., 1] + how.l2)
            gain = (score(lower) + score(upper) - score(whole)) / 2 - how.least_gain
        fits = lambda s: (s[..., 2] >= max(how.least_rows, 1)) & (s[..., 1] >= how.least_weight)
        allowed = fits(lower) & fits(upper) & (whole[..., 2] >= how.least_split_rows)
        for feature, direction in how.directions.items():
            rises = direction * (self.value(upper) - self.value(lower)) >= 0
            allowed &= rises | (features != feature)[:, :, None]
        gain = np.where(allowed, gain, -math.inf).reshape(len(gain), -1)
        for i, at in enumerate(gain.argmax(1).tolist()):
            feature, edge = divmod(at, BINS - 1)
            self.split.append((float(gain[i, at]), int(features[i, feature]), edge))
            self.sums.append(whole[i, 0, 0])
            self.histograms[first + i] = histograms[i]
        self.left += [0] * len(depth)
        self.depth += depth
        self.bounds += bounds

    def chosen(self) -> tuple[list[int], list[int]]:
        """Nodes that are split, best gain first within the budget of leaves, and those of them
        whose parts are still unknown."""
        order, heap, unknown = [], [(-self.split[0][0], 0)], []
        while heap and (self.how.leaves is None or len(order) + 1 < self.how.leaves):
            gain, node = heapq.heappop(heap)
            if -gain <= 1e-9 or self.depth[node] >= self.how.depth:
                continue
            order.append(node)
            if self.left[node]:
                for child in (self.left[node], self.left[node] + 1):
                    heapq.heappush(heap, (-self.split[child][0], child))
            else:
                unknown.append(node)
        return order, unknown

    def grow(self) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """The finished nodes and, unless it is a forest's tree, the node in which each row ends."""
        order, unknown = self.chosen()
        while unknown:
            for last in (False, True):
                if nodes := [node for node in unknown if (self.depth[node] + 1 >= self.how.depth) == last]:
                    self.divide(nodes, last)
            order, unknown = self.chosen()
        return self.finished(set(order))

    def divide(self, nodes: list[int], last: bool):
        """Adds both parts of each node. The `last` ones are not split again, so only their sums are needed."""
        n, each = len(self.sums), np.arange(len(nodes))
        parents = np.stack([self.histograms.pop(node) for node in nodes])
        feature, edge = np.array([self.split[node][1:] for node in nodes]).T
        counts = parents[each, np.searchsorted(self.columns, feature)]
        lower = (counts * (np.arange(BINS) <= edge[:, None])[:, :, None]).sum(1)
        sums = np.stack([lower, counts.sum(1) - lower], 1)
        depth = [self.depth[node] + 1 for node in nodes for _ in "lr"]
        bounds = [b for node, parts in zip(nodes, sums) for b in self.child_bounds(node, parts)]
        for i, node in enumerate(nodes):
            self.left[node] = n + 2 * i
            if not (last and self.how.forest):
                self.rows[n + 2 * i], self.rows[n + 2 * i + 1] = self.parted(node)
        if last:
            self.sums += list(sums.reshape(-1, 3))
            self.split += [(-math.inf, -1, 0)] * len(depth)
            self.left += [0] * len(depth)
            self.depth += depth
            self.bounds += bounds
            return
        # Only rows of the smaller part are counted; the others are the rest of their parent.
        smaller = (sums[:, 0, 2] > sums[:, 1, 2]).astype(np.int64)
        counted = self.counted([self.rows[part] for part in (n + 2 * each + smaller).tolist()])
        both = np.stack([counted, parents - counted], 1)
        both[smaller == 1] = both[smaller == 1, ::-1]
        self.add(both.reshape(-1, *counted.shape[1:]), depth, bounds)

    def child_bounds(self, node: int, sums: np.ndarray) -> list[tuple[float, float]]:
        """Bounds of both parts' values: what lies on the higher side of a directed split stays above the middle."""
        low, high = self.bounds[node]
        direction = self.how.directions.get(self.split[node][1])
        if not direction:
            return [(low, high)] * 2
        middle = float(np.clip(self.value(sums), low, high).mean())
        return [(low, middle), (middle, high)] if direction > 0 else [(middle, high), (low, middle)]

    def finished(self, split: set[int]) -> tuple[dict[str, np.ndarray], np.ndarray]:
        # Parts that were looked at but not chosen fall back to the node above them.
        ends, left = np.arange(len(self.sums)), np.array(self.left)
        for node in np.flatnonzero(left):
            if node not in split:
                ends[left[node]:left[node] + 2] = ends[node]
        kept = np.flatnonzero(ends == np.arange(len(ends)))
        number = np.zeros(len(ends), np.int64)
        number[kept] = np.arange(len(kept))
        inner = np.isin(kept, list(split))
        sums = np.array(self.sums)[kept]
        low, high = np.array(self.bounds)[kept].T
        parts = np.array([self.split[k] for k in kept])
        place = np.empty(0 if self.how.forest else len(self.order), np.int64)
        if not self.how.forest:
            for node, rows in self.rows.items():
                place[self.order.take(rows)] = number[ends[node]]
        return {"feature": np.where(inner, parts[:, 1], -1).astype(np.int64), "edge": parts[:, 2].astype(np.int64),
                "left": np.where(inner, number[left[kept]], 0), "value": np.clip(self.value(sums), low, high),
                "gain": np.where(inner, parts[:, 0], 0.0), "cover": sums[:, 1]}, place


def _edges(columns: Iterable[np.ndarray], n_features: int, share) -> list[np.ndarray]:
    """For each feature, up to BINS - 1 values that cut the rows of all blocks into bins of like size."""
    # A row a feature: how many values each of its points stands for, and the points.
    points = np.full((n_features, POINTS + 1), np.nan)
    for row, values in zip(points, columns):
        values = np.sort(values[~np.isnan(values)])
        n = min(len(values), POINTS)
        if n:
            row[0], row[1:n + 1] = len(values) / n, values[np.linspace(0, len(values) - 1, n).astype(np.int64)]
    out = []
    for parts in np.stack(share(points), 1):
        values, weights = parts[:, 1:].ravel(), np.repeat(parts[:, 0], POINTS)
        order = np.argsort(values, kind="stable")[:np.count_nonzero(~np.isnan(values))]
        values, weights = values[order], weights[order].cumsum()
        due = weights[-1:] * np.arange(1, BINS) / BINS
        out.append(np.unique(values[np.searchsorted(weights, due).clip(0, len(values) - 1)]) if len(values) else values)
    return out


def _fit_block(table: pa.Table, n_features: int, how: Growth, share, trees: range | None = None) -> dict[str, np.ndarray]:
    """All trees or those of the given numbers, from this block's rows and what `share` brings of the others."""
    total = lambda x: sum(share(x))
    column = lambda name: table.column(name).to_numpy()
    y, draws = column("y"), column("draw").view(np.uint64)
    edges = _edges((column(f"x{j}") for j in range(n_features)), n_features, share)
    bins = np.empty((n_features, len(y)), np.uint8)
    for j, edge in enumerate(edges):
        bins[j] = np.searchsorted(edge, column(f"x{j}"))
    weight = np.where(y > 0, how.positive_weight, 1.0)
    positive, whole = total(np.array([(y > 0).sum(), len(y)]))
    start = 0.0 if how.forest else math.log(how.positive_weight * max(positive, 0.5) / max(whole - positive, 0.5))
    margin, out = np.full(len(y), start), {name: [] for name in NODE}
    cumulated = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(12)])
    for n in range(how.trees) if trees is None else trees:
        random = np.random.default_rng([how.seed, n])
        drawn = _uniform(draws, n)
        if how.forest:
            times = np.searchsorted(cumulated, drawn).astype(float)
            gradient, curve, columns = -weight * y, weight, np.arange(n_features)
        else:
            times = (drawn < how.rows).astype(float)
            p = 1 / (1 + np.exp(-margin))
            gradient, curve = weight * (p - y), weight * p * (1 - p)
            some = max(1, round(how.columns * n_features))
            columns = np.sort(random.permutation(n_features)[:some])
        stats = [np.rint(times * gradient * GRID) / GRID, np.rint(times * curve * GRID) / GRID, times]
        nodes, ends = Tree(how, bins, stats, columns, random, total).grow()
        nodes["value"] *= 1 / how.trees if how.forest else how.rate
        nodes["limit"] = np.array([edges[f][min(e, len(edges[f]) - 1)] if f >= 0 else 0.0
                                   for f, e in zip(nodes["feature"].tolist(), nodes.pop("edge").tolist())])
        nodes["tree"] = np.full(len(nodes["left"]), n)
        if not how.forest:
            margin += nodes["value"].take(ends)
        for name in NODE:
            out[name].append(nodes[name])
    # The constant comes first, as a tree of its own.
    constant = {"tree": -1, "feature": -1, "value": start}
    return {name: np.concatenate([[constant.get(name, 0)], *parts]).astype(NODE[name]) for name, parts in out.items()}


class Ensemble:
    """Fitted trees: flat arrays of their nodes, which send a row left if its value is at most the limit."""

    def __init__(self, nodes: dict[str, np.ndarray], n_features: int, forest: bool):
        self.nodes, self.n_features, self.forest = nodes, n_features, forest
        self.roots = np.flatnonzero(np.diff(nodes["tree"], prepend=-2))
        starts = np.repeat(self.roots, np.diff(self.roots, append=len(nodes["tree"])))
        self.left = (nodes["left"] + starts).astype(np.int32)

    def total(self, rows: np.ndarray) -> np.ndarray:
        """Sum of all trees' values for each row."""
        out, feature = np.empty(len(rows)), self.nodes["feature"]
        for start in range(0, len(rows), 1000):
            some = rows[start:start + 1000]
            node = np.tile(self.roots, (len(some), 1))
            active = np.nonzero(feature[node] >= 0)
            while len(active[0]):
                at = node[active]
                right = ~(some[active[0], feature[at]] <= self.nodes["limit"][at])
                node[active] = at = self.left[at] + right
                inner = feature[at] >= 0
                active = active[0][inner], active[1][inner]
            out[start:start + 1000] = self.nodes["value"][node].sum(1)
        return out

    def probability(self, features: list[Column]) -> Column:
        """Probability of the positive class."""
        # Tasks get only what scoring needs.
        model = copy.copy(self)
        model.nodes = {name: self.nodes[name] for name in ("feature", "limit", "value")}

        @arrow_udf("double")
        def scored(rows: pa.Array) -> pa.Array:
            total = model.total(rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), model.n_features))
            return pa.array(np.clip(total, 0, 1) if model.forest else 1 / (1 + np.exp(-total)))

        return scored(F.array(*[f.cast("double") for f in features]))

    def paths(self) -> dict[str, np.ndarray]:
        """For each leaf and each feature on its path: the bounds that the feature must lie in (above
        `low`, up to `high`), and the share of rows that the splits on it let through."""
        out, feature, cover = [], self.nodes["feature"], self.nodes["cover"]
        for root in self.roots.tolist():
            stack = [(root, {})]
            while stack:
                node, seen = stack.pop()
                j = int(feature[node])
                if j < 0:
                    out += [(node, f, *bounds) for f, bounds in seen.items()]
                    continue
                left, limit = int(self.left[node]), self.nodes["limit"][node]
                low, high, share = seen.get(j, (-math.inf, math.inf, 1.0))
                parts = cover[left:left + 2] / cover[left:left + 2].sum()
                stack.append((left, {**seen, j: (low, min(high, limit), share * parts[0])}))
                stack.append((left + 1, {**seen, j: (max(low, limit), high, share * parts[1])}))
        columns = zip(*sorted(out)) if out else [()] * 5
        return {name: np.array(c) for name, c in zip(("leaf", "feature", "low", "high", "share"), columns)}

    def explained(self) -> tuple[float, Callable[[np.ndarray], np.ndarray]]:
        """The mean total, and a function that splits what rows' totals differ from it by features.

        The parts are Shapley values; features that are left out follow the training rows'
        shares at each split. A leaf's value is reached by a product over the features on its
        path, so a feature's part is an integral over a polynomial, which few points give exactly.
        """
        paths, value = self.paths(), self.nodes["value"]
        leaves, starts = np.unique(paths["leaf"], return_index=True)
        alone = np.setdiff1d(self.roots[self.nodes["feature"][self.roots] < 0], leaves)
        mean = float(value[alone].sum())
        if not len(leaves):
            return mean, lambda rows: np.zeros((len(rows), self.n_features))
        leaf = np.repeat(np.arange(len(leaves)), np.diff(starts, append=len(paths["leaf"])))
        mean += float((value[leaves] * np.multiply.reduceat(paths["share"], starts)).sum())
        points, weights = np.polynomial.legendre.leggauss((np.bincount(leaf).max() + 1) // 2)
        to_feature = np.eye(self.n_features)[paths["feature"]]

        def parts(rows: np.ndarray) -> np.ndarray:
            out = np.zeros((len(rows), self.n_features))
            for at in range(0, len(rows), 100):
                x = rows[at:at + 100, paths["feature"]]
                met = ~(x <= paths["low"]) & ((x <= paths["high"]) | (paths["high"] == math.inf))
                change = met - paths["share"]
                for point, weight in zip((points + 1) / 2, weights / 2):
                    reached = paths["share"] + point * change
                    whole = np.multiply.reduceat(reached, starts, axis=1) * value[leaves]
                    out[at:at + 100] += weight * (change / reached * whole[:, leaf]) @ to_feature
            return out

        return mean, parts

    def contributions(self, features: list[Column]) -> tuple[float, Column]:
        """The mean total, and an array of what each feature adds to it."""
        mean, parts = self.explained()

        @arrow_udf("array<double>")
        def contributed(rows: pa.Array) -> pa.Array:
            found = parts(rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), self.n_features))
            return pa.array(list(found), pa.list_(pa.float64()))

        return mean, contributed(F.array(*[f.cast("double") for f in features]))

    def importances(self) -> np.ndarray:
        """Gain of the splits on each feature, adding up to 1."""
        inner = self.nodes["feature"] >= 0
        sums = np.bincount(self.nodes["feature"][inner], self.nodes["gain"][inner], self.n_features)
        return sums / (sums.sum() or 1)


def fit_trees(rows: DataFrame, features: list[str], label: str, key: str, how: Growth,
              block_rows: int = BLOCK_ROWS, n_rows: int | None = None) -> Ensemble:
    """Fits an ensemble to all rows. A task holds about `block_rows` of them; `n_rows` saves counting them."""
    n_rows = n_rows or rows.count()
    blocks = max(1, math.ceil(n_rows / block_rows))
    # Tasks that share a forest's trees; all copies of the rows together are no more than a block.
    tasks = min(how.trees, rows.sparkSession.sparkContext.defaultParallelism, block_rows // max(n_rows, 1), n_rows // 100)
    data = rows.select(*[F.col(f).cast("double").alias(f"x{j}") for j, f in enumerate(features)],
                       F.col(label).cast("double").alias("y"), F.xxhash64(F.lit(how.seed), key).alias("draw"))
    n_features = len(features)

    def fit(batches):
        from pyspark import BarrierTaskContext

        held = list(batches)
        table = pa.Table.from_batches(held) if held else kind.empty_table()

        def share(values: np.ndarray) -> list[np.ndarray]:
            if blocks == 1:
                return [values]
            said = BarrierTaskContext.get().allGather(base64.b64encode(np.asarray(values, np.float64).tobytes()).decode())
            return [np.frombuffer(base64.b64decode(s)).reshape(-1, *np.shape(values)[1:]) for s in said]

        nodes = _fit_block(table, n_features, how, share)
        if blocks == 1 or BarrierTaskContext.get().partitionId() == 0:
            yield pa.RecordBatch.from_pydict(nodes)

    def fit_share(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        nodes = _fit_block(table, n_features, how, lambda values: [values], range(part, how.trees, tasks))
        # The constant is needed once.
        return pa.table({name: values[min(part, 1):] for name, values in nodes.items()})

    kind = pa.schema([*[(f"x{j}", pa.float64()) for j in range(n_features)], ("y", pa.float64()), ("draw", pa.int64())])
    schema = ", ".join(f"{name} {SQL_TYPES[t]}" for name, t in NODE.items())
    if how.forest and tasks > 1:
        copies = data.withColumn("part", F.explode(F.array(*[F.lit(i) for i in range(tasks)])))
        fitted = copies.groupBy("part").applyInArrow(fit_share, schema)
    else:
        dealt = data.repartition(blocks, "draw").sortWithinPartitions("draw", "x0")
        fitted = dealt.mapInArrow(fit, schema, barrier=blocks > 1)
    found = fitted.toArrow()
    order = np.argsort(found.column("tree").to_numpy(), kind="stable")
    return Ensemble({name: found.column(name).to_numpy()[order] for name in NODE}, n_features, how.forest)
