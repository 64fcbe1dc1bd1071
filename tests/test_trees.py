"""Tree ensembles against plain growth by the same rules, over blocks, and under directions."""

import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from rebuy.operators import models as M
from rebuy.operators.trees import BINS, Growth, Tree, fit_trees


@pytest.fixture(scope="module")
def rows(spark):
    """Two informative features, a useless one and a label."""
    rng = random.Random(3)
    made = []
    for i in range(1500):
        a, b = rng.randrange(40), rng.randrange(40)
        made.append((i, float(a), float(b), rng.random(), int(rng.random() < (0.8 if a > b else 0.1 + a / 80))))
    return spark.createDataFrame(made, "id long, a double, b double, c double, y int").cache()


def leaves_of(model):
    return np.bincount(model.nodes["tree"][1:], model.nodes["feature"][1:] < 0)


def plain_leaves(x, y, budget, least):
    """Values of the leaves of one tree on squared loss: always split the leaf with the highest gain."""
    def best(members):
        found = (0.0, None, None)
        for j in range(x.shape[1]):
            for cut in np.unique(x[members, j])[:-1]:
                left = x[members, j] <= cut
                n, s, t = left.sum(), y[members][left].sum(), y[members].sum()
                if min(n, len(members) - n) >= least:
                    gain = (s**2 / n + (t - s)**2 / (len(members) - n) - t**2 / len(members)) / 2
                    if gain > found[0] + 1e-12:
                        found = gain, j, cut
        return found

    leaves = [(np.arange(len(y)), best(np.arange(len(y))))]
    while len(leaves) < budget and max(b[0] for _, b in leaves) > 1e-9:
        i = max(range(len(leaves)), key=lambda i: leaves[i][1][0])
        members, (_, j, cut) = leaves.pop(i)
        left = x[members, j] <= cut
        leaves += [(m, best(m)) for m in (members[left], members[~left])]
    out = np.empty(len(y))
    for members, _ in leaves:
        out[members] = y[members].mean()
    return out


def test_best_leaf_is_split_first(spark, rows):
    """One tree on all rows, its leaves' means compared with growth leaf by leaf."""
    held = rows.orderBy("id").toPandas()
    x, y = held[["a", "b"]].to_numpy(), held["y"].to_numpy(float)
    assert len(np.unique(x)) < BINS
    for budget in (2, 9, 40):
        # The first tree's leaves hold mean residuals, divided by the curvature that all rows share.
        model = fit_trees(rows, ["a", "b"], "y", "id", Growth(trees=1, leaves=budget, rate=1, least_rows=10))
        p = y.mean()
        want = (plain_leaves(x, y - p, budget, 10)) / (p * (1 - p)) + np.log(p / (1 - p))
        assert np.allclose(model.total(x), want, atol=1e-5)


def test_leaf_budget_allows_uneven_trees(rows):
    model = fit_trees(rows, ["a", "b", "c"], "y", "id", Growth(trees=5, leaves=63, least_rows=5))
    assert leaves_of(model).max() == 63
    left, feature = model.left, model.nodes["feature"]

    def depths(node, depth=0):
        return [depth] if feature[node] < 0 else depths(left[node], depth + 1) + depths(left[node] + 1, depth + 1)
    found = depths(model.roots[1])
    assert len(found) > 32 and max(found) > 6 > min(found)


def test_blocks_grow_the_same_trees(rows):
    how = Growth(trees=2, depth=2, rows=0.7, columns=0.7)
    whole = fit_trees(rows, ["a", "b", "c"], "y", "id", how)
    parts = fit_trees(rows.repartition(5), ["a", "b", "c"], "y", "id", how, block_rows=600)
    assert all(np.array_equal(whole.nodes[name], parts.nodes[name]) for name in whole.nodes)


def test_a_few_hundred_thousand_rows_need_no_exchange(rows, monkeypatch):
    """Passing histograms between tasks takes a second for each level of each tree."""
    barriers, run = [], type(rows).mapInArrow
    monkeypatch.setattr(type(rows), "mapInArrow",
                        lambda self, *a, barrier, **k: barriers.append(barrier) or run(self, *a, **k))
    table = rows.withColumnsRenamed({"id": "customer_id", "y": "repurchase"})
    M.fit(table, ["a", "b"], "boosted", {"n_estimators": "2"}, n_rows=500_000)
    assert barriers == [False]


def test_counting_pairs_of_features_changes_no_sum():
    """Large groups of rows are counted by pairs of features, small ones feature by feature."""
    rng = np.random.default_rng(2)
    bins = rng.integers(0, BINS, (3, 40_000)).astype(np.uint8)
    stats = [rng.integers(-9, 9, 40_000).astype(float), *np.ones((2, 40_000))]
    tree = Tree(Growth(), bins, stats, np.arange(3), rng, lambda sums: sums)
    for groups in (1, 2, 50):
        group = rng.integers(-1, groups, 40_000)
        want = np.zeros((groups, 3, BINS, 3))
        for j in range(3):
            for i, values in enumerate(stats):
                np.add.at(want[:, j, :, i], (group[group >= 0], bins[j, group >= 0]), values[group >= 0])
        assert np.array_equal(tree.histogram(group, groups), want)


def test_parts_that_are_not_split_again_are_not_counted():
    """Their sums are known from the node above them."""
    rng, calls = np.random.default_rng(4), []
    bins = rng.integers(0, BINS, (2, 5000)).astype(np.uint8)
    stats = [np.where(bins[0] > 30, 1.0, -1.0), *np.ones((2, 5000))]
    tree = Tree(Growth(depth=1), bins, stats, np.arange(2), rng, lambda sums: calls.append(1) or sums)
    nodes, ends = tree.grow()
    assert len(calls) == 1 and nodes["value"][1:].tolist() == [1, -1] and np.array_equal(ends, 1 + (bins[0] > 30))


def test_tasks_share_the_trees_of_a_forest(rows, monkeypatch):
    how, shared, run = Growth(trees=12, depth=4, forest=True, columns=0.6), [], GroupedData.applyInArrow
    whole = fit_trees(rows, ["a", "b", "c"], "y", "id", how, block_rows=1500)
    monkeypatch.setattr(GroupedData, "applyInArrow", lambda self, *a: shared.append(1) or run(self, *a))
    parts = fit_trees(rows, ["a", "b", "c"], "y", "id", how)
    assert shared and all(np.array_equal(whole.nodes[name], parts.nodes[name]) for name in whole.nodes)


def test_directions_hold_for_any_values(rows):
    # The label rises with a; the constraint forbids what the data say.
    free = fit_trees(rows, ["a", "b", "c"], "y", "id", Growth(trees=40, depth=4))
    bound = fit_trees(rows, ["a", "b", "c"], "y", "id", Growth(trees=40, depth=4, directions={0: 1, 1: -1}))
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.uniform(-5, 45, 3000), rng.uniform(-5, 45, 3000), rng.random(3000)])
    for feature, direction in ((0, 1), (1, -1)):
        more = x.copy()
        more[:, feature] += rng.uniform(0, 20, 3000)
        change = [direction * (m.total(more) - m.total(x)) for m in (free, bound)]
        assert change[0].min() < 0 and change[1].min() >= -1e-12 and change[1].max() > 0


def test_contributions_are_shapley_values(rows):
    """Against the average over all orders in which the features can become known."""
    model = fit_trees(rows, ["a", "b", "c"], "y", "id", Growth(trees=6, depth=4))
    feature, limit, cover = (model.nodes[n] for n in ("feature", "limit", "cover"))

    def expected(x, known, node):
        if feature[node] < 0:
            return model.nodes["value"][node]
        left = model.left[node]
        sides = [expected(x, known, left), expected(x, known, left + 1)]
        if feature[node] in known:
            return sides[not x[feature[node]] <= limit[node]]
        return np.average(sides, weights=cover[left:left + 2])

    base, parts = model.explained()
    x = np.array([[3, 30, 0.2], [30, 3, 0.9], [20, 20, np.nan]])
    orders = list(permutations(range(3)))
    for row, found in zip(x, parts(x)):
        total = lambda known: sum(expected(row, known, root) for root in model.roots)
        for j in range(3):
            steps = [total(o[:o.index(j) + 1]) - total(o[:o.index(j)]) for o in orders]
            assert found[j] == pytest.approx(np.mean(steps))
        assert base + found.sum() == pytest.approx(model.total(row[None])[0])


def test_odd_tables(spark, rows):
    one = rows.where("y = 1")
    assert fit_trees(one, ["a"], "y", "id", Growth(trees=3)).total(np.array([[1.0]]))[0] > 3
    assert len(fit_trees(rows.limit(0), ["a"], "y", "id", Growth(trees=3)).total(np.array([[1.0], [np.nan]]))) == 2
    holes = rows.withColumn("a", F.when(F.col("id") % 3 == 0, None).otherwise(F.col("a")))
    forest = fit_trees(holes.unionByName(holes), ["a", "b"], "y", "id", Growth(trees=20, depth=5, forest=True, columns=0.5))
    p = holes.select(forest.probability([F.col("a"), F.col("b")]).alias("p")).agg(F.min("p"), F.max("p")).first()
    assert 0 <= p[0] < 0.3 and 0.6 < p[1] <= 1
