"""Small dense learners applied to one (market, target) design inside a Spark task.

A design has at most one row per month of the span and a fixed set of columns, so
these fits are small and many; Spark distributes them with ``applyInPandas`` and owns
all data movement. Each learner returns plain arrays that become table rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TOGETHER = 150_000  # cells of the designs of trees that grow together


def scale_params(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Column means and population stds (std 0 stays 0 and yields z = 0)."""
    return x.mean(axis=0), x.std(axis=0)


def zscore(x: np.ndarray, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    safe = np.where(std > 0, std, 1.0)
    return np.where(std > 0, (x - mean) / safe, 0.0)


def ols_min_norm(x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Least squares with unpenalized intercept; the minimum-norm slopes when not unique."""
    mx, my = x.mean(axis=0), y.mean()
    coef, *_ = np.linalg.lstsq(x - mx, y - my, rcond=None)
    return float(my - mx @ coef), coef


def elastic_net(
    x: np.ndarray, y: np.ndarray, alpha: float = 1.0, l1_ratio: float = 0.5, tol: float = 1e-9, start: np.ndarray | None = None
) -> tuple[float, np.ndarray]:
    """Minimize RSS/(2n) + α·ρ·‖w‖₁ + α·(1−ρ)·‖w‖²/2 with an unpenalized intercept.

    An active-set search: the column that violates the optimality conditions most joins,
    then the joined columns are solved exactly, and a column leaves when its coefficient
    would change sign. Each step lowers the objective, so the search ends, however alike
    the columns are. Columns are first rescaled to a unit diagonal of the quadratic part,
    which leaves the objective as it is. ``tol`` is relative to the largest correlation of a
    scaled column with the label; a fit that does not reach it is an error. Coefficients of a
    similar fit may be given as ``start``: the search is shorter then and ends at the same minimum.
    """
    n, p = x.shape
    mx, my = x.mean(axis=0), y.mean()
    xc, yc = x - mx, y - my
    l1, l2 = alpha * l1_ratio, alpha * (1.0 - l1_ratio)
    d = np.sqrt(np.einsum("ij,ij->j", xc, xc) / n + l2)
    d = np.where(d > 0, d, 1.0)
    xs = xc / d
    # The floor keeps equal columns solvable when there is no (or hardly any) ridge part.
    h = xs.T @ xs / n + np.diag(np.maximum(l2 / d**2, 1e-12))
    q = xs.T @ yc / n
    thr = l1 / d
    slack = tol * float(np.abs(q).max(initial=0.0))
    v = np.zeros(p) if start is None else start * d
    sign, stuck = np.sign(v), np.zeros(p, dtype=bool)
    given = sign.any()  # the columns of ``start`` are solved before any other joins
    for _ in range(50 * p + 50):
        joining = []
        if not given:
            grad = h @ v - q
            excess = np.where((sign == 0) & ~stuck, np.abs(grad) - thr, -np.inf)
            if excess.max(initial=-np.inf) <= slack:
                w = v / d
                return float(my - mx @ w), w
            joining = int(np.argmax(excess))
            sign[joining] = -np.sign(grad[joining])
        given = moved = False
        while sign.any():
            on = np.flatnonzero(sign)
            goal = np.linalg.solve(h[np.ix_(on, on)], q[on] - thr[on] * sign[on])
            crossing = np.flatnonzero(goal * sign[on] <= 0)
            if crossing.size == 0:
                v[on], moved = goal, True
                break
            now = v[on]
            gap = now[crossing] - goal[crossing]
            share = np.divide(now[crossing], gap, out=np.zeros(crossing.size), where=gap != 0)
            first = int(np.argmin(share))
            moved |= share[first] > 0
            v[on] = now + share[first] * (goal - now)
            leaving = on[crossing[first]]
            v[leaving] = sign[leaving] = 0.0
            if not moved:
                break
        # A column that rounding keeps at zero waits until another one has moved.
        stuck[:] = stuck & (not moved)
        stuck[joining] |= not moved
    raise ArithmeticError(f"elastic net did not converge (alpha={alpha}, l1_ratio={l1_ratio}, {n} rows, {p} columns)")


@dataclass
class Tree:
    """Flat regression tree; a leaf has feature −1. ``gain`` is the weighted SSE drop.

    ``size`` is the number of distinct training rows in a node.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    size: np.ndarray

    def predict(self, x: np.ndarray, max_depth: int | None = None, min_split: int = 0) -> np.ndarray:
        """The leaf values reached.

        With limits, what a tree grown under them would give. That holds if every column was
        tried at each split, as no split then depends on the limits.
        """
        return predict_trees([self], x, max_depth, min_split)[0]


def predict_trees(trees: list[Tree], x: np.ndarray, max_depth: int | None = None, min_split: int = 0) -> np.ndarray:
    """The leaf values reached in each tree, one row per tree, under the limits of ``Tree.predict``."""
    first = np.cumsum([0] + [len(t.value) for t in trees[:-1]])
    feat, thr, left, right, val, size = (
        np.concatenate([getattr(t, c) for t in trees]) for c in ("feature", "threshold", "left", "right", "value", "size")
    )
    feat = np.where(size >= min_split, feat, -1)
    n = x.shape[0]
    node, start, row = np.repeat(first, n), np.repeat(first, n), np.tile(np.arange(n), len(trees))
    moving = np.flatnonzero(feat[node] >= 0)
    depth = 0
    while moving.size and depth != max_depth:
        depth += 1
        at = node[moving]
        go_left = x[row[moving], feat[at]] <= thr[at]
        at = start[moving] + np.where(go_left, left[at], right[at])
        node[moving] = at
        moving = moving[feat[at] >= 0]
    return val[node].reshape(len(trees), n)


@dataclass
class Sorted:
    """The columns of a design, sorted once for all trees grown on it.

    Line j of ``rows`` has the row numbers in the order of column j; the last line has them in
    their own order. ``rank`` numbers the distinct values along each line. Both come once for
    each of ``copies`` trees that grow together: row r of tree t has the number t * n + r.
    ``space`` is working memory for four numbers per cell, used again by every level.
    """

    x: np.ndarray
    rows: np.ndarray
    rank: np.ndarray
    space: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray, copies: int = 1) -> Sorted:
        n, p = x.shape
        rows = np.vstack([np.argsort(x.T, axis=1, kind="stable"), np.arange(n)])
        values = np.take_along_axis(x.T, rows[:p], axis=1)
        rank = np.zeros((p + 1, n), dtype=np.int16 if n < 2**15 else np.int64)
        rank[:p, 1:] = np.cumsum(values[:, 1:] > values[:, :-1], axis=1)
        return cls(x, np.hstack([rows + t * n for t in range(copies)]), np.tile(rank, copies), np.empty((4, p * n * copies)))


def grow_trees(
    data: Sorted,
    y: np.ndarray,
    weights: np.ndarray,
    max_depth: int = 30,
    min_leaf: int = 1,
    min_split: int = 2,
    feature_fraction: float = 1.0,
    rng: np.random.Generator | None = None,
) -> list[Tree]:
    """CART on squared error, one tree per line of ``y`` and ``weights``; splits at midpoints of distinct values.

    All trees grow together, level by level. The rows of a level's nodes lie side by side,
    sorted by each column, so that one pass over them scores every split of every node.
    """
    n, p = data.x.shape
    n_trees = len(weights)
    w, y = weights.ravel(), y.ravel()
    wy = w * y
    alike = w[w > 0].min() == w.max() == 1.0
    chosen = max(1, int(round(feature_fraction * p)))
    smallest = max(min_split, 2 * min_leaf)
    idx, rank = data.rows[:, : w.size], data.rank[:, : w.size]
    own = np.flatnonzero(w > 0)  # the rows of this level's nodes, node by node
    side = np.ones(own.size, dtype=np.int8)  # whether they are in left nodes, which come first, or in right ones
    tree = np.arange(n_trees)
    sizes = np.bincount(own // n, minlength=n_trees)
    depth, made = 0, 0
    levels: list[dict[str, np.ndarray]] = []
    while True:
        ends = np.cumsum(sizes)
        starts = ends - sizes
        label, weighted = y[own], wy[own]
        total_w = np.add.reduceat(w[own], starts)
        total = np.array([np.add.reduce(weighted[a:b]) for a, b in zip(starts.tolist(), ends.tolist())])
        level = {
            "tree": tree, "value": total / total_w, "size": sizes, "feature": np.full(tree.size, -1), "threshold": np.zeros(tree.size),
            "gain": np.zeros(tree.size), "left": np.full(tree.size, -1), "right": np.full(tree.size, -1),
        }
        levels.append(level)
        made += tree.size
        high, low = np.maximum.reduceat(label, starts), np.minimum.reduceat(label, starts)
        going = (sizes >= smallest) & (high - low > 1e-12 * np.maximum(np.abs(high), 1.0))
        at = np.flatnonzero(going)
        if depth >= max_depth or not at.size:
            break
        if at.size < going.size:
            keep = np.repeat(going, sizes)
            own, side = own[keep], side[keep]
            sizes, total, total_w, tree = sizes[at], total[at], total_w[at], tree[at]
            ends = np.cumsum(sizes)
            starts = ends - sizes
        if own.size < idx.shape[1] or depth:
            # Nodes that may split take their rows along, each line in its order.
            sides = np.zeros(w.size, dtype=np.int8)
            sides[own] = side
            sides = sides.take(idx)
            seats = np.hstack([np.flatnonzero(sides == s).reshape(p + 1, -1) for s in ((1, 2) if depth else (1,))])
            idx, rank = idx.take(seats), rank.take(seats)
        node = np.repeat(np.arange(at.size), sizes)
        place = np.arange(own.size) - starts[node]
        # Splitting after a position puts the rows up to it left.
        left_s, left_w, right_w, score = data.space[:, : p * own.size].reshape(4, p, own.size)
        wy.take(idx[:p], out=left_s, mode="clip")
        for a, b in zip(starts.tolist(), ends.tolist()):
            np.add.accumulate(left_s[:, a:b], axis=1, out=left_s[:, a:b])
        if alike:
            left_w = (place + 1.0)[None]
            right_w = total_w[node] - left_w
        else:
            w.take(idx[:p], out=left_w, mode="clip")
            np.add.accumulate(left_w, axis=1, out=left_w)
            left_w -= (np.cumsum(total_w) - total_w)[node]
            np.subtract(total_w[node], left_w, out=right_w)
        np.subtract(total[node], left_s, out=score)
        with np.errstate(divide="ignore", invalid="ignore"):
            score *= score
            score /= right_w
            left_s *= left_s
            left_s /= left_w
            score += left_s
        barred = np.ones(score.shape, dtype=bool)
        np.equal(rank[:p, :-1], rank[:p, 1:], out=barred[:, :-1])
        barred |= (place < min_leaf - 1) | (place >= sizes[node] - min_leaf)
        if chosen < p:
            out = np.argsort(rng.random((at.size, p)), axis=1)[:, chosen:]
            left_out = np.zeros((p, at.size), dtype=bool)
            left_out[out, np.arange(at.size)[:, None]] = True
            barred |= left_out[:, node]
        np.copyto(score, -np.inf, where=barred)
        # The best split of each node; ties go to the first position, then to the first column.
        by_place = score.max(axis=0)
        top = np.maximum.reduceat(by_place, starts)
        hits = np.flatnonzero(by_place == top[node])
        i = hits[np.searchsorted(hits, starts)]
        f = score[:, i].argmax(axis=0)
        before = total * total / total_w
        gain = top - before
        split = np.isfinite(top) & (gain > 1e-12 * np.abs(before))
        k = int(split.sum())
        if not k:
            break
        lower, upper = data.x[idx[f, i] % n, f], data.x[idx[f, np.minimum(i + 1, own.size - 1)] % n, f]
        thr = (lower + upper) / 2.0
        thr = np.where(thr < upper, thr, lower)
        parents = at[split]
        level["feature"][parents], level["threshold"][parents], level["gain"][parents] = f[split], thr[split], gain[split]
        level["left"][parents], level["right"][parents] = made + np.arange(k), made + k + np.arange(k)
        go = data.x[own % n, f[node]] <= thr[node]
        n_left = np.bincount(node[go], minlength=at.size)
        lefts, rights = own[go & split[node]], own[~go & split[node]]
        own, side = np.concatenate([lefts, rights]), np.repeat(np.array([1, 2], dtype=np.int8), [lefts.size, rights.size])
        sizes = np.concatenate([n_left[split], (sizes - n_left)[split]])
        tree = np.concatenate([tree[split], tree[split]])
        depth += 1
    return _numbered(levels, n_trees)


def _numbered(levels: list[dict[str, np.ndarray]], n_trees: int) -> list[Tree]:
    """Trees from the nodes of all levels; a tree's nodes are numbered depth first, right branches first."""
    node = {c: np.concatenate([level[c] for level in levels]) for c in levels[0]}
    left, right = node["left"], node["right"]
    ends = np.cumsum([len(level["tree"]) for level in levels])
    parents = [np.flatnonzero(left[a:b] >= 0) + a for a, b in zip([0, *ends[:-1]], ends)]
    splits = (left >= 0).astype(int)  # in the node and below it
    for v in reversed(parents):
        splits[v] += splits[left[v]] + splits[right[v]]
    earlier, number = np.zeros(left.size, dtype=int), np.zeros(left.size, dtype=int)
    for v in parents:
        l, r = left[v], right[v]
        number[l], number[r] = 2 * earlier[v] + 1, 2 * earlier[v] + 2
        earlier[r] = earlier[v] + 1
        earlier[l] = earlier[r] + splits[r]
    inner = left >= 0
    node["left"], node["right"] = (np.where(inner, number[c], -1) for c in (left, right))
    order = np.lexsort((number, node["tree"]))
    cuts = np.cumsum(np.bincount(node.pop("tree"), minlength=n_trees))[:-1]
    parts = {c: np.split(v[order], cuts) for c, v in node.items()}
    return [Tree(**{c: v[t] for c, v in parts.items()}) for t in range(n_trees)]


def grow_tree(x: np.ndarray, y: np.ndarray, w: np.ndarray, **limits) -> Tree:
    """One tree under the limits of ``grow_trees``."""
    return grow_trees(Sorted.of(x), y[None], w[None], **limits)[0]


@dataclass
class Ensemble:
    """Trees with a base value and a shrinkage; prediction = base + rate·Σ or mean."""

    trees: list
    base: float = 0.0
    rate: float = 1.0
    average: bool = False

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.combine(predict_trees(self.trees, x))

    def combine(self, outputs: np.ndarray) -> np.ndarray:
        """The prediction from the outputs of the first trees, or of all."""
        s = np.sum(outputs, axis=0)
        return s / len(outputs) if self.average else self.base + self.rate * s


def random_forests(
    x: np.ndarray, y: np.ndarray, train: np.ndarray, n_trees: int = 100, max_depth: int | None = None, min_split: int = 2,
    min_leaf: int = 1, feature_fraction: float = 1.0, seed: int = 42,
) -> list[Ensemble]:
    """Bootstrapped trees, averaged, for each line of ``train`` (which rows to use); unlimited depth by default."""
    forests = []
    for rows in map(np.flatnonzero, train):
        rng = np.random.default_rng(seed)
        own_x, own_y, n = x[rows], y[rows], rows.size
        # Trees grown together fit the processor's cache; with column sampling, each draws after the one before.
        together = min(n_trees, max(1, TOGETHER // own_x.size)) if feature_fraction == 1.0 else 1
        data, trees = Sorted.of(own_x, together), []
        while len(trees) < n_trees:
            k = min(together, n_trees - len(trees))
            counts = np.array([np.bincount(rng.integers(0, n, n), minlength=n) for _ in range(k)], dtype=float)
            trees += grow_trees(data, np.tile(own_y, (k, 1)), counts, max_depth or 10_000, min_leaf, min_split, feature_fraction, rng)
        forests.append(Ensemble(trees, average=True))
    return forests


def boosted_trees(
    x: np.ndarray, y: np.ndarray, train: np.ndarray, n_trees: int = 100, rate: float | np.ndarray = 0.1, max_depth: int = 3,
    subsample: float | np.ndarray = 1.0, feature_fraction: float = 1.0, min_split: int = 2, min_leaf: int = 1, seed: int = 42,
) -> list[Ensemble]:
    """Squared-loss boosting from the label mean, for each line of ``train`` (which rows to use).

    Optional row and per-split column sampling. A tree needs the one before it, so the models
    of all lines grow side by side. Each line may have its own ``rate`` and ``subsample``.
    """
    rngs = [np.random.default_rng(seed) for _ in train]
    used = [np.flatnonzero(rows) for rows in train]
    rate, subsample = np.broadcast_to(rate, len(train)), np.broadcast_to(subsample, len(train))
    base = np.array([y[rows].mean() for rows in used])
    fx = np.repeat(base[:, None], y.size, axis=1)
    data = Sorted.of(x, len(train))
    trees: list[list[Tree]] = []
    for _ in range(n_trees):
        w = np.zeros(fx.shape)
        for own, rows, rng, share in zip(w, used, rngs, subsample):
            some = rng.choice(rows.size, size=max(1, int(round(share * rows.size))), replace=False) if share < 1.0 else slice(None)
            own[rows[some]] = 1.0
        trees.append(grow_trees(data, y - fx, w, max_depth, min_leaf, min_split, feature_fraction, rngs[0]))
        fx = fx + rate[:, None] * predict_trees(trees[-1], x)
    return [Ensemble(list(own), base=float(b), rate=float(r)) for own, b, r in zip(zip(*trees), base, rate)]


def random_forest(x: np.ndarray, y: np.ndarray, *args, **params) -> Ensemble:
    """One forest on all rows, with the parameters of ``random_forests``."""
    return random_forests(x, y, np.ones((1, y.size), dtype=bool), *args, **params)[0]


def gradient_boosting(x: np.ndarray, y: np.ndarray, *args, **params) -> Ensemble:
    """One boosted model on all rows, with the parameters of ``boosted_trees``."""
    return boosted_trees(x, y, np.ones((1, y.size), dtype=bool), *args, **params)[0]
