"""The accumulation model of many files at once: NumPy kernels over arrays with one column per file.

A model's states are few, so that one file at a time spends most of its time between NumPy calls.
Columns hold files with like numbers of states; a shorter model ends in zeros. What a column holds doesn't
depend on the others, to the last bit, so that a result stays the same whichever files it is found with.
"""

from __future__ import annotations

import math

from collections.abc import Iterator

import numpy as np

from caligus.operators import numerics

#: Models side by side in one array; they should fit the processor's cache.
COLUMNS = 256
#: Searches side by side. Those that end make room for others once a quarter has ended.
SEARCHES = 256
#: Files whose observed shares are held at once.
FILES = 1024
#: Arrays have a multiple of so many rows.
ROWS = 32
#: Models with more expected jumps than this, or more states, are run on their own.
MOST_JUMPS, MOST_STATES = 600.0, 512
#: Steps are measured in a rate's own size and this; gradients are taken over the share NUDGE of that.
LEAST_UNIT, NUDGE = 0.1, 1e-6
#: So many steps in a row may be no better than the best.
ASTRAY = 1
#: No step changes a rate by more than this factor's logarithm; each is found in so many rounds.
REACH, ROUNDS = 2.0, 24
#: The search ends when a step promises no more than this, or when of so many steps none has brought more than GAIN.
WORTHWHILE, PATIENCE, GAIN = 1e-8, 6, 1e-6


def fits_in(rates: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Which models, given as rates times exposure in three rows, can run side by side."""
    jumps = np.maximum(rates[0], rates[1] + np.maximum(states - 2, 0) * rates[2])
    return (rates >= 0).all(axis=0) & (jumps <= MOST_JUMPS) & (states <= MOST_STATES) & (states >= 2)


def size_of(states: np.ndarray) -> np.ndarray:
    """Rows of the array that holds a model."""
    return np.ceil(states / ROWS) * ROWS


def total_of(rows: np.ndarray) -> np.ndarray:
    """The sum of each column, always taken from the top."""
    return np.cumsum(rows, axis=0)[-1]


def distributions(rates: np.ndarray, states: np.ndarray, size: int) -> np.ndarray:
    """Column by column the first ``size`` bins of ``numerics.model_distribution`` at an exposure of 1.

    Models with like numbers of jumps run together, as each array takes as long as its longest model."""
    found = np.empty((size, len(states)))
    order = np.argsort(np.maximum(rates[0], rates[1] + states * rates[2]), kind="stable")
    for at in range(0, len(order), COLUMNS):
        some = order[at: at + COLUMNS]
        found[:, some] = uniformized(rates[:, some], states[some], size)
    return found


def uniformized(rates: np.ndarray, states: np.ndarray, size: int) -> np.ndarray:
    """``distributions`` of the models in one array, by uniformization."""
    top = size - 1
    n = np.arange(top, dtype=float)[:, None]
    leave = rates[1] + n * rates[2]
    leave[0] = rates[0]
    inside = n < states - 1  # nothing gets to the last state
    jumps = np.maximum(np.where(inside, leave, 0.0).max(axis=0), 1e-300)
    stay = np.where(inside, 1.0 - leave / jumps, 0.0)
    up = np.where(inside[1:], rates[1] / jumps, 0.0)
    up[:1] = np.where(inside[1:2], rates[0] / jumps, 0.0)
    down = np.where(inside[1:], n[1:] * rates[2] / jumps, 0.0)
    term, new, part = np.zeros_like(stay), np.empty_like(stay), np.empty_like(up)
    term[0] = 1.0
    weight = np.exp(-jumps)
    total, found, k = weight.copy(), term * weight, 0
    limit = jumps + 10.0 * np.sqrt(jumps) + 30.0
    while (going := (k < limit) & (total < 1.0 - 1e-15)).any():
        k += 1
        np.multiply(stay, term, out=new)
        np.multiply(up, term[:-1], out=part)
        new[1:] += part
        np.multiply(down, term[1:], out=part)
        new[:-1] += part
        term, new = new, term
        weight = np.where(going, weight * (jumps / k), 0.0)
        total += weight
        np.multiply(term, weight, out=new)
        found += new
    return np.concatenate([found, np.zeros((1, found.shape[1]))])


def gaps(rates: np.ndarray, states: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Observed less modelled share of fish up to each bin, and the sum of each model before it is normalised."""
    model = distributions(rates, states, len(seen))
    total = total_of(model)
    return seen - np.cumsum(model / total, axis=0), total


def seen_shares(bins: list[np.ndarray], shares: list[np.ndarray], states: np.ndarray) -> np.ndarray:
    """Observed share of fish up to each bin, one column per file."""
    seen = np.zeros((int(size_of(states).max()), len(bins)))
    for i, (b, s) in enumerate(zip(bins, shares)):
        seen[b, i] = s
    return np.cumsum(seen, axis=0)


def best_step(gap: np.ndarray, slope: np.ndarray, damping: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The steps between ``low`` and ``high`` (3 rows) that make the absolute gaps smallest if they follow their slopes, and these gaps.

    Found by reweighted least squares. A rate whose step ends at a border is held there while the others adapt."""
    size = total_of(np.abs(gap))
    left, floor = gap, np.abs(gap).max(axis=0) * 0.1 + 1e-14
    across, own = np.ascontiguousarray(slope.transpose(2, 0, 1)), np.eye(3, dtype=bool)
    column = np.ascontiguousarray(gap.T)[:, :, None]
    for _ in range(ROUNDS):
        weighted = across / np.maximum(np.abs(left), floor).T[:, None]
        normal = weighted @ across.transpose(0, 2, 1)
        right = -(weighted @ column)[:, :, 0]
        normal[:, own] += (damping * size + 1e-13 * np.trace(normal, axis1=1, axis2=2) + 1e-300)[:, None]
        free = np.linalg.solve(normal, right[:, :, None])[:, :, 0]
        step = np.clip(free, low.T, high.T)
        beyond, fixed = np.abs(free - step), np.zeros_like(right, bool)
        some = np.arange(len(right))
        for _ in range(3):
            outside = beyond.any(axis=1)
            if not outside.any():
                break
            some, beyond = some[outside], beyond[outside]
            fixed[some] |= (beyond > 0) & (beyond == beyond.max(axis=1, keepdims=True))
            held, part, matrix = fixed[some], step[some], normal[some]
            rest = right[some] - (matrix @ np.where(held, part, 0.0)[:, :, None])[:, :, 0]
            matrix = np.where(held[:, :, None] | held[:, None], own, matrix)
            free = np.linalg.solve(matrix, np.where(held, part, rest)[:, :, None])[:, :, 0]
            step[some] = np.clip(free, low.T[some], high.T[some])
            beyond = np.abs(free - step[some])
        left = gap + (step[:, None] @ across)[:, 0].T
        floor = np.maximum(floor * 0.4, 1e-12)
    return np.ascontiguousarray(step.T), left


def search(rates: np.ndarray, files: np.ndarray, states: np.ndarray, seen: np.ndarray, max_iter: int) -> tuple[np.ndarray, np.ndarray]:
    """Rates times exposure (3 rows) with the smallest distance near ``rates``, and which searches converged.

    ``files`` has the place in ``states`` and ``seen`` of each search's file. The best rates lie in a narrow curved
    valley. So a step that ends beside it is followed by another one, and only if that is no better than where both
    began, the search returns there and takes shorter steps. Searches take unlike numbers of steps: the next ones
    begin where others have ended, so that the arrays stay full."""
    most, n = math.exp(numerics.LOG_THETA_BOUNDS[1]), rates.shape[1]
    found, converged = rates.copy(), np.zeros(n, bool)

    def look(x, own):
        unit = x + LEAST_UNIT
        points = np.concatenate([x, *(x + NUDGE * unit * np.eye(3)[:, [i]] for i in range(3))], axis=1)
        gap, _ = gaps(points, np.tile(states[own], 4), np.tile(seen[:, own], 4))
        here, *near = np.split(gap, 4, axis=1)
        return x, here, (np.stack(near) - here) / NUDGE, total_of(np.abs(here))

    def begin(which):
        point, none = look(rates[:, which], files[which]), np.zeros(len(which), int)
        return which, point, point, np.full(len(which), 1e-3), none, none, none

    def joined(a, b):
        return tuple(joined(x, y) if isinstance(x, tuple) else np.concatenate([x, y], axis=-1) for x, y in zip(a, b))

    def those(which, a):
        return tuple(those(which, x) if isinstance(x, tuple) else x[..., which] for x in a)

    begun = min(n, SEARCHES) if max_iter > 0 else 0
    going = begin(np.arange(begun))
    while len(going[0]):
        open_, best, now, damping, astray, idle, steps = going
        own = files[open_]
        x, gap, slope, dist = now
        unit = x + LEAST_UNIT
        step, left = best_step(gap, slope, damping, np.maximum(-REACH, -x / unit), np.minimum(REACH, (most - x) / unit))
        promised = dist - total_of(np.abs(left))
        new = np.maximum(x + step * unit, 0.0)
        new = np.where(fits_in(new * (1 + NUDGE) + NUDGE, states[own]), new, x)
        trial = look(new, own)
        better = trial[3] < best[3]
        idle = np.where(best[3] - trial[3] > GAIN, 0, idle + 1)
        done = (astray == 0) & (np.abs(promised) <= WORTHWHILE) | (idle > PATIENCE)
        astray = np.where(better, 0, astray + 1)
        back = astray > ASTRAY
        damping = np.where(better, damping * 0.2, np.where(back, damping * 8.0, damping))
        best = tuple(np.where(better, a, b) for a, b in zip(trial, best))
        now = tuple(np.where(back, b, a) for a, b in zip(trial, best))
        astray[back] = 0
        converged[open_[done]] = True
        found[:, open_] = best[0]
        going = those(~done & (steps + 1 < max_iter), (open_, best, now, damping, astray, idle, steps + 1))
        if begun < n and len(going[0]) <= SEARCHES * 3 // 4:
            more = np.arange(begun, min(n, begun + SEARCHES - len(going[0])))
            going, begun = joined(going, begin(more)), begun + len(more)
    return found, converged


def groups(which: np.ndarray, states: np.ndarray) -> Iterator[np.ndarray]:
    """The places where ``which`` holds, in groups whose arrays have the same size."""
    sizes = np.where(which, size_of(states), 0)
    for size in np.unique(sizes[which]):
        places = np.flatnonzero(sizes == size)
        for at in range(0, len(places), FILES):
            yield places[at: at + FILES]


def scores(bins: list[np.ndarray], shares: list[np.ndarray], rates: np.ndarray, exposure: np.ndarray, states: np.ndarray) -> np.ndarray:
    """``numerics.score`` for many files; ``rates`` has three rows."""
    found = np.zeros(len(states))
    with np.errstate(all="ignore"):
        reach = rates * exposure
        together = (exposure > 0) & (rates >= 0).all(axis=0) & fits_in(reach, states) & np.array([len(b) > 0 for b in bins], bool)
    for group in groups(together, states):
        seen = seen_shares([bins[i] for i in group], [shares[i] for i in group], states[group])
        found[group] = total_of(np.abs(gaps(reach[:, group], states[group], seen)[0]))
    for i in np.flatnonzero(~together):
        found[i] = numerics.score(bins[i], shares[i], rates[:, i], exposure[i], int(states[i]))
    return found


def model_distributions(rates: np.ndarray, exposure: np.ndarray, states: np.ndarray) -> list[np.ndarray]:
    """``numerics.model_distribution`` for many models; ``rates`` has three rows."""
    found: list = [None] * len(states)
    with np.errstate(all="ignore"):
        reach = rates * exposure
        together = (exposure > 0) & (rates >= 0).all(axis=0) & fits_in(reach, states)
    for group in groups(together, states):
        model = distributions(reach[:, group], states[group], int(size_of(states[group]).max()))
        for i, place in enumerate(group):
            found[place] = model[: int(states[place]), i]
    for i in np.flatnonzero(~together):
        found[i] = numerics.model_distribution(*rates[:, i], exposure[i], int(states[i]))
    return found


def starts(start: np.ndarray, seen: np.ndarray) -> Iterator[np.ndarray]:
    """Where to search from: ``start``, and rates that suit the files if few, some or many lice fall off.

    There may be several valleys, and these lead to different ones."""
    yield start
    bare = np.clip(seen[0], 1e-3, 1 - 1e-3)
    first, mean = -np.log(bare), total_of(1.0 - seen)
    yield np.stack([first, 1.5 * mean / (1.0 - bare), np.full_like(mean, 1e-3)])
    yield np.stack([1.3 * first, 2.0 * mean, np.full_like(mean, 0.5)])
    yield np.stack([2.0 * first, 3.0 * mean + 1.0, np.full_like(mean, 2.0)])


def fit_rates(bins: list[np.ndarray], shares: list[np.ndarray], states: np.ndarray, exposures: np.ndarray, start, max_iter: int) -> list[list[dict] | None]:
    """``numerics.fit_rates`` for many files; ``exposures`` has a row for each series. None: the file needs a search of its own.

    Only rates times exposure matter, so one search serves all series of a file. It begins with a series whose start can
    run side by side; a start that can't is scored on its own, and its file only searched on its own if that start is the best."""
    found: list = [None] * len(states)
    start = np.asarray(start, float)[:, None]
    with np.errstate(all="ignore"):
        together = (exposures > 0).all(axis=0) & np.array([len(b) > 0 for b in bins], bool)
        near = np.stack([fits_in(start * e, states) for e in exposures])
        together &= near.any(axis=0)
    for group in groups(together, states):
        own, series = states[group], exposures[:, group]
        seen = seen_shares([bins[i] for i in group], [shares[i] for i in group], own)
        begun = np.zeros(series.shape)
        for e, fits, dist in zip(series, near[:, group], begun):
            dist[fits] = total_of(np.abs(gaps(start * e[fits], own[fits], seen[:, fits])[0]))
            for i in np.flatnonzero(~fits):
                dist[i] = numerics.score(bins[group[i]], shares[group[i]], start[:, 0], e[i], int(own[i]))
        known = np.where(near[:, group], begun, np.inf)
        first = start * np.take_along_axis(series, np.argmin(known, axis=0)[None], axis=0)
        best, least, converged = first, known.min(axis=0), np.zeros(len(group), bool)
        begin = [np.where(fits_in(x, own), x, first) for x in starts(first, seen)]
        ends = search(np.concatenate(begin, axis=1), np.tile(np.arange(len(group)), len(begin)), own, seen, max_iter)
        for x, ended in zip(*(np.split(a, len(begin), axis=-1) for a in ends)):
            dist = total_of(np.abs(gaps(x, own, seen)[0]))
            better = dist <= least
            best, least, converged = np.where(better, x, best), np.where(better, dist, least), np.where(better, ended, converged)
        total = gaps(best, own, seen)[1]
        for i in np.flatnonzero((least <= begun).all(axis=0)):
            found[group[i]] = [{"start_dist": float(b[i]), **dict(zip(("k_inf", "k_acc", "k_fall"), (best[:, i] / e[i]).tolist())), "dist": float(least[i]),
                             "retained": float(total[i]), "converged": bool(converged[i])} for b, e in zip(begun, series)]
    return found
