"""Match the columns of a file to those of a table by their names and values.

Every pair of columns gets a score; the pairs with the greatest total win.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from difflib import SequenceMatcher

import numpy as np

# Names that are this alike are enough; other pairs need values of the same shapes as well.
ALIKE = 0.8
NEEDED = 1.0


def plain_name(name: str) -> str:
    """A column name in lower case, with one ``_`` for everything but letters and digits."""
    return re.sub(r"[\W_]+", "_", name.lstrip("\ufeff").lower()).strip("_")


def name_likeness(a: str, b: str) -> float:
    """From 0 to 1; a name that begins with the other one, such as a shortened one, counts 0.9."""
    a, b = plain_name(a), plain_name(b)
    if a == b:
        return 1.0
    if min(len(a), len(b)) > 1 and (a.startswith(b) or b.startswith(a)):
        return 0.9
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


def best_pairs(scores: np.ndarray) -> list[tuple[int, int]]:
    """One column for each row, and no column twice, with the greatest total score.

    Rows are added one by one; each takes the cheapest chain of exchanges with
    earlier rows.  Takes at most as many rows as there are columns."""
    n, m = scores.shape
    if n > m:
        return [(i, j) for j, i in best_pairs(scores.T)]
    row_price, column_price = np.zeros(n), np.zeros(m)
    owner = np.full(m, -1)
    for new in range(n):
        cheapest, came_from, done = np.full(m, np.inf), np.full(m, -1), np.zeros(m, dtype=bool)
        row, column, total = new, -1, 0.0
        while True:
            through = total - scores[row] - row_price[row] - column_price
            better = ~done & (through < cheapest)
            cheapest[better], came_from[better] = through[better], column
            column = int(np.argmin(np.where(done, np.inf, cheapest)))
            total = cheapest[column]
            done[column] = True
            if owner[column] < 0:
                break
            row = owner[column]
        row_price[new] += total
        for j in np.flatnonzero(done & (owner >= 0)):
            row_price[owner[j]] += total - cheapest[j]
        column_price[done] -= total - cheapest[done]
        while column >= 0:
            before = came_from[column]
            owner[column] = owner[before] if before >= 0 else new
            column = before
    return [(int(owner[j]), j) for j in range(m) if owner[j] >= 0]


def match_columns(file_columns: Sequence[str], table_columns: Sequence[str], fits: Callable[[int, str], bool],
                  shapes_alike: Callable[[int, str], float | None]) -> tuple[dict[int, str], str | None]:
    """The table column for each position in the file, and why the file can't be loaded, if so.

    Equal names go together.  Of the rest, ``fits`` says whether the values can be
    stored in a column, and ``shapes_alike`` how much they look like known values
    of it (0 to 1, None if none are known).  A file column without a partner is an
    added one, unless it might belong to a table column of which no value is known.
    """
    names = [plain_name(c) for c in file_columns]
    twice = sorted({n for n in names if names.count(n) > 1})
    if twice:
        return {}, f"several columns are named {', '.join(twice)}"
    by_name = {plain_name(c): c for c in table_columns}
    matched = {i: by_name[n] for i, n in enumerate(names) if n in by_name}
    rest = [i for i in range(len(names)) if i not in matched]
    free = [c for c in table_columns if c not in matched.values()]
    if rest and free:
        names_alike = np.array([[name_likeness(file_columns[i], c) for c in free] for i in rest])
        known = [[shapes_alike(i, c) for c in free] for i in rest]
        possible = np.array([[fits(i, c) for c in free] for i in rest])
        scores = names_alike + np.array([[k or 0.0 for k in row] for row in known])
        good = possible & ((scores >= NEEDED) | (names_alike >= ALIKE))
        for a, b in best_pairs(np.where(good, scores, 0.0)):
            if good[a, b]:
                matched[rest[a]] = free[b]
        for a, i in enumerate(rest):
            unknown = [c for b, c in enumerate(free) if possible[a, b] and known[a][b] is None and c not in matched.values()]
            if i not in matched and unknown:
                return {}, f"column {file_columns[i]} may be {' or '.join(unknown)}"
    if not matched:
        return {}, "no column belongs to the table"
    return matched, None
