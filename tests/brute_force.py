"""Pure Python reference implementations of the jobs that cannot be expressed in SQL."""

from collections import Counter, defaultdict
from itertools import combinations


def k_anonymize_by_suppression(rows, k):
    """Suppress at-risk rows until none remain; return each class, its size and a retained flag."""
    remaining = list(rows)
    while True:
        pair_counts = Counter(
            pair for row in remaining for pair in combinations(enumerate(row), 2)
        )
        safe_rows = [
            row
            for row in remaining
            if all(pair_counts[pair] >= k for pair in combinations(enumerate(row), 2))
        ]
        if len(safe_rows) == len(remaining):
            retained_classes = set(safe_rows)
            return [
                (*row, count, row in retained_classes)
                for row, count in Counter(rows).items()
            ]
        remaining = safe_rows


def compute_mondrian_ranges(rows, k):
    """Recursively partition rows of (group, axis, axis, ...); return the bounds of each leaf."""
    groups = defaultdict(list)
    for group, *point in rows:
        groups[group].append(point)
    return [
        (group, *leaf)
        for group, points in groups.items()
        for leaf in _split_at_median(points, 0, k)
    ]


def _split_at_median(points, depth, k):
    num_axes = len(points[0])
    for axis in [(depth + attempt) % num_axes for attempt in range(num_axes)]:
        median = sorted(point[axis] for point in points)[(len(points) - 1) // 2]
        lower = [point for point in points if point[axis] <= median]
        upper = [point for point in points if point[axis] > median]
        if min(len(lower), len(upper)) >= k:
            return _split_at_median(lower, depth + 1, k) + _split_at_median(
                upper, depth + 1, k
            )
    bounds = [agg(values) for values in zip(*points, strict=True) for agg in (min, max)]
    return [(*bounds, depth, len(points))]


def find_derivable_cells(counts, suppressed_cells):
    """Return the suppressed cells whose values are uniquely determined by the published table.

    A cell is (column, row, is total over columns, is total over rows), and is known to be at least
    1. A table with totals is a flow network over its rows and columns, so a cell can vary if and
    only if it lies on a directed cycle of suppressed cells that can each carry one unit of flow.
    """
    arcs = defaultdict(list)
    for cell in suppressed_cells:
        column, row, all_columns, all_rows = cell
        endpoints = [("row", row, all_rows), ("column", column, all_columns)]
        tail, head = endpoints if all_columns == all_rows else reversed(endpoints)
        arcs[tail].append((head, cell))
        if counts[cell] > 1:
            arcs[head].append((tail, cell))

    def has_path(source, target, excluded_cell):
        visited, stack = {source}, [source]
        while stack and target not in visited:
            unvisited = {
                node
                for node, cell in arcs.get(stack.pop(), ())
                if cell != excluded_cell
            } - visited
            visited |= unvisited
            stack += unvisited
        return target in visited

    protected_cells = {
        cell for tail in arcs for head, cell in arcs[tail] if has_path(head, tail, cell)
    }
    return set(suppressed_cells) - protected_cells
