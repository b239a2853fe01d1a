"""Shrinkage of small-group estimates toward the global estimate."""

import math


def estimate_prior_rows(
    ss_between: float,
    ss_within: float,
    num_groups: int,
    num_rows: int,
    sum_squared_sizes: float,
) -> float:
    """Return the weight of the global estimate in each group's estimate, as a pseudo-count of rows.

    This is the ratio of within-group to between-group variance, estimated from the two sums of
    squares of a one-way ANOVA. It is infinite if the groups differ by no more than expected by
    chance.
    """
    if num_groups < 2 or num_rows <= num_groups:
        return math.inf
    var_within = max(ss_within, 0.0) / (num_rows - num_groups)
    effective_group_size = (num_rows - sum_squared_sizes / num_rows) / (num_groups - 1)
    var_between = (ss_between / (num_groups - 1) - var_within) / effective_group_size
    return var_within / var_between if var_between > 0 else math.inf
