"""Models that evaluate a release's disclosure risk and utility, and one that suggests rules.

Each model is fitted with a few aggregations. State that grows with the data, such as a column's
per-value weights, stays in DataFrames and is applied with joins.
"""
