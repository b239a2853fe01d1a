"""Group splitting and connected-component helpers shared by both near-duplicate searches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.operators.components import find_roots
from cloakroom.operators.joins import balanced_join
from cloakroom.settings import GROUP_ROWS_PER_TASK
from cloakroom.staging import stage


def split_groups(
    df: DataFrame, group_col: str, member_col: str, part_size: int
) -> DataFrame:
    """Hash each group into ``parts`` buckets of about ``part_size`` rows, numbered by ``part``."""
    part_counts = df.groupBy(group_col).agg(
        F.ceil(F.count("*") / part_size).alias("parts")
    )
    return (
        balanced_join(df, stage(part_counts.filter("parts > 1")), [group_col])
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.pmod(F.xxhash64(member_col), F.col("parts")))
    )


def with_component_leaders(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``leader`` to each ``node``: the smallest ``candidate`` in its connected component.

    ``edges`` is a staged two-column edge list. It is coalesced into as few partitions as can hold
    it, because components merged within one partition need no distributed pass.
    """
    edges = edges.toDF("one", "other").filter("one != other")
    num_partitions = math.ceil(
        edges.count() / GROUP_ROWS_PER_TASK.get(edges.sparkSession)
    )
    if not num_partitions:
        return nodes.withColumn("leader", F.col("candidate"))
    roots = find_roots(edges.coalesce(num_partitions), "one", "other").toDF(
        "node", "root"
    )
    rooted = stage(
        nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    leaders = stage(rooted.groupBy("root").agg(F.min("candidate").alias("leader")))
    return balanced_join(rooted, leaders, ["root"]).drop("root")
