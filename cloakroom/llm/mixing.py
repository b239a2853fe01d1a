"""Mix sources to target weights by weighted sampling, with built-in functions only.

A source is first taken whole as often as its target allows. The rest of the target is drawn without
replacement, as by Efraimidis and Spirakis ("Weighted random sampling with a reservoir", 2006): each
document gets an exponential key divided by its quality weight, and the smallest keys are taken
until their sizes add up to what is left.

Only keys and sizes are sorted, in ranges, so no source has to fit one task. What comes of it is one
last key per source, with which documents are chosen where they lie.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.names import ROW_ID, make_unique_name
from cloakroom.llm.corpus import expand_struct, text_or_empty, word_count
from cloakroom.llm.steps import durable
from cloakroom.operators.joins import balanced_join, null_safe_join
from cloakroom.operators.numbering import add_row_id, add_running_totals
from cloakroom.staging import stage

_MIN_QUALITY = 1e-9
_RANDOM_BITS = 52


def letter_share() -> Column:
    """Return a cheap quality weight: the share of a text that is letters or white space."""
    others = F.length(F.regexp_replace(text_or_empty(), r"[\p{L}\s]+", ""))
    return 1 - F.try_divide(others, F.length(text_or_empty()))


@dataclass(frozen=True, eq=False)
class MixConfig:
    """How to mix. ``weights`` is a table of ``source`` and ``weight``.

    The sources share ``budget`` times the size of the corpus by their weights. No target exceeds
    ``max_epochs`` times its source: the excess is shared anew among the others. ``size`` measures a
    document, in words unless a count of tokens is given, and ``quality`` is its weight in the draw.
    """

    weights: DataFrame
    budget: float = 1.0
    max_epochs: int = 1
    size: Column = field(default_factory=lambda: word_count(text_or_empty()))
    quality: Column = field(default_factory=letter_share)
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 1 or self.max_epochs % 1:
            raise ValueError(
                "the budget must not be negative, and epochs are counted from 1"
            )

    def sizes(self) -> Column:
        return F.greatest(self.size.cast("long"), F.lit(0))

    def keys(self) -> Column:
        """Return each document's key. It comes from a hash, so retries and reruns agree."""
        doc_id = F.col("doc_id").cast("long")
        name = F.coalesce(doc_id, F.xxhash64(self.size, self.quality))
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), name), 64 - _RANDOM_BITS
        )
        weight = F.greatest(
            F.nanvl(self.quality.cast("double"), F.lit(0)), F.lit(_MIN_QUALITY)
        )
        return -F.log((bits + 0.5) / 2**_RANDOM_BITS) / weight


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Give the sources, in order of code points and with null last, the weights of a cycle."""
    sources = docs.select("source").distinct().withColumn("is_null", F.isnull("source"))
    turn = (F.col(ROW_ID) - 1) % len(cycle)
    weight = F.get(F.lit([float(weight) for weight in cycle]), turn.cast("int"))
    numbered = add_row_id(stage(sources), ["is_null", "source"])
    return numbered.select("source", weight.alias("weight"))


def count_copies(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and its ``copies``.

    Documents are taken whole, so a source misses its target by at most half of one of them.

    A null or empty text has size 0, and a long text is measured whole. Null is a source like any
    other, and a source without a positive weight gets nothing. A quality that is null or not
    positive is drawn last. Rows without an id draw by their size and quality. Rows whose keys tie,
    as repeated rows do, are taken or left together. An empty table stays empty.
    """
    planned, plan = _with_plan(docs, recipe)
    fields = F.struct(
        recipe.sizes().alias("size"),
        F.col(plan)["source_size"].alias("source_size"),
        F.col(plan)["target"].alias("target"),
        _copy_count(F.col(plan), recipe).alias("copies"),
    )
    return expand_struct(planned, fields).drop(plan)


def mix_sources(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return the mix itself: each row of ``docs``, unchanged, as often as ``count_copies`` says."""
    planned, plan = _with_plan(docs, recipe)
    turns = F.array_repeat(F.lit(0), _copy_count(F.col(plan), recipe).cast("int"))
    return planned.withColumn(plan, F.explode(turns)).drop(plan)


@durable
def plan_mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return per ``source`` its ``source_size``, ``target``, whole ``epochs`` and ``last_key``."""
    draws = stage(
        docs.select("source", recipe.keys().alias("key"), recipe.sizes().alias("size"))
    )
    sizes = draws.groupBy("source").agg(F.sum("size").alias("source_size"))
    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    targets = stage(_with_targets(sizes, recipe).withColumn("epochs", epochs))

    left = F.col("target") - F.col("epochs") * F.col("source_size")
    open_budgets = targets.select("source", left.alias("left")).filter(
        F.col("left") > 0
    )
    contenders = stage(
        balanced_join(draws, open_budgets, ["source"], "inner")
        .groupBy("source", "left", "key")
        .agg(F.sum("size").alias("size"))
    )
    last_keys = (
        add_running_totals(
            contenders, ["key"], {"reached": F.col("size")}, within=["source"]
        )
        .filter(F.col("reached") - F.col("size") / 2 <= F.col("left"))
        .groupBy("source")
        .agg(F.max("key").alias("last_key"))
    )
    return null_safe_join(targets, last_keys, ["source"])


def _with_targets(sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add each source's ``target``: its weight times a common level, but at most its limit.

    Sources reach their limits in order of limit per weight. Each one that does so raises the level
    for the rest and any other would lower it, so the level is the highest along that order.
    """
    weights = (
        recipe.weights.filter((F.col("weight") > 0) & ~F.isnan("weight"))
        .groupBy("source")
        .agg(F.sum(F.col("weight").cast("double")).alias("weight"))
    )
    limit = F.col("source_size") * recipe.max_epochs
    weight = F.col("weight")
    weighted = null_safe_join(sizes, weights, ["source"])
    sources = stage(weighted.withColumn("full_at", limit / weight))
    total_size, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    level = 0.0
    if total_weight:
        summed = add_running_totals(
            sources.filter(weight.isNotNull()),
            ["full_at", "source"],
            {"limits": limit, "weights": weight},
        )
        budget_left = recipe.budget * total_size - (F.col("limits") - limit)
        weight_left = F.greatest(total_weight - (F.col("weights") - weight), weight)
        [level] = summed.agg(F.max(budget_left / weight_left)).first()
    target = F.least(limit.cast("double"), level * F.zeroifnull(weight))
    return sources.select("source", "source_size", target.alias("target"))


def _with_plan(docs: DataFrame, recipe: MixConfig) -> tuple[DataFrame, str]:
    """Give each row the plan of its source as a struct, and return that column's name too."""
    name = make_unique_name("plan", docs.columns)
    fields = F.struct("source_size", "target", "epochs", "last_key")
    plans = plan_mix(docs, recipe).select("source", fields.alias(name))
    return balanced_join(docs, plans, ["source"]), name


def _copy_count(plan: Column, recipe: MixConfig) -> Column:
    return plan["epochs"] + F.when(plan["last_key"] >= recipe.keys(), 1).otherwise(0)
