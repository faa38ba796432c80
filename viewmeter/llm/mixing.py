"""Mix sources to target weights using pivotal dependent rounding.

A source's target implies a fractional number of copies of each of its documents. The pivotal
method (Deville and Tillé, 1998) rounds these fractions pairwise: expected word counts are randomly
transferred between two documents until one fraction reaches 0 or 1. Each step preserves inclusion
probabilities and the total, so a source misses its target by less than the size of the last
unrounded document.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmeter.llm.documents import (
    document_key,
    text_or_empty,
    join_document_results,
    extract_words,
)
from viewmeter.llm.work import stored, uniform
from viewmeter.operators.ordering import with_row_number
from viewmeter.operators.skew import lookup_join

# Fixed-point units per word. Integer arithmetic keeps the pairwise rounding steps exact.
_UNITS = 1 << 20


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` in name order, nulls last."""
    sources = docs.select(F.isnull("source").alias("unnamed"), "source").distinct()
    ranked = with_row_number(sources, ["unnamed", "source"], "place", first=0)
    weights = F.array(*(F.lit(float(weight)) for weight in pattern))
    return ranked.select(
        "source", weights[F.col("place") % len(pattern)].alias("weight")
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = cap <= weight * words_per_weight
        stats = sources.agg(
            F.count_if(is_capped).alias("full"),
            (
                F.sum("source_size") * share
                - F.sum(F.when(is_capped, cap).otherwise(0))
            ).alias("left"),
            F.sum(F.when(~is_capped, weight)).alias("weight"),
        ).first()
        if stats.full == prev_capped_count or not stats.weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = max(words_per_weight, stats.left / stats.weight)
        prev_capped_count = stats.full


def pivotal_round(
    amounts: list[int], capacities: list[int], draws: list[float]
) -> list[int]:
    """Round amounts pairwise until at most one lies strictly between zero and its capacity.

    Preserves the sum, as well as each amount's expected value over uniform ``draws``.
    """
    amounts, pivot = list(amounts), None
    for current, draw in enumerate(draws):
        pair = [current]
        if pivot is not None:
            gain = min(capacities[pivot] - amounts[pivot], amounts[current])
            loss = min(amounts[pivot], capacities[current] - amounts[current])
            delta = gain if draw * (gain + loss) < loss else -loss
            amounts[pivot] += delta
            amounts[current] -= delta
            pair.append(pivot)
        pivot = next((i for i in pair if 0 < amounts[i] < capacities[i]), None)
    return amounts


def _round_node(node: pa.Table) -> pa.Table:
    # Process long documents first so that the one left unrounded tends to be short.
    node = node.sort_by([("mass", "descending"), ("turn", "ascending")])
    amounts = pivotal_round(
        *(node[name].to_pylist() for name in ("amount", "mass", "draw"))
    )
    amount_index = node.schema.get_field_index("amount")
    return node.set_column(amount_index, "amount", pa.array(amounts, pa.int64()))


def _round_in_tree(
    units: DataFrame, num_leaves: int, fan_in: int, seed: int
) -> DataFrame:
    """Apply pivotal rounding per ``node``, passing each node's unrounded document to its parent."""
    is_fractional = (F.col("amount") > 0) & (F.col("amount") < F.col("mass"))
    rounded_dfs = []
    for level in count():
        rounded_dfs.append(units.filter(~is_fractional))
        pending = units.filter(is_fractional).withColumns(
            {
                name: uniform(F.lit(f"{name} {seed} {level}"), "document")
                for name in ("turn", "draw")
            }
        )
        units = stored(
            pending.groupBy("origin", "node")
            .applyInArrow(_round_node, pending.schema)
            .withColumn("node", F.floor(F.col("node") / fan_in))
            .drop("turn", "draw")
        )
        if fan_in**level >= num_leaves:
            return reduce(DataFrame.unionByName, rounded_dfs, units)


def _sampling_unit_key() -> Column:
    return F.struct(F.struct("source").alias("origin"), document_key().alias("key"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
    fan_in: int = 1024,
) -> DataFrame:
    """Add each row's number of ``copies`` in the mix, ``size``, ``source_size`` and ``target``.

    Sizes are word counts. A budget of ``share`` times the corpus size is allocated according to
    ``weights`` (``source``, ``weight``), with each source capped at ``max_epochs`` times its size.
    A document's copy count is ``target / source_size``, rounded up or down. The result depends on
    ``seed`` and ``fan_in``, but not on row order or partitioning.

    A null ``source`` is treated as its own source. Sources without a positive weight get no copies,
    and multiple weights for a source are summed. Null and empty texts have size 0 and are never
    sampled; long texts are not truncated. Duplicate rows are all counted and are rounded together.
    Empty input produces empty output.
    Other columns are preserved unless overwritten by an output column of the same name.

    Rounding runs in one tree per source with about ``fan_in`` documents per node, so even a large
    source is distributed across many tasks. Ten billion documents need four levels.
    """
    if fan_in < 2:
        raise ValueError("a node needs at least two documents")
    doc_sizes = stored(
        docs.select(
            _sampling_unit_key().alias("document"),
            F.size(extract_words(text_or_empty())).alias("size"),
        )
        .groupBy("document", F.col("size").cast("long").alias("size"))
        .agg(F.sum("size").alias("words"))
        .withColumn("origin", F.col("document.origin"))
    )
    source_weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.sum("weight").alias("weight")
    )
    sources = stored(
        doc_sizes.groupBy("origin")
        .agg(
            F.sum("words").alias("source_size"),
            F.ceil(F.count("*") / fan_in).alias("leaves"),
        )
        .join(source_weights, "origin", "left")
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
    )
    sources = _with_targets(sources, share, max_epochs)

    epochs = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0.0)
    mass = F.col("words") * _UNITS
    units = lookup_join(doc_sizes, sources, "origin", "document").select(
        "document",
        "origin",
        "size",
        "source_size",
        "target",
        F.floor(epochs).alias("certain"),
        mass.alias("mass"),
        F.floor(epochs % 1 * mass).alias("amount"),
        F.pmod(F.xxhash64("document"), "leaves").alias("node"),
    )
    rounded = _round_in_tree(
        units, sources.agg(F.max("leaves")).first()[0] or 1, fan_in, seed
    )
    has_extra_copy = uniform(F.lit(f"last {seed}"), "document") * F.col("mass") < F.col(
        "amount"
    )
    plan = stored(
        rounded.withColumn("copies", F.col("certain") + has_extra_copy.cast("long"))
    )

    def build_result(matched: Column) -> Column:
        names = ("size", "source_size", "target", "copies")
        return F.struct(*(matched[name].alias(name) for name in names))

    return join_document_results(docs, plan, build_result, _sampling_unit_key())


def explode_copies(plan: DataFrame) -> DataFrame:
    """Repeat each row from :func:`plan_mix` ``copies`` times, numbering the copies in ``copy``."""
    sampled = plan.filter("copies > 0")
    return sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
