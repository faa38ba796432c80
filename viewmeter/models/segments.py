"""Cluster users by their time-of-day activity."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmeter.operators.hits import ACTOR
from viewmeter.session import run_concurrently
from viewmeter.sources.scratch import materialize

_BLOCK_HOURS = 4
_BLOCKS = range(24 // _BLOCK_HOURS)


def block_hits(events: DataFrame) -> DataFrame:
    """Count each user's hits in the six four-hour blocks of the day."""
    counts_sql = ", ".join(f"count_if(block = {block})" for block in _BLOCKS)
    return (
        events.filter(f"{ACTOR} is not null")
        .selectExpr(ACTOR, f"hour(created_at) div {_BLOCK_HOURS} as block")
        .groupBy(ACTOR)
        .agg(F.expr(f"array({counts_sql}) as block_hits"))
    )


def segment_users(
    events: DataFrame, num_segments: int = 4, num_inits: int = 3
) -> DataFrame:
    """Return the output of :func:`block_hits` with each user's k-means cluster as ``segment``.

    Hits are normalized to per-block shares, so highly active users carry no extra weight. K-means
    can converge to a poor local optimum, so the lowest-cost of ``num_inits`` seeded runs is used.
    """
    users = materialize(block_hits(events))
    total_sql = " + ".join(f"block_hits[{block}]" for block in _BLOCKS)
    shares = F.expr(
        f"array({', '.join(f'block_hits[{block}] / ({total_sql})' for block in _BLOCKS)})"
    )
    # K-means requires at least two distinct profiles.
    if not users.select(F.min(shares) != F.max(shares)).first()[0]:
        return users.withColumn("segment", F.lit(0))
    profiles = users.withColumn("profile", array_to_vector(shares))
    make_kmeans = partial(
        KMeans, featuresCol="profile", predictionCol="segment", k=num_segments
    )
    fit_tasks = (
        partial(make_kmeans(seed=seed, tol=1e-3).fit, profiles)
        for seed in range(num_inits)
    )
    models = run_concurrently(events.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles).drop("profile")
