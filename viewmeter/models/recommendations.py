"""Recommend workbooks to users based on what their peers open.

Peer groups are found by label propagation on the bipartite user-workbook graph. Candidates are
ranked by popularity within the user's group, falling back to global popularity. There are no
pairwise comparisons of users or of workbooks, so the cost scales with the number of observed
(user, workbook) pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewmeter.operators.hits import ACTOR, NameTables, aggregate_activity
from viewmeter.operators.ordering import with_row_number
from viewmeter.operators.skew import find_hot_keys, lookup_join, salted_join
from viewmeter.sources.scratch import materialize

# Peer groups are named after workbooks, so the empty string cannot collide with a real group.
_GLOBAL_GROUP = ""
# Sentinel position for workbooks the user has already opened. Sorts before all real positions.
_OPENED = 0


def count_workbook_hits(events: DataFrame, name_tables: NameTables) -> DataFrame:
    """Count ``hits`` per actor and ``workbook``, excluding unnamed workbooks."""
    valid_events = events.filter(
        f"{ACTOR} is not null and hist_workbook_id is not null"
    )
    return (
        aggregate_activity(valid_events, name_tables, ACTOR)
        .filter("workbook != ''")
        .select(ACTOR, "workbook", "hits")
    )


def _select_top_group(affinities: DataFrame, key: str) -> DataFrame:
    return affinities.groupBy(key).agg(
        F.expr("max(struct(affinity, peers)).peers as peers")
    )


def _assign_group_by_affinity(affinities: DataFrame, key: str) -> DataFrame:
    return _select_top_group(
        affinities.groupBy(key, "peers").agg(F.expr("sum(affinity) as affinity")), key
    )


def assign_peer_groups(usage: DataFrame, num_iterations: int = 2) -> DataFrame:
    """Assign each actor to a peer group, returned in ``peers``.

    A user's affinity to a workbook measures how far their hits exceed those expected from its
    global popularity. Users start in the group of their highest-affinity workbook. Each iteration
    then assigns workbooks, followed by users, to the group with the highest total affinity.
    Affinities are stored as integer thousandths, so sums are order-independent and tie-breaking is
    deterministic.
    """
    hot_users = find_hot_keys(usage, ACTOR)
    hot_workbooks = find_hot_keys(usage, "workbook")

    def join_on_user(df: DataFrame, users: DataFrame) -> DataFrame:
        return salted_join(df, users, hot_users, "workbook")

    def join_on_workbook(df: DataFrame, workbooks: DataFrame) -> DataFrame:
        return salted_join(df, workbooks, hot_workbooks, ACTOR)

    edges = join_on_user(
        usage, usage.groupBy(ACTOR).agg(F.expr("sum(hits) as user_hits"))
    )
    edges = join_on_workbook(
        edges, usage.groupBy("workbook").agg(F.expr("sum(hits) as workbook_hits"))
    )
    weighted_pmi_sql = "hits * ln((hits / user_hits) / (workbook_hits / all_hits))"
    edges = materialize(
        edges.withColumn("all_hits", usage.agg(F.sum("hits")).scalar()).selectExpr(
            ACTOR,
            "workbook",
            f"greatest(bigint(1000 * {weighted_pmi_sql}), 0) as affinity",
        )
    )
    user_groups = _select_top_group(edges.withColumn("peers", F.col("workbook")), ACTOR)
    for _ in range(num_iterations):
        workbook_groups = _assign_group_by_affinity(
            join_on_user(edges, user_groups), "workbook"
        )
        user_groups = _assign_group_by_affinity(
            join_on_workbook(edges, workbook_groups), ACTOR
        )
    return user_groups


def _rank_workbooks(usage: DataFrame, users: DataFrame) -> DataFrame:
    """Rank workbooks by descending popularity per group, then globally, in one ``position`` sequence."""
    negated_popularity = F.expr("-sum(bigint(1000 * log1p(hits))) as obscurity")
    group_scores = (
        lookup_join(usage, users, ACTOR, "workbook")
        .groupBy("peers", "workbook")
        .agg(negated_popularity)
    )
    global_scores = usage.groupBy(F.lit(_GLOBAL_GROUP).alias("peers"), "workbook").agg(
        negated_popularity
    )
    scores = group_scores.union(global_scores).withColumn(
        "overall", F.col("peers") == _GLOBAL_GROUP
    )
    return with_row_number(
        scores, ["overall", "peers", "obscurity", "workbook"], "position"
    )


def recommend_workbooks(usage: DataFrame, top_k: int = 5) -> DataFrame:
    """Recommend the ``top_k`` unopened workbooks for each actor in :func:`count_workbook_hits`.

    For a user who has opened n workbooks, the best unopened ones are within the first n + ``top_k``
    entries of a ranking, so limiting candidates to that depth gives an exact result. The global
    ranking is used only for users whose group ranking is shorter than that.
    """
    usage = materialize(usage)
    depths = usage.groupBy(ACTOR).agg(F.expr(f"count(*) + {top_k} as depth"))
    users = materialize(assign_peer_groups(usage).join(depths, ACTOR))
    ranking = _rank_workbooks(usage, users)
    group_ranges = ranking.groupBy("peers").agg(
        F.expr("min(position) as best"), F.expr("count(*) as size")
    )
    user_ranges = lookup_join(users, group_ranges, "peers", ACTOR)
    global_range = ranking.filter("overall").selectExpr(
        "struct(min(position) as best, count(*) as size)"
    )
    fallback_ranges = user_ranges.filter("size < depth").select(
        ACTOR, "depth", global_range.scalar().alias("overall")
    )
    return (
        user_ranges.drop("peers")
        .unionByName(fallback_ranges.select(ACTOR, "depth", "overall.*"))
        .selectExpr(
            ACTOR, "explode(sequence(best, best + least(size, depth) - 1)) as position"
        )
        .join(ranking, "position")
        .selectExpr(ACTOR, "workbook", "position")
        .union(usage.selectExpr(ACTOR, "workbook", f"{_OPENED} as position"))
        .groupBy(ACTOR, "workbook")
        .agg(F.expr("min(position) as position"))
        .filter(f"position != {_OPENED}")
        .withColumn(
            "place", F.row_number().over(Window.partitionBy(ACTOR).orderBy("position"))
        )
        .filter(f"place <= {top_k}")
        .select(ACTOR, "place", "workbook")
    )
