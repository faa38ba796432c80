"""Hit counts per project, workbook and view.

Events contain ids, while series are labelled with the corresponding names. Ids that share a name
form one series, and an id without a name gets the label ``''``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewmeter.functions.labels import LABELS, rollup_level

ACTOR = "hist_actor_user_id"

# Maps each requested label to its lookup table of ``id`` and ``name``.
NameTables = Mapping[str, DataFrame]


def id_column(label: str) -> str:
    return f"hist_{label}_id"


def with_names(df: DataFrame, name_tables: NameTables) -> DataFrame:
    """Replace id columns with their names, using null for missing names.

    Name tables grow with the site, so there is no broadcast hint: Spark broadcasts those under its
    size threshold and shuffles the others.
    """
    for label in reversed(list(name_tables)):
        join_key = id_column(label)
        lookup = name_tables[label].selectExpr(f"id as {join_key}", f"name as {label}")
        df = df.join(lookup, join_key, "left").drop(join_key)
    return df


def with_labels(df: DataFrame, name_tables: NameTables) -> DataFrame:
    """Replace id columns with labels, using an empty string for missing names."""
    return with_names(df, name_tables).fillna("", list(name_tables))


def _aggregate_activity_by_id(
    events: DataFrame, name_tables: NameTables, *extra_keys: str
) -> DataFrame:
    return events.groupBy(*map(id_column, name_tables), *extra_keys).agg(
        F.expr("count(*) as hits"), F.expr("max(created_at) as last_hit_at")
    )


def merge_activity(df: DataFrame, *keys: str) -> DataFrame:
    """Merge partial ``hits`` and ``last_hit_at`` aggregates per key."""
    return df.groupBy(*keys).agg(
        F.expr("sum(hits) as hits"), F.expr("max(last_hit_at) as last_hit_at")
    )


def aggregate_activity(
    events: DataFrame, name_tables: NameTables, *extra_keys: str
) -> DataFrame:
    """Aggregate ``hits`` and ``last_hit_at`` by label set and ``extra_keys``.

    Events are pre-aggregated by id before names are joined, so a popular view contributes one row
    per group to the joins rather than one per hit.
    """
    return merge_activity(
        with_labels(
            _aggregate_activity_by_id(events, name_tables, *extra_keys), name_tables
        ),
        *name_tables,
        *extra_keys,
    )


def aggregate_daily_activity(
    events: DataFrame, name_tables: NameTables, *extra_keys: str
) -> DataFrame:
    """Apply :func:`aggregate_activity` per ``day``, derived from ``created_at``."""
    return aggregate_activity(
        events.withColumn("day", F.to_date("created_at")),
        name_tables,
        *extra_keys,
        "day",
    )


def build_hit_history(events: DataFrame, name_tables: NameTables) -> DataFrame:
    """Return each series' daily hits and running total for every day it was active."""
    running_total = F.sum("hits").over(Window.partitionBy(*name_tables).orderBy("day"))
    return aggregate_daily_activity(events, name_tables).select(
        *name_tables, "day", "hits", running_total.alias("hits_total")
    )


def aggregate_usage_by_level(events: DataFrame, name_tables: NameTables) -> DataFrame:
    """Count hits and distinct users at the server, project, workbook and view levels."""
    per_user = (
        aggregate_activity(events, name_tables, ACTOR)
        .groupingSets([(*LABELS[:depth], ACTOR) for depth in range(4)], *LABELS, ACTOR)
        .agg(
            rollup_level(LABELS),
            F.expr("sum(hits) as hits"),
            F.expr("max(last_hit_at) as last_hit_at"),
        )
    )
    default_server_row = events.sparkSession.sql("select 'server' as level, 0L as hits")
    return (
        per_user.unionByName(default_server_row, allowMissingColumns=True)
        .fillna("", list(LABELS))
        .groupBy("level", *LABELS)
        .agg(
            F.expr("sum(hits) as hits"),
            F.expr(f"count({ACTOR}) as users"),
            F.expr("max(last_hit_at) as last_hit_at"),
        )
    )


def get_top_views(events: DataFrame, name_tables: NameTables, top_n: int) -> DataFrame:
    """Return each project's top named views by hits, with user counts and share of project hits.

    Spark keeps only the ``top_n`` rows per project in each task before shuffling.
    """
    events = events.filter("hist_view_id is not null")
    rank_window = Window.partitionBy("project").orderBy(
        F.desc("hits"), "workbook", "view"
    )
    top_views = (
        aggregate_activity(events, name_tables, ACTOR)
        .filter("view != ''")
        .groupBy(*LABELS)
        .agg(F.expr("sum(hits) as hits"), F.expr(f"count({ACTOR}) as users"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {top_n}")
    )
    required_tables = {label: name_tables[label] for label in ("project", "view")}
    project_totals = (
        with_labels(_aggregate_activity_by_id(events, required_tables), required_tables)
        .filter("view != ''")
        .groupBy("project")
        .agg(F.expr("sum(hits) as project_hits"))
    )
    return top_views.join(project_totals, "project").selectExpr(
        "project",
        "place",
        "workbook",
        "view",
        "hits",
        "users",
        "hits / project_hits as share",
    )


def find_path_collisions(events: DataFrame, name_tables: NameTables) -> DataFrame:
    """Find distinct label sets that map to the same ``project/workbook/view/`` path."""
    path = F.concat_ws("/", *LABELS, F.lit(""))
    return (
        with_names(_aggregate_activity_by_id(events, name_tables), name_tables)
        .groupBy(*LABELS)
        .agg(F.expr("sum(hits) as hits"))
        .fillna("", list(LABELS))
        .groupBy(path.alias("path"))
        .agg(
            F.expr("count(*) as raw_sets"),
            F.count_distinct(*LABELS).alias("series"),
            F.expr("sum(hits) as hits"),
        )
        .filter("raw_sets > 1")
    )
