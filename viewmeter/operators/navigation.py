"""Session-based graph analysis: sheet transitions, sheet rankings and linked accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmeter.operators.content import SHEET
from viewmeter.operators.graph import page_rank, find_connected_components
from viewmeter.operators.ordering import with_lag
from viewmeter.operators.sessions import SESSION
from viewmeter.operators.skew import with_group_aggregates
from viewmeter.sources.scratch import materialize


def _filter_session_sheet_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(f"{SESSION} is not null and {SHEET} is not null")


def transitions(requests: DataFrame) -> DataFrame:
    """Count transitions within sessions for each ordered pair of different sheets."""
    sheet_requests = _filter_session_sheet_requests(requests).selectExpr(
        SESSION, "created_at", "id", f"{SHEET} as to_sheet"
    )
    transition_counts = materialize(
        with_lag(
            sheet_requests, SESSION, ["created_at", "id"], "to_sheet", "from_sheet"
        )
        .filter("from_sheet != to_sheet")
        .groupBy(SESSION, "from_sheet", "to_sheet")
        .count()
        .groupBy("from_sheet", "to_sheet")
        .agg(F.expr("sum(count) as moves"), F.expr("count(*) as sessions"))
    )
    return with_group_aggregates(
        transition_counts, "from_sheet", "to_sheet", F.expr("sum(moves) as leaving")
    ).selectExpr(*transition_counts.columns, "moves / leaving as share")


def rank_sheets(requests: DataFrame) -> DataFrame:
    """Compute PageRank for every sheet seen in a session, using transitions as weighted edges."""
    sheets = (
        _filter_session_sheet_requests(requests)
        .selectExpr(f"{SHEET} as node")
        .distinct()
    )
    links = transitions(requests).selectExpr(
        "from_sheet as source", "to_sheet as target", "share"
    )
    return page_rank(sheets, links).withColumnRenamed("node", SHEET)


def group_linked_accounts(requests: DataFrame) -> DataFrame:
    """Group users into connected components linked by shared sessions.

    Each session links its users only to its smallest user id, so the number of edges is linear in
    the number of users.
    """
    user_requests = requests.filter("user_id is not null")
    session_users = materialize(user_requests.select(SESSION, "user_id").distinct())
    edges = with_group_aggregates(
        session_users.filter(f"{SESSION} is not null"),
        SESSION,
        "user_id",
        F.expr("min(user_id) as hub"),
    )
    components = find_connected_components(edges, "user_id", "hub").selectExpr(
        "node as user_id", "root as group_id"
    )
    group_size = F.expr("count(*) + 1 as group_size")
    roots = (
        components.groupBy("group_id")
        .agg(group_size)
        .selectExpr("*", "group_id as user_id")
    )
    user_groups = with_group_aggregates(
        components, "group_id", "user_id", group_size
    ).unionByName(roots)
    return (
        session_users.select("user_id")
        .distinct()
        .join(user_groups, "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(group_id, user_id) as group_id",
            "coalesce(group_size, 1) as group_size",
        )
    )
