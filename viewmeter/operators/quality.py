"""Data quality checks for issues that cause empty labels, lost observations or inflated metrics."""

from collections.abc import Callable
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmeter.functions.clock import micros_between
from viewmeter.operators.hits import ACTOR, id_column
from viewmeter.operators.sieve import apply_bloom_filter
from viewmeter.sources.repository import Repository


def is_late(allowed_delay: timedelta = timedelta(hours=1)) -> Column:
    """Return whether a row became visible more than ``allowed_delay`` after it was created."""
    return micros_between("created_at", "stored_at") > allowed_delay // timedelta(
        microseconds=1
    )


def _build_rule_report(
    table: str, group_counts: DataFrame, **violation_exprs: str
) -> DataFrame:
    """Build one report row per rule from each group's ``size`` and violation counts."""
    sum_exprs = [
        f"coalesce(sum({expr}), 0) as {rule}" for rule, expr in violation_exprs.items()
    ]
    return (
        group_counts.selectExpr("coalesce(sum(size), 0) as table_rows", *sum_exprs)
        .unpivot("table_rows", list(violation_exprs), "rule", "failing_rows")
        .selectExpr(f"'{table}' as source_table", "rule", "failing_rows", "table_rows")
    )


def _count_by_keys(df: DataFrame, *keys: str, **conditions: Column) -> DataFrame:
    counts = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return df.groupBy(*keys).agg(F.expr("count(*) as size"), *counts)


def _check_foreign_key(
    group_counts: DataFrame, foreign_key: str, parent_keys: DataFrame, rule: str
) -> DataFrame:
    """Add column ``rule``, counting rows whose non-null foreign key is not in ``parent_keys``."""
    lookup = parent_keys.toDF(foreign_key).withColumn("found", F.lit(True))
    orphan_count = F.expr(f"if({foreign_key} is not null and found is null, size, 0)")
    return (
        group_counts.join(lookup, foreign_key, "left")
        .withColumn(rule, orphan_count)
        .drop("found")
    )


def count_duplicates(
    table: str, df: DataFrame, hash_func: Callable[..., Column] = F.xxhash64
) -> DataFrame:
    """Count duplicate rows, ignoring ``id`` and excluding the first occurrence of each.

    Only hashes are shuffled for the whole table. Full rows are compared where a hash repeats, so
    the count is exact even with hash collisions.
    """
    columns = df.drop("id").columns
    row_hash = hash_func(*columns)
    hash_counts = _count_by_keys(df.select(row_hash.alias("hash")), "hash")
    candidates = _count_by_keys(
        apply_bloom_filter(df, row_hash, hash_counts.filter("size > 1").select("hash")),
        *columns,
    )
    duplicate_counts = candidates.selectExpr("0L as size", "size - 1 as repeated")
    return _build_rule_report(
        table,
        duplicate_counts.union(df.selectExpr("count(*)", "0L")),
        repeated="repeated",
    )


def _count_event_violations(repository: Repository) -> list[DataFrame]:
    table = "historical_events"
    events = repository.events
    name_tables = repository.names()
    group_counts = _count_by_keys(
        events,
        *map(id_column, name_tables),
        no_actor=F.col(ACTOR).isNull(),
        late=is_late(),
    )
    for label, name_table in name_tables.items():
        group_counts = _check_foreign_key(
            group_counts, id_column(label), name_table.select("id"), f"unknown_{label}"
        )
    rules = ["no_actor", "late", *(f"unknown_{label}" for label in name_tables)]
    return [
        _build_rule_report(table, group_counts, **{rule: rule for rule in rules}),
        count_duplicates(table, events),
    ]


def _count_request_violations(repository: Repository) -> list[DataFrame]:
    table = "http_requests"
    requests = repository.requests
    conditions = {
        "unfinished": F.expr("completed_at is null"),
        "negative_duration": F.expr("completed_at < created_at"),
        "late": is_late(),
    }
    user_ids = repository.users.select("id")
    view_urls = repository.views.select("view_url").distinct()
    counts_by_user = _check_foreign_key(
        _count_by_keys(requests, "user_id", **conditions),
        "user_id",
        user_ids,
        "unknown",
    )
    counts_by_sheet = _check_foreign_key(
        _count_by_keys(requests, "currentsheet"), "currentsheet", view_urls, "unknown"
    )
    return [
        _build_rule_report(
            table,
            counts_by_user,
            unknown_user="unknown",
            **{rule: rule for rule in conditions},
        ),
        _build_rule_report(table, counts_by_sheet, unknown_sheet="unknown"),
        count_duplicates(table, requests),
    ]


def _count_view_violations(repository: Repository) -> list[DataFrame]:
    table, views = "site_views", repository.views
    workbook_ids = repository.workbooks.select("id")
    counts_by_workbook = _check_foreign_key(
        _count_by_keys(views, "workbook_id"), "workbook_id", workbook_ids, "unknown"
    )
    shared_url_expr = "if(view_url is not null and size > 1, size, 0)"
    return [
        _build_rule_report(
            table,
            counts_by_workbook,
            no_workbook="if(workbook_id is null, size, unknown)",
        ),
        _build_rule_report(
            table, _count_by_keys(views, "view_url"), shared_url=shared_url_expr
        ),
    ]


def count_violations(repository: Repository) -> DataFrame:
    """Count failing rows per table and rule. Rows are aggregated by id before lookup joins."""
    reports = (
        _count_event_violations(repository)
        + _count_request_violations(repository)
        + _count_view_violations(repository)
    )
    return reduce(DataFrame.unionByName, reports)
