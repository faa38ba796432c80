"""Labels that identify each series of a metric."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

LABELS = ("project", "workbook", "view")
LEVELS = ("server", *LABELS)


def label(column: str, alias: str | None = None) -> Column:
    """Coalesce a label column to ``''``, since null and empty labels identify the same series."""
    return F.expr(f"coalesce({column}, '') as {alias or column}")


def rollup_level(labels: Sequence[str]) -> Column:
    """Return a row's aggregation level in ``rollup(*labels)``: 'server' or its deepest label."""
    rolled_up_count = " + ".join(f"grouping({name})" for name in labels)
    return F.get(
        F.lit(list(LEVELS)), F.expr(f"{len(labels)} - ({rolled_up_count})")
    ).alias("level")
