"""Helpers for measuring scan counts, partition skew and query plan metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ScanCounter:
    """Wrap a DataFrame as ``rows`` and report its total scan count across all jobs as ``scans``."""

    def __init__(self, df: DataFrame):
        self._size = df.count()
        self._seen = rows_read = df.sparkSession.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        self.rows = df.mapInArrow(count_rows, df.schema)

    @property
    def scans(self) -> float:
        return self._seen.value / self._size


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def sum_plan_metric(df: DataFrame, node_name: str, metric: str) -> int:
    """Execute ``df`` and sum a Spark metric over plan nodes whose names start with ``node_name``."""

    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(node_name)
            else 0
        )
        children = node.children()
        return node_value + sum(
            sum_subtree(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())
