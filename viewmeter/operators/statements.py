"""Metrics defined by SQL queries: the last column is the value, the rest are positional labels."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from viewmeter.operators import custom
from viewmeter.operators.families import KINDS
from viewmeter.sources.repository import Repository
from viewmeter.sources.schemas import SCHEMAS

# Matches a comment or quoted text (where ";" is not a terminator), or one non-whitespace character.
_TOKEN = re.compile(
    r"""(?P<comment>--[^\n]*|/\*.*?\*/)|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|\S""",
    re.DOTALL,
)


class StatementError(ValueError):
    """Raised when a SQL statement or its metric definition is invalid."""


def _strip_terminator(statement: str) -> str:
    """Strip trailing semicolons and any comments that follow them."""
    tokens = [token for token in _TOKEN.finditer(statement) if not token["comment"]]
    while tokens and tokens[-1][0] == ";":
        statement = statement[: tokens.pop().start()]
    return statement


def run_statement(
    spark: SparkSession, repository: Repository, statement: str
) -> DataFrame:
    """Run a Spark SQL query that can reference the repository's tables by name.

    The statement is wrapped in a subquery, so it cannot be a command. Session views are unaffected.
    """
    words = set(re.findall(r"\w+", statement.lower()))
    tables = {name: repository[name] for name in SCHEMAS if name in words}
    query = f"select * from (\n{_strip_terminator(statement)}\n)"
    if tables:
        ctes = ", ".join(f"{name} as (select * from {{{name}}})" for name in tables)
        query = f"with {ctes} " + query.replace("{", "{{").replace("}", "}}")
    try:
        return spark.sql(query, **tables)
    except ParseException as error:
        raise StatementError(f"not a single query: {error.getMessage()}") from error


@dataclass(frozen=True)
class StatementMetric:
    """A metric defined by a SQL query, with label and value columns resolved by position.

    Only the ``row_order`` columns are resolved by name. They are neither labels nor the value, but
    an ascending sort key that a polled histogram uses to identify rows it has not yet observed.
    """

    name: str
    kind: str
    statement: str
    label_names: tuple[str, ...] = ()
    help_text: str = ""
    bucket_bounds: tuple[float, ...] = ()
    row_order: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise StatementError(f"{self.name}: kind must be one of {', '.join(KINDS)}")

    def rows(self, spark: SparkSession, repository: Repository) -> DataFrame:
        """Return each result row as its sort keys, ``metric``, ``label_values`` and ``reading``."""
        result = run_statement(spark, repository, self.statement)
        if missing := [name for name in self.row_order if name not in result.columns]:
            raise StatementError(
                f"{self.name}: the statement lacks {', '.join(missing)}"
            )
        fields = [field for field in result.schema if field.name not in self.row_order]
        if len(fields) != len(self.label_names) + 1:
            raise StatementError(
                f"{self.name}: expected {len(self.label_names)} label columns and a value,"
                f" but the statement has {len(fields)} columns"
            )
        if not isinstance(fields[-1].dataType, NumericType):
            raise StatementError(
                f"{self.name}: the last column is {fields[-1].dataType.simpleString()}, not numeric"
            )
        label_columns = [
            f"label_{position}" for position in range(len(self.label_names))
        ]
        label_values_sql = ", ".join(
            f"coalesce(string({column}), '')" for column in label_columns
        )
        order_aliases = {
            name: f"order_{position}" for position, name in enumerate(self.row_order)
        }
        positional_aliases = iter([*label_columns, "reading"])
        return result.toDF(
            *(
                order_aliases.get(name) or next(positional_aliases)
                for name in result.columns
            )
        ).select(
            *order_aliases.values(),
            F.lit(self.name).alias("metric"),
            F.expr(f"cast(array({label_values_sql}) as array<string>) as label_values"),
            F.expr("double(reading) as reading"),
        )

    def readings(self, spark: SparkSession, repository: Repository) -> DataFrame:
        """Return the output of :meth:`rows`, filtered to non-null readings."""
        return self.rows(spark, repository).filter("reading is not null")

    def series(self, spark: SparkSession, repository: Repository) -> DataFrame:
        """Aggregate readings to one ``value`` per series: sum for counters, max for gauges."""
        if self.kind == "histogram":
            raise StatementError(
                f"{self.name}: a histogram has no single value per series"
            )
        agg_func = F.sum if self.kind == "counter" else F.max
        return (
            self.readings(spark, repository)
            .groupBy("metric", "label_values")
            .agg(agg_func("reading").alias("value"))
            .select(
                "metric",
                F.lit(self.kind).alias("kind"),
                F.lit(list(self.label_names))
                .cast("array<string>")
                .alias("label_names"),
                "label_values",
                "value",
            )
        )

    def spec(self, spark: SparkSession) -> DataFrame:
        """Return this metric's definition as a ``metric_specs`` row."""
        return spark.range(0, 1, numPartitions=1).select(
            F.lit(self.name).alias("metric"),
            F.lit(self.kind).alias("kind"),
            F.lit(self.help_text).alias("help_text"),
            F.lit(list(self.label_names)).cast("array<string>").alias("label_names"),
            F.lit(list(self.bucket_bounds))
            .cast("array<double>")
            .alias("bucket_bounds"),
        )

    def samples(self, spark: SparkSession, repository: Repository) -> DataFrame:
        """Return this metric's samples. For a histogram, each reading is one observation."""
        if self.kind != "histogram":
            return custom.build_value_samples(self.series(spark, repository), "value")
        readings = self.readings(spark, repository)
        return custom.build_histogram_samples(
            custom.build_histograms(readings, self.spec(spark))
        )

    def size(self, spark: SparkSession, repository: Repository) -> DataFrame:
        """Count the statement's ``result_rows``, non-null ``readings`` and distinct ``series``."""
        return (
            self.rows(spark, repository)
            .groupBy("label_values")
            .agg(
                F.expr("count(*) as result_rows"), F.expr("count(reading) as readings")
            )
            .select(
                F.lit(self.name).alias("metric"),
                F.expr("coalesce(sum(result_rows), 0) as result_rows"),
                F.expr("coalesce(sum(readings), 0) as readings"),
                F.expr("count_if(readings > 0) as series"),
            )
        )


def build_statement_specs(
    spark: SparkSession, metrics: Sequence[StatementMetric]
) -> DataFrame:
    """Build a ``metric_specs`` table from ``metrics``, whose names must be unique."""
    names = [metric.name for metric in metrics]
    if not names or len(set(names)) < len(names):
        raise StatementError(f"expected metrics with different names, got {names}")
    return reduce(DataFrame.unionByName, (metric.spec(spark) for metric in metrics))
