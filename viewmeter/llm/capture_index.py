"""Merge the sorted indexes of multiple web archives into one capture history per URL.

Each archive yields a run of captures sorted by URL key and time. Spark range-partitions the
captures into partitions of bounded size, and each task merges its slice of every run with a loser
tree. Partition boundaries can fall within one URL's captures, so hot URLs do not cause skew.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmeter.llm.work import estimate_partition_count, stored
from viewmeter.operators.skew import lookup_join

_SORT_COLUMNS = ("url_key", "fetched_at", "page_id", "archive", "offset")
_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?"
    r"(?P<host>[^/?#]*?)(?::80|:443|(?P<port>:\d+))?(?=[/?#]|\Z)"
    r"(?P<path>[^?#]*)\??(?P<query>[^#]*)"
)


def url_key(url: str | None) -> str:
    """Canonicalize a URL to a SURT-style key that sorts by domain; return '' for null.

    ``https://www.Example.org/a/?y=1&x=2#top`` becomes ``org,example)/a?x=2&y=1``.
    """
    if url is None:
        return ""
    host, port, path, query = _URL_PATTERN.match(url.lower()).groups("")
    sorted_query = "&".join(sorted(filter(None, query.split("&"))))
    reversed_host = ",".join(reversed(host.strip(".").split(".")))
    return f"{reversed_host}{port}){path.rstrip('/') or '/'}{'?' if sorted_query else ''}{sorted_query}"


def _sort_key(
    key: str, time: object, page_id: int | None, archive: str, offset: int
) -> tuple:
    """Return a sort key matching Spark's ordering of ``_SORT_COLUMNS``, with null page IDs first."""
    return key, time, page_id is not None, page_id or 0, archive, offset


def build_sorted_run(captures: Iterable[dict]) -> list[dict]:
    """Sort one archive's captures in index order and add their position as ``run_place``."""
    sorted_captures = sorted(
        captures, key=lambda capture: _sort_key(*map(capture.get, _SORT_COLUMNS))
    )
    return [
        capture | {"run_place": position}
        for position, capture in enumerate(sorted_captures)
    ]


def loser_tree_merge[Entry](runs: Sequence[Iterable[Entry]]) -> Iterator[Entry]:
    """Merge k sorted runs with log k comparisons per entry (Knuth, volume 3, section 5.4.1).

    Each internal node stores the run that lost its comparison, so the winning run's next entry is
    compared only along the path from its leaf to the root.
    """
    if not runs:
        return
    num_runs = len(runs)
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]

    def has_smaller_head(i: int, j: int) -> bool:
        return heads[i] is not None and (heads[j] is None or heads[i] < heads[j])

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in reversed(range(1, num_runs)):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if has_smaller_head(right, left) else (left, right)
        )
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if has_smaller_head(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted runs in one range partition and renumber ``run_place`` in merged order."""
    if not (buffered_batches := list(batches)):
        return
    table = pa.Table.from_batches(buffered_batches)
    sort_keys = map(_sort_key, *(table[name].to_pylist() for name in _SORT_COLUMNS))
    entries = zip(sort_keys, table["archive"].to_pylist(), range(len(table)))
    runs = [list(run) for _, run in groupby(entries, key=lambda entry: entry[1])]
    merged = table.take([row_index for _, _, row_index in loser_tree_merge(runs)])
    column_index = table.schema.get_field_index("run_place")
    yield from merged.set_column(
        column_index, "run_place", [range(len(table))]
    ).to_batches()


def build_capture_index(runs: DataFrame, range_size: int = 100_000) -> DataFrame:
    """Build a globally ordered index of the captures from ``read_warc``, without payloads.

    ``position`` is the global row number, ordered by URL key, time, page ID (nulls first), archive
    and offset. ``capture`` is the row number within a URL key, and ``captures`` is that key's row
    count. Both row numbers start at 1. Each task holds about ``range_size`` captures in memory.
    Empty input produces an empty result.
    """
    runs = stored(runs.drop("payload"))
    partitioned_runs = (
        runs.repartitionByRange(
            estimate_partition_count(runs, runs.count(), range_size), *_SORT_COLUMNS
        )
        .sortWithinPartitions("archive", "run_place")
        .withColumn("range", F.spark_partition_id())
    )
    merged = stored(partitioned_runs.mapInArrow(_merge_range, partitioned_runs.schema))
    partition_sizes = dict(merged.groupBy("range").count().collect())
    partition_starts = accumulate(
        (partition_sizes.get(n, 0) for n in range(max(partition_sizes, default=0))),
        initial=1,
    )
    position = F.expr(
        f"array({', '.join(f'{start}L' for start in partition_starts)})[range] + run_place"
    )
    index = merged.withColumn("position", position).drop("range", "run_place")
    url_stats = index.groupBy("url_key").agg(
        F.min("position").alias("first"), F.count("*").alias("captures")
    )
    return lookup_join(index, stored(url_stats), "url_key", "position").select(
        *index.columns,
        (F.col("position") - F.col("first") + 1).alias("capture"),
        "captures",
    )
