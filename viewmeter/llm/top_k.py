"""Exact top-k inner-product search with an impact-ordered index, evaluated score-at-a-time.

Based on Anh and Moffat, "Pruned Query Evaluation Using Pre-Computed Impacts", 2006. Each dimension
is a posting list, split into segments of equal quantised magnitude. A query accumulates the
highest-impact segments first and stops early once score bounds prune all but a few candidates.
Those are rescored exactly, so neither quantisation nor early stopping affects the result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LEVELS = 64
_MAX_EARLY_STOP_CHECKS = 8
# Rescoring this fraction of a shard is cheaper than reading postings to the next early-stop check.
_RESCORED_SHARE = 1 / 16
_ROUNDING_MARGIN = 1 + 1e-6
_LONG = np.iinfo(np.int64)
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


class ImpactIndex:
    """Posting lists for one shard of integer vectors, sorted by descending impact."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        values = np.ascontiguousarray(vectors.T, dtype=float)
        self._steps = np.maximum(np.abs(values).max(axis=1), 1) / _LEVELS
        levels = np.rint(values / self._steps[:, None]).astype(np.int8)
        depths = _LEVELS - np.abs(levels)
        self._rows = np.argsort(depths, axis=1, kind="stable")
        self._impacts = np.take_along_axis(levels, self._rows, axis=1).astype(float)
        self._sizes = np.array(
            [np.bincount(row, minlength=_LEVELS + 1)[:-1] for row in depths]
        )
        self._starts = np.pad(self._sizes.cumsum(axis=1), ((0, 0), (1, 0)))

    def _schedule(self, weights: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cumulative number of segments to read per list before each early-stop check."""
        contributions = np.outer(np.abs(weights), np.arange(_LEVELS, 0, -1))
        order = np.argsort(-contributions, axis=None)
        postings_read = self._sizes.ravel()[order].cumsum()
        for check in range(1, _MAX_EARLY_STOP_CHECKS):
            last_segment = order[
                np.searchsorted(
                    postings_read, postings_read[-1] * check // _MAX_EARLY_STOP_CHECKS
                )
            ]
            yield (contributions >= contributions.flat[last_segment]).sum(axis=1)
        yield np.full(len(weights), _LEVELS)

    def possible_members(self, query: np.ndarray, k: int) -> np.ndarray:
        """Return candidate row indices guaranteed to include the top ``k`` and any ties."""
        scores = np.zeros(len(self._vectors))
        if len(scores) <= k:
            return np.arange(len(scores))
        weights = query * self._steps
        dims = np.arange(len(query))
        cursors = np.zeros_like(dims)
        for depths in self._schedule(weights):
            stops = self._starts[dims, depths]
            for dim in np.flatnonzero((stops > cursors) & (weights != 0)).tolist():
                postings = slice(cursors[dim], stops[dim])
                np.add.at(
                    scores,
                    self._rows[dim, postings],
                    weights[dim] * self._impacts[dim, postings],
                )
            cursors = stops
            # The score error from each list is bounded by its next impact plus half a level.
            error_bound = _ROUNDING_MARGIN * np.abs(weights) @ (_LEVELS - depths + 0.5)
            candidates = np.flatnonzero(
                scores + error_bound >= np.partition(scores, -k)[-k] - error_bound
            )
            if len(candidates) <= k + _RESCORED_SHARE * len(scores):
                break
        return candidates

    def exact_scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        if _LEVELS * np.abs(query * self._steps).sum() < _LONG.max / 2:
            return self._vectors[rows] @ query
        unclipped_scores = self._vectors[rows].astype(object) @ query.astype(object)
        return unclipped_scores.clip(_LONG.min, _LONG.max).astype(np.int64)


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    has_value = np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _search_shard(shard: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    if not len(shard) or not len(queries):
        return _HITS_SCHEMA.empty_table()
    lengths = (
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (shard, queries)
    )
    n_dims = max(1, *lengths)
    index = ImpactIndex(_to_matrix(shard["vector"], n_dims))
    ids = shard["vec_id"].to_numpy()
    hits = []
    for query_id, query in zip(
        queries["vec_id"].to_numpy(), _to_matrix(queries["vector"], n_dims)
    ):
        candidates = index.possible_members(query, k + 1)
        candidates = candidates[ids[candidates] != query_id]
        scores = index.exact_scores(query, candidates)
        top_indices = np.lexsort((ids[candidates], ~scores))[:k]
        hits.append(
            (
                np.full(len(top_indices), query_id),
                ids[candidates[top_indices]],
                scores[top_indices],
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*hits)], schema=_HITS_SCHEMA
    )


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantise each ``vec_id``'s ``embedding`` to an integer ``vector`` using ``floor(scale * x)``.

    Rows are dropped if the id or the vector is null, or if a component is null, not finite, or
    overflows a long. Rows are deduplicated by id, keeping the lexicographically largest vector.
    """

    def apply_scale(x: Column) -> Column:
        return x.cast("double") * scale

    is_valid = F.forall("embedding", lambda x: F.abs(apply_scale(x)) < float(_LONG.max))
    return (
        embeddings.filter(F.isnotnull("vec_id") & is_valid)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(
            F.max(F.transform("embedding", lambda x: F.floor(apply_scale(x)))).alias(
                "vector"
            )
        )
    )


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_size: int = 16_384,
    block_size: int = 8192,
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by :func:`quantize_embeddings`, and are scanned
    twice. The score is the inner product, with missing components treated as zero, clamped to the
    range of a long. Ties are broken by the smaller id, and a query never matches its own id. If
    there are fewer than ``k`` other vectors, all are returned. Empty input produces empty output.
    Other columns are ignored.

    Each task searches one shard of about ``shard_size`` vectors for one block of about
    ``block_size`` queries. Both are hash-partitioned by id, so duplicate vectors do not cause skew.
    """
    partition_counts = {
        "shard": vectors.count() // shard_size + 1,
        "block": queries.count() // block_size + 1,
    }

    def group_by_tile(df: DataFrame, partition_col: str, replica_col: str):
        return df.select(
            "vec_id",
            "vector",
            F.pmod(F.xxhash64("vec_id"), F.lit(partition_counts[partition_col]))
            .cast("int")
            .alias(partition_col),
            F.explode(
                F.sequence(F.lit(0), F.lit(partition_counts[replica_col] - 1))
            ).alias(replica_col),
        ).groupBy("shard", "block")

    hits = (
        group_by_tile(vectors, "shard", "block")
        .cogroup(group_by_tile(queries, "block", "shard"))
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k),
            "query_id long, vec_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
