"""Group near duplicates with an exact self-join on the Jaccard similarity of word shingles.

1. Identical shingle sets are deduplicated, and sets with too many unshared shingles are pruned.
2. The rest are partitioned into bounded shards, with similar sets mostly co-located. Each shard is
   an inverted index in which DivideSkip finds the sets that have the required overlap with a query.
3. Every set queries its own shard and any others that contain one of its prefix shingles. A
   cross-shard query is called a *visit*, and its target shard the *host*.
4. The resulting links are merged into connected components.

Pairs already known to be connected need no comparison. Each set therefore first queries only its
most promising remote shard, which connects large clusters of near duplicates in linear time. A
second pass then runs every cross-shard query that could still link two different components.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmeter.llm.divide_skip import InvertedIndex
from viewmeter.llm.documents import (
    document_key,
    unique_column_name,
    join_document_results,
)
from viewmeter.llm.shingle_sets import build_shingle_sets
from viewmeter.llm.work import estimate_partition_count, salt_groups, stored
from viewmeter.operators.graph import find_connected_components
from viewmeter.operators.skew import lookup_join
from viewmeter.sources.scratch import release_materialized

# Fixed per-set overhead in a task, measured in shingles.
_SET_OVERHEAD = 64


def _set_weight() -> Column:
    return F.col("size") + _SET_OVERHEAD


def _search_shard(sets: pa.Table, similarity: Fraction, exhaustive: bool) -> pa.Table:
    """Search one shard and return the sets that have a match.

    Each row has the set's ``label``, the minimum label connected to it in this task (``joined``),
    and the number of ``links`` found.
    """
    sets = sets.sort_by("visitor")
    n_indexed = sets["visitor"].to_pylist().count(False)
    tokens = [np.frombuffer(shared, np.uint64) for shared in sets["shared"].to_pylist()]
    sizes, copies, labels = (
        sets[name].to_numpy() for name in ("size", "copies", "label")
    )
    roots = labels.copy()
    link_counts = np.zeros(len(sets), np.int64)
    index = InvertedIndex(tokens[:n_indexed])
    for query_id in np.flatnonzero(sets["asks"].to_numpy()).tolist():
        candidate_mask = bytearray(n_indexed)
        mask_view = np.frombuffer(candidate_mask, bool)
        mask_view[:query_id] = True
        mask_view &= exhaustive | (roots[:n_indexed] != roots[query_id])
        overlap_ratio = similarity / (1 + similarity)
        min_overlap = -(
            -overlap_ratio.numerator
            * (sizes[:n_indexed] + sizes[query_id])
            // overlap_ratio.denominator
        )
        for match_id in index.search(tokens[query_id], min_overlap, candidate_mask):
            link_counts[query_id] += copies[match_id]
            link_counts[match_id] += copies[query_id]
            low, high = sorted((roots[query_id], roots[match_id]))
            if low != high:
                roots[roots == high] = low
                mask_view &= exhaustive | (roots[:n_indexed] != low)
    results = pa.table(
        {"set": sets["set"], "label": labels, "joined": roots, "links": link_counts}
    )
    return results.filter(link_counts > 0)


class _ShardedSets:
    """Distinct shingle sets split into shards, with the prefix postings used to route queries."""

    def __init__(self, shingle_sets: DataFrame, similarity: Fraction, capacity: int):
        payload_cols = ("size", "shared", "anchor", "prefix", "n_shared")
        distinct_sets = stored(
            shingle_sets.filter("digest is not null")
            .groupBy("digest")
            .agg(
                F.count("*").alias("copies"),
                F.min(
                    F.struct(F.isnull("document.id").alias("last"), "document")
                ).alias("first"),
                *(F.any_value(name).alias(name) for name in payload_cols),
            )
            .withColumn("set", F.monotonically_increasing_id())
        )
        # Use smaller shards for small inputs so that one cluster does not create a straggler task.
        total_weight = distinct_sets.agg(F.sum(_set_weight())).first()[0] or 1
        self._similarity = similarity
        self._capacity = total_weight / estimate_partition_count(
            distinct_sets, total_weight, capacity
        )
        self.sets = stored(
            self._split(distinct_sets, "anchor").withColumn(
                "shard", F.xxhash64("anchor", "part")
            )
        )
        release_materialized(distinct_sets)
        # Positional filter: tokens before the rarest one two sets share cannot add to the overlap.
        # ``reach`` is the largest candidate size for which the remaining tokens would still suffice.
        overlap_ratio = similarity / (1 + similarity)
        reach_expr = f"(n_shared - place) * {overlap_ratio.denominator} div {overlap_ratio.numerator} - size as reach"
        self._postings = self.sets.select(
            "*", F.posexplode("prefix").alias("place", "token")
        ).selectExpr("set", "shard", "token", "size", reach_expr)

    def _split(self, sets: DataFrame, key: str) -> DataFrame:
        return salt_groups(sets, key, "set", _set_weight(), self._capacity)

    def promising_visits(self) -> DataFrame:
        """Route each ``set`` to the remote ``host`` where one of its prefix tokens occurs most."""
        token_counts = self._postings.groupBy("token", "shard").count()
        top_shards = stored(
            token_counts.groupBy("token").agg(
                F.max(F.struct("count", "shard")).alias("best")
            )
        )
        return (
            lookup_join(self._postings, top_shards, "token", "set")
            .filter("best.shard != shard")
            .groupBy("set")
            .agg(F.max("best")["shard"].alias("host"))
        )

    def necessary_visits(self, ranks: DataFrame) -> DataFrame:
        """Route each ``set`` to every remote ``host`` that may have a match of higher ``rank``."""
        postings = stored(self._postings.join(ranks, "set"))
        bound_aggs = {"rank": F.max, "size": F.min, "reach": F.max}
        shard_bounds = stored(
            postings.groupBy("token", F.col("shard").alias("host")).agg(
                *(
                    agg_fn(name).alias(f"their_{name}")
                    for name, agg_fn in bound_aggs.items()
                )
            )
        )
        global_bounds = shard_bounds.groupBy("token").agg(
            *(
                agg_fn(f"their_{name}").alias(f"their_{name}")
                for name, agg_fn in bound_aggs.items()
            )
        )
        candidate_filter = (
            "rank < their_rank and size <= their_reach and their_size <= reach"
        )
        # Prefilter so that most sets with a common token are not joined to all of its shards.
        candidates = lookup_join(
            postings, stored(global_bounds), "token", "set"
        ).filter(candidate_filter)
        return (
            lookup_join(
                candidates.select(postings.columns),
                shard_bounds,
                "token",
                "set",
                sample_from=postings,
            )
            .filter(f"{candidate_filter} and host != shard")
            .select("set", "host")
            .distinct()
        )

    def search(
        self,
        labelled_sets: DataFrame,
        routes: DataFrame,
        at_home: bool,
        exhaustive: bool = False,
    ) -> DataFrame:
        """Run the cross-shard queries in ``routes``, plus own-shard queries if ``at_home`` is set.

        ``labelled_sets`` is :attr:`sets` with a ``label`` shared by sets known to be connected.
        A shard with many incoming queries is replicated to bound the queries per task.
        """
        payload_cols = ("set", "label", "size", "copies", "shared")
        remote_queries = stored(
            labelled_sets.join(routes, "set").select("host", *payload_cols)
        )
        salted_queries = self._split(remote_queries, "host")
        replica_counts = stored(salted_queries.select("host", "parts").distinct())
        indexed_sets = lookup_join(
            labelled_sets.select(F.col("shard").alias("host"), *payload_cols),
            replica_counts,
            "host",
            "set",
            "left" if at_home else "inner",
        ).withColumn("part", F.expr("explode(sequence(0L, coalesce(parts, 1) - 1))"))
        columns = ("host", "part", *payload_cols)
        tasks = (
            indexed_sets.selectExpr(
                *columns, "false as visitor", f"part = 0 and {at_home} as asks"
            )
            .union(salted_queries.selectExpr(*columns, "true", "true"))
            # Range partitioning balances uneven shards; hash partitioning would add random skew.
            .repartitionByRange("host", "part")
            .groupBy("host", "part")
        )
        similarity = self._similarity
        matches = stored(
            tasks.applyInArrow(
                lambda sets: _search_shard(sets, similarity, exhaustive),
                "set long, label long, joined long, links long",
            )
        )
        release_materialized(remote_queries)
        return matches


def _merge_labels(labels: DataFrame, matches: DataFrame) -> DataFrame:
    """Replace each label with the minimum label connected to it through ``matches``."""
    roots = find_connected_components(matches, "label", "joined").withColumnRenamed(
        "node", "label"
    )
    relabelled = lookup_join(labels, roots, "label", "set", "left")
    return stored(
        relabelled.withColumn("label", F.coalesce("root", "label")).drop("root")
    )


def _find_connected_components(sharded: _ShardedSets, count_links: bool) -> DataFrame:
    """Map each set's ``digest`` to the ``first`` document of its connected component."""
    singletons = sharded.sets.withColumn("label", F.col("set"))
    labels = singletons.select("set", "label", "digest", "copies", "first")
    if count_links:
        routes = sharded.necessary_visits(singletons.selectExpr("set", "shard as rank"))
        matches = sharded.search(singletons, routes, at_home=True, exhaustive=True)
        link_counts = matches.groupBy("set").agg(F.sum("links").alias("n_links"))
        labels = labels.join(link_counts, "set", "left")
        labels = labels.withColumn(
            "n_links", F.expr("copies - 1 + coalesce(n_links, 0)")
        )
    else:
        labels = _merge_labels(
            labels, sharded.search(singletons, sharded.promising_visits(), at_home=True)
        )
        # Rank by component size so that the smaller component issues the queries.
        sizes = lookup_join(
            labels, stored(labels.groupBy("label").count()), "label", "set"
        )
        routes = sharded.necessary_visits(
            sizes.selectExpr("set", "struct(count, label) as rank")
        )
        labelled_sets = sharded.sets.join(labels.select("set", "label"), "set")
        matches = sharded.search(labelled_sets, routes, at_home=False)
    labels = _merge_labels(labels, matches)
    representatives = stored(
        labels.groupBy("label").agg(F.min("first")["document"].alias("first"))
    )
    return stored(lookup_join(labels.drop("first"), representatives, "label", "set"))


def _assign_duplicate_groups(
    docs: DataFrame,
    words: int,
    similarity: float,
    count_links: bool = False,
    shard_shingles: int = 1 << 19,
    group_bytes: int = 2 << 20,
) -> DataFrame:
    """Return each ``document`` with its set's ``size`` and the ``first`` document of its group."""
    if words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingles need a word, and similarity must be above 0 and at most 1"
        )
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    shingle_sets = stored(build_shingle_sets(docs, words, threshold, group_bytes))
    sharded = _ShardedSets(shingle_sets, threshold, shard_shingles)
    components = _find_connected_components(sharded, count_links)
    documents = shingle_sets.select("document", "size", "digest")
    singletons = documents.filter("digest is null").withColumn(
        "first", F.col("document")
    )
    clustered = lookup_join(
        documents.filter("digest is not null"), components, "digest", "document"
    )
    assignments = stored(clustered.unionByName(singletons, allowMissingColumns=True))
    release_materialized(shingle_sets, sharded.sets, components)
    return assignments


def near_duplicate_groups(
    docs: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    count_links: bool = False,
    **sizes: int,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the connected component.

    A document's set contains its distinct ASCII-lowercased shingles of ``words`` words, or its
    whole text if that is shorter. Two documents are linked if the Jaccard similarity of their sets
    is greater than or equal to ``similarity``. Texts are never truncated, and no link is missed.
    ``count_links`` adds ``n_links``, which requires comparing all pairs in a near-duplicate cluster.

    Null and empty texts have no shingles and never match. Duplicate rows count as one document.
    ``component_id`` is null only if all ids in the component are. Empty input produces empty output.
    Other columns pass through unless overwritten by a result column of the same name.

    ``shard_shingles`` and ``group_bytes`` limit the data per task and never affect the result.
    """

    def build_result(group: Column) -> Column:
        link_cols = (
            [F.coalesce(group["n_links"], F.lit(0)).alias("n_links")]
            if count_links
            else []
        )
        return F.struct(
            group["size"].alias("n_shingles"),
            group["first"]["id"].alias("component_id"),
            *link_cols,
        )

    return join_document_results(
        docs,
        _assign_duplicate_groups(docs, words, similarity, count_links, **sizes),
        build_result,
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, similarity: float = 0.8, **sizes: int
) -> DataFrame:
    """Keep one row with the smallest id from each group of :func:`near_duplicate_groups`."""
    key_col = unique_column_name(docs, "document")
    representatives = _assign_duplicate_groups(docs, words, similarity, **sizes).filter(
        "document = first"
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(
            representatives.select(F.col("document").alias(key_col)),
            key_col,
            "left_semi",
        )
        .dropDuplicates([key_col])
        .drop(key_col)
    )
