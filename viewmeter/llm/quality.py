"""Score document quality from both text and site using hierarchical empirical Bayes.

A label's rate varies between hosts around a global mean, and between the paths of a host around
the host's rate. Both variances are estimated from the corpus by nested analysis of variance, as in
Jewell's hierarchical credibility model (1975). A path with many documents stays close to its
observed rate, a sparse path is shrunk towards its host, and a sparse host towards the global mean.
The resulting rate is used as a prior and updated with evidence from the document's own text.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmeter.llm.documents import document_key, join_document_results
from viewmeter.llm.quality_evidence import fit_text_classifier
from viewmeter.llm.work import bounded_sample, stored
from viewmeter.operators.skew import lookup_join

# Clip rates away from 0 and 1 so that text evidence can always outweigh a site's prior.
_MIN_RATE = 0.01


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's host and first path segment; both are null if it cannot be parsed."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return F.regexp_replace(F.lower(host), r"^www\.", ""), F.regexp_extract(
        path, "^/([^/]*)/", 1
    )


def _estimate_variance_components(path_stats: DataFrame) -> DataFrame:
    """Estimate each label's ``mean`` and variance components.

    These are within-path (``within``), between-path (``of_paths``) and between-host (``of_hosts``).
    """
    host_stats = path_stats.groupBy("host").agg(
        *(F.sum(name).alias(name) for name in ("n", "total", "squares")),
        F.expr("count(*) as paths"),
        F.expr("sum(total * total / n) as path_fit"),
        F.expr("sum(n * n) as pairs"),
    )
    label_stats = host_stats.groupBy(F.col("host.label").alias("label")).agg(
        *(F.sum(name).alias(name) for name in host_stats.columns[1:]),
        F.expr("count(*) as hosts"),
        F.expr("sum(total * total / n) as host_fit"),
        F.expr("sum(pairs / n) as path_size"),
        F.expr("sum(n * n) as host_pairs"),
    )
    within_variance = "if(n > paths, (squares - path_fit) / (n - paths), squares / n - pow(total / n, 2))"
    path_variance = "(path_fit - host_fit - (paths - hosts) * within) / (n - path_size)"
    host_variance = """(host_fit - total * total / n - (hosts - 1) * within
        - of_paths * (path_size - pairs / n)) / (n - host_pairs / n)"""
    return (
        label_stats.withColumn("within", F.expr(f"greatest({within_variance}, 1e-6)"))
        .withColumn(
            "of_paths", F.expr(f"if(paths > hosts, greatest({path_variance}, 0), 0)")
        )
        .withColumn(
            "of_hosts", F.expr(f"if(hosts > 1, greatest({host_variance}, 0), 0)")
        )
        .selectExpr("label", "total / n as mean", "within", "of_paths", "of_hosts")
    )


def estimate_site_priors(observations: DataFrame) -> DataFrame:
    """Add the global ``mean`` of ``y`` and ``prior``, its posterior mean for the row's path.

    Input rows have a ``document``, a ``label`` index, a ``host``, a ``path`` and the value ``y``.
    Priors are leave-one-out: a row's own observation is excluded from its prior.
    """
    keyed = observations.withColumn(
        "site", F.struct(F.struct("label", "host").alias("host"), "path")
    )
    path_stats = stored(
        keyed.groupBy("site")
        .agg(
            *map(
                F.expr,
                ("double(count(*)) as n", "sum(y) as total", "sum(y * y) as squares"),
            )
        )
        .selectExpr("*", "site.host", "site.host.label")
    )
    # Safe to broadcast: there is one row per label regardless of corpus size.
    variances = F.broadcast(stored(_estimate_variance_components(path_stats)))
    path_stats = path_stats.join(variances, "label").selectExpr(
        "*", "n / (within + n * of_paths) as weight"
    )
    host_stats = path_stats.groupBy("host").agg(
        F.expr("sum(weight) as host_weight"),
        F.expr("sum(weight * total / n) as host_total"),
    )
    # Estimate each path's prior mean and variance from the corpus and the host's other paths.
    shrinkage = "(1 + of_hosts * (host_weight - weight))"
    site_stats = lookup_join(path_stats, stored(host_stats), "host", "site").selectExpr(
        *("site", "n", "total", "mean", "within"),
        f"(mean + of_hosts * (host_total - weight * total / n)) / {shrinkage} as expected",
        f"of_paths + of_hosts / {shrinkage} as doubt",
    )
    prior = "(doubt * (total - y) + within * expected) / (doubt * (n - 1) + within) as prior"
    joined = lookup_join(keyed, stored(site_stats), "site", "document")
    return joined.selectExpr(*observations.columns, "mean", prior)


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def _logit(rate_col: str) -> Column:
    clipped = F.least(F.greatest(rate_col, F.lit(_MIN_RATE)), F.lit(1 - _MIN_RATE))
    return F.log(clipped / (1 - clipped))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    desired_labels: Mapping[str, bool],
    host: Column,
    path: Column,
    max_documents: int = 20_000,
) -> DataFrame:
    """Add ``<label>_score`` and ``<label>_prior`` for each of ``desired_labels``, plus ``keep``.

    ``labels`` has ``doc_id`` and one 0/1 column per label. ``desired_labels`` maps each label to
    whether a good document should have it. The score is the posterior probability of 1, and the
    prior is the rate for the document's ``host`` and ``path``. ``keep`` is true unless a score is
    on the undesired side of 0.5. The text classifier is fitted on the full vocabulary of at most
    ``max_documents`` labelled rows. Site rates include every document, using its label if available
    and the classifier's prediction otherwise.

    Null texts are treated as empty and long texts are not truncated. A null host or path is a valid
    site key. Null labels and labels with null IDs are ignored, duplicate labels are averaged, and
    duplicate rows count once. Without labels, all scores are 0.5 and all rows are kept.
    Documents with a null ``doc_id`` are scored normally. Empty input produces empty output.
    Other columns are preserved unless overwritten by an output column of the same name.
    """
    label_cols = [f"label_{index}" for index in range(len(desired_labels))]
    label_means = (
        F.avg(F.col(label).cast("double")).alias(name)
        for label, name in zip(desired_labels, label_cols)
    )
    doc_labels = stored(
        labels.filter("doc_id is not null").groupBy("doc_id").agg(*label_means)
    )
    # Broadcast at most max_documents label rows to select the training texts without a shuffle.
    sampled_labels = bounded_sample(doc_labels, max_documents)
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    log_odds = fit_text_classifier(stored(labelled_docs), label_cols, max_documents)

    join_key = F.struct(
        host.alias("host"), path.alias("path"), document_key().alias("key")
    )
    text_scores = docs.select(
        join_key.alias("document"), "doc_id", log_odds.alias("log_odds")
    )
    observations = stored(
        stored(text_scores)
        .dropDuplicates(["document"])
        .join(doc_labels, "doc_id", "left")
        .select("*", F.posexplode("log_odds").alias("label", "evidence"))
        .withColumn(
            "y",
            F.coalesce(
                F.array(*label_cols)[F.col("label")], _sigmoid(F.col("evidence"))
            ),
        )
        .select("document", "document.host", "document.path", "label", "evidence", "y")
    )
    score = _sigmoid(F.col("evidence") + _logit("prior") - _logit("mean"))
    aggregations = {
        f"{label}_{name}": F.max(F.when(F.col("label") == index, value))
        for index, label in enumerate(desired_labels)
        for name, value in (("score", score), ("prior", F.col("prior")))
    }
    scores = estimate_site_priors(observations).groupBy("document")
    scores = stored(
        scores.agg(*(value.alias(name) for name, value in aggregations.items()))
    )

    def build_result(matched: Column) -> Column:
        keep_conditions = (
            (
                matched[f"{label}_score"] >= 0.5
                if is_desired
                else matched[f"{label}_score"] <= 0.5
            )
            for label, is_desired in desired_labels.items()
        )
        columns = (matched[name].alias(name) for name in aggregations)
        return F.struct(*columns, reduce(and_, keep_conditions).alias("keep"))

    return join_document_results(docs, scores, build_result, join_key)
