"""Queries that apply each corpus operator to a full table and return auditable per-row results.

Every query takes ``(spark, folder)``, where ``folder`` contains ``<table>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmeter.llm import jaccard_join
from viewmeter.llm.capture_index import build_capture_index
from viewmeter.llm.decontamination import find_contamination
from viewmeter.llm.documents import extract_words
from viewmeter.llm.language_id import fit_languages, identify_languages
from viewmeter.llm.line_dedup import drop_common_lines
from viewmeter.llm.mixing import assign_cyclic_weights, plan_mix
from viewmeter.llm.pii import find_personal_data, fit_span_model
from viewmeter.llm.pii_rules import KINDS
from viewmeter.llm.quality import score_quality
from viewmeter.llm.substring_dedup import remove_repeated_spans
from viewmeter.llm.top_k import quantize_embeddings, top_k
from viewmeter.llm.warc import read_warc, write_warc
from viewmeter.llm.work import stored
from viewmeter.sources.scratch import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII spans per document. Per-kind counts and the digest cover rule-based spans only."""
    docs = read_table(spark, folder, "documents")
    rule_spans = F.filter("spans", lambda span: span["by_rule"])

    def count_rule_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return find_personal_data(docs, fit_span_model(docs)).select(
        "doc_id",
        *(count_rule_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(rule_spans)).cast("long").alias("n_added"),
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the corpus from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, fit_languages(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove word 13-grams that occur in an earlier document and summarise the remaining text."""
    deduped_docs = remove_repeated_spans(read_table(spark, folder, "documents"), k=13)
    kept_text = F.array_join(extract_words(F.col("kept_text")), " ")
    return deduped_docs.select(
        "doc_id", "n_words", "n_removed", F.sha2(kept_text, 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, up to two epochs."""
    docs = read_table(spark, folder, "documents")
    mix_plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.5, max_epochs=2
    )
    return mix_plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies as taken"
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to deduplicated WARC archives, read them back and build the merged index."""
    archive_path = f"{create_scratch_folder(spark, 'warc')}/archives"
    write_warc(read_table(spark, folder, "pages"), archive_path, min_revisit_bytes=100)
    return build_capture_index(read_warc(spark, archive_path)).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "position", "capture", "captures"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents linked by Jaccard similarity >= 0.85 on four-word shingles."""
    docs = read_table(spark, folder, "documents")
    components = jaccard_join.near_duplicate_groups(docs, words=4, similarity=0.85)
    return components.select("doc_id", "n_shingles", "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top ten inner-product matches for each embedding whose id is a multiple of 100."""
    vectors = stored(
        quantize_embeddings(read_table(spark, folder, "embeddings"), scale=1024)
    )
    return top_k(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for quality and toxicity, and flag whether to keep it.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    desired_labels = {"quality": True, "toxic": False}
    return score_quality(
        docs, labels, desired_labels, host=F.col("source"), path=F.col("lang")
    ).select(
        "doc_id", "keep", "quality_score", "quality_prior", "toxic_score", "toxic_prior"
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that occur in ten or more documents and summarise the remaining text."""
    deduped_docs = drop_common_lines(
        read_table(spark, folder, "documents"), min_documents=10
    )
    return deduped_docs.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )
