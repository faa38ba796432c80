"""Five-stage pipeline that turns raw documents into a training mix.

Each stage consumes the full output of the previous one. A stage takes ``(spark, docs, sf_dir)``,
where ``sf_dir`` is the input table directory. It reads the five ``documents`` columns and ignores
any others. All columns are nullable, texts are never truncated, and empty input produces empty
output. Each stage documents how it handles edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmeter.llm.decontamination import find_contamination
from viewmeter.llm.documents import WORD_PATTERN
from viewmeter.llm.jaccard_join import drop_near_duplicates
from viewmeter.llm.language_id import fit_languages, has_letter, identify_languages
from viewmeter.llm.line_dedup import drop_common_lines
from viewmeter.llm.mixing import assign_cyclic_weights, plan_mix, explode_copies
from viewmeter.llm.queries import SOURCE_WEIGHTS, read_table
from viewmeter.llm.work import stored
from viewmeter.sources.scratch import release_materialized

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below ``MIN_LANGUAGE_SCORE``.

    The model is trained on the documents' own language labels. If there are no labels, every text
    containing a letter is kept. Duplicate rows are either all kept or all dropped.
    """
    docs = docs.select(COLUMNS)
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(has_letter())
    predictions = identify_languages(docs, model)
    return predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and drop documents this leaves blank.

    ``n_chars`` is recomputed for modified texts. Rows with no lines removed, including those with
    null text, are unchanged.
    """
    is_modified = F.col("n_dropped") > 0
    kept_text = F.col("kept_text")
    return (
        drop_common_lines(docs.select(COLUMNS), min_documents=10)
        .filter(~is_modified | kept_text.rlike(WORD_PATTERN))
        .withColumn(
            "n_chars",
            F.when(is_modified, F.length(kept_text)).otherwise(F.col("n_chars")),
        )
        .withColumn("text", F.when(is_modified, kept_text).otherwise(F.col("text")))
        .select(COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per connected component.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    Duplicate rows collapse to one. Null and empty texts match nothing and are kept.
    """
    return drop_near_duplicates(docs.select(COLUMNS), words=5, similarity=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Null and empty texts are kept.
    """
    scored = find_contamination(docs, read_table(spark, sf_dir, "benchmark"), window=10)
    return scored.filter(~F.col("contaminated")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice to match the source weights, numbering the copies in ``copy``.

    A null source is treated as its own source. Null and empty texts are never sampled.
    """
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.5, max_epochs=2
    )
    return explode_copies(plan).select(*COLUMNS, "copy")


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``documents``, materializing each stage to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in PIPELINE_STAGES:
        docs = stored(stage(spark, docs, sf_dir))
        release_materialized(*previous_outputs)
        previous_outputs = [docs]
    return docs
