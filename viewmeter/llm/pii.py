"""Detect and redact email addresses, IP addresses, card numbers and phone numbers.

Rules detect the standard formats. A semi-Markov conditional random field then segments the
remaining text to find what the rules miss: spelled-out addresses, IPv6, national phone numbers, and
card numbers adjacent to other digits.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from viewmeter.llm.pii_examples import generate_weak_examples
from viewmeter.llm.pii_features import CUE_PATTERN
from viewmeter.llm.pii_rules import in_order, find_rule_spans
from viewmeter.llm.semi_crf import SpanModel
from viewmeter.llm.work import bounded_sample, stored
from viewmeter.sources.scratch import release_materialized

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_rule": pa.bool_(),
        }
    )
)
_SNIPPET_CHARS = 100


def fit_span_model(
    docs: DataFrame, num_examples: int = 6000, max_snippets: int = 4000
) -> SpanModel:
    """Train on ``num_examples`` weakly labelled texts, up to ``max_snippets`` from the corpus.

    Half of the snippets are taken around a document's first digit or @, so that the model sees the
    number formats typical of this corpus. Snippets are at most 100 characters and sampled by hash.
    """
    cue_position = F.regexp_instr("text", F.lit("[0-9@]"))
    raw_snippet = F.substr(
        "text",
        F.greatest(cue_position - _SNIPPET_CHARS // 3, F.lit(1)),
        F.lit(_SNIPPET_CHARS),
    )
    snippets = stored(
        docs.where("text is not null")
        .select(F.regexp_replace(raw_snippet, r"^\S*\s+|\s+\S*$", "").alias("snippet"))
        .distinct()
    )
    sample = bounded_sample(
        snippets, max_snippets // 2, F.col("snippet").rlike("[0-9@]")
    )
    release_materialized(snippets)
    return SpanModel.fit(
        generate_weak_examples([row.snippet for row in sample.collect()], num_examples)
    )


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a ``spans`` array of detected PII, with ``kind``, ``start``, ``end`` and ``by_rule``.

    Offsets are in code points and the end is exclusive. Spans are sorted by start, then kind. Model
    predictions never override or overlap a rule-based span, but spans from two rules may overlap.

    Only ``text`` is read, without truncation or a shuffle, so duplicate texts get the same spans.
    Null and empty texts have no spans. Empty input produces empty output.
    Other columns are preserved unless overwritten by an output column of the same name.
    """

    def detect_spans(text: str) -> list[tuple]:
        rule_spans = set(find_rule_spans(text))
        return [
            (*span, span in rule_spans)
            for span in in_order([*rule_spans, *model.decode(text, rule_spans)])
        ]

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def detect_spans_udf(texts: pa.Array) -> pa.Array:
        cue_mask = pc.match_substring_regex(texts, CUE_PATTERN).to_pylist()
        spans = [
            detect_spans(text.as_py()) if has_cue else []
            for text, has_cue in zip(texts, cue_mask)
        ]
        return pa.array(spans, _SPANS_TYPE)

    return docs.withColumn("spans", detect_spans_udf("text"))


def redact(annotated_docs: DataFrame) -> DataFrame:
    """Replace each span from :func:`find_personal_data` in ``text`` with a tag like ``<email>``."""

    def mask_spans(text: str | None, spans: list[dict]) -> str | None:
        parts, offset = [], 0
        for span in spans:
            if span["start"] >= offset:
                parts += [text[offset : span["start"]], f"<{span['kind']}>"]
            offset = max(offset, span["end"])
        return "".join([*parts, text[offset:]]) if spans else text

    return annotated_docs.withColumn(
        "text", F.udf(mask_spans, "string", useArrow=True)("text", "spans")
    )
