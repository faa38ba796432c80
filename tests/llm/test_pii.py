"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    with_colliding_columns,
)
from viewmeter.llm import queries
from viewmeter.llm.pii import find_personal_data, fit_span_model, redact
from viewmeter.llm.pii_examples import generate_weak_examples
from viewmeter.llm.pii_rules import KINDS, find_rule_spans
from viewmeter.llm.semi_crf import viterbi_decode, compute_marginals

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def enumerate_segmentations(scores, transitions, start=0, state=4):
    """Yield ``(score, entities)`` for every segmentation into entities and non-entity tokens."""
    if start == len(scores):
        yield 0.0, []
        return
    yield from enumerate_segmentations(scores, transitions, start + 1)
    for offset, kind in np.argwhere(np.isfinite(scores[start])):
        span_score = scores[start, offset, kind] + transitions[state, kind]
        for score, rest in enumerate_segmentations(
            scores, transitions, start + offset + 1, kind
        ):
            yield span_score + score, [(start, offset, kind, state), *rest]


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    return queries.read_table(spark, str(data_dir / "sf0.01"), "documents")


@pytest.fixture(scope="module")
def model(corpus):
    return fit_span_model(corpus.filter("doc_id < 300"))


def test_optimized_rules_match_reference_patterns():
    rng = random.Random(0)
    parts = [
        "a",
        "@",
        ".",
        "_",
        "-",
        " ",
        "+",
        "(",
        "é",
        "٣",
        "0",
        "25",
        "1.",
        "256",
        "4111 1111",
    ]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randrange(30)))
        assert find_rule_spans(text) == find_reference_spans(text)


@pytest.mark.parametrize("seed", range(5))
def test_marginals_and_viterbi_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(-1, 2, (6, 3, 4))
    transitions = rng.normal(0, 2, (5, 4))
    scores[np.add.outer(range(6), range(3)) >= 6] = -np.inf
    scores[rng.random(scores.shape) < 0.6] = -np.inf
    paths = list(enumerate_segmentations(scores, transitions))
    normalizer = sum(np.exp(score) for score, _ in paths)
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for score, path in paths:
        for start, offset, kind, state in path:
            marginals[start, offset, kind] += np.exp(score) / normalizer
            transition_counts[state, kind] += np.exp(score) / normalizer
    actual_marginals, actual_counts = compute_marginals(scores[None], transitions)
    assert actual_marginals[0] == pytest.approx(
        marginals
    ) and actual_counts == pytest.approx(transition_counts)

    candidates = np.argwhere(np.isfinite(scores)).tolist()
    entities = [
        (start, start + offset + 1, kind, scores[start, offset, kind])
        for start, offset, kind in candidates
    ]
    decoded = [
        (start, end - start - 1, kind)
        for start, end, kind, _ in viterbi_decode(entities, transitions)
    ]
    assert decoded == [entity[:3] for entity in max(paths)[1]]


def test_model_without_rules_is_accurate_on_held_out_texts(model, corpus):
    texts = [row.text for row in corpus.filter("doc_id >= 300").collect()]
    for examples in (
        [(text, find_rule_spans(text)) for text in texts],
        generate_weak_examples([], 500, seed=1),
    ):
        expected = {
            (n, span) for n, (_, spans) in enumerate(examples) for span in spans
        }
        predicted = {
            (n, span)
            for n, (text, _) in enumerate(examples)
            for span in model.decode(text)
        }
        assert len(expected) > 30 and len(expected & predicted) >= 0.95 * len(
            expected | predicted
        )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Write to kim [at] example [dot] org soon.",
            [("email", "kim [at] example [dot] org")],
        ),
        ("Call (415) 555-0199, please.", [("phone", "(415) 555-0199")]),
        (
            "The host 2001:db8::8a2e:370:7334 is down.",
            [("ip", "2001:db8::8a2e:370:7334")],
        ),
        (
            "Cards 4111111111111111 5555555555554444 expired.",
            [("card", "4111111111111111"), ("card", "5555555555554444")],
        ),
        (
            "Order 4111111111111112 of 2024-05-17 cost $1,299.00 at 10:30, version 3.2.1.",
            [],
        ),
        ("Look at the dot on page 12.", []),
        (" ".join(map(str, range(1990, 2010))), []),
    ],
)
def test_model_detects_pii_missed_by_rules(model, text, expected):
    assert find_rule_spans(text) == []
    assert [
        (kind, text[start:end]) for kind, start, end in model.decode(text)
    ] == expected


def test_handles_edge_case_rows(spark, model):
    long_text = "a" * 300_000 + " " + "7" * 300_000 + " word" * 50_000 + " @ end "
    texts = [
        None,
        "",
        "😀 10.0.0.1",
        "😀 10.0.0.1",
        "+4222222222222!",
        long_text + "kim@example.org",
    ]
    docs = with_colliding_columns(
        documents(spark, texts, [1, None, 2, 2, 3, 4]), "spans"
    )
    rows = redact(find_personal_data(docs, model)).collect()
    assert [[tuple(span)[:3] for span in row.spans] for row in rows] == [
        *([], [], [("ip", 2, 10)], [("ip", 2, 10)]),
        [("phone", 0, 14), ("card", 1, 14)],
        [("email", len(long_text), len(long_text) + 15)],
    ]
    assert [row.text for row in rows] == [
        None,
        "",
        *["😀 <ip>"] * 2,
        "<phone>!",
        long_text + "<email>",
    ]
    assert_colliding_columns_preserved(rows)


def test_report_includes_all_base_spans_without_false_positives(
    spark, data_dir, corpus
):
    report = queries.personal_data(spark, str(data_dir / "sf0.01"))
    rows = report.join(corpus, "doc_id").collect()
    assert len(rows) == 1000
    for row in rows:
        base_spans = find_reference_spans(row.text)
        serialized = [f"{kind}:{start}:{end}" for kind, start, end in base_spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        spans = re.findall(r"(\w+):(\d+):(\d+)", row.spans)
        assert (
            set(serialized) <= set(map(":".join, spans))
            and len(spans) == len(base_spans) + row.n_added
        )
        # This corpus contains only standard PII formats, which the rules miss when adjacent
        # values run together.
        for kind, start, end in spans:
            mention = row.text[int(start) : int(end)]
            assert (kind, 0, len(mention)) in find_reference_spans(mention)
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            sum(span[0] == kind for span in base_spans) for kind in KINDS
        ]
