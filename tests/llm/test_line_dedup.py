from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    with_colliding_columns,
)
from viewmeter.llm.line_dedup import drop_common_lines

RESULT_COLUMNS = ("doc_id", "n_lines", "n_dropped", "kept_text")


def test_drops_lines_at_threshold_and_preserves_others(spark_as_if_large):
    texts = [
        "Menu\n  own line \n\ntwice\nÉté",
        "\t MENU \r\n\ntwice\ntwice\nété",
        "last\n\nmenu\v\nmenu\nÉTÉ",
        "menu ",
    ]
    result = drop_common_lines(documents(spark_as_if_large, texts), min_documents=3)
    expected = [
        (0, 5, 1, "  own line \n\ntwice\nÉté"),
        (1, 5, 1, "\ntwice\ntwice\nété"),
        (2, 5, 2, "last\n\nÉTÉ"),
        (3, 1, 0, "menu "),
    ]
    assert_rows_equal(result.select(*RESULT_COLUMNS), expected)


def test_keeps_lines_below_min_key_length(spark):
    docs = documents(spark, ["}\nfooter", "}\nfooter\n"])
    result = drop_common_lines(docs, min_documents=2, min_key_length=2)
    assert_rows_equal(
        result.select(*RESULT_COLUMNS), [(0, 2, 1, "}"), (1, 3, 1, "}\n")]
    )


def test_handles_edge_case_rows(spark):
    ids = [1, 1, 1, None, 2, 3, 4, 4]
    texts = ["a", "a", "a", "b\nc", None, "", "b", "d\nb"]
    result = drop_common_lines(
        with_colliding_columns(documents(spark, texts, ids), "n_lines"), 3
    )
    expected = [(1, 1, 0, "a")] * 3 + [(None, 2, 1, "c"), (2, 1, 0, ""), (3, 1, 0, "")]
    assert_rows_equal(
        result.select(*RESULT_COLUMNS), [*expected, (4, 1, 1, ""), (4, 2, 1, "d")]
    )
    assert_colliding_columns_preserved(result.collect())


def test_drops_alternating_lines_from_very_long_text(spark):
    unique_lines = [f"line {i}" for i in range(100_000)]
    docs = documents(spark, ["\nad\n".join(unique_lines), "ad"])
    result = drop_common_lines(docs, min_documents=2).filter("kept_text != ''")
    assert_rows_equal(
        result.select(*RESULT_COLUMNS), [(0, 199_999, 99_999, "\n".join(unique_lines))]
    )
