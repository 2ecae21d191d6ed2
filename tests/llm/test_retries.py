"""Test that retrying partially completed tasks, as after an executor loss, does not change results."""

import pytest
from pyspark import TaskContext

from tests.comparison import assert_same_rows
from tests.llm import texts
from tripmart.llm import line_dedup, near_dedup, substring_dedup, warc

ARTICLE = texts.make_prose("article", 300)
DOCUMENTS = [
    (
        n,
        (
            texts.apply_random_edits(ARTICLE, n, n % 4)
            if n % 2
            else texts.make_prose(n, 200)
        ),
    )
    for n in range(24)
]


def fail_first_attempt(df):
    """Return the same rows, but make each task fail on its first attempt after yielding them."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure that is made up for the test")

    return df.mapInArrow(yield_then_fail_once, df.schema)


@pytest.mark.parametrize(
    "operator",
    [
        line_dedup.without_repeated_chunks,
        near_dedup.without_near_duplicates,
        substring_dedup.remove_repeated_passages,
    ],
)
def test_task_retry_does_not_flag_document_as_its_own_duplicate(spark, operator):
    docs_df = texts.create_df(spark, DOCUMENTS).select("doc_id", "text")
    assert_same_rows(
        operator(fail_first_attempt(docs_df)).drop("removed"),
        operator(docs_df).drop("removed"),
    )


def test_task_retry_does_not_duplicate_warc_pages(spark, tmp_path):
    pages_df = texts.create_df(spark, DOCUMENTS).selectExpr(
        "doc_id AS page_id", "string(doc_id) AS url", "text AS html"
    )
    warc.write_pages(
        fail_first_attempt(pages_df), str(tmp_path / "archive"), pages_per_file=2
    )
    assert_same_rows(warc.read_pages(spark, str(tmp_path / "archive")), pages_df)
