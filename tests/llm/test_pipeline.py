"""Test the corpus pipeline stages individually and end to end."""

import pytest

import corpus_pipeline
from tests.comparison import collect_tuples
from tests.llm import texts
from tests.llm.test_decontamination import run_contamination_check
from tests.llm.test_near_dedup import get_duplicate_groups

FULL_DOCUMENTS_SCHEMA = (
    f"{texts.DOCUMENTS_SCHEMA}, lang string, source string, n_chars long"
)
STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_removes_low_quality_near_duplicate_and_contaminated_documents(
    spark, small_dir
):
    corpus = collect_tuples(
        corpus_pipeline.run(spark, small_dir).select(
            "doc_id", "text", "n_chars", "copy"
        )
    )
    documents = [(doc_id, text) for doc_id, text, _, copy in corpus if copy == 0]
    labels = dict(texts.read_rows(small_dir, "labels", "doc_id", "quality"))
    assert len(corpus) > len(documents) > 80 and all(
        len(text) == n_chars for _, text, n_chars, _ in corpus
    )
    assert all(labels.get(doc_id, 1) for doc_id, _ in documents)
    assert all(
        doc_id == min_id for doc_id, _, min_id in get_duplicate_groups(documents, 5)
    )
    assert not any(
        row[1]
        for row in run_contamination_check(
            documents, texts.read_rows(small_dir, "benchmark", "item_id", "text")
        )
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_preserves_columns(spark, small_dir, name):
    rows = [
        (*document, ("en", None)[n % 2], None, None)
        for n, document in enumerate(texts.make_edge_case_documents())
    ]
    docs = texts.create_df(spark, rows, FULL_DOCUMENTS_SCHEMA)
    result_df = STAGES[name](spark, docs, small_dir)
    assert result_df.dtypes == docs.dtypes + [("copy", "bigint")] * (name == "mixing")
    column_values = result_df.toArrow().to_pydict()
    assert all(
        set(column_values[column]) == {"own"} for column in texts.CONFLICTING_COLUMNS
    )
    assert None in column_values["doc_id"] and set(column_values["doc_id"]) <= {
        row[0] for row in rows
    }


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, small_dir, name):
    assert (
        collect_tuples(
            STAGES[name](
                spark, texts.create_df(spark, [], FULL_DOCUMENTS_SCHEMA), small_dir
            )
        )
        == []
    )


def test_dedup_keeps_one_row_per_exact_or_near_duplicate_group(spark, small_dir):
    article = texts.make_prose("article", 200)
    other_article = texts.make_prose("other", 200)
    documents = [
        (3, article),
        (2, texts.apply_random_edits(article, 0, 1)),
        (None, article),
    ]
    documents += [(5, other_article), (5, other_article), (6, ""), (7, "")]
    deduped_df = corpus_pipeline.dedup_documents(
        spark, texts.create_df(spark, documents), small_dir
    )
    assert sorted(collect_tuples(deduped_df.select("doc_id"))) == [
        (2,),
        (5,),
        (6,),
        (7,),
    ]
