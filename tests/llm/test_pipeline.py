"""Test the pipeline on a synthetic corpus with injected cases; a made-up word marks toxic text."""

from collections import Counter

import pytest

import corpus_pipeline
from gradfree.session import local_table
from tests.llm.support import documents, generate_edited_text, generate_text


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, monkeypatch):
    passage = generate_text(1000, 60)
    texts = {n: generate_text(n, 100) + " grobnik" * (n % 5 == 0) for n in range(100)}
    texts |= {
        101: texts[1],
        102: generate_edited_text(2, 100, 1, 0),
        103: None,
        104: "",
    }
    texts |= {
        106: f"{generate_text(106, 90)}<{passage}",
        107: f"{generate_text(107, 90)}>{passage}",
        108: passage,
    }
    docs = documents(spark, [(n, text, "ab"[n % 2]) for n, text in texts.items()])
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = local_table(
        spark, [(n, int(n % 5 == 0)) for n in range(70)], "doc_id long, toxic int"
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, input_df, sf_dir):
            assert input_df.dtypes == docs.dtypes
            stage_inputs.append(input_df.collect())
            return stage(spark, input_df, sf_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()

    _, filtered, deduped, trimmed, _ = (
        {row.doc_id: row for row in rows} for rows in stage_inputs
    )
    assert filtered.keys() == {n for n in texts if n % 5}
    assert filtered.keys() - deduped.keys() == {101, 102}
    assert deduped.keys() - trimmed.keys() == {108}
    assert [n for n in trimmed if trimmed[n] != deduped[n]] == [107]
    assert (trimmed[107].text, trimmed[107].n_chars) == (
        f"{generate_text(107, 90)}>",
        len(generate_text(107, 90)) + 1,
    )

    copy_counts = Counter(row.doc_id for row in stage_inputs[-1])
    assert {copy_counts[n] for n in trimmed if n % 2 == 0} == {
        2
    } and 1 in copy_counts.values()
    assert Counter(chunk.doc_id for chunk in chunks if chunk.start == 0) == copy_counts


@pytest.fixture
def labels_dir(spark, tmp_path):
    labels = local_table(
        spark, [(n, int(n < 10)) for n in range(40)], "doc_id long, toxic int"
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage_handles_edge_case_rows(spark, labels_dir):
    regular_rows = [
        (n, generate_text(n, 20) + " grobnik" * (n < 10), "a") for n in range(40)
    ]
    edge_cases = [
        (None, None, None),
        (None, generate_text(50, 30), "a"),
        (51, None, "a"),
        (52, "", None),
    ]
    edge_cases += [
        (53, generate_text(53, 60_000), "a"),
        (54, "one text", "a"),
        (54, "another text", "a"),
    ]
    duplicate_row = (55, generate_text(55, 40), "a")
    same_text_row = (56, generate_text(55, 40), "a")
    docs = documents(
        spark, [*regular_rows, *edge_cases, duplicate_row, duplicate_row, same_text_row]
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, labels_dir).checkpoint()
        results.append(docs.collect())

    filtered, deduped, trimmed, mixed = (
        Counter(row[:3] for row in rows) for rows in results[:-1]
    )
    assert filtered == Counter(
        [*regular_rows[10:], *edge_cases, duplicate_row, duplicate_row, same_text_row]
    )
    assert deduped == trimmed == filtered - Counter([same_text_row])
    assert mixed.keys() == {row for row in trimmed if row[2]} and set(
        mixed.values()
    ) == {1, 2}
    assert all(row.content == "mine" for rows in results[:-1] for row in rows)
    packed_counts = Counter(chunk.doc_id for chunk in results[-1] if chunk.start == 0)
    assert packed_counts == Counter(row[0] for row in mixed.elements())


def test_each_stage_handles_empty_input(spark, labels_dir):
    docs = documents(spark, [])
    results = [stage(spark, docs, labels_dir) for _, stage in corpus_pipeline.STAGES]
    assert [result.count() for result in results] == [0] * 5
    assert [result.dtypes for result in results[:-1]] == [docs.dtypes] * 4
