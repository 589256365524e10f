import re

import pytest
from pyspark.sql.functions import col, length, raise_error

import corpus_pipeline
from tests.compare import data_dir
from tests.llm.corpus import (
    documents,
    create_df,
    random_words,
    edge_case_rows,
    random_text,
    substitute_words,
)
from tickloom.llm import queries
from tickloom.llm.frames import read_table, staged


def write_input_tables(spark, input_dir, rows, labels, items) -> str:
    corpus_df = documents(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    corpus_df.write.parquet(f"{input_dir}/documents.parquet")
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    create_df(spark, items, "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    benchmark_words = random_words(30, 999)
    clean = [(i, random_text(100 + 3 * i, i)) for i in range(40)]
    low_quality = [
        (100 + i, " | ".join(random_words(45 + 4 * i, i))) for i in range(20)
    ]
    duplicates = [
        (200, clean[0][1]),
        (201, " ".join(substitute_words(clean[1][1].split(), [50]))),
    ]
    contaminated_row = (
        300,
        f"{random_text(50, 300)} {' '.join(substitute_words(benchmark_words, [8, 16, 24]))}",
    )
    # The email address is synthetic.
    pii_row = (400, f"{random_text(50, 400)} someone@mail.example.com")
    rows = [
        *clean,
        *low_quality,
        *duplicates,
        contaminated_row,
        pii_row,
        *edge_case_rows(500, random_text(6000, 500)),
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id, _ in clean + low_quality[:15]]
    input_dir = write_input_tables(
        spark, tmp_path, rows, labels, [(1, " ".join(benchmark_words))]
    )

    outputs = [read_table(spark, input_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(staged(stage(spark, outputs[-1], input_dir), name))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])
    filtered, deduplicated, decontaminated, redacted, pieces = (
        output.collect() for output in outputs[1:]
    )

    def get_ids(stage_rows: list) -> list[int]:
        return sorted(-1 if row.doc_id is None else row.doc_id for row in stage_rows)

    assert get_ids(filtered) == [-1, *range(40), 200, 201, 300, 400, 507, 507]
    assert get_ids(deduplicated) == [*range(40), 300, 400, 507]
    assert (
        get_ids(decontaminated)
        == get_ids(redacted)
        == sorted(set(get_ids(pieces)))
        == [*range(40), 400, 507]
    )
    (changed,) = set(redacted) - set(decontaminated)
    assert changed.text == f"{random_text(50, 400)} [EMAIL]" and changed.n_chars == len(
        changed.text
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    input_dir = write_input_tables(
        spark, tmp_path, [(1, "one"), (2, "two"), (3, "three")], [], []
    )
    calls = []

    def make_drop_stage(doc_id: int):
        def stage(spark, docs, sf_dir):
            calls.append(doc_id)
            return docs.where(
                raise_error("cut short").isNull()
                if calls == [1, 2]
                else col("doc_id") != doc_id
            )

        return stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_drop_stage(1)), ("second", make_drop_stage(2))],
    )
    with pytest.raises(Exception, match="cut short"):
        corpus_pipeline.run(spark, input_dir, f"{tmp_path}/output")
    assert [
        row.doc_id
        for row in corpus_pipeline.run(spark, input_dir, f"{tmp_path}/output").collect()
    ] == [3]
    assert calls == [1, 2, 2]


def test_empty_input_produces_empty_output(spark, tmp_path):
    pieces_df = corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [], [], [])
    )
    assert pieces_df.count() == 0 and "sequence_id" in pieces_df.columns


@pytest.mark.parametrize(
    "job",
    [
        queries.benchmark_contamination,
        queries.chat_perspectives,
        queries.personal_data,
        queries.document_licenses,
    ],
)
def test_native_jobs_avoid_python_udfs_and_cross_joins(spark, job, capsys):
    job(spark, data_dir("sf0.001")).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
