"""Test the corpus pipeline on synthetic documents that include a test case for each stage."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from daybeat.workspace import materialize
from tests.llm.corpus import frame, prose, with_conflicting_columns, words
from tests.support import collect_sorted


def write_inputs(spark, data_dir, rows, labels, benchmark_items):
    docs = frame(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    tables = {
        "documents": with_conflicting_columns(docs).selectExpr(
            "*", "1 score", "2 removed_lines"
        ),
        "labels": frame(spark, labels, "doc_id long, quality int"),
        "benchmark": frame(spark, benchmark_items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    """Return the input texts by ID, and a list of the input DataFrame and each stage's output."""
    rng = random.Random(1)
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    benchmark_text = prose(rng, 30)
    texts = {doc_id: prose(rng, 3000 if doc_id == 2 else 80) for doc_id in range(60)}
    texts |= {doc_id: " | ".join(words(rng, 80)) for doc_id in range(100, 130)}
    texts |= {
        200: texts[0],
        201: f"{prose(rng, 80)}\n{texts[1]}",
        202: f"{texts[2]} more",
        203: f"{prose(rng, 80)} {benchmark_text.replace(benchmark_text.split()[9], 'changed')}",
        None: prose(rng, 80),
    }
    labels = [(doc_id, int(doc_id < 100)) for doc_id in [*range(60), *range(100, 125)]]
    docs = write_inputs(
        spark, data_dir, [*texts.items(), (3, texts[3])], labels, [(0, benchmark_text)]
    )
    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir)))
    return texts, outputs


def test_each_stage_removes_only_expected_documents(staged):
    _, outputs = staged
    ids = [
        {doc_id for (doc_id,) in collect_sorted(output, "doc_id")} for output in outputs
    ]
    removed = [before - after for before, after in zip(ids, ids[1:])]
    assert removed == [set(range(100, 130)), {200}, {202}, {203}, set()]
    assert outputs[3].count() == len(ids[3])


def test_stages_preserve_schema_and_edit_only_duplicate_lines(staged):
    texts, outputs = staged
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])
    expected = texts | {201: texts[201].split("\n")[0]}
    for row in outputs[-2].collect():
        assert (row.text, row.n_chars) == (expected[row.doc_id], len(row.text))
        assert (row.score, row.removed_lines, row["a.b"]) == (1, 2, "mine")


@pytest.mark.parametrize(
    ("rows", "pieces"), [([], []), ([(2, None), (1, ""), (None, None)], [(1, 0, 1)])]
)
def test_empty_tables_and_texts(spark, tmp_path, rows, pieces):
    write_inputs(spark, tmp_path, rows, [], [])
    assert (
        collect_sorted(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "start", "length"
        )
        == pieces
    )
