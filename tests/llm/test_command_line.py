"""Tests for running corpus jobs from the command line."""

from daybeat.llm.__main__ import main
from tests.llm.corpus import make_documents
from tests.support import collect_sorted


def test_job_writes_result_to_save_path(spark, tmp_path):
    docs = make_documents(spark, ["Plain.", "All rights reserved."])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    main(f"license_notices --data {tmp_path} --save {tmp_path}/found".split())
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/found"), "doc_id") == [(1,)]
