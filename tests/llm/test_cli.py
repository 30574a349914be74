"""Tests for the text corpus CLI."""

import pytest

from clicksieve.llm.cli import parse_arguments, run
from clicksieve.sources.tables import get_table_path
from tests.llm.corpora import collect_by_doc_id, documents


def test_job_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    documents(spark, ["a\nb", "a\nb", "c"]).write.parquet(
        get_table_path(str(tmp_path), "documents")
    )
    arguments = parse_arguments(
        [
            "deduplicate-lines",
            "--input",
            str(tmp_path),
            "--output",
            str(tmp_path / "result"),
        ]
    )
    run(spark, arguments)
    with pytest.raises(FileExistsError):
        run(spark, arguments)
    assert collect_by_doc_id(spark.read.parquet(arguments.output), "text") == [
        "a\nb",
        "",
        "c",
    ]
