"""Tests for the corpus jobs CLI."""

import pytest

from starcast.llm.__main__ import JOBS, main
from tests.llm.support import documents
from tests.support import assert_same_rows


def test_job_writes_result_to_parquet(spark, tmp_path):
    rows = [(1, "Same."), (2, "Other."), (3, "Same."), (4, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    main(["identical_documents", str(tmp_path), "--result", f"{tmp_path}/copies"])
    result_df = spark.read.parquet(f"{tmp_path}/copies").select(
        "doc_id", "first_id", "n_copies"
    )
    assert_same_rows(result_df, [(1, 1, 2), (2, 2, 1), (3, 1, 2), (4, 4, 1)])


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"{name}: {job.__doc__.strip()}" in help_text for name, job in JOBS.items()
    )
