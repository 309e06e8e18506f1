"""Tests for the corpus query CLI."""

import pytest

from larder.llm.__main__ import main
from tests.llm.corpus import write_tables


def test_writes_result_to_output_directory(spark, tmp_path):
    data_dir = write_tables(tmp_path, documents=[(1, "two words", None, None, None)])
    main(["token_counts", "--data", data_dir, "--out", f"{data_dir}/counts"])
    assert spark.read.parquet(f"{data_dir}/counts").first().n_tokens == 2


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_duplicate_groups" in capsys.readouterr().out
