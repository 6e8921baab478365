"""Tests for the command-line interface."""

from chartwright.cli import main
from chartwright.plans import all_queries


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(all_queries())


def test_query_writes_parquet_to_output_dir(spark, odd_dir, tmp_path):
    main(
        ["query", "store_bounds", "--data", odd_dir, "--out", str(tmp_path / "bounds")]
    )
    assert spark.read.parquet(str(tmp_path / "bounds")).count() == 6
