"""Test the command-line interface."""

from pathlib import Path

import pytest

from quirelab.cli import discover_jobs, main


def test_lists_and_describes_jobs(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs())
    main(["describe", "passage_dataset"])
    assert "per_work" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert not [name for name in discover_jobs() if f"`{name}`" not in readme]


def test_runs_job_with_parameters(spark, planted, tmp_path):
    main(
        [
            "run",
            "balanced_topics",
            "--data",
            planted,
            "--set",
            "per_topic=2",
            "--result",
            f"{tmp_path}/rows",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/rows").count() == 6


def test_rejects_unknown_parameter(capsys):
    with pytest.raises(SystemExit):
        main(["run", "shelf_counts", "--data", "unused", "--set", "colour=red"])
    assert "no parameter colour" in capsys.readouterr().err


def test_runs_parameterized_sql_against_catalog(spark, library, tmp_path):
    query = "SELECT DISTINCT book_id FROM authors JOIN book_authors USING (author_id) WHERE author_name = :name"
    main(
        [
            "sql",
            query,
            "--data",
            library,
            "--set",
            "name=Odd, A.",
            "--result",
            f"{tmp_path}/rows",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/rows").count() == 7
