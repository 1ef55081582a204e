"""Test the command-line interface."""

from collections.abc import Sequence
from pathlib import Path

import pytest

from auscult import cli
from auscult.plans import profile_sql
from auscult.plans.holdout import DEFAULT_TRAINING_CONFIG, Tuning
from auscult.sources.stored import read_published
from tests.helpers import assert_matches_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text and job.__doc__ for name, job in cli.JOBS.items())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.JOBS if f"| `{name}` |" not in readme] == []


def test_prints_and_saves_result(spark, awkward_dir, tmp_path, capsys):
    cli.main(
        [
            "class_distribution",
            "--data-dir",
            awkward_dir,
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert "share" in capsys.readouterr().out
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        profile_sql.CLASS_DISTRIBUTION,
        awkward_dir,
    )


def test_cutoff_without_offset_defaults_to_utc(spark, constant_dir, tmp_path):
    command = [
        "summarise_new_loads",
        "--data-dir",
        constant_dir,
        "--out-dir",
        str(tmp_path),
        "--cut-off",
    ]
    for cutoff, expected_rows in [("2024-01-31T23:30", 0), ("2024-01-31T23:31", 5)]:
        cli.main([*command, cutoff])
        assert (
            read_published(spark, str(tmp_path), "monthly_summary").count()
            == expected_rows
        )


def test_parses_training_config_and_list_options(spark):
    calls = []

    def job(
        spark, depths: Sequence[int] = (), tuning: Tuning = DEFAULT_TRAINING_CONFIG
    ):
        """Record the call arguments."""
        calls.append((depths, tuning))
        return spark.range(0)

    cli.main(
        ["job", "--depths", "3,5", "--test-share", "0.3", "--n-trees", "7"],
        {"job": job},
    )
    assert calls == [([3, 5], Tuning(test_share=0.3, n_trees=7))]
