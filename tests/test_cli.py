"""Test the command-line interface."""

from __future__ import annotations

import inspect

import pytest

from comeback import cli
from tests.compare import collect_tuples


@pytest.fixture(autouse=True)
def reuse_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)


def test_help_lists_every_job_once(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_words = capsys.readouterr().out.split()
    job_names = [
        name
        for module in cli.JOB_MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    ]
    assert sorted(word for word in help_words if word in job_names) == sorted(job_names)


def test_passes_options_to_job_and_saves_result(spark, shop, tmp_path, capsys):
    cli.main(
        [
            "top_products",
            "--data-dir",
            shop,
            "--count",
            "2",
            "--save",
            str(tmp_path / "best"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "best")).count() == 2
    assert "units_sold" in capsys.readouterr().out


def test_accepts_date_window_options(spark, shop, tmp_path):
    output_path = str(tmp_path / "days")
    cli.main(
        [
            "evaluation_window_traffic",
            "--data-dir",
            shop,
            "--eval",
            "20170610-20170610",
            "--save",
            output_path,
        ]
    )
    assert collect_tuples(spark.read.parquet(output_path).select("date")) == [
        ("20170610",)
    ]


@pytest.mark.parametrize(
    "window, message", [("20160801-20170501", "overlap"), ("last year", "invalid")]
)
def test_rejects_invalid_date_windows_before_running_job(shop, capsys, window, message):
    with pytest.raises(SystemExit):
        cli.main(["basic_features", "--data-dir", shop, "--train", window])
    assert message in capsys.readouterr().err
