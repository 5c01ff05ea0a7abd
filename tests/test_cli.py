import pytest

from legible.cli import main
from legible.sources.stores import FolderStore
from tests.examples import make_helpdesk_export


def test_partial_refresh_passes_validation_after_resume(spark, tmp_path, capsys):
    source = FolderStore(spark, str(tmp_path / "source"), "orc")
    for name, df in make_helpdesk_export(spark).items():
        source.write(name, df)
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text('base_tables = ["visit"]')
    args = [
        "--settings",
        str(settings_path),
        "--destination",
        str(tmp_path / "destination"),
    ]

    assert (
        main(
            ["refresh", *args, "--source", f"orc:{source.location}", "--last", "ingest"]
        )
        == 0
    )
    assert main(["validate", *args]) == 1
    assert "visit_display" not in capsys.readouterr().out

    assert main(["resume", *args]) == 0
    assert "visit_display" in capsys.readouterr().out
    assert main(["validate", *args]) == 0


def test_queries_are_listed_and_run_by_name(spark, export, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "backlog_by_group: Open tickets" in capsys.readouterr().out
    assert (
        main(["query", "backlog_by_group", export, "--output", str(tmp_path / "out")])
        == 0
    )
    assert "open_count" in spark.read.parquet(str(tmp_path / "out")).columns


def test_invalid_settings_exit_with_usage_error(tmp_path, capsys):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text('base_tables = ["task", "task"]')
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "refresh",
                "--settings",
                str(settings_path),
                "--destination",
                str(tmp_path),
            ]
        )
    assert "base tables are repeated" in capsys.readouterr().err
