"""Test the command-line interface."""

import pytest

from leadmart import cli
from leadmart.catalog import get_all_jobs
from tests.support import write_sources, stored, collect_tuples, version


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    """Prevent the CLI from reconfiguring the shared test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in get_all_jobs():
        assert name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--sources" in capsys.readouterr().out


def test_passes_options_to_job_and_writes_output(spark, source_dir, tmp_path):
    write_sources(source_dir, contact_versions=[version("a", "2025-01-01", 1)])
    output = str(tmp_path / "aging")
    cli.main(
        [
            "open_lead_aging",
            "--sources",
            source_dir,
            "--as-of=2024-01-09",
            "--output",
            output,
        ]
    )
    assert collect_tuples(spark.read.parquet(output), "age_band", "max_age_days") == [
        ("8-30", 8)
    ]


def test_streaming_job_respects_files_per_batch_and_prints_rows(
    spark, source_dir, warehouse_dir, capsys
):
    for i in range(2):
        write_sources(
            source_dir, contact_versions=[version(f"contact {i}", "2025-01-01", i)]
        )
    path_args = ["--sources", source_dir, "--warehouse", warehouse_dir]
    cli.main(["stream_current_contacts", *path_args, "--files-per-batch", "1"])
    assert "contact 1" in capsys.readouterr().out
    assert len(stored(spark, warehouse_dir, "live_contacts").inputFiles()) == 2


def test_missing_source_exits_with_error_message(source_dir, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["clean_contacts", "--sources", source_dir])
    assert "'contact_versions' is missing" in capsys.readouterr().err
