import json
import logging
import re
from pathlib import Path

import pytest

from ledgermill.catalog import discover_jobs
from ledgermill.cli import main
from ledgermill.config import JobConfig, LogConfig, SourceConfig, TargetConfig
from ledgermill.plans.quality.completeness import cleaning_report
from tests.small_sources import write_sources
from tests.support import assert_matches_sql_definition

REPO_ROOT = Path(__file__).parents[1]


@pytest.fixture(autouse=True)
def restore_log_handlers(monkeypatch):
    monkeypatch.setattr(logging.getLogger("ledgermill"), "handlers", [])


def write_config(folder: Path, **sections: dict) -> str:
    path = folder / "job.json"
    path.write_text(
        json.dumps(
            {
                "source": {"folder": "in"},
                "target": {"folder": str(folder / "out")},
                **sections,
            }
        )
    )
    return str(path)


def test_report_writes_tables_and_log_file(spark, tmp_path, capsys):
    source_config = {"folder": write_sources(tmp_path / "in")}
    log_config = {"folder": str(tmp_path / "logs"), "name": "monthly"}
    assert (
        main(
            ["report", write_config(tmp_path, source=source_config, logging=log_config)]
        )
        == 0
    )
    assert len(list((tmp_path / "out").iterdir())) == 6
    assert "|totalWithdrawal|2|80.0|" in capsys.readouterr().out.replace(" ", "")
    (log_file,) = (tmp_path / "logs").glob("monthly-*.log")
    assert "accounts: dropped 1 of 5 rows" in log_file.read_text()


def test_check_fails_on_missing_dataset(spark, tmp_path, capsys):
    config_path = write_config(
        tmp_path, source={"folder": write_sources(tmp_path / "in", customers=None)}
    )
    assert main(["check", config_path]) == 1
    assert "can't read customers" in capsys.readouterr().err


def test_run_writes_output_and_does_not_overwrite_by_default(spark, odd_bank, tmp_path):
    command = ["run", "cleaning_report", odd_bank, "--output", str(tmp_path / "result")]
    assert main(command) == 0
    assert_matches_sql_definition(
        spark.read.parquet(str(tmp_path / "result")), cleaning_report, odd_bank
    )
    assert main(command) == 1


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("cleaning_report", "bank_transactions"),
        ("stream_largest_per_class", "transaction_feed"),
    ],
)
def test_run_fails_on_missing_table(spark, tmp_path, capsys, job, table):
    assert main(["run", job, str(tmp_path)]) == 1
    assert f"{table}.parquet" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command",
    [
        ["run", "no_such_job", "data"],
        ["run", "cleaning_report", "data", "--target-dir", "out"],
        ["run", "monthly_deposits", "data", "--every", "1 minute"],
        ["report", "no_such_file.json"],
    ],
)
def test_usage_errors(command):
    with pytest.raises(SystemExit) as exc_info:
        main(command)
    assert exc_info.value.code == 2


def test_config_accepts_key_aliases(tmp_path):
    config_path = write_config(
        tmp_path,
        source={"type": "orc", "basepath": "in/"},
        target={"type": "delta", "loadMode": "append", "basepath": "out/"},
        logging={"logFileName": "monthly", "basepath": "logs/"},
    )
    expected = JobConfig(
        SourceConfig("in/", "orc"),
        TargetConfig("out/", "delta", "append"),
        logging=LogConfig("logs/", "monthly"),
    )
    assert JobConfig.from_file(config_path) == expected


@pytest.mark.parametrize(
    ("sections", "complaint"),
    [
        ({"sorce": {}}, "unknown section 'sorce'"),
        ({"source": {"folder": "in", "formt": "csv"}}, "formt"),
        ({"source": {}}, "folder"),
        ({"target": {"folder": "out", "mode": "merge"}}, "unknown save mode 'merge'"),
    ],
)
def test_invalid_config_raises_descriptive_error(tmp_path, sections, complaint):
    with pytest.raises(ValueError, match=complaint):
        JobConfig.from_file(write_config(tmp_path, **sections))


def test_example_config_loads():
    assert (
        JobConfig.from_file(REPO_ROOT / "examples" / "monthly_report.json").target.mode
        == "overwrite"
    )


def test_all_jobs_are_listed_in_cli_and_readme(capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )
    assert set(discover_jobs()) <= set(
        re.findall(r"`(\w+)`", (REPO_ROOT / "README.md").read_text(encoding="utf-8"))
    )
