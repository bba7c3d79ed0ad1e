from datetime import date
from pathlib import Path

import pytest

from wardledger.cli import main
from wardledger.config import read_config
from wardledger.sinks.target import TargetTable

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "reports.example.toml"


@pytest.fixture
def config(tmp_path, odd_folder, monkeypatch):
    monkeypatch.setenv("OUT", str(tmp_path))
    (tmp_path / "days.sql").write_text(
        "SELECT 'Đã' AS `nhãn`, :period_end AS last, :period_start AS first, :period_end AS again",
        "utf-8",
    )
    (tmp_path / "reports.toml").write_text(f"""
        source_folder = "{odd_folder}"
        reports.days = {{ sql_file = "days.sql", target = "${{OUT}}/days" }}
        reports.lost = {{ sql_file = "lost.sql", target = "${{OUT}}/lost" }}
        reports.revenue_detail = {{ target = "${{OUT}}/revenue", stage_to = "${{OUT}}/extract", batch_days = 2 }}
        reports.untargeted = {{ report = "revenue_detail" }}
        """)
    return ["--config", str(tmp_path / "reports.toml")]


def test_example_config_is_valid(monkeypatch):
    monkeypatch.setenv("HOSPITAL_EXPORTS", "/exports")
    with pytest.raises(ValueError, match="REPORT_FOLDER"):
        read_config(EXAMPLE_CONFIG_PATH)
    monkeypatch.setenv("REPORT_FOLDER", "/reports")
    settings = read_config(EXAMPLE_CONFIG_PATH)
    assert (settings.source, settings.skipped, settings.jobs[0].target) == (
        "/exports",
        [],
        "/reports/revenue",
    )


def test_runs_and_exports_sql_report(spark, config, tmp_path, capsys):
    assert main([*config, "run", "--report", "days", "--run-day", "2025-03-09"]) == 0
    target_df = TargetTable(spark, f"{tmp_path}/days").read()
    assert target_df.collect() == [
        ("Đã", date(2025, 3, 9), date(2025, 3, 1), date(2025, 3, 9))
    ]

    main([*config, "export", f"{tmp_path}/days", f"{tmp_path}/sheets"])
    [file] = Path(capsys.readouterr().out.splitlines()[-1]).glob("*.csv")
    assert (
        file.read_text("utf-8").replace('"', "")
        == "nhãn,last,first,again\nĐã,2025-03-09,2025-03-01,2025-03-09\n"
    )


@pytest.mark.parametrize("faulty", ["lost", "untargeted"])
def test_failed_report_sets_exit_code_without_blocking_other_reports(
    spark, config, tmp_path, faulty
):
    assert main([*config, "run", "--report", faulty, "--report", "days"]) == 1
    assert TargetTable(spark, f"{tmp_path}/days").row_count() == 1


def test_queries_can_be_listed_and_loaded(spark, config, tmp_path, capsys):
    main(["list"])
    assert "inpatient_daily_census: Admissions" in capsys.readouterr().out
    census_args = [*config, "query", "inpatient_daily_census"]
    main(
        [
            *census_args,
            "--period",
            "2025-03-01",
            "2025-03-07",
            "--target",
            f"{tmp_path}/beds",
        ]
    )
    assert TargetTable(spark, f"{tmp_path}/beds").row_count() == 7
    with pytest.raises(SystemExit, match="takes no run_day"):
        main([*census_args, "--run-day", "2025-03-01"])


def test_staged_report_is_loaded_and_restated_for_longer_period(
    spark, config, tmp_path
):
    assert (
        main([*config, "run", "--report", "revenue_detail", "--run-day", "2025-12-03"])
        == 0
    )
    assert (tmp_path / "extract/edition-000001/service_lines.parquet").is_dir()
    main(
        [
            *config,
            "restate",
            f"{tmp_path}/revenue",
            f"{tmp_path}/changes",
            "--period",
            "2025-12-01",
            "2025-12-16",
        ]
    )
    changes_df = TargetTable(spark, f"{tmp_path}/changes").read()
    assert changes_df.select("change", "admission_day").distinct().collect() == [
        ("added", date(2025, 12, 16))
    ]
