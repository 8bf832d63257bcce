"""The command-line entry runs the operational jobs against an export."""

from __future__ import annotations

from closingbell.plans import cli


def test_setup_then_ingest_from_the_command_line(spark, sf001, scratch, capsys):
    assert cli.main(["setup", sf001, "--root", f"{scratch}/fresh"], spark=spark) == 0
    assert "'table_name': 'dim_stock'" in capsys.readouterr().out
    code = cli.main(["ingest", sf001, "--root", f"{scratch}/wh", "--today", "2026-12-31"], spark=spark)
    out = capsys.readouterr().out
    assert code == 0 and "'status': " in out and "FAILED" not in out


def test_quality_command_exits_non_zero_on_fail(spark, sf001):
    from closingbell.plans import quality_job, reports
    failing = reports.quality_summary(spark, sf001, "2026-12-28").first()["exit_code"]
    assert quality_job.main([sf001, "--today", "2026-12-28"]) == failing == 1
