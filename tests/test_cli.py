import pytest

from tests.plans.feeds import make_change_event, write_change_feed, write_log_feed
from weirhouse import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)


def run(command: str, **flags) -> None:
    cli.main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in flags.items()),
        ]
    )


def test_help_lists_jobs_reports_and_queries():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text
        for name in ("run-log-split", "report-archive", "traffic-window")
    )


def test_report_reads_job_output(tmp_path, capsys):
    users = [
        make_change_event("user_info", id=n, create_time=f"2024-03-0{n} 12:00:00")
        for n in (1, 1, 2)
    ]
    changes = write_change_feed(tmp_path, users, files=2)
    output = str(tmp_path / "out")
    run("run-registration-summary", changes=changes, output=output, max_files=1)
    assert (tmp_path / "out/registration_summary/batch=1").is_dir()
    capsys.readouterr()

    run("report-daily-total", warehouse=output, measure="register_ct", day=20240301)
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|20240301|2|" in stdout and "20240302" not in stdout


def test_parses_shard_offset_pairs(tmp_path, capsys):
    records = write_log_feed(tmp_path, ["first", None, "third"])
    run("run-shard-replay", records=records, starts="0:2,3:0", output=tmp_path / "out")
    stdout = capsys.readouterr().out
    assert "third" in stdout and "first" not in stdout
