import datetime

import pytest

from siftline import cli
from siftline.errors import VerificationError
from siftline.plans import events
from siftline.streaming.events import read_daily_events
from tests.sample_tables import make_response
from tests.support import assert_same_rows, write_csv_file

EVENT_COLUMNS = ("event_id", "user_id", "event_type", "ts", "amount")
EVENTS = [
    (1, 1, "payment", "2026-01-01T10:00:00", 2.5),
    (2, 1, "payment", "2026-01-01 23:59:59.5", 4),
]


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job, "--help"])
    assert (
        exc_info.value.code == 0 and "input file or folder" in capsys.readouterr().out
    )


def test_log_report_prints_to_stdout(spark, tmp_path, capsys):
    rows = [("1.1.1.1", "2026-01-01T07:00:00", "/", "503")] * 3 + [
        ("2.2.2.2", "2026-01-02T07:30:00", "/", "200")
    ]
    log_path = write_csv_file(
        tmp_path / "log.csv", ("ip", "timestamp", "path", "status"), rows
    )
    cli.main(
        ["log-report", log_path, "--time-column", "timestamp", "--top-addresses", "1"]
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert (
        "|total|5xx|3|75.0|1|" in stdout
        and "|hour|07|4|100.0|1|" in stdout
        and "2.2.2.2" not in stdout
    )


def test_long_report_is_printed_and_saved_without_truncation(spark, tmp_path, capsys):
    rows = [("1.1.1.1", "2026-01-01T07:00:00", f"/page/{i}", "200") for i in range(300)]
    log_path = write_csv_file(
        tmp_path / "log.csv", ("ip", "ts", "path", "status"), rows
    )
    cli.main(["log-report", log_path])
    assert capsys.readouterr().out.count("/page/") == 300
    cli.main(["log-report", log_path, "--save-to", str(tmp_path / "out")])
    assert (
        spark.read.parquet(str(tmp_path / "out")).where("section = 'path'").count()
        == 300
    )


def test_traffic_report_joins_log_and_events_by_day(spark, tmp_path):
    rows = [
        ("a", "2026-01-01T07:00:00", "/b", "503"),
        ("a", "2026-01-01T08:00:00", "/a", "200"),
        ("", "noon", "", ""),
    ]
    log_path = write_csv_file(
        tmp_path / "log.csv", ("ip", "timestamp", "path", "status"), rows
    )
    anonymous_event = ("", "", "browse", "2026-01-02T00:00:00", 9)
    events_path = write_csv_file(
        tmp_path / "events.csv", EVENT_COLUMNS, [*EVENTS, anonymous_event]
    )
    cli.main(
        [
            "traffic-report",
            log_path,
            events_path,
            str(tmp_path / "out"),
            "--time-column",
            "timestamp",
        ]
    )
    expected = [
        (datetime.date(2026, 1, 1), 2, 1, 50.0, "/a", 2, 1, 6.5),
        (datetime.date(2026, 1, 2), 0, 0, 0.0, None, 0, 0, 0.0),
        (None, 1, 1, 0.0, "", 0, 0, 0.0),
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "out/daily_traffic")), expected)
    assert (
        spark.read.parquet(str(tmp_path / "out/log_report"))
        .where("section = 'path'")
        .count()
        == 3
    )
    assert spark.read.parquet(str(tmp_path / "out/event_summary")).count() == 2


def test_stream_processes_available_data_and_terminates(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    write_csv_file(tmp_path / "inbox/events.csv", EVENT_COLUMNS, EVENTS)
    cli.main(["stream-daily-events", str(tmp_path / "inbox"), str(tmp_path / "out")])
    assert [
        row[1:] for row in read_daily_events(spark, str(tmp_path / "out")).collect()
    ] == [("payment", 2, 6.5, 3.25)]


def test_runs_query_by_name_and_saves_result(spark, odd_tables, tmp_path):
    cli.main(
        [
            "query",
            "order_quality.orders_profile",
            odd_tables,
            "--save-to",
            str(tmp_path),
        ]
    )
    assert spark.read.parquet(str(tmp_path)).count() == 7
    with pytest.raises(SystemExit, match="Unknown query: sales"):
        cli.main(["query", "sales", odd_tables])


@pytest.mark.parametrize(
    ("job", "paths"),
    [
        ("log-report", 1),
        ("event-summary", 1),
        ("traffic-report", 3),
        ("clean-sales", 3),
        ("sales-report", 2),
        ("churn-study", 2),
        ("stream-sales-report", 2),
    ],
)
def test_missing_input_exits_with_error_message(spark, tmp_path, job, paths):
    with pytest.raises(SystemExit, match="Input not found"):
        cli.main([job, *(str(tmp_path / f"nothing-{i}") for i in range(paths))])
    assert not any(tmp_path.iterdir())


def test_load_products_resolves_lookup_by_import_path(spark, table, tmp_path):
    body = '{"id": 1, "name": "Kite", "category": "Toys", "price": 9}'
    schema = "item_id bigint, replies array<struct<wait_ms: int, fault: string, body: string>>"
    table(
        schema, (1, [make_response(fault="connection"), make_response(body)])
    ).write.parquet(str(tmp_path / "keys"))
    lookup = "siftline.sources.recorded_calls:real_time_playback"
    cli.main(
        [
            "load-products",
            str(tmp_path / "keys"),
            lookup,
            str(tmp_path / "out"),
            "--resumable",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out/products/parquet")).collect() == [
        (1, 1, "Kite", "toys", 9.0)
    ]


def test_event_summary_raises_on_sql_result_mismatch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        events,
        "SUMMARY_STATEMENT",
        events.SUMMARY_STATEMENT.replace("sum(amount)", "max(amount)"),
    )
    with pytest.raises(VerificationError, match="payment"):
        events.run_event_summary(
            spark, write_csv_file(tmp_path / "events.csv", EVENT_COLUMNS, EVENTS)
        )
