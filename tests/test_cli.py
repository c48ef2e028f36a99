"""Tests for CLI commands, option parsing and exit codes."""

import pytest

from quotelake.cli.main import (
    EXIT_BAD_SETTINGS,
    EXIT_DONE,
    EXIT_FAILED,
    build_parser,
    run_job,
)
from quotelake.schemas import (
    BARS,
    CAMEL_CASE_TICKS,
    CATALOG,
    MESSAGES,
    RESPONSES,
    TICKS,
)
from tests.support.rows import (
    at,
    bar,
    append_parquet_file,
    message,
    quote,
    response,
    tick,
    values,
)

STREAM_ARGS = "--checkpoint {d}/checkpoint --drain"
TOPIC = "--topic-folder {d}/topic"
TICK_TABLE = "--bronze {d}/ticks"

# (commands, column to check, expected values). If {out} holds several tables, the column is prefixed with its table's path.
COMMANDS = [
    (
        f"ingest --source {{d}}/responses --topic-folder {{out}} --debug {STREAM_ARGS}",
        "msg_key",
        [b"alpha"],
    ),
    (
        f"ingest --source {{d}}/responses --topic-folder {{out}} --ordered --partitions 1 {STREAM_ARGS}",
        "kafka_offset",
        [0],
    ),
    (
        f"bronze {TOPIC} --output {{out}} --preview --spread {STREAM_ARGS}",
        "kafka_offset",
        [0],
    ),
    (
        f"bronze {TOPIC} --output {{d}}/b --metrics {{out}} --interval-seconds 7200 {STREAM_ARGS}",
        "n_rejected",
        [2],
    ),
    (
        f"audited-bronze {TOPIC} --output {{d}}/b --quarantine {{d}}/q --ledger {{out}} {STREAM_ARGS}",
        "n_messages",
        [3],
    ),
    (f"live-prices {TOPIC} --silver {{out}} {STREAM_ARGS}", "price", [1.0]),
    (
        f"live-metrics {TOPIC} --output {{out}} --interval-seconds 30 {STREAM_ARGS}",
        "n_messages",
        [1, 2],
    ),
    (
        f"live-features --bars {{d}}/bars --gold {{out}} {STREAM_ARGS}",
        "features_hourly/ma_24",
        [5.0],
    ),
    (f"live-dedup {TICK_TABLE} --output {{out}} {STREAM_ARGS}", "current_price", [3.0]),
    (
        f"live-late-routing {TICK_TABLE} --output {{out}} --delay-minutes 5 {STREAM_ARGS};"
        "repair-late --routed {out} --since 2025-01-01",
        "repaired_prices/price",
        [3.0],
    ),
    (
        f"live-board {TICK_TABLE} --catalog {{d}}/coins --output {{out}} {STREAM_ARGS}",
        "category",
        ["base"],
    ),
    (f"live-sessions {TICK_TABLE} --output {{out}} {STREAM_ARGS}", "n_ticks", [1]),
    (
        f"append {TICK_TABLE} --output {{d}}/b; live-movers --bronze {{d}}/b --output {{out}} {STREAM_ARGS}",
        "low",
        [3] * 24,
    ),
    ("import-camel-case --old {d}/old --output {out}", "current_price", [7.0]),
    (
        f"backfill {TOPIC} --output {{d}}/raw; silver --raw --bronze {{d}}/raw --silver {{out}}",
        "price",
        [1.0],
    ),
    (
        f"load {TOPIC} --output {{out}} --quarantine {{d}}/q; compact --output {{out}}",
        "kafka_offset",
        [0],
    ),
    (
        f"load {TOPIC} --output {{d}}/b --quarantine {{d}}/q; recover --quarantine {{d}}/q --output {{out}}",
        "current_price",
        [2.0],
    ),
    (
        f"silver-check {TICK_TABLE} --silver {{d}}/bars --output {{out}}",
        "finding",
        ["stale"],
    ),
    (
        f"strict-load {TOPIC} --output {{out}} --partition-by year --compression gzip",
        "kafka_offset",
        [0],
    ),
    (
        f"silver-import --archive {{d}}/bars --silver {{out}}; silver-load {TICK_TABLE} --silver {{out}} --load 1",
        "price",
        [3.0],
    ),
    (
        f"silver-rebuild {TICK_TABLE} --silver {{out}} --coins {{d}}/coins --day 2025-01-02",
        "price",
        [3.0],
    ),
    (
        "gold --silver {d}/bars --gold {d}/g; export --gold {d}/g --output {out} --files 1",
        "top_movers_24h/high",
        [5.0],
    ),
    ("gold-extend --silver {d}/bars --gold {out}", "features_hourly/price", [5.0]),
    ("gold-movers --silver {d}/bars --gold {out}", "top_movers_24h/last_price", [5.0]),
    (
        f"refresh {TICK_TABLE} --silver {{d}}/s --gold {{out}} --load 1",
        "features_hourly/price",
        [3.0],
    ),
    (f"coins {TICK_TABLE} --catalog {{d}}/coins --output {{out}}", "ath", [3.0]),
    (f"medallion {TOPIC} --lake {{out}}", "export/features_hourly/price", [1.0]),
    (
        "responses-to-movers --source {d}/responses --lake {out}",
        "gold/top_movers_24h/last_price",
        [1.0],
    ),
    (
        f"skew-lab {TICK_TABLE} --catalog {{d}}/coins --strategy salted --output {{out}}",
        "n_rows",
        [1],
    ),
    ("query watchlist_freshness --data {d} --output {out}", "status", ["stuck"]),
]


@pytest.fixture
def run(spark, tmp_path):
    append_parquet_file(tmp_path / "responses", [response(1, [quote()])], RESPONSES)
    # The malformed message is synthetic test data.
    append_parquet_file(
        tmp_path / "topic",
        [message(0, quote()), message(1, "{", hours=1), message(2, quote(price="2"))],
        MESSAGES,
    )
    append_parquet_file(
        tmp_path / "ticks", [tick(0, price=3.0, kafka_timestamp=at(1.1))], TICKS
    )
    append_parquet_file(
        tmp_path / "old",
        [{"coinId": "a", "symbol": "s", "name": "n", "currentPrice": 7.0}],
        CAMEL_CASE_TICKS,
    )
    append_parquet_file(tmp_path / "bars", [bar("alpha", 0, 5.0)], BARS)
    append_parquet_file(
        tmp_path / "coins", [{"coin_id": "alpha", "category": "base"}], CATALOG
    )
    (tmp_path / "market_ticks.parquet").symlink_to("ticks")
    (tmp_path / "coin_watchlist.parquet").symlink_to("coins")

    def run_command(command: str) -> int:
        argv = command.format(d=tmp_path, out=tmp_path / "out").split()
        return run_job(spark, build_parser().parse_args(argv))

    return run_command


@pytest.mark.parametrize(
    "lines, place, expected",
    COMMANDS,
    ids=[
        "+".join(line.split()[0] for line in lines.split(";"))
        for lines, _, _ in COMMANDS
    ],
)
def test_command_writes_expected_output(spark, run, tmp_path, lines, place, expected):
    assert {run(line) for line in lines.split(";")} == {EXIT_DONE}
    table_dir, _, column = place.rpartition("/")
    assert (
        values(spark.read.parquet(str(tmp_path / "out" / table_dir)), column)
        == expected
    )


def test_missing_broker_settings_are_logged(run, caplog):
    assert (
        run(f"bronze --topic markets --output {{out}} {STREAM_ARGS}")
        == EXIT_BAD_SETTINGS
    )
    assert "servers, group" in caplog.text


def test_failed_job_returns_failure_exit_code(run):
    assert (
        run("strict-load --topic-folder {d}/topic --output {out} --fail-fast")
        == EXIT_FAILED
    )


def test_command_line_overrides_options_file(tmp_path):
    (tmp_path / "options").write_text("--output=bronze\n--checkpoint=first\n")
    args = build_parser().parse_args(
        ["bronze", f"@{tmp_path / 'options'}", "--checkpoint", "second"]
    )
    assert (args.output, args.checkpoint, args.trigger_interval) == (
        "bronze",
        "second",
        "10 seconds",
    )
