"""Tests for the CLI and the pipelines it runs, using synthetic input files."""

import csv

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from closebell.cli import COMMANDS, build_parser, main
from closebell.schemas import PRICE_FEED
from tests.builders import (
    FRIDAY,
    make_bar,
    make_feed_row,
    history,
    listing,
    response,
    collect_sorted_rows,
    seed_store,
    stop_at_commit,
    read_text_export,
    get_weekdays,
    write_parquet,
    write_responses,
)


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command, "--help"])
    assert "--store" in capsys.readouterr().out


def test_delete_requires_tickers(capsys):
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args(["delete", "--store", "anywhere"])
    assert "--tickers" in capsys.readouterr().err


def test_screen_options_override_default_rules(store, tmp_path, capsys):
    seed_store(
        store, history("A", [1.0, 1.5]), [listing("A", "Health", "Biotechnology")]
    )
    rule_args = (
        "--min-close 1.5 --adr-bars 2 --gain-1m-bars 2 --excluded-industries".split()
    )
    main(
        [
            "screen",
            "--store",
            store.root,
            f"--output={tmp_path}",
            "--as-of=2025-06-29",
            *rule_args,
        ]
    )
    assert "50.00%" in capsys.readouterr().out
    assert (
        read_text_export(tmp_path / "scan_results" / "scan_results_2025-06-29")
        == "###Stocks,NYSE:A\n"
    )


def test_full_report_is_printed_and_exported_in_rank_order(
    store, tmp_path, capsys, any_size
):
    tickers = [f"T{i:02d}" for i in range(70)]
    bars = [
        row
        for i, ticker in enumerate(tickers)
        for row in history(ticker, [8.0] * 20 + [8.0 + i])
    ]
    seed_store(store, bars, map(listing, tickers))
    options = ["--as-of=2025-06-29", "--quantile-1m=0"]
    main(["screen", "--store", store.root, f"--output={tmp_path}", *options])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()][
        1:
    ] == tickers[::-1]
    csv_lines = read_text_export(
        tmp_path / "scan_results" / "scan_report_2025-06-29"
    ).splitlines()
    records = list(csv.DictReader(csv_lines))
    assert [record["ticker"] for record in records] == tickers[::-1]
    assert (records[0]["avg_dollar_volume"], records[0]["gain_1m"]) == (
        "$308,000,000",
        "862.50%",
    )


@pytest.mark.parametrize(
    "command", ["refresh-panels --panels", "load-wide --downloads"]
)
def test_loads_wide_format_file(store, tmp_path, command):
    seed_store(store, listings=[listing("ABC")])
    wide_table = pa.table(
        {"Date": [str(FRIDAY)], "Open__ABC": [1.0], "Close__ABC": [2.0]}
    )
    pq.write_table(wide_table, tmp_path / "7.parquet")
    main(
        [
            *command.split(),
            f"{tmp_path}/7.parquet",
            "--store",
            store.root,
            "--as-of=2025-06-29",
        ]
    )
    assert collect_sorted_rows(store.read_bars()) == [
        ("ABC", FRIDAY, 1.0, None, None, 2.0, None)
    ]


def test_inspect_reads_ticker_list(store, tmp_path, capsys):
    seed_store(
        store,
        [make_bar("WANTED", FRIDAY), make_bar("OTHER", FRIDAY)],
        [listing("WANTED")],
    )
    (tmp_path / "list.txt").write_text("WANTED\n")
    main(
        [
            "inspect",
            "--store",
            store.root,
            f"--ticker-list={tmp_path}/list.txt",
            "--no-use-trend",
        ]
    )
    stdout = capsys.readouterr().out
    assert "INACTIVE" in stdout and "OTHER" not in stdout


def test_query_reads_streamed_bars_without_modifying_store(spark, store, tmp_path):
    write_parquet(
        tmp_path / "landing" / "1.parquet", PRICE_FEED, [make_feed_row(1, "A", FRIDAY)]
    )
    store.create_tables()
    path_args = [f"--{name}={tmp_path / name}" for name in ("landing", "progress")]
    main(["stream-upsert", "--store", store.root, *path_args])
    main(
        [
            "query",
            "--store",
            store.root,
            "--name=clear_bars",
            f"--save={tmp_path}/saved",
        ]
    )
    saved_df = spark.read.parquet(f"{tmp_path}/saved").filter(
        "table_name = 'daily_bars'"
    )
    assert collect_sorted_rows(saved_df, "rows_before", "rows_after") == [(1, 0)]
    assert collect_sorted_rows(store.read_bars()) == [make_bar("A", FRIDAY)]


def test_pipelines_reach_same_state_after_interrupted_runs(store, tmp_path):
    (tmp_path / "primary").write_text("A|x|1|N|N|100|N\nBIO|x|1|N|N|100|N\n")
    (tmp_path / "other").write_text("F|x|P|x|Y|100|N\n")
    responses = [
        response(1, "BIO", '{"sector": "Health", "industry": "Biotechnology"}')
    ]
    write_responses(tmp_path / "responses", "only", responses)
    keys = [(ticker, day) for ticker in ("A", "BIO", "F") for day in get_weekdays(21)]
    write_parquet(
        tmp_path / "feed", PRICE_FEED, [make_feed_row(1, *key) for key in keys]
    )

    def run_command(command: str, *extra_options: str) -> None:
        option_names = [*extra_options, "responses", "feed", "output"]
        path_args = [f"--{name}={tmp_path / name}" for name in option_names]
        main(
            [
                command,
                "--store",
                store.root,
                "--as-of=2025-06-29",
                "--show=0",
                *path_args,
            ]
        )

    for commit_number in (3, 2, 3):
        with stop_at_commit(commit_number, published=True):
            run_command("cold-start", "primary", "other")
    for command in (["cold-start", "primary", "other"], ["nightly"]):
        run_command(*command)
        assert collect_sorted_rows(store.read_bars()) == [
            make_bar(*key) for key in keys
        ]
        assert collect_sorted_rows(store.read_listings(), "sector") == [
            (None,),
            (None,),
            ("Health",),
        ]
        watchlist = read_text_export(
            tmp_path / "output" / "scan_results" / "scan_results_2025-06-29"
        )
        assert watchlist == "###Funds,AMEX:F,###Stocks,NASDAQ:A\n"
