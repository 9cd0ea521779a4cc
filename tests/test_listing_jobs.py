"""Tests for the listings jobs, using synthetic symbol directories and profile responses."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from closebell.plans.listings import (
    build_universe,
    enrich_listings,
    merge_universe,
    retry_failed_profiles,
)
from closebell.schemas import PROFILE_QUARANTINE, TableSchema
from closebell.sources.landing import read_lines
from tests.builders import (
    history,
    listing,
    response,
    collect_sorted_rows,
    seed_store,
    settings,
    write_parquet,
    write_responses,
)

PRIMARY_DIRECTORY_LINES = [
    "Symbol|Security Name|Tier|Test Issue|Status|Lot Size|ETF",
    "File Creation Time: 1|",
]
OTHER = ["ACT Symbol|Security Name|Exchange|Tape Symbol|ETF|Lot Size|Test Issue"]


@pytest.fixture
def directories(tmp_path):
    def write_directory_files(primary_lines=(), other_lines=()):
        paths = tmp_path / "primary.txt", tmp_path / "other.txt"
        for path, lines in zip(
            paths, ([*PRIMARY_DIRECTORY_LINES, *primary_lines], [*OTHER, *other_lines])
        ):
            path.write_bytes("\r\n".join(lines).encode())
        return tuple(map(str, paths))

    return write_directory_files


def test_build_universe_overwrites_listings(store, directories):
    seed_store(store, listings=[listing("OLD", "Energy"), listing("NA", "Energy")])
    paths = directories(
        ["AAA|x|1|N|N|100|Y", "AAA|x|1|N|N|100|N", "B.A|x|1|N|N|100|N"],
        [
            "AAA|x|N|x|N|100|N",
            "NA|x|P|x|N|100|N",
            "C$D|x|N|x|N|100|N",
            "ZZZ|x|Z|x|N|100|N",
        ],
    )
    assert build_universe(store, *paths).report == {"tickers_saved": 2}
    assert collect_sorted_rows(store.read_listings()) == [
        ("AAA", "NASDAQ", "Fund", None, None),
        ("NA", "AMEX", "Stock", None, None),
    ]


@pytest.mark.parametrize("job", [build_universe, merge_universe])
def test_empty_or_failed_read_preserves_listings(store, directories, job):
    seed_store(store, listings=[listing("OLD", "Energy")])
    primary_path, other_path = directories()
    job(store, primary_path, other_path)
    with pytest.raises(AnalysisException):
        job(store, primary_path, f"{other_path}.missing")
    assert collect_sorted_rows(store.read_listings()) == [listing("OLD", "Energy")]


def test_merge_universe_preserves_profiles_and_bars(store, directories):
    bars = history("GONE", [1.0])
    seed_store(
        store, bars, [listing(ticker, "Energy") for ticker in ("GONE", "MOVED", "SAME")]
    )
    paths = directories(
        ["MOVED|x|1|N|N|100|N"], ["SAME|x|N|x|N|100|N", "NEW|x|N|x|N|100|N"]
    )
    assert collect_sorted_rows(
        merge_universe(store, *paths).rows, "ticker", "change_type"
    ) == [
        ("GONE", "removed"),
        ("MOVED", "changed"),
        ("NEW", "added"),
        ("SAME", "unchanged"),
    ]
    assert collect_sorted_rows(
        store.read_listings(), "ticker", "exchange", "sector"
    ) == [
        ("MOVED", "NASDAQ", "Energy"),
        ("NEW", "NYSE", None),
        ("SAME", "NYSE", "Energy"),
    ]
    assert set(
        collect_sorted_rows(merge_universe(store, *paths).rows, "change_type")
    ) == {("unchanged",)}
    assert collect_sorted_rows(store.read_bars()) == bars


def test_read_lines_preserves_order_across_files_and_splits(spark, tmp_path):
    lines = [f"line {i * 7919 % 1000}" for i in range(600)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:100]))
    (tmp_path / "b.txt").write_text("\n".join(lines[100:]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        sorted_rows = read_lines(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [row.line for row in sorted_rows] == lines


def test_enrichment_updates_only_pending_listings(store, tmp_path):
    seed_store(store, listings=[*map(listing, "ABCD"), listing("E", "N/A", "N/A")])
    first_batch = [
        response(1, "A", '{"sector": "Old"}'),
        response(2, "A", "{}"),
        response(3, "B", '{"sector": null, "industry": "Tools"}'),
        response(4, "C", '{"sector": "Energy"}', error="timed out"),
        response(5, "E", '{"sector": "Energy"}'),
    ]
    landing_dir = write_responses(tmp_path / "landing", "first", first_batch)
    assert enrich_listings(store, landing_dir).report == {
        "pending": 4,
        "updated": 3,
        "quarantined": 0,
    }
    assert enrich_listings(store, landing_dir).report == {
        "pending": 2,
        "updated": 0,
        "quarantined": 0,
    }

    second_batch = [
        response(6 + i, ticker, '{"sector": "New"}') for i, ticker in enumerate("ABC")
    ]
    write_responses(tmp_path / "landing", "second", second_batch)
    (tmp_path / "landing" / "cut.json").write_text(
        '{"response_id": 9, "ticker": "D", "info": "{'
    )
    assert enrich_listings(store, landing_dir).report == {
        "pending": 2,
        "updated": 1,
        "quarantined": 1,
    }
    assert collect_sorted_rows(store.read_listings()) == [
        listing("A", "N/A", "N/A"),
        listing("B", "New", "N/A"),
        listing("C", "Error", "Error"),
        listing("D"),
        listing("E", "N/A", "N/A"),
    ]


def test_malformed_lines_are_quarantined_once_and_counted(store, tmp_path):
    # These lines are deliberately malformed.
    malformed_lines = [
        "<html>",
        '{"response_id": "x", "ticker": "A"}',
        '{"response_id": 1}',
    ]
    (tmp_path / "landing").write_text("\n".join([*malformed_lines, " ", "<html>"]))
    seed_store(store, listings=[listing("A")])
    for job in (enrich_listings, retry_failed_profiles):
        assert job(store, f"{tmp_path}/landing").report["quarantined"] == 3
        assert collect_sorted_rows(store.table(PROFILE_QUARANTINE).read()) == list(
            zip(malformed_lines, [2, 1, 1])
        )
    assert collect_sorted_rows(store.read_listings()) == [listing("A")]


def test_enrichment_adds_missing_profile_columns(store, tmp_path):
    partial_schema = TableSchema(
        "listings", dict.fromkeys(["ticker", "exchange", "asset_class"], "string")
    )
    rows = [listing(ticker)[:3] for ticker in "AB"]
    write_parquet(Path(store.root) / "listings.parquet", partial_schema, rows)
    enrich_listings(
        store, write_responses(tmp_path / "landing", "only", [response(1, "A", "{}")])
    )
    assert {"sector", "industry"} <= set(store.listings.stored_columns())
    assert collect_sorted_rows(store.read_listings()) == [
        listing("A", "N/A", "N/A"),
        listing("B"),
    ]


def test_retry_updates_only_failed_listings(store, tmp_path):
    existing_listings = [
        listing("A", "Error"),
        listing("B", "Error", "Tools"),
        listing("C"),
    ]
    seed_store(store, listings=existing_listings)
    responses = [
        response(1, "A", '{"sector": "Energy"}'),
        response(2, "A", None, error="timed out"),
        response(3, "B", "<html>"),
        response(4, "C", '{"sector": "Energy"}'),
    ]
    landing_dir = write_responses(tmp_path / "landing", "only", responses)
    report = retry_failed_profiles(store, landing_dir).report
    assert report == {"failed": 2, "repaired": 1, "quarantined": 0}
    assert collect_sorted_rows(store.read_listings()) == [
        listing("A", "Energy", "N/A"),
        listing("B", "Error", "Tools"),
        listing("C"),
    ]
