"""Tests for company profile responses with duplicate JSON keys."""

from closebell.operators.profiles import resolve_profiles
from tests.builders import collect_sorted_rows


def test_profile_parsing_tolerates_duplicate_json_keys(spark):
    # Synthetic payloads; the last one is deliberately truncated.
    payloads = [
        '{"sector": "Energy", "holdings": [{"x": 1, "x": 2}]}',
        '{"sector": "Old", "industry": null, "sector": "New"}',
        '{"sector": "Old", "sector": "New"',
    ]
    responses_df = spark.createDataFrame(
        [(response_id, "ABC", info, None) for response_id, info in enumerate(payloads)],
        "response_id long, ticker string, info string, error string",
    )
    assert collect_sorted_rows(
        resolve_profiles(responses_df), "response_id", "outcome", "sector", "industry"
    ) == [
        (0, "ok", "Energy", "N/A"),
        (1, "ok", "New", None),
        (2, "malformed", "Error", "Error"),
    ]
