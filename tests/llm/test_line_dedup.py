"""Tests for line deduplication: reference SQL, worked examples and the index's sorted runs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from closebell.llm import queries, queries_sql
from closebell.llm.line_dedup import LineRules, drop_known_lines, drop_repeated_lines
from closebell.llm.line_index import LineIndex
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    make_document_table,
    documents,
)

FOOTER = "é" * 30 + " all right"


def test_sample_data_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.LINE_DEDUP, sample_dir)
    assert sum(expected["n_dropped"].to_pylist()) > 100
    assert_same_rows(queries.line_dedup(spark, sample_dir), expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_edge_cases_match_reference_sql(spark, tmp_path, as_if_large, rows):
    rows_with_footer = [
        (doc_id, f"{text}\n{FOOTER}\n") for doc_id, text, *_ in rows if text
    ]
    pq.write_table(
        make_document_table(rows + rows_with_footer), tmp_path / "documents.parquet"
    )
    data_dir = str(tmp_path)
    assert_same_rows(
        queries.line_dedup(spark, data_dir), run_sql(queries_sql.LINE_DEDUP, data_dir)
    )


@pytest.mark.parametrize("batches", [1, 3])
def test_thresholds_are_inclusive_and_largest_id_keeps_all_occurrences(spark, batches):
    short, rare = FOOTER[1:], "r" * 40
    texts = {
        1: f"{FOOTER}\n{short}\n{rare}\n{rare}",
        2: f"\t{FOOTER[:30]} ALL RIGHT\r\n{short}\n{rare}",
        3: f"{short}\n{FOOTER}\n\n{rare}\n{FOOTER}",
        4: FOOTER,
        5: f"{FOOTER.upper()}\n {FOOTER}\n{short}",
        9: f"{FOOTER}\n{short}\n{rare}\n{FOOTER}",
    }
    deduped_df = drop_repeated_lines(documents(spark, texts.items()), batches=batches)
    assert collect_sorted_rows(
        deduped_df, "doc_id", "n_lines", "n_dropped", "text"
    ) == [
        (1, 4, 1, f"{short}\n{rare}\n{rare}"),
        (2, 3, 1, f"{short}\n{rare}"),
        (3, 5, 2, f"{short}\n\n{rare}"),
        (4, 1, 1, ""),
        (5, 3, 0, texts[5]),
        (9, 4, 0, texts[9]),
    ]
    assert_columns_preserved(deduped_df)


def test_index_compacts_sorted_runs_across_restarts_and_replays(
    spark, tmp_path, as_if_large
):
    def process_batch(batch_id: int, text: str) -> str:
        index = LineIndex(spark, str(tmp_path), fanout=2)
        batch_df = documents(spark, [(batch_id, text)])
        return drop_known_lines(batch_df, index, batch_id, LineRules(1, 3)).first().text

    assert [
        process_batch(0, "a\nb"),
        process_batch(1, "a\nc"),
        process_batch(1, "a\nc"),
    ] == ["a\nb", "a\nc", "a\nc"]
    (tmp_path / "level0-batches2to2-buckets3-unfinished").mkdir()
    assert [
        process_batch(2, "a\nb\nd"),
        process_batch(3, "e"),
        process_batch(4, "b\nc\ne"),
    ] == ["b\nd", "e", "c\ne"]

    index = LineIndex(spark, str(tmp_path))
    assert [(run.level, run.first, run.last) for run in index.runs] == [
        (2, 0, 3),
        (0, 4, 4),
    ]
    assert collect_sorted_rows(index.entries(), "owner.id", "documents") == [
        *[(0, 3), (0, 3)],
        *[(1, 2), (2, 1), (3, 2)],
    ]
    for file in Path(tmp_path).glob("level2*/*.parquet"):
        hashes = pq.read_table(file)["line_hash"].to_pylist()
        assert hashes == sorted(hashes)
    assert not spark.catalog.listTables(pattern="line_run*")
