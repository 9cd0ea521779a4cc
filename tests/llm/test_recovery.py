"""Test that operators return the same rows when failed tasks are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from closebell.llm import queries
from tests.builders import collect_sorted_rows


def inject_first_attempt_failure(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits its output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost by the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.mark.parametrize(
    "query",
    [
        queries.bit_packed_tokens,
        queries.best_fit_packing,
        queries.histogram_shards,
        queries.source_mix,
    ],
)
def test_task_retry_does_not_change_results(spark, sample_dir, monkeypatch, query):
    expected = collect_sorted_rows(query(spark, sample_dir))
    flaky_df = inject_first_attempt_failure(queries.read_documents(spark, sample_dir))
    monkeypatch.setattr(queries, "read_documents", lambda *_: flaky_df)
    assert collect_sorted_rows(query(spark, sample_dir)) == expected
