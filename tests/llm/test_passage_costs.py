"""Tests for the shuffle volume of passage deduplication. All text is synthetic."""

from closebell.llm.passages import drop_repeated_passages
from tests.builders import stage_totals
from tests.llm.corpus import documents, generate_text


def count_shuffled_rows(spark, event_log_dir, texts: list[str]) -> int:
    """Run passage deduplication, assert nothing is removed, and return the shuffled row count."""
    with stage_totals(spark, event_log_dir) as metrics:
        rows = drop_repeated_passages(documents(spark, enumerate(texts))).collect()
    assert [row.removed_words for row in rows] == [0] * len(texts)
    return metrics["shuffle.write.recordsWritten"]


def test_sampled_seeds_are_not_shuffled_as_individual_rows(spark, event_log_dir):
    texts = [generate_text(700 + n, 4000) for n in range(20)]
    assert count_shuffled_rows(spark, event_log_dir, texts) < 20 * 4000 / 50


def test_repeated_word_runs_are_not_shuffled_per_occurrence(spark, event_log_dir):
    texts = [
        " ".join("na " * 30 + generate_text(100 * n + k, 30) for k in range(20))
        for n in range(20)
    ]
    assert count_shuffled_rows(spark, event_log_dir, texts) < 20 * 20 * 30 / 2
