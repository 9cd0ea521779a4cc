"""Tests for language identification, using held-out labels and known language mixtures."""

import pytest

from closebell.llm import queries
from closebell.llm.language import (
    identify_languages,
    keep_identified,
    train_language_model,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    documents,
    generate_text,
)

# Three synthetic languages with distinct but overlapping alphabets.
ALPHABETS = {"aa": "abcdefgh", "bb": "fghijklm", "cc": "lmnopqéü"}


def generate_language_text(language: str, num_words: int, seed: int = 99) -> str:
    return generate_text(seed, num_words, ALPHABETS[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_language_text(lang, 2000, seed), lang)
        for lang in ALPHABETS
        for seed in range(4)
    ]
    return train_language_model(
        documents(spark, [*rows, (8, None, "aa"), (9, "zzz", None)])
    )


def predict_languages(spark, model, *texts):
    return (
        identify_languages(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


def test_predicts_held_out_labels(spark, large_sample_dir):
    labels_df = queries.read_documents(spark, large_sample_dir).select("doc_id", "lang")
    rows = (
        queries.language_mixtures(spark, large_sample_dir)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    held_out = rows[rows.held_out]
    assert len(rows) == labels_df.count() and 0.18 < len(held_out) / len(rows) < 0.22
    assert (held_out.lang_pred == held_out.lang).mean() > 0.99
    assert rows.score.between(0, 1).all() and (rows.score >= 0.5).mean() > 0.99


def test_estimates_language_proportions_in_mixed_text(spark, model):
    mixtures = [{"aa": 70, "bb": 30}, {"aa": 20, "bb": 30, "cc": 50}, {"bb": 100}]
    texts = (
        " ".join(generate_language_text(lang, 3 * n) for lang, n in mix.items())
        for mix in mixtures
    )
    for row, mix in zip(predict_languages(spark, model, *texts), mixtures):
        assert row.lang_shares == pytest.approx(
            {k: n / 100 for k, n in mix.items()}, abs=0.04
        )
        assert (row.lang_pred, row.score) == (
            max(mix, key=mix.get),
            max(row.lang_shares.values()),
        )


def test_single_foreign_word_does_not_add_a_language(spark, model):
    [row] = predict_languages(
        spark, model, f"{generate_language_text('aa', 200)} pqéünop"
    )
    assert row.lang_shares == {"aa": 1.0}


def test_long_text_is_not_truncated(spark, model):
    [row] = predict_languages(
        spark,
        model,
        f"{generate_language_text('aa', 200_000)} {generate_language_text('cc', 300_000)}",
    )
    assert (row.lang_pred, row.score) == ("cc", pytest.approx(0.6, abs=0.01))


def test_text_without_letters_is_undetermined_and_unknown_language_scores_low(
    spark, model
):
    *no_letters, unknown = predict_languages(
        spark, model, None, "", "12 + 3 — 🙂", "日本語の文章 " * 20
    )
    assert [(row.lang_pred, row.score, row.lang_shares) for row in no_letters] == [
        ("und", 0, {})
    ] * 3
    assert unknown.lang_pred in ALPHABETS and unknown.score < 0.1


def test_predictions_are_independent_of_partitioning(spark, model):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            (
                8,
                generate_language_text("aa", 9) + " " + generate_language_text("bb", 9),
            ),
        ],
    )
    single_partition_df, multi_partition_df = (
        identify_languages(docs_df.repartition(n), model) for n in (1, 5)
    )
    columns = ("doc_id", "lang_pred", "score")
    assert collect_sorted_rows(single_partition_df, *columns) == collect_sorted_rows(
        multi_partition_df, *columns
    )
    assert single_partition_df.count() == docs_df.count()
    assert_columns_preserved(single_partition_df)


def test_breaks_ties_by_language_name(spark):
    docs_df = documents(spark, [(1, "same words", "zz"), (2, "same words", "aa")])
    predictions_df = identify_languages(docs_df, train_language_model(docs_df))
    assert (
        collect_sorted_rows(predictions_df, "lang_pred", "score") == [("aa", 0.5)] * 2
    )


def test_filter_keeps_identified_rows_unchanged(spark, model):
    docs_df = documents(
        spark,
        enumerate([generate_language_text("bb", 30), None, "42", "日本語の文章 " * 20]),
    )
    docs_df = docs_df.withColumnRenamed("lang", "score")
    filtered_df = keep_identified(docs_df, model)
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df, "doc_id", "score"
    ) == [(0, None)]


def test_handles_empty_training_set(spark):
    empty_df = documents(spark, [])
    unlabelled_df = documents(spark, [(1, "word"), (2, "42")])
    model = train_language_model(empty_df)
    assert identify_languages(empty_df, model).collect() == []
    assert (
        collect_sorted_rows(identify_languages(unlabelled_df, model), "lang_pred")
        == [("und",)] * 2
    )
    assert collect_sorted_rows(keep_identified(unlabelled_df, model), "doc_id") == [
        (1,)
    ]


def test_training_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(
            documents(spark, [(1, "a", "aa"), (2, "b", "bb")]), max_languages=1
        )
