"""Sector classification from business descriptions, for stocks whose lookup returned no sector."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.materialize import prepare_join_side, materialize
from closebell.operators.ordering import with_global_position
from closebell.operators.profiles import is_known_name, get_latest_summaries

HOLD_OUT_EVERY = 5

_WORDS = r"regexp_extract_all(lower(summary), r'[\p{L}\p{M}\p{N}]+', 0)"


def predict_sectors(listings: DataFrame, responses: DataFrame) -> DataFrame:
    """Predict the sector of every stock that has a description, using only that text.

    Among stocks with a known sector, every fifth in ticker order is held out (``split`` is
    ``test``) and the rest are used for training (``train``). Unlabelled stocks are ``unknown``.
    The model is complement naive Bayes over word counts, which is robust to class imbalance. Texts
    with no in-vocabulary words fall back to the most frequent sector.
    """
    label = F.when(
        is_known_name("sector") & F.expr("trim(sector) != ''"), F.col("sector")
    )
    texts = materialize(
        listings.filter("asset_class = 'Stock'")
        .join(get_latest_summaries(responses), "ticker")
        .select("ticker", label.alias("label"), F.expr(f"{_WORDS} AS words"))
    ).frame
    labelled = with_global_position(
        texts.filter("label IS NOT NULL").select("ticker"), ["ticker"]
    ).frame
    split = f"""CASE WHEN position IS NULL THEN 'unknown'
                     WHEN position % {HOLD_OUT_EVERY} = 0 THEN 'test'
                     ELSE 'train' END AS split"""
    examples = materialize(
        texts.join(labelled, "ticker", "left").selectExpr(
            "ticker", split, "label", "words"
        )
    ).frame
    training = examples.filter("split = 'train'")
    majority_label = training.agg(F.mode("label", deterministic=True)).first()[0]
    predicted = F.coalesce("predicted_sector", F.lit(majority_label)).alias(
        "predicted_sector"
    )
    return examples.join(_classify(examples, training), "ticker", "left").select(
        "ticker", "split", "label", predicted
    )


def _classify(examples: DataFrame, training: DataFrame) -> DataFrame:
    """Assign each text with an in-vocabulary word the label with the lowest complement likelihood.

    Word counts stay in a DataFrame, so vocabulary size is unbounded. Up to a constant, a label's
    score is a weight for each word seen with that label, plus the log size of its complement for
    every word.
    """
    word_counts = materialize(
        training.select("label", F.explode("words").alias("word"))
        .groupBy("word", "label")
        .agg(F.expr("count(*) AS n"))
        .groupBy("word")
        .agg(
            F.expr("sum(n) AS total"), F.expr("collect_list(struct(label, n)) AS seen")
        ),
        words=F.sum("total"),
    )
    smoothed_total = (word_counts.metrics["words"] or 0) + word_counts.rows
    labels = prepare_join_side(
        word_counts.frame.select(F.inline("seen"))
        .groupBy("label")
        .agg(F.expr(f"ln({smoothed_total} - sum(n)) AS log_size")),
        smallest=F.expr("min_by(label, struct(-log_size, label))"),
    )
    # Among labels sharing no words with a text, only the smallest by word count can score highest.
    fallback = F.struct(
        F.lit(labels.metrics["smallest"]).alias("label"), F.expr("0L AS n")
    )
    return (
        examples.select("ticker", F.explode("words").alias("word"))
        .join(prepare_join_side(word_counts.frame).frame, "word")
        .select("ticker", "total", F.inline(F.concat("seen", F.array(fallback))))
        .groupBy("ticker", "label")
        .agg(
            F.expr("sum(ln((total + 1) / (total - n + 1))) AS weight"),
            F.expr("count_if(n = 0) AS n"),
        )
        .join(labels.frame, "label")
        .withColumn(
            "score", F.expr("weight + log_size * sum(n) OVER (PARTITION BY ticker)")
        )
        .groupBy("ticker")
        .agg(F.expr("min_by(label, struct(-score, label)) AS predicted_sector"))
    )
