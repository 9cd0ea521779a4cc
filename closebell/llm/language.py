"""Language identification that models every document as a mixture of languages.

Each word comes from one language, with a likelihood given by its byte n-grams. Expectation-
maximisation estimates a document's language proportions, and languages are added greedily in
descending order of proportion while the penalised likelihood improves. See Lui, Lau and Baldwin,
"Automatic Detection and Language Identification of Multilingual Documents" (2014).

Training shuffles only n-gram counts. Prediction needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm.frames import nest_columns, unnest_columns
from closebell.llm.memory import text_chunks
from closebell.llm.ragged import Ragged, offsets_of

UNDETERMINED = "und"

_LONGEST_NGRAM = 4
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
# Fraction of each language's probability mass that is spread uniformly over all n-grams.
_SMOOTHING = 0.05
# Maximum log-likelihood penalty that a single word can apply to a language.
_MAX_EVIDENCE = 14.0
_TOLERANCE = 1e-3
_WORKING_BYTES = 8 * 1024 * 1024
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])
_PREDICTION = "lang_pred string, score double, lang_shares map<string, double>"


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihoods of hashed n-grams, with a row per bucket and a column per language.

    An extra uniform column absorbs words that fit no known language. An extra row of zeros is used
    for positions in a word at which no n-gram ends.
    """

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray


def train_language_model(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Train on n-gram counts from the full ``text`` of every row with a non-null ``lang``.

    The model uses half a megabyte per language regardless of corpus size. Raises ``ValueError`` if
    there are more than ``max_languages`` labels, which bounds the data collected and broadcast.
    """
    labelled = docs.filter("lang IS NOT NULL").selectExpr(
        "lang", "make_valid_utf8(text) AS text"
    )
    labels = labelled.select("lang").distinct().limit(max_languages + 1).collect()
    if len(labels) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    languages = tuple(sorted(row.lang for row in labels))

    def count_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["lang"].unique():
                counts = _count_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], label))
                )
                buckets = np.flatnonzero(counts)
                lang_ids = np.full(len(buckets), languages.index(label.as_py()))
                yield pa.record_batch(
                    {"bucket": buckets, "language": lang_ids, "n": counts[buckets]}
                )

    totals = (
        labelled.mapInArrow(count_by_language, "bucket long, language long, n long")
        .groupBy("bucket", "language")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    freqs = np.zeros((_BUCKETS, len(languages) + 1))
    freqs[totals["bucket"].to_numpy(), totals["language"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    freqs[:, -1] = 1
    freqs /= freqs.sum(axis=0).clip(min=1)
    log_likelihoods = np.log(
        (1 - _SMOOTHING) * freqs + _SMOOTHING / _BUCKETS, dtype=np.float32
    )
    return LanguageModel(languages, np.pad(log_likelihoods, ((0, 1), (0, 0))))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 4.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_shares`` to each row, using only its full ``text``.

    ``lang_shares`` maps each selected language to its proportion of the words. ``lang_pred`` is the
    top language, with ties broken by name. ``score`` is its proportion times its probability
    relative to the unselected languages, so mixed, very short and unknown-language texts score low.
    Each additional language must improve the log-likelihood by ``penalty * log(1 + words)``.

    The result is ``und`` with score 0 and no shares if the text is null or has no letters, or if
    the model has no languages. Duplicate rows get identical results. Empty input produces empty
    output.
    """
    predicted = nest_columns(docs, _prediction(model, penalty).alias("found"))
    names = predicted.schema["found"].dataType.names
    return unnest_columns(predicted, **{name: F.col("found")[name] for name in names})


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the unmodified rows whose language is identified with at least ``min_score``.

    A model with no languages cannot score texts, so it drops only those without letters.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored = identify_languages(nest_columns(docs, "text"), model)
    return unnest_columns(
        scored.filter((F.size("lang_shares") > 0) & (F.col("score") >= min_score))
    )


def _prediction(model: LanguageModel, penalty: float) -> Column:
    chunk_bytes = _WORKING_BYTES // (len(model.languages) + 1)

    @F.arrow_udf(_PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        chunks = text_chunks(texts, chunk_bytes)
        return pa.concat_arrays(
            [_predict(chunk, model, penalty) for _, chunk in chunks]
        )

    # Mark as nondeterministic so the optimiser does not rerun inference in a filter on the result.
    return predict.asNondeterministic()(F.make_valid_utf8("text"))


def _split_words(texts: Ragged) -> tuple[Ragged, Ragged]:
    """Return the vocabulary, lowercased and padded with spaces, and each text as word ids."""
    in_word = _IS_WORD_BYTE[texts.values]
    is_start = in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    text_starts = texts.offsets[:-1][texts.lengths > 0]
    is_start[text_starts] = in_word[text_starts]
    word_bytes = texts.values[in_word]
    words = Ragged(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    )
    encoded = words.to_texts().dictionary_encode()
    space = pa.scalar(" ", pa.large_string())
    padded = pc.binary_join_element_wise(
        space, space, pc.utf8_lower(encoded.dictionary)
    )
    word_offsets = np.searchsorted(np.flatnonzero(is_start), texts.offsets)
    word_ids = Ragged(encoded.indices.to_numpy(), word_offsets)
    return Ragged.of_texts(padded), word_ids


def _ngram_buckets(words: Ragged) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hash bucket of the n-gram ending at each byte."""
    positions = np.arange(len(words.values)) - np.repeat(
        words.offsets[:-1], words.lengths
    )
    ngrams = np.zeros(len(words.values), np.uint32)
    for prefix_length in range(_LONGEST_NGRAM):
        ngrams = np.roll(ngrams, 1) << 8 | words.values
        # Fibonacci hashing: the multiplier is 2^32 divided by the golden ratio.
        buckets = ngrams * np.uint32(0x9E3779B9) >> (32 - _BUCKET_BITS)
        yield np.where(positions >= prefix_length, buckets, _BUCKETS)


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    counts = np.zeros(_BUCKETS + 1)
    for _, chunk in text_chunks(texts, _WORKING_BYTES // 8):
        words, word_ids = _split_words(chunk)
        weights = np.repeat(np.bincount(word_ids.values).astype(float), words.lengths)
        for buckets in _ngram_buckets(words):
            counts += np.bincount(buckets, weights, len(counts))
    return counts[:_BUCKETS].astype(np.int64)


@dataclass(frozen=True)
class _Evidence:
    """Flattened likelihoods and counts of distinct words, with ``lengths`` words per document."""

    likelihoods: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: Ragged, model: LanguageModel) -> "_Evidence":
        words, word_ids = _split_words(texts)
        byte_ll = sum(
            model.log_likelihoods.take(buckets, 0) for buckets in _ngram_buckets(words)
        )
        word_ll = np.add.reduceat(byte_ll, words.offsets[:-1]).T.copy() / _LONGEST_NGRAM
        likelihood_ratios = np.exp(
            (word_ll - word_ll.max(axis=0)).clip(min=-_MAX_EVIDENCE)
        )
        doc_indices = np.repeat(np.arange(len(texts)), word_ids.lengths)
        doc_word_keys, counts = np.unique(
            doc_indices << 32 | word_ids.values, return_counts=True
        )
        likelihoods = likelihood_ratios.take(doc_word_keys & 0xFFFFFFFF, axis=1)
        return cls(
            likelihoods, counts.astype(np.float32), np.bincount(doc_word_keys >> 32)
        )

    def only(self, doc_mask: np.ndarray) -> "_Evidence":
        if doc_mask.all():
            return self
        word_mask = np.repeat(doc_mask, self.lengths)
        likelihoods = self.likelihoods.compress(word_mask, axis=1)
        return _Evidence(likelihoods, self.counts[word_mask], self.lengths[doc_mask])

    def total(self, per_word: np.ndarray | int) -> np.ndarray:
        """Sum ``per_word`` over each document, weighted by word count."""
        return np.add.reduceat(
            per_word * self.counts, offsets_of(self.lengths)[:-1], axis=-1
        )

    def joint(self, proportions: np.ndarray) -> np.ndarray:
        """Return joint language-word probabilities, given each document's language proportions."""
        return np.repeat(proportions, self.lengths, axis=1) * self.likelihoods


def _fit_proportions(evidence: _Evidence, allowed: np.ndarray) -> np.ndarray:
    """Run EM over each document's ``allowed`` languages until its proportions converge."""
    proportions = (allowed / allowed.sum(axis=0)).astype(np.float32)
    active_docs = np.arange(allowed.shape[1])
    while len(active_docs):
        joint = evidence.joint(proportions[:, active_docs])
        expected = evidence.total(joint / joint.sum(axis=0))
        expected /= expected.sum(axis=0)
        unconverged = (
            np.abs(expected - proportions[:, active_docs]).max(axis=0) > _TOLERANCE
        )
        proportions[:, active_docs] = expected
        active_docs = active_docs[unconverged]
        evidence = evidence.only(unconverged)
    return proportions


def _select_mixture(
    evidence: _Evidence, monolingual_ll: np.ndarray, penalty: float
) -> np.ndarray:
    """Add languages to each document's best one while the log-likelihood gain beats the penalty."""
    languages = np.arange(len(monolingual_ll))[:, None]
    selected = languages == monolingual_ll.argmax(axis=0)
    priority = np.where(
        selected, np.inf, _fit_proportions(evidence, np.ones_like(selected))
    )
    proportions = selected.astype(np.float32)
    best_ll = monolingual_ll.max(axis=0)
    min_gain = penalty * np.log1p(evidence.total(1))
    active_docs = np.arange(monolingual_ll.shape[1])
    for candidate in np.argsort(-priority, axis=0, kind="stable")[1:]:
        selected |= languages == candidate
        trial = _fit_proportions(evidence, selected[:, active_docs])
        trial_ll = evidence.total(np.log(evidence.joint(trial).sum(axis=0)))
        improved = trial_ll - min_gain[active_docs] > best_ll[active_docs]
        if not improved.any():
            break
        active_docs = active_docs[improved]
        evidence = evidence.only(improved)
        proportions[:, active_docs], best_ll[active_docs] = (
            trial[:, improved],
            trial_ll[improved],
        )
    return proportions


def _predict(texts: Ragged, model: LanguageModel, penalty: float) -> pa.StructArray:
    names = pa.array([*model.languages, UNDETERMINED])
    shares = np.zeros((len(texts), len(model.languages)))
    labels = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    valid_rows = np.flatnonzero(pc.match_substring_regex(texts.to_texts(), r"\p{L}"))
    if len(valid_rows) and model.languages:
        evidence = _Evidence.of(
            Ragged.of_texts(texts.to_texts().take(valid_rows)), model
        )
        monolingual_ll = evidence.total(np.log(evidence.likelihoods))
        weights = _select_mixture(evidence, monolingual_ll, penalty)[:-1]
        monolingual_ll = monolingual_ll[:-1]
        top_lang = np.where(
            weights.any(axis=0), weights.argmax(axis=0), monolingual_ll.argmax(axis=0)
        )
        top_index = (top_lang, np.arange(len(top_lang)))
        log_ratios = np.where(
            weights > 0, -np.inf, monolingual_ll - monolingual_ll[top_index]
        )
        log_ratios[top_index] = 0
        shares[valid_rows], labels[valid_rows] = weights.T, top_lang
        scores[valid_rows] = weights[top_index] / np.exp(log_ratios.clip(max=0)).sum(
            axis=0
        )
    selected = shares > 0
    mixtures = pa.MapArray.from_arrays(
        offsets_of(selected.sum(axis=1)),
        names.take(selected.nonzero()[1]),
        shares[selected],
    )
    columns = [names.take(labels), pa.array(scores), mixtures]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "lang_shares"])
