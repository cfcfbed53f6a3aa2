"""Language identification by word-first backoff (Jauhiainen et al., 2016).

A word seen in any language is scored by its log frequency in each. An out-of-vocabulary word is
scored by the mean of its known character 5-grams, backing off to 4-grams and so on down to single
characters. A text is assigned the language with the highest mean score over all its words.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import batched

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    concat,
    desc,
    explode,
    expr,
    length,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from ebbwatch.llm.scratch import Scratch
from ebbwatch.llm.texts import TextWorker, map_texts
from ebbwatch.runtime import create_literal_df
from ebbwatch.sources.store import TableStore

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# A run of more than 64 letters counts as several words.
_WORD = r"\p{L}[\p{L}\p{M}]{0,63}"
_MAX_CACHE_BYTES = 64 << 20
_BYTES_PER_ENTRY = 120
_WORD_BATCH_SIZE = 8192
_TABLE_NAME = "language_model"
_MODEL_SCHEMA = "lang string, order int, feature string, gain double"

# Indexed by n-gram order (0 for words). Maps each feature to its (language index, gain) pairs.
Gains = list[dict[str, tuple[tuple[int, float], ...]]]


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log frequencies, stored as gains over the log frequency of an unseen feature."""

    languages: tuple[str, ...]
    gains: Gains

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        texts_per_language: int = 2000,
        longest_ngram: int = 5,
        unseen_frequency: float = 1e-6,
        max_entries: int = 300_000,
    ) -> LanguageModel:
        """Train on the rows with non-null ``text`` and ``lang``. Other columns are ignored.

        Args:
            texts_per_language: maximum number of distinct texts per language, sampled by hash.
            longest_ngram: the n-gram length at which backoff starts.
            unseen_frequency: the frequency assumed for a feature never seen in a language.
            max_entries: maximum number of model entries. The most frequent features are kept.

        Raises:
            ValueError: if there are more than :data:`MAX_LANGUAGES` labels.
        """
        labelled = docs.select("lang", "text").dropna()
        # Count distinct texts, or a heavily duplicated language could be downsampled to nothing.
        by_language = labelled.groupBy("lang").agg(approx_count_distinct("text"))
        text_counts = dict(by_language.limit(MAX_LANGUAGES + 1).collect())
        if len(text_counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")

        with Scratch(docs.sparkSession, "language-model") as scratch:
            sample = _sample_per_language(labelled, text_counts, texts_per_language)
            counts = scratch.store(_count_features(sample, longest_ngram))
            totals = counts.groupBy("lang", "order").agg(F.sum("count").alias("total"))
            entries = (
                counts.join(broadcast(totals), ["lang", "order"])
                .select("lang", "order", "feature", expr("count / total AS frequency"))
                .filter(col("frequency") > unseen_frequency)
                .orderBy(desc("frequency"), "lang", "order", "feature")
                .limit(max_entries)
                .toArrow()
            )

        rows = zip(*entries.to_pydict().values(), strict=True)
        gains = (
            (*entry, math.log(frequency / unseen_frequency))
            for *entry, frequency in rows
        )
        return cls._of(text_counts, longest_ngram, gains)

    @classmethod
    def load(cls, store: TableStore) -> LanguageModel:
        """Load the most recently saved model from the store."""
        rows = store.load(_TABLE_NAME, _MODEL_SCHEMA).collect()
        longest_ngram = max((row.order for row in rows), default=0)
        entries = (row for row in rows if row.feature is not None)
        return cls._of({row.lang for row in rows}, longest_ngram, entries)

    @classmethod
    def _of(
        cls, languages: Iterable[str], longest_ngram: int, entries: Iterable[tuple]
    ) -> LanguageModel:
        lang_to_idx = {language: idx for idx, language in enumerate(sorted(languages))}
        gains: Gains = [{} for _ in range(longest_ngram + 1)]
        for language, order, feature, gain in sorted(entries):
            gains[order][feature] = (
                *gains[order].get(feature, ()),
                (lang_to_idx[language], gain),
            )
        return cls(tuple(lang_to_idx), gains)

    def save(self, store: TableStore) -> None:
        """Save the model for use on unlabelled corpora, atomically replacing any previous one."""
        # A placeholder row with a null feature records each language, even one with no features.
        rows = [
            (language, len(self.gains) - 1, None, None) for language in self.languages
        ]
        rows += [
            (self.languages[lang_idx], order, feature, gain)
            for order, features in enumerate(self.gains)
            for feature, entries in features.items()
            for lang_idx, gain in entries
        ]
        store.save(_TABLE_NAME, create_literal_df(store.spark, rows, _MODEL_SCHEMA))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each row's ``text``.

        The score is the softmax of the mean per-word log likelihoods. Ties go to the first
        language in code point order. A text that is null or has no letters gets ``und`` with score
        0, as does every text if the model is empty. Duplicate rows and null ids pass through,
        other columns are ignored, and empty input gives empty output.
        """
        predictions = docs.select("doc_id", self._verdict(docs).alias("verdict"))
        return predictions.select("doc_id", "verdict.lang_pred", "verdict.score")

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.5, wanted: list[str] | None = None
    ) -> DataFrame:
        """Filter to rows predicted to be in a ``wanted`` language with at least ``min_score``.

        All columns are preserved. ``wanted`` defaults to every language in the model. Texts with
        no letters are always dropped, and an empty model keeps all other rows.
        """
        if not self.languages:
            return docs.filter(col("text").rlike(_WORD))
        prediction = self._verdict(docs)
        is_wanted = prediction.lang_pred.isin(
            *(self.languages if wanted is None else wanted)
        )
        return docs.filter(is_wanted & (prediction.score >= min_score))

    def _verdict(self, docs: DataFrame) -> Column:
        languages = self.languages
        broadcast_gains = docs.sparkSession.sparkContext.broadcast(self.gains)

        def create_worker() -> TextWorker:
            scorer = _Scorer(languages, broadcast_gains.value)
            return lambda texts: [scorer.judge(text) for text in texts]

        return map_texts(
            "text", create_worker, "struct<lang_pred: string, score: double>"
        )


def _sample_per_language(
    labelled: DataFrame, text_counts: dict[str, int], max_texts: int
) -> DataFrame:
    """Sample up to ``max_texts`` distinct texts per language, downsampling before the shuffle."""
    fractions = [
        (language, 2 * max_texts / count) for language, count in text_counts.items()
    ]
    fractions = create_literal_df(
        labelled.sparkSession, fractions, "lang string, share double"
    )
    window = Window.partitionBy("lang").orderBy("lot")
    return (
        labelled.join(broadcast(fractions), "lang")
        .withColumn("lot", shiftrightunsigned(xxhash64("text"), 1))
        .filter(col("lot") / 2.0**63 <= col("share"))
        .dropDuplicates(["lang", "lot"])
        .withColumn("rank", row_number().over(window))
        .filter(col("rank") <= max_texts)
    )


def _count_features(sample: DataFrame, longest_ngram: int) -> DataFrame:
    """Count each word (``order`` 0) and character n-gram (``order`` n) per language."""
    word = explode(regexp_extract_all(lower("text"), lit(_WORD), 0)).alias("word")
    order = col("order")
    padded = concat(lit(" "), "word", lit(" "))
    last_start = when(order == 0, 1).otherwise(length(padded) - order + 1)
    feature = when(order == 0, col("word")).otherwise(
        padded.substr(col("start"), order)
    )
    return (
        sample.select("lang", word)
        .groupBy("lang", "word")
        .count()
        .withColumn("order", explode(sequence(lit(0), lit(longest_ngram))))
        .filter(last_start >= 1)
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .filter(feature != " ")
        .groupBy("lang", "order", feature.alias("feature"))
        .agg(F.sum("count").alias("count"))
    )


class _Scorer(dict):
    """Scores texts, lazily caching the summed gains and word count per whitespace-split token."""

    def __init__(self, languages: tuple[str, ...], gains: Gains) -> None:
        self._languages, self._gains = languages, gains
        self._find_words = regex.compile(_WORD).findall
        self._size = 0

    def judge(self, text: bytes) -> tuple[str, float]:
        """Return the predicted language and its score."""
        totals = np.zeros(len(self._languages) + 1)
        for tokens in batched(text.split(), _WORD_BATCH_SIZE):
            rows = np.frombuffer(b"".join(map(self.__getitem__, tokens)), np.float32)
            totals += rows.reshape(len(tokens), -1).sum(axis=0, dtype=np.float64)
        if not totals[-1] or not self._languages:
            return UNDETERMINED, 0.0
        means = totals[:-1] / totals[-1]
        return self._languages[means.argmax()], 1 / np.exp(means - means.max()).sum()

    def __missing__(self, token: bytes) -> bytes:
        words = self._find_words(token.decode(errors="replace").lower())
        totals = [0.0] * len(self._languages)
        for word in words:
            features = self._known_features(word)
            for entries in features:
                for lang_idx, gain in entries:
                    totals[lang_idx] += gain / len(features)
        if self._size > _MAX_CACHE_BYTES:
            self.clear()
            self._size = 0
        self[token] = row = array("f", [*totals, len(words)]).tobytes()
        self._size += _BYTES_PER_ENTRY + len(token) + len(row)
        return row

    def _known_features(self, word: str) -> list:
        """Return the word's model entries, backing off to its longest known n-grams."""
        if entries := self._gains[0].get(word):
            return [entries]
        padded = f" {word} "
        for n in range(len(self._gains) - 1, 0, -1):
            ngrams = [padded[start : start + n] for start in range(len(padded) - n + 1)]
            if known := list(filter(None, map(self._gains[n].get, ngrams))):
                return known
        return []
