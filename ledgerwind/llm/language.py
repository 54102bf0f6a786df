"""Language identification using rank-order n-gram profiles.

Implements Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists the most
frequent n-grams of a language or document in rank order. Each document is assigned the language
whose profile has the smallest out-of-place distance to its own.

N-grams are one to three lowercase letters within a word, which is padded with a space on each side.
Each n-gram is packed into one integer, using 21 bits per code point.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwind.llm.corpus import select_id_and_text, read_documents
from ledgerwind.llm.ragged import concat_ranges, run_offsets
from ledgerwind.llm.tasks import map_texts

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 400
# Together with the profile size, this limits the size of the model sent to every task.
MAX_LANGUAGES = 2000

_SPACE = ord(" ")
_CODE_BITS = 21


@dataclass(frozen=True)
class _RankIndex:
    """Inverted index from each n-gram to the language profiles that contain it.

    For each of the sorted `grams`, `offsets` delimits its entries in `holders` (language indices) and `ranks`.
    """

    languages: list[str]
    grams: np.ndarray
    offsets: np.ndarray
    holders: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, profiles: pa.Table) -> _RankIndex:
        profiles = profiles.sort_by("gram")
        languages, language_indices = np.unique(
            profiles["lang"].to_numpy(), return_inverse=True
        )
        grams = profiles["gram"].to_numpy()
        offsets = run_offsets(grams)
        return cls(
            languages.tolist(),
            grams[offsets[:-1]],
            offsets,
            language_indices,
            profiles["rank"].to_numpy(),
        )

    def distances(self, profile: np.ndarray, penalty: int) -> np.ndarray:
        """Return the out-of-place distance to each language. An n-gram missing from a language costs `penalty`."""
        gram_indices = np.minimum(
            np.searchsorted(self.grams, profile), len(self.grams) - 1
        )
        doc_ranks = np.flatnonzero(self.grams[gram_indices] == profile)
        starts = self.offsets[gram_indices[doc_ranks]]
        language_counts = self.offsets[gram_indices[doc_ranks] + 1] - starts
        entries = concat_ranges(starts, language_counts)
        penalty_reductions = penalty - np.abs(
            self.ranks[entries] - np.repeat(doc_ranks, language_counts)
        )
        return penalty * len(profile) - np.bincount(
            self.holders[entries], penalty_reductions, len(self.languages)
        )


def learn_profiles(
    labelled_docs: DataFrame, profile_size: int = LANGUAGE_PROFILE_SIZE
) -> DataFrame:
    """Return the most frequent n-grams across each language's full texts as `lang`, `gram` and a zero-based `rank`.

    Rows with a null `lang` or `text` are ignored, and duplicate rows are counted each time. Frequency
    ties are broken by n-gram length (shortest first), then by code point.
    """

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts_by_lang: dict[str, list[str]] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts_by_lang.setdefault(lang, []).append(text)
        grams, counts = zip(
            *(_count_ngrams(" ".join(texts)) for texts in texts_by_lang.values())
        )
        langs = pa.array(list(texts_by_lang)).take(
            np.repeat(np.arange(len(texts_by_lang)), list(map(len, grams)))
        )
        return pa.record_batch(
            {"lang": langs, "gram": np.concatenate(grams), "n": np.concatenate(counts)}
        )

    examples = labelled_docs.select(
        F.col("lang").cast("string").alias("lang"), "text"
    ).dropna()
    counts = map_texts(examples, count_batch, "lang string, gram bigint, n bigint")
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    frequency_rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    )
    ranked = totals.withColumn("place", frequency_rank).filter(
        F.col("place") <= profile_size
    )
    return ranked.select("lang", "gram", (F.col("place") - 1).alias("rank"))


def identify_languages(
    docs: DataFrame, profiles: DataFrame, profile_size: int = DOCUMENT_PROFILE_SIZE
) -> DataFrame:
    """Predict each row's language, returning `doc_id`, `lang_pred`, `score` and the `margin` over the second best.

    The score is 1 - distance / maximum possible distance. N-grams are counted over the full text, regardless
    of length. Text that is null or has no letters is labelled `und` with score 0, as is all text if `profiles`
    is empty. Ties go to the first language by name. Rows are classified independently, so null and duplicate
    ids pass through. Empty input returns an empty DataFrame.
    """
    max_rows = MAX_LANGUAGES * LANGUAGE_PROFILE_SIZE
    profile_table = (
        profiles.select("lang", "gram", "rank").limit(max_rows + 1).toArrow()
    )
    if len(profile_table) > max_rows:
        raise ValueError(f"the profiles may hold {max_rows} n-grams in all")
    index = _RankIndex.of(profile_table)
    penalty = max(int(index.ranks.max(initial=0)) + 1, profile_size)

    def predict_language(text: str) -> tuple[str, float, float]:
        if not index.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        grams, counts = _count_ngrams(text)
        profile = grams[np.argsort(-counts, kind="stable")[:profile_size]]
        scores = 1 - index.distances(profile, penalty) / (penalty * len(profile))
        *_, second_best, best = 0.0, *np.sort(scores)
        return index.languages[scores.argmax()], best, best - second_best

    def predict_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        langs, scores, margins = map(
            pa.array, zip(*map(predict_language, batch["text"].to_pylist()))
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": langs,
                "score": scores,
                "margin": margins,
            }
        )

    schema = "doc_id bigint, lang_pred string, score double, margin double"
    return map_texts(select_id_and_text(docs), predict_batch, schema)


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of `text` in ascending order, with their counts."""
    codes = _build_case_fold_table().take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    )
    in_word = codes != _SPACE
    bigrams = codes[:-1].astype(np.int64) << _CODE_BITS | codes[1:]
    trigrams = bigrams[:-1] << _CODE_BITS | codes[2:]
    grams_by_length = (
        codes.compress(in_word),
        bigrams.compress(in_word[:-1] | in_word[1:]),
        trigrams.compress(in_word[1:-1]),
    )
    grams = np.concatenate([np.sort(group) for group in grams_by_length])
    offsets = run_offsets(grams)
    return grams[offsets[:-1]], np.diff(offsets)


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a lookup table mapping letters and combining marks to lowercase, and all other code points to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.int32)
    for character in filter(str.isprintable, map(chr, range(len(table)))):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using profiles trained without the 25% of documents marked `held_out`."""
    docs = read_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, learn_profiles(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "margin"
    )
