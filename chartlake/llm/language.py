"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and are
interleaved, one bit per language in every slot, so ANDing an n-gram's slots tests membership for all languages
at once. A text's hits are counted per language and corrected for that filter's false positive rate, and the
language that matches the largest fraction of its n-grams is predicted.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, arrow_udf, bit_or, col, greatest, lit

from chartlake.llm.arrays import rolling_hashes
from chartlake.llm.corpus import (
    pack_rows,
    unpack_rows,
    limit_arrow_batch_size,
    utf8_bytes,
)
from chartlake.operators.frames import lookup_join
from chartlake.session import as_scratch_table

UNDETERMINED = "und"

# An n-gram's slot indices are three bit fields of its 64-bit hash, so the filters take 256 KB per language.
SLOT_BITS, PROBES = 21, 3

# Chunk size for hashing, in characters, and the number of n-grams to buffer before aggregating counts.
_PIECE, _BUFFER = 2**16, 2**20

_SPACE = ord(" ")
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters for `languages`: bit i of `slices[j, slot]` belongs to language 8j + i."""

    languages: list[str]
    orders: tuple[int, ...]
    slices: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter."""
        set_bits = _count_bits(self.slices)[: len(self.languages)]
        return (set_bits / 2**SLOT_BITS) ** PROBES


def fit_language_filters(
    docs: DataFrame,
    orders: Sequence[int] = (2, 3, 4),
    min_frequency: float = 1e-6,
    max_ratio: float = 4.0,
    max_languages: int = 512,
) -> LanguageFilters:
    """Fit the filters on the full `text` of every row with a `lang` label; other rows and columns are ignored.

    A language's filter contains the n-grams with a relative frequency of at least `min_frequency`, unless they are
    over `max_ratio` times as frequent in another language. Both thresholds are relative, so quotations and label
    noise do not saturate the filters as the corpus grows. Rows are not deduplicated. Only the fixed-size filters
    are collected to the driver. They are later broadcast, so exceeding `max_languages` is an error; increase it if
    every executor can hold 256 KB per language. Empty input, or no labelled text with letters, yields no languages.
    """
    labelled = docs.filter(col("lang") != UNDETERMINED).select(
        "lang", utf8_bytes("text").alias("text")
    )
    counts = as_scratch_table(
        _count_ngrams(labelled, orders)
        .groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses"))
    )
    totals = as_scratch_table(counts.groupBy("lang").agg(F.sum("uses").alias("total")))
    languages = sorted(row.lang for row in totals.take(max_languages + 1))
    if len(languages) > max_languages:
        raise ValueError(
            f"The column lang has more than {max_languages} values; see max_languages."
        )
    slices = np.zeros((-(-len(languages) // 8), 2**SLOT_BITS), np.uint8)
    if languages:
        frequency = col("uses") / col("total")
        cutoff = greatest(
            F.max(frequency).over(Window.partitionBy("gram")) / max_ratio,
            lit(min_frequency),
        )
        ngrams = (
            lookup_join(counts, totals, ["lang"])
            .withColumn("is_typical", frequency >= cutoff)
            .filter("is_typical")
        )
        words = _build_filter_words(
            ngrams.withColumn("number", array_position(lit(languages), col("lang")) - 1)
        )
        slices.reshape(-1).view("<i8")[words["word"].to_numpy()] = words[
            "bits"
        ].to_numpy()
    return LanguageFilters(languages, tuple(orders), slices)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred` and `score`, the fraction of n-grams matching that language, to every row of `docs`.

    Only `text` is read, without truncation. The result is `und` with score 0 if the text is null or has no letters,
    or if the filters have no languages. Ties go to the language that sorts first. Rows are classified independently,
    without a shuffle. Other columns pass through unless they share a name with an output column. Empty input
    returns no rows.
    """
    predictions = pack_rows(docs, verdict=_predict_language(docs.sparkSession, filters))
    return unpack_rows(
        predictions, lang_pred=col("verdict.lang"), score=col("verdict.score")
    )


def filter_identified(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.3
) -> DataFrame:
    """Keep the rows of `docs`, unchanged, for which `identify_languages` finds a language scoring at least `min_score`.

    If the filters have no languages to score against, all texts that contain a letter are kept.
    """
    if not filters.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = pack_rows(docs, verdict=_predict_language(docs.sparkSession, filters))
    return unpack_rows(
        predictions.filter(
            (col("verdict.lang") != UNDETERMINED) & (col("verdict.score") >= min_score)
        )
    )


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
        for char in characters
    )
    return np.fromiter(map(ord, folded), np.uint32)


def _hash_ngrams(
    text: str, fold_table: np.ndarray, orders: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield the hashes of all n-grams, one chunk at a time. Separators between words collapse to a single space."""
    if not any(map(str.isalpha, text)):
        return
    text, overlap = text + " ", np.array([_SPACE], np.uint64)
    for start in range(0, len(text), _PIECE):
        codepoints = fold_table.take(
            np.frombuffer(text[start : start + _PIECE].encode("utf-32-le"), "<u4")
        )
        is_letter = np.concatenate([overlap[-1:], codepoints]) != _SPACE
        codepoints = np.concatenate(
            [overlap, codepoints[is_letter[1:] | is_letter[:-1]]]
        )
        yield np.concatenate(
            [
                rolling_hashes(codepoints[max(len(overlap) - n + 1, 0) :], n)
                for n in orders
            ]
        )
        overlap = codepoints[-max(orders) :]


def _count_ngrams(labelled: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Compute partial counts of each `gram` per `lang`."""
    limit_arrow_batch_size(labelled.sparkSession)
    fold_table_bc = labelled.sparkSession.sparkContext.broadcast(
        _build_case_fold_table()
    )

    def iter_partial_counts(texts: list[pa.Scalar]) -> Iterator[pa.Table]:
        buffer, size = [], 0
        for text in texts:
            for hashes in _hash_ngrams(
                text.as_py().decode(errors="replace"), fold_table_bc.value, orders
            ):
                buffer.append(hashes)
                size += len(hashes)
                if size >= _BUFFER:
                    yield _aggregate_counts(buffer)
                    buffer, size = [], 0
        if buffer:
            yield _aggregate_counts(buffer)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language = defaultdict(list)
            for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
                by_language[language].append(text)
            for language, texts in by_language.items():
                for counts in iter_partial_counts(texts):
                    yield from counts.append_column(
                        "lang", pa.repeat(language, len(counts))
                    ).to_batches()

    return labelled.mapInArrow(count_partition, "gram long, uses long, lang string")


def _aggregate_counts(hash_chunks: list[np.ndarray]) -> pa.Table:
    hashes, counts = np.unique(
        np.concatenate(hash_chunks).view(np.int64), return_counts=True
    )
    return pa.table({"gram": hashes, "uses": counts})


def _build_filter_words(ngrams: DataFrame) -> pa.Table:
    """Build the filters as 64-bit words of eight slots each, from each `gram` and its language index `number`."""
    slots = ", ".join(
        f"shiftrightunsigned(gram, {probe * SLOT_BITS}) & {2**SLOT_BITS - 1}"
        for probe in range(PROBES)
    )
    bits = ngrams.selectExpr("number", f"explode(array({slots})) AS slot").selectExpr(
        f"(number DIV 8 * {2**SLOT_BITS} + slot) DIV 8 AS word",
        "shiftleft(1L, int(slot % 8 * 8 + number % 8)) AS bit",
    )
    return bits.groupBy("word").agg(bit_or("bit").alias("bits")).toArrow()


def _count_bits(masks: np.ndarray) -> np.ndarray:
    """Count the set bits per language, given one row of bytes for every eight languages."""
    return np.array(
        [np.bincount(row, minlength=256) @ _BITS_OF_BYTE for row in masks], np.int64
    ).reshape(-1)


def _language_masks(slices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return, for each n-gram hash, a bitmask of the languages whose filter contains it."""
    masks = np.full((len(slices), len(hashes)), 0xFF, np.uint8)
    for probe in range(PROBES):
        masks &= slices.take(
            (hashes.view(np.int64) >> probe * SLOT_BITS) & (2**SLOT_BITS - 1), axis=1
        )
    return masks


def _predict_language(spark: SparkSession, filters: LanguageFilters) -> Column:
    """Predict the language of the `text` column, as a struct of `lang` and `score`."""
    languages = filters.languages
    orders = filters.orders
    fp_rates = filters.false_positive_rates()
    limit_arrow_batch_size(spark)
    tables_bc = spark.sparkContext.broadcast((_build_case_fold_table(), filters.slices))

    def predict(text: str) -> dict:
        fold_table, slices = tables_bc.value
        hits = np.zeros(len(languages), np.int64)
        ngram_count = 0
        for hashes in _hash_ngrams(text, fold_table, orders):
            hits += _count_bits(_language_masks(slices, hashes))[: len(languages)]
            ngram_count += len(hashes)
        if not (ngram_count and languages):
            return {"lang": UNDETERMINED, "score": 0.0}
        scores = (
            (hits / ngram_count - fp_rates) / np.maximum(1 - fp_rates, 1e-9)
        ).clip(0, 1)
        return {"lang": languages[scores.argmax()], "score": scores.max()}

    @arrow_udf("struct<lang: string, score: double>")
    def predict_batch(texts: pa.Array) -> pa.Array:
        predictions = [predict(text.as_py().decode(errors="replace")) for text in texts]
        return pa.array(
            predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
        )

    return predict_batch(utf8_bytes("text"))
