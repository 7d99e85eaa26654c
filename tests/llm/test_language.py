import zlib
from collections import Counter

import numpy as np
import pytest

from chartlake.llm.language import (
    LanguageFilters,
    identify_languages,
    filter_identified,
    fit_language_filters,
)
from chartlake.llm.queries import document_languages
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    has_clashing_columns,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (generate_text(seed, 200, language), language)
        for language in SYLLABLES
        for seed in range(20)
    ]
    rows += [
        (generate_text("wrong label", 200, "bb"), "aa"),
        (generate_text("no label", 200), None),
        (None, "aa"),
        ("123", "digits"),
    ]
    return fit_language_filters(spark.createDataFrame(rows, "text string, lang string"))


def test_predicts_language_of_held_out_sample_documents(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    rows = (
        document_languages(spark, str(sample_dir))
        .join(spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.99


def test_prediction_uses_full_text(spark, filters):
    texts = [
        (1, f"{generate_text(1, 50_000, 'aa')} {generate_text(2, 90_000, 'cc')}"),
        (2, generate_text(3, 3, "bb").upper()),
    ]
    predictions = (
        identify_languages(make_documents_df(spark, texts), filters)
        .orderBy("doc_id")
        .collect()
    )
    assert filters.languages == ["aa", "bb", "cc"] and [
        row.lang_pred for row in predictions
    ] == ["cc", "bb"]
    assert predictions[0].score == pytest.approx(0.64, abs=0.03)


def test_handles_edge_case_rows_and_clashing_columns(spark, filters):
    docs = with_clashing_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS, lang=None)
    ).selectExpr("*", "'old' AS score")
    rows = identify_languages(docs, filters).collect()
    undetermined = [(row.doc_id, row.score) for row in rows if row.lang_pred == "und"]
    assert Counter(undetermined) == Counter(
        (doc_id, 0) for doc_id in (9001, 9002, 9003, 9004, None)
    )
    identified = filter_identified(docs, filters).collect()
    assert Counter(row.doc_id for row in identified) == {
        9006: 1,
        9007: 2,
        9008: 2,
        None: 1,
    }
    assert all(has_clashing_columns(row) and row.score == "old" for row in identified)


def test_false_positives_do_not_inflate_score_of_saturated_filter(spark, filters):
    noise = (np.random.default_rng(0).random(filters.slices.shape) < 0.9).astype(
        np.uint8
    )
    saturated_filters = LanguageFilters(
        filters.languages, filters.orders, filters.slices | noise
    )
    unseen_text = "".join(
        map(chr, np.random.default_rng(1).integers(0x4E00, 0x9000, 3000))
    )
    [row] = identify_languages(
        make_documents_df(spark, [(1, f"{generate_text(1, 300, 'bb')} {unseen_text}")]),
        saturated_filters,
    ).collect()
    assert (
        saturated_filters.false_positive_rates()[0] > 0.7 > row.score
        and row.lang_pred == "bb"
    )


def test_supports_more_than_eight_languages(spark):
    rows = [
        (" ".join(chr(0x4E00 + 10 * n + i) * 3 for i in range(10)), f"l{n:02}")
        for n in range(19)
    ]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert all(
        row.lang_pred == row.lang
        for row in identify_languages(docs, fit_language_filters(docs)).collect()
    )


def test_filters_fitted_without_labels_predict_und_and_keep_texts_with_letters(spark):
    docs = make_documents_df(spark, [(1, "some words"), (2, "42")], lang=None)
    empty_filters = fit_language_filters(docs)
    assert {
        row.lang_pred for row in identify_languages(docs, empty_filters).collect()
    } == {"und"}
    assert [row.doc_id for row in filter_identified(docs, empty_filters).collect()] == [
        1
    ]


def test_scores_match_exact_ngram_sets_and_ties_resolve_to_first_language(spark):
    def get_ngrams(text):
        return [
            f" {text} "[start : start + order]
            for order in (2, 3, 4)
            for start in range(len(text) + 3 - order)
        ]

    training_texts = {
        language: generate_text(0, 150, language) for language in SYLLABLES
    } | {"ab": generate_text(0, 150, "aa")}
    freqs_by_language = {
        language: {
            ngram: count / len(get_ngrams(text))
            for ngram, count in Counter(get_ngrams(text)).items()
        }
        for language, text in sorted(training_texts.items())
    }
    ngrams_by_language = {
        language: {
            ngram
            for ngram in freqs
            if all(
                freqs[ngram] >= other.get(ngram, 0) / 4
                for other in freqs_by_language.values()
            )
        }
        for language, freqs in freqs_by_language.items()
    }
    training_df = spark.createDataFrame(
        list(training_texts.items()), "lang string, text string"
    )
    texts = [
        f"{generate_text(n, 3 + n, language)} {generate_text(n, 9, 'bb')}"
        for n, language in enumerate([*SYLLABLES] * 8, 1)
    ]
    rows = identify_languages(
        make_documents_df(spark, enumerate(texts)),
        fit_language_filters(training_df, max_languages=4),
    ).collect()
    for row in rows:
        scores = {
            language: np.mean([ngram in ngrams for ngram in get_ngrams(row.text)])
            for language, ngrams in ngrams_by_language.items()
        }
        assert (row.lang_pred, row.score) == (
            max(scores, key=scores.get),
            pytest.approx(max(scores.values())),
        )
    assert {row.lang_pred for row in rows} == set(SYLLABLES)
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_filters(training_df, max_languages=3)
