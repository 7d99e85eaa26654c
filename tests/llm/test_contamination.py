import random
import re
from collections import Counter

import pytest

from chartlake.llm.contamination import drop_contaminated, find_contamination
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    has_clashing_columns,
    generate_text,
    with_clashing_columns,
    generate_words,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def brute_force_contamination(doc_id, text, items):
    doc_tokens = split_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_tokens in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(len(item_tokens), 10)
        ngrams = (
            {
                tuple(item_tokens[start : start + ngram_size])
                for start in range(len(item_tokens) - ngram_size + 1)
            }
            if item_tokens
            else set()
        )
        for start in range(len(doc_tokens) - ngram_size + 1):
            if tuple(doc_tokens[start : start + ngram_size]) in ngrams:
                matched_positions |= set(range(start, start + ngram_size))
                item_ids |= {item_id} - {None}
    return (
        doc_id,
        len(doc_tokens),
        len(matched_positions),
        tuple(sorted(matched_positions)),
        tuple(sorted(item_ids)),
        bool(matched_positions),
    )


def assert_matches_brute_force(spark, texts, items, **options):
    docs_df = make_documents_df(spark, texts)
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    rows = find_contamination(
        with_clashing_columns(docs_df), with_clashing_columns(benchmark_df), **options
    ).collect()
    actual = [
        (
            *row[:3],
            tuple(position for span in row.spans for position in range(*span)),
            tuple(row.item_ids),
            row.contaminated,
        )
        for row in rows
    ]
    assert Counter(actual) == Counter(
        brute_force_contamination(doc_id, text, items) for doc_id, text in texts
    )
    return {row.doc_id: row.n_hit for row in rows}


def test_detects_ten_word_overlap_at_any_offset_but_not_nine(spark):
    item_words = generate_words("item", 30, "bb")
    texts = [
        (
            start,
            f"{generate_text(start, start)} {', '.join(item_words[start : start + 10]).title()}",
        )
        for start in range(21)
    ]
    texts += [
        (50, " ".join(item_words[:9] + ["x"] + item_words[9:18])),
        (51, f"{generate_text(1, 40_000)} {' '.join(item_words)} end"),
        *EDGE_CASE_TEXTS,
    ]
    items = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (2, " ".join(item_words[5:])),
        (None, generate_text("twice", 12)),
    ]
    hit_counts = assert_matches_brute_force(
        spark, texts, [*items, (3, None), (4, " ?! ")]
    )
    assert (hit_counts[50], hit_counts[51], hit_counts[9007]) == (0, 30, 12)


@pytest.mark.parametrize(
    ("gram", "lengths"), [(5, (10, 14, 25)), (5, (3, 4, 7, 9, 12)), (2, (6, 8, 11))]
)
def test_repetitive_texts_and_short_items_match_brute_force(spark, gram, lengths):
    rng = random.Random(gram)
    texts = [(doc_id, " ".join(rng.choices("ab", k=doc_id))) for doc_id in range(80)]
    items = [
        (item_id, " ".join(rng.choices("ab", k=length)))
        for item_id, length in enumerate(lengths)
    ]
    assert any(
        assert_matches_brute_force(
            spark,
            [*texts, (99, "a " * 50 + "Z")],
            [*items, (98, "a " * 10), (99, "z")],
            gram=gram,
        ).values()
    )


def test_drops_only_contaminated_rows(spark):
    docs_df = with_clashing_columns(make_documents_df(spark, EDGE_CASE_TEXTS))
    clean_rows = drop_contaminated(
        docs_df,
        spark.createDataFrame([(1, generate_text("one id", 10))], BENCHMARK_SCHEMA),
    ).collect()
    assert Counter(EDGE_CASE_TEXTS) - Counter(
        (row.doc_id, row.text) for row in clean_rows
    ) == {(9008, generate_text("one id", 40)): 1}
    assert all(map(has_clashing_columns, clean_rows))
    assert drop_contaminated(
        docs_df, spark.createDataFrame([], BENCHMARK_SCHEMA)
    ).count() == len(EDGE_CASE_TEXTS)
