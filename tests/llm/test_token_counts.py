import os
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer

from chartlake.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)

TEXTS = [
    *((doc_id, generate_text(doc_id, doc_id % 23)) for doc_id in range(60)),
    (61, "a <|endoftext|> b"),
    *EDGE_CASE_TEXTS,
]


def get_tokenizer_path(filename: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def get_sorted_token_counts(texts) -> list[int]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return sorted(
        len(tokenizer.encode(text or "", add_special_tokens=False)) for _, text in texts
    )


def test_histogram_statistics_match_raw_token_counts(spark, many_partitions):
    lengths = get_sorted_token_counts(TEXTS)
    histogram_df = length_histogram(
        with_clashing_columns(make_documents_df(spark, TEXTS))
    )
    assert sorted(map(tuple, histogram_df.collect())) == [
        (
            length,
            count,
            max((other for other in lengths if other < length), default=None),
            sum(other >= length for other in lengths),
            sum(other for other in lengths if other >= length),
            len(lengths),
            sum(lengths),
            sum(other <= length for other in lengths) / len(lengths),
            sum(min(other, length) for other in lengths),
        )
        for length, count in sorted(Counter(lengths).items())
    ]
    limits = [0, 1, 17, 2048, 10**9]
    assert sorted(map(tuple, truncated_totals(histogram_df, limits).collect())) == [
        (
            limit,
            sum(n > limit for n in lengths),
            sum(max(n - limit, 0) for n in lengths),
            sum(min(n, limit) for n in lengths),
        )
        for limit in limits
    ]
    quantiles = dict(length_quantiles(histogram_df, [0, 0.5, 1]).collect())
    assert quantiles == {0: 0, 0.5: lengths[(len(lengths) - 1) // 2], 1: lengths[-1]}


def test_counts_tokens_in_very_long_whitespace_run(spark):
    texts = [(1, "start" + " " * 1_200_000 + "end's 12")]
    assert [
        row.n_tokens
        for row in length_histogram(make_documents_df(spark, texts)).collect()
    ] == get_sorted_token_counts(texts)


def test_selects_tokenizer_by_vocabulary_file_extension(spark):
    docs_df = make_documents_df(spark, TEXTS[:62])
    processor = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )
    expected = sum(len(processor.encode(text or "")) for _, text in TEXTS[:62])
    assert (
        length_histogram(docs_df, get_tokenizer_path("piece_bpe_32k.model"))
        .first()
        .total_tokens
        == expected
    )
    assert length_histogram(
        docs_df, get_tokenizer_path("byte_bpe_50k.json")
    ).first().total_tokens == sum(get_sorted_token_counts(TEXTS[:62]))
    with pytest.raises(ValueError, match="must end in"):
        length_histogram(docs_df, "words.txt")
