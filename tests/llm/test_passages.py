import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from chartlake.llm.passages import (
    GEAR_TABLE,
    ChunkingConfig,
    _ranked,
    chunk_runs,
    drop_repeated_passages,
    gear_hashes,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    has_clashing_columns,
    generate_text,
    with_clashing_columns,
)


@given(st.binary(max_size=80))
def test_gear_hashes_match_reference_loop(data):
    rolling_hash, expected = 0, []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@given(st.text(max_size=50))
def test_insertion_changes_only_nearby_chunk_boundaries(prefix):
    text = generate_text("steady", 200, "cc").encode()
    shift = len(prefix.encode())
    resync_offset = 16 + len(
        b" ".join(text[16:].split(b" ")[: ChunkingConfig().max_words])
    )
    shifted_starts = chunk_runs(prefix.encode() + text)["start"] - shift
    assert [start for start in shifted_starts if start > resync_offset] == [
        start for start in chunk_runs(text)["start"] if start > resync_offset
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(["a", "b", "c", "é", "word", "w" * 40]), min_size=1, max_size=50
    ),
    *[st.text("ab \n", max_size=30)] * 4,
)
def test_fifty_word_passage_shares_a_digest_in_any_context(
    words, prefix_a, suffix_a, prefix_b, suffix_b
):
    assert ChunkingConfig().certain_words() == 50
    passage = " ".join((words * 50)[:50])
    text_a = f"{prefix_a}{passage}{suffix_a}"
    text_b = f"{prefix_b}{passage}{suffix_b}"
    assert np.intersect1d(
        chunk_runs(text_a.encode())["digest"], chunk_runs(text_b.encode())["digest"]
    ).size


def test_fully_removes_duplicate_texts_and_whole_line_passages_but_keeps_short_repeats(
    spark,
):
    passages = [generate_text(("lines", i), 50 + i) for i in range(40)]
    short_passage = generate_text("short", 19)
    texts = list(enumerate(passages)) + [
        (100 + i, passage) for i, passage in enumerate(passages)
    ]
    expected = dict(enumerate(passages)) | {100 + i: "" for i in range(40)}
    for i, passage in enumerate(passages):
        head = generate_text(("head", i), 30)
        tail = f"{generate_text(i, 9)} {short_passage} {generate_text(-i - 1, 9)}"
        texts.append((200 + i, f"{head}\n{passage}\n\n{tail}"))
        expected[200 + i] = f"{head}\n\n\n{tail}"
    rows = drop_repeated_passages(
        make_documents_df(spark, texts).repartition(3)
    ).collect()
    assert {row.doc_id: row.text for row in rows} == expected


def test_removes_only_later_occurrences(spark):
    passages = [
        generate_text(("passage", i), 51, language)
        for i, language in enumerate(["aa", "bb", "cc"] * 10)
    ]
    passages.append(
        "".join(map(chr, np.random.default_rng(0).integers(0x4E00, 0x9000, 120)))
    )
    texts = [
        (
            doc_id,
            f"{generate_text(doc_id, doc_id)} {passages[doc_id % 31]} {generate_text(-doc_id - 1, 30)}\nA short common line.",
        )
        for doc_id in range(124)
    ]
    rows = sorted(
        drop_repeated_passages(make_documents_df(spark, texts).repartition(3)).collect()
    )
    for row, (doc_id, text) in zip(rows, texts, strict=True):
        if doc_id < 31:
            assert (row.text, row.removed, row.removed_bytes) == (text, [], 0)
        else:
            [(start, end)], data = row.removed, text.encode()
            assert (
                row.text == (data[:start] + data[end:]).decode()
                and row.removed_bytes == end - start
            )
            assert any(
                data[start:end] in earlier_text.encode()
                for _, earlier_text in texts[:doc_id]
            )
            assert end - start > len(passages[doc_id % 31].encode()) / 2
    assert (
        sorted(
            drop_repeated_passages(
                make_documents_df(spark, texts).coalesce(1)
            ).collect()
        )
        == rows
    )


def test_handles_duplicates_within_document_repeats_and_edge_case_rows(spark):
    passage = generate_text("own", 100)
    texts = [
        (1, f"{passage} {passage}"),
        (9999, generate_text("twice", 40)),
        (None, generate_text("one id", 40)),
        *EDGE_CASE_TEXTS,
    ]
    rows = drop_repeated_passages(
        with_clashing_columns(make_documents_df(spark, texts))
    ).collect()
    [deduplicated_text] = [row.text for row in rows if row.doc_id == 1]
    assert deduplicated_text.startswith(passage) and len(deduplicated_text) < 1.3 * len(
        passage
    )
    other_rows = [(row.doc_id, row.text) for row in rows if row.doc_id != 1]
    assert Counter(other_rows) == Counter(
        [(9999, ""), (None, ""), *EDGE_CASE_TEXTS]
    ) and all(map(has_clashing_columns, rows))


def test_two_stage_ranking_of_skewed_digest_gives_same_result(
    spark, monkeypatch, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    texts = [
        (i, f"{generate_text(i % 290, 25)}\n{generate_text('everywhere', 30)}")
        for i in range(300)
    ]
    docs = make_documents_df(spark, [*texts, texts[0], (None, texts[5][1])])
    max_group_sizes = []

    def ranked_spy(runs_df, *partition_cols):
        max_group_sizes.append(
            runs_df.groupBy("digest", *partition_cols)
            .count()
            .agg({"count": "max"})
            .first()[0]
        )
        return _ranked(runs_df, *partition_cols)

    monkeypatch.setattr("chartlake.llm.passages._ranked", ranked_spy)
    monkeypatch.setattr("chartlake.llm.passages._PARTS", 16)
    monkeypatch.setattr("chartlake.llm.passages._SCOUTED_ONE_IN", 4)
    *expected_texts, null_id_text = reference_passage_removal(
        [text for _, text in [*texts, texts[5]]]
    )
    for config in (ChunkingConfig(), ChunkingConfig(runs_per_task=1)):
        rows = drop_repeated_passages(docs, config).select("doc_id", "text").collect()
        assert Counter(map(tuple, rows)) == Counter(
            [*enumerate(expected_texts), texts[0], (None, null_id_text)]
        )
    single_stage_max, first_stage_max, second_stage_max = max_group_sizes
    assert single_stage_max == 302 and first_stage_max < 40 and second_stage_max <= 17


def reference_chunk_ranges(data: bytes) -> list[tuple[int, int]]:
    """Return the byte ranges to hash, assuming every word is shorter than the rolling hash window."""
    word_spans = [match.span() for match in re.finditer(rb"\S+", data)]
    hashes = gear_hashes(np.frombuffer(data, np.uint8))
    word_hashes = [hashes[start] for start, _ in word_spans]
    line_ends = {
        n
        for n in range(1, len(word_spans))
        if b"\n" in data[word_spans[n - 1][1] : word_spans[n][0]]
    } | {len(word_spans)}
    boundaries = {0, *line_ends}
    for start in range(len(word_spans) - 7):
        boundaries |= {
            n
            for n in range(start, start + 8)
            if word_hashes[n] == max(word_hashes[start : start + 8])
        }
    chunks = {
        (start, min(end for end in boundaries if end >= start + 20))
        for start in boundaries
        if start + 20 <= len(word_spans)
    }
    chunks |= {
        (max(start for start in boundaries if start <= end - 20), end)
        for end in line_ends
        if end >= 20
    }
    return sorted(
        (word_spans[start][0], word_spans[end - 1][1]) for start, end in chunks
    )


def reference_passage_removal(texts: list[str]) -> list[str]:
    seen, expected = set(), []
    for data in map(str.encode, texts):
        removed_offsets = set()
        for start, end in reference_chunk_ranges(data):
            removed_offsets.update(range(start, end) if data[start:end] in seen else ())
            seen.add(data[start:end])
        expected.append(
            bytes(
                byte
                for offset, byte in enumerate(data)
                if offset not in removed_offsets
            ).decode()
        )
    return expected


def test_passage_removal_matches_reference_implementation(spark):
    rng = random.Random(0)
    passages = [generate_text(("stock", size), size) for size in range(5, 90, 4)]
    texts = [
        "".join(
            rng.choice(passages) + rng.choice(" \n") for _ in range(rng.randrange(5))
        )
        for _ in range(60)
    ]
    rows = drop_repeated_passages(
        make_documents_df(spark, enumerate(texts)).repartition(3)
    ).collect()
    assert (
        [row.text for row in sorted(rows)] == reference_passage_removal(texts) != texts
    )
