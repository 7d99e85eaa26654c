"""Test encoding and decoding against the sentencepiece library, and backtracking against reference BPE."""

import random
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from chartlake.llm.backtracking import BacktrackingEncoder
from chartlake.llm.piece_model import CONTROL, NORMAL, UNKNOWN, USER_DEFINED, PieceModel
from chartlake.llm.queries import sentence_piece_round_trip
from chartlake.llm.sentence_pieces import (
    DEFAULT_MODEL,
    SentencePieceCodec,
    decode_ids,
    encode_texts,
    load_model,
)
from chartlake.llm.vocabularies import resolve_vocabulary_path
from chartlake.sources.tables import read_table
from tests.helpers import values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    has_clashing_columns,
    sha256,
    with_clashing_columns,
)

FRAGMENTS = [
    *" \n\t\r\0▁�é😀梦龘.-=0",
    "  ",
    "the",
    "ing",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "\U0010ffff",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=40).map(
    "".join
)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(None, DEFAULT_MODEL))
    )


@pytest.fixture(scope="module")
def codec() -> SentencePieceCodec:
    return SentencePieceCodec(load_model())


def encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a protobuf field whose tag and varint value or length each fit in one byte."""
    if isinstance(value, float):
        return bytes([field_number << 3 | 5]) + struct.pack("<f", value)
    return (
        bytes([field_number << 3, value])
        if isinstance(value, int)
        else bytes([field_number << 3 | 2, len(value)]) + value
    )


def make_small_model(
    normaliser: bytes = b"", model_type: int = 2, kind: int = NORMAL
) -> bytes:
    """Serialise a synthetic model with no byte fallback and some pieces that span a space."""
    normal_pieces = ["ab", "b▁", "▁a", "b▁a", "aa", "▁▁", "aab", "a", "b", "▁"]
    pieces = [
        ("<unk>", UNKNOWN),
        ("<s>", CONTROL),
        ("</s>", CONTROL),
        *((piece, kind) for piece in normal_pieces),
    ]
    entries = (
        encode_protobuf_field(1, text.encode())
        + encode_protobuf_field(2, -float(n))
        + encode_protobuf_field(3, kind)
        for n, (text, kind) in enumerate(pieces)
    )
    return (
        b"".join(encode_protobuf_field(1, entry) for entry in entries)
        + encode_protobuf_field(2, encode_protobuf_field(3, model_type))
        + encode_protobuf_field(3, normaliser)
    )


def reference_bpe_tokenize(text: str, scores: dict[str, float]) -> list[str]:
    tokens = list(text)
    while pairs := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(zip(tokens, tokens[1:]))
        if a + b in scores
    ]:
        _, i = min(pairs)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


def tokenize_with_backtracking(
    texts: list[str], scores: dict[str, float]
) -> list[list[str]]:
    encoder = BacktrackingEncoder(scores)
    ids_per_text = np.split(*encoder.split(texts))[:-1]
    return [
        [
            encoder.tokens[token_id] if token_id > 0 else chr(~token_id)
            for token_id in token_ids
        ]
        for token_ids in ids_per_text
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=5), st.integers(-4, 0)),
    st.lists(st.text("aaabbbx", max_size=40), max_size=6),
)
def test_backtracking_matches_reference_bpe_with_tied_scores_and_unreachable_pieces(
    merges, texts
):
    scores = {"a": -9, "b": -9, **merges}
    assert tokenize_with_backtracking(texts, scores) == [
        reference_bpe_tokenize(text, scores) for text in texts
    ]


def test_backtracks_when_longest_match_has_no_valid_continuation():
    assert tokenize_with_backtracking(
        ["abc"], {"bc": -1, "ab": -2, "a": -3, "b": -3, "c": -3}
    ) == [["a", "bc"]]


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXTS.map(str.encode) | st.binary(max_size=8), max_size=5))
def test_encode_matches_library_on_arbitrary_bytes(codec, library, texts):
    assert [ids.tolist() for ids in codec.encode(texts)] == [
        library.encode(text) for text in texts
    ]


def test_encode_matches_library_on_repeated_characters_and_long_texts(codec, library):
    rng = random.Random(0)
    texts = [character * length + "x" for character in " -a" for length in range(70)]
    texts += [" " * 50_000, "".join(rng.choices("etaoin", k=100_000))]
    assert [
        ids.tolist() for ids in codec.encode([text.encode() for text in texts])
    ] == library.encode(texts)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.integers(0, 300) | st.sampled_from([0, 1, 2, 35, 229, 153, 132, 28705]),
        max_size=8,
    )
)
def test_decode_matches_library_on_arbitrary_ids(codec, library, ids):
    assert codec.decode(np.array(ids, int)) == library.decode(ids)


@pytest.mark.parametrize("adds_space", [0, 1])
@pytest.mark.parametrize("squeezes_spaces", [0, 1])
def test_normaliser_settings_and_unknown_characters_match_library(
    adds_space, squeezes_spaces
):
    model_proto = make_small_model(
        encode_protobuf_field(3, adds_space) + encode_protobuf_field(4, squeezes_spaces)
    )
    rng = random.Random(1)
    codec = SentencePieceCodec(PieceModel.parse(model_proto))
    library = SentencePieceProcessor(model_proto=model_proto)
    texts = [
        "".join(rng.choices("aabb  ▁é\n", k=rng.randrange(12))) for _ in range(2000)
    ]
    encodings = codec.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encodings] == library.encode(texts)
    assert [codec.decode(ids) for ids in encodings] == [
        library.decode(ids.tolist()) for ids in encodings
    ]


@pytest.mark.parametrize(
    "oddity",
    [
        {"model_type": 1},
        {"kind": USER_DEFINED},
        {"normaliser": encode_protobuf_field(2, b"map")},
    ],
)
def test_rejects_unsupported_model(oddity):
    with pytest.raises(ValueError, match="not supported"):
        PieceModel.parse(make_small_model(**oddity))


def test_missing_tokenizer_dir_error_names_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        load_model()


def test_edge_case_rows_round_trip(spark, codec, library):
    docs_df = with_clashing_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS)
    ).withColumns({"ids": lit("old"), "decoded": lit(0)})
    rows = decode_ids(
        encode_texts(docs_df, codec.model, add_start=True, add_end=True), codec.model
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) and all(map(has_clashing_columns, rows))
    for row in rows:
        assert row.ids == library.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.decoded == (row.text or "")


def test_invalid_id_lists_decode_to_null(spark, codec):
    id_lists = [[], None, [264, None], [-1], [32000], [264]]
    ids_df = spark.createDataFrame(
        list(enumerate(id_lists)), "number int, ids array<long>"
    ).coalesce(1)
    decoded = values(decode_ids(ids_df, codec.model), "number", "decoded")
    assert [text for _, text in decoded] == ["", None, None, None, None, "a"]


def test_round_trip_query_hashes_match_library(spark, data_dir, library):
    input_dir, expected = str(data_dir / "sf0.01"), []
    for doc_id, text in values(
        read_table(spark, input_dir, "documents"), "doc_id", "text"
    ):
        ids = library.encode(text or "", add_eos=True)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(" ".join(map(str, ids))),
                sha256(library.decode(ids)),
            )
        )
    assert values(sentence_piece_round_trip(spark, input_dir)) == expected
