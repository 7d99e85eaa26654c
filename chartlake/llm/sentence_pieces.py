"""SentencePiece encoding and decoding for BPE models, matching the output of the `sentencepiece` library.

Both are map-only, with no shuffle. Only the model is broadcast, and each Python worker builds its encoder once.
Texts are split into words between any two bytes that are never adjacent in a piece, since no merge can cross that
boundary. Each distinct word is encoded once per batch, and a bounded cache keeps the results for later batches.
"""

import re
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from chartlake.llm.backtracking import BacktrackingEncoder
from chartlake.llm.corpus import (
    pack_rows,
    unpack_rows,
    limit_arrow_batch_size,
    utf8_bytes,
)
from chartlake.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_SYMBOL,
    UNKNOWN,
    PieceModel,
)
from chartlake.llm.vocabularies import resolve_vocabulary_path

DEFAULT_MODEL = "piece_bpe_32k.model"

# Each worker clears its word-to-ids cache once it exceeds this size.
_MAX_CACHE_BYTES = 2**25

_ESCAPED_BYTE = re.compile(r"[\udc80-\udcff]")


def load_model(path: str | None = None) -> PieceModel:
    """Load a `.model` file, by default `DEFAULT_MODEL` in `TOKENIZER_DIR`. Only the driver needs access to it."""
    return PieceModel.parse(resolve_vocabulary_path(path, DEFAULT_MODEL).read_bytes())


def encode_texts(
    docs: DataFrame,
    model: PieceModel,
    *,
    add_start: bool = False,
    add_end: bool = False
) -> DataFrame:
    """Encode each row's full `text` into an `ids` column, optionally adding the start (BOS) and end (EOS) ids.

    Null is treated as empty text, which has no pieces. Time and memory are linear in the text length, even for text
    with no spaces. Merges with equal scores apply left to right. Control piece names are encoded as ordinary text,
    and each invalid UTF-8 byte becomes U+FFFD. Duplicate rows are all encoded. Other columns pass through, but an
    existing `ids` column is replaced. Empty input returns no rows.
    """
    prefix_ids = [model.start_id] * add_start
    suffix_ids = [model.end_id] * add_end
    if None in prefix_ids + suffix_ids:
        raise ValueError("The model lacks the start or end piece that was asked for.")
    codec = docs.sparkSession.sparkContext.broadcast(SentencePieceCodec(model))

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        prefix = np.array(prefix_ids, np.int32)
        suffix = np.array(suffix_ids, np.int32)
        encodings = [
            np.concatenate([prefix, ids, suffix])
            for ids in codec.value.encode(texts.to_pylist())
        ]
        return pa.array(encodings, pa.list_(pa.int32()))

    limit_arrow_batch_size(docs.sparkSession)
    return unpack_rows(pack_rows(docs, text=utf8_bytes("text")), ids=encode("text"))


def decode_ids(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's `ids` into a `decoded` text column.

    Control ids produce no text, and each invalid UTF-8 byte becomes U+FFFD. An empty list decodes to an empty
    string. A null list, or one containing a null or out-of-vocabulary id, decodes to null. Lists may be any length,
    and duplicate rows are all decoded. Other columns pass through, but an existing `decoded` column is replaced.
    Empty input returns no rows.
    """
    codec = df.sparkSession.sparkContext.broadcast(SentencePieceCodec(model))

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        arrays = (
            ids.values if ids.is_valid and not ids.values.null_count else None
            for ids in id_lists
        )
        return pa.array(
            [
                None if ids is None else codec.value.decode(ids.to_numpy())
                for ids in arrays
            ],
            pa.string(),
        )

    limit_arrow_batch_size(df.sparkSession)
    return unpack_rows(pack_rows(df, ids=col("ids")), decoded=decode("ids"))


class SentencePieceCodec:
    """Encoder and decoder that runs within a task. The lookup tables for each direction are built lazily."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._remembered = pa.schema(
            {"word": pa.large_string(), "ids": pa.large_list(pa.int32())}
        ).empty_table()

    def encode(self, raw_texts: Sequence[bytes]) -> list[np.ndarray]:
        texts = [
            self._normalise(_decode_utf8(raw_text)).encode() for raw_text in raw_texts
        ]
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.empty(len(data) + 1, bool)
        is_boundary[1:-1], is_boundary[text_offsets] = (
            self._never_adjacent[data[:-1], data[1:]],
            True,
        )
        bounds = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_string(),
            len(bounds) - 1,
            [None, *map(pa.py_buffer, (bounds, data))],
        )
        words = words.dictionary_encode()
        encoded_words = self._encode_distinct(words.dictionary).take(words.indices)
        ends = encoded_words.offsets.to_numpy()[
            np.searchsorted(bounds, text_offsets[1:])
        ]
        return [
            self._with_unknowns_joined(ids)
            for ids in np.split(encoded_words.flatten().to_numpy(), ends)[:-1]
        ]

    def decode(self, ids: np.ndarray) -> str | None:
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.model.pieces):
            return None
        surfaces = self._surfaces[ids]
        if self.model.adds_space or self.model.squeezes_spaces:
            for index in np.flatnonzero(~self._is_control[ids]):
                if self.model.pieces[ids[index]].startswith(SPACE_SYMBOL):
                    surfaces[index] = surfaces[index][1:]
                if surfaces[index] or not self.model.squeezes_spaces:
                    break
        # Decode each segment separately, since a multi-byte character never spans a control piece.
        segments = np.split(surfaces, np.flatnonzero(self._is_control[ids]))
        return "".join(_decode_utf8(b"".join(segment.tolist())) for segment in segments)

    def _normalise(self, text: str) -> str:
        if self.model.squeezes_spaces:
            text = re.sub(" +", " ", text).lstrip(" ").rstrip(" " + SPACE_SYMBOL)
        return (" " + text if text and self.model.adds_space else text).replace(
            SPACE_SYMBOL, " "
        )

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        """Return the list of ids for each word, using the cache where possible."""
        if self._remembered.nbytes > _MAX_CACHE_BYTES:
            self._remembered = self._remembered.schema.empty_table()
        cache_indices = np.array(
            pc.index_in(words, self._remembered["word"]).fill_null(-1)
        )
        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._remembered) + np.arange(
            len(uncached)
        )
        encoded = pa.table(
            {
                "word": uncached,
                "ids": self._encode_new(uncached.to_numpy(zero_copy_only=False)),
            }
        )
        self._remembered = pa.concat_tables(
            [self._remembered, encoded]
        ).combine_chunks()
        return self._remembered["ids"].take(cache_indices).combine_chunks()

    def _encode_new(self, words: Sequence[str]) -> pa.Array:
        """Encode uncached words, using byte fallback for out-of-vocabulary (OOV) characters."""
        token_indices, ends = self._backtracker.split(words)
        is_oov = token_indices < 0
        id_counts = np.ones(len(token_indices), np.int64)
        oov_utf8 = [
            chr(code_point).encode() for code_point in (~token_indices[is_oov]).tolist()
        ]
        id_counts[is_oov] = list(map(len, oov_utf8))
        ids = np.repeat(self._token_ids[token_indices.clip(0)], id_counts)
        ids[np.repeat(is_oov, id_counts)] = [
            self._byte_ids.get(byte, self._unknown_id) for byte in b"".join(oov_utf8)
        ]
        return pa.LargeListArray.from_arrays(
            np.append(0, id_counts.cumsum())[np.append(0, ends)], ids
        )

    def _with_unknowns_joined(self, ids: np.ndarray) -> np.ndarray:
        """Collapse consecutive unknown ids into one if the model has no byte fallback."""
        if self._byte_ids:
            return ids
        is_unknown = ids == self._unknown_id
        return np.delete(ids, np.flatnonzero(is_unknown[1:] & is_unknown[:-1]))

    def _of_kind(self, kind: int) -> dict[str, int]:
        return {
            piece: index
            for index, piece in enumerate(self.model.pieces)
            if self.model.kinds[index] == kind
        }

    @cached_property
    def _ids(self) -> dict[str, int]:
        return {
            piece.replace(SPACE_SYMBOL, " "): piece_id
            for piece, piece_id in self._of_kind(NORMAL).items()
        }

    @cached_property
    def _byte_ids(self) -> dict[int, int]:
        return {
            int(piece[1:-1], 16): piece_id
            for piece, piece_id in self._of_kind(BYTE).items()
        }

    @cached_property
    def _unknown_id(self) -> int:
        return self.model.kinds.index(UNKNOWN)

    @cached_property
    def _never_adjacent(self) -> np.ndarray:
        """Mask of byte pairs where the second byte starts a character and never follows the first in any piece."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            can_split[pair] = False
        return can_split

    @cached_property
    def _backtracker(self) -> BacktrackingEncoder:
        return BacktrackingEncoder(
            {
                piece: self.model.scores[piece_id]
                for piece, piece_id in self._ids.items()
            }
        )

    @cached_property
    def _token_ids(self) -> np.ndarray:
        return np.array(
            [
                self._ids.get(token, self._unknown_id)
                for token in self._backtracker.tokens
            ],
            np.int32,
        )

    @cached_property
    def _is_control(self) -> np.ndarray:
        return np.array(self.model.kinds) == CONTROL

    @cached_property
    def _surfaces(self) -> np.ndarray:
        """Lookup table from each id to the bytes it decodes to."""
        surfaces = {piece_id: piece.encode() for piece, piece_id in self._ids.items()}
        surfaces |= {
            piece_id: bytes([byte]) for byte, piece_id in self._byte_ids.items()
        }
        surfaces[self._unknown_id] = self.model.unknown_surface.encode()
        return np.array(
            [surfaces.get(piece_id, b"") for piece_id in range(len(self.model.pieces))],
            object,
        )


def _decode_utf8(content: bytes) -> str:
    """Decode UTF-8 with one U+FFFD per invalid byte. Python's `errors="replace"` may emit one for several bytes."""
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", content.decode(errors="surrogateescape"))
