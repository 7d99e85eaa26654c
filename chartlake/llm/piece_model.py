"""Parse the vocabulary and encoding settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# The symbol that represents a space in a piece.
SPACE_SYMBOL = "▁"

# Enum values for the piece types and the BPE model type.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
_BPE_MODEL_TYPE = 2

# Protobuf field numbers, one line per message: model, piece, trainer spec and normaliser spec.
_PIECE, _TRAINER, _NORMALISER, _DENORMALISER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _UNKNOWN_SURFACE, _START_PIECE, _END_PIECE = (
    3,
    24,
    44,
    46,
    47,
)
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece BPE model. A piece's ID is its index in `pieces`, `scores` and `kinds`.

    Attributes:
        start_id, end_id: IDs of the BOS and EOS control pieces, or None if the model does not define them.
        unknown_surface: the text that the unknown piece decodes to.
        adds_space: whether a space (the dummy prefix) is prepended before encoding.
        squeezes_spaces: whether leading and trailing spaces are stripped and repeated spaces collapsed.
    """

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    start_id: int | None
    end_id: int | None
    unknown_surface: str
    adds_space: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialized model. Raises ValueError if its tokenization cannot be reproduced exactly."""
        fields = list(_iter_protobuf_fields(content))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer, normaliser, denormaliser = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALISER, _DENORMALISER)
        )
        pieces = [entry[_TEXT].decode() for entry in entries]
        kinds = [entry.get(_KIND, NORMAL) for entry in entries]
        normal_pieces = {piece for piece, kind in zip(pieces, kinds) if kind == NORMAL}
        feature_checks = {
            "another model type than BPE": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "a character map": normaliser.get(_CHARACTER_MAP)
            or denormaliser.get(_CHARACTER_MAP),
            "unescaped or trailing spaces": trainer.get(_SPACE_AS_SUFFIX)
            or not normaliser.get(_ESCAPE_SPACES, 1),
            "user-defined or unused pieces": USER_DEFINED in kinds or UNUSED in kinds,
            "pieces with characters that are no pieces": not normal_pieces.issuperset(
                "".join(normal_pieces)
            ),
        }
        if unsupported := [
            feature for feature, is_present in feature_checks.items() if is_present
        ]:
            raise ValueError(
                f"A SentencePiece model with {' and '.join(unsupported)} is not supported."
            )
        control_ids = {
            pieces[piece_id].encode(): piece_id
            for piece_id, kind in enumerate(kinds)
            if kind == CONTROL
        }
        return cls(
            pieces,
            [struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries],
            kinds,
            start_id=control_ids.get(trainer.get(_START_PIECE, b"<s>")),
            end_id=control_ids.get(trainer.get(_END_PIECE, b"</s>")),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            adds_space=bool(normaliser.get(_DUMMY_PREFIX, 1)),
            squeezes_spaces=bool(normaliser.get(_SQUEEZE_SPACES, 1)),
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message. Varints are decoded; other values are raw bytes."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        elif wire_type in (1, 2, 5):
            size = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            position += size
            yield field_number, message[position - size : position]
        else:
            raise ValueError("This is not a SentencePiece model.")
