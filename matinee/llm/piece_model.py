"""Load the vocabulary from a SentencePiece BPE model file."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_SYMBOL = "▁"

# Piece type and model type enum values from sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2

# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_KIND = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID = 41
_END_ID = 42
_UNK_SURFACE_FIELD = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5


@dataclass(frozen=True)
class PieceModel:
    """SentencePiece vocabulary, indexed by token id. Merges with higher scores are applied first."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    begin_id: int
    end_id: int
    unknown_text: str
    prefix: str

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, by default ``piece_bpe_32k.model`` in the ``TOKENIZER_DIR`` directory.

        Only BPE models with byte fallback and no text normalization are supported.
        """
        model_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        fields = list(_iter_protobuf_fields(model_path.read_bytes()))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer_spec, normalizer_spec = (
            dict(_iter_protobuf_fields(dict(fields)[n]))
            for n in (_TRAINER, _NORMALIZER)
        )
        piece_types = [entry.get(_KIND, NORMAL) for entry in entries]
        requirements = {
            "be of type BPE": trainer_spec.get(_MODEL_KIND) == _BPE_MODEL_TYPE,
            "fall back on bytes": trainer_spec.get(_BYTE_FALLBACK),
            "have no user-defined or unused pieces": set(piece_types)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
            "not normalize characters": not normalizer_spec.get(_CHARACTER_MAP),
            "keep all spaces": not normalizer_spec.get(_SQUEEZE_SPACES, True),
            "mark spaces": normalizer_spec.get(_MARK_SPACES, True),
            "put spaces before words": not trainer_spec.get(_SPACE_AS_SUFFIX),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"{model_path} has to {' and '.join(unmet)}.")
        return cls(
            pieces=[entry[_TEXT].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            kinds=piece_types,
            begin_id=trainer_spec.get(_BEGIN_ID, 1),
            end_id=trainer_spec.get(_END_ID, 2),
            unknown_text=trainer_spec.get(_UNK_SURFACE_FIELD, " ⁇ ".encode()).decode(),
            prefix=SPACE_SYMBOL if normalizer_spec.get(_DUMMY_PREFIX, True) else "",
        )

    def ids_of(self, piece_type: int) -> dict[str, int]:
        """Return a piece-to-id mapping for all pieces of the given type."""
        return {
            piece: i
            for i, piece in enumerate(self.pieces)
            if self.kinds[i] == piece_type
        }

    def marked(self, text: str) -> str:
        """Escape spaces as ``SPACE_SYMBOL`` and prepend any dummy prefix to non-empty text."""
        return self.prefix + text.replace(" ", SPACE_SYMBOL) if text else ""


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, raw value) pairs from a serialized protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte - 128 + 128 * read_varint()

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or read_varint()
            )
