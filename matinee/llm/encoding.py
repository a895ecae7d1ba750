"""SentencePiece encoding and decoding. Each is one pass over the rows, without a shuffle."""

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matinee.llm.batches import to_list_array, map_batches, map_texts
from matinee.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_SYMBOL,
    UNKNOWN,
    PieceModel,
)
from matinee.llm.prefix_table import BoundedCache, PrefixTable
from matinee.llm.workers import BroadcastModel

# During decoding, lone surrogates are placeholders for non-ASCII bytes and control pieces.
_CONTROL_SENTINEL = "\ud800"
_RAW_BYTES_PATTERN = re.compile("[\udc80-\udcff]+")


def encode_texts(
    docs: DataFrame,
    model: PieceModel,
    add_begin: bool = False,
    add_end: bool = True,
    decode: bool = False,
    verify: bool = False,
) -> DataFrame:
    """Encode texts with SentencePiece, returning ``doc_id``, ``token_ids`` and ``n_tokens``.

    With ``decode``, the ids are decoded into ``decoded_text`` in the same pass, and ``is_lossless``
    indicates whether it equals the input. ``verify`` also decodes, but adds only that flag. A null
    or empty text yields only the requested BOS and EOS ids. Nothing is truncated, and rows with
    null or duplicate ids are encoded too.
    """
    broadcast_codec = BroadcastModel(docs.sparkSession, SentencePieceCodec(model))
    bos_bytes = array("i", [model.begin_id] if add_begin else []).tobytes()
    eos_bytes = array("i", [model.end_id] if add_end else []).tobytes()

    def encode_batch(batch: pa.Array) -> dict:
        codec = broadcast_codec.value
        texts = batch.to_pylist()
        sequences = [
            np.frombuffer(bos_bytes + codec.encode(text) + eos_bytes, np.int32)
            for text in texts
        ]
        lengths = [len(ids) for ids in sequences]
        columns = {
            "token_ids": to_list_array(np.concatenate(sequences), lengths),
            "n_tokens": lengths,
        }
        if decode or verify:
            columns["decoded_text"] = decoded_texts = [
                codec.decode(ids) for ids in sequences
            ]
            columns["is_lossless"] = [
                decoded == original for decoded, original in zip(decoded_texts, texts)
            ]
        return columns

    decoded_field = ", decoded_text string" if decode else ""
    lossless_field = ", is_lossless boolean" if decode or verify else ""
    return map_texts(
        docs,
        encode_batch,
        f"token_ids array<int>, n_tokens bigint{decoded_field}{lossless_field}",
    )


def decode_ids(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``token_ids`` with SentencePiece, returning ``doc_id`` and ``text``.

    The text is null if the array is null, or contains a null or an out-of-vocabulary id.
    """
    broadcast_codec = BroadcastModel(encoded.sparkSession, SentencePieceCodec(model))
    vocab_size = len(model.pieces)

    def decode_row(token_ids: pa.ListScalar) -> str | None:
        if not token_ids.is_valid or token_ids.values.null_count:
            return None
        ids = token_ids.values.to_numpy()
        return (
            broadcast_codec.value.decode(ids)
            if ((ids >= 0) & (ids < vocab_size)).all()
            else None
        )

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(map(decode_row, batch["token_ids"]), pa.string())
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    tokens_df = encoded.select(col("doc_id").cast("bigint"), "token_ids")
    return map_batches(tokens_df, decode_batches, "doc_id bigint, text string")


class SentencePieceCodec:
    """Encodes and decodes individual texts."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._table = PrefixTable(model)
        self._piece_ids = model.ids_of(NORMAL)
        self._byte_ids = {
            int(piece[1:-1], 16): i for piece, i in model.ids_of(BYTE).items()
        }

    def encode(self, text: str) -> bytes:
        """Return the text's token ids as packed 32-bit integers."""
        return b"".join(map(self._segment_ids.__getitem__, self._table.segments(text)))

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        model = self._model
        escaped_text = "".join(self._spellings[ids].tolist())
        text = _RAW_BYTES_PATTERN.sub(_decode_raw_bytes, escaped_text).replace(
            _CONTROL_SENTINEL, ""
        )
        first_piece = next(
            (model.pieces[i] for i in ids if model.kinds[i] != CONTROL), ""
        )
        return (
            text[len(model.prefix) :] if first_piece.startswith(SPACE_SYMBOL) else text
        )

    @cached_property
    def _segment_ids(self) -> BoundedCache:
        return BoundedCache(self._read_backwards)

    def _read_backwards(self, segment: str) -> bytes:
        """Encode a segment by backtracking from its end through the last token of each prefix."""
        last_tokens, end, ids = (
            self._table.last_tokens(segment),
            len(segment),
            array("i"),
        )
        while end:
            if piece := last_tokens[end]:
                ids.append(self._piece_ids[piece])
                end -= len(piece)
            else:
                end -= 1
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(segment[end].encode())
                )
        return ids[::-1].tobytes()

    @cached_property
    def _spellings(self) -> np.ndarray:
        model = self._model
        id_to_text = np.array(
            [piece.replace(SPACE_SYMBOL, " ") for piece in model.pieces], object
        )
        id_to_text[np.equal(model.kinds, CONTROL)] = _CONTROL_SENTINEL
        id_to_text[np.equal(model.kinds, UNKNOWN)] = model.unknown_text
        for byte, i in self._byte_ids.items():
            id_to_text[i] = bytes([byte]).decode(errors="surrogateescape")
        return id_to_text


def _decode_raw_bytes(raw_bytes: re.Match) -> str:
    decoded = (
        raw_bytes[0].encode(errors="surrogateescape").decode(errors="surrogateescape")
    )
    return _RAW_BYTES_PATTERN.sub(lambda invalid: "�" * len(invalid[0]), decoded)
