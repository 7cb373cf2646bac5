"""Tokenize texts with a ``tokenizers`` file, caching token ids so that repeated words are encoded only once."""

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from orderlake.llm.tasks import make_text_udf
from orderlake.llm.words import Words, in_range, is_ascii_alphanumeric, text_bytes

DEFAULT_FILE = "byte_bpe_50k.json"

_REMEMBERED_PIECES = 750_000
_MAX_CACHED_PIECE_BYTES = 32

# Latin letters with an optional leading space, which a byte-level pre-tokenizer never splits.
_LATIN_WORD = re.compile(rb" ?(?:[A-Za-z]+|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])*")

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    0x100 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Byte-level BPE never merges across word boundaries, so texts are pre-split there and token ids are cached per
    piece. Other tokenizers receive whole texts. With ``special_as_text``, special token strings in the input are
    encoded as ordinary text.
    """

    def __init__(self, path: str | None = None, special_as_text: bool = False) -> None:
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Name a tokenizer file, or set TOKENIZER_DIR to the folder with {DEFAULT_FILE}."
            )
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_text(encoding="utf-8")
        self._special_as_text = special_as_text
        self._in_pieces = _supports_presplitting(json.loads(self._definition))
        self.vocabulary_size = (
            max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1
        )
        self.id_type = np.dtype(
            np.uint16 if self.vocabulary_size <= 2**16 else np.uint32
        )

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_tokenizer", "_memory")
        }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Nulls are treated as empty strings."""
        data, offsets = text_bytes(texts)
        is_boundary = (
            _mark_piece_starts(data)
            if self._in_pieces
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(piece_offsets) - 1, buffers
        ).dictionary_encode()
        encoded = self._memory.recall(pieces.dictionary, self._encode_piece).take(
            pieces.indices
        )
        token_offsets = (
            np.append(0, np.cumsum(pc.binary_length(encoded).to_numpy()))
            // self.id_type.itemsize
        )
        token_ids = np.frombuffer(
            encoded.buffers()[2] or b"", self.id_type, token_offsets[-1]
        )
        return token_ids, np.diff(
            token_offsets[np.searchsorted(piece_offsets, offsets)]
        )

    def count_tokens(self, spark: SparkSession, text: Column) -> Column:
        """Return a column with the token count of each text."""
        encoder_bc = spark.sparkContext.broadcast(self)
        return make_text_udf(
            spark, lambda texts: [encoder_bc.value.encode(texts)[1]], "count bigint"
        )(text)["count"]

    @cached_property
    def _memory(self) -> "_PieceMemory":
        return _PieceMemory()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_as_text
        return tokenizer

    def _encode_piece(self, piece: bytes) -> bytes:
        if self._in_pieces and _LATIN_WORD.match(piece).end() == len(piece):
            byte_level_text = piece.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            token_ids = [
                token.id for token in self._tokenizer.model.tokenize(byte_level_text)
            ]
        else:
            token_ids = self._tokenizer.encode(
                piece.decode(errors="replace"), add_special_tokens=False
            ).ids
        return array(self.id_type.char, token_ids).tobytes()


class _PieceMemory:
    """Cache of packed token ids for short pieces, looked up by hash and verified by comparing bytes.

    These arrays use a quarter of the memory of a dict. When the cache is full the newer half is evicted, since
    frequent pieces tend to be seen early.
    """

    def __init__(self) -> None:
        self._pieces = self._ids = pa.array([], pa.large_binary())
        self._hashes = np.empty(0, np.uint64)
        self._rows = np.empty(0, np.int32)

    def __len__(self) -> int:
        return len(self._pieces)

    def recall(self, pieces: pa.Array, encode: Callable[[bytes], bytes]) -> pa.Array:
        """Return packed token ids for distinct pieces. Cache misses are encoded, then cached if short enough."""
        hashes = Words.whole(pieces).hashes()
        order = np.argsort(hashes)
        hashes, pieces = hashes[order], pieces.take(order)
        positions = np.searchsorted(self._hashes, hashes)
        cache_rows = pa.array(self._rows).take(
            pa.array(positions, mask=positions == len(self))
        )
        is_miss = pc.not_equal(self._pieces.take(cache_rows), pieces).fill_null(True)
        new_ids = pa.array(
            map(encode, pieces.filter(is_miss).to_numpy(False)), pa.large_binary()
        )
        token_ids = pc.replace_with_mask(self._ids.take(cache_rows), is_miss, new_ids)

        to_cache = np.flatnonzero(
            pc.and_(
                is_miss,
                pc.less_equal(pc.binary_length(pieces), _MAX_CACHED_PIECE_BYTES),
            )
        )
        self._hashes = np.insert(self._hashes, positions[to_cache], hashes[to_cache])
        self._rows = np.insert(
            self._rows,
            positions[to_cache],
            np.arange(len(self), len(self) + len(to_cache)),
        )
        self._pieces = pa.concat_arrays([self._pieces, pieces.take(to_cache)])
        self._ids = pa.concat_arrays([self._ids, token_ids.take(to_cache)])
        if len(self) > _REMEMBERED_PIECES:
            self._keep_first(_REMEMBERED_PIECES // 2)
        return token_ids.take(np.argsort(order))

    def _keep_first(self, count: int) -> None:
        keep_mask = self._rows < count
        self._hashes, self._rows = self._hashes[keep_mask], self._rows[keep_mask]
        self._pieces, self._ids = self._pieces[:count], self._ids[:count]


def _supports_presplitting(config: dict) -> bool:
    """Check that the tokenizer splits like plain byte-level BPE and no added token is a word or spans a split point."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"[<\[][\w|/]+[>\]]", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


def _mark_piece_starts(data: np.ndarray) -> np.ndarray:
    """Mark guaranteed token boundaries: whitespace after a visible character, and a period or comma after a word.

    Characters that a simple byte check can't classify produce no boundary, which only makes the piece longer.
    """
    ends_word = is_ascii_alphanumeric(data)
    ends_word[1:] |= in_range(data[:-1], 0xC3, 0xC9) & (data[1:] & 0xDF != 0x97)
    ends_visible = in_range(data, "!", "~")
    ends_visible[1:] |= in_range(data[:-1], 0xC3, 0xDF)
    ends_visible[2:] |= in_range(data[:-2], 0xE4, 0xEE) | (data[:-2] == 0xE0)
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        ends_visible[:-1] & is_space[1:] | ends_word[:-1] & is_punctuation[1:]
    )
    return is_boundary
