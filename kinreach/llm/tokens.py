"""Tokenize documents and split them into pieces that fit a training sequence."""

import re
import string
import struct
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from kinreach.llm.arrays import sizes_to_parent_indices, ranges
from kinreach.llm.batches import iter_text_blocks, text_bytes
from kinreach.llm.words import TokenizedTexts

ID_BYTES = 4
BLOCK_BYTES = 6 * 2**20
CACHE_BYTES = 96 * 2**20

_BYTES_PER_CACHE_ENTRY = 130
# The lowercase letters of Latin-1.
_PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN_WORD_PATTERN = re.compile("[a-zA-ZÀ-ÖØ-öø-ÿ]+")
_PUNCTUATION_BYTES = string.punctuation.encode()
# The per-word cache is used only if cached and uncached encoding give the same ids for this text.
_PROBE_TEXT = f"  It's THE\tend,\n\nof 12.5% lines... Really?! dogs' {_PLAIN_LETTERS} {_PLAIN_LETTERS.upper()}; x=(y) 漢字 é "


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, piece_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split only the documents longer than ``piece_tokens``.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, the ``start`` and ``length`` of its tokens in
    the document, and their ``ids`` packed as little-endian uint32. A null or empty text yields only the end id, and
    duplicate rows yield duplicate pieces. The ``tokenizers`` file is read on the driver and shipped to the executors.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", text_bytes()).mapInArrow(
        partial(_tokenize_batches, definition, piece_tokens, end_id), schema
    )


def make_text_encoder(tokenizer: Tokenizer) -> Callable[[list[bytes]], list[bytes]]:
    """Build an encoder from UTF-8 texts to packed ids. It caches words if the tokenizer ignores whitespace and case."""
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_full_texts(texts: list[bytes]) -> list[bytes]:
        return [_encode_uncached(tokenizer, text) for text in texts]

    if tokenizer.pre_tokenizer is None:
        return encode_full_texts
    encode_cached = _WordCache(tokenizer).encode
    probe = [_PROBE_TEXT.encode()]
    return (
        encode_cached
        if encode_cached(probe) == encode_full_texts(probe)
        else encode_full_texts
    )


class _WordCache(dict):
    """A cache of packed token ids by word. Words of Latin-1 letters are passed directly to the tokenizer's model."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._bytes = 0
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {
            ord(letter): "".join(part for part, _ in pre_tokenize(letter))
            for letter in _PLAIN_LETTERS
        }

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Encode the texts, looking up each distinct word only once."""
        words = TokenizedTexts(texts)
        encoded = words.encoded()
        ids = pa.array(
            list(map(self.__getitem__, encoded.dictionary.to_pylist())), pa.binary()
        ).take(encoded.indices)
        if self._bytes > CACHE_BYTES:
            self.clear()
            self._bytes = 0
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    def __missing__(self, word: bytes) -> bytes:
        stripped = word.rstrip(_PUNCTUATION_BYTES)
        decoded = stripped.decode(errors="replace")
        if not _PLAIN_WORD_PATTERN.fullmatch(decoded):
            ids = _encode_uncached(self._tokenizer, word)
        elif stripped == word and decoded.islower():
            ids = _pack_ids(
                [token.id for token in self._merge(decoded.translate(self._spelling))]
            )
        else:
            ids = self[decoded.lower().encode()] + self[word[len(stripped) :]]
        self._bytes += len(word) + len(ids) + _BYTES_PER_CACHE_ENTRY
        self[word] = ids
        return ids


def _encode_uncached(tokenizer: Tokenizer, text: bytes) -> bytes:
    return _pack_ids(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _tokenize_batches(
    definition: str, piece_tokens: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode, packed_end_id = None, _pack_ids([end_id])
    for batch in batches:
        encode = encode or make_text_encoder(Tokenizer.from_str(definition))
        for rows, texts in iter_text_blocks(batch["text"], BLOCK_BYTES):
            ids = [packed + packed_end_id for packed in encode(texts)]
            token_counts = np.array([len(packed) // ID_BYTES for packed in ids])
            piece_counts = -(-token_counts // piece_tokens)
            text_idx, piece_idx = sizes_to_parent_indices(piece_counts), ranges(
                0, piece_counts
            )
            starts = piece_idx * piece_tokens
            pieces = [
                ids[row][ID_BYTES * start : ID_BYTES * (start + piece_tokens)]
                for row, start in zip(text_idx, starts)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(text_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": starts,
                    "length": np.minimum(token_counts[text_idx] - starts, piece_tokens),
                    "ids": pa.array(pieces, pa.binary()),
                }
            )
