"""Adapters for pretrained tokenizers that map text to token ids and token ids to bytes."""

import json
import re
from collections.abc import Sequence
from contextlib import suppress
from pathlib import Path
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from recordfold.llm.words import list_array

SPACE_MARK = "▁"
# Pre-tokenization regex that byte-level BPE uses to split text before applying merges.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# After this many characters, a chunk ends at the next single space between ASCII characters.
SECTION_CHARS = 1000
_WORD_SEPARATOR = re.compile("(?<=[!-~]) (?=[!-~])")

# Byte-level BPE maps printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(0x100)) - set(_PRINTABLE))
_CHAR_TO_BYTE = {chr(byte): bytes([byte]) for byte in _PRINTABLE} | {
    chr(0x100 + offset): bytes([byte]) for offset, byte in enumerate(_UNPRINTABLE)
}


class Vocabulary(Protocol):
    """A tokenizer whose concatenated tokens should decode to the text with a leading space."""

    token_bytes: pa.BinaryArray

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids. Special tokens are neither added nor recognised."""


def _to_list_array(rows: Sequence[Sequence[int]]) -> pa.ListArray:
    ids = np.concatenate([np.asarray(row, np.int32) for row in rows])
    return list_array(ids, np.fromiter(map(len, rows), np.int64))


def _get_ranked_tokens(config: dict[str, Any]) -> list[str]:
    """Return all byte and merged tokens, or [] unless their ids and SPLIT_PATTERN suffice to encode."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    is_tiktoken_compatible = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
        and _CHAR_TO_BYTE.keys() <= model["vocab"].keys()
        and ids == sorted(set(ids))
    )
    return [*_CHAR_TO_BYTE, *merged_tokens] if is_tiktoken_compatible else []


class ByteLevelBpe:
    """A byte-level BPE tokenizer loaded from a `tokenizers` JSON file.

    Most such files assign token ids in merge order and use the standard split pattern. For these,
    encoding uses `tiktoken`, which produces the same ids in a quarter of the time.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._tokenizer = self._by_rank = None
        vocab = Tokenizer.from_str(self._definition).get_vocab()
        id_to_bytes = {
            token_id: b"".join(
                _CHAR_TO_BYTE.get(char) or char.encode() for char in token
            )
            for token, token_id in vocab.items()
        }
        self.token_bytes = pa.array(map(id_to_bytes.get, range(max(id_to_bytes) + 1)))
        if ranked_tokens := _get_ranked_tokens(json.loads(self._definition)):
            ranks = {id_to_bytes[vocab[token]]: vocab[token] for token in ranked_tokens}
            self._by_rank = tiktoken.Encoding(
                path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )

    def _ids(self, text: str) -> Sequence[int]:
        if self._by_rank:
            # tiktoken's regex engine fails on a run of a million characters of the same class.
            with suppress(ValueError):
                return self._by_rank.encode_to_numpy(text)
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            self._tokenizer.encode_special_tokens = True
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Prepend a space to each text and encode it as token ids."""
        return _to_list_array([self._ids(f" {text}") for text in texts.to_pylist()])


class SentencePieceVocabulary:
    """A tokenizer loaded from a SentencePiece model file. The model adds the leading space itself.

    If no piece spans a word boundary, text is encoded in chunks. This produces the same ids and
    keeps the model's merge queue short.
    """

    def __init__(self, path: str):
        self._model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        piece_bytes = [
            self._bytes_of(piece_id) for piece_id in range(self._model.get_piece_size())
        ]
        self.token_bytes = pa.array(piece_bytes)
        self._spans_words = any(b" " in piece.lstrip(b" ") for piece in piece_bytes)

    def _bytes_of(self, piece_id: int) -> bytes:
        piece = self._model.id_to_piece(piece_id)
        if self._model.is_byte(piece_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace(SPACE_MARK, " ").encode()

    def _ids(self, text: str) -> list[int]:
        ids, start = [], 0
        while not self._spans_words and (
            separator := _WORD_SEPARATOR.search(text, start + SECTION_CHARS)
        ):
            ids += self._model.encode(text[start : separator.start()])
            start = separator.end()
        return ids + self._model.encode(text[start:])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids."""
        return _to_list_array([self._ids(text) for text in texts.to_pylist()])
