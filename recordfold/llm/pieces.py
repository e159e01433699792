"""Tokenize and detokenize texts with a SentencePiece model.

An Aho-Corasick automaton over all pieces scans each word once. At each position its output links
yield every piece ending there, and each one relaxes that position's best score. For a unigram model
this is the Viterbi search. A BPE model defines its output by merges instead, but a sequence equals
that output if and only if every adjacent pair is unchanged when re-encoded in isolation. The search
allows only such pairs, so it also reproduces the model's ids for BPE.
"""

import math
import re
import sys
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from recordfold.llm.words import list_array, map_texts, struct_array

# The model's whitespace marker, and the decoded text of an unknown piece.
SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "
# Per-task cache limits: number of words, length of a cached word, and number of piece pairs.
MAX_CACHED_WORDS = 1 << 18
MAX_CACHED_WORD_LENGTH = 64
MAX_CACHED_PAIRS = 1 << 20
# Texts are split into words as UTF-32, where a code point has the same byte width as a token id.
_WIDE, _WIDTH = "utf-32-le", 4

# Field numbers and enum values from the model file's protobuf schema.
_PIECE, _PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 1, 3, 4
_TRAINER, _MODEL_TYPE, _UNIGRAM, _BPE = 2, 3, 1, 2


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field of a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        start = pos
        while message[pos] & 0x80:
            pos += 1
        pos += 1
        return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:pos]))

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[pos : pos + size]
            pos += size


class Segmenter:
    """Segments words into pieces, given the id and score of each piece."""

    def __init__(self, pieces: dict[str, tuple[int, float]], is_bpe: bool):
        self._ids = {piece: piece_id for piece, (piece_id, _) in pieces.items()}
        self._scores = {piece: score for piece, (_, score) in pieces.items()}
        self._n_pairs = 0
        self._automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            # BPE allows only one piece per position, so all scores can be equal. Output links go
            # longest first, so a single character is chosen only if it is the allowed piece.
            edge_score = 0.0 if is_bpe else score
            pair_cache = {} if is_bpe and len(piece) > 1 else None
            self._automaton.add_word(piece, (piece, len(piece), edge_score, pair_cache))
        self._automaton.make_automaton()

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges to a text's characters, highest score first, and return the pieces."""
        parts = list(text)
        get_score = self._scores.get
        neg_inf = -math.inf
        scores = [get_score(a + b, neg_inf) for a, b in pairwise(parts)]
        while scores and (best_score := max(scores)) > neg_inf:
            pos = scores.index(best_score)
            parts[pos] += parts.pop(pos + 1)
            del scores[pos]
            if pos:
                scores[pos - 1] = get_score(parts[pos - 1] + parts[pos], neg_inf)
            if pos < len(scores):
                scores[pos] = get_score(parts[pos] + parts[pos + 1], neg_inf)
        return parts

    def _may_follow(self, left: str, right: str, pair_cache: dict[str, bool]) -> bool:
        is_valid_pair = self._merged(left + right) == (
            [left, right] if left else [right]
        )
        if self._n_pairs < MAX_CACHED_PAIRS:
            self._n_pairs += 1
            pair_cache[left] = is_valid_pair
        return is_valid_pair

    def ids(self, word: str) -> list[int]:
        """Return the ids of a word's best segmentation. Every character must itself be a piece."""
        # Both lists are indexed by a piece's last character; index -1 holds the empty prefix.
        best_scores = [-math.inf] * len(word) + [0.0]
        last_pieces = [""] * (len(word) + 1)
        for end, (piece, length, score, pair_cache) in self._automaton.iter(word):
            score += best_scores[end - length]
            if score > best_scores[end]:
                prev_piece = last_pieces[end - length]
                is_allowed = pair_cache is None or pair_cache.get(prev_piece)
                if is_allowed or (
                    is_allowed is None
                    and self._may_follow(prev_piece, piece, pair_cache)
                ):
                    best_scores[end], last_pieces[end] = score, piece
        piece_ids, end = [], len(word) - 1
        while end >= 0:
            piece_ids.append(self._ids[last_pieces[end]])
            end -= len(last_pieces[end])
        return piece_ids[::-1]


class PieceModel:
    """A unigram or BPE model, pickled as the bytes of its model file and rebuilt in each task.

    User-defined pieces in a BPE model, such as chat template tokens, are matched whole wherever
    they occur (leftmost-longest) and are never merged with adjacent pieces.
    """

    def __init__(self, content: bytes):
        fields = list(_iter_protobuf_fields(content))
        model_type = dict(_iter_protobuf_fields(dict(fields).get(_TRAINER, b""))).get(
            _MODEL_TYPE, _UNIGRAM
        )
        entries = (
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        )
        self._user_defined = {
            entry[_PIECE_TEXT].decode()
            for entry in entries
            if entry.get(_PIECE_TYPE) == _USER_DEFINED
        }
        if model_type != _BPE and (model_type != _UNIGRAM or self._user_defined):
            raise ValueError(
                "a model must be BPE, or unigram without user-defined pieces"
            )
        self._content = content
        self._by_merges = model_type == _BPE
        self._remembered: dict[str, bytes] = {}

    def __reduce__(self) -> tuple:
        return type(self), (self._content,)

    @classmethod
    def read(cls, path: str) -> "PieceModel":
        """Load a model from a `.model` file. Executors do not need access to the file."""
        return cls(Path(path).read_bytes())

    @cached_property
    def _file(self) -> SentencePieceProcessor:
        """The processor, used for vocabulary and normalisation only, not encoding or decoding."""
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _pieces(self) -> dict[str, tuple[int, float]]:
        processor = self._file
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        regular_ids = (
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        )
        return {
            processor.id_to_piece(i): (i, processor.get_score(i)) for i in regular_ids
        }

    @cached_property
    def _byte_ids(self) -> list[int]:
        """The id of each byte value, or an empty list if the model has no byte fallback."""
        ids = self._file.piece_to_id([f"<0x{value:02X}>" for value in range(256)])
        return ids if self._file.is_byte(ids[0]) else []

    @cached_property
    def _segmenter(self) -> Segmenter:
        return Segmenter(self._pieces, self._by_merges)

    @cached_property
    def _neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Each code point's alphabet index (0 if unknown) and the within-piece adjacency matrix."""
        alphabet = [ord(piece) for piece in self._pieces if len(piece) == 1]
        char_to_index = np.zeros(sys.maxunicode + 1, np.int32)
        char_to_index[alphabet] = np.arange(1, len(alphabet) + 1)
        bigrams = {pair for piece in self._pieces for pair in pairwise(map(ord, piece))}
        left, right = char_to_index[np.array(list(bigrams), int).reshape(-1, 2)].T
        adjacency = np.zeros((len(alphabet) + 1,) * 2, bool)
        adjacency[left, right] = (left > 0) & (right > 0)
        adjacency[0, 0] = True
        return char_to_index, adjacency

    @cached_property
    def _user_pattern(self) -> re.Pattern:
        longest_first = sorted(self._user_defined, key=len, reverse=True)
        return re.compile("|".join(map(re.escape, longest_first)))

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The bytes that each id decodes to."""
        surfaces = [b""] * len(self._file)
        surfaces[self._file.unk_id()] = UNKNOWN_TEXT.encode()
        for piece, (piece_id, _) in self._pieces.items():
            surfaces[piece_id] = piece.replace(SPACE_MARK, " ").encode()
        for value, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([value])
        return pa.array(surfaces)

    def _packed_ids(self, word_utf32: bytes) -> bytes:
        word = word_utf32.decode(_WIDE)
        if word in self._user_defined:
            ids = [self._pieces[word][0]]
        elif word[0] in self._pieces:
            ids = self._segmenter.ids(word)
        elif self._byte_ids:
            ids = [self._byte_ids[value] for value in word.encode()]
        else:
            ids = [self._file.unk_id()]
        packed = array("i", ids).tobytes()
        if len(self._remembered) >= MAX_CACHED_WORDS:
            # Frequent words tend to be cached early, so evict the newest entry.
            self._remembered.popitem()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self._remembered[word_utf32] = packed
        return packed

    def _words(self, texts: pa.Array) -> pa.ListArray:
        """Normalise each text and split it at every boundary that no piece can span."""
        normalised = [
            self._file.normalize(text) for text in texts.fill_null("").to_pylist()
        ]
        text_offsets = np.cumsum([0, *map(len, normalised)])
        utf32_bytes = "".join(normalised).encode(_WIDE)
        char_to_index, adjacency = self._neighbours
        char_indices = char_to_index[np.frombuffer(utf32_bytes, np.uint32)]
        is_boundary = np.ones(len(char_indices) + 1, bool)
        is_boundary[1:-1] = ~adjacency[char_indices[:-1], char_indices[1:]]
        is_boundary[text_offsets] = True
        if self._user_defined:
            for text, offset in zip(normalised, text_offsets):
                for match in self._user_pattern.finditer(text):
                    start = offset + match.start()
                    end = offset + match.end()
                    is_boundary[start:end] = False
                    is_boundary[start] = is_boundary[end] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets * _WIDTH), pa.py_buffer(utf32_bytes)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        return list_array(words, np.diff(np.searchsorted(word_offsets, text_offsets)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, returning an empty list for null."""
        words = self._words(texts)
        get_cached = self._remembered.get
        dict_encoded = words.values.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed = pa.array(
            [get_cached(word) or self._packed_ids(word) for word in distinct_words],
            "binary",
        )
        per_word = pa.ListArray.from_arrays(
            words.offsets, packed.take(dict_encoded.indices)
        )
        per_text = pc.binary_join(per_word, b"")
        ids = np.frombuffer(b"".join(per_text.to_pylist()), np.int32)
        return list_array(ids, pc.binary_length(per_text).to_numpy() // _WIDTH)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, returning '' for null."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._file.unk_id()
        )
        parts = list_array(
            self._surfaces.take(ids), id_lists.value_lengths().fill_null(0).to_numpy()
        )
        prefix = b" " if self._file.normalize("a").startswith(SPACE_MARK) else b""
        texts = (
            raw.removeprefix(prefix) for raw in pc.binary_join(parts, b"").to_pylist()
        )
        return pa.array([raw.decode(errors="replace") for raw in texts], pa.string())


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each full text in `docs` (doc_id, text) into `ids`, `n_tokens` and `round_trip`.

    `round_trip` is true if the ids decode to the original text. It is false when the model
    normalises or cannot represent a character, or when the text contains its whitespace marker.

    A null text is treated as empty and has no ids. Rows are processed independently: duplicate rows
    give duplicate results, other columns are ignored, and empty input gives an empty result. No
    shuffle is required.
    """

    def encode_and_check(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        return struct_array(
            ids=ids, round_trip=pc.equal(model.decode(ids), texts.fill_null(""))
        )

    text = F.make_valid_utf8("text")
    encoded = map_texts(encode_and_check, text, "ids array<int>, round_trip boolean")
    return docs.select("doc_id", encoded.alias("coded")).select(
        "doc_id",
        "coded.ids",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        "coded.round_trip",
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row of `encoded` (doc_id, ids) to `text`.

    A null or empty list decodes to ''. Control pieces are dropped, null or out-of-vocabulary ids
    decode to UNKNOWN_TEXT, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return encoded.select("doc_id", decode_ids("ids").alias("text"))
