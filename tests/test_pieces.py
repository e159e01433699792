"""Tests that chunked reads preserve all records without loading the whole file into memory."""

import json
import tracemalloc
from itertools import chain, repeat

import pytest

from recordfold.sources import pieces
from tests.support import model
from tests.support.odd_data import NON_BMP_CHAR, EdgeCaseGenerator
from tests.test_fuzz import mutate_texts, generate_random_texts


def get_last_draft_pieces(content, file_format, block_size):
    blocks = (
        content[offset : offset + block_size]
        for offset in range(0, len(content), block_size)
    )
    chunks = list(
        pieces.read_file_chunks(blocks, 1 << 40, pieces.SPLITTERS[file_format])
    )
    return [chunk for chunk in chunks if chunk.draft == chunks[-1].draft]


@pytest.fixture(params=[(1, 1), (7, 30), (4096, 1), (4096, 120)], ids=str)
def cut(request, monkeypatch):
    """Return a text splitter, parametrized by input block size and output chunk size."""
    block_size, chunk_chars = request.param
    monkeypatch.setattr(pieces, "PIECE_CHARS", chunk_chars)
    return lambda text, file_format: get_last_draft_pieces(
        text.encode(), file_format, block_size
    )


def test_json_chunks_preserve_records_and_numbering(cut):
    elements = [
        {"a": -1.5e-7, "b": [False, {"c": None}]},
        f'x"],{NON_BMP_CHAR}',
        10**30,
        {"é": "\n"},
    ]
    documents = [
        elements,
        {"n": [1], "projects": elements, "m": [2], "project": [{"z": 1}]},
        10,
    ]
    documents += [
        {"project": elements, "projects": value} for value in ([{"p": 1}], [], None)
    ]
    seed_texts = [
        json.dumps(doc, indent=indent) for doc in documents for indent in (None, 1)
    ]
    seed_texts += [
        '[{"a":1},{"a":[{"a":2},{"a":3}]},{"a":"4"},{"a":5},{"a":6}]',
        "[1,1,1,11,1,1]",
    ]
    seed_texts += [
        '{"project": [{"a": 1}], "pro\\u006aect": [{"b": 2}]}',
        '{"a": 1, "b": {}} ',
    ]
    seed_texts.append("{}")
    for text in {
        *mutate_texts(seed_texts, "[]{}\",:\\'0e- \n\0N"),
        "",
        "[NaN]",
        "\ufeff[]",
        "{1: 2}",
    }:
        chunks = cut(text, "json")
        if model.parse_json(text) is model.INVALID:
            assert [chunk.text for chunk in chunks] == [None], text
            continue
        parsed = [
            (chunk.n_before, *model.parse_json_records(chunk.text)) for chunk in chunks
        ]
        records = {
            offset + n: record
            for offset, _, batch in parsed
            for n, record in batch.items()
        }
        assert (
            *{envelope for _, envelope, _ in parsed},
            records,
        ) == model.parse_json_records(text), text


def test_records_with_common_prefix_are_parsed_in_batches(monkeypatch):
    calls, parse = [], pieces.parse_from
    monkeypatch.setattr(
        pieces, "parse_from", lambda *args: calls.append(1) or parse(*args)
    )
    records = [
        {"id": n, "parts": [{"name": "a"}, {"name": "b"}]} for n in range(50_000)
    ]
    chunks = get_last_draft_pieces(json.dumps(records).encode(), "json", 1 << 20)
    assert [record for chunk in chunks for record in json.loads(chunk.text)] == records
    assert len(calls) < len(records) / 100


def test_splits_records_after_unterminated_quote(monkeypatch):
    monkeypatch.setattr(pieces, "PIECE_CHARS", 1)
    chunks = get_last_draft_pieces(b'a;b\n1;"open\n2;""\n3;4;5\n6', "csv", 3)
    expected = [(0, '1;"open\n'), (1, '2;""\n'), (2, "3;4;5\n"), (2, "6")]
    assert [
        (chunk.n_before, chunk.text.removeprefix("a;b\n")) for chunk in chunks
    ] == expected


def test_csv_chunks_preserve_records_and_numbering(cut):
    generator = EdgeCaseGenerator(0)
    values = sorted(generate_random_texts('ab;;""\r\n\\ é', 4))
    for _ in range(1000):
        data_rows = generator.some(
            lambda: generator.some(lambda: generator.choice(values), 4), 6
        )
        rows = [["a", "b\n;", "c"], *data_rows]
        text = "".join(
            generator.csv_line(row) + generator.choice(["\n", "\r\n"]) for row in rows
        )
        text = generator.choice(
            [text, f"\n{text}", text.removesuffix("\n").removesuffix("\r")]
        )
        records, lines = [], []
        for chunk in cut(text, "csv"):
            assert chunk.n_before == len(records)
            records += model.parse_csv_records(chunk.text)
            lines += model.parse_csv_lines(chunk.text)[1:]
        assert (records, lines) == (
            model.parse_csv_records(text),
            model.parse_csv_lines(text)[1:],
        )


@pytest.mark.parametrize(
    ("file_format", "start"),
    [("json", b"[1, 2, 3"), ("json", b"[1, ?"), ("csv", b"a\n1\n2\n")],
)
def test_trailing_non_utf8_byte_invalidates_earlier_chunks(
    monkeypatch, file_format, start
):
    monkeypatch.setattr(pieces, "PIECE_CHARS", 1)
    (chunk,) = get_last_draft_pieces(start + b" " * 100 + b"\xff", file_format, 3)
    assert (chunk.text, chunk.is_utf8) == (None, False)


@pytest.mark.parametrize(
    ("file_format", "start", "record", "end", "is_valid"),
    [
        ("json", b'{"n": 1, "projects": [', b'{"t": "%s"},', b"{}]}", True),
        ("json", b"[", b'{"t": "%s"},', b'{"t": "cut', False),
        ("json", b'[{"made-up": damage},', b'{"t": "%s"},', b"{}]", False),
        ("csv", b"id;t\n", b'1;"\n%s"\n', b"2", True),
    ],
)
def test_peak_memory_stays_well_below_file_size(
    file_format, start, record, end, is_valid
):
    block, n_blocks = record % (b"x" * 4000) * 64, 400
    blocks = chain([start], repeat(block, n_blocks), [end])
    tracemalloc.start()
    try:
        for chunk in pieces.read_file_chunks(
            blocks, 1 << 40, pieces.SPLITTERS[file_format]
        ):
            assert len(chunk.text or "") < 2 * pieces.PIECE_CHARS
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < len(block) * n_blocks / 25
    assert (chunk.n_before > 63 * n_blocks) if is_valid else (chunk.text is None)
