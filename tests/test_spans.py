"""Tests that parallel byte-range reads preserve a file's records and record numbering."""

import json
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from recordfold.sources import pieces, spans
from tests.support import model
from tests.support.odd_data import NON_BMP_CHAR, EdgeCaseGenerator
from tests.support.tables import collect_rows
from tests.test_fuzz import mutate_texts, generate_random_texts


@pytest.fixture
def listed(spark, tmp_path, monkeypatch):
    """Return a factory that sets the byte-range size, writes files and lists them in a DataFrame."""

    def write_files(contents, extension, range_bytes):
        monkeypatch.setattr(spans, "RANGE_BYTES", range_bytes)
        monkeypatch.setattr(pieces, "PIECE_CHARS", range_bytes)
        paths = [
            tmp_path / f"{file_no}.{extension}" for file_no in range(len(contents))
        ]
        rows = [
            (n, f"file:{path}", path.write_bytes(contents[n]))
            for n, path in enumerate(paths)
        ]
        return spark.createDataFrame(rows, "file_no long, path string, n_bytes long")

    return write_files


def group_pieces_by_file(files_df):
    by_file = model.group_rows(collect_rows(spans.read_in_chunks(files_df)), "file_no")
    return [
        sorted(by_file[file_no], key=itemgetter("n_before"))
        for file_no in sorted(by_file)
    ]


def test_json_spans_preserve_records_and_numbering(listed):
    elements = [
        {"a": '"},{\\'},
        {"b": [{}, {"c": NON_BMP_CHAR}]},
        {},
        7,
        {"\\\\": "]"},
        {"d": 1},
        {},
    ]
    documents = [
        elements,
        {"projects": elements, "more": elements},
        {"n": 1, "project": elements},
    ]
    documents += [
        {"project": elements, "projects": value} for value in (elements[::-1], None)
    ]
    texts = [
        json.dumps(doc, indent=indent) for doc in documents for indent in (None, 1)
    ]
    texts += [f'[{{"{"x" * padding}": 0}}, {texts[0][1:]}' for padding in range(13)]
    # Add synthetically corrupted inputs.
    texts += sorted(set(mutate_texts(texts[:1], '[]{}",\\')))[::4]
    texts += [
        "[" + "{}," * 20 + "]",
        "[" + "{}," * 9 + ",{}" * 9 + "]",
        texts[0] + texts[0],
    ]
    files_df = listed([text.encode() for text in texts], "json", 13)
    for text, chunks in zip(texts, group_pieces_by_file(files_df), strict=True):
        if model.parse_json(text) is model.INVALID:
            assert [model.parse_json(row["file_text"]) for row in chunks] == [
                model.INVALID
            ], text
            continue
        parsed = [
            (row["n_before"], *model.parse_json_records(row["file_text"]))
            for row in chunks
        ]
        records = [
            (offset + n, record)
            for offset, _, batch in parsed
            for n, record in batch.items()
        ]
        envelope, expected = model.parse_json_records(text)
        assert ({name for _, name, _ in parsed}, records) == (
            {envelope},
            [*expected.items()],
        ), text


def test_csv_spans_preserve_records_and_numbering(listed):
    generator, values, texts = (
        EdgeCaseGenerator(1),
        sorted(generate_random_texts('ab;;""\r\n\n\\ é', 4)),
        [],
    )

    def generate_record():
        return generator.some(lambda: generator.choice(values), 4)

    for _ in range(300):
        rows = [["a", "b\n;", "c"], *generator.some(generate_record, 12)]
        text = "".join(
            generator.csv_line(row) + generator.choice(["\n", "\r\n"]) for row in rows
        )
        texts.append(
            generator.choice(
                [text, f"\n{text}", text.removesuffix("\n").removesuffix("\r")]
            )
        )
    texts += [
        "a;b\n" + '5" disk;"two\n;\nlines"\n' * 9,
        'a;b\n1;"' + "long;\n" * 30 + '"\n2;3\n',
    ]
    files_df = listed([text.encode() for text in texts], "csv", 7)
    for text, chunks in zip(texts, group_pieces_by_file(files_df), strict=True):
        parsed = [
            (row["n_before"], model.parse_csv_records(row["file_text"]))
            for row in chunks
        ]
        records = [
            numbered
            for offset, batch in parsed
            for numbered in enumerate(batch, offset)
        ]
        lines = [
            line
            for row in chunks
            for line in model.parse_csv_lines(row["file_text"])[1:]
        ]
        assert records == list(enumerate(model.parse_csv_records(text))), text
        assert sorted(lines) == sorted(model.parse_csv_lines(text)[1:]), text


@pytest.mark.parametrize(
    ("ending", "start", "record", "end"),
    [
        ("json", b'{"projects": [', b'{"t": "},{"}, ', b"{}]}"),
        ("csv", b"t\n", b'"\n;\n"\n', b""),
    ],
)
def test_file_splits_across_tasks_and_corrupt_span_invalidates_it(
    listed, ending, start, record, end
):
    valid_bytes = start + record * 2000 + end
    # Inject synthetic bytes that are invalid UTF-8.
    corrupt_bytes = start + (record * 700 + record.replace(b'"', b'"\xff', 1)) * 2 + end
    files_df = listed([valid_bytes, corrupt_bytes], ending, 1000)
    max_span_bytes = F.max(F.coalesce("stop", F.lit(len(valid_bytes))) - F.col("start"))
    assert (
        spans._plan_spans(files_df.filter("file_no = 0")).agg(max_span_bytes).first()[0]
        < 2000
    )
    valid_chunks, corrupt_chunks = group_pieces_by_file(files_df)
    assert valid_chunks[-1]["n_before"] > 1800 and [
        row["file_text"] for row in corrupt_chunks
    ] == [None]
