"""Generate small input tables of edge cases. All values, including corrupt ones, are synthetic."""

import io
import json
import math
import random
import zipfile
from datetime import date, datetime, timedelta, timezone

from recordfold.schema import (
    AMOUNT_FIELDS,
    DATE_FIELDS,
    FLAT_COLUMNS,
    LIST_COLUMNS,
    PROJECT_FIELDS,
    SOURCE_FIELD_NAMES,
)

PROGRAMMES = {"lead": 1, "middle": 2, "last": 3}
WIDE_SPACE = "\N{EM SPACE}"
NON_BMP_CHAR = "\N{MUSICAL SYMBOL G CLEF}"
HIGH_BMP_CHAR = "\N{REPLACEMENT CHARACTER}"

BLANKS = [None, None, "", " ", f"\t\xa0{WIDE_SPACE}\n"]
WORDS = [
    *[
        "alpha",
        "Alpha",
        " alpha ",
        "beta\xa0",
        "gamma",
        "ÉCOLE",
        "école",
        "NA",
        "0",
        "false",
    ],
    *[
        "a|b",
        "one\r\ntwo",
        "tab\there",
        "nul\0 ",
        "\0",
        "cr\r\0\nlf",
        'say "hi"; bye',
        "back\\",
    ],
    *["[1]", '{"a": 1}', NON_BMP_CHAR, HIGH_BMP_CHAR],
]
LONG_TEXTS = [
    NON_BMP_CHAR * 10_000,
    NON_BMP_CHAR * 10_001,
    "x" * 9_999 + "\r\n" + "y",
    "z" * 50_001,
    "w" * 101,
]
EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "nan",
    "-Infinity",
    "12d",
    "1_000",
    "GR-1",
    " GR-1\t",
    "\0",
    "-0",
    "-3.7",
]
NUMBERS = [
    *[
        "12",
        "-7.5",
        "+.5",
        "5.",
        "1e3",
        "-2.5E-1",
        " 42\xa0",
        "0",
        "007",
        "9007199254740993",
    ],
    *[
        "9223372036854775807",
        "9223372036854775808",
        "1e999",
        "1234,56",
        "12d",
        "NaN",
        "inf",
        ".",
    ],
]
DATES = [
    *[
        "2024-02-29",
        "2023-02-29",
        " 2020-01-31\n",
        "2019-05-06 23:59:59",
        "2019-05-06T00:00:00",
    ],
    *[
        "2019-05-06 24:00:00",
        "2024-13-01",
        "03/04/2024",
        "2024",
        "1677-12-31",
        "1678-01-01",
    ],
    *["2261-12-31", "2262-01-01", "2024-1-1"],
]
CODES = ["UK", "uk", " GB ", "NA", "DE", "de\xa0", "EL", "ZZ"]
ROLES = ["coordinator", " Coordinator\t", "participant", "co-coordinator"]
COUNTRIES = {"UK": "Albion", "GB": "Albion", "NA": "Namib", "DE": "Côte d'Elbe"}
CHILD_KEYS = {
    "organizations": [
        "name",
        "role",
        "country",
        "organizationURL",
        "contactForm",
        "city",
    ],
    "topics": ["topic", "title"],
    "science_terms": [
        *["euroSciVocCode", "code", "euroSciVoc"],
        *["euroSciVocTitle", "title", "label", "euroSciVocLabel"],
    ],
    "web_links": ["physUrl", "url"],
    "legal_bases": ["legalBasis"],
}
JSON_CHILDREN = {
    "organization.json": "organizations",
    "topics.json": "topics",
    "euroSciVoc.json": "science_terms",
    "webLink.json": "web_links",
    "webLinks.json": "web_links",
    "legalBasis.json": "legal_bases",
}
EMBEDDED_KEYS = {
    "organizations": [*CHILD_KEYS["organizations"], "Name"],
    "topics": ["code", "topic", "description", "title"],
    "euroSciVoc": CHILD_KEYS["science_terms"],
    "webLinks": CHILD_KEYS["web_links"],
}
FIELD_ALIASES = {
    "id": ["id"],
    "startdate": ["start_date", "plannedStartDate"],
    "enddate": ["END_DATE"],
    "frameworkprogramme": ["programme", "framework"],
    "legalbasis": ["legal_basis"],
    "mastercall": ["call"],
    "ecmaxcontribution": ["maxContribution", "ec_max_contribution"],
    "totalcost": ["budget", "total_cost", "totalBudget"],
    "contentupdatedate": ["content_update_date"],
    "grantdoi": ["doi", "grant_doi"],
}
CSV_HEADERS = {
    "project.csv": ["id", *list(SOURCE_FIELD_NAMES.values())[1:]],
    "organization.csv": ["projectID", "name", "role", "country", "city"],
    "topics.csv": ["projectID", "code", "description"],
    "euroSciVoc.csv": ["projectID", "code", "label"],
    "webLink.csv": ["projectID", "physUrl"],
    "legalBasis.csv": ["projectID", "legalBasis"],
}


class EdgeCaseGenerator(random.Random):
    """Random generator of edge-case values, records, files and rows."""

    def chance(self, probability):
        return self.random() < probability

    def some(self, factory, max_size):
        return [factory() for _ in range(self.randint(0, max_size))]

    def project_id(self, n_ids=30):
        if self.chance(0.15):
            return self.choice(EDGE_CASE_IDS)
        number = 1 if self.chance(0.2) else self.randint(1, n_ids)
        return self.choice(
            ["{}", "{}", "{}.0", " {} ", "+0{}", "{}0e-1", "{}.9"]
        ).format(number)

    def text_for(self, key):
        key = key.lower()
        if key in ("id", "projectid"):
            return self.project_id()
        if self.chance(0.45 if key in ("title", "acronym", "objective") else 0.25):
            return self.choice(BLANKS)
        value_pools = {
            **dict.fromkeys(DATE_FIELDS, DATES),
            **dict.fromkeys((*AMOUNT_FIELDS, "rcn"), NUMBERS),
            "country": CODES,
            "role": ROLES,
        }
        return self.choice(
            value_pools.get(key, LONG_TEXTS if self.chance(0.02) else WORDS)
        )

    def raw_rows(self, keys, n_rows):
        rows = []
        for row_no in self.sample(range(-n_rows, 50 * n_rows), n_rows):
            programme, priority = self.choice(list(PROGRAMMES.items()))
            values = {key.lower(): self.text_for(key) for key in keys}
            rows.append(
                {
                    "row_no": row_no,
                    "programme": programme,
                    "priority": priority,
                    **values,
                }
            )
        return rows

    def flat_value(self, column):
        if column in DATE_FIELDS:
            return self.choice(
                [None, date(2017, 12, 31), date(2018, 1, 1), date(2025, 12, 31)]
            )
        if column in AMOUNT_FIELDS:
            return self.choice(
                [None, 0.0, -1.5, 12.0, 1e7 / 3, math.nan, math.inf, -math.inf]
            )
        if column == "rcn":
            return self.choice([None, 0, 2**62 + 1])
        if column in LIST_COLUMNS and self.chance(0.7):
            key = {"org_countries": "country", "roles": "role"}.get(column, column)
            return self.choice(["|", " | "]).join(
                self.some(lambda: self.text_for(key) or "", 5)
            )
        value_pools = {
            "status": ["SIGNED"] * 2 + ["signed"],
            "programmesource": [*PROGRAMMES, None, ""],
        }
        return (
            self.choice(value_pools[column])
            if column in value_pools
            else self.text_for(column)
        )

    def flat_row(self, project_id):
        return {
            **{column: self.flat_value(column) for column in FLAT_COLUMNS},
            "id": project_id,
        }

    def moment(self):
        return datetime(2025, 12, 1, tzinfo=timezone.utc) + timedelta(
            hours=8 * self.randint(0, 9)
        )

    def json_id(self):
        number = self.randint(1, 8)
        return self.choice(
            [self.project_id(8), self.project_id(8), number, float(number)]
        )

    def json_child(self, keys):
        return {key: self.text_for(key) for key in keys if self.chance(0.7)}

    def embedded(self, keys):
        def make_item():
            return (
                self.json_child(keys)
                if self.chance(0.8)
                else self.choice([None, "text", 3, []])
            )

        return self.choice(
            [self.some(make_item, 4), self.some(make_item, 4), make_item(), {}]
        )

    def nested(self, depth):
        if depth == 0 or self.chance(0.3):
            scalars = self.some(
                lambda: self.choice([*WORDS, None, "", 0, 17, False]), 3
            )
            return self.choice(
                [self.text_for("note"), 0, -2.5, 1e21, True, False, None, {}, scalars]
            )
        keys = self.sample(["Geo", "title", "topics", "a.b", "É"], self.randint(1, 3))
        return {key: self.nested(depth - 1) for key in keys}

    def json_project(self, fill_rate=0.6):
        record = {}
        for field, key in SOURCE_FIELD_NAMES.items():
            for name in [
                self.choice([key, key, key.lower()]),
                *FIELD_ALIASES.get(field, []),
            ]:
                if field == "id" and self.chance(0.7):
                    record[name] = self.json_id()
                elif field in (*AMOUNT_FIELDS, "rcn") and self.chance(0.3):
                    record[name] = self.choice(
                        [0, 0.0, False, 7, 2**53 + 1, 1234.56, 1e-7]
                    )
                elif field != "id" and self.chance(fill_rate):
                    nested = [["x"], {"y": 1}]
                    is_nested = self.chance(0.05)
                    record[name] = (
                        self.choice(nested) if is_nested else self.text_for(field)
                    )
        for key, child_keys in EMBEDDED_KEYS.items():
            if self.chance(fill_rate):
                record[key] = self.embedded(child_keys)
        if self.chance(fill_rate):
            funders = self.some(
                lambda: self.json_child(["name", "label", "value", "ref"]), 3
            )
            record["funders"] = [*funders, *self.some(lambda: self.choice(WORDS), 2)]
        if self.chance(fill_rate):
            record.update(office=self.nested(5), office_title="shallow")
        return record

    def json_text(self, value):
        text = json.dumps(
            value, ensure_ascii=self.chance(0.5), indent=self.choice([None, 1])
        )
        if self.chance(0.85):
            return text
        malformed = [
            text[:-1],
            f"{text} {text}",
            f"{text},1",
            f"{text}]",
            "{'id': 1}",
            "[NaN]",
        ]
        return self.choice(
            [*malformed, *BLANKS, "null", "7", '"{}"', f"[{text}]", f"\n {text}\r\n"]
        )

    def json_file(self, records):
        elements = [
            *records,
            *self.some(lambda: self.choice([None, 1, '{"id": 2}', [], {}]), 2),
        ]
        self.shuffle(elements)
        envelopes = [
            {"projects": elements, "project": []},
            {"count": 1, "project": elements},
            {"projects": None, "project": elements},
            {"project": {"id": 1}},
            *records[:1],
        ]
        return self.json_text(elements if self.chance(0.6) else self.choice(envelopes))

    def json_bundle(self):
        files = {"project.json": self.some(self.json_project, 8)}
        for name in (
            "amendments.json",
            "closures.json",
            "webItem.json",
            "Project.JSON",
        ):
            files[name] = self.some(lambda: self.json_project(0.3), 8)
        for name, child_table in JSON_CHILDREN.items():
            join_key = (
                "projectID" if self.chance(0.85) else self.choice(["id", "projectid"])
            )
            files[name] = [
                {join_key: self.json_id(), **self.json_child(CHILD_KEYS[child_table])}
                for _ in range(self.randint(0, 14))
            ]
        return {name: self.json_file(records) for name, records in files.items()}

    def csv_line(self, values):
        def format_field(value):
            text = value or ""
            needs_quotes = any(char in text for char in '";\r\n') or self.chance(0.2)
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        return ";".join(map(format_field, values))

    def csv_file(self, keys):
        header = [self.choice([key, key.upper()]) for key in keys if self.chance(0.9)]
        header += self.sample(["Nature", "", " title"], self.randint(0, 2))
        self.shuffle(header)

        def make_record():
            values = [
                (
                    self.project_id(8)
                    if key.lower() in ("id", "projectid")
                    else self.text_for(key)
                )
                for key in header
            ]
            return self.choice(
                [values] * 6 + [values[:-2], [*values, ""], [*values, "x"], []]
            )

        newline = self.choice(["\n", "\r\n"])
        text = newline.join(map(self.csv_line, [header, *self.some(make_record, 12)]))
        return self.choice(
            [text] * 4 + [text + newline] * 4 + [newline + text, "", None, newline]
        )

    def csv_bundle(self):
        return {name: self.csv_file(keys) for name, keys in CSV_HEADERS.items()}

    def bundle(self, file_format):
        files = self.json_bundle() if file_format == "json" else self.csv_bundle()
        members = [
            file for file in [*files.items(), ("notes.txt", "note")] if self.chance(0.9)
        ]
        return self.sample(members, len(members))

    def archive(self, archive_no):
        file_format = self.choice(["json", "json", "csv"])
        programme, priority = self.choice(list(PROGRAMMES.items()))
        content = make_zip(
            (name, b"\xff\xfe" if self.chance(0.04) else text or "")
            for name, text in self.bundle(file_format)
        )
        if self.chance(0.25):
            corrupted = content[:60] + bytes(8) + content[68:]
            content = self.choice(
                [None, b"", b"<html>", content[:-30], corrupted, make_zip([])]
            )
        return {
            "archive_no": archive_no,
            "programme": programme,
            "priority": priority,
            "file_format": file_format,
            "zip_bytes": content,
        }

    def member_files(self, n_bundles):
        files = []
        for bundle_no in range(n_bundles):
            programme = self.choice(list(PROGRAMMES))
            file_format = self.choice(["json", "csv"])
            members = [*self.bundle(file_format), *self.bundle(file_format)[:2]]
            files += [
                dict(
                    bundle_no=bundle_no,
                    programme=programme,
                    file_name=name,
                    file_text=text,
                )
                for name, text in members
            ]
        self.shuffle(files)
        return [{"file_no": 3 * index, **file} for index, file in enumerate(files)]

    def feed(self, n_deliveries):
        deliveries = [
            {
                "delivery_no": delivery_no,
                "programme": self.choice(list(PROGRAMMES)),
                "published_at": self.moment(),
                "body": self.json_text(self.json_project()),
            }
            for delivery_no in range(n_deliveries)
        ]
        deliveries += self.choices(deliveries, k=n_deliveries // 3)
        return self.sample(deliveries, len(deliveries))


def make_zip(members):
    """Return the bytes of a zip archive built from (name, content) pairs."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    rng = EdgeCaseGenerator(seed)
    ids = [
        *map(str, range(2, 90, 2)),
        "",
        "GR-1",
        "TEST_1",
        "test2",
        " TEST3",
        "4_TEST",
    ]
    ids += [NON_BMP_CHAR, HIGH_BMP_CHAR]
    stored = [
        {
            **rng.flat_row(project_id),
            "created_at": rng.choice([None, rng.moment()]),
            "updated_at": rng.moment(),
        }
        for project_id in rng.sample(ids, len(ids))
    ]
    new_ids = [None, "1", "3", "3 ", "gr-1", *map(str, range(101, 140))]
    staged = [
        rng.flat_row(rng.choice(ids[:30] + new_ids)) for _ in range(170)
    ] + stored[:10]
    return {
        "raw_projects": rng.raw_rows(PROJECT_FIELDS, 150),
        **{
            f"raw_{child_table}": rng.raw_rows(["projectid", *keys], 200)
            for child_table, keys in CHILD_KEYS.items()
        },
        "archives": [rng.archive(archive_no) for archive_no in range(24)],
        "member_files": rng.member_files(14),
        "project_feed": rng.feed(120),
        "stored_projects": stored,
        "staged_projects": [
            {**row, "row_no": row_no, "load_no": rng.choice([1, 1, 1, 5, 7])}
            for row, row_no in zip(staged, rng.sample(range(10**6), len(staged)))
        ],
        "countries": [
            {"code": code, "country_name": name} for code, name in COUNTRIES.items()
        ],
    }
