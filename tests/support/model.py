"""Row-by-row Python reference implementation of value, record and file processing.

Tests use it to compute expected results that cannot be expressed in SQL. It shares only column
names with the library.
"""

import csv
import io
import json
import math
import re
import zipfile
import zlib
from collections import defaultdict
from datetime import datetime, timezone
from decimal import Decimal

from recordfold.schema import (
    AMOUNT_FIELDS,
    CONTENT_FIELDS,
    DATE_FIELDS,
    FLAT_COLUMNS,
    LIST_COLUMNS,
    PROJECT_FIELDS,
    TEXT_COLUMNS,
)
from tests.support.tables import read_rows

LOAD_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)
INVALID = object()

_WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)
_NUMBER_PATTERN = re.compile(
    r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", re.ASCII | re.IGNORECASE
)
_DATE_PATTERN = re.compile(r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d)?", re.ASCII)
# Each entry is a canonical field name followed by its aliases in order of precedence.
_FIELD_ALIASES = [
    "id projectid",
    "startdate start_date",
    "enddate end_date",
    "frameworkprogramme programme framework",
    "legalbasis legal_basis",
    "mastercall call",
    "ecmaxcontribution maxcontribution ec_max_contribution",
    "totalcost budget total_cost totalbudget",
    "contentupdatedate content_update_date",
    "grantdoi doi grant_doi",
]
# Maps each list column to its parent JSON key, followed by the keys read from each child object.
_EMBEDDED_LIST_KEYS = {
    "org_names": "organizations name",
    "roles": "organizations role",
    "org_countries": "organizations country",
    "org_country_names": "organizations country",
    "organization_urls": "organizations organizationURL",
    "contact_forms": "organizations contactForm",
    "cities": "organizations city",
    "topics_codes": "topics code topic",
    "topics_desc": "topics description title",
    "euroscivoc_labels": "euroSciVoc label euroSciVocTitle",
    "euroscivoc_codes": "euroSciVoc code euroSciVocCode",
    "project_urls": "webLinks url physUrl",
}
EMBEDDING_KEYS = {keys.split()[0] for keys in _EMBEDDED_LIST_KEYS.values()}


def group_rows(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in key_columns)].append(row)
    return groups


def trim(text):
    return (text or "").strip(_WHITESPACE)


def clean_values(values):
    return list(dict.fromkeys(filter(None, map(trim, values))))


def join_values(values):
    return " | ".join(clean_values(values))


def canonicalize_id(text):
    if _NUMBER_PATTERN.fullmatch(trim(text)):
        return str(int(Decimal(trim(text))))
    return None if re.fullmatch("[+-]?(nan|inf|infinity)", trim(text).lower()) else text


def clean(text):
    line = re.sub("[\r\n]", " ", trim(text).replace("\0", ""))
    return (
        (line if len(line) <= 10_000 else f"{line[:9_997]}...") if trim(text) else None
    )


def legacy_clean(text):
    line = re.sub("\r\n|[\r\n\t]", " ", (text or "").replace("\0", ""))
    return (line if len(line) <= 50_000 else f"{line[:50_000]}...") or None


def _parse_date(text):
    try:
        parsed = datetime.fromisoformat(text).date()
    except ValueError:
        return None
    return (
        parsed
        if _DATE_PATTERN.fullmatch(text) and 1678 <= parsed.year <= 2261
        else None
    )


def typed_value(field, text):
    if field == "id":
        return canonicalize_id(text)
    if field in DATE_FIELDS:
        return _parse_date(trim(text))
    if field not in (*AMOUNT_FIELDS, "rcn"):
        return text
    if not _NUMBER_PATTERN.fullmatch(trim(text)):
        return None
    number = Decimal(trim(text))
    if field == "rcn":
        return int(number) if -(2**63) <= int(number) < 2**63 else None
    return float(number) if math.isfinite(number) else None


def cast_row(row):
    return {name: typed_value(name, value) for name, value in row.items()}


def flat_row(values, programme, cleaner=clean):
    row = cast_row({**values, "programmesource": programme})
    return {
        name: cleaner(value) if name in TEXT_COLUMNS else value
        for name, value in row.items()
    }


def has_content(row):
    return any(trim(row[name]) for name in CONTENT_FIELDS)


def apply_upserts(data_dir, rows):
    """Return the stored_projects table after upserting the rows in order."""
    table = {row["id"]: row for row in read_rows(data_dir, "stored_projects")}
    for row in rows:
        defaults = {**dict.fromkeys(FLAT_COLUMNS), "created_at": LOAD_TIME}
        table.setdefault(row["id"], defaults).update(row, updated_at=LOAD_TIME)
    return list(table.values())


def read_country_names(data_dir):
    return {
        row["code"]: row["country_name"] for row in read_rows(data_dir, "countries")
    }


def resolve_country_names(codes, countries):
    return [countries.get(code.upper(), code.upper()) for code in clean_values(codes)]


def parse_json(text):
    """Parse text as strict JSON, returning INVALID on failure."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return INVALID


def as_text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


def picked_fields(record):
    scalars = {
        k.lower(): v for k, v in record.items() if not isinstance(v, (list, dict))
    }
    fields = {field: scalars.get(field) for field in PROJECT_FIELDS}
    for aliases in map(str.split, _FIELD_ALIASES):
        fields[aliases[0]] = next(
            filter(None, map(scalars.get, aliases)), fields[aliases[0]]
        )
    return {field: as_text(value) for field, value in fields.items()}


def extract_embedded_lists(record, countries):
    lists = dict.fromkeys(LIST_COLUMNS)
    for column, (parent_key, *keys) in (
        (c, keys.split()) for c, keys in _EMBEDDED_LIST_KEYS.items()
    ):
        children = record.get(parent_key)
        if not children or not isinstance(children, (list, dict)):
            continue
        values = []
        for child in children if isinstance(children, list) else [children]:
            child_values = (
                list(filter(None, map(child.get, keys)))
                if isinstance(child, dict)
                else []
            )
            values += child_values[:1] if column == "project_urls" else child_values
        needs_lookup = column == "org_country_names"
        lists[column] = join_values(
            resolve_country_names(values, countries) if needs_lookup else values
        )
    return lists


def extract_element_names(elements):
    def get_name(element):
        if isinstance(element, dict):
            candidates = map(element.get, "name title label description value".split())
            return next(filter(None, candidates), None)
        return element if isinstance(element, str) else None

    return clean_values(map(get_name, elements))


def flatten_record(record):
    """Flatten a record breadth-first into a mapping of field name to (text, number)."""
    flattened, queue = {}, [("", record)]
    for prefix, node in queue:
        for key, value in node.items():
            field = prefix + key.lower()
            match value:
                case dict() | list() if key in EMBEDDING_KEYS:
                    continue
                case dict():
                    queue.append((f"{field}_", value))
                case [dict(), *_]:
                    flattened.setdefault(
                        field, (join_values(extract_element_names(value)), None)
                    )
                case list():
                    text = " | ".join(map(as_text, filter(None, value)))
                    flattened.setdefault(field, (text if value else "[]", None))
                case str() | None:
                    flattened.setdefault(field, (value, None))
                case _:
                    flattened.setdefault(field, (None, float(value)))
    return flattened


def read_deliveries(data_dir):
    """Return deduplicated deliveries in order, adding the parsed `record`, `id` and `outcome`."""
    deduplicated = {
        row["delivery_no"]: row for row in read_rows(data_dir, "project_feed")
    }
    deliveries = []
    for _, row in sorted(deduplicated.items()):
        record = parse_json(row["body"])
        fields = picked_fields(record if isinstance(record, dict) else {})
        project_id = clean(canonicalize_id(fields["id"]))
        reject_reasons = {
            "no_body": not trim(row["body"]),
            "bad_json": record is INVALID,
            "not_object": not isinstance(record, dict),
            "no_id": project_id is None,
            "no_content": not has_content(fields),
        }
        outcome = next(filter(reject_reasons.get, reject_reasons), "ok")
        deliveries.append(
            {**row, "record": record, "id": project_id, "outcome": outcome}
        )
    return deliveries


def parse_json_records(text):
    """Return a JSON file's envelope type and its records keyed by 1-based position."""
    match parse_json(text):
        case list() as elements:
            envelope = "array"
        case {"projects": elements}:
            envelope = "projects"
        case {"project": elements}:
            envelope = "project"
        case document:
            envelope, elements = "object", [document]
    indexed = enumerate(elements if isinstance(elements, list) else [], start=1)
    return envelope, {
        position: record for position, record in indexed if isinstance(record, dict)
    }


def parse_csv_lines(text):
    """Parse semicolon-delimited text into lists of fields, starting with the header."""
    return list(
        filter(None, csv.reader(io.StringIO(text or "", newline=""), delimiter=";"))
    )


def parse_csv_records(text):
    """Parse CSV rows into dicts keyed by lowercase column name.

    Empty and missing fields become None. Rows with more fields than the header are dropped.
    """
    header, *lines = parse_csv_lines(text) or [[]]
    padded = (line + [""] * len(header) for line in lines if len(line) <= len(header))
    return [
        {name.lower(): value or None for name, value in zip(header, line)}
        for line in padded
    ]


def read_archive_members(archive):
    """Return (position, name, size, text) for each data file, or None if the archive is corrupt.

    The text is None for members that are not valid UTF-8.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(archive["zip_bytes"] or b"")) as zip_file:
            entries = [
                (entry.filename, zip_file.read(entry)) for entry in zip_file.infolist()
            ]
    except (zipfile.BadZipFile, zlib.error):
        return None
    members = []
    for position, (name, content) in enumerate(entries, start=1):
        text = content.decode(errors="ignore")
        if name.endswith("." + archive["file_format"]):
            members.append(
                (
                    position,
                    name,
                    len(content),
                    text if text.encode() == content else None,
                )
            )
    return members


def clusters(links_by_node):
    """Map each node to its connected component using breadth-first search over shared links."""
    nodes_by_link = defaultdict(set)
    for node, links in links_by_node.items():
        for link in links:
            nodes_by_link[link].add(node)
    components = {}
    for start in links_by_node:
        visited, frontier = set(), {start} - components.keys()
        while frontier:
            visited |= frontier
            links = {link for node in frontier for link in links_by_node[node]}
            frontier = set().union(*map(nodes_by_link.get, links)) - visited
        components.update(dict.fromkeys(visited, visited))
    return components
