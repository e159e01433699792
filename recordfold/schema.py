"""Schema and column groups of the flat project table."""

from collections.abc import Iterable

# Maps each project field to its usual name in the source files.
SOURCE_FIELD_NAMES = {
    "id": "projectID",
    "acronym": "acronym",
    "status": "status",
    "title": "title",
    "objective": "objective",
    "startdate": "startDate",
    "enddate": "endDate",
    "frameworkprogramme": "frameworkProgramme",
    "legalbasis": "legalBasis",
    "mastercall": "masterCall",
    "subcall": "subCall",
    "fundingscheme": "fundingScheme",
    "ecmaxcontribution": "ecMaxContribution",
    "totalcost": "totalCost",
    "contentupdatedate": "contentUpdateDate",
    "rcn": "rcn",
    "grantdoi": "grantDoi",
}
PROJECT_FIELDS = tuple(SOURCE_FIELD_NAMES)

# Columns that store values from a project's child rows as a delimited string.
LIST_COLUMNS = (
    "org_names",
    "roles",
    "org_countries",
    "org_country_names",
    "organization_urls",
    "contact_forms",
    "cities",
    "topics_codes",
    "topics_desc",
    "euroscivoc_labels",
    "euroscivoc_codes",
    "project_urls",
)

# Maps each record key that holds nested child objects to the list columns derived from it,
# and each list column to its source keys in the child object.
EMBEDDED_LISTS = {
    "organizations": {
        "org_names": ("name",),
        "roles": ("role",),
        "org_countries": ("country",),
        "organization_urls": ("organizationURL",),
        "contact_forms": ("contactForm",),
        "cities": ("city",),
    },
    "topics": {
        "topics_codes": ("code", "topic"),
        "topics_desc": ("description", "title"),
    },
    "euroSciVoc": {
        "euroscivoc_labels": ("label", "euroSciVocTitle"),
        "euroscivoc_codes": ("code", "euroSciVocCode"),
    },
    "webLinks": {
        "project_urls": ("url", "physUrl"),
    },
}

_TRAILING_COLUMNS = ("contentupdatedate", "rcn", "grantdoi", "programmesource")
FLAT_COLUMNS = (
    *(field for field in PROJECT_FIELDS if field not in _TRAILING_COLUMNS),
    *LIST_COLUMNS,
    *_TRAILING_COLUMNS,
)
TIMESTAMP_COLUMNS = ("created_at", "updated_at")
STORED_COLUMNS = (*FLAT_COLUMNS, *TIMESTAMP_COLUMNS)

# A record has content if at least one of these fields is non-blank.
CONTENT_FIELDS = ("acronym", "title", "objective")
DATE_FIELDS = ("startdate", "enddate", "contentupdatedate")
AMOUNT_FIELDS = ("ecmaxcontribution", "totalcost")
NUMBER_FIELDS = (*AMOUNT_FIELDS, "rcn")

COLUMN_TYPES = {
    **dict.fromkeys(STORED_COLUMNS, "string"),
    **dict.fromkeys(DATE_FIELDS, "date"),
    **dict.fromkeys(AMOUNT_FIELDS, "double"),
    **dict.fromkeys(TIMESTAMP_COLUMNS, "timestamp"),
    "rcn": "bigint",
}
TEXT_COLUMNS = tuple(name for name in FLAT_COLUMNS if COLUMN_TYPES[name] == "string")


def typed_ddl(columns: Iterable[str]) -> str:
    """Return a DDL schema string for `columns` using their types in the stored table."""
    return ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)


def string_ddl(columns: Iterable[str]) -> str:
    """Return a DDL schema string that declares all `columns` as strings."""
    return ", ".join(f"{name} string" for name in columns)
