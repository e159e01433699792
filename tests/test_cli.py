"""Test that the CLI runs every job and reports the outcome through its exit code."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial

import pytest

from recordfold import cli
from recordfold.sinks.table import read_table
from recordfold.sources.tables import table_path
from tests.support.odd_data import make_zip
from tests.support.tables import write_rows

JOBS = [
    "load-csv --input {data} --work {work} --target {target} --start-from {stored}",
    "load-release --input {data} --work {work} --target {target} --test --test-rows 2",
    "upsert --staged {staged} --work {work} --target {target} --update title --on-insert rcn",
    "upload-runs --staged {staged} --work {work} --target {target} --max-loads 1",
    "verify-production --table {stored} --work {work}",
    "delete-matching --target {target} --start-from {stored} --work {work} --pattern GR-%",
    "delete-unlisted --input {data} --target {target} --start-from {stored} --work {work}",
    "lay-out --target {target} --start-from {stored}",
    "index --target {target} --start-from {stored}",
    "migrate --target {target} --start-from {stored} --work {work}",
    "backfill-countries --input {data} --target {target} --start-from {stored}",
    "export-pages --table {stored} --output {out} --page-size 10",
    "unpack --input {data} --work {work}",
    "read-json --input {data} --work {work} --output {out}",
    "read-csv --input {data} --work {work} --output {out}",
    "validate-feed --input {data} --work {work}",
    "discover-mapping --input {data} --work {work}",
    "suggest-labels --table {stored} --work {work}",
    "estimate-costs --table {stored} --work {work}",
    "stream-feed --input {data} --work {work} --target {target}",
    "stream-completeness --input {data} --work {work}",
    "stream-new-projects --input {data} --table {stored} --work {work}",
    "stream-archives --input {data} --work {work}",
    "stream-organizations --input {data} --work {work}",
    "query programme_funnel --input {data} --output {out}",
]


def run_in(spark, data_dir, folder, line):
    paths = {
        "data": data_dir,
        "stored": table_path(data_dir, "stored_projects"),
        "staged": table_path(data_dir, "staged_projects"),
        **{name: folder / name for name in ("work", "target", "out")},
    }
    return cli.main([arg.format(**paths) for arg in line.split()], spark)


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    return partial(run_in, spark, odd_dir, tmp_path)


@pytest.fixture(scope="module")
def finished(spark, odd_dir, tmp_path_factory, chosen):
    """Run the selected jobs concurrently and map each to its directory and exit code future."""
    job_dirs = {
        line: tmp_path_factory.mktemp("job") for line in chosen(__name__, "line")
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            line: (job_dir, pool.submit(run_in, spark, odd_dir, job_dir, line))
            for line, job_dir in job_dirs.items()
        }


@pytest.mark.parametrize("line", JOBS, ids=lambda line: line.split()[0])
def test_job_succeeds_and_writes_output(finished, line):
    job_dir, future = finished[line]
    assert future.result() == 0
    assert any(path.is_file() for path in job_dir.rglob("*"))


def test_staged_rows_can_be_loaded_into_other_targets(spark, run, tmp_path):
    options = "--work {work} --load-time 2026-01-01"
    assert run("load-json --input {data} --target {target} " + options) == 0
    run("insert --staged {work}/staged --target {target}2 " + options)
    loaded, inserted = (
        read_table(spark, str(tmp_path / name)) for name in ("target", "target2")
    )
    assert (
        loaded.count() == inserted.count() > 0 and loaded.exceptAll(inserted).isEmpty()
    )
    assert run("export-payloads --staged {work}/staged --output {out}") == 0
    assert run("upload-remote --staged {work}/staged --work {work} --dry-run") == 0


def test_loads_zip_archives_without_input_tables(spark, run, tmp_path):
    organizations = [{"country": code} for code in (" de", "NA", "EL")]
    project = {"id": 1, "title": "t", "organizations": organizations}
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "a.zip").write_bytes(
        make_zip([("project.json", json.dumps(project))])
    )
    (tmp_path / "out.csv").write_text("code,country_name\nDE,Germany\nNA,Namibia\n")
    path_options = "--work {work} --target {target}"
    assert run("load-json --zips lead={out} --countries {out}.csv " + path_options) == 0
    row = read_table(spark, str(tmp_path / "target")).first()
    assert (row.programmesource, row.org_country_names) == (
        "lead",
        "Germany | Namibia | EL",
    )
    run(
        "load-sources --sources gone={out}/gone other={out} --skip-absent "
        + path_options
    )
    row = read_table(spark, str(tmp_path / "target")).first()
    assert (row.programmesource, row.org_country_names) == ("other", "DE | NA | EL")
    with pytest.raises(SystemExit, match="--input or --zips"):
        run("load-json --work {work} --target {target}")


def test_failed_check_returns_nonzero_exit_code(run, empty_dir):
    empty_table = table_path(empty_dir, "stored_projects")
    assert run(f"check-quality --table {empty_table} --work {{work}}") == 1
    assert run("verify-schema --table {stored} --work {work}") == 1


def test_remote_upload_without_api_key_requires_explicit_dry_run(run, monkeypatch):
    monkeypatch.delenv(cli.API_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match="dry-run"):
        run("upload-remote --staged {staged} --work {work}")


def test_search_lookup_pagination_and_delete_commands(spark, run, tmp_path, capsys):
    def run_and_capture(line, *columns):
        assert run(line) == 0
        rows = map(json.loads, capsys.readouterr().out.splitlines())
        return sorted(tuple(row[name] for name in columns) for row in rows)

    match = {
        "acronym": "A",
        "status": "S",
        "frameworkprogramme": "F",
        "programmesource": "P",
    }
    match |= {
        "startdate": date(2020, 1, 1),
        "org_countries": "DE | NA",
        "roles": "partner",
    }
    rows = [{"id": f"no {name}", **match, name: None} for name in match]
    rows.append({"id": "match", **match})
    path = write_rows(tmp_path / "table.parquet", "stored_projects", rows)

    filters = "--acronym A --status S --framework F --source P --first-start 2020-01-01"
    search_command = f"search --table {path} {filters} --country na FR --role Partner"
    assert run_and_capture(search_command, "id") == [("match",)]
    actual = run_and_capture(
        f"look-up --table {path} --ids match other", "id", "acronym", "is_found"
    )
    assert actual == [("match", "A", True), ("other", None, False)]
    run(f"export-pages --table {path} --output {{out}} --page-size 6")
    last_page = run_and_capture("fetch-page --export {out} --page 2", "id")
    assert last_page == [("no startdate",), ("no status",)]

    run(
        f"delete-ids --target {{target}} --start-from {path} --work {{work}} --ids match other"
    )
    run("search --table {target} --save {out}2")
    assert {row.id for row in spark.read.parquet(f"{tmp_path}/out2").collect()} == {
        f"no {name}" for name in match
    }


@pytest.mark.parametrize("folders", [["a=one", "a=two"], ["a=one", "--zips", "b=two"]])
def test_rejects_duplicate_programme_or_repeated_zips_option(folders, capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["unpack", "--work", "work", "--zips", *folders])
    assert "one folder for each programme" in capsys.readouterr().err
