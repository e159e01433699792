"""Read the summaries and reports that a job wrote to its work directory."""

import json
from pathlib import Path


def _latest_report_path(work_dir, name):
    return max(Path(work_dir, "reports", name).glob("[0-9]*"))


def read_summary(work_dir, name):
    return json.loads(_latest_report_path(work_dir, name).read_text(encoding="utf-8"))


def read_json_lines(directory):
    files = Path(directory).glob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def read_report(work_dir, name):
    return read_json_lines(_latest_report_path(work_dir, name))
