"""Test that the CLI reads its input lists and tables and writes the result."""

from recordfold.llm import cli
from recordfold.llm.tables import SCHEMAS


def run(spark, work_dir, command):
    cli.main(
        [arg.format(work_dir) for arg in f"{command} --output {{}}/out".split()], spark
    )
    return spark.read.parquet(f"{work_dir}/out")


def test_filter_urls_applies_blocklist_and_rules_files(spark, tmp_path):
    urls = ["http://a.org/1/", "http://a.org/2", "http://b.net"]
    pages_df = spark.createDataFrame(
        [(page_id, url, None) for page_id, url in enumerate(urls)], SCHEMAS["pages"]
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    (tmp_path / "list").write_text("https://www.a.org/1\n")
    (tmp_path / "rules").write_text("net,,block\n")
    result_df = run(
        spark, tmp_path, "filter-urls --input {} --blocked {}/list --rules {}/rules"
    )
    verdicts = dict(result_df.select("page_id", "verdict").collect())
    assert verdicts == {0: "block", 1: "allow", 2: "block"}


def test_audit_reports_record_missing_from_replica(spark, tmp_path):
    record = b"WARC/1.0\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
    for name, content in {"a": record * 2, "b": record}.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "crawl.warc").write_bytes(content)
    result_df = run(spark, tmp_path, "audit {}/a {}/b").select(
        "offset", "replica", "status"
    )
    assert sorted(result_df.collect()) == [
        (len(record), f"{tmp_path}/a", "intact"),
        (len(record), f"{tmp_path}/b", "missing"),
    ]


def test_corpus_job_writes_one_row_per_document(spark, sample_dir, tmp_path):
    n_docs = spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    assert run(spark, tmp_path, f"judge-hosts --input {sample_dir}").count() == n_docs
