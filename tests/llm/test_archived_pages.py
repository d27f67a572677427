"""The pages' records, read back from archives, against plain rules."""

from __future__ import annotations

import hashlib

from tidewatch.llm import queries
from tidewatch.llm.web_archive import storage_uri


def test_archives_lie_where_spark_finds_them(spark, scratch_dir):
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    assert default.startswith("file:")
    assert storage_uri(spark, scratch_dir) == storage_uri(spark, f"file:{scratch_dir}") == f"file://{scratch_dir}"


def test_every_page_has_its_record(spark, scratch_dir):
    # Made-up pages: equal ones above and below the size from which copies only refer to one.
    texts = ["a" * 999, "b" * 1000, "ø" * 500, "", None, "c" * 200_000]
    pages = [(i, None if i % 5 else f"http://example.org/{i}", texts[i % len(texts)]) for i in range(40)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows.write.parquet(f"{scratch_dir}/pages.parquet")
    want = set()
    for page, _, html in pages:
        content = (html or "").encode()
        last = max(p for p, _, h in pages if (h or "") == (html or ""))
        refers = last if len(content) >= 1000 and last != page else None
        kind = "response" if refers is None else "revisit"
        want.add((page, len(content), hashlib.sha1(content).hexdigest(), kind, refers))
    found = queries.archived_pages(spark, scratch_dir)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert {tuple(r) for r in found.select(*columns).collect()} == want and found.count() == len(pages)
    rows.where("false").write.parquet(f"{scratch_dir}/none/pages.parquet")
    assert queries.archived_pages(spark, f"{scratch_dir}/none").count() == 0
