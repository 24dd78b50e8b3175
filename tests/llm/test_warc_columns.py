"""Derived records: header fields of the source, and extra columns with clashing names."""

from pyspark.sql import functions as F

from moodtick.llm import warc

PAGES = "page_id long, url string, html string"


def test_header_fields_are_kept(spark):
    # a made-up response head with a folded field and a line that is none
    head = "HTTP/1.1 200 OK\r\nServer: a: b\r\nX-Long: one\r\n  two\r\nnonsense\r\nLast-Modified:\r\n"
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>x</p>"), (2, None, None)], PAGES)
    responses = warc.page_responses(pages).withColumn("http_head", F.when(F.col("page_id") == 1, F.lit(head)))
    facts = {r.page_id: r.content for r in warc.derive_records(responses).where("record_type = 'metadata'").collect()}
    assert facts[1].endswith("source-http-server: a: b\r\nsource-http-x-long: one two\r\nsource-http-last-modified: \r\n")
    assert "source-http" not in facts[2]


def test_extra_columns_and_repeated_rows(spark):
    pages = spark.createDataFrame([(1, "u", "<p>x</p>")] * 2, PAGES)
    plain = warc.derive_records(warc.page_responses(pages))
    extra = warc.page_responses(pages)
    for name in ("plain", "facts", "digest", "others", "r", "a.b"):
        extra = extra.withColumn(name, F.lit("mine"))
    got = warc.derive_records(extra)
    assert got.columns == ["page_id", "plain", "facts", "others", "r", "a.b", *plain.columns[1:]]
    assert sorted(got.select(plain.columns).collect()) == sorted(plain.collect())
    assert {(r.plain, r.facts, r.others, r.r, r["a.b"]) for r in got.collect()} == {("mine",) * 5}
    assert warc.derive_records(extra.limit(0)).count() == 0
