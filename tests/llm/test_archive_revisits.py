from crawlbase.llm import warc


def test_a_repeated_page_id_keeps_its_other_payload(spark, tmp_path):
    """The pages are made up for the test."""
    pages = spark.createDataFrame([(1, "a", "x" * 200), (5, "b", "x" * 200), (5, "c", "y" * 200)], "page_id long, url string, html string")
    rows = warc.read_archives(warc.write_archives(pages, str(tmp_path))).collect()
    assert sorted((row.page_id, row.record_type) for row in rows) == [(1, "response"), (5, "response"), (5, "revisit")]
