"""Stages that filter documents keep clean ones, whatever the other columns hold. All rows are made up for the tests."""

from crawlbase.llm import jobs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string"


def texts(table):
    return sorted((row.doc_id, row.text) for row in table.collect())


def test_near_copies_go_by_row_and_not_by_id(spark):
    story, other = ("one two three four five six seven eight nine ten " * 3, "quite another text about the sea and the old harbour at night")
    rows = [(1, story), (2, story), (2, other), (3, None), (4, ""), (5, "short"), (5, "short"), (None, "no id here")]
    docs = spark.createDataFrame([(k, text, None, None, 0, "x") for k, text in rows], SCHEMA)
    found = [tuple(row) for row in jobs.keep_one_of_near_copies(spark, docs, "").collect()]
    assert len(found) == 6 and {row[1] for row in found} == {story, other, None, "", "short", "no id here"}
    assert jobs.keep_one_of_near_copies(spark, docs.limit(0), "").columns == docs.columns


def test_without_known_languages_all_texts_stay(spark):
    docs = spark.createDataFrame([(k, text, None, None, 0, "x") for k, text in enumerate(["some words", "ещё слова", "123", "", None])], SCHEMA)
    assert texts(jobs.keep_known_languages(spark, docs, "")) == [(0, "some words"), (1, "ещё слова")]
