"""Phrase search and spelling correction against plain scans."""

import re

from crawlbase.operators.phrases import phrase_matches, phrase_search
from crawlbase.operators.spelling import correct_queries, corrections, page_words
from crawlbase.sources.tables import read_queries, read_snapshot

# Texts and queries made up for the test.
PAGES = [(1, "A b, a B a!", None, "the cat sat. The cat"), (2, None, "b a", "a b"), (3, "cat", "the", "cat the cat the cat"), (4, "", None, "Été à Paris")]
QUERIES = [(1, "a b"), (2, "THE cat"), (3, "cat the cat"), (4, "b"), (5, None), (6, " !"), (7, "b b"), (8, "été à"), (9, "a b a")]


def words(text):
    return [t.lower() for t in re.findall(r"[^\W_]+", text or "")]


def held(page, phrase):
    return sum(own[k:k + len(phrase)] == phrase for own in map(words, page) for k in range(len(own) - len(phrase) + 1)) if phrase else 0


def test_phrases_equal_a_scan(spark):
    pages = spark.createDataFrame(PAGES, "url_id long, title string, description string, content string")
    queries = spark.createDataFrame(QUERIES, "query_id long, query string")
    want = {(q, page[0]): n for q, text in QUERIES for page in PAGES if (n := held(page[1:], words(text)))}
    assert {(r.query_id, r.url_id): r.occurrences for r in phrase_matches(pages, queries).collect()} == want


def one_edit(a):
    letters = "abcdeéx"
    cuts = [(a[:k], a[k:]) for k in range(len(a) + 1)]
    return ({x + y[1:] for x, y in cuts if y} | {x + c + y for x, y in cuts for c in letters}
            | {x + c + y[1:] for x, y in cuts if y for c in letters} | {x + y[1] + y[0] + y[2:] for x, y in cuts if len(y) > 1}) - {a}


def test_corrections_equal_all_edits(spark):
    known = {"abc": 3, "abd": 3, "acb": 5, "a": 1, "éa": 2, "abcde": 9, "bcd": 1, "xx": 1, "ba": 7}
    asked = ["ab", "abc", "bac", "abdc", "é", "aé", "abxde", "zzz", "abced", "x", "b", "abcdeab"]
    found = corrections(spark.createDataFrame([(w,) for w in asked], "word string"),
                        spark.createDataFrame(list(known.items()), "word string, pages long"))
    want = {}
    for word in asked:
        near = [w for w in one_edit(word) if w in known]
        if word not in known and near:
            want[word] = min(near, key=lambda w: (-known[w], w))
    assert dict(map(tuple, found.collect())) == want


def test_corrected_queries_keep_their_order(spark):
    pages = spark.createDataFrame(PAGES, "url_id long, title string, description string, content string")
    queries = spark.createDataFrame([(1, "The ctt sta, the CAT"), (2, None), (3, "zzzzz")], "query_id long, query string")
    assert {r.query_id: r["query"] for r in correct_queries(queries, pages).collect()} == {1: "the cat sat the cat", 3: "zzzzz"}
    assert page_words(pages).where("word = 'cat'").first().pages == 2
