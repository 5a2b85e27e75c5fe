"""The corpus operators against brute force, the tokenizers' own libraries, and round trips.

All texts, pages and vectors here are made up for the tests.
"""

import io
import os
from functools import partial

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crawlbase.llm import licences, neighbours, quality, token_files, warc
from crawlbase.llm.components import components
from crawlbase.llm.near_duplicates import near_duplicates
from crawlbase.llm.neighbours import nearest
from crawlbase.llm.packing import best_fit, pack_documents
from crawlbase.llm.sentencepiece_ids import BPE, TRAINER_SPEC, Coder, _fields, encode_documents
from crawlbase.llm.text import sample_per_class
from crawlbase.llm.tokens import byte_level_encoder, word_end_encoder

FOLDER = os.environ["TOKENIZER_DIR"]
ODD_TEXTS = ["", " ", "a", "two  spaces", " a \n b", "ends in space ", "it's\tréglé,\n\nça va?", "日本語 ok 🎉", "x" * 3000,
             "Don't — stop!!! 12345 <|endoftext|> | $$$", "a b  c", "ÉCOLE ÇA İstanbul ΟΔΟΣ",
             "one2three 3.14%, naïve×2 don't\nможно, да 10÷5=2?", "nul\0inside e\u0301 end\u0085", "aaaaaaa ababab (a[b]) c++;\n"]


def definition(name):
    with open(os.path.join(FOLDER, name), encoding="utf-8") as file:
        return file.read()


def documents(spark, texts, first=0):
    """Documents with a further column whose name an operator uses itself."""
    rows = [(first + k, text, "x") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


@pytest.mark.parametrize("name,make", [("byte_bpe_50k.json", byte_level_encoder), ("word_bpe_49k.json", word_end_encoder)])
def test_ids_equal_the_tokenizers_library(name, make):
    library, encode = Tokenizer.from_str(definition(name)), make(definition(name))
    library.encode_special_tokens = True
    for text in ODD_TEXTS * 2:
        assert np.frombuffer(encode(text), np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("unigram", [False, True])
def test_pieces_equal_the_sentencepiece_library(unigram):
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    if unigram:
        spec = next(value for field, value in _fields(model) if field == TRAINER_SPEC)
        model = model.replace(spec, spec.replace(bytes([3 << 3, BPE]), bytes([3 << 3, 1]), 1))
    coder, library = Coder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    assert coder.bpe != unigram
    texts = ODD_TEXTS[:8] + ["internationally unbelievable abababababa"] if unigram else ODD_TEXTS
    for text, ids in zip(texts, coder.encode(texts)):
        found = np.frombuffer(ids, np.int32)
        if unigram:
            total = sum(coder.scores[found])
            assert total >= sum(coder.scores[library.encode(text)]) - 1e-3, text
        else:
            assert found.tolist() == library.encode(text), text
        assert coder.decode(found) == library.normalize(text)


def test_sentencepiece_job_handles_nulls(spark):
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        rows = encode_documents(documents(spark, [None, "", "some text"]), file.read()).orderBy("doc_id").collect()
    assert [row.n_tokens for row in rows][:2] == [0, 0] and all(row.restored for row in rows)


def test_components_reach_the_smallest_id(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(5, 40), (100, 101), (7, 7), (None, 3), (101, 100)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {k: 5 for k in [5, *range(10, 41)]} | {100: 100, 101: 100}


def test_near_duplicates_equal_brute_force(spark):
    numbers = np.random.default_rng(3)
    base = [f"w{k}" for k in numbers.integers(0, 500, 120)]
    texts = [None, "", " \n", "one", "ONE", "one two", "one two three"]
    for changes in [0, 0, 1, 1, 2, 2, 3, 4, 5, 6, 8] * 3:
        words = list(base)
        for at in numbers.integers(0, len(words), changes):
            words[at] = f"n{numbers.integers(0, 9999)}"
        texts.append(" ".join(words))
    texts += [" ".join(f"u{k}{j}" for j in range(30)) for k in range(5)]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates(documents(spark, texts), size=3, percent=85).orderBy("doc_id").collect()
    assert [row.component_id for row in rows] == group
    assert [row.n_shingles for row in rows] == list(map(len, sets))
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_best_fit_never_overfills():
    lengths = np.random.default_rng(1).integers(1, 101, 500)
    bins = best_fit(lengths, 100)
    assert sorted(item for each in bins for item in each) == list(range(500))
    assert max(lengths[each].sum() for each in bins) <= 100
    assert len(bins) <= 1.03 * lengths.sum() / 100 + 1


def test_packing_places_every_token_once(spark):
    texts = [None, "", "word " * 5000, *ODD_TEXTS, *(["some words here "] * 50)]
    rows = pack_documents(documents(spark, texts), partial(byte_level_encoder, definition("byte_bpe_50k.json")), capacity=64).collect()
    by_sequence, by_document = {}, {}
    for row in rows:
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
        by_document.setdefault(row.doc_id, []).append((row.piece, row.start, row.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert set(by_document) == set(range(len(texts)))
    for found in by_document.values():
        found.sort()
        assert [piece for piece, _, _ in found] == list(range(len(found)))
        assert all(length == 64 for _, _, length in found[1:])
        assert found[0][1] == 0 and all(a[1] + a[2] == b[1] for a, b in zip(found, found[1:]))


def test_code_lengths_are_limited_and_complete():
    counts = np.array([0, *(2 ** np.arange(40)), 0, 7])
    lengths = token_files.code_lengths(counts)
    assert lengths.max() <= token_files.LONGEST and lengths[0] == lengths[41] == 0
    assert sum(2.0 ** -lengths[counts > 0].astype(float)) == 1
    assert token_files.code_lengths(np.array([0, 5])).tolist() == [0, 1]


def test_segments_decode_to_what_was_encoded():
    numbers = np.random.default_rng(2)
    ids = np.minimum(numbers.geometric(0.01, 5000), 999).astype(np.uint16)
    lengths = token_files.code_lengths(np.bincount(ids, minlength=1000))
    data = token_files.encode_segment(np.array([4, 9]), np.array([2000, 3000]), ids, token_files.canonical_codes(lengths), lengths)
    import zlib
    packed = zlib.compress(lengths.tobytes())
    stream = io.BytesIO(token_files.MAGIC + len(packed).to_bytes(8, "little") + packed + data)
    (doc_ids, counts, found), = token_files.read_segments(stream)
    assert doc_ids.tolist() == [4, 9] and counts.tolist() == [2000, 3000] and (found == ids).all()


def test_token_files_keep_order_and_counts(spark, tmp_path):
    docs = documents(spark, [None, *ODD_TEXTS])
    tokens = token_files.tokenize(docs, partial(word_end_encoder, definition("word_bpe_49k.json")), 1, str(tmp_path / "ids"))
    rows = token_files.read_token_files(token_files.write_token_files(tokens, 49408, str(tmp_path / "files"))).orderBy("doc_id").collect()
    assert [row.doc_id for row in rows] == list(range(len(ODD_TEXTS) + 1))
    assert [row.start for row in rows] == [sum(row.n_tokens for row in rows[:k]) for k in range(len(rows))]
    assert rows[0].n_tokens == 1


def test_archives_round_trip(spark, tmp_path):
    long = "<p>été</p>" * 30
    pages = [(1, "http://a/", None), (2, "http://b/ c", long), (3, None, long), (4, "u", "short"), (5, "v", "short"), (6, "w", "\r\n\r\n" + long)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {row.page_id: row for row in warc.read_archives(warc.write_archives(table, str(tmp_path))).collect()}
    assert {k: (row.record_type, row.refers_to) for k, row in rows.items()} == {
        k: ("revisit", 2) if k == 3 else ("response", None) for k in range(1, 7)}
    assert all(rows[k].payload_bytes == len((html or "").encode()) for k, _, html in pages)


def test_damaged_records_are_refused():
    good = warc.record(1, "http://a/", b"body", "0", None, False)
    assert warc.parse_record(good)[1] == b"body"
    for bad in (good[:-1], good.replace(b"WARC/1.1", b"HTTP/1.1"), good.replace(b"Content-Length: 4", b"Content-Length: 5"),
                good.replace(b"WARC-Date", b"Other")):
        with pytest.raises(ValueError):
            warc.parse_record(bad)


def test_licences_match_in_spite_of_case_spelling_and_owner(spark):
    mit = licences.KNOWN[0][1]
    texts = [None, "", "MIT License\n\nCopyright (c) 2020 Somebody\n\n" + mit.upper(), mit.replace("Software", "software,"),
             mit + " And more.", "Prose.\nReleased under the MIT licence\nMore prose."]
    rows = licences.scan(documents(spark, texts), licences.known_licences(spark)).orderBy("doc_id").collect()
    assert [row.licence for row in rows] == [None, None, "MIT", "MIT", None, None]
    assert rows[5].notices == ["MIT"] and rows[4].notices == []


def test_long_licences_and_other_versions_are_known(spark):
    known = dict(licences.all_known()[3:17])
    texts = [*known.values(), "Prose.\nLicensed under the GNU General Public License, version 2.", "Prose.\nLicensed under CC BY 3.0.",
             "Prose.\nAll rights reserved."]
    rows = licences.scan(documents(spark, texts), licences.known_licences(spark)).orderBy("doc_id").collect()
    assert [row.licence for row in rows] == [*known, None, None, None] and "GPL-3.0" in known
    assert [row.notices for row in rows[-3:]] == [["GPL-2.0"], ["CC-BY-3.0"], ["All-Rights-Reserved"]]
    two = next(text for name, text in licences.all_known() if name == "BSD-2-Clause")
    assert "endorse" not in two and "DISCLAIMED" in two


def test_nearest_equal_brute_force(spark):
    numbers = np.random.default_rng(5)
    table = numbers.standard_normal((300, 8)).astype(np.float32)
    table[20:40] = table[10]
    vectors = [(k, row.tolist()) for k, row in enumerate(table)] + [
        (300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [None] + [1.0] * 7), (None, [1.0] * 8)]
    found = nearest(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"), F.col("vec_id") % 10 == 0).collect()
    unit = table.astype(float) / np.linalg.norm(table.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 300, 10):
        score = np.round(unit @ unit[query], 12)
        score[query] = -2
        best = np.lexsort((np.arange(300), -score))[:5].tolist()
        mine = [row.vec_id for row in sorted((row for row in found if row.query_id == query), key=lambda row: row["rank"])]
        assert len(mine) == 5
        hits += len(set(best) & set(mine))
        if query in (10, 20, 30):
            assert mine == best
    assert hits >= 0.9 * 150 and {row.query_id for row in found} == set(range(0, 300, 10))


def test_a_walk_goes_on_until_nothing_closer_is_left(spark):
    angles = [*np.linspace(0.05, 2, 40), 0.0]
    codes = spark.createDataFrame([(k, bytearray(neighbours._code(np.array([np.cos(a), np.sin(a)])))) for k, a in enumerate(angles)],
                                  "node long, code binary")
    links = [(k, k + 1, float(np.cos(angles[k] - angles[k + 1]))) for k in range(39)] + [(40, 39, float(np.cos(2)))]
    graph = spark.createDataFrame(links, "node long, other long, likeness float")
    found = neighbours._walk(spark.createDataFrame([(40,)], "query long"), graph, codes, 3).collect()
    assert sorted(row.other for row in found) == [0, 1, 2]


def test_counts_of_repeats():
    text = "a b c x\na b c\na b c\n \n"
    assert quality.base_counts(text) == (10, 10, 0, 1, 9)


def test_samples_are_bounded_and_whole_for_small_classes(spark):
    rows = (spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 1000 == 0, "rare").otherwise("common").alias("kind"))
            .union(spark.createDataFrame([(None, "rare"), (5, None)], "doc_id long, kind string")))
    chosen = sample_per_class(rows, "kind", 50)
    assert {row["kind"]: row["count"] for row in chosen.groupBy("kind").count().collect()} == {"rare": 30, "common": 50}
    assert sorted(chosen.collect()) == sorted(sample_per_class(rows.repartition(7), "kind", 50).collect())
