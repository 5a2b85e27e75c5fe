"""Token alignment against loops over all pairs of tokens of the two libraries. All texts are made up for the tests."""

from collections import Counter
from functools import partial
from hashlib import sha256

import sentencepiece
from tokenizers import Tokenizer

from crawlbase.llm import alignment
from crawlbase.llm.jobs import piece_model, tokenizer_definition
from crawlbase.llm.tokens import byte_level_tokens, piece_encoder

TEXTS = [None, "", " ", "a", "two  spaces", "ends in space ", " begins", "it's\tréglé,\n\nça va?", "日本語 ok 🎉", "x" * 3000, "</s>[INST] <s>",
         "<|endoftext|> | $$$ <0x0A>", "unbelievable internationalisation", "can't ▁ be spelled", "nul\0 inside", "梦" * 700,
         "The cat sat on the mat. The cat sat on the mat."] * 2


def spans(names):
    """First and last byte of each token."""
    found, at = [], 0
    for name in names:
        found.append((at, at + len(name)))
        at += len(name)
    return found


def plain_alignment(texts):
    a_library = Tokenizer.from_str(tokenizer_definition("byte_bpe_50k.json"))
    a_library.encode_special_tokens = True
    b_library = sentencepiece.SentencePieceProcessor(model_proto=piece_model("piece_bpe_32k.model"))
    a_names = byte_level_tokens(tokenizer_definition("byte_bpe_50k.json"))
    rows, links = [], []
    for text in texts:
        a = a_library.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_library.encode(text) if text else []
        b_names = [bytes([int(b_library.id_to_piece(k)[1:-1], 16)]) if b_library.is_byte(k)
                   else b_library.id_to_piece(k).replace("▁", " ").encode() for k in b]
        if not text or b"".join(b_names) != f" {text}".encode():
            a, b, b_names = [], [], []
        a_spans, b_spans = spans([a_names[k] for k in a]), spans(b_names)
        borders = sorted({end for _, end in a_spans} & {end for _, end in b_spans})
        groups, start = [], 0
        for end in borders:
            groups.append("|".join(",".join(str(k) for k, (_, last) in zip(ids, places) if start < last <= end)
                                   for ids, places in ((a, a_spans), (b, b_spans))))
            start = end
        links.append([(a[i], b[j]) for i, (_, end) in enumerate(a_spans) for j, (_, other) in enumerate(b_spans) if end == other]
                     if len(a) < 200 else [(a[i], b[j]) for end in borders for i in [next(i for i, x in enumerate(a_spans) if x[1] == end)]
                                           for j in [next(j for j, x in enumerate(b_spans) if x[1] == end)]])
        shared = sum(max(x[0], y[0]) < min(x[1], y[1]) for x in a_spans for y in b_spans)
        rows.append([len(a), len(b), len(groups), shared, sha256(";".join(groups).encode()).hexdigest() if a else ""])
    counts = Counter(link for each in links for link in each)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return [(k, n_a, n_b, n_groups, len(each), sum(counts[link] == highest[link[1]] for link in each), sum(counts[link] for link in each), digest, shared)
            for k, ((n_a, n_b, n_groups, shared, digest), each) in enumerate(zip(rows, links))]


def test_alignment_equals_all_pairs(spark):
    docs = spark.createDataFrame([(k, text, 1) for k, text in enumerate(TEXTS)], "doc_id long, text string, n_a int").repartition(3)
    found = alignment.align(docs, partial(alignment.byte_level_side, tokenizer_definition("byte_bpe_50k.json")),
                            partial(alignment.sentencepiece_side, piece_model("piece_bpe_32k.model")))
    assert sorted(map(tuple, found.collect())) == plain_alignment(TEXTS)
    assert alignment.align(docs.limit(0), partial(alignment.byte_level_side, tokenizer_definition("byte_bpe_50k.json")),
                           partial(alignment.sentencepiece_side, piece_model("piece_bpe_32k.model"))).count() == 0


def test_piece_ids_equal_the_library():
    model = piece_model("piece_bpe_32k.model")
    library, (encode, _) = sentencepiece.SentencePieceProcessor(model_proto=model), piece_encoder(model)
    for text in filter(None, TEXTS):
        assert encode(text).tolist() == library.encode(text), text
