"""Long texts without spaces get the ids of the sentencepiece library. All texts are made up for the test."""

import os
import random

import numpy as np
import sentencepiece

from crawlbase.llm.sentencepiece_ids import Coder


def test_long_words_are_cut_without_changing_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    coder, library, choose = Coder(model), sentencepiece.SentencePieceProcessor(model_proto=model), random.Random(5)
    han = [chr(k) for k in range(0x4E00, 0x5000)] + list("的是不了在人有我他这中大来上国。，")
    texts = ["".join(choose.choices(han, k=20_000)), "".join(choose.choices("abcdefXYZ0123456789+/=", k=5_000)),
             "internationalisation" * 20 + "的" * 50 + "🎉é" * 40, "".join(choose.choices("the你好ing的", k=4_000))]
    for text, ids in zip(texts, coder.encode(texts)):
        assert np.frombuffer(ids, np.int32).tolist() == library.encode(text)
    assert max(map(len, coder._parts(texts[0]))) < 50


def test_unknown_characters_in_a_row_stay_one_id():
    """A coder whose byte pieces are taken away has to treat them as unknown."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        coder = Coder(file.read())
    coder.of_byte = {}
    found = np.frombuffer(coder.encode(["a" + "\U00012000" * 100 + "b"])[0], np.int32)
    assert np.count_nonzero(found == coder.unknown) == 1
    assert coder.encode([""]) == [b""]
