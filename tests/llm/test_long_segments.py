"""Texts without spaces take time in proportion to their length."""

import time

import sentencepiece

from avlflow.llm import queries
from avlflow.llm.pieces import Transducer


def test_text_without_spaces():
    model = queries.piece_model()
    coder, official = Transducer(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    text = "".join(chr(0x4E00 + (i * i) % 3001) if i % 7 else "word" for i in range(150_000))
    assert coder.encode(text[:5000]).tolist() == official.encode(text[:5000])

    def seconds(size):
        begun = time.process_time()
        coder.encode(text[:size])
        return time.process_time() - begun

    seconds(15_000)
    assert seconds(150_000) < 40 * max(seconds(15_000), 0.01)
