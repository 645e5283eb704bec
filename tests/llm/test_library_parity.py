"""The flag for texts that the sentencepiece library encodes otherwise."""

import os

from lapsekit.llm.sentencepiece_codec import MODEL_FILE, PieceCodec


def test_every_text_with_a_difference_is_flagged():
    codec = PieceCodec(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    texts = ["the house", "the garden", "a house"]
    ids = codec.encode(texts)
    assert codec.same_as_library(texts, ids) == [True, True, True]
    ids[1] = ids[1][::-1]  # as if this text were encoded wrongly
    assert codec.same_as_library(texts, ids) == [True, False, True]
