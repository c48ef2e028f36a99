import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotelake.llm.tokens import Encoder

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u202f\u205f\u3000",
    *"aZ7.,!?'é漢😀«\x00",
    *["  ", "\n\n", "'s", "'ll", "word", "<|endoftext|>"],
]
edge_case_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    return [doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])]


@settings(max_examples=600, deadline=None, database=None)
@given(st.lists(edge_case_texts | st.text(max_size=20), min_size=1, max_size=8))
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encode_texts(encoder, texts) == [plain_ids(text) for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    texts = ["Hello,  World!\nIt's me.", "", "   ", "é <|endoftext|>"]
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    encoder = Encoder.named("word_bpe_49k.json", end_id=70_000)
    assert encoder.dtype == np.uint32
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 70_000]
        for text in texts
    ]
    assert encode_texts(encoder, texts) == expected
