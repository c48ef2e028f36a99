import os
from collections.abc import Callable
from functools import cache

import pytest
from tokenizers import Tokenizer

from quotelake.llm.corpus import TOKENIZER_FILE, default_encoder
from quotelake.llm.tokens import Encoder


@pytest.fixture(scope="session")
def encoder() -> Encoder:
    return default_encoder()


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str | None], list[int]]:
    """Return a reference function that encodes a document directly with the tokenizer and appends token ID 0."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return cache(
        lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    )
