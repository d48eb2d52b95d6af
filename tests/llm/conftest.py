import os
from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from vigilog.llm.tokens import Vocabulary, load_vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return load_vocabulary(spark)


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that tokenizes a whole text directly and appends the end-of-text token ID."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
