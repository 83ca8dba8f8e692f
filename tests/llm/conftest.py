"""Fixtures for the corpus tests."""

import os
import string
from collections.abc import Iterator
from itertools import product

import pytest
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from tickloom.llm.jobs import TOKENIZER_FILENAME
from tickloom.llm.tokenizing import resolve_tokenizer_path


def build_char_tokenizer() -> Tokenizer:
    """Build a character-level test tokenizer with an end-of-word suffix."""
    char_tokens = map("".join, product(string.ascii_lowercase, ("", "</w>")))
    vocab = {
        token: token_id
        for token_id, token in enumerate(["<pad>", "<end>", *char_tokens])
    }
    tokenizer = Tokenizer(models.BPE(vocab, [], end_of_word_suffix="</w>"))
    replace_non_letters = normalizers.Replace(Regex(r"[^\p{L}\s]"), " q ")
    replace_non_ascii = normalizers.Replace(Regex(r"[^a-z\s]"), "x")
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Lowercase(), replace_non_letters, replace_non_ascii]
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    return tokenizer


@pytest.fixture(scope="session", autouse=True)
def word_tokenizer(tmp_path_factory: pytest.TempPathFactory) -> Iterator[str]:
    """Yield the jobs' tokenizer path, using a small stub if TOKENIZER_DIR is unset or empty."""
    with pytest.MonkeyPatch.context() as patch:
        if not os.environ.get("TOKENIZER_DIR"):
            patch.setenv("TOKENIZER_DIR", str(tmp_path_factory.mktemp("tokenizers")))
            build_char_tokenizer().save(resolve_tokenizer_path(TOKENIZER_FILENAME))
        yield resolve_tokenizer_path(TOKENIZER_FILENAME)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with size-based broadcast joins and with salted joins forced."""
    if request.param == "salted":
        request.getfixturevalue("as_if_huge")
