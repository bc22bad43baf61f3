"""Fixtures for the operators on training data."""

import os
from types import SimpleNamespace

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def documents_of(spark):
    """Makes a table of documents from texts, with columns whose names the operators use themselves."""
    def make(texts: list[str | None], **more: list):
        rows = [(n, text, "x", 7, *(values[n] for values in more.values())) for n, text in enumerate(texts)]
        extra = "".join(f", {name} string" for name in more)
        return spark.createDataFrame(rows, f"doc_id long, text string, id string, gram int{extra}").repartition(3)
    return make


@pytest.fixture(scope="session")
def odd_texts() -> SimpleNamespace:
    """Texts made up for the tests: empty, blank, special strings, odd white space, accents, long ones."""
    few = [None, "", " ", "\n\n", "a", "It's 12 o'clock,  isn't it?\n\n  Yes.", "tail  ", "  head", "<|endoftext|>", "a<|endoftext|> b <|startoftext|>c",
           "<s> </s> <unk> <0x0A>", "été été ÉTÉ ΟΔΟΣ ß İ", "漢字かな交じり文 한국어", "👩‍👩‍👧 😀😀", "a b c　d\u0085e\x1cf​g", "\t\tx\r\ny\r\n",
           "▁▁under ▁ bar▁", "\x00\x01 zero", "1234567 3.14 x=1;y--", "don't DON'T we'll WE'LL", "... !!! ???\n", "x" * 3000, "word " * 2000 + "end"]
    return SimpleNamespace(few=few)
