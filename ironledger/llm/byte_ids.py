"""Token ids of whole texts under a byte-level vocabulary."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np

from ironledger.llm.fragments import tokenizer

#: How byte-level vocabularies split a text before merging: contractions, words, numbers, signs and white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_alphabet() -> dict[str, int]:
    """The byte behind each character of such a vocabulary: printable ones stand for themselves, the rest follow from 256 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


@lru_cache(maxsize=2)
def id_encoder(content: bytes) -> Callable[[str], np.ndarray]:
    """Encodes a text as the tokenizer file says, without adding special tokens.

    Where ids follow the order of merges, tiktoken gives the same ids several
    times faster. It refuses white space that runs on for most of a million
    characters; such texts, and other kinds of files, take the tokenizers
    library."""
    whole, rules = tokenizer(content), json.loads(content)

    def plain(text: str) -> np.ndarray:
        return np.array(whole.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    model, split = rules["model"], rules["pre_tokenizer"] or {}
    merges = ["".join(m) if isinstance(m, list) else m.replace(" ", "", 1) for m in model.get("merges", [])]
    made = [model["vocab"].get(m, -1) for m in merges]
    special = {t["content"]: t["id"] for t in rules["added_tokens"]}
    same = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"] and not rules["normalizer"]
            and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in rules["added_tokens"])
            and made == list(range(256, 256 + len(made))) and len(made) + 256 == len(model["vocab"].keys() - special.keys()))
    if not same:
        return plain
    from tiktoken import Encoding

    alphabet = byte_alphabet()
    ranks = {bytes(alphabet[c] for c in token): n for token, n in model["vocab"].items() if token not in special}
    fast = Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)
        except ValueError:
            return plain(text)
    return encode
