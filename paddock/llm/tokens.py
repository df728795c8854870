"""Token ids of whole texts, remembered word by word."""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import regex


class TokenIds(dict):
    """Little-endian 32-bit token ids of each white-space separated chunk of text met so far.

    For tokenizers that lower-case, drop white space and split words by one
    pattern: no token then crosses white space, so a text's ids are those of its
    chunks in a row, and repeated words cost a look-up.  Chunks of Latin letters,
    digits and signs go straight to the vocabulary model, all others (and those
    that may hold a special token) through the whole tokenizer.
    """

    def __init__(self, path: str, most: int = 900_000):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer, self.most, self.parts = Tokenizer.from_file(path), most, {}
        with open(path, encoding="utf-8") as f:
            steps = json.load(f)["pre_tokenizer"]["pretokenizers"]
        self.split = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split")).findall
        self.spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def _part(self, part: str) -> bytes:
        found = self.parts.get(part)
        if found is None:
            if len(self.parts) >= self.most // 2:
                self.parts.clear()
            found = np.array([t.id for t in self.tokenizer.model.tokenize(self.spell(part)[0][0])], "<u4").tobytes()
            self.parts[part] = found
        return found

    def __missing__(self, chunk: bytes) -> bytes:
        text = chunk.decode("utf-8", "replace")
        if max(text) < "ɐ" and "<|" not in text:
            ids = b"".join(map(self._part, self.split(text.lower())))
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(chunk) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[chunk] = ids
        return ids

    def of(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, text.encode("utf-8", "replace").split())) if text else b""


@functools.lru_cache(maxsize=1)
def token_ids(path: str) -> TokenIds:
    """One per Python worker, which keeps it from task to task."""
    return TokenIds(path)
