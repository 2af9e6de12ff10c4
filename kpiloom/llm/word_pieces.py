"""Cuts words into the pieces that a word-end BPE vocabulary merges on its own.

The vocabulary file (tokenizers' JSON format) normalises text with NFC and lower case, drops
white space and cuts the rest at fixed places. None of its pieces spans white space, so a
text's ids are those of its words in order, and each distinct word needs encoding only once.
"""

from __future__ import annotations

import json
import re

import regex
from tokenizers import Tokenizer

#: Where the vocabulary cuts a word: English clitics, runs of letters, single digits, other runs.
CUTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Visible characters up to Latin Extended-B: composed already, and cut alike by every Unicode version.
PLAIN = re.compile("[!-~¡-¬®-ɏ]+")

#: Byte-level vocabularies write visible Latin-1 bytes as themselves and the others from U+0100 on.
VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {b: 0x100 + k for k, b in enumerate(sorted({*range(256)} - {*VISIBLE}))}


class WordCutter:
    """Turns a word (UTF-8 bytes without ASCII white space) into pieces in the vocabulary's letters."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = {t["content"]: t["id"] for t in json.loads(tokenizer_json)["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def words(self, text: bytes) -> list[bytes]:
        """The words of a text, lower-cased (A-Z) unless it may hold special tokens, which are case-sensitive."""
        return (text if b"<|" in text else text.lower()).split()

    def pieces(self, word: bytes) -> list[str]:
        text = word.decode()
        if text.isalpha() and text.isascii():
            return [text.lower()]
        if self.at_special and "<|" in text:
            parts = self.at_special.split(text)
            return [p for k, part in enumerate(parts) for p in ([part] if k % 2 else self._cut(part))]
        return self._cut(text)

    def _cut(self, text: str) -> list[str]:
        low = text.lower()
        if PLAIN.fullmatch(low):
            found = CUTS.findall(low)
            return found if low.isascii() else [p.encode().decode("latin-1").translate(BYTE_LETTERS) for p in found]
        if not text:
            return []
        normal = self.tokenizer.normalizer.normalize_str(text)
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
