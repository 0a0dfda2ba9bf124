"""Fast, exact tokenisation of whole texts with a word-level byte-pair tokenizer file.

The tokenizer's rules let a text be cut at white space and each piece be
encoded alone: white space is dropped, and no merge crosses it.  Corpora
repeat their words, so each task's process remembers pieces it has seen and
calls the tokenizer only for new ones.  A piece of plain letters, digits
and signs is cut further where the tokenizer's own pattern cuts it, since
``word,`` and ``Word.`` share the word.  Files with other rules are used on
whole texts, without these shortcuts.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

#: The split pattern for which pieces can be cut at changes between letters, digits and signs.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Most remembered pieces of each kind in one process; beyond it the longest unused go.
REMEMBERED = 300_000

# Printable ASCII without the apostrophe, and the Latin letters up to U+00FF:
# for these, lower-casing and the pattern above need no Unicode tables.
_PLAIN = re.compile(r"[!-&(-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[!-&(-/:-@\[-`{-~]+")

# Byte-level tokenizers write each byte as a printable character: itself, or for the others the next one from U+0100.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_SIGNS = {b: b for b in _PRINTABLE} | {
    b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def default_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_rules(path: str | None = None) -> str:
    """The text of a tokenizer file, read once where the job is planned and sent to the tasks with their code."""
    with open(path or default_file(), encoding="utf-8") as f:
        return f.read()


class Memory(dict):
    """A dict of at most ``2 * limit`` entries that forgets those unused for the longest time."""

    def __init__(self, make, limit: int = REMEMBERED):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class WordEncoder:
    """Token ids of texts given as UTF-8 bytes, equal to the library's for the whole text."""

    def __init__(self, rules: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(rules)
        self.by_piece = splits_at_spaces(json.loads(rules))
        self.pieces = Memory(self._piece)
        self.parts = Memory(self._part)

    def ids(self, text: bytes) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if self.by_piece:
            return b"".join(map(self.pieces.__getitem__, text.split()))
        return self._encode(text.decode())

    def count(self, text: bytes) -> int:
        return len(self.ids(text)) // 4

    def _piece(self, piece: bytes) -> bytes:
        s = piece.decode()
        if _PLAIN.fullmatch(s) and "<|" not in s:
            return b"".join(map(self.parts.__getitem__, _PARTS.findall(s.lower())))
        return self._encode(s)

    def _part(self, part: str) -> bytes:
        if not part.isascii():  # printable ASCII is written as it is
            part = part.encode().decode("latin-1").translate(_BYTE_SIGNS)
        return pack([token.id for token in self.tokenizer.model.tokenize(part)])

    def _encode(self, text: str) -> bytes:
        return pack(self.tokenizer.encode(text, add_special_tokens=False).ids)


def pack(ids) -> bytes:
    return array("I", ids).tobytes()


def splits_at_spaces(rules: dict) -> bool:
    """Whether the rules drop white space and split words by ``WORD_PATTERN``, so pieces can be encoded alone."""
    steps = (rules.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    first = steps[0]
    normal = [s["type"] for s in (rules.get("normalizer") or {}).get("normalizers", [])]
    return (
        normal == ["NFC", "Replace", "Lowercase"]
        and first.get("pattern") == {"Regex": WORD_PATTERN}
        and first.get("behavior") == "Removed" and first.get("invert") is True
        and all(not t["lstrip"] and not t["rstrip"] for t in rules.get("added_tokens", []))
    )


@lru_cache(maxsize=2)
def encoder(rules: str) -> WordEncoder:
    """This process's encoder for the rules; kept between tasks, so its memory stays warm."""
    return WordEncoder(rules)
