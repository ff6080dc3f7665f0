"""Token ids of whole texts, from a tokenizer file of the tokenizers library."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from pathlib import Path
from struct import pack
from typing import NamedTuple

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

END_ID = 2
#: Letters that stay as they are when composed and have a single lower-case form wherever they stand.
LETTERS = "".join(c for c in map(chr, range(0x250)) if c.isalpha() and len(c.lower()) == 1)
#: A word of such letters, and closing marks that the tokenizer splits off (an apostrophe may open a part).
PLAIN_WORD = re.compile(rf"([{LETTERS}]+)([!-&(-/:-@\[-`{{-~]*)")


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Definition(NamedTuple):
    """Content of a tokenizer file, and whether it has the steps that plain words can skip."""

    text: str
    known_steps: bool


class WordIds(dict):
    """Ids of each word seen so far, as little-endian 32-bit integers.

    The tokenizer drops white space and never joins characters across it, so
    a text's ids are those of its words in order. Words repeat; encoding each
    once is several times faster than encoding whole texts. At ``limit``
    words the table starts afresh, which bounds its memory.

    Plain words need no normalising and splitting, so they go straight to the
    tokenizer's model, if its file has the steps that this takes for granted.
    """

    def __init__(self, definition: Definition, limit: int = 100_000):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition.text)
        self._limit = limit
        self._model = self._tokenizer.model if definition.known_steps else None
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self._bytes = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in LETTERS}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self._limit:
            self.clear()
        plain = self._model and PLAIN_WORD.fullmatch(word)
        if plain:
            letters, marks = plain.groups()
            letters = letters.lower()
            if letters == word:
                parts = self._model.tokenize(letters.translate(self._bytes))
                ids = pack(f"<{len(parts)}I", *[part.id for part in parts])
            else:
                ids = self[letters] + (self[marks] if marks else b"")
        else:
            encoded = self._tokenizer.encode(word, add_special_tokens=False)
            ids = np.array(encoded.ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str | None, end_id: int = END_ID) -> bytes:
        """Ids of the whole text (null: none), then ``end_id``."""
        words = (text or "").replace("\n", " ").split(" ")
        return b"".join(map(self.__getitem__, words)) + end_id.to_bytes(4, "little")


def has_known_steps(definition: str) -> bool:
    """Whether the tokenizer composes, lowers and splits texts into runs of letters or marks, then bytes."""
    steps = json.loads(definition)
    kinds = lambda step, parts: [part["type"] for part in (steps[step] or {}).get(parts, [])]
    if (kinds("normalizer", "normalizers") != ["NFC", "Replace", "Lowercase"]
            or kinds("pre_tokenizer", "pretokenizers") != ["Split", "ByteLevel"]):
        return False
    split = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str("word?!")
    return [piece for piece, _ in split] == ["word", "?!"]


@lru_cache(maxsize=1)
def word_ids(definition: Definition) -> WordIds:
    """One table for all tasks of a worker process."""
    return WordIds(definition)


def read_definition(path: str | None) -> Definition:
    """A tokenizer file, read and checked once and sent along with the tasks."""
    definition = Path(path or default_tokenizer()).read_text(encoding="utf-8")
    splitter = Tokenizer.from_str(definition).pre_tokenizer
    if splitter is None or splitter.pre_tokenize_str("a b\nc") != [
        *((w, (i, i + 1)) for w, i in (("a", 0), ("b", 2), ("c", 4)))
    ]:
        raise ValueError("the tokenizer must split texts at white space and drop it")
    return Definition(definition, has_known_steps(definition))


def vocabulary_size(definition: Definition) -> int:
    """Number of ids, special tokens included."""
    return Tokenizer.from_str(definition.text).get_vocab_size()
