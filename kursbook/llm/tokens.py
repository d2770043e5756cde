"""Token ids of whole texts, with each different word encoded once per worker.

For a tokenizer that drops white space and never merges across it, the ids
of a text are those of its words in a row.  Words are kept with their ids as
bytes, so encoding a text is one look-up per word.
"""

from __future__ import annotations

import os
from array import array

from tokenizers import Tokenizer

#: Words kept by one worker; later ones are encoded each time, which costs little, as the frequent ones come early.
MOST_WORDS = 200_000
#: Words encoded without room to keep them, after which a worker starts afresh, since the texts may have changed.
MOST_MISSED = 2_000_000
#: Byte-level vocabularies write bytes without a printable Latin-1 character as the characters from 256 on.
_UNPRINTED = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255)]
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(_UNPRINTED)}
_encoders: dict[int, WordIds] = {}


def word_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's content, read where the job is planned; tasks get the content, not the path."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class WordIds(dict):
    """Ids of words as little-endian unsigned 32-bit numbers; a word is encoded when it is first asked for."""

    def __init__(self, content: str):
        super().__init__({b"": b""})
        self.missed = 0
        self.tokenizer = Tokenizer.from_str(content)
        self.merge = self.tokenizer.model.tokenize

    @classmethod
    def of(cls, content: str) -> WordIds:
        """The worker's encoder for this tokenizer, kept between tasks."""
        key = hash(content)
        if key not in _encoders:
            _encoders[key] = cls(content)
        return _encoders[key]

    def __missing__(self, word: bytes) -> bytes:
        data = self.ids_of(word)
        if len(self) < MOST_WORDS:
            self[word] = data
        else:
            self.missed += 1
        return data

    def ids_of(self, word: bytes) -> bytes:
        if word.isalpha() and word.islower():
            # ASCII letters are one unit that no normalisation changes, so the merges apply at once.
            ids = [token.id for token in self.merge(word.decode())]
        elif word[-1:] in (b",", b".") and word[-2:-1].isalpha():
            # A comma or full stop that closes a word after a letter is a unit of its own.
            return self[word[:-1]] + self[word[-1:]]
        else:
            text = word.decode()
            plain = text.lower() if text.isalpha() and ord(max(text)) < 0x250 else ""
            if plain.isalpha():
                ids = [token.id for token in self.merge(plain.encode().decode("latin-1").translate(BYTE_CHARACTERS))]
            else:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def encode(self, text: bytes) -> bytes:
        """The ids of a whole UTF-8 text."""
        if self.missed > MOST_MISSED:
            self.clear()
            self.missed = 0
        # Special tokens are matched before letters are lowered, so a text that may hold one keeps its case.
        words = (text if b"<|" in text else text.lower()).replace(b"\n", b" ").split(b" ")
        return b"".join(map(self.__getitem__, words))
