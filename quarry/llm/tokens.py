"""Token ids of texts, encoded once per distinct word."""

from __future__ import annotations

import os
import re
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

WORD_TOKENIZER = "word_bpe_49k.json"
CACHED_WORDS = 1_000_000
TEXTS_AT_ONCE = 250
WORD_END = "</w>"
WORDS_AT_ONCE = 200
MARK = r"[!-/:-@\[-^`{-~]"
# The marks that end a word of letters.
END_MARKS = re.compile(rf"{MARK}(?<=[^\W\d_].){MARK}*(?=[ \n]|\Z)")


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default the word tokenizer in ``TOKENIZER_DIR``.

    Its text is sent to the executors, which need no file of their own.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)).read_text(encoding="utf-8")


class WordEncoder:
    """Ids of words as little-endian bytes, for tokenizers that drop white space and never join letters with marks or words across it."""

    def __init__(self, tokenizer: str, dtype: str):
        self.known: dict[str, bytes] = {}
        self.model = Tokenizer.from_str(tokenizer)
        self.model.encode_special_tokens = True
        self.dtype = dtype
        vocabulary = self.model.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        upper, lower = self.model.encode_batch([string.ascii_uppercase, string.ascii_lowercase], add_special_tokens=False)
        self.ignores_case = upper.ids == lower.ids

    def learn(self, words: set[str]) -> None:
        """Encode the words that are not known yet.

        Words of letters only are encoded many at a time, as one text; the
        tokens that end a word show where each begins. Should the tokenizer cut
        such a word in two, the counts differ and its group is encoded singly.
        """
        new = words.difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = words
        plain = [w for w in new if w.isalpha()]
        single = [w for w in new if not w.isalpha()]
        groups = [plain[i:i + WORDS_AT_ONCE] for i in range(0, len(plain), WORDS_AT_ONCE)]
        for group, found in zip(groups, self.model.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False),
                                strict=True):
            ids = np.array(found.ids, self.dtype)
            ends = ((np.flatnonzero(self.ends[ids]) + 1) * ids.itemsize).tolist()
            if len(ends) != len(group):
                single += group
                continue
            data = ids.tobytes()
            self.known.update(zip(group, map(data.__getitem__, map(slice, [0, *ends], ends)), strict=True))
        for word, found in zip(single, self.model.encode_batch_fast(single, add_special_tokens=False), strict=True):
            self.known[word] = np.array(found.ids, self.dtype).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each whole text; a null text has none.

        Marks after a letter are words of their own, as they are to the
        tokenizer, and plain English letters become lower case if it ignores
        case. So a word is encoded once however it is written.
        """
        split = []
        for text in texts:
            text = text or ""
            if self.ignores_case and text.isascii():
                text = text.lower()
            split.append(END_MARKS.sub(r" \g<0>", text).replace("\n", " ").split(" "))
        self.learn(set().union(*split))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(2)
def word_encoder(tokenizer: str, dtype: str = "<u4") -> WordEncoder:
    return WordEncoder(tokenizer, dtype)
