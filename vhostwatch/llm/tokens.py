"""Token ids of whole texts, as bytes, with a public tokenizer file."""

from __future__ import annotations

import json
import os
import re
import unicodedata

import numpy as np

CACHED_WORDS = 700_000
JOINED = 50
SEPARATORS = re.compile("[\x1c-\x1f]")  # blanks for str.split, but not for tokenizers


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """Encodes texts word by word, each different word once.

    A tokenizer that drops white space gives every word the same ids wherever
    it stands; the constructor checks that, and other tokenizers encode whole
    texts. Latin-1 texts are lower-cased and cut into the tokenizer's own
    pieces if it does so itself, which leaves far fewer words to encode. Texts
    that hold one of the tokenizer's added tokens are encoded whole. The
    words held are limited; they only save time.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_file(path)
        self.marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.vocabulary = self.tokenizer.get_vocab_size(with_added_tokens=True)
        a, b, both, led, upper = self._encode(["a", "b", "a b", " \n a", "A"])
        self.by_word = both == a + b and led == a
        self.words: dict[str, bytes] = {}
        self.cut = None
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        steps = json.loads(self.tokenizer.pre_tokenizer.__getstate__()).get("pretokenizers", [])
        if upper == a and suffix and [s["type"] for s in steps] == ["Split", "ByteLevel"] and (
                steps[0]["invert"] and steps[0]["behavior"] == "Removed"):
            self.cut = re.compile(latin_pattern(steps[0]["pattern"]["Regex"])).findall
            self.ends = np.zeros(self.vocabulary, bool)
            self.ends[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith(suffix)]] = True
            # Pieces are normalised and cut already: only the merges are left to do.
            self.merger = Tokenizer(self.tokenizer.model)
            self.merger.pre_tokenizer = pre_tokenizers.Sequence([
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])

    def _encode(self, texts: list[str], tokenizer=None) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in
                (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of every text, without special tokens."""
        if not self.by_word:
            return self._encode(texts)
        if len(self.words) > CACHED_WORDS:
            self.words = {}
        pieces, others, split = [], [], []
        for text in texts:
            if SEPARATORS.search(text) or any(mark in text for mark in self.marks):
                others.append([text])
            elif self.cut and is_latin(text):
                pieces.append(self.cut(text.lower()))
                split.append(pieces[-1])
                continue
            else:
                others.append(text.split())
            split.append(others[-1])
        new = list(set().union(*others).difference(self.words))
        self.words.update(zip(new, self._encode(new)))
        self._learn(list(set().union(*pieces).difference(self.words)))
        find = self.words.__getitem__
        return [b"".join(map(find, words)) for words in split]

    def _learn(self, pieces: list[str]) -> None:
        """Encode many pieces at a time: only a piece's last token marks the end of a word."""
        joined = [" ".join(pieces[i:i + JOINED]) for i in range(0, len(pieces), JOINED)]
        if not pieces:
            return
        ids = np.frombuffer(b"".join(self._encode(joined, self.merger)), "<u4")
        ends = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
        ids = ids.tobytes()
        self.words.update(zip(pieces, (ids[a:b] for a, b in zip([0, *ends], ends))))


def latin_pattern(pattern: str) -> str:
    """A tokenizer's split pattern with letters and numbers of Latin-1 spelled out."""
    for kind in "LN":
        members = "".join(c for c in map(chr, range(256)) if unicodedata.category(c)[0] == kind)
        pattern = pattern.replace(f"\\p{{{kind}}}", members)
    return pattern


def is_latin(text: str) -> bool:
    """Whether a text holds Latin-1 characters only, whose lower case is one character each."""
    try:
        text.encode("latin-1")
        return True
    except UnicodeEncodeError:
        return False
