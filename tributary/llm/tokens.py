"""Token ids of whole texts, with each distinct word tokenised once per process."""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
from tokenizers import Tokenizer, pre_tokenizers

MOST_WORDS_KEPT = 1_000_000
#: Characters whose lower case and composed form do not depend on their neighbours.
_PLAIN = re.compile(r"[\x21-įı-ſ]+")


class _Spelled(dict):
    """Maps a character to the byte-level spelling that the vocabulary uses."""

    def __init__(self) -> None:
        super().__init__()
        self.step = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = spelled = self.step.pre_tokenize_str(chr(code))[0][0]
        return spelled


class Places(dict):
    """Numbers strings in the order in which they first appear."""

    def __init__(self) -> None:
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = place = len(self)
        self.fresh.append(key)
        return place

    def number(self, keys: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, keys), np.int64, len(keys))


class Pool:
    """Id lists by place, end to end."""

    def __init__(self) -> None:
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def add(self, ids: np.ndarray, counts: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])

    def take(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all places in order, and the end of each."""
        lengths = self.starts[place + 1] - self.starts[place]
        ends = np.cumsum(lengths)
        at = np.repeat(self.starts[place] - ends + lengths, lengths)
        return self.ids[at + np.arange(len(at))], ends


class WordTokenizer:
    """Ids of ``tokenizers`` for many texts, without special tokens added.

    When the tokenizer drops white space, no token spans two words, so a text's ids are
    those of its words in order.  Each distinct word is then cut into parts once, and each
    distinct part tokenised once.  Other tokenizers, and texts that hold special tokens,
    take the plain way.  What is known is forgotten beyond ``MOST_WORDS_KEPT`` words, which
    changes speed only.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            steps = json.load(f)
        cuts = (steps["pre_tokenizer"] or {}).get("pretokenizers", [])
        normal = [n["type"] for n in (steps["normalizer"] or {}).get("normalizers", [])]
        self.by_word = (
            normal == ["NFC", "Replace", "Lowercase"]
            and [c["type"] for c in cuts] == ["Split", "ByteLevel"]
            and cuts[0]["behavior"] == "Removed" and cuts[0]["invert"]
        )
        if self.by_word:
            self.parts_of = regex.compile(cuts[0]["pattern"]["Regex"] + "|\n").findall
        # White space to Python but not to the tokenizer, and special tokens.
        self.whole = ["\x1c", "\x1d", "\x1e", "\x1f", *(t["content"] for t in steps["added_tokens"])]
        self.spelled = _Spelled()
        self.vocabulary = self.tokenizer.get_vocab_size()
        self._forget()

    def _forget(self) -> None:
        self.words, self.word_ids = Places(), Pool()
        self.parts, self.part_ids = Places(), Pool()
        self.parts.number(["\n"])
        self.part_ids.add(np.zeros(0), np.zeros(1, np.int64))
        self.parts.fresh.clear()

    def _plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, counts.sum()), counts

    def _learn(self) -> None:
        """Find the ids of words met for the first time."""
        fresh, self.words.fresh = self.words.fresh, []
        odd = [k for k, word in enumerate(fresh) if not word.isascii() and not _PLAIN.fullmatch(word)]
        odd_ids, odd_counts = self._plain([fresh[k] for k in odd])
        for k in odd:
            fresh[k] = ""
        place = self.parts.number(self.parts_of("\n".join([*fresh, ""]).lower()))
        tokenize = self.tokenizer.model.tokenize
        found = [
            [t.id for t in tokenize(part if part.isascii() else part.translate(self.spelled))]
            for part in self.parts.fresh
        ]
        self.parts.fresh = []
        self.part_ids.add(np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64))
        ids, ends = self.part_ids.take(place)
        ends = ends[place == 0]
        counts = np.diff(ends, prepend=0)
        if odd:
            ids = np.insert(ids, np.repeat(ends[odd], odd_counts), odd_ids)
            counts[odd] = odd_counts
        self.word_ids.add(ids, counts)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts``, one after another, and the count of each text."""
        if not self.by_word or any(mark in text for text in texts for mark in self.whole):
            return self._plain(texts)
        if len(self.words) > MOST_WORDS_KEPT:
            self._forget()
        split = [text.split() for text in texts]
        place = self.words.number(list(chain.from_iterable(split)))
        if self.words.fresh:
            self._learn()
        ids, ends = self.word_ids.take(place)
        words = np.cumsum([0, *map(len, split)])
        return ids, np.diff(np.concatenate([[0], ends])[words])


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept with its words for later tasks of this process."""
    return WordTokenizer(path)
