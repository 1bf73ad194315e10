"""Fast exact byte-pair tokenization by remembering what each word becomes.

Byte-pair vocabularies split a text into words before they merge bytes, so a
word's tokens never depend on its neighbours. A text is cut at single spaces
between words; each distinct piece is tokenized once per worker process and
looked up afterwards. Pieces that hold control characters, special tokens or
letters beyond Latin-1 go to the tokenizer library itself.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: Words of one worker's memory; it starts anew beyond this, so memory stays bounded.
MOST_WORDS = 600_000
#: Ends a word inside a run of words; pieces that contain it go to the library.
MARK = "\x1f"
PLAIN = re.compile(r"[ \x21-\x3b\x3d-\x7e\xa1-\xff]*")
LOWER_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LETTERS = regex.compile(LOWER_WORDS)
SPACED_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordTokenizer:
    """Token ids of texts, equal to the library's ``encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, self.known = spec["model"], {}
        self.suffix = model.get("end_of_word_suffix") or ""
        self.merger = self._merger(model) if self._usual(spec) else None
        self._clear()

    def _usual(self, spec: dict) -> bool:
        """Whether words, letter case and merge order are as the short cut expects."""
        model = spec["model"]
        if self.suffix:
            norm = [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])]
            pre = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
            if norm != ["NFC", "Replace", "Lowercase"] or pre[0].get("pattern", {}).get("Regex") != LOWER_WORDS:
                return False
        elif spec.get("normalizer") or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" \
                or spec["pre_tokenizer"].get("add_prefix_space"):
            return False
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        ids = [model["vocab"]["".join(m)] for m in merges]
        return all(a < b for a, b in zip(ids, ids[1:]))

    def _merger(self, model: dict) -> tiktoken.Encoding:
        letters, ranks, to_id = _byte_letters(), {}, {}
        special = {t.content for t in self.library.get_added_tokens_decoder().values()}
        for token, i in model["vocab"].items():
            if token in special:
                continue
            ends = bool(self.suffix) and token.endswith(self.suffix)
            raw = bytes(letters[c] for c in (token[:-len(self.suffix)] if ends else token))
            ranks[raw + MARK.encode() * ends] = i
        if self.suffix:
            # The end mark takes the place of the byte it shares a value with, which plain pieces never hold.
            order = sorted(ranks, key=lambda raw: (len(raw) > 1 and not (len(raw) == 2 and raw.endswith(MARK.encode())),
                                                   ranks[raw]))
            to_id = {n: ranks[raw] for n, raw in enumerate(order)}
            ranks = {raw: n for n, raw in enumerate(order)}
        self.to_id = np.array([to_id.get(n, n) for n in range(max(ranks.values()) + 1)], np.int32)
        self.last, self.mark = np.zeros(len(self.to_id), bool), ranks[MARK.encode()]
        self.last[[n for raw, n in ranks.items() if raw.endswith(MARK.encode())]] = True
        pattern = f"[^{MARK}]*{MARK}" if self.suffix else f"{MARK}|" + SPACED_WORDS.replace("{N}]+", "{N}" + MARK + "]+")
        return tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def _clear(self) -> None:
        self.known.clear()
        self.counts = np.zeros(1 << 16, np.int32)
        self.starts = np.zeros(1 << 16, np.int64)
        self.ids = np.zeros(1 << 18, np.int32)
        self.filled = 0

    def pieces(self, text: str) -> list[str]:
        """Cut at each single space that a word follows; white space runs stay whole."""
        if self.suffix:
            return text.replace("\n", " ").split(" ")
        if re.search(r" \s| $", text):
            found = re.split(r" (?=\S)", text)
        else:
            found = text.split(" ")
        return [found[0], *[" " + x for x in found[1:]]]

    def _merged(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of plain pieces and how many each has, from one run of the merges over all of them."""
        if self.suffix:
            words = [[low] if (low := piece.lower()).isalpha() else LETTERS.findall(low) for piece in new]
            ids = np.array(self.merger.encode_ordinary(MARK.join([w for ws in words for w in ws] + [""])), np.int32)
            word_ends = np.r_[0, np.flatnonzero(self.last[ids]) + 1]
            ends = word_ends[np.cumsum([len(ws) for ws in words])]
            return self.to_id[ids], np.diff(ends, prepend=0)
        ids = np.array(self.merger.encode_ordinary(MARK.join([*new, ""])), np.int32)
        marks = np.flatnonzero(ids == self.mark)
        return ids[ids != self.mark], np.diff(marks, prepend=-1) - 1

    def _learn(self, new: list[str]) -> None:
        plain = [p for p in new if self.merger and PLAIN.fullmatch(p) and (self.suffix or p[-1:] != " ")]
        seen = set(plain)
        other = [p for p in new if p not in seen] if len(plain) < len(new) else []
        found = [self._merged(plain)] if plain else []
        for piece in other:
            ids = self.library.encode(piece, add_special_tokens=False).ids
            found.append((np.array(ids, np.int32), np.array([len(ids)])))
        ids, sizes = (np.concatenate(x) for x in zip(*found))
        first, last = len(self.known), len(self.known) + len(new)
        if last > len(self.counts):
            self.counts, self.starts = np.resize(self.counts, 2 * last), np.resize(self.starts, 2 * last)
        if self.filled + len(ids) > len(self.ids):
            self.ids = np.resize(self.ids, 2 * (self.filled + len(ids)))
        self.counts[first:last] = sizes
        self.starts[first:last] = self.filled + np.cumsum(sizes) - sizes
        self.ids[self.filled:self.filled + len(ids)] = ids
        self.filled += len(ids)
        self.known.update(zip([*plain, *other], range(first, last)))

    def _places(self, text: str) -> np.ndarray:
        pieces = self.pieces(text)
        try:
            return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        except KeyError:
            new = [p for p in dict.fromkeys(pieces) if p not in self.known]
            if len(self.known) + len(new) > MOST_WORDS and self.known:
                self._clear()
                new = list(dict.fromkeys(pieces))
            self._learn(new)
            return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def count(self, text: str) -> int:
        at = self._places(text)
        return int(self.counts[at].sum())

    def encode(self, text: str) -> np.ndarray:
        at = self._places(text)
        sizes = self.counts[at].astype(np.int64)
        ends = np.cumsum(sizes)
        shift = np.repeat(self.starts[at] - (ends - sizes), sizes)
        return self.ids[shift + np.arange(len(shift))]


_loaded: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """This process's tokenizer for the file; workers that Spark reuses keep what they learned."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]
