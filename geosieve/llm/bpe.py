"""Byte-pair encoding and decoding of whole texts as a streaming transducer.

The encoder never needs a whole text in symbol form. White space ends every token of the
supported vocabularies, so words are independent. Inside a word, :func:`sufficient_lookahead`
derives from the merge list how far to the left an unread character can still change a token;
tokens that end further back than that are stable and leave the buffer at once. Memory is
therefore bounded by the lookahead, also for words of millions of characters. Decoding feeds
token bytes to an incremental UTF-8 state machine, block by block.

Null texts count as empty. Texts and columns other than the chosen one pass through unread.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from geosieve.llm.memo import Memo

#: Distinct words, and parts of words at which the split pattern matches, that a worker remembers
#: with their ids.
WORDS_KEPT = 900_000
#: Pairs of tokens a worker remembers as possible neighbours or not.
NEIGHBOURS_KEPT = 300_000
#: Longer words are encoded by the sliding buffer and not remembered.
LONGEST_WORD_KEPT = 64
#: Tokens decoded at a time.
DECODE_BLOCK = 1 << 16
#: Control characters that Python's split() takes for white space and Unicode doesn't.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Characters after which no unread text can change a token any more.

    Compare the merging of two words that agree up to some place. Merges are applied in order
    of rank, and the leftmost difference moves left only when a merge (a, b) takes the
    differing token b together with the equal token a before it. ``reach[s]`` is how far the
    difference can still travel when it starts at token s and only later merges remain;
    walking the merges from last to first makes it final.
    """
    reach: defaultdict[str, int] = defaultdict(int)
    for a, b in reversed([tuple(m) for m in merges]):
        onward = max(reach[a + b], reach[a])
        to_left = max(reach[b], len(a) + onward)
        reach[a] = onward
        reach[b] = max(reach[b], to_left)
    return 1 + max(reach.values(), default=0)


# Characters outside the blocks whose letters, digits and marks are the same in all recent versions of
# Unicode. Python's tables and the library's may differ on them, so the library normalises and
# splits texts that hold one.
_UNSETTLED = re.compile("[^\x00-\u052f\u2000-\u207f\u20a0-\u2bff\u3000-\u30ff\u4e00-\u9fef\uac00-\ud7a3\U0001f300-\U0001faff]").search


class BpeCodec:
    """A vocabulary file of the ``tokenizers`` library whose splitter drops white space."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        steps = spec["normalizer"]["normalizers"]
        splitter = spec["pre_tokenizer"]["pretokenizers"][0]
        if model["type"] != "BPE" or splitter.get("behavior") != "Removed" or not splitter["invert"]:
            raise ValueError("only BPE vocabularies that drop the text between their matches are supported")
        self.lower = any(s["type"] == "Lowercase" for s in steps)
        self.compose = any(s["type"] == "NFC" for s in steps)
        self.pieces = regex.compile(splitter["pattern"]["Regex"]).findall
        self.normalized = Tokenizer.from_str(definition).normalizer.normalize_str
        self.split = Split(Regex(splitter["pattern"]["Regex"]), "removed", invert=True).pre_tokenize_str
        self.suffix = model["end_of_word_suffix"] or ""
        self.ids = model["vocab"]
        merges = [tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split if self.special else None
        self.alphabet = byte_alphabet()
        surfaces = {i: s for s, i in (self.ids | self.special).items()}
        self.surfaces = [surfaces.get(i, "").encode() for i in range(max(surfaces) + 1)]
        self.longest = max(map(len, self.ids))
        self.neighbours = Memo(NEIGHBOURS_KEPT)
        self.words = Memo(WORDS_KEPT)

    def merged(self, symbols: list[str]) -> list[str]:
        """``symbols`` after all merges, lowest rank first and from left to right."""
        rank = self.ranks.get
        while len(symbols) > 1:
            ranks = [rank(pair, 1 << 30) for pair in zip(symbols, symbols[1:])]
            best = min(ranks)
            if best == 1 << 30:
                break
            at = ranks.index(best)
            if ranks.count(best) == 1:
                symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
                continue
            out, k = symbols[:at], at
            while k < len(symbols):
                joined = k < len(ranks) and ranks[k] == best
                out.append(symbols[k] + symbols[k + 1] if joined else symbols[k])
                k += 1 + joined
            symbols = out
        return symbols

    def adjoin(self, before: str, token: str) -> bool:
        """Whether merging the characters of both gives these two tokens again.

        A word's encoding is the one sequence of tokens in which all neighbours do.
        """
        known = self.neighbours.get((before, token))
        if known is None:
            symbols = [*before, *token.removesuffix(self.suffix)]
            if self.suffix and token.endswith(self.suffix):
                symbols[-1] += self.suffix
            known = self.merged(symbols) == ([before, token] if before else [token])
            self.neighbours[before, token] = known
        return known

    def tokens(self, text: str, suffix: str) -> list[str]:
        """The encoding of ``text``, whose last character carries ``suffix``.

        Takes the longest token that may follow the last one, and steps back from dead ends.
        """
        out: list[str] = []
        vocabulary, adjoin, neighbours = self.ids, self.adjoin, self.neighbours
        at, length, longest, before = 0, len(text), self.longest, ""
        end, dead = length, set()
        while at < length:
            for stop in range(min(end, at + longest), at, -1):
                token = text[at:stop] + suffix if stop == length else text[at:stop]
                if token in vocabulary and stop not in dead:
                    fits = neighbours.get((before, token))
                    if fits or fits is None and adjoin(before, token):
                        out.append(token)
                        at, end, before = stop, length, token
                        break
            else:
                dead.add(at)
                end = at - 1
                at -= len(out.pop())
                before = out[-1] if out else ""
        return out

    def stream(self, symbols: Iterable[str]) -> Iterator[str]:
        """The tokens of one word, each given out as soon as it is stable."""
        buffer = ""
        for symbol in symbols:
            buffer += symbol
            if len(buffer) >= 4 * self.lookahead:
                stable, end = 0, len(buffer) - self.lookahead
                for token in self.tokens(buffer, ""):
                    if stable + len(token) > end:
                        break
                    stable += len(token)
                    yield token
                buffer = buffer[stable:]
        yield from self.tokens(buffer, self.suffix)

    def encode_part(self, part: str) -> bytes:
        """Ids, as little-endian 32-bit numbers, of one match of the split pattern."""
        found = self.words.get(part)
        if found is None:
            text = part if part.isascii() and part.isprintable() else part.encode("utf-8", "replace").decode("latin-1").translate(self.alphabet)
            tokens = self.tokens(text, self.suffix) if len(part) <= LONGEST_WORD_KEPT else self.stream(text)
            found = np.fromiter(map(self.ids.__getitem__, tokens), "<i4").tobytes()
            if len(part) <= LONGEST_WORD_KEPT:
                self.words[part] = found
        return found

    def encode_word(self, word: str) -> bytes:
        """Ids of normalised text without white space."""
        found = b"".join(map(self.encode_part, self.pieces(word)))
        if len(word) <= LONGEST_WORD_KEPT:
            self.words[word] = found
        return found

    def encode_plain(self, text: str) -> bytes:
        if _UNSETTLED(text):
            return b"".join(self.encode_part(part) for part, _ in self.split(self.normalized(text)))
        if self.compose:
            text = unicodedata.normalize("NFC", text)
        if self.lower:  # each character by itself, so a capital sigma is never a final one
            text = text.replace("Σ", "σ").lower()
        words = text.split() if not any(c in text for c in _SEPARATORS) else regex.split(r"\p{White_Space}+", text)
        known, encode = self.words.get, self.encode_word
        return b"".join([found if (found := known(word)) is not None else encode(word) for word in words])

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; strings of special tokens stand for those tokens."""
        if not text:
            return b""
        if self.special_split is None or not any(s in text for s in self.special):
            return self.encode_plain(text)
        parts = self.special_split(text)
        return b"".join(
            np.array([self.special[p]], "<i4").tobytes() if k % 2 else self.encode_plain(p) for k, p in enumerate(parts)
        )

    def decode(self, ids: np.ndarray) -> str:
        """Token texts joined by one space, special tokens included.

        A vocabulary file without a decoder, as these are, defines no other joining.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        surface, out = self.surfaces.__getitem__, []
        for start in range(0, len(ids), DECODE_BLOCK):
            block = b" ".join(map(surface, ids[start : start + DECODE_BLOCK].tolist()))
            out.append(machine.decode(block if start == 0 else b" " + block))
        out.append(machine.decode(b"", final=True))
        return "".join(out)


@lru_cache(maxsize=2)
def _codec(definition: str) -> BpeCodec:
    """One codec per worker process, so that it keeps the words it knows between tasks."""
    return BpeCodec(definition)


def _encoded(texts: pa.Array, definition: str) -> pa.Array:
    codec = _codec(definition)
    rows = [codec.encode(text) for text in texts.to_pylist()]
    offsets = np.zeros(len(rows) + 1, "i4")
    np.cumsum([len(row) // 4 for row in rows], out=offsets[1:])
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(rows), "<i4"))


def _decoded(ids: pa.Array, definition: str) -> pa.Array:
    codec = _codec(definition)
    values, offsets = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
    return pa.array([codec.decode(values[a:b]) for a, b in zip(offsets, offsets[1:])], pa.string())


def load_vocabulary(df: DataFrame, path: str) -> Broadcast:
    """The vocabulary file (a few MB at most) at ``path``, sent once to every executor."""
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(text: Column, vocabulary: Broadcast) -> Column:
    """Token ids, ``array<int>``, of each whole text. A null text has no tokens."""
    return F.arrow_udf(lambda texts: _encoded(texts, vocabulary.value), "array<int>")(text)


def decode(ids: Column, vocabulary: Broadcast) -> Column:
    """The text that each list of token ids stands for. Null lists and null ids aren't allowed."""
    return F.arrow_udf(lambda lists: _decoded(lists, vocabulary.value), "string")(ids)
