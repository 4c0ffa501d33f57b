"""Token counts of whole texts under a SentencePiece BPE model.

Such a model merges over the whole text at once, which is slow and memory-hungry for huge
documents. They are encoded in overlapping chunks with offsets, and neighbouring chunks are
spliced at a place where both put a token boundary and that is proven stable: no piece of the
vocabulary contains the two characters around it, so no merge can ever cross it, whatever stands
further away. If an overlap has no such place, it is widened until it has one or the chunk
reaches the end of the text.

The same proof lets ordinary text be counted word by word: when no piece holds a space after
another character, every single space starts a new token. Words already seen are then looked up.

Null and empty texts have no tokens.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from geosieve.llm.memo import Memo

#: Characters of a document that are encoded at once, and by how many neighbours overlap at first.
CHUNK, OVERLAP = 1 << 16, 1 << 10
#: Distinct words a worker remembers with their counts.
WORDS_KEPT = 1_000_000
LONGEST_WORD_KEPT = 64
SPACE = "▁"  # how the model writes a space


class TokenCounter:
    """Counts tokens as the model's library does, without begin, end or added tokens."""

    def __init__(self, model: bytes, chunk: int = CHUNK, overlap: int = OVERLAP) -> None:
        self.library = SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        ids = range(self.library.get_piece_size())
        pieces = [self.library.id_to_piece(i) for i in ids if not self.library.is_control(i) and not self.library.is_byte(i)]
        #: Character pairs that some piece holds side by side, so that a token may cross them.
        self.crossed = {piece[k : k + 2] for piece in pieces for k in range(len(piece) - 1)}
        self.words_split = not any(pair[1] == SPACE != pair[0] for pair in self.crossed)
        #: The library must keep text as it is and put a space before it.
        probe = self.library.encode("a  b ", out_type=str)
        if "".join(probe) != f"{SPACE}a{SPACE * 2}b{SPACE}":
            raise ValueError("only models that keep white space and add a leading space are supported")
        self.words = Memo(WORDS_KEPT)

    def stable(self, text: str, at: int) -> bool:
        """Whether no token can ever cross the place before ``text[at]``."""
        return text[at - 1 : at + 1].replace(" ", SPACE) not in self.crossed

    def boundaries(self, text: str, start: int, stop: int) -> list[int]:
        """Where the tokens of ``text[start:stop]`` begin, as places in ``text``.

        Several tokens of one character (its bytes) repeat a place.
        """
        offsets = self.library.encode(text[start:stop], return_type="offset_mapping")["offsets"]
        return [start + begin for begin, _ in offsets]

    def count_huge(self, text: str) -> int:
        """The count of a text longer than a chunk, spliced from overlapping chunks."""
        total, start, left = 0, 0, 0  # tokens before ``left`` are counted; the chunk begins at ``start``
        overlap, length = self.overlap, len(text)
        while True:
            stop = min(length, start + self.chunk + overlap)
            mine = self.boundaries(text, start, stop)
            if stop == length:
                return total + sum(at >= left for at in mine)
            follow = max(start + 1, stop - overlap)
            own = set(mine)
            theirs = self.boundaries(text, follow, min(length, stop + overlap))
            common = [at for at in theirs if max(follow, left) < at < stop and at in own and self.stable(text, at)]
            if not common:
                overlap *= 2
                continue
            seam = common[len(common) // 2]
            total += sum(left <= at < seam for at in mine)
            start, left, overlap = follow, seam, self.overlap

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if len(text) > self.chunk:
            return self.count_huge(text)
        words = text.split(" ")
        if not self.words_split or "" in words or SPACE in text:  # several spaces may form one token
            return len(self.library.encode(text))
        known = self.words
        counts = [known.get(word) for word in words]
        if None in counts:
            fresh = [word for word, count in zip(words, counts) if count is None]
            found = list(map(len, self.library.encode(fresh, num_threads=1)))
            for word, n in zip(fresh, found):
                if len(word) <= LONGEST_WORD_KEPT:
                    known[word] = n
            return sum(filter(None, counts)) + sum(found)
        return sum(counts)


@lru_cache(maxsize=2)
def _counter(model: bytes) -> TokenCounter:
    """One counter per worker process, so that it keeps the words it knows between tasks."""
    return TokenCounter(model)


def load_model(df: DataFrame, path: str) -> Broadcast:
    """The model file (under a MB) at ``path``, sent once to every executor."""
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def count_tokens(text: Column, model: Broadcast) -> Column:
    """The number of tokens, ``bigint``, of each whole text."""

    def counts(texts: pa.Array) -> pa.Array:
        counter = _counter(model.value)
        return pa.array([counter.count(text) for text in texts.to_pylist()], pa.int64())

    return F.arrow_udf(counts, "bigint")(text)
