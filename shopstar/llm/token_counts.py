"""Count the word pieces of texts without building the pieces.

A vocabulary trie is scanned once per word.  Where no child fits, a failure link leads to the
trie node for what is left after the longest pieces have been taken off, and a stored number
tells how many pieces that takes.  Time is linear in the length of the word.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.batches import slices, texts

MAX_WORDS = 400_000
#: Stands for the end of a word; no UTF-8 text holds this byte.
WORD_END = b"\xff"
#: Words, single digits and runs of marks; English endings after an apostrophe stand alone.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"

_NOWHERE = -1


class PieceCounter:
    """Longest-match automaton over a set of pieces, given as bytes."""

    def __init__(self, pieces: set[bytes]):
        self._child: list[dict[int, int]] = [{}]
        whole = {0: False}
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in self._child[node]:
                    self._child[node][byte] = len(self._child)
                    self._child.append({})
                node = self._child[node][byte]
            whole[node] = True
        #: Where to go on once the longest pieces at the front are taken off, and how many.
        self._fail = [_NOWHERE] * len(self._child)
        self._taken = [0] * len(self._child)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in self._child[parent].items():
                queue.append(node)
                if whole.get(node):
                    self._fail[node], self._taken[node] = 0, 1
                elif parent:
                    rest, taken = self._step(self._fail[parent], byte)
                    if rest != _NOWHERE:
                        self._fail[node], self._taken[node] = rest, self._taken[parent] + taken

    def _step(self, node: int, byte: int) -> tuple[int, int]:
        """The node after ``byte`` and the pieces taken off on the way there."""
        taken = 0
        while node != _NOWHERE and byte not in self._child[node]:
            taken += self._taken[node]
            node = self._fail[node]
        return (_NOWHERE if node == _NOWHERE else self._child[node][byte]), taken

    def count(self, word: bytes) -> int:
        """Pieces in the greedy split of a word; 1, for unknown, if there is no such split."""
        node = total = 0
        for byte in word:
            node, taken = self._step(node, byte)
            if node == _NOWHERE:
                return 1
            total += taken
        while node:
            total += self._taken[node]
            node = self._fail[node]
            if node == _NOWHERE:
                return 1
        return total


def read_pieces(vocabulary_file: str) -> set[bytes]:
    """Pieces of a byte-level vocabulary as bytes; those that may only end a word have ``WORD_END``."""
    with open(vocabulary_file, encoding="utf-8") as file:
        model = json.load(file)["model"]
    # Bytes that are no visible Latin-1 characters are written as characters from 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)).difference(visible))
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ending = model.get("end_of_word_suffix") or ""
    pieces = set()
    for token in model["vocab"]:
        inner = token.removesuffix(ending) if ending else token
        if inner and all(char in byte_of for char in inner):
            pieces.add(bytes(byte_of[char] for char in inner) + (WORD_END if inner != token or not ending else b""))
    return pieces


class TextCounter:
    """Word and piece counts of texts; words that repeat are counted once."""

    def __init__(self, vocabulary_file: str):
        import regex

        self._find_words = regex.compile(WORD_PATTERN).findall
        self._pieces = PieceCounter(read_pieces(vocabulary_file))
        self._known: dict[str, int] = {}

    def count(self, text: str) -> tuple[int, int]:
        words = self._find_words(unicodedata.normalize("NFC", text).lower())
        if len(self._known) > MAX_WORDS:
            self._known = {}
        for word in set(words).difference(self._known):
            self._known[word] = self._pieces.count(word.encode() + WORD_END)
        return len(words), sum(map(self._known.__getitem__, words))


@lru_cache(maxsize=1)
def _text_counter(vocabulary_file: str) -> TextCounter:
    return TextCounter(vocabulary_file)


def count_tokens(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every document.

    Texts are put in Unicode form C and lower case.  NULL and blank texts have no tokens.
    Every row is counted, also those whose id is NULL or repeats.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _text_counter(vocabulary_file)
        for batch in slices(batches):
            counts = [counter.count(text) for text in texts(batch)]
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "n_words": pa.array([words for words, _ in counts], pa.int64()),
                                   "n_tokens": pa.array([tokens for _, tokens in counts], pa.int64())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Greedy word-piece lengths of all documents under a 49,000-piece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{tables}/documents.parquet"),
                        os.path.join(folder, "word_bpe_49k.json"))
