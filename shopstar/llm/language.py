"""Language of documents, and of the spans inside mixed-language ones.

Each word is scored by character n-grams per language.  The word's script narrows the
languages it can belong to.  Viterbi then labels the words of a text: it follows the scores but
pays a penalty for each switch, so that only real changes of language start a new span.
Words that no learned language is written in, or stretches that fit theirs badly, count for none.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.batches import row_key, run_starts, slices, texts

UNDETERMINED = "und"
#: Labelled documents per language that the model learns from, about, and characters of each.
DOCS_PER_LANGUAGE = 600
CHARS_PER_DOC = 20_000
SWITCH_PENALTY = 12.0
#: A single word says this much at most, as a difference of log probabilities.
WORD_LIMIT = 6.0
#: How much less likely an n-gram may be on average than in the language's own texts, as a
#: difference of log probabilities.
FIT_MARGIN = 3.0
MAX_WORDS = 400_000

#: First code points of Unicode script ranges, with the script that begins there.
SCRIPTS = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"),
    (0x0590, "Hebrew"), (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"),
    (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"), (0x0B80, "Tamil"), (0x0C00, "Telugu"),
    (0x0E00, "Thai"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2C00, "Other"), (0x3040, "Kana"), (0x3100, "Han"), (0xA000, "Other"),
    (0xAC00, "Hangul"), (0xD7B0, "Other"), (0xF900, "Han"), (0xFB00, "Other"), (0x20000, "Han"),
)
_SCRIPT_STARTS = [start for start, _ in SCRIPTS]
_WORD = re.compile(r"[^\W\d_]+")


def script_of(word: str) -> str:
    return SCRIPTS[bisect_right(_SCRIPT_STARTS, ord(word[0])) - 1][1]


def _grams(word: str) -> list[str]:
    padded = f" {word} "
    return [padded[i : i + 2] for i in range(len(padded) - 1)] + [
        padded[i : i + 3] for i in range(len(padded) - 2)]


class LanguageModel:
    """Log probabilities of character n-grams per language, and the scripts each is written in."""

    def __init__(self, labelled: list[tuple[str, str]]):
        words: dict[str, Counter] = defaultdict(Counter)
        for text, language in labelled:
            words[language].update(_WORD.findall(text.lower()))
        self.languages = sorted(words)
        size = len(self.languages)
        grams = [Counter() for _ in words]
        scripts: dict[str, np.ndarray] = {}
        for column, language in enumerate(self.languages):
            counts = grams[column]
            for word, count in words[language].items():
                scripts.setdefault(script_of(word), np.zeros(size))[column] += count * len(word)
                for gram in _grams(word):
                    counts[gram] += count
        self._rows = {gram: row for row, gram in enumerate(set().union(*grams))}
        seen = np.array([[counts[gram] for counts in grams] for gram in self._rows]).reshape(len(self._rows), size)
        smoothed = np.concatenate([seen + 0.5, np.full((1, size), 0.5)])
        self._scores = np.log(smoothed / (seen.sum(axis=0) + 0.5 * len(smoothed)))
        #: Mean score of an n-gram below which a text speaks against each language.
        self._least = (seen * self._scores[:-1]).sum(axis=0) / np.maximum(seen.sum(axis=0), 1) - FIT_MARGIN
        letters = sum(scripts.values(), np.zeros(size))
        #: Languages with at least a hundredth of their letters in a script.
        self._candidates = {name: found >= 0.01 * letters for name, found in scripts.items()}
        self._known: dict[str, int] = {}
        self._table = np.zeros((0, size))
        self._fits = np.zeros((0, size))
        self._letters = np.zeros(0, np.int64)

    def _score(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Scores relative to the best language, and how well each word fits each language.

        Scores are all zero where the script is unknown.  Fits are negative for words unlike the
        language's own, and NaN where it isn't written in the word's script.
        """
        find, unknown = self._rows.get, len(self._rows)
        grams = [_grams(word) for word in words]
        rows = np.array([find(gram, unknown) for found in grams for gram in found])
        starts = np.cumsum([0, *map(len, grams[:-1])])
        scores = np.add.reduceat(self._scores[rows], starts, axis=0)
        none = np.zeros(len(self.languages), bool)
        candidates = np.array([self._candidates.get(script_of(word), none) for word in words])
        fits = np.where(candidates, scores - np.array([*map(len, grams)])[:, None] * self._least, np.nan)
        scores = np.where(candidates, scores, -np.inf)
        known = candidates.any(axis=1, keepdims=True)
        best = np.where(known, scores.max(axis=1, keepdims=True), 0)
        return np.where(known, np.maximum(scores - best, -WORD_LIMIT), 0.0), fits

    def _look_up(self, rows: list[list[str]]) -> None:
        words = set().union(*rows)
        missing = words.difference(self._known)
        if len(self._known) + len(missing) > MAX_WORDS:
            self._known, missing = {}, words
            self._table, self._fits, self._letters = self._table[:0], self._fits[:0], self._letters[:0]
        if missing:
            missing = list(missing)
            self._known.update(zip(missing, range(len(self._known), len(self._known) + len(missing))))
            scores, fits = self._score(missing)
            self._table = np.concatenate([self._table, scores])
            self._fits = np.concatenate([self._fits, fits])
            letters = [sum(map(str.isalpha, word)) for word in missing]
            self._letters = np.concatenate([self._letters, np.array(letters, np.int64)])

    def spans(self, rows: list[list[str]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text, every word's language number, its letters, and whether it fits the language."""
        self._look_up(rows)
        find = self._known.__getitem__
        for words in rows:
            chosen = np.fromiter(map(find, words), np.int64, len(words))
            path = label_words(self._table[chosen], SWITCH_PENALTY)
            yield path, self._letters[chosen], fitting_words(self._fits[chosen, path], SWITCH_PENALTY)


def label_words(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The best path through ``scores`` (words x languages), each switch costing ``penalty``."""
    if not len(scores):
        return np.zeros(0, np.int64)
    best = int(scores.sum(axis=0).argmax())
    # Any other path pays a switch for each stretch outside the best language, or for all but
    # one if it never enters it.  It can win only if one stretch favours another language by
    # more than the penalty, or a stretch at the start and one at the end do so together.
    ahead = np.cumsum(scores - scores[:, best : best + 1], axis=0)
    lowest = np.minimum(np.minimum.accumulate(ahead, axis=0), 0)
    ends = ahead.max() + (ahead[-1] - lowest[-1]).max()
    if max(ends, (ahead - lowest).max()) <= penalty:
        return np.full(len(scores), best)
    total = scores[0].tolist()
    stay = np.empty(scores.shape, bool)
    source = np.empty(len(scores), np.int64)
    for at, row in enumerate(scores[1:].tolist(), 1):
        top = max(total)
        source[at] = total.index(top)
        stay[at] = [value >= top - penalty for value in total]
        total = [max(value, top - penalty) + score for value, score in zip(total, row)]
    path = np.empty(len(scores), np.int64)
    path[-1] = int(np.argmax(total))
    for at in range(len(scores) - 1, 0, -1):
        path[at - 1] = path[at] if stay[at, path[at]] else source[at]
    return path


def fitting_words(fits: np.ndarray, penalty: float) -> np.ndarray:
    """Which words fit their language: all but NaN ones and stretches that speak clearly against it."""
    written = ~np.isnan(fits)
    fits = np.where(written, fits, 0.0)
    if np.minimum(fits, 0).sum() >= -penalty:
        return written
    # The row in front makes a text fit unless the words outweigh a switch.
    choices = np.zeros((len(fits) + 1, 2))
    choices[0, 0], choices[1:, 0] = penalty, fits
    return written & (label_words(choices, penalty)[1:] == 0)


def learn_languages(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on a bounded sample of (``doc_id``, ``text``, ``lang``).

    A hash decides for each row by itself, so that about as many are chosen of every language.
    Without any label the model knows no language.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    drawn = F.pmod(row_key(), F.lit(1 << 30)) / (1 << 30)
    sample = (rows.join(F.broadcast(sizes), "lang").where(drawn * F.col("rows") < docs_per_language)
                  .select(F.substring("text", 1, CHARS_PER_DOC).alias("text"), "lang").collect())
    return LanguageModel([(row["text"], row["lang"]) for row in sample])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``spans`` of every document.

    ``lang_pred`` has the most letters in the text, and ``score`` is its share of them.  Letters
    in scripts the language isn't written in, and in stretches unlike its own texts, count for no
    language.  ``spans`` lists (language, first word, words).  Texts without letters, NULL
    included, are ``und`` with score 0.  A text that fits no language gets the nearest learned one
    and score 0.  A model without languages finds every text ``und``.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("lang", pa.string()), ("first", pa.int32()), ("words", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        names = model.languages
        for batch in slices(batches):
            labels, scores, spans = [], [], []
            for label, score, path in label_texts(model, texts(batch)):
                labels.append(label)
                scores.append(score)
                starts = run_starts(path)
                sizes = np.diff(np.append(starts, len(path)))
                spans.append([{"lang": names[path[a]], "first": int(a), "words": int(n)}
                              for a, n in zip(starts, sizes)])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(labels, pa.string()),
                                   "score": pa.array(scores, pa.float64()),
                                   "spans": pa.array(spans, pa.list_(span))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, spans array<struct<lang:string,first:int,words:int>>")


def label_texts(model: LanguageModel, rows: list[str]) -> Iterator[tuple[str, float, np.ndarray]]:
    """Each text's language, its share of the letters, and the number of every word's language."""
    names = model.languages
    if not names:
        yield from ((UNDETERMINED, 0.0, np.zeros(0, np.int64)) for _ in rows)
        return
    for path, letters, fitting in model.spans([_WORD.findall(text.lower()) for text in rows]):
        total = int(letters.sum())
        if not total:
            yield UNDETERMINED, 0.0, path[:0]
            continue
        share = np.bincount(path, letters * fitting, len(names)) / total
        nearest = share if share.any() else np.bincount(path, letters, len(names))
        yield names[int(nearest.argmax())], float(share.max()), path


def with_main_language(docs: DataFrame, model: LanguageModel, least_share: float) -> DataFrame:
    """The rows, with all their columns, whose text has a language with so large a share of it.

    They are chosen in the pass that labels them, so no text is shuffled.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = label_texts(sent.value, texts(batch))
            yield batch.filter(pa.array([name != UNDETERMINED and score >= least_share for name, score, _ in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Every third document by a checksum of its id is kept from learning."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from labelled documents that are not held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = identify_languages(docs, learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
