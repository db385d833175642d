"""Byte-level BPE ids of whole texts, remembering the words already encoded.

The vocabulary's pre-tokenizer never joins a space to the character before it, so the ids of
a text are the ids of its space-separated words, one after the other.  Words repeat far more
often than texts do: each task encodes a word once and looks it up afterwards, once for all texts
it gets together.  Added tokens, such as an end-of-text mark, are cut out before words are: texts
that hold one are encoded whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_ID = 2
#: Words and parts of words remembered per Python worker, half of them from before the last clearing.
#: Earlier words that come again are carried over; the others are encoded anew.
MAX_WORDS = 1_000_000

_SPACES = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)
_AFTER_WORD = re.compile(rf"(?<=[^{_SPACES}]) ")
#: Texts where a space follows no visible character.
_LOOSE_SPACE = rf"(?:^|[{_SPACES}]) "


#: Letters, digits and marks that surely follow the vocabulary's own way of splitting words.
_PARTS = re.compile(r"[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+|[0-9]+|[!-&(-/:-@\[-`{-~]+|\n")
#: Byte-level vocabularies write bytes that are no visible Latin-1 characters from 256 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
_VISIBLE = {byte: 256 + place for place, byte in enumerate(_HIDDEN)}
_SPACE, _LINE_BREAK = chr(_VISIBLE[ord(" ")]), chr(_VISIBLE[ord("\n")])


class _Words(dict):
    """Ids of words as they stand after a space, found when first asked for."""

    def __init__(self, tokenizer, id_bytes: list[bytes], earlier: dict[str, bytes]):
        self._tokenizer, self._model, self._id_bytes = tokenizer, tokenizer.model, id_bytes
        self.parts, self._earlier = {}, earlier

    def __missing__(self, word: str) -> bytes:
        ids = self._earlier.get(word)
        if ids is None:
            parts = [word] if word.isascii() and word.isalpha() else _PARTS.findall(word)
            known = (parts and parts[0] != "\n" and parts[-1] != "\n" and "\n\n" not in word
                     and sum(map(len, parts)) == len(word))
            if not known:
                found = self._tokenizer.encode(" " + word, add_special_tokens=False)
                ids = np.array(found.ids, "<u4").tobytes()
            elif len(parts) == 1:
                ids = self._encode_part(_SPACE, word)
            else:
                # The first part stands after the space, as a word of its own would.
                find = self.parts.get
                ids = self[parts[0]] + b"".join([find(part) or self._part(part) for part in parts[1:]])
        self[word] = ids
        return ids

    def _part(self, part: str) -> bytes:
        ids = self.parts[part] = self._encode_part("", part)
        return ids

    def _encode_part(self, before: str, part: str) -> bytes:
        if part == "\n":
            part = _LINE_BREAK
        elif not part.isascii():
            part = part.encode().decode("latin-1").translate(_VISIBLE)
        id_bytes = self._id_bytes
        return b"".join([id_bytes[token.id] for token in self._model.tokenize(before + part)])


class WordEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_file: str, most_words: int = MAX_WORDS):
        self._most_words = most_words
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._id_bytes = [i.to_bytes(4, "little") for i in range(self._tokenizer.get_vocab_size())]
        self._words = _Words(self._tokenizer, self._id_bytes, {})

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        """The ids of each text; NULL is the empty text."""
        if 2 * (len(self._words) + len(self._words.parts)) > self._most_words:
            earlier = dict(self._words)
            self._words = _Words(self._tokenizer, self._id_bytes, earlier)
        rows = (texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())).fill_null("")
        whole = np.zeros(len(rows), bool)
        for token in self._added:
            whole |= pc.match_substring(rows, token).to_numpy(zero_copy_only=False)
        loose = pc.match_substring_regex(rows, _LOOSE_SPACE).to_numpy(zero_copy_only=False) & ~whole
        found = np.empty(len(rows), object)
        for row in np.flatnonzero(whole):
            found[row] = self._encode_alone(rows[row].as_py())
        for row in np.flatnonzero(loose):
            first, *others = _AFTER_WORD.split(rows[row].as_py())
            found[row] = self._encode_alone(first) + b"".join(map(self._words.__getitem__, others))
        plain = ~(whole | loose)
        if not plain.all():
            rows = rows.filter(pa.array(plain))
        for row, ids in zip(np.flatnonzero(plain), self._encode_plain(rows)):
            found[row] = ids
        return found.tolist()

    def _encode_alone(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_plain(self, rows: pa.Array) -> list[bytes]:
        """Ids of texts whose spaces each follow a visible character."""
        split = pc.split_pattern(rows, " ")
        words = split.flatten().dictionary_encode()
        firsts = split.offsets.to_numpy()[:-1] - split.offsets[0].as_py()
        # The first word of a text stands after no space.
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        places = words.indices.to_numpy().astype(np.int64)
        alone = [different[place] for place in places[firsts]]
        places[firsts] = np.arange(len(different), len(different) + len(firsts))
        ids = [*map(self._words.__getitem__, different), *map(self._encode_alone, alone)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        # Each word's ids are copied to where the word stands.
        lengths = sizes[places]
        ends = np.cumsum(lengths)
        taken = np.repeat(starts[places] - ends + lengths, lengths) + np.arange(lengths.sum())
        raw = np.frombuffer(b"".join(ids), "<u4")[taken].tobytes()
        cuts = [*((ends - lengths)[firsts] * 4).tolist(), len(raw)]
        return [raw[a:b] for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str, most_words: int = MAX_WORDS) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(tokenizer_file, most_words)


def byte_bpe_file(tokenizer_dir: str | None = None) -> str:
    """The byte-level BPE vocabulary in a folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
