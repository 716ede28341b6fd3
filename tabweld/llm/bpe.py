"""Byte-pair encoding of whole texts by dynamic programming over prefixes.

Merging pairs step by step is replaced by one pass over each word.  For
every prefix the encoder stores the last token of that prefix's encoding;
this token is unique.  A token can follow the encoding of a shorter prefix
exactly when no merge would ever cross the border between the two tokens.
An automaton over the vocabulary reports all tokens that are a suffix of the
current prefix, the pair test picks the right one, and back-pointers give the
ids.  The result equals merging by rank, in time linear in the word.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tabweld.llm.arrow import kept, with_batch_columns

END = "￿"  # stands for the end-of-word mark as one character
NEVER = 1 << 60
CACHE_WORDS = 1 << 17


def default_vocabulary() -> str:
    """The word-level vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_characters() -> dict[int, str]:
    """Printable stand-ins for the 256 byte values, as byte-level vocabularies write them."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes text with a vocabulary file whose words end in a suffix mark."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        vocab = {t: i for t, i in model["vocab"].items()}
        self.names = {i: t for t, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names |= {i: t for t, i in self.special.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.born: dict[int, int] = {}
        for r, (a, b) in enumerate(model["merges"]):
            pair, whole = (vocab[a], vocab[b]), vocab[a + b]
            self.rank[pair] = r
            self.parts.setdefault(whole, pair)
            self.born.setdefault(whole, r)
        self.fits: dict[tuple[int, int], bool] = {}
        self.tokens_at = ahocorasick.Automaton()
        for text, i in vocab.items():
            if self._reachable(i):
                plain = self._marked(text)
                self.tokens_at.add_word(plain, (len(plain), i))
        self.tokens_at.make_automaton()
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        bare = spec | {"added_tokens": [], "post_processor": None, "model": model | {"vocab": {}, "merges": [], "unk_token": None}}
        self.splitter = Tokenizer.from_str(json.dumps(bare)).pre_tokenizer
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.bytes = {b: c for b, c in byte_characters().items() if chr(b) != c}
        self.by_word: dict[str, tuple[bytes, str]] = {}
        self.earlier: dict[str, tuple[bytes, str]] = {}

    def _marked(self, token: str) -> str:
        return token[: -len(self.suffix)] + END if token.endswith(self.suffix) else token

    def _spine(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that touch one edge of ``token`` while it forms, each with the merge that ends it."""
        line, ends = [], NEVER
        while True:
            line.append((token, ends))
            if token not in self.parts:
                return line[::-1]
            ends, token = self.born[token], self.parts[token][side]

    def first_crossing(self, left: int, right: int) -> int | None:
        """Rank of the first merge that would join text across the border of two tokens."""
        a, b = self._spine(left, 1), self._spine(right, 0)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            r = self.rank.get((x, y))
            # Equal ranks are equal pairs, and the leftmost pair merges first.
            if r is not None and r < x_ends and r <= y_ends:
                return r
            if x_ends == y_ends == NEVER:
                return None
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def _reachable(self, token: int) -> bool:
        """Whether encoding the token's own text gives this token."""
        if token not in self.parts:
            return True
        left, right = self.parts[token]
        return self.first_crossing(left, right) == self.born[token] and self._reachable(left) and self._reachable(right)

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of one word, given in byte characters without its end mark."""
        text = word + END
        fits = self.fits
        last, sizes, done = [-1] * (len(text) + 1), [0] * (len(text) + 1), -1
        for end, (size, token) in self.tokens_at.iter(text):  # for each end, the longest comes first
            if end == done:
                continue
            start = end + 1 - size
            if start:
                pair = (last[start], token)
                ok = fits.get(pair)
                if ok is None:
                    if len(fits) >= 4 * CACHE_WORDS:
                        fits.clear()
                    ok = fits[pair] = pair[0] >= 0 and self.first_crossing(*pair) is None
                if not ok:
                    continue
            last[end + 1], sizes[end + 1], done = token, size, end
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at -= sizes[at]
        return tuple(ids[::-1])

    def _word(self, word: str) -> tuple[bytes, str]:
        """The ids (as int32 bytes) and the decoded text of one lower-case word.

        Words in use stay known: when there are too many, only those not seen for long go.
        """
        if len(self.by_word) >= CACHE_WORDS:
            self.by_word, self.earlier = {}, self.by_word
        if word in self.earlier:
            entry = self.by_word[word] = self.earlier[word]
            return entry
        shown = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.bytes)
        ids = self.encode_word(shown)
        entry = self.by_word[word] = array("i", ids).tobytes(), self.decode(ids)
        return entry

    def encode(self, text: str) -> tuple[bytes, str]:
        """The ids (as int32 bytes) of a whole text, and what they decode to."""
        make, done = self._word, []
        for piece in self.at_special.split(text) if any(s in text for s in self.special) else (text,):
            if piece in self.special:
                done.append((array("i", [self.special[piece]]).tobytes(), piece))
                continue
            if not piece.isascii():
                # Letters are lowered one by one, so a final sigma is not special.
                piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")
            done += [self.by_word.get(w) or make(w) for w in self._split(piece.lower())]
        return b"".join([d[0] for d in done]), " ".join([d[1] for d in done])

    def _split(self, text: str) -> list[str]:
        """The words of a lower-case text."""
        if text.isascii() or all(unicodedata.category(c) != "Cn" for c in set(text)):
            return self.words.findall(text)
        # Whether a character newer than Python's tables is a letter only the vocabulary's library can tell.
        return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]

    def decode(self, ids) -> str:
        return " ".join([self.names[i] for i in ids])


def encoder_for(spec_text: str) -> WordEncoder:
    """The encoder of a vocabulary, kept by the process while it runs tasks that encode."""
    return kept(spec_text, lambda: WordEncoder(json.loads(spec_text)))


def encode(docs: DataFrame, vocabulary: str | None = None, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) and ``decoded`` (their text) to every row.

    ``vocabulary`` is a tokenizer file with an end-of-word suffix, read once by
    the caller's process and sent to the workers; its size is fixed.  A null or
    empty text gives no ids and an empty decoded text.  Existing columns named
    ``token_ids`` or ``decoded`` are replaced.  No row is moved between tasks.
    """
    spec_text = Path(vocabulary or default_vocabulary()).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast(spec_text)

    def compute(texts: pa.Array) -> list[pa.Array]:
        encoder = encoder_for(shared.value)
        done = [encoder.encode(t.as_py() or "") for t in texts]
        offsets = np.zeros(len(done) + 1, np.int64)
        np.cumsum([len(ids) // 4 for ids, _ in done], out=offsets[1:])
        flat = np.frombuffer(b"".join([ids for ids, _ in done]), np.int32)
        return [
            pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(flat)),
            pa.array([d for _, d in done], pa.string()),
        ]

    added = [
        T.StructField("token_ids", T.ArrayType(T.IntegerType())),
        T.StructField("decoded", T.StringType()),
    ]
    return with_batch_columns(docs, [text], added, compute, reuse=True)


def decode(encoded: DataFrame, vocabulary: str | None = None, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of each row's ids; null ids give an empty text."""
    spec_text = Path(vocabulary or default_vocabulary()).read_text(encoding="utf-8")
    shared = encoded.sparkSession.sparkContext.broadcast(spec_text)

    def compute(lists: pa.Array) -> list[pa.Array]:
        encoder = encoder_for(shared.value)
        return [pa.array([encoder.decode(x.as_py() or []) for x in lists], pa.string())]

    return with_batch_columns(encoded, [ids], [T.StructField("decoded", T.StringType())], compute, reuse=True)
