"""SentencePiece BPE encoding of whole texts in linear time, and decoding.

The encoding of a text is unique, so each prefix of it has one last token.  That
token is found from shorter prefixes: an automaton lists the pieces that end at a
character, and the right one is the piece that fits behind the last token of the
prefix before it.  Two tokens fit if merging their joined text gives exactly these
two, because a merge across a boundary would also happen with nothing around the
pair.  Once the table of last tokens is complete, the ids are read from the end.

No piece of the usual models goes on behind a character into the next word, so
words are encoded one by one and repeated words only once.  Other models are
encoded text by text.

A null text is encoded like an empty one, to no ids.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache, partial
from operator import itemgetter

import ahocorasick
import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.common import add_computed, documents

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
REMEMBERED_WORDS = 1 << 18
REMEMBERED_PAIRS = 1 << 12  # for each piece
LONG_WORD = 64  # characters; longer words are encoded alike but not remembered


class Memory(dict):
    """Results of a function of one text, forgotten whenever there are ``limit`` of them."""

    __slots__ = ("compute", "limit")

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, text: str):
        found = self.compute(text)
        if len(self) >= self.limit:
            self.clear()
        if len(text) <= LONG_WORD:
            self[text] = found
        return found


class PieceEncoder:
    """Encodes with the vocabulary and the merge scores of a BPE model with byte pieces."""

    def __init__(self, path: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        if any(map(model.is_unused, ids)) or sum(map(model.is_byte, ids)) != 256:
            raise ValueError("the model needs byte pieces and no unused ones")
        self.ids = {model.id_to_piece(i): i for i in ids
                    if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:
                self.automaton.add_word(piece, (piece, len(piece), Memory(partial(self.fits, piece), REMEMBERED_PAIRS)))
        self.automaton.make_automaton()
        within_words = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids)
        self.word = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+" if within_words else "(?s).+")
        self.words = Memory(self.encode_word, REMEMBERED_WORDS)

    def merge(self, text: str) -> list[str]:
        """Merge characters by the best score, leftmost first, as long as a pair makes a piece."""
        parts = list(text)
        while True:
            found = [(-self.scores[pair], i) for i, pair in enumerate(map(str.__add__, parts, parts[1:])) if pair in self.scores]
            if not found:
                return parts
            i = min(found)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def fits(self, token: str, before: str) -> bool:
        """Whether ``token`` can follow ``before``, or begin a text if that is empty."""
        return self.merge(before + token) == ([before, token] if before else [token])

    def last_tokens(self, word: str) -> list[str]:
        """The last token of every prefix of ``word``, by the length of the prefix."""
        last = ["", *word]  # where no longer piece fits, the character itself
        settled = -1
        for end, (piece, length, follows) in self.automaton.iter(word):
            if end != settled and follows[last[end + 1 - length]]:
                last[end + 1], settled = piece, end
        return last

    def encode_word(self, word: str) -> bytes:
        """The ids as 32-bit numbers."""
        last, at, out = self.last_tokens(word), len(word), []
        while at:
            token = last[at]
            if token in self.ids:
                out.append(self.ids[token])
            else:
                out += [self.bytes[b] for b in reversed(token.encode())]
            at -= len(token)
        return array("i", out[::-1]).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        words = map(itemgetter(0), self.word.finditer(self.model.normalize(text or "")))
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), dtype=np.int32)


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, built once per process."""
    return PieceEncoder(path)


def model_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode(docs: DataFrame, path: str) -> DataFrame:
    """Add ``ids``, the piece ids of the whole ``text``, and ``decoded``, the text that they stand for."""
    def tokens(texts: list[str | None]) -> list[list]:
        ids = [encoder(path).encode(t) for t in texts]
        return [ids, [encoder(path).model.decode(i.tolist()) for i in ids]]

    return add_computed(docs, "text", "ids array<int>, decoded string", tokens)


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """Add ``decoded``, the text that ``ids`` stand for, null for null."""
    return add_computed(encoded, "ids", "decoded string", lambda ids: [
        [None if i is None else encoder(path).model.decode(i) for i in ids]])


def piece_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of the piece ids of every document, and digest of the decoded text."""
    path = model_path()
    docs = encode(documents(spark, tables_dir).select("doc_id", "text"), path)
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
