"""Pack token sequences of documents into training windows with hardly any padding.

Documents are cut at full windows first. The lengths that remain are counted in a coarse
histogram; non-negative least squares finds how often to use each combination
of up to three lengths that fills a window, so that together they use up the
histogram. What the rounded solution leaves over fills the small gaps and
then windows of its own, cut where a window ends.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

WINDOW = 4096
END_ID = 2
CLASSES = 64
REMEMBERED = 1_000_000
Piece = tuple[int, int, int]  # document, start, length


class WordIds:
    """Token ids of texts under a lower-casing BPE that never joins characters across white space.

    Each distinct word is tokenized once and remembered. Such a tokenizer also parts punctuation from the word
    before it, so a run of ASCII punctuation at a word's end is split off first. Words of Latin letters
    alone are one piece and go straight to the merges; others take the tokenizer's whole way.
    """

    END = re.compile(rb"([!-/:-@[-`{-~](?<=[a-z0-9].)[!-/:-@[-`{-~]*)(?=\s)")
    LETTERS = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+")

    def __init__(self, file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(file)
        self.merges = self.tokenizer.model
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {code: spell(chr(code))[0][0] for code in range(0xDF, 0x100)}
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.mark = self.special[0].decode()
        self.mark_id = self.tokenizer.token_to_id(self.mark)
        self.known: dict[bytes, bytes] = {}

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, words: list[str]) -> None:
        """Tokenize and remember words."""
        others = []
        for word in words:
            if self.LETTERS.fullmatch(word):
                piece = word if word.isascii() else word.translate(self.spelling)
                ids = [token.id for token in self.merges.tokenize(piece)]
                self.known[word.encode()] = array("I", ids).tobytes()
            else:
                others.append(word)
        for low in range(0, len(others), 1000):  # in one go, with a special token between them to tell them apart
            part = others[low:low + 1000]
            ids = self._whole(self.mark.join(part))
            for word, own in zip(part, np.split(ids, np.flatnonzero(ids == self.mark_id)), strict=True):
                self.known[word.encode()] = (own[1:] if len(own) and own[0] == self.mark_id else own).tobytes()

    def encode(self, text: bytes) -> np.ndarray:
        lower = text.lower()
        if any(token in lower for token in self.special):  # these count in lower case only
            return self._whole(text.decode())
        words = self.END.sub(rb" \1", lower).split()
        new = set(words).difference(self.known)
        if new:
            if len(self.known) > REMEMBERED:
                self.known.clear()
                new = set(words)
            self._learn([word.decode() for word in new])
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint32)


@cache
def _word_ids(file: str) -> WordIds:
    return WordIds(file)


@cache
def combinations(classes: int = CLASSES) -> np.ndarray:
    """All ways to fill a window of ``classes`` units with one to three lengths, as columns of counts."""
    found = [(classes,)]
    found += [(a, classes - a) for a in range(1, classes // 2 + 1)]
    found += [(a, b, classes - a - b) for a in range(1, classes // 3 + 1) for b in range(a, (classes - a) // 2 + 1)]
    matrix = np.zeros((classes + 1, len(found)))
    for column, lengths in enumerate(found):
        np.add.at(matrix[:, column], list(lengths), 1)
    return matrix


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 300) -> np.ndarray:
    """x >= 0 with the least |a x - b|, by accelerated projected gradient steps."""
    square, target = a.T @ a, a.T @ b
    step = 1 / np.linalg.norm(a, 2) ** 2
    x = ahead = np.zeros(a.shape[1])
    for k in range(rounds):
        new = np.maximum(ahead - step * (square @ ahead - target), 0)
        x, ahead = new, new + k / (k + 3) * (new - x)
    return x


def pack(lengths: np.ndarray) -> list[list[Piece]]:
    """Windows as lists of pieces; each token of every document lies in exactly one piece.

    All windows are full, but for a last few whose sizes are powers of two.
    """
    windows, groups = [], [[] for _ in range(CLASSES + 1)]
    for doc, length in enumerate(lengths.tolist()):
        full = length // WINDOW * WINDOW
        windows += [[(doc, start, WINDOW)] for start in range(0, full, WINDOW)]
        if length > full:
            groups[-(-(length - full) * CLASSES // WINDOW)].append((doc, full, length - full))
    matrix = combinations()
    counts = np.rint(non_negative_least_squares(matrix, np.array([len(group) for group in groups], float))).astype(int)
    mixed, gap = [], 0
    for column in np.argsort(-counts, kind="stable"):
        sizes = np.repeat(np.arange(CLASSES + 1), matrix[:, column].astype(int)).tolist()
        for _ in range(counts[column]):
            if any(len(groups[size]) < sizes.count(size) for size in sizes):
                break
            mixed.append([groups[size].pop() for size in sizes])
            gap += WINDOW - sum(piece[2] for piece in mixed[-1])
    rest = [piece for group in reversed(groups) for piece in group]
    spare = sum(piece[2] for piece in rest)
    while mixed and spare < gap:  # too little is left over to fill the gaps: take windows apart
        pieces = mixed.pop()
        size = sum(piece[2] for piece in pieces)
        rest, spare, gap = rest + pieces, spare + size, gap - (WINDOW - size)
    rest.reverse()

    def fill(window: list[Piece], room: int) -> list[Piece]:
        while room:
            doc, start, length = rest.pop()
            window.append((doc, start, min(length, room)))
            if length > room:
                rest.append((doc, start + room, length - room))
            room -= window[-1][2]
        return window

    windows += [fill(window, WINDOW - sum(piece[2] for piece in window)) for window in mixed]
    left = sum(piece[2] for piece in rest)
    for size in [WINDOW] * (left // WINDOW) + [1 << bit for bit in reversed(range(12)) if left % WINDOW >> bit & 1]:
        windows.append(fill([], size))
    return windows


def pack_documents(docs: DataFrame, tokenizer_file: str, tokens_at_once: int = 1 << 23) -> DataFrame:
    """Pack all texts: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    A row is a piece of a document: ``length`` ids from ``start`` on, which lie at ``offset``
    in their sequence. ``ids`` holds them as little-endian unsigned 32-bit numbers. Each
    document ends with id 2, so that null and empty texts have one token. A task packs its documents in
    portions of about ``tokens_at_once`` tokens, which bounds its memory.
    Repeated rows are packed each; an empty table gives an empty result.
    """
    schema = "id string, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def rows(names: list, ids: list[np.ndarray], first: int) -> tuple[int, pd.DataFrame]:
        windows = pack(np.array([len(own) for own in ids]))
        found = []
        for sequence, window in enumerate(windows, first):
            offset = 0
            for doc, start, length in window:
                found.append((names[doc], start, length, ids[doc][start:start + length].tobytes(), len(ids[doc]),
                              sequence, offset))
                offset += length
        return first + len(windows), pd.DataFrame(found, columns=[part.split()[0] for part in schema.split(", ")])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, sequence = _word_ids(tokenizer_file), TaskContext.get().partitionId() << 40
        names, ids, held = [], [], 0
        for batch in batches:
            for name, text in zip(batch["id"], batch["text"], strict=True):
                names.append(name)
                ids.append(np.append(encoder.encode(bytes(text)), np.uint32(END_ID)).astype("<u4"))
                held += len(ids[-1])
                if held >= tokens_at_once:
                    sequence, packed = rows(names, ids, sequence)
                    yield packed
                    names, ids, held = [], [], 0
        if names:
            yield rows(names, ids, sequence)[1]

    return (docs.select(F.col("doc_id").cast("string").alias("id"),
                        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
            .mapInPandas(run, schema)
            .select(F.col("id").cast("long").alias("doc_id"), "start", "length", "ids", "doc_tokens", "sequence_id",
                    "offset"))


def packed_documents(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """All ``documents`` packed with the 49k-word tokenizer in the folder ``tokenizers``, ids as checksums."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(spark.read.parquet(f"{base}/documents.parquet"), f"{folder}/word_bpe_49k.json")
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
