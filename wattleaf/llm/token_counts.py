"""Count the tokens a tokenizer makes of each text, without making them.

An Aho-Corasick automaton lists all vocabulary pieces that occur in a word, and
dynamic programming over their ends carries only what decides the best cut so far and its
number of pieces. For a unigram model that is the best total score. A BPE model merges
neighbours instead, so there it is the last piece: a cut is the model's own exactly
when merging leaves each two neighbouring pieces as they are. Words repeat a lot,
so each task remembers recent ones.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import pairwise

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
REMEMBERED = 500_000


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece model that can occur in texts, with their scores, in order of their ids."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]


class PieceCounter:
    """Counts pieces as the ``tokenizers`` Unigram model with byte fallback cuts them.

    Of cuts with equal scores, the one whose last piece is longest wins, at
    every position. A character that is no piece scores 10 less than the worst piece
    and counts as one piece for each of its UTF-8 bytes.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]) -> None:
        self.unknown = min(score for _, score in vocabulary) - 10
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces of one word, which has its leading space mark."""
        best = [(0.0, 0)] + [(float("-inf"), 0)] * len(word)
        at = 0

        def close(end: int) -> None:
            """Positions up to ``end`` get no more pieces: let unknown characters reach on."""
            nonlocal at
            while at < end:
                at += 1
                if not self.automaton.exists(word[at - 1]):
                    score, n = best[at - 1]
                    if score + self.unknown > best[at][0]:
                        best[at] = score + self.unknown, n + len(word[at - 1].encode("utf-8", "surrogatepass"))

        for last, (length, score) in self.automaton.iter(word):
            close(last)
            before, n = best[last + 1 - length]
            if before + score > best[last + 1][0]:
                best[last + 1] = before + score, n + 1
        close(len(word))
        return best[-1][1]

    def words(self, text: str) -> list[str]:
        """Parts of a text that no piece reaches across, each with its leading space mark."""
        return [SPACE + word for word in text[text.startswith(SPACE):].split(SPACE)]

    def count(self, text: str) -> int:
        """Pieces of a whole text."""
        if not text:
            return 0
        total = 0
        for word, times in Counter(self.words(text.replace(" ", SPACE))).items():
            n = self.known.get(word)
            if n is None:
                n = self.count_word(word)
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                if len(word) < 50:
                    self.known[word] = n
            total += n * times
        return total


class MergedPieceCounter(PieceCounter):
    """Counts pieces as a SentencePiece BPE model with byte fallback merges them.

    The model starts from single characters and keeps merging the two neighbours that
    form the piece with the highest score, the leftmost of equal ones. A
    character that is no piece counts as one piece for each of its UTF-8 bytes.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]) -> None:
        self.scores = dict(vocabulary)
        self.automaton = ahocorasick.Automaton()
        for piece in self.scores:
            if len(piece) > 1 and self.merge(piece) == [piece]:
                self.automaton.add_word(piece, (len(piece), piece))
        self.automaton.make_automaton()
        self.known: dict[str, int] = {}
        self.stay_apart = lru_cache(REMEMBERED)(self.merge_nothing)
        spaces_inside = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.scores)
        self.word = re.compile(".+" if spaces_inside else f"{SPACE}+[^{SPACE}]*", re.DOTALL)

    def words(self, text: str) -> list[str]:
        return self.word.findall(SPACE + text)

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text, by the merges themselves."""
        pieces = list(text)
        while len(pieces) > 1:
            scores = [self.scores.get(a + b, float("-inf")) for a, b in pairwise(pieces)]
            best = max(scores)
            if best == float("-inf"):
                break
            at = scores.index(best)
            pieces[at:at + 2] = [pieces[at] + pieces[at + 1]]
        return pieces

    def merge_nothing(self, before: str, piece: str) -> bool:
        """Whether merging ends with these two pieces side by side."""
        return self.merge(before + piece) == [before, piece]

    def count_word(self, word: str) -> int:
        last, counts, scores, stay_apart = [""], [0], self.scores, self.stay_apart
        done = 0  # the best cut of the word's first ``done`` characters is known
        for end, (length, piece) in self.automaton.iter(word):
            if end < done:
                continue
            for char in word[done:end]:  # no longer piece ends there
                last.append(char)
                counts.append(counts[-1] + (1 if char in scores else len(char.encode())))
            start = end + 1 - length
            done = end
            if not start or stay_apart(last[start], piece):
                last.append(piece)
                counts.append(counts[start] + 1)
                done += 1
        return counts[-1] + sum(1 if char in scores else len(char.encode()) for char in word[done:])


@cache
def _counter(vocabulary: tuple[tuple[str, float], ...], kind: type[PieceCounter]) -> PieceCounter:
    return kind(list(vocabulary))


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], merged: bool = False) -> DataFrame:
    """Tokens of each document's whole text: doc_id, n_tokens.

    The vocabulary is that of a unigram model or, with ``merged``, of a BPE model. Null and empty texts have 0.
    Repeated rows are counted each; other columns are not read. An empty table gives an empty result.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))  # a fixed vocabulary file
    kind = MergedPieceCounter if merged else PieceCounter

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(pieces.value, kind)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "n_tokens": [counter.count(text) for text in batch["text"]]})

    return (docs.select(F.col("doc_id").cast("string").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(count, "id string, n_tokens long")
            .select(F.col("id").cast("long").alias("doc_id"), "n_tokens"))


def document_tokens(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all ``documents`` as the 32k-piece BPE model in the folder ``tokenizers`` cuts them."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{base}/documents.parquet"), read_vocabulary(f"{folder}/piece_bpe_32k.model"),
                        merged=True)
