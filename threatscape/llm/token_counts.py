"""Token counts under a unigram vocabulary, without producing tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each character; the
best segmentation's score and number of pieces are carried from character to character.
Ties fall to the longest last piece, as in public unigram tokenizers.  A word's count, with the
spaces before it, does not depend on its neighbours, so each task counts a distinct word once.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space, and for the beginning of a text
UNKNOWN_PENALTY = 10.0
READ_AT_ONCE = 20_000_000  # characters whose distinct words a task holds


def units(text: str) -> list[str]:
    """Words with the spaces before them, less the one that stands before every unit and before the text."""
    words = text.split(" ")
    if "" not in words:
        return words
    found, spaces = [], 0
    for word in words:
        if word:
            found.append(" " * spaces + word)
        spaces = 0 if word else spaces + 1
    return found + [" " * (spaces - 1)] * (spaces > 0)


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces with their log-probabilities; characters outside fall back to their bytes or to one unknown piece."""

    pieces: tuple[tuple[str, float], ...]
    bytes_fall_back: bool

    @classmethod
    def load(cls, path: str) -> UnigramVocabulary:
        """Reads the pieces and scores of a SentencePiece model file."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        return cls(tuple((model.id_to_piece(i), model.get_score(i)) for i in ids), any(model.is_byte(i) for i in range(model.get_piece_size())))


class PieceCounter:
    """Counts the pieces of words, remembering up to ``remembered`` of them."""

    def __init__(self, vocabulary: UnigramVocabulary, remembered: int = 300_000) -> None:
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary.pieces) - UNKNOWN_PENALTY
        self.bytes_fall_back, self.remembered, self.counts = vocabulary.bytes_fall_back, remembered, {}

    def word(self, word: str) -> int:
        """The number of pieces in the best segmentation; of equal ones, that with the longest last piece."""
        n = len(word)
        score, count, unknown = [0.0] + [None] * n, [0] * (n + 1), [False] * (n + 1)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
        for last, piece in self.automaton.iter(word):
            ending[last + 1].append(piece)
        for end in range(1, n + 1):
            single = False
            for length, worth in sorted(ending[end], reverse=True):
                single |= length == 1
                if score[end] is None or score[end - length] + worth > score[end]:
                    score[end], count[end] = score[end - length] + worth, count[end - length] + 1
            if not single and (score[end] is None or score[end - 1] + self.unknown > score[end]):
                own = len(word[end - 1].encode()) if self.bytes_fall_back else int(not unknown[end - 1])
                score[end], count[end], unknown[end] = score[end - 1] + self.unknown, count[end - 1] + own, True
        return count[n]

    def text(self, text: str | None) -> int:
        """The number of pieces in a text; 0 for an empty or null one."""
        if not text:
            return 0
        total, counts = 0, self.counts
        for word in units(text):
            n = counts.get(word)
            if n is None:
                if len(counts) >= self.remembered:
                    counts.clear()
                n = self.word(SPACE + word.replace(" ", SPACE))
                if len(word) < 64:
                    counts[word] = n
            total += n
        return total


def piece_counts(documents: DataFrame, path: str, text: str = "text") -> DataFrame:
    """(piece, n): how often a SentencePiece model's own encoding of the texts uses each piece.

    A task encodes a distinct word once for every ``READ_AT_ONCE`` characters.
    """
    import sentencepiece

    model = documents.sparkSession.sparkContext.broadcast(sentencepiece.SentencePieceProcessor(model_file=path).serialized_model_proto())

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        held, pieces, read = Counter(), Counter(), 0

        def encode() -> None:
            for (_, n), ids in zip(held.items(), encoder.encode(list(held), num_threads=1)):
                for i in ids:
                    pieces[i] += n
            held.clear()

        for batch in batches:
            for one in batch["text"]:
                if one:
                    held.update(units(one))
                    read += len(one)
                    if read > READ_AT_ONCE:
                        encode()
                        read = 0
        encode()
        yield pd.DataFrame({"piece": [encoder.id_to_piece(i) for i in pieces], "n": list(pieces.values())}).astype({"piece": "object", "n": "int64"})

    found = documents.select(F.col(text).cast("string").alias("text")).mapInPandas(counted, "piece string, n bigint")
    return found.groupBy("piece").agg(F.sum("n").alias("n"))


def learn_vocabulary(documents: DataFrame, path: str, text: str = "text", smoothing: float = 0.5) -> UnigramVocabulary:
    """A SentencePiece model's pieces with log-probabilities.

    The scores of a BPE model are merge ranks, under which many short pieces would win.
    They are replaced by log-probabilities estimated from the pieces' frequencies in the texts.
    """
    vocabulary = UnigramVocabulary.load(path)
    if any(score != int(score) for _, score in vocabulary.pieces):
        return vocabulary
    seen = {r["piece"]: r["n"] for r in piece_counts(documents, path, text).collect()}  # at most as many rows as pieces
    total = sum(seen.values()) + smoothing * len(vocabulary.pieces)
    return replace(vocabulary, pieces=tuple((piece, math.log((seen.get(piece, 0) + smoothing) / total)) for piece, _ in vocabulary.pieces))


def count_tokens(documents: DataFrame, vocabulary: UnigramVocabulary, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """Adds the number of tokens of every whole text."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)  # as large as the vocabulary

    @F.pandas_udf("bigint")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(shared.value)
        for batch in batches:
            yield pd.Series([counter.text(t) for t in batch], dtype="int64")

    return documents.withColumn(out, counted(F.col(text).cast("string")))


def token_counts_job(spark, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Counts the tokens of every document.

    ``vocabulary`` is the path of a SentencePiece model, by default the one in the folder
    named by ``TOKENIZER_DIR``.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(documents, learn_vocabulary(documents, path)).select("doc_id", "n_tokens")
