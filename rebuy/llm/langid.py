"""Language identification by unigram pieces, summed over all segmentations.

A word can be cut into the pieces of a public vocabulary in many ways. Each language has its
own piece probabilities; a word's probability in a language is the sum over all its cuts,
found by a forward pass over the word. Texts are scored by their words.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from dataclasses import dataclass
from itertools import count, islice
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

LETTERS = re.compile(r"[^\W\d_]+")
# Languages are learnt from stretches of at most this many letters; texts are scored by whole runs.
LEARNT_LETTERS = 24
START = "▁"
UNKNOWN = "und"
# Probability of a letter that the vocabulary lacks, the same in every language.
STRANGE = 1e-7
# Words whose scores a task remembers before it starts over, and letters scored at once.
REMEMBERED, AT_ONCE = 200_000, 100_000
# Probabilities are scaled up again every so many letters, so that long runs do not vanish.
RESCALED = 16
# Texts whose words are held at a time.
SLICE = 500


def read_pieces(path: str | None = None) -> list[str]:
    """Lower-case pieces of letters in a sentencepiece vocabulary."""
    import sentencepiece

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.lstrip(START).isalpha() or p == START)


@dataclass
class PieceModel:
    """Piece probabilities by language, with the vocabulary as a table of steps.

    `step[state, letter]` is the next state, 0 if no piece goes on so; `piece[state]` is the
    piece that ends there: 0 for none, 1 for a letter that the vocabulary lacks. `seen` marks
    the letters of the words learnt from, whether or not the vocabulary has them. `longest` is
    the number of letters of the longest piece."""

    languages: list[str]
    letter: np.ndarray
    step: np.ndarray
    piece: np.ndarray
    chance: np.ndarray
    seen: np.ndarray
    longest: int

    def unseen(self, words: list[str]) -> np.ndarray:
        """By how many letters each word has more unseen than seen ones."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        return np.add.reduceat(np.where(self.seen[code], -1, 1), np.cumsum(lengths) - lengths)

    def _groups(self, words: list[str]):
        """Positions of words of equal length, with their letters as numbers."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        # A group ends where the length changes, or where its letters add up to AT_ONCE.
        filled = np.cumsum(lengths[order]) // AT_ONCE
        cuts = np.flatnonzero((np.diff(lengths[order]) != 0) | (np.diff(filled) != 0)) + 1
        for at in np.split(order, cuts):
            if at.size:
                text = "".join([START + words[i] for i in at])
                code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
                yield at, self.letter[code].reshape(at.size, -1)

    def _cuts(self, letters: np.ndarray, start: int):
        """Ends and piece numbers of what can begin at `start`."""
        state = np.ones(len(letters), np.int32)
        for end in range(start, letters.shape[1]):
            state = self.step[state, letters[:, end]]
            found = self.piece[state]
            yield end + 1, np.where(found == 0, 1, found) if end == start else found
            if not state.any():
                return

    def score(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        out = np.empty((len(words), len(self.languages)))
        for at, letters in self._groups(words):
            reached = np.zeros((letters.shape[1] + 1, at.size, len(self.languages)))
            reached[0], scaled = 1, 0.0
            for start in range(letters.shape[1]):
                if start % RESCALED == RESCALED - 1:
                    scaled = scaled + np.log(reached[start])
                    # No piece that began earlier ends further ahead.
                    reached[start:start + self.longest] /= reached[start].copy()
                for end, piece in self._cuts(letters, start):
                    reached[end] += reached[start] * self.chance[piece]
            out[at] = np.log(reached[-1]) + scaled
        return out

    def expected(self, words: list[str], weight: np.ndarray) -> np.ndarray:
        """Expected uses of each piece in the words of one language, over all cuts.
        `weight` counts the words by language."""
        uses = np.zeros_like(self.chance)
        for at, letters in self._groups(words):
            n = letters.shape[1]
            cuts = [list(self._cuts(letters, start)) for start in range(n)]
            ahead, back = (np.zeros((n + 1, at.size, len(self.languages))) for _ in range(2))
            ahead[0] = back[n] = 1
            for start in range(n):
                for end, piece in cuts[start]:
                    ahead[end] += ahead[start] * self.chance[piece]
            for start in reversed(range(n)):
                for end, piece in cuts[start]:
                    back[start] += back[end] * self.chance[piece]
            share = weight[at] / ahead[n]
            for start in range(n):
                for end, piece in cuts[start]:
                    used = ahead[start] * self.chance[piece] * back[end] * share
                    for k in range(len(self.languages)):
                        uses[:, k] += np.bincount(piece, used[:, k], len(uses))
        return uses


def fit_pieces(counts: dict[str, dict[str, int]], pieces: list[str], rounds: int = 3) -> PieceModel:
    """Piece probabilities from word counts by language, by expectation maximisation."""
    languages = sorted(counts)
    words = sorted({w for c in counts.values() for w in c})
    weight = np.array([[counts[k].get(w, 0) for k in languages] for w in words], float).reshape(len(words), len(languages))
    used = {START, *"".join(words)}
    pieces = [p for p in pieces if used.issuperset(p)]
    letters = {c: i + 1 for i, c in enumerate(sorted({c for p in pieces for c in p}))}
    number = np.zeros(0x110000, np.int32)
    number[[ord(c) for c in letters]] = list(letters.values())
    steps: dict[tuple[int, int], int] = {}
    ends = {}
    for i, piece in enumerate(pieces):
        state = 1
        for c in piece:
            state = steps.setdefault((state, letters[c]), len(steps) + 2)
        ends[state] = i + 2
    step = np.zeros((len(steps) + 2, len(letters) + 1), np.int32)
    for (state, c), to in steps.items():
        step[state, c] = to
    ending = np.zeros(len(step), np.int32)
    ending[list(ends)] = list(ends.values())
    chance = np.full((len(pieces) + 2, len(languages)), 1 / max(1, len(pieces)))
    seen = np.zeros(0x110000, bool)
    seen[[ord(c) for c in used]] = True
    model = PieceModel(languages, number, step, ending, chance, seen, max(map(len, pieces), default=1))
    for _ in range(rounds if words and languages else 0):
        chance[:2] = [[0.0], [STRANGE]]
        uses = model.expected(words, weight)[2:] + 0.01
        chance[2:] = uses / uses.sum(0)
    chance[:2] = [[0.0], [STRANGE]]
    return model


def letter_runs(text: Column) -> Column:
    """Lower-case runs of letters in a text as an array, long ones in stretches; none for null."""
    stretch = re.compile(rf"[^\W\d_]{{1,{LEARNT_LETTERS}}}")

    @arrow_udf("array<string>")
    def runs(texts: pa.Array) -> pa.Array:
        return pa.array([stretch.findall((t.as_py() or "").lower()) for t in texts], pa.list_(pa.string()))

    return runs(text)


def fit_languages(docs: DataFrame, pieces: list[str], key: str = "doc_id", text: str = "text", lang: str = "lang",
                  sample_docs: int = 500, sample_words: int = 50_000) -> PieceModel:
    """Learns the languages that `lang` names from about `sample_docs` texts of each, chosen
    by a hash of `key`, and from their `sample_words` most frequent words. Rows without a
    text or a language teach nothing."""
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    shares = {r[lang]: min(1.0, sample_docs / r["count"]) for r in labelled.groupBy(lang).count().collect()}
    if not shares:
        return fit_pieces({}, pieces)
    share = F.element_at(F.create_map(*[F.lit(x) for kv in shares.items() for x in kv]), F.col(lang))
    drawn = labelled.where(F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_003)) < share * 1_000_003)
    words = (drawn.select(lang, F.explode(letter_runs(F.col(text))).alias("word")).groupBy(lang, "word").count()
             .withColumn("nth", F.row_number().over(Window.partitionBy(lang).orderBy(F.desc("count"), "word")))
             .where(F.col("nth") <= sample_words))
    counts: dict[str, dict[str, int]] = {name: {} for name in shares}
    for r in words.collect():
        counts[r[lang]][r["word"]] = r["count"]
    return fit_pieces(counts, pieces)


def language_of(text: Column, model: PieceModel) -> Column:
    """Struct of lang, score (its probability among the known languages, which count as
    equally likely before) and foreign (whether no learnt language has most of the letters) for
    whole texts. Every text with letters gets a known language. Null and texts without letters
    get lang `und` and score 0; so does every text if the model knows no language."""
    # Each task gets the model once, not with every batch.
    shared = text_model(model)

    @arrow_udf("lang string, score double, foreign boolean")
    def identify(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        numbers: dict[str, int] = defaultdict(count().__next__)
        known, unseen = np.zeros((0, len(model.languages))), np.zeros(0, np.int64)
        for batch in texts:
            langs, scores, foreign = [], [], []
            for start in range(0, len(batch), SLICE):
                if len(numbers) > REMEMBERED:
                    numbers, known, unseen = defaultdict(count().__next__), known[:0], unseen[:0]
                uses = [np.fromiter(map(numbers.__getitem__, LETTERS.findall((t.as_py() or "").lower())), np.int32)
                        for t in batch.slice(start, SLICE)]
                new = list(islice(numbers, len(known), None))
                if model.languages and new:
                    known = np.concatenate([known, model.score(new)])
                    unseen = np.concatenate([unseen, model.unseen(new)])
                for use in uses:
                    foreign.append(bool(use.size and model.languages and unseen[use].sum() > 0))
                    if not use.size or not model.languages:
                        langs.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    total = known[use].sum(0)
                    best = int(total.argmax())
                    langs.append(model.languages[best])
                    scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(foreign, pa.bool_())],
                                             ["lang", "score", "foreign"])

    return identify(text)


def text_model(model: PieceModel):
    """The model as a broadcast value; its size follows the vocabulary, not the corpus."""
    from pyspark.sql import SparkSession

    return SparkSession.active().sparkContext.broadcast(model)


def document_languages(spark, data_dir: str) -> DataFrame:
    """Language of each document, learnt from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out), read_pieces())
    return (docs.withColumn("found", language_of(F.col("text"), model))
            .select("doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"),
                    F.col("found.score").alias("score")))


def keep_identified(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """The rows whose text is mostly in letters of the languages that the model knows; all rows
    if it knows none."""
    if not model.languages:
        return docs
    found = language_of(F.col(text), model)
    return docs.where((found["lang"] != UNKNOWN) & ~found["foreign"])
