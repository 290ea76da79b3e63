"""Language of a text by unigram models over the pieces of a fixed vocabulary.

Each language gives every piece of the vocabulary a probability.  A word may
be cut into pieces in many ways; the forward algorithm adds up the
probabilities of all of them, so no single segmentation has to be right.
Expectation maximisation learns the probabilities from labelled texts, whose
word counts Spark gathers; the same lattice of pieces serves both.

Words are stretches of letters and marks in lower case.  Characters that no
piece covers count as the vocabulary's unknown piece.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.common import stage
from skyledger.llm.words import binary_array, portions, stretches, text_bytes

#: Longer stretches of letters, as in scripts without spaces, are scored in parts of this length.
LONGEST_WORD = 32
#: Learning and scoring keep a probability for each piece and language, so their number is bounded.
MOST_LANGUAGES = 200
_WORD_START = ord("▁")  # begins the pieces that begin a word
_CHARACTER_BITS = 21
_ALL_LANGUAGES_SHARE = 0.01  # of each language's probabilities, for pieces it lacks
_LATTICE_CELLS = 1 << 20
_PORTION_BYTES = 8 << 20


class Vocabulary:
    """The pieces of a SentencePiece file as a tree of characters."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.unknown = model.unk_id()
        self.size = model.get_piece_size()
        nodes: dict[tuple[int, int], int] = {}
        pieces = {0: -1}
        for piece in range(self.size):
            if model.is_control(piece) or model.is_unknown(piece) or model.is_byte(piece):
                continue
            node = 0
            for character in model.id_to_piece(piece):
                node = nodes.setdefault((node, ord(character)), len(nodes) + 1)
                pieces.setdefault(node, -1)
            pieces[node] = piece
        steps = sorted((node << _CHARACTER_BITS | character, after) for (node, character), after in nodes.items())
        self.steps, self.after = (np.array(column, np.int64) for column in zip(*steps))
        self.piece = np.array([pieces[node] for node in range(len(nodes) + 1)])

    def step(self, node: np.ndarray, character: np.ndarray) -> np.ndarray:
        """The nodes below, or 0 where no piece goes on like this."""
        key = node << _CHARACTER_BITS | character
        at = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
        return np.where(self.steps[at] == key, self.after[at], 0)


@dataclass
class LanguageModel:
    vocabulary: Vocabulary
    languages: list[str]  # in order
    probability: np.ndarray  # pieces x languages


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every character: whether it is a letter, whether it belongs to a word, and its lower case."""
    kind = np.array([unicodedata.category(chr(c))[0] for c in range(0x110000)])
    lower = np.fromiter((ord(chr(c).lower()[0]) for c in range(0x110000)), "<u4", 0x110000)
    return kind == "L", (kind == "L") | (kind == "M"), lower


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words as UTF-32 bytes, dictionary-encoded, with each one's text, and which texts have a letter."""
    letter, in_word, lower = _characters()
    characters = np.frombuffer(text_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4")
    ends = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False))]).astype(np.int64)
    inside = in_word[characters]
    starts, lengths = stretches(inside, ends)
    text = np.searchsorted(ends, starts, side="right") - 1
    parts = -(-lengths // LONGEST_WORD)
    last = np.cumsum(parts) - 1
    sizes = np.full(int(parts.sum()), LONGEST_WORD)
    sizes[last] = lengths - (parts - 1) * LONGEST_WORD
    text = np.repeat(text, parts)
    words = binary_array(lower[characters[inside]].view(np.uint8), sizes * 4).dictionary_encode()
    distinct = np.frombuffer(b"".join(words.dictionary.to_pylist()), "<u4")
    size = pc.binary_length(words.dictionary).to_numpy(zero_copy_only=False) // 4
    has_letter = np.bincount(np.repeat(np.arange(len(size)), size), letter[distinct], len(size)) > 0
    found = np.zeros(len(texts), bool)
    found[text[has_letter[words.indices.to_numpy()]]] = True
    return words, text, found


def _lattices(vocabulary: Vocabulary, words: pa.Array, columns: int) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
    """Groups of words with all their pieces: which words, their lengths, and the edges between places.

    An edge (i, j, rows, piece) says that in these rows of the group the
    characters i to j are this piece.  Edges come in the order of i.
    """
    lengths = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64) // 4
    flat = np.frombuffer(b"".join(words.to_pylist()), "<u4")
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    group = max(1, _LATTICE_CELLS // ((LONGEST_WORD + 2) * max(1, columns)))
    for a in range(0, len(order), group):
        some = order[a : a + group]
        length = lengths[some] + 1
        longest = int(length[0])
        text = np.zeros((len(some), longest), np.int64)
        text[:, 0] = _WORD_START
        for k in range(1, longest):
            rows = np.searchsorted(-length, -k)  # those longer than k
            text[:rows, k] = flat[starts[some[:rows]] + k - 1]
        edges = []
        for i in range(longest):
            rows = np.arange(np.searchsorted(-length, -i))
            node = np.zeros(len(rows), np.int64)
            for j in range(i, longest):
                node = vocabulary.step(node, text[rows, j])
                piece = vocabulary.piece[node]
                if j == i:
                    edges.append((i, j + 1, rows, np.where(piece < 0, vocabulary.unknown, piece)))
                else:
                    edges.append((i, j + 1, rows[piece >= 0], piece[piece >= 0]))
                going = (node > 0) & (length[rows] > j + 1)
                rows, node = rows[going], node[going]
                if not len(rows):
                    break
        yield some, length, edges


def _word_scores(model: LanguageModel, words: pa.Array) -> np.ndarray:
    """Logarithm of each word's probability in each language, over all its segmentations."""
    scores = np.zeros((len(words), len(model.languages)))
    for some, length, edges in _lattices(model.vocabulary, words, len(model.languages)):
        forward = np.zeros((int(length[0]) + 1, len(some), len(model.languages)))
        forward[0] = 1
        for i, j, rows, piece in edges:
            forward[j, rows] += forward[i, rows] * model.probability[piece]
        scores[some] = np.log(forward[length, np.arange(len(some))])
    return scores


def predicted_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The most probable language of every whole text, all languages being equally likely beforehand.

    ``docs`` has ``doc_id`` and ``text``.  Returns doc_id, lang_pred and score,
    the language's probability given the text.  A text that is null or has no
    letter is ``und`` with score 0, and so is every text if the model has no
    languages.  Of equally probable languages the first in order wins.
    Repeated rows and null ids are kept.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*model.languages, "und"], pa.string())
        for batch in batches:
            for row, texts in portions(batch["text"], _PORTION_BYTES):
                words, text, has_letter = _words(texts)
                each = _word_scores(model, words.dictionary)[words.indices.to_numpy()]
                total = np.stack([np.bincount(text, column, len(texts)) for column in each.T] or [np.zeros(len(texts))], axis=1)
                best = np.where(has_letter & bool(model.languages), total.argmax(axis=1), len(model.languages))
                share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                score = np.where(best < len(model.languages), share, 0.0)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(texts)), names.take(pa.array(best)), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def learned_languages(labelled: DataFrame, vocabulary: str, rounds: int = 3) -> LanguageModel:
    """Learn piece probabilities from all rows of ``labelled`` (``text`` and ``lang``).

    ``vocabulary`` is the path of a SentencePiece file.  Rows without a text or
    language are left out.  Of more than ``MOST_LANGUAGES`` languages those with
    the most words are learned.  Each round shares out every distinct word's
    count among its possible segmentations; one number for each piece and
    language comes back from Spark.
    """
    pieces = Vocabulary(vocabulary)
    texts = labelled.select(F.col("lang").cast("string"), F.col("text").cast("string")).dropna()
    counted = texts.mapInArrow(_count_words, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counted = stage(counted, "language-words")
    largest = counted.groupBy("lang").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "lang").limit(MOST_LANGUAGES)
    languages = sorted(row["lang"] for row in largest.collect())
    model = LanguageModel(pieces, languages, np.full((pieces.size, len(languages)), 1 / pieces.size))
    for _ in range(rounds if languages else 0):
        expected = np.zeros_like(model.probability)
        found = counted.mapInArrow(_expected_pieces(model), "piece int, lang int, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n"))
        for row in found.collect():  # at most the vocabulary times the languages
            expected[row["piece"], row["lang"]] = row["n"]
        everywhere = expected.sum(axis=1) + 1
        share = expected / np.maximum(expected.sum(axis=0), 1)
        everywhere = (everywhere / everywhere.sum())[:, None]
        model = LanguageModel(pieces, languages, (1 - _ALL_LANGUAGES_SHARE) * share + _ALL_LANGUAGES_SHARE * everywhere)
    return model


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        coded = batch["lang"].dictionary_encode()
        lang_of_row = coded.indices.to_numpy().astype(np.int64)
        for row, texts in portions(batch["text"], _PORTION_BYTES):
            words, text, _ = _words(texts)
            size = max(1, len(words.dictionary))
            both, counts = np.unique(lang_of_row[row + text] * size + words.indices.to_numpy(), return_counts=True)
            lang, word = np.divmod(both, size)
            columns = [coded.dictionary.take(pa.array(lang)), words.dictionary.take(pa.array(word)).cast(pa.binary()), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])


def _expected_pieces(model: LanguageModel):
    """How often each piece occurs in each language, by forward and backward sums over the words' segmentations."""
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected = np.zeros(model.probability.size)
        languages = pa.array(model.languages, pa.string())
        for batch in batches:
            batch = batch.filter(pc.is_in(batch["lang"], languages))
            lang_of_word = pc.index_in(batch["lang"], languages).to_numpy().astype(np.int64)
            n = batch["n"].to_numpy()
            for some, length, edges in _lattices(model.vocabulary, batch["word"], 1):
                lang, every = lang_of_word[some], np.arange(len(some))
                forward = np.zeros((int(length[0]) + 1, len(some)))
                backward = np.zeros_like(forward)
                forward[0] = 1
                weights = [model.probability[piece, lang[rows]] for _, _, rows, piece in edges]
                for (i, j, rows, _), weight in zip(edges, weights):
                    forward[j, rows] += forward[i, rows] * weight
                backward[length, every] = n[some] / forward[length, every]
                places, shares = [], []
                for (i, j, rows, piece), weight in zip(reversed(edges), reversed(weights)):
                    passing = weight * backward[j, rows]
                    backward[i, rows] += passing
                    places.append(piece * len(model.languages) + lang[rows])
                    shares.append(passing * forward[i, rows])
                expected += np.bincount(np.concatenate(places), np.concatenate(shares), len(expected))
        there = np.flatnonzero(expected)
        piece, lang = np.divmod(there, max(1, len(model.languages)))
        yield pa.RecordBatch.from_arrays([pa.array(piece, pa.int32()), pa.array(lang, pa.int32()), pa.array(expected[there])], ["piece", "lang", "n"])

    return expect
