"""Language identification by unigram piece models, summed over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability. The
probability of a word in a language is the sum over all ways to cut it into pieces,
which a forward pass along its characters adds up, for many words at a time. The piece probabilities are fitted
by expectation maximization on a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.bpe import REMEMBERED_LENGTH, REMEMBERED_PIECES, tokenizer_path
from riskloom.llm.tables import documents, whole_text
from riskloom.sources.tables import materialize

UNDETERMINED = "und"
# About so many labelled documents per language are used to fit its pieces.
FIT_DOCUMENTS = 1000
ITERATIONS = 3
# Added to the count of every piece in every language.
SMOOTHING = 0.05
# Probability of a character that no piece covers, the same in all languages.
UNCOVERED = 1e-9
# Texts, and words, are worked on in groups of about so many characters.
GROUP_CHARACTERS = 200_000
LETTERS = re.compile(r"[^\W\d_]+")
WORD_START = "▁"


@lru_cache(maxsize=1)
def vocabulary(path: str) -> dict[str, int]:
    """Pieces of a SentencePiece model in lower case, numbered."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    kept = sorted({model.id_to_piece(i).lower() for i in range(model.vocab_size())
                   if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))})
    return {piece: i for i, piece in enumerate(kept) if piece.strip(WORD_START).isalpha() or piece == WORD_START}


def words(text: str) -> list[str]:
    """Runs of letters in lower case; none if there is no letter."""
    found = LETTERS.findall(text.lower())
    return found if any(map(str.isalpha, "".join(found))) else []


def in_groups(texts: Iterable[str], characters: int = GROUP_CHARACTERS) -> Iterator[list[str]]:
    """Texts in groups of about so many characters; a longer text is a group of its own."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > characters:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


class Segmentations:
    """All ways to cut words into pieces, as edges between the places before and after each piece.

    Many words are worked on together: the sums of all places at one distance from the words'
    beginnings are added up at once. ``weights`` have a row per piece and a column per language, as
    natural logarithms; a last row is for characters that no piece covers.
    """

    def __init__(self, pieces: Iterable[str]):
        self.automaton = ahocorasick.Automaton()
        lengths = []
        for piece in pieces:
            self.automaton.add_word(piece, len(lengths))
            lengths.append(len(piece))
        self.automaton.make_automaton()
        self.lengths = np.array([*lengths, 1])

    def edges(self, words: list[str]) -> None:
        """Find the pieces of ``words``. A line end before each word stands for the place where it begins."""
        text = "".join(f"\n{WORD_START}{word}" for word in words)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
        self.last = np.cumsum(sizes) - 1
        first = self.last - sizes + 1
        found = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2)
        characters = np.delete(np.arange(len(text)), first)
        self.ends = np.concatenate([found[:, 0], characters])
        self.pieces = np.concatenate([found[:, 1], np.full(len(characters), len(self.lengths) - 1)])
        self.starts = self.ends - self.lengths[self.pieces]
        self.word = np.repeat(np.arange(len(words)), sizes)
        self.done = np.arange(len(text)) - first[self.word]
        self.left = self.last[self.word] - np.arange(len(text))

    def sums(self, weights: np.ndarray, sources: np.ndarray, targets: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """Logarithm of the summed weights of all paths to each place, which lies ``steps`` characters along."""
        order = np.lexsort((targets, steps[targets]))
        sources, targets, weights = sources[order], targets[order], weights[self.pieces[order]]
        begins = np.flatnonzero(np.diff(targets, prepend=-1))
        places = targets[begins]
        levels = [*np.flatnonzero(np.diff(steps[places], prepend=-1)), len(begins)]
        begins = np.append(begins, len(targets))
        sums = np.zeros((len(steps), weights.shape[1]))
        for a, b in pairwise(levels):
            own = slice(begins[a], begins[b])
            sums[places[a:b]] = np.logaddexp.reduceat(sums[sources[own]] + weights[own], begins[a:b] - begins[a])
        return sums

    def log_likelihoods(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """Natural logarithm of each word's probability in each language, over all its segmentations."""
        self.edges(words)
        return self.sums(weights, self.starts, self.ends, self.done)[self.last]

    def expected_counts(self, words: list[str], counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in ``counts`` occurrences of the words, in one language."""
        self.edges(words)
        ahead = self.sums(weights, self.starts, self.ends, self.done)[:, 0]
        behind = self.sums(weights, self.ends, self.starts, self.left)[:, 0]
        word = self.word[self.ends]
        share = np.exp(ahead[self.starts] + weights[self.pieces, 0] + behind[self.ends] - ahead[self.last][word])
        return np.bincount(self.pieces, share * counts[word], len(self.lengths))[:-1]


def log_weights(chances: np.ndarray) -> np.ndarray:
    """Weights of pieces by their probabilities, and of uncovered characters."""
    return np.log(np.vstack([chances, np.full(chances.shape[1], UNCOVERED)]))


class Pieces:
    """Likelihoods of texts by the pieces' probabilities: ``table[piece]`` has one per language."""

    def __init__(self, table: dict[str, tuple[float, ...]], languages: int):
        self.languages = languages
        self.segmentations = Segmentations(table)
        self.weights = log_weights(np.array(list(table.values())).reshape(-1, languages))
        self.known: dict[str, bytes] = {}

    def learn(self, found: set[str]) -> None:
        """Work out words not met before."""
        for group in in_groups(found - self.known.keys()):
            scores = self.segmentations.log_likelihoods(group, self.weights)
            self.known.update(zip(group, map(np.ndarray.tobytes, scores), strict=True))

    def text_scores(self, texts: list[str]) -> list[np.ndarray | None]:
        """Log-likelihood of each whole text in each language; none without letters."""
        found = [words(text) for text in texts]
        distinct = set(chain.from_iterable(found))
        self.learn(distinct)
        scores = [
            np.frombuffer(b"".join(map(self.known.__getitem__, own)), "<f8").reshape(-1, self.languages).sum(0) if own else None
            for own in found
        ]
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        for word in distinct:
            if len(word) > REMEMBERED_LENGTH:
                self.known.pop(word, None)
        return scores


def fit(labelled: DataFrame, model: str, fit_documents: int = FIT_DOCUMENTS) -> tuple[list[str], dict[str, tuple[float, ...]]]:
    """Languages and the pieces' probabilities, from ``text, lang`` of documents chosen by a hash.

    What returns to the driver is one count per language and piece of the vocabulary.
    """
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return [], {}
    share = F.element_at(F.create_map(*[F.lit(x) for lang in languages for x in (lang, fit_documents / sizes[lang])]), F.col("lang"))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def count_words(batches):
        counts: Counter[tuple[str, str]] = Counter()
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                counts.update((lang, word) for word in words(text))
        if counts:
            langs, found = zip(*counts, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(langs), pa.array(found), pa.array(list(counts.values()))], ["lang", "word", "n"])

    counted = chosen.select("lang", "text").mapInArrow(count_words, "lang string, word string, n long")
    counted = materialize(counted.groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    names = list(vocabulary(model))
    # At first, all pieces are equally likely.
    chances = np.full((len(names), len(languages)), 1 / len(names))
    for _ in range(ITERATIONS):
        def expect(batches, weights=log_weights(chances)):
            segmentations = Segmentations(vocabulary(model))
            sums = np.zeros((len(languages), len(names)))
            for batch in batches:
                found: dict[str, dict[str, int]] = {}
                for lang, word, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    found.setdefault(lang, {})[word] = n
                for lang, counts in found.items():
                    i = languages.index(lang)
                    for group in in_groups(counts):
                        n = np.array([counts[word] for word in group])
                        sums[i] += segmentations.expected_counts(group, n, weights[:, i : i + 1])
            lang, piece = np.nonzero(sums)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (lang, piece, sums[lang, piece]))), ["lang", "piece", "n"])

        sums = np.full_like(chances, SMOOTHING)
        expected = counted.mapInArrow(expect, "lang long, piece long, n double").groupBy("lang", "piece")
        for r in expected.agg(F.sum("n").alias("n")).collect():
            sums[r["piece"], r["lang"]] += r["n"]
        chances = sums / sums.sum(0)
    return languages, dict(zip(names, map(tuple, chances.tolist()), strict=True))


def identify(docs: DataFrame, languages: list[str], table: dict[str, tuple[float, ...]]) -> DataFrame:
    """``docs`` columns in a struct ``document``, with ``lang_pred`` and ``score``.

    The score is the language's share of the likelihood, all languages being equally likely
    before. A text without a letter, a missing one included, is ``und`` with score 0.
    """
    kind = f"document {docs.select(F.struct(*docs.columns)).schema[0].dataType.simpleString()}"

    def run(batches):
        score = Pieces(table, len(languages)).text_scores if languages else lambda texts: [None] * len(texts)
        for batch in batches:
            found, scores = [], []
            groups = in_groups(batch.column("text").to_pylist())
            for likelihoods in chain.from_iterable(map(score, groups)):
                if likelihoods is None:
                    found.append(UNDETERMINED)
                    scores.append(0.0)
                else:
                    best = int(likelihoods.argmax())
                    found.append(languages[best])
                    scores.append(float(1 / np.exp(likelihoods - likelihoods[best]).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                ["document", "lang_pred", "score"],
            )

    rows = docs.select(F.struct(*docs.columns).alias("document"), whole_text().alias("text"))
    return rows.mapInArrow(run, f"{kind}, lang_pred string, score double")


def held_out() -> Column:
    """A quarter of the documents, by their id, is kept from fitting."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def fit_documents(docs: DataFrame, model: str) -> tuple[list[str], dict[str, tuple[float, ...]]]:
    """The model of a corpus, from its labelled documents that are not held out."""
    return fit(docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out()).select("doc_id", "lang", "text"), model)


def in_known_language(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``docs`` without texts in no language: those that have no letter."""
    found = identify(docs, *fit_documents(docs, model or tokenizer_path("piece_bpe_32k.model")))
    return found.where(F.col("lang_pred") != UNDETERMINED).select("document.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model fitted on documents that are not held out."""
    docs = documents(spark, root)
    model = fit_documents(docs, tokenizer_path("piece_bpe_32k.model"))
    return identify(docs.select("doc_id", "text"), *model).select(
        F.col("document.doc_id").alias("doc_id"), held_out().alias("held_out"), "lang_pred", "score"
    )
