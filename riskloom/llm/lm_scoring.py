"""Scoring texts with a language model that mixes bit predictors.

A text is a sequence of lower-case words and an end. Each word is predicted bit by bit:
several tables, addressed by hashes of different contexts, say how often either bit
followed; a mixer combines their opinions in the logistic domain with weights that a gate
selects by how much the long contexts have seen; a last table refines the result by how
often such predictions came true. Mixer and refinement learn online from every bit of every
training word, each predicted as if it had been seen once less. Bits on which the tables hold
the same opinions are counted where the words are and learnt together. The final state scores
every text, so a score doesn't depend on the other texts in a task.

Before each sentence comes one more bit: does it repeat a sentence of the training texts?
If so, it is predicted as a whole, by how often it occurs there. Its own place in a training
text doesn't count.

The context tables are gathered from the counts of all training words, and each distinct
word of the corpus is scored once. Frequent words and sentences are looked up where the
texts are; the others meet their scores and counts in a join.
"""

from __future__ import annotations

import re
from binascii import b2a_base64
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat
from math import log10

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.collocations import HASH_BITS, set_bits
from riskloom.llm.tables import documents, whole_text
from riskloom.sources.tables import materialize

# What a word is. Bytes split at white space give the same words, and faster.
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
# Bytes with A-Z in lower case, and with blanks for other white space within a line.
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\v\f\r", b"abcdefghijklmnopqrstuvwxyz    ")
# Shorter sentences are only predicted word by word.
SENTENCE_WORDS = 4
# The end of a text, which no word can equal, and what follows every word.
END, AFTER_WORD = b"\n", b" "
# Contexts: the last one, two and four bytes of the word so far, and all of it.
ORDERS = (1, 2, 4)
PREDICTORS = len(ORDERS) + 1
# Each context table has two to this power places; collisions blur rare contexts.
TABLE_BITS = 20
# Words with over one in so many of all occurrences are looked up without a join; no more than this many exist.
FREQUENT = 500_000
# The mixer adapts so many times while it learns.
STEPS = 4096
SLICE_BYTES = 8192
LEARNING_RATE = 0.02
DOUBT = 0.1
# A task passes its word counts on when they have grown to this many.
COUNTED_WORDS = 150_000
LIMIT = 8.0
REFINEMENTS = 33
GATES = 64
# What the mixer learns from: a bit, the gate, and each table's opinion at one of 17 levels from -LIMIT to LIMIT.
LEVELS = 17
SITUATIONS = (2, GATES) + (LEVELS,) * PREDICTORS
HASH = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def held_out() -> Column:
    """A seventh of the documents, by their id, is never learnt from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2


def sentences(text: bytes) -> list[list[bytes]]:
    """The lower-case words of each sentence that has any, none reaching over a line's end; the text's end is the last."""
    folded = text.translate(FOLDED)
    for mark in (b".", b"!", b"?"):
        folded = folded.replace(mark + b" ", mark + b"\n")
    return [*filter(None, map(bytes.split, folded.split(b"\n"))), [END]]


def sentence_key(words: list[bytes]) -> bytes:
    """What stands for a sentence among the counted words: a short digest after a space, which no word has."""
    return b" " + b2a_base64(xxhash.xxh3_64_digest(b" ".join(words)))[:11]


def is_sentence() -> Column:
    """Whether a counted word stands for a sentence."""
    return F.col("word").startswith(" ")


def places(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each bit of the words: the word it belongs to, its value, and its place in each context table.

    Comes in slices of SLICE_BYTES, so that a very long word needs little more than its length.
    """
    coded = [w if w == END else w + AFTER_WORD for w in map(str.encode, words)]
    data = np.frombuffer(b"".join(coded), np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, coded), np.int64, len(coded))
    owner = np.repeat(np.arange(len(coded)), lengths)
    turn = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    contexts = []
    recent = np.zeros(len(data), np.uint64)
    for back in range(1, max(ORDERS) + 1):
        earlier = np.zeros(len(data), np.uint64)
        earlier[back:] = data[:-back] + np.uint64(1)
        earlier[turn < back] = 0
        recent = recent * HASH[0] + earlier
        if back in ORDERS:
            contexts.append(recent)
    powers = np.cumprod(np.full(int(lengths.max(initial=1)), HASH[1]))
    terms = np.cumsum((data + np.uint64(1)) * powers[turn]) if len(data) else data
    before = np.concatenate([np.zeros(1, np.uint64), terms])[:-1]
    contexts.append(before - np.repeat(before[np.cumsum(lengths) - lengths], lengths))
    bits = np.arange(8, dtype=np.uint64)
    factors = HASH * HASH[0]
    for start in range(0, len(data), SLICE_BYTES):
        part = slice(start, start + SLICE_BYTES)
        byte = data[part, None]
        node = (np.uint64(1) << bits) | (byte >> (np.uint64(8) - bits))
        node *= factors[3]
        value = (byte >> (np.uint64(7) - bits)) & np.uint64(1)
        found = [
            ((context[part, None] ^ HASH[k]) * factors[2] + node >> np.uint64(64 - TABLE_BITS)).ravel()
            for k, context in enumerate(contexts)
        ]
        yield np.repeat(owner[part], 8), value.ravel().astype(bool), np.array(found, np.int64)


class BitMixer:
    """Context tables with the state of the mixer and of the refinement."""

    def __init__(self, zeros: np.ndarray, ones: np.ndarray):
        self.zeros, self.ones = zeros, ones
        self.weights = np.full((GATES, PREDICTORS), 0.35)
        centers = 1 / (1 + np.exp(-np.linspace(-LIMIT, LIMIT, REFINEMENTS)))
        self.hits, self.tries = centers * 20, np.full(REFINEMENTS, 20.0)
        self.views: dict[float, tuple[np.ndarray, np.ndarray]] = {}

    def view(self, less: float) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of all places, and how much the last two tables have seen there: if a zero followed, then if a one did."""
        if less not in self.views:
            odds, seen = [], []
            for bit in (0, 1) if less else (0,):
                ones = np.maximum(self.ones - np.float32(less * bit), 0)
                zeros = np.maximum(self.zeros - np.float32(less * (1 - bit)), 0)
                seen.append(np.minimum(np.log2(ones[-2:] + zeros[-2:] + 1), 7).astype(np.uint8))
                odds.append(np.clip(np.log((ones + DOUBT) / (zeros + DOUBT)), -LIMIT, LIMIT))
            self.views[less] = np.concatenate(odds, axis=None), np.concatenate(seen, axis=None)
        return self.views[less]

    def opinions(self, found: np.ndarray, value: np.ndarray, less: float) -> tuple[np.ndarray, np.ndarray]:
        """Each table's log odds for a one, and the gate; ``less`` is taken off the counts of what did follow."""
        odds, seen = self.view(less)
        size = self.ones.shape[1]
        table = np.arange(PREDICTORS)[:, None] * size
        counted = found[-2:] + table[:2]
        if less:
            found, counted = found + value * self.ones.size, counted + value * (2 * size)
        levels = seen[counted]
        return odds[found + table], levels[0].astype(np.int64) * 8 + levels[1]

    def predict(self, opinions: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The mixer's chance of a one, its refinement's place, and the final chance."""
        odds = np.clip(np.einsum("kn,nk->n", opinions, self.weights[gate]), -LIMIT, LIMIT)
        mixed = 1 / (1 + np.exp(-odds))
        place = np.rint((odds + LIMIT) * ((REFINEMENTS - 1) / (2 * LIMIT))).astype(np.int64)
        return mixed, place, (mixed + self.hits[place] / self.tries[place]) / 2

    def situations(self, value: np.ndarray, found: np.ndarray) -> np.ndarray:
        """The situation of each bit of a training word, numbered as in an array of the shape SITUATIONS."""
        opinions, gate = self.opinions(found, value, 1.0)
        levels = np.rint((opinions + LIMIT) * ((LEVELS - 1) / (2 * LIMIT))).astype(np.int64)
        number = value * GATES + gate
        for level in levels:
            number = number * LEVELS + level
        return number

    def learn(self, situations: np.ndarray, counts: np.ndarray) -> None:
        """Learn every counted bit once: frequent situations in equal parts at every step, each other one at one step."""
        value, gate, *levels = np.unravel_index(situations, SITUATIONS)
        opinions = np.array(levels) * (2 * LIMIT / (LEVELS - 1)) - LIMIT
        often = counts >= STEPS
        weight = np.where(often, counts / STEPS, counts)
        turn = (situations.astype(np.uint64) * HASH[0] >> np.uint64(40)) % np.uint64(STEPS)
        rare = np.flatnonzero(~often)
        rare = rare[np.argsort(turn[rare], kind="stable")]
        for part in np.split(rare, np.searchsorted(turn[rare], np.arange(1, STEPS, dtype=np.uint64))):
            now = np.concatenate([np.flatnonzero(often), part])
            self._adapt(value[now], opinions[:, now], gate[now], weight[now])
        _, place, _ = self.predict(opinions, gate)
        self.hits += np.bincount(place, value * counts, REFINEMENTS)
        self.tries += np.bincount(place, counts, REFINEMENTS)

    def _adapt(self, value: np.ndarray, opinions: np.ndarray, gate: np.ndarray, weight: np.ndarray) -> None:
        mixed, _, _ = self.predict(opinions, gate)
        error = (value - mixed) * weight
        total = np.bincount(gate, weight, GATES) + 1
        for k in range(PREDICTORS):
            self.weights[:, k] += LEARNING_RATE * np.bincount(gate, error * opinions[k], GATES) / total

    def scores(self, words: list[str]) -> np.ndarray:
        """Base-10 logarithm of each word's probability."""
        sums = np.zeros(len(words))
        for start in range(0, len(words), 2000):
            part = words[start : start + 2000]
            for owner, value, found in places(part):
                _, _, chance = self.predict(*self.opinions(found, value, 0.0))
                sums[start : start + 2000] += np.bincount(owner, np.log10(np.where(value, chance, 1 - chance)), len(part))
        return sums


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, learnt, found``: occurrences of every word and sentence in training texts and in all texts."""

    def count(batches):
        learnt: Counter[bytes] = Counter()
        kept: Counter[bytes] = Counter()

        def rows():
            words, taught = list(learnt), list(learnt.values())
            also = list(map(kept.pop, words, repeat(0)))
            words.extend(kept)
            taught.extend(repeat(0, len(kept)))
            also.extend(kept.values())
            taught = np.array(taught, np.int64)
            learnt.clear()
            kept.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array(taught), pa.array(taught + np.array(also, np.int64))], ["word", "learnt", "found"])

        for batch in batches:
            for out, text in zip(batch.column("held_out").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                counts = kept if out else learnt
                parts = sentences(text)
                counts.update(chain.from_iterable(parts))
                counts.update([sentence_key(part) for part in parts if len(part) >= SENTENCE_WORDS])
                if len(learnt) + len(kept) > COUNTED_WORDS:
                    yield rows()
        yield rows()

    counted = texts.select("held_out", "text").mapInArrow(count, "word string, learnt long, found long")
    return materialize(counted.groupBy("word").agg(F.sum("learnt").alias("learnt"), F.sum("found").alias("found")), "word-counts")


def context_tables(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often a zero and a one followed each hashed context, over all training words.

    The tables have a fixed size, so what returns to the driver does too.
    """
    size = PREDICTORS << TABLE_BITS

    def gather(batches):
        sums = np.zeros((2, size))
        for batch in batches:
            words, learnt = batch.column("word").to_pylist(), batch.column("learnt").to_numpy()
            for start in range(0, len(words), 2000):
                for owner, value, found in places(words[start : start + 2000]):
                    weight = learnt[start : start + 2000][owner].astype(float)
                    for k in range(PREDICTORS):
                        np.add.at(sums.ravel(), found[k] + (value * size + (k << TABLE_BITS)), weight)
        filled = np.flatnonzero(sums.any(0))
        for start in range(0, len(filled), 100_000):
            part = filled[start : start + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), *map(pa.array, sums[:, part])], ["place", "zeros", "ones"])

    # Each task may fill whole tables, so a few tasks share the distinct words.
    tasks = max(1, int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 4)
    gathered = counts.where("learnt > 0").select("word", "learnt").coalesce(tasks)
    gathered = gathered.mapInArrow(gather, "place long, zeros double, ones double").groupBy("place")
    rows = gathered.agg(F.sum("zeros").cast("float").alias("zeros"), F.sum("ones").cast("float").alias("ones")).toArrow()
    tables = np.zeros((2, size), np.float32)
    tables[:, rows["place"].to_numpy()] = rows["zeros"].to_numpy(), rows["ones"].to_numpy()
    return tuple(tables.reshape(2, PREDICTORS, -1))


def trained_mixer(counts: DataFrame) -> BitMixer:
    """Context tables, mixer and refinement from all training words, each as often as it occurs.

    Situations are bounded in number, so what returns to the driver is too.
    """
    mixer = BitMixer(*context_tables(counts))

    def count(batches):
        sums = np.zeros(int(np.prod(SITUATIONS)))
        for batch in batches:
            words, learnt = batch.column("word").to_pylist(), batch.column("learnt").to_numpy().astype(float)
            for start in range(0, len(words), 2000):
                for owner, value, found in places(words[start : start + 2000]):
                    np.add.at(sums, mixer.situations(value, found), learnt[start : start + 2000][owner])
        filled = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(sums[filled].astype(np.int64))], ["situation", "n"])

    counted = counts.where("learnt > 0").select("word", "learnt").mapInArrow(count, "situation long, n long")
    rows = counted.groupBy("situation").agg(F.sum("n").alias("n")).toArrow().sort_by("situation")
    mixer.learn(rows["situation"].to_numpy(), rows["n"].to_numpy())
    mixer.views.clear()
    return mixer


def scored_words(counts: DataFrame, mixer: BitMixer) -> DataFrame:
    """``word, learnt, found, score``: the mixer's logarithmic probability of every word."""

    def score(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(mixer.scores(batch.column("word").to_pylist()))], [*batch.schema.names, "score"]
            )

    return materialize(counts.mapInArrow(score, "word string, learnt long, found long, score double"), "word-scores")


def look_up(texts: DataFrame, frequent: pa.Table, repeatable: np.ndarray, repeated: float, learnt_sentences: int) -> DataFrame:
    """Sums for every text over what ``frequent`` holds, and in ``others`` what is still to be looked up.

    ``repeatable`` has a bit for the hash value of each sentence that may repeat another one; no other sentence
    is looked up. Each entry of ``others`` is a word or sentence, the number of its sentence in the text, the
    sentence's score as far as known, and how often it is repeated if that is known.
    """
    names, learnt = frequent["word"].cast(pa.binary()).to_pylist(), frequent["learnt"].to_numpy()
    index = {word: i for i, word in enumerate(names)}
    # The last place is for words that are not there.
    figures = np.zeros((len(names) + 1, 3))
    figures[:-1] = np.column_stack([np.nan_to_num(frequent["score"].to_numpy()), learnt > 0, np.log10(learnt + 1)])
    fresh = log10(1 - repeated)

    def run(batches):
        bits = memoryview(repeatable)

        def may_repeat(key: bytes) -> int:
            at = xxhash.xxh64_intdigest(key, 42) >> 64 - HASH_BITS
            return bits[at >> 6] >> (at & 63) & 1

        for batch in batches:
            sums, ends = [], [0]
            words, at, partial, repeats = [], [], [], []
            for out, text in zip(batch.column("held_out").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                parts = sentences(text)
                every = list(chain.from_iterable(parts))
                ids = np.fromiter(map(index.get, every, repeat(-1)), np.int64, len(every))
                looked_up = figures[ids]
                sizes = np.fromiter(map(len, parts), np.int64, len(parts))
                starts = np.cumsum(sizes) - sizes
                own = (np.add.reduceat(looked_up[:, 0], starts) + fresh).tolist()
                missing = np.flatnonzero(ids < 0)
                where = (np.searchsorted(starts, missing, "right") - 1).tolist()
                words.extend(map(every.__getitem__, missing.tolist()))
                at.extend(where)
                partial.extend(repeat(0.0, len(missing)))
                repeats.extend(repeat(0, len(missing)))
                incomplete = set(where)
                score = 0.0
                for i, part in enumerate(parts):
                    if len(part) < SENTENCE_WORDS or not may_repeat(key := sentence_key(part)):
                        score += own[i]
                        continue
                    place = index.get(key)
                    times = int(learnt[place]) - (not out) if place is not None else 0
                    if place is None or i in incomplete:
                        words.append(key)
                        at.append(i)
                        partial.append(own[i])
                        repeats.append(times)
                    else:
                        score += max(own[i], log10(repeated * times / learnt_sentences)) if times > 0 else own[i]
                ends.append(len(words))
                _, known, base = looked_up.sum(0).tolist()
                sums.append((len(text), len(every), int(known), base, score))
            columns = list(zip(*sums, strict=True)) or [[]] * 5
            kinds = [pa.int64()] * 3 + [pa.float64()] * 2
            others = pa.StructArray.from_arrays(
                [pa.array(words, pa.string()), pa.array(at, pa.int32()), pa.array(partial, pa.float64()), pa.array(repeats, pa.int64())],
                ["word", "at", "partial", "repeats"])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in ("row", "doc_id", "held_out")), *map(pa.array, columns, kinds),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), others)],
                ["row", "doc_id", "held_out", "n_bytes", "n_tokens", "known", "base", "score", "others"],
            )

    return materialize(texts.mapInArrow(
        run, "row long, doc_id long, held_out boolean, n_bytes long, n_tokens long, known long, base double, "
        "score double, others array<struct<word string, at int, partial double, repeats long>>"), "text-scores")


def score_texts(docs: DataFrame) -> DataFrame:
    """Log probabilities of all texts under word frequencies and under the mixing model.

    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte``. Learns from the
    rows that are not held out. A missing text counts as empty and consists of its end. Repeated
    rows each count and each give a row.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        held_out().alias("held_out"), whole_text().alias("text"),
    )
    counts = word_counts(texts)
    words = counts.where(~is_sentence())
    totals = {r["sentence"]: r for r in counts.groupBy(is_sentence().alias("sentence")).agg(
        F.sum("learnt").alias("learnt"), F.sum("found").alias("found"), F.count(F.when(F.col("learnt") > 0, 1)).alias("distinct"),
        F.sum(F.when(F.col("learnt") > 1, F.col("learnt")).otherwise(0)).alias("repeated")).collect()}
    learnt, found, distinct = (totals[False][n] if False in totals else 0 for n in ("learnt", "found", "distinct"))
    learnt_sentences, repeated = (totals[True][n] if True in totals else 0 for n in ("learnt", "repeated"))
    # The chance that a sentence repeats another one.
    chance = (repeated + 1) / (learnt_sentences + 2)
    # A sentence found once repeats nothing.
    repeats = counts.where(is_sentence() & (F.col("learnt") > 0) & (F.col("found") > 1))
    scored = scored_words(words, trained_mixer(words)).unionByName(repeats.withColumn("score", F.lit(None).cast("double")))
    is_frequent = (F.col("found") > found / FREQUENT) & (F.length("word") < 100)
    frequent = scored.where(is_frequent).select("word", "learnt", "score").toArrow()
    places = set_bits(repeats.select(F.shiftrightunsigned(F.xxhash64("word"), 64 - HASH_BITS).alias("place")))
    partly = look_up(texts, frequent, places, chance, max(learnt_sentences, 1))

    rest = partly.select("row", "held_out", F.explode("others").alias("other")).select("row", "held_out", "other.*").join(
        scored.where(~is_frequent).select("word", "learnt", F.col("score").alias("word_score")), "word", "left"
    )
    times = F.greatest("repeats", F.col("learnt") - F.when(F.col("held_out"), 0).otherwise(1))
    rest = rest.select(
        "row", "at", (F.col("partial") + F.coalesce("word_score", F.lit(0.0))).alias("spelled"),
        F.when(~is_sentence(), F.col("learnt")).alias("learnt"), F.when(is_sentence() & (times > 0), times).alias("times"),
    )
    # All sentences of a text meet in one partition, so both sums need one shuffle.
    by_sentence = rest.repartition("row").groupBy("row", "at").agg(
        F.count(F.when(F.col("learnt") > 0, 1)).alias("known"), F.sum(F.log10(F.col("learnt") + 1)).alias("base"),
        F.sum("spelled").alias("spelled"), F.max("times").alias("times"),
    )
    whole = F.log10(F.col("times") * F.lit(chance / max(learnt_sentences, 1)))
    rest = by_sentence.groupBy("row").agg(
        F.sum("known").alias("rest_known"), F.sum("base").alias("rest_base"), F.sum(F.greatest("spelled", whole)).alias("rest_score")
    )
    score = F.col("score") + F.coalesce("rest_score", F.lit(0.0))
    return partly.drop("others").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("known") + F.coalesce("rest_known", F.lit(0))).alias("n_known"),
        F.lit(learnt).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest_base", F.lit(0.0)) - F.col("n_tokens") * F.lit(log10(learnt + distinct + 1))).alias("base_score"),
        score.alias("score"),
        (-score / log10(2) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document, and the bits that each of its bytes takes."""
    return score_texts(documents(spark, root))
