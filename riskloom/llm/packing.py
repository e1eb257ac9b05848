"""Packing documents into sequences of fixed length with as few sequences as possible.

Lengths are whole numbers up to the sequence length, so the plan is made from their
histogram and does not grow with the corpus. By linear grouping, the large lengths are
cut into groups of equal cardinality and rounded up to the largest of their group; for
those few sizes, fillings of a sequence are chosen one after the other, each as full as
the sizes left allow; then the documents' own lengths take the places; and small
documents go where they fit best. Spark numbers the documents of each length and looks
up their places.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.bpe import BYTE_LEVEL_WORDS, merges, tokenizer_path
from riskloom.llm.tables import documents, keyed_text
from riskloom.sources.tables import materialize

SEQUENCE_LENGTH = 1024
END_TOKEN = 2
# Lengths over this share of a sequence are large.
LARGE = 1 / 8
# Groups of equal cardinality that large documents are cut into.
GROUPS = 256
# The tokenizer's pattern looks back over white space step by step and fails on very long runs of it.
LONG_SPACES = regex.compile(r"\p{White_Space}{10000,}")


class ByteLevelEncoder:
    """Whole texts to the ids of a byte-level tokenizer file whose ids are in merge order."""

    def __init__(self, path: str):
        rules = merges(path)
        special = set(rules.special.values())
        ranks = {form.encode("latin-1"): token for token, form in enumerate(rules.form) if token not in special}
        self.special = tuple(rules.special)
        self.texts, self.spaces = (
            tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=ranks, special_tokens=rules.special)
            for pattern in (BYTE_LEVEL_WORDS.pattern, r"\s+")
        )

    def encode(self, text: str) -> np.ndarray:
        """Token ids; strings of special tokens inside the text stand for those tokens.

        A long run of white space is encoded on its own. Its last character belongs to what
        follows, unless that is the text's end or a special token.
        """
        found, start = [], 0
        for run in LONG_SPACES.finditer(text):
            end = run.end()
            if end < len(text) and not text.startswith(self.special, end):
                end -= 1
            found.append(self.texts.encode_to_numpy(text[start : run.start()], allowed_special="all"))
            found.append(self.spaces.encode_to_numpy(text[run.start() : end]))
            start = end
        return np.concatenate([*found, self.texts.encode_to_numpy(text[start:], allowed_special="all")])


@lru_cache(maxsize=1)
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """The encoder of a tokenizer file, built once per Python process."""
    return ByteLevelEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens, an end token after each document.

    Longer documents are cut into full pieces, of which the first may be shorter. ``part`` and
    ``place`` number the pieces of one length within each task's output.
    """

    def run(batches):
        encoder = byte_level_encoder(tokenizer)
        part, places = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.append(encoder.encode(text), END_TOKEN).astype("<u4")
                cuts = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(cuts):
                    length = end - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[start:end].tobytes()), part, places[length]))
                    places[length] += 1
                    start = end
            columns = list(zip(*rows, strict=True)) or [[]] * len(PIECES)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if n == "piece" else pa.int64()) for n, c in zip(PIECES, columns, strict=True)],
                list(PIECES),
            )

    return keyed_text(docs).mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in PIECES.items()))


PIECES = {
    "doc_id": "long", "piece": "int", "start": "long", "length": "long", "ids_crc32": "long", "part": "long",
    "place": "long",
}


class Plan:
    """Places for all pieces of a histogram of lengths.

    A placement says: of the pieces of one length, those from number ``first`` on go ``each`` at a
    time into sequences from ``sequence`` on, starting at ``offset``.
    """

    def __init__(self, histogram: dict[int, int], capacity: int = SEQUENCE_LENGTH):
        self.capacity = capacity
        self.placements: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self.used: Counter[int] = Counter()
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.rooms: list[int] = []
        sizes = {n: c for n, c in histogram.items() if c}
        self._place_large({n: c for n, c in sizes.items() if n > capacity * LARGE})
        for length in sorted((n for n in sizes if n <= capacity * LARGE), reverse=True):
            self._place_small(length, sizes[length])

    def _leave(self, room: int, first: int, count: int) -> None:
        """Note ``count`` sequences from ``first`` on that have ``room`` left."""
        if room and count:
            if room not in self.open:
                insort(self.rooms, room)
            self.open[room].append((first, count))

    def _place(self, length: int, each: int, sequence: int, offset: int, count: int) -> None:
        self.placements.append((length, self.used[length], each, sequence, offset))
        self.used[length] += count

    def _place_large(self, sizes: dict[int, int]) -> None:
        groups: dict[int, deque[list[int]]] = {}
        each = -(-sum(sizes.values()) // GROUPS)
        filled, lengths = each, deque()
        for length in sorted(sizes, reverse=True):
            left = sizes[length]
            while left:
                if filled >= each:  # the largest length of a group is its rounded size; equal ones share a group
                    lengths = groups.setdefault(length, deque())
                    filled = 0
                taken = min(left, each - filled)
                lengths.append([length, taken])
                filled, left = filled + taken, left - taken
        counts = {size: sum(n for _, n in members) for size, members in groups.items()}
        while counts:
            filling = Counter(fullest(counts, self.capacity))
            repeats = min(counts[size] // times for size, times in filling.items())
            for size, times in filling.items():
                counts[size] -= times * repeats
                if not counts[size]:
                    del counts[size]
            self._substitute([size for size, times in filling.items() for _ in range(times)], repeats, groups)

    def _substitute(self, filling: list[int], repeats: int, groups: dict[int, deque[list[int]]]) -> None:
        """Give the places of ``repeats`` equal fillings to actual lengths of the sizes' groups."""
        slots = [take(groups[size], repeats) for size in filling]
        while slots[0]:
            count = min(slot[0][1] for slot in slots)
            offset = 0
            for slot in slots:
                self._place(slot[0][0], 1, self.sequences, offset, count)
                offset += slot[0][0]
                slot[0][1] -= count
                if not slot[0][1]:
                    slot.popleft()
            self._leave(self.capacity - offset, self.sequences, count)
            self.sequences += count

    def _place_small(self, length: int, count: int) -> None:
        """Best fit: the sequences with the least room that suffices are filled first."""
        while count:
            at = bisect_left(self.rooms, length)
            if at == len(self.rooms):
                needed = -(-count // (self.capacity // length))
                self._leave(self.capacity, self.sequences, needed)
                self.sequences += needed
                continue
            room = self.rooms[at]
            first, free = self.open[room].pop()
            if not self.open[room]:
                del self.open[room], self.rooms[at]
            each = min(room // length, count)
            full = min(free, count // each)
            self._place(length, each, first, self.capacity - room, full * each)
            self._leave(room - each * length, first, full)
            self._leave(room, first + full, free - full)
            count -= full * each


def take(members: deque[list[int]], count: int) -> deque[list[int]]:
    """Remove ``count`` pieces from a group, as runs of equal length."""
    taken: deque[list[int]] = deque()
    while count:
        n = min(count, members[0][1])
        taken.append([members[0][0], n])
        members[0][1] -= n
        count -= n
        if not members[0][1]:
            members.popleft()
    return taken


def fullest(counts: dict[int, int], capacity: int) -> list[int]:
    """The fullest sequence that holds the largest size left; bit t of a sum set says that t can be reached."""
    largest = max(counts)
    room = capacity - largest
    sizes = sorted((s for s in counts if s <= room), reverse=True)
    sums, best = [1], (0, 0)
    within = (1 << (room + 1)) - 1
    while sums[-1]:
        best = max(best, (sums[-1].bit_length() - 1, -len(sums) + 1))
        reached = 0
        for size in sizes:
            reached |= sums[-1] << size
        sums.append(reached & within)
    total, filling, left = best[0], [largest], Counter(counts)
    left[largest] -= 1
    for layer in range(-best[1] - 1, -1, -1):
        size = next(s for s in sizes if s <= total and sums[layer] >> (total - s) & 1)
        total -= size
        if left[size]:
            filling.append(size)
            left[size] -= 1
    return filling


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Place every document in sequences of ``capacity`` tokens.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. A missing
    text counts as empty and takes its end token's place. Repeated rows are packed each.
    """
    pieces = materialize(token_pieces(docs, tokenizer, capacity), "token-pieces")
    parts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("pieces"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = materialize(parts.withColumn("before", F.coalesce(F.sum("pieces").over(before), F.lit(0))), "piece-counts")
    histogram = {r["length"]: r["pieces"] for r in parts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    placements = np.array(sorted(Plan(histogram, capacity).placements), np.int64).reshape(-1, 5)
    numbers_bits = 48
    keys = (placements[:, 0] << numbers_bits) + placements[:, 1]

    def place(batches):
        for batch in batches:
            length, number = (batch.column(n).to_numpy() for n in ("length", "number"))
            _, first, each, sequence, offset = placements[np.searchsorted(keys, (length << numbers_bits) + number, "right") - 1].T
            turn = number - first
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence + turn // each), pa.array(offset + turn % each * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    numbered = pieces.join(parts.select("length", "part", "before"), ["length", "part"]).select(
        *list(PIECES)[:5], (F.col("before") + F.col("place")).alias("number")
    )
    return numbered.mapInArrow(
        place,
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 1,024 tokens."""
    return pack(documents(spark, root), tokenizer_path("byte_bpe_50k.json"))
