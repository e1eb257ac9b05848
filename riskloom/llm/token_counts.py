"""Exact token counts of every prefix of a text, for truncation and budget questions.

The count of a prefix follows from the one token that can end it and the count of what
stands before that token, so one pass over a text gives the counts of all its prefixes.
Questions such as "how much of this text fits into n tokens" are then look-ups; nothing
is encoded again.
"""

from __future__ import annotations

from array import array
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.bpe import LONE_SPACE, Remembered, TextPieces, tokenizer_path
from riskloom.llm.tables import documents, keyed_text

TOKEN_LIMIT = 1024
CONTRACTIONS = ("'re", "'ve", "'ll")


class PrefixCounter(TextPieces):
    """Token counts of all prefixes, for byte-level vocabularies."""

    def __init__(self, path: str):
        super().__init__(path)
        self.chunk_counts = Remembered(lambda chunk: self._chunk(" " + chunk))
        self.piece_counts = Remembered(self._piece)

    def _piece(self, piece: str) -> bytes | list[int]:
        """Token counts of a piece's prefixes; those of a short piece fit into a byte each."""
        counts = self.merges.prefix_counts(piece)
        return bytes(counts) if len(counts) < 0x100 else counts

    def _chunk(self, chunk: str) -> bytes:
        """Counts after each character of a chunk, as unsigned 32-bit integers.

        A prefix can be split otherwise than the text it starts: white space at its end
        is one piece, and half a contraction is an apostrophe and a letter.
        """
        counts = array("I")
        before, spaces = 0, ""
        for piece in self.pieces(chunk):
            own = self.piece_counts[piece]
            if piece.isascii():
                text = piece
                counts.extend([before + n for n in own[1:]] if before else own[1:])
            else:
                text = piece.encode("latin-1").decode()
                counts.extend([before + own[end] for end in accumulate(len(c.encode()) for c in text)])
            if spaces and text[0].isspace():
                run = spaces + text[0].encode().decode("latin-1")
                joined = self.piece_counts[run][-1] - self.piece_counts[spaces][-1]
                counts[-len(text)] = before + joined
            elif text in CONTRACTIONS:
                counts[-2] = before + 2
            before += own[-1]
            spaces = piece if text.isspace() else ""
        return counts.tobytes()

    def _part(self, text: str) -> np.ndarray:
        first, *rest = LONE_SPACE.split(text)
        chunks = [c for c in (self._chunk(first), *map(self.chunk_counts.__getitem__, rest)) if c]
        counts = np.frombuffer(b"".join(chunks), "<u4").astype(np.int64)
        if chunks:
            sizes = np.fromiter(map(len, chunks), np.int64, len(chunks)) // 4
            totals = counts[np.cumsum(sizes) - 1]
            counts += np.repeat(np.cumsum(totals) - totals, sizes)
        return counts

    def counts(self, text: str) -> np.ndarray:
        """Number of tokens of every prefix of ``text``, from none to all of its characters."""
        parts = self.parts(text)
        found, total = [np.zeros(1, np.int64)], 0
        for i in range(0, len(parts), 2):
            special = parts[i + 1] if i + 1 < len(parts) else ""
            counts = self._part(parts[i]) + total
            total = counts[-1] if len(counts) else total
            if special:  # until it is complete, its characters are ordinary text
                partial = self._part(parts[i] + special[:-1])[len(parts[i]) :] + (found[-1][-1])
                total += 1
                counts = np.concatenate([counts, partial, [total]])
            found.append(counts) if len(counts) else None
        return np.concatenate(found)


@lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    """The counter of a tokenizer file, built once per Python process."""
    return PrefixCounter(path)


def prefix_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, prefix_tokens``: the token count of every prefix of each text, by number of characters."""

    def count(batches):
        counter = prefix_counter(tokenizer)
        for batch in batches:
            counts = [counter.counts(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "prefix_tokens"]
            )

    return keyed_text(docs).mapInArrow(count, "doc_id long, prefix_tokens array<long>")


def token_budget(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Size of each text in tokens, and how much of it fits into ``limit`` tokens.

    ``doc_id, n_bytes, n_tokens, over_limit, fitting_chars``; the last is the length in
    characters of the longest prefix of at most ``limit`` tokens. A missing text counts
    as empty: no tokens. Repeated rows each give a row.
    """

    def measure(batches):
        counter = prefix_counter(tokenizer)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            rows = []
            for text in texts:
                counts = counter.counts(text)
                total = int(counts[-1])
                fitting = len(text) if total <= limit else int(np.flatnonzero(counts <= limit)[-1])
                rows.append((len(text.encode()), total, total > limit, fitting))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns[:2], [pa.int64()] * 2), pa.array(columns[2], pa.bool_()),
                 pa.array(columns[3], pa.int64())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"],
            )

    return keyed_text(docs).mapInArrow(
        measure, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long"
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and the part of it that fits into a sequence of 1,024 tokens."""
    return token_budget(documents(spark, root), tokenizer_path("byte_bpe_50k.json"))
