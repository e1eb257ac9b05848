"""Finding secrets in texts with many patterns, most of which never look at most texts.

From each pattern follows which three-byte sequences (trigrams) a match must contain. An
inverted index over a block of texts lists the texts of each such trigram; combining
these lists as the pattern demands leaves few texts for the pattern itself. Patterns
without a mandatory trigram are tried on every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from re import _constants as parts
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import documents, whole_text

# A character class with up to this many members, and alternatives up to this number, are spelled out.
SPELLED_CLASS, SPELLED_STRINGS = 8, 64
# Bytes of text that are indexed at a time.
BLOCK_BYTES = 8_000_000


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, and how long its group must be."""

    kind: str
    pattern: str
    flags: int = re.ASCII
    group: int = 0
    shortest: int = 0

    @cached_property
    def regex(self) -> re.Pattern:
        return re.compile(self.pattern, self.flags)

    @cached_property
    def query(self) -> list[list[frozenset[str]]]:
        """What a match contains: all of these, each given as alternatives, each a set of trigrams."""
        found = []
        for strings in mandatory(parser.parse(self.pattern, self.flags)):
            alternatives = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
            if all(alternatives):
                found.append([a for a in sorted(alternatives, key=sorted) if not any(b < a for b in alternatives)])
        return found

    def spans(self, text: str) -> list[tuple[int, int]]:
        return [m.span() for m in self.regex.finditer(text) if len(m[self.group]) >= self.shortest]


# Assignments of credentials, cloud access keys and long hexadecimal strings. A run of
# hexadecimal digits can't be matched in part, so its length may stand in the pattern.
ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    Rule("assign", ASSIGNED, re.ASCII | re.IGNORECASE, 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", shortest=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# A private key reaches to its end line, whatever stands between, unless something else begins
# before. Without an end line it has the headers and the long runs of base64 that follow, and the
# shorter run after them; runs may be apart by line breaks, also escaped ones, quotes and the like.
# Possessive repeats keep the search linear.
KEY_LINE = r"(?:[A-Z]+ )*PRIVATE KEY-----"
BREAK = r"""(?:\\+[nrt]?|[\s"'+,>\#*|])*+"""
PRIVATE_KEY = (
    rf"-----BEGIN {KEY_LINE}(?:"
    rf"(?:[^-]++|-(?!----(?:BEGIN\x20|END {KEY_LINE})))*+-----END {KEY_LINE}"
    rf"|(?:{BREAK}[A-Za-z][A-Za-z0-9-]*+:(?:(?![A-Za-z0-9+/]{{20}})[^\r\n\\])*+)*+"
    rf"(?:{BREAK}[A-Za-z0-9+/]{{20,}}+=*+)++(?:{BREAK}[A-Za-z0-9+/]++=*+)?"
    r")?"
)
# Formats that their issuers document: private keys, repository and chat tokens, signed web tokens.
RULES = (
    *BASE_RULES,
    Rule("private_key", PRIVATE_KEY),
    Rule("repository", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def mandatory(pattern) -> list[set[str]]:
    """Sets of strings of which any match contains one each, in lower case and in order.

    Between neighbouring sets anything may stand; a pattern with one set matches just its strings.
    """
    found: list[set[str]] = [{""}]

    def follow(options: list[set[str]]) -> None:
        joined = {a + b for a in found[-1] for b in options[0]} if options else set()
        if options and len(joined) <= SPELLED_STRINGS:
            found[-1] = joined
            found.extend(options[1:])
        else:
            found.extend([*options, {""}])

    for kind, value in pattern:
        if kind is parts.LITERAL:
            follow([{chr(value).lower()}])
        elif kind is parts.IN and len(value) <= SPELLED_CLASS and all(k is parts.LITERAL for k, _ in value):
            follow([{chr(v).lower() for _, v in value}])
        elif kind is parts.SUBPATTERN:
            follow(mandatory(value[3]))
        elif kind is parts.BRANCH:
            branches = [mandatory(branch) for branch in value[1]]
            follow([set().union(*(b[0] for b in branches))] if all(len(b) == 1 for b in branches) else [])
        elif kind in (parts.MAX_REPEAT, parts.MIN_REPEAT):
            least, most, inner = value
            strings = mandatory(inner)
            if least == 0 and most == 1 and len(strings) == 1:
                follow([strings[0] | {""}])
            else:
                for _ in range(min(least, 3)):
                    follow(strings)
                if most != least or least > 3:
                    follow([])
        elif kind is not parts.AT:
            follow([])
    return found


class TrigramIndex:
    """For each trigram that the rules ask for, the numbers of the texts that contain it, letters in either case."""

    def __init__(self, rules: tuple[Rule, ...]):
        wanted = sorted({t for rule in rules for part in rule.query for option in part for t in option})
        self.codes = {t: int.from_bytes(t.encode(), "big") for t in wanted if t.isascii()}
        self.asked = np.zeros(1 << 24, bool)
        self.asked[list(self.codes.values())] = True
        self.lower = np.arange(256, dtype=np.int32)
        self.lower[65:91] += 32
        self.postings: dict[int, set[int]] = {}

    def build(self, texts: list[bytes]) -> None:
        data = self.lower[np.frombuffer(b"\0".join([*texts, b"\0\0"]), np.uint8)]
        codes = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
        places = np.flatnonzero(self.asked[codes])
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        owners = np.searchsorted(starts, places, "right") - 1
        self.postings = {code: set() for code in self.codes.values()}
        for code, owner in set(zip(codes[places].tolist(), owners.tolist(), strict=True)):
            self.postings[code].add(owner)

    def candidates(self, rule: Rule, count: int) -> list[int]:
        """Texts that may match: intersections of trigrams, joined over alternatives, intersected over parts."""
        found = None
        for part in rule.query:
            options = [set.intersection(*(self.postings[self.codes[t]] for t in option)) for option in part]
            texts = set().union(*options)
            found = texts if found is None else found & texts
        return list(range(count)) if found is None else sorted(found)


def blocks(texts: list[str]):
    """Neighbouring texts of up to BLOCK_BYTES together, or a single longer one."""
    block, size = [], 0
    for text in texts:
        data = text.encode()
        if block and size + len(data) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((text, data))
        size += len(data)
    if block:
        yield block


def find_spans(texts: list[str], index: TrigramIndex, rules: tuple[Rule, ...]) -> list[list[dict]]:
    """All secrets of each text by start, then in the order of the rules."""
    found: list[list[dict]] = []
    for block in blocks(texts):
        index.build([data for _, data in block])
        spans: list[list[tuple[int, int, int]]] = [[] for _ in block]
        for order, rule in enumerate(rules):
            for i in index.candidates(rule, len(block)):
                spans[i] += [(start, order, end) for start, end in rule.spans(block[i][0])]
        found += [[{"kind": rules[o].kind, "start": s, "end": e} for s, o, e in sorted(own)] for own in spans]
    return found


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` columns in a struct ``document``, and ``secrets``: an array of (kind, start, end) in characters.

    A missing or empty text has no secrets. Repeated rows each give a row.
    """
    kind = f"document {docs.select(F.struct(*docs.columns)).schema[0].dataType.simpleString()}"

    def run(batches):
        index = TrigramIndex(rules)
        for batch in batches:
            spans = find_spans(batch.column("text").to_pylist(), index, rules)
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(spans, SPANS)], ["document", "secrets"])

    rows = docs.select(F.struct(*docs.columns).alias("document"), whole_text().alias("text"))
    return rows.mapInArrow(run, f"{kind}, secrets array<struct<kind string, start long, end long>>")


def without_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; ``n_chars`` follows. Other texts stay as they are."""
    found = scan(docs, rules)
    text = F.col("document.text")
    # Walks along the spans; one that starts within an earlier one only extends what is cut.
    cut = F.aggregate(
        "secrets",
        F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end")),
        lambda done, span: F.when(span["end"] <= done["end"], done).otherwise(
            F.struct(
                F.when(
                    (span["start"] >= done["end"]),
                    F.concat(done["text"], F.substring(text, done["end"] + 1, span["start"] - done["end"]), F.lit(mask)),
                ).otherwise(done["text"]).alias("text"),
                span["end"].alias("end"),
            )
        ),
        lambda done: F.concat(done["text"], F.substring(text, done["end"] + 1, F.length(text))),
    )
    masked = found.select("document", F.when(F.size("secrets") > 0, cut).otherwise(text).alias("masked"))
    lengths = {"n_chars": F.when(F.col("document.text").eqNullSafe(F.col("masked")), F.col("document.n_chars"))
               .otherwise(F.length("masked")).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    changed = {"text": F.col("masked")} | lengths
    return masked.select(*[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(*kinds: str) -> Column:
    return F.filter("secrets", lambda span: span["kind"].isin(*kinds))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their places, and the places of all kinds."""
    found = scan(documents(spark, root).select("doc_id", "text").withColumn("text", whole_text()))
    counts = [F.size(of_kinds(rule.kind)).cast("long").alias(f"n_{rule.kind}") for rule in BASE_RULES]
    base = of_kinds(*(rule.kind for rule in BASE_RULES))
    return found.select("document.doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))
