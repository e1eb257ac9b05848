"""Licences of files: by their own notices, else by the licence of the nearest directory above.

Passages that speak of a licence or of copyright are compared with notices of common
licences, as sparse vectors of words weighted by how few notices use them; names, versions
and variants must be the same. A directory takes the licence of its licence file or index
page; files without a notice of their own inherit from the nearest directory above them
that has one.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log, sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import documents
from riskloom.sources.tables import materialize

# Names of licence families as they are written in notices, made uniform so that each is one term.
# Longer names stand before those that they contain.
NAMES = [
    ("lgpl", r"(?:gnu\W+)?(?:lesser|library)\W+(?:gnu\W+)?(?:general\W+)?public\W+licen[cs]e|(?:gnu\W+)?lgpl(?=v?\d|\b)"),
    ("agpl", r"(?:gnu\W+)?affero\W+(?:general\W+)?public\W+licen[cs]e|(?:gnu\W+)?agpl(?=v?\d|\b)"),
    ("gpl", r"(?:gnu\W+)?general\W+public\W+licen[cs]e|(?:gnu\W+)?\bgpl(?=v?\d|\b)"),
    ("mpl", r"mozilla\W+public\W+licen[cs]e|\bmpl(?=v?\d|\b)"),
    ("epl", r"eclipse\W+public\W+licen[cs]e|\bepl(?=v?\d|\b)"),
    ("apache", r"apache\W+(?:software\W+)?licen[cs]e|\bapache(?=\W+v?\d)"),
    ("boost", r"boost\W+software\W+licen[cs]e"),
    ("mit", r"\bmit\W+licen[cs]e|\bexpat\W+licen[cs]e"),
    ("cczero", r"\bcc0\b|\bcc\W+zero\b"),
    ("cc", r"creative\W+commons|\bcc(?=\W+by\b)"),
    ("sharealike", r"\bshare\W?alike\b|(?<=by.)sa\b|(?<=by.nc.)sa\b"),
    ("noderivatives", r"\bno\W?deriv(?:ative)?s?(?:\W+works)?\b|(?<=by.)nd\b|(?<=by.nc.)nd\b"),
    ("noncommercial", r"\bnon\W?commercial\b|(?<=by.)nc\b"),
    ("version", r"(?:\bv|(?<=gpl)v)\W*(?=\d)"),
]
NAMES = [(name, re.compile(pattern)) for name, pattern in NAMES]
# Versions that these licences have; other numbers in a notice are dates and addresses.
VERSIONS = {"1.0", "1.1", "2.0", "2.1", "2.5", "3.0", "4.0"}
# What tells licences apart: a notice counts only for a template with just the same of these terms.
TELLING = (VERSIONS | {name for name, _ in NAMES}) - {"version"}
RESERVED = "LicenseRef-All-Rights-Reserved"


def templates() -> list[tuple[str, str]]:
    """Licences with notices by which they are stated, and beginnings of their texts.

    A notice without a version gives the name of the licence alone.
    """
    found = [
        ("MIT", "Released under the MIT License."),
        ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
        ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
        ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
        ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
        ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
        ("Unlicense", "This is free and unencumbered software released into the public domain."),
        ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."), ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
        (RESERVED, "All rights reserved."),
    ]
    gnu = "{} is free software: you can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation, either {} of the License, or (at your option) any later version."
    families = [
        ("GPL", "gpl", ["1.0", "2.0", "3.0"]), ("LGPL", "lgpl", ["2.0", "2.1", "3.0"]), ("AGPL", "agpl", ["1.0", "3.0"]), ("MPL", "mpl", ["1.0", "1.1", "2.0"]),
        ("EPL", "epl", ["1.0", "2.0"]), ("Apache", "apache", ["1.0", "1.1", "2.0"]), ("BSL", "boost", ["1.0"]), ("CC0", "cczero", ["1.0"]),
    ]
    kinds = ["", "noncommercial", "sharealike", "noderivatives", "noncommercial sharealike", "noncommercial noderivatives"]
    short = {"noncommercial": "-NC", "sharealike": "-SA", "noderivatives": "-ND"}
    families += [("CC-BY" + "".join(short[k] for k in kind.split()), f"cc by {kind}", ["1.0", "2.0", "2.5", "3.0", "4.0"]) for kind in kinds]
    for license, name, versions in families:
        for version in ["", *versions]:
            full, numbered = f"{license}-{version}".strip("-"), f"version {version}" if version else ""
            ways = ("This work is licensed under the", "Released under the", "is available under the terms of the", "")
            found += [(full, f"{way} {name} {numbered}") for way in ways]
            if license.endswith("GPL"):
                found += [(full, gnu.format(thing, name, numbered)) for thing in ("This program", "This library")]
            if license == "MPL":
                found.append((full, f"This Source Code Form is subject to the terms of the {name}, v. {version}"))
            if license.startswith("CC-"):
                found.append((full, f"This work is licensed under a {name.replace('by', 'attribution')} {version} International License."))
    return found


# Words of which every notice above has one; other passages can't state a licence.
SPEAKS_OF_LICENSE = re.compile(
    r"(?i)licen[cs]e|permission (?:is|to use)|free software|redistribution and use|unencumbered|rights reserved|\b[al]?gpl|\bmpl|\bcc0|\bcc.by|creative commons")
# An identifier or an expression of several, as the SPDX standard writes them.
IDENTIFIER = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9][\w.+:-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9][\w.+:-]*\)*)*)", re.IGNORECASE)
# Conditions that tell the BSD licences apart stand further down in their texts.
ENDORSE = re.compile(r"(?i)neither\W+the\W+names?\b|endorse\W+or\W+promote")
ADVERTISING = re.compile(r"(?i)all\W+advertising\W+materials")
PASSAGE_END = re.compile(r"\n|(?<=[.!?])\s+")
# A notice can run over so many lines and sentences.
NOTICE_PASSAGES = 6
# Dates in the headings of licence texts say nothing about the licence.
DATE = re.compile(r"(?:\d+ )?\b(?:january|february|march|april|may|june|july|august|september|october|november|december) \d{4}\b")
# Words, and version numbers as a whole.
TERM = re.compile(r"[^\W\d_]+|[0-9]+(?:\.[0-9]+)*")
SIMILAR = 0.6
# What a word weighs that is in no template; those of the templates weigh between 1 and 6.
UNKNOWN = 3.0
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.[a-z]+)?$"


def terms(text: str) -> Counter[str]:
    """Words of a passage in lower case, with uniform names and versions, without other numbers."""
    text = DATE.sub(" ", text.lower())
    for name, pattern in NAMES:
        text = pattern.sub(f" {name} ", text)
    found = Counter(TERM.findall(text))
    numbers = {t: t if "." in t else f"{t}.0" for t in found if t[0].isdigit()}
    counts = Counter({t: n for t, n in found.items() if t not in numbers})
    # A version counts once, also if an address repeats it.
    return counts + Counter({v for t, v in numbers.items() if v in VERSIONS})


class Notices:
    """The templates as unit vectors of weighed terms, by the terms that tell licences apart."""

    def __init__(self, templates: list[tuple[str, str]]):
        words = [terms(text) for _, text in templates]
        holding = Counter(term for own in words for term in own)
        self.rarity = {term: log((len(templates) + 1) / (n + 1)) + 1 for term, n in holding.items()}
        self.vectors: dict[frozenset[str], list[tuple[str, dict[str, float]]]] = {}
        for (name, _), own in zip(templates, words, strict=True):
            self.vectors.setdefault(frozenset(own.keys() & TELLING), []).append((name, self.vector(own)))

    def vector(self, words: Counter[str]) -> dict[str, float]:
        weights = {term: n * self.rarity.get(term, UNKNOWN) for term, n in words.items()}
        norm = sqrt(sum(w * w for w in weights.values())) or 1.0
        return {term: w / norm for term, w in weights.items()}

    def stated(self, text: str) -> tuple[str | None, float | None]:
        """The licence that the text states most clearly, and how similar its notice is to a template.

        An identifier goes before notices, these before mere names without a version, and any licence before reserved rights.
        """
        if not SPEAKS_OF_LICENSE.search(text):
            return None, None
        if identifier := IDENTIFIER.search(text):
            return identifier[1], 1.0
        passages = PASSAGE_END.split(text)
        speaking = [i for i, passage in enumerate(passages) if SPEAKS_OF_LICENSE.search(passage)]
        spans = {(a, b) for i in speaking for a in range(max(0, i - 2), i + 1) for b in range(i + 1, min(a + NOTICE_PASSAGES, len(passages)) + 1)}
        best = (0, 0.0, "")
        for a, b in spans:
            words = terms(" ".join(passages[a:b]))
            telling = frozenset(words.keys() & TELLING)
            if telling in self.vectors:
                own = self.vector(words)
                for name, vector in self.vectors[telling]:
                    similarity = sum(own.get(t, 0.0) * w for t, w in vector.items())
                    if similarity >= SIMILAR:
                        rank = 0 if name == RESERVED else 1 if telling and "mit" not in telling and not telling & VERSIONS else 2
                        best = max(best, (rank, similarity, name))
        _, similarity, name = best
        if name == "BSD-2-Clause" and ENDORSE.search(text):
            name = "BSD-4-Clause" if ADVERTISING.search(text) else "BSD-3-Clause"
        return (name, min(similarity, 1.0)) if name else (None, None)


def stated(files: DataFrame) -> DataFrame:
    """``file, license, similarity``: for each row its columns but ``text``, and what its own text states."""
    file = F.struct(*[c for c in files.columns if c != "text"]).alias("file")

    def run(batches):
        notices = Notices(templates())
        for batch in batches:
            found = [notices.stated(text or "") for text in batch.column("text").to_pylist()]
            names, similar = (pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64())))
            yield pa.RecordBatch.from_arrays([batch.column("file"), names, similar], ["file", "license", "similarity"])

    kind = files.select(file).schema[0].dataType.simpleString()
    return files.select(file, "text").mapInArrow(run, f"file {kind}, license string, similarity double")


def directory(path: Column) -> Column:
    return F.regexp_replace(path, "/[^/]*$", "")


def scan(files: DataFrame) -> DataFrame:
    """``files`` columns but ``text``, with ``license, similarity, inherited_from``.

    ``path`` has directories between slashes; one that ends with a slash is its directory's index.
    Several files may have the same path. Files that neither state nor inherit a licence have nulls.
    """
    own = materialize(stated(files), "stated-licences").withColumn("directory", directory(F.col("file.path")))
    of_directories = own.where(F.col("license").isNotNull() & (F.col("file.path").rlike(LICENSE_FILE) | F.col("file.path").endswith("/")))
    of_directories = of_directories.groupBy(F.col("directory").alias("above")).agg(
        F.max(F.struct("similarity", "license"))["license"].alias("inherited"))
    # Directories are far fewer than files, and each looks for its nearest licence once.
    directories = own.select("directory").where("directory is not null").distinct()
    above = F.expr("transform(sequence(1, size(split(directory, '/'))), n -> substring_index(directory, '/', n))")
    nearest = directories.select("directory", F.explode(above).alias("above")).join(of_directories, "above")
    nearest = nearest.groupBy("directory").agg(F.max(F.struct(F.length("above").alias("length"), "above", "inherited")).alias("nearest"))
    return own.join(nearest, "directory", "left").select(
        *[F.col(f"file.`{c}`") for c in files.columns if c != "text"],
        F.coalesce("license", "nearest.inherited").alias("license"), "similarity",
        F.when(F.col("license").isNull(), F.col("nearest.above")).alias("inherited_from"),
    )


def corpus_files(spark: SparkSession, root: str) -> DataFrame:
    """``path, doc_id, page_id, text``: documents in a directory per source, and web pages by their address, without markup."""
    docs = documents(spark, root).select(
        F.concat_ws("/", F.lit("documents"), F.coalesce("source", F.lit("unknown")), F.col("doc_id").cast("string")).alias("path"),
        "doc_id", F.lit(None).cast("long").alias("page_id"), "text",
    )
    pages = spark.read.parquet(f"{root.rstrip('/')}/pages.parquet").select(
        F.regexp_replace("url", r"^[a-z]+://|[?#].*$", "").alias("path"),
        F.lit(None).cast("long").alias("doc_id"), "page_id", F.regexp_replace("html", "<[^>]*>", "\n").alias("text"),
    )
    return docs.unionByName(pages)


def corpus_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence of every document and web page, stated or inherited."""
    return scan(corpus_files(spark, root))
