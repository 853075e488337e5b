"""Recognise the licence of files by their notices, and inherit it down the folders."""

from __future__ import annotations

import json
import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names that follow "under the" in notices, by SPDX identifier.
NAMES = {
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "Apache-1.1": "Apache Software License, Version 1.1",
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "EPL-1.0": "Eclipse Public License, version 1.0",
    "EPL-2.0": "Eclipse Public License, version 2.0",
    "GFDL-1.1": "GNU Free Documentation License, version 1.1",
    "GFDL-1.2": "GNU Free Documentation License, version 1.2",
    "GFDL-1.3": "GNU Free Documentation License, version 1.3",
    "GPL-1.0": "GNU General Public License, version 1",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "ISC": "ISC License",
    "LGPL-2.0": "GNU Library General Public License, version 2",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "MIT": "MIT License",
    "MPL-1.1": "Mozilla Public License, version 1.1",
    "MPL-2.0": "Mozilla Public License, v. 2.0",
}
COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
NAMES |= {f"CC-{k}-{v}": f"Creative Commons {name} {v}" for k, name in COMMONS.items() for v in ("2.0", "2.5", "3.0", "4.0")}
# Passages that only the licence texts themselves have.
PASSAGES = [
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-2-Clause", "other materials provided with the distribution. This software is provided by the copyright holders and contributors"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("Artistic-1.0", "The intent of this document is to state the conditions under which a Package may be copied"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("GFDL-1.1", "GNU Free Documentation License Version 1.1, March 2000"),
    ("GFDL-1.2", "GNU Free Documentation License Version 1.2, November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    ("GPL-1.0", "GNU General Public License Version 1, February 1989"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    (
        "PSF-2.0",
        "This License Agreement is between the Python Software Foundation (PSF), and the Individual or Organization (Licensee) "
        "accessing and otherwise using this software (Python) in source or binary form and its associated documentation",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]
NOTICE_TEXT = r"(?i)licen[sc]e|permission|redistribution|creative commons|\bunder\b.{0,20}(?:\bcc\b|gpl|mpl|apache)|public domain"
LICENSE_FILE = r"(?i)^(licen[sc]e|copying)([.-].*)?$"
LEAST_COSINE = 0.6
TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
TAG = "spdx-license-identifier"
# Spellings made alike, in lower case: GPLv3 and GPL-3, v. 2 and version 2, 2.0 and 2, CC BY and CC-BY.
ALIKE = [
    (r"licence", "license"),
    (r"(?<=gpl)[\s,-]*(?:v(?:ersion|\.)?)?[\s-]*(?=\d)", "-"),
    (r"\bv(?:ersion|\.)?\s*(?=\d)", "version "),
    (r"(?<=\bcc)\s+(?=by\b)", "-"),
    (r"(?<=\bcc-by)((?:-[a-z]{2})*)\s+(?=\d)", "{1}-"),
    (r"(?<=\d)(?:\.0)+(?![\d.]*\d)", ""),
    (r"(?<=\d)(?:-only\b|-or-later\b|\+)", ""),
]
# A version may stand this many terms before or after the words that are compared.
NEAR = 4
# Words that turn a notice into its opposite when one of the few terms before it.
DENIALS = ["not", "never", "nor", "neither", "isn", "wasn", "aren", "longer"]
DENIED = 3


def _terms(text: str) -> list[str]:
    text = text.lower()
    for pattern, spelling in ALIKE:
        text = re.sub(pattern, spelling.replace("{1}", r"\1"), text)
    return re.findall(TERM, text)


def _notices() -> list[tuple[str, list[str], list[str], bool]]:
    """(identifier, terms, terms that must be near, whether no version may be near) of every notice."""
    found, bare = [], {}
    versions = lambda terms: [term for term in terms if re.search(r"\d", term)]
    under = lambda title: f"under {'a' if title.startswith('Creative') else 'the'} {title}"
    for name, title in NAMES.items():
        texts = [under(title), f"licensed under {name}", f"under the {name}"]
        if title.startswith("GNU"):
            kind, version = title.split(", version ")
            texts.append(f"under the terms of the {kind} as published by the Free Software Foundation, either version {version} of the License")
        found += [(name, _terms(text), versions(_terms(text)), False) for text in texts]
        unversioned = re.sub(r",? (?:(?i:version|v\.) )?\d\.?\d?$", "", title)
        if unversioned != title:
            bare[unversioned] = re.sub(r"-[\d.]+$", "", name)
    found += [(name, _terms(text), versions(_terms(text)), False) for name, text in PASSAGES]
    found += [(name, [TAG, *_terms(name)], [TAG], False) for name in sorted({name for name, *_ in found})]
    return found + [(name, _terms(under(title)), [], True) for title, name in bare.items()]


_NOTICES = _notices()
_SPREAD = Counter(term for _, term in {(name, term) for name, terms, *_ in _NOTICES for term in terms})
_LICENSES = sorted({name for name, *_ in _NOTICES})
# Weight of a term by how few licences have it; a term of no notice weighs as one of a single licence.
RARE = math.log(1 + len(_LICENSES))
IDF = {term: math.log(1 + len(_LICENSES) / n) for term, n in sorted(_SPREAD.items())}


def _as_rows() -> list[dict]:
    """Every notice with its weights at length 1 and its anchor, its rarest term, by which it is laid on a text."""
    rows = []
    for name, terms, needs, bare in _NOTICES:
        weights = {term: n * IDF[term] for term, n in Counter(terms).items()}
        length = math.sqrt(sum(w * w for w in weights.values()))
        anchor = max(terms, key=lambda term: (IDF[term], len(term)))
        row = {"license": name, "rank": -_LICENSES.index(name), "anchor": anchor, "before": terms.index(anchor), "size": len(terms)}
        rows.append(row | {"needs": needs, "bare": bare, "weights": {term: w / length for term, w in weights.items()}})
    return rows


_ROWS = _as_rows()
_ROW_TYPE = "license string, rank int, anchor string, before int, size int, needs array<string>, bare boolean, weights map<string,double>"
REACH = max(row["size"] for row in _ROWS) + NEAR


def _cosine(window: Column, weights: Column) -> Column:
    idf = F.from_json(F.lit(json.dumps(IDF)), "map<string,double>")
    weighed = F.transform(
        F.array_distinct(window),
        lambda term: F.struct(
            (F.size(F.filter(window, lambda x: x == term)) * F.coalesce(F.try_element_at(idf, term), F.lit(RARE))).alias("w"),
            F.coalesce(F.try_element_at(weights, term), F.lit(0.0)).alias("v"),
        ),
    )
    total = lambda value: F.aggregate(weighed, F.lit(0.0), lambda sum_, x: sum_ + value(x))
    return F.round(total(lambda x: x["w"] * x["v"]) / F.sqrt(total(lambda x: x["w"] * x["w"])), 6)


def match_notices(files: DataFrame) -> DataFrame:
    """``path, license, cosine`` for each file (``path``, ``text``) with words close to a known notice.

    Each notice is laid on the text wherever its rarest term occurs, whatever
    the line breaks, and compared with as many words by the cosine of their
    sparse TF-IDF vectors. A version that a notice names must be near; without
    one the identifier has no version either (``GPL``). A notice right after a
    denial ("not licensed under") does not count. The closest pair decides; ties
    go to the notice that comes first, as a file's own licence stands before those
    of bundled parts, then to the longer one and the identifier that sorts first.
    """
    text = F.lower("text")
    for pattern, spelling in ALIKE:
        text = F.regexp_replace(text, pattern, spelling.replace("{1}", "$1"))
    terms = files.filter(F.col("text").rlike(NOTICE_TEXT)).select("path", F.regexp_extract_all(text, F.lit(f"({TERM})")).alias("terms"))
    anchors = sorted({row["anchor"] for row in _ROWS})
    places = F.filter(F.transform("terms", lambda term, i: F.when(term.isin(anchors), i)), lambda i: i.isNotNull())
    # Only the words around an anchor travel on, not the whole text.
    around = F.transform(
        places,
        lambda i: F.struct(
            F.get("terms", i).alias("anchor"),
            F.least(i, F.lit(REACH)).alias("at"),
            F.slice("terms", F.greatest(i - REACH, F.lit(0)) + 1, F.lit(2 * REACH)).alias("words"),
        ),
    )
    spots = terms.select("path", F.posexplode(F.array_distinct(around)).alias("place", "spot")).select("path", "place", "spot.*")
    notices = F.from_json(F.lit(json.dumps(_ROWS)), f"array<struct<{_ROW_TYPE.replace(' ', ':').replace(',:', ',')}>>")
    laid = spots.select("path", "place", "at", "words", F.explode(F.filter(notices, lambda row: row["anchor"] == F.col("anchor"))).alias("notice"))
    begin = F.greatest(F.col("at") - F.col("notice.before"), F.lit(0))
    first = F.greatest(begin - NEAR, F.lit(0))
    near = F.slice("words", first + 1, begin - first + F.col("notice.size") + NEAR)
    since = F.greatest(begin - DENIED, F.lit(0))
    denied = F.arrays_overlap(F.slice("words", since + 1, begin - since), F.array(*map(F.lit, DENIALS)))
    laid = laid.filter(~denied).select("path", "place", "notice", F.slice("words", begin + 1, F.col("notice.size")).alias("window"), near.alias("near"))
    versions = F.exists("near", lambda term: term.rlike(r"^\d(\.\d)?$"))
    fits = (F.size(F.array_except("notice.needs", "near")) == 0) & ~(F.col("notice.bare") & versions)
    cosine = _cosine(F.col("window"), F.col("notice.weights")).alias("cosine")
    scored = laid.filter(fits).select("path", cosine, (-F.col("place")).alias("early"), "notice.size", "notice.rank", "notice.license")
    best = scored.filter(F.col("cosine") >= LEAST_COSINE).groupBy("path").agg(F.max(F.struct("cosine", "early", "size", "rank", "license")).alias("best"))
    return best.select("path", "best.license", "best.cosine")


def scan_licenses(files: DataFrame) -> DataFrame:
    """``path, license, cosine, inherited_from`` for every distinct path of ``files`` (``path``, ``text``).

    A file with a notice has that licence. Any other file takes the one of the
    nearest folder, its own or one above, that holds a licence file (LICENSE,
    COPYING and the like) with a notice; ``inherited_from`` names the folder,
    ``""`` being the top. Files without either get null. Rows that repeat a
    path count as one file; a null path or text has no notice, and a null path
    no folder. Other columns are ignored.
    """
    rows = files.select("path", "text")
    folder = lambda path: F.regexp_replace(path, r"(^|/)[^/]*$", "")
    own = match_notices(rows)
    paths = rows.select("path").distinct().withColumn("folder", folder(F.col("path")))
    holders = own.filter(F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILE)).withColumn("above", folder(F.col("path")))
    choice = F.max(F.struct("cosine", "license", "path"))
    holders = holders.groupBy("above").agg(choice["license"].alias("held"))
    parts = F.split("folder", "/")
    upward = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    # Folders are far fewer than files, so ancestors are looked up once per folder.
    above = paths.select("folder").distinct().select("folder", F.explode(F.array_distinct(upward)).alias("above"))
    nearest = above.join(holders, "above").groupBy("folder").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "held")).alias("near"))
    joined = paths.join(own, "path", "left").join(nearest, "folder", "left")
    inherited = F.when(F.col("license").isNull(), F.col("near.above"))
    return joined.select("path", F.coalesce("license", "near.held").alias("license"), "cosine", inherited.alias("inherited_from"))
