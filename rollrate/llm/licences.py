"""Licence notices in documents, by family.

Paragraphs that mention licensing are scored by a sparse logistic regression
over their words and word pairs. It learns from texts of notices, from the names
of licences in usual wordings, and from ordinary sentences with the same words,
which are a class of their own, ``unknown``. Every fourth wording and ordinary
sentence is held out first: on these the scores are turned into probabilities
that hold, and the least probability is chosen at which a family is named. A
family is confirmed when the paragraph holds the licence's name in a usual
wording, or most word pairs of one of the family's texts.

Training takes about a second on the driver and its data are below. Scanning uses
built-in functions in one pass, without a shuffle, and reads whole texts.
Paragraphs are lines, but a notice wrapped over several lines is one paragraph: a
line goes on in the next one when the words on both sides of the break follow
each other in a text of a notice and no sentence ends there. Null and empty
texts have none. Repeated rows are judged each for itself.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollrate.llm.columns import packed, quoted, unpacked

# How notices of each family usually read; numbers are left out.
TEMPLATES = {
    "agpl": [
        "licensed under the gnu affero general public license version",
        "free software under the terms of the gnu affero general public license",
        "released under the agpl",
    ],
    "apache": [
        "licensed under the apache license version",
        "released under the apache license",
        "you may not use this file except in compliance with the license apache",
        "spdx license identifier apache",
    ],
    "bsd": [
        "released under the bsd license",
        "licensed under the clause bsd license",
        "redistribution and use in source and binary forms with or without modification are permitted",
        "use of this source code is governed by a bsd style license",
    ],
    "creative-commons": [
        "licensed under cc by nc",
        "licensed under cc by sa",
        "licensed under cc by",
        "this work is licensed under a creative commons attribution license",
        "released under creative commons zero",
    ],
    "eclipse": ["this program and the accompanying materials are made available under the terms of the eclipse public license"],
    "gpl": [
        "this work is licensed under the gnu general public license version",
        "free software you can redistribute it and or modify it under the terms of the gnu general public license",
        "released under the gpl",
        "licensed under the gnu gpl version or later",
    ],
    "lgpl": [
        "licensed under the gnu lesser general public license version",
        "released under the lgpl",
    ],
    "mit": [
        "released under the mit license",
        "licensed under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "spdx license identifier mit",
    ],
    "mpl": [
        "this source code form is subject to the terms of the mozilla public license",
        "released under the mozilla public license version",
    ],
    "public-domain": [
        "this is free and unencumbered software released into the public domain",
        "released into the public domain",
    ],
    "unknown": [
        "all rights reserved copyright by the author",
        "licensed under the terms of the agreement with the company",
        "you need a driving license to rent a car",
        "the license fee is due every month",
        "released under license from the publisher",
        "permission was granted by the owner of the building",
        "this work is copyright of its public owner",
        "the software comes with a warranty of two years",
        "a general version of the text under license",
    ],
}
# Names of licences as running text has them, without numbers.
LICENCES = {
    "agpl": ["gnu affero general public license", "gnu agpl", "agpl", "agpl license"],
    "apache": ["apache license", "apache software license", "apache public license"],
    "bsd": ["bsd license", "clause bsd license", "new bsd license", "modified bsd license", "simplified bsd license"],
    "creative-commons": [
        "creative commons attribution license", "creative commons attribution sharealike license", "creative commons attribution noncommercial license",
        "creative commons license", "creative commons zero license", "cc by", "cc by sa", "cc by nc", "cc by nc sa", "cc by nd",
    ],
    "eclipse": ["eclipse public license", "epl license", "eclipse public license v"],
    "gpl": ["gnu general public license", "gnu gpl", "gpl", "gpl license", "gpl v"],
    "lgpl": ["gnu lesser general public license", "gnu lgpl", "lgpl", "lgpl license", "gnu library general public license"],
    "mit": ["mit license", "mit open source license", "mit x license"],
    "mpl": ["mozilla public license", "mpl license", "mozilla public license v"],
    "public-domain": ["public domain dedication", "unlicense"],
}
WORDINGS = [
    "licensed under the {}", "released under the {}", "available under the {}", "distributed under the {}", "published under the {} version",
    "made available under the terms of the {}", "distributed under the terms of the {}", "subject to the terms of the {}", "you may use it under the {}",
    "this work is licensed under a {}", "this program is free software under the {}", "this software is provided under the {}",
    "the code is under the {}", "spdx license identifier {}", "see the {} for more details", "licensed under {}", "available under {}", "released under {}",
]
# Ordinary sentences that share words with notices.
ORDINARY = [
    "she lost her {} on the way to work", "the {} was mentioned in the report", "they talked about the {} all evening", "he wrote a book about the {}",
    "a {} is needed in this country", "the price of the {} went up", "without a {} you may not enter", "the city issued a new {} last year",
    "under the {} there was a note", "the terms of the {} were not made public",
]
THINGS = [
    "driving license", "fishing license", "license plate", "license agreement", "license fee", "copyright law", "copyright notice of the publisher",
    "permission of the owner", "general public", "apache helicopter", "artist and her creative work", "eclipse of the sun", "mit professor", "mozilla browser",
    "warranty of the product", "public library", "domain name", "software company", "attribution of the painting", "broadcasting license", "free version",
]
# Paragraphs with none of these are not scored. Every template holds one.
MENTIONS = ["licen", "copyright", "©", "permission", "redistribut", "public domain", "spdx", "rights reserved", "warrant", "creative commons"]
# These count as whole words only, with or without a version.
NAMES = ["gpl", "agpl", "lgpl", "cc0", "cc by", "cc-by", *[f"under {the}{name}" for the in ("", "the ") for name in ("apache", "bsd", "mit", "mpl", "mozilla")]]
CONFIRMING = 0.6  # of a text's word pairs
FALSE_ALARMS = 0.01  # of held-out ordinary sentences, at most


def terms(text: str) -> list[str]:
    words = text.split()
    return sorted({*words, *(f"{a} {b}" for a, b in zip(words, words[1:], strict=False))})


@dataclass(frozen=True)
class Model:
    """Weights of each term by family, biases, and the least probability at
    which a family is named."""

    families: list[str]
    weights: dict[str, list[float]]
    bias: list[float]
    surest: float


def examples(held_out: bool | None) -> list[tuple[str, str]]:
    """(family, text) to learn from, or those held out; all of them for None."""
    kept = lambda k: held_out is None or (k % 4 == 1) == held_out
    named = [(family, wording.format(name)) for k, wording in enumerate(WORDINGS) if kept(k) for family, names in LICENCES.items() for name in names]
    plain = [("unknown", sentence.format(thing)) for k, sentence in enumerate(ORDINARY) if kept(k) for thing in THINGS]
    return named + plain + ([] if held_out else [(family, text) for family, texts in TEMPLATES.items() for text in texts])


@cache
def trained() -> Model:
    """Scores are divided by a common factor, fitted on held-out examples, and
    the least probability follows from them."""
    families = list(TEMPLATES)
    unseen = examples(held_out=True)
    known, weights, bias = _fitted(examples(held_out=False), families)
    odds = _features(unseen, known) @ weights + bias
    right = np.array([families.index(family) for family, _ in unseen])
    factor = min(np.arange(0.5, 5, 0.1), key=lambda f: -np.log(_shares(odds / f)[np.arange(len(right)), right]).mean())
    shares, ordinary = _shares(odds / factor), right == families.index("unknown")
    alarms = np.delete(shares, families.index("unknown"), axis=1).max(axis=1)[ordinary]
    surest = max(0.5, float(np.quantile(alarms, 1 - FALSE_ALARMS)))

    known, weights, bias = _fitted(examples(held_out=None), families)
    sparse = {term: np.round(weights[k] / factor, 4).tolist() for term, k in known.items() if np.abs(weights[k]).max() > 0.05}
    return Model(families, sparse, (bias / factor).tolist(), surest)


def _fitted(rows: list[tuple[str, str]], families: list[str], rounds: int = 300, decay: float = 0.0005) -> tuple[dict[str, int], np.ndarray, np.ndarray]:
    known = {term: k for k, term in enumerate(sorted({term for _, text in rows for term in terms(text)}))}
    data, wanted = _features(rows, known), np.eye(len(families))[[families.index(family) for family, _ in rows]]
    # A family counts the same, however many examples it has.
    share = (1 / wanted.sum(axis=0))[wanted.argmax(axis=1), None] / len(families)
    weights, bias = np.zeros((len(known), len(families))), np.zeros(len(families))
    for _ in range(rounds):
        error = (_shares(data @ weights + bias) - wanted) * share
        weights -= 4 * (data.T @ error + decay * weights)
        bias -= error.sum(axis=0)
    return known, weights, bias


def _features(rows: list[tuple[str, str]], known: dict[str, int]) -> np.ndarray:
    data = np.zeros((len(rows), len(known)))
    for row, (_, text) in zip(data, rows, strict=True):
        row[[known[term] for term in terms(text) if term in known]] = 1
    return data


def _shares(odds: np.ndarray) -> np.ndarray:
    found = np.exp(odds - odds.max(axis=1, keepdims=True))
    return found / found.sum(axis=1, keepdims=True)


def licence_notices(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per paragraph of ``docs`` that mentions licensing: the columns of
    ``docs``, ``paragraph`` (number of its first line, from 0), ``notice``
    (its text), ``family``, ``probability`` and ``confirmed``."""
    model = trained()
    rows = packed(docs, text=F.col(quoted(text)).cast("string"))
    lines = rows.where(_mentions("text")).select("row", F.inline(_paragraphs(F.split("text", "\n"))))
    words = F.array_remove(F.split(F.replace(F.lower(F.regexp_replace("notice", r"[^\p{L}]+", " ")), F.lit("licence"), F.lit("license")), " "), "")
    split = lines.where(_mentions("notice")).withColumn("words", words)
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    split = split.withColumn("terms", F.array_distinct(F.concat("words", pairs)))
    odds = split.withColumn("odds", _odds(model))
    total = F.aggregate("odds", F.lit(0.0), lambda so_far, x: so_far + F.exp(x))
    best = F.array_max("odds")
    named = F.element_at(F.array(*map(F.lit, model.families)), F.array_position("odds", best).cast("int"))
    scored = odds.withColumn("probability", F.exp(best) / total).withColumn("family", F.when(F.col("probability") >= model.surest, named).otherwise("unknown"))
    return unpacked(scored.withColumn("confirmed", _confirmed()), "paragraph", "notice", "family", "probability", "confirmed")


def _paragraphs(lines: Column) -> Column:
    """Structs of ``paragraph`` and ``notice``, with wrapped notices joined."""
    pairs = sorted({t for family, texts in TEMPLATES.items() if family != "unknown" for text in texts for t in terms(text) if " " in t})
    last = lambda line: F.regexp_extract(line, r"(\p{L}++)[^\p{L}.!?]*$", 1)
    first = lambda line: F.regexp_extract(line, r"^[^\p{L}]*(\p{L}+)", 1)
    goes_on = lambda line, after: F.coalesce(F.lower(F.concat_ws(" ", last(line), first(after))).isin(pairs), F.lit(False))

    def joined(lines: Column) -> Column:
        wrapped = F.zip_with(lines, F.slice(lines, F.lit(2), F.size(lines)), goes_on)
        ends = F.filter(F.transform(wrapped, lambda on, k: F.when(~on, k + 1)), lambda end: end.isNotNull())
        return _let(ends, lambda ends: F.transform(ends, lambda end, k: _paragraph(lines, F.when(k > 0, F.get(ends, k - 1)).otherwise(0), end)))

    return _let(lines, joined)


def _paragraph(lines: Column, start: Column, end: Column) -> Column:
    return F.struct(start.alias("paragraph"), F.array_join(F.slice(lines, start + 1, end - start), "\n").alias("notice"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also inside lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _mentions(text: str) -> Column:
    lower = F.lower(F.replace(text, F.lit("\n"), F.lit(" ")))
    holds = lambda words: reduce(or_, [lower.contains(word) for word in words])
    return holds(MENTIONS) | (holds(NAMES) & lower.rlike(rf"\b(?:{'|'.join(NAMES)})(?:v?\d+)?\b"))


def _odds(model: Model) -> Column:
    """One sum of weights for each family. A term is looked up once for all."""
    known = F.create_map(*[F.lit(x) for item in model.weights.items() for x in item])
    found = F.filter(F.transform("terms", lambda term: F.element_at(known, term)), lambda weights: weights.isNotNull())
    return F.aggregate(found, F.lit(model.bias), lambda so_far, weights: F.zip_with(so_far, weights, lambda a, b: a + b))


def _confirmed() -> Column:
    """Whether the paragraph names a licence of its family in a usual wording, or
    holds most word pairs of one of the family's texts."""
    text = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    openings = sorted({wording.split("{}")[0].split()[-1] for wording in WORDINGS})
    found = []
    for family, names in LICENCES.items():
        phrase = "|".join(sorted(names, key=len, reverse=True))
        found.append((F.col("family") == family) & text.rlike(f" (?:{'|'.join(openings)}) (?:{phrase}) "))
    for family, texts in TEMPLATES.items():
        if family != "unknown":
            for pairs in ([t for t in terms(text) if " " in t] for text in texts):
                shared = F.size(F.array_intersect("terms", F.array(*map(F.lit, pairs))))
                found.append((F.col("family") == family) & (shared >= CONFIRMING * len(pairs)))
    return reduce(or_, found)
