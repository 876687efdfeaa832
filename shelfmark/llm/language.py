"""Tell the language of whole texts: first its family, then the language within the family.

Features are the square roots of the shares of hashed byte triples, so that
every text has length one. One linear support vector machine per pair of
families decides the family by votes, and one per pair of its languages decides
the language. The machines are fitted on a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

FEATURES = 4096
UNKNOWN = "und"
#: Close relatives among common languages; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "pl", "ru", "sk", "uk"),
}
BLANKS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def has_letter(text: str) -> bool:
    """Whether any character is a letter; number signs such as ½ are none."""
    return any(map(str.isalpha, text))


def features(text: str) -> np.ndarray:
    """The share of each hashed byte triple in the lower-cased text, as a square root; all that is no letter counts as a blank."""
    b = np.frombuffer(f" {text.lower()} ".encode().translate(BLANKS), np.uint8).astype(np.uint32)
    triples = ((b[:-2] * 65_599 + b[1:-1]) * 65_599 + b[2:]) * np.uint32(2_654_435_761) >> np.uint32(20)
    return np.sqrt(np.bincount(triples, minlength=FEATURES) / len(triples), dtype=np.float32)


def separate(x: np.ndarray, positive: np.ndarray, steps: int = 300, decay: float = 1e-4) -> np.ndarray:
    """A linear support vector machine (squared hinge loss, both sides weighing alike), by accelerated gradient steps."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum()).astype(np.float32)
    w = ahead = np.zeros(x.shape[1] + 1, np.float32)  # the offset comes last
    for k in range(steps):
        pull = share * y * np.maximum(0, 1 - y * (x @ ahead[:-1] + ahead[-1]))
        step = ahead - 0.2 * (decay * ahead - 2 * np.append(x.T @ pull, pull.sum()))
        w, ahead = step, step + k / (k + 3) * (step - w)
    return w


@dataclass(frozen=True)
class Votes:
    """One machine per pair of classes."""

    classes: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, names: np.ndarray) -> Votes:
        classes = tuple(sorted(set(names)))
        pairs = [np.isin(names, pair) for pair in combinations(classes, 2)]
        machines = [separate(x[rows], names[rows] == a) for rows, (a, _) in zip(pairs, combinations(classes, 2))]
        return cls(classes, np.array(machines, np.float32).reshape(len(pairs), x.shape[1] + 1))

    def decide(self, x: np.ndarray) -> tuple[str, float]:
        """The class with most votes, ties broken by margins, and its narrowest win squashed to 0..1."""
        margins = self.weights[:, :-1] @ x + self.weights[:, -1]
        wins = {c: [] for c in self.classes}
        for (a, b), m in zip(combinations(self.classes, 2), margins.tolist()):
            wins[a].append(m)
            wins[b].append(-m)
        best = max(self.classes, key=lambda c: (sum(m > 0 for m in wins[c]), sum(wins[c])))
        return best, float(1 / (1 + np.exp(-4 * min(wins[best], default=np.inf))))


@dataclass(frozen=True)
class LanguageModel:
    """The machines between families and, by family, those between its languages."""

    families: Votes
    languages: dict[str, Votes]

    def tell(self, text: str | None) -> tuple[str, float]:
        """Language and confidence; ``und`` and 0 for a null text, one without letters, or a model that learned nothing."""
        if not text or not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        x = features(text)
        family, sure = self.families.decide(x)
        language, surer = self.languages[family].decide(x)
        return language, sure * surer


def fit_languages(
    labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", per_language: int = 1_000, families: dict = FAMILIES
) -> LanguageModel:
    """Fit on about ``per_language`` whole texts of each language, picked by a hash of their key.

    Rows without text, letters or label teach nothing.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL")
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel(Votes((), np.empty((0, FEATURES + 1))), {})
    share = F.create_map(*[F.lit(v) for name, n in counts.items() for v in (name, per_language / n)])
    picked = F.pmod(F.xxhash64("key", F.lit("sample")), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000

    @pandas_udf("binary")
    def measured(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda t: features(t).astype(np.float16).tobytes() if t and has_letter(t) else None)

    sample = [r for r in rows.where(picked).select("lang", measured("text").alias("x")).collect() if r.x]
    if not sample:
        return LanguageModel(Votes((), np.empty((0, FEATURES + 1))), {})
    names = np.array([r.lang for r in sample])
    x = np.frombuffer(b"".join(r.x for r in sample), np.float16).reshape(len(sample), FEATURES).astype(np.float32)
    del sample
    family = {language: name for name, members in families.items() for language in members}
    kinds = np.array([family.get(n, n) for n in names])
    return LanguageModel(Votes.fit(x, kinds), {k: Votes.fit(x[kinds == k], names[kinds == k]) for k in sorted(set(kinds))})


def language_of(text: str | Column, model: LanguageModel) -> Column:
    """``lang_pred`` and ``score`` of a text column, as a struct."""

    @pandas_udf("lang_pred string, score double")
    def told(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([model.tell(t) for t in batch], columns=["lang_pred", "score"])

    return told(text)
