"""Language identification in two steps: the language family, then the language within it.

A linear support vector machine per family tells families apart. Inside a
family every pair of languages has a machine of its own, so closely related
languages are told apart by what differs between just these two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.files import read_table

# Language codes by family; any other code is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "semitic": ("am", "ar", "he", "mt"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayic": ("id", "ms"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
UNDETERMINED = "und"

# Most rows that all machines together learn from, spread evenly over the languages.
TRAINING_ROWS = 8_000
HELD_OUT_FOLDS, HELD_OUT_FOLD = 4, 2
BUCKETS = 2048
STEPS = 150
PENALTY = 1e-4
# Bytes whose buckets are counted at once.
CHUNK = 4_000_000


def has_letter(text: str) -> bool:
    """Whether the text has a letter of any script; figures such as ² and Ⅷ are none."""
    return any(map(str.isalpha, text))


def _letters() -> np.ndarray:
    """Each byte as it enters the counts: letters and bytes above ASCII as they are, the rest as a gap."""
    keep = np.zeros(256, np.uint32)
    keep[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
    keep[128:] = np.arange(128, 256)
    return keep


LETTERS = _letters()


def _letter_counts(text: str) -> np.ndarray:
    """How often each hash bucket holds a run of one, two or three bytes of the lower-cased text."""
    data = LETTERS[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    counts = np.zeros(BUCKETS)
    for at in range(0, len(data), CHUNK):
        a = data[at:at + CHUNK + 2]
        two = a[:-1] * np.uint32(0x9E3779B1) + a[1:] * np.uint32(0x85EBCA77)
        three = two[:-1] + a[2:] * np.uint32(0xC2B2AE3D)
        for runs in (a[:-2] * np.uint32(0x27D4EB2F), two[:-1], three):
            counts += np.bincount((runs ^ (runs >> np.uint32(15))) >> np.uint32(6) & np.uint32(BUCKETS - 1),
                                  minlength=BUCKETS)
    return counts


def letter_profile(text: str) -> np.ndarray:
    """The root of each bucket's share, a vector of length one."""
    counts = _letter_counts(text)
    return np.sqrt(counts / max(1.0, counts.sum())).astype(np.float32)


def _machine(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights, bias last, of a linear machine with squared hinge loss for labels -1 and 1."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    y, share = y.astype(np.float32), share.astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(STEPS):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - np.float32(0.25) * (np.float32(PENALTY) * ahead - 2 * ((share * y * slack) @ x))
        ahead, weights = new + np.float32(step / (step + 3)) * (new - weights), new
    return weights


@dataclass
class LanguageModel:
    """Machines by family and by pair of languages."""

    languages: list[str]
    families: dict[str, np.ndarray]
    pairs: dict[tuple[str, str], np.ndarray]

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and certainty of each text; ``und`` and 0 where it is null or has no letter."""
        out = [(UNDETERMINED, 0.0)] * len(texts)
        rows = [i for i, t in enumerate(texts) if t and has_letter(t)] if self.languages else []
        if not rows:
            return out
        x = np.ones((len(rows), BUCKETS + 1), np.float32)
        for at, i in enumerate(rows):
            x[at, :-1] = letter_profile(texts[i])
        margins = {f: x @ w for f, w in self.families.items()}
        duels = {p: x @ w for p, w in self.pairs.items()}
        for at, i in enumerate(rows):
            family = max(margins, key=lambda f: margins[f][at])
            rivals = [m[at] for f, m in margins.items() if f != family]
            sure = _certainty(margins[family][at] - max(rivals)) if rivals else 1.0
            votes = {code: [] for code in self.languages if FAMILY_OF.get(code, code) == family}
            for (a, b), duel in duels.items():
                if a in votes:
                    votes[a].append(duel[at])
                    votes[b].append(-duel[at])
            best = max(votes, key=lambda c: (sum(v > 0 for v in votes[c]), sum(votes[c])))
            out[i] = best, float(sure * _certainty(2 * min(votes[best], default=np.inf)))
        return out


def _certainty(margin: float) -> float:
    return 1 / (1 + np.exp(-np.clip(2 * margin, -30, 30)))


def fit_language_model(x: np.ndarray, languages: np.ndarray) -> LanguageModel:
    """Fit the machines to letter profiles ``x`` of texts in known ``languages``."""
    codes = sorted(set(languages))
    family = np.array([FAMILY_OF.get(c, c) for c in languages])
    families = {f: _machine(x, np.where(family == f, 1.0, -1.0)) for f in sorted(set(family))}
    pairs = {}
    for a, b in combinations(codes, 2):
        if FAMILY_OF.get(a, a) == FAMILY_OF.get(b, b):
            rows = (languages == a) | (languages == b)
            pairs[a, b] = _machine(x[rows], np.where(languages[rows] == a, 1.0, -1.0))
    return LanguageModel(codes, families, pairs)


def train_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                         max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit a model to about ``max_rows`` rows with a known language, as many of each as there are.

    Rows whose id has a CRC-32 of remainder 2 by 4 are held out. The choice
    follows a hash of the id. Texts without a letter are passed over.
    """
    fold = F.crc32(F.col(id_col).cast("string").cast("binary")) % HELD_OUT_FOLDS
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & (fold != HELD_OUT_FOLD))
    known = known.select(F.col(id_col).alias("id"), F.col(text_col).alias("content"), F.col(lang_col).alias("lang"))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], {}, {})
    each = max(1, max_rows // len(counts))
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, each / n))])
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    @F.pandas_udf("binary")
    def profile(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: letter_profile(t).tobytes() if has_letter(t) else None)

    rows = chosen.select("id", "lang", profile("content").alias("x")).where("x is not null").toPandas()
    if rows.empty:
        return LanguageModel([], {}, {})
    rows = rows.sort_values(["id", "lang"], kind="stable")
    x = np.frombuffer(b"".join(map(bytes, rows["x"])), np.float32).reshape(len(rows), BUCKETS)
    return fit_language_model(x, rows["lang"].to_numpy(str))


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang_pred",
                  score_col: str = "score") -> DataFrame:
    """``docs`` with the predicted language of each whole text and a certainty from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("code string, certainty double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [shared.value.predict(list(texts[at:at + 1000])) for at in range(0, len(texts), 1000)]
            yield pd.DataFrame([row for part in parts for row in part], columns=["code", "certainty"])

    answer = docs.withColumn("_language", predict(F.col(text_col)))
    return answer.withColumns({lang_col: F.col("_language.code"), score_col: F.col("_language.certainty")}).drop("_language")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, tables_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS
    return with_language(docs.select("doc_id", "text"), train_language_model(docs)).select(
        "doc_id", (fold == HELD_OUT_FOLD).alias("held_out"), "lang_pred", "score"
    )
