"""Language identification with a blended-spectrum string kernel.

Two passages are as similar as the number of 1-, 2- and 3-letter grams that
both hold, counting presence only, divided by the geometric mean of their own
numbers of grams. A kernel ridge regression, one-versus-rest, is trained on
the similarities to a set of landmark passages (Nyström approximation).

The kernel is a product of presence vectors, so landmarks and regression
weights fold into one matrix of grams by languages. Whole texts are scored in
passages: one matrix product for each batch of passages, then a mean over a
document's passages weighted by their letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctph_spark.llm.batches import by_text
from ctph_spark.llm.common import table

#: Grams are hashed to this many places.
PLACES = 1 << 13
#: Letters in a passage.
PASSAGE = 2000
#: Passages that are scored with one matrix product.
TOGETHER = 256
UNDETERMINED = "und"

_LETTERS = np.array([chr(c).isalpha() for c in range(0x110000)])


def presence(passages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Which grams each passage holds (a row of zeros and ones), and its number of letters.

    Case is ignored, and every character that is not a letter counts as a
    space.
    """
    folded = [p.lower() for p in passages]
    codes = np.frombuffer("".join(folded).encode("utf-32-le"), np.uint32)
    row = np.repeat(np.arange(len(folded)), [len(p) for p in folded])
    letter = _LETTERS[codes]
    gram = np.where(letter, codes, 32).astype(np.uint32)
    found = np.zeros((len(passages), PLACES), np.float32)
    flat, base, spread = found.reshape(-1), row * PLACES, np.uint32(2654435769)
    one, held = gram, row
    for n in (1, 2, 3):
        if n > 1:
            gram = gram[:-1] * np.uint32(0x01000193) ^ one[n - 1 :]
            held = row[: len(gram)] == row[n - 1 :]
        else:
            held = letter
        place = (gram * spread) >> np.uint32(32 - PLACES.bit_length() + 1)
        flat[(base[: len(gram)] + place)[held]] = 1
    return found, np.bincount(row[letter], minlength=len(passages))


def _unit(found: np.ndarray) -> np.ndarray:
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # grams by languages

    @classmethod
    def fit(cls, passages: list[str], labels: list[str], landmarks: int = 256, ridge: float = 0.1) -> LanguageModel:
        """Train on labelled passages; the landmarks are spread evenly over them."""
        languages = sorted(set(labels))
        if not languages:
            return cls([], np.zeros((PLACES, 0), np.float32))
        x = _unit(presence(passages)[0]).astype(np.float64)
        marks = x[np.unique(np.linspace(0, len(x) - 1, min(landmarks, len(x))).astype(int))]
        values, vectors = np.linalg.eigh(marks @ marks.T)
        kept = values > 1e-8 * values.max()
        whiten = vectors[:, kept] / np.sqrt(values[kept])
        mapped = x @ marks.T @ whiten
        answers = (np.array(labels)[:, None] == np.array(languages)).astype(np.float64)
        solved = np.linalg.solve(mapped.T @ mapped + ridge * np.eye(mapped.shape[1]), mapped.T @ answers)
        return cls(languages, (marks.T @ whiten @ solved).astype(np.float32))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each whole text and a score from 0 to 1; ``und`` and 0 without letters or languages."""
        passages, owner = [], []
        for n, text in enumerate(texts):
            for start in range(0, len(text or ""), PASSAGE):
                passages.append(text[start : start + PASSAGE])
                owner.append(n)
        sums, letters = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for i in range(0, len(passages), TOGETHER):
            found, count = presence(passages[i : i + TOGETHER])
            of = np.array(owner[i : i + TOGETHER])
            np.add.at(sums, of, _unit(found) @ self.weights * count[:, None])
            np.add.at(letters, of, count)
        if not self.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        best = sums.argmax(axis=1)
        score = np.clip(sums[np.arange(len(texts)), best] / np.maximum(letters, 1), 0, 1)
        return [self.languages[b] if n else UNDETERMINED for b, n in zip(best, letters, strict=True)], np.where(
            letters > 0, score, 0
        ).tolist()


def train_language_model(docs: DataFrame, per_language: int = 400) -> LanguageModel:
    """Fit on one passage from each of at most ``per_language`` labelled documents of every language.

    ``docs`` has (doc_id, text, lang). The documents are chosen by a hash, and
    so is the passage in the document, so all parts of texts are learned from.
    """
    key = F.xxhash64("doc_id", F.length("text"))
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel.fit([], [])
    # a little more than needed by the hash alone, so the exact choice sorts few rows
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, (1.2 * per_language + 50) / n)).otherwise(share)
    start = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.greatest(F.length("text") - PASSAGE + 1, F.lit(1))) + 1
    drawn = known.where(F.pmod(key, F.lit(1 << 30)) < share * (1 << 30)).select(
        "lang", key.alias("key"), F.col("text").substr(start.cast("int"), F.lit(PASSAGE)).alias("passage")
    )
    order = Window.partitionBy("lang").orderBy("key", "passage")
    rows = drawn.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).orderBy("n", "lang").collect()
    return LanguageModel.fit([r.passage for r in rows], [r.lang for r in rows])


def add_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` and ``lang_pred``, ``lang_score`` from the whole ``text``.

    A null text, or one without a letter, is ``und`` with score 0. Columns of
    these names are replaced. Repeated rows are judged alike.
    """
    model = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "lang_score")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text(batches, "text"):
            langs, scores = model.value.predict(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names, "lang_pred", "lang_score"],
            )

    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score")).schema
    for field in schema:
        field.nullable = True
    return docs.mapInArrow(judge, schema)


def held_out() -> Column:
    """A fixed quarter of the documents, by checksum of the id's digits."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, sf_dir, "documents")
    model = train_language_model(docs.where(~held_out()))
    return add_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
