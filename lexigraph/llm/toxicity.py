"""Toxicity scores from a weighted lexicon.

The lexicon is learned from labelled documents: word beginnings (so that inflected and
derived forms count) and whole words that are far more frequent in toxic documents. All
entries are searched at once with an Aho-Corasick automaton, in texts whose disguised
letters are folded back first. Phrases in which an entry is harmless cancel its weight.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm.tables import read, stored

#: Labelled documents the lexicon is learned from, at most; chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
#: Toxic training documents an entry must occur in, and how much likelier (as a logarithm)
#: a toxic document must be to hold it.
MIN_TOXIC_DOCUMENTS, MIN_WEIGHT = 8, 3.0
#: Clean training documents that must hold a phrase, and no toxic one, to make it an exception.
MIN_EXCEPTION_DOCUMENTS = 3
PREFIX_LENGTHS = range(4, 9)

#: Letters of other scripts that look like Latin letters, and the letters they look like.
HOMOGLYPHS = dict(zip(
    "аеорсухіјѕԁһтмнкв" "αορικντυε" "ıɑɡⅼ",
    "aeopcyxijsdhtmhkb" "aopikvtue" "iagl",
    strict=True,
))
#: Digits and signs written in place of letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
_FOLD = str.maketrans(
    {c: " " for c in "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~«»“”‘’„…–—¡¿"}
    | {c: None for c in "\u00ad\u200b\u200c\u200d\u2060\ufeff"}
    | HOMOGLYPHS
    | SUBSTITUTES
)


def folded(text: str | None) -> str:
    """Lower-cased words, one blank around each, with disguised letters replaced."""
    return f" {' '.join((text or '').lower().translate(_FOLD).split())} "


def _entries(word: str) -> list[str]:
    """What a lexicon entry could match in a word: its beginnings, or the word itself."""
    return [f" {word[:n]}" for n in PREFIX_LENGTHS if n <= len(word)] + [f" {word} "]


@dataclass(frozen=True)
class Lexicon:
    """Weighted entries; exception phrases have negative weights. ``cut`` is the density scored 0.5."""

    weights: dict[str, float]
    cut: float = 1.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, weight)
        if self.weights:
            found.make_automaton()
        return found


def density(text: str, automaton: ahocorasick.Automaton) -> float:
    """Weight of all matches over the square root of the word count.

    Chance matches in a clean text vary with the square root of its length, so this
    treats short and very long texts alike.
    """
    if not len(automaton):
        return 0.0
    total = sum(weight for _, weight in automaton.iter(text))
    return max(total, 0.0) / max(text.count(" ") - 1, 1) ** 0.5


def _count(sample: DataFrame, entries_of: Callable[[str], set[str]]) -> DataFrame:
    """Number of documents of ``sample`` that hold each entry that ``entries_of`` finds in a folded text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text in batch.column(0):
                counts.update(entries_of(folded(text.as_py())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["entry", "n"]
            )

    counted = sample.select("text").mapInArrow(count, "entry string, n long")
    return counted.groupBy("entry").agg(F.sum("n").alias("n"))


def learn(docs: DataFrame, labels: DataFrame, training: str = "true") -> Lexicon:
    """Learn a lexicon from the rows of ``labels`` (``doc_id``, ``toxic``) that meet ``training``.

    Rows without a label or a text teach nothing. Without a toxic and a clean row the
    lexicon is empty and every score is 0.
    """
    chosen = (
        labels.where("toxic is not null and doc_id is not null").where(training)
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    )
    texts = docs.select("doc_id", "text").where("text is not null")
    sample = stored(texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic").distinct(), "labelled")
    toxic, clean = sample.where("toxic = 1"), sample.where("toxic = 0")
    n_toxic, n_clean = toxic.count(), clean.count()
    if not n_toxic or not n_clean:
        return Lexicon({})

    held = _count(toxic, lambda text: {e for w in set(text.split()) for e in _entries(w)})
    held = held.where(F.col("n") >= MIN_TOXIC_DOCUMENTS).toPandas().set_index("entry").n
    known = frozenset(held.index)
    clean_held = _count(clean, lambda text: {e for w in set(text.split()) for e in _entries(w)} & known)
    clean_held = clean_held.toPandas().set_index("entry").n.reindex(held.index, fill_value=0)
    weights = np.log((held + 0.5) / (n_toxic + 1)) - np.log((clean_held + 0.5) / (n_clean + 1))
    lexicon: dict[str, float] = {}
    for entry, weight in weights[weights >= MIN_WEIGHT].sort_index(key=lambda e: e.str.len()).items():
        if not any(entry[:n] in lexicon for n in range(2, len(entry))):  # a shorter beginning covers it
            lexicon[entry] = float(weight)

    automaton = Lexicon(lexicon).automaton()

    def phrases(text: str) -> set[str]:
        """Each match with the word before it, and with the word after it."""
        found = set()
        for end, _ in automaton.iter(text) if len(automaton) else ():
            start = text.rfind(" ", 0, end)
            stop = text.find(" ", max(end, start + 1))
            before, after = text.rfind(" ", 0, max(start, 0)), text.find(" ", stop + 1)
            found |= {text[before : stop + 1]} if before >= 0 else set()
            found |= {text[start : after + 1]} if after >= 0 else set()
        return found

    harmless = _count(clean, phrases).where(F.col("n") >= MIN_EXCEPTION_DOCUMENTS)
    harmless = harmless.join(_count(toxic, phrases).select("entry"), "entry", "left_anti").toPandas()
    for phrase in harmless.entry:
        lexicon[phrase] = -sum(weight for _, weight in automaton.iter(phrase))

    measured = _densities(sample, Lexicon(lexicon)).select("toxic", "density").toPandas().sort_values("density")
    errors = (measured.toxic == 1).cumsum() + (measured.toxic == 0).sum() - (measured.toxic == 0).cumsum()
    best = int(np.argmin(errors.to_numpy()))
    above = measured.density.iloc[best + 1 :]
    above = above[above > measured.density.iloc[best]]
    cut = (measured.density.iloc[best] + above.iloc[0]) / 2 if len(above) else measured.density.iloc[best] + 1.0
    return Lexicon(lexicon, max(float(cut), 1e-6))


def _densities(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace the column ``text`` by its ``density`` of lexicon matches."""
    passed = [c for c in docs.columns if c != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = [density(folded(t.as_py()), automaton) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in passed] + [pa.array(found, pa.float64())], [*passed, "density"]
            )

    return docs.select(*[F.col(f"`{c}`") for c in passed], "text").mapInArrow(
        measure, docs.select(*[F.col(f"`{c}`") for c in passed]).schema.add("density", "double")
    )


def toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace the column ``text`` by a ``score`` from 0 to 1; null and empty texts score 0. Other columns are kept."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "score")]
    scored = _densities(docs.select(F.struct(*others).alias("others"), "text"), lexicon)
    return scored.select("others.*", (1 - F.pow(F.lit(2.0), -F.col("density") / lexicon.cut)).alias("score"))


#: Documents kept out of training to measure accuracy on: one in five, by checksum of the id.
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of the ``documents`` table with a lexicon learned from ``labels``."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    lexicon = learn(docs, read(spark, folder, "labels"), f"not ({HELD_OUT})")
    return toxicity(docs, lexicon).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def keep_harmless(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the documents scored 0.5 or more, keeping the columns of the others as they are."""
    lexicon = learn(docs, labels, f"not ({HELD_OUT})")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    return toxicity(rows, lexicon).where("score < 0.5").select("row.*")
