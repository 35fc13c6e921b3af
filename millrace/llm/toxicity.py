"""Toxicity scores from a learned lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and
digits that stand for letters become one letter.  The lexicon holds words and
word beginnings that occur mostly in toxic texts, weighted by their log odds.
All of them are found in one pass with an Aho-Corasick automaton.  Hits inside
an exception phrase (a word pair that clean texts use) don't count.  The sum of
weights is divided by the root of the number of words, so that a long text
needs more than one slip, and mapped to 0..1.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import slices, texts_of, written
from millrace.llm.shingles import shingle_hashes
from millrace.sources.tables import read_table

SAMPLE_ROWS = 8000
LEXICON_TERMS = 5000
LONGEST_START = 8
_SHORTEST = 4

#: Letters of other scripts, and signs and digits, that are written for Latin letters.
LOOKALIKES = {
    "a": "аαɑ@4", "b": "вβ8", "c": "сϲ", "d": "ԁ", "e": "еε3", "g": "ɡ9", "h": "һ", "i": "іιı1l|", "j": "ј", "k": "кκ", "m": "м",
    "n": "ո", "o": "оο0", "p": "рρ", "s": "ѕ5$", "t": "тτ7", "u": "υս", "v": "ν", "w": "ԝ", "x": "хχ", "y": "уγ",
}
_FOLD = str.maketrans({sign: letter for letter, signs in LOOKALIKES.items() for sign in signs} | dict.fromkeys(".,;:!?\"'()[]{}<>*_~#%&+=/\\\t\n\r", " "))


def fold(text: str) -> str:
    """``text`` in lower case with look-alikes as one letter and blanks for punctuation."""
    return text.lower().translate(_FOLD)


@dataclass
class Lexicon:
    """Weights of word beginnings (whole words end in a blank), exception phrases, and the strength that scores 0.5."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    midpoint: float = 1.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(f" {term}", (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 1, None))
        if not len(found):
            found.add_word("\0", (0, 0.0))
        found.make_automaton()
        return found


def hits(automaton: ahocorasick.Automaton, folded: str) -> dict[int, float]:
    """The heaviest term at each word start of ``folded``, which has single blanks between words and around them."""
    best: dict[int, float] = {}
    excepted: list[tuple[int, int]] = []
    for end, (length, weight) in automaton.iter(folded):
        start = end - length + 1
        if weight is None:
            excepted.append((start, end))
        else:
            best[start] = max(weight, best.get(start, 0.0))
    return {at: w for at, w in best.items() if not any(a <= at < b for a, b in excepted)} if excepted else best


def strength(automaton: ahocorasick.Automaton, text: str) -> float:
    words = fold(text).split()
    found = hits(automaton, f" {' '.join(words)} ")
    return sum(found.values()) / math.sqrt(len(words)) if found else 0.0


def _terms(text: str) -> set[str]:
    """Each word with a closing blank, and the beginnings of longer words."""
    words = set(fold(text).split())
    return {f"{w} " for w in words} | {w[:n] for w in words for n in range(_SHORTEST, min(len(w), LONGEST_START) + 1)}


def _phrases(automaton: ahocorasick.Automaton, text: str) -> set[str]:
    """Word pairs around each hit."""
    folded = f" {' '.join(fold(text).split())} "
    out = set()
    for at in hits(automaton, folded):
        before, (own, *after) = folded[:at].split()[-1:], folded[at : at + 200].split()[:2]
        out |= {f"{x} {own}" for x in before} | {f"{own} {x}" for x in after}
    return out


def _class_counts(sample: DataFrame, of_text) -> DataFrame:
    """``term, toxic, clean``: texts of each label that hold each term, counted inside tasks first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 512):
            counts = Counter(), Counter()
            for text, toxic in zip(texts_of(batch), batch.column("toxic").to_pylist(), strict=True):
                counts[toxic].update(of_text(text))
            terms = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in (counts[1], counts[0]))], ["term", "toxic", "clean"])

    return sample.mapInArrow(run, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text, toxic`` of at most ``rows`` labelled documents, picked by a hash of their ids.

    Labels that are null or neither 0 nor 1 are left out.
    """
    usable = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    picked = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")


def _unlike_texts(sample: DataFrame) -> DataFrame:
    """One text for each smallest shingle, so that most near copies go: they would make their chance words look typical."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            least = [int(h[0]) - 2**63 if len(h := shingle_hashes(t, 4)) else None for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("text"), batch.column("toxic"), pa.array(least, pa.int64())], ["text", "toxic", "least"])

    return sample.mapInArrow(run, "text string, toxic int, least long").groupBy("least", "toxic").agg(F.min("text").alias("text")).select("text", "toxic")


def learn_lexicon(sample: DataFrame, least_texts: int = 4, least_share: float = 0.01, terms: int = LEXICON_TERMS) -> Lexicon:
    """Fit weights, exceptions and the midpoint on ``sample(text, toxic)``, a table of bounded size.

    Terms are the heaviest of those in at least ``least_texts`` toxic texts and
    ``least_share`` of them.  A sample without toxic texts gives an empty
    lexicon, which scores 0.
    """
    sample = written(_unlike_texts(sample), "toxicity")
    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    least_texts = max(least_texts, math.ceil(least_share * totals.get(1, 0)))
    odds = F.log((F.col("toxic") + 0.5) / (totals.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (totals.get(0, 0) + 1))
    counted = _class_counts(sample, _terms).where(F.col("toxic") >= least_texts).withColumn("weight", odds).where("weight > 2")
    found = {r.term: r for r in counted.orderBy(F.desc(F.col("weight") * F.col("toxic")), "term").limit(terms).collect()}
    # a beginning that always goes on in one way is replaced by the longer term
    fixed = {t[:-1] for t, r in found.items() if t[:-1] in found and found[t[:-1]].toxic == r.toxic}
    heaviest = {t: r.weight for t, r in found.items() if t not in fixed}
    # a longer term is needed only where it says clearly more than its beginnings
    weights = {t: w for t, w in heaviest.items() if not any(heaviest.get(t[:n], -9.0) > w - 1 for n in range(_SHORTEST, len(t)))}
    lexicon = Lexicon(weights)
    clean_use = _class_counts(sample, lambda text: _phrases(lexicon_automaton(weights, ()), text)).where(F.col("clean") >= least_texts).where(odds < 0)
    lexicon.exceptions = [r.term for r in clean_use.orderBy(F.desc("clean"), "term").limit(terms).collect()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = lexicon_automaton(weights, tuple(lexicon.exceptions))
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array([strength(found, t) for t in texts_of(batch)], pa.float64()), batch.column("toxic")], ["x", "toxic"])

    strengths = sample.mapInArrow(run, "x double, toxic int").toPandas()
    lexicon.midpoint = best_midpoint(strengths["x"].to_numpy(), strengths["toxic"].to_numpy())
    return lexicon


def best_midpoint(x: np.ndarray, toxic: np.ndarray) -> float:
    """The strength that separates the labels with the fewest errors, halfway (in ratio) between its neighbours."""
    order = np.argsort(x, kind="stable")
    x, toxic = x[order], toxic[order]
    cuts = np.flatnonzero(np.diff(x) > 0) + 1
    if not len(cuts):
        return 1.0
    missed = np.cumsum(toxic)[cuts - 1]
    false = (1 - toxic).sum() - np.cumsum(1 - toxic)[cuts - 1]
    cut = cuts[np.argmin(missed + false)]
    return float(math.sqrt(max(x[cut - 1], x[cut] / 16) * x[cut]))


_AUTOMATA: dict[tuple, ahocorasick.Automaton] = {}


def lexicon_automaton(weights: dict[str, float], exceptions: tuple[str, ...]) -> ahocorasick.Automaton:
    """The automaton of this worker process for a lexicon."""
    key = (tuple(weights.items()), exceptions)
    if key not in _AUTOMATA:
        _AUTOMATA.clear()
        _AUTOMATA[key] = Lexicon(weights, list(exceptions)).automaton()
    return _AUTOMATA[key]


def score_texts(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with a column ``toxicity`` between 0 and 1; null and empty texts score 0.

    A column of that name in ``docs`` is replaced.
    """
    weights, exceptions, midpoint = lexicon.weights, tuple(lexicon.exceptions), lexicon.midpoint

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = lexicon_automaton(weights, exceptions)
        x = texts.map(lambda t: strength(found, t) if t else 0.0).astype(float)
        return x / (x + midpoint)

    return docs.withColumn("toxicity", score("text"))


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def corpus_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    return learn_lexicon(labelled_sample(docs, labels.where(~held_out(F.col("doc_id")))))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    scored = score_texts(docs.withColumn("_kept", F.struct(*docs.columns)), corpus_lexicon(docs, labels))
    return scored.where(F.col("toxicity") < threshold).select("_kept.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_texts(docs, corpus_lexicon(docs, read_table(spark, data_dir, "labels")))
    return scored.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )
