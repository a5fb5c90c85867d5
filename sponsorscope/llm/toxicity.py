"""Toxicity of texts by a weighted finite-state grammar.

A clause with an insult or a threat is read as a row of word classes. Four small
transducers, each fed with the output of the one before, decide what the clause
does with it: an insult may be denied ("not an idiot"), reported ("he said
idiot"), aimed at someone ("you idiot") or plain, and a threat counts if it meets
a target. Each outcome has a weight; a text's score comes from the outcomes of
all its clauses.

The word lists below are a start. Training adds the word stems that mark toxic
texts in the labelled corpus, whatever its language, and fits the weights.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sponsorscope.llm.sampling import sample_texts
from sponsorscope.llm.words import slices

# English, French, German and Spanish, as whole words.
INSULTS = "idiot moron scum connard abruti ordure arschloch trottel abschaum idiota imbécil escoria".split()
THREATS = "kill hurt destroy strangle tuer frapper détruire töten umbringen verprügeln matar golpear destruir".split()
TARGETS = "you your him her them tu toi vous te du dich euch dir ihn tú ti usted ustedes".split()
NEGATIONS = "not never no isn't nobody pas jamais aucun nicht nie kein keine nunca ningún".split()
REPORTS = "said says called wrote quoted dit disait écrit sagte sagt schrieb nannte dijo dice escribió llamó".split()

OUTCOMES = ("plain", "aimed", "denied", "reported", "threat")
# Log-odds that each outcome adds before any training, and those of a text without any.
PRIOR = np.array([3.0, 4.0, 0.5, 0.5, 3.0])
PRIOR_BIAS = -3.0
ODDS = 20

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.!?;:\n]+")


@dataclass
class Transducer:
    """Rewrites ``reads`` as ``writes`` when ``trigger`` came at most ``reach`` words before, in the same clause."""

    trigger: str
    reads: str
    writes: str
    reach: int

    def run(self, symbols: list[str]) -> list[str]:
        state, out = 0, []  # the state is the number of words for which the trigger still holds
        for symbol in symbols:
            out.append(self.writes if state and symbol == self.reads else symbol)
            state = self.reach if symbol == self.trigger else max(state - 1, 0)
        return out


GRAMMAR = (
    Transducer("negation", "insult", "denied", 3),
    Transducer("report", "insult", "reported", 12),
    Transducer("target", "insult", "aimed", 4),
    Transducer("verb", "target", "threat", 3),
)


@dataclass
class ToxicityModel:
    """Insult stems (matched at the start of words) and the weights of the outcomes."""

    stems: list[str]
    weights: np.ndarray
    bias: float


class Reader:
    """Finds the clauses of a text that may matter and runs the grammar on them."""

    def __init__(self, stems: list[str]) -> None:
        self.classes = {
            **dict.fromkeys(REPORTS, "report"), **dict.fromkeys(NEGATIONS, "negation"),
            **dict.fromkeys(TARGETS, "target"), **dict.fromkeys(THREATS, "verb"), **dict.fromkeys(INSULTS, "insult"),
        }
        by_length = sorted(stems, key=lambda s: (-len(s), s))
        self.insult = re.compile("|".join(map(re.escape, by_length)) or r"(?!)")
        words = "|".join(map(re.escape, [*INSULTS, *THREATS]))
        self.marks = re.compile(rf"(?<![^\W\d_])(?:(?:{words})(?![^\W\d_])|(?:{self.insult.pattern}))")

    def symbol(self, word: str) -> str:
        return "insult" if self.insult.match(word) else self.classes.get(word, "other")

    def outcomes(self, text: str) -> np.ndarray:
        """How often each outcome occurs in a text, as log(1 + count)."""
        text, counts, at = text.lower(), Counter(), 0
        while mark := self.marks.search(text, at):
            begin = max((m for m in map(lambda c: text.rfind(c, at, mark.start()), ".!?;:\n")), default=-1) + 1 or at
            end = CLAUSE_END.search(text, mark.end())
            at = end.end() if end else len(text)
            symbols = list(map(self.symbol, WORD.findall(text, begin, at)))
            for transducer in GRAMMAR:
                symbols = transducer.run(symbols)
            counts.update("plain" if s == "insult" else s for s in symbols)
        return np.log1p([counts[o] for o in OUTCOMES])


def learn_stems(texts: list[str], toxic: np.ndarray, cover: int = 3, least: int = 3) -> list[str]:
    """Word stems that tell toxic from clean texts: they are added until each toxic text has ``cover`` of them.

    A stem is a whole word or its first three letters or more. It must occur in
    ``least`` toxic texts and be ``ODDS`` times as common there as in clean ones. Of
    stems that mark nearly the same texts the longest is taken.
    """
    holders: dict[str, list[int]] = defaultdict(list)
    clean: Counter[str] = Counter()
    for k in np.argsort(~toxic, kind="stable").tolist():
        stems = {w[:n] for w in set(WORD.findall(texts[k].lower())) for n in range(3, len(w) + 1)}
        if toxic[k]:
            for stem in stems:
                holders[stem].append(k)
        else:
            clean.update(s for s in stems if len(holders.get(s, ())) >= least)
    n_toxic, n_clean = max(int(toxic.sum()), 1), max(int((~toxic).sum()), 1)
    useful = {s: h for s, h in holders.items() if len(h) >= max(least, ODDS * clean[s] * n_toxic / n_clean)}
    missing = np.where(toxic, cover, 0)
    chosen: list[str] = []
    while useful:
        gains = {s: int((missing[h] > 0).sum()) for s, h in useful.items()}
        useful = {s: h for s, h in useful.items() if gains[s] >= least}
        if not useful:
            break
        widest = max(useful, key=lambda s: (gains[s], len(s), s))
        best = max((s for s in useful if s.startswith(widest) and 10 * gains[s] >= 9 * gains[widest]), key=lambda s: (len(s), s))
        missing[useful[best]] -= 1
        chosen.append(best)
        useful = {s: h for s, h in useful.items() if not s.startswith(best) and not best.startswith(s)}
    return chosen


def fit(texts: list[str], labels: list[int], share: float | None = None) -> ToxicityModel:
    """Learn stems, then the weights by logistic regression that leans towards the prior ones.

    ``share`` is the part of toxic texts in the corpus, if the sample has another.
    """
    toxic = np.array(labels, bool)
    stems = learn_stems(texts, toxic)
    weights = np.append(PRIOR, PRIOR_BIAS)
    if toxic.any() and not toxic.all():
        reader = Reader(stems)
        rows = np.column_stack([np.array([reader.outcomes(t) for t in texts]), np.ones(len(texts))])
        share = toxic.mean() if share is None else share
        importance = np.where(toxic, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
        pull = np.append(np.full(len(PRIOR), 0.5), 0.01)
        prior = weights.copy()
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
            gradient = rows.T @ (importance * (toxic - p)) - pull * (weights - prior)
            curvature = (rows * (importance * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ rows + np.diag(pull)
            weights = weights + np.clip(np.linalg.solve(curvature, gradient), -1, 1)
    return ToxicityModel(stems, weights[:-1], float(weights[-1]))


def train(docs: DataFrame, labels: DataFrame, per_label: int = 1_200, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit on at most ``per_label`` toxic and as many clean whole texts.

    ``labels`` gives 0 or 1 for some ids of ``docs``; other values, and rows without a
    text, are left out.
    """
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    rows = texts.select("id", F.xxhash64("text").alias("hash")).join(known, "id")
    sample = sample_texts(rows, texts, per_label)
    share = known.agg(F.avg("label").alias("share")).first()["share"]
    return fit([t for t, _ in sample], [int(y) for _, y in sample], share)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, between 0 and 1, for every whole text; a null text scores like an empty one."""
    kept = [c for c in docs.columns if c != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model.stems)
        for batch in batches:
            for part in slices(batch, text_col):
                found = np.array([reader.outcomes(t or "") for t in part.column(text_col).to_pylist()])
                odds = np.clip(found @ model.weights + model.bias, -30, 30)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(1 / (1 + np.exp(-odds)))], [*part.schema.names, "score"])

    schema = StructType([*docs.select(*kept).schema.fields, StructField("score", DoubleType())])
    return docs.select(*kept).mapInArrow(score, schema)
