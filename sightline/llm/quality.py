"""Tells clean documents from junk and from abusive ones, with weak labels.

Several *labellers* judge a document: people, for the documents that a label
table covers, and heuristics over its style and words.  Each may find fault,
find none, or abstain, and none is right all the time.  Expectation
maximisation estimates how reliable they are, from how often each combination
of votes occurs in the whole corpus.  The resulting probabilities are the
labels that train a linear scorer over hashed features: words, word beginnings,
beginnings that several words of a text share, and style.  The scorer judges all documents alike, also in languages that no
word list covers.  This is done twice, for junk and for abuse.

The vote counts are one small row per combination.  The scorer is fitted on at
most about ``SAMPLE`` documents.  At least a quarter of them carry no label by people,
if the corpus has so many: what the heuristics tell counts at any number of labels.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import chain
from operator import eq
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, StructField, StructType

from sightline.llm.texts import map_texts

SAMPLE = 16_000
#: The largest share of the sample that people have labelled, where there are enough others.
MOST_LABELLED = 0.75
BUCKETS = 1 << 20
#: A feature is used if its share among faulty documents is this many standard errors off.
LEAST_Z = 6.0
THRESHOLD = 0.3
KEPT_WORDS = 300_000

FAULT, FINE, ABSTAINS = 1, 0, -1
PEOPLE_RIGHT = 0.98
LEAST_WORDS = 10
#: Lengths of the word beginnings that are features.
STEMS = (4, 5, 6, 7)
#: A beginning is frequent in a text if at least two and this share of its different words have it.
FREQUENT = 0.01
TARGETS = ("junk", "abuse")
#: English words of insult, as nouns and as adjectives.
INSULTING_NOUNS = frozenset("idiot moron clown loser scum trash imbecile dumbass bastard bitch asshole retard scumbag".split())
INSULTING_ADJECTIVES = frozenset("stupid pathetic disgusting worthless dumb idiotic moronic retarded filthy".split())
#: English words that most English texts hold some of.
ENGLISH = frozenset("the of and to is that for it was with".split())

UPPER = bytes(range(65, 91))
PLAIN = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum() or chr(b).isspace())
SEPARATORS = (b" | ", b" - ", b" > ", b" / ", b" * ")


def style(text: bytes, words: list[bytes]) -> tuple[float, ...]:
    """Shares of signs, capitals, words said twice in a row, and separators."""
    n = max(1, len(words))
    letters = max(1, len(text) - len(words))
    return (
        len(text.translate(None, PLAIN)) / letters,
        1 - len(text.translate(None, UPPER)) / max(1, len(text)),
        sum(map(eq, words, words[1:])) / n,
        sum(map(text.count, SEPARATORS)) / n,
    )


#: Shares of style from which on a text looks odd, and up to which it looks fine.
LIMITS = ((0.2, 0.08), (0.5, 0.15), (0.3, 0.05), (0.2, 0.02))


def votes(text: bytes) -> tuple[list[int], list[int]]:
    """What the heuristics say about junk and about abuse."""
    words = text.split()
    shares = style(text, words)
    odd = any(s >= high for s, (high, _) in zip(shares, LIMITS, strict=True))
    fine = all(s <= low for s, (_, low) in zip(shares, LIMITS, strict=True))
    # running text has many short words in small letters, which signs, capitals and separators displace
    short = sum(len(w) <= 5 and w.islower() and w.isalpha() for w in words) / max(1, len(words))
    junk = [FAULT if odd else FINE if fine else ABSTAINS, FAULT if short < 0.08 else FINE if short > 0.2 else ABSTAINS]
    if len(words) < LEAST_WORDS:  # too short to have a style
        junk = [ABSTAINS, ABSTAINS]
    found = {w.strip(b".,;:!?\"'()").decode("utf-8", "replace") for w in set(text.lower().split())}
    # the lists are English: finding nothing proves nothing elsewhere
    otherwise = FINE if len(found & ENGLISH) >= 3 else ABSTAINS
    abuse = [FAULT if found & names else otherwise for names in (INSULTING_NOUNS, INSULTING_ADJECTIVES)]
    return junk, abuse


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability of a fault for each combination of votes (one a row,
    people's vote first), by expectation maximisation over the rates at which
    heuristics that don't abstain find fault.  A vote by people is right in ``PEOPLE_RIGHT`` of all cases,
    which ties the estimate to what they mean by a fault; what the heuristics
    say of the same document raises or lowers that."""
    said = np.stack([patterns[:, 1:] == v for v in (FAULT, FINE)], axis=2).astype(float)
    by_people = np.array([PEOPLE_RIGHT if v == FAULT else 1 - PEOPLE_RIGHT for v in patterns[:, 0]])
    asked = patterns[:, 0] != ABSTAINS
    faulty = np.where(asked, by_people, np.where((patterns == FAULT).any(axis=1), 0.9, 0.05))
    for _ in range(rounds):
        by_class = []
        for p, people, expected, prior in ((faulty, by_people, (1.0, 0.2), 1), (1 - faulty, 1 - by_people, (0.05, 1.0), 9)):
            weight = counts * p
            rates = np.einsum("p,plv->lv", weight, said) + expected
            rates /= rates.sum(axis=1, keepdims=True)
            before = np.where(asked, people, (weight[~asked].sum() + prior) / (counts[~asked].sum() + 10))
            by_class.append((said * np.log(rates)).sum(axis=(1, 2)) + np.log(before))
        updated = 1 / (1 + np.exp(np.clip(by_class[1] - by_class[0], -500, 500)))
        if np.abs(updated - faulty).max() < 1e-6:
            break
        faulty = updated
    return faulty


def word_features(word: bytes) -> tuple[int, ...]:
    """Buckets of a word and of its first characters, which hold its stem."""
    text = word.decode("utf-8", "replace").strip(".,;:!?\"'()|#$%&*")
    names = {f"w {text}", *(f"b {text[:n]}" for n in STEMS if len(text) > n)} if len(text) > 3 else ()
    return tuple(crc32(name.encode()) % BUCKETS for name in names)


def style_features(shares: tuple[float, ...]) -> set[int]:
    return {crc32(f"s {k} {min(10, int(share * 20))}".encode()) % BUCKETS for k, share in enumerate(shares)}


class Features(dict):
    """Buckets by word, for those ``used``; words are worked out when first met.

    A frequent feature also counts in a second range of buckets.  One word of a
    kind may stand in any long text by chance, several seldom do."""

    def __init__(self, used: set[int] | None = None):
        self.used = None if used is None else {f % BUCKETS for f in used}

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= KEPT_WORDS:
            self.clear()
        found = self[word] = tuple(f for f in word_features(word) if self.used is None or f in self.used)
        return found

    def of(self, text: bytes) -> set[int]:
        different = set(text.lower().split())
        holding = Counter(chain.from_iterable(filter(None, map(self.__getitem__, different))))
        least = max(2, FREQUENT * len(different))
        found = {*holding, *(f + BUCKETS for f, n in holding.items() if n >= least)}
        words = text.split()
        return found | style_features(style(text, words)) if len(words) >= LEAST_WORDS else found


@dataclass
class Scorer:
    """The probability of a fault is logistic in the weights of a document's features."""

    weights: dict[int, float]
    bias: float

    def score(self, features: set[int]) -> float:
        total = self.bias + sum(self.weights[f] for f in features if f in self.weights)
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def fit(documents: list[np.ndarray], faulty: np.ndarray, steps: int = 1_000, rate: float = 0.5, decay: float = 1e-6) -> Scorer:
    """Logistic regression on the features that tell most."""
    if not len(documents) or not 0.5 <= faulty.sum() <= len(faulty) - 0.5:
        return Scorer({}, -20.0 if faulty.sum() < 0.5 else 20.0)
    feature = np.concatenate(documents)
    owner = np.repeat(np.arange(len(documents), dtype=np.int32), [len(d) for d in documents])
    holding = np.bincount(feature, minlength=2 * BUCKETS)
    share, expected = np.bincount(feature, faulty[owner], 2 * BUCKETS) / np.maximum(holding, 1), faulty.mean()
    z = (share - expected) * np.sqrt(holding / (expected * (1 - expected)))
    used = np.flatnonzero((np.abs(z) >= LEAST_Z) & (holding >= 5))
    place = np.full(2 * BUCKETS, -1)
    place[used] = np.arange(len(used))
    kept = place[feature] >= 0
    feature, owner = place[feature[kept]], owner[kept].astype(np.intp)
    weights, bias = np.zeros(len(used)), np.log(expected / (1 - expected))
    seen_w, seen_b = np.full(len(used), 1e-8), 1e-8
    for _ in range(steps):
        total = bias + np.bincount(owner, weights[feature], len(documents))
        error = 1 / (1 + np.exp(-np.clip(total, -500, 500))) - faulty
        slope = np.bincount(feature, error[owner], len(used)) / len(documents) + decay * weights
        seen_w, seen_b = seen_w + slope**2, seen_b + error.mean() ** 2
        weights, bias = weights - rate * slope / np.sqrt(seen_w), bias - rate * error.mean() / np.sqrt(seen_b)
    return Scorer(dict(zip(used.tolist(), weights.tolist(), strict=True)), float(bias))


VOTES = StructType([StructField(t, ArrayType(IntegerType())) for t in TARGETS])
SCORES = StructType([*(StructField(t, DoubleType()) for t in TARGETS), StructField("keep", BooleanType())])


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> list[Scorer]:
    """A scorer for junk and one for abuse, from ``docs`` (doc_id, text) and
    ``labels`` (doc_id, quality: 0 is junk, toxic: 1 is abuse)."""
    said = labels.groupBy("doc_id").agg(F.max(1 - F.col("quality")).alias("junk"), F.max("toxic").alias("abuse"))
    judged = map_texts(docs.select("doc_id", "text"), VOTES, lambda: lambda texts: map(votes, texts)).select("document.doc_id", *TARGETS)
    person = lambda t: F.array(F.coalesce(F.col(f"said.{t}").cast("int"), F.lit(ABSTAINS)))
    combined = judged.join(said.alias("said"), "doc_id", "left").select(*[F.concat(person(t), judged[t]).alias(t) for t in TARGETS])
    counts = combined.groupBy(*TARGETS).count().toPandas()  # at most 3**6 rows
    faulty = {}
    for target in TARGETS:
        by_pattern = counts.groupby(counts[target].map(tuple))["count"].sum()
        if len(by_pattern):
            faulty[target] = dict(zip(by_pattern.index, estimate(np.array(list(by_pattern.index)), by_pattern.to_numpy(float)), strict=True))

    labelled = F.col("junk").isNotNull()
    number = labels.select("doc_id").distinct().count()
    total = int(counts["count"].sum())
    share = lambda n, of: min(1.0, n / max(1, of))
    most = max(sample * MOST_LABELLED, sample - max(0, total - number))
    part = F.when(labelled, share(most, number)).otherwise(share(sample - min(number, most), total - number))
    lot = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003))
    # lots are drawn among ids alone, so that no text moves but those of the sample; it holds about ``sample`` ids at any size
    ids = docs.select("doc_id").join(said, "doc_id", "left").where(lot < part * 1_000_003).distinct()
    drawn = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")

    def features():
        known = Features()
        return lambda texts: ((sorted(known.of(t)), *votes(t)) for t in texts)

    schema = StructType([StructField("features", ArrayType(IntegerType())), *VOTES.fields])
    rows = map_texts(drawn, schema, features).select("features", *[F.concat(F.array(F.coalesce(F.col(f"document.{t}").cast("int"), F.lit(ABSTAINS))), t).alias(t) for t in TARGETS])
    rows = rows.toArrow()
    documents = [np.asarray(f.values, np.int32) for f in rows["features"]]
    scorers = []
    for target in TARGETS:
        said = [tuple(v) for v in rows[target].to_pylist()]
        telling = [k for k, v in enumerate(said) if max(v) != ABSTAINS]  # where all abstain there is nothing to learn
        scorers.append(fit([documents[k] for k in telling], np.array([faulty[target][said[k]] for k in telling])))
    return scorers


def judge(docs: DataFrame, scorers: list[Scorer], threshold: float = THRESHOLD, keep_text: bool = False) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, any more): ``document``, the
    row as a struct (with its text if ``keep_text``), the probabilities of junk
    and abuse, and ``keep``: whether both are below ``threshold``.

    A null text is judged as an empty one.  Rows may repeat."""
    used = set().union(*[s.weights for s in scorers])

    def start():
        known = Features(used)

        def work(texts: list[bytes]):
            for text in texts:
                found = known.of(text)
                scores = [s.score(found) for s in scorers]
                yield *scores, max(scores) < threshold

        return work

    return map_texts(docs, SCORES, start, keep_text)


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of junk and of abuse for every document of the corpus, and whether to keep it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    scorers = learn(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return judge(docs, scorers).select("document.doc_id", *SCORES.names)
