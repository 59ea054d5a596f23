"""Find personal data and secrets with labelers that vote.

Addresses, IP addresses, card and phone numbers that match their format and pass its
checks are always found. Other strings with digits, long enough to identify someone
or to open something, are candidates. Labelers that look at the format, at a list of
telling words before the string, at the characters around it and at its variety vote
on every candidate or abstain. Expectation-maximisation estimates from the votes alone
how reliable each labeler is, and how likely each candidate is private. A logistic
classifier trained on these likelihoods then decides from the string and its
surroundings, also where the labelers abstain. Social security numbers, account
numbers in groups and short strings after a telling word are candidates of their own
forms; each form has its own reliabilities and classifier.

The votes and features have few values, so the model is fitted on counts of their
combinations over all texts, and never on the texts themselves.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.sources import tables

KINDS = ["email", "ip", "card", "phone", "secret"]
#: Words that announce a secret or a personal number.
TELLING = ("token", "secret", "password", "passwort", "passwd", "pwd", "api", "key", "auth", "iban", "account", "konto", "ssn", "passport")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DIGIT = re.compile(r"[0-9]")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LONG = re.compile(r"[A-Za-z0-9_+/=-]{12,}+")
SSN = re.compile(r"[0-8](?<![\w-][0-8])[0-9]{2}(?<!000)(?<!666)-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])")
IBAN = re.compile(r"[A-Z](?<!\w[A-Z])[A-Z][0-9]{2}(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?(?!\w)")
#: What follows a telling word, perhaps after "number" or "is" and a sign.
TOLD = re.compile(rf"({'|'.join(TELLING)})(?:[ _-](?:no|nr|number|nummer|code|is|was|ist)\b\.?){{0,2}}[\"'`]?(?: ?[=:#] ?| )[\"'`]?([^\s\"'`<>,;()]{{4,40}})", re.I)
PASSWORDS = frozenset(("password", "passwort", "passwd", "pwd"))
#: Forms of candidates.
UNBROKEN, NUMBERED, SHORT = range(3)
VOTERS = 4

Span = tuple[int, str, int]  # start, kind, end
#: Start, end, votes and features, the form last. A vote is 1, -1 or 0 (abstains).
Candidate = tuple[int, int, tuple[int, ...], tuple[int, ...]]


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    total = 0
    for place, d in enumerate(reversed(digits)):
        n = int(d) * (1 + place % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Strings whose format and checks leave little doubt; matches of one kind don't overlap."""
    out: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            out.append((start, "email", domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    if not DIGIT.search(text):
        return out
    for m in DOTTED.finditer(text):
        parts, start = m[0].split("."), m.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k:k + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in four):
                out.append((start, "ip", end))
            start = end + 1
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            out.append((m.start(), "card", m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            out.append((m.start(), "phone", m.end()))
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[1])))


def candidates(text: str, base: list[Span]) -> Iterator[Candidate]:
    """Further strings that might be private."""
    taken = [(a, b) for a, _, b in base]
    for form in (unbroken(text, base), numbered(text), after_telling_words(text)):
        found = list(form)
        if found and taken:
            taken.sort()
            starts, reach = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))
            # A number in groups may hold what looks like a card number.
            before = [bisect_right(starts, x[0]) if x[3][-1] == NUMBERED else bisect_left(starts, x[1]) for x in found]
            found = [x for x, k in zip(found, before) if x[3][-1] == UNBROKEN or not k or reach[k - 1] <= x[0]]
        taken += (x[:2] for x in found)
        yield from found


def valid_iban(s: str) -> bool:
    """The check sum of international account numbers."""
    return 15 <= len(s) <= 34 and int("".join(str(int(c, 36)) for c in s[4:] + s[:4])) % 97 == 1


def numbered(text: str) -> Iterator[Candidate]:
    """Social security numbers, and account numbers written in groups that pass their check."""
    for m in SSN.finditer(text):
        told = any(w in text[max(0, m.start() - 24):m.start()].lower() for w in TELLING)
        yield m.start(), m.end(), (1, int(told), 0, 0), (0, 0, int(told), 0, 0, 0, NUMBERED)
    for m in IBAN.finditer(text):
        groups = m[0].split(" ")
        while groups and not valid_iban("".join(groups)):
            groups.pop()  # a word in capitals may follow
        if groups:
            told = any(w in text[max(0, m.start() - 24):m.start()].lower() for w in TELLING)
            yield m.start(), m.start() + len(" ".join(groups)), (1, int(told), 0, 1), (1, 0, int(told), 0, 0, 0, NUMBERED)


def announced(text: str) -> Iterator[re.Match]:
    """The matches of ``TOLD``; plain searches for its words are much faster than the expression."""
    lower, places, free = text.lower(), set(), 0
    if len(lower) != len(text):
        yield from TOLD.finditer(text)
        return
    for word in TELLING:
        at = lower.find(word)
        while at >= 0:
            places.add(at)
            at = lower.find(word, at + 1)
    for at in sorted(places):
        if at >= free and (m := TOLD.match(text, at)):
            free = m.end()
            yield m


def after_telling_words(text: str) -> Iterator[Candidate]:
    """Short strings that a telling word announces; without digits only passwords that are assigned."""
    for m in announced(text):
        s = m[2].rstrip(".!?:")
        start, between = m.start(2), text[m.end(1):m.start(2)]
        n_digits, password = sum("0" <= c <= "9" for c in s), m[1].lower() in PASSWORDS
        assigned = any(c in between for c in "=:#")
        if len(s) < 4 or not n_digits and not (password and assigned):
            continue
        mixed = n_digits and (n_digits >= 5 or not s.isdigit()) and s.isascii()
        plain = not n_digits and s.isalpha()
        votes = (1 if mixed else -1, 1 if password or n_digits >= 5 else 0, 1 if assigned else 0, -1 if plain or len(set(s)) < 4 else 0)
        yield start, start + len(s), votes, (min(len(s) // 4, 7), min(4, 5 * n_digits // len(s)), int(password), int(assigned), int(plain), 0, SHORT)


def unbroken(text: str, base: list[Span]) -> Iterator[Candidate]:
    """Long strings with digits and without spaces."""
    if not DIGIT.search(text):
        return
    base, k, last = sorted(base), 0, 0
    for m in LONG.finditer(text):
        start, end, s = m.start(), m.end(), m[0]
        while k < len(base) and base[k][0] < end:
            last = max(last, base[k][2])
            k += 1
        n_digits = sum("0" <= c <= "9" for c in s)
        if not n_digits or last > start:
            continue
        before, after = text[max(0, start - 24):start], text[end:end + 1]
        letters = len(s) - n_digits
        told = any(w in before.lower() for w in TELLING)
        quoted = before[-1:] in "\"'`" and before != "" and after == before[-1:]
        assigned = bool(re.search(r"[=:]\s*[\"'`]?$", before))
        variety = len(set(s)) / min(len(s), 32)
        votes = (1 if letters and n_digits >= 4 and len(s) >= 20 else -1, 1 if told else 0,
                 1 if quoted or assigned else -1, 1 if variety >= 0.35 and letters else -1 if variety < 0.2 or not letters else 0)
        features = (min(len(s) // 8, 5), min(4, 5 * n_digits // len(s)), int(told), int(quoted), int(assigned), int(variety * 4), UNBROKEN)
        yield start, end, votes, features


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            if text := text.as_py():
                found.update((votes, features) for _, _, votes, features in candidates(text, base_spans(text)))
    if found:
        yield pa.RecordBatch.from_arrays(
            [pa.array([list(v) for v, _ in found], pa.list_(pa.int32())), pa.array([list(f) for _, f in found], pa.list_(pa.int32())),
             pa.array(list(found.values()), pa.int64())], ["votes", "features", "n"])


def reliabilities(votes: np.ndarray, n: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray, float]:
    """Expectation-maximisation over vote patterns that occur ``n`` times.

    Returns each pattern's probability of being private, the chance of each vote
    (-1, 0, 1) per labeler given the answer, and the share of private candidates.
    Starts from the majority, so that labelers count as better than chance.
    """
    private = np.clip(0.5 + 0.4 * votes.sum(axis=1) / votes.shape[1], 0.05, 0.95)
    for _ in range(rounds):
        share = np.clip((n @ private + 1) / (n.sum() + 2), 0.001, 0.999)
        chance = np.stack([[[(n * side)[votes[:, j] == v].sum() + 0.5 for v in (-1, 0, 1)] for j in range(votes.shape[1])]
                           for side in (1 - private, private)])
        chance /= chance.sum(axis=2, keepdims=True)
        log = np.log(chance)[:, np.arange(votes.shape[1]), votes + 1].sum(axis=2) + np.log([[1 - share], [share]])
        updated = 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))
        if np.abs(updated - private).max() < 1e-6:
            break
        private = updated
    return private, chance, float(share)


def _one_hot(features: np.ndarray) -> np.ndarray:
    return np.concatenate([np.ones((len(features), 1)), *(features[:, [k]] == np.arange(8) for k in range(features.shape[1]))], axis=1)


def train(docs: DataFrame, text_col: str = "text") -> np.ndarray | None:
    """The weights of the span classifier of each form, or None if the texts hold no candidates."""
    counts = (docs.select(text_col).mapInArrow(_tally, "votes array<int>, features array<int>, n long")
              .groupBy("votes", "features").agg(F.sum("n").alias("n")).orderBy("votes", "features").toPandas())  # bounded by their few values
    if counts.empty:
        return None
    votes, features = (np.array(counts[c].tolist()) for c in ("votes", "features"))
    n, form = counts["n"].to_numpy(np.float64), features[:, -1]
    weights = np.zeros((SHORT + 1, 1 + 8 * (features.shape[1] - 1)))
    for k in np.unique(form):
        weights[k] = _fit(votes[form == k], features[form == k, :-1], n[form == k])
    return weights


def _fit(votes: np.ndarray, features: np.ndarray, n: np.ndarray) -> np.ndarray:
    private = reliabilities(votes, n)[0]
    x, weights = _one_hot(features), np.zeros(1 + 8 * features.shape[1])
    n = n / n.sum() * min(n.sum(), 1e4)
    for _ in range(30):  # Newton steps of ridge logistic regression on soft labels
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights)), x.T @ (n * (private - p)) - 0.1 * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def all_spans(text: str, base: list[Span], weights: np.ndarray | None) -> list[Span]:
    """The base spans and the candidates that the classifier takes for private."""
    found = list(candidates(text, base)) if weights is not None else []
    if not found:
        return base
    features = np.array([f for *_, f in found])
    private = (_one_hot(features[:, :-1]) * weights[features[:, -1]]).sum(axis=1) > 0
    return sorted([*base, *((a, "secret", b) for (a, b, _, _), yes in zip(found, private) if yes)], key=lambda s: (s[0], KINDS.index(s[1])))


def _find(weights: np.ndarray | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        row = lambda spans: [{"kind": k, "start": a, "end": b} for a, k, b in spans]
        for batch in batches:
            bases, spans = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                base = base_spans(text)
                bases.append(row(base))
                spans.append(row(all_spans(text, base, weights)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bases, kind), pa.array(spans, kind)], ["id", "base", "spans"])

    return run


def find_private(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data and secrets in every text.

    Returns ``id_col``, base and spans, one row per input row: arrays of kind, start
    and end (in characters, end exclusive), by start and then kind. ``spans`` holds
    all that ``base`` does. Null and empty texts have none. Other columns are ignored.
    """
    span = "array<struct<kind string, start int, end int>>"
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_find(train(docs, text_col)), f"id {docs.select(id_col).dtypes[0][1]}, base {span}, spans {span}")
            .withColumnRenamed("id", id_col))


def masked(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every private string replaced by its kind in angle brackets; other texts stay as they are."""
    weights = train(docs, text_col)

    def mask(text: str | None) -> str | None:
        if not text:
            return text
        out, at = [], 0
        for a, kind, b in all_spans(text, base_spans(text), weights):
            if a >= at:
                out += [text[at:a], f"<{kind}>"]
            at = max(at, b)
        return "".join(out) + text[at:]

    @F.pandas_udf("string")
    def mask_all(texts: pd.Series) -> pd.Series:
        return texts.map(mask)

    return docs.withColumn(text_col, mask_all(text_col))


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of private strings in every document."""
    found = find_private(tables.read_table(spark, data_dir, "documents"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(k) for k in KINDS[:4]), F.sha2(text("base"), 256).alias("base_sha256"), text("spans").alias("spans"))
