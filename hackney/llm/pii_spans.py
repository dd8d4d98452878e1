"""Find personal data and secrets in texts, with labelers that supervise a span classifier.

Four kinds have a form that a pattern decides: e-mail and IP addresses, payment cards and
international phone numbers.  Everything else that identifies someone or opens something
(access tokens, account numbers, local phone numbers) has no fixed form.  For these:

1. labelers vote on every run of letters, digits and signs, each from its own view: its
   pattern, the words before it (looked up in a gazetteer), the signs around it, and how
   random it looks.  Any may abstain;
2. a run is a candidate if its pattern, the words before it or its looks speak for it, and
   so is every longer number, to learn from;
3. expectation-maximisation estimates how reliable each labeler is from how they agree over
   the whole corpus, without any labelled data, and so how likely each candidate is private;
4. a logistic classifier learns these likelihoods from the candidate's own features as well
   as the votes, and decides.

All votes and features take few values, so the corpus reaches the driver as a table of
counts whose size does not depend on the data.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "number", "secret")
Span = tuple[int, int, int]  # kind, start, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# an equals sign belongs to a run only as padding at its end, else it parts a name from its value
_CANDIDATE = re.compile(r"[A-Za-z0-9_+/-]{8,}+(?:={1,2}(?![A-Za-z0-9_+/=-]))?|\(?[0-9]{2,4}\)?(?:[ .-][0-9]{2,4}){1,4}")
_IDENTIFIER = re.compile(
    r"[0-9a-fA-F]{32,}|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|(?:AKIA|ASIA)[A-Z0-9]{16}|(?:sk|pk|rk|ghp|gho|xox[bp])[_-][\w-]{16,}"
    r"|[0-9]{3}-[0-9]{2}-[0-9]{4}|\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}"
)
_PLAIN_NUMBER = re.compile(r"(?:19|20)[0-9]{2}[ ./-][0-9]{1,2}(?:[ ./-][0-9]{1,2})?|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)?[0-9]{2}|[0-9]{1,3}(?:[ .][0-9]{3})+")
_PLAIN_WORDS = re.compile(r"[-_/+]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++)(?:[-_/+]++|=*+\Z))*+")
#: Where upper case, lower case and digits take turns, other than after a word's capital.
_TURN = re.compile(r"(?<=[a-z])[A-Z]|(?<=[A-Z][A-Z])[a-z]|(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\W\d_]+")
#: Words that announce something private, and words that announce a harmless number.
PRIVATE_WORDS = frozenset(
    "token key secret password passwd pwd api auth bearer credential ssn passport iban account acct tel phone fax mobile cell call card".split()
)
HARMLESS_WORDS = frozenset("version license chapter page figure table section isbn issn copyright year since line item no".split())


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; looks around each @ only, so long runs without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Spans of the four kinds that a pattern decides, by kind and start."""
    found = [(0, *span) for span in email_spans(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def partly_covered(start: int, end: int, covered: list[tuple[int, int]], first: int) -> bool:
    """Whether a span of ``covered``, from place ``first`` on, overlaps this one other than as a part of it."""
    while first < len(covered) and covered[first][0] < end:
        a, b = covered[first]
        if b > start and (a < start or b > end or (a, b) == (start, end)):
            return True
        first += 1
    return False


def candidates(text: str, taken: list[Span]) -> Iterator[tuple[int, int, tuple[int, ...]]]:
    """Other spans that may be private: start, end, and the labelers' votes followed by the span's features."""
    covered, passed = sorted((start, end) for _, start, end in taken), 0
    for m in _CANDIDATE.finditer(text):
        start, end = m.span()
        body = m[0]
        before = _WORD.findall(text[max(0, start - 40) : start].lower())[-3:]
        word = 1 if not PRIVATE_WORDS.isdisjoint(before) else -1 if not HARMLESS_WORDS.isdisjoint(before) else 0
        plain = _PLAIN_WORDS.fullmatch(body) is not None
        identifier = _IDENTIFIER.fullmatch(body) is not None
        if plain and word < 1 and not identifier:
            continue
        n_digits = len(_DIGIT.findall(body))
        letters = any(c.isalpha() for c in body)
        distinct = len(set(body))
        random = 1 if len(body) >= 16 and distinct >= 10 and 5 * len(_TURN.findall(body)) >= len(body) else -1 if distinct <= 3 else 0
        if n_digits < 4 and not identifier and word < 1 and random < 1:
            continue
        while passed < len(covered) and covered[passed][1] <= start:
            passed += 1
        if partly_covered(start, end, covered, passed):
            continue
        pattern = 1 if identifier else -1 if plain or _PLAIN_NUMBER.fullmatch(body) or len(body) < 7 else 0
        around = text[max(0, start - 3) : start].strip(), text[end : end + 1]
        signs = 1 if around[0][-1:] in ("=", ":", '"', "'", "#") and around[0] else -1 if around[0][-1:] in ("$", "€", "£") and around[0] or around[1] == "%" else 0
        length = min(len(body) // 8, 5)
        yield start, end, (pattern, word, signs, random, length, min(4, 5 * n_digits // len(body)), int(letters))


N_LABELERS = 4


#: What labelers are expected to vote (against, abstain, for) on private and on harmless spans, and the weight of that next to the corpus.
EXPECTED_VOTES = np.array([[0.05, 0.35, 0.6], [0.39, 0.6, 0.01]])
EXPECTED_WEIGHT = 0.05


def labeler_reliability(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks a private span, by expectation-maximisation.

    ``patterns`` has a row per distinct combination of votes (-1, 0, 1).  Labelers are taken
    as independent given the truth; the first guess is the majority of the votes, which a
    labeler found reliable can overrule.  What labelers are expected to do counts as a twentieth more
    spans, so that the private class keeps its meaning where nearly all spans are harmless.
    """
    belief = 1 / (1 + np.exp(1 - 2.0 * patterns.sum(axis=1)))
    votes = np.stack([patterns == v for v in (-1, 0, 1)], axis=2)  # pattern, labeler, vote
    for _ in range(rounds):
        odds = np.zeros(len(patterns))
        for truth, sign, expected in ((belief, 1, EXPECTED_VOTES[0]), (1 - belief, -1, EXPECTED_VOTES[1])):
            weight = truth * counts
            more = EXPECTED_WEIGHT * weight.sum() + 1
            share = (np.einsum("p,plv->lv", weight, votes) + more * expected) / (weight.sum() + more)
            odds += sign * (np.log(share)[None] * votes).sum(axis=(1, 2)) + sign * np.log(weight.sum() + 1)
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def one_hot(features: np.ndarray) -> np.ndarray:
    """Votes and features as columns of zeros and ones, with a constant."""
    values = [(-1, 0, 1)] * N_LABELERS + [range(6), range(5), range(2)]
    columns = [features[:, i] == v for i, known in enumerate(values) for v in known]
    return np.stack([np.ones(len(features), dtype=bool), *columns], axis=1).astype(float)


def fit_span_classifier(docs: DataFrame) -> np.ndarray:
    """Weights of the classifier of candidate spans, learned from all texts without labels."""

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[int, ...]] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                text = text.as_py() or ""
                seen.update(features for _, _, features in candidates(text, base_spans(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(map(list, seen), type=pa.list_(pa.int32())), pa.array(seen.values(), type=pa.int64())], names=["features", "n"]
        )

    rows = docs.select("text").mapInArrow(observe, "features array<int>, n long").groupBy("features").agg(F.sum("n")).collect()
    if not rows:
        return np.zeros(one_hot(np.zeros((1, N_LABELERS + 3))).shape[1])
    features = np.array([row[0] for row in sorted(rows)])
    counts = np.array([row[1] for row in sorted(rows)], dtype=float)
    truth = labeler_reliability(features[:, :N_LABELERS], counts)
    inputs, weights = one_hot(features), np.zeros(one_hot(features[:1]).shape[1])
    truth = np.clip(truth, 0.01, 0.99)
    # the penalty weighs as much as a tenth of one span, so a few secrets count among any number of plain words
    for _ in range(30):  # Newton steps of a ridge-penalised logistic regression
        p = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (counts * (truth - p)) - 0.1 * weights
        bend = (inputs * (counts * p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return weights


def text_spans(text: str, weights: np.ndarray) -> list[Span]:
    """All private spans of a text, by kind and start; one that was added may hold a base span, as a token can hold a card number."""
    found = base_spans(text)
    others = list(candidates(text, found))
    if others:
        private = one_hot(np.array([features for _, _, features in others])) @ weights > 0
        found += [(5 if features[-1] else 4, start, end) for (start, end, features), yes in zip(others, private) if yes]
    return sorted(found)


SPANS = "array<struct<kind: string, start: int, end: int>>"


def find_private_spans(docs: DataFrame) -> DataFrame:
    """Add ``spans`` to ``docs``: kind, start and end (exclusive, in characters) of what is private in ``text``.

    NULL and empty texts have none.  An existing column ``spans`` is replaced; all others stay.
    """
    weights = fit_span_classifier(docs)

    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            rows = (text_spans(text.as_py() or "", weights) for text in column)
            yield pa.array(
                [[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans] for spans in rows],
                type=pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])),
            )

    return docs.withColumn("spans", F.arrow_udf(find, SPANS)("text"))


def mask_private_spans(docs: DataFrame) -> DataFrame:
    """Replace every private span of ``text`` by its kind in angle brackets; all columns stay as they are."""
    weights = fit_span_classifier(docs)

    def mask(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield pa.array([None if text.as_py() is None else masked(text.as_py(), text_spans(text.as_py(), weights)) for text in column], type=pa.string())

    return docs.withColumn("text", F.arrow_udf(mask, "string")("text"))


def masked(text: str, spans: list[Span]) -> str:
    parts, done = [], 0
    for start, end, kind in sorted((start, -end, kind) for kind, start, end in spans):
        if start >= done:  # kinds may overlap; the span that starts first covers the rest
            parts += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, -end)
    return "".join([*parts, text[done:]])


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Private spans of all ``documents``: how many of each base kind, their digest, and every span."""
    found = find_private_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
