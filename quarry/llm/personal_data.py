"""Find personal data in texts: exact patterns, and a classifier trained without labels.

Four kinds are looked for: ``email``, ``ip``, ``card`` and ``phone``.  What an
exact pattern finds and validates is always reported.  Looser patterns propose
further spans that the exact ones miss or drop: card numbers written one after
another, phone numbers without a plus sign or run into other digits, spelled-out
addresses, IPv6.  They leave alone what reads as figures: rows and columns of
numbers, dates, years, thousands and amounts with a unit.

Three labelers vote on every span, exact ones included: its form (checksum,
ranges, digits), a gazetteer (card issuers, calling codes, top-level domains)
and its context (cue words or other personal data close by, or neither).  Expectation
maximisation estimates how reliable each labeler is for each kind from the
votes alone, and a logistic span classifier is trained on the resulting
probabilities.  Both work on counts of vote and feature patterns over all
texts; there are at most a few thousand patterns, whatever the corpus size.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.shared import utf8

KINDS = ("email", "ip", "card", "phone")

_DIGIT = re.compile(r"[0-9]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match never ends inside a run of digits, so starting only at a run's first digit finds the same.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_GROUP = re.compile(r"[0-9]+")
_LOOSE_PHONE = re.compile(r"(?<![0-9.])(?:\+?[0-9]{1,3}[ .-])?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])")
# Another number next to a phone number makes both cells of a row.
_CELL_BEFORE = re.compile(r"[0-9][,;|/\t ]{1,2}\Z")
_CELL_AFTER = re.compile(r"[,;|/\t ]{0,2}[0-9]")
_UNIT_BEFORE = re.compile(r"(?:[$€£¥#]|\b(?:eur|usd|gbp|chf|nr|no|art|id)\.?) ?\Z", re.I)
_UNIT_AFTER = re.compile(r" ?(?:[$€£¥%°]|(?:eur|usd|gbp|chf|[kmcµ]?m|km/h|[kmµ]?g|[kmµn]?s|m?l|[kmgt]?b|[kmg]?w|k?hz|v|h|min)\b)", re.I)
_YEAR = re.compile(r"(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])")
_THOUSANDS = re.compile(r"[0-9]{1,3}(?:([ .])[0-9]{3})(?:\1[0-9]{3})*\Z")
_SPELLED = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(] ?dot ?[\])]) ?[A-Za-z0-9-]{1,63}){1,4}", re.I)
_SPELLED_AT = re.compile(r"[\[(] ?at", re.I)
_IPV6 = re.compile(r"(?<![0-9A-Za-z:])(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}(?![0-9A-Za-z:])", re.I)

# First digits of the large card networks' numbers.
_ISSUERS = re.compile(r"4|5[1-5]|2[2-7]|3[47]|6011|65|35")
# Country calling codes of most of the world's subscribers.
_CALLING = re.compile(r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])")
_DOMAINS = re.compile(r"\b(?:com|org|net|edu|gov|io|info|biz|eu|us|uk|de|fr|es|it|nl|ch|at|be|pl|ru|in|cn|jp|br|mx|ca|au)$", re.I)
_RESERVED = re.compile(r"(?:0|127|2[2-5][0-9])\.")
# Words that announce each kind, in English, German, French and Spanish.
_CUES = {
    "email": re.compile(r"mail|contact|kontakt|correo|courriel|write to", re.I),
    "ip": re.compile(r"\bip\b|host|server|address|adresse|dirección", re.I),
    "card": re.compile(r"card|visa|credit|kredit|karte|carte|tarjeta|payment", re.I),
    "phone": re.compile(r"phone|\btel|call|mobile|fax|handy|móvil|portable|whatsapp", re.I),
}
NEAR = 40


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2], sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Local part, ``@`` and a dotted domain, searched outwards from each ``@``."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", found.end() if found else at + 1)


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """Validated spans ``kind, start, end`` in code points, by kind and then start.

    Within a kind, matches are leftmost and do not overlap; a match that fails
    its validation is dropped and the search goes on behind it.
    """
    found = [("email", a, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
        for m in _DIGITS.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return found


def _loose_spans(text: str) -> Iterator[tuple[str, int, int]]:
    if _SPELLED_AT.search(text):
        yield from (("email", *m.span()) for m in _SPELLED.finditer(text))
    if not _DIGIT.search(text):
        return
    if ":" in text:
        yield from (("ip", *m.span()) for m in _IPV6.finditer(text))
    for run in _DIGITS.finditer(text):
        if run.end() - run.start() >= 13:
            yield from (("card", *span) for span in _cards_in_a_row([m.span() for m in _GROUP.finditer(text, *run.span())], text))
    yield from (("phone", *m.span()) for m in _LOOSE_PHONE.finditer(text) if not _is_figure(text, *m.span()))


def _cards_in_a_row(groups: list[tuple[int, int]], text: str) -> list[tuple[int, int]]:
    """Valid card numbers among digit groups that follow each other; none if more than a group for each is left over.

    Numbers in a table also add up to valid ones now and then, but leave most of their row over.
    """
    found, left, i = [], 0, 0
    while i < len(groups):
        digits, end = "", i
        while end < len(groups) and len(digits) < 13:
            digits += text[slice(*groups[end])]
            end += 1
        while end < len(groups) and len(digits) + groups[end][1] - groups[end][0] <= 19 and not luhn(digits):
            digits += text[slice(*groups[end])]
            end += 1
        # Cards are written in one piece or in groups of four or more digits, the last apart.
        grouped = all(b - a >= 4 for a, b in groups[i : end - 1])
        if grouped and 13 <= len(digits) <= 19 and luhn(digits) and _ISSUERS.match(digits):
            found.append((groups[i][0], groups[end - 1][1]))
            i = end
        else:
            left += 1
            i += 1
    return found if left <= len(found) else []


def _is_figure(text: str, start: int, end: int) -> bool:
    """Whether digits without a plus sign read as cells, years, thousands or an amount rather than a phone number."""
    part, before = text[start:end], text[max(0, start - NEAR) : start]
    if _CUES["phone"].search(before):
        return False
    line = before.rpartition("\n")[2] + text[end : end + NEAR].partition("\n")[0]
    alone = "(" not in part and not any(map(str.isalpha, line))
    beside = _CELL_BEFORE.search(before) or _CELL_AFTER.match(text, end)
    unit = _UNIT_BEFORE.search(before) or _UNIT_AFTER.match(text, end)
    return bool(alone or beside or unit or _YEAR.search(part) or _THOUSANDS.match(part))


@dataclass(frozen=True)
class Span:
    """A possible piece of personal data with its votes (1 yes, 0 no, -1 abstains) and features."""

    kind: str
    start: int
    end: int
    exact: bool
    votes: tuple[int, int, int]
    features: tuple[str, ...]


def _votes(kind: str, text: str, start: int, end: int, near: bool) -> tuple[int, int, int]:
    part = text[start:end]
    digits = "".join(_DIGIT.findall(part))
    if kind == "card":
        form, known = int(luhn(digits)), int(bool(_ISSUERS.match(digits)))
    elif kind == "phone":
        form, known = int(8 <= len(digits) <= 15), int(bool(_CALLING.match(part))) if part[0] == "+" else -1
    elif kind == "ip":
        form, known = 1, int(not _RESERVED.match(part))
    else:
        form, known = int("@" in part or "(" in part or "[" in part), int(bool(_DOMAINS.search(part)))
    cue = _CUES[kind].search(text, max(0, start - NEAR), start)
    return form, known, int(bool(cue or near))


def _side(character: str) -> str:
    return "edge" if not character else "space" if character.isspace() else "word" if character.isalnum() else "mark"


def possible_spans(text: str) -> list[Span]:
    """Exact spans, then loose ones that overlap none of them."""
    exact = exact_spans(text)
    taken = sorted((a, b) for _, a, b in exact)
    starts = [a for a, _ in taken]
    ends = sorted(b for _, b in taken)
    loose = []
    for kind, a, b in dict.fromkeys(_loose_spans(text)):
        # Free when as many exact spans begin before its end as end by its start.
        if bisect_left(starts, b) == bisect_left(ends, a + 1):
            loose.append((kind, a, b))
    found = []
    for is_exact, spans in ((True, exact), (False, loose)):
        for kind, a, b in spans:
            others = bisect_left(starts, b + NEAR) - bisect_left(ends, a - NEAR)
            part = text[a:b]
            size = sum(map(str.isdigit, part)) if kind in ("card", "phone") else min(len(part) // 8, 5)
            marks = min(sum(not c.isalnum() for c in part), 4)
            features = (f"size {size}", f"marks {marks}", f"left {_side(text[a - 1 : a])}", f"right {_side(text[b : b + 1])}")
            found.append(Span(kind, a, b, is_exact, _votes(kind, text, a, b, others > is_exact), features))
    return found


@dataclass
class SpanClassifier:
    """Logistic weights of features, and what labelers were found to be worth."""

    weights: dict[str, float] = field(default_factory=dict)
    reliability: dict[str, np.ndarray] = field(default_factory=dict)

    def probability(self, span: Span) -> float:
        score = sum(self.weights.get(f, 0.0) for f in _inputs(span.kind, span.votes, span.features))
        return float(1 / (1 + np.exp(-score))) if self.weights else 0.0

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Exact spans and accepted others by kind and start; of overlapping others the likelier, then longer, then first."""
        possible = possible_spans(text)
        kept = [(s.kind, s.start, s.end) for s in possible if s.exact]
        rated = sorted((-self.probability(s), s.start - s.end, s.start, s.kind, s.end) for s in possible if not s.exact)
        free: list[tuple[int, int]] = []
        for odds, _, start, kind, end in rated:
            at = bisect_left(free, (start, end))
            clear = (at == 0 or free[at - 1][1] <= start) and (at == len(free) or free[at][0] >= end)
            if odds < -0.5 and clear:
                free.insert(at, (start, end))
                kept.append((kind, start, end))
        return sorted(kept, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def _inputs(kind: str, votes: tuple[int, ...], features: tuple[str, ...]) -> list[str]:
    return [f"{kind}", *(f"{kind} vote{i} {v}" for i, v in enumerate(votes)), *(f"{kind} {f}" for f in features)]


def estimate_reliability(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation for two classes and independent labelers that may abstain.

    Returns each vote pattern's probability of being real, and a table
    ``labeler, class, vote`` of how likely each labeler votes so (abstaining last).
    """
    said = votes >= 0
    real = np.where(said.any(1), (votes * said).sum(1) / np.maximum(said.sum(1), 1), 0.5)
    real = 0.05 + 0.9 * real
    for _ in range(rounds):
        table = np.empty((votes.shape[1], 2, 3))
        for labeler in range(votes.shape[1]):
            for cls, share in enumerate((1 - real, real)):
                table[labeler, cls] = [1 + (counts * share * (votes[:, labeler] == v)).sum() for v in (0, 1, -1)]
        table /= table.sum(2, keepdims=True)
        prior = np.array([1 + (counts * (1 - real)).sum(), 1 + (counts * real).sum()])
        chance = np.log(prior / prior.sum()) + np.log(table[np.arange(votes.shape[1])[:, None], :, votes.T]).sum(0)
        real = 1 / (1 + np.exp(np.clip(chance[:, 0] - chance[:, 1], -500, 500)))
    return real, table


def _train(inputs: list[list[str]], target: np.ndarray, counts: np.ndarray) -> dict[str, float]:
    """Ridge logistic regression on patterns with soft labels, by Newton steps."""
    names = {n: i for i, n in enumerate(dict.fromkeys(n for row in inputs for n in row))}
    x = np.zeros((len(inputs), len(names)))
    for i, row in enumerate(inputs):
        x[i, [names[n] for n in row]] = 1
    share, w = counts / counts.sum() * min(counts.sum(), 1e6), np.zeros(len(names))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (share * (target - p)) - w
        w = w + np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + np.eye(len(w)), slope)
    return dict(zip(names, w.tolist()))


def fit(docs: DataFrame, text: str = "text") -> SpanClassifier:
    """Estimate the labelers and train the classifier over all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for data in batch["data"]:
                for s in possible_spans(data.decode("utf-8", "replace")):
                    seen["\t".join([s.kind, " ".join(map(str, s.votes)), *s.features])] += 1
        yield pd.DataFrame({"pattern": list(seen.keys()), "n": list(seen.values())}).astype({"pattern": object, "n": "int64"})

    patterns = docs.select(utf8(text).alias("data")).mapInPandas(count, "pattern string, n bigint")
    rows = sorted(patterns.groupBy("pattern").agg(F.sum("n").alias("n")).collect())
    if not rows:
        return SpanClassifier()
    split = [r["pattern"].split("\t") for r in rows]
    counts = np.array([r["n"] for r in rows], float)
    votes = np.array([list(map(int, s[1].split())) for s in split])
    target, reliability = np.zeros(len(rows)), {}
    for kind in KINDS:
        own = np.array([s[0] == kind for s in split])
        if own.any():
            target[own], reliability[kind] = estimate_reliability(votes[own], counts[own])
    inputs = [_inputs(s[0], tuple(v), tuple(s[2:])) for s, v in zip(split, votes)]
    return SpanClassifier(_train(inputs, target, counts), reliability)


def find(docs: DataFrame, model: SpanClassifier, text: str = "text") -> DataFrame:
    """Add ``spans``: an array of ``kind, start, end, exact`` in code points, end exclusive, by kind and start.

    Null and empty texts have none.  Other columns are kept.
    """

    @F.pandas_udf("array<string>")
    def spans(texts: pd.Series) -> pd.Series:
        found = []
        for data in texts:
            content = data.decode("utf-8", "replace")
            exact = set(exact_spans(content))
            found.append([f"{k}:{a}:{b}:{int((k, a, b) in exact)}" for k, a, b in model.spans(content)])
        return pd.Series(found, dtype=object)

    parsed = F.transform("spans", lambda s: F.struct(
        F.split(s, ":")[0].alias("kind"), F.split(s, ":")[1].cast("int").alias("start"),
        F.split(s, ":")[2].cast("int").alias("end"), (F.split(s, ":")[3] == "1").alias("exact")))
    return docs.withColumn("spans", spans(utf8(text))).withColumn("spans", parsed)


def redact(docs: DataFrame, model: SpanClassifier, text: str = "text") -> DataFrame:
    """Replace each found span by its kind in brackets, such as ``[EMAIL]``; overlapping spans by the first's.

    Null texts stay null; other columns are kept.
    """

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        out = []
        for data in texts:
            if data is None:
                out.append(None)
                continue
            content, parts, done = data.decode("utf-8", "replace"), [], 0
            for start, end, kind in sorted((a, b, k) for k, a, b in model.spans(content)):
                if start >= done:
                    parts += [content[done:start], f"[{kind.upper()}]"]
                done = max(done, end)
            out.append("".join([*parts, content[done:]]))
        return pd.Series(out, dtype=object)

    return docs.withColumn(text, clean(F.col(text).cast("binary")))
