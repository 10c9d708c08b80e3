"""Find personal data in texts with labelers whose reliability is learned.

Emails, IP addresses, card and phone numbers of a fixed form are always found.
Other places that may hold something private, a value assigned to a name or a
phone number in national form, are candidates. On each, three labelers vote
for, against or not at all: a regular expression on the span itself, a word
list on the name before it, and the context around it. Expectation-maximisation
over the votes of the whole corpus estimates how far each labeler can be
trusted, and a logistic classifier trained on the outcome decides from the
span's features. Votes and features are counted by pattern, so both models
cover every document at a fixed size.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_lakehouse.llm.store import stored

#: Kinds of fixed form, in the order of spans that start together.
KINDS = ("email", "ip", "card", "phone")
#: Kinds that the learned classifier adds.
LEARNED = ("secret", "national_phone")

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
EMAIL_NEXT, EMAIL_FREE = re.compile(EMAIL), re.compile(r"(?<![A-Za-z0-9._%+-])" + EMAIL)
# A digit run is tried from its first digit only: if that fails, so do all later ones.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

ASSIGN, VALUE = re.compile(r"""[\x20]?[=:][\x20]?["']?"""), re.compile(r"""[^\s"']+""")
NAME = re.compile(r"[A-Za-z_]+\Z")
NATIONAL = re.compile(r"(?<![0-9+])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])")
#: Names of values that are private, and words before phone numbers.
SECRET_NAMES = {"password", "passwd", "pwd", "passphrase", "token", "secret", "key", "api_key", "apikey", "access_key", "auth", "credential", "pin"}
PHONE_NAMES = {"tel", "telephone", "phone", "call", "fax", "mobile", "cell", "telefon", "handy", "mobil", "appelez", "portable", "telefono", "movil"}


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    while True:
        # After a match a new one may start inside a run of name characters, elsewhere only at its beginning.
        found = (EMAIL_NEXT.match(text, at) if at else None) or EMAIL_FREE.search(text, at)
        if not found:
            return
        yield found.span()
        at = found.end()


def _is_address(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    digits = [int(c) for c in reversed(text) if c.isdigit()]
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind in KINDS, end) of the spans of fixed form, in order.

    Matches of a kind are taken from the left and do not overlap; one that
    fails its kind's check is dropped, and the search goes on behind it.
    """
    spans = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if _is_address(m[0])]
    spans += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if m.end() - m.start() >= 12 and _is_card(m[0])]
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(spans)


def _word_before(text: str, at: int) -> str:
    found = NAME.search(text[max(0, at - 24) : at].rstrip(" .:"))
    return found[0].lower() if found else ""


def _assigned(text: str) -> list[tuple[int, int, int, str]]:
    """(end of the name, start and end of the value, name) of assigned values; short ones only behind a name of private values.

    A value runs to the next white space or quote, but ends before a name of
    private values that has its own value in it.
    """
    found, last = [], 0
    for m in ASSIGN.finditer(text):
        at, start = m.span()
        inside = start < last
        if inside and found[-1][3] in SECRET_NAMES:
            continue
        name = _word_before(text, at)
        if inside:
            if name not in SECRET_NAMES:
                continue
            before = found.pop()
            if at - len(name) - before[1] >= 6:
                found.append((*before[:2], at - len(name), before[3]))
        value = VALUE.match(text, start)
        if value and (name in SECRET_NAMES or len(value[0]) >= 6):
            found.append((at, start, value.end(), name))
            last = value.end()
    return found


def _pattern(kind: int, votes: tuple[int, int, int], features: tuple[bool, ...]) -> int:
    """Kind, votes (-1, 0, 1) and features as one small number."""
    code = kind
    for v in votes:
        code = 3 * code + v + 1
    for f in features:
        code = 2 * code + f
    return code


def _unpacked(code: int) -> tuple[int, list[int], list[int]]:
    features = [code >> i & 1 for i in reversed(range(FEATURES))]
    code >>= FEATURES
    votes = [code // 3**i % 3 - 1 for i in (2, 1, 0)]
    return code // 27, votes, features


#: Number of features of a candidate: has digits, has letters, is long, is quoted.
FEATURES = 4


def candidates(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, pattern) of places that may be private and do not touch the taken spans.

    Of a value behind a name of private values, what lies around taken spans stays.
    """
    # Taken spans come in order of start: those that start before a place reach up to the largest of their ends.
    starts, reach = [a for a, _, _ in taken], [0, *accumulate((b for _, _, b in taken), max)]

    def around(start: int, end: int) -> list[tuple[int, int]]:
        first, behind = bisect_left(starts, start), bisect_left(starts, end)
        edges = zip([max(start, r) for r in reach[first : behind + 1]], [*starts[first:behind], end])
        return [(a, b) for a, b in edges if any(map(str.isalnum, text[a:b]))]

    found = []
    if "=" in text or ":" in text:
        for at, start, end, name in _assigned(text):
            value = text[start:end]
            digits, letters = any(map(str.isdigit, value)), any(map(str.isalpha, value))
            quoted = text[start - 1] in "\"'" and text[end : end + 1] == text[start - 1]
            shape = 1 if digits and letters and value.isalnum() and len(value) >= 8 else 0 if digits and len(value) < 6 else -1
            listed = 1 if name in SECRET_NAMES else -1 if name else 0
            context = 1 if quoted or "=" in text[at:start] else -1 if value.startswith("//") or not name else 0
            code = _pattern(0, (shape, listed, context), (digits, letters, len(value) >= 12, quoted))
            found += [(a, 0, b, code) for a, b in (around(start, end) if listed == 1 else [(start, end)])]
    for m in NATIONAL.finditer(text):
        start, end = m.span()
        separators = {c for c in m[0] if not c.isdigit()}
        name = _word_before(text, start)
        shape = 1 if m[0][0] == "(" and ")" in m[0] or len(separators) == 1 else -1
        context = -1 if text[end : end + 2].strip(" -.")[:1].isdigit() or text[max(0, start - 2) : start].strip(" -.")[-1:].isdigit() else 0
        found.append((start, 1, end, _pattern(1, (shape, 1 if name in PHONE_NAMES else 0, context), (True, False, True, "(" in separators))))
    free, last = [], 0
    for start, kind, end, code in sorted(found):
        if start >= last and reach[bisect_left(starts, end)] <= start:
            free.append((start, kind, end, code))
            last = end
    return free


def trust(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each pattern of votes marks private data, by expectation-maximisation.

    votes has a row per pattern and a column per labeler. For both classes, each
    labeler has its own chances to vote for, against or not; they start from
    the majority of the votes.
    """
    private = 1 / (1 + np.exp(-votes.sum(1, dtype=float)))
    for _ in range(rounds):
        total = np.zeros((2, len(counts)))
        for c, share in enumerate((1 - private, private)):
            weight = counts * share
            total[c] = np.log((weight.sum() + 1) / (counts.sum() + 2))
            for labeler in votes.T:
                chance = np.array([weight[labeler == v].sum() + 0.5 for v in (-1, 0, 1)]) / (weight.sum() + 1.5)
                total[c] += np.log(chance[labeler + 1])
        private = 1 / (1 + np.exp(np.clip(total[0] - total[1], -40, 40)))
    return private


def classify(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The probability of each candidate pattern by a logistic classifier trained on what the labelers agree on."""
    kinds, votes, features = (np.array(c) for c in zip(*map(_unpacked, codes.tolist())))
    private = np.zeros(len(codes))
    for kind in np.unique(kinds):
        private[kinds == kind] = trust(votes[kinds == kind], counts[kinds == kind])
    x = np.column_stack([np.ones(len(codes)), kinds, votes > 0, votes < 0, features]).astype(float)
    weights, share = np.zeros(x.shape[1]), np.sqrt(counts) / np.sqrt(counts).sum()
    for _ in range(50):  # Newton steps on the logistic loss with a small pull to zero
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (guess - private)) + 1e-3 * weights
        weights -= np.linalg.solve((x * (share * guess * (1 - guess))[:, None]).T @ x + 1e-3 * np.eye(len(weights)), slope)
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def find_spans(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Private spans in the whole text of each row of docs (doc_id, text).

    Returns doc_id, base (the spans of fixed form) and spans (these and the
    learned ones), both arrays of (start, rank, end, kind) in order of start and
    then kind; start and end are code points, end exclusive. Null and empty
    texts have no spans. Each row is judged alone, also if rows repeat.
    """
    span, item = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32())]), "struct<start:int,rank:int,end:int"
    maybe = pa.struct([*span, ("pattern", pa.int32())])

    @F.arrow_udf(f"struct<base:array<{item}>>,maybe:array<{item},pattern:int>>>")
    def of(texts: pa.Array) -> pa.Array:
        base, more = [], []
        for text in texts:
            text = text.as_py() or ""
            base.append(fixed_spans(text))
            more.append(candidates(text, base[-1]))
        return pa.StructArray.from_arrays([_lists(base, span), _lists(more, maybe)], ["base", "maybe"])

    found = stored(spark, docs.select("doc_id", of("text").alias("s")).select("doc_id", "s.*"), "personal-data")
    patterns = found.select(F.explode("maybe.pattern").alias("pattern")).groupBy("pattern").count().orderBy("pattern").toPandas()
    private = [-1]
    if len(patterns):
        private = patterns["pattern"][classify(patterns["pattern"].to_numpy(), patterns["count"].to_numpy()) >= 0.5].tolist() or [-1]
    names = F.array(*map(F.lit, KINDS + LEARNED))
    named = lambda s, shift: F.struct(s["start"].alias("start"), (s["rank"] + shift).alias("rank"), s["end"].alias("end"), F.element_at(names, s["rank"] + shift + 1).alias("kind"))
    base = F.transform("base", lambda s: named(s, 0))
    learned = F.transform(F.filter("maybe", lambda s: s["pattern"].isin(private)), lambda s: named(s, len(KINDS)))
    return found.select("doc_id", base.alias("base"), F.array_sort(F.concat(base, learned)).alias("spans"))


def _lists(rows: list[list[tuple]], item: pa.StructType) -> pa.Array:
    flat = np.array([s for spans in rows for s in spans], dtype=np.int32).reshape(-1, item.num_fields)
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in flat.T], fields=list(item)))
