"""Finding personal data in texts.

E-mail addresses, IP addresses, payment cards and international phone numbers in their usual
spelling are found by pattern and checksum. People write them in other ways as well. Generous
generators propose such spans, which may overlap; gradient-boosted trees judge each by its format
and by the words around it, and a threshold set for high precision decides which are reported.

The trees learn from examples that are composed here from templates (see :func:`examples`), so
no real person's data is needed.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmarts.llm.boosting import BoostedTrees
from flowmarts.llm.common import overlap_test

#: Kinds found by pattern, then those that the trees select, in the order of reports.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "written_email", "number", "iban")
EXAMPLES = 12_000
#: Share of the selected spans that has to be personal data, on examples not learned from.
PRECISION = 0.995
_CONTEXT = 40
#: Proposed spans are scored in groups of so many, so a text full of numbers needs little memory.
_AT_ONCE = 10_000

_DIGIT = re.compile("[0-9]")
_DIGITS = re.compile("[0-9]+")
_YEAR_FIRST = re.compile("(?:19|20)[0-9]{2}")
_YEAR_LAST = re.compile("(?:19|20)[0-9]{2}$")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_NAME = "".join(_LOCAL - {"%"})
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_AT = re.compile(r"@|[(\[{]\s?[Aa][Tt]\s?[)\]}]|\s[Aa][Tt](?=\s)")
_WRITTEN_DOMAIN = re.compile(r"\s?[\w-]{1,63}(?:\s?(?:\.|[(\[{]\s?dot\s?[)\]}]|\sdot\s)\s?[\w-]{2,63}){1,4}", re.I | re.A)
_SPOKEN_DOMAIN = re.compile(r"\s[\w-]{1,63}(?:\sdot\s[\w-]{2,63}){1,4}", re.I | re.A)
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b", re.A)
_GROUP = re.compile(r"(?<!\w)[0-9]++(?!\w)", re.A)
_GAP = re.compile(r"[\x20./()-]{1,2}")
_CHAIN = re.compile(r"(?:[\x20./()-]{0,2}[0-9])*+")
_CUES = re.compile(r"\b(?:tel|phone|call|mobile|cell|fax|contact|reach|whatsapp|sms|ssn|social|security|passport|card|visa|"
                   r"mastercard|iban|bank|mail|e-mail|write|born|patient|mr|mrs|ms|name)\b", re.I | re.A)
_OTHER = re.compile(r"\b(?:version|v|order|invoice|isbn|issn|page|pages|license|item|part|model|serial|build|ref|id|no|"
                    r"total|price|table|figure|section|between|from|since|until|in)\b|[$%#]", re.I | re.A)


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    double = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(double)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Goes from one @ to the next, so a long run of letters is passed only once."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Personal data in its usual spelling: (kind, start, end), by kind and place."""
    found = [("email", *span) for span in _emails(text)]
    if not _DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255
                                                                   for x in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if len(m[0]) >= 16 else ""
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return found


def _written_emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses with their signs spelled out or set apart, in any case. Goes from one "at" to the
    next, so other text costs little."""
    for m in _AT.finditer(text):
        domain = (_SPOKEN_DOMAIN if m[0][0].isspace() else _WRITTEN_DOMAIN).match(text, m.end())
        if domain:
            end = m.start() - (not m[0][0].isspace() and text[max(0, m.start() - 1):m.start()].isspace())
            name = text[max(0, end - 64):end]
            length = len(name) - len(name.rstrip(_NAME))
            if length:
                yield end - length, domain.end()


def _numbers(text: str) -> Iterator[tuple[int, int]]:
    """Every run of whole groups of digits that has 7 to 19 digits, also inside a longer run."""
    open_: list[tuple[int, int]] = []
    last = 0
    for m in _GROUP.finditer(text):
        start, end = m.span()
        if not _GAP.fullmatch(text, last, start):
            open_ = []
        lead = start - (text[max(0, start - 1):start] in ("+", "("))
        open_ = [(a, n + end - start) for a, n in [*open_, (lead, 0)] if n + end - start <= 19]
        yield from ((a, end) for a, n in open_ if n >= 7)
        last = end


def candidates(text: str) -> list[tuple[str, int, int]]:
    """Spans that may be personal data in another spelling. They may overlap."""
    found = [("written_email", *span) for span in _written_emails(text)]
    if _DIGIT.search(text):
        found += [("number", *span) for span in _numbers(text)]
        found += [("iban", *m.span()) for m in _IBAN.finditer(text)]
    return found


def _joined(gap: str) -> int:
    """How the nearest digit is joined to a span, from the characters between outwards: 0 not at
    all, 1 with a space, 2 closely."""
    marks = len(gap) - len(gap.lstrip(" ./()-+"))
    return (1 if " " in gap[:marks] else 2) if marks and gap[marks:marks + 1] in tuple("0123456789") else 0


@lru_cache(1000)
def _digits_on(around: str) -> int:
    """How many digits go on at the start of ``around``, as in a list of numbers."""
    return len(_DIGIT.findall(_CHAIN.match(around)[0]))


def _divides(text: str, start: int, end: int, size: int) -> bool:
    """Whether the digits that go on before and after a span of ``size`` digits are whole multiples
    of it, as in a list of numbers of one form."""
    return size > 0 and _digits_on(text[max(0, start - 200):start][::-1]) % size == 0 == _digits_on(text[end:end + 200]) % size


@lru_cache(1000)
def _distances(before: str) -> list[int]:
    """How far before a span the last hint at personal data is, and the last hint at something else."""
    hints = [list(hint.finditer(before)) for hint in (_CUES, _OTHER)]
    return [len(before) - found[-1].end() if found else 99 for found in hints]


@lru_cache(1000)
def _hinted(after: str) -> bool:
    return bool(_CUES.search(after))


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and context of one candidate. Neighbouring candidates share their context, so what it
    tells is remembered for a while."""
    span, before, after = text[start:end], text[max(0, start - _CONTEXT):start], text[end:end + _CONTEXT // 2]
    digits = "".join(_DIGIT.findall(span))
    groups = [len(x) for x in _DIGITS.findall(span)]
    shifted = span.replace(" ", "")[4:] + span.replace(" ", "")[:4]
    spoken = kind == "written_email"
    return [
        KINDS.index(kind), len(span), len(digits), len(groups), max(groups, default=0), min(groups, default=0),
        groups[0] if groups else 0, groups[-1] if groups else 0, span.count("."), span.count("-"), span.count("/"),
        span.count(" "), span.count("("), span.startswith(("+", "(", "0")), len(digits) > 12 and luhn(digits),
        kind == "iban" and int("".join(str(int(c, 36)) for c in shifted)) % 97 == 1,
        spoken and bool(re.search(r"\Wat\W", span, re.I)) + 2 * bool(re.search(r"\Wdot\W", span, re.I)),
        "(" in span or "[" in span or "{" in span,
        bool(_YEAR_FIRST.match(span)) + 2 * bool(_YEAR_LAST.search(span)), *_distances(before), _hinted(after),
        _joined(before[:-4:-1]), _joined(after[:3]), _divides(text, start, end, len(digits)),
    ]


def _iban(draw: random.Random) -> str:
    country, account = draw.choice(["DE", "FR", "ES", "GB"]), "".join(draw.choices("0123456789", k=18))
    number = int("".join(str(int(c, 36)) for c in f"{account}{country}00"))
    plain = f"{country}{98 - number % 97:02d}{account}"
    return draw.choice([plain, " ".join(plain[i:i + 4] for i in range(0, len(plain), 4))])


def examples(count: int = EXAMPLES, seed: int = 3) -> Iterator[tuple[str, set[tuple[int, int]]]]:
    """Made-up texts with one value, a list of values, or a value after another number, and the
    places of the personal data in them."""
    draw = random.Random(seed)
    personal = ["(###) ###-####", "###-###-####", "###.###.####", "0## ### ####", "0# ## ## ## ##", "0### #######",
                "0###/#######", "###-##-####", "#### #### #### ####", "####.####.####.####", "NAME (at) NAME.com",
                "NAME at NAME dot org", "NAME.NAME [at] NAME [dot] net", "NAME @ NAME.com", "IBAN"]
    neutral = ["20##-0#-1#", "0#/1#/20##", "1#.0#.20##", "20## 20## 20##", "20##-20##", "978-#-##-######-#", "########",
               "##########", "################", "###########", "#.#.#.###.##", "##.### ##.###", "# # # # # # # #", "## ## ## ##",
               "###,###", "### ### ###", "20##0#1# 1#####", "20##-0#-1# 0#", "NAME @ NAME. Name", "NAME at NAME dot", "AB## #### #### ####"]
    cues = {True: ["call", "phone:", "tel.", "mobile", "contact", "reach me", "SSN", "card", "IBAN", "mail", "write to"],
            False: ["version", "order", "invoice", "ISBN", "pages", "ref", "total", "since", "between", "no.", "serial"]}

    def word() -> str:
        return "".join(draw.choices("aeiounrstlhdm", k=draw.randint(2, 9)))

    for _ in range(count):
        is_personal = draw.random() < 0.5
        form = draw.choice(personal if is_personal else neutral)
        kind = draw.random()
        text = " ".join([*(word() for _ in range(draw.randint(0, 6))), *([draw.choice(cues[is_personal])] if draw.random() < 0.7 else []), ""])
        if 0.3 < kind < 0.45:
            text += f"{draw.choice([draw.randint(1, 99), draw.randint(1950, 2040)])} "
        places = set()
        for i in range(draw.randint(2, 4) if kind < 0.3 else 1):
            value = _iban(draw) if form == "IBAN" else re.sub("NAME", lambda _: word(), re.sub("#", lambda _: draw.choice("0123456789"), form))
            text += draw.choice([" ", " ", ", ", " / "]) if i else ""
            places.add((len(text), len(text) + len(value)))
            text += value
        yield f"{text} {word()} {word()}", places if is_personal else set()


@cache
def selector() -> tuple[BoostedTrees, float]:
    """Trees and threshold, learned on two thirds of the examples and calibrated on the rest."""
    rows, labels, owners = [], [], []
    for owner, (text, places) in enumerate(examples()):
        for kind, start, end in candidates(text):
            rows.append(features(text, kind, start, end))
            labels.append((start, end) in places)
            owners.append(owner)
    x, y = np.array(rows, float), np.array(labels, float)
    held_out = np.array(owners) % 3 == 0
    trees = BoostedTrees(x[~held_out], y[~held_out])
    chance = trees.chance(x[held_out])
    order = np.argsort(-chance)
    right = np.cumsum(y[held_out][order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(right >= PRECISION)
    return trees, float(max(chance[order[enough[-1]]] if len(enough) else 1.0, 0.5))


def personal_spans(text: str | None, trees: BoostedTrees, threshold: float) -> list[dict]:
    """All personal data in one text, by kind as in ``KINDS``, then by place. Of overlapping
    proposals the likeliest stays, and none replaces a base span."""
    text = text or ""
    found = base_spans(text)
    is_known = overlap_test((start, end) for _, start, end in found)
    proposed = [c for c in candidates(text) if not is_known(c[1], c[2])]
    if proposed:
        groups = (proposed[i:i + _AT_ONCE] for i in range(0, len(proposed), _AT_ONCE))
        chance = np.concatenate([trees.chance(np.array([features(text, *c) for c in group], float)) for group in groups])
        taken: dict[int, tuple[str, int, int]] = {}
        for i in np.argsort(-chance, kind="stable"):
            kind, start, end = proposed[i]
            if chance[i] < threshold:
                break
            if not any(place in taken for place in range(start, end)):
                taken.update(dict.fromkeys(range(start, end), proposed[i]))
        found += sorted(set(taken.values()), key=lambda s: (KINDS.index(s[0]), s[1]))
    return [{"kind": kind, "start": start, "end": end} for kind, start, end in found]


def find_personal_data(text: str | Column) -> Column:
    """Column function: personal data as an array of (``kind``, ``start``, ``end``) in code
    points, ends exclusive. Null text has none."""
    trees, threshold = selector()

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([personal_spans(t, trees, threshold) for t in texts], dtype=object)

    return spans(F.col(text) if isinstance(text, str) else text)


def redact(text: str, spans: str) -> Column:
    """``text`` with each span replaced by its kind in brackets."""
    by_place = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    read = F.aggregate(by_place, start, lambda state, s: F.when(s["start"] < state["at"], state).otherwise(F.struct(
        s["end"].alias("at"), F.concat(state["parts"], F.array(F.concat(
            F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit("["), s["kind"], F.lit("]")))).alias("parts"))))
    return F.concat(F.array_join(read["parts"], ""), F.substring(F.col(text), read["at"] + 1, F.length(text)))


def document_personal_data(docs: DataFrame) -> DataFrame:
    """Per document the number of base spans by kind, the SHA-256 of their list, and all spans."""
    found = docs.select("doc_id", find_personal_data("text").alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *(_count(kind) for kind in BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
