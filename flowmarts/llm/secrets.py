"""Finding credentials in texts.

Three patterns are strong enough alone: an assignment to a name like ``password``, an access key
and a long hexadecimal string. Others mean little alone: a random-looking token may be anything,
and so may an account name or an address. They are reported only together: parts of one document
are joined on their positions, and a weak secret counts when an access identifier or an endpoint
stands close to it, an identifier when a secret does.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmarts.llm.common import overlap_test, use_shared_folder

#: Parts of one credential start at most this many characters apart.
SCOPE = 300
KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_HINTS = ("pass", "secret", "token", "api")
_IDENTIFIER = re.compile(
    r"""\b(?:user(?:name)?|uid|login|account|client|(?:shared[ _-]?)?access|app)(?:[ _-]?(?:id|key|name))*["']?\x20?[:=]\x20?["']?([\w.@+-]{2,})""", re.I | re.A)
#: An address up to its query or the next setting. The user part before a host is not in it, but in groups of its own.
_ENDPOINT = re.compile(
    r"""\b(?:[a-z][a-z0-9+]{1,9}://(?:(?P<user>[^\s"'<>/?#:@;]*+)(?::(?P<secret>[^\s"'<>/?#;]*))?@)?"""
    r"""|(?:host|endpoint|server)["']?\x20?[:=]\x20?["']?(?![a-z][a-z0-9+]{1,9}://)(?=[^\s"'<>;?]{4}))(?P<host>[^\s"'<>;?]+)""", re.I | re.A)
#: A value given to a name that ends like that of a key. A bare access key is an identifier.
_KEYED = re.compile(
    r"""(?:(?P<plain>pwd|pass(?:word|wd|phrase)|secret|(?:shared|secret)[ _-]?access[ _-]?key)|(?<!access)(?<!access[ _-])key|pass|token|sig(?:nature)?)"""
    r"""["']?\x20?[:=]\x20?["']?(?P<value>[^\s"'<>;&,]{3,}[^\s"'<>;&,.:?)\]}])""", re.I | re.A)
#: Says where a secret goes, but is none: a variable, a template field or a mask.
_BLANK = re.compile(r"\$?[{(\[].*|\$[A-Z_]+|%\w+%|[*.]+|[xX]+", re.A)
_TOKEN = re.compile(r"(?<![\w+/.-])[\w+/-]{20,}+={0,2}(?![\w+/=-])", re.A)
_UUID = re.compile(r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
_RUN = re.compile(r"[0-9A-Za-z]{16}")
#: Words joined by their capitals, like names in program code.
_JOINED_WORDS = re.compile(r"(?:[A-Z]*+[a-z]{2,}+)+[A-Z]*")
_PARTS = "array<struct<kind:string,role:string,start:int,end:int>>"


def is_mixed(value: str) -> bool:
    """Whether a value is no plain word: it has digits and letters, or a capital after a small letter."""
    small = re.search("[a-z]", value)
    return bool(re.search("[0-9]", value) and re.search("[A-Za-z]", value) or small and re.search("[A-Z]", value[small.end():]))


def looks_random(token: str) -> bool:
    """Whether a long token may be a key: a UUID, or at least two of digits, small letters and
    capitals. With small letters and only one more kind, it must not look like joined words."""
    digit, small, capital = (bool(re.search(kind, token)) for kind in ("[0-9]", "[a-z]", "[A-Z]"))
    if digit and capital or _UUID.fullmatch(token):
        return True
    return small and (digit or capital) and bool(_RUN.search(token)) and not _JOINED_WORDS.fullmatch(token)


def text_parts(text: str | None) -> list[dict]:
    """Parts of credentials in one text: strong ones have one of ``KINDS``, weak ones do not."""
    text = text or ""
    lower, found = text.lower(), []

    def add(kind: str, role: str, start: int, end: int) -> None:
        found.append({"kind": kind, "role": role, "start": start, "end": end})

    if any(hint in lower for hint in _HINTS):
        for m in _ASSIGN.finditer(text):
            if len(m[2]) >= 8:
                add("assign", "secret", *m.span())
    if "AKIA" in text:
        for m in _ACCESS.finditer(text):
            if len(m[0]) >= 16:
                add("access", "identifier", *m.span())
    for m in _HEX.finditer(text):
        add("hex", "secret", *m.span())
    is_strong = overlap_test((x["start"], x["end"]) for x in found)

    def add_weak(kind: str, role: str, start: int, end: int) -> None:
        if not is_strong(start, end):
            add(kind, role, start, end)

    taken: list[tuple[int, int]] = []

    def add_free(role: str, spans: Iterable[tuple[int, int]]) -> None:
        is_taken = overlap_test(taken)
        fresh = [span for span in spans if not is_taken(*span)]
        for span in fresh:
            add_weak(f"linked_{role}", role, *span)
        taken.extend(fresh)

    if ":" in text or "=" in text:
        addresses = list(_ENDPOINT.finditer(text))
        for m in addresses:
            add("endpoint", "endpoint", *m.span("host"))
            taken.append(m.span("host"))
        # A random-looking user without a password is an access token.
        is_token = [bool(m["user"] and not m["secret"] and _TOKEN.fullmatch(m["user"]) and looks_random(m["user"])) for m in addresses]
        add_free("secret", [m.span("user" if alone else "secret") for m, alone in zip(addresses, is_token, strict=True)
                            if alone or m["secret"] and not _BLANK.fullmatch(m["secret"])])
        add_free("identifier", [m.span("user") for m, alone in zip(addresses, is_token, strict=True) if m["user"] and not alone])
        add_free("secret", [m.span("value") for m in _KEYED.finditer(text)
                            if not _BLANK.fullmatch(m["value"]) and (m["plain"] or is_mixed(m["value"]))])
        add_free("identifier", [m.span(1) for m in _IDENTIFIER.finditer(text)])
    add_free("secret", [m.span() for m in _TOKEN.finditer(text) if looks_random(m[0])])
    return found


def credential_parts(text: str | Column) -> Column:
    """Column function: :func:`text_parts`."""
    @F.pandas_udf(_PARTS)
    def parts(texts: pd.Series) -> pd.Series:
        return pd.Series([text_parts(t) for t in texts], dtype=object)

    return parts(F.col(text) if isinstance(text, str) else text)


def linked_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak parts of ``parts(row, kind, role, start, end)`` that a complementary part backs.

    This is an interval join on positions. Positions fall into stretches of ``scope`` characters,
    and of each role only the first and the last part of a stretch are kept: one of them is
    within reach whenever any part of the stretch is. So a text full of parts makes no pairs.
    """
    stretch = F.floor(F.col("start") / scope)
    edges = parts.groupBy(F.col("row").alias("r"), F.col("role").alias("other"), stretch.alias("s")).agg(
        F.min("start").alias("first"), F.max("start").alias("last"))
    weak = parts.where(F.col("kind").startswith("linked_")).withColumn(
        "near", F.explode(F.array(stretch - 1, stretch, stretch + 1)))
    complement = (F.col("other") != F.col("role")) & ((F.col("other") == "secret") | (F.col("role") == "secret"))
    reach = (F.abs(F.col("first") - F.col("start")) <= scope) | (F.abs(F.col("last") - F.col("start")) <= scope)
    joined = weak.join(edges, (weak["row"] == edges["r"]) & (weak["near"] == edges["s"]) & complement & reach, "left_semi")
    return joined.select("row", "kind", "start", "end").distinct()


def credentials(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with ``secrets``: an array of (``start``, ``order``, ``kind``,
    ``end``) in the order of the text; strong ones and linked weak ones. Positions are code
    points, ends exclusive. Rows are told apart by number, so null and repeated ids are fine."""
    use_shared_folder(docs.sparkSession)
    kept = F.struct(*(c for c in docs.columns if c != text_col))
    found = docs.select(kept.alias("doc"), credential_parts(text_col).alias("parts")).withColumn(
        "row", F.monotonically_increasing_id()).checkpoint()
    linked = linked_parts(found.select("row", F.inline("parts"))).groupBy(F.col("row").alias("r")).agg(
        F.collect_list(F.struct("start", F.lit(len(KINDS)).alias("order"), "kind", "end")).alias("weak"))
    strong = F.transform(F.filter("parts", lambda p: p["kind"].isin(*KINDS)), lambda p: F.struct(
        p["start"].alias("start"), (F.array_position(F.array(*map(F.lit, KINDS)), p["kind"]) - 1).cast("int").alias("order"),
        p["kind"].alias("kind"), p["end"].alias("end")))
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    both = found.join(linked, found["row"] == linked["r"], "left")
    return both.select("doc.*", F.sort_array(F.concat(strong, F.coalesce("weak", none))).alias("secrets"))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(docs: DataFrame) -> DataFrame:
    """Per document the number of strong findings by kind, the SHA-256 of their list, and the
    list of all findings."""
    found = credentials(docs.select("doc_id", "text"))
    strong = F.filter("secrets", lambda s: s["kind"].isin(*KINDS))
    return found.select("doc_id", *(_count(kind) for kind in KINDS), F.sha2(as_text(strong), 256).alias("base_sha256"),
                        as_text(F.col("secrets")).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
