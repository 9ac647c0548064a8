"""Middle filling, repeated lines and spelling variants against plain re-computations. All texts
are made up for the tests."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowmarts.llm import fill_middle, spelling

UNITS = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
SPACE = "\t\n\v\f\r "


def odd_texts():
    texts = ["", None, " ", "\n\n", "word", " lead and trail \t\n", "é à ü ça — 漢字 \U0001f600 end", "a <P> mark", "<<S b< c>", "x" * 50_000,
             " " * 200_000, "one two\n" * 20_000]
    draw = np.random.default_rng(3)
    return texts + ["".join(draw.choice(list("ab é\n\t<>"), draw.integers(1, 60))) for _ in range(300)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t) for i, t in enumerate(odd_texts())] + [(None, "no id at all"), (4, "word"), (4, "word")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {c: F.lit("own") for c in ("form", "n", "line", "lines", "id", "output", "word", "line_set")})


def middle_filling_by_regex(key: str, text: str, rate: int, suffix_first: int):
    units = re.findall(UNITS, text)
    digest = hashlib.sha256(key.encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_middle_filling_matches_regex_and_is_reversible(docs):
    made = docs.select("doc_id", "text", fill_middle.fill_in_middle(F.col("text"), F.col("doc_id"), 7, 90, 50).alias("made"))
    rows = made.withColumn("back", fill_middle.original_text(F.col("made.output"), F.col("made.form"))).collect()
    assert len(rows) == docs.count()
    for r in rows:
        key = "7:" + ("" if r.doc_id is None else str(r.doc_id))
        assert tuple(r.made) == middle_filling_by_regex(key, r.text or "", 90, 50)
        assert r.back == (r.text or "")
    assert {r.made.form for r in rows} == {"plain", "psm", "spm"}


def test_exchange_of_blocks_undoes_itself():
    buffer = bytearray(b"..abcDE..")
    fill_middle.exchange(buffer, 2, 5, 7)
    assert buffer == b"..DEabc.."
    fill_middle.exchange(buffer, 2, 4, 7)
    assert buffer == b"..abcDE.."


def line_key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))


def spelling_by_comparison(counts: dict[str, int], ratio: int):
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= ratio * counts[word]:
            form[word] = best
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        yield word, form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word))


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i:] == b[i + 1:] or len(a) == len(b) and a[i + 1:] == b[i + 1:])


def test_spelling_groups_match_comparing_all_words(spark, monkeypatch):
    draw = np.random.default_rng(8)
    stems = ["aaaa", "aaab", "abcé", "ébcd", "zzzzz", "ÿÿÿÿ", "Ábcd", "a" * 3000, "a" * 2999]
    words = {w: int(draw.integers(2, 5)) for w in stems}
    for word in stems * 12:
        at = int(draw.integers(0, len(word)))
        words.setdefault(word[:at] + str(draw.choice(list("abzéÀ", ))) + word[at + int(draw.integers(0, 2)):], int(draw.integers(1, 40)))
    words |= {"chainabc": 2, "chainabd": 8, "chainaed": 40, "chainfed": 200}
    texts = [" ".join([w.upper() if w.isascii() else w] * n) for w, n in words.items()] + [None, "", "abc abc", "1234 5678"]
    docs = spark.createDataFrame([(t, "own") for t in texts], "text string, word string")
    counts = {w: n for w, n in words.items() if n >= 2}
    # Small stretches of the filter, so that words meet it in several passes.
    monkeypatch.setattr(spelling, "BLOCKS_AT_ONCE", 100)
    found = spelling.spelling_groups(docs, min_length=4, ratio=4).collect()
    expected = sorted(spelling_by_comparison(counts, 4))
    assert sorted(map(tuple, found), key=lambda r: r[0]) == expected
    assert next(r for r in found if r.word == "chainabc").root == "chainfed"
