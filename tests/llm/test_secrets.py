"""The secret scan against plain pattern matching. All credentials and tokens are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from meritgrid.llm import secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def listed(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def made_up(seed):
    draw = random.Random(seed)
    parts = ["PassWord", "token", "api_key", "APIKEY", "secret:", "=", ": ", "\"", "'", " ", "\n", "é", "😀", "abc", "x9", "AKIA", "A" * 15, "Z7" * 9, "0af3" * 6, "0af3" * 5, "hunter22", "ſecret=abcdefg", "token=ab"]
    return "".join(draw.choice(parts) for _ in range(draw.choice([1, 5, 30, 300])))


def test_patterns_equal_plain_matching(spark):
    texts = [made_up(k) for k in range(400)] + [" token=abcdef0" * 3000]
    found = secrets.find_secrets(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    for r in found:
        assert [(s.start, s.kind, s.end) for s in r.spans if s.kind < 3] == listed(texts[r.doc_id])


def test_running_total(spark):
    sizes = [0, 1, 2, 3, 4, 7, 500]
    arrays = spark.createDataFrame([([k % 11 for k in range(n)],) for n in sizes], "v array<long>")
    for r in arrays.select("v", secrets.running_total(F.col("v"), 3).alias("s")).collect():
        assert r.s == [sum(r.v[: k + 1]) for k in range(len(r.v))]


def test_random_strings_are_told_from_names(spark):
    draw = random.Random(3)
    words = "get user name service account manager configuration index update message handler factory request response abstract session value default error".split()
    names = [draw.choice(["", "_", "-"]).join(draw.choice([str.title, str])(draw.choice(words)) for _ in range(draw.randint(4, 8))) for _ in range(1500)]
    keys = ["".join(draw.choice(alphabet) for _ in range(n)) for alphabet in (secrets.ENCODINGS[1], secrets.ENCODINGS[4], secrets.ENCODINGS[5]) for n in (40, 64) for _ in range(40)]
    ordered = ["".join(map(chr, range(97, 123))) + "0123456789", "ab" * 20, "a" * 9000, secrets.ENCODINGS[5]]
    texts = [f"see {x} there" for x in [*keys, *names, *ordered]]
    found = {r.doc_id for r in secrets.find_secrets(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect() if r.spans}
    assert len([k for k in found if k < len(keys)]) > 0.9 * len(keys)
    assert len([k for k in found if k >= len(keys)]) <= 0.05 * len(found)


def test_odd_rows(odd_docs, no_docs):
    found = secrets.find_secrets(odd_docs.withColumns({"spans": F.lit("other"), "tokens": F.lit(1), "listed": F.lit(2)})).collect()
    assert len(found) == 11 and not any(r.spans for r in found)
    assert secrets.find_secrets(no_docs).isEmpty()
