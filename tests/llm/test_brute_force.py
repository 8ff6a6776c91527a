"""Each operator against a plain restatement of what it computes, on made-up texts."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meritgrid.llm import contamination, conversations, maxent, near_duplicates, orc_ids, passages, quality, substrings, suffixes, tokens, urls
from tests.llm.conftest import prose

WORD = re.compile("[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text)


def edited(text: str, share: float, draw: random.Random) -> str:
    return " ".join(w if draw.random() > share else f"new{draw.randrange(9999)}" for w in text.split(" "))


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Prose with exact and near copies, shared passages and texts that repeat themselves."""
    draw, found = random.Random(5), {}
    shared = prose(900, 60)
    for k in range(160):
        text = prose(k, draw.choice([3, 30, 120, 300]))
        kind = draw.random()
        if kind < 0.45 and found:
            text = edited(found[draw.choice(list(found))], draw.choice([0, 0.01, 0.03, 0.06]), draw)
        elif kind < 0.6:
            text = text + " " + shared + " " + prose(k + 500, 20)
        elif kind < 0.7:
            text = text[: draw.randrange(1, 130)] * draw.randrange(2, 9)
        found[k] = text
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, f"s{k % 3}") for k, t in texts.items()], "doc_id long, text string, source string").repartition(5)


def test_statistics(docs, texts):
    def plain(text):
        words, lines, inside = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)], set()
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(runs)
        for k, r in enumerate(runs):
            inside |= {k, k + 1, k + 2} if often[r] > 1 else set()
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)

    assert {r[0]: tuple(r[1:]) for r in quality.text_statistics(docs).collect()} == {k: plain(t) for k, t in texts.items()}


def test_common_lines_reject_depleted_documents(spark):
    menu = "Home News Contact and many other entries of a long menu that is on each page\n"
    pages = [(k, menu * 3 + (prose(k, 60) if k else "short"), "host") for k in range(30)] + [(99, menu + prose(99, 60), "elsewhere")]
    docs = spark.createDataFrame(pages, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in quality.judge(docs, min_words=10, max_repeat=1.0).collect()}
    assert not found[0].kept and found[0].common_share > 0.9
    assert found[99].kept and found[99].common_share == 0
    kept = {r.doc_id: r.text for r in quality.keep_good(docs, min_words=10, max_repeat=1.0, max_common=0.8).collect()}
    assert kept[5] == prose(5, 60) and kept[99].startswith("Home")


def test_near_duplicate_groups(docs, texts):
    sets = {}
    for k, t in texts.items():
        w = WORD.findall(lower(t))
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.find_groups(docs).collect()}
    assert found == {k: (len(s), group[k], group[k] == k) for k, s in sets.items()}
    assert len(set(group.values())) < len(group)


def test_large_group_of_near_copies(spark):
    draw, base = random.Random(2), prose(1, 150)
    rows = [(k, edited(base, 0.005 + 0.05 * draw.random(), draw)) for k in range(300)]
    docs = spark.createDataFrame([(1000, base), *rows], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.find_groups(docs).collect()}
    shingle = lambda t: {tuple(t.split(" ")[k : k + 5]) for k in range(len(t.split(" ")) - 4)}
    own = shingle(base)
    linked = [k for k, t in rows if len(own & shingle(t)) >= 0.75 * len(own | shingle(t))]
    assert len(linked) > 50 and {found[k] for k in linked} == {found[1000]}


def test_texts_that_hold_a_shorter_one(spark):
    rows = []
    for k in range(3000):  # 99 shingles, and the same with 33 more: a similarity of exactly 0.75
        text = [f"{k}w{i}" for i in range(136)]
        rows += [(2 * k, " ".join(text[:103])), (2 * k + 1, " ".join(text))]
    found = near_duplicates.find_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("component_id <> doc_id - doc_id % 2").count() == 0


def test_substrings(docs, texts):
    seen, left = set(), {}
    for k, t in sorted(texts.items()):
        data = t.encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(data[i : i + 100])
        if gone.any():
            left[k] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    found = {r.doc_id: r for r in substrings.remove_repeats(docs).collect()}
    assert {k: bytes(r.kept) for k, r in found.items()} == left
    for k, r in found.items():
        assert sum(e - s for s, e in r.spans) == len(texts[k].encode()) - len(r.kept)


def test_suffix_order():
    draw = random.Random(3)
    data = "".join(draw.choice("ab") * draw.choice([1, 3, 40]) for _ in range(300)).encode()
    starts = np.arange(len(data) - 50)
    want = {}
    for k in starts.tolist():
        want.setdefault(data[k : k + 50], []).append(k)
    found = [sorted(g) for g in suffixes.equal_suffixes(np.frombuffer(data, np.uint8), starts, 50)]
    assert found == [want[k] for k in sorted(want) if len(want[k]) > 1]


def test_passages_keep_the_first(spark):
    shared = prose(77, 60)
    rows = [(k, prose(k, 40) + "\n" + shared + "\n" + prose(k + 50, 40)) for k in (3, 1, 2)]
    found = {r.doc_id: r for r in passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = dict(rows)
    assert found[1].text == texts[1] and found[1].removed == []
    for k in (2, 3):
        (start, end), = found[k].removed
        assert shared.strip() in texts[k][start:end] and found[k].text == texts[k][:start] + texts[k][end:]
        assert len(found[k].text) >= len(texts[k]) - len(shared) - 2


def test_passages_that_begin_and_end_within_sentences(spark):
    named = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    shared = named("a", 22) + ". " + named("b", 10) + ". " + named("c", 22)  # ten words in whole sentences
    rows = [(k, f"{named(f'x{k}y', 9)} {shared} {named(f'z{k}y', 9)}.") for k in (1, 2)]
    found = {r.doc_id: r.text for r in passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: rows[1][1].replace(shared, "")}


def test_contamination(spark, docs, texts):
    plain = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = {k: plain.findall(lower(t)) for k, t in texts.items()}
    long_text = next(t for t in texts.values() if len(t) > 900)
    tests = {7: long_text[200:500], 10: prose(4000, 40), 8: " ".join(words[next(iter(words))][1:3]), 9: None}
    windows = {}
    for i, t in tests.items():
        w = plain.findall(lower(t or ""))
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add(str(i))
    want = {}
    for k, w in words.items():
        hit, found = set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if own := windows.get(tuple(w[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= own
        want[k] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    items = spark.createDataFrame(list(tests.items()), "item_id long, text string")
    assert {r[0]: tuple(r[1:]) for r in contamination.find_contamination(docs, items).collect()} == want


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_equal_the_library(spark, texts, vocabulary_folder, name):
    path = os.path.join(vocabulary_folder, name)
    own, draw = tokens.Codec(path), random.Random(1)
    pieces = ["a", "th", "e", "'s", "'", " ", " ", "  ", "\n", "\t", "é", "É", "́", "\xa0", "\x1c", "12", "!?", "<|endoftext|>", "日本", "🙂"]
    mixed = ["".join(draw.choices(pieces, k=draw.randrange(60))) for _ in range(1500)]
    for text in [*texts.values(), *mixed]:
        ids = own.library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert own.decode(np.array(ids, np.uint32)) == own.library.decode(ids, skip_special_tokens=False)
        cut = draw.randrange(len(text) + 1)
        assert own.join(text[:cut], own.encode(text[:cut]), text[cut:], own.encode(text[cut:]), 8).tolist() == ids
    unsplit = {0: "".join(draw.choices("aehst", k=5000)), 1: prose(5, 900), 2: "short"}
    docs = spark.createDataFrame(list(unsplit.items()), "doc_id long, text string")
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in tokens.encode_texts(docs, path, piece_chars=700).collect()}
    assert found == {k: own.library.encode(t, add_special_tokens=False).ids for k, t in unsplit.items()}


def test_token_files(spark, docs, texts, vocabulary_folder, tmp_path):
    path = os.path.join(vocabulary_folder, "byte_bpe_50k.json")
    orc_ids.write_token_ids(docs, f"{tmp_path}/ids", path, end_id=2)
    written = orc_ids.read_token_ids(spark, f"{tmp_path}/ids")
    own, start, want = tokens.Codec(path), 0, {}
    for k, t in sorted(texts.items()):
        ids = np.append(own.encode(t), 2).astype("<u4")
        want[k] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {r[0]: tuple(r[1:]) for r in orc_ids.token_positions(written).collect()} == want
    assert written.where("doc_id = 17").first().ids == [*own.encode(texts[17]).tolist(), 2]


def test_language_model_beats_word_frequency(spark):
    draw = random.Random(4)
    nouns, verbs = [f"n{k}ou" for k in range(60)], [f"v{k}en" for k in range(60)]
    rows = [(k, " ".join(draw.choice(nouns if i % 2 else verbs) for i in range(120))) for k in range(300)]
    found = maxent.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 != 1).collect()
    held = [r for r in found if r.doc_id % 5 == 1]
    count = Counter(w for k, t in rows if k % 5 != 1 for w in [*t.split(), None])
    n, v = sum(count.values()), len(count)
    for r in held:
        plain = sum(np.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in [*rows[r.doc_id][1].split(), None])
        assert r.base_score == pytest.approx(plain) and r.train_tokens == n
        assert r.score > r.base_score + 0.5 * np.log10(2) * r.n_tokens  # knowing what follows what halves the choice


def test_language_model_looks_three_words_back(spark):
    draw, rows = random.Random(8), []
    for k in range(300):
        kinds = [draw.random() < 0.5 for _ in range(3)]
        while len(kinds) < 120:
            kinds.append(not kinds[-3])  # the two words between say nothing about it
        rows.append((k, " ".join(f"n{draw.randrange(60)}ou" if x else f"v{draw.randrange(60)}en" for x in kinds)))
    found = maxent.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 != 1).where("doc_id % 5 = 1").collect()
    assert sum(r.score - r.base_score for r in found) > 0.5 * np.log10(2) * sum(r.n_tokens for r in found)


def test_language_model_grows_with_the_vocabulary(spark):
    texts = spark.createDataFrame([("one two",)], "text string")
    counts = spark.range(40_000).selectExpr("id AS word", "cast(id % 32 AS int) AS ending", "100L AS count")
    assert len(maxent.train(texts, counts).weights) >= 40_000 > len(maxent.train(texts, counts.limit(50)).weights)


def test_urls(spark):
    assert urls.count_terms("http://a.com/free-casino/casino") == (0, 2)
    assert urls.count_terms("http://sussex.ac.uk/freedom") == (0, 0)
    assert urls.count_terms("http://XXX.example.com") == (1, 0)
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block")]
    pages = spark.createDataFrame(enumerate(["https://M.Example.org/es/x?q", "http://xxx.org/a", "http://xxx.net#a", "ftp://notexample.org/es/", "http://a.net/free?casino"]), "page_id long, url string")
    found = [tuple(r)[1:5] for r in urls.filter_urls(pages, rules).orderBy("page_id").collect()]
    assert found == [
        ("m.example.org", "/es/x", "example.org/es/", "block"), ("xxx.org", "/a", "org/", "allow"), ("xxx.net", "", None, "block"),
        ("notexample.org", "/es/", "org/", "allow"), ("a.net", "/free", None, "block"),
    ]


def test_snapshots_collapse(spark):
    draw, talks = random.Random(6), {}
    for k in range(120):  # made-up turns
        old = draw.choice(list(talks.values())) if talks else []
        talks[k] = old[: draw.randrange(len(old) + 1)] + [(draw.choice(["user", None]), draw.choice(["a", "b", None])) for _ in range(draw.randrange(3))]
    rows = [(k, i, *turn) for k, talk in talks.items() for i, turn in enumerate(talk)]
    found = {r.conv_id for r in conversations.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    want = {k for k, a in talks.items() if a and not any(b[: len(a)] == a and (len(b) > len(a) or j < k) for j, b in talks.items())}
    assert found == want
