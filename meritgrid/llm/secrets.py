"""Secret scan: credentials by their form, and other strings that are too random to be words.

Passwords in assignments, access keys and long hexadecimal strings are found by
pattern. Every other long token gets a battery of tests in the alphabet of the
encoding that it seems to use: chi-squared uniformity of its characters, runs above
and below the middle of the alphabet, and serial correlation. Each test asks how
likely an ordinary string (letters as frequent as in prose, or in sequence) would
look this random. Short strings can't look very random, so tokens compete only with
others of their encoding and length, and a false-discovery limit over all different
tokens of such a class decides how strong the evidence must be.

Everything is DataFrame functions; the only table that is collected has one row for
each class of tokens.
"""

from __future__ import annotations

from string import ascii_lowercase as lower, ascii_uppercase as upper, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meritgrid.llm.components import stored

#: Kinds found by pattern, in the order in which they are listed: the pattern, the group whose length counts, and its least length.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
KINDS = [*PATTERNS, RANDOM]

#: Alphabets in which random strings are written, the narrowest first.
ENCODINGS = [digits + "abcdef", digits + "ABCDEF", upper + "234567", digits + lower, digits + upper + lower, upper + lower + digits + "+/", upper + lower + digits + "-_"]
TOKEN = r"[A-Za-z0-9+/_-]{%d,}"

#: Sums of the squares and cubes of letter frequencies in prose, and of digits in numbers.
PROSE, NUMBERS = (0.0655, 0.0058), (0.1, 0.01)
#: Share of complete order (in runs or in serial correlation) that counts as a sequence.
ORDERED = 0.8


def _let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _sum(values: Column, kind: str = "long") -> Column:
    return F.aggregate(values, F.lit(0).cast(kind), lambda a, x: a + x)


def running_total(values: Column, block: int = 256) -> Column:
    """Sums of the first 1, 2, 3, ... elements of an array of longs. Blocks keep the work small for long arrays."""
    within = lambda xs: F.transform(xs, lambda _, i: _sum(F.slice(xs, 1, i + 1)))
    blocks = lambda xs: F.transform(F.sequence(F.lit(0), F.floor((F.size(xs) - 1) / block)), lambda b: within(F.slice(xs, (b * block + 1).cast("int"), block)))
    ends = lambda bs: within(F.transform(bs, lambda b: F.element_at(b, -1)))
    joined = lambda bs: _let(ends(bs), lambda e: F.flatten(F.transform(bs, lambda b, i: F.transform(b, lambda x: x + F.when(i > 0, F.get(e, i - 1)).otherwise(0)))))
    return F.when(F.size(values) == 0, values).otherwise(_let(values, lambda xs: _let(blocks(xs), joined)))


def _places(text: Column, pattern: str, group: int = 0) -> Column:
    """start, end (exclusive, in characters) and the text of ``group`` of each match, leftmost first and without overlap."""
    size = lambda x: F.length(x).cast("long")

    def placed(hits: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(hits))
        ends = running_total(F.zip_with(gaps, hits, lambda g, h: size(g) + size(h)))
        whole = F.zip_with(ends, hits, lambda e, h: F.struct((e - size(h)).alias("start"), e.alias("end"), h.alias("text")))
        if not group:
            return whole
        return F.zip_with(whole, F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda w, t: F.struct(w["start"].alias("start"), w["end"].alias("end"), t.alias("text")))

    none = F.array().cast("array<struct<start:bigint,end:bigint,text:string>>")
    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hits: F.when(F.size(hits) > 0, placed(hits)).otherwise(none))


def _above(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z`` (polynomial approximation, error below 1e-7)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    tail = F.exp(-z * z / 2) * 0.3989422804 * t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    return F.when(z >= 0, tail).otherwise(1 - tail)


def _ordinary(token: Column, alphabet: str) -> Column:
    """How likely an ordinary string of this length would pass all tests as well as ``token`` does."""
    k = len(alphabet)
    squares, cubes = NUMBERS if k == 16 else PROSE

    def tested(v: Column) -> Column:
        n = F.size(v).cast("double")
        # Uniform use of the alphabet: ordinary strings favour some characters, which raises chi-squared.
        counts = F.transform(F.lit([*alphabet]), lambda c: (F.length(token) - F.length(F.replace(token, c, F.lit("")))).cast("double"))
        chi = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x * x) * k / n - n
        expected = (k - 1) + (n - 1) * (k * squares - 1)
        spread = k * F.sqrt(2 * (n - 1) / n * (squares + 2 * (n - 2) * cubes - (2 * n - 3) * squares**2))
        uniform = _above((expected - chi) / spread)
        # Order: neighbours in the same half of the alphabet, and close to each other in it.
        following = F.slice(v, 2, F.size(v))
        ahead = F.slice(v, 1, F.size(v) - 1)
        runs = 1 + _sum(F.zip_with(ahead, following, lambda a, b: ((a > k / 2) != (b > k / 2)).cast("long")))
        excess = F.abs(2 * runs / n - 1)
        products = F.zip_with(ahead, following, lambda a, b: (a - (k + 1) / 2) * (b - (k + 1) / 2))
        serial = F.abs(_sum(products, "double") / (n - 1) * 12 / (k * k - 1))
        return F.greatest(uniform, *(_above((ORDERED - x) * F.sqrt(n)) for x in (excess, serial)))

    return _let(F.transform(F.regexp_extract_all(token, F.lit("."), F.lit(0)), lambda c: F.position(c, F.lit(alphabet))), tested)


def _tested(token: Column) -> Column:
    """class (encoding and length) and evidence (tenths of a power of ten against an ordinary string) of a token; null if no encoding fits."""
    found = F.lit(None)
    for code, alphabet in reversed([*enumerate(ENCODINGS)]):
        fits = F.translate(token, alphabet, "") == ""
        length = F.least(F.floor(F.log2(F.length(token) / 8)), F.lit(9))
        evidence = F.floor(-10 * F.log10(F.greatest(_ordinary(token, alphabet), F.lit(1e-7)))).cast("int")
        found = F.when(fits, F.struct((10 * code + length).cast("int").alias("class"), evidence.alias("evidence"))).otherwise(found)
    return found


def evidence_needed(tokens: DataFrame, max_false: float) -> dict[int, int]:
    """The least evidence for each class so that at most ``max_false`` of the tokens above it are expected to be ordinary.

    ``tokens`` has class, evidence and digest; repeats of a token count once. There
    are at most 70 classes, and so many entries at most; a class without
    discoveries has none.
    """
    counts = tokens.dropDuplicates(["class", "digest"]).groupBy("class", "evidence").agg(F.count("*").alias("n"))
    upwards = Window.partitionBy("class").orderBy(F.col("evidence").desc())
    sums = counts.select("class", "evidence", F.sum("n").over(upwards).alias("above"), F.sum("n").over(Window.partitionBy("class")).alias("all"))
    enough = sums.where(F.col("all") * F.pow(F.lit(10.0), -F.col("evidence") / 10) <= max_false * F.col("above"))
    return {r["class"]: r["evidence"] for r in enough.groupBy("class").agg(F.min("evidence").alias("evidence")).collect()}


def find_secrets(docs: DataFrame, max_false: float = 0.05, min_random: int = 20) -> DataFrame:
    """The secrets in every whole text of ``docs`` (doc_id, text): doc_id and spans (start, kind, end), a row for each input row.

    Positions count characters; ends are exclusive. Spans run in order of start,
    then of kind as ``KINDS`` lists them, and ``kind`` is its place in that list.
    Spans of different kinds may overlap, but a random string (of ``min_random``
    characters or more) is listed only where no pattern matches. ``max_false`` is
    the share of ordinary strings that may be expected among the random ones. A
    null text has no spans; repeated rows are each reported.
    """
    text = F.coalesce("text", F.lit(""))
    span = lambda kind: lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"))
    long = lambda least: lambda m: F.length(m["text"]) >= least
    listed = [F.transform(F.filter(_places(text, pattern, group), long(least)), span(kind)) for kind, (pattern, group, least) in enumerate(PATTERNS.values())]
    tokens = F.transform(_places(text, TOKEN % min_random), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.xxhash64(m["text"]).alias("digest"), _tested(m["text"]).alias("t")))
    found = stored(docs.select("doc_id", F.concat(*listed).alias("listed"), F.filter(tokens, lambda x: x["t"].isNotNull()).alias("tokens")), "secrets")
    free = lambda x, spans: ~F.exists(spans, lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"]))
    each = found.where(F.size("tokens") > 0).select(F.explode(F.filter("tokens", lambda x: free(x, F.col("listed")))).alias("x"))
    needed = evidence_needed(each.select("x.t.class", "x.t.evidence", "x.digest"), max_false)
    random = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    if needed:
        least = F.create_map(*(F.lit(v) for pair in needed.items() for v in pair))
        strong = F.filter("tokens", lambda x: F.coalesce(x["t"]["evidence"] >= F.try_element_at(least, x["t"]["class"]), F.lit(False)) & free(x, F.col("listed")))
        random = F.transform(strong, span(len(PATTERNS)))
    return found.select("doc_id", F.sort_array(F.concat("listed", random)).alias("spans"))


def spans_of(kind: int) -> Column:
    """How many of a row's ``spans`` are of one kind."""
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.lit(KINDS)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
