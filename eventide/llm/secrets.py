"""Credentials in texts: known forms, and strings too random to be language.

Three known forms are found by pattern: values assigned to a password-like
name, access key ids, and long hexadecimal strings.  Every other unbroken
run of 20 or more key characters goes through a battery of randomness tests
for the encoding it seems to use:

* chi-squared: how evenly the characters use the encoding's alphabet;
* runs: how often the text switches between digits, cases and punctuation;
* serial correlation: how well each character predicts the next one.

What ordinary strings give in these tests is measured on the corpus itself:
its repeated words are joined to names and paths of the same length.  The three
results combine into one p-value, each with the weight that best tells random
strings of that encoding from ordinary ones.  Strings are then
accepted by the Benjamini-Hochberg rule within their band of lengths, over
all strings of the corpus, so that of the accepted ones at most the share
``false_share`` is expected to be ordinary text.  Short strings, of which there
are many harmless ones, thus need stronger evidence than long ones.
That share holds for names made of words like the corpus's own; names in a
language that the corpus lacks are taken for random more often.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm import spans
from eventide.session import stage

KINDS = ("assign", "access", "hex", "random")

ASSIGN = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# A run of key characters, tried only where such a run begins.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"

# Characters of each encoding, by the size of its alphabet.
DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = {
    16: DIGITS + LOWER[:6],
    32: LOWER.upper() + DIGITS[2:8],
    36: LOWER + DIGITS,
    64: LOWER.upper() + LOWER + DIGITS + "+/",
}
TESTS = ("coincidence", "switches", "succession")

# Words that names and paths are made of, for corpora too small to show their own.
COMMON_WORDS = """
the and with from this that have which their would about there people between because
government important development knowledge neighbour question thought beautiful system
morning kitchen family children together yesterday difficult husband example journey
und der die das nicht werden durch gesellschaft wirtschaft geschichte freundschaft
schifffahrt hauptbahnhof krankenhaus jahrhundert landschaft wochenende zwischen sprache
arbeitsplatz entwicklung umgebung pflanzen kampf handschuh regierung wissenschaft
los las para como entre desde cuando donde sobre nuestra ciudad trabajo siempre
gobierno desarrollo pregunta conocimiento hermano izquierda mujer guerra
les des dans pour avec sont cette leurs toujours maison travail aujourd
gouvernement beaucoup quelque chose connaissance jeunesse voyage bonheur
src main test user config settings resources application build release version index
linux server client common internal service manager factory default images static public
object project window network backup download keyboard framework access output
2023 2024 17 64 10 3 x86
"""
LEAST_USES = 3
WORDS_A_NAME = 4
# Letters, then digits as one, then punctuation as one.
SYMBOLS = 28
# How many standard deviations a key may be more uneven, and easier to foresee, than random strings on average.
UNEVEN, FORESEEN = 4, 2.5

BINS_PER_NAT = 4
LONGEST_BAND = 12


def _alphabet(value: Column) -> Column:
    """Size of the alphabet of the encoding that ``value`` seems to use."""
    return (
        F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16)
        .when(value.rlike("^[A-Z2-7]+=*$"), 32)
        .when(value.rlike("^([0-9a-z]+|[0-9A-Z]+)$"), 36)
        .otherwise(64)
    )


def _squared_counts(chars: Column) -> Column:
    """Sum over the distinct characters of their squared counts."""
    start = F.struct(F.lit("").alias("last"), F.lit(0).alias("run"), F.lit(0.0).alias("total"))

    def step(done: Column, c: Column) -> Column:
        run = F.when(c == done["last"], done["run"] + 1).otherwise(1)
        return F.struct(c.alias("last"), run.alias("run"), (done["total"] + 2 * run - 1).alias("total"))

    return F.aggregate(F.array_sort(chars), start, step, lambda done: done["total"])


def _pairs(value: Column) -> Column:
    """A number for each pair of neighbouring characters, cases, digits and punctuation taken together."""
    folded = F.translate(F.lower(value), DIGITS + "+/=_-", "{" * 10 + "|" * 5)
    codes = F.transform(F.split(folded, ""), lambda c: F.ascii(c) - ord("a"))
    following = F.slice(codes, 2, F.size(codes))
    return F.zip_with(F.slice(codes, 1, F.size(following)), following, lambda a, b: a * SYMBOLS + b)


def _measure(value: Column, succession: np.ndarray) -> Column:
    """The tests' results for ``value``, per character or pair of characters."""
    n = F.length(value).cast("double")
    squares = _squared_counts(F.split(value, ""))
    switches = F.size(spans.hits(value, "[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+")) - 1
    table = F.split(F.lit(" ".join(f"{x:.4f}" for x in succession.ravel())), " ").cast("array<double>")
    foreseen = F.aggregate(_pairs(value), F.lit(0.0), lambda total, pair: total + F.get(table, pair))
    return F.struct(
        n.alias("n"),
        ((squares - n) / (n * (n - 1))).alias("coincidence"),
        (switches / (n - 1)).alias("switches"),
        (foreseen / (n - 1)).alias("succession"),
    )


def ordinary_names(texts: DataFrame) -> DataFrame:
    """Column ``name``: names and paths of 20 or more characters, made of the words that ``text`` repeats."""
    words = texts.select(F.explode(F.split("text", "[^A-Za-z0-9]+")).alias("word")).where("length(word) between 1 and 19")
    repeated = words.groupBy("word").count().where(F.col("count") >= LEAST_USES).select("word")
    common = texts.sparkSession.range(1).select(F.explode(F.lit(COMMON_WORDS.split())).alias("word"))
    words = stage(repeated.unionByName(common).distinct(), "words")
    names = max(words.count() // WORDS_A_NAME, 1)
    grouped = words.groupBy(F.pmod(F.xxhash64("word"), F.lit(names)).alias("i")).agg(F.sort_array(F.collect_list("word")).alias("words"))
    style = F.col("i") % 4
    name = (
        F.when(style == 0, F.array_join("words", "/"))
        .when(style == 1, F.array_join("words", "-"))
        .when(style == 2, F.array_join("words", "_"))
        .otherwise(F.array_join(F.transform("words", F.initcap), ""))
    )
    return grouped.select(name.alias("name")).where("length(name) >= 20")


class Ordinary:
    """What the tests give for ordinary strings, and how to tell random ones from them."""

    def __init__(self, names: DataFrame):
        names = stage(names, "names")
        pairs = names.select(F.explode(_pairs(F.col("name"))).alias("pair")).groupBy("pair").count().collect()
        counts = np.zeros(SYMBOLS * SYMBOLS)
        for pair, n in pairs:
            counts[pair] = n
        counts = counts.reshape(SYMBOLS, SYMBOLS)
        often = (counts.sum(axis=0) + 1) / (counts.sum() + SYMBOLS)
        self.succession = np.log((counts + SYMBOLS * often) / (counts.sum(axis=1, keepdims=True) + SYMBOLS))
        results = stage(names.select(_measure(F.col("name"), self.succession).alias("r")).select("r.*"), "names")
        self.mean = np.array(results.agg(*[F.avg(t) for t in TESTS]).first(), float)
        off = [F.col(t) - float(m) for t, m in zip(TESTS, self.mean)]
        spread = results.agg(*[F.avg(F.col("n") * a * b) for a in off for b in off]).first()
        self.spread = np.array(spread, float).reshape(len(TESTS), len(TESTS))

    def _random(self, alphabet: str) -> tuple[np.ndarray, float]:
        """The tests' expected results for random strings, and how far one pair's succession deviates from it."""
        kinds = [sum(c in k for c in alphabet) for k in (DIGITS, LOWER, LOWER.upper(), "+/")]
        share = np.zeros(SYMBOLS)
        for c in alphabet.lower():
            share[26 if c in DIGITS else 27 if c in "+/" else ord(c) - ord("a")] += 1 / len(alphabet)
        foreseen = share @ self.succession @ share
        deviation = np.sqrt(share @ self.succession**2 @ share - foreseen**2)
        return np.array([1 / len(alphabet), 1 - sum(k * k for k in kinds) / len(alphabet) ** 2, foreseen]), float(deviation)

    def surprise(self, value: Column) -> Column:
        """Minus the logarithm of the p-value of "``value`` is an ordinary string".

        It is 0 for what random strings hardly ever are: too uneven in its
        characters or too easy to foresee.  Names in words that the corpus lacks are
        unusual, but not as unusual as that.
        """

        def judge(r: Column, size: int, alphabet: str) -> Column:
            random, deviation = self._random(alphabet)
            weights = np.linalg.solve(self.spread, random - self.mean)
            weights /= np.sqrt(weights @ self.spread @ weights)
            off = sum((r[t] - float(m)) * float(w) for t, m, w in zip(TESTS, self.mean, weights))
            z = F.greatest(off * F.sqrt(r["n"]), F.lit(0.0))
            chi = size * ((r["n"] - 1) * r["coincidence"] + 1) - r["n"]
            even = chi <= size - 1 + UNEVEN * float(np.sqrt(2 * (size - 1)))
            unforeseen = r["succession"] <= float(random[2]) + FORESEEN * deviation / F.sqrt(r["n"] - 1)
            # Upper tail of the normal distribution, close to exp(-this).
            return F.when(even & unforeseen, F.log(F.lit(2.0)) + 0.717 * z + 0.416 * z * z).otherwise(0.0)

        def choose(r: Column) -> Column:
            size = _alphabet(value)
            return F.coalesce(*[F.when(size == n, judge(r, n, alphabet)) for n, alphabet in ALPHABETS.items()])

        # The array makes Spark measure each string once.
        return F.transform(F.array(_measure(value, self.succession)), choose)[0]


def _band(length: Column) -> Column:
    return F.least(F.floor(F.log2(length.cast("double"))), F.lit(LONGEST_BAND)).cast("int")


def _thresholds(tested: DataFrame, false_share: float) -> dict[int, float]:
    """The least surprise accepted in each band of lengths; at most 13 bands."""
    bins = (
        tested.select(F.explode("tested").alias("t"))
        .groupBy(
            _band(F.col("t.end") - F.col("t.start")).alias("band"),
            F.least(F.floor(F.col("t.surprise") * BINS_PER_NAT), F.lit(400)).alias("bin"),
        )
        .agg(F.count("*").alias("n"))
    )
    down = Window.partitionBy("band").orderBy(F.desc("bin"))
    at_least = bins.select(
        "band",
        (F.col("bin") / BINS_PER_NAT).alias("surprise"),
        F.sum("n").over(down).alias("accepted"),
        F.sum("n").over(Window.partitionBy("band")).alias("all"),
    )
    passing = at_least.where(F.col("all") * F.exp(-F.col("surprise")) <= false_share * F.col("accepted"))
    return {r["band"]: r["least"] for r in passing.groupBy("band").agg(F.min("surprise").alias("least")).collect()}


def find_secrets(docs: DataFrame, keep: list[str] | None = None, false_share: float = 0.001) -> DataFrame:
    """Add ``secrets``: every credential found in ``text``, in order of position.

    ``secrets`` is an array of (kind, start, end); kinds are ``assign``,
    ``access``, ``hex`` and ``random``.  ``keep`` names the columns of
    ``docs`` to return (default all); an existing column ``secrets`` is
    replaced.  A null or empty text has no secrets; repeated rows are judged
    alike, and an empty table gives an empty result.  One pass over the
    texts counts their words, a second one finds the strings; the corpus-wide
    decision uses only the tested strings' positions and p-values.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "secrets"]
    text = F.coalesce(F.col("text"), F.lit(""))
    patterns = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "tested": CANDIDATE}
    found = docs.select(
        F.struct(*keep).alias("doc"), text.alias("text"), *[spans.hits(text, p).alias(k) for k, p in patterns.items()]
    )
    located = found.select("doc", *[spans.locate(F.col("text"), p, F.col(k)).alias(k) for k, p in patterns.items()])
    assigned = F.filter("assign", lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 6)
    known = located.select(
        "doc",
        "tested",
        spans.all_of(
            [spans.labelled(assigned, "assign"), spans.labelled(F.col("access"), "access"), spans.labelled(F.col("hex"), "hex")]
        ).alias("known"),
    )
    other = F.filter("tested", lambda s: ~spans.overlaps(s, F.col("known")) & ~s["value"].rlike("^[0-9_=/+-]+$"))
    ordinary = Ordinary(ordinary_names(docs.select("text")))
    judged = F.transform(
        other,
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), ordinary.surprise(s["value"]).alias("surprise")),
    )
    tested = stage(known.select("doc", "known", judged.alias("tested")), "secrets")
    least = _thresholds(tested, false_share)
    random = F.array().cast(spans.SPANS)
    if least:
        limits = F.create_map(*[F.lit(x) for band, limit in sorted(least.items()) for x in (band, limit)])
        passed = F.filter("tested", lambda s: s["surprise"] >= limits[_band(s["end"] - s["start"])])
        random = spans.labelled(passed, "random")
    every = spans.in_order(F.concat("known", random), KINDS)
    return tested.select("doc.*", every.alias("secrets"))
