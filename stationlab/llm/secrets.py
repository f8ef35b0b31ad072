"""Finding credentials in text.

Three fixed patterns find assignments such as ``api_key = ...``, access keys and long
hexadecimal strings. Beyond those, every other long token that uses the alphabet of an
encoding is put to a battery of randomness tests: encoded secrets look like random draws
from their alphabet, while identifiers, paths and words do not.

All of it is built from native expressions: one pass over the texts finds spans and test
results, and what follows handles only those.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlab.llm.staging import staged

ASSIGN = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGNED_LENGTH = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
SECRET = f"{ASSIGN}|{ACCESS}|{HEX}"
# A run of the characters of both base64 alphabets, if it keeps to the one with + and /;
# otherwise, as in the path of an address, what stands between those two.
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/]{20,}+(?![_-])|[A-Za-z0-9_-]{20,}"

# Encodings from the narrowest alphabet to the widest; a token has the first that fits.
ENCODINGS = {
    "decimal": string.digits,
    "upper hex": string.digits + "ABCDEF",
    "upper letters": string.ascii_uppercase,
    "lower letters": string.ascii_lowercase,
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "letters": string.ascii_uppercase + string.ascii_lowercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "base64url": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}
FREQUENT = "etaoinshrETAOINSHR"  # letters that make up most of any writing in Latin script
P_STEPS = 20  # to each power of ten
KINDS = ("assign", "access", "hex", "random")


def _bound(value: Column, term: Callable[[Column], Column]) -> Column:
    """``term`` of a value that is worked out once, however often the term uses it."""
    return F.transform(F.array(value), term)[0]


def _running(lengths: Column) -> Column:
    """Running sums of an array. Each step adds the sums that end 1, 2, 4, ... places before,
    so even very long arrays take few steps."""

    def step(sums: Column, k: Column) -> Column:
        shifted = F.concat(F.array_repeat(F.lit(0), F.pow(F.lit(2), k).cast("int")), sums)
        return F.zip_with(sums, F.slice(shifted, F.lit(1), F.size(sums)), lambda a, b: a + b)

    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(lengths).cast("double"))).cast("int"))
    return F.aggregate(steps, lengths, step)


def _spans(text: Column, pattern: str, order: int) -> Column:
    """Leftmost non-overlapping matches as ``start, end, kind, hit``, in code points. The
    pieces between matches give their positions."""

    def placed(hits: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))
        ends = _running(F.zip_with(gaps, hits, lambda gap, hit: F.char_length(gap) + F.char_length(hit)))
        return F.zip_with(
            hits,
            ends,
            lambda hit, end: F.struct(
                (end - F.char_length(hit)).alias("start"), end.alias("end"), F.lit(order).alias("kind"), hit.alias("hit")
            ),
        )

    none = F.array().cast("array<struct<start:int,end:int,kind:int,hit:string>>")
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return _bound(hits, lambda hits: F.when(F.size(hits) > 0, placed(hits)).otherwise(none))


def _long_enough(hit: Column) -> Column:
    return F.char_length(F.regexp_extract(hit, ASSIGN, 2)) >= ASSIGNED_LENGTH


def _blanked(text: Column) -> Column:
    """The text with blanks in place of what the fixed patterns find."""

    def blanked(hits: Column) -> Column:
        blank = lambda hit: F.when(
            ~hit.rlike(ASSIGN) | _long_enough(hit), F.repeat(F.lit(" "), F.char_length(hit))
        ).otherwise(hit)
        pieces = F.zip_with(
            F.split(text, SECRET, -1), hits, lambda gap, hit: F.concat(gap, F.coalesce(blank(hit), F.lit("")))
        )
        return F.array_join(pieces, "")

    hits = F.regexp_extract_all(text, F.lit(SECRET), F.lit(0))
    return _bound(hits, lambda hits: F.when(F.size(hits) > 0, blanked(hits)).otherwise(text))


def _rarity(z: Column) -> Column:
    """Minus the logarithm of the two-sided normal tail probability; the probability is right
    to 0.3% however far out."""
    return _bound(
        F.abs(z),
        lambda a: F.greatest(
            a * a / 2 + F.log((0.661 * a + 0.339 * F.sqrt(a * a + 5.51)) / 0.797885), F.lit(0.0)
        ),
    )


def _rarity_above(z: Column) -> Column:
    """The same for the upper tail alone."""
    return _bound(
        z, lambda z: F.when(z > 0, _rarity(z) + math.log(2)).otherwise(-F.log(1 - F.exp(-_rarity(z)) / 2))
    )


def _randomness(token: Column, alphabet: Column) -> Column:
    """Probability of a token at least this unlike random draws from ``alphabet``.

    Fisher's combination of up to four tests: chi-squared of the character counts against
    equal shares, the serial correlation of neighbouring characters, the number of runs above
    and below the middle of the alphabet, and, where the alphabet has letters, whether those
    frequent in writing are too many, which tells words from draws even when they are short.
    The moments used are exact for any length."""
    k = F.char_length(alphabet).cast("double")
    n = F.char_length(token).cast("double")
    squares = F.aggregate(
        F.split(alphabet, ""),
        F.lit(0.0),
        lambda total, c: total + F.pow(n - F.char_length(F.replace(token, c, F.lit(""))), F.lit(2)),
    )
    # The cube root of chi-squared is close to normal.
    skew = 2 * (n - 1) / (n * (k - 1) * 9)
    uniform = (F.cbrt((squares * k / n - n) / (k - 1)) - (1 - skew)) / F.sqrt(skew)

    def over(items: Column, term) -> Column:
        return F.aggregate(items, F.lit(0.0), lambda total, x: total + term(x))

    def order(values: Column) -> Column:
        pairs = F.arrays_zip(
            F.slice(values, 1, F.size(values) - 1).alias("a"), F.slice(values, 2, F.size(values)).alias("b")
        )
        above = over(values, lambda v: F.when(v > 0, 1.0).otherwise(0.0))
        changes = over(pairs, lambda p: F.when((p["a"] > 0) != (p["b"] > 0), 1.0).otherwise(0.0))
        expected = 2 * above * (n - above) / n
        spread = F.greatest(expected * (expected - 1) / (n - 1), F.lit(0.01))
        runs = (changes - expected) / F.sqrt(spread)
        serial = over(pairs, lambda p: p["a"] * p["b"]) / ((k * k - 1) / 12 * F.sqrt(n - 1))
        # In random tokens the two have a correlation of -3/4; only what the runs add counts.
        return _bound(serial, lambda s: _rarity(s) + _rarity((runs + 0.75 * s) / math.sqrt(7 / 16)))

    values = F.transform(F.split(token, ""), lambda c: F.instr(alphabet, c) - (k + 1) / 2)
    three = _rarity(uniform) + _bound(values, order)

    def frequent(text: Column) -> Column:
        return F.char_length(F.regexp_replace(text, f"[^{FREQUENT}]", ""))

    share = frequent(alphabet) / k
    excess = (frequent(token) - n * share) / F.sqrt(n * share * (1 - share))
    return F.when(
        share > 0,
        _bound(three + _rarity_above(excess), lambda h: F.exp(-h) * (1 + h + h * h / 2 + h * h * h / 6)),
    ).otherwise(_bound(three, lambda h: F.exp(-h) * (1 + h + h * h / 2)))


def _tested(span: Column) -> Column:
    """The span with its ``encoding`` and ``p``; both null when it fits no encoding."""
    hit = span["hit"]
    encoding, alphabet = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, characters in reversed(ENCODINGS.items()):
        fits = hit.rlike("^[" + characters.replace("-", r"\-") + "]+$")
        encoding = F.when(fits, F.lit(name)).otherwise(encoding)
        alphabet = F.when(fits, F.lit(characters)).otherwise(alphabet)
    return F.struct(
        span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"),
        encoding.alias("encoding"),
        _bound(alphabet, lambda a: F.when(a.isNotNull(), _randomness(hit, a))).alias("p"),
    )


def _length_class(start: Column, end: Column) -> Column:
    return F.floor(F.log2((end - start).cast("double")) * 2).cast("int")


def _step(p: Column) -> Column:
    """Logarithmic steps, higher for smaller p: few of them tell even the smallest apart."""
    return F.floor(-P_STEPS * F.log10(F.greatest(p, F.lit(1e-300)))).cast("int")


def _rejected(tested: DataFrame, rate: float) -> DataFrame:
    """``encoding, length_class, limit``: tokens from the step ``limit`` on are not random.

    Benjamini and Hochberg's rule within each encoding and length class, so that short
    tokens, on which the tests are weak, don't set the limit for long ones: of the tokens
    called ordinary, at most about ``rate`` are random. Tokens are counted by step, which
    keeps the table small whatever the corpus; a step stands for its largest p."""
    keys = ["encoding", "length_class"]
    counts = tested.groupBy(*keys, "step").agg(F.count("*").alias("n"))
    up_to = F.sum("n").over(
        Window.partitionBy(*keys).orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    )
    of_all = F.sum("n").over(Window.partitionBy(*keys))
    ranked = counts.select(*keys, "step", up_to.alias("rank"), of_all.alias("m"))
    passes = F.pow(F.lit(10.0), -F.col("step") / P_STEPS) <= F.col("rank") * rate / F.col("m")
    return ranked.where(passes).groupBy(*keys).agg(F.min("step").alias("limit"))


def secret_spans(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """``doc_id, spans``: for every row an array of ``start, end, kind``, sorted; ``kind``
    counts through ``KINDS``. Positions are code points, the end exclusive.

    Null and empty texts have no spans; repeated rows get the same. A random-looking token
    is added only where no fixed pattern found anything."""
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned = F.filter(_spans(text, ASSIGN, 0), lambda s: _long_enough(s["hit"]))
    found = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long"),
        text.alias("text"),
        F.concat(assigned, _spans(text, ACCESS, 1), _spans(text, HEX, 2)).alias("base"),
    )
    rest = F.when(F.size("base") > 0, _blanked(F.col("text"))).otherwise(F.col("text"))
    tokens = _bound(rest, lambda rest: _spans(rest, TOKEN, 3))
    rows = staged(
        found.select(
            "row",
            "doc_id",
            F.transform("base", lambda b: F.struct(b["start"], b["end"], b["kind"])).alias("base"),
            F.filter(F.transform(tokens, _tested), lambda t: t["p"].isNotNull()).alias("tested"),
        ),
        "secrets",
    )
    tested = rows.select("row", F.inline("tested")).withColumns(
        {"length_class": _length_class(F.col("start"), F.col("end")), "step": _step(F.col("p"))}
    )
    limits = _rejected(tested, false_discovery_rate)
    random = (
        tested.join(limits, ["encoding", "length_class"], "left")
        .where(F.col("limit").isNull() | (F.col("step") < F.col("limit")))
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "end", "kind")).alias("random"))
    )
    spans = F.array_sort(F.concat("base", F.coalesce("random", F.array().cast(rows.schema["base"].dataType))))
    order = F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))
    back = F.transform(F.array_sort(order), lambda s: F.struct(s["start"], s["end"], s["kind"]))
    return rows.join(random, "row", "left").select("doc_id", back.alias("spans"))
