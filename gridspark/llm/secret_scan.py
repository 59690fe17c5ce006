"""Secrets in texts: known forms by pattern, unknown ones by their entropy.

Keys and passwords written as assignments, cloud access keys and long
hexadecimal runs are found by pattern. Other long strings are candidates whose
Shannon entropy is followed through a sliding window: the counts of the window
change by the character that enters and the one that leaves, and so does the
sum the entropy needs. The entropy that counts as random depends on the kinds of
characters in the window, so that a name before a key does not hide it. Only
built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
MIN_ASSIGNED = 6

#: A digest's name belongs to the candidate, any other name before '=' does not.
CANDIDATE = r"(?:\b(?i:sha(?:1|256|384|512))=)?[A-Za-z0-9+/_-]{20,}={0,2}"
WINDOW = 20
#: Kinds of characters, each counted in its own byte of a number: the byte's value for one character.
DIGIT, LOW_HEX, UP_HEX, LOW, UP, MARK, PAIR = (1 << (8 * k) for k in range(7))
#: Least entropy of a window in bits per character; about 1 in 200 windows of random characters has less.
LEAST = {"digits": 2.4, "hex": 2.8, "one_case": 3.1, "one_case_digits": 3.25, "letters": 3.45, "all": 3.55}
#: Letter pairs that make up most of written words, and the most of them that a random window has.
PAIRS = (
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve "
    "co me de hi ri ro ic ne ea ra ce li ch ll be ma si om ur ta la el ei ie ue us ss ct ec tr"
).split()
MOST_PAIRS = 5
#: A word of a path or name: short runs of letters in one case or starting with a capital, numbers behind them.
WORD = "(?:(?:[a-z]{1,15}+|(?:[A-Z][a-z]{1,14}+)|[A-Z]{1,15}+)(?:[A-Z][a-z]{2,14}+){0,5}+[0-9]{0,4}+(?:[a-z]{1,9}+[0-9]{1,4}+)?+|[0-9]{1,4}+)"
#: Candidates that look random but are public: digests named as such, paths and names made of words, samples, UUIDs.
ALLOWED = (
    "(?i)^sha(1|256|384|512)[-=]",
    f"^[-_/]*+{WORD}(?:[-_/]++{WORD})++[-_/]*+$",
    "(?i)example|sample|placeholder",
    "(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
)

MASK = "[secret]"
SPAN = "struct<start:int,kind:int,end:int>"
#: Matches whose positions are added up together.
PART = 64


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _parts(items: Column) -> Column:
    """An array cut into arrays of ``PART`` items."""
    count = F.ceil(F.size(items) / PART).cast("int")
    cut = F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))), lambda i: F.slice(items, (i - 1) * PART + 1, F.lit(PART)))
    return F.slice(cut, F.lit(1), count)


def _before(numbers: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array, what ``add`` makes of 0 and all numbers before it.

    A fold copies its state at every step, so it must not hold a long list. The array
    is folded in parts, then the parts' results, which takes time in proportion.
    """
    follow = lambda first, items: F.aggregate(items, F.array(first), lambda l, x: F.concat(l, F.array(add(F.element_at(l, -1), x))))

    def run(parts: Column) -> Column:
        totals = F.transform(parts, lambda part: F.aggregate(part, F.lit(0), add))
        starts = F.slice(follow(F.lit(0), totals), F.lit(1), F.size(parts))
        return F.flatten(F.zip_with(parts, starts, lambda part, start: F.slice(follow(start, part), F.lit(1), F.size(part))))

    return _once(_parts(numbers), run)


def _located(text: Column, pattern: str, kind: int, passes=None, group: int = 0) -> Column:
    """Spans of the pattern's matches, positions in code points.

    The gaps between matches and the matches alternate, so their lengths add up
    to every position. ``passes`` judges the text of ``group`` in a match.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    judged = hits if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.slice(F.transform(F.split(text, pattern, -1), F.length), F.lit(1), F.size(hits))
    steps = F.arrays_zip(gaps.alias("gap"), F.transform(hits, F.length).alias("hit"), judged.alias("value"))

    def spans(steps: Column) -> Column:
        before = _before(F.transform(steps, lambda x: x["gap"] + x["hit"]), lambda a, b: a + b)
        found = F.zip_with(
            steps,
            before,
            lambda x, at: F.struct(
                (at + x["gap"]).alias("start"), F.lit(kind).alias("kind"), (at + x["gap"] + x["hit"]).alias("end"), x["value"].alias("value")
            ),
        )
        kept = found if passes is None else F.filter(found, lambda s: passes(s["value"]))
        return F.transform(kept, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))

    none = F.array().cast(f"array<{SPAN}>")
    return F.when(text.rlike(pattern), _once(steps, spans).cast(f"array<{SPAN}>")).otherwise(none)


def larger(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def _joined(spans: Column, touching: bool) -> Column:
    """Sorted spans with those that overlap, or also those that touch, made one; of kind -1."""

    def join(spans: Column) -> Column:
        reached = _before(F.transform(spans, lambda s: s["end"]), larger)
        starts = F.zip_with(spans, reached, lambda s, end: F.struct(s["start"].alias("start"), end.alias("reached")))
        apart = lambda s: (s["start"] > s["reached"] if touching else s["start"] >= s["reached"]) | (s["reached"] == 0)
        last = F.coalesce(F.array_max(F.transform(spans, lambda s: s["end"])), F.lit(0))
        return _once(F.filter(starts, apart), lambda heads: merged(heads, last))

    def merged(heads: Column, last: Column) -> Column:
        ends = F.concat(F.slice(F.transform(heads, lambda h: h["reached"]), F.lit(2), F.size(heads)), F.array(last))
        span = lambda h, end: F.struct(h["start"].alias("start"), F.lit(-1).alias("kind"), end.alias("end"))
        return F.zip_with(heads, F.slice(ends, F.lit(1), F.size(heads)), span).cast(f"array<{SPAN}>")

    return _once(spans, join)


def _kinds(code: Column, before: Column) -> Column:
    """Kind of a character, and whether it forms a common pair with the one before; both by ASCII code."""
    kind = F.lit(MARK)
    for first, last, value in (("0", "9", DIGIT), ("g", "z", LOW), ("G", "Z", UP), ("a", "f", LOW_HEX), ("A", "F", UP_HEX)):
        kind = F.when(code.between(ord(first), ord(last)), F.lit(value)).otherwise(kind)
    folded = before.bitwiseOR(F.lit(32)) * 128 + code.bitwiseOR(F.lit(32))
    return kind + F.when(folded.isin([ord(a) * 128 + ord(b) for a, b in PAIRS]), F.lit(PAIR)).otherwise(F.lit(0))


def _least_entropy(kinds: Column) -> Column:
    """Entropy from which a window with these kinds of characters is random; out of reach for written words."""
    has = lambda *some: kinds.bitwiseAND(F.lit(255 * sum(some))) != 0
    lower, upper, other = has(LOW_HEX, LOW), has(UP_HEX, UP), has(DIGIT, MARK)
    return (
        F.when(kinds >= (MOST_PAIRS + 1) * PAIR, F.lit(99.0))
        .when(~has(LOW, UP, MARK), F.when(lower | upper, LEAST["hex"]).otherwise(LEAST["digits"]))
        .when(lower & upper, F.when(other, LEAST["all"]).otherwise(LEAST["letters"]))
        .otherwise(F.when(other, LEAST["one_case_digits"]).otherwise(LEAST["one_case"]))
    )


def _best_window(value: Column, window: int, least: Callable[[Column], Column]) -> Column:
    """Most by which the entropy of any window exceeds ``least`` of its kinds of characters; null without a window.

    With counts c, the entropy is ``log2(window) - sum(c * log2(c)) / window``;
    the sum is updated from the two counts that change at each step.
    """
    codes = F.transform(F.split(value, ""), F.ascii)
    item = lambda code, before: F.struct(code.alias("code"), _kinds(code, before).alias("kinds"))
    items = F.zip_with(codes, F.slice(F.concat(F.array(F.lit(0)), codes), F.lit(1), F.length(value)), item)
    nothing = F.struct(F.lit(-1).alias("code"), F.lit(0).cast("long").alias("kinds"))
    leaving = F.slice(F.concat(F.array_repeat(nothing, window), items), F.lit(1), F.length(value))
    moves = F.zip_with(items, leaving, lambda new, old: F.struct(new.alias("new"), old.alias("old")))
    term = lambda c: F.when(c > 0, c * F.log2(c.cast("double"))).otherwise(F.lit(0.0))
    bits = F.log2(F.lit(float(window)))

    def step(state: Column, x: Column) -> Column:
        code, left = x["new"]["code"], x["old"]["code"]
        n_in = F.element_at(state["counts"], code + 1)
        n_out = F.when(left >= 0, F.element_at(state["counts"], left + 1))
        moved = F.when(
            (left >= 0) & (left != code), term(n_in + 1) - term(n_in) + term(n_out - 1) - term(n_out)
        ).otherwise(F.when(left < 0, term(n_in + 1) - term(n_in)).otherwise(F.lit(0.0)))
        counts = F.transform(
            state["counts"], lambda c, k: c + (k == code).cast("int") - (k == left).cast("int")
        )
        return F.struct(
            counts.alias("counts"),
            (state["total"] + moved).alias("total"),
            (state["kinds"] + x["new"]["kinds"] - x["old"]["kinds"]).alias("kinds"),
            (state["seen"] + 1).alias("seen"),
            F.greatest(state["best"], judged(state)).alias("best"),
        )

    def judged(state: Column) -> Column:
        return F.when(state["seen"] >= window, bits - state["total"] / window - least(state["kinds"]))

    start = F.struct(
        F.array_repeat(F.lit(0), 128).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(0).cast("long").alias("kinds"),
        F.lit(0).alias("seen"),
        F.lit(None).cast("double").alias("best"),
    )
    return F.when(
        F.length(value) >= window, F.aggregate(moves, start, step, lambda s: F.greatest(s["best"], judged(s)))
    )


def window_entropy(value: Column, window: int = 32) -> Column:
    """Largest Shannon entropy (bits per character) of any ``window`` (at most 255) characters of an ASCII string."""
    return F.coalesce(_best_window(value, window, lambda kinds: F.lit(0.0)), F.lit(0.0))


def looks_random(value: Column) -> Column:
    """True for a candidate with a window of random characters that no allow-list pattern excuses."""
    excused = F.lit(False)
    for pattern in ALLOWED:
        excused = excused | value.rlike(pattern)
    return ~excused & F.coalesce(_best_window(value, WINDOW, _least_entropy) >= 0, F.lit(False))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )


def _uncovered(spans: Column, others: Column) -> Column:
    """The spans that the others, sorted by start, don't cover together; in order of their start."""

    def sweep(both: Column) -> Column:
        covered = _before(F.transform(both, lambda s: F.when(s["kind"] < 0, s["end"]).otherwise(0)), larger)
        marked = F.zip_with(both, covered, lambda s, end: F.struct(s.alias("span"), (s["end"] > end).alias("open")))
        return F.transform(F.filter(marked, lambda m: m["open"] & (m["span"]["kind"] >= 0)), lambda m: m["span"])

    swept = _once(F.array_sort(F.concat(_joined(others, touching=True), spans)), sweep)
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), swept).otherwise(spans)


def _scanned(docs: DataFrame, text_column: str) -> DataFrame:
    """``row`` (the input row), ``base`` and ``spans`` as ``find_secrets`` returns them."""
    text = F.coalesce(text_column, F.lit(""))
    found = docs.select(
        F.struct("*").alias("row"),
        F.concat(
            _located(text, ASSIGN, 0, lambda v: F.length(v) >= MIN_ASSIGNED, 2),
            _located(text, ACCESS, 1),
            _located(text, HEX, 2),
        ).alias("base"),
        _located(text, CANDIDATE, 3, looks_random).alias("random"),
    )
    found = found.select("row", F.array_sort("base").alias("base"), "random")
    new = _uncovered(F.col("random"), F.col("base"))
    return found.select("row", "base", F.array_sort(F.concat("base", new)).alias("spans"))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets of every text, as sorted spans.

    Returns one row per input row: the id, ``base`` (spans found by pattern:
    matches of each kind from left to right without overlap) and ``spans``
    (those and the entropy finds that they do not cover completely). A span has
    start, kind (an index into ``KINDS``) and end, in code points with the end
    exclusive. A null text counts as empty and has no spans.
    """
    found = _scanned(docs.select(id_column, text_column), text_column)
    return found.select(F.col("row")[id_column].alias(id_column), "base", "spans")


def redact_secrets(docs: DataFrame, text_column: str = "text", mask: str = MASK) -> DataFrame:
    """The input rows with every secret of the text replaced by a mask; null texts stay null."""
    text = redacted(F.col("row")[text_column], F.col("spans"), mask)
    columns = [text.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns]
    return _scanned(docs, text_column).select(*columns)


def redacted(text: Column, spans: Column, mask: str = MASK) -> Column:
    """The text with every span, overlapping ones together, replaced by a mask.

    Positions are counted from the start of a string, so the text is first cut into
    stretches of a few spans.
    """

    def gaps(merged: Column) -> Column:
        """What stands before each span."""
        ends = F.slice(F.concat(F.array(F.lit(0)), F.transform(merged, lambda m: m["end"])), F.lit(1), F.size(merged))
        return F.zip_with(merged, ends, lambda m, end: F.struct(end.alias("start"), m["start"].alias("end")))

    def masked(part: Column) -> Column:
        begin = part[0]["start"]
        cut = F.substring(text, begin + 1, F.element_at(part, -1)["end"] - begin)
        piece = lambda cut, gap: F.substring(cut, gap["start"] - begin + 1, gap["end"] - gap["start"])
        return _once(cut, lambda cut: F.array_join(F.transform(part, lambda gap: F.concat(piece(cut, gap), F.lit(mask))), ""))

    parts = _once(_once(_joined(spans, touching=False), gaps), _parts)
    head = F.array_join(F.transform(parts, masked), "")
    rest = F.substring(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(head, rest)).otherwise(text)
