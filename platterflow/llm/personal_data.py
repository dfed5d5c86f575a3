"""Personal data in text: e-mail addresses, IP addresses, card numbers and phone numbers.

Fixed patterns with checks (parts of an IP address up to 255, Luhn digits, digit counts)
give the base spans.  A character-level bidirectional LSTM with CRF transitions, trained
from such labelled spans, adds what the patterns miss because of its spelling, such as a
phone number without a country code.  It reads every stretch of a text that has a digit, an
``@`` or an ``(at)``, one of which each of the four kinds needs, in overlapping windows.  Where windows overlap,
each character takes its tag from the window in which it stands closest to the middle.  A
span that is added must pass the checks of its kind and touch no base span.

A NULL text is empty.  Spans count code points, the end exclusive.  Texts may have any length;
the time that one takes grows in proportion to it.  Repeated rows are each searched.  An empty
table gives an empty result.  Other columns are kept in ``record``, so their names cannot clash.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platterflow.llm.sequence_tagger import Tagger
from platterflow.llm.tables import saved
from platterflow.llm.text_batches import map_texts

KINDS = ("email", "ip", "card", "phone")
WINDOW = 64
TRAINING_TEXTS = 800
TRAINING_STEPS = 500

#: Each match starts at a character that no other start can reach, so long runs are read once.
PATTERNS = {
    "email": re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),  # what follows the name
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
EMAIL_NAME = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
#: Places worth learning from, as Spark's functions find them.
EXAMPLES = {
    "email": r"[A-Za-z0-9]@[A-Za-z0-9-]+\.[A-Za-z0-9]",
    "ip": r"\b[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]",
    "card": r"[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}",
    "phone": r"\+[0-9][ ().0-9-]{6}",
}
#: Without these characters a text has no match of the kind.
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}
DIGIT = re.compile("[0-9]")
MARKED = re.compile(r"[0-9@]|\(at\)|\[at\]")

Span = tuple[str, int, int]


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


CHECKS: dict[str, Callable[[str], bool]] = {
    "email": lambda s: True,
    "ip": lambda s: all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in s.split(".")),
    "card": lambda s: 16 <= len(digits_of(s)) <= 19 and passes_luhn(digits_of(s)),
    "phone": lambda s: 8 <= len(digits_of(s)) <= 15,
}
#: Which characters an added span may hold.  For numbers, the digit counts and the Luhn check decide, not the grouping.
ADDED = {
    "email": re.compile(r"[\w.%+-]+ ?(?:@|\(at\)|\[at\]) ?[\w-]+(?: ?\. ?[\w-]+)+"),
    "ip": re.compile(r"[0-9]{1,3}(?: ?\. ?[0-9]{1,3}){3}"),
    "card": re.compile(r"[0-9](?:[ ./_-]{0,3}[0-9])+"),
    "phone": re.compile(r"\+?\(?[0-9](?:[ ()./_-]{0,3}[0-9])+"),
}


def matches(kind: str, text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a kind.  The name of an e-mail address is read from its ``@`` to the left."""
    upto = 0
    for m in PATTERNS[kind].finditer(text):
        start = m.start()
        if kind == "email":
            while start > upto and text[start - 1] in EMAIL_NAME:
                start -= 1
            if start == m.start():
                continue
        upto = m.end()
        yield start, upto


def base_spans(text: str) -> list[Span]:
    """Leftmost matches of each pattern that pass its check, by kind and then start."""
    if DIGIT.search(text) is None and "@" not in text:
        return []
    return [
        (kind, start, end)
        for kind in KINDS
        if NEEDED[kind] in text
        for start, end in matches(kind, text)
        if CHECKS[kind](text[start:end])
    ]


def character_classes(text: str) -> np.ndarray:
    """Letters, capitals, digits and a class of its own for every mark that the kinds use."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return CLASS_OF[np.minimum(codes, 128)]


MARKS = "@.+-()[] _%/\n,:"
CLASS_OF = np.full(129, 4, np.uint8)
CLASS_OF[[*range(ord("a"), ord("z") + 1), 128]] = 1
CLASS_OF[ord("A") : ord("Z") + 1] = 2
CLASS_OF[ord("0") : ord("9") + 1] = 3
for _i, _mark in enumerate(MARKS):
    CLASS_OF[ord(_mark)] = 5 + _i
CLASSES = 5 + len(MARKS)  # 0 is beyond the text's ends


def window_starts(text: str) -> list[int]:
    """Starts of half-overlapping windows around every digit, ``@`` and ``(at)``."""
    half = WINDOW // 2
    cells = {m.start() // half for m in MARKED.finditer(text)}
    return [half * cell for cell in sorted(cells | {c - 1 for c in cells} | {c + 1 for c in cells})]


def cut_windows(values: np.ndarray, starts: list[int]) -> np.ndarray:
    padded = np.concatenate([np.zeros(WINDOW, values.dtype), values, np.zeros(2 * WINDOW, values.dtype)])
    return padded[np.asarray(starts)[:, None] + WINDOW + np.arange(WINDOW)]


def respelt(kind: str, found: str, number: int) -> str:
    """Another spelling of a span, a different one for each ``number``."""
    if kind == "email":
        return found.replace("@", ("(at)", "[at]", " @ ", " (at) ", " [at] ")[number % 5])
    if kind == "card":
        digits = digits_of(found)
        return "/._-"[number % 4].join(digits[i : i + 4] for i in range(0, len(digits), 4))
    if kind == "phone":
        local = re.sub(r"^\+[0-9]{1,3} ", "", found)
        area, *rest = re.findall("[0-9]+", local)
        joined = "".join(rest)
        return (local, "-".join([area, *rest]), f"{area} {joined}", " ".join([area, *rest]), ".".join([area, *rest]), f"{area}/{joined}")[number % 6]
    return found


def plain_number(found: str, number: int) -> str:
    """A date, a time or an amount with digits of a span: numbers that are not personal."""
    d = (digits_of(found) + "40718352")[:8]
    day, month, year = f"{1 + int(d[:2]) % 28:02}", f"{1 + int(d[2:4]) % 12:02}", f"{1900 + int(d[4:7]) % 130}"
    return (
        f"{year}-{month}-{day}", f"{day}.{month}.{year}", f"{year}-{month}-{day} {month}:{day}", f"{month}/{day}/{year}",
        f"{d[:2]},{d[2:5]},{d[5:]}", f"{year}-{int(year) + 3}", f"{d[:2]} {d[2:5]} {d[5:]}", d[:5],
    )[number % 8]


def train(texts: list[str], steps: int = TRAINING_STEPS) -> Tagger | None:
    """Fit the tagger to the base spans of ``texts``, as they are and respelt.

    Respelling drops country codes and changes separators, so that the tagger learns the
    shape of a number rather than the pattern that found it.  Dates and amounts in the same
    places teach it which numbers to leave alone.
    """
    windows, truth = [], []
    for number, text in enumerate(texts):
        for kind, start, end in base_spans(text):
            left, found, right = text[max(0, start - WINDOW) : start], text[start:end], text[end : end + WINDOW]
            tag = KINDS.index(kind) + 1
            shift = (7 * number) % (WINDOW // 2)
            others = [(respelt(kind, found, len(windows) + i), tag) for i in (0, 1, 2) if kind != "ip"]
            for put, own in ((found, tag), *others, (plain_number(found, len(windows)), 0)):
                near = left + put + right
                tags = np.zeros(len(near), np.uint8)
                for k, a, b in base_spans(near):
                    tags[a:b] = KINDS.index(k) + 1
                tags[len(left) : len(left) + len(put)] = own
                at = [len(left) - shift]
                windows.append(cut_windows(character_classes(near), at)[0])
                truth.append(cut_windows(tags, at)[0])
    if not windows:
        return None
    tagger = Tagger.new(CLASSES, len(KINDS) + 1)
    tagger.fit(np.array(windows), np.array(truth), steps)
    return tagger


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger sees in each text, overlapping windows reconciled."""
    starts = [window_starts(text) for text in texts]
    busy = [i for i, s in enumerate(starts) if s]
    found: list[list[Span]] = [[] for _ in texts]
    if not busy:
        return found
    windows = np.concatenate([cut_windows(character_classes(texts[i]), starts[i]) for i in busy])
    tags = np.concatenate([tagger.tag(windows[i : i + 4096]) for i in range(0, len(windows), 4096)])
    first, quarter = 0, WINDOW // 4
    for i in busy:
        line = np.zeros(max(starts[i]) + 2 * WINDOW, np.int8)
        for start, own in zip(starts[i], tags[first : first + len(starts[i])]):
            line[start + quarter + WINDOW // 2 : start + 3 * quarter + WINDOW // 2] = own[quarter : 3 * quarter]
        first += len(starts[i])
        line = line[WINDOW // 2 :][: len(texts[i])]
        edges = np.flatnonzero(np.diff(np.concatenate([[0], line, [0]])))
        for a, b in zip(edges[:-1], edges[1:]):
            if line[a]:
                found[i].append((KINDS[line[a] - 1], int(a), int(b)))
    return found


def whole_number(text: str, start: int, end: int) -> tuple[int, int]:
    """The place of a proposal with the digits that it cuts off, and a bracket and a plus sign before them."""
    digits = "0123456789"
    if text[start] in digits:
        before = text[max(0, start - 20) : start]
        start -= len(before) - len(before.rstrip(digits))
    if text[end - 1] in digits:
        after = text[end : end + 20]
        end += len(after) - len(after.lstrip(digits))
    for mark in "(+":
        start -= text[max(0, start - 1) : start] == mark
    return start, end


def added_spans(text: str, proposed: list[Span], base: list[Span]) -> list[Span]:
    """Proposals trimmed to the characters of their kind that pass its check and touch no base span."""
    added = []
    for kind, start, end in proposed:
        place = whole_number(text, start, end) if kind in ("card", "phone") else (max(0, start - 2), end + 2)
        match = ADDED[kind].search(text, *place)
        if match is None or not CHECKS[kind](match[0].replace(" ", "") if kind == "ip" else match[0]):
            continue
        a, b = match.span()
        around = text[max(0, a - 1) : a] + text[b : b + 1]
        if not any(a < y and x < b for _, x, y in [*base, *added]) and not any(c.isalnum() for c in around):
            added.append((kind, a, b))
    return added


def training_texts(texts: DataFrame) -> list[str]:
    """Surroundings of personal data, TRAINING_TEXTS at most, whatever the size of the table.

    Each text gives the first example of each kind, cut out on Spark.  Their number is counted
    first, so that only about twice as many as needed, picked by hash, ever leave their tasks.
    """
    places = [F.regexp_instr("text", F.lit(pattern)).alias("place") for pattern in EXAMPLES.values()]
    near = F.expr(f"substring(text, greatest(1, place - {2 * WINDOW}), {4 * WINDOW})")
    examples = texts.select("text", F.explode(F.array(*places)).alias("place")).where("place > 0").select(near.alias("near"))
    picked = saved(examples.select("near", F.pmod(F.xxhash64("near"), F.lit(1 << 40)).alias("order")), "examples")
    share = min(1.0, 2 * TRAINING_TEXTS / max(1, picked.count()))
    chosen = picked.where(F.col("order") <= int(share * (1 << 40))).distinct().orderBy("order", "near").limit(TRAINING_TEXTS)
    return [row["near"] for row in chosen.collect()]


def find_personal_data(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Adds to ``record`` the arrays ``base`` and ``spans`` of (kind, start, end), by kind and start.

    The tagger is trained on the driver from ``training_texts``.
    """
    tagger = train(training_texts(docs.select(F.col(text).alias("text"))))

    def find(texts: pa.Array) -> list[pa.Array]:
        texts = texts.to_pylist()
        base = [base_spans(t) for t in texts]
        proposed = tagged_spans(tagger, texts) if tagger else [[] for _ in texts]
        spans = [
            sorted(b + added_spans(t, p, b), key=lambda s: (KINDS.index(s[0]), s[1])) for t, p, b in zip(texts, proposed, base)
        ]
        return [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in rows], ARROW_SPANS) for rows in (base, spans)]

    return map_texts(docs, find, [T.StructField("base", SPANS), T.StructField("spans", SPANS)], text, carry)


SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
)
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with every span in ``text`` replaced by its kind in brackets; NULL texts stay."""
    found = find_personal_data(docs, text)
    body = F.col("record")[text]
    # From the last span to the first, so that earlier places stay right.
    order = F.expr("reverse(array_sort(spans, (a, b) -> CASE WHEN a.start < b.start THEN -1 WHEN a.start > b.start THEN 1 ELSE 0 END))")
    masked = F.aggregate(
        order,
        F.struct(body.alias("text"), F.length(body).cast("long").alias("upto")),
        lambda acc, s: F.struct(
            F.when(
                s["end"] <= acc["upto"],
                F.concat(F.substring(acc["text"], F.lit(1), s["start"].cast("int")), F.lit("["), s["kind"], F.lit("]"),
                         F.substring(acc["text"], (s["end"] + 1).cast("int"), F.length(acc["text"]))),
            ).otherwise(acc["text"]).alias("text"),
            F.least(acc["upto"], s["start"]).alias("upto"),
        ),
        lambda acc: acc["text"],
    )
    return found.select(F.col("record").withField(f"`{text}`", masked).alias("record")).select("record.*")
