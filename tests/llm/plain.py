"""Plain Python versions of the text operators' results, for comparison on small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters outside ASCII, with A-Z in lower case."""
    return WORD.findall(re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (text or "").encode()))


def quality(text: str | None) -> tuple:
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    times, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered.update(range(i, i + 3))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(found) < 50 or 100 * len(covered) > 50 * len(found)
    return (
        len(found), sum(map(len, found)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered), failed,
    )


def licences(text: str | None) -> tuple:
    found = words(text)
    phrases = {"cc-by": b"cc by", "gpl": b"general public license", "reserved": b"all rights reserved"}
    starts = [
        (i, label)
        for label, phrase in phrases.items()
        for i in range(len(found))
        if found[i : i + len(phrase.split())] == phrase.split()
    ]
    places = [i for i, _ in starts]
    return (len(found), len(starts), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in starts})))


def contamination(texts: list[str | None], items: list[tuple[int, str | None]]) -> list[tuple]:
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add(str(item))
    sizes, out = {len(w) for w in windows}, []
    for text in texts:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if (which := windows.get(tuple(w[i : i + size]))) is not None:
                    hit.update(range(i, i + size))
                    found |= which
        out.append((len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)))
    return out


def repeated_bytes(rows: list[tuple[int, str | None]], length: int = 50) -> dict[int, tuple]:
    """Per key: bytes, bytes removed, removed runs and the digest of what is left."""
    seen, out = set(), {}
    for key, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        own = [data[i : i + length] for i in range(len(data) - length + 1)]
        gone = bytearray(len(data))
        for i, piece in enumerate(own):
            if piece in seen:
                gone[i : i + length] = b"\1" * length
        seen.update(own)
        runs = len(re.findall(rb"\x01+", bytes(gone)))
        out[key] = (len(data), sum(gone), runs, sha(bytes(b for b, g in zip(data, gone) if not g)))
    return out


def exact_copies(rows: list[tuple[int, str | None]]) -> list[tuple]:
    """Per row: key, key that stays, group size and the digest of the text with single spaces."""
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in rows]
    groups = defaultdict(list)
    for (key, _), text in zip(rows, texts):
        groups[text].append(key)
    return [
        (key, min((k for k in groups[text] if k is not None), default=None), len(groups[text]), sha(text))
        for (key, _), text in zip(rows, texts)
    ]


def spellings(texts: list[str | None], min_length: int = 6, min_count: int = 5) -> dict[str, tuple]:
    """Per word: form, root, count, near words and the form's count."""
    times = Counter(w for text in texts if text for w in re.findall("[a-zÀ-ÿ]+", text.encode().lower().decode()))
    times = {w: n for w, n in times.items() if len(w) >= min_length and n >= min_count}
    near, holes = defaultdict(set), defaultdict(set)
    for word in times:
        for i in range(len(word)):
            holes[word[:i] + "_" + word[i + 1 :]].add(word)
            if (shorter := word[:i] + word[i + 1 :]) in times:
                near[word].add(shorter)
                near[shorter].add(word)
    for same in holes.values():
        for word in same:
            near[word] |= same - {word}
    form = {}
    for word, n in times.items():
        lead = min(near[word], key=lambda w: (-times[w], w), default=None)
        form[word] = lead if lead and times[lead] >= 5 * n else None
    out = {}
    for word, n in times.items():
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, n, len(near[word]), times.get(form[word]))
    return out


def cheapest_edits(turns: list[tuple[str, str | None]], most: int) -> tuple[int, str]:
    """Cost and letters of the best way to repair the turns, by trying all edits that cost up to ``most``."""
    found = []

    def go_on(place: int, cost: int, audit: str, roles: str) -> None:
        if cost > most:
            return
        if place == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        for new in "ua":
            go_on(place, cost + 3, audit + "I", roles + new)
        if place < len(turns):
            initial, fault = turns[place]
            go_on(place + 1, cost + 4, audit + "D", roles)
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                go_on(place + 1, cost + extra, audit + "K", roles + initial)
                for new in "ua":
                    go_on(place + 1, cost + 3 + extra, audit + "R", roles + new)

    go_on(0, 0, "", "")
    return min(found)
