"""Plain Python versions of what the native operators compute, for small inputs."""

import math
import re
from collections import Counter

SPACE = " \t\n\x0b\x0c\r"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def repeated_words(ws, size=8):
    windows = [tuple(ws[i:i + size]) for i in range(len(ws) - size + 1)]
    seen = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(size)})


def duplicate_lines(text):
    lines = [x for x in (text or "").split("\n") if words(x)]
    return len(lines) - len(set(lines))


def lines_left(rows, min_chars=10):
    """{id: (lines, dropped, text left)} of (id, text) rows with different ids."""
    key = lambda x: fold(x.strip(SPACE))
    first = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(i, first.get(key(line), i))
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or first[key(x)] == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def pattern_secrets(text):
    """(kind, start, end) of the fixed patterns, by start and kind."""
    text = text or ""
    assign = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text) if len(m[1]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def window_entropy(value, size):
    """Entropy in bits of every window of ``size`` characters."""
    return [-sum(n / size * math.log2(n / size) for n in Counter(value[i:i + size]).values())
            for i in range(len(value) - size + 1)]
