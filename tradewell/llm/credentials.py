"""Find credentials in texts, alone or as linked parts.

Some strings are credentials by their form: values assigned to a name like
``password``, cloud access keys, long hexadecimal strings.  Others are too weak
to report alone: a user name, a host address, a mixed string of letters and
digits.  A credential that works has several parts, so weak parts are reported
only where complementary ones stand close together in the same paragraph: an
identifier with a secret, and an endpoint with both.  A URL with a password holds
all of its parts itself.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
#: Characters between two parts that still belong together.
REACH = 200

SPANS = ArrayType(StructType().add("kind", "string").add("start", "integer").add("end", "integer"))
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# A hexadecimal string of 24 or more is the whole run, so shorter runs need no match.
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

_WEAK_IDENTIFIER = re.compile(
    r"""\b(?:user(?:name)?|login|client_?id|account_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}""", re.I | re.A)
_WEAK_ENDPOINT = re.compile(
    r"""\b(?:[a-z][a-z0-9+]{1,15}://[^\s"'<>]{4,}|(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.:-]{4,})""",
    re.I | re.A)
_WORD = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
_MIXED = [re.compile(c) for c in ("[0-9]", "[A-Z]", "[a-z]")]
# The last @ before the path ends the password, which may hold others.
_URL_LOGIN = re.compile(r"""\b[a-z][a-z0-9+.-]{1,15}://([^\s"'<>/?#:@]*):([^\s"'<>/?#]+)@([^\s"'<>]+)""", re.I | re.A)
_PARAGRAPH = re.compile(r"\n[ \t\r]*\n")

Span = tuple[str, int, int]


def strong_spans(text: str) -> list[Span]:
    """Credentials by their form; matches that are too short are passed over."""
    return (
        [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
        + [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
        + [("hex", *m.span()) for m in _HEX.finditer(text)]
    )


class _Near:
    """Interval join of one kind of part against single intervals."""

    def __init__(self, spans: list[Span], breaks: list[int]):
        self.spans = sorted((s, e) for _, s, e in spans)
        self.starts = [s for s, _ in self.spans]
        self.breaks = breaks

    def __call__(self, start: int, end: int, reach: int) -> bool:
        """Whether one of the spans lies within reach, in the same paragraph, and isn't the interval itself."""
        section = bisect_left(self.breaks, start)
        for k in (bisect_left(self.starts, start) - 1, bisect_left(self.starts, end)):
            if 0 <= k < len(self.spans):
                s, e = self.spans[k]
                if max(s - end, start - e) <= reach and bisect_left(self.breaks, s) == section:
                    return True
        return False


def url_spans(text: str) -> list[Span]:
    """The parts of URLs that hold a password: user name if there is one, password, and what follows them."""
    if "://" not in text:
        return []
    return [(kind, *m.span(k)) for m in _URL_LOGIN.finditer(text)
            for k, kind in enumerate(("identifier", "secret", "endpoint"), 1) if m[k]]


def linked_spans(text: str, strong: list[Span], reach: int = REACH) -> list[Span]:
    """Weak parts that complementary parts within reach confirm; ``strong`` ones are certain already."""
    weak = [("identifier", *m.span()) for m in _WEAK_IDENTIFIER.finditer(text)]
    if not weak and not any(kind in ("access", "identifier") for kind, _, _ in strong):
        return []  # every link has an identifier
    weak += [("endpoint", *m.span()) for m in _WEAK_ENDPOINT.finditer(text)]
    weak += [("secret", *m.span()) for m in _WORD.finditer(text) if all(c.search(m[0]) for c in _MIXED)]
    taken = sorted((s, e) for _, s, e in strong)
    starts = [s for s, _ in taken]

    def free(start: int, end: int) -> bool:
        k = bisect_left(starts, end) - 1
        return k < 0 or taken[k][1] <= start

    weak = [w for w in weak if free(w[1], w[2])]
    breaks = [m.start() for m in _PARAGRAPH.finditer(text)]
    identifier = _Near([s for s in strong + weak if s[0] in ("access", "identifier")], breaks)
    secret = _Near([s for s in strong + weak if s[0] in ("assign", "hex", "secret")], breaks)
    needs = {"identifier": (secret,), "secret": (identifier,), "endpoint": (identifier, secret)}
    return [w for w in weak if all(near(w[1], w[2], reach) for near in needs[w[0]])]


@F.arrow_udf(SPANS)
def _spans(text: pa.Array) -> pa.Array:
    out = []
    for value in text:
        doc = value.as_py() or ""
        strong = strong_spans(doc)
        strong += url_spans(doc)
        found = strong + linked_spans(doc, strong)
        found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
        out.append([{"kind": k, "start": s, "end": e} for k, s, e in found])
    return pa.array(out, _SPANS)


def credential_spans(text: Column) -> Column:
    """All credentials of a text as spans in code points, end exclusive, by start and kind.

    Spans of different kinds can overlap.  A null or empty text has none.
    """
    return _spans(text)


def redacted(text: Column, spans: Column, mask: str = "[credential]") -> Column:
    """The text with each stretch covered by spans, which are sorted by start, replaced by ``mask``."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        fresh = span["start"] >= done["at"]
        return F.struct(
            F.when(fresh, F.concat(done["text"], gap, F.lit(mask))).otherwise(done["text"]).alias("text"),
            F.greatest(done["at"], span["end"]).alias("at"),
        )

    end = F.aggregate(spans, start, step, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, end).otherwise(text)
