"""Secrets in documents: fixed patterns, and literals given to names that suggest a secret.

Besides three patterns, assignments of source code and configuration files are
read as pairs of a name and the literals on the other side.  A literal given to
one name and passed on to another is followed to where it was written.  It is
reported when the receiving name and the literal itself both look like a secret.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.llm.common import documents, keyed_text

#: Kinds of findings, in the order that findings at the same place are listed.
KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ASSIGN_HINT = re.compile("passw|secret|token|api_?key", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile("[0-9a-f]{16,}")

#: An assignment sign that is not part of a comparison, a path or a web address.
_SIGN = re.compile(r"(?<![=!<>:+*/-])(?::=|=>|=(?!=)|:(?![:/]))")
#: Read backwards from the sign: blanks, closing quotes or brackets, then the name.
_NAME_BACK = re.compile(r"""[ \t]*["'\]]{0,2}([\w$.-]{1,80})""")
_QUOTED = re.compile(r"""[ \t]*[rbuf]?("(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'|`[^`]*`)""")
_BARE_OPENS = re.compile(r"""[ \t]*(?:\$\{?)?(?=[^\s"'`,;(){}\[\]+])""")
_BARE = re.compile(r"""[^\s"'`,;(){}\[\]+]+""")
#: A private key in PEM form, also over several lines, in quotes or as a YAML block.
_PEM_OPENS = re.compile("-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY")
_PEM = re.compile(
    r"""\s*[rbuf]?["'`]{0,3}(?:[|>][+-]?)?\s*(-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----(?:(?!-----)[\s\S])*-----END [A-Z0-9 ]{1,60}-----)(?:\\n|\s)*["'`]{0,3}"""
)
_PLUS = re.compile(r"[ \t]*\+")
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

#: How strongly a part of a name suggests that its value is secret.
NAME_WEIGHT = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "credential": 1.0, "credentials": 1.0,
    "token": 0.9, "apikey": 0.9, "bearer": 0.9, "auth": 0.8, "key": 0.7, "signature": 0.6, "private": 0.5, "access": 0.3,
}
#: Everyday words that begin or end like one of these.
ORDINARY_WORDS = frozenset(
    "author authors authored authority authorities authentic monkey monkeys donkey turkey hockey jockey whiskey keyboard keyboards keyword keywords"
    " keynote keyframe keyframes keystroke secretary secretaries accessory accessories accessible tokenizer tokenizers tokenize tokenized".split()
)
MIN_LENGTH = 8
MIN_SCORE = 0.5

#: A value is judged whole.  Only what is read again, as a part of a longer value or by its name, counts
#: with this many characters at its beginning, so that a text of nothing but signs takes no longer than others.
READ_AGAIN = 4096

#: Values that as a whole stand in for a secret.
_STAND_IN = re.compile(
    r"(?i)(.)\1*|[x\W_]+|<[^<>]*>|[^*]{0,4}\*{2,}[^*]{0,4}"
    r"|(?:(?:change|me|please|placeholder|your|my|the|an?|example|sample|dummy|fake|test|insert|enter|here|value|string"
    r"|api|auth|access|private|key|token|secret|password|passphrase|true|false|null|none|undefined)(?:[\W\d_]+|(?=[a-z])|$))+"
)


class Literal(NamedTuple):
    """A value, and its place or the sources that it was joined from."""

    text: str
    source: tuple


def name_score(name: str) -> float:
    """Strongest hint among the parts of a name such as ``dbPassword``, ``AUTH_TOKEN`` or ``secretkeys``."""
    return max((_part_score(p.lower()) for p in _PART.findall(name)), default=0.0)


@lru_cache(1 << 16)
def _part_score(part: str) -> float:
    if part in ORDINARY_WORDS:
        return 0.0
    return max((w for word, w in NAME_WEIGHT.items() if part.startswith(word) or part.endswith((word, word + "s"))), default=0.0)


def literal_score(text: str) -> float:
    """Near 1 for private keys and long mixed values without blanks, 0 for short, plain or stand-in ones."""
    return _score_short(text) if len(text) <= READ_AGAIN else _score(text)


def _score(text: str) -> float:
    if _PEM_OPENS.search(text):
        return 1.0
    counts = Counter(text)
    letters = "".join(counts)
    if len(text) < MIN_LENGTH or re.search(r"\s", letters) or _STAND_IN.fullmatch(text):
        return 0.0
    shares = [counts[c] / len(text) for c in sorted(letters)]
    entropy = -sum(p * math.log2(p) for p in shares)
    kinds = sum(bool(re.search(k, letters)) for k in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w]"))
    return min(1.0, entropy / 3.5) * (0.4 if kinds < 2 else 1.0)


_score_short = lru_cache(1 << 10)(_score)


class _Values:
    """Reads the values of one text and remembers the names that were given one."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.known: dict[str, Literal] = {}
        self.run = (0, 0)
        self.read_to = 0

    def _piece(self, at: int) -> tuple[Literal, int] | None:
        """A literal or a known name, and where it ends."""
        if found := _PEM.match(self.text, at):
            return self._literal(*found.span(1)), found.end()
        if found := _QUOTED.match(self.text, at):
            return self._literal(found.start(1) + 1, found.end(1) - 1), found.end()
        if not (found := _BARE_OPENS.match(self.text, at)):
            return None
        start = found.end()
        # All signs within one long word share its end, so it is looked for once.
        if not self.run[0] <= start < self.run[1]:
            self.run = _BARE.match(self.text, start).span()
        end = after = self.run[1]
        while end > start and self.text[end - 1] in ".:":
            end -= 1
        value = self.known.get(self.text[start:end]) if end - start <= 80 else None
        return value or self._literal(start, end), after + self.text.startswith("}", after)

    def _literal(self, start: int, end: int) -> Literal:
        if start < self.read_to:
            return Literal(self.text[start : min(end, start + READ_AGAIN)], (start, end))
        return Literal(self.text[start:end], (start, end))

    def value(self, at: int) -> Literal | None:
        """The literals joined by plus signs from ``at`` on."""
        # A sign inside a value that was read before does not read all of its rest again.
        inside = at < self.read_to
        parts, size, sources = [], 0, []
        while not (inside and size >= READ_AGAIN) and (piece := self._piece(at)):
            (written, source), end = piece
            if written:
                # A name can stand for a value from anywhere, also for one that holds itself several times over.
                here = isinstance(source[0], int) and at <= source[0] < end
                parts.append(written if here else written[: max(0, READ_AGAIN - size)])
                size += len(parts[-1])
                sources.append(source)
            at = end
            more = _PLUS.match(self.text, at)
            if not more:
                break
            at = more.end()
        self.read_to = max(self.read_to, at)
        return Literal("".join(parts), sources[0] if len(sources) == 1 else tuple(sources)) if parts else None


def named_literals(text: str) -> list[tuple[int, int, float]]:
    """Place and score of literals that reach a secret-sounding name."""
    values = _Values(text)
    reached: list[tuple[float, tuple]] = []
    for sign in _SIGN.finditer(text):
        name = _NAME_BACK.match(text[max(0, sign.start() - 90) : sign.start()][::-1])
        value = values.value(sign.end()) if name else None
        if not value:
            continue
        target = name[1][::-1]
        values.known[target] = value
        weight = name_score(target)
        if weight and (score := weight * literal_score(value.text)) >= MIN_SCORE:
            reached.append((score, value.source))
    # From the highest score down, so each source is followed once however often it was passed on.
    best: dict[tuple[int, int], float] = {}
    followed: set[int] = set()
    for score, source in sorted(reached, key=lambda r: -r[0]):
        rest = [source]
        while rest:
            source = rest.pop()
            if id(source) in followed:
                continue
            followed.add(id(source))
            if isinstance(source[0], int):
                best.setdefault(source, score)
            else:
                rest.extend(source)
    return [(a, b, s) for (a, b), s in best.items()]


def secrets_in(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end (code points, end exclusive) and score of every finding, by start and kind.

    Literals that an ``assign`` finding already covers are not listed again.
    """
    found = []
    if _ASSIGN_HINT.search(text):
        found = [("assign", *m.span(), 1.0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    covered = [(a, b) for _, a, b, _ in found]
    found += [("access", *m.span(), 1.0) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), 1.0) for m in _HEX.finditer(text)]
    at = 0
    for a, b, score in sorted(named_literals(text)):
        while at < len(covered) and covered[at][1] < b:
            at += 1
        if at == len(covered) or covered[at][0] > a:
            found.append(("literal", a, b, score))
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found``, an array of findings with kind, start, end and score; empty for a null text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            rows = ([dict(zip(("kind", "start", "end", "score"), f)) for f in secrets_in(t.as_py())] for t in batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "found"])

    return keyed_text(docs).mapInArrow(scan, "doc_id long, found array<struct<kind string, start int, end int, score double>>")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings of every document as counts, as text, and as a digest of the three fixed patterns."""

    def listed(found: str) -> F.Column:
        return F.expr(f"array_join(transform({found}, f -> concat_ws(':', f.kind, f.start, f.end)), ',')")

    def count(kind: str) -> F.Column:
        return F.expr(f"cast(size(filter(found, f -> f.kind = '{kind}')) AS long)").alias(f"n_{kind}")

    return find_secrets(documents(spark, data_dir)).select(
        "doc_id", *(count(k) for k in KINDS[:3]),
        F.sha2(listed("filter(found, f -> f.kind <> 'literal')"), 256).alias("base_sha256"),
        listed("found").alias("spans"),
        count("literal"),
    )
