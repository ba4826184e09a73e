"""Find secrets in text: known patterns, and strings that nothing around them explains.

Besides fixed patterns, a string before or after a word such as "key" or "credentials" is
reported when it is new: compressed with the surrounding text and a dictionary
of common identifiers at hand, it still takes almost as many bytes as it has.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
# Runs of these characters are taken whole, so a least length in the pattern drops exactly the short ones.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SENSITIVE = re.compile(r"passphrase|password|passwd|secret|token|credential|private|bearer|authorization|"
                       r"signature|access|api|key|auth|pwd", re.IGNORECASE | re.ASCII)
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
# The parts of such a run between equals signs: NAME=value is one run.
PART = re.compile(r"[A-Za-z0-9+/_-]{16,}")
# Passwords with marks. Such a string has letters, a digit and a mark, and at least 12 characters.
MARKED = re.compile(r"""(?<![^\s"'`<>()\[\]{},;:=])(?=[^\s\d]*\d)[A-Za-z0-9!#$%&*@^~?+/_.-]{12,}""")
MARKS = frozenset("!#$%&*@^~?")
# Letters alone count as random if upper and lower case take turns this often per letter.
CASE_TURNS = 0.25
KINDS = ("assign", "access", "hex", "novel")
MASK = "[secret]"

REACH = 60
CONTEXT = 400
# A random string needs nearly all of its bytes; one built from known words needs few.
NOVELTY = 0.8
IDENTIFIERS = (
    "access_token refresh_token client_secret client_id private_key public_key api_key apikey secret_key "
    "authorization bearer credentials password username session cookie signature certificate encrypted "
    "configuration environment application production development database connection string "
    "function return import export default class public static const request response headers "
    "content-type application/json https://www.example.com/index.html abcdefghijklmnopqrstuvwxyz "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 0000000000000000 xxxxxxxxxxxxxxxx "
).encode()


def novelty(candidate: str, surrounding: str) -> float:
    """Marginal compressed bytes of a string, per byte, beside its surroundings and known identifiers."""
    known = zstandard.ZstdCompressionDict(IDENTIFIERS + surrounding.encode("utf-8", "replace"),
                                          dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_dict_id=False)
    data = candidate.encode()
    return (len(compressor.compress(data)) - len(compressor.compress(b""))) / len(data)


def looks_random(string: str) -> bool:
    """Whether a string mixes letters with digits, or upper with lower case, as names and words do not."""
    letters = sum(c.isalpha() for c in string)
    if letters < len(string):
        return letters > 0 and any(c.isdigit() for c in string)
    turns = sum(a.isupper() != b.isupper() for a, b in zip(string, string[1:]))
    return turns >= CASE_TURNS * len(string)


def novel_span(text: str, start: int, end: int, spans: list[tuple[int, int, str]]) -> tuple[int, int] | None:
    """The novel string in a run of characters, outside the given spans.

    In a run with an equals sign inside, it begins with the first part that is
    novel by itself, so a name does not hide the value after it.
    """
    def is_novel(start: int, end: int) -> bool:
        string = text[start:end]
        covered = any(a < end and start < b for a, b, _ in spans)
        around = text[max(0, start - CONTEXT):start] + " " + text[end:end + CONTEXT]
        return looks_random(string) and not covered and novelty(string, around) >= NOVELTY

    if "=" in text[start:end].strip("="):
        for part in PART.finditer(text, start, end):
            if is_novel(*part.span()):
                return part.start(), min([end, *(a for a, _, _ in spans if a >= part.end())])
    return (start, end) if is_novel(start, end) else None


def secret_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every secret, by start and then in the order of `KINDS`.

    Positions count code points and the end is exclusive. Matches of one
    pattern do not overlap; those of different patterns may. Novel strings are
    reported only outside the matches of the patterns.
    """
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    words = [word.span() for word in SENSITIVE.finditer(text)]

    def near_word(start: int, end: int) -> bool:
        nearest = bisect_left(words, start - REACH, key=lambda word: word[1])
        return nearest < len(words) and words[nearest][0] <= end + REACH

    for pattern in (CANDIDATE, MARKED) if words else ():
        novel = []
        for run in pattern.finditer(text):
            if pattern is MARKED and not MARKS.intersection(run[0].rstrip("!?")):
                continue
            if near_word(*run.span()) and (found := novel_span(text, *run.span(), spans)):
                novel.append((*found, "novel"))
        spans += novel
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets of every whole text: one row per input row with an array of (kind, start, stop).

    A null or empty text has an empty array, and repeated rows are reported as
    often as they occur.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))

    def scan(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            found = [[{"kind": name, "start": start, "stop": stop} for start, stop, name in secret_spans(text.as_py())]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["id", "spans"])

    id_type = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(scan, f"id {id_type}, spans array<struct<kind:string,start:long,stop:long>>")
    return found.withColumnRenamed("id", id_col)


def mask(text: str) -> str:
    """Replace every secret of a text, overlapping ones together, with a placeholder."""
    parts, at = [], 0
    for start, end, _ in secret_spans(text):
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with every secret in the text replaced. Null texts stay null."""

    @F.pandas_udf("string")
    def masked(text: pd.Series) -> pd.Series:
        return text.map(mask, na_action="ignore")

    return docs.withColumn(text_col, masked(text_col))
