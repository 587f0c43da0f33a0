"""Find secrets in texts: known forms, and strings that stay novel beside their surroundings.

Passwords and tokens that are assigned, access keys and long hexadecimal strings are found by their form. Other strings
with a sensitive word in the text around them are measured: a zstandard compressor is primed with a dictionary of many
thousand ordinary words, and reads that text. A string that it still can't shorten, and that isn't made of the dictionary's words, is reported as novel.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from hotgrid.llm.columns import map_texts

KINDS = ("assign", "access", "hex", "novel")
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
SENSITIVE = r"auth|bearer|credential|passphrase|passw|private|pwd|secret|session|signature|token|(?:access|api|encryption|signing)[ _-]?key"
SENSITIVE_WORD = re.compile(SENSITIVE, re.IGNORECASE)
#: A string of 16 or more characters; the last line of an encoded key belongs to the one before it, however short.
STRING = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}(?:\s{1,40}[A-Za-z0-9+/]{1,76}={0,2}(?=\s{1,40}-----END))?")
#: What stands between the lines of one string that is wrapped.
BETWEEN_LINES = " \t\r\n\\\"'+,"
#: Texts without any of these have no secrets.
HINT = rf"(?i:{SENSITIVE}|passwd|api_?key)|AKIA|[0-9a-f]{{24}}"
#: A public vocabulary of word pieces in many languages, in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Names that are common in code and configuration.
IDENTIFIERS = """
    access_token api_key application authorization authentication certificate client_id client_secret configuration
    connection credential database description development encryption environment expiration function identifier
    implementation initialize localhost management middleware notification parameters password permission private_key
    production properties public_key refresh_token repository request response secret_key security serialization
    service_account session signature subscription timestamp transaction username validation version
"""
#: Characters before and after a string that count as the text around it.
AROUND = 256
#: Compressed bytes that a novel string costs for each of its characters, at least.
NOVELTY = 0.65
#: Share of a novel string that lies in dictionary words of four letters or more, at most.
IN_WORDS = 0.35
#: Dates, times and numbers have fewer letters than this.
LETTERS = 3


@lru_cache(2)
def ordinary_words(vocabulary: str | None = None) -> bytes:
    """The dictionary: all words of three letters or more of a rank file, and common identifiers last, where they cost least."""
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        pieces = [base64.b64decode(line.split()[0]).strip() for line in lines if line.strip()]
    words = dict.fromkeys(p for p in pieces if len(p) > 2 and (p.isalpha() or not p.isascii()))
    return b" ".join([*reversed(words), *IDENTIFIERS.encode().split()])


@lru_cache(2)
def _compressor(words: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(level=19)
    return zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False, write_dict_id=False)


def novelty(text: str, start: int, end: int, words: bytes) -> float:
    """Bytes by which the string lengthens the compressed text around it, for each character."""
    size = lambda text: len(_compressor(words).compress(text.encode()))
    around = " ".join([*IDENTIFIERS.split(), text[max(start - AROUND, 0) : start], text[end : end + AROUND], ""])
    return (size(around + text[start:end]) - size(around)) / (end - start)


@lru_cache(2)
def _known_words(words: bytes) -> frozenset[str]:
    return frozenset(w for w in re.split("[ _]", words.decode(errors="ignore").lower()) if len(w) > 3)


def share_in_words(string: str, words: bytes) -> float:
    """Share of the characters that lie in dictionary words, taken from left to right, the longest first.

    A short name costs a compressor nearly as much as a random string, as each reference to its dictionary takes a few bytes.
    """
    known, string, at, covered = _known_words(words), string.lower(), 0, 0
    while at < len(string):
        length = next((n for n in range(min(16, len(string) - at), 3, -1) if string[at : at + n] in known), 0)
        covered += length
        at += length or 1
    return covered / len(string)


def secret_spans(text: str, words: bytes | None = None) -> Iterator[tuple[int, int, str]]:
    """Rows (start, end, kind); a novel string never overlaps another span. `words` is the dictionary."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    yield from found
    known = bytearray(len(text))
    for start, end, _ in found:
        known[start:end] = b"\1" * (end - start)
    sensitive = [m.start() for m in SENSITIVE_WORD.finditer(text)]
    wrapped = -AROUND
    for m in STRING.finditer(text):
        start, end = m.span()
        near = bisect_left(sensitive, start - AROUND) < bisect_left(sensitive, end + AROUND)
        # Further lines of a long key are as sensitive as its first one.
        if not near and (start - wrapped > AROUND or text[wrapped:start].strip(BETWEEN_LINES)):
            continue
        wrapped = end
        if len(re.findall("[A-Za-z]", m[0])) < LETTERS or known.find(1, start, end) >= 0:
            continue
        known_words = words or ordinary_words()
        if novelty(text, start, end, known_words) >= NOVELTY and share_in_words(m[0], known_words) <= IN_WORDS:
            yield start, end, "novel"


def _find(words: bytes, texts: pa.Array) -> list[pa.Array]:
    hinted = pc.fill_null(pc.match_substring_regex(texts, HINT), False).to_pylist()
    rows = [
        [{"kind": kind, "start": start, "end": end} for start, end, kind in sorted(secret_spans(texts[i].as_py(), words), key=lambda s: (s[0], KINDS.index(s[2])))] if hint else []
        for i, hint in enumerate(hinted)
    ]
    return [pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))]


def find_secrets(docs: DataFrame, keep: list[str] | None = None, vocabulary: str | None = None) -> DataFrame:
    """Add secrets: the kind, start and end of each secret, in code points, by start and then kind.

    Kinds are assign, access, hex and novel; the first three may overlap each other. Null and empty texts have
    none. An input column named secrets is replaced, and repeated rows are searched each. `vocabulary` is the path of a rank file.
    """
    words = docs.sparkSession.sparkContext.broadcast(ordinary_words(vocabulary))
    return map_texts(docs, "secrets array<struct<kind:string,start:int,end:int>>", lambda texts: _find(words.value, texts), keep)
