"""Personal data in whole texts, found by expanding from anchors.

One Aho-Corasick pass over a text finds anchors: at-signs, address schemes and words that announce an identifier. From
each anchor a parser reads left and right to the boundaries of the e-mail address, network address or account number and
checks it. Digits announce themselves, so IP addresses, card and phone numbers are read from runs of digits. Every rule
takes time in proportion to the text, whatever it holds.
"""

from __future__ import annotations

import functools
import hashlib
import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.common import Batches, texts, with_columns
from quarry.sources.tables import read_table

#: Kinds of spans, in the order in which they are listed. The last two need an anchor's context.
KINDS = ("email", "ip", "card", "phone", "address", "account")
BASE_KINDS = KINDS[:4]
CUES = ("account number", "account no", "account id", "acct", "iban", "passport", "social security", "ssn",
        "customer number", "customer id", "member id", "tax id", "driver license", "patient id")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++)+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
AUTHORITY = re.compile(r"[^\s/?#<>\"'`|\\]+")
USER = re.compile(r"[^@:]+(?::[^@]*)?@(.+)")
NUMERIC_HOST = re.compile(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]+)?")
IDENTIFIER = re.compile(r"(?:[ \t]*(?i:number|no\.?|id|#|is|:|=))*[ \t]*([A-Za-z0-9](?:[ -]?[A-Za-z0-9]){5,33})(?![A-Za-z0-9])")
#: Characters of an IBAN by country code.
IBAN_SIZES = {country: size for size, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}

Span = tuple[str, int, int]


@functools.cache
def anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in [("@", "email"), ("://", "address"), *((cue, "account") for cue in CUES)]:
        automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def email_at(text: str, at: int, least: int) -> tuple[int, int] | None:
    """Bounds of the address around the at-sign at ``at``, which may not start before ``least``."""
    start = at
    while start > least and text[start - 1] in LOCAL_PART:
        start -= 1
    domain = DOMAIN.match(text, at + 1) if start < at else None
    return (start, domain.end()) if domain else None


def address_at(text: str, at: int) -> tuple[int, int] | None:
    """Bounds of a scheme and host if a user name or a numeric host makes them point to a person or machine."""
    start = at
    while start and text[start - 1].isascii() and text[start - 1].isalpha():
        start -= 1
    authority = AUTHORITY.match(text, at + 3)
    if start == at or not authority:
        return None
    named = USER.fullmatch(authority[0]) or NUMERIC_HOST.fullmatch(authority[0])
    return (start, authority.end()) if named else None


def iban_end(text: str) -> int | None:
    """Where the IBAN at the start of ``text`` ends: behind a word, at its country's size if known, with right check digits."""
    value = ""
    for word in re.finditer("[A-Za-z0-9]+", text):
        value += word[0].upper()
        if len(value) == IBAN_SIZES.get(value[:2], len(value)) and re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", value):
            if int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1:
                return word.end()
    return None


def account_after(text: str, at: int) -> tuple[int, int] | None:
    """Bounds of the account number that follows a cue: an IBAN with right check digits, or six digits and more."""
    found = IDENTIFIER.match(text, at)
    if not found:
        return None
    if end := iban_end(found[1]):
        return found.start(1), found.start(1) + end
    number = re.match(r"[A-Za-z]{0,3}[0-9](?:[ -]?[0-9]){5,19}(?![A-Za-z0-9])", found[1])
    return (found.start(1), found.start(1) + number.end()) if number else None


def find_spans(text: str) -> list[Span]:
    """All spans ``(kind, start, end)`` of a text by kind, then start; ends are exclusive, in code points."""
    spans: list[Span] = []
    email_end = account_end = 0
    lower = text.encode(errors="replace").lower().decode()  # A-Z only, so positions stay
    for last, (kind, size) in anchors().iter(lower):
        if kind == "email":
            if found := email_at(text, last, email_end):
                email_end = found[1]
                spans.append((kind, *found))
        elif kind == "address":
            if found := address_at(text, last - 2):
                spans.append((kind, *found))
        elif last >= account_end and not text[last - size:last - size + 1].isalnum():
            if found := account_after(text, last + 1):
                account_end = found[1]
                spans.append((kind, *found))
    for run in DOTTED.finditer(text):
        parts, start = run[0].split("."), run.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k:k + 4]
            end = start + len(".".join(four))
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                spans.append(("ip", start, end))
            start = end + 1
    for run in CARD.finditer(text):
        digits = run[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *run.span()))
    for run in PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, run[0])) <= 15:
            spans.append(("phone", *run.span()))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def written(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``spans``: all personal data of the text, as an array of kind, start and end.

    A null or empty text has none. Repeated rows are read one by one; a column named ``spans`` is replaced.
    """
    keep = [c for c in docs.columns if c != "spans"]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Batches) -> Batches:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t)] for t in texts(batch)]
            yield with_columns(batch, {"spans": pa.array(found, kind)}, keep)

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep]
    return docs.select(keep).mapInArrow(find, ", ".join([*fields, "spans array<struct<kind:string,start:int,end:int>>"]))


def span_summary(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """``doc_id``, a count for each of ``kinds``, the SHA-256 of their spans and all spans as text."""
    names = [f"n_{k}" for k in kinds]

    def summarise(batches: Batches) -> Batches:
        for batch in batches:
            rows = []
            for spans in batch.column("spans").to_pylist():
                listed = [(s["kind"], s["start"], s["end"]) for s in spans]
                base = [s for s in listed if s[0] in kinds]
                rows.append((*(sum(s[0] == k for s in base) for k in kinds),
                             hashlib.sha256(written(base).encode()).hexdigest(), written(listed)))
            columns = list(zip(*rows)) or [()] * (len(kinds) + 2)
            types = [pa.int64()] * len(kinds) + [pa.string()] * 2
            yield with_columns(batch, {n: pa.array(c, t) for n, c, t in
                                       zip([*names, "base_sha256", "spans"], columns, types)}, ["doc_id"])

    schema = ", ".join(["doc_id long", *(f"{n} long" for n in names), "base_sha256 string", "spans string"])
    return found.select("doc_id", "spans").mapInArrow(summarise, schema)


def document_personal_data(spark, root: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    return span_summary(with_spans(read_table(spark, root, "documents").select("doc_id", "text")), BASE_KINDS)
