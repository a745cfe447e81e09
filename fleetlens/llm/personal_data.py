"""Finding personal data by expanding anchors to whole values."""

from __future__ import annotations

import re
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from fleetlens.llm.batches import with_computed

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("address", "account")
KINDS = BASE_KINDS + ADDED_KINDS
SPANS = ArrayType(
    StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
)

LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
# user[:password]@host of a URL, up to where the URL ends
USER_AT_HOST = re.compile(r"[^\s/@\"'<>]+@[^\s\"'<>]+")
# words that announce an account value, and how the value follows them
CUES = ("password", "passwd", "pwd", "token", "secret", "api_key", "apikey", "api-key", "account", "iban", "ssn")
VALUE = re.compile(r"(?:\x20(?:no|number|id))?\.?\x20?[:=#]\x20?[\"']?([A-Za-z0-9][A-Za-z0-9+/_.-]{6,}[A-Za-z0-9])")
# access key ids that name themselves by their first letters
KEY_ID = re.compile(r"(?:AKIA|ASIA)[0-9A-Z]{16}(?![0-9A-Za-z])")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def span_finder() -> Callable[[str], list[Span]]:
    """A function from a text to its spans, by kind and then start.

    One pass of an Aho-Corasick automaton over the text finds the anchors: at
    signs, plus signs, digits, ``://`` and account cues.  A local parser then
    expands each anchor to the borders of its value and validates it.  A value
    that fails is passed over as a whole, as a scan by pattern would do.
    """
    import ahocorasick

    anchors = ahocorasick.Automaton()
    for word in ("@", "+", "://", "akia", "asia", *string.digits, *CUES):
        anchors.add_word(word, word)
    anchors.make_automaton()
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

    def find(text: str) -> list[Span]:
        found: list[Span] = []
        done = dict.fromkeys(KINDS, 0)

        def take(kind: str, start: int, end: int, valid: bool) -> None:
            done[kind] = end
            if valid:
                found.append((kind, start, end))

        low = text.lower()
        for last, word in anchors.iter(low if len(low) == len(text) else text.translate(lower)):
            if word.isdigit():
                if last >= done["card"]:
                    match = CARD.match(text, last)
                    if match:
                        digits = match[0].replace(" ", "").replace("-", "")
                        take("card", last, match.end(), 13 <= len(digits) <= 19 and luhn(digits))
                if last >= done["ip"]:
                    match = IP.match(text, last)
                    if match:
                        take("ip", last, match.end(), all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in match.groups())))
                    else:
                        done["ip"] = DIGITS.match(text, last).end()
            elif word == "@":
                start = last
                while start > done["email"] and text[start - 1] in LOCAL_PART:
                    start -= 1
                match = DOMAIN.match(text, last + 1)
                if match and start < last:
                    take("email", start, match.end(), True)
            elif word == "+":
                if last >= done["phone"]:
                    match = PHONE.match(text, last)
                    if match:
                        take("phone", last, match.end(), 9 <= sum(c.isdigit() for c in match[0]) <= 15)
            elif word == "://":
                match = USER_AT_HOST.match(text, last + 1)
                if match and last >= done["address"]:
                    take("address", match.start(), match.end(), True)
            elif word in ("akia", "asia"):
                match = KEY_ID.match(text, last - 3)
                if match and last - 3 >= done["account"]:
                    take("account", match.start(), match.end(), True)
            elif last >= done["account"]:
                match = VALUE.match(text, last + 1)
                if match and any(c.isdigit() for c in match[1]):
                    take("account", match.start(1), match.end(1), True)
        return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))

    return find


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``personal_data``: the spans of each text, by kind and then start.

    ``start`` and ``end`` (exclusive) count code points.  Kinds are email, ip, card
    and phone, each without overlaps, then address (user and host of a URL) and
    account (key ids, and values announced as password, token, account and so on).
    A null or empty text has no spans.  All other columns and all rows stay.
    """

    def start() -> Callable[[list[str]], list[list]]:
        find = span_finder()
        return lambda texts: [[[dict(zip(("kind", "start", "end"), s)) for s in find(t)] for t in texts]]

    return with_computed(docs, text, {"personal_data": SPANS}, start)


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with ``<kind>`` in place of each span; of spans that overlap, the one
    that starts first names the whole."""
    out, at, merged = [], 0, []
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if merged and start < merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], end)
        else:
            merged.append([kind, start, end])
    for kind, start, end in merged:
        out += [text[at:start], f"<{kind}>"]
        at = end
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each value in ``text`` replaced by the name of its kind.  Texts
    without personal data, null and empty ones stay as they are."""

    def start() -> Callable[[list[str]], list[list]]:
        find = span_finder()
        return lambda texts: [[mask(t, s) if (s := find(t)) else t for t in texts]]

    masked = with_computed(docs.withColumn("_was", F.col(text).isNull()), text, {text: StringType()}, start)
    return masked.select(*[F.when(~F.col("_was"), F.col(c)).alias(c) if c == text else F.col(c) for c in docs.columns])


def joined(spans: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
