"""Personal data, found from anchors in a text and expanded by local parsers."""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from rillflow.llm.common import text_or_empty

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "account", "login", "secret")
SPANS = "array<struct<kind:string,start:int,end:int>>"

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
ADDRESS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/@:]+(?::[^\s/@]*)?@[A-Za-z0-9.-]+")
IBAN = re.compile(r"[\s:=#]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Z0-9])")
ACCOUNT = re.compile(r"(?: (?:number|no\.?))?[ :=#]{1,3}([0-9](?:[ -]?[0-9]){6,16})(?![0-9])")
SECRET = re.compile(r"""["']?\s?[:=]\s?["']([A-Za-z0-9+/_=-]{16,})["']""")

CUES = {"iban": ("IBAN", "Iban", "iban"),
        "account": ("account", "Account", "ACCOUNT", "acct", "Acct"),
        "secret": ("token", "api_key", "apikey", "secret", "password", "TOKEN", "API_KEY", "SECRET", "PASSWORD")}


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def passes_mod_97(iban: str) -> bool:
    code = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


@lru_cache(maxsize=1)
def anchor_automaton():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for kind, cues in CUES.items():
        for cue in cues:
            automaton.add_word(cue, (kind, len(cue)))
    for digit in "0123456789":
        automaton.add_word(digit, ("digit", 1))
    for sign, kind in (("@", "at"), ("+", "plus"), ("://", "scheme")):
        automaton.add_word(sign, (kind, len(sign)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Personal data in a text: kind, start and end in code points, by kind and start.

    Every anchor is expanded by the parser for its kind, never back over an
    earlier match of that kind. Candidates that fail their check (address
    parts up to 255, Luhn, number of digits, modulo 97) are dropped whole.
    """
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    end = dict.fromkeys(KINDS, 0)
    run_end = 0
    for last, (anchor, size) in anchor_automaton().iter(text):
        at = last + 1 - size
        if anchor == "digit":
            if at < run_end:
                continue
            run_end = DIGITS.match(text, at).end()
            if at >= end["ip"] and (m := ADDRESS.match(text, at)):
                end["ip"] = m.end()
                if all(int(p[-4:]) <= 255 and not p[:-4].strip("0") for p in m[0].split(".")):
                    found["ip"].append(m.span())
            if at >= end["card"] and (m := CARD.match(text, at)):
                end["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    found["card"].append(m.span())
        elif anchor == "at":
            start = at
            while start > end["email"] and text[start - 1] in LOCAL_CHARS:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at)):
                end["email"] = m.end()
                found["email"].append((start, m.end()))
        elif anchor == "plus":
            if at >= end["phone"] and (m := PHONE.match(text, at)):
                end["phone"] = m.end()
                if 8 <= sum(c in "0123456789" for c in m[0]) <= 15:
                    found["phone"].append(m.span())
        elif anchor == "scheme":
            if m := LOGIN.match(text, at):
                start = at
                while start > end["login"] and text[start - 1].isalnum():
                    start -= 1
                end["login"] = m.end()
                found["login"].append((start, m.end()))
        elif last + 1 >= end[anchor]:
            parser = {"iban": IBAN, "account": ACCOUNT, "secret": SECRET}[anchor]
            if (m := parser.match(text, last + 1)) and (anchor != "iban" or passes_mod_97(m[1])):
                end[anchor] = m.end()
                found[anchor].append(m.span(1))
    return [(kind, a, b) for kind in KINDS for a, b in found[kind]]


def mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span, or run of overlapping spans, replaced by its kind in brackets."""
    out, at = [], 0
    for start, end, kind in sorted((a, -b, k) for k, a, b in spans):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, -end)
    return "".join([*out, text[at:]])


def personal_spans(text_col: str = "text") -> Column:
    """An array of kind, start and end (code points, end exclusive) for each whole text.

    A null or empty text has none.
    """
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t)] for t in texts],
                         dtype="object")

    return F.pandas_udf(find, SPANS)(text_or_empty(text_col))


def masked_text(text_col: str = "text") -> Column:
    """The text without its personal data. A null text stays null."""
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([t if t is None else mask_spans(t, find_spans(t)) for t in texts], dtype="object")

    return F.pandas_udf(mask, "string")(F.col(text_col).cast("string"))
