"""Personal data in text.

Regular expressions propose spans, checks confirm them (Luhn for cards,
mod 97 for account numbers, value ranges for addresses), and words nearby
raise the score.  Every pattern runs in time linear in the text.
"""

from __future__ import annotations

import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hestia.llm.common import list_column, spans_text, text_or_empty
from hestia.session import ship_package
from hestia.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")  # always reported once confirmed
KINDS = (*BASE_KINDS, "iban", "national_id", "local_phone")  # the last three need a score of MIN_SCORE
MIN_SCORE = 0.6
NEAR = 40  # characters before and after a span in which context words count

PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "national_id": 0.4, "local_phone": 0.4}
CONTEXT_BONUS = 0.3
CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|contact|write)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|host|server)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|credit|payment)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|call|mobile|fax)\b", re.I),
    "iban": re.compile(r"\b(?:iban|account|bank)\b", re.I),
    "national_id": re.compile(r"\b(?:ssn|social security|tax id)\b", re.I),
    "local_phone": re.compile(r"\b(?:phone|tel|call|mobile|fax)\b", re.I),
}

LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Each pattern begins with a character class, which the engine skips to quickly; the lookbehind after it
# then rules out a start inside a longer run.
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"[A-Z](?<!\w[A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
NATIONAL_ID = re.compile(r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])")
LOCAL_PHONE = re.compile(r"[(0-9](?<![0-9+][(0-9])(?:(?<=\()[0-9]{3}|[0-9]{2})\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")


def emails(text: str):
    """Addresses, leftmost first and without overlap.

    Each @ is extended to the left over characters of the local part, which
    finds what a scan from the left finds, without trying every start.
    """
    free = last = 0  # end of the last address; first character after the last @
    at = text.find("@")
    while at >= 0:
        start = max(free, last)
        local = at - start - len(text[start:at].rstrip(LOCAL_PART))
        found = DOMAIN.match(text, at) if local else None
        if found:
            yield at - local, found.end()
            free = found.end()
        last = at + 1
        at = text.find("@", max(last, free))


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def passes_mod97(account: str) -> bool:
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def accounts(text: str):
    """Account numbers, leftmost first and without overlap.

    Words after a number can look like more of it, so it ends where its country's
    length is reached, or else with the whole match.
    """
    found = IBAN.search(text)
    while found:
        start, at = found.start(), found.start() + 4
        ends = [i for i, c in enumerate(found[0]) if c == " "] + [len(found[0])]
        length = IBAN_LENGTHS.get(found[0][:2])
        for end in (*(e for e in ends if e - found[0].count(" ", 0, e) == length), ends[-1]):
            account = found[0][:end].replace(" ", "")
            if 15 <= len(account) <= 34 and passes_mod97(account):
                at = start + end
                yield start, at
                break
        found = IBAN.search(text, at)


def proposals(text: str):
    """Confirmed spans as (start, rank of kind, end)."""
    for start, end in emails(text):
        yield start, 0, end
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield m.start(), 1, m.end()
    for m in CARD.finditer(text):
        if 14 <= m.end() - m.start():
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                yield m.start(), 2, m.end()
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield m.start(), 3, m.end()
    for start, end in accounts(text):
        yield start, 4, end
    for m in NATIONAL_ID.finditer(text):
        if m[0][:3] not in ("000", "666") and m[0][0] != "9" and m[0][4:6] != "00" and m[0][7:] != "0000":
            yield m.start(), 5, m.end()
    for m in LOCAL_PHONE.finditer(text):
        yield m.start(), 6, m.end()


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) by start, then kind; ends are exclusive."""
    out = []
    for start, rank, end in sorted(proposals(text)):
        kind = KINDS[rank]
        around = text[max(0, start - NEAR):start] + "\n" + text[end:end + NEAR]
        score = min(1.0, PRIOR[kind] + CONTEXT_BONUS * bool(CONTEXT[kind].search(around)))
        if rank < len(BASE_KINDS) or score >= MIN_SCORE:
            out.append((kind, start, end, score))
    return out


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``findings`` (kind, start, end, score), one row per input row.

    Positions are code points, ends exclusive.  A null or empty text has no
    findings; null and repeated ids are kept as they are; other columns are
    ignored.  No row leaves its partition.
    """
    ship_package(docs.sparkSession)

    def scan(batches):
        for batch in batches:
            found = [find_spans(text) for text in batch.column("text").to_pylist()]
            flat = [dict(zip(("kind", "start", "end", "score"), span)) for spans in found for span in spans]
            kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), list_column(flat, [len(spans) for spans in found], kind)], ["doc_id", "findings"])

    rows = docs.select("doc_id", text_or_empty("text").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        scan, f"doc_id {id_type}, findings array<struct<kind: string, start: bigint, end: bigint, score: double>>")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts per kind, all spans, and a digest of the base ones."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("findings", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(F.col("findings")).alias("spans"),
        F.transform("findings", lambda s: s["score"]).alias("scores"))
