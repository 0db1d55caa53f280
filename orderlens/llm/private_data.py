"""Finding personal data in texts without labelled examples.

Addresses, numbers and the like written in their usual form are always found.
Looser forms (``ann at example dot org``, a phone number without its country)
are candidates.  Several labelers vote on every candidate: its form, its
arithmetic, lists of known codes, the words before it, and the characters
around it.  None is reliable, so expectation maximisation estimates from all
votes together how far each can be trusted, and a classifier trained on that
outcome decides about the candidates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tables import stored_table
from orderlens.llm.words import text_slices

KINDS = ("email", "ip", "card", "phone")
YES, NO, ABSTAINS = "yn-"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can only begin where its run of digits does, which keeps the search linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
LONG_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

SPOKEN_AT = re.compile(r" ?[(\[{](?:at|AT)[)\]}] ?| (?:at|AT) (?=[\w-]{1,63} (?:dot|DOT) )")
SPOKEN_DOMAIN = re.compile(r"[A-Za-z0-9-]{1,63}(?:(?: ?[(\[{](?:dot|DOT)[)\]}] ?| (?:dot|DOT) |\.)[A-Za-z0-9-]{1,63}){1,5}")
LOCAL_NUMBER = re.compile(r"(?<![0-9+.,/-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-][0-9]{3,5}(?![0-9]|[.,/-][0-9])")
IP_V6 = re.compile(r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7}(?![0-9A-Za-z:])")

# Words that announce each kind, and words that announce other numbers, in English, German, French and Spanish.
CUES = {
    "email": "email e-mail mail contact write correo courriel schreiben",
    "ip": "ip address host server client login adresse dirección",
    "card": "card visa mastercard credit debit karte carte tarjeta",
    "phone": "phone tel telephone call mobile cell fax telefon handy anruf téléphone appelez teléfono llame móvil",
}
OTHER_NUMBERS = "isbn issn version order invoice serial article page ref reference bestellung rechnung commande facture pedido factura"
WORD_CUES = {w: kind for kind, words in CUES.items() for w in words.split()} | dict.fromkeys(OTHER_NUMBERS.split(), "other")
# Common endings of mail domains; every ending of two letters is a country's.
DOMAIN_ENDINGS = frozenset("com org net edu gov mil int info biz name pro io app dev".split())
# First digits of payment cards by issuer.
CARD_ISSUERS = ("34", "37", "35", "36", "38", "4", "51", "52", "53", "54", "55", "22", "23", "24", "25", "26", "27", "60", "62", "64", "65")
# Country calling codes of one and two digits, and the first two digits of those with three.
CALLING_CODES = frozenset(
    "1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93"
    " 94 95 98 21 22 23 24 25 26 29 35 37 38 42 50 59 67 68 69 80 85 87 88 96 97 99".split())
# Networks that never belong to one person's line.
RESERVED_NETWORKS = ("0.", "10.", "127.", "169.254.", "192.168.", "255.")


def passes_luhn(digits: str) -> bool:
    values = np.frombuffer(digits.encode(), np.uint8)[::-1].astype(int) - 48
    values[1::2] = values[1::2] * 2 - 9 * (values[1::2] > 4)
    return values.sum() % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> list[tuple[int, int]]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        start = at
        while domain and start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            free = domain.end()
            found.append((start, free))
        at = text.find("@", max(at + 1, free))
    return found


def _is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in text.split(".")]
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def usual_forms(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of everything written in its usual form, leftmost first within each kind."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if _is_ip(m.group())]
    found += [("card", *m.span()) for m in LONG_NUMBER.finditer(text)
              if 14 <= len(d := digits_of(m.group())) <= 19 and passes_luhn(d)]
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(digits_of(m.group())) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def loose_forms(text: str, taken: Sequence[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Candidates in other forms that overlap neither ``taken`` nor each other."""
    found = []
    for at in SPOKEN_AT.finditer(text):
        domain = SPOKEN_DOMAIN.match(text, at.end())
        start = at.start()
        while domain and start > max(0, at.start() - 64) and text[start - 1] in LOCAL:
            start -= 1
        if domain and start < at.start():
            found.append(("email", start, domain.end()))
    found += [("ip", *m.span()) for m in IP_V6.finditer(text)]
    found += [("card", *m.span()) for m in LONG_NUMBER.finditer(text) if 13 <= len(digits_of(m.group())) <= 19]
    found += [("phone", *m.span()) for m in LOCAL_NUMBER.finditer(text)]
    free, kept = 0, []
    blocked = sorted((s, e) for _, s, e in taken)
    at = 0
    for kind, start, end in sorted(found, key=lambda s: (s[1], -s[2])):
        while at < len(blocked) and blocked[at][1] <= start:
            at += 1
        if start >= free and (at == len(blocked) or blocked[at][0] >= end):
            kept.append((kind, start, end))
            free = end
    return kept


def _arithmetic(kind: str, span: str, digits: str) -> str:
    if kind == "card":
        return YES if passes_luhn(digits) else NO
    if kind == "phone":
        return YES if 9 <= len(digits) <= 15 and len(set(digits)) > 2 else NO
    if kind == "ip":
        return NO if span.startswith(RESERVED_NETWORKS) or span[:2] == "00" else YES
    return YES if 4 < len(span) < 255 else NO


def _known_codes(kind: str, span: str, digits: str) -> str:
    if kind == "card":
        return YES if digits.startswith(CARD_ISSUERS) else NO
    if kind == "phone":
        if span[0] == "+":
            return YES if digits[:1] in CALLING_CODES or digits[:2] in CALLING_CODES else NO
        return YES if span[0] in "(0" else ABSTAINS
    if kind == "email":
        ending = re.split("[^A-Za-z]", span.rstrip(")]}"))[-1].lower()
        return YES if ending in DOMAIN_ENDINGS or len(ending) == 2 else NO
    return ABSTAINS


def _context(kind: str, before: str) -> str:
    for word in reversed(re.findall(r"[^\W\d_]+(?:-[^\W\d_]+)*", before.lower())[-5:]):
        if word in WORD_CUES:
            return YES if WORD_CUES[word] == kind else NO
    return ABSTAINS


def _surroundings(text: str, start: int, end: int) -> str:
    around = text[max(0, start - 1):start] + text[end:end + 1]
    return NO if re.search(r"[\w#=/\\$€£@]", around) else YES


def _votes(text: str, kind: str, start: int, end: int, usual: bool) -> str:
    """The five labelers' votes and the span's looks, as one short text."""
    span = text[start:end]
    digits = digits_of(span)
    separators = "".join(sorted(set(span) & set(" -./()[]{}")))
    return "|".join([
        kind,
        (YES if usual else ABSTAINS) + _arithmetic(kind, span, digits) + _known_codes(kind, span, digits)
        + _context(kind, text[max(0, start - 48):start]) + _surroundings(text, start, end),
        separators, str(min(len(digits), 20) if kind != "email" else 0),
    ])


def estimate_labelers(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The chance that each row is private, by expectation maximisation over all labelers' votes.

    ``votes`` has a row per distinct combination (0 yes, 1 no, 2 abstains) and a
    column per labeler; ``counts`` says how often it occurs.  Labelers start out
    as mostly right, with the weight of a hundred votes, so a few candidates
    can't turn their meaning round.  Arithmetic, column 1, starts stricter: what
    fails a check digit is hardly ever private.
    """
    labelers = votes.shape[1]
    prior = np.zeros((2, labelers, 3))
    prior[1], prior[0] = (0.6, 0.1, 0.3), (0.25, 0.35, 0.4)
    prior[:, 1] = (0.35, 0.6, 0.05), (0.94, 0.01, 0.05)
    prior *= 100
    # Hardly anything but the usual form earns the first labeler's yes.
    prior[:, 0] = (1, 1, 98), (60, 1, 39)
    chances, share = prior / prior.sum(axis=2, keepdims=True), 0.2
    private = np.zeros(len(votes))
    for _ in range(rounds):
        likely = np.log(chances[:, np.arange(labelers), votes]).sum(axis=2)
        private = 1 / (1 + np.exp(np.clip(likely[0] - likely[1] + np.log((1 - share) / share), -50, 50)))
        chances = prior.copy()
        for side, weight in enumerate((counts * (1 - private), counts * private)):
            for vote in range(3):
                chances[side, :, vote] += ((votes == vote) * weight[:, None]).sum(axis=0)
        chances /= chances.sum(axis=2, keepdims=True)
        share = np.clip((counts @ private + 2) / (counts.sum() + 10), 0.01, 0.99)
    return private


def train_classifier(features: np.ndarray, target: np.ndarray, counts: np.ndarray, penalty: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Logistic regression on soft targets by Newton steps; returns the chance for every row."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (target - chance)) - penalty * weights
        curve = (x * (counts * chance * (1 - chance) + 1e-9)[:, None]).T @ x + penalty * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def private_signatures(signatures: Sequence[str], counts: Sequence[int], least: float) -> list[str]:
    """Those of the distinct vote patterns that the trained classifier takes for private."""
    accepted = []
    for kind in KINDS:
        rows = [(s, n) for s, n in zip(signatures, counts) if s.startswith(kind + "|")]
        if not rows:
            continue
        parts = [s.split("|") for s, _ in rows]
        n = np.array([n for _, n in rows], float)
        votes = np.array([["yn-".index(v) for v in p[1]] for p in parts])
        target = estimate_labelers(votes, n)
        looks = [*np.eye(3)[votes].reshape(len(rows), -1).T]
        for column in (2, 3):
            looks += [np.array([p[column] == value for p in parts], float) for value in sorted({p[column] for p in parts})]
        chance = train_classifier(np.column_stack(looks), target, n)
        accepted += [s for (s, _), c, t in zip(rows, chance, target) if min(c, t) >= least]
    return accepted


def private_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: float = 0.9) -> DataFrame:
    """Personal data in every text: the id and ``spans``, an array of ``kind, start, end, usual``.

    Positions count code points; the end is exclusive.  ``usual`` marks spans
    written in their usual form, which are always returned.  Others are returned
    where the classifier gives them a chance of at least ``least``; they overlap
    no span of usual form.  Spans are ordered by start, then by kind as in
    ``KINDS``.

    NULL and empty texts have none; repeated rows each get their own.  Other
    columns are not read.  Every text is read whole, once.  Candidates are
    counted by their votes and looks, over all rows; only these distinct
    combinations, a few thousand at most, reach the driver, where the labelers'
    reliabilities are estimated and the classifier is trained.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    span = "array<struct<kind:string,start:int,end:int,signature:string,usual:boolean>>"
    span_type = pa.list_(pa.struct([
        ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("signature", pa.string()), ("usual", pa.bool_())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = []
                for text in part.column("text").to_pylist():
                    usual = usual_forms(text) if text else []
                    others = loose_forms(text, usual) if text else []
                    rows.append([
                        dict(kind=k, start=s, end=e, signature=_votes(text, k, s, e, known), usual=known)
                        for known, spans in ((True, usual), (False, others)) for k, s, e in spans])
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(rows, span_type)], ["id", "spans"])

    id_type = source.schema["id"].dataType.simpleString()
    found = stored_table(source.mapInArrow(scan, f"id {id_type}, spans {span}"), "private-spans")
    counted = found.select(F.explode("spans.signature").alias("signature")).groupBy("signature").count().toArrow().to_pydict()
    accepted = F.array(*map(F.lit, private_signatures(counted["signature"], counted["count"], least))).cast("array<string>")
    kept = F.filter("spans", lambda s: s["usual"] | F.array_contains(accepted, s["signature"]))
    place = F.create_map(*[F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)])
    ordered = F.array_sort(F.transform(kept, lambda s: F.struct(
        s["start"].alias("start"), place[s["kind"]].alias("place"), s["end"].alias("end"), s["kind"].alias("kind"), s["usual"].alias("usual"))))
    spans = F.transform(ordered, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["usual"].alias("usual")))
    return found.select(F.col("id").alias(id_column), spans.alias("spans"))
