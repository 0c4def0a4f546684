"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Plain patterns find what is written in the usual form. A linear-chain
conditional random field finds other forms too, such as "jo [at] example [dot]
com" or a phone number without a country code. It labels words by their shape
and by the shapes and letters of their neighbours, is trained from a small
table of labelled sentences, and its best labels are found for all stretches of
a batch at once. What it finds has to make sense as its kind: a card number's
digits have to check, an address has to read as one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctph_spark.llm.batches import by_text
from ctph_spark.llm.common import WORD, table

KINDS = ("email", "ip", "card", "phone")
#: Labels of words: outside, then first and further words of each kind.
LABELS = ("", *[f"{part}-{kind}" for kind in KINDS for part in ("first", "next")])
#: Words on each side of a word with a sign of personal data that are labelled with it.
AROUND = 3
SIGN = re.compile(r"[0-9@]|\bdot\b|[(\[]at[)\]]", re.IGNORECASE)
SPANS = "array<struct<kind: string, start: int, end: int, plain: boolean>>"

#: Invented sentences; braces hold personal data after its kind. All numbers and addresses are made up or reserved for examples.
EXAMPLES = """
Call me at {phone 555-0142} after lunch.
Phone: {phone (555) 010-4477} or write to us.
You can reach the office on {phone 555 010 2244} until noon.
My number is {phone 555.010.8821} if you need anything.
Tel. {phone 030 5550 1234} von neun bis zwei.
Telefon: {phone 0301/555014} oder per Post.
Appelez le {phone 01 55 50 10 42} avant midi.
Llame al {phone 915 550 142} por la tarde.
Teléfono {phone 91 555 01 42} de la oficina.
mobile {phone 07700 900142} please text first
Fax {phone 555-0199} and phone {phone 555-0198} work.
Contact: {phone (555)010-3321}
Ring {phone 020 7946 0018} and ask for Jo.
phone {phone (555) 010-3377}.
Try {phone (555) 010-1212}, then {phone 555 010 1213}.
Write to {email jo [at] example.com} for details.
Mail: {email jo.doe (at) example.org} today.
My address is {email jo at example dot com} as before.
Send it to {email sam dot lee at example dot org} please.
Please mail {email max at example dot net} now.
Mail {email tom [at] example.net}!
Reach me: {email kim[at]example[dot]net} or by post.
Contact {email lee(at)example.com} with questions.
E-Mail an {email info [at] example [dot] de} senden.
Escriba a {email ana (at) example (dot) com} hoy.
Kontakt: {email post[at]example.de}
The server {ip 203[.]0[.]113[.]9} was blocked.
Traffic from {ip 198[.]51[.]100[.]23} stopped.
Host {ip 192.0.2[.]44} answered first.
IP {ip 203[.]0.113.77} is on the list.
They used {ip 192(.)0(.)2(.)17} last night.
Card {card 4000.0000.0000.0002} was charged.
My card number is {card 4000/0000/0000/0002} and it works.
Visa: {card 4000_0000_0000_0002} expires soon.
Karte {card 5555.5555.5555.4444} wurde belastet.
Pay with {card 4000 - 0000 - 0000 - 0002} now.
It happened on 12 May 2021 at 10:30 in the hall.
Version 4.0.1 came out in 2019, then 4.1 and 4.2.
Chapter 12 has 340 pages and 25 pictures.
See section 3.2.1 of the manual.
The price rose from 1,200 to 1,350 euros.
Order 4471-2290 left the store on 2022-03-14.
Invoice 20210-4471 is due in 30 days.
Part no. 555-0142-A fits all models.
Between 1914 and 1918 the town grew by 20%.
Licensed under the Apache License, Version 2.0.
Copyright 2011-2020 by the authors.
Isbn 978-3-16-148410-0 is out of print.
He scored 21-17, 18-21 and 21-19.
Room 101 is on floor 1, room 204 on floor 2.
key = "04dbebab91ab85687d33eeaaf9ac699e1188f962"
The hash 9b0b3c6a43eb78aa99cbd7049c572391 did not match.
token 2abc3ff2ca8fb1e4c565a0eb63815530 expired
Record 9807915762804491 was moved.
Id 4471229012345678 in table 7 of 12.
1 2 3 4 5 6 7 8 9 10 11 12
3. 4. 5. and 6. follow the same plan.
Follow @sam and @kim for news at 8.
Meet us at the corner, dot the i and cross the t.
A red dot at the end of the line marks the place.
Am 3. Mai 2020 um 14 Uhr kamen 250 Gäste.
Le 14 juillet 1789, page 55, ligne 3.
El 12 de octubre de 1492, capítulo 7.
Population 1234567 in 2011, 1300250 in 2021.
Flight 447 left gate 12 at 18.45.
12.5 30.25 40.75 55.0 60.125
""".strip().splitlines()


def _luhn(digits: str) -> bool:
    ds = [int(d) for d in reversed(digits)]
    return (sum(ds[::2]) + sum(sum(divmod(2 * d, 10)) for d in ds[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_card(text: str) -> bool:
    return 13 <= len(_digits(text)) <= 19 and _luhn(_digits(text))


_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_NUMBERS = [
    ("ip", re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), lambda t: all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in t.split("."))),
    ("card", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    ("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), lambda t: 9 <= len(_digits(t)) <= 15),
]


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what is written in the usual form, by kind, then place.

    An address is found from its @, so a long run of letters is read once.
    """
    out, done = [], 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            done = match.end()
            out.append(("email", start, done))
    if re.search("[0-9]", text):
        for kind, pattern, fits in _NUMBERS:
            out += [(kind, *m.span()) for m in pattern.finditer(text) if fits(m.group())]
    return out


def _shape(word: str) -> list[str]:
    """What is known of a word: its shape with and without lengths, its letters, and whether it checks as a card number."""
    core = word.strip(".,;:!?\"'%$#*&")
    runs = re.sub(r"[0-9]+", lambda m: f"9{min(len(m.group()), 6)}", core[:60])
    runs = re.sub(r"[^\W\d_]+", "x", runs)
    letters = re.sub(r"[\W\d_]+", "", word[:60]).lower()
    n = sum(c.isdigit() for c in core)
    found = ["shape " + runs, "kind " + re.sub("9[0-9]", "9", runs), f"digits {min(n, 20)}", "end " + word[-1:] * (core != word)]
    return found + ["word " + letters] * (letters != "") + ["checks"] * (13 <= n <= 19 and _luhn(_digits(core)))


class Tagger:
    """A linear-chain conditional random field over the features of a word and its two neighbours."""

    def __init__(self, features: dict[str, int]):
        self.features = features
        # weights for a word's own features, for those of the word before and of the word after, and for nothing there
        self.weights = np.zeros((3, len(features) + 1, len(LABELS)))
        self.moves = np.zeros((len(LABELS), len(LABELS)))
        # a further word follows only a word of its own kind
        self.barred = np.zeros_like(self.moves)
        for n in range(2, len(LABELS), 2):
            self.barred[[k for k in range(len(LABELS)) if k not in (n - 1, n)], n] = -1e4
        self.first = np.array([-1e4 if n and n % 2 == 0 else 0.0 for n in range(len(LABELS))])

    def _known(self, words: list[str]) -> np.ndarray:
        """Which features each word has; the last one stands for no word."""
        held = np.zeros((len(words) + 1, len(self.features) + 1))
        held[-1, -1] = 1
        for n, word in enumerate(words):
            held[n, [self.features[f] for f in _shape(word) if f in self.features]] = 1
        return held

    def fit(self, sentences: list[tuple[list[str], list[int]]], steps: int = 250, rate: float = 0.1, decay: float = 0.003) -> Tagger:
        """Raise the likelihood of the given labels by gradient steps; the same sentences give the same weights."""
        size = max(len(words) for words, _ in sentences)
        flat = [w for words, _ in sentences for w in words]
        held, at, wanted = self._known(flat), np.full((len(sentences), size + 2), len(flat)), np.zeros((len(sentences), size), int)
        start = 0
        for n, (words, labels) in enumerate(sentences):
            at[n, 1 : len(words) + 1] = np.arange(start, start + len(words))
            wanted[n, : len(words)] = labels
            start += len(words)
        # what follows a sentence's end is empty and outside
        seen = [held[at[:, 1:-1]], held[at[:, :-2]], held[at[:, 2:]]]
        goal = np.eye(len(LABELS))[wanted]
        goal_moves = np.einsum("nti,ntj->ij", goal[:, :-1], goal[:, 1:])
        speeds = [[np.zeros_like(x), np.zeros_like(x)] for x in (self.weights, self.moves)]
        for step in range(1, steps + 1):
            scores = sum(s @ w for s, w in zip(seen, self.weights, strict=True))
            chances, pairs = self._chances(scores)
            change = [
                np.stack([np.einsum("ntf,ntk->fk", s, goal - chances) for s in seen]) / len(sentences) - decay * self.weights,
                (goal_moves - pairs) / len(sentences) - decay * self.moves,
            ]
            for values, slope, speed in zip((self.weights, self.moves), change, speeds, strict=True):
                speed[0] = 0.9 * speed[0] + 0.1 * slope
                speed[1] = 0.99 * speed[1] + 0.01 * slope**2
                values += rate * (speed[0] / (1 - 0.9**step)) / (np.sqrt(speed[1] / (1 - 0.99**step)) + 1e-8)
        return self

    def _chances(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chances of each label at each place, and the expected number of moves between labels."""
        moves, size = self.moves + self.barred, scores.shape[1]
        total = lambda x, axis: np.log(np.exp(x - (top := x.max(axis=axis, keepdims=True))).sum(axis=axis)) + np.squeeze(top, axis)
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0] + self.first
        for t in range(1, size):
            ahead[:, t] = total(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
        for t in range(size - 2, -1, -1):
            behind[:, t] = total(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        whole = total(ahead[:, -1], 1)[:, None, None]
        both = ahead[:, :-1, :, None] + moves + (scores[:, 1:] + behind[:, 1:])[:, :, None, :] - whole[..., None]
        return np.exp(ahead + behind - whole), np.exp(both).sum(axis=(0, 1))

    def label(self, stretches: list[list[str]]) -> list[list[int]]:
        """The most likely labels of each stretch of words, worked out together for stretches of like length."""
        distinct = {w: n for n, w in enumerate(dict.fromkeys(w for words in stretches for w in words))}
        parts = self._scores(list(distinct))
        moves, out = self.moves + self.barred, [[] for _ in stretches]
        order = sorted(range(len(stretches)), key=lambda n: len(stretches[n]))
        while order:
            longest = len(stretches[order[-1]])
            group = [n for n in order[-1000:] if 2 * len(stretches[n]) >= longest]
            order = order[: len(order) - len(group)]
            at = np.full((len(group), longest + 2), len(distinct))
            for row, n in enumerate(group):
                at[row, 1 : len(stretches[n]) + 1] = [distinct[w] for w in stretches[n]]
            scores = parts[0][at[:, 1:-1]] + parts[1][at[:, :-2]] + parts[2][at[:, 2:]]
            best, came = scores[:, 0] + self.first, np.zeros((longest, len(group), len(LABELS)), np.int8)
            for t in range(1, longest):
                reach = best[:, :, None] + moves
                came[t] = reach.argmax(axis=1)
                best = reach.max(axis=1) + scores[:, t]
            labels = np.zeros((len(group), longest), np.int8)
            labels[:, -1] = best.argmax(axis=1)
            for t in range(longest - 1, 0, -1):
                labels[:, t - 1] = came[t][np.arange(len(group)), labels[:, t]]
            for row, n in enumerate(group):
                out[n] = labels[row, : len(stretches[n])].tolist()
        return out

    def _scores(self, words: list[str]) -> np.ndarray:
        """What each word adds to the labels of itself, the next word and the word before; last: no word."""
        scores = np.zeros((3, len(words) + 1, len(LABELS)))
        scores[:, -1] = self.weights[:, -1]
        for n, word in enumerate(words):
            scores[:, n] = self.weights[:, [self.features[f] for f in _shape(word) if f in self.features]].sum(axis=1)
        return scores


def _labelled(example: str) -> tuple[list[str], list[int]]:
    """The words of a sentence with braces, and their labels."""
    words, labels = [], []
    for part in re.findall(r"\{[^}]*\}[^ ]*|[^ ]+", example):
        kind, _, inside = part[1:].replace("}", "").partition(" ") if part[0] == "{" else ("", "", part)
        found = inside.split()
        first = LABELS.index(f"first-{kind}") if kind else 0
        words += found
        labels += [first, *[first + bool(kind)] * (len(found) - 1)]
    return words, labels


@cache
def trained(examples: tuple[str, ...]) -> Tagger:
    """The tagger learned from sentences written like ``EXAMPLES``; features of one sentence alone don't count."""
    sentences = [_labelled(e) for e in examples]
    held = Counter(f for words, _ in sentences for f in {f for w in words for f in _shape(w)})
    features = sorted(f for f, n in held.items() if n > 1)
    return Tagger({f: n for n, f in enumerate(features)}).fit(sentences)


def _makes_sense(kind: str, text: str) -> bool:
    """Whether a labelled span can be what its label says."""
    if kind == "email":
        joined = re.sub(r"\s*(?:[(\[]at[)\]]|\s+at\s+|@)\s*", "@", text, flags=re.IGNORECASE)
        joined = re.sub(r"\s*(?:[(\[]dot[)\]]|\s+dot\s+|[(\[]\.[)\]])\s*", ".", joined, flags=re.IGNORECASE)
        return re.fullmatch(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", joined) is not None
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p) < 4 and int(p) < 256 for p in parts) and not re.search(r"[^\W\d_]", text)
    if kind == "card":
        return _is_card(text) and not re.search(r"[^\W\d_]", text)
    return 7 <= len(_digits(text)) <= 15 and re.fullmatch(r"[-+ ().0-9/]+", text) is not None


def find_spans(tagger: Tagger, texts: list[str | None]) -> list[list[tuple[str, int, int, bool]]]:
    """(kind, start, end, whether a plain pattern found it) for each text, by kind, then place, in code points."""
    found = [[(*span, True) for span in plain_spans(text or "")] for text in texts]
    stretches, places = [], []
    for n, text in enumerate(texts):
        if not text or not SIGN.search(text):
            continue
        words = [m.span() for m in re.finditer(WORD, text)]
        last = -1
        for k, (start, end) in enumerate(words):
            if SIGN.search(text, start, end):
                if last < 0 or k - AROUND > last:
                    stretches.append([])
                    places.append((n, []))
                    last = max(k - AROUND, 0) - 1
                for m in range(last + 1, min(k + AROUND + 1, len(words))):
                    stretches[-1].append(text[slice(*words[m])])
                    places[-1][1].append(words[m])
                    last = m
    for (n, spans), labels in zip(places, tagger.label(stretches), strict=True):
        text, k = texts[n], 0
        while k < len(labels):
            start = k
            k += 1
            if labels[start]:
                while k < len(labels) and labels[k] == labels[start] + 1:
                    k += 1
                kind, (first, _), (_, end) = LABELS[labels[start]].partition("-")[2], spans[start], spans[k - 1]
                inside = re.search(r"[(+]?[^\W_](?:.*[^\W_])?", text[first:end], re.DOTALL)
                if inside and _makes_sense(kind, inside.group()):
                    first, end = first + inside.start(), first + inside.end()
                    if not any(s < end and first < e for _, s, e, _ in found[n]):
                        found[n].append((kind, first, end, False))
    return [sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])) for spans in found]


def find_personal_data(docs: DataFrame, examples: list[str] | None = None) -> DataFrame:
    """Add ``personal``: the spans of personal data in ``text``, each with its kind, start, end and ``plain``.

    Starts and ends count code points, the end is exclusive. ``plain`` spans come
    from the usual patterns and may overlap those of another kind; the others
    come from the tagger and overlap none. ``examples`` are labelled sentences
    like ``EXAMPLES``. Null and empty texts have no spans. A column of that name
    is replaced. Repeated rows stay.
    """
    tagger = docs.sparkSession.sparkContext.broadcast(trained(tuple(examples or EXAMPLES)))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))
    kept = docs.drop("personal")
    schema = kept.selectExpr("*", f"CAST(NULL AS {SPANS}) AS personal").schema

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text(batches, "text"):
            rows = [[dict(zip(("kind", "start", "end", "plain"), s, strict=True)) for s in spans] for spans in find_spans(tagger.value, batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, kind)], names=[*batch.schema.names, "personal"])

    return kept.mapInArrow(find, schema)


def span_digests(found: DataFrame) -> DataFrame:
    """From ``doc_id`` and ``personal``: counts and a hash of the plain spans, and all spans written as kind:start:end."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    plain = F.filter("personal", lambda s: s["plain"])

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(written(plain), 256).alias("base_sha256"), written("personal").alias("spans"))


def personal_data_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, how much personal data of each kind the plain patterns find, and where all of it stands."""
    return span_digests(find_personal_data(table(spark, sf_dir, "documents").select("doc_id", "text")))
