"""Find secrets in texts: by fixed patterns, and by a tagger for the rest.

The tagger is a conditional random field over white-space separated words. It
sees a word's shape, the shapes of its neighbours, whether words that announce
a credential stand nearby, and what kind of file it is in.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.crf import Chain, fit
from geotally.llm.text_arrays import Words, blocks, sums, words

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KINDS = ("assign", "access", "hex", "tagged")

OUTSIDE, BEGIN, INSIDE = range(3)
#: Parts of words that announce a credential.
CUES = (b"passw", b"secret", b"token", b"key", b"bearer", b"auth", b"credential")
#: Texts that the tagger learns from at most, and characters of each.
TRAINING_TEXTS = 400
TRAINING_CHARACTERS = 1_000
TRAINING_WORDS = 24   # in a training sequence

_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 48) & (_BYTES < 58)
_LOWER = (_BYTES >= 97) & (_BYTES < 123)
_UPPER = (_BYTES >= 65) & (_BYTES < 91)
_CLASS = np.select([_DIGIT, _LOWER, _UPPER, _BYTES >= 128], [0, 1, 2, 3], 4).astype(np.uint8)
_HEX = _DIGIT | (_BYTES >= 97) & (_BYTES < 103)
_SHAPE_SIZES = [6, 4, 4, 4, 5, 2, 2]
SIZES = [*_SHAPE_SIZES, *_SHAPE_SIZES, *_SHAPE_SIZES, 2, 2, 2, 2, 2, 3]


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """start, kind and end of all matches of the fixed patterns, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if len(m[0]) >= 32]
    return sorted(found)


def _features(data: np.ndarray, offsets: np.ndarray, found: Words) -> np.ndarray:
    """The tagger's features, a row for each and a column for each word."""
    n, length = len(found.starts), found.ends - found.starts

    def count(values: np.ndarray) -> np.ndarray:
        total = np.zeros(len(values) + 1, np.int32)
        np.cumsum(values, out=total[1:])
        return total[found.ends] - total[found.starts]

    kinds = _CLASS[data]
    changes = np.zeros(len(data), bool)
    changes[1:] = kinds[1:] != kinds[:-1]
    changes[found.starts] = False
    share = lambda x: np.where(x == 0, 0, np.where(4 * x < length, 1, np.where(4 * x < 3 * length, 2, 3)))
    shape = np.stack([
        np.searchsorted([5, 8, 12, 20, 32], length, side="right"), share(count(kinds == 0)),
        share(count(kinds == 2)), share(count(kinds == 4)),
        np.searchsorted([1, 2, 4, 8], count(changes), side="right"),
        count(_HEX[data]) >= length - 2, count(kinds == 3) > 0]).astype(np.uint8)

    cue, lowered = np.zeros(n + 2, bool), data.tobytes().lower()
    for part in CUES:
        at = lowered.find(part)
        while at >= 0:
            cue[2 + np.searchsorted(found.starts, at, side="right") - 1] = True
            at = lowered.find(part, at + 1)
    opens = np.zeros(n + 2, bool)
    opens[2:] = np.isin(data[found.ends - 1], [58, 61])  # ends with : or =
    first = np.zeros(n + 2, bool)
    inside = found.bounds[:-1][found.bounds[:-1] < found.bounds[1:]]
    first[inside] = True
    before, after = np.zeros_like(shape), np.zeros_like(shape)
    before[:, 1:], after[:, :-1] = shape[:, :-1], shape[:, 1:]
    before[:, inside] = 0
    after[:, np.maximum(inside[1:], 1) - 1] = 0
    second = first[:n] | np.append(False, first[:n])[:n]
    n_bytes = np.maximum(np.diff(offsets), 1)
    assigns = sums(data == 61, offsets) > 0
    digits = np.searchsorted([0.02, 0.2], sums(kinds == 0, offsets) / n_bytes)
    text = found.text_of
    return np.concatenate([shape, before, after, np.stack([
        cue[2:], cue[1:-1] & ~first[:n], cue[:-2] & ~second, opens[1:-1] & ~first[:n],
        assigns[text], digits[text]]).astype(np.uint8)])


def _made_up(rng: random.Random) -> tuple[list[str], list[int]]:
    """Words with an invented secret, or with something that only looks like
    one, and their labels."""
    def some(letters: str, low: int, high: int) -> str:
        return "".join(rng.choices(letters, k=rng.randrange(low, high)))

    mixed = string.ascii_letters + string.digits
    value = [lambda: some(mixed, 16, 48), lambda: some(mixed + "+/", 24, 64) + "==",
             lambda: some("0123456789abcdef", 24, 65), lambda: some(string.ascii_uppercase + string.digits, 16, 32),
             lambda: some(mixed + "!#%&*?", 10, 20), lambda: f"{some('abcdefgh', 2, 5)}_{some(mixed, 24, 40)}"]
    secret = rng.choice(value)()
    number, mark = str(rng.randrange(10 ** 9, 10 ** 15)), rng.choice(["", '"', "'"])
    made = [
        ([rng.choice(["password", "Secret", "token", "api_key", "auth"]), rng.choice(["=", ":", "is"]),
          f"{mark}{secret}{mark}"], [0, 0, 1]),
        ([f"{rng.choice(['key', 'access_token', 'client_secret'])}{rng.choice('=:')}{mark}{secret}{mark}"], [1]),
        (["Authorization:", "Bearer", secret], [0, 0, 1]),
        ([secret + rng.choice(["", ".", ","])], [1]),
        (["token:", *(some(mixed, 12, 20) for _ in range(3))], [0, 1, 2, 2]),
        # Only alike: numbers, addresses, names, versions and plain assignments.
        ([number], [0]), ([f"{some(string.ascii_lowercase, 5, 12)}@{some('abcdef', 5, 9)}.example"], [0]),
        ([f"https://{some(string.ascii_lowercase, 6, 14)}.example/{some(string.ascii_lowercase, 4, 12)}/{number[:4]}"], [0]),
        ([f"{number[:3]}.{number[3:5]}.{number[5:8]}.{number[8]}"], [0]),
        ([some(string.ascii_lowercase, 4, 9), "=", some(string.ascii_lowercase, 3, 14)], [0, 0, 0]),
        ([some(string.ascii_lowercase, 20, 45)], [0]), (["the", "token", "was", "key"], [0, 0, 0, 0]),
        ([f"+{number[:2]}-{number[2:5]}-{number[5:9]}"], [0]), ([some(string.ascii_lowercase, 4, 9).title() * 3], [0]),
    ]
    return rng.choice(made)


def train_tagger(texts: list[str], seed: int = 1) -> Chain:
    """Fit the tagger to texts in which invented secrets are planted."""
    rng = random.Random(seed)
    sequences: list[str] = []
    labels: list[int] = []
    for text in [*texts, *[" ".join(["word"] * 200)] * 10]:
        spans = [(a, b) for a, _, b in pattern_spans(text)]
        own = [(m[0], int(any(a < m.end() and m.start() < b and m.end() >= b for a, b in spans)))
               for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
        at = 0
        while at + TRAINING_WORDS <= len(own):
            part = own[at:at + TRAINING_WORDS]
            at += TRAINING_WORDS * 2
            if rng.random() < 0.7:
                place = rng.randrange(TRAINING_WORDS)
                part[place:place] = zip(*_made_up(rng))
                part = part[:TRAINING_WORDS]
            sequences.append(" ".join(w for w, _ in part))
            labels += [x for _, x in part]
    data = [x.encode() for x in sequences]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in data])]).astype(np.int64)
    joined = np.frombuffer(b"".join(data), np.uint8)
    return fit(_features(joined, offsets, words(joined, offsets)), np.array(labels), TRAINING_WORDS, SIZES)


def fit_to(documents: DataFrame) -> Chain:
    """Train on a stretch of at most TRAINING_CHARACTERS from the middle of at
    most TRAINING_TEXTS documents, chosen by a hash of their doc_id."""
    chosen = (documents.select("doc_id").where("doc_id is not null").distinct()
              .orderBy(F.xxhash64("doc_id")).limit(TRAINING_TEXTS))
    middle = F.greatest(F.lit(1), (F.length("text") - TRAINING_CHARACTERS) / 2).cast("int")
    rows = (documents.join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"))
            .select(F.substr("text", middle, F.lit(TRAINING_CHARACTERS)).alias("text"))
            .limit(TRAINING_TEXTS).collect())
    return train_tagger([r.text for r in rows if r.text])


def _value(word: str) -> tuple[int, int]:
    """Where in a tagged word its secret stands."""
    start = max(word.find("="), word.find(":")) + 1
    start = start if 0 < start <= len(word) - 8 else 0
    end = len(word)
    while start < end and word[start] in "\"'`([{<":
        start += 1
    if start and word[start - 1] in "\"'`":
        # A quoted secret ends at the same mark; what follows is not part of it.
        closing = re.search(r"(?<!\\)" + word[start - 1], word[start:])
        end = start + closing.start() if closing else end
    while end > start and word[end - 1] in "\"'`)]}>,.;":
        end -= 1
    return start, end


def _tagged_spans(text: bytes, starts: np.ndarray, ends: np.ndarray, follows: np.ndarray,
                  taken: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Spans of the tagged words of one text, in characters; a word that
    continues the one before it extends its span. A word whose secret fixed
    patterns have ``taken`` whole adds none."""
    spans: list[tuple[int, int, int]] = []
    joined: list[tuple[int, int]] = []
    for a, b in taken:
        if joined and a <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(joined[-1][1], b))
        else:
            joined.append((a, b))
    place = characters = 0
    goes_on = False  # the word before belongs to the last span
    for start, end, more in zip(starts.tolist(), ends.tolist(), follows.tolist()):
        characters += len(text[place:start].decode())
        place = start
        a, b = (x + characters for x in _value(text[start:end].decode()))
        before = bisect_left(joined, (a + 1,)) - 1
        if a == b or before >= 0 and joined[before][1] >= b:
            goes_on = False
            continue
        if more and goes_on:
            spans[-1] = (spans[-1][0], 3, b)
        else:
            spans.append((a, 3, b))
        goes_on = True
    return spans


def find_spans(data: np.ndarray, offsets: np.ndarray, tagger: Chain) -> dict[int, list[tuple[int, int, int]]]:
    """Spans (start, kind, end; in characters) of the texts that have any."""
    found = words(data, offsets)
    labels = tagger.decode(tagger.scores(_features(data, offsets, found)), found.bounds[:-1])
    tagged = np.flatnonzero(labels)
    text_of = np.searchsorted(found.bounds, tagged, side="right") - 1
    follows = (labels[tagged] == INSIDE) & np.append(False, np.diff(tagged) == 1)[:len(tagged)]
    # Other texts that can hold a match of a fixed pattern.
    long = np.flatnonzero(found.ends - found.starts >= 32)
    some = {*np.flatnonzero(sums((data == 58) | (data == 61), offsets)).tolist(), *text_of.tolist(),
            *(np.searchsorted(found.bounds, long, side="right") - 1).tolist()}
    whole = data.tobytes()
    at = whole.find(b"AKIA")
    while at >= 0:
        some.add(int(np.searchsorted(offsets, at, side="right")) - 1)
        at = whole.find(b"AKIA", at + 4)
    result = {}
    for i in sorted(some):
        begin, own = int(offsets[i]), whole[offsets[i]:offsets[i + 1]]
        spans = pattern_spans(own.decode())
        low, high = np.searchsorted(text_of, [i, i + 1])
        own_words = tagged[low:high]
        spans += _tagged_spans(own, found.starts[own_words] - begin, found.ends[own_words] - begin,
                               follows[low:high], sorted((a, b) for a, _, b in spans))
        if spans:
            result[i] = sorted(spans)
    return result


def scan_documents(documents: DataFrame, tagger: Chain | None = None) -> DataFrame:
    """doc_id and spans (kind, start and end in characters) of every text.

    Kinds are assign, access and hex for the fixed patterns, and tagged for
    what the tagger finds and they do not cover whole. Spans go by start, then
    by kind in this order. A null or empty text has none. Repeated rows are
    scanned each, and other columns are not read. Without a tagger, one is
    trained on the documents by ``fit_to``.
    """
    tagger = tagger or fit_to(documents)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for rows, data, offsets in blocks(batch):
                found = find_spans(data, offsets, tagger)
                spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in found.get(i, ())]
                         for i in range(rows.num_rows)]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(spans, kind)],
                                                 ["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def mask_secrets(documents: DataFrame, mask: str = "[secret]", tagger: Chain | None = None) -> DataFrame:
    """The documents with every secret in their texts replaced by ``mask``.

    All rows and columns stay; overlapping spans become one mask.
    """
    tagger = tagger or fit_to(documents)

    def clean(text: str, spans: list[tuple[int, int, int]]) -> str:
        parts, place = [], 0
        for start, _, end in spans:
            if start >= place:
                parts += [text[place:start], mask]
            place = max(place, end)
        return "".join([*parts, text[place:]])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in blocks(batch):
                found = find_spans(data, offsets, tagger)
                at = rows.schema.get_field_index("text")
                if found:
                    texts = rows.column(at).to_pylist()
                    for i, spans in found.items():
                        texts[i] = clean(texts[i], spans)
                    rows = rows.set_column(at, rows.schema.field(at), pa.array(texts, rows.schema.field(at).type))
                yield rows

    return documents.mapInArrow(replace, documents.schema)
