"""Personal data in text: fixed patterns, and a linear-chain conditional random field beside them.

The patterns find email and IP addresses, card and phone numbers in their
usual form. The random field labels words by their shape and that of their
neighbours, and so adds unusual forms that the patterns miss, such as addresses
with their signs written out. It is trained on a small table of labelled lines;
batches of word sequences are decoded together by the Viterbi algorithm.

A match of a pattern contains a digit or an ``@``, so the patterns search only
words with one, and those between them. The random field labels every word.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tunesmith.llm.text import LOWER, NOT_SPACE, byte_set, doc_texts, find_words, text_slices

KINDS = ("email", "ip", "card", "phone")

#: An email address is a run of ``LOCAL_PART`` characters before a match of its pattern.
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
PATTERNS = {
    "email": re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}

#: Labelled lines, made up for training: [kind text] marks personal data.
EXAMPLES = """
please write to [email anna.berg@post.example] before noon
mail [email info@shop.example.org], or come by
[email j_smith+news@mail.example.com] has been added
send it to <[email tom@lab.example.net]> today
contact [email kim (at) box.example] for help @ night
ask [email eva.lind (at) mail (dot) example] about it
or [email leo(at)lab(dot)example] if he is out
write [email anna @ post.example] or come by
send [email tom at lab dot example] a short note
you can reach [email mia at post dot example] all day
[email tom at lab dot example]
[email anna @ post.example]
ask for [email j.smith @ mail.example.org], please
[email leo(at)lab.example]
mail [email leo(at)lab.example] or [email mia{at}post.example] today
they met at noon (at last) and left at six
a dot at the end (see below) or a dot.Then more
the file (old) main.config was at home
The The The The The The The The
Rain fell. Snow fell. At Dawn It Stopped.
BUY NOW!! THE BEST!! AT LAST!! ALL OF IT!!
Only*** for### you,$$$ at%%% the&&& end.***
and&&& so### on.%%% Then,*** the$$$ rest&&& of*** it###
At At At At at at at at. At at.
name | place | At | Time. | total |
- one; two: "three" (four) [five] {six} = seven / eight
She said: "We met at Noon." He left.
Von der Stadt, am See. Er ist da
é ñandú, là-bas; c'est l'été.
It ended.Then we left, at night.
look at www.example or read main.config first
follow @river_songs and @hill77 for more
the server at [ip 10.20.30.40] is down
ping [ip 192.168.7.12]:8080 and wait
from [ip 172.16.254.3] to [ip 172.16.254.9] in 5 ms
blocked host [ip 203.0.113.77], see the log
charged to [card 4000 1234 5678 9017] on monday
card [card 5100-2345-6789-0123] expires 04/29
her number is [card 4000123456789010] she said
old card [card 3700 123456 78901] was lost
call [phone +1 (202) 555-0143] after six
phone [phone +44 20 7946 0123] or write
reach me at [phone (202) 555-0178] today
tel. [phone 202-555-0165] ext. 12
his cell is [phone 202.555.0191], not mine
dial [phone (303) 555-0119] or [phone 303-555-0127] now
in 1987 there were 250 people
version 2.0 and version 3.11.4 are out
it costs 1,299.00 or 15 % less
from 10:30 to 12:45 on 2021-03-14
see pages 112-118 and chapter 7
order 8841207 shipped on 12.05.2020
item 1234567890 is sold out
since 1609459200 or 16094592001 it has been so
about 3.5 million in 2019 and 4.1 in 2020
password=8c1f0a77b2e94d and token = "77aa01bc"
room 204, floor 2, building B12
he scored 3-2 and 11-7, then 21-19
the id is 550e8400-e29b-41d4 or so
section 4.2.1 and table 9 (1998)
add 200 g of flour and 2 eggs
call him before 9 and ask for 2 seats
isbn 978-3-16-148410-0 is out of print
http://www.example.com/item?id=12345 is gone
""".strip().split("\n")

#: Signs of an address that are written out, as words or parts of words.
SPELLED = re.compile(r"(?<![^\x00-@\[-`{-\x7f])([Aa][Tt]|[Dd][Oo][Tt])(?![^\x00-@\[-`{-\x7f])")

_DIGIT = byte_set((ord("0"), ord("9")))
_AT = byte_set((ord("@"), ord("@")))
_LETTER = byte_set((ord("A"), ord("Z")), (ord("a"), ord("z")), (0x80, 0xFF))
_NUMBER = _DIGIT | byte_set((ord("("), ord(")")), (ord("+"), ord("+")), (ord("-"), ord(".")))


class Span(NamedTuple):
    start: int
    kind: str
    end: int


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(d) for d in digits[::-1]]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def holds(kind: str, found: str) -> bool:
    """Whether a match of a pattern is what it looks like."""
    if kind == "ip":  # parts may have any number of digits
        return all(int(part.lstrip("0")[:4] or 0) <= 255 for part in found.split("."))
    if kind == "email":
        return True
    digits = re.sub("[^0-9]", "", found)
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 10 <= len(digits) <= 15


def matches(kind: str, text: str) -> Iterator[tuple[int, int]]:
    """Starts and ends of a pattern's matches, in time that follows the text's length, however long its words are."""
    done = 0
    for m in PATTERNS[kind].finditer(text):
        start = m.start()
        if kind == "email":  # the run before the sign, as far as no earlier address or sign has it
            before = text[max(done, text.rfind("@", done, start) + 1):start]
            start -= len(before) - len(before.rstrip(LOCAL_PART))
            if start == m.start():
                continue
        done = m.end()
        yield start, done


def pattern_spans(text: str, at: int = 0) -> list[Span]:
    """The patterns' spans in a text that starts at position ``at``."""
    return [Span(at + start, kind, at + end) for kind in KINDS for start, end in matches(kind, text)
            if holds(kind, text[start:end])]


# ---------------------------------------------------------------- words and their shapes

_SHAPE = {**{ord(c): "0" for c in "0123456789"}, **{c: "A" for c in range(65, 91)}, **{c: "a" for c in range(97, 123)}}


#: Every byte as it stands in a shape; white space as a blank.
_FORM = np.arange(256, dtype=np.uint8)
for _table, _sign in ((_DIGIT, "0"), (_LETTER, "a"), (byte_set((ord("A"), ord("Z"))), "A"), (~NOT_SPACE, " ")):
    _FORM[_table] = ord(_sign)


def shape(word: str) -> str:
    """What the random field sees of a word: its features, separated by blanks.

    They come from the word with digits as 0 and letters as A or a, runs of
    letters as one. The words "at" and "dot" stay, as they may stand for an
    address's signs. Only the feature that holds this form is cut, to runs of 10
    digits and 40 signs; the others describe the whole word.
    """
    parts = SPELLED.split(word)
    for k in range(0, len(parts), 2):
        found = re.sub("[^\x00-\x7f]+", "a", parts[k].translate(_SHAPE))
        parts[k] = re.sub("a+", "a", re.sub("A+", "A", found))
    form = "".join(part.lower() if k % 2 else part for k, part in enumerate(parts))
    core = form.strip(".,;:!?()<>[]\"'")
    signs = set(core)
    spelled = {f"{'(' if bracket else ''}{sign}" for bracket, sign in re.findall(r"([(\[{<]?)(at|dot)\b", form)}
    return " ".join([
        f"shape={re.sub('0{10,}', '0' * 10, core)[:40]}", f"digits={min(core.count('0'), 17)}",
        f"signs={''.join(sorted(c for c in signs if not c.isalnum()))}", f"begins={'a' if spelled else form[:1]}",
        f"letters={any(c.isalpha() for c in signs)}", "any", f"other={bool(set(form) & set('!#$%&*/=?^`|~'))}",
        *(f"spelled={sign}" for sign in sorted(spelled))])


class ShapeField:
    """A linear-chain conditional random field whose observations are word shapes."""

    def __init__(self, features: dict[str, int], weights: np.ndarray, steps: np.ndarray):
        self.features = features
        self.weights = weights  # of the word before, the word and the word after: feature by label
        self.steps = steps  # from label to label
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, 3, weights.shape[2]))

    def numbers(self, shapes: list[str]) -> np.ndarray:
        """The place of each shape among those that have scores."""
        if new := sorted(set(shapes) - self.known.keys()):
            if len(self.known) > 200_000:
                self.known.clear()
                self.scores = self.scores[:0]
                new = sorted(set(shapes))
            rows = [self.weights[:, [self.features[f] for f in s.split(" ") if f in self.features]].sum(axis=1)
                    for s in new]
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.scores = np.concatenate([self.scores, np.stack(rows)])
        return np.fromiter((self.known[s] for s in shapes), np.int64, len(shapes))

    def open_words(self, number: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Which words can have a label other than 0 on a likeliest path, whatever the labels around them.

        For all others, label 0 is so far ahead that no step to or from another label makes up for it.
        """
        found = np.zeros(len(number), bool)
        into = np.maximum((self.steps - self.steps[:, :1]).max(axis=0), 0)
        out = np.maximum((self.steps - self.steps[:1]).max(axis=1), 0)
        for k in range(1, self.scores.shape[2]):
            before, own, after = (self.scores[:, :, k] - self.scores[:, :, 0]).T
            lead = own[number]
            lead[1:] += np.where(begins[1:], 0, before[number[:-1]])
            lead[:-1] += np.where(ends[:-1], 0, after[number[1:]])
            found |= lead + into[k] + out[k] > -1e-6
        return found

    def decode(self, shapes: list[str], lengths: np.ndarray) -> np.ndarray:
        """The likeliest labels of sequences that lie end to end in ``shapes``."""
        return self.labels(self.numbers(shapes), lengths)

    def labels(self, number: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The likeliest labels of sequences of at least one word, given by the numbers of their shapes."""
        label = np.zeros(len(number), np.int64)
        if not len(number):
            return label
        begins, ends = np.zeros(len(number), bool), np.zeros(len(number), bool)
        stop = np.cumsum(lengths)
        begins[stop - lengths], ends[stop - 1] = True, True
        # Paths meet in label 0 at every word that isn't open, so only stretches of open words and their neighbours are left.
        opened = self.open_words(number, begins, ends)
        near = opened.copy()
        near[1:] |= opened[:-1] & ~begins[1:]
        near[:-1] |= opened[1:] & ~ends[:-1]
        at = np.flatnonzero(near)
        if not len(at):
            return label
        emit = self.scores[number[at], 1]
        emit += np.where(begins[at, None], 0, self.scores[number[at - 1], 0])
        emit += np.where(ends[at, None], 0, self.scores[number[(at + 1) % len(number)], 2])
        emit[~opened[at], 1:] = -np.inf
        new = np.append(True, (np.diff(at) > 1) | begins[at[1:]])
        first = np.flatnonzero(new)
        label[at] = self.best_paths(emit, first, np.diff(np.append(first, len(at))))
        return label

    def best_paths(self, emit: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The Viterbi algorithm on many stretches at a time."""
        # Longest first, so that the stretches that go on are always the first ones.
        order = np.argsort(-lengths, kind="stable")
        first, lengths = first[order], lengths[order]
        going = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), "right")
        best, back = emit[first], np.zeros(emit.shape, np.int8)
        for t in range(1, lengths[0]):
            n = going[t]
            paths = best[:n, :, None] + self.steps
            back[first[:n] + t] = paths.argmax(axis=1)
            best[:n] = paths.max(axis=1) + emit[first[:n] + t]
        label, at = np.zeros(len(emit), np.int64), best.argmax(axis=1)
        for t in range(lengths[0] - 1, -1, -1):
            n = going[t]
            label[first[:n] + t] = at[:n]
            at[:n] = back[first[:n] + t, at[:n]]
        return label


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


def labelled_words(lines: list[str]) -> list[tuple[list[str], list[int]]]:
    """Words and labels (0 or a kind's number from 1) of lines with marked spans."""
    found = []
    for line in lines:
        words: list[str] = []
        labels: list[int] = []
        for k, part in enumerate(re.split(r"\[(email|ip|card|phone) ([^\]]*)\]", line)):
            if k % 3 == 1:
                kind = KINDS.index(part) + 1
                continue
            glued = bool(words) and bool(part) and not part[0].isspace() and not text_before.endswith(" ")
            for n, word in enumerate(part.split()):
                if n == 0 and glued:
                    words[-1] += word
                    labels[-1] = max(labels[-1], kind if k % 3 == 2 else 0)
                else:
                    words.append(word)
                    labels.append(kind if k % 3 == 2 else 0)
            text_before = part
        found.append((words, labels))
    return found


def train_field(lines: list[str], rounds: int = 300, rate: float = 0.1, shrink: float = 0.02) -> ShapeField:
    """Maximise the likelihood of the lines' labels, by gradients from the forward-backward algorithm."""
    table = labelled_words(lines)
    kinds, longest = len(KINDS) + 1, max(len(words) for words, _ in table)
    seen = [[shape(w).split(" ") for w in words] for words, _ in table]
    features = {f: k for k, f in enumerate(sorted({f for line in seen for word in line for f in word}))}
    has = np.zeros((len(table), longest + 2, len(features)))  # a place before and after each line
    gold, real = np.zeros((len(table), longest), int), np.zeros((len(table), longest), bool)
    for i, (words, labels) in enumerate(table):
        real[i, :len(words)], gold[i, :len(words)] = True, labels
        for t, word in enumerate(seen[i]):
            has[i, t + 1, [features[f] for f in word]] = 1
    around = np.stack([has[:, :-2], has[:, 1:-1], has[:, 2:]])
    target = np.eye(kinds)[gold] * real[..., None]
    moves = np.einsum("bti,btj->ij", target[:, :-1], target[:, 1:])
    params = [np.zeros((3, len(features), kinds)), np.zeros((kinds, kinds))]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for n in range(1, rounds + 1):
        weights, steps = params
        emit = np.einsum("sbtf,sfk->btk", around, weights)
        ahead, behind = emit.copy(), np.zeros_like(emit)
        for t in range(1, longest):
            new = log_sum(ahead[:, t - 1, :, None] + steps, 1) + emit[:, t]
            ahead[:, t] = np.where(real[:, t, None], new, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            new = log_sum(steps + (emit[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(real[:, t + 1, None], new, 0)
        total = log_sum(ahead[:, -1], 1)[:, None, None]
        word = np.exp(ahead + behind - total) * real[..., None]
        pair = np.exp(ahead[:, :-1, :, None] + steps + (emit + behind)[:, 1:, None, :] - total[..., None])
        slopes = [np.einsum("sbtf,btk->sfk", around, target - word) - shrink * weights,
                  moves - (pair * real[:, 1:, None, None]).sum(axis=(0, 1)) - shrink * steps]
        for p, m, s, slope in zip(params, means, squares, slopes):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope ** 2 - s)
            p += rate * (m / (1 - 0.9 ** n)) / (np.sqrt(s / (1 - 0.99 ** n)) + 1e-8)
    return ShapeField(features, *params)


# ---------------------------------------------------------------- texts

def marked_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts, ends and rows of all words, and which of them a match of a pattern can touch.

    Those have a digit or an ``@``, or consist of signs that stand in numbers.
    """
    starts, ends, first = find_words(data, offsets)

    def count(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[data], dtype=np.int32)])
        return sums[ends] - sums[starts]

    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return starts, ends, row, (count(_DIGIT | _AT) > 0) | (count(_NUMBER) == ends - starts)


def runs(chosen: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of neighbours among the ``chosen`` words, within a row."""
    if not len(chosen):
        return chosen, chosen
    new = np.append(True, (np.diff(chosen) > 1) | (np.diff(row[chosen]) > 0))
    return chosen[new], chosen[np.append(new[1:], True)]


def find_spans(field: ShapeField, data: np.ndarray, offsets: np.ndarray) -> tuple[list[list[Span]], list[list[Span]]]:
    """For every row of a slice the patterns' spans, and those that the random field adds, in code points."""
    many = len(offsets) - 1
    base: list[list[Span]] = [[] for _ in range(many)]
    more: list[list[Span]] = [[] for _ in range(many)]
    starts, ends, row, marked = marked_words(data, offsets)
    if not len(starts):
        return base, more
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # code points before each byte
    raw = data.tobytes()
    first, last = runs(np.flatnonzero(marked), row)
    begins = points[starts[first]] - points[offsets[row[first]]]
    for r, at, a, b in zip(row[first].tolist(), begins.tolist(), starts[first].tolist(), ends[last].tolist()):
        base[r] += pattern_spans(raw[a:b].decode(), at)

    label = field.labels(word_numbers(field, data, offsets, starts, row), np.unique(row, return_counts=True)[1])
    kept = np.flatnonzero(label)
    if len(kept):
        new = np.append(True, (np.diff(kept) > 1) | (np.diff(label[kept]) != 0) | (np.diff(row[kept]) > 0))
        for i, j in zip(kept[new].tolist(), kept[np.append(new[1:], True)].tolist()):
            r = int(row[i])
            found = raw[starts[i]:ends[j]].decode()
            core = found.strip(".,;:!?<>[]\"'")
            at = int(points[starts[i]] - points[offsets[r]]) + found.find(core)
            span = Span(at, KINDS[label[i] - 1], at + len(core))
            if core and all(span.end <= x.start or x.end <= span.start for x in base[r]):
                more[r].append(span)
    return base, more


def word_numbers(field: ShapeField, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray,
                 row: np.ndarray) -> np.ndarray:
    """The field's number for the shape of every word of a slice.

    Runs of letters are shortened in the whole slice first, which leaves few distinct words to take the shape of.
    """
    data = np.concatenate([np.insert(data, offsets, ord(" ")), np.full(3, ord(" "), np.uint8)])  # blanks around every text
    form, low, letter = _FORM[data], LOWER[data], _LETTER[data]
    keep = np.append(True, (form[1:] != form[:-1]) | ~(letter[1:] | (form[1:] == ord(" "))))
    for word in (b"at", b"dot"):
        at = np.flatnonzero((low[1:-3] == word[0]) & (low[2:-2] == word[1]) & ~letter[:-4]) + 1
        at = at[(low[at + len(word) - 1] == word[-1]) & ~letter[at + len(word)]]
        for k, sign in enumerate(word):
            form[at + k], keep[at + k] = sign, True
    places = np.cumsum(keep, dtype=np.int32) - 1
    form = form[keep]
    bounds = np.append(places[starts + row + 1], len(form)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(form)).dictionary_encode()
    return field.numbers([shape(w.rstrip(" ")) for w in words.dictionary.to_pylist()])[words.indices.to_numpy()]


def listed(spans: list[Span]) -> str:
    """``kind:start:end`` of the spans by start, then in the order of the kinds."""
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end)))


def personal_data(docs: DataFrame, examples: list[str] | None = None) -> DataFrame:
    """The personal data in every whole text.

    Returns ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, the
    numbers of spans that the patterns find; ``base_sha256``, the hash of their
    list; ``spans``, that list with the spans that the random field adds where no
    pattern matched; and ``n_added``. Positions are in code points, the end
    exclusive. A null or empty text has no spans. ``examples`` are labelled lines
    in the form of ``EXAMPLES``.
    """
    field = train_field(examples or EXAMPLES)
    shared = docs.sparkSession.sparkContext.broadcast((field.features, field.weights, field.steps))

    def find(batches):
        known = ShapeField(*shared.value)
        for rows, data, offsets in text_slices(batches):
            base, more = find_spans(known, data, offsets)
            columns = [pa.array([sum(s.kind == kind for s in spans) for spans in base], pa.int64()) for kind in KINDS]
            hashes = [hashlib.sha256(listed(spans).encode()).hexdigest() for spans in base]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *columns, pa.array(hashes, pa.string()),
                 pa.array([listed(a + b) for a, b in zip(base, more)], pa.string()), pa.array(list(map(len, more)), pa.int64())],
                ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans", "n_added"])

    return doc_texts(docs).mapInArrow(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_added long")
