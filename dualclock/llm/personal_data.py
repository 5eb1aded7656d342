"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns find what is written the usual way. A linear-chain conditional random field over the shapes of words and
numbers finds what is not, such as phone numbers without a country code. It learns from a small labelled table and decodes
many stretches of text side by side.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from dualclock.llm.personal_examples import EXAMPLES

KINDS = ("email", "ip", "card", "phone")

#: Tag 0 is "no personal data"; each kind has a tag for its first and one for its further tokens.
_TAGS = 1 + 2 * len(KINDS)

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
#: Starts at the first digit of a number only: a match from a later one would need the same dots.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|[^\s]")

#: Text on each side of a digit or an at sign that the tagger reads, and the most tokens that it reads in one stretch.
_AROUND, _LONGEST = 48, 256

#: Longer stretches are read in pieces that overlap by twice this many tokens, which is more than any number or address has.
_MARGIN = 40

_SPANS = "array<struct<kind: string, start: int, end: int, base: boolean>>"
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))

Span = tuple[int, int]


def passes_luhn(digits: str) -> bool:
    """Whether a digit string has the check digit of payment cards."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * d, 10)) for d in values[1::2]]) % 10 == 0


def _valid(kind: str, text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        parts = text.split(".")
        return len(parts) == 4 and all(p.isascii() and p.isdigit() and int(p[-9:]) <= 255 and len(p.lstrip("0")) < 4 for p in parts)
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def _emails(text: str) -> Iterator[Span]:
    """Addresses from left to right. Each at sign is looked at once, so long words cost no more than their length."""
    end, at = 0, text.find("@")
    border = 0
    while at >= 0:
        start = at - _name_size(text, max(end, border), at)
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
            end = domain.end()
        border = at + 1
        at = text.find("@", max(end, border))


def _name_size(text: str, low: int, high: int) -> int:
    """Length of the longest run of address characters that ends at ``high`` and starts no earlier than ``low``, read backwards."""
    size = 64
    while True:
        start = max(low, high - size)
        run = _LOCAL.match(text[start:high][::-1])[0]
        if start == low or len(run) < high - start:
            return len(run)
        size *= 4


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """What the strict patterns find: leftmost matches of each kind, without those that fail its check."""
    found = [("email", *span) for span in _emails(text)]
    if _DIGIT.search(text):
        for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
            if kind != "phone" or "+" in text:
                found += [(kind, *m.span()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return found


_DIGIT = re.compile("[0-9]")
_CUE = re.compile("[0-9@]|[(\\[]at[)\\]]")


def _shape(token: str) -> str:
    if token.isdigit():
        return f"9{min(len(token), 20)}"
    if token.isalpha():
        return ("A" if token.isupper() else "Aa" if token[0].isupper() else "a") + str(min(len(token), 4))
    return token


def _features(tokens: list[str]) -> list[list[str]]:
    """For each token, the shapes around it, pairs of them, and the words before it."""
    shapes = ["^"] * 3 + [_shape(t) for t in tokens] + ["$"] * 3
    words = [""] * 3 + [t.lower() if t.isalpha() else "" for t in tokens] + [""] * 3
    return [
        [f"{d}{shapes[i + d]}" for d in range(-3, 4)]
        + [f"{d}{shapes[i + d]}|{shapes[i + d + 1]}" for d in range(-2, 2)]
        + [f"w{d}{words[i + d]}" for d in range(-3, 3)]
        for i in range(3, len(tokens) + 3)
    ]


class Tagger:
    """A linear-chain conditional random field: one weight for each feature and tag, and one for each two tags in a row."""

    def __init__(self, lines: list[tuple[list[str], list[int]]], steps: int = 200, rate: float = 0.1, decay: float = 0.002):
        names = sorted({f for tokens, _ in lines for row in _features(tokens) for f in row})
        self.number = {f: k + 1 for k, f in enumerate(names)}  # 0 stands for every feature that the lines lack
        self.weights, self.moves = np.zeros((len(names) + 1, _TAGS)), np.zeros((_TAGS, _TAGS))
        features, real = self._grid([tokens for tokens, _ in lines])
        tags = np.zeros(real.shape, np.int64)
        for row, (_, own) in zip(tags, lines, strict=True):
            row[: len(own)] = own
        wanted = np.eye(_TAGS)[tags] * real[..., None]
        wanted_moves = np.einsum("nti,ntj->ij", wanted[:, :-1], wanted[:, 1:])
        # Adam over the log-likelihood of all lines.
        sums = [[np.zeros_like(x), np.zeros_like(x)] for x in (self.weights, self.moves)]
        for step in range(1, steps + 1):
            single, double = self._expected(features, real)
            slope = np.zeros_like(self.weights)
            np.add.at(slope, features, ((wanted - single) * real[..., None])[:, :, None, :])
            for x, (mean, square), up in zip((self.weights, self.moves), sums, (slope, wanted_moves - double), strict=True):
                up = up / len(lines) - decay * x
                mean += 0.1 * (up - mean)
                square += 0.01 * (up**2 - square)
                x += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            self.weights[0] = 0

    def _grid(self, lines: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers of all tokens, lines filled up to the longest, and which places are real."""
        rows = [[[self.number.get(f, 0) for f in row] for row in _features(tokens)] for tokens in lines]
        longest = max(map(len, rows), default=0)
        features, real = np.zeros((len(rows), longest, 17), np.int64), np.zeros((len(rows), longest), bool)
        for k, row in enumerate(rows):
            features[k, : len(row)], real[k, : len(row)] = np.array(row).reshape(-1, 17), True
        return features, real

    def _expected(self, features: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each tag at each place, and the expected number of each two tags in a row."""
        score = self.weights[features].sum(2)
        score = np.exp(score - score.max(-1, keepdims=True))
        moves, n = np.exp(self.moves), score.shape[1]
        ahead, back = np.ones_like(score), np.ones_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, n):
            step = (ahead[:, t - 1] @ moves) * score[:, t]
            ahead[:, t] = step / step.sum(1, keepdims=True)
        for t in range(n - 2, -1, -1):
            step = (back[:, t + 1] * score[:, t + 1]) @ moves.T
            back[:, t] = np.where(real[:, t + 1, None], step / step.sum(1, keepdims=True), 1.0)
        single = ahead * back
        single /= single.sum(-1, keepdims=True)
        double = ahead[:, :-1, :, None] * moves * (back * score)[:, 1:, None, :]
        double /= double.sum((2, 3), keepdims=True)
        return single, (double * real[:, 1:, None, None]).sum((0, 1))

    def decode(self, lines: list[list[str]]) -> list[list[int]]:
        """The most probable tags of each line (Viterbi), for all lines at once."""
        tags: list[list[int]] = [[] for _ in lines]
        order = sorted(range(len(lines)), key=lambda k: len(lines[k]))
        for begin in range(0, len(order), 512):
            chosen = order[begin : begin + 512]
            features, real = self._grid([lines[k] for k in chosen])
            score = self.weights[features].sum(2)
            best, came = score[:, :1].squeeze(1) if score.shape[1] else score.sum(1), []
            for t in range(1, score.shape[1]):
                options = best[:, :, None] + self.moves
                step = options.max(1) + score[:, t]
                came.append(np.where(real[:, t, None], options.argmax(1), np.arange(_TAGS)))
                best = np.where(real[:, t, None], step, best)
            path = [best.argmax(1)]
            for back in reversed(came):
                path.append(back[np.arange(len(chosen)), path[-1]])
            for k, row in zip(chosen, np.stack(path[::-1], 1).tolist(), strict=True):
                tags[k] = row[: len(lines[k])]
        return tags


def parse_example(line: str) -> tuple[list[str], list[int]]:
    """Tokens and tags of a line with ``{kind|...}`` marks."""
    tokens: list[str] = []
    tags: list[int] = []
    for plain, kind, marked in re.findall(r"([^{]+)|\{(\w+)\|([^}]*)\}", line):
        own = _TOKEN.findall(plain or marked)
        tokens += own
        first = 1 + 2 * KINDS.index(kind) if kind else 0
        tags += [first + (k > 0) if kind else 0 for k in range(len(own))]
    return tokens, tags


@lru_cache(maxsize=1)
def trained_tagger() -> Tagger:
    """The tagger of the labelled table; training takes about a second and always gives the same weights."""
    return Tagger([parse_example(line) for line in EXAMPLES])


def _stretches(text: str) -> Iterator[tuple[list[re.Match], int, int]]:
    """Tokens around digits and at signs; nothing else in a text can be one of the kinds.

    Each piece comes with the range of tokens in which its spans start; those outside lie whole in a neighbouring piece.
    """
    begin = end = -1
    for cue in _CUE.finditer(text):
        if cue.start() - _AROUND > end:
            if end >= 0:
                yield from _cut(text, begin, end)
            begin = max(0, cue.start() - _AROUND)
        end = cue.end() + _AROUND
    if end >= 0:
        yield from _cut(text, begin, end)


def _cut(text: str, begin: int, end: int) -> Iterator[tuple[list[re.Match], int, int]]:
    tokens = list(_TOKEN.finditer(text, begin, min(end, len(text))))
    for k in range(0, max(1, len(tokens) - 2 * _MARGIN), _LONGEST - 2 * _MARGIN):
        last = k + _LONGEST >= len(tokens)
        yield tokens[k : k + _LONGEST], _MARGIN if k else 0, _LONGEST if last else _LONGEST - _MARGIN


def find_spans(texts: list[str | None], tagger: Tagger) -> list[list[tuple[str, int, int, bool]]]:
    """Personal data of each text as (kind, start, end, base) by start, then kind; the tagger only adds to the patterns' spans."""
    found = [[(*span, True) for span in base_spans(t)] if t else [] for t in texts]
    stretches = [(k, *piece) for k, t in enumerate(texts) if t for piece in _stretches(t)]
    tagged = tagger.decode([[m[0] for m in tokens] for _, tokens, _, _ in stretches])
    text, taken = -1, bytearray()
    for (k, tokens, low, high), tags in zip(stretches, tagged, strict=True):
        if k != text:
            text, taken = k, bytearray(len(texts[k]))  # marks the characters of all spans found so far
            for _, a, b, _ in found[k]:
                taken[a:b] = b"\1" * (b - a)
        place = 0
        while place < len(tags):
            kind, stop = tags[place], place + 1
            while kind and stop < len(tags) and tags[stop] == kind + kind % 2:
                stop += 1
            start, end = tokens[place].start(), tokens[stop - 1].end()
            if kind and low <= place < high and taken.find(1, start, end) < 0:
                name = KINDS[(kind - 1) // 2]
                shown = texts[k][start:end].replace(" ", ".") if name == "ip" else texts[k][start:end]
                digits = len(re.sub("[^0-9]", "", shown))
                # An address has a name, an at sign and a domain; numbers may be written in one group.
                if 7 <= digits <= 15 if name == "phone" else _valid(name, shown) and (name != "email" or stop - place > 2):
                    found[k].append((name, start, end, False))
                    taken[start:end] = b"\1" * (end - start)
            place = stop
    return [sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2])) for spans in found]


def personal_spans(text: Column | str) -> Column:
    """Personal data in a text: an array of kind, start, end (code points, end exclusive) and base.

    ``base`` tells the strict patterns' spans from those that the tagger adds; added ones never overlap others. A null or
    empty text has none.
    """

    @F.arrow_udf(_SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        found = find_spans(texts.to_pylist(), trained_tagger())
        return pa.array([[dict(zip(("kind", "start", "end", "base"), s, strict=True)) for s in own] for own in found], _ARROW)

    return spans(text)


def mask_personal_data(text: Column | str) -> Column:
    """The text with every piece of personal data replaced by its kind, such as ``<EMAIL>``; null stays null."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        for k, spans in enumerate(find_spans(values, trained_tagger())):
            pieces, at = [], 0
            for kind, start, end, _ in spans:
                if start >= at:
                    pieces += [values[k][at:start], f"<{kind.upper()}>"]
                at = max(at, end)
            if spans:
                values[k] = "".join(pieces) + values[k][at:]
        return pa.array(values, pa.string())

    return mask(text)
