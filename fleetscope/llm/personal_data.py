"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Patterns find what is well-formed. A character-level bidirectional LSTM with a conditional
random field on top, trained in numpy from labelled spans, adds what they miss, such as a
card number with a wrong digit or a phone number that runs into the next number. It reads
every text whole, in overlapping windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.words import small_batches

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"

# Possessive repeats and the looks behind keep long runs of one character linear.
EMAIL_HERE = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
PATTERNS = {"email": re.compile(r"(?<![A-Za-z0-9._%+-])" + EMAIL_HERE.pattern), "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
            "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"), "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")}
DIGIT = re.compile("[0-9]")

WINDOW, OVERLAP = 192, 32
PIECE = 96  # characters of a training piece
TEXT_BYTES = 400_000  # read at a time

# Small letters, capitals, digits, all else (control and non-ASCII characters), and a class for each ASCII sign; 0 lies
# beyond the text.
SIGNS = [c for c in range(32, 127) if not chr(c).isalnum()]
CLASSES = np.full(129, 4, dtype=np.uint8)
CLASSES[97:123], CLASSES[65:91], CLASSES[48:58], CLASSES[SIGNS] = 1, 2, 3, 5 + np.arange(len(SIGNS))


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def well_formed(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in found.split(".")))
    digits = re.sub("[^0-9]", "", found)
    return kind == "email" or (14 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 10 <= len(digits) <= 15)


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all well-formed personal data, by start and then kind; the matches of a kind never overlap."""
    found = []
    for kind, pattern in PATTERNS.items():
        if kind == "email" and "@" not in text or kind != "email" and not DIGIT.search(text):
            continue
        end = 0
        # An address may begin right behind another one, where the look behind would deny it.
        while m := (kind == "email" and end and EMAIL_HERE.match(text, end)) or pattern.search(text, end):
            end = m.end()
            if well_formed(kind, m.group()):
                found.append((m.start(), end, kind))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def character_classes(text: str) -> np.ndarray:
    return CLASSES[np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4"), 128)]


def quick_tanh(x: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """tanh from the exponential, which numpy works out in half the time; only the rounding differs."""
    out = np.multiply(x, -2, out=out)
    with np.errstate(over="ignore"):  # Infinity leads to -1, as it should.
        np.exp(out, out=out)
    out += 1
    np.divide(2, out, out=out)
    out -= 1
    return out


@dataclass
class Reader:
    """An LSTM for one direction: ``recurrent`` and ``inputs`` feed the input, forget and output gates and the new content."""

    recurrent: np.ndarray
    inputs: np.ndarray

    def run(self, classes: np.ndarray, keep: bool = False) -> Iterator[tuple]:
        """The state after every row of ``classes`` (steps, texts); with ``keep``, also what learning needs."""
        size = self.recurrent.shape[1]
        state = np.zeros((size, classes.shape[1]), dtype=np.float32)
        memory = np.zeros_like(state)
        gates, known = np.empty((2, 4 * size, classes.shape[1]), dtype=np.float32)
        tanh = np.tanh if keep else quick_tanh  # Learning would add up the differences in rounding.
        for row in classes.astype(np.intp):
            before = (state, memory)
            if keep:
                gates, memory = np.empty_like(gates), memory.copy()
            np.matmul(self.recurrent, state, out=gates)
            # Clipping changes no class; without it numpy copies what it writes.
            gates += np.take(self.inputs, row, axis=1, out=known, mode="clip")
            tanh(gates, out=gates)
            gates[:3 * size] *= 0.5
            gates[:3 * size] += 0.5
            memory *= gates[size:2 * size]
            memory += np.multiply(gates[:size], gates[3 * size:], out=known[:size])
            bent = tanh(memory)
            state = bent * gates[2 * size:3 * size]
            yield (state, gates, bent, *before) if keep else (state,)

    def gradients(self, classes: np.ndarray, steps: list[tuple], of_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of both matrices, from those of all states."""
        size = self.recurrent.shape[1]
        of_recurrent, of_inputs = np.zeros_like(self.recurrent), np.zeros_like(self.inputs)
        of_state, of_memory = 0, 0
        for row, (_, gates, bent, state, memory), direct in zip(classes[::-1], steps[::-1], of_states[::-1], strict=True):
            take, forget, give, new = gates.reshape(4, size, -1)
            of_state = of_state + direct
            of_memory = of_memory + of_state * give * (1 - bent * bent)
            back = np.concatenate([of_memory * new * 2 * take * (1 - take), of_memory * memory * 2 * forget * (1 - forget),
                                   of_state * bent * 2 * give * (1 - give), of_memory * take * (1 - new * new)])
            of_recurrent += back @ state.T
            of_inputs += back @ (row[:, None] == np.arange(self.inputs.shape[1])).astype(np.float32)
            of_state, of_memory = self.recurrent.T @ back, of_memory * forget
        return of_recurrent, of_inputs


@dataclass
class Tagger:
    """Two readers, the weight of their states for each tag (0: nothing, then KINDS), and the scores of tag pairs."""

    ahead: Reader
    back: Reader
    output: np.ndarray
    bias: np.ndarray
    pairs: np.ndarray

    def scores(self, classes: np.ndarray) -> np.ndarray:
        """Score of every tag at every step: (steps, tags, texts)."""
        size = self.output.shape[1] // 2
        out = np.empty((len(classes), len(self.bias), classes.shape[1]), dtype=np.float32)
        for i, (state,) in enumerate(self.ahead.run(classes)):
            np.matmul(self.output[:, :size], state, out=out[i])
        for i, (state,) in enumerate(self.back.run(classes[::-1]), 1):
            out[-i] += self.output[:, size:] @ state + self.bias[:, None]
        return out

    def decode(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Texts with a tag other than 0 on their best path, and these paths: (steps, texts)."""
        scores = self.scores(classes)
        # Where tag 0 leads everywhere by more than pairs of tags can add, the best path has no other.
        lead = 2 * max(0, float(self.pairs.max() - self.pairs[0, 0]))
        some = np.flatnonzero((scores[:, 1:].max(axis=1) + lead >= scores[:, 0]).any(axis=0))
        scores = scores[:, :, some]
        best, came = scores[0], []
        for now in scores[1:]:
            ways = best[:, None] + self.pairs[:, :, None]
            came.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + now
        path = [best.argmax(axis=0)]
        for step in came[::-1]:
            path.append(step[path[-1], np.arange(len(some))])
        return some, np.array(path[::-1], dtype=np.uint8).reshape(len(classes), len(some))


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def field_gradients(scores: np.ndarray, pairs: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the negative log-likelihood of ``tags`` (steps, texts) for the scores of tags and of pairs."""
    ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
    for now in scores[1:]:
        ahead.append(log_sum(ahead[-1][:, None] + pairs[:, :, None], 0) + now)
    for now in scores[:0:-1]:
        behind.append(log_sum(pairs[:, :, None] + (now + behind[-1])[None], 1))
    behind.reverse()
    total = log_sum(ahead[-1], 0)
    true = (tags[:, None] == np.arange(len(pairs))[:, None]).astype(np.float32)
    of_scores = np.exp(np.array(ahead) + np.array(behind) - total) - true
    of_pairs = -np.einsum("tib,tjb->ij", true[:-1], true[1:])
    for i in range(1, len(scores)):
        of_pairs += np.exp(ahead[i - 1][:, None] + pairs[:, :, None] + (scores[i] + behind[i])[None] - total).sum(axis=2)
    return of_scores, of_pairs


def train(classes: np.ndarray, tags: np.ndarray, size: int = 8, epochs: int = 14, batch: int = 128, rate: float = 0.02, seed: int = 3) -> Tagger:
    """Fit a tagger to pieces of text: the character classes and tags of each, both (pieces, steps), with Adam."""
    rng = np.random.default_rng(seed)
    kinds, signs = len(KINDS) + 1, int(CLASSES.max()) + 1
    new = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    model = Tagger(Reader(new(4 * size, size), new(4 * size, signs)), Reader(new(4 * size, size), new(4 * size, signs)), new(kinds, 2 * size), np.zeros(kinds, np.float32), np.zeros((kinds, kinds), np.float32))
    weights = [model.ahead.recurrent, model.ahead.inputs, model.back.recurrent, model.back.inputs, model.output, model.bias, model.pairs]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    rounds, turn = epochs * -(-len(classes) // batch), 0
    for _ in range(epochs):
        order = rng.permutation(len(classes))
        for a in range(0, len(order), batch):
            some, true = classes[order[a:a + batch]].T, tags[order[a:a + batch]].T
            ahead, back = list(model.ahead.run(some, keep=True)), list(model.back.run(some[::-1], keep=True))
            states = np.concatenate([np.array([s[0] for s in ahead]), np.array([s[0] for s in back[::-1]])], axis=1)
            of_scores, of_pairs = field_gradients(model.output @ states + model.bias[:, None], model.pairs, true)
            of_states = model.output.T @ of_scores
            found = [*model.ahead.gradients(some, ahead, of_states[:, :size]), *model.back.gradients(some[::-1], back, of_states[::-1, size:]),
                     np.einsum("tkb,thb->kh", of_scores, states), of_scores.sum(axis=(0, 2)), of_pairs]
            turn += 1
            step = rate * (1 - turn / (rounds + 1))
            for w, g, m, v in zip(weights, found, mean, square, strict=True):
                g = g / some.shape[1]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= step * (m / (1 - 0.9 ** turn)) / (np.sqrt(v / (1 - 0.99 ** turn)) + 1e-6)
    return model


def invented(rng: np.random.Generator) -> tuple[str, int]:
    """A made-up piece of personal data and its tag, or something that only looks like it, with tag 0."""
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    word = lambda: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJ"), rng.integers(2, 12)))
    one = lambda *choices: choices[rng.integers(len(choices))]
    tag = int(rng.integers(0, len(KINDS) + 1))
    if tag == 1:
        host = ".".join(word() + one("", digits(1)) for _ in range(rng.integers(1, 3)))
        return f"{word()}{one('', '.', '_', '-')}{one(word(), digits(2))}@{host}.{one('com', 'org', 'net', 'de')}", tag
    if tag == 2:
        return ".".join(str(n) for n in rng.integers(0, 256, 4)), tag
    if tag == 3:
        between = one("", "", "", " ", "-")
        return between.join(digits(4) for _ in range(4)) if rng.random() < 0.8 else digits(rng.integers(14, 20)), tag
    if tag == 4:
        return one("+1 ", "+" + digits(2) + " ", "+1-") + one(f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}", f"{digits(3)} {digits(7)}"), tag
    secret = "".join(rng.choice(list("0123456789abcdef"), rng.integers(24, 64)))
    return one(f'token = "{secret}"', secret.upper(), digits(rng.integers(1, 9)), digits(rng.integers(24, 50)), f"{digits(4)}-{digits(2)}-{digits(2)}", f"{digits(2)}:{digits(2)}", f"{digits(3)},{digits(3)}.{digits(2)}",
               f"{digits(1)}.{digits(2)}.{digits(1)}", word() + "@" + word(), f"({digits(3)})"), 0


def labelled_pieces(texts: list[str], pieces: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Character classes and tags of training pieces: made-up personal data between stretches of the given texts."""
    rng = np.random.default_rng(seed)
    classes, tags = np.zeros((pieces, PIECE), dtype=np.uint8), np.zeros((pieces, PIECE), dtype=np.uint8)
    # Digits of the texts are left out, since nothing says what they are.
    texts = [re.sub("[0-9@]", "", t) for t in texts] or [""]
    for i in range(pieces):
        text = texts[i % len(texts)][:rng.integers(0, PIECE)]
        own = [0] * len(text)
        while len(text) < PIECE:
            item, tag = invented(rng)
            gap = [" ", " ", " ", ", ", "\n", ". ", "!! ", "*** ", " of "][rng.integers(9)]
            more = gap + texts[rng.integers(len(texts))][:rng.integers(0, 60)] + " " if rng.random() < 0.8 else gap
            text, own = text + item + more, own + [tag] * len(item) + [0] * len(more)
        # Some pieces begin inside an item, as windows do.
        cut = rng.integers(0, len(text) - PIECE + 1)
        classes[i], tags[i] = character_classes(text[cut:cut + PIECE]), own[cut:cut + PIECE]
    return classes, tags


def fit(docs: DataFrame, text: str = "text", sample_rows: int = 1_000, pieces: int = 3_000) -> Tagger:
    """Train a tagger on stretches of about ``sample_rows`` texts, chosen by hash, in which made-up personal data is put."""
    known = docs.where(F.length(text) > 0).select(F.col(text).alias("text"), F.xxhash64(text).alias("h"))
    rows = known.select(F.substring("text", 1 + F.pmod("h", F.length("text")).cast("int"), F.lit(PIECE)).alias("piece"), "h").orderBy("h", "piece").limit(sample_rows).collect()
    return train(*labelled_pieces([r["piece"] for r in rows], pieces))


def tagged_runs(model: Tagger, texts: list[str]) -> Iterator[tuple[int, int, int, str]]:
    """Text, start, end and kind of everything the model tags.

    Each character gets the tag of the window in which it lies further from the edges, so a find on the border of two
    windows is put together from both.
    """
    size = np.array([len(t) for t in texts], dtype=np.int64)
    first = np.concatenate([[0], np.cumsum(size + 1)])
    flat = np.zeros(first[-1] + WINDOW, dtype=np.uint8)
    for t, a in zip(texts, first, strict=False):
        flat[a:a + len(t)] = character_classes(t)
    step = WINDOW - OVERLAP
    count = np.maximum(1, -(-(size - OVERLAP) // step))
    owner = np.repeat(np.arange(len(texts)), count)
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * step
    tags = np.zeros(len(flat), dtype=np.uint8)
    for a in range(0, len(owner), 2_048):
        of, begin = owner[a:a + 2_048], start[a:a + 2_048]
        place = begin + np.arange(WINDOW)[:, None]
        classes = np.where(place < size[of], flat[np.minimum(first[of] + place, len(flat) - 1)], 0)
        some, paths = model.decode(classes)
        for i, path in zip(some, paths.T, strict=True):
            low = OVERLAP // 2 if begin[i] else 0
            high = min(size[of[i]] - begin[i], WINDOW if begin[i] + WINDOW >= size[of[i]] else WINDOW - OVERLAP // 2)
            tags[first[of[i]] + begin[i] + low:first[of[i]] + begin[i] + high] = path[low:high]
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    for a, b in zip(edges, edges[1:], strict=False):
        if tags[a]:
            i = int(np.searchsorted(first, a, side="right")) - 1
            yield i, int(a - first[i]), int(b - first[i]), KINDS[tags[a] - 1]


def plausible(kind: str, found: str) -> bool:
    """Whether a tagged run holds what its kind cannot do without."""
    digits = len(DIGIT.findall(found))
    return {"email": "@" in found[1:-1], "ip": found.count(".") >= 3 and digits >= 4, "card": 13 <= digits <= 19, "phone": 7 <= digits <= 15}[kind]


def all_spans(model: Tagger, texts: list[str]) -> list[list[dict]]:
    """The spans of every text: those of the patterns, and what the model finds outside of them."""
    by_pattern = [pattern_spans(t) for t in texts]
    spans = [[(a, b, kind, True) for a, b, kind in found] for found in by_pattern]
    for i, a, b, kind in tagged_runs(model, texts):
        for low, high, _ in by_pattern[i]:
            # A pattern's span ends the run, or the run begins behind it.
            a, b = (high, b) if low <= a < high else (a, min(b, low) if a < low else b)
        run = texts[i][a:b]
        a, b = a + len(run) - len(run.lstrip(" .,-)\n")), b - (len(run) - len(run.rstrip(" .,-(+\n")))
        if a < b and plausible(kind, texts[i][a:b]):
            spans[i].append((a, b, kind, False))
    return [[dict(zip(("start", "end", "kind", "by_pattern"), s, strict=True)) for s in sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))] for found in spans]


def find_personal_data(docs: DataFrame, model: Tagger, text: str = "text", out: str = "personal_data") -> DataFrame:
    """Add the spans of personal data in each row's whole text, by start and then kind, in code points; the end is exclusive.

    Null and empty texts have none. ``by_pattern`` tells well-formed finds from those that only the model sees. A column
    named ``out`` is replaced.
    """
    kept = [f for f in docs.schema.fields if f.name != out]
    found_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text, TEXT_BYTES):
            found = all_spans(model, [t or "" for t in batch.column(text).to_pylist()])
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(found, found_type)], names=[*(f.name for f in kept), out])

    return docs.select(*(F.col(f"`{f.name}`") for f in kept)).mapInArrow(run, T.StructType([*kept, T.StructField(out, T._parse_datatype_string(SPANS))]))
