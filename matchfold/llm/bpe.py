"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pieces (words with their leading space, numbers, symbol runs, white
space, English contractions) and each piece is merged on its own.  The cuts are found
without a regular expression: every character stands for a transition function on the
eight states of a small automaton, and because composing functions is associative, the
state before every character comes out of a blocked prefix scan over NumPy arrays.

Encoded texts carry two packed columns of little-endian unsigned 32-bit integers: ``ids``
(the token ids) and ``ends`` (for each token, where its bytes end in the text).
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchfold.llm.words import in_slices, slice_hashes, text_groups

LETTER, NUMBER, OTHER, SPACES, LAST_SPACE, LAST_BLANK, SHORT_TAIL, LONG_TAIL, BREAK = range(9)
"""What a character means to the automaton: a letter, a number, another symbol, white
space before more white space, the last space before a word, other white space before a
word, an apostrophe of 's 't 'm 'd, one of 're 've 'll, and the gap between two texts."""

FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACES, AFTER_SPACE, ONE_LEFT, TWO_LEFT = range(8)
"""States: nothing open, inside a run of one kind, behind a space that joins the next run,
and inside a contraction with one or two letters to go."""

CHUNK_CHARS = 400_000
SLOT_BITS = 18
SLOT_IDS = 6


def _next_state(state: int, symbol: int) -> tuple[int, bool]:
    """The state after a character, and whether a new piece starts at it."""
    if symbol == LETTER:
        if state == TWO_LEFT:
            return ONE_LEFT, False
        if state == ONE_LEFT:
            return FRESH, False
        return IN_LETTERS, state not in (IN_LETTERS, AFTER_SPACE)
    if symbol == NUMBER:
        return IN_NUMBERS, state not in (IN_NUMBERS, AFTER_SPACE)
    if symbol in (OTHER, SHORT_TAIL, LONG_TAIL):
        if state in (IN_OTHER, AFTER_SPACE):
            return IN_OTHER, False
        return {OTHER: IN_OTHER, SHORT_TAIL: ONE_LEFT, LONG_TAIL: TWO_LEFT}[symbol], True
    if symbol == SPACES:
        return IN_SPACES, state != IN_SPACES
    return (AFTER_SPACE if symbol == LAST_SPACE else FRESH), True


@lru_cache(1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Numbered transition functions, closed under composition.

    Returns the number of each symbol's function, the composition table, the functions as
    rows of states, and the table of piece starts by state and symbol.
    """
    symbols = [tuple(_next_state(s, c)[0] for s in range(8)) for c in range(9)]
    found = list(dict.fromkeys(symbols))
    for f in found:  # grows while new compositions appear
        for g in symbols:
            if (h := tuple(g[s] for s in f)) not in found:
                found.append(h)
    number = {f: i for i, f in enumerate(found)}
    compose = np.array([[number[tuple(g[s] for s in f)] for g in found] for f in found], np.uint16)
    starts = np.array([[_next_state(s, c)[1] for c in range(9)] for s in range(8)])
    return np.array([number[f] for f in symbols], np.uint16), compose, np.array(found, np.uint8), starts


def _scan(functions: np.ndarray, compose: np.ndarray, rows: int = 32) -> np.ndarray:
    """Composition of all functions up to and including each position."""
    n = len(functions)
    if n <= rows:
        out = functions.copy()
        for i in range(1, n):
            out[i] = compose[out[i - 1], out[i]]
        return out
    flat, width = compose.ravel(), len(compose)
    blocks = -(-n // rows)
    padded = np.zeros(blocks * rows, functions.dtype)
    padded[:n] = functions
    lanes = np.ascontiguousarray(padded.reshape(blocks, rows).T)
    for i in range(1, rows):
        lanes[i] = flat.take(lanes[i - 1].astype(np.intp) * width + lanes[i])
    before = _scan(lanes[-1], compose, rows)[:-1].astype(np.intp) * width
    lanes[:, 1:] = flat.take(before + lanes[:, 1:])
    return lanes.T.reshape(-1)[:n]


@lru_cache(1)
def character_kinds() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACES for every code point.

    The tokenizer library is asked for the characters of each class, so both follow the same
    version of Unicode.
    """
    single_bytes = {bytes([b]): b for b in range(256)}
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kinds = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACES, r"\s")):
        matches = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        found = bytes(matches.encode_ordinary(every)).decode()
        kinds[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return kinds


def piece_starts(codes: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """Positions at which pieces start, in texts joined with one character at each of ``gaps``."""
    numbers, compose, functions, starts = _automaton()
    symbols = character_kinds()[codes]
    symbols[gaps] = BREAK
    following = np.append(symbols[1:], BREAK)
    last = (symbols == SPACES) & (following != SPACES) & (following != BREAK)
    symbols[last] = np.where(codes[last] == 0x20, LAST_SPACE, LAST_BLANK)
    marks = np.flatnonzero(codes == 0x27)
    if len(marks):
        marks = marks[symbols[marks] == OTHER]
        ahead = np.append(np.where(symbols == BREAK, 0, codes), [0, 0])
        one, two = ahead[marks + 1], ahead[marks + 2]
        symbols[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_TAIL
        pair = (((one == ord("r")) | (one == ord("v"))) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
        symbols[marks[pair]] = LONG_TAIL
    after = functions[:, FRESH][_scan(numbers[symbols], compose)]
    before = np.append(np.uint8(FRESH), after[:-1])
    return np.flatnonzero(starts.ravel().take(before.astype(np.intp) * 9 + symbols))


class TokenBytes:
    """The bytes of every token of a vocabulary, by id."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """The bytes of a token sequence, placed by where each token ends."""
        if not len(ids):
            return b""
        lengths = self.lengths[ids]
        shift = self.offsets[ids] - (ends - lengths)
        return self.bytes[np.repeat(shift, lengths) + np.arange(int(ends[-1]))].tobytes()


class Vocabulary(TokenBytes):
    """Byte-level BPE ranks, with the merged forms of recent pieces kept at hand.

    Pair merging is the tokenizer library's, called for pieces that are not in the cache.
    The cache is a few arrays of fixed size: the hash of a piece names its slot, which holds
    that hash and up to ``SLOT_IDS`` token ids, and a newer piece takes the slot over.
    """

    def __init__(self, ranks: dict[bytes, int]):
        size = max(ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        super().__init__(tokens)
        library = tiktoken.Encoding("ranks", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.merge = library._encode_single_piece
        self.hashes = np.zeros(1 << SLOT_BITS, np.uint64)
        self.sizes = np.zeros(1 << SLOT_BITS, np.uint8)
        self.slots = np.zeros((1 << SLOT_BITS, SLOT_IDS), np.uint32)

    @classmethod
    @lru_cache(1)
    def from_text(cls, ranks: str) -> Vocabulary:
        """From lines of a base64 token and its rank."""
        return cls(read_tokens(ranks))

    def _merge_all(self, text: str, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all given pieces in a row, and how many each has."""
        merged = [self.merge(text[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
        sizes = np.fromiter(map(len, merged), np.int64, len(merged))
        return np.fromiter(chain.from_iterable(merged), np.uint32, int(sizes.sum())), sizes

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text, as unsigned 32-bit integers."""
        for group in text_groups(texts, CHUNK_CHARS):
            joined = "\n".join(group) + "\n"
            codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
            gaps = np.cumsum([len(t) + 1 for t in group]) - 1
            starts = piece_starts(codes, gaps)
            ends = np.append(starts[1:], len(codes))
            hashes = slice_hashes(codes, starts, ends) | np.uint64(1)  # an empty slot holds 0
            slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            heads, sizes = slots * SLOT_IDS, self.sizes[slots].astype(np.int64)
            unseen = np.flatnonzero(self.hashes[slots] != hashes)
            _, where, which = np.unique(hashes[unseen], return_index=True, return_inverse=True)
            new = unseen[where]
            new_ids, new_sizes = self._merge_all(joined, starts[new], ends[new])
            new_heads = np.cumsum(new_sizes) - new_sizes
            heads[unseen], sizes[unseen] = self.slots.size + new_heads[which], new_sizes[which]
            gap_pieces = np.searchsorted(starts, gaps)
            sizes[gap_pieces] = 0
            stops = np.cumsum(sizes)
            places = np.repeat(heads - (stops - sizes), sizes) + np.arange(stops[-1])
            every = np.concatenate([self.slots.ravel(), new_ids]).take(places)
            short = np.flatnonzero(new_sizes <= SLOT_IDS)
            short = short[np.unique(slots[new[short]], return_index=True)[1]]
            taken = slots[new[short]]
            self.hashes[taken], self.sizes[taken] = hashes[new[short]], new_sizes[short]
            padded = np.append(new_ids, np.zeros(SLOT_IDS, np.uint32))
            self.slots[taken] = padded[new_heads[short][:, None] + np.arange(SLOT_IDS)]
            yield from np.split(every, stops[gap_pieces][:-1])


def read_tokens(ranks: str) -> dict[bytes, int]:
    """The rank of each token, from the text of a rank file."""
    return {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}


def read_ranks(path: str) -> str:
    """The text of a rank file: one base64 token and its rank on each line.

    A vocabulary has a fixed size (about 1 MB), so it is read once and sent with the tasks.
    """
    with open(path, encoding="ascii") as lines:
        return lines.read()


def read_json_ranks(path: str) -> str:
    """The same text from a JSON file of the vocabulary, whose ids follow the order of merges.

    There, printable characters of Latin-1 stand for their own byte, and the other bytes in
    order for the characters from U+0100 on.
    """
    with open(path, encoding="utf-8") as lines:
        stored = json.load(lines)
    special = {token["content"] for token in stored["added_tokens"]}
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    tokens = ((bytes(map(byte.get, token)), i) for token, i in stored["model"]["vocab"].items() if token not in special)
    return "\n".join(f"{base64.b64encode(token).decode()} {i}" for token, i in tokens)


def _add_binary(df: DataFrame, source: str, names: list[str], ranks: str, make: Callable[[Vocabulary, pa.RecordBatch], list]) -> DataFrame:
    """``df`` with binary columns that ``make`` derives from slices of its rows."""
    df = df.drop(*names)
    schema = T.StructType([*df.schema.fields, *[T.StructField(n, T.BinaryType()) for n in names]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary.from_text(ranks)
        for batch in in_slices(batches, source):
            new = [pa.array(values, pa.binary()) for values in make(vocabulary, batch)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *names])

    return df.mapInArrow(run, schema)


def _coded(vocabulary: Vocabulary, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ids of each text, and where the bytes of each token end."""
    for ids in vocabulary.encode([t or "" for t in texts]):
        yield ids, np.cumsum(vocabulary.lengths[ids])


def encode(docs: DataFrame, ranks: str, text: str = "text", ids: str = "ids", ends: str = "ends") -> DataFrame:
    """Add the packed token ids and token ends of every whole text.

    A null or empty text has no tokens.  Columns of ``docs`` keep their names and values;
    those already named like the two new ones are replaced.
    """

    def make(vocabulary: Vocabulary, batch: pa.RecordBatch) -> list:
        coded = [(i.tobytes(), e.astype(np.uint32).tobytes()) for i, e in _coded(vocabulary, batch.column(text).to_pylist())]
        return [[c[k] for c in coded] for k in (0, 1)]

    return _add_binary(docs, text, [ids, ends], ranks, make)


def decode(encoded: DataFrame, ranks: str, ids: str = "ids", ends: str = "ends", out: str = "decoded") -> DataFrame:
    """Add the bytes that the two packed columns of every row stand for, as ``out``."""

    def make(vocabulary: Vocabulary, batch: pa.RecordBatch) -> list:
        rows = zip(batch.column(ids).to_pylist(), batch.column(ends).to_pylist())
        return [[vocabulary.decode(np.frombuffer(i or b"", np.uint32), np.frombuffer(e or b"", np.uint32).astype(np.int64)) for i, e in rows]]

    return _add_binary(encoded, ids, [out], ranks, make)


def encode_and_decode(docs: DataFrame, ranks: str, text: str = "text", ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the packed token ids of every whole text and the bytes that they decode to, in one pass."""

    def make(vocabulary: Vocabulary, batch: pa.RecordBatch) -> list:
        both = [(i.tobytes(), vocabulary.decode(i, e)) for i, e in _coded(vocabulary, batch.column(text).to_pylist())]
        return [[b[k] for b in both] for k in (0, 1)]

    return _add_binary(docs, text, [ids, out], ranks, make)


def round_trip_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """Per document: number of tokens, and SHA-256 of its packed ids and of the decoded bytes."""
    return encode_and_decode(docs.select("doc_id", "text"), ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
