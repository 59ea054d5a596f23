"""Token counts of texts, by finite-state machines compiled from a tokenizer file.

A byte-level BPE tokenizer works in two steps, and each is compiled to a
deterministic transducer:

* The **splitter** cuts a text into pieces (words, numbers, runs of signs or of white
  space). Its few states read one character at a time and say where pieces begin. A text
  is cut into chunks; each chunk becomes a map from the state before it to the state
  after it, a parallel prefix scan composes the maps, and then all chunks run side by side.
* The **counter** reads the bytes of one piece. Each transition says by how much the
  byte changes the number of tokens. A state holds the ways in which a token may still go
  on, so a count never needs the tokens themselves. States are compiled when a text first
  reaches them and kept for the texts after it.

Pieces that occur again are looked up. Spark gives every task a part of the table; only
counts come back.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.llm.hashing import text_chunks
from commentlens.sources import tables

#: Longer documents don't fit the context of the model that the counts are for.
CONTEXT_TOKENS = 1024
#: States and known pieces that a task keeps; beyond that it starts anew, with the same counts.
MAX_STATES = 200_000
MAX_PIECES = 500_000
CHUNK_CHARACTERS = 64

# Letters and numbers of Unicode 16, which older Unicode tables of Python don't have.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
    (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
    (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0)]
NEW_NUMBERS = [(0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
               (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA)]
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# What the splitter tells apart. The letters with a name of their own can follow an apostrophe: 's 't 'm 'd 're 've 'll.
SIGN, APOSTROPHE, SPACE, BLANK, NUMBER, LETTER, SHORT, R_OR_V, E, L = range(10)
N_CLASSES = 10
LETTERS = {LETTER, SHORT, R_OR_V, E, L}

# Where the splitter is: in a piece of one kind, after an apostrophe that begins a piece, or in white space.
(IN_SIGNS, IN_WORD, IN_NUMBER, QUOTE, QUOTE_R, QUOTE_L, SUFFIX_DONE, ONE_SPACE, ONE_BLANK, SPACES, BLANKS) = range(11)
N_STATES = 11
CUT_HERE, CUT_BEFORE_LAST = 1, 2


def _begin(c: int) -> int:
    """The state after the first character of a piece."""
    return {SIGN: IN_SIGNS, APOSTROPHE: QUOTE, SPACE: ONE_SPACE, BLANK: ONE_BLANK, NUMBER: IN_NUMBER}.get(c, IN_WORD)


def _joined(c: int) -> int:
    """The state after a single space and the character that it belongs to."""
    return {SIGN: IN_SIGNS, APOSTROPHE: IN_SIGNS, NUMBER: IN_NUMBER}.get(c, IN_WORD)


def _step(state: int, c: int) -> tuple[int, int]:
    """(next state, where pieces begin) for one character after ``state``."""
    if state in (ONE_SPACE, ONE_BLANK, SPACES, BLANKS):
        if c in (SPACE, BLANK):
            return (SPACES if c == SPACE else BLANKS), 0
        earlier = CUT_BEFORE_LAST if state in (SPACES, BLANKS) else 0
        if state in (ONE_SPACE, SPACES):
            return _joined(c), earlier
        return _begin(c), earlier | CUT_HERE
    if state == QUOTE:
        after = {SHORT: SUFFIX_DONE, R_OR_V: QUOTE_R, L: QUOTE_L, SIGN: IN_SIGNS, APOSTROPHE: IN_SIGNS}
        return (after[c], 0) if c in after else (_begin(c), CUT_HERE)
    if (state, c) in ((QUOTE_R, E), (QUOTE_L, L)):
        return SUFFIX_DONE, 0
    earlier = CUT_BEFORE_LAST if state in (QUOTE_R, QUOTE_L) else 0  # no suffix after all: the letter begins a word
    goes_on = (state in (IN_WORD, QUOTE_R, QUOTE_L) and c in LETTERS or state == IN_NUMBER and c == NUMBER
               or state == IN_SIGNS and c in (SIGN, APOSTROPHE))
    return (_begin(c) if not goes_on else IN_WORD if c in LETTERS else state), earlier | (0 if goes_on else CUT_HERE)


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Transition and cut tables, state by symbol. Symbols from N_CLASSES on are the first characters of a text."""
    after, cuts = np.zeros((2, N_STATES, 2 * N_CLASSES), np.uint8)
    for state in range(N_STATES):
        for c in range(N_CLASSES):
            after[state, c], cuts[state, c] = _step(state, c)
            unfinished = CUT_BEFORE_LAST if state in (QUOTE_R, QUOTE_L) else 0
            after[state, c + N_CLASSES], cuts[state, c + N_CLASSES] = _begin(c), unfinished | CUT_HERE
    return after, cuts


def _character_classes() -> np.ndarray:
    """The splitter's class of each code point."""
    first = np.frombuffer("".join(unicodedata.category(chr(c))[0] for c in range(0x110000)).encode(), np.uint8)
    out = np.full(0x110000, SIGN, np.uint8)
    out[first == ord("L")] = LETTER
    out[first == ord("N")] = NUMBER
    for kind, ranges in ((LETTER, NEW_LETTERS), (NUMBER, NEW_NUMBERS)):
        for low, high in ranges:
            out[low:high + 1] = kind
    out[WHITE_SPACE] = BLANK
    for letters, kind in (" ", SPACE), ("'", APOSTROPHE), ("stmd", SHORT), ("rv", R_OR_V), ("e", E), ("l", L):
        out[[ord(c) for c in letters]] = kind
    return out


def piece_starts(symbols: np.ndarray, width: int = CHUNK_CHARACTERS) -> np.ndarray:
    """Which characters begin a piece, from the symbols of all characters."""
    after, cuts = _splitter()
    after, cuts = after.ravel(), cuts.ravel()
    n = len(symbols)
    grid = np.full(-(-(n + 1) // width) * width, N_CLASSES, np.uint8)  # a text begins after the last one
    grid[:n] = symbols
    grid = np.ascontiguousarray(grid.reshape(-1, width).T)

    maps = np.repeat(np.arange(N_STATES, dtype=np.uint8)[None], grid.shape[1], axis=0)
    for column in grid:
        maps = after[maps * np.int16(2 * N_CLASSES) + column[:, None]]
    reach = 1
    while reach < len(maps):  # maps[i] now covers the ``reach`` chunks up to i; join it with those before
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].astype(np.intp), axis=1)
        reach *= 2
    state = np.concatenate([np.zeros(1, np.uint8), maps[:-1, 0]])
    found = np.empty_like(grid)
    for i, column in enumerate(grid):
        at = state * np.int16(2 * N_CLASSES) + column
        found[i] = cuts[at]
        state = after[at]
    found = found.T.ravel()
    return (found[:n] & CUT_HERE > 0) | (found[1:n + 1] & CUT_BEFORE_LAST > 0)


class State(dict):
    """One state of the counter: byte -> (next state, change of the number of tokens).

    ``parses`` lists where a token may have begun: (place in the tree of tokens, token
    before it, tokens up to there less tokens up to now).
    """

    __slots__ = ("counter", "parses")

    def __init__(self, counter: Counter, parses: tuple):
        self.counter, self.parses = counter, parses

    def __missing__(self, byte: int) -> tuple[State, int]:
        self[byte] = step = self.counter.compile_step(self.parses, byte)
        return step


class Counter:
    """The BPE merges of a tokenizer as a transducer from bytes to token counts.

    The tokens of a text are the one sequence in which no merge joins the ends of two
    neighbours, and the same holds for all its beginnings. So the last token after each
    byte follows from the last tokens after the bytes before it.
    """

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        self.tokens = {bytes([b]): b for b in range(256)}
        self.ranks, self.parts = {}, [None] * 256
        for left, right in merges:
            pair = self.tokens[left], self.tokens[right]
            if left + right in self.tokens:
                raise ValueError("two merges give the same token, so counts would be ambiguous")
            self.tokens[left + right] = self.ranks[pair] = len(self.parts)
            self.parts.append(pair)
        self.tree, self.token_at = {}, [-1]
        for text, token in self.tokens.items():
            place = 0
            for byte in text:
                step = place << 8 | byte
                place = self.tree.get(step, 0)
                if not place:
                    place = self.tree[step] = len(self.token_at)
                    self.token_at.append(-1)
            self.token_at[place] = token
        self.goes_on = {step >> 8 for step in self.tree}
        self.joins = {}
        self.forget()

    def forget(self) -> None:
        """Drop all compiled states."""
        self.states = {}
        self.start = self._state(((0, -1, 0),))

    def _state(self, parses: tuple) -> State:
        if parses not in self.states:
            self.states[parses] = State(self, parses)
        return self.states[parses]

    def compile_step(self, parses: tuple, byte: int) -> tuple[State, int]:
        last, change, longer = None, 0, []
        for place, before, behind in parses:
            place = self.tree.get(place << 8 | byte)
            if place is None:
                continue
            token = self.token_at[place]
            if last is None and token >= 0 and (before < 0 or not self._join(before, token)):
                last, change = token, behind + 1
            if place in self.goes_on:
                longer.append((place, before, behind))
        return self._state((*((p, b, n - change) for p, b, n in longer), (0, last, 0))), change

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one end of ``token`` while it grows, each with the merge that ends it."""
        out, until = [], len(self.parts)
        while True:
            out.append((token, until))
            if self.parts[token] is None:
                return out
            token, until = self.parts[token][side], token

    def _join(self, left: int, right: int) -> bool:
        """Whether some merge crosses the border of two tokens. Of equal merges, the leftmost comes first."""
        known = self.joins.get((left, right))
        if known is None:
            ends = self._edge(right, 0)
            known = self.joins[left, right] = any(
                self.ranks.get((a, b), len(self.parts)) < until_a and self.ranks[a, b] <= until_b
                for a, until_a in self._edge(left, 1) for b, until_b in ends)
        return known

    def count(self, piece: bytes) -> int:
        """The number of tokens of one piece."""
        state, n = self.start, 0
        for byte in piece:
            state, change = state[byte]
            n += change
        return n


class TokenCounter:
    """Counts the tokens of texts as the tokenizer of ``definition`` (the text of its JSON file) splits them."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        splitter = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        model = config["model"]
        unusual = [k for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
                   if model.get(k)]
        if (model["type"] != "BPE" or unusual or config.get("normalizer")
                or not splitter.items() <= (config.get("pre_tokenizer") or {}).items()):
            raise ValueError("only byte-level BPE tokenizers that split by the usual pattern can be compiled")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in config["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings can't be compiled")
        # Files write a byte as a visible character: itself if it is one, else the next from 256 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        plain = lambda token: bytes(byte[c] for c in token)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.counter = Counter([(plain(a), plain(b)) for a, b in pairs])
        self.added = sorted((t["content"].encode() for t in config["added_tokens"]), key=len, reverse=True)
        self.classes = _character_classes()
        self.known = self._added_counts()

    def _added_spans(self, data: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
        """Where added tokens stand, leftmost first, none of them across two texts."""
        spans = []
        for token in self.added:
            at = data.find(token)
            while at >= 0:
                end = at + len(token)
                if np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, end, "left"):
                    spans.append((at, end))
                    at = data.find(token, end)
                else:
                    at = data.find(token, at + 1)
        out, free = [], 0
        for start, end in sorted(spans, key=lambda s: (s[0], -s[1])):
            if start >= free:
                out.append((start, end))
                free = end
        return out

    def counts(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The number of tokens of each text, given the UTF-8 bytes of all and where they begin and end."""
        if not len(raw):
            return np.zeros(len(offsets) - 1, np.int64)
        data = raw.tobytes()
        at_byte = np.flatnonzero((raw & 0xC0) != 0x80)
        symbols = self.classes[np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)]
        first = np.zeros(len(raw) + 1, bool)
        first[offsets] = True
        added = self._added_spans(data, offsets)
        for start, end in added:
            first[[start, end]] = True
        symbols[first[at_byte]] += N_CLASSES
        begins = np.zeros(len(raw) + 1, bool)
        begins[at_byte] = piece_starts(symbols)
        for start, end in added:
            begins[start + 1:end] = False
        begins = np.flatnonzero(begins)
        numbers = self._count_pieces(raw, begins)
        total = np.concatenate([np.zeros(1, np.int64), np.cumsum(numbers)])
        return np.diff(total[np.searchsorted(begins, offsets)])

    def _count_pieces(self, raw: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The number of tokens of each piece. Arrow finds the distinct ones, so that only these are looked up."""
        ends = pa.py_buffer(np.append(begins, len(raw)))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, ends, pa.py_buffer(raw)]).dictionary_encode()
        if len(self.known) > MAX_PIECES:
            self.known = self._added_counts()
        numbers = []
        for piece in pieces.dictionary.to_pylist():
            if piece not in self.known:
                if len(self.counter.states) > MAX_STATES:
                    self.counter.forget()
                self.known[piece] = self.counter.count(piece)
            numbers.append(self.known[piece])
        return np.array(numbers, np.int64)[pieces.indices.to_numpy()]

    def _added_counts(self) -> dict[bytes, int]:
        return dict.fromkeys(self.added, 1)


_compiled: dict[str, TokenCounter] = {}


def _compile(definition: str) -> TokenCounter:
    """The counter of a tokenizer, compiled once per Python process."""
    if definition not in _compiled:
        _compiled.clear()
        _compiled[definition] = TokenCounter(definition)
    return _compiled[definition]


def token_count(text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of a text column; see :func:`count_tokens`."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = SparkSession.active().sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        counter = _compile(definition.value)
        parts = [counter.counts(data, offsets) for _, _, data, offsets in text_chunks(texts)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *parts]))

    return tokens(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 max_tokens: int = CONTEXT_TOKENS) -> DataFrame:
    """Count the tokens of every whole text, without tokens that mark its beginning or end.

    ``tokenizer_file`` is the JSON file of a byte-level BPE tokenizer. The driver reads it,
    so executors don't need it. Strings of added tokens inside a text count as one token.
    Returns ``id_col``, n_bytes, n_tokens and over_limit (more than ``max_tokens``), one
    row per input row, repeated rows included; other columns are left out.

    A null text counts as empty and has no tokens. Very long texts are counted whole, in
    time that grows with their length. An empty table gives an empty result.
    """
    counted = docs.select(F.col(id_col), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(F.col(text_col), tokenizer_file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, by the 50,000-token vocabulary in the folder that TOKENIZER_DIR names."""
    return count_tokens(tables.read_table(spark, data_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
