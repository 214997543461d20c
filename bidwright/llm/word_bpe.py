"""Byte-pair encoding of words by a deterministic automaton.

The merges are compiled in two steps.

1.  Which token may follow which: at first every symbol may follow every
    other.  The merge of ``a`` and ``b`` into ``c``, taken in order, changes
    this by one gadget: ``b`` no longer follows ``a``, ``c`` follows whatever
    ``a`` followed, and what followed ``b`` follows ``c``.  A word then has
    exactly one path of tokens, its encoding, and so has each of its prefixes.
2.  A transition table over symbols.  A state holds the tokens begun but not
    ended, each with the token before it, and the one token that ends here.

Encoding takes one transition for each symbol and reads the path back from the
last state; it never tries twice.  States and transitions are added to the
table when a word first reaches them, as most of the possible ones never
occur.  They are dropped at the end of a task, since an idle Python worker would
keep hundreds of megabytes from the jobs after it.  Decoding emits the labels of the tokens.

The vocabulary comes from a tokenizer file of this kind: canonical
composition, white space dropped, lower case, words split by a pattern and
marked at their end.  Special tokens written out in a text are encoded as
themselves.  A null or empty text has no tokens; an empty table gives an empty
result; repeated rows are encoded each.
"""

from __future__ import annotations

import gc
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from bidwright.llm.chunks import gather, slices, space_chunks
from bidwright.llm.storage import read_documents, text_or_empty

TOKENIZER = "word_bpe_49k.json"
#: Entries of the tables that a task keeps between batches.
KEPT_WORDS = 200_000
KEPT_PAIRS = 500_000
KEPT_STATES = 200_000


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


class State(dict):
    """A row of the transition table: the next state by symbol."""

    __slots__ = ("begun", "size", "step", "token")

    def __init__(self, step: Callable[[State, str], State], begun: tuple[tuple[str, int], ...], token: int, size: int):
        super().__init__()
        self.step = step
        #: Beginnings of tokens that may end later, and the token before each.
        self.begun = begun
        #: The token that ends here, and its number of symbols.
        self.token = token
        self.size = size

    def __missing__(self, symbol: str) -> State:
        target = self[symbol] = self.step(self, symbol)
        return target


class MergeAutomaton:
    """The transition table of a list of merges.  The last symbol of a word carries the mark ``end``."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], end: str):
        self.end = end
        self.labels = {i: t for t, i in vocabulary.items()}
        #: Every beginning of a token, with the token's id where it is whole.
        self.beginnings: dict[str, int] = {}
        for token, i in vocabulary.items():
            for n in range(1, len(token.removesuffix(end))):
                self.beginnings.setdefault(token[:n], -1)
            self.beginnings[token] = i
        self.merged_at: dict[tuple[int, int], int] = {}
        #: When each merged token came to be, and from which two.
        self.made: dict[int, tuple[int, int, int]] = {}
        for time, (a, b) in enumerate(merges):
            left, right, both = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.merged_at.setdefault((left, right), time)
            self.made.setdefault(both, (time, left, right))
        self.pairs: dict[tuple[int, int], bool] = {}
        self.states: dict[tuple[tuple[str, int], ...], State] = {}
        self.start = State(self._step, (("", -1),), -1, 0)

    def follows(self, before: int, token: int) -> bool:
        """Whether ``token`` may stand behind ``before``."""
        known = self.pairs.get((before, token))
        if known is None:
            if len(self.pairs) >= KEPT_PAIRS:
                self.pairs.clear()
            known = self.pairs[before, token] = self._after_merges(before, token)
        return known

    def _after_merges(self, before: int, token: int) -> bool:
        """Trace a pair back through the gadgets that made its tokens."""
        time = len(self.merged_at) + 1
        while self.merged_at.get((before, token), time) >= time:
            before_made = self.made.get(before, (-1, 0, 0))
            token_made = self.made.get(token, (-1, 0, 0))
            if before_made[0] < 0 and token_made[0] < 0:
                return True
            if before_made[0] > token_made[0]:
                # Behind a merged token stands what stood behind its right part before the merge.
                time, before = before_made[0], before_made[2]
            else:
                # A merged token follows what its left part followed, once the merge had taken its own pair away.
                time, token = token_made[0] + 1, token_made[1]
        return False

    def _step(self, state: State, symbol: str) -> State:
        """The state that ``symbol`` leads to."""
        begun, last, whole = [], -1, ""
        for beginning, before in state.begun:
            longer = beginning + symbol
            token = self.beginnings.get(longer)
            if token is None:
                continue
            begun.append((longer, before))
            if last < 0 <= token and (before < 0 or self.follows(before, token)):
                last, whole = token, longer
        if last < 0:
            raise ValueError("the vocabulary lacks a symbol of the word")
        # What ends a word leads nowhere.
        key = (("", last),) if symbol.endswith(self.end) else (*begun, ("", last))
        known = self.states.get(key)
        if known is None:
            if len(self.states) >= KEPT_STATES:
                self.states.clear()
                self.start.clear()
            known = self.states[key] = State(self._step, key, last, len(whole.removesuffix(self.end)))
        return known

    def forget(self) -> None:
        """Drop all states, transitions and pairs worked out so far."""
        self.pairs.clear()
        self.states.clear()
        self.start.clear()

    def encode(self, word: str) -> list[int]:
        """The tokens of ``word``, given in byte symbols."""
        state, passed = self.start, []
        for symbol in word[:-1]:
            state = state[symbol]
            passed.append(state)
        passed.append(state[word[-1] + self.end])
        path, at = [], len(word)
        while at:
            state = passed[at - 1]
            path.append(state.token)
            at -= state.size
        path.reverse()
        return path


class WordEncoder:
    """A tokenizer file with its automaton."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pattern)
        # Which characters are letters depends on the Unicode version, so the library's own tables
        # normalise and split all that is not ASCII.
        self.normal = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.split = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.automaton = MergeAutomaton(
            model["vocab"],
            [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]],
            model["end_of_word_suffix"],
        )
        self.symbols = byte_symbols()
        self.labels = self.automaton.labels | {i: t for t, i in self.special.items()}
        self.known: dict[str, list[int]] = {}

    def encode_word(self, word: str) -> list[int]:
        """The ids of a word in byte symbols; those of short words are kept."""
        ids = self.known.get(word)
        if ids is None:
            ids = self.automaton.encode(word)
            if len(word) <= 40:
                if len(self.known) >= KEPT_WORDS:
                    self.known.clear()
                self.known[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        word = text.strip(" ")
        if word.isascii() and word.isalpha():
            return self.encode_word(word.lower())
        ids: list[int] = []
        for part in self.specials.split(text) if "<" in text else (text,):
            if part in self.special:
                ids.append(self.special[part])
                continue
            if part.isascii():
                found = self.words.findall(part.lower())
            else:
                found = [word for word, _ in self.split.pre_tokenize_str(self.normal.normalize_str(part))]
            for word in found:
                if not (word.isascii() and word.isprintable()):  # those stand for themselves
                    word = word.encode().decode("latin-1").translate(self.symbols)
                ids += self.encode_word(word)
        return ids

    def forget(self) -> None:
        """Give back the memory of all that was learned from texts."""
        self.known.clear()
        self.automaton.forget()
        gc.collect()  # states refer to one another
        pa.default_memory_pool().release_unused()

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.labels.__getitem__, ids))


@lru_cache(maxsize=1)
def load_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with its text encoded and decoded again: columns ids and decoded follow its own but text.

    Columns that are already named so are replaced.
    ``tokenizer`` is the path of the tokenizer file, present on every machine.
    """
    others = [c for c in docs.columns if c not in ("text", "ids", "decoded")]
    names = [f"c{k}" for k in range(len(others))]
    plain = docs.select(*(F.col(f"`{c}`").alias(n) for c, n in zip(others, names)), text_or_empty().alias("text"))
    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in plain.schema.fields if f.name != "text"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        try:
            for batch in slices(batches, "text"):
                chunks = space_chunks(batch.column("text"))
                distinct = [encoder.encode(chunk) for chunk in chunks.distinct.to_pylist()]
                ids, starts = _runs(distinct, pa.int32())
                values = gather(chunks.codes, ids, starts)
                ends = np.concatenate([[0], np.cumsum(np.diff(starts)[chunks.codes])])[chunks.rows]
                labels = [encoder.decode(run) for run in distinct]
                codes = chunks.codes[np.diff(starts)[chunks.codes] > 0] if len(chunks.codes) else chunks.codes
                full = np.concatenate([[0], np.cumsum(np.diff(starts)[chunks.codes] > 0)])[chunks.rows]
                decoded = [
                    " ".join([labels[c] for c in codes[a:b].tolist()]) for a, b in zip(full[:-1].tolist(), full[1:].tolist())
                ]
                columns = [batch.column(n) for n in names]
                columns += [pa.ListArray.from_arrays(ends.astype(np.int32), values), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [*names, "ids", "decoded"])
        finally:
            encoder.forget()

    encoded = plain.mapInArrow(encode, ", ".join([*kinds, "ids array<int>", "decoded string"]))
    return encoded.toDF(*others, "ids", "decoded")


def _runs(lists: list[list[int]], kind: pa.DataType) -> tuple[np.ndarray, np.ndarray]:
    """Lists joined to one array, and where each starts."""
    column = pa.array(lists, pa.large_list(kind))
    return column.flatten().to_numpy(), column.offsets.to_numpy()


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text decoded from them."""
    encoded = encode_documents(read_documents(spark, folder, "doc_id", "text"), tokenizer_file(TOKENIZER))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
