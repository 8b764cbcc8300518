"""Count the tokens of texts with a tokenizer compiled to a finite-state transducer.

Byte-pair encoding of a word is a finite-state process. The last token of each prefix decides how the word may go
on, and only prefixes that a vocabulary entry can still span matter. A state is what is known about those prefixes;
a transition on a character carries the change in the number of tokens emitted so far. States and transitions are
compiled when a text first needs them.

White space takes the transducer back to its start, whatever came before. The state map of a stretch between spaces is
therefore a constant, its number of tokens, and stretches compose by addition: the counts of a whole batch of
texts come from one prefix scan.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monutally.llm.tables import map_texts

#: Entries kept by a worker process before it starts afresh; they bound its memory.
MAX_STATES = 400_000
MAX_STRETCHES = 400_000
#: Longer stretches are counted without being remembered.
LONGEST_REMEMBERED = 64

#: Number of Unicode code points.
CODES = 0x110000

#: What a state knows of one earlier position: the characters since, the last token before it (None at the start of
#: the word) and the tokens emitted up to it, relative to now.
Open = tuple[str, str | None, int]

#: Letters before this one have no combining marks among them, and all but the dotted capital I lower-case to one
#: letter whatever surrounds them.
LATIN_END = "\u0250"


def _byte_chars() -> dict[int, int]:
    """The characters that stand for bytes: printable ones for themselves, the others from U+0100 on in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: 0x100 + i for i, byte in enumerate(others)}


BYTE_CHARS = _byte_chars()


class CountTransducer:
    """Number of tokens that byte-pair encoding makes of a word.

    Works for vocabularies of which each entry can be reached by its merges, as trained ones are.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], end: str = "") -> None:
        self.end = end
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.tokens = set(vocabulary)
        bodies = (token.removesuffix(end) if end else token for token in vocabulary)
        self.prefixes = set(chain.from_iterable((body[:i] for i in range(len(body))) for body in set(bodies)))
        self._reset()

    def _reset(self) -> None:
        self.pairs: dict[tuple[str | None, str], bool] = {}
        self.numbers: dict[tuple[Open, ...], int] = {(("", None, 0),): 0}
        self.states: list[tuple[Open, ...]] = [(("", None, 0),)]
        # Flat tables of plain numbers, which take little memory: (state, character) to the state reached and the
        # change in the number of tokens, or for the last character of a word to the change alone.
        self.steps: dict[int, int] = {}
        self.exits: dict[int, int] = {}

    def count(self, word: str) -> int:
        """Tokens of a word, given as the characters that stand for its bytes."""
        if len(self.states) > MAX_STATES:
            self._reset()
        state, total, steps = 0, 0, self.steps
        codes = [*map(ord, word)]
        last = codes.pop()
        for code in codes:
            step = steps.get(state * CODES + code)
            if step is None:
                step = self._compile_step(state, chr(code))
            state = step >> 8
            total += (step & 0xFF) - 128
        change = self.exits.get(state * CODES + last)
        return total + (self._compile_exit(state, chr(last)) if change is None else change)

    def _next_token(self, state: int, char: str, end: str) -> tuple[str, int]:
        """The last token once ``char`` is read, and the change in the number of tokens."""
        for text, before, emitted in self.states[state]:
            token = text + char + end
            if token in self.tokens and self._follows(before, token):
                return token, emitted + 1
        raise ValueError(f"the vocabulary has no token for {char!r}")

    def _compile_step(self, state: int, char: str) -> int:
        token, change = self._next_token(state, char, "")
        reached = tuple(
            (text + char, before, emitted - change)
            for text, before, emitted in self.states[state]
            if text + char in self.prefixes
        ) + (("", token, 0),)
        number = self.numbers.setdefault(reached, len(self.states))
        if number == len(self.states):
            self.states.append(reached)
        self.steps[state * CODES + ord(char)] = step = number << 8 | (change + 128)
        return step

    def _compile_exit(self, state: int, char: str) -> int:
        self.exits[state * CODES + ord(char)] = change = self._next_token(state, char, self.end)[1]
        return change

    def _follows(self, before: str | None, token: str) -> bool:
        """Whether the encoding of the two tokens' text is those two tokens: so it is in any longer word."""
        key = before, token
        if key not in self.pairs:
            body = token.removesuffix(self.end) if self.end else token
            symbols = [*(before or ""), *body[:-1], body[-1] + token[len(body) :]]
            self.pairs[key] = self._merge(symbols) == ([token] if before is None else [before, token])
        return self.pairs[key]

    def _merge(self, symbols: list[str]) -> list[str]:
        never = len(self.ranks)
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, never), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == never:
                break
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols


class _Stretches(dict):
    """Number of tokens of each stretch of text between spaces."""

    def __init__(self, tokenizer: tokenizers.Tokenizer) -> None:
        super().__init__()
        settings = json.loads(tokenizer.to_str())
        model = settings["model"]
        if model["type"] != "BPE" or tokenizer.pre_tokenizer is None:
            raise ValueError("only byte-pair encodings that split texts into words can be compiled")
        self.transducer = CountTransducer(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.latin = _latin_splitter(settings)
        special = [re.escape(token["content"]) for token in settings["added_tokens"]]
        self.special = re.compile(f"({'|'.join(special)})") if special else None

    def __missing__(self, text: str) -> int:
        # Every second part is an added token, which stands for itself and ends the text before it.
        parts = self.special.split(text) if self.special else [text]
        count = len(parts) // 2 + sum(
            self.transducer.count(word) for part in parts[::2] if part for word in self._words(part)
        )
        if len(text) <= LONGEST_REMEMBERED:
            if len(self) >= MAX_STRETCHES:
                self.clear()
            self[text] = count
        return count


    def _words(self, text: str) -> list[str]:
        if self.latin and max(text) < LATIN_END and "İ" not in text:
            words = self.latin(text.lower())
            plain = text.isascii() and text.isprintable()
            return words if plain else [w.encode().decode("latin-1").translate(BYTE_CHARS) for w in words]
        return [word for word, _ in self.split(self.normalize(text))]


def _latin_splitter(settings: dict) -> Callable[[str], list[str]] | None:
    """A faster way to split Latin text, for tokenizers that only compose, lower-case and match words."""
    normalizers = (settings["normalizer"] or {}).get("normalizers", [])
    splitters = (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
    if [n["type"] for n in normalizers] != ["NFC", "Replace", "Lowercase"] or len(splitters) != 2:
        return None
    words, symbols = splitters
    if (words["type"], words.get("behavior"), words.get("invert")) != ("Split", "Removed", True):
        return None
    if (symbols["type"], symbols["add_prefix_space"], symbols["use_regex"]) != ("ByteLevel", False, False):
        return None
    return regex.compile(words["pattern"]["Regex"]).findall


@lru_cache(1)  # a worker process keeps what it has compiled from task to task
def counter(tokenizer_path: str) -> Callable[[list[str | None]], list[np.ndarray]]:
    """A function from texts to their UTF-8 lengths and token counts.

    The tokenizer must drop white space, so that stretches between spaces are encoded independently.
    """
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path)
    if tokenizer.encode("a \n a", add_special_tokens=False).ids != tokenizer.encode("a a", add_special_tokens=False).ids:
        raise ValueError("the tokenizer keeps white space")
    stretches = _Stretches(tokenizer)

    def count(texts: list[str | None]) -> list[np.ndarray]:
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        counts = np.fromiter(map(stretches.__getitem__, chain.from_iterable(split)), np.int64)
        scanned = np.concatenate([[0], np.cumsum(counts)])
        ends = np.cumsum([len(s) for s in split], dtype=np.int64)
        totals = np.diff(scanned[ends], prepend=0)
        return [np.array([len((text or "").encode()) for text in texts], np.int64), totals]

    return count


def count_tokens(documents: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id``, ``n_bytes`` and ``n_tokens``, one row per document.

    Counts are those of the tokenizers library without begin and end tokens; added tokens that occur in a text count
    once each. A null text is empty. ``tokenizer_path`` must exist on every executor. Other columns are ignored.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint"
    return map_texts(rows, lambda: counter(tokenizer_path), schema)
