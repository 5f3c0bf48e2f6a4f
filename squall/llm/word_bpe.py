"""BPE with word ends: documents to token ids and back to text, in time linear in the text.

The vocabulary is a local file in the `tokenizers` JSON format.  Words are
encoded by longest match: an Aho-Corasick automaton finds the longest token
at every place, a table of compatible pairs tells whether two tokens may
stand side by side, and where none fits, the last token is taken back for a
shorter one.  Tokens whose neighbours are all compatible are exactly those
that merging pairs by rank gives.

Which characters are letters or digits depends on the edition of Unicode: one
added in recent years may be split off differently by other libraries.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.arrays import prepare
from squall.llm.bpe import read_ranks

WORD_END = "</w>"

# Stands for the word end inside the encoder; no byte is written as this character.
END = "\n"

# Distinct words, and pairs of tokens, that a process remembers before it starts afresh.
REMEMBERED = 300_000

BATCH_ROWS = 200


def byte_letters() -> list[str]:
    """The character that stands for each byte in such vocabularies: itself if printable, else the next free one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(free)) for b in range(256)]


class Remembered(dict):
    """Results of a function by argument; emptied when full, so that its memory is bounded."""

    def __init__(self, find) -> None:
        super().__init__()
        self.find = find

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[key] = self.find(key)
        return found


class WordEncoder:
    """Encoder for one vocabulary file.

    The vocabulary must list the 256 bytes, the 256 bytes with a word end, and then one token per merge in the order of the merges.
    """

    def __init__(self, content: bytes) -> None:
        settings = json.loads(content)
        vocabulary, merges = settings["model"]["vocab"], settings["model"]["merges"]
        if settings["model"].get("end_of_word_suffix") != WORD_END or len(vocabulary) != 512 + len(merges):
            raise ValueError("not a vocabulary of bytes, bytes with word ends and one token per merge")
        self.texts = sorted(vocabulary, key=vocabulary.get)
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        for text, token in sorted(self.special.items(), key=lambda item: item[1]):
            self.texts[token:token + 1] = [text]
        steps = settings["pre_tokenizer"]["pretokenizers"]
        self.words = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split"))
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

        letters = byte_letters()
        self.letters = {b: letter for b, letter in enumerate(letters)}
        base = {text: token for text, token in vocabulary.items() if token < 512}
        spelled = [""] * len(vocabulary)
        for letter in letters:
            spelled[base[letter]], spelled[base[letter + WORD_END]] = letter, letter + END
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for token, merge in enumerate(merges, 512):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = self.parts[token] = vocabulary[left], vocabulary[right]
            self.merged[pair] = token
            spelled[token] = spelled[pair[0]] + spelled[pair[1]]
        self.sizes = list(map(len, spelled))
        self.automaton = ahocorasick.Automaton()
        for token, text in enumerate(spelled):
            self.automaton.add_word(text, token)
        self.automaton.make_automaton()
        known = {text: token for token, text in enumerate(spelled)}
        # The longest token that begins each token; -1 for single bytes.
        self.shorter = [next((known[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in known), -1) for text in spelled]
        self.compatible = Remembered(self._compatible)
        self.ids = Remembered(lambda word: np.array(self.encode_word(word), dtype="<u4").tobytes())

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Whether merging leaves these two tokens apart.

        Undoes the later of the two merges at the border again and again.  Any two parts that ever stood there together must
        not merge before one of them was taken into its own token; of equal merges the left one comes first.
        """
        left, right = pair
        left_until = right_until = len(self.texts)
        while True:
            across = self.merged.get((left, right))
            if across is not None and across < left_until and across <= right_until:
                return False
            if left > right:
                if left not in self.parts:
                    return True
                left, left_until = self.parts[left][1], left
            else:
                if right not in self.parts:
                    return True
                right, right_until = self.parts[right][0], right

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word."""
        text = "".join(map(self.letters.__getitem__, word.encode())) + END
        longest = [-1] * len(text)
        for last, token in self.automaton.iter(text):
            longest[last + 1 - self.sizes[token]] = token
        found: list[int] = []
        at, token, dead = 0, longest[0], set()
        while at < len(text):
            while token >= 0 and (at + self.sizes[token] in dead or found and not self.compatible[found[-1], token]):
                token = self.shorter[token]
            if token >= 0:
                found.append(token)
                at += self.sizes[token]
                token = longest[at] if at < len(text) else -1
            else:
                dead.add(at)
                token = found.pop()
                at -= self.sizes[token]
        return found

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            # A capital sigma at the end of a word becomes the same letter as elsewhere.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return b"".join(map(self.ids.__getitem__, self.words.findall(text.lower())))

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian 32-bit integers; strings of special tokens give these tokens."""
        if "<|" not in text and all(s.startswith("<|") for s in self.special):
            return self._plain(text)
        found, first = [], 0
        for special in self.specials.finditer(text):
            found += [self._plain(text[first:special.start()]), np.array([self.special[special[0]]], dtype="<u4").tobytes()]
            first = special.end()
        return b"".join([*found, self._plain(text[first:])])


_ENCODERS: dict[int, WordEncoder] = {}


def encoder(content: bytes) -> WordEncoder:
    """The encoder for a vocabulary file, built once in each Python process."""
    key = hash(content)
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(content)
    return _ENCODERS[key]


def encode_texts(docs: DataFrame, vocabulary_file: str, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """Add the token ids of every document, packed as little-endian unsigned 32-bit integers.

    A null text has none, like an empty one.  A column of that name is replaced.
    """
    spark = docs.sparkSession
    prepare(spark)
    content = spark.sparkContext.broadcast(read_ranks(spark, vocabulary_file))
    others = docs.drop(ids_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(content.value).encode
        for whole in batches:
            for first in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(first, BATCH_ROWS)
                ids = pa.array([encode(text or "") for text in batch.column(text_column).to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, ids_column])

    return others.mapInArrow(run, others.limit(0).withColumn(ids_column, F.lit(None).cast("binary")).schema)


def decode_tokens(encoded: DataFrame, vocabulary_file: str, ids_column: str = "token_ids", decoded_column: str = "decoded") -> DataFrame:
    """Add the text that packed token ids stand for: the tokens as the vocabulary writes them, word ends included, one space between two.

    All tokens lie in one block of bytes; a table of offsets says where each begins.  Null ids give an empty text.
    """
    spark = encoded.sparkSession
    prepare(spark)
    content = spark.sparkContext.broadcast(read_ranks(spark, vocabulary_file))
    others = encoded.drop(decoded_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array([f"{text} ".encode() for text in encoder(content.value).texts], pa.large_binary())
        for whole in batches:
            for first in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(first, BATCH_ROWS)
                texts = []
                for ids in batch.column(ids_column).to_pylist():
                    spelled = table.take(pa.array(np.frombuffer(ids or b"", dtype="<u4")))
                    texts.append(spelled.buffers()[2].to_pybytes()[:-1].decode() if len(spelled) else "")
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, decoded_column])

    return others.mapInArrow(run, others.limit(0).withColumn(decoded_column, F.lit(None).cast("string")).schema)
