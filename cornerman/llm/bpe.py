"""Byte-pair encoding and decoding with an automaton over tokens.

The merges of a trained vocabulary are compiled, in order, into a
deterministic automaton whose arcs carry tokens and whose states are the last
token read. Each merge ``left + right -> token`` adds one gadget: the arc
``right`` leaves the state of ``left`` from then on, and a new arc ``token``
appears wherever ``left`` could be read, leading to a copy of the state of
``right``. A token sequence is what the merges produce exactly when the
automaton accepts it, so a word is encoded by the one path that spells it.

States share structure with the state they were copied from, because the full
table (tokens by tokens) would hold billions of cells; a transition is worked
out from the gadgets when first needed and kept in the table from then on.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerman.llm.tables import read_corpus
from cornerman.session import ship_package

#: Entries kept in a worker's word and transition tables before they start anew.
TABLE_LIMIT = 600_000

#: Characters that Unicode versions class or lower-case differently; texts
#: that hold one are split by the tokenizer file's own rules.
_UNSETTLED = re.compile(
    "[՘-֌࢏౜೜Ᲊ₏-₟Ɤ-꟱꭬꭭"
    "\U00010000-\U0001efff\U0001fb00-\U0010ffff]"
)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself where printable, else the next one from U+0100."""
    out, spare = [], 256
    for b in range(256):
        if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255:
            out.append(chr(b))
        else:
            out.append(chr(spare))
            spare += 1
    return out


class TokenAutomaton:
    """Encodes single words by table-driven transitions."""

    def __init__(self, vocab: dict[str, int], merges: list, word_end: str = "") -> None:
        self.arcs = dict(vocab)
        self.word_end = word_end
        # The longest token that starts with the same two characters.
        self.reach: dict[str, int] = {}
        for token in vocab:
            size = len(token.removesuffix(word_end))
            self.reach[token[:2]] = max(size, self.reach.get(token[:2], 1))
        # Gadgets: when an arc was taken away, and how and when a token came up.
        self.removed: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for when, pair in enumerate(merges):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            if self._has_arc(vocab[left], vocab[right]):
                self.made[vocab[left + right]] = (when, vocab[left], vocab[right])
            else:  # an earlier merge always parts the pair
                self.arcs.pop(left + right)
            self.removed[vocab[left], vocab[right]] = when
        self.table: dict[tuple[int, int], bool] = {}

    def _has_arc(self, state: int, arc: int) -> bool:
        """Whether ``arc`` leaves ``state``: undo the later of the two
        gadgets until an arc turns out removed before it was copied."""
        before = len(self.removed) + 1  # later than any merge so far
        while True:
            if self.removed.get((state, arc), before) < before:
                return False
            state_made, arc_made = self.made.get(state), self.made.get(arc)
            if state_made is None and arc_made is None:
                return True
            if arc_made is None or (state_made is not None and state_made[0] > arc_made[0]):
                before, state = state_made[0], state_made[2]
            else:
                # Equal pairs merge from the left, so a removal by this very merge counts.
                before, arc = arc_made[0] + 1, arc_made[1]

    def encode(self, word: str) -> list[int]:
        """Token ids of one word, given as byte characters.

        Follows the longest arc that fits and steps back from a position
        where the path dies. A position is reached in one state only, so it
        never needs a second visit.
        """
        n, table, arcs, reach = len(word), self.table, self.arcs, self.reach
        if len(table) > TABLE_LIMIT:
            table.clear()
        path: list[int] = []
        begins: list[int] = []
        begin, dead = 0, set()
        while begin < n:
            for end in range(min(n, begin + reach.get(word[begin : begin + 2], 1)), begin, -1):
                if end in dead:
                    continue
                arc = arcs.get(word[begin:end] if end < n else word[begin:] + self.word_end)
                if arc is None:
                    continue
                if path:
                    step = (path[-1], arc)
                    known = table.get(step)
                    if known is None:
                        known = table[step] = self._has_arc(*step)
                    if not known:
                        continue
                path.append(arc)
                begins.append(begin)
                begin = end
                break
            else:
                dead.add(begin)
                path.pop()
                begin = begins.pop()
        return path


class Codec:
    """Whole texts to token ids and back, as the vocabulary file defines.

    Handles files with a BPE model, a byte-level split and no decoder: arc
    labels are then joined with a space on decoding.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        model = spec["model"]
        self.automaton = TokenAutomaton(
            model["vocab"], model["merges"], model.get("end_of_word_suffix") or ""
        )
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: t for t, i in (model["vocab"] | self.added).items()}
        self.special = re.compile("(" + "|".join(map(re.escape, self.added)) + ")")
        own = Tokenizer.from_str(definition)
        self.normalizer, self.splitter = own.normalizer, own.pre_tokenizer[0]
        self.pattern = regex.compile(
            spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        )
        self.bytes_to_characters = dict(enumerate(byte_characters()))
        self.packed: dict[str, bytes] = {}

    def _split(self, text: str) -> list[str]:
        if _UNSETTLED.search(text):
            return [w for w, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))]
        # A capital sigma becomes the same letter wherever it stands.
        return self.pattern.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def _word(self, word: str) -> bytes:
        if len(self.packed) > TABLE_LIMIT:
            self.packed.clear()
        characters = word.encode().decode("latin-1").translate(self.bytes_to_characters)
        ids = np.array(self.automaton.encode(characters), "<u4").tobytes()
        if len(word) < 64:
            self.packed[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        parts = self.special.split(text) if self.added and "<" in text else [text]
        out, known, word = [], self.packed.get, self._word
        for k, part in enumerate(parts):
            if k % 2:
                out.append(np.array([self.added[part]], "<u4").tobytes())
            else:
                out += [known(w) or word(w) for w in self._split(part)]
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The labels of the arcs that ``ids`` name."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def with_tokens(docs: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (packed little-endian unsigned 32-bit integers) and
    ``decoded_text`` for the whole text of every row.

    A null text counts as empty: no ids, and an empty decoded text. Columns
    of the input stay; two of the same names as the new ones are replaced.
    The vocabulary file is read where the job is submitted and shipped once.
    """
    ship_package(docs.sparkSession)
    with open(vocabulary_path, encoding="utf-8") as f:
        definition = f.read()

    @F.arrow_udf("struct<ids: binary, decoded: string>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(definition)
        for texts in batches:
            ids = [codec.encode(t) for t in texts.to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.string())],
                names=["ids", "decoded"],
            )

    return (
        docs.withColumn("_tokens", tokenize(F.col(text)))
        .withColumns({"token_ids": F.col("_tokens.ids"), "decoded_text": F.col("_tokens.decoded")})
        .drop("_tokens")
    )


def token_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per document: token count and digests of its ids and decoded text."""
    return with_tokens(docs.select("doc_id", "text"), vocabulary_path).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document encoded with the word-level vocabulary, then decoded."""
    return token_digests(
        read_corpus(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json")
    )
