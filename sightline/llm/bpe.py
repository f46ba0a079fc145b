"""Byte-pair encoding of texts by a tokenization automaton, and decoding.

The automaton reads tokens.  Its states stand for the token read last, and a
sequence of tokens has a path exactly if byte-pair encoding gives that
sequence.  It is compiled from the merge list, one merge gadget after another.
It starts with one state and an arc per byte.  The gadget of the merge (a, b)
takes the arc b away after a, and lets an arc ab lead from wherever a began to
wherever b ended.  So a new token is open where its left part was open at that
time, and what may follow it is what could follow its right part.

With 50,000 merges there are billions of arcs, nearly all never used, so the
table of arcs is filled as texts ask for them: ``Automaton.open_arc`` replays
the gadgets that bear on one arc, latest first.  Encoding a word walks the
table from the word's start, longest token first; since only one path spells a
word, a place that turns out a dead end is never tried again.  Decoding emits
the labels of the arcs, which are the tokens' bytes.
"""

from __future__ import annotations

import json
import os
import struct
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from sightline.llm.texts import map_texts

VOCABULARY = "byte_bpe_50k.json"
#: The words before tokenization: contractions, letters, digits, other signs, white space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: Words and arcs kept per worker; beyond that the tables are filled anew.
KEPT_WORDS = 300_000
KEPT_ARCS = 1_000_000


def byte_characters() -> dict[str, int]:
    """Vocabulary files write bytes as printable characters: Latin-1 ones as
    themselves, the others in order from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(moved)}


class Automaton(dict):
    """Words and their token ids, packed as little-endian 32-bit numbers;
    a missing word is encoded when asked for."""

    def __init__(self, model: dict, added: list[dict]):
        import regex

        characters = byte_characters()
        spelled = {t: bytes(characters[c] for c in t) for t in model["vocab"]}
        self.ids = {spelled[t]: i for t, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in added}
        self.labels = [b""] * (max([*self.ids.values(), *self.special.values()]) + 1)
        for label, i in [*self.ids.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.labels[i] = label
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.made_at = [-1] * len(self.labels)
        self.parts = [(0, 0)] * len(self.labels)
        for rank, (a, b) in enumerate(m if isinstance(m, list) else m.split(" ") for m in model["merges"]):
            pair, token = (model["vocab"][a], model["vocab"][b]), model["vocab"][a + b]
            self.merge_rank.setdefault(pair, rank)
            if self.made_at[token] < 0:
                self.made_at[token], self.parts[token] = rank, pair
        self.longest: dict[bytes, int] = {}
        for label in self.ids:
            self.longest[label[:2]] = max(self.longest.get(label[:2], 1), len(label))
        self.arcs: dict[tuple[int, int], bool] = {}
        self.words = regex.compile(WORDS)
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))))

    def open_arc(self, before: int, token: int) -> bool:
        """Whether ``token`` may follow ``before``."""
        known = self.arcs.get((before, token))
        if known is None:
            if len(self.arcs) >= KEPT_ARCS:
                self.arcs.clear()
            known = self.arcs[before, token] = self.replay(before, token)
        return known

    def replay(self, before: int, token: int) -> bool:
        made_at, time = self.made_at, len(self.merge_rank)
        while True:
            if self.merge_rank.get((before, token), time) < time:
                return False  # a gadget had taken the arc away
            if made_at[token] >= made_at[before]:
                if made_at[token] < 0:
                    return True  # two bytes
                # opened with the arc of its left part; of equal parts in a row the left ones merge first
                time, token = made_at[token], self.parts[token][0]
                if self.merge_rank.get((before, token)) == time:
                    return False
            else:  # the state continued that of its right part
                time, before = made_at[before], self.parts[before][1]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        ids = self.path(word.encode())
        self[word] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def path(self, word: bytes) -> list[int]:
        """The tokens on the one path that spells ``word``."""
        path, starts, dead = [], [], set()
        at, most = 0, len(word)
        while at < len(word):
            size = min(most, len(word) - at, self.longest.get(word[at : at + 2], 1))
            while size > 0:
                token = self.ids.get(word[at : at + size])
                if token is not None and at + size not in dead and (not path or self.open_arc(path[-1], token)):
                    break
                size -= 1
            if size > 0:
                path.append(token)
                starts.append(at)
                at, most = at + size, len(word)
            else:  # no token leads on: try a shorter one before
                dead.add(at)
                path.pop()
                most, at = at - starts[-1] - 1, starts.pop()
        return path

    def encode(self, text: str) -> bytes:
        """The packed token ids of a text; special tokens' names in it become these tokens."""
        out, at = [], 0
        for name in self.specials.finditer(text) if self.special else ():
            out += map(self.__getitem__, self.words.findall(text[at : name.start()]))
            out.append(struct.pack("<I", self.special[name[0]]))
            at = name.end()
        out += map(self.__getitem__, self.words.findall(text[at:]))
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The UTF-8 text of packed token ids; broken characters are replaced."""
        text = b"".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.decode("utf-8", "replace").encode()


def load_automaton(vocabulary: str) -> Automaton:
    """From the text of a byte-level BPE vocabulary file (JSON)."""
    read = json.loads(vocabulary)
    return Automaton(read["model"], read["added_tokens"])


ENCODED = StructType([StructField("n_tokens", LongType()), StructField("ids", BinaryType()), StructField("decoded", BinaryType())])
DIGESTS = StructType([StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())])


def encode_texts(docs: DataFrame, vocabulary: str, digests: bool = False, keep_text: bool = False) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, any more): ``document``, the
    row as a struct (with its text if ``keep_text``), n_tokens, ids (packed as
    little-endian unsigned 32-bit numbers) and decoded, the text that the ids
    give; with ``digests`` the SHA-256 of ids and decoded text in their place.

    ``vocabulary`` is the text of a vocabulary file.  A null text is empty and
    has no tokens.  Rows may repeat."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # of fixed size

    def start():
        automaton = load_automaton(shared.value)

        def work(texts: list[bytes]):
            for text in texts:
                ids = automaton.encode(text.decode("utf-8", "replace"))
                decoded = automaton.decode(ids)
                yield (len(ids) // 4, sha256(ids).hexdigest(), sha256(decoded).hexdigest()) if digests else (len(ids) // 4, ids, decoded)

        return work

    return map_texts(docs, DIGESTS if digests else ENCODED, start, keep_text)


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document of the corpus, with digests of its token ids and of the text they decode to."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, read_vocabulary(), digests=True).select("document.doc_id", *DIGESTS.names)
