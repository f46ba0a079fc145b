"""Byte-pair encoding of texts by merge ranks, and decoding, as table queries.

A rank file lists tokens in the order in which they were merged.  Each task
turns it into a merge table (pair of tokens, merged token) in an
in-memory database of its own, and encodes there all words that it hasn't met:

* A word is a set of rows, one for each token at its position.  A recursive
  query joins neighbouring rows with the merge table and contracts the pair of
  least rank, the leftmost first, until no pair of the word is in the table.
* All places of that pair in a word contract in one step, which changes nothing
  as long as no merge that goes on from the new token ranks before it.  For the
  few tokens where one does, only the leftmost pair contracts.
* Decoding joins token rows with the vocabulary and strings their bytes
  together in the order of their positions.

Spark spreads the texts; a task holds the words of a few megabytes of text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sightline.llm.bpe import DIGESTS, ENCODED, WORDS
from sightline.llm.texts import map_texts

RANKS = "byte_bpe_multi_50k.tiktoken"
#: Bytes of text encoded at once, and bytes of words in one recursive query.
STRETCH_BYTES, QUERY_BYTES = 4_000_000, 500_000
#: Words kept per worker; beyond that the table of words is filled anew.
KEPT_WORDS = 500_000
#: Contractions a word goes through in one query; longer words take several, so that old steps don't pile up.
STEPS = 16

#: ``tame``: no merge that has the new token as a part ranks before it.
MERGES_SQL = """
CREATE TABLE merges AS
WITH cuts AS (SELECT id, label, unnest(range(1, length(label))) AS cut FROM vocabulary),
     pairs AS (
        SELECT l.id AS a, r.id AS b, l.id::BIGINT << 32 | r.id AS pair, cuts.id AS merged
        FROM cuts JOIN vocabulary l ON l.label = left(cuts.label, cut) JOIN vocabulary r ON r.label = substr(cuts.label, cut + 1)),
     wild AS (SELECT a AS merged FROM pairs WHERE merged < a UNION SELECT b FROM pairs WHERE merged < b)
SELECT pair, merged, merged NOT IN (FROM wild) AS tame FROM pairs
"""

#: Positions count on from word to word with one left out between them, so that words never touch.
CONTRACT_SQL = """
WITH RECURSIVE steps(word, step, pos, size, token) AS (
    SELECT word, 0, pos, size, token FROM started
    UNION ALL (
    WITH pairs AS (
            SELECT t.word, t.pos, t.size, t.size + n.size AS longer, t.token = n.token AS twins, m.merged, m.tame
            FROM steps t JOIN steps n ON n.pos = t.pos + t.size JOIN merges m ON m.pair = t.token::BIGINT << 32 | n.token),
        least AS (SELECT word, min(merged::BIGINT << 32 | pos) AS least FROM pairs GROUP BY word),
        hits AS (
            SELECT p.* FROM pairs p JOIN least l ON l.word = p.word
            AND p.merged = l.least >> 32 AND (p.tame OR p.pos = l.least & 4294967295)),
        -- pairs of twin tokens may overlap: in a run of them every other one contracts
        runs AS (SELECT *, pos - size * row_number() OVER (PARTITION BY word ORDER BY pos) AS run FROM hits WHERE twins),
        contracted AS (
            SELECT pos, size, longer, merged FROM hits WHERE NOT twins
            UNION ALL
            SELECT pos, size, longer, merged FROM runs QUALIFY row_number() OVER (PARTITION BY word, run ORDER BY pos) % 2 = 1),
        changes AS (
            SELECT pos, longer AS size, merged AS token FROM contracted
            UNION ALL SELECT pos + size, 0, NULL FROM contracted)
    SELECT s.word, s.step + 1, s.pos, coalesce(c.size, s.size), coalesce(c.token, s.token)
    FROM steps s SEMI JOIN least l ON l.word = s.word LEFT JOIN changes c ON c.pos = s.pos
    WHERE s.step < {steps} AND c.size IS DISTINCT FROM 0))
SELECT word, step, pos, size, token FROM steps SEMI JOIN (SELECT word, max(step) AS step FROM steps GROUP BY word) USING (word, step)
ORDER BY pos
"""

DECODE_SQL = """
SELECT text, string_agg(label, '' ORDER BY pos) AS label FROM tokens JOIN vocabulary USING (id) GROUP BY text
"""


def read_ranks(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS), encoding="ascii") as file:
        return file.read()


class RankCoder:
    """Encodes and decodes with the tokens of a rank file, given as text."""

    def __init__(self, ranks: str):
        import duckdb
        import regex

        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        self.bytes = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(WORDS).findall
        self.known: dict[str, bytes] = {}
        self.database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        # bytes are written as the characters U+0000 to U+00FF
        self.read("vocabulary_file", id=pa.array(self.ids.values(), pa.int32()), label=pa.array(t.decode("latin-1") for t in self.ids))
        self.database.execute("CREATE TABLE vocabulary AS FROM vocabulary_file")
        self.database.execute(MERGES_SQL)

    def read(self, name: str, **columns) -> None:
        self.database.register(name, pa.table(columns))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text, packed as little-endian 32-bit numbers."""
        words = [self.split(text) for text in texts]
        distinct = set().union(*words)
        new = distinct - self.known.keys()
        if len(self.known) + len(new) > KEPT_WORDS:
            self.known.clear()
            new = distinct
        self.learn(sorted(new))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]

    def learn(self, words: list[str]) -> None:
        """Adds words to those known: a token by itself, any other by contraction."""
        waiting, size = [], 0
        for word in words:
            spelled = word.encode()
            token = self.ids.get(spelled)
            if token is not None:
                self.known[word] = token.to_bytes(4, "little")
                continue
            waiting.append((word, spelled))
            size += len(spelled)
            if size >= QUERY_BYTES:
                self.contract(waiting)
                waiting, size = [], 0
        if waiting:
            self.contract(waiting)

    def contract(self, words: list[tuple[str, bytes]]) -> None:
        sizes = np.array([len(spelled) for _, spelled in words])
        token = self.bytes[np.frombuffer(b"".join(spelled for _, spelled in words), np.uint8)]
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        pos = np.arange(len(token), dtype=np.int32) + word
        rows = {"word": word, "pos": pos, "size": np.ones(len(token), np.int32), "token": token}
        while len(rows["word"]):
            self.read("started", **rows)
            rows = self.database.sql(CONTRACT_SQL.format(steps=STEPS)).fetchnumpy()
            going_on = rows.pop("step") == STEPS
            word, token = rows["word"][~going_on], rows["token"][~going_on].astype("<u4")
            starts = np.flatnonzero(np.diff(word, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(word)], strict=False):
                self.known[words[word[start]][0]] = token[start:end].tobytes()
            rows = {name: column[going_on] for name, column in rows.items()}

    def decode(self, texts: list[bytes]) -> list[bytes]:
        """The bytes that packed token ids of texts stand for."""
        sizes = [len(ids) // 4 for ids in texts]
        ids = np.frombuffer(b"".join(texts), "<u4").astype(np.int32)
        self.read("tokens", text=np.repeat(np.arange(len(texts), dtype=np.int32), sizes), pos=np.arange(len(ids)), id=ids)
        found = dict(self.database.sql(DECODE_SQL).fetchall())
        return [found.get(k, "").encode("latin-1") for k in range(len(texts))]


def stretches(texts: list[bytes]) -> Iterator[list[str]]:
    """The texts in groups of about STRETCH_BYTES; a longer text is a group of its own."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > STRETCH_BYTES:
            yield group
            group, size = [], 0
        group.append(text.decode("utf-8", "replace"))
        size += len(text)
    if group:
        yield group


def encode_by_rank(docs: DataFrame, ranks: str, digests: bool = False, keep_text: bool = False) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, any more): ``document``, the
    row as a struct (with its text if ``keep_text``), n_tokens, ids (packed as
    little-endian unsigned 32-bit numbers) and decoded, the bytes that the ids
    give; with ``digests`` the SHA-256 of ids and decoded bytes in their place.

    ``ranks`` is the text of a rank file.  Special tokens' names are plain text.
    A null text is empty and has no tokens.  Rows may repeat."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # of fixed size

    def start():
        coder = RankCoder(shared.value)

        def work(texts: list[bytes]):
            for group in stretches(texts):
                encoded = coder.encode(group)
                for ids, decoded in zip(encoded, coder.decode(encoded), strict=True):
                    yield (len(ids) // 4, sha256(ids).hexdigest(), sha256(decoded).hexdigest()) if digests else (len(ids) // 4, ids, decoded)

        return work

    return map_texts(docs, DIGESTS if digests else ENCODED, start, keep_text)


def rank_tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document of the corpus by the multilingual rank file, with digests of ids and decoded text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_by_rank(docs, read_ranks(), digests=True).select("document.doc_id", *DIGESTS.names)
