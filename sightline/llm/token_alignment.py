"""How the tokens of two tokenizers correspond, over a whole corpus.

A text is tokenised twice, in full.  Where tokens of both end at the same byte,
the text is cut, so that each group of tokens on one side spells the same bytes
as its counterpart on the other; all tokens of a group are linked.

Most texts repeat their words, and both tokenizers mark the start of a word with
a space.  Places where marked tokens of both begin, after ends that are checked
to be shared, part a text into windows of a word or so.  What a window holds
depends on its token ids alone and is worked out once per pair of id tuples.

How many documents hold a linked pair of ids is counted over the corpus.  Texts
are read in chunks: a chunk numbers its own pairs, only their numbers of
documents meet those of other chunks, and the counts come back to the chunk.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from sightline.llm.bpe import byte_characters
from sightline.operators.materialize import write_through

BYTE_VOCABULARY, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: The words before tokenization: contractions, letters, digits, other signs, white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of text that make a chunk; a longer text is a chunk of its own.
CHUNK_BYTES = 2_000_000
#: Windows kept per worker; beyond that they are worked out anew.
KEPT_WINDOWS = 400_000

COUNTED = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class Side:
    """The tokens of one tokenizer: how to encode a text, and the bytes of each id."""

    def __init__(self, encode: Callable[[str], np.ndarray | list[int]], labels: list[bytes]):
        self.encode, self.labels = encode, labels
        self.sizes = np.array([len(label) for label in labels], np.int64)
        self.marked = np.array([label[:1] == b" " for label in labels])


def byte_side(vocabulary: str) -> Side:
    """From the text of a byte-level BPE vocabulary file whose ids follow the
    order of its merges; texts get a space in front, special tokens' names in
    them are plain text."""
    import json

    import tiktoken

    characters, read = byte_characters(), json.loads(vocabulary)
    special = {t["content"] for t in read["added_tokens"]}
    ids = {bytes(map(characters.__getitem__, t)): i for t, i in read["model"]["vocab"].items() if t not in special}
    coder = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ids, special_tokens={})
    labels = [b""] * (max(ids.values()) + 1)
    for label, i in ids.items():
        labels[i] = label
    return Side(lambda text: coder.encode_to_numpy(f" {text}", disallowed_special=()), labels)


def piece_side(model: bytes) -> Side:
    """From a sentence piece model, which puts a space in front of texts by itself."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    ids = range(pieces.get_piece_size())
    labels = [bytes([int(pieces.id_to_piece(k)[1:-1], 16)]) if pieces.is_byte(k) else pieces.id_to_piece(k).replace("▁", " ").encode() for k in ids]
    return Side(pieces.encode, labels)


class Windows(dict):
    """Numbers of windows by their two packed id tuples.  Once ``work_out`` has
    dealt with new ones, a window's number leads to its groups written out
    (``texts``), how many they are (``groups``), and from ``starts`` on to the
    numbers of its linked pairs of ids (``pairs``) and how often each is linked
    (``links``).  ``numbers`` has the pairs in the order of their numbers."""

    def __init__(self, a: Side, b: Side):
        self.sides = a, b
        ids_a, ids_b = range(len(a.labels)), range(len(b.labels))
        self.names = [f"{i}{sign}" for ids, signs in ((ids_a, ",|"), (ids_b, ",;")) for sign in signs for i in ids]
        self.empty()

    def empty(self) -> None:
        self.clear()
        self.new: list[tuple[bytes, bytes]] = []
        self.numbers: dict[int, int] = {}
        self.texts: list[str] = []
        self.groups, self.starts, self.pairs, self.links = array("q"), array("q", [0]), array("q"), array("q")

    def __missing__(self, key: tuple[bytes, bytes]) -> int:
        self.new.append(key)
        self[key] = number = len(self)
        return number

    def work_out(self) -> None:
        """Groups and links of all new windows at once."""
        keys, self.new = self.new, []
        if not keys:
            return
        ids = [np.frombuffer(b"".join(side), np.int32).astype(np.int64) for side in zip(*keys, strict=True)]
        ends = [np.cumsum(side.sizes[i]) for side, i in zip(self.sides, ids, strict=True)]
        cuts = np.intersect1d(*ends, assume_unique=True)
        last = ends[0][np.cumsum([len(a) // 4 for a, _ in keys]) - 1]
        window = np.searchsorted(last, cuts)  # of each group
        group = [np.searchsorted(cuts, e) for e in ends]
        # every id of one side of a group with every id of the other, counted where they repeat
        (held_a, times_a), (held_b, times_b) = (np.unique(g << 32 | i, return_counts=True) for g, i in zip(group, ids, strict=True))
        partners = np.bincount(held_b >> 32, minlength=len(cuts))
        n = partners[held_a >> 32]
        other = spans((np.cumsum(partners) - partners)[held_a >> 32], n)
        pairs, place = np.unique((np.repeat(held_a, n) & 0xFFFFFFFF) << 32 | held_b[other] & 0xFFFFFFFF, return_inverse=True)
        numbers = [self.numbers.setdefault(pair, len(self.numbers)) for pair in pairs.tolist()]
        self.pairs.frombytes(np.array(numbers, np.int64)[place].tobytes())
        self.links.frombytes((np.repeat(times_a, n) * times_b[other]).astype(np.int64).tobytes())
        sizes = np.bincount(np.repeat(window[held_a >> 32], n), minlength=len(keys))
        self.starts.frombytes((self.starts[-1] + np.cumsum(sizes)).astype(np.int64).tobytes())
        self.groups.frombytes(np.bincount(window, minlength=len(keys)).astype(np.int64).tobytes())
        # the last token of a side of a group has another sign behind it
        closing = [np.diff(g, append=-1) != 0 for g in group]
        size_a, size_b = (len(side.labels) for side in self.sides)
        named = np.concatenate([ids[0] + size_a * closing[0], 2 * size_a + ids[1] + size_b * closing[1]])
        order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        names = list(map(self.names.__getitem__, named[order].tolist()))
        bounds = np.cumsum([0, *((len(a) + len(b)) // 4 for a, b in keys)]).tolist()
        self.texts += ["".join(names[i:j]) for i, j in zip(bounds, bounds[1:], strict=False)]


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the spans that begin at ``starts``."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def window_numbers(a: np.ndarray, b: list[int], text: bytes, sides: tuple[Side, Side], windows: Windows) -> list[int] | None:
    """The windows that make up a text, or None where the pieces (``b``) don't
    spell it; byte-level tokens always do."""
    if b"".join(map(sides[1].labels.__getitem__, b)) != text:
        return None
    packed, cuts = [], []
    for side, ids in zip(sides, (a, b), strict=True):
        ids = np.array(ids, np.int32)
        marked = np.flatnonzero(side.marked[ids])
        starts = np.cumsum(side.sizes[ids]) - side.sizes[ids]
        packed.append(ids.tobytes())
        cuts.append((starts[marked], 4 * marked))
    # a start shared by marked tokens is an end shared by those before them
    (starts_a, bounds_a), (starts_b, bounds_b) = cuts
    at_b = np.minimum(np.searchsorted(starts_b, starts_a), len(starts_b) - 1)
    shared = starts_b[at_b] == starts_a
    bounds_a, bounds_b = bounds_a[shared].tolist(), bounds_b[at_b[shared]].tolist()
    parts = [map(ids.__getitem__, map(slice, bounds, [*bounds[1:], len(ids)])) for ids, bounds in zip(packed, (bounds_a, bounds_b), strict=True)]
    return list(map(windows.__getitem__, zip(*parts, strict=True)))


def align_chunk(texts: list[bytes], sides: tuple[Side, Side], windows: Windows) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """Per text its counts, the digest of its groups, and the numbers of its
    pairs in the chunk with how often each is linked; then the chunk's pairs and
    the number of texts that hold each."""
    if len(windows) > KEPT_WINDOWS:
        windows.empty()
    found, counts = [], []
    for text in texts:
        read = text.decode("utf-8", "replace")
        a, b = (side.encode(read) for side in sides) if text else ([], [])
        numbers = window_numbers(a, b, b" " + text, sides, windows) if text else None
        found.append(np.array(numbers or [], np.int64))
        counts.append((len(a), len(b)) if numbers else (0, 0))
    windows.work_out()
    starts, pairs, links, groups = (np.frombuffer(c, np.int64) for c in (windows.starts, windows.pairs, windows.links, windows.groups))
    rows, holders = [], np.zeros(len(windows.numbers), np.int64)
    for (n_a, n_b), mine in zip(counts, found, strict=True):
        places = spans(starts[mine], starts[mine + 1] - starts[mine])
        held, place = np.unique(pairs[places], return_inverse=True)
        times = np.bincount(place, links[places], len(held)).astype(np.int64)
        holders[held] += 1
        spelled = "".join(map(windows.texts.__getitem__, mine.tolist()))[:-1]
        digest = sha256(spelled.encode()).hexdigest() if spelled else ""
        rows.append((n_a, n_b, int(groups[mine].sum()), int(times.sum()), digest, held, times.astype("<i8").tobytes()))
    used = np.flatnonzero(holders)
    number = np.cumsum(holders > 0) - 1
    rows = [(*row[:5], number[row[5]].astype("<i4").tobytes(), row[6]) for row in rows]
    return rows, np.fromiter(windows.numbers, np.int64, len(holders))[used], holders[used]


CHUNKED = [
    *[StructField(name, LongType()) for name in COUNTED[:4]],
    StructField("groups_sha256", StringType()),
    StructField("numbers", BinaryType()),
    StructField("times", BinaryType()),
    StructField("chunk", StringType()),
    # both given with the first text of a chunk only
    StructField("pairs", ArrayType(LongType())),
    StructField("holders", ArrayType(IntegerType())),
]


def align_documents(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """The chunks of ``docs``: one row per row, with ``document``, the row as a
    struct without its text, and the fields of CHUNKED."""
    kept = [f for f in docs.schema.fields if f.name != "text"]
    schema = StructType([StructField("document", StructType(kept), False), *CHUNKED])
    target = to_arrow_schema(schema)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))  # of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from uuid import uuid4

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has given all cores their tasks
        sides = byte_side(shared.value[0]), piece_side(shared.value[1])
        windows = Windows(*sides)
        for batch in batches:
            rows = batch.column(0)
            texts = rows.field("text").cast(pa.binary())
            sizes = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False))
            bounds = [*np.flatnonzero(np.diff(sizes // CHUNK_BYTES, prepend=0)).tolist(), len(texts)]
            for start, end in zip([0, *bounds], bounds, strict=False):
                if start < end:
                    aligned, pairs, holders = align_chunk([t or b"" for t in texts[start:end].to_pylist()], sides, windows)
                    extra = [(uuid4().hex, None, None)] * (end - start)
                    extra[0] = (extra[0][0], pairs, holders.astype(np.int32))
                    part = rows.slice(start, end - start)
                    document = pa.StructArray.from_arrays([part.field(f.name) for f in kept], fields=list(target.field(0).type))
                    columns = zip(*(a + e for a, e in zip(aligned, extra, strict=True)), strict=True)
                    yield pa.RecordBatch.from_arrays([document, *(pa.array(c, target.field(k + 1).type) for k, c in enumerate(columns))], schema=target)

    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document")).mapInArrow(run, schema)


def aligned_tokens(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, any more): ``document``, the
    row as a struct without its text, how many tokens of either side, groups
    and links it has, for how many links no other link of the same first id is
    in more documents (n_best), the sum of its links' numbers of documents, and
    the digest of its groups.

    ``vocabulary`` is the text of a byte-level BPE vocabulary file, ``model`` a
    sentence piece model.  A text that is null or empty, or that one side
    doesn't spell byte by byte, has no tokens.  Rows that repeat count as
    documents of their own."""
    chunks = write_through(align_documents(docs, vocabulary, model), "aligned-chunks")
    own = chunks.where("pairs IS NOT NULL").select("chunk", F.posexplode(F.arrays_zip("pairs", "holders")).alias("number", "held"))
    own = own.select("chunk", "number", F.col("held.pairs").alias("pair"), F.col("held.holders").alias("holders"))
    # an id has at most as many partners as the other vocabulary has tokens
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = own.groupBy("pair").agg(F.sum("holders").alias("n")).select("pair", "n", (F.col("n") == most).alias("best"))
    counted = own.select(F.col("chunk").alias("home"), "number", "pair").join(counts, "pair").select("home", "number", "n", "best")
    schema = StructType([chunks.schema["document"], *[StructField(name, LongType()) for name in COUNTED], StructField("groups_sha256", StringType())])
    target = to_arrow_schema(schema)

    def add_up(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        order = np.argsort(pairs["number"].to_numpy())
        n, best = (pairs[c].to_numpy()[order].astype(np.int64) for c in ("n", "best"))
        sums = []
        for numbers, times in zip(texts["numbers"].to_pylist(), texts["times"].to_pylist(), strict=True):
            numbers, times = np.frombuffer(numbers, "<i4"), np.frombuffer(times, "<i8")
            sums.append((int(best[numbers] @ times), int(n[numbers] @ times)))
        n_best, count_sum = (pa.array(c, pa.int64()) for c in zip(*sums, strict=True))
        columns = {name: texts[name] for name in texts.column_names} | {"n_best": n_best, "count_sum": count_sum}
        return pa.table([columns[f.name] for f in target], schema=target)

    texts = chunks.drop("pairs", "holders")
    return texts.groupBy("chunk").cogroup(counted.groupBy("home")).applyInArrow(add_up, schema)


def read_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """Both vocabulary files in ``folder``, by default the one named by TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as file, open(os.path.join(folder, PIECE_MODEL), "rb") as model:
        return file.read(), model.read()


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token alignment of every document of the corpus."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return aligned_tokens(docs, *read_tokenizers()).select("document.doc_id", *COUNTED, "groups_sha256")
