"""Finds benchmark questions and answers inside corpus documents.

A *window* is ten consecutive words of a benchmark item; an item with fewer
words is one window.  All windows form one Aho-Corasick automaton, which reads
each document once.  Documents and items are compared as words of letters and
digits, A-Z lower-cased; each hit is mapped back to its place in the text.

The automaton is built in each Python worker from the item texts.  These are
sent in blocks of at most ``BLOCK_BYTES``: one block, and one pass over the
corpus, for usual benchmarks, and one more pass for every further block.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from sightline.llm.texts import map_texts

WINDOW_WORDS = 10
#: An automaton has about ten nodes for each byte of the items.
BLOCK_BYTES = 400_000

#: Every ASCII byte but letters and digits parts words; bytes of longer characters belong to them.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])
FOUND = StructType(
    [StructField("n_words", LongType()), StructField("words_hit", ArrayType(SPAN)), StructField("items", ArrayType(LongType())), StructField("spans", ArrayType(SPAN))]
)


def automaton(items: list[tuple[int, bytes]], width: int):
    """Its values are the number of words of a window and the items that have it."""
    import ahocorasick

    windows: dict[bytes, set[int]] = {}
    for item_id, text in items:
        words = text.translate(WORD_BYTES).split()
        for k in range(max(1, len(words) - width + 1) if words else 0):
            windows.setdefault(b" ".join(words[k : k + width]), set()).add(item_id)
    built = ahocorasick.Automaton()
    for window, holders in windows.items():
        built.add_word(f" {window.decode('latin-1')} ", (window.count(b" ") + 1, holders))
    built.make_automaton()
    return built


def stretches(flags: np.ndarray) -> np.ndarray:
    """Start and end of each run of set flags."""
    return np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)


def scan(text: bytes, windows) -> tuple:
    """The fields of ``FOUND``: word and character ranges of hits are half open."""
    plain = text.translate(WORD_BYTES)
    words = plain.split()
    if not words or not len(windows):
        return len(words), [], [], []
    joined = f" {b' '.join(words).decode('latin-1')} "
    hit, items, word, read = np.zeros(len(words), bool), set(), 0, 1
    for end, (width, holders) in windows.iter(joined):
        word += joined.count(" ", read, end + 1)  # words that end here or before
        read = end + 1
        hit[word - width : word] = True
        items |= holders
    if not hit.any():
        return len(words), [], [], []
    runs = stretches(hit)
    places = stretches(np.frombuffer(plain, np.uint8) != 32)
    chars = np.concatenate([[0], np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)])
    spans = [(int(chars[places[a, 0]]), int(chars[places[b - 1, 1]])) for a, b in runs]
    return len(words), [(int(a), int(b)) for a, b in runs], sorted(items - {None}), spans


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES, keep_text: bool = False) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, any more): ``document``, the
    row as a struct (with its text if ``keep_text``), n_words, n_hit (words
    inside a window), items (ids of the items found, ascending) and spans
    (places of the hits in the text, in characters).

    Null texts have no words.  Items (item_id, text) without words are never
    found; words of items without an id are hit, but no item is named for them.
    Rows may repeat on either side."""
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // block_bytes)
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    rows, hits = docs, []
    for k in range(blocks):
        held = [(r.item_id, bytes(r.text)) for r in items.where(block == k).collect()]
        last = k == blocks - 1

        def start(held=held):
            windows = automaton(held, width)
            return lambda texts: (scan(t, windows) for t in texts)

        found = map_texts(rows, FOUND, start, keep_text or not last)
        if not last:  # the next pass reads the same texts and carries what this one found
            name = f"_found_{k}"
            hits.append(name)
            rows = found.select("document.*", F.struct("words_hit", "items", "spans").alias(name))
    fields = [f"document.{c}" for c in docs.columns if keep_text or c != "text"]
    every = lambda field: F.array_sort(F.array_distinct(F.concat(F.col(field), *[F.col(f"document.{h}.{field}") for h in hits])))
    ordered = every("words_hit")
    start_state = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(0).cast("long").alias("end"))
    n_hit = F.aggregate(
        ordered, start_state,
        lambda s, r: F.struct((s["covered"] + F.greatest(F.lit(0), r["end"] - F.greatest(r["start"], s["end"]))).alias("covered"), F.greatest(s["end"], r["end"]).alias("end")),
    )["covered"]
    return found.select(F.struct(*fields).alias("document"), "n_words", n_hit.alias("n_hit"), every("items").alias("items"), every("spans").alias("spans"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much benchmark text each document of the corpus holds, and of which items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_text(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "document.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(items.cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
