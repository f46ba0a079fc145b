"""Removes passages that an earlier document already has.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id.  Suffix arrays find these strings.  To keep arrays
small and to bring equal strings together, texts are first cut by content:

1. Every string of ``length`` bytes is assigned the least hash among the
   16-byte pieces inside it.  Neighbouring strings mostly share it, and such a
   stretch of neighbours is a *block*.  Equal strings have the same hash in
   whatever document they are, so a hash that occurs once has no repeats.
2. Blocks meet by hash.  Where whole blocks are equal, all but those in the
   smallest document are repeats; each task settles its own copies before
   anything is shuffled.  One copy goes on if other blocks share its hash.
3. The text of these is fetched and spread over shards by the hash.  Each shard
   is a string with a suffix array, in which equal strings stand side by side;
   permuted common prefixes tell where they begin and end.
4. Each document loses the bytes that its repeated strings cover.

All sizes follow the bytes of the corpus: the number of groups grows, their
size doesn't.  A hash shared by more than ``HOT_BLOCKS`` blocks is split into
its single strings, which are spread by their own content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.suffix_array import repeats_one_before, suffix_array, words_at
from sightline.operators.materialize import write_through

LENGTH = 50
PIECE = 16
#: Bytes of text that a group of blocks, a group of documents and a shard stand for.
GROUP_BYTES, SHARD_BYTES = 12_000_000, 3_000_000
#: Text read at once, and blocks that a task gathers before it passes them on.
STRETCH_BYTES, GATHERED_BLOCKS = 1 << 20, 750_000
HOT_BLOCKS = 20_000
NO_ID = -(2**63)
#: Documents are dealt by the remainder of their id by this prime, and then by the number of groups.
SPREAD = 1_000_003

ODD = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]
BLOCK = np.dtype([("hash", "<u8"), ("content", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("count", "<i4")])


def packed(blocks: np.ndarray) -> bytes:
    """Rows as bytes, all first bytes first, which compresses well."""
    return np.ascontiguousarray(blocks.view(np.uint8).reshape(len(blocks), -1).T).tobytes()


def unpacked(parts: list[bytes]) -> np.ndarray:
    rows = [np.frombuffer(p, np.uint8).reshape(BLOCK.itemsize, -1).T for p in parts]
    return np.ascontiguousarray(np.concatenate(rows)).view(BLOCK).ravel() if rows else np.empty(0, BLOCK)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Of an odd number and of its inverse, modulo 2**64."""
    base = int(ODD[2]) | 1
    up = lambda b: np.cumprod(np.append(np.ones(1, np.uint64), np.full(n - 1, b, np.uint64)))
    return up(base), up(pow(base, -1, 2**64))


def blocks_of(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int, table: tuple) -> tuple[np.ndarray, np.ndarray]:
    """The blocks of documents that lie one after another in ``text``, with
    starts counted from the first byte, and the document of each."""
    none = np.empty(0, BLOCK), np.empty(0, np.int64)
    if len(text) < length:
        return none
    words = words_at(text)
    mixed = words[: len(text) - PIECE + 1] * ODD[0] + words[8 : len(text) - PIECE + 9] * ODD[1]
    mixed ^= mixed >> np.uint64(32)
    mixed *= ODD[1]
    mixed ^= mixed >> np.uint64(29)
    least, width, wanted = mixed, 1, length - PIECE + 1
    while width < wanted:
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    first = np.zeros(len(least), bool)
    first[0] = True
    np.not_equal(least[1:], least[:-1], out=first[1:])
    first[starts[starts < len(least)]] = True
    start = np.flatnonzero(first)
    doc = np.searchsorted(starts, start, "right") - 1
    end = np.minimum(np.append(start[1:], len(least)), ends[doc] - length + 1)
    kept = end > start
    start, end, doc = start[kept], end[kept], doc[kept]
    if not len(start):
        return none
    summed = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * table[0][: len(mixed)])])
    blocks = np.empty(len(start), BLOCK)
    blocks["hash"], blocks["start"], blocks["count"] = least[start], start, end - start
    blocks["content"] = (summed[end + length - PIECE] - summed[start]) * table[1][start] + (end - start).astype(np.uint64)
    return blocks, doc


def batch_blocks(ids: np.ndarray, texts: pa.Array, length: int, table: tuple, stretch: int) -> Iterator[np.ndarray]:
    """The blocks of a batch of documents, some stretch of text at a time."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    begin = 0
    while begin < len(ids):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + stretch, "right")) - 1)
        low, high = int(offsets[begin]), int(offsets[end])
        for at in range(low, high, stretch):  # more than once for a long document only
            stop = min(high, at + stretch + length - 1)
            bounds = np.clip(offsets[begin : end + 1], at, stop) - at if at == low else np.array([0, stop - at])
            blocks, doc = blocks_of(data[at:stop], bounds[:-1], bounds[1:], length, table)
            blocks["doc"] = ids[begin:end][doc]
            blocks["start"] -= (offsets[begin:end][doc] - at).astype(np.int32)
            yield blocks
        begin = end


def settle(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of equal blocks, those in the smallest document, and the others, which are repeats."""
    blocks = blocks[np.lexsort((blocks["doc"], blocks["content"], blocks["hash"]))]
    new = np.append(True, (blocks["hash"][1:] != blocks["hash"][:-1]) | (blocks["content"][1:] != blocks["content"][:-1]))[: len(blocks)]
    smallest = blocks["doc"][np.maximum.accumulate(np.where(new, np.arange(len(blocks)), 0))]
    return blocks[blocks["doc"] == smallest], blocks[blocks["doc"] != smallest]


def by_group(kind: str, keys: np.ndarray, blocks: np.ndarray) -> Iterator[tuple[str, int, bytes]]:
    order = np.argsort(keys, kind="stable")
    keys, blocks = keys[order], blocks[order]
    cuts = np.flatnonzero(np.diff(keys)) + 1
    for part in np.split(np.arange(len(keys)), cuts):
        if len(part):
            yield kind, int(keys[part[0]]), packed(blocks[part])


def doc_group(ids: np.ndarray, groups: int) -> np.ndarray:
    return ids % SPREAD % groups


def shared_hashes(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The blocks whose hash occurs in several documents, and how many have it."""
    blocks = blocks[np.argsort(blocks["hash"], kind="stable")]
    new = np.flatnonzero(np.append(True, blocks["hash"][1:] != blocks["hash"][:-1])[: len(blocks)])
    if not len(new):
        return blocks, new
    number = np.diff(np.append(new, len(blocks)))
    several = np.minimum.reduceat(blocks["doc"], new) < np.maximum.reduceat(blocks["doc"], new)
    return blocks[np.repeat(several, number)], np.repeat(number, number)[np.repeat(several, number)]


def shard_repeats(blocks: np.ndarray, texts: list[bytes], length: int) -> np.ndarray:
    """The strings that start in a smaller document too, as blocks without a hash.
    ``texts`` are the bytes that each block's strings cover."""
    text = np.frombuffer(b"".join(texts), np.uint8)
    sizes = blocks["count"].astype(np.int64) + length - 1
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(blocks), dtype=np.int32), sizes)
    valid = np.arange(len(text)) - begins[owner] < blocks["count"][owner]
    order = suffix_array(text, length)
    shared = repeats_one_before(text, order, length)[order]
    group = np.cumsum(~shared) - 1
    order, group = order[valid[order]], group[valid[order]]
    doc = blocks["doc"][owner[order]]
    smallest = np.full(group[-1] + 1, np.iinfo(np.int64).max)
    first = np.flatnonzero(np.append(True, np.diff(group) != 0))
    smallest[group[first]] = np.minimum.reduceat(doc, first)
    repeated = np.sort(order[doc > smallest[group]])
    run = np.flatnonzero(np.append(True, (np.diff(repeated) != 1) | (np.diff(owner[repeated]) != 0))[: len(repeated)])
    found = np.zeros(len(run), BLOCK)
    source = owner[repeated[run]]
    found["doc"] = blocks["doc"][source]
    found["start"] = blocks["start"][source] + repeated[run] - begins[source]
    found["count"] = np.diff(np.append(run, len(repeated)))
    return found


def kept_bytes(text: bytes, blocks: np.ndarray, length: int) -> tuple[int, int, bytes]:
    """Bytes removed, the number of runs they form, and what stays."""
    covered = np.zeros(len(text) + 1, np.int64)
    np.add.at(covered, np.minimum(blocks["start"], len(text)), 1)
    np.add.at(covered, np.minimum(blocks["start"].astype(np.int64) + blocks["count"] + length - 1, len(text)), -1)
    gone = np.cumsum(covered[:-1]) > 0
    runs = int((np.diff(gone.astype(np.int8), prepend=0) > 0).sum())
    return int(gone.sum()), runs, np.frombuffer(text, np.uint8)[~gone].tobytes()


def drop_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, any more): doc_id, n_bytes,
    n_removed, n_spans (runs of removed bytes) and kept, the remaining bytes.
    Cuts may split a character, so these are bytes, not text.

    A null text is empty.  Repeats inside one document stay.  Rows without an
    id stay whole and make no others repeats; rows that share an id count as
    one document and should be equal.  ``length`` is at least 24."""
    doc = F.coalesce(docs["doc_id"], F.lit(NO_ID))
    rows = docs.select(doc.alias("doc"), F.coalesce(docs["text"], F.lit("")).cast("binary").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, shards = total // GROUP_BYTES + 1, total // SHARD_BYTES + 1
    stretch, schema = STRETCH_BYTES, "kind string, key long, blocks binary"
    names = schema.replace(",", "").split()[::2]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held, number = powers(stretch + length), [], 0

        def passed_on() -> Iterator[pa.RecordBatch]:
            mine, repeats = settle(np.concatenate(held))
            for out in (by_group("met", (mine["hash"] % np.uint64(groups)).astype(np.int64), mine), by_group("repeat", doc_group(repeats["doc"], groups), repeats)):
                if found := list(out):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.string(), pa.int64(), pa.binary()), strict=True)], names)

        for batch in batches:
            for blocks in batch_blocks(batch.column(0).to_numpy(zero_copy_only=False), batch.column(1), length, table, stretch):
                held.append(blocks)
                number += len(blocks)
                if number >= GATHERED_BLOCKS:
                    yield from passed_on()
                    held, number = [], 0
        if number:
            yield from passed_on()

    def meet(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        blocks = unpacked(list(rows["blocks"]))
        if key[0] == "repeat":
            return pd.DataFrame([("repeat", key[1], packed(blocks))], columns=names)
        asked, repeats = settle(shared_hashes(blocks)[0])
        asked, sharing = shared_hashes(asked)
        hot = sharing > HOT_BLOCKS
        out = [*by_group("repeat", doc_group(repeats["doc"], groups), repeats)]
        for kind, some in (("asked", asked[~hot]), ("hot", asked[hot])):
            out += by_group(kind, doc_group(some["doc"], groups), some)
        return pd.DataFrame(out, columns=names)

    with_id = rows.where(F.col("doc") != NO_ID)
    met = write_through(with_id.mapInArrow(cut, schema).groupBy("kind", "key").applyInPandas(meet, schema), "passage-blocks")

    def fetch(held: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        texts, out = dict(zip(held["doc"], held["text"], strict=True)), []
        for kind, parts in wanted.groupby("kind")["blocks"]:
            blocks = unpacked(list(parts))
            if kind == "hot":  # single strings
                number = blocks["count"]
                blocks = np.repeat(blocks, number)
                blocks["start"] += (np.arange(len(blocks)) - np.repeat(np.cumsum(number) - number, number)).astype(np.int32)
                blocks["count"] = 1
            text_of = lambda rows: [texts[d][s : s + c + length - 1] for d, s, c in zip(rows["doc"].tolist(), rows["start"].tolist(), rows["count"].tolist(), strict=True)]
            if kind == "hot":  # they are spread by their own bytes, and copies are settled here
                own = np.array([*text_of(blocks), None], object)[:-1]
                blocks["hash"], blocks["content"] = (pd.util.hash_array(own, hash_key=k, categorize=False) for k in ("where strings go", "what strings are"))
                blocks, repeats = settle(blocks)
                out += [(-1 - key, part, b"") for _, key, part in by_group("", doc_group(repeats["doc"], groups), repeats)]
            shard = (blocks["hash"] // np.uint64(groups) % np.uint64(shards)).astype(np.int64)
            out += [(key, part, b"".join(text_of(unpacked([part])))) for _, key, part in by_group("", shard, blocks)]
        return pd.DataFrame(out, columns=["shard", "blocks", "text"])

    def sort_shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        blocks = unpacked(list(rows["blocks"]))
        found = shard_repeats(blocks, list(rows["text"]), length) if key[0] >= 0 else blocks
        return pd.DataFrame(by_group("repeat", doc_group(found["doc"], groups), found), columns=names)

    def remove(held: pd.DataFrame, repeats: pd.DataFrame) -> pd.DataFrame:
        blocks = unpacked(list(repeats["blocks"]))
        blocks = blocks[np.argsort(blocks["doc"], kind="stable")]
        low, high = (np.searchsorted(blocks["doc"], held["doc"].to_numpy(), side) for side in ("left", "right"))
        kept = [kept_bytes(t, blocks[a:b], length) if b > a else (0, 0, t) for t, a, b in zip(held["text"], low, high, strict=True)]
        return pd.DataFrame([(d, len(t), *k) for d, t, k in zip(held["doc"], held["text"], kept, strict=True)], columns=["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    by_doc = rows.withColumn("group", F.pmod(F.pmod("doc", F.lit(SPREAD)), F.lit(groups))).groupBy("group")
    asked = met.where(F.col("kind").isin("asked", "hot"))
    texts = by_doc.cogroup(asked.groupBy("key")).applyInPandas(fetch, "shard long, blocks binary, text binary")
    repeats = met.where("kind = 'repeat'").unionByName(texts.groupBy("shard").applyInPandas(sort_shard, schema))
    cleaned = by_doc.cogroup(repeats.groupBy("key")).applyInPandas(remove, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cleaned.select(F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes each document of the corpus loses, and a digest of what stays."""
    found = drop_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
