"""Token ids of a corpus as small compressed frames with random access.

Every document's ids are compressed on their own, with a Zstandard dictionary trained on other
documents' id arrays, so that short documents compress well and can be read without their
neighbours.  A store is a folder of Parquet tables, which any file system that Spark knows can hold:

* ``dictionary``: one row with the dictionary's bytes, its SHA-256 hash, and the bytes per id;
* ``frames``: about one row per ``FRAME_BYTES`` of compressed documents in ascending key order.
  ``keys``, ``tokens`` and ``ends`` index them: the i-th document's frame ends at byte
  ``ends[i]`` of ``data``.  Each row names the hash of the dictionary it needs;
* ``starts``: how many ids come before each row of ``frames``.

Null and empty texts are stored as the end id alone.  Repeated keys are stored one after the
other.  An empty table gives an empty store.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.llm.tokens import text_encoder

FRAME_BYTES = 4 << 20
FRAMES_SCHEMA = ("part int, number int, first_key long, last_key long, n_tokens long, dictionary string, "
                 "keys array<long>, tokens array<long>, ends array<long>, data binary")


def train_dictionary(samples: list[bytes], size: int = 1 << 16) -> bytes:
    """A Zstandard dictionary for id arrays; with too few samples to train on, the samples themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-size:]


def _narrow(ids: bytes, width: int) -> bytes:
    return ids if width == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes()


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int, key: str = "doc_id", text: str = "text",
                 sample_documents: int = 512) -> None:
    """Encode every whole text, append ``end_id``, and write the store to the new folder ``path``.

    The dictionary is trained on about ``sample_documents`` documents, drawn by a hash of the key.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    encoder = text_encoder(vocabulary, keeps_spaces=True)
    width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
    share = sample_documents / max(1, rows.count())
    drawn = rows.filter(F.pmod(F.xxhash64("key"), F.lit(1_000_003)) < share * 1_000_003).orderBy("key")
    trained = train_dictionary([_narrow(encoder.ids(r["text"]), width) for r in drawn.toLocalIterator()])
    name = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(name, trained, width)], "hash string, data binary, width int").write.parquet(f"{path}/dictionary")
    sent, end = spark.sparkContext.broadcast(trained), np.array([end_id], "<u4").tobytes()

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(vocabulary, keeps_spaces=True).ids
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(sent.value) if sent.value else None)
        part, number, held = TaskContext.get().partitionId(), 0, []

        def row() -> pa.RecordBatch:
            keys, tokens, frames = zip(*held)
            values = (part, number, keys[0], keys[-1], sum(tokens), name, keys, tokens, list(accumulate(map(len, frames))), b"".join(frames))
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        names = [c.split()[0] for c in FRAMES_SCHEMA.split(", ")]
        longs = pa.list_(pa.int64())
        types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string(), longs, longs, longs, pa.binary()]
        size = 0
        for batch in batches:
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(t) + end
                held.append((k, len(ids) // 4, packer.compress(_narrow(ids, width))))
                size += len(held[-1][2])
                if size >= FRAME_BYTES:
                    yield row()
                    number, size, held = number + 1, 0, []
        if held:
            yield row()

    rows.repartitionByRange("key").sortWithinPartitions("key", "text").mapInArrow(compress, FRAMES_SCHEMA).write.parquet(f"{path}/frames")
    frames = spark.read.schema(FRAMES_SCHEMA).parquet(f"{path}/frames").select("part", "number", "n_tokens")
    earlier = lambda w: F.coalesce(F.sum("n_tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = frames.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")).select("part", earlier(Window.orderBy("part")).alias("before"))
    (frames.withColumn("inside", earlier(Window.partitionBy("part").orderBy("number"))).join(parts, "part")
     .select("part", "number", (F.col("before") + F.col("inside")).alias("start")).write.parquet(f"{path}/starts"))


def read_tokens(spark: SparkSession, path: str, keys: list[int] | None = None, key: str = "doc_id") -> DataFrame:
    """(key, start, n_tokens, ids) of all documents, or of the few in ``keys``.

    ``start`` counts the ids of all documents before, ``ids`` are little-endian unsigned
    32-bit.  With ``keys``, only the rows that can hold them are read, and only their own
    frames are decompressed.
    """
    name, trained, width = spark.read.parquet(f"{path}/dictionary").select("hash", "data", "width").first()
    if hashlib.sha256(trained).hexdigest() != name:
        raise ValueError(f"the dictionary of {path} is damaged")
    frames = spark.read.schema(FRAMES_SCHEMA).parquet(f"{path}/frames")
    if keys is not None:
        frames = frames.filter(F.exists(F.array(*map(F.lit, keys)).cast("array<long>"), lambda k: k.between(F.col("first_key"), F.col("last_key"))))
    starts = spark.read.parquet(f"{path}/starts")
    asked = None if keys is None else set(keys)
    sent = spark.sparkContext.broadcast(bytes(trained))

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(sent.value) if sent.value else None)
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != name:
                    raise ValueError(f"frames of {path} need dictionary {row['dictionary']}, not {name}")
                data, out, start, begin = memoryview(row["data"]), [], row["start"], 0
                for k, n, end in zip(row["keys"], row["tokens"], row["ends"]):
                    if asked is None or k in asked:
                        ids = np.frombuffer(unpacker.decompress(data[begin:end]), f"<u{width}").astype("<u4")
                        out.append((k, start, n, ids.tobytes()))
                    start, begin = start + n, end
                for i in range(0, len(out), 512):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out[i:i + 512]), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                                     [key, "start", "n_tokens", "ids"])

    return (frames.join(starts, ["part", "number"]).select("dictionary", "keys", "tokens", "ends", "data", "start")
            .mapInArrow(decompress, f"`{key}` long, start long, n_tokens long, ids binary"))
