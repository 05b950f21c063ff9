"""Token ids in a compressed, searchable file format: one wavelet matrix per shard."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riftlens.llm.common import slices, utf8
from riftlens.sources.tables import read_table, work_dir

#: Positions between two stored ranks.
BLOCK = 512
#: Distinct words whose ids an executor's Python worker remembers.
REMEMBERED = 800_000
#: Characters of the longest piece that it remembers.
LONGEST = 64
PLANES = "array<struct<zeros: long, bits: binary, ranks: binary>>"
SHARD = f"doc_ids array<long>, ends array<long>, size long, planes {PLANES}, part int, number int"


class WaveletMatrix:
    """A sequence of ids as bit planes, from the highest bit down.

    Each plane holds one bit of every id, in the order left by the planes
    above: ids with bit 0 first, then those with bit 1. With ranks stored per block, reading
    an id, counting one and finding its k-th place take a step per plane.
    """

    def __init__(self, size: int, planes: list[tuple[int, np.ndarray, np.ndarray]]):
        self.size, self.planes = size, planes

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes = []
        for bit in range(bits - 1, -1, -1):
            one = (ids & ids.dtype.type(1 << bit)) != 0
            packed = np.packbits(one)
            counts = np.bitwise_count(np.pad(packed, (0, -len(packed) % (BLOCK // 8)))).reshape(-1, BLOCK // 8)
            ones = counts.sum(axis=1, dtype=np.int64)
            zeros = int(len(one) - ones.sum())
            planes.append((zeros, packed, np.concatenate([[0], np.cumsum(ones)]).astype(np.uint32)))
            below = np.empty_like(ids)
            np.compress(~one, ids, out=below[:zeros])
            np.compress(one, ids, out=below[zeros:])
            ids = below
        return cls(len(ids), planes)

    def ones(self, plane: int, at: int) -> int:
        """Set bits before position ``at``."""
        _, bits, ranks = self.planes[plane]
        start = at // BLOCK
        return int(ranks[start]) + int(np.unpackbits(bits[start * BLOCK // 8: -(-at // 8)])[: at - start * BLOCK].sum())

    def __getitem__(self, at: int) -> int:
        if not 0 <= at < self.size:
            raise IndexError(at)
        value = 0
        for i, (zeros, bits, _) in enumerate(self.planes):
            bit, ones = int(bits[at // 8]) >> (7 - at % 8) & 1, self.ones(i, at)
            value, at = value << 1 | bit, zeros + ones if bit else at - ones
        return value

    def span(self, value: int, stop: int) -> tuple[int, int]:
        """Where the copies of ``value`` before ``stop`` lie below the last plane."""
        start = 0
        if value >> len(self.planes):
            return 0, 0
        for i, (zeros, _, _) in enumerate(self.planes):
            a, b = self.ones(i, start), self.ones(i, stop)
            start, stop = (zeros + a, zeros + b) if value >> (len(self.planes) - 1 - i) & 1 else (start - a, stop - b)
        return start, stop

    def count(self, value: int, stop: int | None = None) -> int:
        """How often ``value`` occurs before ``stop``."""
        start, end = self.span(value, self.size if stop is None else stop)
        return end - start

    def find(self, value: int, k: int) -> int:
        """The position of the k-th ``value``, from 0; -1 if there are fewer."""
        start, end = self.span(value, self.size)
        if k >= end - start:
            return -1
        at = start + k
        for i in range(len(self.planes) - 1, -1, -1):
            zeros = self.planes[i][0]
            want = at >= zeros
            rank = at - zeros if want else at
            low, high = 0, self.size  # the first position with rank + 1 such bits up to it
            while low < high:
                middle = (low + high) // 2
                ones = self.ones(i, middle + 1)
                low, high = (low, middle) if (ones if want else middle + 1 - ones) > rank else (middle + 1, high)
            at = low
        return at

    def decode(self) -> np.ndarray:
        """All ids, from the last plane up."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.size, kind)
        for shift, (zeros, bits, _) in enumerate(reversed(self.planes)):
            one = np.unpackbits(bits, count=self.size).astype(bool)
            above = np.empty_like(ids)
            above[np.flatnonzero(~one)] = ids[:zeros]
            above[np.flatnonzero(one)] = ids[zeros:] | kind(1 << shift)
            ids = above
        return ids


class WordEncoder:
    """Encodes whole texts with a byte-level tokenizer, each distinct word once.

    Such a tokenizer never joins a character with a space or line break that follows it, nor a letter
    with a mark that follows, so a text may be cut there, and each piece with its leading space encoded on
    its own. Added tokens, such as <|endoftext|>, may break these rules: a text that holds one is encoded as it is.
    """

    white, letters, marks = (np.isin(np.arange(256), [ord(c) for c in map(chr, range(128)) if test(c)])
                             for test in (str.isspace, str.isalpha, ".,;:!?%#$&*)\"-".__contains__))
    #: White space beyond ASCII: its two or three bytes as one number.
    wide = [int.from_bytes(chr(i).encode()) for i in range(128, 1 << 14) if chr(i).isspace()]

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Added tokens may swallow the white space around them.
        self.led = re.compile(rf"(?!(?s:.*)(?:{'|'.join(map(re.escape, self.added)) or '(?!)'}))[ \n]\S+")
        size = self.tokenizer.get_vocab_size()
        self.kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        # Vocabularies write a space as \u0120 and a line break as \u010a.
        self.leads = np.array([(self.tokenizer.id_to_token(i) or "").startswith(("\u0120", "\u010a")) for i in range(size)])
        self.known: dict[str, bytes] = {}

    def pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The texts cut into pieces, and how many pieces lie before each text and before the end. Each text has one at least."""
        raw, ends = utf8(texts)
        cuts = np.zeros(len(raw), bool)
        cuts[1:] = ((raw[1:] == ord(" ")) | (raw[1:] == ord("\n"))) & ~self.white[raw[:-1]] | self.marks[raw[1:]] & self.letters[raw[:-1]]
        cuts[ends[:-1][ends[:-1] < len(raw)]] = False
        for token in self.added:
            for i in np.flatnonzero(pc.fill_null(pc.match_substring(texts, token), False)):
                cuts[ends[i]: ends[i + 1]] = False
        at = np.flatnonzero(cuts)
        far = np.flatnonzero(raw[at - 1] >= 128)
        before = sum(raw[at[far] - i].astype(np.int32) << 8 * (i - 1) for i in (1, 2, 3))
        at = np.delete(at, far[np.isin(before, self.wide) | np.isin(before & 0xFFFF, self.wide)])
        firsts = np.searchsorted(at, ends)
        starts = np.insert(at, firsts, ends)
        return pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(raw)]), firsts + np.arange(len(ends))

    def ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.kind).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of words that hold white space only as their first character, so many are encoded as one text and told apart by it."""
        joined = b"".join(self.ids(["".join(words[i: i + 64]) for i in range(0, len(words), 64)]))
        starts = np.flatnonzero(self.leads[np.frombuffer(joined, self.kind)]) * self.kind.itemsize
        if len(starts) != len(words):
            raise ValueError("the tokenizer doesn't keep words apart: a byte-level vocabulary is needed")
        return [joined[a:b] for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(joined)])]

    def learn(self, pieces: list[str]) -> list[bytes]:
        """The ids of distinct pieces. Those of words are remembered, the common ones for longest."""
        if len(self.known) > REMEMBERED:  # the half that was met first holds the common ones
            self.known = dict(islice(self.known.items(), REMEMBERED // 2))
        new = [p for p in pieces if p not in self.known]
        words = [p for p in new if self.led.fullmatch(p)]
        self.known.update(zip(words, self.word_ids(words)))
        others = [p for p in new if p not in self.known]
        self.known.update(zip(others, self.ids(others)))
        found = [self.known[p] for p in pieces]
        for p in new:
            if len(p) > LONGEST:
                del self.known[p]
        return found

    def encode(self, texts: pa.Array, end: int) -> list[bytes]:
        """The ids of each text and the id ``end``, as bytes."""
        pieces, firsts = self.pieces(texts)
        distinct = pieces.dictionary_encode()
        found = pa.array(self.learn(distinct.dictionary.to_pylist()), pa.large_binary()).take(distinct.indices)
        _, starts, ids = found.buffers()
        bounds, last = np.frombuffer(starts, np.int64)[firsts].tolist(), np.array([end], self.kind).tobytes()
        return [ids[a: b].to_pybytes() + last for a, b in zip(bounds, bounds[1:])]


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that each task needn't learn the common words again."""
    return WordEncoder(path)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int = 0, shard_ids: int = 1 << 21) -> None:
    """Encode ``doc_id, text`` and write the ids as shards of a Parquet table at ``path``.

    Documents go in ascending doc_id order (null first), each followed by the id
    ``end``. A row is a shard: its documents, where each one ends, and the wavelet
    matrix of all their ids. A shard is closed once it has ``shard_ids`` ids; a longer document makes a longer
    shard. A null text counts as empty. An empty table gives no shards.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = word_encoder(tokenizer), 0
        bits = max(1, int(encoder.tokenizer.get_vocab_size() - 1).bit_length())
        held: list[tuple[int, bytes]] = []

        def packed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(x for _, x in held), encoder.kind)
            matrix = WaveletMatrix.build(ids, bits)
            planes = [{"zeros": z, "bits": b.tobytes(), "ranks": r.tobytes()} for z, b, r in matrix.planes]
            ends = np.cumsum([len(x) // encoder.kind.itemsize for _, x in held])
            kind = pa.list_(pa.struct([("zeros", pa.int64()), ("bits", pa.binary()), ("ranks", pa.binary())]))
            return pa.RecordBatch.from_arrays([pa.array([[d for d, _ in held]], pa.list_(pa.int64())), pa.array([ends], pa.list_(pa.int64())), pa.array([len(ids)]),
                                               pa.array([planes], kind), pa.array([number], pa.int32())], ["doc_ids", "ends", "size", "planes", "number"])

        size = 0
        for batch in batches:
            for piece in slices(batch, "text", 1 << 24):
                for doc_id, ids in zip(piece.column("doc_id").to_pylist(), encoder.encode(piece.column("text"), end)):
                    held.append((doc_id, ids))
                    size += len(ids) // encoder.kind.itemsize
                    if size >= shard_ids:
                        yield packed()
                        held, size, number = [], 0, number + 1
        if held:
            yield packed()

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(work, f"doc_ids array<long>, ends array<long>, size long, planes {PLANES}, number int")
     .withColumn("part", F.spark_partition_id()).select("doc_ids", "ends", "size", "planes", "part", "number")
     .write.option("compression", "zstd").parquet(path))


def read_matrix(size: int, planes: list) -> WaveletMatrix:
    """The wavelet matrix of a shard's row."""
    return WaveletMatrix(size, [(p["zeros"], np.frombuffer(p["bits"], np.uint8), np.frombuffer(p["ranks"], np.uint32)) for p in planes])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Where each written document's ids lie, and their checksum: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum is that of the decoded ids as
    little-endian 32-bit integers.
    """
    shards = spark.read.schema(SHARD).parquet(path)
    ahead = F.sum("size").over(Window.orderBy("part", "number")) - F.col("size")
    starts = shards.select("part", "number", ahead.alias("ahead"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in ("size", "planes", "ends", "doc_ids", "part", "number")}
                ids, ends = memoryview(read_matrix(row["size"], row["planes"]).decode().astype("<u4")).cast("B"), np.array(row["ends"])
                starts = np.concatenate([[0], ends[:-1]])
                crc = [zlib.crc32(ids[4 * a: 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                same = lambda x: pa.array(np.full(len(ends), x, np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(ends - starts), pa.array(crc, pa.int64()), same(row["part"]), same(row["number"])],
                                                 ["doc_id", "inner", "n_tokens", "ids_crc32", "part", "number"])

    found = shards.mapInArrow(work, "doc_id long, inner long, n_tokens long, ids_crc32 long, part int, number int")
    return found.join(starts, ["part", "number"]).select("doc_id", (F.col("ahead") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32")


def tokenize_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's ids as wavelet-matrix shards and list them as read back.

    ``tokenizer`` is a file for the tokenizers library with a byte-level vocabulary; by
    default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = work_dir(spark, "tokens")
    write_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"), path,
                 tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, path)
