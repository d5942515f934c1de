"""Tokenised corpora as flat binary files that can be memory-mapped.

A folder holds one pair of files per range of document ids:

* ``<part>.tokens``: token ids of all its documents, unsigned 16-bit little-endian;
* ``<part>.index``: 64-bit little-endian pairs ``doc_id, end``, where ``end``
  is the document's exclusive token offset in the part.

``manifest.parquet`` lists the parts in ascending order of document id with
their document and token counts; the prefix sum of the token counts is each
part's base in the whole corpus.
"""

from __future__ import annotations

import math
import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.text import settled

#: Runs of letters and digits, or of other characters, with the white space before
#: them; a run with an apostrophe takes the letters behind it along, as in ``don't``.
#: The byte-level pre-tokeniser always splits between these pieces, so they can be
#: encoded one by one.
PIECE = re.compile(r"\s*[^\W_]+|\s*(?:[^\w\s']|_)++(?!')|\s*(?:[^\w\s]|_)+[^\W_]*|\s+")
#: Control characters that count as white space for one regex engine but not for the other.
AMBIGUOUS = "\x1c\x1d\x1e\x1f\x85\u180e"
#: Distinct words that a worker remembers (about 200 MB).
REMEMBERED = 1_000_000
#: How byte-level vocabularies spell bytes: these as themselves, all others from U+0100 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
SPELLING = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}
TOKEN = np.dtype("<u2")
ENTRY = np.dtype([("doc_id", "<i8"), ("end", "<i8")])


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word only once.

    The pre-tokeniser always splits before a single space, so a text without
    double spaces is encoded word by word, each with the space before it.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.undivided = [*AMBIGUOUS, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        self.end = self._pack([end_id])
        self.known: dict[str, bytes] = {}  # words, encoded with the space before them
        self.marks: dict[str, bytes] = {}  # punctuation and the like

    def _pack(self, ids: list[int]) -> bytes:
        if ids and max(ids) > np.iinfo(TOKEN).max:
            raise ValueError("token ids above 65535 do not fit into 16-bit files")
        return struct.pack(f"<{len(ids)}H", *ids)

    def _piece(self, piece: str) -> bytes:
        packed = self.known.get(piece[1:]) if piece[0] == " " else self.marks.get(piece)
        if packed is None:
            if piece.removeprefix(" ").isalpha():  # one pre-token, which the model can take as it is
                spelled = piece.encode().decode("latin-1").translate(SPELLING)
                return self._pack([t.id for t in self.model.tokenize(spelled)])
            packed = self._pack(self.tokenizer.encode(piece, add_special_tokens=False).ids)
            if piece[0] != " " and len(self.marks) < REMEMBERED // 10:
                self.marks[piece] = packed
        return packed

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self._piece, PIECE.findall(text)))

    def __call__(self, text: str | None) -> bytes:
        """Packed ids of the whole text, then the end id."""
        text = text or ""
        if any(mark in text for mark in self.undivided):
            return self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids) + self.end
        if "  " in text:
            return self._pieces(text) + self.end
        first, *words = text.split(" ")
        known = self.known
        missing = set(words).difference(known)
        for word in missing:
            known[word] = self._pieces(f" {word}")
        packed = self._pieces(first) + b"".join(map(known.__getitem__, words)) + self.end
        if len(known) > REMEMBERED:  # common words were learned long before
            for word in missing:
                del known[word]
        return packed


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if re.match(r"\w+:/", folder) else (fs.LocalFileSystem(), folder)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, docs_per_part: int = 20_000
) -> None:
    """Encode every whole text, append ``end_id`` and write the files in ascending order of ``doc_id``.

    NULL texts count as empty and give only the end id.  Rows without an id
    come first, under the least 64-bit number; rows that share an id follow
    each other.  An empty table gives an empty manifest.  A part is written
    under a temporary name and then renamed, so a task that runs again after
    a lost executor replaces its own files.  ``folder`` may be any location
    that Arrow's file systems open.
    """
    unnamed = F.lit(int(np.iinfo(np.int64).min)).cast("long")
    rows = docs.select(F.coalesce("doc_id", unnamed).alias("doc_id"), "text")
    parts = max(1, math.ceil(rows.count() / docs_per_part))
    steps = [i / parts for i in range(1, parts)]
    cuts = np.array(sorted(set(rows.approxQuantile("doc_id", steps, 0.2 / parts))) if steps else [], "f8")

    # A Python worker keeps its copy of a broadcast value from task to task, and with it what it has learned.
    shared = docs.sparkSession.sparkContext.broadcast({})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not shared.value:
            shared.value["encoder"] = WordEncoder(tokenizer_file, end_id)
        encoder = shared.value["encoder"]
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                piece = batch.slice(at, 512)
                ids = piece.column(0).to_numpy()
                part = np.searchsorted(cuts, ids.astype("f8"), side="right").astype("i4")
                packed = [encoder(t) for t in piece.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(part), piece.column(0), pa.array(packed, pa.binary())], ["part", "doc_id", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open_folder(folder)
        store.create_dir(path, recursive=True)
        done: list[tuple[int, int, int]] = []
        tokens = index = None
        attempt = uuid.uuid4().hex

        def finish():
            tokens.close()
            index.close()
            for kind in ("tokens", "index"):
                store.move(f"{path}/.{attempt}.{kind}", f"{path}/{done[-1][0]:08d}.{kind}")

        for batch in batches:
            part, doc_ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for i, packed in enumerate(batch.column(2)):
                if not done or done[-1][0] != part[i]:
                    if done:
                        finish()
                    done.append((int(part[i]), 0, 0))
                    tokens = store.open_output_stream(f"{path}/.{attempt}.tokens")
                    index = store.open_output_stream(f"{path}/.{attempt}.index")
                data = packed.as_buffer()
                number, n_docs, n_tokens = done[-1]
                done[-1] = (number, n_docs + 1, n_tokens + data.size // TOKEN.itemsize)
                tokens.write(data)
                index.write(np.array([(doc_ids[i], done[-1][2])], ENTRY).tobytes())
        if done:
            finish()
            columns = [pa.array(c, t) for c, t in zip(zip(*done), (pa.int32(), pa.int64(), pa.int64()), strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["part", "n_docs", "n_tokens"])

    encoded = rows.mapInArrow(encode, "part int, doc_id long, ids binary")
    written = (
        encoded.repartitionById(parts, F.col("part"))
        .sortWithinPartitions("part", "doc_id", "ids")
        .mapInArrow(write, "part int, n_docs long, n_tokens long")
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one small row per file
    settled(written).withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).write.parquet(
        f"{folder}/manifest.parquet"
    )


def map_part(folder: str, part: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids and index entries of one part; memory-mapped where the store is a local file system."""
    store, path = _open_folder(folder)
    names = [(f"{path}/{part:08d}.tokens", TOKEN), (f"{path}/{part:08d}.index", ENTRY)]
    if isinstance(store, fs.LocalFileSystem):
        return tuple(np.memmap(name, kind, "r") for name, kind in names)
    return tuple(np.frombuffer(store.open_input_file(name).read(), kind) for name, kind in names)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document, from the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` is the document's place in the whole corpus, ``n_tokens``
    includes the end id, and ``ids_crc32`` is the CRC-32 of its ids as
    little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids, index = map_part(folder, part)
                ends = np.array(index["end"])
                starts = np.concatenate([[0], ends[:-1]]).astype("i8")
                crc = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(index["doc_id"])), pa.array(base + starts), pa.array(ends - starts), pa.array(crc, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    manifest = spark.read.parquet(f"{folder}/manifest.parquet")
    files = manifest.select("part", "base").repartition(max(1, manifest.count()), "part")
    rows = files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return rows.withColumn("doc_id", F.when(F.col("doc_id") != int(np.iinfo(np.int64).min), F.col("doc_id")))
