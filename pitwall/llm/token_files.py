"""Token-id files: documents as ids, coded by a range asymmetric numeral system (rANS).

A file row is a segment: whole documents in order, about two million ids. Its ids share one static frequency
table, and blocks of a million ids are coded apart from each other. Within a block, ids are dealt over
4096 interleaved states, which numpy codes side by side. Each block starts with a checkpoint (the ids
before it and the states), so that blocks decode in parallel, and carries a checksum.
Segments are rows of Parquet files, written and committed by Spark: a lost executor costs
its own segments only.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.words import text_slices

C = F.col

LANES = 4096
BLOCK_IDS = 1 << 20
SEGMENT_IDS = 1 << 21
SCALE = 20  # frequencies of a table sum to 2 ** SCALE
LOW = np.uint64(1 << 31)  # states lie from LOW to 2 ** 63
BATCH_BYTES = 1 << 25  # of texts whose distinct words are encoded together; bounds a task's memory
GROUP = 250  # texts whose ids are gathered together
RUN_WORDS = 100  # words that the tokenizer gets as one text
CALL_TEXTS = 2  # texts in one call of the tokenizer; results of some 100 bytes an id then stay in the cache
# Latin, Greek, Cyrillic, Hebrew, Arabic, kana, Han and Hangul characters that are letters in every version of Unicode
LETTERS = (
    r"A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{21f}\x{391}-\x{3a1}\x{3a3}-\x{3ce}\x{400}-\x{481}\x{5d0}-\x{5ea}"
    r"\x{621}-\x{63a}\x{641}-\x{64a}\x{3041}-\x{3094}\x{30a1}-\x{30fa}\x{4e00}-\x{9fa5}\x{ac00}-\x{d7a3}"
)

SCHEMA = (
    "part int, segment int, ids_before bigint, doc_ids array<bigint>, lengths array<bigint>, symbols binary, frequencies binary, "
    "blocks array<struct<ids_before: bigint, ids: bigint, states: binary, payload: binary, crc32: bigint>>"
)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 2) -> None:
    """Write the ids of every row of ``docs`` (doc_id, text) to ``path`` in ascending doc_id order.

    ``tokenizer_file`` is a file of the tokenizers library, by default byte_bpe_50k.json in
    the folder that TOKENIZER_DIR names. Each document ends with ``end_id``; a null or empty text is
    that id alone. Rows without doc_id come first; rows with equal doc_id keep no
    particular order. Fails if ``path`` exists.
    """
    from tokenizers import Tokenizer

    stored = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = docs.sparkSession.sparkContext.broadcast(Tokenizer.from_file(stored))  # a worker loads it once for all its tasks
    keys = ["doc_id", "tie"]
    ordered = (
        docs.select(C("doc_id").cast("bigint").alias("doc_id"), "text", F.monotonically_increasing_id().alias("tie"))
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .drop("tie")
    )
    ordered.mapInArrow(_writer(tokenizer, end_id), SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) from the files in ``path``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned 32-bit integers.
    Raises ValueError if a block does not match its checksum.
    """
    files = spark.read.schema(SCHEMA).parquet(path)
    lengths = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b)
    totals = files.select("part", lengths.alias("n")).groupBy("part").agg(F.sum("n")).collect()
    starts, before = [], 0
    for part, n in sorted(totals):  # one row for each file
        starts.append((part, before))
        before += n
    offsets = F.broadcast(spark.createDataFrame(starts, "part int, part_start bigint"))
    decoded = files.mapInArrow(_reader, "part int, doc_id bigint, start bigint, n_tokens bigint, ids binary")
    return decoded.join(offsets, "part").select("doc_id", (C("start") + C("part_start")).alias("start"), "n_tokens", "ids")


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids, their frequencies (1 or more, 2**SCALE in all), and each id's place among them."""
    counts = np.zeros(int(ids.max()) + 1, np.int64)
    for at in range(0, len(ids), BLOCK_IDS):  # counting makes a wider copy
        counts += np.bincount(ids[at : at + BLOCK_IDS], minlength=len(counts))
    symbols = np.flatnonzero(counts)
    places = np.zeros(len(counts), np.uint32)
    places[symbols] = np.arange(len(symbols))
    room = (1 << SCALE) - len(symbols)
    frequencies = 1 + counts[symbols] * room // len(ids)
    frequencies[np.argmax(frequencies)] += (1 << SCALE) - frequencies.sum()
    return symbols.astype(np.uint32), frequencies.astype(np.uint64), places[ids]


def encode_block(places: np.ndarray, frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """States and 32-bit words of a block. Ids are coded from last to first, so they decode from first to last."""
    rows = np.zeros((-(-len(places) // LANES), LANES), np.uint32)
    rows.reshape(-1)[: len(places)] = places
    below = np.cumsum(frequencies) - frequencies
    states, words = np.full(LANES, LOW), []
    for row in rows[::-1]:
        f = frequencies[row]
        full = states >= f << np.uint64(63 - SCALE)
        words.append(states[full].astype(np.uint32))
        states[full] >>= np.uint64(32)
        quotient = states // f
        states = (quotient << np.uint64(SCALE)) + (states - quotient * f) + below[row]
    return states, np.concatenate(words[::-1])


def decode_block(n: int, states: np.ndarray, words: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """The places that ``encode_block`` coded."""
    below = np.cumsum(frequencies) - frequencies
    narrow = np.min_scalar_type(len(frequencies))  # a smaller table is read faster
    holder = np.repeat(np.arange(len(frequencies), dtype=narrow), frequencies.astype(np.int64))
    rows = np.empty((-(-n // LANES), LANES), np.uint32)
    states, used = states.copy(), 0
    for row in rows:
        slot = states & np.uint64((1 << SCALE) - 1)
        row[:] = holder[slot]
        states = frequencies[row] * (states >> np.uint64(SCALE)) + slot - below[row]
        empty = np.flatnonzero(states < LOW)
        states[empty] = (states[empty] << np.uint64(32)) | words[used : used + len(empty)]
        used += len(empty)
    return rows.reshape(-1)[:n]


def _writer(tokenizer, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer.value, end_id)
        part, segment, before = TaskContext.get().partitionId(), 0, 0
        doc_ids, coded, size = [], [], 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
                doc_ids.append(doc_id)
                coded.append(ids)
                size += len(ids) // 4
                if size >= SEGMENT_IDS:
                    yield _segment(part, segment, before, doc_ids, coded)
                    segment, before = segment + 1, before + size
                    doc_ids, coded, size = [], [], 0
        if doc_ids:
            yield _segment(part, segment, before, doc_ids, coded)

    return run


class _Cutter:
    """Finds where texts can be cut so that their parts have the same ids alone as together.

    A byte-level tokenizer starts afresh at white space after anything else, and at a mark after a letter.
    Bytes tell these apart in most cases; where they don't, there is no cut.
    """

    def __init__(self):
        members = lambda codes: np.isin(np.arange(256), list(codes))
        self.space = members(b" \t\n\x0b\x0c\r")
        self.seen = members(range(33, 127))
        self.letter = members(c for c in range(128) if chr(c).isalpha())
        self.mark = self.seen & ~self.letter & ~members(b"0123456789")
        self.latin = members(c - 64 for c in range(192, 256) if chr(c).isalpha())  # second byte of letters after 0xC3
        self.doubtful = members([0xC2, 0x80, 0x81, 0x9A, 0xA0])  # last byte but one of all white space beyond ASCII

    def __call__(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Where the parts of texts begin, the texts' own beginnings included."""
        last = np.r_[np.uint8(0), data[:-1]]
        but_one = np.r_[np.uint8(0), last[:-1]]
        cut = self.space[data] & (self.seen[last] | ((last > 127) & ~self.doubtful[but_one]))
        cut |= self.mark[data] & (self.letter[last] | ((but_one == 0xC3) & self.latin[last]))
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        return np.flatnonzero(cut)


def text_encoder(tokenizer, end_id: int) -> Callable[[pa.Array | list[str]], Iterator[bytes]]:
    """A function from texts to their ids as 32-bit integers, with ``end_id`` after each text; null counts as empty.

    ``tokenizer`` is one of the tokenizers library, or the JSON text that describes it.
    Texts are cut into words and marks, and each distinct one of some 32 MB is encoded once. Texts that hold
    a token added to the vocabulary, such as an end mark, are encoded whole: it may take blanks beside it.
    The tokenizer's own splitting takes longer than its merges, and is off for words of letters alone, which it leaves whole.
    """
    from tokenizers import Tokenizer, models, pre_tokenizers

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer, cuts = Tokenizer.from_str(tokenizer) if isinstance(tokenizer, str) else tokenizer, _Cutter()
    end = np.uint32(end_id).tobytes()
    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    vocabulary = tokenizer.get_vocab()
    begins_word = np.zeros(max(vocabulary.values()) + 1, bool)
    blanks = ("\u0120", "\u010a")  # how byte-level tokens write a blank and a line break
    begins_word[[i for token, i in vocabulary.items() if token.startswith(blanks)]] = True
    del vocabulary
    splitter, model = tokenizer.pre_tokenizer, tokenizer.model
    merges_only = isinstance(splitter, pre_tokenizers.ByteLevel) and splitter.use_regex and isinstance(model, models.BPE)
    merges_only = merges_only and not (model.ignore_merges or model.continuing_subword_prefix or model.end_of_word_suffix)
    letters = rf"^ [{LETTERS}]+$"
    one_word = r"^[ \n][^\x00-\x20\x7f-\x{a0}\x{1680}\x{180e}\x{2000}-\x{200f}\x{2028}-\x{202f}\x{205f}\x{3000}]+$"

    def encoded(parts: list[str]) -> Iterator[np.ndarray]:
        for at in range(0, len(parts), CALL_TEXTS):
            for x in tokenizer.encode_batch_fast(parts[at : at + CALL_TEXTS], add_special_tokens=False):
                yield np.array(x.ids, np.uint32)

    def encoded_unsplit(parts: list[str]) -> list[np.ndarray]:
        splitter.use_regex = False
        try:
            return list(encoded(parts))
        finally:
            splitter.use_regex = True

    def holds_added(texts: pa.Array) -> np.ndarray:
        held = np.zeros(len(texts), bool)
        for token in added:
            held |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        return held

    def runs_of(words: pa.Array) -> list[str]:
        """Each RUN_WORDS of ``words`` as one text."""
        if not len(words):
            return []
        bounds = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1)
        bounds = np.r_[bounds[:-1:RUN_WORDS], bounds[-1:]]
        return pa.Array.from_buffers(pa.string(), len(bounds) - 1, [None, pa.py_buffer(bounds), words.buffers()[2]]).to_pylist()

    def ids_of(parts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The ids of all ``parts``, each one's as bytes, and the place of each part's own among them."""
        joint = pc.match_substring_regex(parts, one_word).to_numpy(zero_copy_only=False) & ~holds_added(parts)
        plain = joint & merges_only & pc.match_substring_regex(parts, letters).to_numpy(zero_copy_only=False)
        ids, sizes = [], [np.zeros(0, np.int64)]
        unsplit, split, others = np.flatnonzero(plain), np.flatnonzero(joint & ~plain), np.flatnonzero(~joint)
        for places, encoded_runs in ((unsplit, encoded_unsplit), (split, encoded)):
            words = parts.take(pa.array(places))
            runs = runs_of(words)
            for i, own in enumerate(encoded_runs(runs) if runs else ()):
                run = words.slice(i * RUN_WORDS, RUN_WORDS)
                starts = np.flatnonzero(begins_word[own])
                if len(starts) != len(run):
                    alone = list(encoded(run.to_pylist()))
                    own, starts = np.concatenate(alone), np.cumsum([0, *map(len, alone[:-1])])
                ids.append(own)
                sizes.append(np.diff(starts, append=len(own)))
        for at in range(0, len(others), CALL_TEXTS):
            alone = list(encoded(parts.take(pa.array(others[at : at + CALL_TEXTS])).to_pylist()))
            ids += alone
            sizes.append(np.array([len(x) for x in alone]))
        place = np.zeros(len(parts), np.int32)
        place[np.r_[unsplit, split, others]] = np.arange(len(parts))
        bounds = 4 * np.cumsum(np.concatenate(sizes))
        buffers = [None, pa.py_buffer(np.r_[0, bounds]), pa.py_buffer(np.concatenate(ids))]
        return pa.Array.from_buffers(pa.large_binary(), len(parts), buffers), place

    def cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The parts of all ``texts``, and how many there are before each text; then their number."""
        whole = holds_added(texts)
        begins, limits, at, n = [], [np.zeros(1, np.int64)], 0, 0
        for first, offsets, data in text_slices(texts):
            own = cuts(offsets, data)
            if whole[first : first + len(offsets) - 1].any():
                text = np.searchsorted(offsets, own, "right") - 1
                own = own[~whole[first + text] | (own == offsets[text])]
            limits.append(n + np.searchsorted(own, offsets[1:]))
            begins.append((own + at).astype(np.int32))
            at, n = at + len(data), n + len(own)
        bounds = np.concatenate([*begins, np.array([at], np.int32)])
        start = np.frombuffer(texts.buffers()[1], np.int64, 1, texts.offset * 8)[0]
        data = texts.buffers()[2].slice(start, at) if at else pa.py_buffer(b"")
        return pa.Array.from_buffers(pa.string(), n, [None, pa.py_buffer(bounds), data]), np.concatenate(limits)

    def encode(texts: pa.Array | list[str]) -> Iterator[bytes]:
        texts = (pa.array(texts, pa.string()) if isinstance(texts, list) else texts).cast(pa.large_string()).fill_null("")
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        first = 0
        while first < len(texts):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + BATCH_BYTES, "right")))
            yield from encode_together(texts.slice(first, last - first))
            first = last

    def encode_together(texts: pa.Array) -> Iterator[bytes]:
        parts, limits = cut(texts)
        if not len(parts):
            yield from [end] * len(texts)
            return
        parts = parts.dictionary_encode()
        ids, place = ids_of(parts.dictionary)
        found = place[parts.indices.to_numpy()]
        del parts
        for i in range(0, len(texts), GROUP):
            own = limits[i : i + GROUP + 1]
            joined = ids.take(pa.array(found[own[0] : own[-1]]))
            if not len(joined):
                yield from [end] * (len(own) - 1)
                continue
            ends = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1)[own - own[0]]
            data = memoryview(joined.buffers()[2])
            for first, last in zip(ends, ends[1:]):
                yield b"".join((data[first:last], end))

    return encode


def _segment(part: int, segment: int, before: int, doc_ids: list, coded: list[bytes]) -> pa.RecordBatch:
    lengths = [len(c) // 4 for c in coded]
    ids = np.frombuffer(b"".join(coded), np.uint32)
    coded.clear()
    symbols, frequencies, places = frequency_table(ids)
    blocks = []
    for at in range(0, len(ids), BLOCK_IDS):
        own = places[at : at + BLOCK_IDS]
        states, words = encode_block(own, frequencies)
        check = zlib.crc32(ids[at : at + BLOCK_IDS])
        blocks.append({"ids_before": at, "ids": len(own), "states": states.tobytes(), "payload": words.tobytes(), "crc32": check})
    kind = pa.struct([("ids_before", pa.int64()), ("ids", pa.int64()), ("states", pa.binary()), ("payload", pa.binary()), ("crc32", pa.int64())])
    columns = {
        "part": pa.array([part], pa.int32()),
        "segment": pa.array([segment], pa.int32()),
        "ids_before": pa.array([before], pa.int64()),
        "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
        "lengths": pa.array([lengths], pa.list_(pa.int64())),
        "symbols": pa.array([symbols.tobytes()], pa.binary()),
        "frequencies": pa.array([frequencies.astype(np.uint32).tobytes()], pa.binary()),
        "blocks": pa.array([blocks], pa.list_(kind)),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            symbols = np.frombuffer(row["symbols"], np.uint32)
            frequencies = np.frombuffer(row["frequencies"], np.uint32).astype(np.uint64)
            ids = []
            for b in row["blocks"]:
                places = decode_block(b["ids"], np.frombuffer(b["states"], np.uint64), np.frombuffer(b["payload"], np.uint32), frequencies)
                ids.append(symbols[places])
                if zlib.crc32(ids[-1]) != b["crc32"]:
                    raise ValueError(f"part {row['part']}, segment {row['segment']}: a block does not match its checksum")
            lengths = np.array(row["lengths"], np.int64)
            ends = np.cumsum(lengths)
            data = np.concatenate(ids)
            for at in range(0, len(lengths), 1000):
                own = slice(at, at + 1000)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * len(lengths[own]), pa.int32()),
                        pa.array(row["doc_ids"][own], pa.int64()),
                        pa.array(row["ids_before"] + ends[own] - lengths[own]),
                        pa.array(lengths[own]),
                        pa.array([data[e - n : e].tobytes() for e, n in zip(ends[own], lengths[own])], pa.binary()),
                    ],
                    ["part", "doc_id", "start", "n_tokens", "ids"],
                )
