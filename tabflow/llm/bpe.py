"""Byte-level BPE through a table of distinct words.

BPE never merges across words, and a corpus repeats its words.  So the texts are split in Spark,
each distinct word is encoded once, and the ids go back to where the word stood:

1. Each block of documents numbers its words; a text becomes a list of word numbers.
2. The blocks' words meet by spelling.  Each spelling is encoded once and its ids return to every
   block that has it.
3. A block puts the ids in the place of the word numbers.

Decoding looks every id up in the table of ids and pieces and strings the pieces together.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.rows import pick

#: Unicode white space.
_WHITE = r"\t\n\x0B\f\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
#: How byte-level BPE splits words: English contractions, letters, digits, other signs, white space.
SPLIT = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WHITE}\p{{L}}\p{{N}}]+"
         rf"|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
#: Distinct words after which a block is closed.
BLOCK_WORDS = 500_000
#: Texts whose words are numbered at a time.
TEXTS = 1500


def special_tokens(tokenizer: str) -> list[str]:
    """Strings that the tokenizer file treats as one token wherever they stand."""
    with open(tokenizer, encoding="utf-8") as file:
        return [t["content"] for t in json.load(file)["added_tokens"]]


def split_words(text: Column, special: list[str]) -> Column:
    """All words of a text in order; together they are the text.  Null has none."""
    if not special:
        return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SPLIT), F.lit(0))
    first, *rest = special
    parts = F.split(F.coalesce(text, F.lit("")), "".join(f"\\x{{{ord(c):x}}}" for c in first), -1)
    return F.flatten(F.transform(parts, lambda part, i: F.concat(
        F.when(i > 0, F.array(F.lit(first))).otherwise(F.array().cast("array<string>")), split_words(part, rest))))


def pack(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers below 2^28 as bytes of seven bits, and the number of bytes each takes."""
    sizes = 1 + (numbers >= 1 << 7).astype(np.int8) + (numbers >= 1 << 14) + (numbers >= 1 << 21)
    at = np.cumsum(sizes, dtype=np.int64) - sizes
    out = np.empty(int(sizes.sum(dtype=np.int64)), np.uint8)
    for i in range(4):
        some = np.flatnonzero(sizes > i) if i else slice(None)
        out[at[some] + i] = numbers[some] >> 7 * i & 127 | (sizes[some] > i + 1).astype(np.uint8) << 7
    return out, sizes


def unpack(data: np.ndarray) -> np.ndarray:
    """The numbers that ``pack`` wrote."""
    ends = np.flatnonzero(data < 128)
    starts = np.r_[0, ends[:-1] + 1][:len(ends)]
    out = (data[starts] & 127).astype(np.int64)
    for i in range(1, 4):
        longer = np.flatnonzero(ends - starts >= i)
        out[longer] |= (data[starts[longer] + i] & 127).astype(np.int64) << 7 * i
    return out


def _packed(numbers: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column of packed numbers; ``ends`` says where each value starts and the last ends."""
    data, sizes = pack(numbers)
    return _binary(data, np.r_[0, np.cumsum(sizes, dtype=np.int64)][ends])


def _ranges(flat: np.ndarray, starts: np.ndarray, counts: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Strings together the ranges of ``flat`` that ``which`` names; each has a start and a count."""
    lengths = counts[which]
    after = np.cumsum(lengths)
    return flat[np.repeat(starts[which] - after + lengths, lengths) + np.arange(after[-1] if len(after) else 0)]


def _blocks(batches: Iterator[pa.RecordBatch], block_words: int):
    """Number the words of a partition: yields some texts with their block, new words and word numbers."""
    part, block, seen = TaskContext.get().partitionId() << 10, 0, {}
    for batch in (b.slice(at, TEXTS) for b in batches for at in range(0, b.num_rows, TEXTS)):
        words = batch.column("words")
        coded = pc.dictionary_encode(words.flatten())
        known = len(seen)
        # frequent words first: small numbers take fewer bytes
        order = np.argsort(-np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary)), kind="stable")
        numbers = np.empty(len(order), np.int64)
        numbers[order] = [seen.setdefault(w, len(seen)) for w in coded.dictionary.take(pa.array(order)).to_pylist()]
        yield batch, part + block, list(islice(seen, known, None)), known, numbers[coded.indices.to_numpy()]
        if len(seen) >= block_words:
            block, seen = block + 1, {}


def encode(documents: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
           block_words: int = BLOCK_WORDS, decoded: bool = False) -> DataFrame:
    """Token ids of every whole text, as the tokenizer file defines them.

    Returns one row per input row: ``id`` and ``ids``, the token ids as little-endian 32-bit
    integers; with ``decoded`` also ``text``, as ``decode`` gives it, while the ids are at hand.  A
    null text has none; ids of documents need not be unique or filled.  The input must
    give the same rows in the same order when read again, as a stored table does.
    """
    split = pick(documents, id=id_col, text=text_col).select("id", split_words(F.col("text"), special_tokens(tokenizer)).alias("words"))
    kind = dict(split.dtypes)["id"]

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block, new, known, _ in _blocks(batches, block_words):
            for at in range(0, len(new), 50_000):
                part = new[at:at + 50_000]
                yield pa.RecordBatch.from_arrays([pa.array((block << 32) + known + at + np.arange(len(part))), pa.array(part, pa.string())],
                                                 ["place", "word"])

    def list_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block, _, _, numbers in _blocks(batches, block_words):
            ends = np.r_[0, np.cumsum(pc.list_value_length(batch.column("words")).to_numpy())]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(batch.num_rows, block)), batch.column("id"), _packed(numbers, ends)],
                                             ["block", "id", "numbers"])

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(tokenizer)
        last, found = [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            coded = pc.dictionary_encode(batch.column("word"))
            spelled = coded.dictionary.to_pylist()
            known = int(spelled[:1] == last)  # the last word may go on in this batch
            found = found[-1:] * known + [e.ids for e in model.encode_batch_fast(spelled[known:], add_special_tokens=False)]
            last = spelled[-1:]
            order = np.argsort(batch.column("place").to_numpy(), kind="stable")
            place, which = batch.column("place").to_numpy()[order], coded.indices.to_numpy()[order]
            counts = np.fromiter(map(len, found), np.int64)
            ids = _ranges(np.fromiter((i for ids in found for i in ids), np.int64), np.cumsum(counts) - counts, counts, which)
            cuts = np.flatnonzero(np.r_[True, np.diff(place >> 32) != 0, True])  # one row for each block
            steps = np.diff(place, prepend=0)
            steps[cuts[:-1]] = place[cuts[:-1]] & 0xFFFFFFFF
            ends = np.r_[0, np.cumsum(counts[which])][cuts]
            yield pa.RecordBatch.from_arrays([pa.array(place[cuts[:-1]] >> 32), _packed(steps, cuts), _packed(counts[which], cuts), _packed(ids, ends)],
                                             ["block", "steps", "counts", "ids"])

    def put_back(texts: pa.Table, words: pa.Table) -> pa.Table:
        data, ends = _flat(words["steps"])
        rows = np.r_[0, np.cumsum(data < 128)][ends]
        place = np.r_[0, np.cumsum(unpack(data))]
        order = np.argsort(place[1:] - np.repeat(place[rows[:-1]], np.diff(rows)))
        counts, flat = (unpack(_flat(words[c])[0]) for c in ("counts", "ids"))
        starts, counts, flat = (np.cumsum(counts) - counts)[order], counts[order], flat.astype("<u4")
        done = []
        for batch in texts.to_batches(max_chunksize=500):
            data, ends = _flat(batch.column("numbers"))
            numbers = unpack(data)
            if numbers.max(initial=-1) >= len(counts):
                raise ValueError("the documents changed between two reads; store them first")
            ids, after = _ranges(flat, starts, counts, numbers), np.r_[0, np.cumsum(counts[numbers])]
            whole = np.r_[0, np.cumsum(data < 128)][ends]  # words before the end of each text
            columns = [batch.column("id"), _binary(ids.view(np.uint8), after[whole] * 4)]
            if decoded:
                columns.append(_spelled(columns[1], table))
            done.append(pa.RecordBatch.from_arrays(columns, names))
        kinds = [texts.schema.field("id").type, pa.binary(), pa.string()]
        return pa.Table.from_batches(done, pa.schema(list(zip(names, kinds))))

    names = ["id", "ids", "text"][:2 + decoded]
    table = pa.array(pieces(tokenizer), pa.binary()) if decoded else None
    words = split.mapInArrow(list_words, "place long, word string")
    encoded = words.repartition("word").sortWithinPartitions("word").mapInArrow(
        encode_words, "block long, steps binary, counts binary, ids binary")
    texts = split.mapInArrow(list_texts, f"block long, id {kind}, numbers binary")
    return texts.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(
        put_back, f"id {kind}, ids binary" + ", text string" * decoded)


def pieces(tokenizer: str) -> list[bytes]:
    """The bytes that each id stands for."""
    from tokenizers import Tokenizer

    # Byte-level BPE writes each byte as a visible character: printable Latin-1 characters stand for
    # themselves, the other bytes in order for the characters from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    model = Tokenizer.from_file(tokenizer)
    spelled = [model.id_to_token(i) or "" for i in range(model.get_vocab_size())]
    return [bytes(letters[c] for c in s) if all(c in letters for c in s) else s.encode() for s in spelled]


def _spelled(ids: pa.Array, table: pa.Array) -> pa.Array:
    """The texts of some lists of ids, by the table of each id's piece."""
    (data, ends), (flat, starts) = _flat(ids), _flat(table)
    ids, sizes = data.view("<u4").astype(np.int64), np.diff(starts)
    out = _binary(_ranges(flat, starts[:-1], sizes, ids), np.r_[0, np.cumsum(sizes[ids])][ends // 4])
    try:
        return out.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([b.decode("utf-8", "replace") for b in out.to_pylist()], pa.string())


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``text``, the decoded ``ids``, to a table from ``encode``.

    Joins each id to its piece on the map side: the table of ids and pieces is as small as the
    vocabulary.  Bytes that are not UTF-8 become U+FFFD.
    """

    table = pa.array(pieces(tokenizer), pa.binary())

    def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                yield pa.RecordBatch.from_arrays([*batch.columns, _spelled(batch.column("ids"), table)], [*batch.schema.names, "text"])

    return encoded.mapInArrow(join_pieces, encoded.select("id", "ids").schema.add("text", "string"))


def _flat(column) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a binary column strung together, and where each value starts and the last ends."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if isinstance(column, pa.ChunkedArray) or not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column from bytes strung together; the opposite of ``_flat``."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
