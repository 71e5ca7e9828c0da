"""Long byte strings that a corpus holds already, removed wherever they come again.

Every string of ``length`` bytes has an anchor: its short gram with the least hash. Neighbouring
strings with one anchor form a piece, so equal strings lie in pieces with equal anchors. Pieces that
are copies of an earlier one are repeated as a whole. Only where different pieces share an anchor are
their strings compared, by a suffix array of these pieces. It is sorted deep and shallow: a multikey
sort orders the first bytes, and blind tries order the groups that agree on all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudmart.llm.words import Block, blocks, mix, span_hashes
from fraudmart.llm.work import settled

GRAM = 24        # bytes of an anchor
SHALLOW = 24     # bytes that the multikey sort looks at, eight at a time
GROUP = 50_000   # pieces with one anchor that are sorted together
ID = ("key", "print")


def _least(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each position, that of the least of the next ``width`` hashes, the first one of equals."""
    at, span = np.arange(len(hashes)), 1
    while span < width:
        step = min(span, width - span)
        near, far = at[:-step], at[step:]
        at, span = np.where(hashes[far] < hashes[near], far, near), span + step
    return at


def pieces(block: Block, length: int) -> dict[str, np.ndarray]:
    """The pieces of each row: their anchor, first string, number of strings, and a digest."""
    data, size = block.data, np.diff(block.bounds)
    starts = np.arange(max(len(data) - length + 1, 0))
    starts = starts[starts + length <= np.repeat(block.bounds[1:], size)[:len(starts)]]
    if not len(starts):
        none = np.zeros(0, np.int64)
        return {"row": none, "begin": none, "size": none, "anchor": none, "digest": none}
    gram = min(GRAM, length)
    places = np.arange(len(data) - gram + 1)
    hashes = span_hashes(data, places, places + gram)
    anchors = _least(hashes, length - gram + 1)[starts]
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    begin, count = starts[first], np.diff(first, append=len(starts))
    row = block.row_of(begin)
    return {"row": row, "begin": begin - block.bounds[row], "size": count,
            "anchor": hashes[anchors[first]].view(np.int64),
            "digest": span_hashes(data, begin, begin + count - 1 + length).view(np.int64)}


def _ranks(batch: pa.RecordBatch) -> np.ndarray:
    """The rows of a batch numbered in the order of their ids, equal ones alike and null ones first."""
    ids = list(zip(*[batch.column(name).to_pylist() for name in ID]))
    named, unnamed = {i for i in ids if i[0] is not None}, {i for i in ids if i[0] is None}
    order = {i: n for n, i in enumerate([*sorted(unnamed, key=lambda i: i[1]), *sorted(named)])}
    return np.array([order[i] for i in ids], np.int64)


def _find_pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """One row per piece. A copy of an earlier piece of the same batch has no digest.

    Its anchor becomes a number of its own, so that many copies don't meet in one task.
    """
    for batch in batches:
        rank = _ranks(batch)
        for block in blocks(batch.column("text")):
            found = pieces(block, length)
            row = found.pop("row") + block.first_row
            place = rank[row] << np.int64(40) | found["begin"]
            order = np.lexsort((place, found["digest"]))
            new = np.diff(found["digest"][order], prepend=~found["digest"][order[:1]]) != 0
            earliest = place[order][new][np.cumsum(new) - 1]
            copy = np.zeros(len(row), bool)
            copy[order] = place[order] > earliest
            own = mix(place.astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.where(copy, own, found["anchor"])), pa.array(found["digest"], mask=copy),
                *[batch.column(name).take(pa.array(row)) for name in ID],
                pa.array(found["begin"].astype(np.int32)), pa.array(found["size"].astype(np.int32))],
                names=["anchor", "digest", *ID, "begin", "size"])


class _Leaf:
    """Equal strings, by number."""
    __slots__ = ("string", "members")

    def __init__(self, string: bytes, member: int):
        self.string, self.members = string, [member]


class _Branch:
    """Where strings part: the depth, and the way on for each byte there."""
    __slots__ = ("depth", "ways")

    def __init__(self, depth: int, ways: dict[int, _Leaf | _Branch]):
        self.depth, self.ways = depth, ways


class BlindTrie:
    """Strings of one length in order. A search looks at the bytes where branches part, and then
    compares one whole string."""

    def __init__(self) -> None:
        self.root: _Leaf | _Branch | None = None

    def add(self, string: bytes, member: int) -> None:
        node = self.root
        if node is None:
            self.root = _Leaf(string, member)
            return
        while type(node) is _Branch:
            node = node.ways.get(string[node.depth]) or next(iter(node.ways.values()))
        if node.string == string:
            node.members.append(member)
            return
        differ = int.from_bytes(node.string) ^ int.from_bytes(string)
        depth, other = len(string) - (differ.bit_length() + 7) // 8, node.string
        above, node = None, self.root
        while type(node) is _Branch and node.depth < depth:
            above, node = node, node.ways[string[node.depth]]
        if type(node) is _Branch and node.depth == depth:
            node.ways[string[depth]] = _Leaf(string, member)
            return
        branch = _Branch(depth, {other[depth]: node, string[depth]: _Leaf(string, member)})
        if above is None:
            self.root = branch
        else:
            above.ways[string[above.depth]] = branch

    def leaves(self) -> Iterator[list[int]]:
        """The members of each string, in the order of the strings."""
        stack = [self.root] if self.root else []
        while stack:
            node = stack.pop()
            if type(node) is _Branch:
                stack += [node.ways[byte] for byte in sorted(node.ways, reverse=True)]
            else:
                yield node.members


def suffix_order(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the strings of ``length`` bytes at ``starts``, and whether each equals the last one.

    Equal strings keep the order in which they are given.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):  # eight bytes from each position on as one number
        padded = padded[:-width] << np.uint64(8 * width) | padded[width:]
    order = np.arange(len(starts))
    new = np.zeros(len(starts), bool)
    new[:1] = True
    shallow = min(SHALLOW, length // 8 * 8)
    for depth in range(0, shallow, 8):
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))
        group, symbol = np.cumsum(new)[tied], padded[starts[order[tied]] + depth]
        by = np.lexsort((symbol, group))
        order[tied], symbol = order[tied][by], symbol[by]
        new[tied[1:]] |= (symbol[1:] != symbol[:-1]) | (group[1:] != group[:-1])

    same, text = np.zeros(len(starts), bool), data.tobytes()
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts))
    several = last - first > 1
    for a, b in zip(first[several].tolist(), last[several].tolist()):
        trie, members = BlindTrie(), order[a:b].tolist()
        for member, at in zip(members, starts[order[a:b]].tolist()):
            trie.add(text[at:at + length], member)
        for members in trie.leaves():
            order[a:a + len(members)] = members
            same[a + 1:a + len(members)] = True
            a += len(members)
    return order, same


def _compare(rows: pa.Table, length: int) -> pa.RecordBatch:
    """The strings that an earlier row holds, as spans of first bytes.

    Where the pieces of an anchor are spread over several groups, the other strings follow, each
    with the hashes of its halves.
    """
    texts = rows["piece"].combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    bounds = offsets - offsets[0]
    count = np.diff(bounds) - length + 1
    row = np.repeat(np.arange(len(count)), count)
    within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    starts = bounds[row] + within
    order, same = suffix_order(data, starts, length)
    later, part = np.zeros(len(starts), bool), rows["part"].to_numpy()[row[order]]
    later[order] = same & (np.diff(part, prepend=part[:1]) == 0)  # places are in order in each part
    place = rows["begin"].to_numpy()[row] + within

    joined = later[1:] & later[:-1] & (row[1:] == row[:-1])
    first = np.flatnonzero(later & ~np.append(False, joined))
    last = np.flatnonzero(later & ~np.append(joined, False))
    rest = np.flatnonzero(~later & (rows["parts"].to_numpy()[row] > 1))
    half = starts[rest] + length // 2
    chosen = pa.array(np.concatenate([row[first], row[rest]]))
    known = np.arange(len(chosen)) < len(first)
    hashes = [np.concatenate([np.zeros(len(first), np.int64), h.view(np.int64)]) for h in (
        span_hashes(data, starts[rest], half), span_hashes(data, half, starts[rest] + length))]
    return pa.RecordBatch.from_arrays([
        *[rows[name].combine_chunks().take(chosen) for name in ID],
        pa.array(np.concatenate([place[first], place[rest]])),
        pa.array(np.concatenate([place[last], place[rest]])),
        *[pa.array(h, mask=known) for h in hashes]], names=[*ID, "first", "last", "head", "tail"])


def _compare_groups(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Whole groups of the sorted rows, compared as soon as the next group begins."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        group = [batch.column(name).to_numpy() for name in ("anchor", "part")]
        ends = np.flatnonzero(np.logical_or(*[g[1:] != g[:-1] for g in group]))
        cut = int(ends[-1]) + 1 if len(ends) else 0
        if cut:
            yield _compare(pa.Table.from_batches([*held, batch.slice(0, cut)]), length)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield _compare(pa.Table.from_batches(held), length)


def _without(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Each text without the bytes that its repeated strings cover."""
    for batch in batches:
        kept, removed, sizes = [], [], []
        for text, spans in zip(batch.column("text").cast(pa.large_binary()), batch.column("spans")):
            text, spans = text.as_py(), spans.as_py() or []
            parts, gone, at = [], [], 0
            for first, last in sorted((s["first"], s["last"] + length) for s in spans):
                if gone and first <= gone[-1]["end"]:
                    gone[-1]["end"] = max(gone[-1]["end"], last)
                else:
                    gone.append({"start": first, "end": last})
            for span in gone:
                parts.append(text[at:span["start"]])
                at = span["end"]
            kept.append(b"".join([*parts, text[at:]]))
            removed.append(gone)
            sizes.append(len(text))
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        yield pa.RecordBatch.from_arrays([
            batch.column("key"), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(span)),
            pa.array(kept, pa.binary())], names=["key", "n_bytes", "removed", "kept"])


def drop_repeated_strings(docs: DataFrame, length: int = 100, key: str = "doc_id",
                          text: str = "text", group: int = GROUP) -> DataFrame:
    """``key``, ``n_bytes``, ``removed`` and ``kept`` for each document.

    A byte goes if a string of ``length`` bytes (8 or more) around it also starts earlier: in a document
    with a smaller key, or further up in the same one. Strings are those of the given texts, as UTF-8,
    and never reach into the next document. ``removed`` lists the ``start`` and ``end`` of each stretch
    that went, and ``kept`` has the other bytes; a character may be cut in two.

    A null text is empty. A null key comes first, and documents with one key are ordered by a checksum
    of their texts. Rows that are equal in both count as one document and get equal results. Other
    columns are ignored, and an empty table gives an empty result.

    Each text passes two shuffles, beside about one row for every 30 bytes. Copies of a piece are
    thinned out before the first shuffle. No more than ``group`` pieces with one anchor are sorted
    together; if there are more, each group keeps its first strings, and these are compared by hash.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).withColumn(
        "print", F.crc32(F.col("text").cast("binary")))
    key_type = rows.schema["key"].dataType
    place = T.StructType([T.StructField("key", key_type), T.StructField("print", T.LongType())])
    found = rows.mapInArrow(lambda batches: _find_pieces(batches, length), T.StructType([
        T.StructField("anchor", T.LongType()), T.StructField("digest", T.LongType()), *place,
        T.StructField("begin", T.IntegerType()), T.StructField("size", T.IntegerType())]))

    anchor, copies = Window.partitionBy("anchor"), Window.partitionBy("anchor", "digest")
    judged = found.select(
        *ID, "begin", "size", "anchor",
        (F.col("digest").isNull() | (F.dense_rank().over(copies.orderBy(*ID, "begin")) > 1)).alias("copy"),
        (F.min("digest").over(anchor) != F.max("digest").over(anchor)).alias("mixed"),
        F.ceil(F.count("*").over(anchor) / group).alias("parts"))
    shared = settled(judged.where("copy or mixed").drop("mixed"), "repeated-pieces")

    # The text of each piece that has to be compared with others.
    chosen = shared.where("not copy").groupBy(*ID).agg(
        F.collect_set(F.struct("anchor", "parts", "begin", "size")).alias("pieces"))
    same_row = [F.col(f"r.{name}").eqNullSafe(F.col(f"s.{name}")) for name in ID]
    texts = rows.alias("r").join(chosen.alias("s"), same_row).select("r.*", F.explode(F.expr(f"""
        transform(array(cast(text as binary)), t -> transform(pieces, p -> struct(
            p.anchor, p.parts, p.begin, substring(t, p.begin + 1, p.size + {length - 1}) as piece)))[0]""")).alias("p")).select(
        *ID, "p.*", F.pmod(F.xxhash64(*ID), "p.parts").alias("part"))
    compared = settled(
        texts.repartition("anchor", "part").sortWithinPartitions("anchor", "part", *ID, "begin")
        .mapInArrow(lambda batches: _compare_groups(batches, length), T.StructType([
            *place, *[T.StructField(n, T.LongType()) for n in ("first", "last", "head", "tail")]])),
        "repeated-strings")
    halves = Window.partitionBy("head", "tail").orderBy(*ID, "first")
    across = compared.where("head is not null").withColumn("n", F.dense_rank().over(halves)).where("n > 1")

    spans = (shared.where("copy").select(*ID, F.col("begin").cast("long").alias("first"),
                                         (F.col("begin") + F.col("size") - 1).cast("long").alias("last"))
             .union(compared.where("head is null").select(*ID, "first", "last"))
             .union(across.select(*ID, "first", "last"))
             .groupBy(*ID).agg(F.collect_list(F.struct("first", "last")).alias("spans")))
    result = T.StructType([
        T.StructField("key", key_type), T.StructField("n_bytes", T.LongType()),
        T.StructField("removed", T.ArrayType(T.StructType([
            T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
        T.StructField("kept", T.BinaryType())])
    return (rows.alias("r").join(spans.alias("s"), same_row, "left").select("r.key", "r.text", "s.spans")
            .mapInArrow(lambda batches: _without(batches, length), result)
            .withColumnRenamed("key", key))
