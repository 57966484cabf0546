"""Near-copies found by compressed minimum hashes and confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm.jaccard_join import overlaps
from citylens.llm.text import groups, mix, shingle_sets, slices, split_words, word_hashes
from citylens.operators.components import connected_components, star_links
from citylens.session import materialize

#: Registers of a set, and how many of them make a band. Sets of similarity 0.85 share one of the
#: 32 bands but for one pair in 10^10.
REGISTERS, BAND = 128, 4
#: Bits kept behind the leading one of a register's hash.
MANTISSA = 10
#: Standard errors by which an estimate may fall short of the threshold before a pair is ruled out.
SLACK = 6
#: Nodes on the two sides of a step of work.
LEFT, RIGHT = 512, 4096
#: For each register, the order in which it asks others for a value if no shingle falls in it.
DONORS = mix(np.arange(REGISTERS * REGISTERS, dtype=np.uint64)).reshape(REGISTERS, REGISTERS)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``REGISTERS`` 16-bit values for each set of 64-bit hashes (sorted, distinct, not empty).

    A hash's first bits choose its register, which keeps the smallest of the
    others as a number of leading zeros and ``MANTISSA`` bits after the first one. A register
    without a hash borrows from the nearest other one in an order of its own, so
    that small sets agree in as many registers as large ones.
    """
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place = owner * REGISTERS + (tokens >> np.uint64(57)).astype(np.int64)
    least = np.flatnonzero(np.diff(place, prepend=-1))
    rest = np.maximum((tokens[least] & np.uint64((1 << 57) - 1)) >> np.uint64(4), np.uint64(1))
    short = (rest.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA)) - np.uint64((1023 << MANTISSA) - 1)
    out = np.zeros(len(sets) * REGISTERS, np.uint16)
    out[place[least]] = short
    out = out.reshape(-1, REGISTERS)
    for row in np.flatnonzero((out == 0).any(1)):
        full = np.flatnonzero(out[row])
        empty = np.flatnonzero(out[row] == 0)
        out[row, empty] = out[row, full[DONORS[np.ix_(empty, full)].argmin(1)]]
    return out


def estimate(left: np.ndarray, right: np.ndarray, sizes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The Jaccard similarity of each pair of sets, from equal registers less those expected to be equal by chance."""
    same = np.zeros((len(left), len(right)), np.uint8)
    for a, b in zip(left.T, right.T):
        same += a[:, None] == b
    ratio = np.divide.outer(*(s.astype(float) for s in sizes))
    chance = 0.1699 / (1 << MANTISSA) * 4 * ratio / (1 + ratio) ** 2
    return (same / REGISTERS - chance) / (1 - chance)


def _sets(column: pa.Array, width: int) -> list[np.ndarray]:
    words = split_words(column)
    return shingle_sets(words, word_hashes(words, fold_case=True), width)


def _nodes(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit digest of each set."""
    return np.array([int(mix(np.append(s, np.uint64(len(s)))).sum().astype(np.int64)) for s in sets], np.int64)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, key, n_shingles, node, bands) of each text; the last two are null for texts without words."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = _sets(batch.column("text"), width)
            size = np.array([len(s) for s in sets], np.int64)
            some = [s for s in sets if len(s)]
            node, bands = np.zeros(len(sets), np.int64), pa.nulls(len(sets), pa.list_(pa.int64()))
            if some:
                node[size > 0] = _nodes(some)
                values = pa.array(registers(some).view(np.int64).ravel())
                ends = np.cumsum(size > 0) * (REGISTERS // BAND)
                bands = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32), mask=np.append(size == 0, False)), values)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), pa.array(size), pa.array(node, mask=size == 0), bands],
                                             names=["doc_id", "key", "n_shingles", "node", "bands"])

    return docs.mapInArrow(write, "doc_id long, key long, n_shingles long, node long, bands array<long>")


def flat_values(column: pa.ChunkedArray) -> np.ndarray:
    """The values of a column of lists, one after another."""
    return np.concatenate([c.flatten().to_numpy() for c in column.chunks])


def links(docs: DataFrame, nodes: DataFrame, meetings: DataFrame, width: int, percent: int) -> DataFrame:
    """(a, b) that connect all similar nodes which meet on different sides of a step of work.

    ``meetings`` says in which step (``family``, ``i``, ``j``) and on which side (``left``) a node takes part, and which
    ``root`` it is known to be connected to. Estimates from registers come first; only nodes
    with a likely partner bring their shingles, which decide.
    """
    step = ["family", "i", "j"]

    def sides(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows on either side and which pairs may be similar."""
        left = table.column("left").to_numpy()
        a, b = np.flatnonzero(left), np.flatnonzero(~left)
        size, root = table.column("n_shingles").to_numpy(), table.column("root").to_numpy()
        bands = flat_values(table.column("bands")).view(np.uint16).reshape(-1, REGISTERS)
        low, high = np.minimum.outer(size[a], size[b]), np.maximum.outer(size[a], size[b])
        bound = percent / 100 - SLACK * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5
        maybe = (100 * low >= percent * high) & (root[a][:, None] != root[b])
        if maybe.any():
            maybe &= estimate(bands[a], bands[b], (size[a], size[b])) >= bound
        return a, b, maybe

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, step):
            a, b, maybe = sides(table)
            kept = np.sort(np.concatenate([a[maybe.any(1)], b[maybe.any(0)]]))
            if len(kept):
                yield from table.take(pa.array(kept)).combine_chunks().to_batches()

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, step):
            a, b, maybe = sides(table)
            if not maybe.any():
                continue
            node, size = table.column("node").to_numpy(), table.column("n_shingles").to_numpy()
            tokens = [np.frombuffer(t, np.uint64) for t in table.column("tokens").to_pylist()]
            shared = overlaps([tokens[k] for k in a], [tokens[k] for k in b]).astype(np.int64)
            similar = maybe & (100 * shared >= percent * (np.add.outer(size[a], size[b]) - shared))
            one, other = np.nonzero(similar)
            one, other = star_links(node[a[one]], node[b[other]])
            yield pa.RecordBatch.from_pydict({"a": one, "b": other})

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [s for s in _sets(batch.column("text"), width) if len(s)]
            yield pa.RecordBatch.from_pydict({"node": pa.array(_nodes(sets), pa.int64()), "tokens": pa.array([s.tobytes() for s in sets], pa.binary())})

    schema = "family long, i long, j long, left boolean, node long, root long, key long, n_shingles long, bands array<long>"
    known = materialize(meetings.select(*step, "left", "node", "root").join(nodes, "node").select(*(c.split()[0] for c in schema.split(", ")))
                        .repartition(*step).sortWithinPartitions(*step).mapInArrow(likely, schema))
    tokens = (docs.join(known.select("key").distinct(), "key", "left_semi").select("text").mapInArrow(shingles, "node long, tokens binary")
              .dropDuplicates(["node"]))
    return known.join(tokens, "node").repartition(*step).sortWithinPartitions(*step).mapInArrow(confirm, "a long, b long")


def near_copy_classes(docs: DataFrame, width: int = 5, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (``doc_id`` long, ``text``).

    Texts are linked when their sets of ``width``-word shingles (A-Z folded) have a Jaccard similarity of
    ``percent`` or more; ``component_id`` is the smallest id that links lead to, and the text with that id is ``kept``.

    1. Equal sets become one node with a sketch of compressed minimum hashes. Nodes that agree in a band of
       registers join the family of the smallest one among them.
    2. Each node is compared with the head of its families; that settles families of true copies.
    3. Nodes still apart from their family's head are compared with the whole family, in steps of bounded size.

    Other columns are ignored. Null texts and texts without words have no
    shingles and are linked with nothing. Rows without an id take part; their
    class has the smallest id among the others, or null, and they are kept only if no id is known.
    """
    text = F.col("text").cast("string")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64("doc_id", text).alias("key"))
    rows = materialize(sketches(docs, width))
    nodes = rows.where("node is not null").select("node", "key", "n_shingles", "bands").dropDuplicates(["node"])
    banded = nodes.select("node", F.posexplode("bands").alias("band", "value"))
    heads = banded.groupBy("band", "value").agg(F.min("node").alias("family"), F.max("node").alias("other")).where("family < other").drop("other")
    families = materialize(banded.join(heads, ["band", "value"]).select("family", "node").distinct())

    def part(of: Column) -> Column:
        return F.pmod(F.xxhash64("node"), of)

    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / RIGHT).alias("parts"))
    members = families.join(sizes, "family")
    no = F.lit(0).cast("long").alias("i")
    first = (members.where("node <> family").select("family", no, part(F.col("parts")).alias("j"), F.lit(False).alias("left"), "node", F.col("node").alias("root"))
             .unionByName(sizes.select("family", no, every("parts").alias("j"), F.lit(True).alias("left"), F.col("family").alias("node"), F.col("family").alias("root"))))
    near = materialize(links(docs, nodes, first, width, percent))
    classes = connected_components(near)

    root = families.join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    head = root.where("node = family").select("family", F.col("root").alias("main"))
    apart = root.join(head, "family").withColumn("apart", F.col("root") != F.col("main"))
    open_ = (apart.groupBy("family").agg(F.ceil(F.count_if("apart") / LEFT).alias("blocks"), F.ceil(F.count("*") / RIGHT).alias("parts"))
             .where("blocks > 0"))
    rest = materialize(apart.join(open_, "family").withColumn("own", F.when(F.col("apart"), part(F.col("blocks")))))
    second = (rest.where("apart").select("family", F.col("own").alias("i"), every("parts").alias("j"), F.lit(True).alias("left"), "node", "root")
              .unionByName(rest.select("family", every("blocks").alias("i"), part(F.col("parts")).alias("j"), F.lit(False).alias("left"), "node", "root", "own")
                           .where("own is null or own >= i").drop("own")))
    classes = connected_components(near.unionByName(links(docs, nodes, second, width, percent)))

    least = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"))
    known = least.join(classes, "node")
    across = known.join(known.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("node", "component_id")
    component = F.coalesce("component_id", "least", "doc_id")
    return (rows.select("doc_id", "n_shingles", "node").join(least.join(across, "node", "left"), "node", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")))


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document's number of shingles, its class of near copies, and whether it stays."""
    return near_copy_classes(spark.read.parquet(f"{base}/documents.parquet"))
