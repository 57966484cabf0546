"""Near-duplicate documents: classes of texts linked by the Jaccard similarity of their word shingles."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm.partners import Partners, find_partners, place
from citylens.llm.repeats import Repeats, count_repeats
from citylens.llm.text import groups, mix, raw_bytes, shingle_sets, slices, split_words, word_hashes
from citylens.operators.components import connected_components, star_links
from citylens.session import materialize

#: Prefix tokens that a pair must share; each text takes the cheapest that its linked sets can reach.
MATCHES = (1, 2, 4, 8, 16)
#: Cost of one more prefix token, in candidates verified.
TOKEN_COST = 8
#: Sets compared in one task step, and shared tokens compared at a time.
BLOCK_SETS, BLOCK_TOKENS = 1024, 4096
#: Compressed texts that are read at a time.
UNPACKED = 64

RECORD = "doc_id long, n_shingles long, node long, matches int, prefix array<long>, packed binary"


def sets_of(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``width`` words, as sorted hashes."""
    words = split_words(texts)
    return shingle_sets(words, word_hashes(words, fold_case=True), width)


def unpacked_sets(packed: pa.ChunkedArray, width: int) -> list[np.ndarray]:
    """The sets of compressed texts, made from a few texts at a time."""
    out: list[np.ndarray] = []
    for low in range(0, len(packed), UNPACKED):
        texts = [zlib.decompress(t) for t in packed.slice(low, UNPACKED).to_pylist()]
        out += sets_of(pa.array(texts, pa.binary()).view(pa.string()), width)
    return out


def needed(size: int, percent: int) -> int:
    """Tokens that a set of ``size`` shares at least with any set it is linked to."""
    return -(-size * percent // 100)


def choose_prefix(tokens: np.ndarray, frequency: np.ndarray, percent: int) -> tuple[int, np.ndarray]:
    """(matches, prefix): how many prefix tokens partners must share, and the tokens that can be shared.

    Sorted by frequency, a set's first ``size - needed + m`` tokens hold at
    least m of those it shares with a linked set. More matches need a longer
    prefix but leave fewer candidates: with F occurrences of the prefix tokens
    elsewhere, at most F / m sets share m of them. The m of least total cost
    wins, among those that every linked set can reach: a set may share no more
    than ``needed`` tokens with it.
    """
    order = np.lexsort((tokens, frequency))
    least = needed(len(tokens), percent)
    free = len(tokens) - least
    total = np.cumsum(frequency[order])
    best = min((m for m in MATCHES if m <= least), key=lambda m: TOKEN_COST * m + total[free + m - 1] / m)
    prefix = order[:free + best]
    return best, tokens[prefix[frequency[prefix] > 0]]


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each pair of sets shares, by products of 0/1 matrices over the common values."""
    sides = [np.concatenate(s) for s in (left, right)]
    if left is right:
        common, times = np.unique(sides[0], return_counts=True)
        common = common[times > 1]
    else:
        common = np.intersect1d(*sides)
    out = np.zeros((len(left), len(right)), np.float32)
    if len(common):
        cells = []
        for side, values in zip((left, right), sides):
            at = np.minimum(np.searchsorted(common, values), len(common) - 1)
            row = np.repeat(np.arange(len(side)), [len(s) for s in side])
            hit = common[at] == values
            cells.append((row[hit], at[hit]))
        for low in range(0, len(common), BLOCK_TOKENS):
            parts = []
            for side, (row, at) in zip((left, right), cells):
                part = np.zeros((len(side), min(BLOCK_TOKENS, len(common) - low)), np.float32)
                here = (at >= low) & (at < low + BLOCK_TOKENS)
                part[row[here], at[here] - low] = 1
                parts.append(part)
            out += parts[0] @ parts[1].T
    if left is right:
        np.fill_diagonal(out, [len(s) for s in left])
    return out


def linked(a: dict, b: dict, percent: int) -> np.ndarray:
    """Which pairs of two blocks of sets are similar enough; full sets are compared only after enough prefix matches."""
    big, small = np.maximum.outer(a["size"], b["size"]), np.minimum.outer(a["size"], b["size"])
    maybe = (overlaps(a["prefix"], b["prefix"]) >= np.minimum.outer(a["matches"], b["matches"])) & (100 * small >= percent * big)
    if a is b:
        np.fill_diagonal(maybe, False)
    rows, columns = np.flatnonzero(maybe.any(1)), np.flatnonzero(maybe.any(0))
    out = np.zeros_like(maybe)
    if len(rows):
        left, right = [a["tokens"][i] for i in rows], [b["tokens"][i] for i in columns]
        shared = overlaps(left, left if a is b else right).astype(np.int64)
        union = np.add.outer(a["size"][rows], b["size"][columns]) - shared
        out[np.ix_(rows, columns)] = (100 * shared >= percent * union) & maybe[np.ix_(rows, columns)]
    return out


def records(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """A row for each text with its set's size, its 64-bit digest ``node`` and, where others may be linked, its prefix and the compressed text.

    A text takes far less room than the hashes of its set, which are made again where sets are compared.
    """
    rows, size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    size = (size or 0) // 6
    docs = docs.select("doc_id", "text", place("doc_id"))

    def flat_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        sets = sets_of(batch.column("text"), width)
        return np.concatenate([np.empty(0, np.uint64), *sets]), np.fromiter(map(len, sets), np.int64, len(sets))

    partners = find_partners(docs.select("place", "text"), flat_sets, percent, size, rows)
    candidates = partners.broadcast(docs.sparkSession)

    def shared_tokens(batch: pa.RecordBatch) -> np.ndarray:
        some = Partners(*candidates.value).possible(batch.column("place").to_numpy())
        return flat_sets(batch.filter(pa.array(some)))[0]

    sketch = count_repeats(docs.select("place", "text"), shared_tokens, size * min(rows, partners.count()) // max(1, rows)).broadcast(docs.sparkSession)

    def record(tokens: np.ndarray, frequency: np.ndarray, candidate: bool, text: np.ndarray) -> tuple:
        count = len(tokens)
        if not count:
            return 0, None, None, None, None
        node = int(mix(np.append(tokens, np.uint64(count))).sum().astype(np.int64))
        if not candidate or np.count_nonzero(frequency == 0) > count - needed(count, percent):
            return count, node, None, None, None
        matches, prefix = choose_prefix(tokens, frequency, percent)
        return count, node, matches, prefix.view(np.int64), zlib.compress(text, 1)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeats, possible = Repeats(*sketch.value), Partners(*candidates.value)
        for batch in slices(batches):
            sets = sets_of(batch.column("text"), width)
            data, ends = raw_bytes(batch.column("text"))
            texts = (data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()))
            bounds = np.cumsum([0, *map(len, sets)]).tolist()
            frequency = repeats.estimates(np.concatenate([np.empty(0, np.uint64), *sets]))
            some = possible.possible(batch.column("place").to_numpy()).tolist()
            rows = [record(s, frequency[a:b], c, t) for s, a, b, c, t in zip(sets, bounds[:-1], bounds[1:], some, texts)]
            types = pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary()
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                                                 names=["doc_id", "n_shingles", "node", "matches", "prefix", "packed"])

    return docs.mapInArrow(write, RECORD)


def family_blocks(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of distinct sets with the blocks (family, i, j) in which they meet every partner they can have.

    A set's home is the family of the set it shares most prefix tokens with,
    the smallest one for each token. It also visits each other
    family in which enough of its tokens occur to hold a partner. Large
    families are cut into parts of bounded size, and each pair of parts is a
    unit of work of its own.
    """
    postings = materialize(rows.where("prefix is not null").select("node", "matches", "prefix").dropDuplicates(["node"])
                           .select("node", "matches", F.explode("prefix").alias("token")))
    hubs = postings.groupBy("token").agg(F.min("node").alias("hub"), F.max("node").alias("other")).where("hub < other").drop("other")
    shared = materialize(postings.join(hubs, "token"))
    homes = (shared.groupBy("node", "hub").count().groupBy("node")
             .agg(F.max_by("hub", F.struct("count", -F.col("hub"))).alias("family")))
    residents = shared.join(homes, "node").groupBy("token", "family").agg(F.min("matches").alias("least"))
    visits = materialize(shared.select("node", "matches", "token").join(residents, "token").groupBy("node", "family", "matches")
                         .agg(F.count("*").alias("met"), F.min("least").alias("least")).where("met >= least(matches, least)").select("node", "family"))
    parts = visits.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("parts"), F.count("*").alias("members")).where("members > 1")
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    met = (visits.join(parts.drop("members"), "family").withColumn("own", own)
           .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
           .select("node", "family", "own", F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j")))
    sets = rows.where("prefix is not null").select("node", *columns).dropDuplicates(["node"])
    return sets.join(met, "node")


def near_duplicate_classes(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (``doc_id`` long, ``text``).

    Texts are linked when their sets of ``width``-word shingles (A-Z folded)
    have a Jaccard similarity of ``percent`` or more; ``component_id`` is the
    smallest id that links lead to. Every link counts: prefixes only rule out pairs
    that cannot be similar enough.

    1. Texts that share too few shingles with any other have no partner; most end here.
       A sketch of the others' shingles gives the order, certainly single ones first.
    2. Equal sets become one node. Nodes that share enough prefix tokens meet in a family.
    3. In each family, sets that share enough prefix tokens are compared in
       full, block by block; a block returns at most one link for each set.

    Other columns are ignored. Null texts and texts without words have no
    shingles and are linked with nothing. Rows without an id take part; their
    class has the smallest id among the others, or null. Nodes are told apart
    by 64-bit digests of their sets.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = records(docs, width, percent).persist(StorageLevel.DISK_ONLY)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["family", "i", "j"]):
            own, node = table.column("own").to_numpy(), table.column("node").to_numpy()
            i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
            size, matches = table.column("n_shingles").to_numpy(), table.column("matches").to_numpy()
            prefix = [np.asarray(p, np.int64) for p in table.column("prefix").to_numpy()]
            tokens = unpacked_sets(table.column("packed"), width)
            sides = {}
            for block in {i, j}:
                at = np.flatnonzero(own == block)
                sides[block] = {"at": at, "size": size[at], "matches": matches[at], "prefix": [prefix[k] for k in at], "tokens": [tokens[k] for k in at]}
            if all(len(s["at"]) for s in sides.values()):
                left, right = np.nonzero(linked(sides[i], sides[j], percent))
                a, b = star_links(node[sides[i]["at"]][left], node[sides[j]["at"]][right])
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    links = family_blocks(rows, ["n_shingles", "matches", "prefix", "packed"]).repartition("family", "i", "j").sortWithinPartitions("family", "i", "j").mapInArrow(compare, "a long, b long")
    classes = connected_components(links)
    least = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"))
    known = least.join(classes, "node")
    across = known.join(known.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("node", "component_id")
    single = F.coalesce("component_id", "least", "doc_id")
    return (rows.select("doc_id", "n_shingles", "node").join(least.join(across, "node", "left"), "node", "left")
            .select("doc_id", "n_shingles", single.alias("component_id")))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document's number of shingles and the class of near copies it belongs to."""
    return near_duplicate_classes(spark.read.parquet(f"{base}/documents.parquet"))
