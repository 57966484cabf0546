"""Reorder texts so that a language model learns to fill a gap from what stands on both sides."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm.text import raw_bytes, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text that share one entry of the trees.
BLOCK = 256
LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


def fenwick(counts: np.ndarray) -> np.ndarray:
    """A Fenwick tree over ``counts``: entry i, from 1, sums as many counts up to the i-th as i's lowest set bit says."""
    tree, step = np.append(0, counts), 1
    while 2 * step < len(tree):
        at = np.arange(2 * step, len(tree), 2 * step)
        tree[at] += tree[at - step]
        step *= 2
    return tree


class Units:
    """Counts of units and code points in fixed blocks of some texts, and where units begin.

    A unit is a run of ASCII letters or any other single character. Texts are
    given as one run of UTF-8 bytes with the positions between them.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.size, blocks = len(data), -(-len(data) // BLOCK)
        letter = LETTER[data]
        self.chars, self.units = (np.zeros((blocks + 1) * BLOCK, bool) for _ in range(2))
        self.chars[:len(data)] = (data & 0xC0) != 0x80
        self.units[:len(data)] = self.chars[:len(data)]
        self.units[1:len(data)] &= ~(letter[1:] & letter[:-1])
        self.units[bounds[:-1][bounds[1:] > bounds[:-1]]] = True
        self.chars, self.units = self.chars.reshape(-1, BLOCK), self.units.reshape(-1, BLOCK)
        self.unit_tree, self.char_tree = (fenwick(m[:-1].sum(1)) for m in (self.units, self.chars))

    def before(self, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many units and code points begin before each byte position."""
        block, rest = position // BLOCK, position % BLOCK
        inside = np.arange(BLOCK) < rest[:, None]
        units, chars = ((m[block] & inside).sum(1) for m in (self.units, self.chars))
        while block.any():
            units, chars = units + self.unit_tree[block], chars + self.char_tree[block]
            block = block & (block - 1)
        return units, chars

    def find(self, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The byte position of the units with these ranks (from 0), and the code points before them.

        Steps of halving length lead to the block; the unit is then found among
        the block's own bytes. The rank after the last unit is the end.
        """
        block, chars, rest = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64), rank.copy()
        step = 1 << len(self.unit_tree).bit_length()
        while step:
            ahead = np.minimum(block + step, len(self.unit_tree) - 1)
            go = (block + step == ahead) & (self.unit_tree[ahead] <= rest)
            rest[go] -= self.unit_tree[ahead[go]]
            chars[go] += self.char_tree[ahead[go]]
            block[go] = ahead[go]
            step >>= 1
        place = (np.cumsum(self.units[block], 1) <= rest[:, None]).sum(1)
        chars += (self.chars[block] & (np.arange(BLOCK) < place[:, None])).sum(1)
        return np.minimum(block * BLOCK + place, self.size), chars


def fill_in_middle(docs: DataFrame, percent: int = 90, suffix_first: int = 20, seed: str = "1") -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row of ``docs`` (``doc_id``, ``text``).

    A text of ``n`` units (runs of ASCII letters, other single characters) is cut at two units drawn from
    a digest of ``seed`` and the document's id, so that reruns agree. ``output`` holds the parts behind their marks:

    * ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle;
    * ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle, for ``suffix_first`` percent of the texts reordered;
    * ``plain``: the text as it is, if it is empty or holds a mark, and for all but ``percent`` percent of the rest.

    The numbers of characters in prefix and middle are null for plain texts.
    Null texts are empty. Rows without an id share one draw, as do rows with
    the same id. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = (F.when((F.col("text") == "") | marked | (draws[2] % 100 >= percent), "plain")
            .when(draws[3] % 100 < suffix_first, "spm").otherwise("psm"))
    drawn = (docs.select("doc_id", text.alias("text"), digest.alias("digest"))
             .select("doc_id", "text", form.alias("form"), draws[0].alias("one"), draws[1].alias("two")))

    def reorder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, bounds = raw_bytes(batch.column("text"))
            units = Units(data, bounds)
            first, before = units.before(bounds)
            count = np.diff(first)
            cuts = np.sort([batch.column(c).to_numpy() % (count + 1) for c in ("one", "two")], 0)
            (a, to_a), (b, to_b) = (units.find(first[:-1] + cut) for cut in cuts)
            forms, whole, output = batch.column("form").to_pylist(), data.tobytes(), []
            for form, start, i, j, end in zip(forms, bounds.tolist(), a.tolist(), b.tolist(), bounds[1:].tolist()):
                prefix, middle, suffix = whole[start:i], whole[i:j], whole[j:end]
                output.append(whole[start:end] if form == "plain" else b"<P>%b<S>%b<M>%b" % (prefix, suffix, middle) if form == "psm"
                              else b"<S>%b<P>%b<M>%b" % (suffix, prefix, middle))
            plain = np.array([f == "plain" for f in forms], bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(count), batch.column("form"), pa.array(to_a - before[:-1], mask=plain),
                 pa.array(to_b - to_a, mask=plain), pa.array(output, pa.binary()).cast(pa.string())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = drawn.schema["doc_id"].dataType.simpleString()
    return drawn.mapInArrow(reorder, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    part = F.split(output, "<[PSM]>")
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def reordered_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's cuts, and digests of its reordered text and of the text restored from it."""
    made = fill_in_middle(spark.read.parquet(f"{base}/documents.parquet"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
