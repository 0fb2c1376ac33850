"""Near-duplicate documents by weighted Jaccard similarity of their five-word shingles.

A document is a bag of shingles, each weighted by how often it occurs.
BagMinHash draws, for every shingle, Poisson processes over intervals of weight
that double in width; a shingle owns the points that lie below its weight.  Each
point belongs to a random register, and the register keeps its earliest point.
Two documents agree in a register with a probability equal to their similarity.

Registers are cut into bands, and documents that agree in a whole band are
candidates.  Candidates are compared with the first document of their band by
exact overlap of the bags, so a group of n copies costs n comparisons.  Bands that
then still hold documents of different classes are compared with a few other members
that are likely to link many.  All comparisons that are left after that are made.  So no link
that could join two classes is left out, and no group is compared pair by pair.

Equal texts are one text throughout.  Texts under five words are one shingle.
Null and empty texts are equal to each other and to nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.storage import checkpointed
from ledgerline.llm.text_arrays import Texts, mix, range_hashes, slices, window_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 35, 6
REGISTERS = BANDS * BAND_ROWS

#: Groups of elements, by hash, in which shared elements are counted to bound how far two bags can overlap.
ELEMENT_GROUPS = 32

#: All comparisons across the classes of a band are made once there are this few for each of its documents.
PAIRS_PER_MEMBER = 4

#: Documents of each band that its others are compared with before that.
CHOSEN = 4

#: Points drawn in one step, for all shingles together and for each.
POINTS_AT_ONCE, MOST_POINTS = 1 << 15, 512

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from hashes."""
    return ((x >> np.uint64(11)).astype(float) + 1) * 2.0**-53


def bag_signatures(docs: np.ndarray, keys: np.ndarray, weights: np.ndarray, n_docs: int) -> np.ndarray:
    """One row of registers for each document, from the distinct shingles of each and their whole weights."""
    registers = np.full(n_docs * REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    totals = np.bincount(docs, weights, n_docs)
    # Points after this time matter only if a register is still empty; then the document is drawn again for longer.
    until = (np.log(REGISTERS) + 3) * REGISTERS / np.maximum(totals, 1)
    open_docs = totals > 0
    while open_docs.any():
        level = 0
        rows = np.flatnonzero(open_docs[docs])
        while len(rows):
            # Level 0 is the weight from 0 to 1, level j that from 2^(j-1) to 2^j.
            low = 0 if level == 0 else 2 ** (level - 1)
            width = max(low, 1)
            at, seed, time, drawn = rows, mix(keys[rows] ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)), np.zeros(len(rows)), 0
            while len(at):
                # A few shingles get many points each at a time, many shingles one; the points are the same.
                block = min(max(POINTS_AT_ONCE // len(at), 1), MOST_POINTS)
                state = mix(seed[:, None] + np.arange(drawn + 1, drawn + block + 1, dtype=np.uint64) * _GOLDEN)
                times = np.cumsum(np.column_stack([time, -np.log(_uniform(state)) / width]), axis=1)[:, 1:]
                early = times <= until[docs[at]][:, None]
                row, state, when = np.nonzero(early)[0], state[early], times[early]
                place = mix(state ^ _GOLDEN)
                owned = low + (place >> np.uint64(32)).astype(float) * 2.0**-32 * width < weights[at[row]]
                register = (place[owned] & np.uint64(0xFFFFFFFF)) % np.uint64(REGISTERS)
                value = when[owned].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | state[owned] >> np.uint64(32)
                np.minimum.at(registers, docs[at[row[owned]]] * REGISTERS + register.astype(np.int64), value)
                going = early[:, -1]
                at, seed, time, drawn = at[going], seed[going], times[going, -1], drawn + block
            level += 1
            rows = rows[weights[rows] > width + low * (level > 1)]
        open_docs &= (registers.reshape(n_docs, -1) == np.iinfo(np.uint64).max).any(axis=1)
        until = until * 2
    return registers.reshape(n_docs, -1)


def shingle_bags(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all documents and their documents; shorter texts are one shingle."""
    starts, docs = texts.window_starts(SHINGLE_WORDS)
    words = texts.word_hashes()
    keys = window_hashes(words, starts, SHINGLE_WORDS)
    short = np.flatnonzero((texts.n_words > 0) & (texts.n_words < SHINGLE_WORDS))
    whole = range_hashes(words, texts.word_offsets[short], texts.word_offsets[short + 1])
    return np.concatenate([keys, whole]), np.concatenate([docs, short])


def _sorted_bags(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles sorted by document and hash, their documents, and where each distinct one begins."""
    keys, docs = shingle_bags(texts)
    order = np.lexsort((keys, docs))
    keys, docs = keys[order], docs[order]
    return keys, docs, np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1]))[: len(keys)])


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bands of each text with a word."""
    for batch in slices(batches):
        texts = Texts(batch.column("text"))
        keys, docs, begins = _sorted_bags(texts)
        n = batch.num_rows
        registers = bag_signatures(docs[begins], keys[begins], np.diff(np.append(begins, len(keys))), n)
        bands = mix(window_hashes(registers.ravel(), np.arange(0, n * REGISTERS, BAND_ROWS), BAND_ROWS) + np.tile(np.arange(BANDS, dtype=np.uint64), n))
        has_words = texts.n_words > 0
        offsets = np.append(0, np.cumsum(np.where(has_words, BANDS, 0)))
        bands = bands.reshape(n, BANDS)[has_words].ravel()
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(bands.view(np.int64)))], names=["node", "bands"])


def _bagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bag of each text; the kth copy of a shingle is an element of its own, so overlaps of bags are those of sets."""
    for batch in slices(batches):
        keys, docs, begins = _sorted_bags(Texts(batch.column("text")))
        copy = np.arange(len(keys)) - np.repeat(begins, np.diff(np.append(begins, len(keys))))
        elements = (mix(keys + copy.astype(np.uint64) * _GOLDEN) >> np.uint64(32)).astype(np.uint32).view(np.int32)
        offsets = np.append(0, np.cumsum(np.bincount(docs, minlength=batch.num_rows)))
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(elements))], names=["node", "bag"])


def overlap(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two bags."""
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)


def text_node() -> Column:
    """The node of a text: a 64-bit hash, so equal texts are one node wherever they stand."""
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))


def _linked(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """The pairs whose bags overlap enough."""
    both = pairs.join(bags.toDF("a", "bag_a"), "a").join(bags.toDF("b", "bag_b"), "b")
    alike = F.least(F.size("bag_a"), F.size("bag_b")) >= SIMILARITY * F.greatest(F.size("bag_a"), F.size("bag_b"))
    return checkpointed(both.filter(alike & (overlap(F.col("bag_a"), F.col("bag_b")) >= SIMILARITY)).select("a", "b"))


def _shared_elements(bags: DataFrame) -> DataFrame:
    """The size of each bag and, by group, how many of its elements stand in another bag too."""
    elements = bags.select("node", F.explode("bag").alias("element")).groupBy("element").agg(F.min("node").alias("node"), F.max("node").alias("other"))
    group = F.pmod("element", F.lit(ELEMENT_GROUPS))
    shared = F.array(*[F.count_if((group == g) & ~F.col("own")).cast("int") for g in range(ELEMENT_GROUPS)])
    own = elements.filter("node = other").select("node", "element", F.lit(True).alias("own"))
    every = bags.select("node", F.explode("bag").alias("element")).join(own, ["node", "element"], "left").withColumn("own", F.coalesce("own", F.lit(False)))
    return every.groupBy("node").agg(F.count("*").alias("size"), F.count_if(~F.col("own")).alias("n_shared"), shared.alias("shared"))


def _sizes_may_link(a: str, b: str) -> Column:
    """Whether two documents can be similar enough, by the sizes of their bags and of the parts that others share."""
    return F.least(F.col(f"{a}n_shared"), F.col(f"{b}n_shared")) * (1 + SIMILARITY) >= _needed(a, b)


def _groups_may_link(a: str, b: str) -> Column:
    """The same by group of elements: in none do the bags overlap by more than either shares."""
    most = sum((F.least(F.col(f"{a}shared")[g], F.col(f"{b}shared")[g]) for g in range(1, ELEMENT_GROUPS)), F.least(F.col(f"{a}shared")[0], F.col(f"{b}shared")[0]))
    return most * (1 + SIMILARITY) >= _needed(a, b)


def _may_link(a: str, b: str) -> Column:
    return _sizes_may_link(a, b) & _groups_may_link(a, b)


def _needed(a: str, b: str) -> Column:
    # Bags are counted in whole elements, so the slack only keeps rounding from refusing pairs of exactly SIMILARITY.
    return SIMILARITY * (F.col(f"{a}size") + F.col(f"{b}size")) - 1e-6


def _renamed(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(*[prefix + c for c in df.columns])


def _led(banded: DataFrame) -> DataFrame:
    """The members of bands with more than one text, each with the first text of its band."""
    leaders = banded.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last")).filter("leader <> last")
    return banded.join(leaders.select("band", "leader"), "band")


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """The texts that have a near-duplicate, as node and component; other texts are missing."""
    texts = docs.select(text_node().alias("node"), F.col("text").cast("string").alias("text"))
    signed = checkpointed(texts.mapInArrow(_signed, "node long, bands array<long>").groupBy("node").agg(F.first("bands").alias("bands")))
    banded = signed.select("node", F.explode("bands").alias("band"))
    # Only candidates need their bags, and all copies of a text have one.
    candidates = texts.join(_led(banded).select("node").distinct(), "node", "left_semi")
    bags = checkpointed(candidates.mapInArrow(_bagged, "node long, bag array<int>").groupBy("node").agg(F.first("bag").alias("bag")))
    shared = checkpointed(_shared_elements(bags))
    # A text links to none if too little of it stands in any other, whatever bands they share.
    able = shared.filter(F.col("n_shared") >= SIMILARITY * F.col("size") - 1e-6).select("node", "size", "n_shared")
    members = checkpointed(_led(banded.join(able, "node")))
    links = _linked(members.filter("node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct(), bags)
    found = components(links)
    for chosen_done in (False, True):
        placed = members.drop("component").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
        mixed = placed.groupBy("band", "component").count().groupBy("band").agg(F.sum("count").alias("n"), F.sum(F.col("count") * F.col("count")).alias("n_same"))
        mixed = checkpointed(mixed.withColumn("n_across", (F.col("n") * F.col("n") - F.col("n_same")) / 2).filter("n_across > 0"))
        across, n = mixed.agg(F.sum("n_across"), F.sum("n")).first()
        if not n:
            break
        # Bands without documents of different classes are done.
        members = placed.join(mixed.select("band"), "band", "left_semi")
        members = checkpointed(members.select("band", "node", "component", "size", "n_shared"))
        last = across <= PAIRS_PER_MEMBER * n or chosen_done
        if last:
            # Groups are compared inside the join, so that pairs which cannot link are never made.
            whole = members.join(shared.select("node", "shared"), "node")
            across_classes = (F.col("band") == F.col("other_band")) & (F.col("component") > F.col("other_component"))
            pairs = whole.join(_renamed(whole, "other_"), across_classes & _may_link("", "other_"))
            pairs = pairs.select(F.greatest("node", "other_node").alias("a"), F.least("node", "other_node").alias("b")).distinct()
        else:
            # Documents with few changes of their own link to most of the others.
            rank = [F.col("n_shared") / F.col("size") + F.lit(i * 0.02) * F.pmod(F.xxhash64("node", F.lit(i)), F.lit(1000)) / 1000 for i in range(CHOSEN)]
            best = [F.max_by(F.struct("node", "component", "size", "n_shared"), F.struct(r, "node")) for r in rank]
            chosen = members.groupBy("band").agg(F.array_distinct(F.array(*best)).alias("chosen")).select("band", F.inline("chosen"))
            pairs = members.join(_renamed(chosen, "other_"), F.col("band") == F.col("other_band"))
            pairs = pairs.filter((F.col("component") != F.col("other_component")) & _sizes_may_link("", "other_"))
            pairs = pairs.select(F.greatest("node", "other_node").alias("a"), F.least("node", "other_node").alias("b")).distinct()
            both = pairs.join(_renamed(shared, "a_"), F.col("a") == F.col("a_node")).join(_renamed(shared, "b_"), F.col("b") == F.col("b_node"))
            pairs = both.filter(_groups_may_link("a_", "b_")).select("a", "b")
        links = links.unionByName(_linked(pairs, bags))
        found = components(links)
        if last:
            break
    return found


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Each document's id with its class: the smallest id among the documents that near-duplicate links join to it.

    ``docs`` has doc_id and text.  Repeated rows are returned as often as they occur.
    """
    found = near_duplicate_components(docs)
    ids = checkpointed(docs.select("doc_id", text_node().alias("node")).join(found, "node", "left").select("doc_id", F.coalesce("component", "node").alias("component")))
    classes = ids.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return ids.join(classes, "component").select("doc_id", "class_id", "class_size")


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """One document of each class, that with the smallest id, with all its columns; equal rows count as one."""
    node, component, first = "_near_node", "_near_component", "_near_first"
    keyed = docs.withColumn(node, text_node())
    ids = keyed.select("doc_id", node).join(near_duplicate_components(docs).toDF(node, component), node, "left")
    ids = ids.groupBy(F.coalesce(component, node).alias(component)).agg(F.min(F.struct("doc_id", node)).alias(first))
    chosen = ids.select(F.col(f"{first}.{node}").alias(node), F.col(f"{first}.doc_id").alias(first))
    kept = keyed.join(chosen, (keyed[node] == chosen[node]) & keyed["doc_id"].eqNullSafe(chosen[first])).drop(chosen[node]).drop(first)
    return kept.dropDuplicates([node]).drop(node)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its near-duplicate class."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
