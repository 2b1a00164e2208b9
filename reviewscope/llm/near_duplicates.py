"""Near-duplicate documents by similarity sketches, banding and exact verification.

Two documents are linked when their sets of five-word shingles overlap by at least
the asked share; linked documents form groups, of which the smallest doc_id stays.

1. Each text gives a sketch of its shingle set. Sketching goes in rounds: a round
   hashes every shingle to one coordinate and keeps the smallest value there, later
   rounds only fill coordinates that are still empty, and from round ``SKETCH_SIZE``
   on, round ``SKETCH_SIZE + i`` puts all shingles into coordinate i, so that every
   coordinate fills. Most texts need two or three rounds, not one hash per coordinate.
2. Texts with equal sets are one class from here on, however many copies there are.
3. Classes that agree on a band of the sketch may be linked. Within a band value, all
   are compared with one leader. Where that leaves several
   groups, the classes outside the largest one are compared with the others block by
   block. So no list of all pairs of a group arises, and no link is lost.
4. Pairs whose sketches agree are confirmed on the full shingle sets, built anew.

With 32 bands of 5 coordinates, a pair at similarity 0.85 shares no band with a
probability of 7e-9, and agrees in too few coordinates with one of 1e-9.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BooleanType

from .bit_table import may_be_in
from .components import connected_components
from .hashing import mix, shingle_sets, slices, windows
from .store import read_table, stored

SHINGLE_WORDS = 5
BANDS = 32
BAND_WIDTH = 5
SKETCH_SIZE = BANDS * BAND_WIDTH

#: Rows of either side in one block of comparisons.
BLOCK = 1000
#: Shingles of either side in one block, unless a single text has more.
BLOCK_SHINGLES = 1_000_000

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def similarity_sketches(sets: list[np.ndarray], size: int = SKETCH_SIZE) -> np.ndarray:
    """One row of ``size`` coordinates for each set of 64-bit hashes; an empty set's
    coordinates are all the largest integer."""
    sketch = np.full(len(sets) * size, _EMPTY)
    lengths = np.array([len(s) for s in sets], dtype=np.int64)
    items = np.concatenate([*sets, np.empty(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets), dtype=np.int64), lengths)
    for turn in range(2 * size):
        if not len(items):
            break
        value = mix(items, turn + 1)
        at = owner * size + ((value >> np.uint64(40)) % np.uint64(size)).astype(np.int64) if turn < size else owner * size + (turn - size)
        # The round stands above the hash: what an earlier round has put down stays.
        value = (np.uint64(turn) << np.uint64(40)) | (value & np.uint64((1 << 40) - 1))
        np.minimum.at(sketch, at, value)
        open_sets = (sketch.reshape(len(sets), size) == _EMPTY).any(axis=1)
        left = open_sets[owner]
        items, owner = items[left], owner[left]
    return sketch.reshape(len(sets), size)


def _least_agreement(percent: int) -> int:
    """How many coordinates a pair at the asked similarity shares, less six deviations."""
    share = percent / 100
    return max(1, int(SKETCH_SIZE * share - 6 * (SKETCH_SIZE * share * (1 - share)) ** 0.5))


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    return (found for part in slices(texts) for found in shingle_sets(part, SHINGLE_WORDS))


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            sets = list(shingle_sets(part, SHINGLE_WORDS))
            sketches = similarity_sketches(sets)
            bands = np.stack([windows(mix(row), BAND_WIDTH)[::BAND_WIDTH] for row in sketches])
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
            sums = [(mix(s, 21).sum(dtype=np.uint64), mix(s, 22).sum(dtype=np.uint64)) for s in sets]
            keys = np.array(sums, dtype=np.uint64).reshape(len(sets), 2)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(part.first, len(sets)),
                batch.column(2).slice(part.first, len(sets)),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(_signed(keys[:, 0].copy())),
                pa.array(_signed(keys[:, 1].copy())),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS),
                                         pa.array(_signed(bands.ravel()))),
                # The lowest byte of each coordinate tells most different ones apart.
                pa.array([row.tobytes() for row in sketches.astype(np.uint8)], pa.binary()),
            ], names=["doc_id", "text_key", "n_shingles", "set_a", "set_b", "bands", "sketch"])


def _overlap(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * shared >= percent * (len(one) + len(other) - shared)


def _texts_of(ids: DataFrame, documents: DataFrame) -> DataFrame:
    """(doc_id, text) of the documents in ``ids`` (id), and of a few others."""
    own = F.xxhash64(F.coalesce("doc_id", F.lit(0).cast("long")))
    return documents.where(may_be_in(ids.select(F.xxhash64("id").alias("key")), "key", own)).select("doc_id", "text")


def _confirmed(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of doc_ids whose full shingle sets overlap by ``percent``.

    Only texts of the pairs travel, as texts: they compress, and hashes of their shingles don't.
    """
    def texts(side: str) -> DataFrame:
        return _texts_of(pairs.select(F.col(side).alias("id")), documents).toDF(side, f"text_{side}")

    @arrow_udf(BooleanType())
    def overlap(one: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array([_overlap(x, y, percent) for x, y in zip(_sets(one), _sets(other), strict=True)], pa.bool_())

    # A doc_id that comes with several texts brings them all; one that fits is enough.
    return (pairs.join(texts("b"), "b").join(texts("a"), "a")
            .where(overlap("text_a", "text_b")).select("a", "b").distinct())


def _led_pairs(members: DataFrame) -> DataFrame:
    """Each class (b) of a band value with the value's leader (a), once for each pair.

    One order of leaders holds for all bands, so that a large group has few of them.
    """
    order = F.xxhash64("id")
    leaders = members.groupBy("band").agg(F.min(F.struct(order.alias("order"), F.col("id"))).alias("first"),
                                          F.count("*").alias("n")).where("n > 1")
    return (members.join(leaders.select("band", F.col("first.id").alias("leader")), "band").where("id <> leader")
            .select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct())


def _alike(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches agree enough."""
    least = _least_agreement(percent)

    @arrow_udf(BooleanType())
    def agree(one: pa.Array, other: pa.Array) -> pa.Array:
        rows = [np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(len(x), SKETCH_SIZE) for x in (one, other)]
        return pa.array((rows[0] == rows[1]).sum(axis=1) >= least)

    return (pairs.join(sketches.toDF("a", "of_a"), "a").join(sketches.toDF("b", "of_b"), "b")
            .where(agree("of_a", "of_b")).select("a", "b"))


def _compare_block(percent: int):
    least = _least_agreement(percent)

    def compare(block: pa.Table) -> pa.Table:
        ids, groups, outside = (block.column(name).to_numpy() for name in ("id", "component", "outside"))
        sketch = np.frombuffer(b"".join(block.column("sketch").to_pylist()), np.uint8).reshape(len(ids), SKETCH_SIZE)
        bands = block.column("bands").combine_chunks().flatten().to_numpy().reshape(len(ids), BANDS)
        band = block.column("band")[0].as_py()
        others = np.flatnonzero(~outside)
        found = [np.empty((0, 3), np.int64)]
        for row in np.flatnonzero(outside):
            same = (sketch[others] == sketch[row]).sum(axis=1)
            like = (same >= least) & (groups[others] != groups[row])
            near, same = others[like], same[like]
            # A pair that shares several bands is looked at in the first of them.
            here = bands[row][(bands[near] == bands[row]).argmax(axis=1)] == band
            found.append(np.stack([same[here], np.full(here.sum(), row), near[here]], axis=1))
        pairs = np.concatenate(found)
        pairs = pairs[np.argsort(-pairs[:, 0], kind="stable"), 1:]
        rows = np.unique(pairs)
        sets = dict(zip(rows.tolist(), _sets(block.column("text").take(pa.array(rows))), strict=True))
        leads_to: dict[int, int] = {}

        def group(row: int) -> int:
            at = groups[row]
            while at in leads_to:
                at = leads_to[at]
            return at

        links = []
        for one, other in pairs.tolist():
            a, b = group(one), group(other)
            if a != b and _overlap(sets[one], sets[other], percent):
                leads_to[max(a, b)] = min(a, b)
                links.append((ids[one], ids[other]))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
    return compare


def _apart_links(members: DataFrame, groups: DataFrame, classes: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between classes of a band value that are in different groups so far.

    Each block compares its sketches, then the full shingle sets of those alike, and
    gives back only the links that join groups, not all pairs.
    """
    placed = (members.join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("band", "id", "n_shingles", F.coalesce("component", "id").alias("component")))
    weight = F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // BLOCK).cast("long"))
    sizes = placed.groupBy("band", "component").agg(F.sum(weight).alias("weight"))
    blocks = lambda amount: F.ceil(amount / BLOCK_SHINGLES)
    mixed = (sizes.groupBy("band").agg(F.max(F.struct("weight", "component")).alias("largest"), F.sum("weight").alias("all"), F.count("*").alias("parts"))
             .where("parts > 1")
             .select("band", F.col("largest.component").alias("largest"), blocks(F.col("all")).alias("blocks"),
                     blocks(F.col("all") - F.col("largest.weight")).alias("outside_blocks")))
    placed = stored(placed.join(mixed, "band").drop("n_shingles"))
    content = (_texts_of(placed, documents).withColumnRenamed("doc_id", "id")
               .join(classes.select("id", "bands", "sketch"), "id"))
    part = lambda n: F.pmod(F.xxhash64("id"), n)
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    cell = lambda outside, block, other: F.struct(F.lit(outside).alias("outside"), block.alias("block"), other.alias("with"))
    cells = F.concat(
        F.transform(every("outside_blocks"), lambda n: cell(False, part(F.col("blocks")), n)),
        F.when(F.col("component") != F.col("largest"),
               F.transform(every("blocks"), lambda n: cell(True, n, part(F.col("outside_blocks"))))).otherwise(F.array()))
    return (placed.join(content, "id").select("band", "id", "component", "sketch", "bands", "text", F.explode(cells).alias("cell"))
            .select("band", "id", "component", "sketch", "bands", "text", "cell.*")
            .groupBy("band", "block", "with").applyInArrow(_compare_block(percent), "a long, b long"))


def _grouped(documents: DataFrame, percent: int) -> DataFrame:
    """The columns of ``near_duplicate_groups`` and text_key, the hash of the text."""
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    sketched = stored(documents.mapInArrow(
        _sketch_batches, "doc_id long, text_key long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary"))
    classes = stored(sketched.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
                     .agg(F.min(F.struct("doc_id", "n_shingles", "bands", "sketch")).alias("first"))
                     .select("set_a", "set_b", F.col("first.doc_id").alias("id"), "first.n_shingles", "first.bands", "first.sketch"))
    members = classes.select("id", "n_shingles", F.explode("bands").alias("band"))
    crowded = members.groupBy("band").count().where("count > 1").select("band")
    members = stored(members.join(crowded, "band"))
    sketches = stored(classes.select("id", "sketch").join(members.select("id").distinct(), "id", "left_semi"))
    links = stored(_confirmed(stored(_alike(_led_pairs(members), sketches, percent)), documents, percent))
    links = links.union(stored(_apart_links(members, connected_components(links), classes, documents, percent)))
    groups = stored(connected_components(links))
    classes = stored(classes.join(groups.withColumnRenamed("node", "id"), "id", "left")
                     .select("set_a", "set_b", F.coalesce("component", "id").alias("component_id")))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (sketched.drop("bands", "sketch").join(classes, ["set_a", "set_b"], "left")
            .select("doc_id", "text_key", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))


def near_duplicate_groups(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Group the documents whose shingle sets are at least ``percent`` percent alike.

    Takes ``doc_id`` and ``text``; returns one row per input row: doc_id,
    n_shingles (distinct shingles), component_id (smallest doc_id of the group) and
    kept (whether it is that document). A null, empty or blank text has no shingles
    and is linked with nothing. Rows without a doc_id can't stand for a group; they
    get the component_id of their copies that have one, else null, and are not kept.
    """
    return _grouped(documents, percent).drop("text_key")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` at a similarity of 0.85."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), percent=85)


def without_near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of near duplicates; columns stay.

    Of rows with equal doc_id and text, one stays. Rows without a doc_id stay if no copy
    has one, one row for each text.
    """
    row = {"_row_id": F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "_text_key": F.xxhash64("text")}
    kept = stored(_grouped(documents, percent).where("kept or doc_id is null and component_id is null")
                  .select(row["_row_id"].alias("_row_id"), F.col("text_key").alias("_text_key")).distinct())
    return documents.withColumns(row).join(kept, list(row), "left_semi").dropDuplicates(list(row)).drop(*row)
