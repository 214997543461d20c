"""Groups of near-duplicate texts by the Jaccard similarity of their word shingles.

Two texts are linked when their sets of shingles overlap by ``percent`` of
their union.  The result is exact; no candidate is given up.

1.  Texts with equal sets are represented by one of them.
2.  A text can only have a link if few of its shingles are its own.  That is
    first tested on a fixed quarter of all hash values, which settles most
    texts, and then on the whole sets of the others.
3.  Linked texts share one of their rarest shingles.  Texts are partitioned
    into groups that share such shingles; large groups are split.
4.  The token-group matrix says which groups hold a shingle.  Only groups that
    share a rare one meet.  There, a text is compared with the members of a
    group only if enough of its shingles are in the union of the group's.
5.  Every group first meets one other group for each shingle.  Groups whose
    members are then all connected need not meet any more, so a large family
    of copies does not lead to all pairs of its groups.

Shingles are compared by 64-bit hashes.  Words are runs without ASCII white
space, with A-Z in lower case.  A text of fewer words than a shingle has the
whole sequence as its only one; a null text or one without words has none and
no link.  Rows repeated under one doc_id count as copies; rows without doc_id
are returned without a component.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.llm.chunks import slices, text_buffers
from bidwright.llm.components import connected_components
from bidwright.llm.storage import read_documents, stored, text_or_empty

#: Shingles in a group, about, so that two groups fit one task with ease.
GROUP_SHINGLES = 200_000
#: The quarter of hash values on which texts are first judged.
SAMPLED_BELOW = -(2**63) + 2**62


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over all 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: A number for each byte, the same for A-Z as for a-z.
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 2**64)
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False


def _powers(base: int, n: int) -> np.ndarray:
    values = np.full(n, base, np.uint64)
    values[:1] = 1
    return np.cumprod(values, dtype=np.uint64)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the first word of each text."""
    gaps = np.zeros(len(data) + len(offsets), bool)
    place = np.arange(len(data)) + np.repeat(np.arange(1, len(offsets)), np.diff(offsets))
    gaps[place] = _IS_WORD[data]
    starts = np.flatnonzero(gaps[1:] & ~gaps[:-1]) + 1
    ends = np.flatnonzero(gaps[:-1] & ~gaps[1:]) + 1
    firsts = np.searchsorted(starts, offsets + np.arange(len(offsets)), "right")
    values = np.zeros(len(gaps) + 1, np.uint64)
    values[place + 1] = _BYTES[data]
    sums = np.cumsum(values * _powers(_BASE, len(values)), dtype=np.uint64)
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(values))[starts]), firsts


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, as signed numbers."""
    hashes, firsts = word_hashes(*text_buffers(column))
    factors = [np.uint64((_BASE * (2 * k + 3)) % 2**64) for k in range(words)]
    n = max(0, len(hashes) - words + 1)
    joined = np.zeros(n, np.uint64)
    for k, factor in enumerate(factors):
        joined = mix(joined + hashes[k : k + n] * factor)
    sets = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if b - a >= words:
            found = np.unique(joined[a : b - words + 1].view(np.int64))
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for k in range(a, b):
                whole = mix(whole * factors[0] + hashes[k])
            found = whole.view(np.int64)
        else:
            found = np.zeros(0, np.int64)
        sets.append(found)
    return sets


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*values, np.zeros(0, np.int64)]))


def _sketch(words: int) -> Callable:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), words)
            sums = [(int(s.sum()), int(mix(s.view(np.uint64)).sum().astype(np.int64))) for s in sets]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "sum_a": pa.array([a for a, _ in sums], pa.int64()),
                    "sum_b": pa.array([b for _, b in sums], pa.int64()),
                    "sampled": _lists([s[: np.searchsorted(s, SAMPLED_BELOW)] for s in sets]),
                }
            )

    return sketch


def _whole(words: int) -> Callable:
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = _lists(shingle_sets(batch.column("text"), words))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], ["doc_id", "shingles"])

    return whole


def _few_of_their_own(sets: DataFrame, column: str, spare: Column) -> DataFrame:
    """Rows of ``sets`` with at most ``spare`` shingles that no other row has."""
    own = (
        sets.select("doc_id", F.explode(column).alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
        .where("n = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_own"))
    )
    return sets.join(own, "doc_id", "left").where(F.coalesce("n_own", F.lit(0)) <= spare).drop("n_own")


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles by which linked texts must find each other: doc_id, shingle.

    If a text may miss k of its shingles in a partner, one of its k + 1 rarest
    is shared.  Those that no other text has cannot be the one.
    """
    each = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    counts = each.groupBy("shingle").agg(F.count("*").alias("n"))
    spare = F.floor(F.size("ranked") * (100 - percent) / 100).cast("int")
    return (
        each.join(counts, "shingle")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("ranked"))
        .select("doc_id", F.explode(F.slice("ranked", F.lit(1), spare + 1)).alias("rare"))
        .where("rare.n > 1")
        .select("doc_id", F.col("rare.shingle").alias("shingle"))
    )


def _grouped(rare: DataFrame, sizes: DataFrame) -> DataFrame:
    """Partition texts into groups of bounded size: doc_id, group_id."""
    keyed = rare.withColumn("key", F.col("doc_id"))
    for _ in range(2):  # texts take the smallest doc_id seen by way of shared rare shingles
        near = keyed.groupBy("shingle").agg(F.min("key").alias("near"))
        keys = keyed.join(near, "shingle").groupBy("doc_id").agg(F.min("near").alias("key"))
        keyed = rare.join(keys, "doc_id")
    keys = keys.join(sizes, "doc_id")
    parts = keys.groupBy("key").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    return keys.join(parts, "key").select("doc_id", F.xxhash64("key", part).alias("group_id"))


def link_groups(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Links between the sets of two groups, or within one, that connect all linked sets.

    Returns places in ``left + right``.  A set is compared with the members of
    a group only if their union holds enough of its shingles.
    """
    members = left if right is None else right
    shift = 0 if right is None else len(left)
    union, codes = np.unique(np.concatenate(members), return_inverse=True)
    sizes = np.array([len(m) for m in members])
    starts = np.cumsum(sizes) - sizes
    root = list(range(len(left) + len(right or [])))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    links = []
    for k, query in enumerate(left):
        at = np.minimum(np.searchsorted(union, query), len(union) - 1)
        inside = union[at] == query
        if 100 * int(inside.sum()) < percent * len(query):
            continue
        flags = np.zeros(len(union), np.int64)
        flags[at[inside]] = 1
        common = np.add.reduceat(flags[codes], starts)
        for j in np.flatnonzero(100 * common >= percent * (sizes + len(query) - common)).tolist():
            a, b = find(k), find(j + shift)
            if a != b:
                root[b] = a
                links.append((k, j + shift))
    return links


def _meet(percent: int) -> Callable:
    def meet(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        sets = [s.values.to_numpy() for s in table["shingles"].combine_chunks()] if len(table) else []
        first = table["first"].to_numpy(zero_copy_only=False)
        order = np.concatenate([np.flatnonzero(first), np.flatnonzero(~first)])
        left = [sets[k] for k in np.flatnonzero(first)]
        right = [sets[k] for k in np.flatnonzero(~first)]
        links = link_groups(left, right or None, percent)
        ends = np.array([(order[a], order[b]) for a, b in links], np.int64).reshape(-1, 2)
        return pa.table({"a": ids[ends[:, 0]], "b": ids[ends[:, 1]]})

    return meet


def _links(sets: DataFrame, groups: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Let pairs of groups (columns one and two) meet."""
    sides = pairs.select("one", "two", F.explode(F.array_distinct(F.array("one", "two"))).alias("group_id"))
    return (
        sides.join(groups, "group_id")
        .join(sets, "doc_id")
        .select("one", "two", "doc_id", "shingles", (F.col("group_id") == F.col("one")).alias("first"))
        .groupBy("one", "two")
        .applyInArrow(_meet(percent), "a long, b long")
    )


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The class of every row of ``docs``: doc_id, n_shingles, component_id (smallest doc_id reachable by links)."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    schema = "doc_id long, n_shingles long, sum_a long, sum_b long, sampled array<long>"
    sketched = stored(texts.mapInArrow(_sketch(words), schema), "shingle-samples")
    key = ["n_shingles", "sum_a", "sum_b"]
    same = stored(
        sketched.where("n_shingles > 0 and doc_id is not null").groupBy(*key).agg(F.min("doc_id").alias("first_id")),
        "equal-sets",
    )
    sample = sketched.join(same.select(*key, F.col("first_id").alias("doc_id")), [*key, "doc_id"]).dropDuplicates(["doc_id"])
    spare = F.floor(F.col("n_shingles") * (100 - percent) / 100)
    likely = stored(_few_of_their_own(sample, "sampled", spare).select("doc_id"), "likely-duplicates")
    chosen = texts.join(likely.hint("shuffle_hash"), "doc_id", "left_semi")
    sets = stored(chosen.mapInArrow(_whole(words), "doc_id long, shingles array<long>").dropDuplicates(["doc_id"]), "shingle-sets")
    rare = stored(_rare_shingles(sets, percent), "rare-shingles")
    sizes = sets.select("doc_id", F.size("shingles").alias("n_shingles"))
    groups = stored(_grouped(rare, sizes), "groups")
    matrix = stored(rare.join(groups, "doc_id").select("shingle", "group_id").distinct(), "token-group-matrix")

    # Each group by itself, and with the first group of each of its shingles.
    first = matrix.groupBy("shingle").agg(F.min("group_id").alias("one"))
    pairs = matrix.join(first, "shingle").select("one", F.col("group_id").alias("two")).where("one <> two")
    alone = groups.select(F.col("group_id").alias("one"), F.col("group_id").alias("two"))
    met = stored(pairs.unionByName(alone).distinct(), "met-groups")
    links = stored(_links(sets, groups, met, percent), "links")

    # Groups that are not yet one component with the first group of a shingle meet all others that have it.
    reached = connected_components(links)
    named = groups.join(reached, groups["doc_id"] == reached["node"], "left").groupBy("group_id").agg(
        F.min(F.coalesce("component", "doc_id")).alias("low"), F.max(F.coalesce("component", "doc_id")).alias("high")
    )
    named = stored(named, "group-components")
    lead = named.select(F.col("group_id").alias("one"), F.col("low").alias("lead_low"), F.col("high").alias("lead_high"))
    apart = (
        matrix.join(first, "shingle")
        .join(named, "group_id")
        .join(lead, "one")
        .where("group_id <> one and not (low = high and lead_low = lead_high and low = lead_low)")
        .select("shingle", F.col("group_id").alias("x"))
    )
    others = apart.join(matrix, "shingle").where("x <> group_id")
    rest = others.select(F.least("x", "group_id").alias("one"), F.greatest("x", "group_id").alias("two")).distinct()
    rest = rest.join(met, ["one", "two"], "left_anti")
    links = stored(links.unionByName(_links(sets, groups, rest, percent)), "links")

    classes = connected_components(links)
    named = same.join(classes, same["first_id"] == classes["node"], "left").select(
        *key, F.coalesce("component", "first_id").alias("component_id")
    )
    return sketched.drop("sampled").join(named, key, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its class when 90 % of three-word shingles are shared."""
    return near_duplicate_groups(read_documents(spark, folder, "doc_id", "text"), words=3, percent=90)


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stand for their class, that with the smallest doc_id; rows without doc_id stay."""
    classes = near_duplicate_groups(docs, words, percent)
    dropped = classes.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
