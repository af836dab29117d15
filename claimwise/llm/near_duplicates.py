"""Near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

Hashed shingles are dealt into groups.  Two similar sets differ in so few
shingles that at least one group is the same in both, so documents only meet
under a shared group.  Small sets could leave the equal group empty; they meet
under single shingles, the first in hash order, of which similar sets share one.
There, the numbers of shingles per group are a point: an
R-tree over the points bounds the overlap of two sets by the sum of the
smaller coordinates, and only pairs that it cannot rule out are compared.

Most of a large family of near copies is joined by comparing everyone with one
document, the first under most of its groups.  The tree then searches only between
documents that are still apart, so the work does not grow with the square of a
family's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.llm.components import components
from claimwise.llm.corpus import map_texts, read_table
from claimwise.llm.words import NOT_SPACE, distinct, find_words, mixed, runs
from claimwise.sources.workspace import checkpoint_root

#: Coordinates of a point, and points in a leaf of the tree.
GROUPS, LEAF = 64, 32
#: Sets with fewer shingles meet under single shingles.
SMALL = 100
#: Rows under one shared group that a task searches together.
CHUNK = 4_000
#: Bits (as powers of two) of the maps that tell which shingles a set lacks.
SHORTEST, LONGEST = 6, 16
#: Words of such maps that are compared at a time.
MAP_WORDS = 1 << 20
#: Bits (as a power of two) of the map that tells which documents to read again, at most 8 MB.
MAP_BITS = 26
_BITS = np.uint64(50)
_MASK = np.uint64((1 << 50) - 1)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts' distinct shingles as sorted hashes, and where each text's begin (and the last end)."""
    words = find_words(texts, NOT_SPACE)
    hashes, at = runs(words.hashes(), words.first, width)
    text = np.searchsorted(words.first, at, side="right").astype(np.uint64) - np.uint64(1)
    both = distinct((text << _BITS) | (hashes >> np.uint64(14)))
    return both & _MASK, np.searchsorted(both, np.arange(len(texts) + 1, dtype=np.uint64) << _BITS)


def size_classes(percent: int, largest: int) -> np.ndarray:
    """Smallest sizes of classes; similar sets are in the same class or in neighbouring ones."""
    least = [1]
    while least[-1] <= largest:
        least.append(max(least[-1] + 1, least[-1] * 100 // percent + 1))
    return np.array([*least, least[-1] * 100 // percent + 1, 1 << 62])


def shared_groups(shingles: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, key) of what similar texts share: equal keys mean equal groups, or equal shingles of small sets.

    Sets of at most u shingles that are similar enough differ in at most
    2u(100 - percent) / (100 + percent) of them; there is one group more.
    A set of n shingles shares at least s = n percent / 100 of them with a similar
    one, so in an order common to all, the first n - s + 1 of both have one in common.
    """
    size = np.diff(first)
    bounds = size_classes(percent, int(size.max(initial=1)))
    own = np.searchsorted(bounds, size, side="right") - 1
    sums = np.append(np.uint64(0), np.cumsum(mixed(shingles + np.uint64(1))))
    text = np.repeat(np.arange(len(size)), size)
    found = []
    for scheme in (own, own + 1):
        largest = np.minimum(bounds[np.minimum(scheme + 1, len(bounds) - 1)], 1 << 30) - 1
        groups = (2 * largest * (100 - percent) // (100 + percent) + 1).astype(np.uint64)
        group = (shingles * groups[text]) >> _BITS
        start = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (text[1:] != text[:-1]))) if len(text) else text
        content = sums[np.append(start[1:], len(text))] - sums[start] if len(text) else sums[:0]
        label = group[start] * np.uint64(1 << 20) + scheme[text[start]].astype(np.uint64)
        large = size[text[start]] >= SMALL
        found.append((text[start][large], mixed(content ^ mixed(label + np.uint64(1)))[large]))
    # Sets that may be similar to a small one have both kinds of keys.
    early = np.arange(len(text)) - first[:-1][text] <= size[text] - (size[text] * percent + 99) // 100
    early &= size[text] * percent < SMALL * 100
    found.append((text[early], mixed(shingles[early] ^ np.uint64(1 << 63))))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def points(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many shingles of each text fall in each of GROUPS groups."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    group = (shingles % np.uint32(GROUPS)).astype(np.int64)
    return np.bincount(text * GROUPS + group, minlength=(len(first) - 1) * GROUPS).reshape(-1, GROUPS)


def map_lengths(size: np.ndarray) -> np.ndarray:
    """Bits (as a power of two) of the map of a set: at least one per shingle, up to LONGEST."""
    return np.clip(np.ceil(np.log2(np.maximum(size, 1))), SHORTEST, LONGEST).astype(np.int64)


def shingle_maps(shingles: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bit maps of the texts' shingles in 64-bit words, and where each text's begin (and the last end)."""
    size = np.diff(first)
    bits = map_lengths(size)
    start = np.append(0, np.cumsum(1 << (bits - 6)))
    text = np.repeat(np.arange(len(size)), size)
    place = shingles.astype(np.int64) & ((1 << bits[text]) - 1)
    words = np.zeros(start[-1], np.uint64)
    np.bitwise_or.at(words, start[text] + (place >> 6), np.uint64(1) << (place & 63).astype(np.uint64))
    return words, start


def may_be_similar(pairs: np.ndarray, size: np.ndarray, words: np.ndarray, start: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sets may be similar by their maps.

    Every place that only one of two maps marks stands for a shingle that the
    other set lacks.  The longer map is folded to the length of the shorter one.
    """
    bits = map_lengths(size)
    possible = np.zeros(len(pairs), bool)
    shorter, longer = bits[pairs].min(axis=1, initial=99), bits[pairs].max(axis=1, initial=0)
    for low, high in {*zip(shorter.tolist(), longer.tolist())}:
        own = np.flatnonzero((shorter == low) & (longer == high))
        step, length = max(1, MAP_WORDS >> (high - 6)), 1 << (low - 6)
        for part in (own[i:i + step] for i in range(0, len(own), step)):
            maps = []
            for side in pairs[part].T:
                folded = np.zeros((len(part), length), np.uint64)
                for k in range(1 << (high - low)):
                    # A map of the shorter length is read again, which changes nothing.
                    offset = np.where(bits[side] == high, k * length, 0)
                    folded |= words[(start[side] + offset)[:, None] + np.arange(length)]
                maps.append(folded)
            a, b = pairs[part].T
            common = np.minimum(size[a] - np.bitwise_count(maps[0] & ~maps[1]).sum(axis=1, dtype=np.int64),
                                size[b] - np.bitwise_count(maps[1] & ~maps[0]).sum(axis=1, dtype=np.int64))
            possible[part] = (100 + percent) * common >= percent * (size[a] + size[b])
    return possible


def tree_search(point: np.ndarray, label: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """Pairs of rows with different labels that may be similar by their points, some at a time.

    The tree's leaves hold neighbours by size and first coordinates.  A leaf is
    left out if even its largest coordinates overlap too little.
    """
    size = point.sum(axis=1)
    order = np.lexsort([*(point[:, k] // 4 for k in (1, 0)), size]) if len(point) > LEAF else np.arange(len(point))
    leaves = [order[i:i + LEAF] for i in range(0, len(order), LEAF)]
    high = np.stack([point[leaf].max(axis=0) for leaf in leaves])
    low_size, high_size = (np.array([f(size[leaf]) for leaf in leaves]) for f in (np.min, np.max))
    for i, leaf in enumerate(leaves):
        found = []
        # Overlap o and sizes a, b are similar if 100 o >= percent (a + b - o).
        near = np.flatnonzero((low_size[i:] * percent <= high_size[i] * 100)) + i
        most = np.minimum(high[i], high[near]).sum(axis=1)
        for j in near[(100 + percent) * most >= percent * (low_size[i] + low_size[near])]:
            other = leaves[j]
            overlap = np.minimum(point[leaf][:, None], point[other][None]).sum(axis=2)
            may = (100 + percent) * overlap >= percent * (size[leaf][:, None] + size[other][None])
            a, b = np.nonzero(may & (label[leaf][:, None] != label[other][None]))
            found.append(np.stack([leaf[a], other[b]], axis=1))
        if found:
            yield np.concatenate(found)


def _possible_links(table: pa.Table, cuts: list[int], percent: int) -> list[pa.RecordBatch]:
    """Pairs of documents of different components that may be similar, just enough to connect all such documents."""
    ids, label, size = (table[c].to_numpy() for c in ("doc_id", "label", "size"))
    point = table["point"].combine_chunks().flatten().to_numpy().reshape(-1, GROUPS)
    words = table["map"].combine_chunks()
    start = np.append(0, np.cumsum(pa.compute.list_value_length(words).to_numpy(zero_copy_only=False)))
    words = words.flatten().to_numpy().view(np.uint64)
    tree, links = np.arange(len(table)), []
    for i, j in zip(cuts, cuts[1:]):
        for pairs in tree_search(point[i:j], label[i:j], percent):
            pairs = pairs + i
            pairs = pairs[tree[pairs[:, 0]] != tree[pairs[:, 1]]]
            for a, b in pairs[may_be_similar(pairs, size, words, start, percent)].tolist():
                one, other = tree[a], tree[b]
                if one != other:
                    own = tree[i:j]
                    own[own == one] = other
                    links.append((ids[a], ids[b]))
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return [pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])]


def _links(table: pa.Table, cuts: list[int], percent: int) -> list[pa.RecordBatch]:
    """Links between similar documents, just enough to join the components of each group that they join."""
    ids, label = table["doc_id"].to_numpy(), table["label"].to_numpy()
    sets = table["shingles"].combine_chunks()
    first = np.append(0, np.cumsum(pa.compute.list_value_length(sets).to_numpy(zero_copy_only=False)))
    shingles, size = sets.flatten().to_numpy().view(np.uint32), np.diff(first)
    point, (words, start) = points(shingles, first), shingle_maps(shingles, first)
    links = []
    for i, j in zip(cuts, cuts[1:]):
        joined: dict[int, int] = {}

        def root(component: int) -> int:
            while (above := joined.get(component)) is not None:
                joined[component] = component = joined.get(above, above)
            return component

        for pairs in tree_search(point[i:j], label[i:j], percent):
            pairs = pairs + i
            for a, b in pairs[may_be_similar(pairs, size, words, start, percent)].tolist():
                one, other = root(int(label[a])), root(int(label[b]))
                if one == other:
                    continue
                common = len(np.intersect1d(shingles[first[a]:first[a + 1]], shingles[first[b]:first[b + 1]], assume_unique=True))
                if (100 + percent) * common >= percent * (size[a] + size[b]):
                    joined[one] = other
                    links.append((ids[a], ids[b]))
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return [pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])]


def _by_group(search, percent: int):
    """Applies ``search`` to the rows of a partition, sorted by group, about CHUNK rows of whole groups at a time."""
    def searched(rows: pa.Table) -> list[pa.RecordBatch]:
        group = rows["group"].to_numpy()
        return search(rows, [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)], percent)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            waiting.append(batch)
            if sum(map(len, waiting)) >= CHUNK:
                table = pa.Table.from_batches(waiting)
                group = batch["group"].to_numpy()
                whole = len(table) - int(np.count_nonzero(table["group"].to_numpy() == group[-1]))
                if whole:
                    yield from searched(table.slice(0, whole))
                    waiting = table.slice(whole).combine_chunks().to_batches()
        if waiting:
            yield from searched(pa.Table.from_batches(waiting))

    return rows


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar; their points are compared first."""
    side = lambda name, what: sets.select(F.col("doc_id").alias(name), F.col(what).alias(f"{name}_{what}"))
    sums = lambda point: F.aggregate(point, F.lit(0), lambda total, x: total + x)
    least = sums(F.zip_with("a_point", "b_point", lambda x, y: F.least(x, y)))
    possible = (pairs.join(side("a", "point"), "a").join(side("b", "point"), "b")
                .where((100 + percent) * least >= percent * (sums(F.col("a_point")) + sums(F.col("b_point")))).select("a", "b"))
    both, total = F.size(F.array_intersect("a_shingles", "b_shingles")), F.size("a_shingles") + F.size("b_shingles")
    return (possible.join(side("a", "shingles"), "a").join(side("b", "shingles"), "b")
            .where((100 + percent) * both >= percent * total).select("a", "b"))


def _mixed_groups(members: DataFrame, labels: DataFrame) -> DataFrame:
    """(group, doc_id, label, main, parts) of the groups with members in several components.

    main is the group's largest component, parts the number of searches it is dealt into.
    """
    labelled = (members.join(labels, F.col("doc_id") == F.col("node"), "left")
                .select("group", "doc_id", F.coalesce("component", "doc_id").alias("label")))
    parts = (labelled.groupBy("group", "label").agg(F.count("*").alias("n"))
             .groupBy("group").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.count("*").alias("labels"),
                                   F.ceil(F.sum("n") / CHUNK).cast("int").alias("parts")).where("labels > 1").drop("labels"))
    return labelled.join(parts, "group")


def _still_apart(groups: DataFrame) -> DataFrame:
    """(doc_id, group, label) of every search.

    Every pair still apart has a member outside the group's largest component.
    Those members go to all parts of a large group, the others to one.
    """
    part = F.when(F.col("label") == F.col("main"), F.array(F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
                  ).otherwise(F.sequence(F.lit(0), F.col("parts") - 1))
    return groups.withColumn("part", F.explode(part)).select(F.xxhash64("group", "part").alias("group"), "doc_id", "label")


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` with these distinct ids.

    A map of hashed ids, of bounded size, is broadcast so that few other texts are shuffled.
    A semi-join would be moved before the map's join, and shuffle them all.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << MAP_BITS))
    word, bit = F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    marked = ids.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    likely = docs.join(F.broadcast(marked), word == F.col("word")).where(F.col("bits").bitwiseAND(bit) != 0)
    return likely.select(docs.columns).join(ids, "doc_id")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles and component_id.

    Words are split at white space, with A-Z in lower case.  A document's set
    holds its runs of ``width`` words, or all its words if it has fewer.  Two
    documents are linked when their sets' Jaccard similarity is at least
    ``percent`` / 100; component_id is the smallest doc_id that links lead to.
    Texts without words (NULL too) are linked with nothing.  Rows with the same
    id are one document; a NULL id has no component.
    """
    checkpoint_root(docs.sparkSession)

    def summary(carried, texts):
        shingles, first = shingle_sets(texts, width)
        sums = np.append(np.uint64(0), np.cumsum(mixed(shingles + np.uint64(3))))
        return [carried[0], np.diff(first), (sums[first[1:]] - sums[first[:-1]]).view(np.int64)]

    sets = map_texts(docs, summary, "doc_id long, n_shingles long, content long").checkpoint()
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    # Copies of a set are one node, called by its first document.
    first = filled.groupBy("n_shingles", "content").agg(F.min("doc_id").alias("node"))
    nodes = filled.join(first, ["n_shingles", "content"]).groupBy("doc_id").agg(F.min("node").alias("node"))

    def keys():
        seen: set[int] = set()

        def rows(carried, texts):
            shingles, first_ = shingle_sets(texts, width)
            sums = np.append(np.uint64(0), np.cumsum(mixed(shingles + np.uint64(3))))
            content = (sums[first_[1:]] - sums[first_[:-1]]).tolist()
            # A task passes on each set once; it forgets them when they get many.
            new = np.array([not (c in seen or seen.add(c)) for c in content], bool)
            if len(seen) > 1_000_000:
                seen.clear()
            text, key = shared_groups(shingles, first_, percent)
            keep = new[text]
            return [carried[0].take(pa.array(text[keep])), key[keep].view(np.int64)]
        return rows

    group = Window.partitionBy("group")
    apart = F.min("doc_id").over(group) != F.max("doc_id").over(group)
    met = (map_texts(docs.where("doc_id is not null"), keys(), "doc_id long, group long")
           .withColumn("apart", apart).where("apart").select("group", "doc_id"))
    members = met.join(nodes, "doc_id").select("group", F.col("node").alias("doc_id")).distinct().checkpoint()

    def whole(carried, texts):
        shingles, first_ = shingle_sets(texts, width)
        cut = pa.array(first_, pa.int32())
        # Half of the hash tells a pair's shingles apart.
        short = (shingles >> np.uint64(18)).astype(np.uint32)
        words, start = shingle_maps(short, first_)
        return [carried[0], np.diff(first_), pa.ListArray.from_arrays(cut, pa.array(short.view(np.int32))), list(points(short, first_)),
                pa.ListArray.from_arrays(pa.array(start, pa.int32()), pa.array(words.view(np.int64)))]

    needed = _only(docs.select("doc_id", "text"), members.select("doc_id").distinct()).dropDuplicates(["doc_id"])
    compared = map_texts(needed, whole, "doc_id long, size long, shingles array<int>, point array<int>, map array<bigint>").checkpoint()

    hubs = members.groupBy("group").agg(F.min("doc_id").alias("b"))
    # Everyone is compared with the hub that it shares the most groups with.
    stars = (members.join(hubs, "group").where("doc_id != b").groupBy("doc_id", "b").agg(F.count("*").alias("n"))
             .groupBy(F.col("doc_id").alias("a")).agg(F.max_by("b", F.struct("n", "b")).alias("b")))
    links = _verified(stars, compared, percent).checkpoint()
    # Points and maps tell which documents may still be linked.  Each is then in one
    # family of such documents, where they are brought together with their shingles.
    labels = components(links)
    by_group = lambda rows: rows.repartition("group").sortWithinPartitions("group")
    possible = (by_group(_still_apart(_mixed_groups(members, labels)).join(compared.drop("shingles"), "doc_id"))
                .mapInArrow(_by_group(_possible_links, percent), "a long, b long").checkpoint())
    families = components(possible).select(F.col("component").alias("group"), F.col("node").alias("doc_id"))
    found = (by_group(_still_apart(_mixed_groups(families, labels)).join(compared.select("doc_id", "shingles"), "doc_id"))
             .mapInArrow(_by_group(_links, percent), "a long, b long"))
    links = links.union(found).checkpoint()
    everything = components(links)

    component = (nodes.join(everything, nodes["node"] == everything["node"], "left")
                 .select("doc_id", F.coalesce("component", nodes["node"]).alias("component_id")))
    return (sets.join(component, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), width=3, percent=90)
