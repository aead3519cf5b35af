"""Groups near-duplicate documents with circulant MinHash and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.llm.text import joined_evenly, lower_words, possible_matches, stored, with_small

WORDS = 5
BANDS, ROWS = 32, 4
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
SIGNATURES = "doc_id long, text_key long, n_shingles long, set_1 long, set_2 long, bits_1 long, bits_2 long, bands array<long>"


def shingles(text: str | None, width: int = WORDS) -> np.ndarray:
    """The distinct 64-bit hashes of the text's word shingles, sorted.

    A text with fewer words than ``width`` has its whole sequence as its only
    shingle; a text without words has none.
    """
    words = lower_words(text)
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = len(words) - width + 1
    mixed = np.zeros(count, np.uint64)
    for i in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX[i % len(_MIX)] + hashed[i : i + count]
    return np.unique((mixed ^ (mixed >> np.uint64(32))) * _MIX[0])


def _permute(x: np.ndarray, a: int, b: int) -> np.ndarray:
    """A fixed permutation of the 32-bit integers, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(a)
    x ^= x >> np.uint32(13)
    x *= np.uint32(b)
    return x


def signature(shingle_set: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """Circulant MinHash: ``size`` minima from two permutations.

    The first permutation scatters the shingles over a circle of 2^32 places;
    the second, turned by one more place for each coordinate, orders them.
    """
    placed = _permute((shingle_set >> np.uint64(32)).astype(np.uint32), 0x85EBCA6B, 0xC2B2AE35)
    turns = np.arange(size, dtype=np.uint32)
    least = np.full(size, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(placed), 512):
        np.minimum(least, _permute(placed[at : at + 512, None] + turns, 0x7FEB352D, 0x846CA68B).min(axis=0), out=least)
    return least


def _signatures(texts: DataFrame) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = np.arange(1, BANDS + 1, dtype=np.uint64) * _MIX[1]
        for batch in batches:
            sizes, sets, bands, bits = [], [], [], []
            for text in batch["text"]:
                own = shingles(text.as_py())
                sizes.append(len(own))
                if not len(own):
                    sets.append((0, 0))
                    bands.append(None)
                    bits.append((0, 0))
                    continue
                sets.append(np.frombuffer(xxhash.xxh3_128_digest(own.tobytes()), np.int64))
                minima = signature(own)
                keys = salts.copy()
                for row in minima.reshape(BANDS, ROWS).T.astype(np.uint64):
                    keys = ((keys ^ (keys >> np.uint64(31))) + row) * _MIX[2]
                bands.append(keys.view(np.int64))
                bits.append(np.packbits((minima >> np.uint32(9)).astype(np.uint8) & 1).view(np.int64))
            columns = [batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64())]
            columns += [pa.array([s[i] for s in sets], pa.int64()) for i in (0, 1)]
            columns += [pa.array([b[i] for b in bits], pa.int64()) for i in (0, 1)]
            columns += [pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                columns, names=["doc_id", "text_key", "n_shingles", "set_1", "set_2", "bits_1", "bits_2", "bands"])

    return texts.mapInArrow(sign, SIGNATURES)


def _candidates(classes: DataFrame, least: float) -> DataFrame:
    """Pairs of classes that share a band and whose signatures agree enough.

    All entries are sorted by band key and, within one, by the signature's
    bits turned by the band's place.  Each entry meets its predecessor and the
    first entry of its key in the partition: a number of pairs linear in the
    input, while a key with very many entries is spread over partitions.
    Agreement is estimated from one bit per coordinate.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None  # the first entry of the running key, and the last entry seen
        for batch in batches:
            rows = np.stack([batch[c].to_numpy() for c in ("key", "node", "bits_1", "bits_2")])
            if not rows.shape[1]:
                continue
            carried = 0 if kept is None else 2
            rows = rows if kept is None else np.concatenate([kept, rows], axis=1)
            fresh = np.concatenate([[True], rows[0, 1:] != rows[0, :-1]])
            first = np.maximum.accumulate(np.where(fresh, np.arange(len(fresh)), 0))
            at = np.arange(carried, rows.shape[1])
            at = at[~fresh[at]]
            pairs = np.stack([np.concatenate([at - 1, first[at]]), np.concatenate([at, at])])
            a, b = rows[:, pairs[0]], rows[:, pairs[1]]
            differ = sum(np.bitwise_count((a[i] ^ b[i]).view(np.uint64)).astype(int) for i in (2, 3))
            close = (1 - 2 * differ / (BANDS * ROWS) >= least) & (a[1] != b[1])
            low, high = np.minimum(a[1], b[1])[close], np.maximum(a[1], b[1])[close]
            kept = rows[:, [first[-1], -1]]
            found = np.unique(np.stack([low, high]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], names=["a", "b"])

    entries = classes.select("node", "bits_1", "bits_2", F.posexplode("bands").alias("band", "key"))
    order = ("key", F.expr("shiftleft(bits_1, band * 2) | shiftrightunsigned(bits_2, 64 - band * 2)"), "node")
    ordered = entries.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.drop("band").mapInArrow(meet, "a long, b long").distinct()


def _largest_difference(percent: int) -> float:
    """Bits in which the signatures of documents at ``percent`` differ at most, five standard deviations allowed for."""
    share = percent / 100
    size = BANDS * ROWS
    return size * (1 - share) / 2 + 5 * (size * (1 + share) / 2 * (1 - share) / 2) ** 0.5


def _texts(texts: DataFrame, classes: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, text`` of the given nodes."""
    wanted = stored(classes.select("node", "text_key").join(nodes, "node"), "nodes")
    asked = possible_matches(texts, wanted, "text_key").dropDuplicates(["text_key"])
    return stored(with_small(asked, wanted, "text_key").select("node", "text"), "texts")


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}  # sets of texts seen lately, as a text can be in many pairs
        held = 0

        def own(node: int, text: pa.Scalar) -> np.ndarray:
            nonlocal held
            if node not in known:
                if held > 2_000_000:
                    known.clear()
                    held = 0
                known[node] = shingles(text.as_py())
                held += len(known[node])
            return known[node]

        for batch in batches:
            similar = []
            for a, b, one, other in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), batch["text_a"], batch["text_b"]):
                x, y = own(a, one), own(b, other)
                both = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    one = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.hint("merge").join(one, "a").hint("merge").join(other, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``(a, b)``: the smallest node that it reaches.

    Each round ties every node to the smallest node near it, first among its
    larger neighbours and then among its smaller ones, until nothing changes.
    The smallest neighbours are stored before they are joined: both sides of
    the join are then dealt anew, and Spark can split a node with very many links.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    edges = stored(edges, "links")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least")), "least")
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        large = stored(large, "links")
        least = stored(large.groupBy("u").agg(F.min("v").alias("least")), "least")
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).union(least)
        edges = stored(small.where("u > v").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _apart(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs that do not lie in one component yet."""
    one = components.select(F.col("node").alias("a"), F.col("component").alias("in_a"))
    other = components.select(F.col("node").alias("b"), F.col("component").alias("in_b"))
    known = pairs.join(one, "a", "left").join(other, "b", "left")
    return known.where(F.coalesce("in_a", "a") != F.coalesce("in_b", "b")).select("a", "b")


def _mixed_entries(classes: DataFrame, components: DataFrame) -> DataFrame:
    """The entries of all band keys that hold several components, with the key's largest one and its number of entries."""
    placed = classes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    entries = placed.select(F.explode("bands").alias("key"), "node", "n_shingles", "bits_1", "bits_2", "component")
    keys = entries.groupBy("key", "component").agg(F.count(F.lit(1)).alias("size")).groupBy("key").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("size").alias("total"), F.max(F.struct("size", "component")).alias("main"))
    keys = stored(keys.where("groups > 1").select("key", "total", F.col("main.component").alias("main")), "mixed-keys")
    return stored(joined_evenly(possible_matches(entries, keys, "key"), keys, ["key"], "total"), "mixed-entries")


def _small_key_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of entries of one key that lie in different components and may be similar enough."""
    names = ("node", "component", "n_shingles", "bits_1", "bits_2")
    one, other = (entries.select("key", *[F.col(n).alias(f"{n}_{side}") for n in names]) for side in "ab")
    differ = sum((F.bit_count(F.col(f"{bits}_a").bitwiseXOR(F.col(f"{bits}_b"))) for bits in ("bits_1", "bits_2")), F.lit(0))
    alike = 100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b")
    apart = (F.col("node_a") < F.col("node_b")) & (F.col("component_a") != F.col("component_b"))
    met = one.join(other, "key").where(apart & alike & (differ <= _largest_difference(percent)))
    return met.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def joining_links(nodes: np.ndarray, components: np.ndarray, is_left: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join components: each left set is compared with all right ones at once.

    The shingles of the right sets are sorted, so a left set finds its common
    shingles with every one of them by binary search.  Once two components are
    joined, further links between them are left out.
    """
    left, right = np.flatnonzero(is_left), np.flatnonzero(~is_left)
    if not len(left) or not len(right):
        return []
    sizes = np.array([len(sets[i]) for i in right])
    shingle = np.concatenate([sets[i] for i in right])
    order = np.argsort(shingle, kind="stable")
    shingle, owner = shingle[order], np.repeat(np.arange(len(right)), sizes)[order]
    joined, links = components.copy(), []
    for i in left:
        low, high = np.searchsorted(shingle, sets[i]), np.searchsorted(shingle, sets[i], "right")
        counts = high - low
        at = np.arange(counts.sum()) + np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
        both = np.bincount(owner[at], minlength=len(right))
        near = right[100 * both >= percent * (sizes + len(sets[i]) - both)]
        for group in np.unique(joined[near]):
            if group != joined[i]:
                links.append((int(nodes[i]), int(nodes[near[joined[near] == group][0]])))
                joined[joined == group] = joined[i]
    return links


def _dense_links(texts: DataFrame, classes: DataFrame, entries: DataFrame, percent: int, block: int) -> DataFrame:
    """Links between components that meet under large keys.

    Keys whose components meet form one cluster.  In it, all documents outside
    the largest component are compared with all others on their full sets, inside
    the tasks: only links that join components come out.  Both sides are cut into
    blocks of about ``block`` shingles, and each pair of blocks is one piece of work.
    """
    meets = entries.where("component <> main").select(F.col("component").alias("a"), F.col("main").alias("b")).distinct()
    clusters = connected_components(meets)
    members = entries.select("node", "component", "n_shingles").distinct()
    members = members.join(clusters.withColumnRenamed("component", "cluster").withColumnRenamed("node", "component"), "component", "left")
    members = stored(members.withColumn("cluster", F.coalesce("cluster", "component")), "members")
    sizes = members.groupBy("cluster", "component").agg(F.sum("n_shingles").alias("size")).groupBy("cluster").agg(
        F.sum("size").alias("total"), F.max(F.struct("size", "component")).alias("main"))
    # The larger side is also cut for the sake of the tasks, but not into more than a tenth of a block.
    tasks = F.lit(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sizes = stored(sizes.select(
        "cluster", F.col("main.component").alias("main"),
        F.ceil(F.greatest(F.col("total") / block, F.least(F.col("total") * 10 / block, tasks))).alias("rights"),
        F.ceil((F.col("total") - F.col("main.size")) / block).alias("lefts")), "clusters")
    placed = with_small(members, sizes, "cluster").join(_texts(texts, classes, members.select("node")), "node")
    own = F.xxhash64("node")
    right = placed.select("*", F.lit(False).alias("is_left"), F.pmod(own, "rights").alias("right"), F.explode(F.expr("sequence(0L, lefts - 1)")).alias("left"))
    left = placed.where("component <> main").select(
        "*", F.lit(True).alias("is_left"), F.explode(F.expr("sequence(0L, rights - 1)")).alias("right"), F.pmod(own, "lefts").alias("left"))

    def compare(block: pa.Table) -> pa.Table:
        known: dict[int, np.ndarray] = {}
        nodes = block["node"].to_numpy()
        for node, text in zip(nodes.tolist(), block["text"]):
            if node not in known:
                known[node] = shingles(text.as_py())
        is_left = block["is_left"].to_numpy(zero_copy_only=False)
        links = joining_links(nodes, block["component"].to_numpy(), is_left, [known[n] for n in nodes.tolist()], percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    dealt = left.union(right).select("cluster", "left", "right", "node", "component", "is_left", "text")
    return dealt.groupBy("cluster", "left", "right").applyInArrow(compare, "a long, b long")


def near_duplicate_groups(documents: DataFrame, percent: int = 75, small_key: int = 20, block: int = 500_000) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept, text_key`` for every row of ``documents``.

    Documents are linked if their sets of distinct five-word shingles share at
    least ``percent`` of their union; ``component_id`` is the smallest id that
    links reach and ``kept`` marks its document.  Rows with equal sets form one class, by
    a 128-bit digest.  Classes that share one of 32 bands of four MinHash
    coordinates are compared on their full sets (a pair at 75% shares none
    with a chance of 0.0005%).  Only pairs within a component already found are
    left out, so the components are those of all such pairs.

    First each class meets two others of each band.  Components that still share a
    band are then compared pair by pair where it has at most ``small_key``
    classes, and otherwise in blocks, see ``_dense_links``.

    Each row is judged by its own text, whether its id is null or repeated; ids only
    choose the document that is kept, the smallest with null last, and among rows of one
    id the text with the smallest ``text_key`` (a 64-bit hash of it).  Rows that are equal
    in both are kept or dropped together.  Texts without words (null, empty or
    blank) are linked with nothing.  An empty table gives no rows; further
    columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("text_key", F.xxhash64("text"))
    signed = stored(_signatures(texts), "signatures")
    with_words = signed.where("n_shingles > 0")
    row = (F.isnull("doc_id").alias("no_id"), "doc_id", "text_key")
    first = F.min(F.struct(*row, "n_shingles", "bits_1", "bits_2", "bands")).alias("first")
    classes = with_words.groupBy("set_1", "set_2").agg(first, F.count(F.lit(1)).alias("copies"))
    classes = stored(classes.select("set_1", "set_2", "copies", "first.*", F.monotonically_increasing_id().alias("node")), "classes")
    pairs = stored(_candidates(classes, 1 - 2 * _largest_difference(percent) / (BANDS * ROWS)), "candidates")
    known = _texts(texts, classes, pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct())
    # First one pair for each class, to its smallest partner; then whatever still lies apart.
    nearest = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    links = stored(_verified(nearest, known, percent), "links")
    rest = _apart(pairs.join(nearest, ["a", "b"], "left_anti"), connected_components(links))
    links = links.union(stored(_verified(rest, known, percent), "links"))

    entries = _mixed_entries(classes, connected_components(links))
    met = stored(_small_key_pairs(entries.where(F.col("total") <= small_key), percent).join(pairs, ["a", "b"], "left_anti"), "candidates")
    more = _texts(texts, classes, met.select(F.col("a").alias("node")).union(met.select("b")).distinct())
    links = links.union(stored(_verified(met, more, percent), "links"))
    dense = entries.where(F.col("total") > small_key)
    if not dense.isEmpty():
        links = links.union(stored(_dense_links(texts, classes, dense, percent, block), "links"))

    components = connected_components(links)
    placed = classes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = stored(placed.select("set_1", "set_2", "copies", *row, "component"), "components")
    roots = placed.groupBy("component").agg(F.min(F.struct(*row)).alias("kept"), F.count(F.lit(1)).alias("classes"))
    placed = joined_evenly(placed.drop("no_id", "doc_id", "text_key"), stored(roots, "roots"), ["component"], "classes")
    placed = stored(placed.select("set_1", "set_2", "copies", "kept"), "components")
    found = joined_evenly(with_words, placed, ["set_1", "set_2"], "copies").select(
        "doc_id", "n_shingles", F.col("kept.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("text_key") == F.col("kept.text_key"))).alias("kept"), "text_key")
    return found.union(signed.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id", F.lit(True), "text_key"))
