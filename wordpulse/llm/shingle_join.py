"""Near-duplicate documents by an exact Jaccard join of their word shingles.

Two documents link when the intersection of their sets of word n-grams is at
least `percent` hundredths of the union. The steps:

1. Similar sets share several members among the first of their ordered members.
   Only these are shuffled. Documents whose first members hardly occur in other sets
   have no link; they are most of a corpus and are done here.
2. For the sets of the others, all members are counted. A set has a link only if
   most of its members occur in other sets too, so documents that merely share a
   passage with others are done as well. Rare members now come first.
3. Sets that share one of their first members meet in groups that hold every
   possible link, found as connected components.
4. Within a group a prefix tree finds the links (see `trie`).

Equal sets are joined once, by a 64-bit hash of the set; n-grams are compared
by 64-bit hashes. Documents without words have an empty set and no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wordpulse.llm.components import connected_components, forest
from wordpulse.llm.files import text_slices
from wordpulse.llm.hashing import WordHashes, mix, texts, unpacked, window_hashes, word_hashes
from wordpulse.llm.tables import partitions, read, saved
from wordpulse.llm.trie import Trie

# Numbers held by one task's prefix tree; larger groups are compared in parts.
GROUP_MEMBERS = 2_000_000
# Bytes of text whose n-grams meet in one bucket, and whose sets one task orders at once.
BUCKET_TEXT = 32_000_000
CHUNK_TEXT = 4_000_000


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Columns doc_id, n_shingles and component_id for each row of `docs`.

    `docs` has doc_id (long, unique) and text; other columns are ignored.
    component_id is the smallest doc_id reachable by links, itself included.
    A null or blank text has no n-grams and no link; a text of fewer than
    `words` words has its whole sequence as one. Case of A-Z is ignored. A row with
    a null doc_id has no link, and its component_id is null.
    """
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(partitions(docs.sparkSession), size // BUCKET_TEXT)
    seen = saved(_shared_starts(docs, words, percent, buckets), "shingle-starts")
    classes = seen.groupBy("set_key").agg(F.min("doc_id").alias("first"), F.max("n").alias("n"), F.sum("shared").alias("shared"))
    classes = saved(classes, "shingle-classes")
    open_ids = saved(classes.where(F.col("shared") > F.floor(F.col("n") / EXTRA)).select(F.col("first").alias("doc_id")), "shingle-open")
    sets = saved(_sets(docs.join(open_ids, "doc_id", "left_semi"), words), "shingle-sets")
    firsts = saved(_rare_members(sets, percent, buckets), "shingle-firsts")
    groups = connected_components(_shared_members(firsts, percent, buckets))
    linked = connected_components(_links(sets, firsts, groups, percent))
    named = classes.join(linked, classes["first"] == linked["id"], "left").select("set_key", F.coalesce("component", "first").alias("component_id"))
    documents = seen.where("n is not null").select("doc_id", "n", "set_key")
    return documents.join(named, "set_key", "left").select("doc_id", F.col("n").alias("n_shingles"), F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def shingle_set(text: bytes | None, words: int, known: WordHashes) -> np.ndarray:
    """Hashes of the distinct word n-grams of a text, ascending."""
    found = word_hashes((text or b"").lower().split(), known)
    if 0 < len(found) < words:
        return window_hashes(found, len(found)) + np.uint64(len(found))
    members = np.sort(window_hashes(found, words))
    return members[np.concatenate([[True], members[1:] != members[:-1]])] if len(members) else members


# Similar sets of n members share 1 + n // EXTRA members among the first ones that are looked at.
EXTRA = 8


def _start(n: int, percent: int) -> int:
    """How many first members hold 1 + n // EXTRA of any intersection that is large enough."""
    return min(n, n - -(-percent * n // 100) + 1 + n // EXTRA)


def _dealt(place: np.ndarray, columns: list[np.ndarray], buckets: int) -> list[pa.Array]:
    """The bucket numbers in `place`, and for each the entries of every column that belong there."""
    order = np.argsort(place, kind="stable")
    ends = np.searchsorted(place[order], np.arange(buckets + 1))
    full = np.flatnonzero(ends[1:] > ends[:-1])
    return [pa.array(full, pa.int32()), *(pa.array([c[ends[b] : ends[b + 1]].tobytes() for b in full], pa.binary()) for c in (c[order] for c in columns))]


def _shared_starts(docs: DataFrame, words: int, percent: int, buckets: int) -> DataFrame:
    """Rows (doc_id, set_key, n, shared) for documents and (set_key, shared) for sets.

    The sum of `shared` over a set's rows is at least the number of its first members found in other sets.
    """

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in (part for whole in batches for part in text_slices(whole, 2 * CHUNK_TEXT)):
            ids, keys, sizes, first, sent = batch.column("doc_id").to_pylist(), [], [], [], set()
            for doc_id, text in zip(ids, texts(batch.column("text")), strict=True):
                members = shingle_set(text, words, known)
                key = xxh3_64_intdigest(members.tobytes()) >> 1
                keys.append(key)
                sizes.append(len(members))
                new = len(members) > 0 and doc_id is not None and key not in sent
                if new:
                    sent.add(key)
                first.append(members[: _start(len(members), percent)].copy() if new else members[:0])
            if not ids:
                continue
            member, row, shared = _sent_once(mix(np.concatenate(first)), np.repeat(np.arange(len(ids)), [len(x) for x in first]), len(ids))
            owner = np.where(row < 0, -1, np.array(keys, np.int64)[row])
            dealt = _dealt((member >> np.uint64(32)) % np.uint64(buckets), [member.astype(np.uint32), owner], buckets)
            none = pa.nulls(len(dealt[0]), pa.int64())
            yield pa.RecordBatch.from_arrays([*dealt, none, none, none, none], SENT)
            # These rows need not meet, so many equal sets do not share a bucket.
            place = mix(np.array([row if x is None else x for row, x in enumerate(ids)], np.int64).view(np.uint64)) % np.uint64(buckets)
            empty = pa.nulls(len(ids), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int32)), empty, empty, pa.array(ids, pa.int64()), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array(shared)], SENT)

    def count(table: pa.Table) -> pa.Table:
        plain = table.filter(table["members"].is_null()).select(["doc_id", "set_key", "n", "shared"])
        owner = _owners_sharing(unpacked(table["members"].drop_null(), np.uint32), unpacked(table["owners"].drop_null(), np.int64))
        keys, counts = np.unique(owner[owner >= 0], return_counts=True)
        none = pa.nulls(len(keys), pa.int64())
        return pa.concat_tables([plain, pa.table([none, pa.array(keys), none, pa.array(counts, pa.int64())], names=plain.column_names)])

    sent = docs.mapInArrow(starts, "bucket int, members binary, owners binary, doc_id long, set_key long, n long, shared long")
    return sent.groupBy("bucket").applyInArrow(count, "doc_id long, set_key long, n long, shared long")


SENT = ["bucket", "members", "owners", "doc_id", "set_key", "n", "shared"]


def _sent_once(member: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of member and row with each member that several rows have once, with row -1; and how many of those each row has."""
    order = np.argsort(member)
    member, row = member[order], row[order]
    new = np.ones(len(member) + 1, bool)
    new[1:-1] = member[1:] != member[:-1]
    often = ~(new[1:] & new[:-1])
    shared = np.bincount(row[often], minlength=rows)
    return member[new[:-1]], np.where(often, -1, row)[new[:-1]], shared


def _owners_sharing(member: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The owner of each distinct pair whose member has other owners too."""
    order = np.argsort(member)
    member, owner = member[order], owner[order]
    same = np.zeros(len(member) + 1, bool)
    same[1:-1] = member[1:] == member[:-1]
    often = same[1:] | same[:-1]
    member, owner = member[often], owner[often]
    order = np.lexsort((owner, member))
    member, owner = member[order], owner[order]
    new = np.ones(len(member), bool)
    new[1:] = (member[1:] != member[:-1]) | (owner[1:] != owner[:-1])
    member, owner = member[new], owner[new]
    same = np.zeros(len(member) + 1, bool)
    same[1:-1] = member[1:] == member[:-1]
    return owner[same[1:] | same[:-1]]


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n and the set of each document with words; `chunk` numbers the sets that one task built together."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in (part for whole in batches for part in text_slices(whole, CHUNK_TEXT)):
            sets = [shingle_set(t, words, known) for t in texts(batch.column("text"))]
            chunk = pa.array(np.full(len(sets), batch.column("doc_id")[0].as_py() if sets else 0, np.int64))
            yield pa.RecordBatch.from_arrays([chunk, batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["chunk", "doc_id", "n", "members"])

    return docs.select("doc_id", "text").mapInArrow(build, "chunk long, doc_id long, n long, members binary").where("n > 0")


def _rare_members(sets: DataFrame, percent: int, buckets: int) -> DataFrame:
    """doc_id, n and `first` for each set that may have a link: members of which similar sets share one.

    Each chunk of sets sends its distinct members once, with their counts, and gets back
    those that occur in other sets, with a level that grows with their number of sets.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = batch.column("chunk").to_numpy()
            cuts = [0, *(np.flatnonzero(chunks[1:] != chunks[:-1]) + 1), len(batch)] if len(batch) else []
            for start, end in zip(cuts, cuts[1:], strict=False):
                member, count = np.unique(unpacked(batch.column("members")[start:end], np.uint64), return_counts=True)
                dealt = _dealt(member % np.uint64(buckets), [member, np.minimum(count, 65535).astype(np.uint16)], buckets)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(dealt[0]), chunks[start])), *dealt], ["chunk", "bucket", "members", "counts"])

    def add(table: pa.Table) -> pa.Table:
        names, place = np.unique(unpacked(table["members"], np.uint64), return_inverse=True)
        total = np.bincount(place, unpacked(table["counts"], np.uint16), len(names))
        level = np.where(total < 2, 0, 8 * np.log2(np.maximum(total, 1))).astype(np.uint8)[place]
        ends = np.cumsum([len(x) // 2 for x in table["counts"].to_pylist()])
        members, levels = [], []
        for start, end in zip([0, *ends], ends, strict=False):
            often = np.flatnonzero(level[start:end]) + start
            members.append(names[place[often]].tobytes())
            levels.append(level[often].tobytes())
        return pa.table({"chunk": table["chunk"], "members": pa.array(members, pa.binary()), "levels": pa.array(levels, pa.binary())})

    def choose(chunk: pa.Table, often: pa.Table) -> pa.Table:
        member, level = unpacked(often["members"], np.uint64), unpacked(often["levels"], np.uint8)
        order = np.argsort(member)
        member, level = member[order], level[order]
        rows = []
        for doc_id, n, members in zip(chunk["doc_id"].to_pylist(), chunk["n"].to_pylist(), chunk["members"].to_pylist(), strict=True):
            own = np.frombuffer(members, np.uint64)
            place = np.minimum(np.searchsorted(member, own), len(member) - 1)
            shared = member[place] == own if len(member) else np.zeros(n, bool)
            needed = -(-percent * n // 100)
            if shared.sum() >= needed:
                own, place = own[shared], place[shared]
                rows.append((doc_id, n, own[np.lexsort((own, level[place]))[: len(own) - needed + 1]].tobytes()))
        ids, sizes, first = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "n": pa.array(sizes, pa.int64()), "first": pa.array(first, pa.binary())})

    sent = sets.select("chunk", "members").mapInArrow(send, "chunk long, bucket int, members binary, counts binary")
    often = sent.groupBy("bucket").applyInArrow(add, "chunk long, members binary, levels binary")
    return sets.groupBy("chunk").cogroup(often.groupBy("chunk")).applyInArrow(choose, "doc_id long, n long, first binary")


def _shared_members(firsts: DataFrame, percent: int, buckets: int) -> DataFrame:
    """Links a, b that connect all documents with a common member among the first ones of both.

    Where the owners of a member, by size, leave a gap too wide for similar sets, none
    below it is similar to one above, and no link crosses it. Of sets of one size with a
    common member, each task links all and sends one on.
    """

    def linked(member: np.ndarray, size: np.ndarray, owner: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        same = np.flatnonzero((member[1:] == member[:-1]) & (size[:-1] >= least[1:]))
        return forest(owner[same], owner[same + 1])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = [len(x) // 8 for x in batch.column("first").to_pylist()]
            member = mix(unpacked(batch.column("first"), np.uint64))
            owner, size = (np.repeat(batch.column(c).to_numpy(), starts) for c in ("doc_id", "n"))
            order = np.lexsort((size, member))
            member, owner, size = member[order], owner[order], size[order]
            a, b = linked(member, size, owner, size)
            yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.nulls(1, pa.binary()), pa.array([a.tobytes()]), pa.array([b.tobytes()])], ["bucket", "members", "owners", "sizes"])
            new = np.ones(len(member), bool)
            new[1:] = (member[1:] != member[:-1]) | (size[1:] != size[:-1])
            member, owner, size = member[new], owner[new], size[new]
            dealt = _dealt((member >> np.uint64(32)) % np.uint64(buckets), [member.astype(np.uint32), owner, size], buckets)
            yield pa.RecordBatch.from_arrays(dealt, ["bucket", "members", "owners", "sizes"])

    def connect(table: pa.Table) -> pa.Table:
        member, owner, size = unpacked(table["members"], np.uint32), unpacked(table["owners"], np.int64), unpacked(table["sizes"], np.int64)
        order = np.lexsort((size, member))
        a, b = linked(member[order], size[order], owner[order], -(-percent * size[order] // 100))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(unpacked(batch.column(c), np.int64)) for c in ("owners", "sizes")], ["a", "b"])

    sent = saved(firsts.mapInArrow(first, "bucket int, members binary, owners binary, sizes binary"), "shingle-owners")
    within = sent.where("members is null").select("owners", "sizes").mapInArrow(unpack, "a long, b long")
    return sent.where("members is not null").groupBy("bucket").applyInArrow(connect, "a long, b long").union(within)


def _links(sets: DataFrame, firsts: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links a, b between similar sets that connect all similar sets of each group.

    A group too large for one task is compared in parts. What is similar across parts
    mostly joins through sets that all parts have; `_links_across` finds the rest.
    """
    grouped = sets.select("doc_id", "n").join(groups, F.col("doc_id") == groups["id"]).select("id", "n", "component")
    totals = grouped.groupBy("component").agg(F.sum("n").alias("total"))
    parts = F.when(F.col("total") > GROUP_MEMBERS, F.ceil(F.col("total") / (GROUP_MEMBERS // 2))).otherwise(1)
    known = saved(grouped.join(totals, "component").withColumn("parts", parts), "shingle-groups")
    # Small groups share tasks, as many as their sizes ask for; each part of a large one has its own.
    small = known.where("parts = 1").agg(F.sum("n")).first()[0] or 0
    task = F.when(F.col("parts") > 1, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(max(partitions(sets.sparkSession), 4 * small // GROUP_MEMBERS))))
    placed = sets.select("doc_id", "members").join(_in_parts(known).withColumn("task", task), F.col("doc_id") == F.col("id"))

    def compare(table: pa.Table) -> pa.Table:
        links = []
        table = table.sort_by("component")
        keys = table["component"].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(table)]
        ids, members = table["id"].to_numpy(), table["members"]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if end - start > 1:
                tree = Trie([np.frombuffer(m, np.uint64) for m in members[start:end].to_pylist()], percent)
                links += [(ids[start + i], ids[start + j]) for i, j in tree.links()]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": pa.array(a), "b": pa.array(b)})

    links = placed.select("task", "part", "component", "id", "members").groupBy("task", "part").applyInArrow(compare, "a long, b long")
    large = known.where("parts > 1")
    if large.isEmpty():
        return links
    links = saved(links, "shingle-links")
    return links.union(_links_across(sets, firsts, large, links, percent))


def _in_parts(known: DataFrame) -> DataFrame:
    """Rows of `known` with the part of their group that they go to; a few sets of a large group go to all."""
    everywhere = (F.col("parts") > 1) & (F.pmod(F.xxhash64(F.lit(1), "id"), F.col("total")) < GROUP_MEMBERS // 4)
    own = F.array(F.pmod(F.xxhash64("id"), F.col("parts")))
    return known.withColumn("part", F.explode(F.when(everywhere, F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(own)))


def _links_across(sets: DataFrame, firsts: DataFrame, large: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Links between clusters of large groups that `links` has not joined yet.

    Of two such clusters, one at least is not the largest of its group. The sets of
    those are dealt to seats, and every set visits the seats where one of another
    cluster, of a fitting size, has a first member of its own. Visitors of a seat are
    dealt to rooms, so that a task holds a bounded number of n-grams.
    """
    half = GROUP_MEMBERS // 2
    joined = connected_components(links).select("id", F.col("component").alias("cluster"))
    clusters = large.select("id", "n", "component").join(joined, "id", "left").withColumn("cluster", F.coalesce("cluster", "id"))
    sizes = clusters.groupBy("component", "cluster").agg(F.sum("n").alias("size"))
    main = sizes.groupBy("component").agg(F.max_by("cluster", F.struct("size", "cluster")).alias("main"), (F.sum("size") - F.max("size")).alias("rest"))
    seat = F.when(F.col("cluster") != F.col("main"), F.pmod(F.xxhash64("id"), F.greatest(F.lit(1), F.ceil(F.col("rest") / half))))
    clusters = saved(clusters.join(main, "component").select("id", "n", "component", "cluster", seat.alias("seat")), "shingle-clusters")
    seated = clusters.where("seat is not null")
    if seated.isEmpty():
        return links.limit(0)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = [np.frombuffer(m, np.int64) for m in batch.column("first").to_pylist()]
            if starts:
                rows = batch.select(["id", "n", "component", "cluster", "seat"]).take(pa.array(np.repeat(np.arange(len(starts)), [len(x) for x in starts])))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.concatenate(starts))], [*rows.schema.names, "member"])

    def first_members(rows: DataFrame) -> DataFrame:
        found = firsts.select("doc_id", "first").join(rows, F.col("doc_id") == F.col("id")).drop("doc_id")
        return found.mapInArrow(first, "id long, n long, component long, cluster long, seat long, member long")

    held = first_members(seated).groupBy("component", "member", "seat").agg(F.min("n").alias("least"), F.max("n").alias("most"), F.min("cluster").alias("low"), F.max("cluster").alias("high"))
    fits = (F.col("n") * 100 >= F.col("least") * percent) & (F.col("most") * 100 >= F.col("n") * percent)
    other = (F.col("cluster") != F.col("low")) | (F.col("cluster") != F.col("high"))
    visits = first_members(clusters).drop("seat").join(held, ["component", "member"]).where(fits & other)
    visits = saved(visits.select("id", "n", "component", "cluster", "seat").distinct(), "shingle-visits")
    rooms = visits.groupBy("component", "seat").agg(F.ceil(F.sum("n") / half).alias("rooms"))
    columns = ["id", "component", "cluster", "seat", "room", "seated"]
    visitors = visits.join(rooms, ["component", "seat"]).withColumn("room", F.pmod(F.xxhash64("id"), F.col("rooms"))).withColumn("seated", F.lit(False))
    hosts = seated.join(rooms, ["component", "seat"]).withColumn("room", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rooms") - 1))).withColumn("seated", F.lit(True))
    placed = sets.select("doc_id", "members").join(visitors.select(columns).union(hosts.select(columns)), F.col("doc_id") == F.col("id"))

    def compare(table: pa.Table) -> pa.Table:
        tree = Trie([np.frombuffer(m, np.uint64) for m in table["members"].to_pylist()], percent)
        cluster = table["cluster"].to_numpy().copy()
        found = []
        for i in np.flatnonzero(table["seated"].to_numpy()):
            near = np.unique(cluster[tree.near(i, cluster != cluster[i])])
            found += [(cluster[i], c) for c in near]
            if len(near):
                cluster[np.isin(cluster, near)] = cluster[i]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": pa.array(a), "b": pa.array(b)})

    return placed.select("members", *columns).groupBy("component", "seat", "room").applyInArrow(compare, "a long, b long")


def document_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate classes of all documents: five-word shingles, similarity 0.75 or more."""
    return similar_documents(read(spark, tables, "documents"))
