"""Links documents whose sets of word shingles are nearly equal, exactly.

Two sets are linked if they share at least ``SHARE`` of their union. Then each
has at most a fifth of its shingles to itself, which rules out most documents:

1. Tasks send every second shingle to the group of its key. A set with too many
   shingles that no other set has can't have a partner and is left out.
2. The sets that remain order their shingles from rare to common. Two partners
   share one of their rarest, so those tie together clusters outside which no
   set has a partner.
3. Within a cluster, index lists hold the sets of each shingle by size. Lists are
   read only at the sizes that a partner can have, and the counts of shared
   shingles of one set are derived from those of the set before, which is
   similar, by the shingles in which the two differ.

Equal sets are handled once. Large clusters are cut into blocks, and pairs of
blocks are joined in tasks of their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.components import connected_components
from wayfare.llm.key_filter import build_filter, may_have
from wayfare.llm.words import chunks, gram_starts, grams, mix, pack, parts_for, split_words, unpack
from wayfare.workspace import work_dir

SHINGLE_WORDS = 5
#: Shared part of the union, in hundredths, from which on two sets are linked.
SHARE = 80
#: Sets of a cluster that are joined in one task.
BLOCK_SETS = 1000


def _partner_overlap(size: np.ndarray) -> np.ndarray:
    """Least number of shingles that a set shares with any partner."""
    return -(-SHARE * size // 100)


def _shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct shingles of all texts, where each text's begin, and a key for each set (0: empty)."""
    words = split_words(texts, fold_case=True)
    starts = gram_starts(words, SHINGLE_WORDS)
    owner, keys = words.owner()[starts], grams(words.keys, SHINGLE_WORDS)[starts]
    few = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    whole = [mix(np.array([hash_words(words.keys[words.first[i] : words.first[i + 1]])], np.uint64)) for i in few]
    owner, keys = np.append(owner, few), np.concatenate([keys, *whole])
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (keys[1:] != keys[:-1])
    owner, keys = owner[new], keys[new]
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    sums = np.append(np.uint64(0), np.cumsum(mix(keys ^ np.uint64(0x5555555555555555)), dtype=np.uint64))
    size = np.diff(first)
    return keys, first, np.where(size > 0, mix(sums[first[1:]] - sums[first[:-1]] + size.astype(np.uint64)), np.uint64(0))


def hash_words(keys: np.ndarray) -> int:
    """One key for a short run of words, its length included."""
    value = len(keys)
    for key in keys.tolist():
        value = (value * 0x9E3779B97F4A7C15 + key + 1) & 0xFFFFFFFFFFFFFFFF
    return value


def _signed(keys: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(keys).view(np.int64)


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        _, first, sets = _shingle_sets(batch.column("text"))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_shingles": np.diff(first), "key": _signed(sets)})


def _common_sets(documents: DataFrame) -> DataFrame:
    """Keys of sets that have enough shingles in common with others to have a partner."""
    parts = parts_for(documents) // 4

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            keys, first, sets = _shingle_sets(batch.column("text"))
            _, one = np.unique(sets, return_index=True)
            one = one[sets[one] != 0]
            size = np.diff(first)
            chosen = np.zeros(len(size), bool)
            chosen[one] = True
            owner = np.repeat(np.arange(len(size)), size)
            # Every second shingle is enough to see whether a fifth of all has no other owner.
            used = np.flatnonzero((keys & np.uint64(1) == 0) & chosen[owner])
            keys, owner = keys[used], owner[used]
            spare = size - _partner_overlap(size) - np.bincount(owner, minlength=len(size))
            order = np.argsort(keys)
            same = np.zeros(len(order), bool)
            same[1:] = keys[order][1:] == keys[order][:-1]
            group = np.cumsum(~same) - 1
            often = (np.bincount(group) > 1)[group] if len(group) else same
            shared = np.bincount(owner[order][often], minlength=len(size))
            # Shingles seen twice here need no answer; one of each tells the other tasks.
            witness = order[often & ~same]
            rest = np.sort(order[~often])
            send = np.append(rest, witness)
            part = (keys[send] >> np.uint64(1)) % np.uint64(parts)
            key = (keys[send] >> np.uint64(32)).astype(np.uint32)
            known = np.append(np.zeros(len(rest), bool), np.ones(len(witness), bool))
            by = np.lexsort((owner[send], known, part))
            part, key, known, own = part[by], key[by], known[by], owner[send][by]
            edges = np.searchsorted(part, np.arange(parts + 1))
            record = np.ones(len(part), bool)
            record[1:] = (part[1:] != part[:-1]) | (own[1:] != own[:-1]) | (known[1:] != known[:-1])
            at = np.flatnonzero(record)
            record_edges = np.searchsorted(at, edges)
            owners = np.where(known[at], np.uint64(0), sets[own[at]])
            yield pa.record_batch(
                {
                    "part": pa.array(np.arange(parts, dtype=np.int32)),
                    "sets": pa.array(pack(owners, record_edges), pa.binary()),
                    "sizes": pa.array(pack(np.diff(np.append(at, len(part))).astype(np.uint32), record_edges), pa.binary()),
                    "keys": pa.array(pack(key, edges), pa.binary()),
                    "spare_sets": pa.array(_dealt(sets[one], one, parts), pa.binary()),
                    "spare": pa.array(_dealt(spare[one].astype(np.int64), one, parts), pa.binary()),
                    "shared": pa.array(_dealt(shared[one].astype(np.int64), one, parts), pa.binary()),
                }
            )

    def count(rows: pa.Table) -> pa.Table:
        owner, sizes = unpack(rows.column("sets"), np.uint64), unpack(rows.column("sizes"), np.uint32)
        keys = unpack(rows.column("keys"), np.uint32)
        # A set that several tasks have met counts once.
        _, one = np.unique(owner, return_index=True)
        first = np.zeros(len(owner), bool)
        first[one] = True
        first |= owner == 0
        keep = np.repeat(first, sizes)
        owner, keys = np.repeat(owner, sizes)[keep], keys[keep]
        order = np.argsort(keys)
        new = np.ones(len(keys), bool)
        new[1:] = keys[order][1:] != keys[order][:-1]
        group = np.cumsum(new) - 1
        often = (np.bincount(group) > 1) if len(group) else new
        often |= np.bincount(group, owner[order] == 0) > 0
        shared, number = np.unique(owner[order][often[group]], return_counts=True)
        number = number[shared != 0]
        shared = shared[shared != 0]
        spare = unpack(rows.column("spare"), np.int64)
        return pa.table(
            {
                "key": _signed(np.append(shared, unpack(rows.column("spare_sets"), np.uint64))),
                "spare": pa.array(np.append(number, spare), mask=np.arange(len(number) + len(spare)) < len(number)),
                "shared": np.append(number, unpack(rows.column("shared"), np.int64)),
            }
        )

    columns = ("sets", "sizes", "keys", "spare_sets", "spare", "shared")
    sent = documents.select("text").mapInArrow(deal, "part int, " + ", ".join(f"{x} binary" for x in columns))
    found = sent.groupBy("part").applyInArrow(count, "key long, spare long, shared long")
    # A set met by several tasks has the same spare in each; shared ones counted twice only keep it in.
    found = found.groupBy("key").agg((F.max("spare") + F.sum("shared")).alias("spare"))
    return found.where("spare >= 0").select("key")


def _dealt(values: np.ndarray, rows: np.ndarray, parts: int) -> list[bytes]:
    """Values packed by part, a row's part being its number's remainder."""
    order = np.argsort(rows % parts, kind="stable")
    return pack(values[order], np.searchsorted((rows % parts)[order], np.arange(parts + 1)))


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """(shingle, key): of each set the rarest shingles, one of which every partner has too."""
    parts = parts_for(sets) // 4

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = unpack(batch.column("shingles"), np.uint64)
            size = np.array([len(x) // 8 for x in batch.column("shingles").to_pylist()], np.int64)
            owner = np.repeat(batch.column("key").to_numpy(), size)
            part = (keys % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            columns = {"keys": keys[order], "owners": owner[order]}
            packed = {name: pa.array(pack(x, edges), pa.binary()) for name, x in columns.items()}
            yield pa.record_batch({"part": pa.array(np.arange(parts, dtype=np.int32))} | packed)

    def count(rows: pa.Table) -> pa.Table:
        keys, owner = unpack(rows.column("keys"), np.uint64), unpack(rows.column("owners"), np.int64)
        _, which, number = np.unique(keys, return_inverse=True, return_counts=True)
        order = np.lexsort((owner, owner % parts))
        edges = np.searchsorted((owner % parts)[order], np.arange(parts + 1))
        columns = {"keys": keys, "owners": owner, "numbers": number[which].astype(np.uint32)}
        packed = {name: pa.array(pack(x[order], edges), pa.binary()) for name, x in columns.items()}
        return pa.table({"part": pa.array(np.arange(parts, dtype=np.int32))} | packed)

    def choose(rows: pa.Table) -> pa.Table:
        keys, owner = unpack(rows.column("keys"), np.uint64), unpack(rows.column("owners"), np.int64)
        number = unpack(rows.column("numbers"), np.uint32)
        order = np.lexsort((keys, number, owner))
        keys, owner, number = keys[order], owner[order], number[order]
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, np.int64)
        size = np.diff(np.append(first, len(owner)))
        wanted = np.repeat(first + size - _partner_overlap(size) + 1, size)
        kept = (np.arange(len(owner)) < wanted) & (number > 1)
        return pa.table({"shingle": _signed(keys[kept]), "key": owner[kept]})

    dealt = sets.select("key", "shingles").mapInArrow(deal, "part int, keys binary, owners binary")
    counted = dealt.groupBy("part").applyInArrow(count, "part int, keys binary, owners binary, numbers binary")
    return counted.groupBy("part").applyInArrow(choose, "shingle long, key long")


def _links(keys: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Ties each set to another of its component, by the exact overlap of all pairs in reach."""
    size = np.array([len(x) for x in sets])
    order = np.argsort(size, kind="stable")  # index lists hold the sets by size
    sets, size, keys = [sets[i] for i in order], size[order], keys[order]
    shingles, which = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(which, np.cumsum(size)[:-1])
    component = np.arange(len(sets))
    begin = 0
    while begin < len(sets):
        # Sets of about one size share the part of the lists where their partners can be.
        end = int(np.searchsorted(size, size[begin] * 1.1, side="right"))
        stop = int(np.searchsorted(size, size[end - 1] * 100 // SHARE, side="right"))
        base = int(size[:begin].sum())
        part = which[base : base + int(size[begin:stop].sum())]
        holder = np.repeat(np.arange(stop - begin), size[begin:stop])
        by = np.argsort(part, kind="stable")
        holder, edges = holder[by], np.searchsorted(part[by], np.arange(len(shingles) + 1))
        shared, last = np.zeros(stop - begin, np.int64), np.zeros(0, np.int64)
        # Sets with the same least shingles come one after another: they are mostly similar.
        for i in sorted(range(begin, end), key=lambda i: own[i][:2].tolist()):
            for tokens, sign in ((np.setdiff1d(own[i], last, True), 1), (np.setdiff1d(last, own[i], True), -1)):
                count = edges[tokens + 1] - edges[tokens]
                at = np.repeat(edges[tokens] - np.cumsum(count) + count, count) + np.arange(count.sum())
                shared += sign * np.bincount(holder[at], minlength=len(shared))
            last = own[i]
            near = begin + np.flatnonzero(100 * shared >= SHARE * (size[i] + size[begin:stop] - shared))
            labels = np.unique(component[near])
            if len(labels) > 1:
                component[np.isin(component, labels)] = labels[0]
        begin = end
    return keys, keys[component]


def _cluster_links(sets: DataFrame, clusters: DataFrame) -> DataFrame:
    """Links (a, b) that tie together the components of each cluster."""
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = clusters.join(blocks, "component").select("key", "component", own.alias("own"), other.alias("other"))
    placed = placed.select("key", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def join(rows: pa.Table) -> pa.Table:
        a, b = _links(
            rows.column("key").to_numpy(), [np.frombuffer(x, np.uint64) for x in rows.column("shingles").to_pylist()]
        )
        return pa.table({"a": a, "b": b})

    return placed.join(sets, "key").groupBy("component", "i", "j").applyInArrow(join, "a long, b long")


def link_near_duplicates(documents: DataFrame) -> DataFrame:
    """Give each document the smallest doc_id that links lead to from it.

    ``documents`` has doc_id and text. Returns a row for each row: doc_id,
    n_shingles (distinct runs of five words, A-Z in lower case; a shorter text is
    one run) and component_id. Texts without words have no shingles and no links.
    Rows without doc_id link nothing and have no component. Rows that share a
    doc_id are linked by their own texts.
    """
    work_dir(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = rows.mapInArrow(_describe, "doc_id long, n_shingles long, key long").checkpoint()
    named = described.where("doc_id is not null and n_shingles > 0")

    common = _common_sets(rows.where("doc_id is not null")).checkpoint()
    bitmap = documents.sparkSession.sparkContext.broadcast(build_filter(common))

    def shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            keys, first, sets = _shingle_sets(batch.column("text"))
            sets, one = np.unique(_signed(sets), return_index=True)
            chosen = np.flatnonzero(may_have(bitmap.value, sets) & (sets != 0))
            packed = [keys[first[i] : first[i + 1]].tobytes() for i in one[chosen]]
            yield pa.record_batch({"key": sets[chosen], "shingles": pa.array(packed, pa.binary())})

    sets = rows.select("text").mapInArrow(shingles, "key long, shingles binary")
    sets = sets.join(common, "key", "left_semi").dropDuplicates(["key"]).checkpoint()
    rare = _rare_shingles(sets)
    tied = rare.join(rare.groupBy("shingle").agg(F.min("key").alias("b")), "shingle").select(F.col("key").alias("a"), "b")
    found = connected_components(_cluster_links(sets, connected_components(tied)))
    joined = named.groupBy("key").agg(F.min("doc_id").alias("least")).join(found, "key", "left")
    joined = joined.withColumn("component", F.coalesce("component", "key"))
    least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    placed = joined.join(least, "component").select("key", "component_id")
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    named_key = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("key"))
    return (
        described.withColumn("key", named_key)
        .join(placed, "key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", alone).alias("component_id"))
    )
