"""Removing repeated passages: a suffix array over content-chosen suffixes, built in range-partitioned buckets.

A byte goes if a string of ``length`` bytes that covers it also starts earlier in the corpus. Sorting every suffix would
move each byte of the corpus a hundred times, so the work is narrowed first, without missing any:

1. Every string of that length has an anchor (see ``anchors``). Anchors meet by hash; those whose surroundings were
   seen before are settled at once, and only those with partly equal surroundings stay open.
2. The strings around open anchors are ranged by the leading bytes of the suffix at the anchor, with sampled splitters.
   Each bucket sorts its strings by multikey quicksort and compares neighbours. Suffixes that too many others begin
   like are parted over several buckets, and their strings compared once more across the borders.
3. Each text is cut once, with all that was found in it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterflow.llm.anchors import GRAM, find_anchors
from counterflow.llm.components import stored

BUCKET_STRINGS = 400_000  # strings sorted at a time within a task


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before; true for the first."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def _ids(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _ranks(ids: np.ndarray, twins: np.ndarray) -> np.ndarray:
    """The place of each document in the order of ids; different texts under one id are documents of their own."""
    place = np.unique(ids, return_inverse=True)[1]
    if not len(twins) or (twins == twins[0]).all():
        return place
    order = np.lexsort((twins, place))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(_changes(place[order], twins[order]))
    return ranks


def _list_anchors(length: int):
    """Anchors of each text. Within a batch, anchors with surroundings seen earlier are settled and merged."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _ids(batch.column(0))
            found = [find_anchors(np.frombuffer(text.as_buffer(), np.uint8), length) for text in batch.column(2)]
            if not found:
                continue
            doc = np.repeat(np.arange(len(ids)), [len(f["at"]) for f in found])
            at, low, high, key, context = (np.concatenate([f.pop(c) for f in found]) for c in ("at", "low", "high", "key", "context"))
            rank = _ranks(ids, _ids(batch.column(1)))[doc]
            order = np.lexsort((low, rank, context, key))
            first = _changes(key[order], context[order])
            leader = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
            done = np.zeros(len(order), bool)
            done[order] = (rank[order] != rank[leader]) | (low[order] != low[leader])
            # Settled stretches that follow each other in a text become one row, sent anywhere.
            gone = np.flatnonzero(done)
            begin = np.ones(len(gone), bool)
            begin[1:] = (doc[gone][1:] != doc[gone][:-1]) | (low[gone][1:] != high[gone][:-1] + 1)
            heads = np.flatnonzero(begin)
            tails = np.append(heads[1:], len(gone)) - 1 if len(gone) else heads
            left = np.flatnonzero(~done)
            rows = np.concatenate([left, gone[heads]])
            ends = np.concatenate([high[left], high[gone[tails]]])
            settled = np.arange(len(rows)) >= len(left)
            route = np.where(settled, (doc[rows] + 1) * 0x9E3779B97F4A7C1 + low[rows], key[rows])
            yield pa.RecordBatch.from_arrays(
                [pa.array(route, pa.int64()), pa.array(context[rows], pa.int64()), batch.column(0).take(pa.array(doc[rows])),
                 batch.column(1).take(pa.array(doc[rows])), pa.array(at[rows], pa.int32()), pa.array(low[rows], pa.int32()), pa.array(ends, pa.int32()), pa.array(settled)],
                names=["route", "context", "id", "twin", "at", "low", "high", "settled"])
    return each


def _meet(part_rows: int):
    """Settle anchors, sorted by gram, surroundings and place, against the first with the same surroundings.

    The first of several surroundings of one gram stay open, numbered in parts of ``part_rows``. The last such row
    of a batch waits for the next one.
    """
    names = ["route", "context", "id", "twin", "at", "low", "high", "settled"]

    def result(rows: pa.Table, is_open: np.ndarray, part: np.ndarray) -> pa.Table:
        return rows.select(names[2:7]).append_column("open", pa.array(is_open)).append_column("part", pa.array(part, pa.int32()))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, known, count = None, False, 0  # known: the waiting row's gram came before, ``count`` times
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if waiting is not None:
                table = pa.concat_tables([waiting, table])
            route, context, ids, twins, _, low, _, settled = (_ids(table.column(n).combine_chunks()) for n in names)
            first = _changes(route, context, settled) | settled
            leader = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
            keep = settled | (ids != ids[leader]) | (twins != twins[leader]) | (low != low[leader])
            is_open, part = np.zeros(len(first), bool), np.zeros(len(first), np.int64)
            heads = np.flatnonzero(first & ~settled)
            waiting = None
            if len(heads):
                same = route[heads[1:]] == route[heads[:-1]]  # whether a head's gram is that of the head before
                before, after = np.append(known, same), np.append(same, False)
                turn = np.arange(len(heads))
                begun = np.maximum.accumulate(np.where(before, 0, turn))
                nth = turn - begun + np.where(begun == 0, count, 0)
                is_open[heads], part[heads] = before | after, nth // part_rows
                keep[heads] = is_open[heads]
                keep[heads[-1]] = False
                waiting, known, count = table.slice(heads[-1], 1), bool(before[-1]), int(nth[-1])
            yield from result(table, is_open, part).filter(pa.array(keep)).combine_chunks().to_batches()
        if waiting is not None and known:
            yield from result(waiting, np.array([True]), np.array([count // part_rows])).to_batches()

    return each


def _surroundings(length: int):
    """The bytes that the strings around each open anchor cover, with the suffix's leading bytes."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead, part, body, low, doc = [], [], [], [], []
            for i, (text, places) in enumerate(zip(batch.column(2), batch.column(3))):
                data = text.as_buffer().to_pybytes()
                for place in places.as_py():
                    lead.append(data[place["at"]:place["at"] + GRAM])
                    part.append(place["part"])
                    body.append(data[place["low"]:place["high"] + length])
                    low.append(place["low"])
                    doc.append(i)
            yield pa.RecordBatch.from_arrays(
                [pa.array(lead, pa.binary()), pa.array(part, pa.int32()), batch.column(0).take(pa.array(doc, pa.int64())),
                 batch.column(1).take(pa.array(doc, pa.int64())), pa.array(low, pa.int32()), pa.array(body, pa.binary())],
                names=["lead", "part", "id", "twin", "low", "body"])
    return each


def equal_strings(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Strings of ``length`` bytes that have an equal one: their indexes in ``starts``, and a class number for each.

    Multikey quicksort with words of eight bytes as letters: sort by one word, then go on to the next within each
    group that is still tied.
    """
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    tied, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in [*range(0, length - 8, 8), length - 8]:
        word = np.ascontiguousarray(words[starts[tied] + depth]).view(np.uint64).ravel()
        order = np.lexsort((word, group))
        tied, group, word = tied[order], group[order], word[order]
        new = _changes(group, word)
        alone = new & np.append(new[1:], True)
        tied, group = tied[~alone], np.cumsum(new)[~alone]
        if not len(tied):
            break
    return tied, group


def _digests(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """128-bit hash of the string at each start."""
    words, out = np.lib.stride_tricks.sliding_window_view(data, 8), []
    for factor in (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)):
        total = np.full(len(starts), factor)
        for depth in [*range(0, length - 8, 8), length - 8]:
            total = (total ^ np.ascontiguousarray(words[starts + depth]).view(np.uint64).ravel()) * factor
            total ^= total >> np.uint64(32)
        out.append(total.view(np.int64))
    return out[0], out[1]


def _compare_bucket(bucket: pa.Table, length: int, parted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Later copies among a bucket's strings. Of ``parted`` rows, the strings left are listed for other buckets."""
    ids = _ids(bucket.column("id").combine_chunks())
    low = _ids(bucket.column("low").combine_chunks()).astype(np.int64)
    bodies = bucket.column("body").to_pylist()
    sizes = np.array([len(body) for body in bodies])
    counts = sizes - length + 1
    data = np.frombuffer(b"".join(bodies), np.uint8)
    row = np.repeat(np.arange(len(ids)), counts)
    inner = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts, place = np.repeat(np.cumsum(sizes) - sizes, counts) + inner, low[row] + inner
    rank = _ranks(ids, _ids(bucket.column("twin").combine_chunks()))[row]
    tied, group = equal_strings(data, starts, length)
    order = np.lexsort((place[tied], rank[tied], group))
    tied, group = tied[order], group[order]
    gone = np.zeros(len(row), bool)
    if len(tied):
        leader = tied[np.maximum.accumulate(np.where(_changes(group), np.arange(len(tied)), 0))]
        gone[tied] = (rank[tied] != rank[leader]) | (place[tied] != place[leader])
    runs = np.flatnonzero(gone)
    begin = np.ones(len(runs), bool)
    begin[1:] = (row[runs][1:] != row[runs][:-1]) | (runs[1:] != runs[:-1] + 1)
    heads = np.flatnonzero(begin)
    tails = np.append(heads[1:], len(runs)) - 1 if len(runs) else heads
    asked = np.flatnonzero(parted[row] & ~gone)
    first, second = _digests(data, starts[asked], length)
    rows = np.concatenate([runs[heads], asked])
    done = np.arange(len(rows)) < len(heads)
    yield pa.RecordBatch.from_arrays(
        [*(bucket.column(c).combine_chunks().take(pa.array(row[rows])) for c in ("id", "twin")), pa.array(place[rows], pa.int32()),
         pa.array(np.concatenate([place[runs[tails]], place[asked]]), pa.int32()), pa.array(done),
         pa.array(np.concatenate([place[runs[heads]], first]), pa.int64()),
         pa.array(np.concatenate([row[runs[heads]], second]), pa.int64())],
        names=["id", "twin", "low", "high", "done", "first", "second"])


def _compare_buckets(length: int, part_rows: int):
    """Sort and compare the surroundings of open anchors, which come ordered by leading bytes and part.

    A bucket ends where a part does, so only full parts can have a sequel elsewhere.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, strings = [], 0
        for batch in batches:
            held.append(pa.Table.from_batches([batch]))
            strings += sum(len(body) for body in batch.column(5).to_pylist()) - (length - 1) * batch.num_rows
            if strings >= BUCKET_STRINGS:
                bucket = pa.concat_tables(held)
                last = int(starts(bucket)[-1])
                if last:
                    yield from close(bucket.slice(0, last))
                held = [bucket.slice(last)]
                strings = sum(len(body) - length + 1 for body in held[0].column("body").to_pylist())
        if held:
            yield from close(pa.concat_tables(held))

    def starts(bucket: pa.Table) -> np.ndarray:
        return np.flatnonzero(_changes(_ids(bucket.column("lead").combine_chunks()), _ids(bucket.column("part").combine_chunks())))

    def close(bucket: pa.Table) -> Iterator[pa.RecordBatch]:
        sizes = np.diff(starts(bucket), append=bucket.num_rows)
        parted = (np.repeat(sizes, sizes) >= part_rows) | (_ids(bucket.column("part").combine_chunks()) > 0)
        return _compare_bucket(bucket, length, parted)

    return each


def _cut(length: int, readable: bool):
    """Take the covered bytes out of each text; ``readable`` leaves text, without parts of characters."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                data = text.as_buffer().to_pybytes()
                parts, at, count = [], 0, 0
                for low, high in sorted((f["low"], f["high"]) for f in found.as_py() or ()):
                    if low > at or not count:
                        parts.append(data[at:low])
                        count += 1
                    at = max(at, high + length)
                parts.append(data[at:])
                rest = b"".join(parts)
                kept.append(rest.decode("utf-8", errors="ignore") if readable else rest)
                removed.append(len(data) - len(rest))
                spans.append(count)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.string() if readable else pa.binary()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64()), *batch.columns[3:]], names=["id", "kept", "n_removed", "n_spans", *batch.schema.names[3:]])
    return each


def remove_repeats(documents: DataFrame, length: int = 100, part_rows: int = 50_000, readable: bool = False,
                   id_column: str = "doc_id", text_column: str = "text", carried: Sequence[str] = ()) -> DataFrame:
    """``(id, kept binary, n_removed, n_spans)`` for every row of ``documents``.

    Columns named in ``carried`` come along as fields of one more column of that name.

    Removes each UTF-8 byte covered by a string of ``length`` bytes (64 or more) that also starts earlier: in a document
    with a smaller id, or further ahead in the same one. Strings are judged on the whole input and never cross
    documents. ``kept`` holds the remaining bytes joined, which can part a character at a cut; with ``readable`` it is a string without such parts. ``n_spans`` counts the
    runs removed. A null text is empty. A row without an id is kept whole and compared with nothing; rows that
    repeat id and text are taken for copies of one document, and different texts under one id for documents that
    follow each other. Other columns are ignored. ``part_rows`` bounds how many
    suffixes with the same beginning are sorted together; it doesn't change the result.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                            *([F.struct(*carried).alias("carried")] if carried else []))
    kind = rows.schema["id"].dataType.simpleString()
    texts = rows.where(F.col("id").isNotNull())
    # Nearly always an id has one text, and then this column is constant and takes no room.
    hashed = texts.select("id", F.xxhash64("text").alias("hash"))
    several = hashed.groupBy("id").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low != high")
    texts = texts.withColumn("twin", F.lit(0).cast("long") if several.isEmpty() else F.xxhash64("text"))
    anchors = texts.select("id", "twin", "text").mapInArrow(
        _list_anchors(length), f"route long, context long, id {kind}, twin long, at int, low int, high int, settled boolean")
    met = stored(anchors.repartition("route").sortWithinPartitions("settled", "route", "context", "id", "twin", "low")
                 .mapInArrow(_meet(part_rows), f"id {kind}, twin long, at int, low int, high int, open boolean, part int"))
    places = met.where("open").groupBy("id", "twin").agg(F.collect_list(F.struct("at", "low", "high", "part")).alias("places"))
    around = texts.join(places, ["id", "twin"]).select("id", "twin", "text", "places").mapInArrow(
        _surroundings(length), f"lead binary, part int, id {kind}, twin long, low int, body binary")
    compared = (around.repartitionByRange("lead", "part").sortWithinPartitions("lead", "part").mapInArrow(
        _compare_buckets(length, part_rows),
        f"id {kind}, twin long, low int, high int, done boolean, first long, second long"))
    # Strings that several buckets list are copies, and all but the first of them go.
    place = F.struct("id", "twin", "low")
    earliest = F.min(place).over(Window.partitionBy("done", "first", "second"))
    across = compared.withColumn("earliest", earliest).where(F.col("done") | (place != F.col("earliest")))
    found = (met.where("not open").select("id", "twin", "low", "high").union(across.select("id", "twin", "low", "high"))
             .groupBy("id", "twin").agg(F.collect_list(F.struct("low", "high")).alias("found")))
    columns = ["carried"] if carried else []
    schema = (f"id {kind}, kept {'string' if readable else 'binary'}, n_removed long, n_spans long"
              + "".join(f", {c} {rows.schema[c].dataType.simpleString()}" for c in columns))
    cut = texts.join(found, ["id", "twin"], "left").select("id", "text", "found", *columns).mapInArrow(_cut(length, readable), schema)
    nameless = rows.where(F.col("id").isNull()).select(
        "id", (F.col("text") if readable else F.encode("text", "utf-8")).alias("kept"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), *columns)
    return cut.union(nameless).withColumnRenamed("id", id_column)
