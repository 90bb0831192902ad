"""How far the sources of each language diverge in their words: a sort of word-start pointers, then exact rates.

Each shard of texts is sorted where it lies: pointers to the start of every word in the Arrow buffer are put in order by
multikey quicksort, so that equal words form runs. A run's length is the word's count and the texts that it touches are
its document frequency. Only these figures are shuffled, never the words of the texts one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterflow.llm.components import stored

SCALE = 1_000_000_000  # rates are whole billionths
SMOOTHING = 5  # added to every count
SHARD_BYTES = 6_000_000  # text sorted at a time; a longer text is sorted alone

# Bytes of words, A-Z in lower case; what separates words is 0.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[65:91] += 32
_LETTERS[[*range(65), *range(91, 97), *range(123, 128)]] = 0
_FIRST_BYTES = np.array([(1 << 64) - (1 << 8 * (8 - n)) for n in range(9)], np.uint64)


def _changes(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1]) if len(values) else np.zeros(0, bool)


def sort_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the words at ``starts``, and whether each in that order begins a run of equal ones.

    Multikey quicksort with eight bytes as one letter: sort by a letter, then go on to the next within each run that is
    still tied. Equal words keep the order of their places.
    """
    windows = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(8, np.uint8)), 8)

    def letters(words: np.ndarray, depth: int) -> np.ndarray:
        left = np.clip(lengths[words] - depth, 0, 8)
        at = np.minimum(starts[words] + depth, len(data))
        return np.ascontiguousarray(windows[at]).view(">u8").ravel().astype(np.uint64) & _FIRST_BYTES[left]

    order = np.arange(len(starts))
    first = np.zeros(len(starts), bool)
    first[:1] = True
    tied, depth = order.copy(), 0
    while len(tied):
        run = np.cumsum(first)[tied]
        letter = letters(order[tied], depth)
        inner = np.lexsort((letter, run))
        order[tied], letter = order[tied][inner], letter[inner]
        first[tied] |= _changes(letter) | _changes(run)
        alone = first[tied] & np.append(first[tied][1:] | _changes(run)[1:], True)
        tied = tied[~alone & (letter & np.uint64(255) != 0)]  # a letter that isn't full ends its word
        depth += 8
    return order, first


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that the texts of each add up to ``SHARD_BYTES`` or little more than one text."""
    for batch in batches:
        begun = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False)) // SHARD_BYTES
        cuts = [*np.flatnonzero(_changes(begun)).tolist(), batch.num_rows]
        yield from (batch.slice(start, end - start) for start, end in zip(cuts, cuts[1:]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, source, term, docs, count)`` of each shard of ``(lang, source, text)``."""
    for batch in _shards(batches):
        texts = batch.column(2).cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        body = texts.buffers()[2]
        data = _LETTERS[np.frombuffer(body, np.uint8)[offsets[0]:offsets[-1]]] if body else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        inside = np.append(data != 0, False)
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True  # words end with their text
        begins, ends = inside.copy(), ~inside | edge
        begins[1:] &= ~inside[:-1] | edge[1:]
        starts = np.flatnonzero(begins)
        if not len(starts):
            continue
        lengths = np.flatnonzero(ends[1:] & inside[:-1]) + 1 - starts
        doc = np.searchsorted(offsets, starts, "right") - 1
        langs, sources = (batch.column(i).dictionary_encode() for i in (0, 1))
        group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()

        order, first = sort_words(data, starts, lengths)
        doc, heads = doc[order], order[first]
        groups = len(langs.dictionary) * len(sources.dictionary)
        key = (np.cumsum(first) - 1) * groups + group[doc]
        found, count = np.unique(key, return_counts=True)
        docs = np.unique(key[first | _changes(doc)], return_counts=True)[1]
        head, code = heads[found // groups], found % groups
        written = data.tobytes()
        terms = [written[s:s + n] for s, n in zip(starts[head].tolist(), lengths[head].tolist())]
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(code // len(sources.dictionary))),
             sources.dictionary.take(pa.array(code % len(sources.dictionary))),
             pa.array(terms, pa.binary()).cast(pa.string()), pa.array(docs, pa.int64()), pa.array(count, pa.int64())],
            names=["lang", "source", "term", "docs", "count"])


def term_counts(documents: DataFrame, least_documents: int = 30, text_column: str = "text", lang_column: str = "lang",
                source_column: str = "source") -> DataFrame:
    """``(lang, term, docs, counts array<struct<source, count>>)``: the terms in at least so many texts of a language.

    Terms are runs of ASCII letters and all other characters beyond ASCII, with A-Z in lower case. A null text,
    language or source reads as ``''``. Every row is a text of its own; other columns are ignored.
    """
    rows = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in
                              (("lang", lang_column), ("source", source_column), ("text", text_column))])
    shards = rows.mapInArrow(_count_words, "lang string, source string, term string, docs long, count long")
    by_source = shards.groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"))
    return (by_source.groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "count")).alias("counts"))
            .where(F.col("docs") >= least_documents))


def rates(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * (count + SMOOTHING) / total)`` in whole numbers, by long division three digits at a time."""
    rest, rate = counts + SMOOTHING, 0
    for _ in range(3):
        rest = rest * 1000
        rate, rest = rate * 1000 + rest // total, rest % total
    return rate + 1


def _compare(groups: dict[str, dict[str, int]], cells: int = 2_000_000):
    """Differences of the terms' rates: summed for pairs of sources, and single ones above the language's rate.

    ``groups`` holds, for every language, each source's smoothed total, and the language's own under ``None``.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apart: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_numpy(zero_copy_only=False)
            for lang in np.unique(langs):
                of_lang = groups[lang]
                names = [s for s in of_lang if s is not None]
                place, totals = {s: i for i, s in enumerate(names)}, np.array([of_lang[s] for s in names])
                rows = np.flatnonzero(langs == lang)
                step = max(1, cells // len(names))
                for start in range(0, len(rows), step):
                    part = batch.take(pa.array(rows[start:start + step]))
                    lists = part.column(2)
                    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                    column = np.array([place[s] for s in lists.flatten().field(0).to_pylist()])
                    counts = np.zeros((len(lists), len(names)), np.int64)
                    counts[row, column] = lists.flatten().field(1).to_numpy()
                    rate = rates(counts, totals)
                    usual = rates(counts.sum(axis=1), of_lang[None])
                    sums = apart.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                    for i in range(len(names)):
                        sums[i] += np.abs(rate - rate[:, i:i + 1]).sum(axis=0)
                    above = (counts > 0) & (rate > usual[:, None])
                    term, source = np.nonzero(above)
                    yield result(lang, np.array(names, object)[source], "term", part.column(1).take(pa.array(term)),
                                 (rate - usual[:, None])[above])
        for lang, sums in apart.items():
            names = np.array([s for s in groups[lang] if s is not None], object)
            one, other = np.nonzero(~np.eye(len(names), dtype=bool))
            yield result(lang, names[one], "pair", pa.array(names[other], pa.string()), sums[one, other])

    def result(lang: str, sources: np.ndarray, part: str, items: pa.Array, values: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(values), pa.string()), pa.array(sources, pa.string()),
             pa.array([part] * len(values), pa.string()), items, pa.array(values, pa.int64())],
            names=["lang", "source", "part", "item", "value"])

    return each


def source_divergence(documents: DataFrame, least_documents: int = 30, most_terms: int = 50, text_column: str = "text",
                      lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how each source differs from the others of its language.

    A term's rate in a source is its smoothed share of all kept terms there (see ``term_counts`` and ``rates``), in
    whole billionths. Part ``pair``: ``item`` is every other source of the language and ``value`` the sum of all
    differences between their rates. Part ``term``: the terms that are more frequent in the source than in its language,
    with that difference, the ``most_terms`` largest. Ranks go by value, ties by item in UTF-8 order. A source without
    terms has every rate smoothed from 0; a language without kept terms has distances of 0 and no terms; an empty
    table gives no rows. Totals, one row for each language and source, are worked out on the driver: fewer than the
    rows of part ``pair``.
    """
    spark = documents.sparkSession
    kept = stored(term_counts(documents, least_documents, text_column, lang_column, source_column))
    sizes = {row.lang: row.terms for row in kept.groupBy("lang").agg(F.count("*").alias("terms")).collect()}
    found = kept.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(
        F.sum("c.count").alias("count"))
    named = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                               for name, c in (("lang", lang_column), ("source", source_column))])
    groups: dict[str, dict[str | None, int]] = {}
    for row in named.distinct().join(found, ["lang", "source"], "left").collect():
        smooth = SMOOTHING * sizes.get(row.lang, 0)
        of_lang = groups.setdefault(row.lang, {None: smooth})
        of_lang[row.source] = (row["count"] or 0) + smooth
        of_lang[None] += row["count"] or 0

    measured = stored(kept.select("lang", "term", "counts").mapInArrow(
        _compare(groups), "lang string, source string, part string, item string, value long"))
    every = spark.createDataFrame([(lang, [s for s in of_lang if s is not None]) for lang, of_lang in groups.items()],
                                  "lang string, sources array<string>")
    pairs = (every.select("lang", "sources", F.explode("sources").alias("source"))
             .select("lang", "source", F.explode("sources").alias("item")).where("source != item")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
             .union(measured.where("part = 'pair'"))
             .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms = measured.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= most_terms)
    return pairs.withColumn("rank", rank).union(terms)
