"""Collocations: phrases of several words that occur together more than their parts do.

Words and phrases are counted level by level. A phrase is the phrase without its last word
and that word, both as 32-bit ids, packed into 64 bits; only phrases whose parts are frequent
are counted, which loses none. Counts live in counting quotient filters: an invertible
permutation spreads the packed ids, their upper bits (the quotient) are kept as a bitmap of
slots, the rest (the remainder) in full, so a filter is sorted, compact and lossless.

The corpus is held as shards of ids. Each shard fills one filter and deals it out by ranges;
a range's filters are merged in sorted order, and each shard gets back which of its phrases
are frequent, a bit for each, and their ids. No dictionary is sent to all workers, and a phrase that is
common everywhere costs one entry per shard.

A-Z are lower-cased. Pieces end at ``. , ; : ! ?`` and line breaks; words at blanks and tabs.
A null text is empty, a null language ``und``.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.batches import small_batches
from linkrank.llm.shingles import mix, word_hashes
from linkrank.session import clean_up, materialize, materialize_adaptively

MOST_WORDS = 4
LEAST_COUNT = 30
# A phrase goes if a longer one has at least this share of its occurrences.
COVERED_PERCENT = 80
TOP = 2000
# Bytes of text in a shard, and words that one range of the filters may hold.
SHARD_BYTES = 4_000_000
RANGE_WORDS = 2_000_000
# Parts of a language whose phrases are ranked on their own at first.
PARTS = 64
# Words to be spelled out are looked for by this many bits of their hashes.
SPELL_BITS = 20

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_FACTOR, -1, 2**64))
_HALF = np.uint64(32)
_BREAK = r"[.,;:!?\n\x0b\x0c\r]+"
_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def permuted(keys: np.ndarray) -> np.ndarray:
    """Spread packed ids over all 64-bit values; :func:`restored` undoes it."""
    keys = keys * np.uint64(_FACTOR)
    return (keys ^ (keys >> _HALF)) * np.uint64(_FACTOR)


def restored(keys: np.ndarray) -> np.ndarray:
    keys = keys * _INVERSE
    return (keys ^ (keys >> _HALF)) * _INVERSE


def packed_filter(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """A counting quotient filter of sorted, distinct keys; about as many slots as keys."""
    n = len(keys)
    bits = max(1, n.bit_length() - 1)
    slots = np.zeros(n + (1 << bits), bool)
    slots[np.arange(n) + (keys >> np.uint64(64 - bits)).astype(np.int64)] = True
    rest = np.ascontiguousarray(keys, "<u8").view(np.uint8).reshape(-1, 8)[:, :(71 - bits) // 8]
    return b"".join([np.int64(n).tobytes(), np.packbits(slots).tobytes(), rest.tobytes(),
                     np.minimum(counts, 255).astype(np.uint8).tobytes(), counts[counts >= 255].astype("<i8").tobytes()])


def unpacked_filter(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys of a filter and their counts."""
    n = int(np.frombuffer(data, "<i8", 1)[0])
    bits = max(1, n.bit_length() - 1)
    at, size, width = 8, n + (1 << bits), (71 - bits) // 8
    slots = np.unpackbits(np.frombuffer(data, np.uint8, (size + 7) // 8, at), count=size)
    at += (size + 7) // 8
    rest = np.zeros((n, 8), np.uint8)
    rest[:, :width] = np.frombuffer(data, np.uint8, n * width, at).reshape(n, width)
    at += n * width
    low = np.uint64((1 << (64 - bits)) - 1)
    quotient = (np.flatnonzero(slots) - np.arange(n)).astype(np.uint64)
    counts = np.frombuffer(data, np.uint8, n, at).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data, "<i8", offset=at + n)
    return (rest.reshape(-1).view("<u8") & low) | (quotient << np.uint64(64 - bits)), counts


def _squeezed(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values.tobytes())


def _loosened(data: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype)


def _marked(texts: pa.Array) -> pa.Array:
    """Texts with every break as a word of its own, which no other word can equal."""
    return pc.replace_substring_regex(pc.fill_null(texts.cast(pa.large_string()), ""), _BREAK, " ; ")


_BREAK_HASH = next(word_hashes(pa.array([";"])))[0]


def _shards(docs: DataFrame) -> DataFrame:
    """``shard, lang, n, words, grams``: the places of words in the shard's own dictionary, and that dictionary."""
    def shards_of(lang: str, texts: list[pa.Array]) -> Iterator[pa.RecordBatch]:
        texts = pa.concat_arrays(texts)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // SHARD_BYTES
        for some in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1):
            words = [np.array([_BREAK_HASH])]
            for found in word_hashes(texts.slice(some[0], len(some))):
                words += [found, words[0]]
            known, codes = np.unique(np.concatenate(words), return_inverse=True)
            n = np.count_nonzero(known[codes] != _BREAK_HASH)
            known[known == _BREAK_HASH] = 0
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang]), pa.array([n]), pa.array([_squeezed(codes.astype(np.uint32))]), pa.array([_squeezed(known)])],
                ["lang", "n", "words", "grams"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[pa.Array]] = {}
        sizes: dict[str, int] = {}
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                texts = _marked(batch.column("text").filter(pc.equal(batch.column("lang"), lang)))
                held.setdefault(lang, []).append(texts)
                sizes[lang] = sizes.get(lang, 0) + (pc.sum(pc.binary_length(texts)).as_py() or 0)
            # Full shards go, and the largest while many languages wait together.
            while sizes and (max(sizes.values()) >= SHARD_BYTES or sum(sizes.values()) > 4 * SHARD_BYTES):
                lang = max(sizes, key=sizes.get)
                del sizes[lang]
                yield from shards_of(lang, held.pop(lang))
        for lang, texts in held.items():
            yield from shards_of(lang, texts)

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        run, "lang string, n long, words binary, grams binary")
    return materialize(materialize_adaptively(rows.withColumn("shard", F.monotonically_increasing_id())).repartition("shard"))


def _phrases_at(level: int, words: bytes, grams: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A shard's words, and the packed phrase of ``level`` words at each of them (0: none)."""
    words = _loosened(words, np.uint32)
    if level == 1:
        return words, _loosened(grams, np.uint64)[words]
    grams = _loosened(grams, np.uint32)
    out = np.zeros(len(words), np.uint64)
    last = words[level - 1:]
    first, second = grams[:len(last)], grams[1:len(last) + 1]
    whole = np.flatnonzero((first > 0) & (second > 0) & (last > 0))
    out[whole] = (first[whole].astype(np.uint64) << _HALF) | last[whole]
    return words, out


def _merged(shards: DataFrame, level: int, bits: int, least: int) -> DataFrame:
    """Per range of the filters its frequent phrases with their counts (``shard`` null), and for
    each shard whether its phrases there are among them (bits), and how far apart their places are."""
    shift, drop = np.uint64(64 - bits), np.uint64(bits)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, lang, words, grams in zip(*(batch.column(c).to_pylist() for c in ("shard", "lang", "words", "grams"))):
                _, found = _phrases_at(level, words, grams)
                keys, counts = np.unique(permuted(found[found > 0]), return_counts=True)
                ranges, starts = np.unique(keys >> shift, return_index=True)
                ends = np.append(starts, len(keys))[1:]
                filters = [packed_filter(keys[a:b] << drop, counts[a:b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * len(ranges), pa.int64()), pa.array([lang] * len(ranges), pa.string()),
                     pa.array(ranges.astype(np.int64)), pa.array(filters, pa.binary())], ["shard", "lang", "part", "filter"])

    def merge(group: tuple, shard: list[int], filters: list[bytes]) -> pa.RecordBatch:
        parts = [unpacked_filter(f) for f in filters]
        keys, of = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        counts = np.zeros(len(keys), np.int64)
        np.add.at(counts, of, np.concatenate([c for _, c in parts]))
        frequent = counts >= least
        place = np.cumsum(frequent) - 1
        full = restored((keys >> drop) | (np.uint64(group[1]) << shift))
        rows = [(None, full[frequent], counts[frequent])]
        for one, mine in zip(shard, np.split(of, np.cumsum([len(k) for k, _ in parts])[:-1])):
            if frequent[mine].any():
                rows.append((one, np.packbits(frequent[mine]), np.diff(place[mine[frequent[mine]]], prepend=0).astype(np.uint32)))
        return pa.RecordBatch.from_arrays(
            [pa.array([group[0]] * len(rows), pa.string()), pa.array([group[1]] * len(rows), pa.int64()),
             pa.array([r[0] for r in rows], pa.int64()), pa.array([int(np.count_nonzero(frequent))] * len(rows), pa.int64()),
             *(pa.array([_squeezed(r[k]) for r in rows], pa.binary()) for k in (1, 2))],
            ["lang", "part", "shard", "size", "keys", "numbers"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, shard, filters = None, [], []
        for batch in batches:
            for *found, one, data in zip(*(batch.column(c).to_pylist() for c in ("lang", "part", "shard", "filter"))):
                if found != group:
                    if group:
                        yield merge(group, shard, filters)
                    group, shard, filters = found, [], []
                shard.append(one)
                filters.append(data)
        if group:
            yield merge(group, shard, filters)

    return materialize_adaptively(
        shards.mapInArrow(fill, "shard long, lang string, part long, filter binary").repartition("lang", "part")
        .sortWithinPartitions("lang", "part", "shard")
        .mapInArrow(run, "lang string, part long, shard long, size long, keys binary, numbers binary"))


def _level(shards: DataFrame, level: int, bits: int, least: int) -> tuple[DataFrame, DataFrame]:
    """The frequent phrases of ``level`` words (``lang, id, packed, f``), and the shards with their ids."""
    merged = _merged(shards, level, bits, least)
    # One number per range: ids go on from one range to the next, from 1.
    sizes = merged.filter("shard is null").select("lang", "part", "size").orderBy("lang", "part").collect()
    starts = dict(zip([(r.lang, r.part) for r in sizes], np.cumsum([1, *(r["size"] for r in sizes)]).tolist()))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, part, keys, counts in zip(*(batch.column(c).to_pylist() for c in ("lang", "part", "keys", "numbers"))):
                keys, counts = _loosened(keys, np.int64), _loosened(counts, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(keys), pa.string()), pa.array(starts[lang, part] + np.arange(len(keys))),
                     pa.array(keys), pa.array(counts)], ["lang", "id", "packed", "f"])

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, lang, words, grams, found in zip(*(batch.column(c).to_pylist() for c in ("shard", "lang", "words", "grams", "found"))):
                words, at = _phrases_at(level, words, grams)
                # The same keys in the same order as in the shard's filters.
                keys, places = np.unique(permuted(at[at > 0]), return_inverse=True)
                ranges, numbers = keys >> np.uint64(64 - bits), np.zeros(len(keys), np.uint32)
                for f in found or []:
                    start, end = np.searchsorted(ranges, np.uint64(f["part"]), "left"), np.searchsorted(ranges, np.uint64(f["part"]), "right")
                    frequent = np.unpackbits(_loosened(f["keys"], np.uint8), count=end - start).astype(bool)
                    numbers[start:end][frequent] = starts[lang, f["part"]] + np.cumsum(_loosened(f["numbers"], np.uint32), dtype=np.int64)
                ids = np.zeros(len(at), np.uint32)
                ids[at > 0] = numbers[places]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard]), pa.array([lang]), pa.array([_squeezed(ids if level == 1 else words)]),
                     pa.array([_squeezed(ids)])], ["shard", "lang", "words", "grams"])

    frequent = merged.filter("shard is null").mapInArrow(rows, "lang string, id long, packed long, f long")
    found = merged.filter("shard is not null").groupBy("shard").agg(F.collect_list(F.struct("part", "keys", "numbers")).alias("found"))
    return materialize_adaptively(frequent), shards.join(found, "shard", "left").mapInArrow(
        known, "shard long, lang string, words binary, grams binary")


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, most_words: int = MOST_WORDS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All phrases of up to ``most_words`` words that occur ``least`` times in their language.

    Returns them as ``lang, ids, f`` (``ids`` name words), the frequent words as ``id, hash``,
    and the number of all words as ``lang, n``.
    """
    small_batches(docs.sparkSession)
    shards = _shards(docs)
    totals = materialize(shards.groupBy("lang").agg(F.sum("n").alias("n")))
    n = totals.agg(F.sum("n")).first()[0] or 0
    bits = max(1, int(n // RANGE_WORDS).bit_length())
    words, shards = _level(shards, 1, bits, least)
    phrases = found = words.select("lang", "id", F.array("id").alias("ids"), "f")
    for level in range(2, most_words + 1):
        shards = materialize(shards.repartition("shard"))
        # Filters and shards of the level before are as large as the corpus.
        clean_up(docs.sparkSession)
        longer, shards = _level(shards, level, bits, least)
        found = materialize_adaptively(
            longer.select("lang", "id", "f", F.shiftrightunsigned("packed", 32).alias("first"),
                          F.col("packed").bitwiseAND(F.lit(0xFFFFFFFF)).alias("last"))
            .join(found.select(F.col("id").alias("first"), "ids"), "first")
            .select("lang", "id", F.concat("ids", F.array("last")).alias("ids"), "f"))
        phrases = phrases.unionByName(found)
    return phrases.select("lang", "ids", "f"), words.select("id", F.col("packed").alias("hash")), totals


def _spelled(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """``hash, word`` of the given hashes. Workers get ``2**SPELL_BITS`` bits, however many hashes there are."""
    low = (1 << SPELL_BITS) - 1
    wanted = np.zeros(low + 1, bool)
    wanted[hashes.select(F.col("hash").bitwiseAND(F.lit(low)).alias("bits")).distinct().toArrow().column(0).to_numpy()] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.empty(0, np.uint64)
        for batch in batches:
            texts = _marked(batch.column("text"))
            words = list(word_hashes(texts))
            ends = np.cumsum([len(w) for w in words])
            flat = np.concatenate([*words, np.empty(0, np.uint64)])
            hits = np.flatnonzero(wanted[(flat & np.uint64(low)).astype(np.int64)])
            new, first = np.unique(flat[hits], return_index=True)
            first, new = first[~np.isin(new, seen)], np.setdiff1d(new, seen)
            seen = np.union1d(seen, new)
            # Only texts that hold a word not met before are split.
            rows = np.searchsorted(ends, hits[first], "right")
            split = {row: texts[row].as_py().encode().translate(_LOWER).split() for row in np.unique(rows).tolist()}
            spelled = [split[row][at - ends[row]].decode() for row, at in zip(rows.tolist(), hits[first].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(new.view(np.int64)), pa.array(spelled, pa.string())], ["hash", "word"])

    return materialize_adaptively(docs.select("text").mapInArrow(run, "hash long, word string").join(hashes, "hash").groupBy(
        "hash").agg(F.first("word").alias("word")))


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST_COUNT, most_words: int = MOST_WORDS,
                 covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """The best ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase that occurs ``a`` times is cut after one of its words; its parts occur ``l`` and ``r``
    times. It scores ``2000000 * a / (l + r)``, rounded down, at its weakest cut.
    """
    counts, words, totals = frequent_phrases(docs, least, most_words)
    phrases = counts.filter(F.size("ids") > 1)
    size = F.size("ids")
    # All shorter phrases of two words or more that a phrase holds.
    inside = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(
        F.sequence(F.lit(1), size - k + 1), lambda i: F.slice("ids", i, k))))
    covers = (phrases.filter(size > 2).select(F.explode(inside).alias("ids"), "f").groupBy("ids").agg(F.max("f").alias("longer")))
    kept = phrases.join(covers, "ids", "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("f")))

    cuts = kept.select("lang", "ids", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.slice("ids", F.lit(1), F.col("k"))).withColumn("right", F.slice("ids", F.col("k") + 1, size - F.col("k")))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select(F.col("ids").alias(side), F.col("f").alias(count)), side)
    scored = materialize_adaptively(
        cuts.withColumn("score", F.expr("(cast(2000000 as decimal(18, 0)) * cast(a as decimal(19, 0))) div cast(l + r as decimal(20, 0))"))
        .groupBy("lang", "ids", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "ids", "a", "cut.score", "cut.l", "cut.r"))

    # The best of each part of a language first, so that no task ranks all phrases of one.
    near = scored.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(PARTS)))
    for groups in (["lang", "part"], ["lang"]):
        best = Window.partitionBy(*groups).orderBy(F.desc("score"), F.desc("a"))
        near = near.withColumn("rank", F.rank().over(best)).filter(F.col("rank") <= top)
    near = materialize_adaptively(near.drop("rank", "part"))
    parts = near.select("ids", F.posexplode("ids").alias("at", "id")).join(words, "id")
    spelled = _spelled(docs, materialize_adaptively(parts.select("hash").distinct()))
    texts = parts.join(spelled, "hash").groupBy("ids").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (near.join(texts, "ids").withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words in each language of ``documents``."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
