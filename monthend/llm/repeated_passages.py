"""Removal of passages that occur more than once in a corpus, found by suffix order.

A passage counts from `LENGTH` bytes on. In the order of all suffixes, the nearest entries before and behind that have a
smaller position give the longest previous factor: the longest string at a position that also starts earlier. Positions
whose factor reaches LENGTH begin a later copy.

No order of all suffixes of a corpus is built. Each window of LENGTH bytes belongs to its least gram (by hash), so equal
windows meet at equal grams, and the windows of one gram are a short region of text. Regions that are copies as a whole
are found once. Regions that differ but share their gram are put in suffix order, in pieces of bounded size. Where a gram
has several pieces, the first and last copies in each of them are then compared between the pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthend.llm.links import in_filter, key_filter, key_place
from monthend.llm.words import overlapping_parts, prefix_hashes, range_hashes, with_columns
from monthend.session import ensure_checkpoint_dir

LENGTH = 200
GRAM = 32
#: Regions of one gram that are about the most to be sorted together.
PIECE_REGIONS = 2_000
_SORTED_BYTES = 1 << 18
_PART_BYTES = 1 << 18


def _regions(column: pa.Array, size: int = _PART_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each group of texts its bytes, and per region: text, begin in the text, gram hash, region hash, byte range."""
    grams = LENGTH - GRAM + 1
    for part in overlapping_parts(column, LENGTH - 1, size):
        n = len(part.data)
        if n < LENGTH:
            continue
        sums = prefix_hashes(part.data)
        at = np.arange(n - GRAM + 1)
        hashes = range_hashes(sums, at, at + GRAM)
        # Hash in the high half, place in the low one: the least value of a window names its least gram, leftmost in ties.
        ranked = np.full(-(-len(at) // grams) * grams + grams, ~np.uint64(0))
        ranked[: len(at)] = hashes & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64)
        table = ranked.reshape(-1, grams)
        ahead = np.minimum.accumulate(table, 1).ravel()
        behind = np.minimum.accumulate(table[:, ::-1], 1)[:, ::-1].ravel()
        start = np.flatnonzero(np.arange(n) + LENGTH <= np.repeat(part.offsets[1:], np.diff(part.offsets)))
        if not len(start):
            continue
        least = (np.minimum(behind[start], ahead[start + grams - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        # Parts of one text overlap, so equal grams may stand next to each other at their border.
        cuts = np.flatnonzero((np.diff(least) != 0) | (np.diff(start) != 1)) + 1
        first, last = start[np.r_[0, cuts]], start[np.r_[cuts - 1, len(start) - 1]]
        at = np.searchsorted(part.offsets, first, "right") - 1
        end = last + LENGTH
        yield part.data, part.row[at], first - part.offsets[at] + part.begin[at], hashes[least[np.r_[0, cuts]]], range_hashes(sums, first, end), np.stack([first, end])


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _batches(columns: Iterator[list[pa.Array]], names: list[str]) -> Iterator[pa.RecordBatch]:
    for x in columns:
        yield pa.RecordBatch.from_arrays(x, names=names)


def _shared_with_smaller(places: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """For suffixes in order, the bytes in common with the nearest one before that has a smaller place; 0 without one.

    `shared` are the bytes in common with the entry just before. All entries jump back at once, over entries with larger
    places, as far as the entry they have reached has got itself.
    """
    before, common = np.arange(-1, len(places) - 1), shared.copy()
    moving = np.flatnonzero(places[before] > places)
    moving = moving[before[moving] >= 0]
    while len(moving):
        over = before[moving]
        common[moving], before[moving] = np.minimum(common[moving], common[over]), before[over]
        moving = moving[before[moving] >= 0]
        moving = moving[places[before[moving]] > places[moving]]
    return np.where(before < 0, 0, common)


def longest_previous_factors(places: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """The longest match of each suffix with one at a smaller place, from their order and what neighbours share."""
    behind = _shared_with_smaller(places[::-1], np.r_[shared[:1], shared[:0:-1]])[::-1]
    return np.maximum(_shared_with_smaller(places, shared), behind)


def matches(data: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """For each place in ascending `starts`, whether its `length` bytes also stand at an earlier and at a later one."""
    windows = np.lib.stride_tricks.sliding_window_view(data, length)[starts]
    order = np.argsort(windows.view(f"S{length}").ravel(), kind="stable")
    windows = windows[order]
    differ = windows[1:] != windows[:-1]
    shared = np.r_[0, np.where(differ.any(1), differ.argmax(1), length)]
    earlier, later = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    earlier[order] = longest_previous_factors(order, shared) >= length
    later[order] = longest_previous_factors(-order, shared) >= length
    return earlier, later


def _runs(flags: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8))).tolist()
    return [{"from": a, "to": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]


_FOUND = "gram long, region long, earlier array<struct<from:int,to:int>>, later array<struct<from:int,to:int>>"


def _sorted_matches(regions: DataFrame) -> DataFrame:
    """Matches between the regions (gram, piece, region, place, content) of each piece, as ranges of window numbers."""

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        sizes = np.array([len(x[3]) for x in rows])
        begin = np.cumsum(sizes) - sizes
        windows = sizes - LENGTH + 1
        starts = np.repeat(begin - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
        found = [np.split(x, np.cumsum(windows)[:-1]) for x in matches(np.frombuffer(b"".join(x[3] for x in rows), np.uint8), starts)]
        spans = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))
        return pa.RecordBatch.from_arrays([pa.array([x[0] for x in rows]), pa.array([x[1] for x in rows]), *(pa.array([_runs(f) for f in x], spans) for x in found)], names=["gram", "region", "earlier", "later"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                # Pieces of one gram stay apart: only within a piece are places in order.
                if rows and row[::4] != rows[-1][::4] and (size >= _SORTED_BYTES or row[0] == rows[-1][0]):
                    yield compared(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield compared(rows)

    dealt = regions.select("gram", "region", "place", "content", "piece").repartition("gram", "piece").sortWithinPartitions("gram", "piece", "place")
    return dealt.mapInArrow(run, _FOUND)


def _matches_between_pieces(regions: DataFrame) -> DataFrame:
    """The same for regions in different pieces; `earlier` and `later` are the matches within their own.

    Only windows that are the first or the last copy in their piece take part. They meet one by one, by hash.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 1000):
                batch = whole.slice(k, 1000)
                contents = batch.column(3).to_pylist()
                data, offsets = np.frombuffer(b"".join(contents), np.uint8), np.cumsum([0, *map(len, contents)])
                windows = np.diff(offsets) - LENGTH + 1
                first = np.cumsum(windows) - windows
                inner = np.zeros(windows.sum(), np.int8)
                for column in (4, 5):
                    for at, spans in zip(first.tolist(), batch.column(column).to_pylist(), strict=True):
                        for span in spans:
                            inner[at + span["from"] : at + span["to"]] += 1
                row = np.repeat(np.arange(len(windows)), windows)
                number = np.arange(len(row)) - first[row]
                row, number = row[inner < 2], number[inner < 2]
                start = offsets[row] + number
                hashes = range_hashes(prefix_hashes(data), start, start + LENGTH)
                yield pa.RecordBatch.from_arrays([*(batch.column(i).take(pa.array(row)) for i in range(3)), pa.array(number.astype(np.int32)), _signed(hashes)], names=["gram", "region", "place", "number", "window"])

    places = regions.schema["place"].dataType.simpleString()
    windows = regions.select("gram", "region", "place", "content", "earlier", "later").mapInArrow(run, f"gram long, region long, place {places}, number int, window long")
    several = windows.groupBy("gram", "window").agg(F.min("place").alias("low"), F.max("place").alias("high")).where("low != high")
    met = windows.join(several, ["gram", "window"])
    one = lambda there: F.sort_array(F.collect_list(F.when(there, F.struct(F.col("number").alias("from"), (F.col("number") + 1).alias("to")))))
    # As many entries as a region has windows, fewer than LENGTH.
    return met.groupBy("gram", "region").agg(one(F.col("place") > F.col("low")).alias("earlier"), one(F.col("place") < F.col("high")).alias("later"))


def find_repeats(documents: DataFrame, keep_first: bool, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans): the byte ranges of each text that LENGTH-byte strings cover which also start elsewhere.

    With `keep_first` only those that started before, by id and place, so that the first copy of a passage stays.
    Ranges may touch and overlap. Texts without any have no row. Ids must be distinct.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    context = documents.sparkSession.sparkContext

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(([_signed(x[3])] for batch in batches for x in _regions(batch.column(0))), ["gram"])

    counts = texts.select("text").mapInArrow(grams, "gram long").groupBy("gram").count().where("count > 1")
    repeated = context.broadcast(key_filter(counts, F.col("gram")))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, row, begin, gram, region, cut in _regions(batch.column(1)):
                kept = in_filter(repeated.value, gram & np.uint64(len(repeated.value) * 64 - 1))
                ids = batch.column(0).take(pa.array(row[kept]))
                yield pa.RecordBatch.from_arrays([_signed(gram[kept]), _signed(region[kept]), ids, pa.array(begin[kept]), pa.array((cut[1] - cut[0])[kept])], names=["gram", "region", "doc_id", "begin", "size"])

    found = texts.mapInArrow(places, "gram long, region long, doc_id long, begin long, size long").checkpoint()
    classes = found.groupBy("gram", "region").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "begin")).alias("place")).checkpoint()
    crowds = classes.groupBy("gram").agg(F.count("*").alias("crowd")).where("crowd > 1")
    mixed = classes.join(crowds, "gram").checkpoint()
    wanted = context.broadcast(key_filter(mixed, F.col("gram").bitwiseXOR(F.col("region"))))

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, _, _, gram, region, cut in _regions(batch.column(0)):
                kept = np.flatnonzero(in_filter(wanted.value, (gram ^ region) & np.uint64(len(wanted.value) * 64 - 1)))
                kept = kept[np.unique(region[kept], return_index=True)[1]]
                text = pa.array([data[a:b].tobytes() for a, b in cut[:, kept].T.tolist()], pa.binary())
                yield pa.RecordBatch.from_arrays([_signed(gram[kept]), _signed(region[kept]), text], names=["gram", "region", "content"])

    texts_of = texts.select("text").mapInArrow(contents, "gram long, region long, content binary").groupBy("gram", "region").agg(F.min("content").alias("content"))
    regions = mixed.join(texts_of, ["gram", "region"]).checkpoint()
    regions = regions.withColumn("piece", F.pmod("region", F.ceil(F.col("crowd") / PIECE_REGIONS)))
    inner = _sorted_matches(regions).checkpoint()
    between = _matches_between_pieces(regions.where(F.col("crowd") > PIECE_REGIONS).join(inner, ["gram", "region"]))
    every = lambda name: F.flatten(F.collect_list(name)).alias(name)
    inner = inner.unionByName(between).groupBy("gram", "region").agg(every("earlier"), every("later"))

    whole = F.array(F.struct(F.lit(0).alias("from"), (F.col("size") - LENGTH + 1).cast("int").alias("to")))
    first = F.struct("doc_id", "begin") == F.col("place")
    partly = F.coalesce("earlier", F.array()) if keep_first else F.concat(F.coalesce("earlier", F.array()), F.coalesce("later", F.array()))
    ranges = F.when(~first if keep_first else F.col("copies") > 1, whole).otherwise(partly)
    # One join with all copies, so that Spark can split a region that very many texts hold.
    joined = found.join(classes.join(inner, ["gram", "region"], "left").checkpoint(), ["gram", "region"])
    spans = joined.select("doc_id", "begin", F.explode(ranges).alias("x")).select("doc_id", (F.col("begin") + F.col("x.from")).alias("from"), (F.col("begin") + F.col("x.to") + (LENGTH - 1)).alias("to"))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("spans"))


def remove_repeats(documents: DataFrame, keep_first: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`documents` with kept_bytes, kept_text (its whole characters), n_bytes, n_removed and n_spans (runs of removed bytes) after cutting repeated passages.

    Null and empty texts have no bytes. Repeated passages within one text count too. Columns of these names are replaced.
    """
    spans = find_repeats(documents, keep_first, id_col, text_col).withColumnsRenamed({"doc_id": id_col, "spans": "_spans"})

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        kept, counts = [], []
        for text, ranges in zip(batch.column(text_col).to_pylist(), batch.column("_spans").to_pylist(), strict=True):
            data = (text or "").encode()
            pieces, at, runs = [], 0, 0
            end = None
            for start, stop in sorted((x["from"], x["to"]) for x in ranges or ()):
                if end is None or start > end:
                    pieces.append(data[at:start])
                    runs += 1
                    end = stop
                end = at = max(end, stop)
            pieces.append(data[at:])
            kept.append(b"".join(pieces))
            counts.append((len(data), len(data) - len(kept[-1]), runs))
        whole = [data.decode("utf-8", "ignore") for data in kept]
        return {"kept_bytes": pa.array(kept, pa.binary()), "kept_text": pa.array(whole, pa.string())} | {name: pa.array([x[k] for x in counts], pa.int64()) for k, name in enumerate(("n_bytes", "n_removed", "n_spans"))}

    fields = {"kept_bytes": "binary", "kept_text": "string", "n_bytes": "long", "n_removed": "long", "n_spans": "long"}
    return with_columns(documents.join(spans, id_col, "left"), fields, compute).drop("_spans")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere in the corpus, and the checksum of the rest."""
    cut = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), keep_first=False)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
