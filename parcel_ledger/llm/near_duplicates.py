"""Group near-duplicate documents using an exact Jaccard similarity self-join on word shingles.

Implements the partition-based join of Deng, Li, Wen and Feng (VLDB 2015). Two similar sets differ in
at most H shingles, where H depends on their sizes. Shingles are hash-partitioned into segments, and the
size band of the smaller set determines the segment count. A segment with no exact match in another set
implies at least one difference; with no match within one deletion, it implies at least two. Each such
check is a probe unit. Probing any H + 1 units finds every similar set, so each set can choose the
units that produce the fewest candidates.

1. Deduplicate identical sets.
2. Prune sets with H + 1 segments that no other set has. This eliminates most of a corpus.
3. Index the segments and one-deletion neighbourhoods of the remaining sets, and select probe units by cost.
4. Verify candidates exactly, in tiles of bounded size that return a spanning forest rather than all pairs.
   A long posting list is compared only with the sets that probe it. If many sets probe it but few match,
   it is split by rare shingles.
5. Merge the resulting edges into connected components.

Shingles are identified by 64-bit hashes and whole sets by 128-bit hashes. Signature collisions only add candidates.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcel_ledger.llm.batches import split_batches_by_bytes, hash_words
from parcel_ledger.operators.balancing import add_row_numbers
from parcel_ledger.sources.folders import checkpoint_step, drop_size_estimate

# Signatures are shuffled as packed binary entries, into buckets small enough for one task to sort in memory.
ENTRIES_PER_BUCKET = 500_000
ENTRY_DTYPE = np.dtype(
    [
        ("signature", np.uint32),
        ("home", np.uint32),
        ("set_id", np.int64),
        ("in_lower_band", np.bool_),
        ("is_deletion", np.bool_),
        ("is_indexed", np.bool_),
        ("has_twin", np.bool_),
        ("segment", np.int32),
    ]
)
PACKED_ENTRIES_SCHEMA = "bucket long, entries binary"
ENTRY_SCHEMA = "signature long, set_id long, segment int, in_lower_band boolean, is_deletion boolean, is_indexed boolean"

# A tile holds two candidate blocks, or one block plus its hub's leaders. It is compared in chunks of MAX_MATRIX_CELLS.
SHINGLES_PER_BLOCK = 1 << 18
NUM_LEADERS = 16
LEADER_TILES_PER_BLOCK = 4
MAX_MATRIX_CELLS = 1 << 21

# Posting lists share a hub only if all are short, or their lengths fall between the same two powers of this ratio.
SHORT_POSTING_LIST_SIZE = 64
POSTING_LIST_RATIO = 4

# Maximum number of 8-byte join keys to broadcast when filtering the corpus. Above this, a shuffle join is used.
MAX_BROADCAST_KEYS = 2_000_000

SHINGLE_COMPONENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser so that sums of related hashes do not collide."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first element of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A non-blank text shorter than a shingle yields one hash."""
    word_hashes, offsets = hash_words(texts)
    # Pad each text with zeros so that its sliding windows do not overlap the next text.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], shingle_words), 0)
    window_hashes = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for shift in range(shingle_words):
        window_hashes *= np.uint64(0x9E3779B97F4A7C15)
        window_hashes += padded[shift : shift + len(window_hashes)]
    window_hashes = _splitmix64(window_hashes)

    sets = []
    for text_idx, (start, stop) in enumerate(pairwise(offsets.tolist())):
        first = start + text_idx * shingle_words
        count = max(stop - start - shingle_words + 1, min(stop - start, 1))
        sorted_hashes = np.sort(window_hashes[first : first + count])
        sets.append(sorted_hashes[_is_run_start(sorted_hashes)])
    return sets


class SizeBands:
    """Set size bands for a similarity threshold, with the number of segments used in each band.

    A pair is matched in the band of its smaller set. Bands are wide enough that this is either the larger
    set's own band or the one below. Each band has 25% more segments than required, so that sets can
    skip their most expensive probes.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.lows = [1]
        while self.lows[-1] < 1 << 30:
            self.lows.append(-(-self.lows[-1] * 100 // min(percent, 66)))
        self.segments = [
            5 * ((low - 1) * (100 - percent) // percent) // 4 + 1
            for low in self.lows[1:]
        ]

    def spare_units(self, max_partner_size: Column, units_per_segment: int) -> Column:
        """Return how many probe units a set can skip in the band given by `in_lower_band` without missing a match."""
        size = F.col("n_shingles")
        in_lower_band = F.col("in_lower_band")
        band = (
            F.size(F.filter(F.lit(self.lows), lambda low: low <= size))
            - 1
            - in_lower_band.cast("int")
        )
        partner_size = F.least(
            max_partner_size,
            F.when(in_lower_band, F.get(F.lit(self.lows), band + 1) - 1),
        )
        max_differences = F.floor(
            (100 - self.percent) * (size + partner_size) / (100 + self.percent)
        )
        return units_per_segment * F.get(F.lit(self.segments), band) - (
            max_differences + 1
        )

    def signatures(
        self, sets: list[np.ndarray], with_deletions: bool
    ) -> dict[str, np.ndarray]:
        """Compute the signature of every segment of each set, in each band where the set may have a match.

        A signature sums the segment's shingle hashes, so a deletion signature takes a single subtraction.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        own_band = np.searchsorted(self.lows, sizes, side="right") - 1
        lower_band = (
            np.searchsorted(self.lows, -(-sizes * self.percent // 100), side="right")
            - 1
        )
        all_shingles, parts = np.concatenate(sets), []
        for in_lower_band, band in ((False, own_band), (True, lower_band)):
            in_band = band < own_band if in_lower_band else sizes > 0
            counts = np.array(self.segments)[band] * in_band
            offsets = np.cumsum(counts) - counts
            set_idx = np.repeat(np.arange(len(sets)), counts)
            segment = np.arange(len(set_idx)) - offsets[set_idx]

            shingles, repeats = all_shingles[np.repeat(in_band, sizes)], sizes * in_band
            slot = np.repeat(offsets, repeats) + (
                (shingles >> 34).view(np.int64) * np.repeat(counts, repeats) >> 30
            )
            sums = _splitmix64(((band[set_idx] + 1 << 40) + segment).view(np.uint64))
            np.add.at(sums, slot, shingles)

            parts.append((sums, set_idx, segment, in_lower_band, False))
            if with_deletions:
                parts.append(
                    (
                        sums[slot] - shingles,
                        set_idx[slot],
                        segment[slot],
                        in_lower_band,
                        True,
                    )
                )
        columns = map(
            np.concatenate, zip(*(np.broadcast_arrays(*part) for part in parts))
        )
        return dict(
            zip(
                ("signature", "owner", "segment", "in_lower_band", "is_deletion"),
                columns,
            )
        )


def _pack_entries_by_bucket(
    entries: dict[str, np.ndarray], num_buckets: int
) -> pa.RecordBatch:
    """Pack a batch's entries into one binary row per destination bucket.

    Only the first entry of each signature, preferring a whole segment, goes to the signature's home
    bucket. Its duplicates are already known to be shared and are distributed by set ID to avoid skew:
    even a signature found in a third of the corpus sends its home bucket just one entry per batch.
    A retried task must therefore see the same batches, so callers must sort within partitions.
    """
    hashed = _splitmix64(entries["signature"])
    home = ((hashed >> 32) * num_buckets >> 32).view(np.int64)
    signature = hashed.astype(np.uint32)
    keys = home << 32 | signature
    order = np.argsort(keys << 1 | entries["is_deletion"])
    is_first = _is_run_start(keys[order])
    duplicate_idx = order[~is_first]
    has_duplicate = np.zeros(len(keys), bool)
    bucket = home.copy()
    has_duplicate[duplicate_idx] = has_duplicate[order[:-1][~is_first[1:]]] = True
    bucket[duplicate_idx] = (
        _splitmix64(entries["set_id"][duplicate_idx].view(np.uint64)) % num_buckets
    )

    # Use a stable sort so that each set's entries stay together and compress well.
    order = np.argsort(bucket.astype(np.min_scalar_type(num_buckets)), kind="stable")
    bounds = np.append(np.flatnonzero(_is_run_start(bucket[order])), len(order))
    columns = {
        **entries,
        "home": home,
        "signature": signature,
        "has_twin": has_duplicate,
    }
    packed = np.empty(len(order), ENTRY_DTYPE)
    for name in ENTRY_DTYPE.names:
        packed[name] = columns[name][order]
    buffers = [
        None,
        pa.py_buffer((bounds * ENTRY_DTYPE.itemsize).astype(np.int32)),
        pa.py_buffer(packed.view(np.uint8)),
    ]
    payloads = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
    return pa.record_batch({"bucket": bucket[order[bounds[:-1]]], "entries": payloads})


def _filter_shared_signatures(parcels: pa.Table) -> pa.Table:
    """Keep a bucket's entries whose signature occurs in multiple sets, at least once as a whole segment.

    Entries flagged as duplicates during packing are always kept.
    """
    entries = np.frombuffer(b"".join(parcels["entries"].to_numpy()), ENTRY_DTYPE)
    signatures = entries["home"].astype(np.int64) << 32 | entries["signature"]
    order = np.argsort(signatures)
    run_starts = np.flatnonzero(_is_run_start(signatures[order]))
    set_ids = entries["set_id"][order]
    is_shared = np.minimum.reduceat(set_ids, run_starts) != np.maximum.reduceat(
        set_ids, run_starts
    )
    is_shared &= ~np.logical_and.reduceat(entries["is_deletion"][order], run_starts)

    keep = entries["has_twin"].copy()
    keep[order[np.repeat(is_shared, np.diff(run_starts, append=len(order)))]] = True
    passthrough_cols = (
        "set_id",
        "segment",
        "in_lower_band",
        "is_deletion",
        "is_indexed",
    )
    return pa.table(
        {
            "signature": signatures[keep],
            **{name: entries[name][keep] for name in passthrough_cols},
        }
    )


def _find_candidate_sets(
    docs: DataFrame, distinct_sets: DataFrame, bands: SizeBands, shingle_words: int
) -> DataFrame:
    """Return the distinct sets that have too few unique segments to be pruned, along with their shingles."""
    # Across both of its bands, a set has about half as many segments as shingles.
    num_buckets = (distinct_sets.agg(F.sum("n_shingles")).first()[0] or 0) // (
        2 * ENTRIES_PER_BUCKET
    ) + 1
    num_buckets = max(num_buckets, docs.sparkSession.sparkContext.defaultParallelism)

    def pack_segment_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            sets_by_hash = {
                xxhash.xxh3_64_intdigest(s): s
                for s in build_shingle_sets(batch["text"], shingle_words)
            }
            entries = bands.signatures(
                list(sets_by_hash.values()), with_deletions=False
            )
            entries["set_id"] = np.array(list(sets_by_hash), np.uint64).view(np.int64)[
                entries["owner"]
            ]
            entries["is_indexed"] = ~entries["in_lower_band"]
            # This pass only counts shared segments, so zero the segment number to compress the shuffle data.
            entries["segment"][:] = 0
            yield _pack_entries_by_bucket(entries, num_buckets)

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            sets = [
                shingles.view(np.int64)
                for shingles in build_shingle_sets(batch["text"], shingle_words)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shingles": pa.array(sets, pa.list_(pa.int64())),
                }
            )

    max_partner_size = F.floor(F.col("n_shingles") * 100 / bands.percent)
    candidate_keys = checkpoint_step(
        docs.sortWithinPartitions("row_key")
        .select("text")
        .mapInArrow(pack_segment_entries, PACKED_ENTRIES_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_filter_shared_signatures, ENTRY_SCHEMA)
        .groupBy(F.col("set_id").alias("set_hash"), "in_lower_band")
        .count()
        .join(distinct_sets, "set_hash")
        .filter(
            F.col("count") > bands.spare_units(max_partner_size, units_per_segment=1)
        )
        .select("row_key")
    )
    if candidate_keys.count() <= MAX_BROADCAST_KEYS:
        candidate_keys = F.broadcast(candidate_keys)
    return checkpoint_step(
        docs.join(candidate_keys, "row_key", "left_semi")
        .mapInArrow(compute_shingles, "doc_id long, shingles array<long>")
        .withColumns(
            {
                "set_id": F.monotonically_increasing_id(),
                "n_shingles": F.size("shingles").cast("long"),
            }
        )
    )


def _compute_max_partner_sizes(sets: DataFrame, percent: int) -> DataFrame:
    """Return the sets that can still have a match, with the maximum size of a matching set as `reach`.

    Shingles unique to one set cannot be in any intersection, and a larger match requires a larger intersection.
    """
    unique_counts = (
        sets.select("set_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("set_id").alias("set_id"))
        .filter(F.col("holders") == 1)
        .groupBy("set_id")
        .agg(F.count("*").alias("private"))
    )
    size = F.col("n_shingles")
    max_partner_size = (
        F.floor((size - F.coalesce("private", F.lit(0))) * (100 + percent) / percent)
        - size
    )
    return checkpoint_step(
        sets.join(unique_counts, "set_id", "left")
        .select("set_id", "doc_id", "n_shingles", max_partner_size.alias("reach"))
        .filter(100 * F.col("reach") >= percent * size)
    )


def _posting_list_hub(key: str) -> Column:
    """Return an aggregate expression for the `hub` (candidate group ID) of each posting list of `key`."""
    length_bin = F.floor(
        F.log(
            float(POSTING_LIST_RATIO),
            F.greatest(F.count("*"), F.lit(SHORT_POSTING_LIST_SIZE)),
        )
    )
    return F.xxhash64(F.lit(key), F.min("set_id"), length_bin).alias("hub")


def _build_candidate_groups(
    sets: DataFrame, reaches: DataFrame, bands: SizeBands
) -> DataFrame:
    """Assign the rows of `reaches` to candidate groups, identified by `hub`.

    Any two similar sets share a hub in which one probes (`looks`) and the other is indexed (`is_listed`).

    Sets only probe for matches no larger than themselves, so a set is indexed only if its `reach` is at
    least its own size. Each probed signature maps its probing sets and its posting list to a hub, keyed by
    the list's smallest set ID and approximate length. Near duplicates therefore share many signatures but
    few hubs, and a set that probes a short list is not compared with a long list that starts with the same set.
    """
    # Across both of its bands, a set has about twice as many segments and deletions as shingles.
    num_buckets = (
        2 * (reaches.agg(F.sum("n_shingles")).first()[0] or 0) // ENTRIES_PER_BUCKET + 1
    )
    num_buckets = max(num_buckets, sets.sparkSession.sparkContext.defaultParallelism)

    def pack_neighbourhood_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "shingles"):
            shingles = [
                s.view(np.uint64)
                for s in batch["shingles"].to_numpy(zero_copy_only=False)
            ]
            entries = bands.signatures(shingles, with_deletions=True)
            entries["set_id"] = batch["set_id"].to_numpy()[entries["owner"]]
            can_be_smaller = batch["reach"].to_numpy() >= batch["n_shingles"].to_numpy()
            entries["is_indexed"] = (
                can_be_smaller[entries["owner"]] & ~entries["in_lower_band"]
            )
            yield _pack_entries_by_bucket(entries, num_buckets)

    entries = checkpoint_step(
        sets.select("set_id", "shingles")
        .join(reaches, "set_id")
        .sortWithinPartitions("set_id")
        .mapInArrow(pack_neighbourhood_entries, PACKED_ENTRIES_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_filter_shared_signatures, ENTRY_SCHEMA)
    )
    # Checkpoint the small side of each signature join so that AQE can split partitions skewed by frequent signatures.
    is_deletion = F.col("is_deletion")
    index = entries.filter(F.col("is_indexed"))
    posting_list_stats = checkpoint_step(
        index.groupBy("signature").agg(
            F.count_if(~is_deletion).alias("wholes"),
            F.count_if(is_deletion).alias("deletions"),
            _posting_list_hub("signature"),
        )
    )

    def collect_probes(match_deletions: bool, condition: Column) -> Column:
        probe = F.struct(
            "signature", F.lit(match_deletions).alias("is_deletion"), "hub"
        )
        return F.collect_list(F.when(condition, probe))

    # A segment's first unit finds exact matches. Its second finds segments with one shingle more or fewer,
    # and is only valid together with the first, so if the second is cheaper, both get their mean cost.
    equal_cost = F.when(is_deletion, 0).otherwise(
        F.col("wholes") - F.col("is_indexed").cast("int")
    )
    near_cost = F.when(is_deletion, F.col("wholes")).otherwise(F.col("deletions"))
    mean_cost = (F.col("equal_cost") + F.col("near_cost")) / 2
    units = F.arrays_zip(
        F.array(
            F.least("equal_cost", mean_cost), F.greatest("near_cost", mean_cost)
        ).alias("price"),
        F.array(F.lit(1), F.lit(2)).alias("unit"),
        F.array("equal", F.concat("larger", "smaller")).alias("lookups"),
    )
    cost_window = Window.partitionBy("set_id", "in_lower_band").orderBy(
        F.desc("price"), "segment", F.desc("unit")
    )
    probes = checkpoint_step(
        entries.join(posting_list_stats, "signature")
        .filter(equal_cost + near_cost > 0)
        .join(reaches, "set_id")
        .groupBy("set_id", "n_shingles", "reach", "in_lower_band", "segment")
        .agg(
            F.sum(equal_cost).alias("equal_cost"),
            F.sum(near_cost).alias("near_cost"),
            collect_probes(False, equal_cost > 0).alias("equal"),
            collect_probes(True, ~is_deletion & (near_cost > 0)).alias("larger"),
            collect_probes(False, is_deletion).alias("smaller"),
        )
        .select(
            "set_id", "n_shingles", "reach", "in_lower_band", "segment", F.inline(units)
        )
        .filter(F.col("price") > 0)
        .withColumn("rank", F.row_number().over(cost_window))
        .filter(
            F.col("rank")
            > bands.spare_units(F.least("n_shingles", "reach"), units_per_segment=2)
        )
        .select("set_id", F.inline("lookups"))
    )

    probed_signatures = checkpoint_step(probes.drop("set_id").distinct())
    return (
        index.join(probed_signatures, ["signature", "is_deletion"])
        .select("hub", "set_id", F.lit(False).alias("looks"))
        .union(probes.select("hub", "set_id", F.lit(True)))
        .groupBy("hub", "set_id")
        .agg(
            F.bool_or("looks").alias("looks"),
            F.bool_or(~F.col("looks")).alias("is_listed"),
        )
        .join(reaches, "set_id")
    )


def find_local_components(sets: Sequence[np.ndarray], percent: int) -> np.ndarray:
    """Return, for each set, the smallest index in its connected component of the exact Jaccard similarity graph."""
    sizes = np.array([len(shingles) for shingles in sets])
    _, shingle_idx, doc_freq = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (doc_freq > 1)[shingle_idx]
    row = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    col = np.cumsum(doc_freq > 1)[shingle_idx[is_shared]] - 1

    num_cols = np.count_nonzero(doc_freq > 1)
    chunk_width = max(1, MAX_MATRIX_CELLS // len(sets))
    overlap = np.zeros((len(sets), len(sets)))
    for start in range(0, num_cols, chunk_width):
        in_chunk = (start <= col) & (col < start + chunk_width)
        incidence = np.zeros(
            (len(sets), min(chunk_width, num_cols - start)), np.float32
        )
        incidence[row[in_chunk], col[in_chunk] - start] = 1
        overlap += incidence @ incidence.T
    is_similar = 100 * overlap >= percent * (sizes[:, None] + sizes - overlap)

    root = np.full(len(sets), -1)
    for source in range(len(sets)):
        frontier = [source] if root[source] < 0 else []
        while len(frontier):
            root[frontier] = source
            frontier = np.flatnonzero(is_similar[frontier].any(axis=0) & (root < 0))
    return root


def _verify(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return edges (high, low) connecting all similar sets in each tile. `tiles` has columns hub, tile and set_id."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            for batch in batches
        )
        for _, tile_rows in groupby(
            (row for batch in columns for row in zip(*batch)), key=lambda row: row[:2]
        ):
            _, _, doc_ids, shingles = zip(*tile_rows)
            high = np.array(doc_ids)
            low = high[find_local_components(shingles, percent)]
            if (high != low).any():
                yield pa.record_batch(
                    {"high": high[high != low], "low": low[high != low]}
                )

    return (
        tiles.join(sets, "set_id")
        .select("hub", "tile", "doc_id", "shingles")
        .repartition("hub", "tile")
        .sortWithinPartitions("hub", "tile", "doc_id")
        .mapInArrow(verify_tiles, "high long, low long")
        .distinct()
    )


def _block_fraction(block_sets: float) -> Column:
    return F.greatest(
        F.lit(min(1 / block_sets, 1.0)), F.col("n_shingles") / SHINGLES_PER_BLOCK
    )


def _build_hub_members(candidates: DataFrame, block_sets: int) -> DataFrame:
    """Add each hub's initial tile count (`tiles`) and whether its probing sets exceed one block (`is_crowded`)."""
    candidates = checkpoint_step(candidates)
    is_probing = F.col("looks")
    fraction = _block_fraction(block_sets)
    is_crowded = F.sum(F.when(is_probing, fraction)) > 1
    num_leader_tiles = F.sum(_block_fraction(block_sets / LEADER_TILES_PER_BLOCK))
    tiles = F.coalesce(
        F.when(is_crowded, num_leader_tiles),
        F.sum(F.when(~is_probing, fraction)),
        F.lit(1),
    )
    hubs = checkpoint_step(
        candidates.groupBy("hub").agg(
            is_crowded.alias("is_crowded"), F.ceil(tiles).alias("tiles")
        )
    )
    # Checkpoint this join separately so that AQE can split skewed hubs; a downstream groupBy on hub would prevent that.
    return checkpoint_step(candidates.join(hubs, "hub"))


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each hub's members into its tiles.

    In an uncrowded hub, probing sets are replicated to every tile, so no second pass is needed. In a crowded hub,
    only the leaders (its most representative members) are replicated, which connects most of a near-duplicate group.
    """
    size = F.col("n_shingles")
    in_every_tile = F.col("looks") & ~F.col("is_crowded")
    num_leaders = F.least(F.lit(NUM_LEADERS), F.ceil(SHINGLES_PER_BLOCK / size))
    all_tiles = F.sequence(F.lit(0), F.col("tiles") - 1)
    leaders = (
        members.filter(F.col("is_crowded"))
        .groupBy("hub", "tiles", F.pmod(F.hash("set_id"), num_leaders))
        .agg(
            F.min_by("set_id", F.struct(size / F.col("reach"), "set_id")).alias(
                "set_id"
            )
        )
        .select("hub", "set_id", F.explode(all_tiles).alias("tile"))
    )
    assigned_tiles = F.when(in_every_tile, all_tiles).otherwise(
        F.array(F.pmod(F.xxhash64("set_id"), "tiles"))
    )
    return members.select(
        "hub", "set_id", F.explode(assigned_tiles).alias("tile")
    ).union(leaders)


def _find_disconnected_hubs(
    members: DataFrame, roots: DataFrame, block_sets: int
) -> DataFrame:
    """Return the members of crowded hubs that still span multiple components, each with its current `root`.

    `is_main` marks members of the hub's largest component. `is_scattered` marks hubs whose other
    components together exceed one block.
    """
    members = members.filter(F.col("is_crowded")).join(
        roots.toDF("doc_id", "root"), "doc_id", "left"
    )
    component = F.coalesce("root", "doc_id")
    hubs = checkpoint_step(
        members.groupBy("hub", component.alias("component"))
        .agg(F.sum(_block_fraction(block_sets)).alias("blocks"))
        .groupBy("hub")
        .agg(
            F.count("*").alias("components"),
            F.max_by("component", "blocks").alias("main"),
            (F.sum("blocks") - F.max("blocks") > 1).alias("is_scattered"),
        )
        .filter(F.col("components") > 1)
    )
    return checkpoint_step(
        members.join(hubs, "hub").withColumn("is_main", component == F.col("main"))
    )


def _split_by_rare_shingles(
    members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Regroup members into new hubs by prefix filtering, preserving the guarantee of `_build_candidate_groups`.

    Texts from the same template share most of their segments, but not their rarest shingles. With each set's
    shingles ordered rarest first, the first shingle two sets share precedes the rest of their intersection in both.
    A set can therefore skip shingles with too few remaining after them. Its indexed prefix is shorter still,
    because a larger match requires a larger overlap.
    """
    members = members.select("set_id", "doc_id", "n_shingles", "reach").distinct()
    postings = sets.join(members, "set_id", "left_semi").select(
        "set_id", "n_shingles", F.explode("shingles").alias("key")
    )
    shared = checkpoint_step(
        postings.groupBy("key")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )

    size = F.col("n_shingles")
    max_overlap = F.col("most_overlap")
    frequency_window = Window.partitionBy("set_id").orderBy(F.desc("holders"), "key")
    prefixes = checkpoint_step(
        postings.join(shared, "key")
        .withColumn("most_overlap", F.row_number().over(frequency_window).cast("long"))
        .filter(100 * max_overlap >= percent * size)
        .select(
            "set_id",
            "key",
            ((100 + percent) * max_overlap >= 2 * percent * size).alias("is_listed"),
        )
    )
    return (
        prefixes.join(
            checkpoint_step(
                prefixes.filter(F.col("is_listed"))
                .groupBy("key")
                .agg(_posting_list_hub("shingle"))
            ),
            "key",
        )
        .groupBy("hub", "set_id")
        .agg(F.lit(True).alias("looks"), F.bool_or("is_listed").alias("is_listed"))
        .join(members, "set_id")
    )


def _build_block_pairs(members: DataFrame, block_sets: int) -> DataFrame:
    """Sort the members of disconnected hubs into blocks by root, and pair the blocks that may yield a new edge.

    A block of probing sets forms a tile with a block of indexed sets, unless the indexed sets are too large to
    match or both blocks lie in the same component. The main component has its own blocks, which the join never
    pairs with each other.
    """
    size = F.col("n_shingles")
    is_probing = F.col("looks")
    is_main = F.col("is_main")
    component = F.coalesce("root", "doc_id")
    block_rows = F.pow(
        2,
        F.floor(
            F.log2(
                F.greatest(
                    F.lit(1), F.least(F.lit(block_sets), SHINGLES_PER_BLOCK / size)
                )
            )
        ),
    )
    block_start = F.col("position") - F.col("position") % block_rows.cast("long")
    block_type = 2 * is_main.cast("int") + is_probing.cast("int")
    assignments = add_row_numbers(
        members,
        ["hub", block_type, "root", size / F.col("reach"), "set_id"],
        "position",
    )
    assignments = assignments.withColumn("block", 4 * block_start + block_type)
    blocks = checkpoint_step(
        assignments.groupBy("hub", "is_main", "block").agg(
            F.min(F.when(F.col("is_listed"), size)).alias("smallest"),
            F.max(F.when(is_probing, F.least(size, "reach"))).alias("reach"),
            F.when(F.min(component) == F.max(component), F.min(component)).alias(
                "root"
            ),
        )
    )

    left, right = F.col("one"), F.col("other")
    target_is_main = F.explode(F.array_distinct(F.array(F.lit(False), ~is_main))).alias(
        "is_main"
    )
    probe_blocks = blocks.filter(F.col("reach").isNotNull()).select(
        "hub", F.struct("*").alias("one"), target_is_main
    )
    tiles = (
        probe_blocks.join(
            blocks.select("hub", "is_main", F.struct("*").alias("other")),
            ["hub", "is_main"],
        )
        .filter(
            (right["smallest"] <= left["reach"])
            & F.coalesce(left["root"] != right["root"], F.lit(True))
        )
        .select(
            "hub",
            F.sort_array(
                F.array_distinct(F.array(left["block"], right["block"]))
            ).alias("pair"),
        )
        .distinct()
        .select(
            "hub",
            F.col("pair").cast("string").alias("tile"),
            F.explode("pair").alias("block"),
        )
    )
    return assignments.join(tiles, ["hub", "block"]).select("hub", "set_id", "tile")


def _assign_remaining_tiles(
    members: DataFrame, roots: DataFrame, sets: DataFrame, percent: int, block_sets: int
) -> DataFrame:
    """Build tiles covering all edges that the initial tiles may have missed.

    Scattered hubs would need too many tiles, so they are first split by rare shingles.
    """
    disconnected = _find_disconnected_hubs(members, roots, block_sets)
    is_scattered = F.col("is_scattered")
    if not disconnected.filter(is_scattered).count():
        return _build_block_pairs(disconnected, block_sets)
    regrouped = _build_hub_members(
        _split_by_rare_shingles(disconnected.filter(is_scattered), sets, percent),
        block_sets,
    )
    disconnected = disconnected.filter(~is_scattered).unionByName(
        _find_disconnected_hubs(regrouped, roots, block_sets)
    )
    uncrowded = _assign_initial_tiles(
        regrouped.filter(~F.col("is_crowded"))
    ).withColumn("tile", F.col("tile").cast("string"))
    return _build_block_pairs(disconnected, block_sets).union(uncrowded)


def find_connected_components(links: DataFrame) -> DataFrame:
    """Given edges (high, low), return one edge from each non-root ID to its root, the smallest ID in its component.

    In each iteration, every ID takes its smallest neighbour as its parent. The edge to the parent is redirected
    to the grandparent (pointer jumping), and every other edge to the parents of its endpoints, so long chains
    shrink geometrically. AQE handles the join skew at the root of a very large component.
    """
    high = F.col("high")
    low = F.col("low")
    high_parent = F.col("high_parent")
    endpoints = (
        F.when(low == high_parent, high).otherwise(high_parent),
        F.coalesce("low_parent", low),
    )
    changed = (low != high_parent) | F.col("low_parent").isNotNull()
    links = checkpoint_step(links)
    while True:
        links = drop_size_estimate(links).filter(high != low).select("high", "low")
        parents = checkpoint_step(links.groupBy("high").agg(F.min("low").alias("low")))
        links = checkpoint_step(
            links.join(parents.toDF("high", "high_parent"), "high")
            .join(parents.toDF("low", "low_parent"), "low", "left")
            .select(
                F.greatest(*endpoints).alias("high"),
                F.least(*endpoints).alias("low"),
                changed.alias("moved"),
            )
        )
        if not links.filter(F.col("moved")).count():
            return parents


def jaccard_components(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, block_sets: int = 512
) -> DataFrame:
    """Return each row's doc_id, n_shingles and component_id, the smallest doc_id in its connected component.

    Two documents are connected if their shingle sets have a Jaccard similarity of at least `percent`. Words
    are split on ASCII whitespace, and only ASCII letters are lowercased. A task compares two blocks of at
    most `block_sets` candidates at a time; this setting does not affect the result.

    A null, empty or blank text has no shingles and forms its own component. Long texts are not
    truncated. Rows with the same ID are all returned, and are treated as one document that can match
    on any of its texts. A row with a null ID matches nothing and has a null component_id. Empty input
    produces empty output. Columns other than doc_id and text are ignored.
    """
    if shingle_words < 1 or block_sets < 1 or not 20 <= percent <= 100:
        raise ValueError(
            "shingle_words and block_sets must be positive, and percent from 20 to 100"
        )
    bands = SizeBands(percent)
    has_id = F.col("doc_id").isNotNull()
    docs = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("doc_id", "text").alias("row_key"),
        "text",
    )

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            sets = build_shingle_sets(batch["text"], shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles) for shingles in sets
                    ],
                    "set_hash": np.fromiter(
                        map(xxhash.xxh3_64_intdigest, sets), np.uint64
                    ).view(np.int64),
                }
            )

    schema = (
        "doc_id long, row_key long, n_shingles long, fingerprint binary, set_hash long"
    )
    fingerprints = checkpoint_step(docs.mapInArrow(compute_fingerprints, schema))
    distinct_sets = checkpoint_step(
        fingerprints.filter(has_id & (F.col("n_shingles") > 0))
        .groupBy("fingerprint", "set_hash", "n_shingles")
        .agg(
            F.min("doc_id").alias("low"), F.min_by("row_key", "doc_id").alias("row_key")
        )
    )
    duplicate_edges = (
        fingerprints.select("fingerprint", F.col("doc_id").alias("high"))
        .join(distinct_sets, "fingerprint")
        .filter(F.col("high") != F.col("low"))
        .select("high", "low")
    )

    sets = _find_candidate_sets(
        docs.filter(has_id), distinct_sets, bands, shingle_words
    )
    members = _build_hub_members(
        _build_candidate_groups(sets, _compute_max_partner_sizes(sets, percent), bands),
        block_sets,
    )
    roots = find_connected_components(
        duplicate_edges.union(_verify(_assign_initial_tiles(members), sets, percent))
    )

    if members.filter(F.col("is_crowded")).count():
        tiles = _assign_remaining_tiles(members, roots, sets, percent, block_sets)
        roots = find_connected_components(roots.union(_verify(tiles, sets, percent)))

    return fingerprints.join(roots.toDF("doc_id", "root"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and a Jaccard threshold of 0.8."""
    return jaccard_components(spark.read.parquet(f"{source_dir}/documents.parquet"))
