"""Approximate nearest neighbour search by cosine distance: NN-descent graph construction and greedy beam search.

NN-descent (Dong, Charikar and Li, 2011) starts from random links and relies on a neighbour's
neighbour being a likely neighbour. In each pass every node acts as a pivot once: its incoming and
outgoing neighbours are compared pairwise, and each keeps the best links found so far. On a large
table this alone converges to cliques far from the true neighbours, so the random links are first
improved by a few seeding rounds that link nodes assigned to the same random centroid.

The graph is stored in blocks of nodes. At each hop, a search routes its query to the blocks holding
the nodes it needs to score, so neither the vectors nor the queries are broadcast or collected.
Only a bounded sample of searches is collected, to measure recall by brute force.

A pass sends each node to dozens of tasks, and a search visits thousands of nodes. Run all at once,
either would need many times the disk space of the vectors. Pivots and searches are therefore processed
in waves, whose shuffles are about the size of the index and are freed before the next wave. Only a
step's latest checkpoint is kept, the vectors stay in their partitions, and all records from one task
to another are packed into a single binary message.

Normalized vectors are shuffled as float32, but distances (1 - cosine) are computed in float64, because
among near-duplicates they differ only in the ninth decimal place. During NN-descent, nodes with only
distant neighbours are shuffled quantized to int8. Each vector length gets its own graph.
"""

import logging
import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcel_ledger.sources.folders import (
    passing_steps,
    checkpoint_step,
    checkpoint_by_key,
)

log = logging.getLogger(__name__)

# A node ID is its block ID followed by this many bits for its row within the block.
ROW_BITS = 16
ROW_MASK = (1 << ROW_BITS) - 1
# Limits on the average block's nodes and components. Smaller tables are still split if they have enough nodes.
NODES_PER_BLOCK = 16_384
COMPONENTS_PER_BLOCK = 1 << 20
MIN_PARTITIONS = 24
SMALL_BLOCK_NODES = 1024

# Worst-case write budget for a wave of pivots or searches, as a multiple of the index size, and its floor in bytes.
DESCENT_BUDGET_FACTOR = 1.75
SEARCH_BUDGET_FACTOR = 2.5
MIN_ROOM_BYTES = 192 << 20
# Each pass splits the pivots into this many slots. A wave processes one or more of them.
NUM_PIVOT_SLOTS = 120

# Limits on the number of seeding rounds, the leaf size relative to the average, and the cosines held in memory.
NUM_SEED_ROUNDS = 8
MAX_LEAF_SIZE_FACTOR = 1.5
MAX_MATRIX_CELLS = 1 << 21

# Number of neighbourhoods per matrix multiplication.
MATMUL_NODES = 64
# Number of nearest fellow members proposed to each member of a neighbourhood.
NUM_PROPOSALS = 4
# Sentinel distance for random links, greater than any real distance.
UNSCORED_DISTANCE = 3.0
# A node is quantized while its shortest scored link is at least this long. A margin is then added to its distances,
# so that links between near-duplicates, which may quantize identically, are replaced once compared at full precision.
QUANTIZATION_DISTANCE_THRESHOLD = 0.05
QUANTIZATION_MARGIN = 1e-3

# Number of searches processed per UDF call.
SEARCHES_PER_BATCH = 128
# A search first expands NARROW_BEAM_WIDTH nodes, doubling each hop until BEAM_HOPS hops would cover the whole beam.
# It ends when its top NARROW_BEAM_WIDTH nodes are unchanged and no older node is waiting to be expanded.
NARROW_BEAM_WIDTH = 20
BEAM_HOPS = 4
FRESH, WAITING, FOLLOWED = range(3)
# Number of searches sampled to estimate recall.
RECALL_SAMPLE_SIZE = 200
# Rounding error bounds for a pair of float32 normalized vectors and for a float64 distance.
UNIT_VECTOR_TOLERANCE = 2.0**-21
DISTANCE_TOLERANCE = 1e-15

# `key` is the ID of the block or search batch that a row belongs to or is addressed to.
MESSAGE_SCHEMA = "key long, entries binary"
VECTOR_SCHEMA = "key long, size long, vectors binary, vec_ids array<array<long>>"
GRAPH_SCHEMA = (
    "key long, links binary, travellers binary, unit_bytes long, log_distances double"
)
SEARCH_BATCH_SCHEMA = (
    "key long, size long, searches binary, units binary, beams binary, reaches binary, "
    "requests array<struct<key: long, entries: binary>>"
)
SEARCH_RESULT_SCHEMA = "search long, unit binary, best binary, finalists array<long>"
NODE_METADATA_DTYPE = np.dtype([("reach", np.float32), ("is_coarse", np.bool_)])


class _BlockLayout:
    """Block assignment and packed record dtypes. `sizes` maps vector length to the node count of each block."""

    def __init__(
        self, sizes: dict[int, dict[int, int]], component_dtype: type, degree: int
    ):
        self.sizes = sizes
        self.component = component_dtype
        self.degree = degree
        self.lengths = {
            block: length for length, blocks in sizes.items() for block in blocks
        }
        self.node_count = sum(sum(blocks.values()) for blocks in sizes.values())
        self.node = np.dtype(
            np.uint32 if max(self.lengths, default=0) < 1 << 32 - ROW_BITS else np.int64
        )
        num_components = sum(
            length * sum(blocks.values()) for length, blocks in sizes.items()
        )
        self.index_bytes = (
            num_components * np.dtype(component_dtype).itemsize
            + self.node_count * 2 * degree * self.node.itemsize
        )

        self.link = np.dtype(
            [("node", self.node), ("distance", np.float32), ("age", np.uint8)]
        )
        self.offer = np.dtype(
            [("row", np.uint16), ("node", self.node), ("distance", np.float32)]
        )
        self.tie = np.dtype(
            [*self.offer.descr, ("is_new", np.bool_), ("is_incoming", np.bool_)]
        )

    def nodes_at(self, length: int, positions: np.ndarray) -> np.ndarray:
        """Return the node IDs at `positions` among all nodes of the given vector length, wrapping around."""
        blocks = np.array(list(self.sizes[length]))
        offsets = np.cumsum([0, *self.sizes[length].values()])
        positions = positions % offsets[-1]
        block_idx = np.searchsorted(offsets, positions, side="right") - 1
        return blocks[block_idx] << ROW_BITS | positions - offsets[block_idx]

    def random_links(self, block_id: int, count: int) -> np.ndarray:
        """Return `count` random node IDs for each node in a block."""
        length = self.lengths[block_id]
        positions = np.random.default_rng([block_id, count]).integers(
            1 << 62, size=(self.sizes[length][block_id], count)
        )
        return self.nodes_at(length, positions)

    def vectors(self, block: pa.Table) -> np.ndarray:
        return _unpack_records(block["vectors"], self.component).reshape(
            block["size"][0].as_py(), -1
        )

    def links(self, block: pa.Table) -> np.ndarray:
        return _unpack_records(block["links"], self.link).reshape(-1, self.degree)


class NeighbourGraph(NamedTuple):
    """An index over distinct vectors. `nodes` has node, vector and vec_ids; `vectors` and `links` are keyed by block."""

    nodes: DataFrame
    vectors: DataFrame
    links: DataFrame
    layout: _BlockLayout
    k: int

    @property
    def size(self) -> int:
        return self.layout.node_count


def _is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-zero and has no null, infinite or NaN components."""
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def _lookup_by_length(mapping: dict[int, int], length: Column) -> Column:
    keys, values = (
        F.lit(list(items)).cast("array<long>") for items in (mapping, mapping.values())
    )
    return F.try_element_at(F.map_from_arrays(keys, values), length.cast("long"))


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by its largest absolute component and cast to float32."""
    return (vectors / np.abs(vectors).max(axis=-1, keepdims=True)).astype(
        np.float32, copy=False
    )


def _pack_unit_vectors(vectors: pa.Array) -> list[bytes]:
    return [
        _normalize_vectors(vector).tobytes()
        for vector in vectors.to_numpy(zero_copy_only=False)
    ]


def _renormalize_float64(units: np.ndarray) -> np.ndarray:
    """Convert float32 normalized vectors to float64 with unit L2 norm."""
    units = units.astype(np.float64)
    units /= np.sqrt(np.einsum("...i,...i", units, units))[..., None]
    return units


def _quantize_int8(unit: bytes) -> bytes:
    return np.rint(127 * np.frombuffer(unit, np.float32)).astype(np.int8).tobytes()


def _build_records(dtype: np.dtype, **fields: np.ndarray | float) -> np.ndarray:
    records = np.empty(len(fields[dtype.names[0]]), dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split an array's bytes into an Arrow binary array at the given item offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _find_run_boundaries(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start of each run of equal values, plus the end of the last. Values must be non-negative."""
    return np.append(
        np.flatnonzero(np.diff(sorted_values, prepend=-1)), len(sorted_values)
    )


def _pack_messages(keys: np.ndarray, entries: np.ndarray) -> pa.Table:
    """Pack entries into one row per distinct key, preserving their order."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    keys = keys[order].astype(np.int64)
    bounds = _find_run_boundaries(keys)
    return pa.table(
        {
            "key": keys[bounds[:-1]],
            "entries": _to_binary_array(entries.take(order), bounds),
        }
    )


def _unpack_records(packed: pa.ChunkedArray, dtype: np.dtype | type) -> np.ndarray:
    return np.frombuffer(b"".join(value.as_buffer() for value in packed), dtype)


def _single_row_table(**values: object) -> pa.Table:
    return pa.table(
        {
            name: value if isinstance(value, pa.Array) else [value]
            for name, value in values.items()
        }
    )


def _to_list_array(values: pa.ChunkedArray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values.combine_chunks())


def _block_node_ids(block: pa.Table, size: int) -> np.ndarray:
    return block["key"][0].as_py() << ROW_BITS | np.arange(size)


def _map_blocks(
    blocks_df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to each block or search batch."""

    def map_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from func(pa.table(batch.slice(row, 1))).to_batches()

    return blocks_df.mapInArrow(map_rows, schema)


def _cogroup_messages(
    messages_df: DataFrame,
    blocks_df: DataFrame,
    func: Callable[..., pa.Table],
    schema: str,
    to_all: bool = False,
) -> DataFrame:
    """Apply `func` to each block or search batch and its messages. Skip those without messages unless `to_all`."""
    output_schema = StructType.fromDDL(schema)
    empty_table = to_arrow_schema(output_schema).empty_table()
    cogrouped = messages_df.groupBy("key").cogroup(
        blocks_df.toDF(*blocks_df.columns).groupBy("key")
    )
    return cogrouped.applyInArrow(
        lambda messages, block: (
            func(messages, block) if to_all or len(messages) else empty_table
        ),
        output_schema,
    )


def _top_k_indices(rows: np.ndarray, distances: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of each row's `count` smallest distances, stably sorted by row and distance."""
    # Non-negative floats sort in the same order as their bit patterns.
    order = np.argsort(
        rows.astype(np.int64) << 32 | distances.view(np.int32), kind="stable"
    )
    counts = np.bincount(rows)
    return order[
        np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts) < count
    ]


def _select_nearest_links(
    rows: np.ndarray, n_rows: int, degree: int, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Return the columns of each row's `degree` shortest distinct `links`, keeping the first of any duplicates."""
    _, unique_idx = np.unique(rows << 40 | columns["links"], return_index=True)
    top_idx = unique_idx[
        _top_k_indices(rows[unique_idx], columns["distances"][unique_idx], degree)
    ]
    offsets = np.append(0, np.cumsum(np.bincount(rows[top_idx], minlength=n_rows)))
    return {
        name: pa.ListArray.from_arrays(offsets, values[top_idx])
        for name, values in columns.items()
    }


def _merge_candidate_links(links: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Merge new, closer candidates into each row of links, sorted by distance. Added links have age 0."""
    existing = links.ravel()
    rows = np.arange(len(links)).repeat(links.shape[1])
    existing_keys = np.sort(
        (rows << 40 | existing["node"])[existing["distance"] < UNSCORED_DISTANCE]
    )
    candidate_keys, unique_idx = np.unique(
        candidates["row"].astype(np.int64) << 40 | candidates["node"], return_index=True
    )
    candidates = candidates.take(
        unique_idx[
            np.append(existing_keys, -1)[np.searchsorted(existing_keys, candidate_keys)]
            != candidate_keys
        ]
    )
    combined = np.concatenate(
        [
            existing,
            _build_records(
                existing.dtype,
                node=candidates["node"],
                distance=candidates["distance"],
                age=0,
            ),
        ]
    )
    return combined.take(
        _top_k_indices(
            np.append(rows, candidates["row"]), combined["distance"], links.shape[1]
        )
    ).reshape(links.shape)


def _compare_neighbourhoods(members: pa.Table, degree: int) -> pa.Table:
    """Run the NN-descent local join: propose to each member the fellow members closer than its longest link.

    Each value in `seats` encodes a neighbourhood membership as 2 * pivot, plus 1 if the link is new.
    Pairs whose links are both old have already been compared and are skipped.
    """
    members = members.sort_by("node")
    nodes = members["node"].to_numpy()
    max_distances = members["reach"].to_numpy()
    length = members["length"][0].as_py()
    packed = members["unit"].combine_chunks()
    is_quantized = pc.binary_length(members["unit"]).to_numpy() == length
    units = np.empty((len(members), length), np.float32)
    margins = np.float32(QUANTIZATION_MARGIN) * is_quantized
    for mask, dtype in ((is_quantized, np.int8), (~is_quantized, np.float32)):
        buffer = packed.filter(mask).buffers()[2] or b""
        units[mask] = np.frombuffer(buffer, dtype, mask.sum() * length).reshape(
            -1, length
        )

    # `member_rows` has one row per pivot, holding its members' row indices padded with -1.
    memberships = pc.list_flatten(members["seats"]).to_numpy()
    rows = pc.list_parent_indices(members["seats"]).to_numpy()
    pivot_order, (_, sizes) = np.argsort(memberships, kind="stable"), np.unique(
        memberships >> 1, return_counts=True
    )
    is_filled = np.arange(sizes.max()) < sizes[:, None]
    member_rows = np.full(is_filled.shape, -1)
    is_old = np.ones(is_filled.shape, bool)
    member_rows[is_filled], is_old[is_filled] = (
        rows[pivot_order],
        memberships[pivot_order] & 1 == 0,
    )

    proposals = []
    for start in range(0, len(member_rows), MATMUL_NODES):
        chunk_rows = member_rows[start : start + MATMUL_NODES]
        chunk_is_old = is_old[start : start + MATMUL_NODES]
        unit_vectors = _renormalize_float64(units[chunk_rows])
        distances = np.abs(1 - unit_vectors @ unit_vectors.transpose(0, 2, 1)).astype(
            np.float32
        )
        distances += margins[chunk_rows][:, :, None] + margins[chunk_rows][:, None, :]
        is_same = chunk_rows[:, :, None] == chunk_rows[:, None, :]
        distances[
            (chunk_rows < 0)[:, None, :]
            | is_same
            | (chunk_is_old[:, :, None] & chunk_is_old[:, None, :])
        ] = UNSCORED_DISTANCE
        for _ in range(NUM_PROPOSALS):
            nearest = distances.argmin(axis=2, keepdims=True)
            min_distances = np.take_along_axis(distances, nearest, axis=2)[:, :, 0]
            np.put_along_axis(distances, nearest, UNSCORED_DISTANCE, axis=2)
            is_better = (chunk_rows >= 0) & (min_distances < max_distances[chunk_rows])
            nearest_rows = np.take_along_axis(chunk_rows, nearest[:, :, 0], axis=1)
            proposals.append(
                (
                    chunk_rows[is_better],
                    nodes[nearest_rows[is_better]],
                    min_distances[is_better],
                )
            )

    rows, links, distances = map(np.concatenate, zip(*proposals))
    best = _select_nearest_links(
        rows, len(members), degree, links=links, distances=distances
    )
    return pa.table({"node": nodes, **best}).filter(
        pc.greater(pc.list_value_length(best["links"]), 0)
    )


def _build_pivot_messages(
    graph: DataFrame, layout: _BlockLayout, slots: range
) -> DataFrame:
    """Build messages giving each pivot in `slots` its outgoing links and its shortest incoming links per block."""

    def emit_edges(block: pa.Table) -> pa.Table:
        links = layout.links(block)
        sources = (
            _block_node_ids(block, len(links)).astype(layout.node).repeat(layout.degree)
        )
        links = links.ravel()
        messages = []
        for pivots, members, is_incoming in (
            (sources, links["node"], False),
            (links["node"], sources, True),
        ):
            slot = pivots % NUM_PIVOT_SLOTS
            selected = np.flatnonzero((slots.start <= slot) & (slot < slots.stop))
            selected = selected[
                _top_k_indices(
                    np.unique(pivots[selected], return_inverse=True)[1],
                    links["distance"][selected],
                    layout.degree,
                )
            ]
            # Link age is measured in slots. A link is new if it was added since the pivot was last processed.
            is_new = (
                links["age"][selected] + (slot[selected] - slots.start)
                < NUM_PIVOT_SLOTS
            )
            fields = {
                "node": members[selected],
                "distance": links["distance"][selected],
                "is_incoming": is_incoming,
            }
            edges = _build_records(
                layout.tie, row=pivots[selected] & ROW_MASK, is_new=is_new, **fields
            )
            messages.append(_pack_messages(pivots[selected] >> ROW_BITS, edges))
        return pa.concat_tables(messages)

    return _map_blocks(graph.select("key", "links"), emit_edges, MESSAGE_SCHEMA)


def _build_neighbourhoods(messages: pa.Table, layout: _BlockLayout) -> np.ndarray:
    """Return each pivot's outgoing and `degree` shortest incoming edges, deduplicated by node and sorted by row."""
    edges = _unpack_records(messages["entries"], layout.tie)
    pair_keys = edges["row"].astype(np.int64) << 40 | edges["node"]
    order = np.argsort(pair_keys << 1 | ~edges["is_new"])
    group_keys = 2 * (pair_keys[order] >> 40) + edges["is_incoming"][order]
    selected = order[
        np.sort(_top_k_indices(group_keys, edges["distance"][order], layout.degree))
    ]
    return edges.take(selected[_find_run_boundaries(pair_keys[selected])[:-1]])


def _build_graph_row(
    block_id: int, links: np.ndarray, layout: _BlockLayout
) -> pa.Table:
    distances = links["distance"]
    is_quantized = (distances[:, 0] >= QUANTIZATION_DISTANCE_THRESHOLD) & (
        distances[:, 0] < UNSCORED_DISTANCE
    )
    return _single_row_table(
        key=block_id,
        links=links.tobytes(),
        travellers=_build_records(
            NODE_METADATA_DTYPE, reach=distances[:, -1], is_coarse=is_quantized
        ).tobytes(),
        unit_bytes=layout.lengths[block_id] * int(np.where(is_quantized, 1, 4).sum()),
        log_distances=float(
            np.log(distances + DISTANCE_TOLERANCE).sum(dtype=np.float64)
        ),
    )


def _update_graph_links(
    graph: DataFrame, candidates: DataFrame, layout: _BlockLayout, turns_passed: int
) -> DataFrame:
    """Merge candidate links into the graph, keeping the shortest links for each node."""

    def merge_block(messages: pa.Table, block: pa.Table) -> pa.Table:
        links = layout.links(block).copy()
        links["age"] = np.minimum(links["age"] + turns_passed, NUM_PIVOT_SLOTS)
        links = _merge_candidate_links(
            links, _unpack_records(messages["entries"], layout.offer)
        )
        return _build_graph_row(block["key"][0].as_py(), links, layout)

    merged = _cogroup_messages(
        candidates, graph.select("key", "links"), merge_block, GRAPH_SCHEMA, to_all=True
    )
    return merged.coalesce(len(layout.lengths))


def _row_slices(num_rows: int, columns: int) -> list[slice]:
    step = max(1, MAX_MATRIX_CELLS // columns)
    return [
        slice(start, min(start + step, num_rows)) for start in range(0, num_rows, step)
    ]


def _generate_seed_links(
    vectors: DataFrame, layout: _BlockLayout, seed: int
) -> DataFrame:
    """Generate candidate links within leaves: groups of nodes nearest to the same random centroid (one per block)."""
    stride = max(layout.lengths) + 1
    num_splits = math.ceil(layout.degree / 2)

    def member_dtype(length: int) -> np.dtype:
        return np.dtype([("node", layout.node), ("unit", np.float32, (length,))])

    def assign_leaves(block: pa.Table) -> pa.Table:
        units = _normalize_vectors(layout.vectors(block))
        size, length = units.shape
        keys = np.array(list(layout.sizes[length]))
        centroids = _renormalize_float64(
            np.random.default_rng(seed).normal(size=(len(keys), length))
        )
        assignments = np.concatenate(
            [
                (units[chunk] @ centroids.T).argmax(axis=1)
                for chunk in _row_slices(size, len(keys))
            ]
        )
        # Split skewed centroids across extra leaves so that no leaf is too large for one task.
        order = np.argsort(assignments, kind="stable")
        counts = np.bincount(assignments)
        positions = np.arange(size) - np.repeat(np.cumsum(counts) - counts, counts)
        leaves = keys[assignments[order]] + stride * (
            positions // math.ceil(MAX_LEAF_SIZE_FACTOR * size / len(keys))
        )
        return _pack_messages(
            leaves,
            _build_records(
                member_dtype(length),
                node=_block_node_ids(block, size)[order],
                unit=units[order],
            ),
        )

    def find_nearest_in_leaf(messages: pa.Table) -> pa.Table:
        """Split a leaf into equal parts and propose to each node its nearest neighbour in every part."""
        members = _unpack_records(
            messages["entries"],
            member_dtype(layout.lengths[messages["key"][0].as_py() % stride]),
        )
        members = members.take(np.argsort(members["node"]))
        nodes = members["node"]
        unit_vectors = _renormalize_float64(members["unit"])
        padded = np.pad(
            unit_vectors.astype(np.float32), ((0, -len(nodes) % num_splits), (0, 0))
        )
        split_offsets = np.arange(0, len(padded), len(padded) // num_splits)
        candidates = []
        for chunk in _row_slices(len(nodes), len(padded)):
            rows = np.arange(chunk.start, chunk.stop)
            cosines = padded[chunk] @ padded.T
            cosines[:, len(nodes) :] = cosines[rows - chunk.start, rows] = -np.inf
            nearest = np.minimum(
                split_offsets
                + cosines.reshape(len(rows), num_splits, -1).argmax(axis=2),
                len(nodes) - 1,
            )
            distances = np.abs(
                1 - np.einsum("ijk,ik->ij", unit_vectors[nearest], unit_vectors[chunk])
            )
            is_other = nearest != rows[:, None]
            candidates.append(
                (
                    nodes[rows[is_other.nonzero()[0]]],
                    nodes[nearest[is_other]],
                    distances[is_other],
                )
            )
        nodes, links, distances = map(np.concatenate, zip(*candidates))
        return _pack_messages(
            nodes >> ROW_BITS,
            _build_records(
                layout.offer, row=nodes & ROW_MASK, node=links, distance=distances
            ),
        )

    leaves = _map_blocks(vectors.drop("vec_ids"), assign_leaves, MESSAGE_SCHEMA)
    return leaves.groupBy("key").applyInArrow(find_nearest_in_leaf, MESSAGE_SCHEMA)


def _run_nn_descent_step(
    graph: DataFrame, vectors: DataFrame, layout: _BlockLayout, slots: range
) -> DataFrame:
    """Run one wave of NN-descent over the pivots in `slots` and return the updated graph."""
    request_dtype = np.dtype(
        [("row", np.uint16), ("pivot", layout.node), ("is_new", np.bool_)]
    )

    def member_dtype(unit_bytes: int) -> np.dtype:
        return np.dtype(
            [
                ("node", layout.node),
                ("seat", np.int32),
                ("reach", np.float32),
                ("unit", f"V{unit_bytes}"),
            ]
        )

    def request_members(messages: pa.Table) -> pa.Table:
        edges = _build_neighbourhoods(messages, layout)
        pivots = messages["key"][0].as_py() << ROW_BITS | edges["row"].astype(np.int64)
        requests = _build_records(
            request_dtype,
            row=edges["node"] & ROW_MASK,
            pivot=pivots,
            is_new=edges["is_new"],
        )
        return _pack_messages(edges["node"] >> ROW_BITS, requests)

    def send_members(messages: pa.Table, block: pa.Table) -> pa.Table:
        requests = _unpack_records(messages["entries"], request_dtype)
        metadata = _unpack_records(block["travellers"], NODE_METADATA_DTYPE)
        nodes = _block_node_ids(block, len(metadata))
        float32_units = _normalize_vectors(layout.vectors(block)).tobytes()
        replies = []
        for is_quantized, units in (
            (False, float32_units),
            (True, _quantize_int8(float32_units)),
        ):
            selected = requests.compress(
                metadata["is_coarse"][requests["row"]] == is_quantized
            )
            width = len(units) // len(nodes)
            rows = selected["row"]
            memberships = 2 * (selected["pivot"] & ROW_MASK) + selected["is_new"]
            units = np.frombuffer(units, f"V{width}").take(rows)
            members = _build_records(
                member_dtype(width),
                node=nodes[rows],
                seat=memberships,
                reach=metadata["reach"][rows],
                unit=units,
            )
            packed = _pack_messages(selected["pivot"] >> ROW_BITS, members)
            replies.append(
                packed.append_column("unit_bytes", pa.repeat(width, len(packed)))
            )
        return pa.concat_tables(replies)

    def propose_links(messages: pa.Table) -> pa.Table:
        length = layout.lengths[messages["key"][0].as_py()]
        members = []
        for width in messages["unit_bytes"].unique().to_pylist():
            records = _unpack_records(
                messages["entries"].filter(pc.equal(messages["unit_bytes"], width)),
                member_dtype(width),
            )
            offsets = np.arange(len(records) + 1)
            columns = {
                "node": records["node"].astype(np.int64),
                "seats": pa.ListArray.from_arrays(
                    offsets, records["seat"].astype(np.int64)
                ),
                "reach": records["reach"].copy(),
                "unit": _to_binary_array(records["unit"], offsets),
                "length": np.full(len(records), length),
            }
            members.append(pa.table(columns))
        proposals = _compare_neighbourhoods(pa.concat_tables(members), layout.degree)
        nodes = (
            proposals["node"]
            .to_numpy()
            .repeat(pc.list_value_length(proposals["links"]).to_numpy())
        )
        links, distances = (
            pc.list_flatten(proposals[name]).to_numpy()
            for name in ("links", "distances")
        )
        return _pack_messages(
            nodes >> ROW_BITS,
            _build_records(
                layout.offer, row=nodes & ROW_MASK, node=links, distance=distances
            ),
        )

    requests = (
        _build_pivot_messages(graph, layout, slots)
        .groupBy("key")
        .applyInArrow(request_members, MESSAGE_SCHEMA)
    )
    blocks = vectors.drop("vec_ids").join(
        graph.select("key", "travellers").hint("merge"), "key"
    )
    members = _cogroup_messages(
        requests, blocks, send_members, f"{MESSAGE_SCHEMA}, unit_bytes long"
    )
    return _update_graph_links(
        graph,
        members.groupBy("key").applyInArrow(propose_links, MESSAGE_SCHEMA),
        layout,
        len(slots),
    )


def _build_vector_blocks(
    embeddings: DataFrame, k: int, degree: int
) -> tuple[DataFrame, _BlockLayout]:
    """Deduplicate valid vectors and pack them into blocks at their input precision, each with its k + 1 smallest IDs."""
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    component_dtype, vector_type = (
        (np.float32, "array<float>") if is_float32 else (np.float64, "array<double>")
    )
    input_df = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(vector_type).alias("vector"),
    )
    length = F.size("vector")

    def pack_block(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("hash")
        vectors = pc.list_flatten(nodes["vector"]).to_numpy().tobytes()
        vec_ids = _to_list_array(nodes["vec_ids"].cast(pa.list_(pa.int64())))
        return _single_row_table(
            key=nodes["key"][0].as_py(),
            size=len(nodes),
            vectors=vectors,
            vec_ids=vec_ids,
        )

    with passing_steps() as checkpoint:
        distinct_df = checkpoint(
            input_df.where(
                F.col("vec_id").isNotNull() & _is_valid_vector(F.col("vector"))
            )
            .withColumn(
                "rank",
                F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id")),
            )
            .where(F.col("rank") <= k + 1)
            .groupBy("vector")
            .agg(F.sort_array(F.collect_set("vec_id")).alias("vec_ids"))
            .withColumn("hash", F.xxhash64("vector"))
        )
        block_counts = {}
        for dim, count in sorted(distinct_df.groupBy(length).count().collect()):
            min_blocks = count / max(
                1, min(NODES_PER_BLOCK, COMPONENTS_PER_BLOCK // dim)
            )
            block_counts[dim] = math.ceil(
                max(min_blocks, min(MIN_PARTITIONS, count / SMALL_BLOCK_NODES))
            )
        # Hash partitioning makes any run of nodes a random sample and spreads dense clusters across all blocks.
        block_offsets = dict(
            zip(block_counts, accumulate(block_counts.values(), initial=0))
        )
        keyed_df = distinct_df.withColumn(
            "key",
            _lookup_by_length(block_offsets, length)
            + F.pmod("hash", _lookup_by_length(block_counts, length)),
        )
        sizes = {dim: {} for dim in block_counts}
        for dim, block_id, count in sorted(
            keyed_df.groupBy(length, "key").count().collect()
        ):
            sizes[dim][block_id] = count
        layout = _BlockLayout(sizes, component_dtype, degree)
        return (
            _materialize_blocks(
                keyed_df.groupBy("key").applyInArrow(pack_block, VECTOR_SCHEMA), layout
            ),
            layout,
        )


def _materialize_blocks(blocks: DataFrame, layout: _BlockLayout) -> DataFrame:
    return checkpoint_by_key(blocks, "key", partitions=len(layout.lengths) // 2 + 2)


def build_graph(
    embeddings: DataFrame, k: int = 5, degree: int = 24, min_gain: float = 0.03
) -> NeighbourGraph:
    """Index every valid (vec_id, embedding) row for searches of up to `k` neighbours.

    Each node keeps `degree` links to vectors of the same length. NN-descent stops after the first
    pass that reduces the geometric mean link distance by less than the fraction `min_gain`.

    Identical vectors are deduplicated into one node that keeps their k + 1 smallest IDs: ties are broken
    by smaller ID, so no other could be returned. Duplicate rows count once. Rows are dropped if their ID
    is null, or their vector is null, empty, zero, or has a null or non-finite component. Empty input
    produces an empty graph. Other columns are ignored.
    """
    if k < 1 or degree < 1 or min_gain <= 0:
        raise ValueError("k, degree and min_gain must be positive")
    vectors, layout = _build_vector_blocks(embeddings, k, degree)
    budget_bytes = max(MIN_ROOM_BYTES, DESCENT_BUDGET_FACTOR * layout.index_bytes)
    # Bytes per neighbourhood member besides its vector: an edge, a request, its other fields and its candidate links.
    member_overhead_bytes = (
        3 * layout.tie.itemsize + NUM_PROPOSALS * layout.offer.itemsize
    )

    def init_random_links(block: pa.Table) -> pa.Table:
        key = block["key"][0].as_py()
        links = _build_records(
            layout.link,
            node=layout.random_links(key, degree).ravel(),
            distance=UNSCORED_DISTANCE,
            age=0,
        )
        return _build_graph_row(key, links.reshape(-1, degree), layout)

    def build_bidirectional_links(messages: pa.Table) -> pa.Table:
        """Combine outgoing and incoming links, padded with random links so searches can escape closed clusters."""
        key = messages["key"][0].as_py()
        edges = _build_neighbourhoods(messages, layout)
        links = layout.random_links(key, 2 * degree).astype(layout.node)
        links[np.arange(2 * degree) < np.bincount(edges["row"])[:, None]] = edges[
            "node"
        ]
        return _single_row_table(key=key, links=links.tobytes())

    def unpack_block(block: pa.Table) -> pa.Table:
        block_vectors = layout.vectors(block).astype(np.float64)
        vector_lists = pa.ListArray.from_arrays(
            np.arange(len(block_vectors) + 1) * block_vectors.shape[1],
            block_vectors.ravel(),
        )
        return pa.table(
            {
                "node": _block_node_ids(block, len(block_vectors)),
                "vector": vector_lists,
                "vec_ids": block["vec_ids"][0].values,
            }
        )

    def compute_graph_stats(graph: DataFrame) -> tuple[int, float]:
        """Return the total vector bytes under the current quantization and the geometric mean link distance."""
        mean_log = F.try_divide(
            F.sum("log_distances"), F.lit(degree * layout.node_count)
        )
        return graph.agg(F.sum("unit_bytes"), F.exp(mean_log)).first()

    with passing_steps() as checkpoint:
        graph = checkpoint(
            _map_blocks(vectors.select("key"), init_random_links, GRAPH_SCHEMA)
        )
        for seed in range(
            min(NUM_SEED_ROUNDS, max(map(len, layout.sizes.values()), default=0) - 1)
        ):
            graph = checkpoint(
                _update_graph_links(
                    graph,
                    _generate_seed_links(vectors, layout, seed),
                    layout,
                    turns_passed=0,
                )
            )
        (unit_bytes, distance), previous_distance = compute_graph_stats(graph), math.inf
        while layout.node_count and distance < (1 - min_gain) * previous_distance:
            slots, num_waves, previous_distance = range(0), 0, distance
            while remaining := NUM_PIVOT_SLOTS - slots.stop:
                slot_bytes = (
                    2
                    * degree
                    * (unit_bytes + layout.node_count * member_overhead_bytes)
                    / NUM_PIVOT_SLOTS
                )
                slots = range(
                    slots.stop,
                    slots.stop
                    + math.ceil(
                        remaining / math.ceil(remaining * slot_bytes / budget_bytes)
                    ),
                )
                graph, num_waves = (
                    checkpoint(_run_nn_descent_step(graph, vectors, layout, slots)),
                    num_waves + 1,
                )
                unit_bytes, distance = compute_graph_stats(graph)
            log.info("Links shortened: %s", {"waves": num_waves, "distance": distance})
        links = (
            _build_pivot_messages(graph, layout, range(NUM_PIVOT_SLOTS))
            .groupBy("key")
            .applyInArrow(build_bidirectional_links, "key long, links binary")
        )
        links = _materialize_blocks(links, layout)
    nodes = _map_blocks(
        vectors, unpack_block, "node long, vector array<double>, vec_ids array<long>"
    )
    return NeighbourGraph(nodes, vectors, links, layout, k)


def _estimate_recall(graph: NeighbourGraph, results: DataFrame) -> float:
    """Estimate recall on a sample of finished searches, using one brute-force scan of all blocks.

    A node counts as a hit if it is a true neighbour or its distance ties with the farthest true neighbour.
    """
    is_sampled = (
        F.xxhash64("unit") % max(1, results.count() // (2 * RECALL_SAMPLE_SIZE)) == 0
    )
    sample = (
        results.where(is_sampled)
        .orderBy(F.xxhash64("unit"))
        .select("search", "unit", "best")
        .take(RECALL_SAMPLE_SIZE)
    )
    queries_by_length = {}
    top_k = graph.k + 1
    layout = graph.layout
    for _, group in groupby(
        sorted(sample, key=lambda row: len(row.unit)), key=lambda row: len(row.unit)
    ):
        searches, units = zip(
            *((row.search, np.frombuffer(row.unit, np.float32)) for row in group)
        )
        queries_by_length[len(units[0])] = np.array(searches), _renormalize_float64(
            np.stack(units)
        )

    def find_nearest_in_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            block_vectors = _normalize_vectors(
                np.frombuffer(block["vectors"], layout.component).reshape(
                    block["size"], -1
                )
            )
            if block_vectors.shape[1] in queries_by_length:
                searches, query_vectors = queries_by_length[block_vectors.shape[1]]
                distances = 1 - query_vectors @ _renormalize_float64(block_vectors).T
                nearest = np.argpartition(
                    distances, min(top_k, len(block_vectors)) - 1, axis=1
                )[:, :top_k]
                yield pa.record_batch(
                    {
                        "search": np.repeat(searches, nearest.shape[1]),
                        "node": block["key"] << ROW_BITS | nearest.ravel(),
                        "distance": np.take_along_axis(
                            distances, nearest, axis=1
                        ).ravel(),
                    }
                )

    ground_truth = dict(
        graph.vectors.drop("vec_ids")
        .mapInArrow(find_nearest_in_blocks, "search long, node long, distance double")
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("search").orderBy("distance")),
        )
        .where(F.col("place") <= top_k)
        .groupBy("search")
        .agg(
            F.struct(
                F.collect_list("node").alias("nodes"), F.max("distance").alias("last")
            )
        )
        .collect()
    )
    hits = total = 0
    for result in sample:
        found = np.frombuffer(result.best, layout.link)
        expected = ground_truth[result.search]
        is_hit = np.isin(found["node"], expected.nodes) | (
            found["distance"] <= np.float32(expected.last + DISTANCE_TOLERANCE)
        )
        # Exclude one result, since it is the query's own node if the query is indexed.
        hits = hits + max(is_hit.sum() - 1, 0)
        total = total + len(expected.nodes) - 1
    return float(hits / total) if total else 1.0


def _max_nodes_per_hop(beam_width: int) -> int:
    """Return the maximum number of nodes a search expands in one hop."""
    return max(NARROW_BEAM_WIDTH, beam_width // BEAM_HOPS)


def _estimate_bytes_per_hop(layout: _BlockLayout, length: int, beam_width: int) -> int:
    """Estimate the bytes a search writes per hop: links, requests, its vector per block, candidates and three beams."""
    num_nodes = _max_nodes_per_hop(beam_width) * 2 * layout.degree
    vector_bytes = min(num_nodes, len(layout.sizes[length])) * (4 * length + 20)
    beam_bytes = 3 * beam_width * (layout.offer.itemsize + layout.link.itemsize)
    return num_nodes * (layout.node.itemsize + 2) + vector_bytes + beam_bytes


def _run_beam_search(
    graph: NeighbourGraph, searches: DataFrame, num_batches: int, beam_width: int
) -> DataFrame:
    """Run searches to completion, batched by `key`. Return each one's normalized vector, `best` links and finalists."""
    layout = graph.layout
    k = graph.k
    narrow_width = max(NARROW_BEAM_WIDTH, graph.k + 1)
    sender_fields = [("bundle", np.int64), ("row", np.uint16)]
    request_dtype = np.dtype([*sender_fields, ("node", layout.node)])
    reply_dtype = np.dtype(
        [("row", np.uint16), ("nodes", layout.node, 2 * layout.degree + 1)]
    )

    def query_dtype(length: int) -> np.dtype:
        return np.dtype(
            [
                *sender_fields,
                ("count", np.int32),
                ("reach", np.float32),
                ("unit", np.float32, (length,)),
            ]
        )

    def unpack_per_search(
        batch: pa.Table, column: str, dtype: np.dtype | type
    ) -> np.ndarray:
        return _unpack_records(batch[column], dtype).reshape(
            batch["size"][0].as_py(), -1
        )

    def build_sender(batch: pa.Table, rows: np.ndarray) -> dict[str, np.ndarray]:
        return {"bundle": np.full(len(rows), batch["key"][0].as_py()), "row": rows}

    def build_batch_state(
        batch: pa.Table, beams: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> pa.Table:
        messages = _pack_messages(
            nodes >> ROW_BITS,
            _build_records(request_dtype, **build_sender(batch, rows), node=nodes),
        )
        requests = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in messages.columns],
            messages.column_names,
        )
        return _single_row_table(
            **{
                name: batch[name][0].as_py()
                for name in ("key", "size", "searches", "units")
            },
            beams=beams.tobytes(),
            reaches=beams["distance"][:, -1].tobytes(),
            requests=_to_list_array(pa.chunked_array([requests])),
        )

    def init_batch(group: pa.Table) -> pa.Table:
        group = group.sort_by("search")
        entry_points = layout.nodes_at(
            len(group["vector"][0]),
            group["lot"].to_numpy()[:, None] + np.arange(narrow_width),
        )
        own_nodes = pc.coalesce(
            group["own_node"], pa.array(entry_points[:, 0])
        ).to_numpy()
        searches = group["search"].to_numpy().tobytes()
        units = b"".join(_pack_unit_vectors(group["vector"].combine_chunks()))
        batch = _single_row_table(
            key=group["key"][0].as_py(), size=len(group), searches=searches, units=units
        )
        beams = np.full(
            (len(group), beam_width),
            np.array((0, UNSCORED_DISTANCE, FOLLOWED), layout.link),
        )
        rows = np.arange(len(group)).repeat(narrow_width + 1)
        return build_batch_state(
            batch, beams, rows, np.column_stack([own_nodes, entry_points]).ravel()
        )

    def fetch_links(messages: pa.Table, block: pa.Table) -> pa.Table:
        """Reply with the requested nodes and their neighbours."""
        requests = _unpack_records(messages["entries"], request_dtype)
        links = _unpack_records(block["links"], layout.node).reshape(
            -1, 2 * layout.degree
        )[requests["node"] & ROW_MASK]
        replies = _build_records(
            reply_dtype,
            row=requests["row"],
            nodes=np.column_stack([requests["node"], links]),
        )
        return _pack_messages(requests["bundle"], replies)

    def route_queries(messages: pa.Table, batch: pa.Table) -> pa.Table:
        """Send each query to the blocks holding its distinct candidate nodes, along with their row indices."""
        replies = _unpack_records(messages["entries"], reply_dtype)
        units = unpack_per_search(batch, "units", np.float32)
        nodes = replies["nodes"].astype(np.int64)
        rows = replies["row"].astype(np.int64)[:, None]
        candidate_keys = np.sort(
            (nodes & ~ROW_MASK | rows) << ROW_BITS | nodes & ROW_MASK, axis=None
        )
        candidate_keys = candidate_keys[np.diff(candidate_keys, prepend=-1) > 0]
        bounds = _find_run_boundaries(candidate_keys >> ROW_BITS)
        blocks, rows = np.divmod(candidate_keys[bounds[:-1]] >> ROW_BITS, 1 << ROW_BITS)
        fields = {
            "count": np.diff(bounds),
            "reach": _unpack_records(batch["reaches"], np.float32)[rows],
        }
        queries = _build_records(
            query_dtype(units.shape[1]),
            **build_sender(batch, rows),
            **fields,
            unit=units[rows],
        )
        node_rows = _to_binary_array(
            (candidate_keys & ROW_MASK).astype(np.uint16),
            bounds[_find_run_boundaries(blocks)],
        )
        return _pack_messages(blocks, queries).append_column("rows", node_rows)

    def score_candidates(messages: pa.Table, block: pa.Table) -> pa.Table:
        """Score the requested nodes and return those close enough to enter the beam."""
        unit_vectors = _renormalize_float64(_normalize_vectors(layout.vectors(block)))
        nodes = _block_node_ids(block, len(unit_vectors))
        batch_keys = []
        candidates = []
        for entries, rows in zip(messages["entries"], messages["rows"]):
            queries = np.frombuffer(entries.as_py(), query_dtype(unit_vectors.shape[1]))
            rows, ends = (
                np.frombuffer(rows.as_py(), np.uint16).astype(np.intp),
                np.cumsum(queries["count"]).tolist(),
            )
            query_ranges = zip([0, *ends], ends, _renormalize_float64(queries["unit"]))
            cosines = np.concatenate(
                [
                    unit_vectors.take(rows[start:end], 0).dot(unit)
                    for start, end, unit in query_ranges
                ]
            )
            distances = np.abs(1 - cosines).astype(np.float32)
            selected = np.flatnonzero(
                distances < queries["reach"].repeat(queries["count"])
            )
            query_idx = np.searchsorted(ends, selected, side="right")
            batch_keys.append(queries["bundle"][query_idx])
            fields = {
                "row": queries["row"][query_idx],
                "node": nodes[rows[selected]],
                "distance": distances[selected],
            }
            candidates.append(_build_records(layout.offer, **fields))
        return _pack_messages(np.concatenate(batch_keys), np.concatenate(candidates))

    def run_hop(batches: DataFrame, nodes_per_hop: int) -> DataFrame:
        def advance_beams(messages: pa.Table, batch: pa.Table) -> pa.Table:
            """Merge the candidates into each beam and request the links of its best unexpanded nodes."""
            beams = _merge_candidate_links(
                unpack_per_search(batch, "beams", layout.link),
                _unpack_records(messages["entries"], layout.offer),
            )
            states = beams["age"]
            is_active = (states[:, :narrow_width] == FRESH).any(axis=1) | (
                states == WAITING
            ).any(axis=1)
            is_open = (states != FOLLOWED) & is_active[:, None]
            is_next = is_open & (is_open.cumsum(axis=1) <= nodes_per_hop)
            states[is_open], states[is_next] = WAITING, FOLLOWED
            return build_batch_state(
                batch, beams, is_next.nonzero()[0], beams["node"][is_next]
            )

        replies = _cogroup_messages(
            batches.select(F.inline("requests")),
            graph.links,
            fetch_links,
            MESSAGE_SCHEMA,
        )
        queries = batches.select("key", "size", "units", "reaches")
        routed_queries = _cogroup_messages(
            replies, queries, route_queries, f"{MESSAGE_SCHEMA}, rows binary"
        )
        candidates = _cogroup_messages(
            routed_queries,
            graph.vectors.drop("vec_ids"),
            score_candidates,
            MESSAGE_SCHEMA,
        )
        return _cogroup_messages(
            candidates,
            batches.drop("reaches", "requests"),
            advance_beams,
            SEARCH_BATCH_SCHEMA,
            to_all=True,
        )

    def extract_results(batch: pa.Table) -> pa.Table:
        best, finalists = [], []
        for beam in unpack_per_search(batch, "beams", layout.link):
            beam = beam[beam["distance"] < UNSCORED_DISTANCE]
            cutoff = float(beam["distance"][: k + 1][-1])
            tolerance = UNIT_VECTOR_TOLERANCE * (
                math.sqrt(2 * cutoff) + cutoff + UNIT_VECTOR_TOLERANCE
            )
            best.append(beam[: k + 1].tobytes())
            finalists.append(
                beam["node"][beam["distance"] <= cutoff + tolerance].tolist()
            )
        units = [
            unit.tobytes() for unit in unpack_per_search(batch, "units", np.float32)
        ]
        searches = _unpack_records(batch["searches"], np.int64)
        return pa.table(
            {"search": searches, "unit": units, "best": best, "finalists": finalists}
        )

    nodes_per_hop, num_partitions = narrow_width, max(
        num_batches, searches.sparkSession.sparkContext.defaultParallelism
    )
    with passing_steps() as checkpoint:
        batches = checkpoint(
            searches.groupBy("key")
            .applyInArrow(init_batch, SEARCH_BATCH_SCHEMA)
            .coalesce(num_partitions)
        )
        while batches.where(F.size("requests") > 0).count():
            nodes_per_hop = min(2 * nodes_per_hop, _max_nodes_per_hop(beam_width))
            batches = checkpoint(
                run_hop(batches, nodes_per_hop).coalesce(num_partitions)
            )
        return checkpoint_step(
            _map_blocks(batches, extract_results, SEARCH_RESULT_SCHEMA)
        )


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    beam_width: int = 320,
    min_recall: float = 0.92,
) -> DataFrame:
    """Return the `graph.k` nearest rows found for each (query_id, embedding) as query_id, rank, vec_id and score.

    A search starts from a few random nodes and from the node matching its own vector, if any. It keeps
    the best `beam_width` nodes seen so far and expands the best unexpanded ones at each hop. If a wave's
    sampled recall is below `min_recall`, the wave is retried with twice the beam width, which later waves
    also use. The final candidates are reranked by float64 cosine similarity on the original vectors,
    with ties broken by smaller vec_id.

    A query only matches vectors of the same length, and never the row with its own ID. Duplicate queries
    count once, and queries with identical vectors share one search. A query with a null ID, or with a
    vector that could not be indexed, returns no rows. Other columns are ignored.
    """
    k, layout, beam_width, num_buckets = (
        graph.k,
        graph.layout,
        max(beam_width, graph.k + 1),
        1 << 40,
    )
    length, bucket = F.size("vector"), F.col("lot")
    queries = (
        queries.select(
            F.col("query_id").cast("long"),
            F.col("embedding").cast("array<double>").alias("vector"),
        )
        .where(
            F.col("query_id").isNotNull()
            & _is_valid_vector(F.col("vector"))
            & length.isin(list(layout.sizes))
        )
        .distinct()
    )
    # A query's own node is only an entry point, so joining on the hash is safe despite collisions.
    own_nodes = graph.nodes.groupBy(F.xxhash64("vector").alias("hash")).agg(
        F.min("node").alias("own_node")
    )
    searches = checkpoint_step(
        queries.select("vector", F.xxhash64("vector").alias("hash"))
        .distinct()
        .join(own_nodes, "hash", "left")
        .withColumns(
            {
                "search": F.monotonically_increasing_id(),
                "lot": F.pmod("hash", F.lit(num_buckets)),
            }
        )
    )
    counts = dict(searches.groupBy(length).count().collect())
    query_bytes = sum(4 * dim * count for dim, count in counts.items())
    budget_bytes = max(
        MIN_ROOM_BYTES, SEARCH_BUDGET_FACTOR * (layout.index_bytes + query_bytes)
    )

    wave_results, start_bucket = [], 0
    while remaining := num_buckets - start_bucket:
        hop_bytes = sum(
            count * _estimate_bytes_per_hop(layout, dim, beam_width)
            for dim, count in counts.items()
        )
        wave_buckets = math.ceil(
            remaining
            / max(1, math.ceil(hop_bytes * remaining / num_buckets / budget_bytes))
        )
        num_batches = (
            sum(counts.values()) * wave_buckets // num_buckets // SEARCHES_PER_BATCH + 1
        )
        wave = searches.where(
            bucket.between(start_bucket, start_bucket + wave_buckets - 1)
        )
        wave = wave.withColumn(
            "key", length.cast("long") * num_batches + bucket % num_batches
        )
        results = _run_beam_search(graph, wave, num_batches * len(counts), beam_width)
        recall = _estimate_recall(graph, results)
        log.info(
            "Graph searched: %s",
            {"wave": len(wave_results) + 1, "beam_width": beam_width, "recall": recall},
        )
        if recall >= min_recall or beam_width >= graph.size:
            wave_results.append(results)
            start_bucket += wave_buckets
        else:
            beam_width *= 2

    def dot(left: str, right: str) -> Column:
        return F.aggregate(
            F.zip_with(left, right, lambda x, y: x * y),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    cosine = F.try_divide(
        dot("query", "vector"),
        F.sqrt(dot("query", "query")) * F.sqrt(dot("vector", "vector")),
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        reduce(DataFrame.union, wave_results)
        .select("search", F.explode("finalists").alias("node"))
        .join(graph.nodes, "node")
        .join(searches.select("search", F.col("vector").alias("query")), "search")
        .select(
            F.col("query").alias("vector"),
            cosine.alias("score"),
            F.explode("vec_ids").alias("vec_id"),
        )
        .join(queries, "vector")
        .where(F.col("vec_id") != F.col("query_id"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose ID is divisible by 50."""
    embeddings = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    queries = embeddings.where(F.col("vec_id") % 50 == 0).select(
        F.col("vec_id").alias("query_id"), "embedding"
    )
    return search_graph(build_graph(embeddings, k=5), queries)
