"""Near-duplicate detection by SimHash, with a grid join on segment popcounts.

A fingerprint is embedded as the number of set bits in each of its segments. Flipping a bit
changes one count by one, so the Manhattan distance of two embeddings is a lower bound on the
Hamming distance of their fingerprints. A range join on the embeddings therefore has no false
negatives, and its candidate pairs are verified against the fingerprints.

The range join buckets the embeddings into several grids of unit cells. Segments are assigned to
groups round-robin, and each grid ignores ``max_distance`` of the groups. Two points within that
distance differ in at most that many groups, so they share a cell in at least one grid.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.arrays import as_bytes, iter_group_chunks
from millrace.llm.components import connected_components, contract_to_stars
from millrace.operators.skew import lookup
from millrace.storage import materialize, scratch_folder

BITS = 64

_MAX_BATCH_SHINGLES = 1 << 15
_MAX_BATCH_POINTS = 100_000
_MAX_EDGES_IN_MEMORY = 1_000_000
_SAMPLED_POINTS_PER_BLOCK = 32
_WANTED_POINTS_PER_CELL = 32
_MAX_GRIDS = 256


@dataclass(frozen=True)
class SimHash:
    """SimHash fingerprinting and near-duplicate matching.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than a
    shingle is a single shingle. Null and blank texts have a fingerprint of zero, which is matched
    like any other.

    Attributes:
        shingle_words: words per shingle; repeated shingles count each time.
        max_distance: maximum Hamming distance at which two fingerprints match.
        seed: seed for the shingles' XXH64 hashes.
        segment_bits: segment width in bits. Narrower segments give a tighter bound.
        block_points: larger cells are split into blocks of about this many points, and each pair
            of blocks is compared separately. Like ``segment_bits``, it doesn't affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    segment_bits: int = 2
    block_points: int = 1024

    def __post_init__(self) -> None:
        if self.segment_bits not in (2, 4, 8, 16):
            raise ValueError("segment_bits must be 2, 4, 8 or 16")
        if not 0 <= self.max_distance < BITS // self.segment_bits:
            raise ValueError("max_distance must be less than the number of segments")
        if min(self.shingle_words, self.block_points) < 1:
            raise ValueError("shingle_words and block_points must be positive")

    def fingerprint(self, text: Column) -> Column:
        """Compute the SimHash as a long, setting each bit set in over half the shingle hashes."""

        @F.arrow_udf("long")
        def simhash(texts: pa.Array) -> pa.Array:
            return pa.array(map(self._fingerprint, as_bytes(texts)), pa.int64())

        return simhash(text)

    def links(self, points: DataFrame) -> DataFrame:
        """Return edges connecting distinct ``fingerprint`` values into near-duplicate components.

        ``points`` is read several times. Each cell yields a spanning forest rather than all of its
        matching pairs, which gives the same connectivity.
        """
        embedded = points.select(
            "fingerprint", self._embed(F.col("fingerprint")).alias("counts")
        )
        grids = F.array(
            *(F.lit(mask).cast("long") for mask in self._grids(points.count()))
        )

        def assign_cells(df: DataFrame) -> DataFrame:
            exploded = df.withColumn("grid", F.explode(grids))
            return exploded.withColumn("cell", F.expr("xxhash64(grid, counts & grid)"))

        # The sample only determines how hot cells are split; every point is still compared.
        fraction = min(1.0, _SAMPLED_POINTS_PER_BLOCK / self.block_points)
        num_blocks = F.ceil(F.count("*") / (fraction * self.block_points)).alias(
            "blocks"
        )
        cell_sizes = (
            assign_cells(embedded.sample(fraction, seed=0))
            .groupBy("cell")
            .agg(num_blocks)
        )
        cells = lookup(
            assign_cells(embedded), materialize(cell_sizes.filter("blocks > 1")), "cell"
        )
        tiles = cells.selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), coalesce(blocks, 1)) AS own",
            "explode(sequence(0, coalesce(blocks, 1) - 1)) AS other",
        ).selectExpr(
            "xxhash64(cell, least(own, other), greatest(own, other)) tile",
            "counts",
            "fingerprint",
        )
        partitioned = tiles.repartition("tile").sortWithinPartitions("tile")
        return partitioned.mapInArrow(self._link_tiles, "node long, parent long")

    def _fingerprint(self, text: bytes) -> int:
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = map(xxhash.xxh64_digest, shingles, repeat(self.seed))
        bit_counts = np.zeros(BITS, np.int64)
        num_shingles = 0
        while chunk := b"".join(islice(hashes, _MAX_BATCH_SHINGLES)):
            bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, BITS)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            num_shingles += len(bits)
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
        )

    def _embed(self, fingerprint: Column) -> Column:
        """Replace each segment with its unary-encoded popcount.

        In this encoding, the Manhattan distance of two embeddings is the popcount of their XOR.
        """

        def encode_segment(shift: int) -> Column:
            segment = F.shiftright(fingerprint, shift).bitwiseAND(
                (1 << self.segment_bits) - 1
            )
            unary = (
                F.call_function(
                    "shiftleft", F.lit(1).cast("long"), F.bit_count(segment)
                )
                - 1
            )
            return F.shiftleft(unary, shift)

        return reduce(
            lambda a, b: a.bitwiseOR(b),
            map(encode_segment, range(0, BITS, self.segment_bits)),
        )

    def _grids(self, num_points: int) -> list[int]:
        """Return one bitmask per grid, selecting the segments used in its cell key.

        More groups mean more grids but fewer points per cell, which pays off on very large inputs.
        """
        width = self.segment_bits
        num_segments = BITS // self.segment_bits
        collision_rate = math.comb(2 * width, width) / 4**width
        num_groups = min(num_segments, max(1, 2 * self.max_distance))
        while math.comb(num_groups, self.max_distance) > _MAX_GRIDS:
            num_groups -= 1
        while (
            num_groups < num_segments
            and math.comb(num_groups + 1, self.max_distance) <= _MAX_GRIDS
        ):
            segments_per_grid = num_segments * (1 - self.max_distance / num_groups)
            if (
                num_points * collision_rate**segments_per_grid
                <= _WANTED_POINTS_PER_CELL
            ):
                break
            num_groups += 1
        bit_groups = np.arange(BITS) // width % num_groups
        return [
            int.from_bytes(
                np.packbits(~np.isin(bit_groups, ignored)).tobytes(), signed=True
            )
            for ignored in combinations(range(num_groups), self.max_distance)
        ]

    def _link_tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Link matching points in each tile by increasing row offset, vectorised across tiles."""
        for tiles, counts, fingerprints in iter_group_chunks(
            batches, _MAX_BATCH_POINTS
        ):
            tile_ends = np.searchsorted(tiles, tiles, "right")
            indices, offset = np.arange(len(tiles)), 1
            edges = [np.empty((2, 0), np.int64)]
            num_buffered = 0
            while len(indices := indices[indices + offset < tile_ends[indices]]):
                candidates = self._within_distance(counts, indices, offset)
                matches = self._within_distance(fingerprints, candidates, offset)
                edges.append(fingerprints[np.stack([matches, matches + offset])])
                num_buffered = num_buffered + len(matches)
                offset = offset + 1
                if num_buffered > _MAX_EDGES_IN_MEMORY:
                    edges = [np.stack(contract_to_stars(*np.hstack(edges)))]
                    num_buffered = 0
            yield pa.record_batch(
                list(contract_to_stars(*np.hstack(edges))), ["node", "parent"]
            )

    def _within_distance(
        self, values: np.ndarray, indices: np.ndarray, offset: int
    ) -> np.ndarray:
        differing_bits = (values[indices] ^ values[indices + offset]).view(np.uint64)
        return indices[np.bitwise_count(differing_bits) <= self.max_distance]


def near_duplicate_components(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component. Rows with a null id are matched
    like any other, and a component of only such rows has a null ``component_id``. Duplicate rows
    are preserved, other columns are ignored, and empty input gives empty output.
    """
    fingerprints = materialize(
        docs.select(
            docs[id_column].alias("doc_id"),
            simhash.fingerprint(docs[text_column]).alias("fingerprint"),
        )
    )
    representatives = _find_component_representatives(
        fingerprints, F.col("doc_id"), simhash
    )
    return lookup(fingerprints, representatives, "fingerprint").selectExpr(
        "doc_id", "fingerprint", "coalesce(leader, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping the full row with the smallest id in each component.

    Null ids sort last. Rows with the same id and text collapse to one row, as do all rows with
    null or blank text.
    """
    dedup_key = F.struct(
        docs[id_column].isNull().alias("nameless"),
        docs[id_column].alias("id"),
        F.xxhash64(docs[text_column]).alias("digest"),
    ).alias("identity")
    fingerprint = simhash.fingerprint(docs[text_column]).alias("fingerprint")
    with scratch_folder(docs.sparkSession) as scratch:
        fingerprints = materialize(docs.select(dedup_key, fingerprint), scratch)
        joined = lookup(
            fingerprints,
            _find_component_representatives(fingerprints, F.col("identity"), simhash),
            "fingerprint",
        )
        tombstones = materialize(
            joined.filter("identity <> leader").select("identity").distinct()
        )
    # A dropped key's tombstone sorts before its rows, so one shuffle removes both near-duplicates
    # and exact duplicates. Spark also keeps only one row per key on the map side of that shuffle.
    keyed = docs.select(dedup_key, F.struct("*").alias("row"))
    combined = keyed.unionByName(tombstones, allowMissingColumns=True)
    row_number = F.row_number().over(
        Window.partitionBy("identity").orderBy(F.isnotnull("row"))
    )
    return (
        combined.withColumn("place", row_number)
        .filter("place = 1 AND row IS NOT NULL")
        .select("row.*")
    )


def _find_component_representatives(
    fingerprints: DataFrame, sort_key: Column, simhash: SimHash
) -> DataFrame:
    """Map each ``fingerprint`` to its component's minimum ``sort_key``, as ``leader``.

    Single-row components are omitted.
    """
    with scratch_folder(fingerprints.sparkSession) as scratch:
        aggregates = [F.min(sort_key).alias("least"), F.count("*").alias("copies")]
        points = materialize(
            fingerprints.groupBy("fingerprint").agg(*aggregates), scratch
        )
        # Materialize first: two Python steps in one stage would double the workers per executor.
        forest = connected_components(materialize(simhash.links(points), scratch))
        roots = forest.selectExpr("root AS node", "root").distinct()
        components = forest.unionByName(roots).withColumnRenamed("node", "fingerprint")
        members = materialize(
            points.join(components, "fingerprint", "left")
            .filter("root IS NOT NULL OR copies > 1")
            .selectExpr("fingerprint", "least", "coalesce(root, fingerprint) AS root"),
            scratch,
        )
        representatives = materialize(
            members.groupBy("root").agg(F.min("least").alias("leader")), scratch
        )
        return materialize(
            lookup(members, representatives, "root").select("fingerprint", "leader")
        )
