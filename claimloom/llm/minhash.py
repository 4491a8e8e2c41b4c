"""Near-duplicate document detection with MinHash and locality-sensitive hashing (LSH).

1. Compute a MinHash signature of each document's shingles. Identical shingle sets collapse into one node.
2. Bucket the nodes by LSH band: nodes that match on an entire band share a bucket.
3. Connect nodes in the same bucket into candidate groups if enough of their signature values match.
4. Recompute shingles for the candidates only, and verify edges with the exact Jaccard similarity.

Steps 2 and 3 each have a false negative probability of at most `miss_chance` per similar pair. Step 4 is
exact, apart from collisions of the 64-bit shingle hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_set,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    xxhash64,
)
from xxhash import xxh3_128_digest

from claimloom.llm.findings import TEXT_KEY, struct_excluding, text_key
from claimloom.llm.ragged import distinct, iter_slices, window_hashes
from claimloom.llm.scratch import ScratchDir, materialize
from claimloom.llm.similar_sets import Similarity, find_spanning_edges
from claimloom.llm.stars import connected_components
from claimloom.llm.words import TokenizedTexts
from claimloom.operators.joins import lookup

SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash settings. Documents match if the Jaccard similarity of their word shingles is at least `threshold`.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than `shingle_words` yields
    a single shingle. The number of bands is derived from the other settings.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 5
    miss_chance: float = 1e-6
    block_members: int = 1024

    def __post_init__(self):
        if (
            not 0 < self.threshold < 1
            or min(self.shingle_words, self.band_rows, self.block_members) < 1
        ):
            raise ValueError(
                "the threshold must lie between 0 and 1, and sizes must be positive"
            )

    @property
    def bands(self) -> int:
        """Minimum number of bands that keeps the false negative rate at the threshold within `miss_chance`."""
        return math.ceil(
            math.log(self.miss_chance) / math.log1p(-(self.threshold**self.band_rows))
        )

    @property
    def hashes(self) -> int:
        """Number of hash values in a signature."""
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> int:
        """Signature matches required; a pair at the threshold has fewer with probability at most `miss_chance`."""
        n = self.hashes
        log_p = math.log(self.threshold)
        log_q = math.log1p(-self.threshold)
        pmf = (
            math.exp(math.log(math.comb(n, k)) + k * log_p + (n - k) * log_q)
            for k in range(n + 1)
        )
        return sum(cdf <= self.miss_chance for cdf in accumulate(pmf))


def find_near_duplicate_groups(
    docs: DataFrame, config: MinHash = MinHash()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest id in the connected component, and `kept` flags the document with that id.
    Documents with no words or a null id never match; those with a null id are kept and have a null component.
    Each row is matched on its own text, so duplicate rows get the same result.
    """
    return _cluster_documents(docs, config).drop("text_hash")


def drop_near_duplicates(docs: DataFrame, config: MinHash = MinHash()) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` keeps, deduplicated by id and text."""
    kept_keys = (
        _cluster_documents(docs, config)
        .where("kept")
        .select(struct(*TEXT_KEY).alias("key"))
    )
    keyed_docs = docs.select(struct_excluding(docs), struct(*text_key()).alias("key"))
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(kept_keys.distinct(), "key")
        .select("row.*")
    )


def _cluster_documents(docs: DataFrame, config: MinHash) -> DataFrame:
    texts = docs.select(*text_key(), "text")
    doc_cols = [*TEXT_KEY, "n_shingles"]
    with ScratchDir(docs.sparkSession, "minhash") as scratch:
        sketches = scratch.table(
            texts.withColumn("sketch", _compute_sketch(config)).select(
                *TEXT_KEY, "sketch.*"
            )
        )
        is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
        min_key = F.min(struct(*TEXT_KEY)).alias("first")
        unique_sets = (
            sketches.where(is_eligible)
            .groupBy("digest")
            .agg(min_key, first("signature").alias("signature"))
        )
        node_id = monotonically_increasing_id().alias("node")
        nodes = scratch.table(
            unique_sets.select(node_id, "digest", "first.*", "signature")
        )
        candidates = _group_candidates(
            scratch.table(_find_lsh_candidates(nodes, config)), config, scratch
        )
        components = connected_components(
            _verify_candidate_edges(texts, candidates, config, scratch), scratch
        )

        node_components = nodes.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        component_ids = node_components.groupBy("component").agg(
            F.min("doc_id").alias("component_id")
        )
        digest_components = lookup(
            node_components, component_ids, ["component"]
        ).select("digest", "component_id")
        clustered = lookup(
            sketches.where(is_eligible), digest_components, ["digest"]
        ).select(*doc_cols, "component_id")
        groups = materialize(
            clustered.union(sketches.where(~is_eligible).select(*doc_cols, "doc_id")),
            "near-duplicates",
        )
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def _shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the distinct shingle hashes of each text."""
    for chunk in iter_slices(texts):
        words = TokenizedTexts.of(pc.ascii_lower(texts[chunk]))
        # Padding after a short text completes its single shingle.
        hashes, starts = words.spaced_hashes(shingle_size - 1)
        shingles = window_hashes(hashes, range(shingle_size))
        for start, count in zip(starts.tolist(), words.counts.tolist()):
            yield distinct(
                shingles[start : start + max(count - shingle_size + 1, min(count, 1))]
            )


def _compute_sketch(config: MinHash) -> Column:
    """Compute the size, digest and signature of a text's shingle set. Signatures use multiply-add-shift hashing."""
    multipliers, increments = np.random.default_rng(0).integers(
        0, 2**64, (2, config.hashes, 1), np.uint64
    )
    multipliers |= np.uint64(1)

    def compute_signature(shingles: np.ndarray) -> bytes:
        keys = shingles >> np.uint64(32)
        min_hashes = np.full(len(multipliers), np.iinfo(np.uint64).max)
        for start in range(0, len(keys), SHINGLES_PER_BATCH):
            hashes = multipliers * keys[start : start + SHINGLES_PER_BATCH]
            hashes += increments
            np.minimum(min_hashes, hashes.min(axis=1), out=min_hashes)
        # Keep the low bits, which identify the shingle. The high bits determine the minimum and are mostly zero.
        return min_hashes.astype(np.uint32).tobytes()

    @arrow_udf("n_shingles long, digest binary, signature binary")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        sets = _shingle_sets(texts, config.shingle_words)
        sketch_type = pa.struct(
            {"n_shingles": pa.int64(), "digest": pa.binary(), "signature": pa.binary()}
        )
        return pa.array(
            [
                (len(items), xxh3_128_digest(items), compute_signature(items))
                for items in sets
            ],
            sketch_type,
        )

    return sketch_udf("text")


def _find_lsh_candidates(nodes: DataFrame, config: MinHash) -> DataFrame:
    """Return the nodes that share an LSH bucket, with those `buckets` and their total size as `centrality`."""
    band_bytes = 4 * config.band_rows
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    ).alias("bucket")
    banded = nodes.withColumn(
        "band", explode(sequence(lit(0), lit(config.bands - 1)))
    ).select("node", bucket)
    buckets = banded.groupBy("bucket").agg(
        F.count("*").alias("size"), bit_xor(xxhash64("node")).alias("members")
    )
    # Near-duplicates collide in most bands, so deduplicate buckets that have the same members.
    shared_buckets = (
        buckets.where("size > 1")
        .groupBy("size", "members")
        .agg(F.min("bucket").alias("bucket"))
    )
    candidates = lookup(banded, shared_buckets, ["bucket"], "inner").groupBy("node")
    candidates = candidates.agg(
        collect_set("bucket").alias("buckets"), F.sum("size").alias("centrality")
    )
    return candidates.join(nodes.drop("digest"), "node")


def _group_candidates(
    candidates: DataFrame, config: MinHash, scratch: ScratchDir
) -> DataFrame:
    """Return the nodes that share a bucket with a similar signature, with their connected component as `group`."""
    min_matches = config.least_agreement
    similarity = Similarity(np.uint32, lambda matches, *_: matches >= min_matches)
    members = candidates.select(
        explode("buckets").alias("group"),
        "node",
        col("signature").alias("items"),
        "centrality",
    )
    components = connected_components(
        find_spanning_edges(members, similarity, config.block_members, scratch), scratch
    )
    grouped = components.select(
        explode(array("node", "component")).alias("node"),
        col("component").alias("group"),
    )
    return grouped.distinct().join(candidates.drop("signature"), "node")


def _verify_candidate_edges(
    texts: DataFrame, candidates: DataFrame, config: MinHash, scratch: ScratchDir
) -> DataFrame:
    """Return spanning edges that connect the candidates whose exact Jaccard similarity meets the threshold."""
    numer, denom = Fraction(str(config.threshold)).as_integer_ratio()
    similarity = Similarity(
        np.uint64,
        lambda overlap, len_a, len_b: (numer + denom) * overlap
        >= numer * (len_a + len_b),
    )

    @arrow_udf("binary")
    def shingles_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [items.tobytes() for items in _shingle_sets(texts, config.shingle_words)],
            pa.binary(),
        )

    members = (
        texts.join(candidates, TEXT_KEY)
        .withColumn("items", shingles_udf("text"))
        .drop(*TEXT_KEY, "text")
    )
    return find_spanning_edges(members, similarity, config.block_members, scratch)
