"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Count shingles across the corpus and compute prefix signatures for each set. Most sets get no
   signatures because too many of their shingles are unique.
2. Deduplicate rows with identical sets into one node.
3. For each signature, choose the node with the lowest rarity as leader. Signatures with the same
   leader pool their nodes into a neighbourhood, so near-duplicates are compared roughly once
   rather than once per signature.
4. Partition each neighbourhood into tiles of bounded size, each including the leader, and verify
   the candidates in each tile.
5. If a multi-tile neighbourhood is still disconnected, verify the nodes outside its main component
   against all its other nodes, tile by tile. Only similar pairs are ever materialized as rows.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from reviewtone.llm.batches import Columns, arrow_schema, sanitize_text
from reviewtone.llm.blocks import Block, BlockCorpus, Lookup, build_word_blocks
from reviewtone.llm.components import connected_components, replace_with_roots
from reviewtone.llm.prefixes import PrefixFilterScheme
from reviewtone.llm.tokens import lengths_to_offsets, shingles, spaced_words
from reviewtone.llm.verification import Tile
from reviewtone.operators.joins import join_narrow_table
from reviewtone.runtime import StagingArea, store, work_area

# Counts are only used to order shingles, so a few key collisions per thousand are harmless.
_SPARE_KEY_BITS = 8

# Minimum weight of a set, in shingles. This bounds the number of sets in a tile.
_MIN_WEIGHT = 256

_SHINGLE_SETS_SCHEMA = """
    doc_id bigint, text_key bigint, n_shingles bigint, digest binary, rarity double,
    signatures array<bigint>, reaches array<bigint>, shingles binary
"""
_EDGES_SCHEMA = "node bigint, other bigint"


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``words``-word shingle sets are at least ``percent`` percent similar.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``words`` words
    forms a single shingle. Null, empty or blank texts have no shingles and match nothing, not even
    their duplicates. Shingles are compared by 64-bit hash. The other settings only affect
    performance: ``rare`` and ``common`` are passed to ``PrefixFilterScheme``, and each task holds
    about ``2 * tile_shingles`` shingles.
    """

    words: int = 5
    percent: int = 80
    rare: int = PrefixFilterScheme.rare
    common: int = PrefixFilterScheme.common
    tile_shingles: int = 2**19

    def __post_init__(self) -> None:
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise ValueError("words must be at least 1, and percent from 1 to 100")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

        A component is a set of transitively linked rows, identified by its smallest ``doc_id``.
        Rows are linked by text only, whether their ids are distinct, duplicated or null.
        """
        with work_area(docs.sparkSession, "jaccard") as staging:
            search = _SimilaritySearch(self, docs, staging)
            with_roots = search.rooted_rows()
            aggregations = [
                F.min("doc_id").alias("component_id"),
                count("*").alias("component_size"),
            ]
            component_stats = staging.store(
                with_roots.groupBy("root").agg(*aggregations), "groups"
            )
            singletons = search.loners().withColumns(
                {"component_id": col("doc_id"), "component_size": lit(1).cast("bigint")}
            )
            with_components = with_roots.join(component_stats, "root").select(
                *singletons.columns
            )
            return store(singletons.unionByName(with_components), "components")

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all links between distinct shingle sets, and the mapping from rows to sets.

        The first DataFrame has ``class_id``, ``other_class_id`` and ``similarity``. The second has
        ``doc_id`` and ``class_id``, the smallest id among rows with the same non-empty set. The
        link count is quadratic in the number of near-duplicates; ``components`` avoids this cost.
        """
        with work_area(docs.sparkSession, "jaccard") as staging:
            search = _SimilaritySearch(self, docs, staging)
            class_ids = search.classes.select("node", "class_id")
            class_pairs = (
                search.links()
                .join(class_ids, "node")
                .join(class_ids.toDF("other", "second"), "other")
            )
            links = class_pairs.select(
                least("class_id", "second").alias("class_id"),
                greatest("class_id", "second").alias("other_class_id"),
                "similarity",
            )
            members = search.candidates.join(search.classes, "digest").select(
                "doc_id", "class_id"
            )
            singletons = search.loners().select(
                "doc_id", col("doc_id").alias("class_id")
            )
            return store(links, "links"), store(
                members.unionByName(singletons), "classes"
            )

    def keep_one_per_component(self, docs: DataFrame) -> DataFrame:
        """Deduplicate each component, keeping the row with the smallest ``doc_id`` (nulls last).

        All columns are preserved, and exactly one row is kept on ties. Texts are shuffled only when
        very many rows are dropped, and even then the shuffle is mostly limited to those rows.
        """
        row_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
        with work_area(docs.sparkSession, "jaccard") as staging:
            with_roots = (
                _SimilaritySearch(self, docs, staging)
                .rooted_rows()
                .select("root", row_key.alias("row"))
            )
            canonical_keys = staging.store(
                with_roots.groupBy("root").agg(F.min("row").alias("first")), "firsts"
            )
            key_counts = (
                with_roots.join(canonical_keys, "root").groupBy("row", "first").count()
            )
            is_canonical = col("row") == col("first")
            has_duplicates = col("count") > 1
            affected = key_counts.filter(~is_canonical | has_duplicates).select(
                "row.*", is_canonical.alias("stays")
            )
            affected = store(affected, "duplicates")

        doc_id = docs["doc_id"].cast("bigint")
        text_key = xxhash64(sanitize_text(docs["text"]))
        same_id = doc_id.eqNullSafe(affected["doc_id"])
        unaffected = join_narrow_table(
            docs, text_key, affected, "text_key", "left_anti", same_id
        )
        duplicate_keys = affected.filter("stays")
        if duplicate_keys.isEmpty():
            return unaffected
        deduplicated = (
            join_narrow_table(
                docs, text_key, duplicate_keys, "text_key", "left_semi", same_id
            )
            .select(struct("*").alias("row"), doc_id.alias("id"), text_key.alias("key"))
            .dropDuplicates(["id", "key"])
        )
        return unaffected.union(deduplicated.select("row.*"))


class _SimilaritySearch:
    """Holds the intermediate tables for one similarity join.

    Potentially skewed keys are only joined to materialized tables with one row per key, so adaptive
    query execution can split them across tasks.
    """

    def __init__(
        self, join: JaccardJoin, docs: DataFrame, staging: StagingArea
    ) -> None:
        self._join, self._work = join, staging
        corpus = BlockCorpus(build_word_blocks(docs, spaced_words), staging)
        words = join.words
        scheme = PrefixFilterScheme(join.percent, join.rare, join.common)
        shingle_sets = corpus.join_counts(
            lambda block: _shingle_sets(block, words)[1],
            partial(_build_set_records, words=words, scheme=scheme),
            _SHINGLE_SETS_SCHEMA,
            corpus.n_words.bit_length() + _SPARE_KEY_BITS,
        )
        self._rows = staging.store(
            shingle_sets.withColumn("row", monotonically_increasing_id()), "sets"
        )
        self.candidates = self._rows.filter(col("digest").isNotNull())
        aggregations = [F.min("row").alias("node"), F.min("doc_id").alias("class_id")]
        self.classes = staging.store(
            self.candidates.groupBy("digest").agg(*aggregations), "classes"
        )
        self._members, self._neighbourhoods = self._gather_neighbourhoods()

    def loners(self) -> DataFrame:
        """Return rows that have no prefix signatures and so cannot match any other row."""
        return self._rows.filter(col("digest").isNull()).select("doc_id", "n_shingles")

    def rooted_rows(self) -> DataFrame:
        """Return each candidate row with the ``root`` of its connected component."""
        members = self._unconnected_members()
        n_partitions = self._parts_for("total")
        leader_tiles = when(
            col("node") == col("leader"), sequence(lit(0), n_partitions - 1)
        )
        tiled = members.withColumn(
            "tiles", leader_tiles.otherwise(array(_node_partition(n_partitions)))
        )
        roots = connected_components(
            self._verify(tiled, Tile.merges, _EDGES_SCHEMA), self._work
        )

        if not self._neighbourhoods.filter(n_partitions > 1).isEmpty():
            multi_tile_members = replace_with_roots(
                members.filter(n_partitions > 1), roots, "root"
            )
            merges = self._verify(
                self._tiles_across_roots(multi_tile_members), Tile.merges, _EDGES_SCHEMA
            )
            merges = self._work.store(merges, "merges")
            if not merges.isEmpty():
                roots = connected_components(
                    merges.union(roots.select("node", "root")), self._work
                )

        candidates = self.candidates.join(self.classes, "digest")
        candidates = candidates.select(
            "doc_id", "text_key", "n_shingles", col("node").alias("root")
        )
        return self._work.store(replace_with_roots(candidates, roots, "root"), "rooted")

    def links(self) -> DataFrame:
        """Return all distinct pairs of similar nodes."""
        tiled = self._tiles_across_roots(self._unconnected_members())
        return self._verify(
            tiled, Tile.links, f"{_EDGES_SCHEMA}, similarity double"
        ).distinct()

    def _unconnected_members(self) -> DataFrame:
        return self._members.join(self._neighbourhoods, "leader").withColumn(
            "root", col("node")
        )

    def _gather_neighbourhoods(self) -> tuple[DataFrame, DataFrame]:
        """Return each leader's member nodes with their signatures, and its total weight."""
        nodes = self.candidates.withColumnRenamed("row", "node")
        entries = inline(arrays_zip("signatures", "reaches")).alias(
            "signature", "reach"
        )
        postings = nodes.join(self.classes.select("node"), "node", "left_semi").select(
            "node", "n_shingles", "rarity", entries
        )
        buckets = postings.groupBy("signature").agg(
            min_by("node", "rarity").alias("leader"),
            F.min("n_shingles").alias("smallest"),
            F.max("reach").alias("widest"),
            count("*").alias("n_nodes"),
        )
        shared_buckets = self._work.store(
            buckets.filter(col("n_nodes") > 1).drop("n_nodes"), "buckets"
        )
        size_filter = (col("reach") >= col("smallest")) & (
            col("n_shingles") <= col("widest")
        )
        members = (
            postings.join(shared_buckets, "signature")
            .filter(size_filter)
            .withColumn("weight", greatest("n_shingles", lit(_MIN_WEIGHT)))
            .groupBy("leader", "node", "weight", "rarity")
            .agg(collect_list("signature").alias("signatures"))
        )
        members = self._work.store(members, "members")
        totals = members.groupBy("leader").agg(
            F.sum("weight").alias("total"), count("*").alias("n")
        )
        return members, self._work.store(
            totals.filter(col("n") > 1).drop("n"), "neighbourhoods"
        )

    def _tiles_across_roots(self, members: DataFrame) -> DataFrame:
        """Assign tiles covering all pairs in a neighbourhood, except within its main component."""
        members = self._work.store(members, "divided")
        component_weights = members.groupBy("leader", "root").agg(
            F.sum("weight").alias("weight")
        )
        main_components = component_weights.groupBy("leader").agg(
            max_by("root", "weight").alias("main_root"),
            F.max("weight").alias("main"),
            (F.sum("weight") - F.max("weight")).alias("loose"),
        )
        main_components = self._work.store(
            main_components.filter(col("loose") > 0), "mains"
        )

        is_main = col("root") == col("main_root")
        n_non_main = self._parts_for("loose")
        n_main = self._parts_for("main")
        partition = when(is_main, n_non_main + _node_partition(n_main)).otherwise(
            _node_partition(n_non_main)
        )
        paired_partitions = sequence(
            lit(0), when(is_main, n_non_main).otherwise(n_non_main + n_main) - 1
        )

        def get_tile_id(other: Column) -> Column:
            return least(partition, other) * (n_non_main + n_main) + greatest(
                partition, other
            )

        return members.join(main_components, "leader").withColumn(
            "tiles", transform(paired_partitions, get_tile_id)
        )

    def _verify(
        self, members: DataFrame, verify_tile: Callable[[Tile], Columns], schema: str
    ) -> DataFrame:
        """Replicate each member's set to its ``tiles`` and apply ``verify_tile`` to every tile."""
        percent = self._join.percent
        output_schema = arrow_schema(schema)
        shingle_sets = self.candidates.select(col("row").alias("node"), "shingles")
        tile_columns = ("leader", "node", "root", "rarity", "signatures", "shingles")
        return (
            members.join(shingle_sets, "node")
            .select(*tile_columns, explode("tiles").alias("tile"))
            .groupBy("leader", "tile")
            .applyInArrow(
                lambda table: pa.table(
                    verify_tile(Tile(table, percent)), output_schema
                ),
                schema,
            )
        )

    def _parts_for(self, weight_column: str) -> Column:
        return ceil(col(weight_column) / self._join.tile_shingles)


def _node_partition(n_partitions: Column) -> Column:
    return pmod(xxhash64("node"), n_partitions)


def _build_set_records(
    block: Block, lookup_counts: Lookup, words: int, scheme: PrefixFilterScheme
) -> Columns:
    """Build one record per document, storing the set and signatures only for match candidates."""
    offsets, hashes = _shingle_sets(block, words)
    counts = lookup_counts(hashes)
    column_names = ("digest", "rarity", "signatures", "reaches", "shingles")
    columns = {name: [None] * len(block.doc_ids) for name in column_names}
    for index in range(len(block.doc_ids)):
        doc_slice = slice(offsets[index], offsets[index + 1])
        signatures, max_match_sizes = scheme.signatures(
            hashes[doc_slice], counts[doc_slice]
        )
        if len(signatures):
            packed = hashes[doc_slice].astype("<u8").tobytes()
            rarity = np.mean(1 / counts[doc_slice])
            values = (
                xxhash.xxh3_128_digest(packed),
                rarity,
                signatures,
                max_match_sizes,
                packed,
            )
            for name, value in zip(column_names, values, strict=True):
                columns[name][index] = value
    sizes = np.diff(offsets)
    return {
        "doc_id": block.doc_ids,
        "text_key": block.text_keys,
        "n_shingles": sizes,
        **columns,
    }


def _shingle_sets(block: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and the sorted, distinct shingle hashes of each document in a block."""
    sorted_hashes = map(np.sort, shingles(block.words, block.offsets, words))
    shingle_sets = [
        np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))
        for hashes in sorted_hashes
    ]
    return lengths_to_offsets([len(hashes) for hashes in shingle_sets]), np.concatenate(
        shingle_sets
    )
