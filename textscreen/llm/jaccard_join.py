"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

Under any global ordering of shingles, two similar sets share a shingle in their prefixes (their
first few elements). A candidate pair must pass this filter under every ordering before it is
verified; see Rong et al., "Efficient and Scalable Processing of String Similarity Join" (2013).
The steps are:

1. Group exact duplicates into equivalence classes, and filter out documents that cannot match.
2. Sort the remaining sets by ascending shingle frequency to keep boilerplate out of the prefixes.
3. Pick one document per prefix shingle as its hub (the blocking key), and assign each document to
   the hubs of its prefix. Any two similar documents then share a hub, without enumerating pairs.
4. Partition each hub's documents into tiles of bounded size. Within a tile, intersect the prefix
   filters of all orderings and verify the remaining candidate pairs.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from textscreen.llm.components import connected_components
from textscreen.llm.shingles import Similarity
from textscreen.llm.tiles import MERGES_SCHEMA, PAIRS_SCHEMA, Tile
from textscreen.llm.wide_rows import join_wide
from textscreen.operators.lookups import broadcast_if_small, join_salted, join_skewed
from textscreen.sources.storage import materialize

# Minimum weight of a set within a tile, which bounds the number of sets per tile.
MIN_SET_WEIGHT = 256


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the greatest text. Rows with null ids are all kept."""
    counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = materialize(counts.filter(col("count") > 1).select("doc_id"))
    if duplicate_ids.isEmpty():
        return docs
    rows = docs.select("doc_id", struct("*").alias("row"))
    ids = broadcast_if_small(duplicate_ids)
    max_row = max_by("row", struct("row.text", to_json("row"))).alias("row")
    deduplicated = rows.join(ids, "doc_id", "left_semi").groupBy("doc_id").agg(max_row)
    return rows.join(ids, "doc_id", "left_anti").union(deduplicated).select("row.*")


@dataclass(frozen=True)
class JaccardJoin:
    """Matches rows of ``docs`` (integer ``doc_id``, ``text``) that meet the ``similarity``.

    Candidates are filtered under ``n_orders`` global orderings: one by ascending frequency and the
    rest by hash. Each task verifies two tiles of about ``tile_shingles`` shingles at a time.
    Neither setting affects the results.

    Texts are never truncated. A null text or one without words has an empty shingle set and matches
    nothing, not even an identical text. The threshold is inclusive. Rows that share an id are
    treated as one document, using the greatest text. Rows with a null id are excluded. Other
    columns are ignored, and empty input gives empty results.
    """

    docs: DataFrame
    similarity: Similarity = Similarity()
    n_orders: int = 3
    tile_shingles: int = 1 << 18

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` for each document.

        ``component_id`` is the smallest id in the connected component, and ``class_id`` is the
        smallest id with identical text. Cost is linear in the size of a near-duplicate cluster:
        the first pass compares each document only within its best hub, which connects most of the
        cluster. The second checks only pairs that share a hub but are in different components.
        """
        first_pass = connected_components(
            self._verified(self._best_hub_tiles(), Tile.merges, MERGES_SCHEMA)
        )
        labelled = self._seats.join(
            first_pass.toDF("doc_id", "root"), "doc_id", "left"
        ).select(*self._seats.columns, coalesce("root", "doc_id").alias("label"))
        second_pass = self._verified(
            self._tile_pairs(_find_unresolved_memberships(labelled)),
            Tile.merges,
            MERGES_SCHEMA,
        )
        roots = connected_components(first_pass.union(second_pass)).toDF(
            "class_id", "root"
        )
        sizes = self._members.selectExpr("doc_id AS class_id", "n_copies")
        class_roots = materialize(roots.join(sizes, "class_id"))
        return join_skewed(
            self.classes(), class_roots, ["class_id"], "n_copies", "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(root, class_id) AS component_id",
            "class_id",
        )

    def pairs(self) -> DataFrame:
        """Return all matching class pairs: ``left_id < right_id``, ``n_common`` and ``n_union``.

        Output is quadratic in the size of a near-duplicate cluster; ``components`` avoids this.
        """
        memberships = self._seats.withColumn("settled", lit(False))
        return self._verified(
            self._tile_pairs(memberships), Tile.pairs, PAIRS_SCHEMA
        ).distinct()

    def classes(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and the ``class_id`` ``pairs`` uses."""
        return self._members.select("doc_id", "n_shingles", "class_id")

    def link_counts(self) -> DataFrame:
        """Return each document's ``doc_id``, ``class_id`` and ``n_links`` (matching documents).

        Exact duplicates are counted from class sizes, so this costs the same as ``pairs``.
        """
        size = coalesce(when(col("n_shingles") > 0, col("n_copies")), lit(1))
        sizes = self._members.filter("doc_id = class_id").select(
            "class_id", size.alias("size")
        )
        pairs = materialize(self.pairs().select("left_id", "right_id"))
        edges = pairs.union(pairs.select("right_id", "left_id")).toDF(
            "own_id", "class_id"
        )
        degrees = edges.groupBy("class_id").count()
        duplicate_classes = materialize(
            sizes.filter("size > 1").join(degrees, "class_id")
        )
        cross_class_counts = (
            join_skewed(edges, duplicate_classes, ["class_id"], "count", "left")
            .groupBy(col("own_id").alias("class_id"))
            .agg(F.sum(coalesce("size", lit(1))).alias("n_outside"))
        )
        linked_classes = materialize(
            sizes.join(cross_class_counts, "class_id", "left")
            .withColumn("n_links", col("size") - 1 + zeroifnull("n_outside"))
            .filter("n_links > 0")
        )
        return join_skewed(
            self.classes(), linked_classes, ["class_id"], "size", "left"
        ).select("doc_id", "class_id", zeroifnull("n_links").alias("n_links"))

    def deduplicated(self) -> DataFrame:
        """Return the row with the smallest id in each component, plus all rows with null ids."""
        duplicate_ids = (
            self.components()
            .filter(col("doc_id") != col("component_id"))
            .select("doc_id")
        )
        rows = self._documents.select("doc_id", struct("*").alias("row"))
        return join_wide(
            rows, materialize(duplicate_ids), ["doc_id"], "left_anti"
        ).select("row.*")

    @cached_property
    def _documents(self) -> DataFrame:
        return deduplicate_by_id(self.docs)

    @cached_property
    def _texts(self) -> DataFrame:
        docs_with_id = self._documents.filter(col("doc_id").isNotNull())
        return docs_with_id.select(col("doc_id").cast("bigint").alias("doc_id"), "text")

    @cached_property
    def _members(self) -> DataFrame:
        """Each document's ``n_shingles``, ``class_id``, nullable ``n_copies`` and ``may_link``."""
        text = coalesce("text", lit(""))
        digest = unhex(sha2(text, 256)).alias("content")
        size = octet_length(text).alias("n")
        digests = materialize(self._texts.select("doc_id", digest, size))
        duplicates = materialize(
            digests.groupBy("content")
            .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies"))
            .filter(col("n_copies") > 1)
        )
        prefiltered = self.similarity.sieve(
            self._texts, digests.agg(F.sum("n")).first()[0] or 0
        )
        class_id = coalesce(when(col("n_shingles") > 0, col("first_id")), "doc_id")
        return materialize(
            join_skewed(digests, duplicates, ["content"], "n_copies", "left")
            .select("doc_id", "first_id", "n_copies")
            .join(prefiltered, "doc_id")
            .select(
                "doc_id",
                "n_shingles",
                class_id.alias("class_id"),
                "n_copies",
                "may_link",
            )
        )

    @cached_property
    def _sets(self) -> DataFrame:
        """Candidate classes with their ``shared`` shingles, sorted by ascending frequency.

        The first ``n_prefix`` are in the prefix; unique shingles account for the rest of it.
        """
        candidates = self._members.filter(
            col("may_link") & (col("doc_id") == col("class_id"))
        )
        shingle_sets = materialize(
            join_wide(self._texts, candidates.select("doc_id"), ["doc_id"]).select(
                "doc_id", self.similarity.shingles("text").alias("shingles")
            )
        )
        postings = shingle_sets.select("doc_id", explode("shingles").alias("shingle"))
        frequencies = postings.groupBy("shingle").count().filter(col("count") > 1)
        rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
        n_unshared = (col("n_shingles") - F.size("shared")).cast("int")
        return materialize(
            join_salted(postings, frequencies, ["shingle"], "count")
            .groupBy("doc_id")
            .agg(rarest_first.alias("shared"))
            .join(candidates.select("doc_id", "n_shingles").hint("merge"), "doc_id")
            .withColumn(
                "n_prefix", self.similarity.slack_column("n_shingles") + 1 - n_unshared
            )
            .filter(col("n_prefix") > 0)
        )

    @cached_property
    def _seats(self) -> DataFrame:
        """Hub memberships: one row per ``doc_id`` and ``hub`` of its prefix, with its ``weight``.

        A shingle's hub is the document with the lowest fraction of unshared shingles (``oddity``).
        In a near-duplicate cluster, this is the document closest to the original.
        """
        postings = self._sets.select(
            "doc_id",
            greatest(F.size("shared"), lit(MIN_SET_WEIGHT)).alias("weight"),
            (1 - F.size("shared") / col("n_shingles")).cast("float").alias("oddity"),
            explode(F.slice("shared", 1, col("n_prefix"))).alias("shingle"),
        )
        best_hub = F.min(struct("oddity", col("doc_id").alias("hub"))).alias("best")
        hubs = postings.groupBy("shingle").agg(best_hub, F.count("*").alias("count"))
        memberships = join_salted(
            postings.drop("oddity"), hubs.filter(col("count") > 1), ["shingle"], "count"
        )
        return materialize(memberships.select("best.*", "doc_id", "weight").distinct())

    def _n_tiles(self, weight: Column) -> Column:
        return least(ceil(F.sum(weight) / self.tile_shingles), F.count(weight))

    def _best_hub_tiles(self) -> DataFrame:
        """Assign each document to one tile of its best hub, replicating the hub to every tile."""
        best_hub = F.min(struct("oddity", "hub"))["hub"].alias("hub")
        memberships = materialize(
            self._seats.groupBy("doc_id", "weight")
            .agg(best_hub)
            .filter("doc_id != hub")
        )
        sizes = materialize(
            memberships.groupBy("hub").agg(
                self._n_tiles(col("weight")).alias("n_tiles"),
                F.count("*").alias("count"),
            )
        )
        member_rows = join_skewed(memberships, sizes, ["hub"], "count").select(
            "hub", _assign_tile(col("n_tiles")).alias("tile"), "doc_id"
        )
        hub_rows = sizes.select(
            "hub", explode(_range(col("n_tiles"))), col("hub").alias("id")
        )
        return member_rows.union(hub_rows).withColumns(
            {"side": lit(0), "label": col("doc_id")}
        )

    def _tile_pairs(self, memberships: DataFrame) -> DataFrame:
        """Generate all tile pairs within each hub, skipping those where both are ``settled``."""
        is_settled = col("settled")
        weight = col("weight")
        sizes = materialize(
            memberships.groupBy("hub").agg(
                self._n_tiles(when(~is_settled, weight)).alias("n_open"),
                self._n_tiles(when(is_settled, weight)).alias("n_settled"),
                F.count("*").alias("count"),
            )
        )
        n_open = col("n_open")
        n_settled = col("n_settled")
        side = when(is_settled, n_open + _assign_tile(n_settled)).otherwise(
            _assign_tile(n_open)
        )
        n_partners = when(is_settled, n_open).otherwise(n_open + n_settled)
        return (
            join_skewed(memberships, sizes, ["hub"], "count")
            .withColumn("side", side)
            .withColumn("partner", explode(_range(n_partners)))
            .withColumn("tile", sort_array(array("side", "partner")))
            .drop(
                "oddity", "weight", "settled", "n_open", "n_settled", "count", "partner"
            )
        )

    def _verified(
        self, memberships: DataFrame, verify_fn: Callable[[Tile], pa.Table], schema: str
    ) -> DataFrame:
        similarity = self.similarity
        n_orders = self.n_orders
        return (
            self._sets.drop("n_prefix")
            .join(broadcast_if_small(materialize(memberships)), "doc_id")
            .groupBy("hub", "tile")
            .applyInArrow(
                lambda rows: verify_fn(Tile(rows, similarity, n_orders)), schema
            )
        )


def _range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _assign_tile(n_tiles: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_tiles)


def _find_unresolved_memberships(memberships: DataFrame) -> DataFrame:
    """Return memberships of hubs with multiple labels, marking the most frequent as ``settled``."""
    memberships = materialize(memberships)
    unresolved_hubs = materialize(
        memberships.groupBy("hub", "label")
        .count()
        .groupBy("hub")
        .agg(
            F.max(struct("count", "label")).alias("main"),
            F.sum("count").alias("n_seats"),
        )
        .filter(col("main.count") < col("n_seats"))
        .select("hub", "n_seats", col("main.label").alias("main"))
    )
    return join_skewed(memberships, unresolved_hubs, ["hub"], "n_seats").select(
        *memberships.columns, (col("label") == col("main")).alias("settled")
    )
