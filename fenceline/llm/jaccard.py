"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). With shingles
sorted rarest first, similar sets share at least one prefix shingle. Joining on those shingles and applying the
length and positional filters produces candidates. Each distinct pair is then suffix-filtered and verified once.

Two optimizations avoid quadratic cost on large duplicate clusters. First, identical sets are collapsed into one
equivalence class, identified by its minimum ID. Second, when computing components, each class is initially compared
with only one pivot per prefix shingle. Classes connected this way need no further comparison, so the full join
only runs across different components.

Text is split on ASCII whitespace and only A to Z are lowercased. Shingles are compared by their 56-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    min_by,
    struct,
    xxhash64,
)

from fenceline.functions.columns import column, quote_identifier
from fenceline.llm.components import connected_components
from fenceline.llm.shingles import CHUNK_BYTES, build_shingle_sets
from fenceline.llm.tasks import Batches, map_batches, sanitize_text
from fenceline.operators.joins import join_many_to_one
from fenceline.sources.workspace import Materializer, intermediate_tables, materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``."""

    width: int = 5
    threshold: float = 0.75

    def __post_init__(self):
        if self.width < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, which avoids rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000)


def find_near_duplicate_components(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` (integer key), ``n_shingles`` and ``component_id`` (minimum key in its component).

    Null texts and texts without words have no shingles and match nothing. A text shorter than the shingle width
    forms a single shingle. Texts are never truncated. Rows that share a key form one node with the union of their
    edges. Rows with a null key match nothing and have a null component. Other columns are ignored, and an empty
    input produces no rows.
    """
    with intermediate_tables(df.sparkSession) as store:
        join = _PrefixJoin(df, key, text, similarity, chunk_bytes, store)
        pivot_pairs = store(join.pivot_pairs())
        components = connected_components(
            join.verify(pivot_pairs).select("one", "other"), store
        )

        postings = store(_with_component(join.postings, components))
        remaining_pairs = store(
            join.pairs_across(postings).join(pivot_pairs, ["one", "other"], "left_anti")
        )
        if not remaining_pairs.isEmpty():
            components = connected_components(
                join.verify(remaining_pairs).select("one", "other").union(components),
                store,
            )

        if join.shared_keys().count():
            edges = join.members.join(join.shared_keys(), "doc_id").select(
                "node", "least"
            )
            components = connected_components(edges.union(components), store)
        members = _with_component(join.members, components)
        return materialize(
            members.selectExpr(
                "doc_id", "size AS n_shingles", "component AS component_id"
            )
        )


def find_similar_pairs(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of equivalence classes (``one``, ``other``, ``jaccard``) and each row's ``class_id``.

    Edge cases are handled as in :func:`find_near_duplicate_components`. Prefer that function for deduplication,
    since the number of pairs returned here is quadratic in the size of a near-duplicate cluster.
    """
    with intermediate_tables(df.sparkSession) as store:
        join = _PrefixJoin(df, key, text, similarity, CHUNK_BYTES, store)
        edges = join.verify(
            store(join.pairs_across(join.postings.withColumn("component", col("node"))))
        )
        return materialize(edges), materialize(
            join.members.selectExpr("doc_id", "node AS class_id")
        )


def drop_near_duplicates(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep one row with the minimum key per component, preserving all columns. Rows with a null key are kept.

    Ties on that key are broken deterministically by a hash of the row's values. Tied rows are partially aggregated
    within each task before the shuffle, so arbitrary key skew is safe.
    """
    components = find_near_duplicate_components(df, key, text, similarity)
    canonical_ids = components.filter("doc_id = component_id").select("doc_id")
    keyed_df = df.select(
        column(key).cast("bigint").alias("doc_id"),
        struct(*map(quote_identifier, df.columns)).alias("row"),
    )
    if canonical_ids.groupBy("doc_id").count().filter("count > 1").count():
        keyed_df = keyed_df.groupBy("doc_id").agg(
            min_by("row", xxhash64(col("row").cast("string"))).alias("row")
        )
    return (
        keyed_df.join(canonical_ids, "doc_id", "left_semi")
        .select("row.*")
        .union(df.filter(column(key).isNull()))
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


class _PrefixJoin:
    """A prefix-filtered similarity join and its materialized intermediate tables.

    ``members`` maps each row to its equivalence class, ``node``. ``sets`` holds the classes that could match another.
    ``postings`` is an inverted index with one row per recurring prefix shingle of each class. Its ``reach`` column
    encodes the positional filter: the size of the largest set that can match if this is the first shared shingle.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        text: str,
        similarity: SimilarityConfig,
        chunk_bytes: int,
        store: Materializer,
    ):
        self.ratio, self.store = similarity.ratio, store
        docs = df.select(
            column(key).cast("bigint").alias("doc_id"),
            sanitize_text(text).alias("text"),
        )
        sets = build_shingle_sets(
            docs, similarity.width, float(self.ratio), chunk_bytes
        )
        sets = store(sets, **{"parquet.enable.dictionary": "false"})

        is_groupable = col("doc_id").isNotNull() & col("fingerprint").isNotNull()
        groupable = sets.filter(is_groupable)
        singletons = sets.filter(~is_groupable).select("doc_id", "size", "doc_id")
        classes = store(
            groupable.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        self.members = store(
            groupable.join(classes, "fingerprint")
            .select("doc_id", "size", "node")
            .union(singletons)
        )
        candidate_sets = sets.filter(col("recurring").isNotNull()).withColumnRenamed(
            "doc_id", "node"
        )
        self.sets = store(
            candidate_sets.join(classes, ["fingerprint", "node"]).dropDuplicates(
                ["fingerprint", "node"]
            )
        )
        prefixes = self._prefixes()
        self.postings = store(prefixes.join(store(self._pivots(prefixes)), "shingle"))

    def _prefixes(self) -> DataFrame:
        numerator, denominator = self.ratio.as_integer_ratio()
        prefix_sql = f"slice(recurring, 1, greatest(0, size(recurring) - ({numerator} * size - 1) div {denominator}))"
        reach_sql = f"({numerator + denominator}L * (recurring - place) - {numerator} * size) div {numerator}"
        exploded_df = self.sets.selectExpr(
            "node",
            "size",
            "size(recurring) AS recurring",
            f"posexplode({prefix_sql}) AS (place, shingle)",
        )
        return exploded_df.selectExpr(
            "shingle", "node", "size", f"{reach_sql} AS reach"
        )

    @staticmethod
    def _pivots(prefixes: DataFrame) -> DataFrame:
        """Pick a pivot for each shingle that can yield candidates: the class with the lowest fraction of rarer shingles."""
        sort_key = struct(
            (col("size") / col("reach")).alias("lateness"), "node", "size", "reach"
        )
        pivots = prefixes.groupBy("shingle").agg(
            F.min(sort_key).alias("pivot"), count("*").alias("classes")
        )
        return pivots.filter("classes > 1 AND pivot.reach >= pivot.size").select(
            "shingle", "pivot"
        )

    def pivot_pairs(self) -> DataFrame:
        return self._distinct_pairs(
            self.postings.filter("node != pivot.node"), col("pivot")
        )

    def pairs_across(self, postings: DataFrame) -> DataFrame:
        """Return all candidate pairs whose ``component`` differs.

        The smaller set of a pair must satisfy ``reach >= size``, which shortens its prefix. Postings are joined to
        per-component aggregates before individual members, so pairs within a component are never generated.
        """
        smaller_side = postings.filter("reach >= size").select(
            "shingle",
            col("component").alias("target"),
            struct("node", "size", "reach").alias("partner"),
        )
        component_bounds = smaller_side.groupBy("shingle", "target").agg(
            F.min("partner.size").alias("least_size"),
            F.max("partner.reach").alias("most_reach"),
        )
        probes = postings.join(component_bounds, "shingle").filter(
            "component != target AND least_size <= reach"
        )
        candidates = probes.filter("size BETWEEN least_size AND most_reach").join(
            smaller_side, ["shingle", "target"]
        )
        return self._distinct_pairs(
            candidates.filter("partner.size <= size"), col("partner")
        )

    def _distinct_pairs(self, candidates: DataFrame, partner: Column) -> DataFrame:
        numerator, denominator = self.ratio.as_integer_ratio()
        size, node = col("size"), col("node")
        length_filter = denominator * least(
            size, partner["size"]
        ) >= numerator * greatest(size, partner["size"])
        positional_filter = (partner["size"] <= col("reach")) & (
            size <= partner["reach"]
        )
        pair_cols = least(node, partner["node"]).alias("one"), greatest(
            node, partner["node"]
        ).alias("other")
        return (
            candidates.filter(length_filter & positional_filter)
            .select(*pair_cols)
            .distinct()
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return pairs that meet the threshold, with their ``jaccard``. Pivots of large clusters are salted for skew."""
        for side in ("one", "other"):
            sets = self.sets.selectExpr(
                f"node AS {side}", f"size AS {side}_size", f"recurring AS {side}_set"
            )
            pairs = join_many_to_one(pairs, sets, side)
        verifier = _PairVerifier(*self.ratio.as_integer_ratio())
        # Materialize the edges; otherwise a downstream Python step needs a second worker process per task.
        return self.store(
            map_batches(pairs, verifier, "one bigint, other bigint, jaccard double")
        )

    def shared_keys(self) -> DataFrame:
        """Return keys whose rows have different shingle sets, with their minimum class ID as ``least``."""
        class_ranges = self.members.groupBy("doc_id").agg(
            F.min("node").alias("least"), F.max("node").alias("greatest")
        )
        return class_ranges.filter("least < greatest")


@dataclass(frozen=True)
class _PairVerifier:
    """Verifies candidate pairs against the Jaccard threshold ``top / bottom``."""

    top: int
    bottom: int

    def __call__(self, batches: Batches) -> Batches:
        for batch in batches:
            sizes = [batch[name].to_numpy() for name in ("one_size", "other_size")]
            sets = [
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("one_set", "other_set")
            ]
            overlaps = np.fromiter(
                map(
                    self._overlap, *sets, *(side_sizes.tolist() for side_sizes in sizes)
                ),
                np.int64,
            )
            jaccard = pa.array(overlaps / (sum(sizes) - overlaps))
            yield batch.select(["one", "other"]).append_column(
                "jaccard", jaccard
            ).filter(overlaps > 0)

    def _overlap(
        self, left: np.ndarray, right: np.ndarray, left_size: int, right_size: int
    ) -> int:
        """Return the number of shared shingles, or 0 if the pair is below the threshold."""
        min_overlap = -(
            -self.top * (left_size + right_size) // (self.top + self.bottom)
        )
        prefix_boundary = min(
            self._last_of_prefix(left, left_size),
            self._last_of_prefix(right, right_size),
        )
        left_split = left.searchsorted(prefix_boundary, "right")
        right_split = right.searchsorted(prefix_boundary, "right")
        overlap = _intersection_size(left[:left_split], right[:right_split])
        if (
            overlap + _overlap_upper_bound(left[left_split:], right[right_split:])
            < min_overlap
        ):
            return 0
        overlap += _intersection_size(left[left_split:], right[right_split:])
        return overlap if overlap >= min_overlap else 0

    def _last_of_prefix(self, recurring_shingles: np.ndarray, size: int) -> int:
        return recurring_shingles[
            max(0, len(recurring_shingles) - 1 - (self.top * size - 1) // self.bottom)
        ]


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return len(np.intersect1d(left, right, assume_unique=True))


def _overlap_upper_bound(left: np.ndarray, right: np.ndarray, depth: int = 2) -> int:
    """Bound the overlap of two sorted sets by recursively splitting both at the median of ``left`` (suffix filter)."""
    if depth == 0 or len(left) == 0 or len(right) == 0:
        return min(len(left), len(right))
    middle = len(left) // 2
    split = right.searchsorted(left[middle])
    return _overlap_upper_bound(
        left[:middle], right[:split], depth - 1
    ) + _overlap_upper_bound(left[middle:], right[split:], depth - 1)
