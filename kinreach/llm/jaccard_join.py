"""Exact Jaccard similarity self-join over word shingles, using PartEnum signatures.

A document's shingle set holds its distinct word 5-grams, with A-Z lower-cased, as 64-bit hashes. A shorter text is a
single shingle. Null texts and texts without words have an empty set and match nothing, not even their duplicates.
The similarity threshold is inclusive.

Rows are identified by doc_id and text: rows with the same id but different texts are separate documents, and rows
that agree on both get the same result. Null doc_ids sort last.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnull,
    least,
    nvl,
    row_number,
    struct,
    when,
)

from kinreach.llm.frames import private_name, row_key, stored, with_struct_fields
from kinreach.llm.partenum import PartEnum
from kinreach.llm.set_links import (
    BLOCK_SHINGLES,
    find_similar_pairs,
    find_spanning_edges,
)
from kinreach.llm.shingle_sets import SHARD_BYTES, build_signature_sets, text_digest
from kinreach.operators.components import find_connected_components
from kinreach.operators.joins import skew_join


@dataclass(frozen=True)
class JaccardJoin:
    """Near-duplicate detection by exact Jaccard similarity.

    ``shard_bytes`` and ``block_shingles`` limit how much data a worker computes signatures for and compares at once.
    They do not affect results.
    """

    shingle_words: int = 5
    scheme: PartEnum = PartEnum(percent=80)
    shard_bytes: int = SHARD_BYTES
    block_shingles: int = BLOCK_SHINGLES

    def components(self, docs: DataFrame) -> DataFrame:
        """Add ``n_shingles`` and ``component_id``, the minimum doc_id in the document's connected component."""
        key_col = private_name("key")
        result_col = private_name("found")
        labels_df = self._labels(docs).select(
            col("key").alias(key_col),
            struct("n_shingles", "component_id").alias(result_col),
        )
        return with_struct_fields(
            docs.withColumn(key_col, row_key()).join(labels_df, key_col),
            col(result_col),
        ).drop(key_col, result_col)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per connected component, the one with the minimum doc_id."""
        key_col = private_name("key")
        row_num_col = private_name("copy")
        canonical_keys_df = (
            self._labels(docs).filter("is_first").select(col("key").alias(key_col))
        )
        canonical_df = docs.withColumn(key_col, row_key()).join(
            canonical_keys_df, key_col, "left_semi"
        )
        ranked_df = canonical_df.withColumn(
            row_num_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
        )
        return ranked_df.filter(col(row_num_col) == 1).drop(key_col, row_num_col)

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct texts, and the mapping from documents to texts.

        A text is identified by ``class_id``, the minimum doc_id with that text. The first DataFrame has ``class_id``
        <= ``other_class_id`` and their ``similarity``. The second has ``doc_id`` and ``class_id``.
        """
        sets_df = build_signature_sets(
            docs, self.scheme, self.shingle_words, self.shard_bytes
        )
        members_df = _distinct_doc_digests(docs)
        classes_df = members_df.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
        classes_df = stored(
            classes_df.join(sets_df.select("digest", "node", "n_shingles"), "digest")
        )
        pairs_df = find_similar_pairs(sets_df, self.scheme, self.block_shingles)
        for side in ("high", "low"):
            side_df = classes_df.select("node", "class_id", "n_shingles").toDF(
                side, f"{side}_id", f"{side}_size"
            )
            pairs_df = pairs_df.join(side_df, side)
        pairs_df = pairs_df.select(
            least("high_id", "low_id").alias("class_id"),
            greatest("high_id", "low_id").alias("other_class_id"),
            (
                col("overlap") / (col("high_size") + col("low_size") - col("overlap"))
            ).alias("similarity"),
        )
        class_id = when(col("n_shingles") > 0, col("class_id")).otherwise(col("doc_id"))
        return pairs_df, skew_join(members_df, classes_df, ["digest"]).select(
            "doc_id", class_id.alias("class_id")
        )

    def _labels(self, docs: DataFrame) -> DataFrame:
        """Return each row key's shingle count, component id, and whether it is the canonical row (``is_first``)."""
        sets_df = build_signature_sets(
            docs, self.scheme, self.shingle_words, self.shard_bytes
        )
        roots_df = find_connected_components(
            find_spanning_edges(sets_df, self.scheme, self.block_shingles)
        )
        digest_roots_df = sets_df.join(roots_df, "node", "left").select(
            "digest", "n_shingles", nvl("root", "node").alias("root")
        )
        members_df = stored(
            skew_join(_distinct_doc_digests(docs), digest_roots_df, ["digest"])
        )
        sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "key")
        canonical_df = members_df.groupBy("root").agg(F.min(sort_key).alias("first"))
        canonical = when(col("n_shingles") > 0, col("first")).otherwise(sort_key)
        return skew_join(members_df, canonical_df, ["root"]).select(
            "key",
            "n_shingles",
            canonical["doc_id"].alias("component_id"),
            (canonical["key"] == col("key")).alias("is_first"),
        )


def _distinct_doc_digests(docs: DataFrame) -> DataFrame:
    return docs.select(row_key().alias("key"), "doc_id", text_digest()).distinct()
