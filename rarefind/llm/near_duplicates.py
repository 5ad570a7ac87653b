"""Cluster exact and near-duplicate documents using weighted MinHash over TF-IDF shingles.

Identical texts are deduplicated first, so a text with a million copies is counted, hashed and
compared only once. Shingle frequencies are exact counts over all distinct texts. A duplicate class
is a connected component of the verified pairs, so two members may be similar only transitively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefind.llm.bucket_links import find_verified_pairs
from rarefind.llm.components import connected_components
from rarefind.llm.documents import (
    text_digest,
    text_or_empty,
    unwrap_documents,
    wrap_documents,
)
from rarefind.llm.signatures import MinHashSigner
from rarefind.llm.weighted_minhash import MinHashParams
from rarefind.operators.joins import lookup_join
from rarefind.runtime import broadcast_if_fits, distribute_package
from rarefind.sources.workspace import Workspace


def mark_near_duplicates(
    docs: DataFrame, params: MinHashParams = MinHashParams()
) -> DataFrame:
    """Add ``class_id``, the smallest id in each document's duplicate class, and a ``kept`` flag.

    Null, empty and blank texts form one class. A null id represents a class only if the class has
    no non-null id. Identical rows are all marked the same way.
    """
    rows = _with_duplicate_classes(docs, params)
    class_id = F.coalesce("class_id", "doc.doc_id")
    return unwrap_documents(rows, {"class_id": class_id, "kept": F.col("kept")})


def drop_near_duplicates(
    docs: DataFrame, params: MinHashParams = MinHashParams()
) -> DataFrame:
    """Keep the row with the smallest id in each duplicate class, with its columns unchanged.

    Exactly one row is returned per class, even if that row is repeated in the input.
    """
    rows = _with_duplicate_classes(docs, params)
    singletons = rows.filter(F.col("leading_text").isNull())
    representatives = rows.filter(F.col("leading_text") & F.col("kept")).dropDuplicates(
        ["digest"]
    )
    return unwrap_documents(singletons.unionByName(representatives))


def _with_duplicate_classes(docs: DataFrame, params: MinHashParams) -> DataFrame:
    rows = wrap_documents(docs, digest=text_digest("text"))
    rows = lookup_join(
        rows, _find_duplicate_classes(docs, params), ["digest"], "doc.doc_id", "left"
    )
    is_representative = F.col("leading_text") & F.col("doc.doc_id").eqNullSafe(
        F.col("class_id")
    )
    return rows.withColumn("kept", F.col("leading_text").isNull() | is_representative)


def _find_duplicate_classes(docs: DataFrame, params: MinHashParams) -> DataFrame:
    """Return ``digest``, ``class_id`` and ``leading_text`` for each text in a multi-row class.

    ``leading_text`` is true for the text of the class representative.
    """
    distribute_package(docs.sparkSession)
    with Workspace(docs.sparkSession, "duplicate-classes") as workspace:
        texts = workspace.step(_deduplicate_texts(docs))
        signer = MinHashSigner.for_texts(texts, params)
        signatures = signer.signatures(texts, workspace)

        def compute_vectors(text_ids: DataFrame) -> DataFrame:
            return signer.vectors(
                texts.join(text_ids, "text_no"), signatures.join(text_ids, "text_no")
            )

        verified_pairs = find_verified_pairs(
            signatures, compute_vectors, params.threshold, workspace
        )
        components = connected_components(verified_pairs, workspace).withColumnRenamed(
            "node", "text_no"
        )
        class_members = (
            texts.join(broadcast_if_fits(components), "text_no", "left")
            .filter(F.col("component").isNotNull() | (F.col("copies") > 1))
            .select(
                "digest",
                "first_id",
                F.coalesce("component", "text_no").alias("component"),
            )
        )
        sort_key = F.struct(
            F.isnull("first_id").alias("nameless"), "first_id", "digest"
        )
        representatives = workspace.step(
            class_members.groupBy("component").agg(F.min(sort_key).alias("leader"))
        )
        return workspace.result(
            lookup_join(class_members, representatives, ["component"], "digest").select(
                "digest",
                F.col("leader.first_id").alias("class_id"),
                (F.col("leader.digest") == F.col("digest")).alias("leading_text"),
            )
        )


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return one row per distinct text, with its smallest document id and number of copies.

    The surrogate key ``text_no`` is stable only once the result is materialised. The duplicate
    classes do not depend on its value.
    """
    return (
        docs.groupBy(text_or_empty().alias("text"))
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .select(
            F.monotonically_increasing_id().alias("text_no"),
            text_digest("text").alias("digest"),
            "first_id",
            "copies",
            F.octet_length("text").alias("n_bytes"),
            F.make_valid_utf8("text").alias("text"),
        )
    )
