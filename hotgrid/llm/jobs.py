"""Jobs over the documents and embeddings tables: each applies one operator to every whole row and reports its result."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm import (
    decontamination,
    filter_audit,
    fingerprints,
    language,
    language_model,
    mixing,
    near_copies,
    nearest_vectors,
    personal_data,
    secrets,
    sharding,
    toxicity,
    vector_clusters,
)
from hotgrid.session import cut_lineage


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(folds: int) -> Column:
    """The fold of a document by its id's checksum; a null id counts as an empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mixture takes from each document to meet the target of its source."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    planned = mixing.plan_mixture(cut_lineage(docs), size=F.col("size"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash-tree fingerprints of all texts, and how like they are to those of an edited text and of the next text."""
    compared = fingerprints.compare_edits(read_table(spark, tables_dir, "documents"))
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and place of every document when 24 shards share the mixture of sources."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = sharding.assign_shards(cut_lineage(docs), same=F.col("text_crc32"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and whether it is contaminated."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    found = decontamination.find_passages(docs, benchmark, keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("hit_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def link_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near copies that each document belongs to, named by its smallest doc_id."""
    grouped = near_copies.group_near_copies(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return grouped.select("doc_id", "n_shingles", "component_id")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model trained on three quarters of the labelled ones."""
    held_out = fold(4) == 2
    docs = read_table(spark, tables_dir, "documents")
    model = language.train(docs.where(~held_out).select("text", "lang"))
    found = language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model, keep=["doc_id", "held_out"])
    return found.select("doc_id", "held_out", "lang_pred", "score")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likelihood that each document is toxic, by a model trained on four fifths of the labelled ones."""
    held_out = fold(5) == 0
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    labels = read_table(spark, tables_dir, "labels").where(fold(5) != 0).select("doc_id", "toxic")
    scored = toxicity.train(docs.where("not held_out"), labels).score(docs, keep=["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _written(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in each document, counted by form, and where they stand."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    count = {f"n_{k}": F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("bigint") for k in ("assign", "access", "hex")}
    base = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select("doc_id", *(c.alias(n) for n, c in count.items()), F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("secrets")).alias("spans"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in each document, counted by form, and where it stands."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    named = {kind: F.transform(kind, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))) for kind in personal_data.HINTS}
    count = [F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in personal_data.FORMS]
    base = F.concat(*(named[kind] for kind in personal_data.FORMS))
    return found.select("doc_id", *count, F.sha2(_written(base), 256).alias("base_sha256"), _written(F.concat(base, named["other"])).alias("spans"))


def score_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of each document, by a language model trained on four fifths of them."""
    held_out = fold(5) == 1
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = language_model.train(docs.where("not held_out").select("text"))
    return language_model.score(docs, model, keep=["doc_id", "held_out"])


def search_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding, by inner product."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, neighbours=20)


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with its distance, the sums of distances, and a checksum of its centroid."""
    found = vector_clusters.cluster_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    inertia = {row[0]: row[1] for row in found.vectors.groupBy("cluster").agg(F.sum("distance")).collect()}
    checksums = [sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in found.centroids]
    about = F.array(*(F.struct(F.lit(inertia.get(i, 0)).cast("bigint").alias("inertia"), F.lit(c).alias("checksum")) for i, c in enumerate(checksums or [""])))
    own = F.get(about, F.col("cluster"))
    return found.vectors.select(
        "vec_id", "cluster", "distance", own["inertia"].alias("cluster_inertia"), F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
        own["checksum"].alias("centroid_sha256"),
    )


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove in each of their 120 orders, by language."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return filter_audit.audit_filters(docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part")), labels)
