"""Ready-made jobs over a folder of tables: (spark, folder) to a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrscope.llm import (
    bitpack, chat, decontaminate, language, manifest, near_duplicates, nearest, packing, prefix_trie, secret_scan,
    sharding, toxicity, urls,
)
from cdrscope.session import fresh_folder
from cdrscope.sources.tables import read_table

#: Example policy for page URLs.
URL_RULES = {
    "org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
    "com/fr/": "allow", "com/de/": "block",
}


def token_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token ids, read them back and check-sum each document's."""
    path = fresh_folder(spark, "token-blocks")
    bitpack.write_token_blocks(read_table(spark, folder, "documents"), path)
    return bitpack.read_token_blocks(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Format conversations and read turns and trained texts back from the result."""
    turns = conversations.select(
        "conv_id", "turn", "role", chat.text_part(F.coalesce("text", F.lit(""))).alias("parts"))
    read = chat.format_chats(turns).select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        F.array_join(chat.loss_texts(F.col("formatted"), F.col("loss_spans")), "").alias("loss"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["content"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4096 ids; one row per piece with its checksum."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), similarity=85)


def held_out() -> Column:
    """True for the third of all documents that language prototypes never see."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    prototypes = language.learn_prototypes(documents.where(~held_out()))
    return language.identify_languages(documents, prototypes).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one, by inner product of 1/256 steps."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = read_table(spark, folder, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return nearest.nearest_by_product(vectors.where("vec_id % 50 = 0"), vectors)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts, all spans, and a digest of the spans from plain patterns."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    text = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(text(plain), 256).alias("base_sha256"), text("spans").alias("spans"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item or an edited copy of one."""
    return decontaminate.find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 8 shards of near equal bytes, equal texts together."""
    return sharding.shard_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every opening that conversations share, or have alone, with its place in the trie of openings."""
    trie = prefix_trie.build_trie(turns, conversations)
    ends = prefix_trie.digest_ends(trie.ends)
    return trie.nodes.join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_chars").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


#: What a document's leaf in the manifest covers.
DOCUMENT_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def verified_documents(documents: DataFrame, received: dict[str, Column]) -> DataFrame:
    """Check documents as received against a manifest of the originals.

    ``received`` has an expression over the original row for each column that
    may have changed on the way.
    """
    rows = documents.select(
        "doc_id", "lang", manifest.leaf_digest([F.col(c) for c in DOCUMENT_COLUMNS]).alias("leaf"),
        manifest.leaf_digest([received.get(c, F.col(c)) for c in DOCUMENT_COLUMNS]).alias("arrived"))
    proofs = manifest.prove(manifest.build_manifest(rows, "lang", "doc_id"))
    folded = manifest.folded_root(F.col("arrived"), F.col("position"), F.col("path"))
    return proofs.select(
        "doc_id", "leaf", F.col("top").alias("subroot"), "root",
        F.sha2(F.array_join("path", ""), 256).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held)
    model = toxicity.learn_toxicity(documents, labels)
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
