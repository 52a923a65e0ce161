"""Jobs that run the operators over the tables of a text corpus.

Each job takes the session and a folder with one Parquet table per name
(``documents``, ``labels``, ``benchmark``, ``pages``) and returns one row per
document or page.  Texts come back as counts and digests, which makes results
of different runs easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylake.llm import chat, decontaminate, linededup, mixing, quality, rules, simhash, toxicity, urls, vectors, warc
from supplylake.session import scratch_folder, scratch_table
from supplylake.sources.tables import read_table

CERTAIN = 0.7  # the score from which a label is predicted

URL_RULES = (
    urls.UrlRule(True, "org", "/"),
    urls.UrlRule(False, "example.org", "/es/"),
    urls.UrlRule(False, "example.org", "/en/1"),
    urls.UrlRule(True, "com", "/fr/"),
    urls.UrlRule(False, "com", "/de/"),
)


def fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def web_archive_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC files and read every record back through the index."""
    folder = scratch_folder(spark, "web-archive") + "/archive"
    warc.write_archive(read_table(spark, root, "pages"), folder)
    return warc.read_archive(spark, folder).drop("payload").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def quality_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by a model that never saw the labels of a quarter of them."""
    documents = read_table(spark, root, "documents")
    described = scratch_table(quality.describe(documents, quality.word_vectors(documents)), "descriptions")
    network = quality.train_quality(described, read_table(spark, root, "labels").where(fold(4) != 2))
    score = quality.quality_score(F.col("description"), network)
    return _predicted(described.select("doc_id", (fold(4) == 2).alias("held_out"), score.alias("score")))


def toxicity_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of a third of them."""
    documents = read_table(spark, root, "documents")
    score = toxicity.toxicity_score(F.col("text"), _toxicity_model(documents, read_table(spark, root, "labels")))
    return _predicted(documents.select("doc_id", (fold(3) == 1).alias("held_out"), score.alias("score")))


def _toxicity_model(documents: DataFrame, labels: DataFrame) -> DataFrame:
    return scratch_table(toxicity.train_toxicity(documents, labels.where(fold(3) != 1)), "toxicity-model")


def _predicted(scored: DataFrame) -> DataFrame:
    return scored.withColumn("predicted", (F.col("score") >= CERTAIN).cast("int"))


def shared_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses because other documents hold them, and a digest of the rest."""
    kept = linededup.drop_shared_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return kept.select("document.doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def benchmark_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = decontaminate.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as chats and read turns and trained text back from them."""
    chats = chat.format_chats(chat.reply_chains(conversations))
    text = F.col("chat")
    read = chats.select("tree_id", "chat", chat.parse_chat(text).alias("turns"), chat.loss_text(text, F.col("loss_spans")).alias("loss"))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("chat").cast("long").alias("formatted_chars"),
    )


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether the fixed and the learned rules keep it."""
    statistics = scratch_table(rules.text_statistics(read_table(spark, root, "documents")), "text-statistics")
    learned = rules.learn_rules(statistics, read_table(spark, root, "labels"))
    failed = rules.fails_base()
    return statistics.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & rules.reject(learned).isNull()).alias("kept"),
        rules.reject(learned).alias("rejecting_rule"),
    )


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    mixed = mixing.mix_sources(read_table(spark, root, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def url_verdicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL and the standing of its host."""
    return urls.judge_urls(read_table(spark, root, "pages"), URL_RULES)


def near_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Near copies of every embedding, and which one of each group to keep."""
    found = vectors.near_vectors(read_table(spark, root, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def reject_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without those predicted to be toxic."""
    model = _toxicity_model(docs, read_table(spark, root, "labels"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < CERTAIN)


def strip_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with lines that many of them hold left in one only; a text that loses lines gets a new ``n_chars``."""
    kept = linededup.drop_shared_lines(docs)
    chars = F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("document.n_chars"))
    new = {"text": F.col("text"), "n_chars": chars.alias("n_chars")}
    return kept.select(*[new.get(name, F.col("document")[name].alias(name)) for name in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the least id.

    A document without an id stays only if no other in its group has one; of
    several such documents one stays.  Rows that repeat both id and text of the
    document that stays are kept with it.
    """
    missing = F.col("doc_id").isNull()
    key = F.struct(missing.alias("missing"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text"))
    found = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"))
    spare = scratch_table(found.where("doc_id <> component_id").select(F.col("doc_id").alias("spare_document")).distinct(), "spare-documents")
    kept = docs.join(spare, key == F.col("spare_document"), "left_anti").select(*docs.columns)
    return kept.where(~missing).union(kept.where(missing).dropDuplicates(["text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without those that hold a passage of a benchmark item.

    Each row is judged by its own text, also if its id is missing or repeated.
    """
    key = F.xxhash64("doc_id", "text")
    found = decontaminate.find_passages(docs.select(key.alias("doc_id"), "text"), read_table(spark, root, "benchmark"))
    hit = found.where(F.size("spans") > 0).select(F.col("doc_id").alias("hit_document")).distinct()
    return docs.join(hit, key == F.col("hit_document"), "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` as often as the mix takes them: one row per copy, numbered by ``copy`` (which replaces such a column)."""
    copies = mixing.mix_sources(docs).groupBy(F.col("document").alias("of_document"), F.col("source").alias("of_source"))
    taken = copies.agg(F.max("copies").alias("times")).where("times > 0")
    same = (mixing.document_key() == F.col("of_document")) & docs["source"].eqNullSafe(F.col("of_source"))
    columns = [docs[c] for c in docs.columns if c != "copy"]
    return docs.join(taken, same).select(*columns, F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
