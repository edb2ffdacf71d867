"""Jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.plans.workspace import new_workspace

from . import exact_dedup, fertility, importance, line_dedup, mixing, near_dedup, packing, secrets, token_files, toxicity, url_filter
from .storage import documents
from .word_encoder import tokenizer_path

#: Ids that end a document, in token files and in packed sequences.
END_ID, PACK_END_ID = 2, 1
#: Hosts, with the start of a path, whose pages are wanted or not; the longest fitting entry decides.
ALLOWED = ["com/", "www.example.com/en/"]
BLOCKED = ["example.com/en/", "net/es/", "net/fr/"]

#: How many hundredths of the documents are drawn for their likeness to the benchmark, and the seed of the draw.
DRAWN_PERCENT, DRAW_SEED = 10, 2024


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, read them back and list where each lies."""
    path = new_workspace(spark, "token-files")
    token_files.write_token_files(documents(spark, tables_dir), path, tokenizer_path(), END_ID)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose sets of 3-word shingles have a similarity of 0.85 or more."""
    return near_dedup.near_duplicate_groups(documents(spark, tables_dir), words=3, percent=85)


def fertility_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents by counts of words and lines and by how well a public vocabulary fits them."""
    return fertility.judge_fertility(documents(spark, tables_dir), fertility.piece_path())


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents for toxicity, with a fifth of the ids kept out of training."""
    docs = documents(spark, tables_dir)
    model = toxicity.train_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), ~held_out())
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def held_out() -> Column:
    """Whether a document is for measuring a model, not for training it."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat or thin out all documents so that small sources weigh more, at the same total length."""
    return mixing.mix_sources(documents(spark, tables_dir))


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and list where each piece lies."""
    packed = packing.pack_documents(documents(spark, tables_dir), tokenizer_path(), PACK_END_ID)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def url_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.filter_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), ALLOWED, BLOCKED)


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the lines that ten or more documents share from all of them."""
    cleaned = line_dedup.drop_repeated_lines(documents(spark, tables_dir), min_docs=10)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find all documents that repeat another's text up to white space."""
    return exact_dedup.exact_duplicates(documents(spark, tables_dir))


def resampling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of all documents, preferring those that resemble the benchmark's texts."""
    target = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return importance.resample(documents(spark, tables_dir), target, DRAWN_PERCENT, DRAW_SEED)


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the secrets in all documents: how many of each known form, and where all of them lie."""
    forms = [form[0] for form in secrets.FORMS]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kinds: list[str]) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(kinds))

    counts = [F.size(of([form])).cast("long").alias(f"n_{form}") for form in forms]
    return secrets.find_secrets(documents(spark, tables_dir)).select(
        "doc_id", *counts, F.sha2(listed(of(forms)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )
