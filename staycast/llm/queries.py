"""Predefined corpus queries. Each takes a SparkSession and a directory of `<table>.parquet` inputs.

Each query applies one operator to a full table and reports on its output, with checksums in place
of texts and token ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.llm.chunk_dedup import deduplicate_passages
from staycast.llm.decontamination import detect_contamination
from staycast.llm.embedding_dedup import find_near_duplicate_vectors
from staycast.llm.html_extraction import extract_text
from staycast.llm.language_id import LanguageModel
from staycast.llm.minhash import MinHash, find_near_duplicates
from staycast.llm.packing import tokenize_into_pieces, assign_pieces_to_sequences
from staycast.llm.resharding import Shards
from staycast.llm.token_files import TokenFiles
from staycast.llm.tokenization import Encoder, get_tokenizer_path
from staycast.llm.transfers import even_capacities
from staycast.operators.sizing import repartition_if_small
from staycast.sources.location import Location
from staycast.sources.scratch import create_scratch_folder

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
N_SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (Location(spark, data_dir) / f"{name}.parquet").read_table()


def addressable_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the documents through token files and return each one's offset, length and CRC."""
    encoder = Encoder(get_tokenizer_path(TOKENIZER), end_id=2)
    files = TokenFiles(create_scratch_folder(spark, "tokens"))
    tokenized = files.write(read_table(spark, data_dir, "documents"), encoder).read()
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def resharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard into eight shards of equal byte size and return each document's shard and slot."""
    table = Location(spark, data_dir) / "documents.parquet"
    old_shards = Shards.adopt(table, create_scratch_folder(spark, "old-shards"))
    capacities = even_capacities(sum(old_shards.sizes().values()), N_SHARDS)
    new_shards = old_shards.reshard(
        capacities, create_scratch_folder(spark, "new-shards")
    )
    return new_shards.read().selectExpr(
        "doc_id",
        "size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages and return each document's text with removal statistics."""
    deduplicated = deduplicate_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn("has_repeats", F.col("removed_bytes") > 0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and format the visible text of each HTML page."""
    pages = repartition_if_small(read_table(spark, data_dir, "pages"))
    return extract_text(pages).select(
        "page_id", "url", "text", F.length("text").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 20% `held_out` from training for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = LanguageModel.fit(documents.filter("NOT held_out"))
    return model.predict(repartition_if_small(documents)).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: words covered and items matched."""
    documents = repartition_if_small(read_table(spark, data_dir, "documents"))
    item_ids = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return detect_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with a Jaccard similarity of at least 0.85 over three-word shingles."""
    documents = repartition_if_small(read_table(spark, data_dir, "documents"))
    return find_near_duplicates(documents, MinHash(shingle_words=3, threshold=0.85))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors with the same label and a cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id CRC."""
    documents = repartition_if_small(read_table(spark, data_dir, "documents"))
    pieces = tokenize_into_pieces(
        documents, Encoder(get_tokenizer_path(TOKENIZER), end_id=1), SEQUENCE_TOKENS
    )
    checksummed = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_pieces_to_sequences(checksummed, SEQUENCE_TOKENS)
