"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and is checkpointed to shared storage before the next
one starts, so losing an executor never recomputes an earlier stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.llm.chunk_dedup import deduplicate_passages
from staycast.llm.decontamination import drop_contaminated
from staycast.llm.language_id import LanguageModel, filter_by_language_score
from staycast.llm.minhash import MinHash, drop_near_duplicates
from staycast.llm.packing import tokenize_into_pieces, pack_sequences
from staycast.llm.queries import SEQUENCE_TOKENS, TOKENIZER, read_table
from staycast.llm.tokenization import Encoder, get_tokenizer_path
from staycast.operators.sizing import repartition_if_small
from staycast.session import build_session
from staycast.sources.scratch import create_scratch_folder, scratch_scope

END_ID = 1


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on labelled documents and drop documents with no confident match.

    Null texts and texts without letters are dropped. A missing label does not exclude a document,
    but at least one labelled document is needed to identify any language.
    """
    return filter_by_language_score(repartition_if_small(docs), LanguageModel.fit(docs))


def drop_near_duplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts without words are always kept."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages and drop documents that become blank as a result.

    `n_chars` is recomputed for shortened documents. All others, including null texts, are unchanged.
    """
    other_columns = F.struct("*").dropFields("text").alias("rest")
    deduped_df = deduplicate_passages(docs.select("doc_id", "text", other_columns))
    is_modified = F.col("removed_bytes") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("rest.n_chars"))
    updated_columns = {"text": F.col("text"), "n_chars": n_chars}
    return deduped_df.filter(~is_modified | F.col("text").rlike(r"\S")).select(
        *[
            updated_columns.get(name, F.col("rest")[name]).alias(name)
            for name in docs.columns
        ]
    )


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into padded sequences, one per row. A null text yields only `END_ID`."""
    pieces = tokenize_into_pieces(
        docs, Encoder(get_tokenizer_path(TOKENIZER), END_ID), SEQUENCE_TOKENS
    )
    return pack_sequences(pieces, SEQUENCE_TOKENS, pad_id=END_ID)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_duplicate_documents),
    ("substring_dedup", remove_duplicate_passages),
    ("decontamination", decontaminate_documents),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed sequences.

    Once a stage is written, its scratch tables and the previous stage's output are released.
    """
    df = read_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        output = create_scratch_folder(spark, name)
        with scratch_scope():
            result_df = stage(spark, df, sf_dir)
            output.write_table(result_df)
        if previous_output is not None:
            previous_output.release()
        df = output.read_table(result_df.schema)
        previous_output = output
    return df


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed sequences")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
