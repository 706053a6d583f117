"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last preserve the input columns.
Handling of nulls, empty texts and duplicate rows is documented on the operator that each stage calls.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.llm.documents import read_documents
from swipewatch.llm.mixing import mix_sources
from swipewatch.llm.near_dedup import drop_near_duplicates
from swipewatch.llm.packing import pack_documents
from swipewatch.llm.plans import TIERED_MIX
from swipewatch.llm.quality import filter_by_quality
from swipewatch.llm.staging import materialize
from swipewatch.llm.suffix_dedup import remove_repeated_bytes
from swipewatch.session import build_session

# Fifty words of typical prose exceed this many bytes, so repeated passages of that length are always removed.
MIN_REPEAT_BYTES = 200


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or atypical of their language."""
    return filter_by_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long repeated substrings and update ``n_chars``. Texts left empty are dropped by the mixing stage."""
    metadata = F.struct("*").withField("text", F.lit("")).alias("rest")
    deduplicated = remove_repeated_bytes(
        docs.select("doc_id", "text", metadata), MIN_REPEAT_BYTES
    )
    row = (
        F.col("rest")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    return deduplicated.select(row.alias("row")).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target weight."""
    return mix_sources(docs, TIERED_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack text chunks into sequences, keeping upsampled copies of a chunk in separate sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", drop_near_copies),
    ("suffix_dedup", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written under ``spark.checkpoint.dir`` and read by the next."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a new folder for the pieces, sorted by sequence"
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local cores instead of where spark-submit says",
    )
    args = parser.parse_args()
    packed = run(build_session("corpus pipeline", args.cores), args.data_dir)
    packed.repartition("bin_id").sortWithinPartitions(
        "bin_id", "bin_offset"
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
