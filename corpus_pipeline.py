"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``labels`` and ``benchmark`` tables, and processes the full output of the previous stage. All but
the last stage preserve the columns of ``docs``, regardless of their names, and modify only ``text``
and ``n_chars``. Empty input produces empty output.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionworth.llm.decontamination import decontaminate, find_contamination
from sessionworth.llm.line_dedup import drop_frequent_lines
from sessionworth.llm.near_dedup import drop_near_copies, find_near_duplicates
from sessionworth.llm.packing import assemble_sequences, pack_best_fit
from sessionworth.llm.plans import SEQUENCE_TOKENS, build_training_chunks
from sessionworth.llm.toxicity import ToxicityModel
from sessionworth.session import build_session
from sessionworth.sources.scratch import materialize
from sessionworth.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model fit on ``labels``. Keep those with no words."""
    model = ToxicityModel.fit(docs, read_table(spark, sf_dir, "labels"))
    return _unpack_metadata(model.score(_pack_metadata(docs)).filter("predicted = 0"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents. Keep rows even if their text becomes empty."""
    cleaned_df = drop_frequent_lines(_pack_metadata(docs))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("n_dropped") > 0, length).otherwise(
            F.col("aside.n_chars")
        )
        cleaned_df = cleaned_df.withColumn(
            "aside", F.col("aside").withField("n_chars", n_chars)
        )
    return _unpack_metadata(cleaned_df)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep all rows of the lowest id per near-duplicate cluster, and documents with no words."""
    return drop_near_copies(docs, find_near_duplicates(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% ``benchmark`` text. Keep those with no words."""
    flagged_df = find_contamination(
        _pack_metadata(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_metadata(decontaminate(flagged_df))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into chunks of token ``ids`` and assign them positions in packed sequences.

    Null text produces only the end token.
    """
    return pack_best_fit(build_training_chunks(docs), SEQUENCE_TOKENS)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Clean the documents of a data folder and write them as training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    options = parser.parse_args(argv)
    assemble_sequences(run(build_session(), options.data)).write.parquet(options.output)


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting other columns in a struct so operators can't replace them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("aside")
    )


def _unpack_metadata(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("aside").withField("text", F.col("text")).alias("row")
    ).select("row.*")


if __name__ == "__main__":
    main()
