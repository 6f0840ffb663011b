"""Exact deduplication by recipes of content-defined chunks, in built-in functions alone.

A text is cut where its content says so, and each chunk is replaced by an identifier. Chunks cross
the network once, without their copies, to verify the identifiers. After that only recipes move,
and equal recipes mean equal texts whatever the hash function does.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionworth.llm.columns import ascii_lower, bind_once, text_or_empty
from sessionworth.sources.scratch import materialize


def find_exact_duplicates(
    documents: DataFrame, *, chunk_sentences: int = 16, hash_bits: int = 64
) -> DataFrame:
    """Group the texts that are identical once A to Z are in lower case; the largest id stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` of the lowered text
    and its ``recipe``, for every document; other columns are ignored. A null text equals an empty
    one. Rows equal in id and lowered text are one document. A null id ranks below all others.
    Fewer ``hash_bits`` only make more identifiers that need their second part.
    """
    lowered = documents.select("doc_id", ascii_lower(text_or_empty()).alias("text"))
    chunks = (
        lowered.withColumn("text_sha256", F.sha2("text", 256))
        .select(
            "*",
            F.posexplode_outer(_content_defined_chunks(chunk_sentences)).alias(
                "place", "chunk"
            ),
        )
        .withColumn("hash", F.shiftrightunsigned(F.xxhash64("chunk"), 64 - hash_bits))
    )
    collisions = materialize(
        chunks.groupBy("hash")
        .agg(F.sort_array(F.collect_set("chunk")).alias("variants"))
        .filter(F.size("variants") > 1)
    )
    variant = F.coalesce(F.array_position("variants", F.col("chunk")), F.lit(0))
    identifier = F.struct("hash", variant.alias("variant")).alias("identifier")
    recipes = materialize(
        chunks.join(collisions, "hash", "left")
        .select("doc_id", "text_sha256", F.struct("place", identifier).alias("step"))
        .groupBy("doc_id", "text_sha256")
        .agg(F.sort_array(F.collect_set("step")).identifier.alias("recipe"))
    )
    groups = materialize(
        recipes.groupBy("recipe").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
    )
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", kept, "text_sha256", "recipe"
    )


def _content_defined_chunks(chunk_sentences: int) -> Column:
    """The text, cut at the full stops of one sentence in ``chunk_sentences``, chosen by hash."""

    def cut(sentences: Column) -> Column:
        def closes(number: Column) -> Column:
            drawn = F.xxhash64(F.element_at(sentences, number)) % chunk_sentences == 0
            return drawn | (number == F.size(sentences))

        def joined(ends: Column) -> Column:
            def chunk(end: Column, place: Column) -> Column:
                before = F.coalesce(F.get(ends, place - 1), F.lit(0))
                return F.array_join(F.slice(sentences, before + 1, end - before), ".")

            return F.transform(ends, chunk)

        return bind_once(
            F.filter(F.sequence(F.lit(1), F.size(sentences)), closes), joined
        )

    return bind_once(F.split("text", r"\."), cut)
