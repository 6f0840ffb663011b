"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionworth.operators.small import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "ONE",
    "Étoile É",
    "étoile é",
    "no\u00a0break\u2003space \u0085 here",
    "nul\x00byte nul\x00",
    "...",
    "漢字だけの文章です。" * 40,
    "x" * 50_000,
    "again " * 400,
    "again " * 399 + "and no more",
    "🙂 emoji's   <|endoftext|>  \n  tail  ",
]

# Names of the operators' output and internal columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row document block hash spans hits id size node bucket numbers item_ids n_words n_lines "
    "n_dropped score predicted kept contaminated aside offset part speaker host rule a.b"
).split()


def generate_words(
    rng: random.Random, count: int, vocabulary: int = 5_000
) -> list[str]:
    """Generate random words, including some long ones."""
    word_ids = (rng.randrange(vocabulary) for _ in range(count))
    return [
        f"w{word_id}" + "é" * (word_id % 13 if word_id % 5 == 0 else 0)
        for word_id in word_ids
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = generate_words(rng, rng.randrange(2), 10**6)
    return words


def make_edge_case_corpus() -> list[tuple[int, str | None]]:
    """Build edge cases, exact and near duplicates, and shared lines, with shuffled signed IDs."""
    rng = random.Random(7)
    originals = [
        generate_words(rng, size) for size in (12, 13, 14, 49, 50, 51, 120, 300, 2_500)
    ]
    passages = [" ".join(generate_words(rng, size)) for size in (4, 12, 13, 30, 70)]
    texts = list(EDGE_CASE_TEXTS)
    for words in originals:
        texts += [" ".join(words), " \n".join(words), " ".join(words).upper()]
        texts += [
            " ".join(apply_random_edits(rng, words, num_edits))
            for num_edits in (1, 2, 5)
        ]
    for _ in range(70):
        lines = [
            " ".join(generate_words(rng, rng.randrange(40))) + "."
            for _ in range(rng.randrange(4))
        ]
        for passage in rng.choices(passages, [8, 4, 2, 1, 3], k=rng.randrange(3)):
            lines.append(
                rng.choice([passage, f"\t{passage} \r", passage.replace("w", "W")])
            )
        rng.shuffle(lines)
        texts.append("\n".join(lines))
    texts += [" ".join(generate_words(rng, 200, vocabulary=2)) for _ in range(8)]
    doc_ids = [2**62, *rng.sample(range(-300, 300), len(texts) - 1)]
    return list(zip(doc_ids, rng.sample(texts, len(texts)), strict=True))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows, plus extra columns with conflicting names."""
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)
    )


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return rows.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def write_table(
    data_dir: Path, name: str, rows: list[tuple], **column_types: pa.DataType
) -> None:
    """Write ``rows`` to ``<data_dir>/<name>.parquet``."""
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(column_types)),
        data_dir / f"{name}.parquet",
    )
