"""Remove boilerplate lines with an LSM-style line hash index, using only built-in Spark functions.

The index consists of levels of sorted runs. A run is a table of line hashes and their document
counts, bucketed and sorted by hash. All runs use the same bucketing, so joins and merges do not
shuffle stored rows.
"""

from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionworth.llm.columns import ascii_lower, bind_once, document_key, text_or_empty
from sessionworth.sources.files import get_fs_and_path, list_dir, read_json, write_json
from sessionworth.sources.scratch import materialize, new_temporary_path

_WHITE_SPACE = " \t\n\v\f\r"


def drop_frequent_lines(
    documents: DataFrame, min_documents: int = 10, *, batches: int = 4, fanout: int = 3
) -> DataFrame:
    """Remove every line that occurs in at least ``min_documents`` documents.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing
    A-Z. Blank lines are always kept. The corpus is loaded into a new ``LineIndex`` in ``batches``
    batches; the batch count does not affect the result.

    Returns every row with its cleaned ``text``, ``n_lines`` and ``n_dropped``. Existing columns
    with those names are overwritten and all others are preserved. Null text counts as one empty
    line and remains null. Rows with the same text and id, even a null id, count as one document.
    """
    spark = documents.sparkSession
    index = LineIndex(
        spark, new_temporary_path(spark, "line-index"), min_documents, fanout
    )
    lines_df = materialize(hash_lines(documents))
    batch_col = F.pmod(F.xxhash64("document"), F.lit(batches))
    for batch_id in range(batches):
        index.add(lines_df.filter(batch_col == batch_id), str(batch_id))
    return index.clean(documents, lines_df)


def hash_lines(documents: DataFrame) -> DataFrame:
    """Return ``document``, ``line_no`` and a 128-bit ``line_hash`` (null if blank) per line."""
    lines_df = documents.select(document_key().alias("document"), "text").select(
        "document",
        F.posexplode_outer(_split_lines(text_or_empty())).alias("line_no", "line"),
    )
    key = bind_once(
        F.btrim("line", F.lit(_WHITE_SPACE)), lambda line: F.when(line != "", line)
    )
    return lines_df.select(
        "document", "line_no", F.unhex(F.md5(ascii_lower(key))).alias("line_hash")
    )


class LineIndex:
    """An incremental line frequency index, persisted in a directory that later jobs can reopen.

    With ``min_documents=1``, cleaning each batch before adding it removes the lines seen in
    earlier batches. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_documents: int = 10, fanout: int = 3
    ) -> None:
        if min_documents < 1 or fanout < 2:
            raise ValueError("min_documents must be at least 1, and fanout at least 2")
        self._spark = spark
        self._folder = folder
        self._fanout = fanout
        self._written: set[str] = set()
        self._state = {
            "min_documents": min_documents,
            "buckets": int(spark.conf.get("spark.sql.shuffle.partitions")),
            "batches": [],
            "levels": [],
        }
        state_files = [
            name
            for name in list_dir(spark, f"{folder}/states")
            if name.endswith(".json")
        ]
        if state_files:
            self._state = read_json(spark, f"{folder}/states/{max(state_files)}")
        if self._state["min_documents"] != min_documents:
            raise ValueError(
                f"{folder} counts up to {self._state['min_documents']} documents"
            )

    @property
    def levels(self) -> list[list[str]]:
        """Names of the active runs, grouped by level from newest to oldest."""
        return [list(level) for level in self._state["levels"]]

    def add(self, lines_df: DataFrame, batch_id: str) -> None:
        """Index the ``hash_lines`` output of new documents, unless ``batch_id`` was already added.

        An anti-join removes lines that are already frequent, and the rest form a new run. When a
        level reaches ``fanout`` runs, they are compacted into one run in the next level.
        """
        if batch_id in self._state["batches"]:
            return
        counts_df = (
            lines_df.filter(F.isnotnull("line_hash"))
            .groupBy("line_hash")
            .agg(F.count_distinct("document").alias("documents"))
        )
        run = self._write(
            counts_df.join(self.frequent().hint("merge"), "line_hash", "left_anti")
        )
        levels, superseded_runs = self.levels, set()
        for level in levels:
            level.append(run)
            if len(level) < self._fanout:
                break
            run = self._write(self._merged(level))
            superseded_runs.update(level)
            level.clear()
        else:
            levels.append([run])

        state = self._state | {
            "levels": levels,
            "batches": [*self._state["batches"], batch_id],
        }
        write_json(
            self._spark,
            f"{self._folder}/states/{len(state['batches']):09d}.json",
            state,
        )
        self._state = state
        for name in superseded_runs & self._written:
            fs, path = get_fs_and_path(self._spark, f"{self._folder}/{name}")
            fs.delete(path, True)

    def frequent(self) -> DataFrame:
        """Return the ``line_hash`` of every line found in at least ``min_documents`` documents."""
        totals_df = self._merged([run for level in self.levels for run in level])
        return totals_df.filter(
            F.col("documents") >= self._state["min_documents"]
        ).select("line_hash")

    def clean(
        self, documents: DataFrame, lines_df: DataFrame | None = None
    ) -> DataFrame:
        """Remove frequent lines from the documents, reusing their ``hash_lines`` output if given."""
        lines_df = hash_lines(documents) if lines_df is None else lines_df
        # Materializing drops the runs' bucketing, so AQE can split partitions skewed by a hot line.
        retained_lines_df = (
            lines_df.join(materialize(self.frequent()), "line_hash", "left_anti")
            .groupBy("document")
            .agg(F.sort_array(F.collect_set("line_no")).alias("numbers"))
        )
        keyed_df = documents.select(
            F.struct("*").alias("row"), document_key().alias("document")
        )
        line_numbers = F.coalesce("numbers", F.array().cast("array<int>"))
        text = F.col("row.text")
        n_lines = F.size(_split_lines(F.coalesce(text, F.lit("")))).cast("long")
        cleaned_text = bind_once(
            _split_lines(text),
            lambda lines: F.array_join(
                F.transform(line_numbers, lambda i: lines[i]), "\n"
            ),
        )
        n_dropped = F.col("n_lines") - F.size(line_numbers)
        cleaned_row = (
            F.col("row")
            .withField("text", F.when(n_dropped > 0, cleaned_text).otherwise(text))
            .withField("n_lines", F.col("n_lines"))
            .withField("n_dropped", n_dropped)
        )
        joined_df = keyed_df.join(retained_lines_df, "document", "left").withColumn(
            "n_lines", n_lines
        )
        return joined_df.select(cleaned_row.alias("row")).select("row.*")

    def _merged(self, runs: list[str]) -> DataFrame:
        if not runs:
            return self._spark.sql("SELECT X'' AS line_hash, 0L AS documents LIMIT 0")
        # Spark 4.1 preserves bucketing through a union only if its inputs are not bare scans.
        projection = ("line_hash", "coalesce(documents, 0) AS documents")
        runs_df = reduce(
            DataFrame.union, (self._open(run).selectExpr(*projection) for run in runs)
        )
        return runs_df.groupBy("line_hash").agg(F.sum("documents").alias("documents"))

    def _write(self, counts_df: DataFrame) -> str:
        name = f"run_{uuid4().hex}"
        n_buckets = self._state["buckets"]
        writer = counts_df.repartition(n_buckets, "line_hash").write.bucketBy(
            n_buckets, "line_hash"
        )
        writer.sortBy("line_hash").saveAsTable(
            name, "parquet", path=f"{self._folder}/{name}"
        )
        self._spark.sql(f"DROP TABLE {name}")
        self._written.add(name)
        return name

    def _open(self, run: str) -> DataFrame:
        """Read a run through a short-lived external table, as bucketing needs catalog metadata."""
        name = f"run_{uuid4().hex}"
        location = f"{self._folder}/{run}".replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {name} (line_hash binary, documents long) USING parquet "
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._state['buckets']} BUCKETS "
            f"LOCATION '{location}'"
        )
        try:
            return self._spark.table(name)
        finally:
            self._spark.sql(f"DROP TABLE {name}")


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")
