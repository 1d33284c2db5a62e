"""Replay archived data in its original ingestion format: CSV files or incremental deliveries.

Rows are written unchanged, so backfills and test runs from the archive use the same code path as
production.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    concat_ws,
    floor,
    inline,
    lit,
    lpad,
    pmod,
    regexp_extract,
    sort_array,
    struct,
    substr,
    trunc,
    unix_micros,
    when,
    xxhash64,
)

from rotorwatch.functions.csv_text import BYTE_ORDER_MARK, is_blank
from rotorwatch.functions.file_names import escape_file_name
from rotorwatch.functions.instants import utc_date
from rotorwatch.operators.skew import join_lookup
from rotorwatch.sources.arrivals import Arrivals, write_manifest, init_landing_folder
from rotorwatch.sources.dataset import delivered_rows
from rotorwatch.sources.dense import CODEC, read_dense
from rotorwatch.sources.files import HadoopFileSystem, join_path
from rotorwatch.sources.text_files import write_text_files
from rotorwatch.workspace import create_scratch_folder

LINES_PER_FILE = 1_000_000


@dataclass(frozen=True)
class Deliveries:
    """An ordered list of staged delivery folders, ready to be read or moved to a landing folder."""

    spark: SparkSession
    waiting: str
    landing: str
    names: list[str]
    schema: str | None = None

    def land(self) -> Iterator[str]:
        """Move each delivery to the landing folder, write its manifest and yield its name."""
        fs = HadoopFileSystem(self.spark)
        for name in self.names:
            fs.move(join_path(self.waiting, name), join_path(self.landing, name))
            write_manifest(self.spark, self.landing, name)
            yield name

    def stream(self) -> Arrivals:
        """Stream the Parquet deliveries from the landing folder."""
        return delivered_rows(self.spark, self.landing, self.schema)

    def batches(self) -> Iterator[tuple[str, DataFrame]]:
        """Yield the name and DataFrame of each staged Parquet delivery."""
        for name in self.names:
            yield name, read_dense(
                self.spark, [join_path(self.waiting, name)], self.schema
            )


def _split_into_deliveries(df: DataFrame, delivery_id: Column) -> Deliveries:
    spark = df.sparkSession
    staging_dir = join_path(create_scratch_folder(spark), "waiting")
    writer = df.withColumn("delivery", delivery_id).write.partitionBy("delivery")
    writer.parquet(staging_dir, compression=CODEC)
    names = HadoopFileSystem(spark).names_in(staging_dir)
    landing_dir = init_landing_folder(spark, create_scratch_folder(spark))
    return Deliveries(spark, staging_dir, landing_dir, names, df.schema.toDDL())


def split_deliveries_by_week(df: DataFrame, time: str = "received_at") -> Deliveries:
    """Split ``df`` into one delivery per UTC week (Monday to Sunday), oldest first."""
    return _split_into_deliveries(df, trunc(utc_date(time), "week"))


def split_deliveries_by_interval(
    df: DataFrame, num_deliveries: int, time: str = "received_at"
) -> Deliveries:
    """Split ``df`` into up to ``num_deliveries`` deliveries of equal duration, oldest first."""
    ts_micros = unix_micros(time)
    min_ts, max_ts = (
        bound or 0 for bound in df.agg(F.min(ts_micros), F.max(ts_micros)).first()
    )
    bucket = floor((ts_micros - min_ts) / ((max_ts - min_ts) // num_deliveries + 1))
    return _split_into_deliveries(
        df, lpad(bucket.cast("string"), len(str(num_deliveries)), "0")
    )


def unpack_exports(lines: DataFrame, lines_per_file: int = LINES_PER_FILE) -> str:
    """Write archived export lines as CSV files and return a glob that matches them."""
    return join_path(
        write_export_deliveries(lines, 1, lines_per_file).waiting, "*", "*"
    )


def write_export_deliveries(
    lines: DataFrame, num_deliveries: int, lines_per_file: int = LINES_PER_FILE
) -> Deliveries:
    """Write archived export lines to ``<delivery>/<volume>/<file name>``.

    Each file is written by a single task, so an export with more than ``lines_per_file`` lines is
    split into volumes that share the same file name and header.
    """
    spark = lines.sparkSession
    fs = HadoopFileSystem(spark)
    staging_dir = create_scratch_folder(spark)
    names = [str(i) for i in range(num_deliveries)]
    for name in names:
        fs.make_folder(join_path(staging_dir, name, "0"))

    delivery_id = pmod(xxhash64("file_name"), lit(num_deliveries))
    path = concat_ws("/", delivery_id, "volume", escape_file_name(col("file_name")))
    write_text_files(
        _split_into_volumes(lines, lines_per_file).withColumn("path", path), staging_dir
    )
    return Deliveries(
        spark,
        staging_dir,
        init_landing_folder(spark, create_scratch_folder(spark)),
        names,
    )


def _split_into_volumes(lines: DataFrame, lines_per_file: int) -> DataFrame:
    """Assign lines to volumes and repeat the header so they parse as in the unsplit file.

    The CSV reader strips a byte-order mark (BOM) only at the very start of a file, then skips the
    first non-blank line. Each later volume therefore starts with an empty line, followed by the
    header if it appeared in an earlier volume. Only multi-volume exports are searched for headers.
    """
    volume = floor(col("line_no") / lines_per_file).alias("volume")
    lines = lines.select("file_name", volume, "line_no", "line_text")
    line = struct("line_no", "line_text")
    text = col("line_text")
    text_without_bom = when(
        text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    is_bom_only = text.startswith(BYTE_ORDER_MARK) & is_blank(text_without_bom)
    bom_only_lines = F.slice(sort_array(collect_list(when(is_bom_only, line))), 1, 2)
    split_flags = lines.groupBy("file_name").agg(
        (F.min("volume") < F.max("volume")).alias("is_split")
    )
    split_file_lines = join_lookup(
        lines, split_flags.filter("is_split"), "file_name", "left_semi"
    )
    volumes = split_file_lines.groupBy("file_name", "volume").agg(
        F.min("line_no").alias("opening"),
        array_append(
            bom_only_lines, F.min(when(~is_blank(text_without_bom), line))
        ).alias("candidates"),
    )

    file_window = Window.partitionBy("file_name")
    normalised_text = when(col("line_no") == col("start"), text_without_bom).otherwise(
        text
    )
    # A bare carriage return terminates the header, just like a line feed.
    header = regexp_extract("header.line_text", r"^[\x00-\x20]*+[^\r\n]*+", 0)
    repeated_header = when(col("header.line_no") < col("opening"), header)
    return lines.union(
        volumes.select("*", inline("candidates"))
        .withColumn("start", F.min("opening").over(file_window))
        .withColumn("line_text", normalised_text)
        .withColumn("header", F.min(when(~is_blank(text), line)).over(file_window))
        .filter(col("opening") > col("start"))
        .select(
            "file_name", "volume", "start", concat_ws("\n", lit(""), repeated_header)
        )
        .distinct()
    )
