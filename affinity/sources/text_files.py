"""Text file source and sink."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.functions.binding import once
from affinity.operators.ranking import row_index_in_partition, with_row_index
from affinity.sources.folders import generate_run_id

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Characters that must be escaped within a line, and their percent-encodings.
_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"), (_BYTE_ORDER_MARK, "%EF%BB%BF"))


def escape_line(text: Column) -> Column:
    """Percent-encode text as a single line that readers will not split or alter."""
    for char, encoded in _ESCAPES:
        text = F.replace(text, F.lit(char), F.lit(encoded))
    return text


def unescape_line(line: Column) -> Column:
    """Decode a line produced by ``escape_line``."""
    text = line
    for char, encoded in reversed(_ESCAPES):
        text = F.replace(text, F.lit(encoded), F.lit(char))
    return F.when(line.contains("%"), text).otherwise(line)


@dataclass(frozen=True)
class TextFiles:
    """A UTF-8 text file or a directory of such files.

    In ``numbered`` files, each line is prefixed with its line number and a tab. This lets multiple
    tasks write one logical file and preserves non-consecutive line numbers.
    """

    spark: SparkSession
    path: str
    numbered: bool = False

    @classmethod
    def write_numbered(cls, lines_df: DataFrame, path: str) -> "TextFiles":
        """Write ``line_no`` and ``line`` to a new directory of numbered files."""
        lines_df.select(
            F.concat_ws("\t", "line_no", escape_line(F.col("line")))
        ).write.text(path)
        return cls(lines_df.sparkSession, path, numbered=True)

    def lines(self) -> DataFrame:
        """Read all lines, including blank ones, into a ``line`` column."""
        if self.numbered:
            return self.numbered_lines().select("line")
        return self.spark.read.text(self.path).toDF("line")

    def numbered_lines(self) -> DataFrame:
        """Return ``line_no`` and ``line``. Plain files are numbered from 1 in file name order."""
        raw_df = self.spark.read.text(self.path)
        if not self.numbered:
            return _add_line_numbers(raw_df)
        line_no = F.substring_index("value", "\t", 1)
        text = unescape_line(F.substr(F.col("value"), F.length(line_no) + 2))
        return raw_df.select(
            line_no.cast("bigint").alias("line_no"), once(text).alias("line")
        )


def export_lines(lines_df: DataFrame, parent_dir: str) -> str:
    """Write a one-column DataFrame as text to a new timestamped directory and return its path."""
    output_dir = f"{parent_dir}/{generate_run_id()}"
    # Readers strip one BOM from the start of a file, so add an extra one if the data starts with it.
    lines_df = lines_df.select(once(lines_df[0]).alias("line"))
    line = F.col("line")
    has_leading_bom = (row_index_in_partition() == 0) & line.startswith(
        _BYTE_ORDER_MARK
    )
    output_line = F.when(
        has_leading_bom, F.concat(F.lit(_BYTE_ORDER_MARK), line)
    ).otherwise(line)
    lines_df.select(output_line).write.option("maxRecordsPerFile", 0).text(output_dir)
    return output_dir


def _add_line_numbers(raw_df: DataFrame) -> DataFrame:
    offsets_df = raw_df.select(
        "value",
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("place_in_split"),
    )
    indexed_df = with_row_index(offsets_df, offsets_df.columns[1:], "position")
    return indexed_df.select(
        (F.col("position") + 1).alias("line_no"), F.col("value").alias("line")
    )
