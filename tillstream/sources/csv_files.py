"""Read an export of plain CSV files into the export lines and export manifest tables."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, length, lit

from tillstream.entities import ENTITIES, to_ddl
from tillstream.functions.literals import literal_rows
from tillstream.operators.sequences import (
    last_non_null_before,
    with_preceding_aggregates,
    sum_before,
    with_slice,
)
from tillstream.operators.unions import union_labelled
from tillstream.sources.exports import FILE_COLUMNS, LINE_COLUMNS
from tillstream.storage.files import FileSystem
from tillstream.storage.scratch import materialize

# Valid source records are far shorter than this limit; only an unclosed quote can reach it.
LONGEST_RECORD = 1 << 24

_TABLE_NAMES_REGEX = "|".join(entity.name for entity in ENTITIES)
_TABLE_PATH_PATTERN = re.compile(
    rf"(?:source_table=)?({_TABLE_NAMES_REGEX})(?:\b.*\.csv)?"
)
_FILE_KEY = ["source_table", "file_name"]


def read_export_folder(
    spark: SparkSession, folder: str, exported_at: datetime
) -> DataFrame:
    """Read RFC 4180 records from a folder's UTF-8 files, each with its starting line number.

    A table's files are matched by name (`orders.csv`, `orders-01.csv`) or by directory (`orders`,
    `source_table=orders`). Large files are read in parallel splits, even when quoted fields
    contain line breaks.
    """
    fs = FileSystem(spark, folder)
    paths_by_table = defaultdict(list)
    for name in fs.children(""):
        if match := _TABLE_PATH_PATTERN.fullmatch(name):
            paths_by_table[match[1]].append(fs.url(name))
    if not paths_by_table:
        return literal_rows(spark, [], to_ddl(LINE_COLUMNS))

    def read_lines(table: str) -> DataFrame:
        return spark.read.text(
            paths_by_table[table], lineSep="\n", recursiveFileLookup=True
        ).selectExpr(
            "value AS text",
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS position",
        )

    records_df = _assemble_csv_records(
        union_labelled(
            "source_table", {table: read_lines(table) for table in paths_by_table}
        )
    )
    text_without_trailing_cr = expr(
        r"if(endswith(text, '\r'), left(text, length(text) - 1), text)"
    )
    derived_columns = {
        "csv_line": text_without_trailing_cr,
        "exported_at": lit(exported_at),
    }
    return records_df.withColumns(derived_columns).select(*LINE_COLUMNS)


def build_export_manifest(
    spark: SparkSession, expected_rows: Mapping[str, int], exported_at: datetime
) -> DataFrame:
    """Build an export manifest from expected row counts per table; omitted tables default to 0."""
    manifest_rows = [
        {"file_name": f"{table}.csv", "source_table": table, "declared_rows": row_count}
        for table, row_count in (
            {entity.name: 0 for entity in ENTITIES} | dict(expected_rows)
        ).items()
    ]
    manifest_df = literal_rows(spark, manifest_rows, to_ddl(FILE_COLUMNS))
    return manifest_df.withColumn("exported_at", lit(exported_at))


def _assemble_csv_records(lines: DataFrame) -> DataFrame:
    """Assemble physical lines into CSV records.

    A line continues the previous record if an odd number of quotes precedes it in the file.

    An unmatched quote would turn the rest of a file into a single record in a single task. Such a
    record is truncated at `LONGEST_RECORD` with its quote still open, so it remains one malformed
    record.
    """
    line_quote_count = expr("""octet_length(text) - octet_length(replace(text, '"'))""")
    running_totals_df = with_preceding_aggregates(
        with_slice(lines, "split", 1),
        _FILE_KEY,
        ["position"],
        lines=sum_before(lit(1)),
        quotes=sum_before(line_quote_count),
        offset=sum_before(length("text") + 1),
    ).fillna(0, ["lines", "quotes", "offset"])
    is_single_line_record = expr("quotes % 2 = 0") & (line_quote_count % 2 == 0)
    running_totals_df = materialize(
        running_totals_df.withColumn("is_whole", is_single_line_record)
    )

    record_start_marker = expr("if(quotes % 2 = 0, struct(lines, offset), NULL)")
    concat_lines_sql = (
        r"array_join(sort_array(collect_list(struct(lines, text))).text, '\n') AS text"
    )
    multiline_df = (
        with_preceding_aggregates(
            running_totals_df.where("NOT is_whole"),
            _FILE_KEY,
            ["lines"],
            start=last_non_null_before(record_start_marker),
        )
        .withColumn("start", coalesce(record_start_marker, "start"))
        .where(f"offset - start.offset < {LONGEST_RECORD}")
        .groupBy(*_FILE_KEY, expr("start.lines + 1 AS line_no"))
        .agg(expr(concat_lines_sql))
    )
    single_line_df = running_totals_df.where("is_whole").selectExpr(
        *_FILE_KEY, "lines + 1 AS line_no", "text"
    )
    return single_line_df.unionByName(multiline_df)
