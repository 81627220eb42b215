"""Raw tab-separated UTF-16 extracts as exported by the crash-records portals.

With a schema, columns bind to it by position; without one, the header row names
them and all are text.  An empty field is null and a quoted empty one is empty
text; a quote within a quoted value is doubled.  Values may hold line breaks, so
each file is read as a whole by one task; exports come in many files.  For a
large single file without such values, ``multi_line=False`` lets Spark split it.
In files whose lines end in CRLF, a CRLF within a value is read as a line feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.clean import cast_columns, standardize_names
from .schemas import TABLE_SCHEMAS
from .tables import read_table, table_location, write_table

BOM = "\ufeff"
NO_VALUE = "\u0001"  # stands for an empty field, so that empty text stays apart from it
CRASH_EXTRACTS = ["police_location", "police_factors", "police_entity", "crash_claims"]


def read_extract(spark: SparkSession, path: str, schema: str | None = None,
                 encoding: str = "UTF-16LE", line_sep: str = "\r\n",
                 trim_leading: bool = False, multi_line: bool = True) -> DataFrame:
    """Read a tab-separated extract with a header row."""
    reader = spark.read.schema(schema) if schema else spark.read
    reader = (reader.option("sep", "\t").option("header", True)
              .option("encoding", encoding)
              .option("mode", "PERMISSIVE")
              .option("quote", '"').option("escape", '"')
              .option("nullValue", NO_VALUE).option("maxCharsPerColumn", -1))
    if multi_line:
        reader = reader.option("multiLine", True)
    else:
        reader = reader.option("lineSep", line_sep)
    df = reader.csv(path)
    # A byte-order mark survives in the first header cell only; data rows are clean,
    # but strip a stray BOM from string cells defensively.
    df = df.withColumnsRenamed({c: c.removeprefix(BOM) for c in df.columns})
    fixes = {c: F.regexp_replace(F.col(c), f"^{BOM}", "") for c, kind in df.dtypes if kind == "string"}
    if trim_leading:
        fixes = {c: F.ltrim(value) for c, value in fixes.items()}
    return df.withColumns(fixes) if fixes else df


def load_extracts(spark: SparkSession, delivery_dir: str, target_dir: str) -> dict[str, DataFrame]:
    """Load all crash extracts of a delivery as the typed tables that the jobs read from ``target_dir``.

    A delivery holds one file or folder of files ``<table>.tsv`` per extract,
    with the columns in the order of the table.  Earlier tables are replaced.
    Text of the location extract loses its leading spaces.
    """
    tables = {}
    for name in CRASH_EXTRACTS:
        rows = read_extract(spark, f"{delivery_dir.rstrip('/')}/{name}.tsv", TABLE_SCHEMAS[name], trim_leading=name == "police_location")
        write_table(rows, table_location(target_dir, name))
        tables[name] = read_table(spark, target_dir, name)
    return tables


def import_extract(spark: SparkSession, path: str, table: str, target_dir: str,
                   renames: dict[str, str] | None = None, **options) -> DataFrame:
    """Turn a raw extract into the input table ``table`` of the jobs, in the folder ``target_dir``.

    Columns are found by their headers in snake case (``renames`` maps headers that
    differ), whatever their order.  Missing columns and values of another type are null.
    """
    named = standardize_names(read_extract(spark, path, **options), renames)
    schema = spark.createDataFrame([], TABLE_SCHEMAS[table])
    typed = cast_columns(named.select(*[c for c in schema.columns if c in named.columns]), dict(schema.dtypes))
    write_table(schema.unionByName(typed, allowMissingColumns=True), table_location(target_dir, table))
    return spark.read.parquet(table_location(target_dir, table))
