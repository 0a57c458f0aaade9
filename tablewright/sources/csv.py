"""Headed CSV files: reading with inferred, sampled or declared types, and writing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             **options) -> DataFrame:
    """Read headed CSV files; types are inferred from every row unless a schema is given.

    Inference costs an extra pass over the files and turns codes such as ``00123`` into
    numbers; pass a schema when the types are known.
    """
    reader = spark.read.format("csv").option("header", "true")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def read_csv_keywords(spark: SparkSession, path: str, **options) -> DataFrame:
    """The same read spelled with keyword options; returns the same rows and types."""
    return spark.read.csv(path, header=True, inferSchema=True, **options)


def read_csv_sampled(spark: SparkSession, path: str, sampling_ratio: float) -> DataFrame:
    """Read every row; infer types from a ``sampling_ratio`` sample of the rows only.

    Sampling saves parsing during inference, not reading. Values the inferred type
    cannot hold read as NULL; an empty sample types every column as text.
    """
    return read_csv(spark, path, samplingRatio=str(sampling_ratio))


#: Stands for an empty field while reading, so that a quoted empty text stays a text.
_NO_VALUE = "\ue000no value\ue000"


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV files with every value as its exact text; an empty field is NULL.

    Quotes inside quoted fields are doubled. Spaces, backslashes, quoted line breaks and quoted
    empty texts survive. A field may span lines, so each file is read by one task. A repeated
    caption is an error that names it, and so is a file whose header differs from the first one's.
    """
    options = {"quote": '"', "escape": '"', "multiLine": True, "nullValue": _NO_VALUE, "emptyValue": "",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    header = spark.read.csv(path, **options).first()
    captions = [] if header is None else list(header)
    repeated = sorted({str(c) for c in captions if captions.count(c) > 1})
    if repeated:
        raise ValueError("repeated captions: " + ", ".join(repeated))
    return spark.read.csv(path, header=True, enforceSchema=False, **options)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as a headed CSV folder; NULL is an empty field. Returns ``path``.

    Surrounding spaces of values are kept (Spark's writer trims them by default).
    """
    (df.write.mode(mode).option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
    return path


def read_csv_agreeing(spark: SparkSession, path: str) -> DataFrame:
    """Read with inferred types, checking that both read spellings infer the same schema."""
    by_format = read_csv(spark, path)
    by_keywords = read_csv_keywords(spark, path)
    if by_format.schema != by_keywords.schema:
        raise ValueError(f"read spellings disagree: {by_format.schema.simpleString()} vs "
                         f"{by_keywords.schema.simpleString()}")
    return by_format
