"""The client file as semicolon-delimited text with a header line.

Reading infers types from the text (as analysts receive the file), then binds
columns by header name and casts them to the client types, so the column order
in the file does not matter and a value written ``1e+05`` reads as 100000.0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk import schema

DELIMITER = ";"


def write_client_csv(df: DataFrame, path: str, sep: str = DELIMITER) -> None:
    """Write client rows as delimited text with a header; null is an empty field.

    Doubles are written in Java's shortest round-trip form, so they read back
    exactly.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("sep", sep)
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )


def read_client_csv(spark: SparkSession, path: str, sep: str = DELIMITER,
                    infer_schema: bool = True) -> DataFrame:
    """Read delimited client files and bind the 25 columns by header name, cast to their types.

    With ``infer_schema`` the reader makes one extra pass to guess types, like the
    original analysis; without it every field is read as text and cast, which
    avoids that pass on large inputs. Either way, a missing column is an error
    naming it.
    """
    return schema.conform(scan_client_csv(spark, path, sep, infer_schema))


def scan_client_csv(spark: SparkSession, path: str, sep: str = DELIMITER,
                    infer_schema: bool = True) -> DataFrame:
    """The delimited text as it is: columns in file order, with inferred types or as text."""
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", infer_schema)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
