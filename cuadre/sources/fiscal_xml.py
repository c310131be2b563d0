"""Extract the UUID and total from a fiscal document's XML."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pandas_udf, upper, when

from cuadre.functions.amounts import MONEY
from cuadre.operators.joins import with_match_flag

_DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)\z"


def with_xml_fields(files_df: DataFrame) -> DataFrame:
    """Add `xml_uuid` and `xml_total`, both null unless `content` is a valid fiscal document."""
    total = when(
        col("_xml.total").rlike(_DECIMAL_PATTERN), col("_xml.total").try_cast(MONEY)
    )
    is_valid = total.isNotNull() & col("_xml.uuid").isNotNull()
    xml_columns = {
        "xml_uuid": when(is_valid, upper("_xml.uuid")),
        "xml_total": when(is_valid, total),
    }
    return (
        files_df.withColumn("_xml", _parse_uuid_and_total("content"))
        .withColumns(xml_columns)
        .drop("_xml")
    )


def with_file_status(files_df: DataFrame, fiscal_docs_df: DataFrame) -> DataFrame:
    """Add `status` by validating the XML fields against the file name's `uuid` and the registry."""
    registry_df = fiscal_docs_df.selectExpr("upper(uuid) AS uuid", "total AS xml_total")
    files_df = with_match_flag(files_df, registry_df, "uuid", "is_registered")
    files_df = with_match_flag(
        files_df, registry_df, ["uuid", "xml_total"], "total_agrees"
    )
    status = (
        when(col("xml_uuid").isNull(), "unreadable")
        .when(col("xml_uuid") != col("uuid"), "wrong_uuid")
        .when(~col("is_registered"), "not_in_registry")
        .when(~col("total_agrees"), "wrong_total")
        .otherwise("ok")
    )
    return files_df.withColumn("status", status).drop("is_registered", "total_agrees")


def _parse_uuid_and_total(content_column: str) -> Column:
    """Extract the root's Total and the first tax stamp's UUID verbatim, or nulls if malformed.

    Elements may be in any namespace. Spark's `xpath` fails the job on malformed XML and `from_xml`
    accepts a wrong root or trailing content, so this uses a pandas UDF that parses each row. The
    functions are nested so that they are pickled by value when sent to the executors.
    """

    def parse_document(document: bytes) -> tuple[str | None, str | None]:
        from xml.etree import ElementTree

        try:
            root = ElementTree.fromstring(document.decode("utf-8"))
        except (ElementTree.ParseError, ValueError):
            return None, None
        tax_stamp = root.find("{*}Timbre[@UUID]")
        if root.tag.rpartition("}")[2] != "Comprobante" or tax_stamp is None:
            return None, None
        return tax_stamp.get("UUID"), root.get("Total")

    @pandas_udf("uuid string, total string")
    def parse_batch(documents: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(parse_document, documents), columns=["uuid", "total"])

    return parse_batch(content_column)
