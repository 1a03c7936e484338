"""Collections of JSON documents with no fixed schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructField, StructType

from feedpulse import schemas
from feedpulse.functions.expressions import quoted
from feedpulse.functions.strict_json import read_fields
from feedpulse.operators import messages
from feedpulse.session import overridden
from feedpulse.sources.tables import AppendTable

# Variant shredding would lose the distinction between 7 and 7.0.
_NO_VARIANT_SHREDDING_SETTINGS = {"spark.sql.variant.writeShredding.enabled": "false"}


class Collection(AppendTable):
    """A table of JSON objects, with common fields in typed columns and all fields in a variant.

    Batches therefore need no common schema, and queries avoid parsing JSON text. Objects that a
    variant cannot represent losslessly keep their raw `message` instead. Rows in a posts table
    also keep their `message`, so a posts table can be opened as a collection.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, f"{schemas.MESSAGE_FIELDS}, document variant, message string"
        )

    def append(self, df: DataFrame, version: int | None = None) -> bool:
        """Append the JSON objects in the `message` column."""
        document = expr(r"if(message RLIKE r'\d{38}', NULL, try_parse_json(message))")
        parsed_df = messages.parse_json_fields(df.select("message")).withColumn(
            "document", document
        )
        output_df = parsed_df.withColumn(
            "message", expr("if(document IS NULL, message, NULL)")
        )
        with overridden(df.sparkSession, _NO_VARIANT_SHREDDING_SETTINGS):
            return super().append(output_df, version)

    def find(
        self,
        schema: str,
        where: Column | str = "true",
        select: Sequence[Column | str] = ("*",),
    ) -> DataFrame:
        """Return the documents matching `where`, projected to `select`.

        Both can reference any field in the DDL `schema`, including nested fields. Values whose
        JSON type differs from the declared type are read as null. Predicates on typed columns are
        pushed down to the scan, and fields used only by `select` are extracted after filtering.
        """
        typed_fields = StructType.fromDDL(schemas.MESSAGE_FIELDS)

        def extract_field(field: StructField) -> Column:
            if field in typed_fields:
                return col(quoted(field.name))
            parsed_struct = read_fields(
                "message", StructType([field]).toDDL(), variant="document"
            )
            return parsed_struct[field.name].alias(field.name)

        extracted_df = self.read().select(
            *map(extract_field, StructType.fromDDL(schema))
        )
        return extracted_df.filter(where).select(*select)


class DocumentStore(Protocol):
    """A collection of scored posts with the schema `schemas.DOCUMENTS`."""

    def read(self) -> DataFrame:
        """Read all documents."""

    def append(self, df: DataFrame, batch_id: int, /) -> object:
        """Append a batch of documents idempotently."""


class JsonCollection(AppendTable):
    """A `DocumentStore` backed by a directory of JSON Lines files."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.DOCUMENTS, "json")


@dataclass(frozen=True)
class ExternalCollection:
    """A `DocumentStore` backed by a database accessed through a Spark connector."""

    spark: SparkSession
    connector: str
    options: Mapping[str, str]

    @classmethod
    def mongodb(cls, spark: SparkSession, uri: str, database: str, collection: str):
        """Create a MongoDB-backed store. Requires MongoDB Spark Connector 10 or later."""
        options = {
            "connection.uri": uri,
            "database": database,
            "collection": collection,
        }
        return cls(spark, "mongodb", options)

    def read(self) -> DataFrame:
        return self.spark.read.load(
            format=self.connector, schema=schemas.DOCUMENTS, **self.options
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        # MongoDB upserts by `_id`, replacing any existing document.
        df.write.save(format=self.connector, mode="append", **self.options)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files into nested columns, inferring the schema from all records."""
    return spark.read.json(path, recursiveFileLookup=True)
