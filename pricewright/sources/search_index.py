"""A keyed document index with upsert and delete.

Documents are keyed by an id column, so publishing the same product twice
replaces its document instead of adding a copy. Each publish appends one
delta holding its upserted documents and delete markers, tagged with the
publish's sequence number; the index content is the newest version of every
id that is not deleted (merge on read, see
:class:`pricewright.sources.merge_log.MergeLog`). A publish therefore
costs in proportion to what it publishes, never to the size of the index,
and ``compact`` folds the history into a new base. Publishes are numbered
from the committed deltas, so an index expects one publishing job at a time.

``bulk_entries`` and ``bulk_actions`` render documents as newline-delimited
bulk actions (``{"index": {"_id": ...}}`` followed by the document) for
loading into an external search engine, and ``write_to_search_engine`` writes
through the engine's Spark connector when it is installed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from pricewright.sources.merge_log import MergeLog


class DocumentIndex:
    def __init__(self, spark: SparkSession, root: str, schema: StructType, id_column: str):
        self.spark = spark
        self.schema = schema
        self.id_column = id_column
        self.fields = [f.name for f in schema.fields if f.name != id_column]
        version_type = StructType(
            [StructField("_seq", LongType()), StructField("_deleted", BooleanType())]
            + [f for f in schema.fields if f.name != id_column]
        )
        id_type = schema[id_column].dataType
        empty_schema = StructType([StructField(id_column, id_type), StructField("_v", version_type)])
        self.log = MergeLog(spark, root, lambda: spark.createDataFrame([], empty_schema), self._resolve)

    def _resolve(self, versions: DataFrame) -> DataFrame:
        return versions.groupBy(self.id_column).agg(F.max("_v").alias("_v"))

    def documents(self) -> DataFrame:
        """The documents currently in the index."""
        resolved = self.log.current()
        return resolved.where(~F.col("_v._deleted")).select(
            self.id_column, *[F.col(f"_v.{c}").alias(c) for c in self.fields]
        )

    def apply(self, upserts: DataFrame | None = None, deletes: DataFrame | None = None) -> None:
        """Replace documents by id and remove deleted ids, as one publish.

        When one publish holds several documents for an id, the greatest
        (field by field) is kept, so the outcome does not depend on row
        order.
        """
        seq = self.log.next_delta_number()
        key = self.id_column
        parts = []
        if upserts is not None:
            docs = upserts.select(*self.schema.fieldNames()).where(F.col(key).isNotNull())
            parts.append(
                docs.select(
                    key,
                    F.struct(
                        F.lit(seq).cast("long").alias("_seq"),
                        F.lit(False).alias("_deleted"),
                        *[F.col(c) for c in self.fields],
                    ).alias("_v"),
                )
            )
        if deletes is not None:
            gone = deletes.select(F.col(deletes.columns[0]).cast(self.schema[key].dataType).alias(key))
            parts.append(
                gone.where(F.col(key).isNotNull()).select(
                    key,
                    F.struct(
                        F.lit(seq).cast("long").alias("_seq"),
                        F.lit(True).alias("_deleted"),
                        *[F.lit(None).cast(self.schema[c].dataType).alias(c) for c in self.fields],
                    ).alias("_v"),
                )
            )
        if not parts:
            return
        delta = parts[0]
        for p in parts[1:]:
            delta = delta.unionByName(p)
        # an id both upserted and deleted in one publish ends deleted
        self.log.write_delta(self._resolve_publish(delta), seq)

    def _resolve_publish(self, delta: DataFrame) -> DataFrame:
        deleted_first = F.struct(F.col("_v._deleted").alias("_d"), F.col("_v").alias("_v"))
        return delta.groupBy(self.id_column).agg(F.max(deleted_first).alias("_p")).select(
            self.id_column, F.col("_p._v").alias("_v")
        )

    def upsert(self, docs: DataFrame) -> None:
        self.apply(upserts=docs)

    def delete(self, ids: DataFrame) -> None:
        self.apply(deletes=ids)

    def compact(self) -> None:
        self.log.compact()


# Data source name of the search engine's Spark connector, when it is installed.
SEARCH_CONNECTOR = "org.elasticsearch.spark.sql"


def write_to_search_engine(docs: DataFrame, resource: str, nodes: str, id_column: str, options: dict | None = None) -> None:
    """Index documents in a search engine through its Spark connector.

    The id column becomes the document id, so writing the same documents
    again replaces them instead of adding copies. The connector jar must be
    on the classpath; without it this fails with Spark's missing-source error.
    """
    settings = {"es.resource": resource, "es.nodes": nodes, "es.mapping.id": id_column, "es.write.operation": "upsert"}
    settings.update(options or {})
    docs.write.format(SEARCH_CONNECTOR).options(**settings).mode("append").save()


def bulk_entries(docs: DataFrame, id_column: str) -> DataFrame:
    """One bulk entry per document: the index action line and the document line.

    Keeping both lines in one row means a text file of entries is a valid
    bulk body whatever order the rows are written in. NULL fields are left
    out of the document.
    """
    action = F.to_json(F.struct(F.struct(F.col(id_column).cast("string").alias("_id")).alias("index")))
    source = F.to_json(F.struct(*[F.col(c) for c in docs.columns]))
    return docs.select(F.col(id_column), F.concat_ws("\n", action, source).alias("entry"))


def bulk_actions(docs: DataFrame, id_column: str) -> DataFrame:
    """Two lines per document, an index action carrying the id and the document itself."""
    action = F.to_json(F.struct(F.struct(F.col(id_column).cast("string").alias("_id")).alias("index")))
    source = F.to_json(F.struct(*[F.col(c) for c in docs.columns]))
    return docs.select(F.explode(F.array(action, source)).alias("value"))
