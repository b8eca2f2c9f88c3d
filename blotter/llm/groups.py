"""Label duplicate groups by their smallest member, and filter a corpus to the selected documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import unpack_row_struct
from blotter.operators.components import connected_components
from blotter.operators.skew import salted_join
from blotter.scratch import materialize


def with_components(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component`` from ``labels``. An unlabelled node is its own component."""
    return nodes.join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def with_component_min(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Replace each ``node``'s ``first`` with the minimum over its connected component in the ``links`` graph."""
    labelled = materialize(
        with_components(nodes, connected_components(links)), "labelled"
    )
    minimums = labelled.groupBy("component").agg(F.min("first").alias("first"))
    return salted_join(
        labelled.drop("first"), minimums, ["component"], spread_by=F.col("node")
    ).drop("component")


def filter_documents(documents: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the ``documents`` that match ``selected`` on ``doc_id`` and ``text_hash``, deduplicated on that key."""
    keyed = documents.select(
        F.struct("*").alias("row"),
        F.struct(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.xxhash64("text").alias("text_hash"),
        ).alias("identity"),
    )
    selected_keys = selected.select(F.struct("doc_id", "text_hash").alias("identity"))
    # Deduplicating first drops duplicates map-side, and the join reuses the same shuffle.
    return unpack_row_struct(
        keyed.dropDuplicates(["identity"]).join(selected_keys, "identity", "left_semi")
    )
