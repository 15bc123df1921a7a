"""Export documents for the search index: a full export, then an incremental export for each new tag file."""

from __future__ import annotations

from pyspark.sql import DataFrame

from itemrank.operators import tags as tagging
from itemrank.plans.loading import search_export, with_quarantine
from itemrank.runtime import materialize
from itemrank.sources import delimited
from itemrank.sources.search import DEFAULT_INDEX, DOCUMENTS_PER_FILE, BulkExport
from itemrank.sources.tables import Table, Warehouse


def export_movies(
    movies: DataFrame,
    tags: DataFrame,
    warehouse: Warehouse,
    *,
    index: str = DEFAULT_INDEX,
    documents_per_file: int = DOCUMENTS_PER_FILE,
) -> BulkExport:
    """Overwrite ``search_export`` with one document per movie, containing its catalogue row and tags."""
    documents = tagging.with_tags(tagging.deduplicate_movies(movies), tags)
    return search_export(warehouse).replace(
        documents, index=index, documents_per_file=documents_per_file
    )


def store_documents(movies: DataFrame, tags: DataFrame, warehouse: Warehouse) -> Table:
    """Overwrite ``search_documents``. Tags are stored as an array, since a tag may contain the delimiter."""
    return warehouse["search_documents"].replace(
        tagging.with_tag_sets(tagging.deduplicate_movies(movies), tags)
    )


def search_updates(warehouse: Warehouse) -> BulkExport:
    return BulkExport(warehouse.spark, warehouse.path("search_updates"))


def apply_tag_file(
    lines: DataFrame, warehouse: Warehouse, index: str | None = None
) -> DataFrame:
    """Upsert and return the ``search_documents`` that gain a tag from the given lines.

    The result includes the number of tags ``added`` and a ``first_tags`` flag for previously untagged movies. The
    upsert is idempotent. Invalid lines go to ``tags_quarantine``. If ``index`` is set, changed documents are
    exported to ``search_updates`` before the upsert, so an interrupted run cannot lose them.
    """
    documents = warehouse["search_documents"]

    def upsert_documents(validated: delimited.ValidatedLines) -> DataFrame:
        changed_df = materialize(
            tagging.merge_new_tags(documents.read(), validated.records())
        )
        if index:
            search_updates(warehouse).replace(
                tagging.tags_as_text(changed_df.drop("added", "first_tags")),
                index=index,
            )
        documents.upsert(changed_df, ["mid"])
        return changed_df

    return with_quarantine(lines, delimited.TAGS, warehouse, upsert_documents)
