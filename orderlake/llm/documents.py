"""Helpers for the document schema that operators expect: an integer ``doc_id`` and a ``text``.

Operators select the columns they need before adding their own, so extra input columns never cause name collisions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    regexp_replace,
    struct,
)

from orderlake.operators.joins import broadcast_if_small
from orderlake.sources.scratch import materialize

# Matches any run of ASCII whitespace except a single space, which is by far the most common and needs no replacement.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the replacement character."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE, " ")


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that compare documents and so need a unique key.

    Rows with a null id are dropped, and duplicate ids resolve to the row that sorts last. Only the ids and the rows
    with duplicate ids are shuffled.
    """
    documents = documents.filter(col("doc_id").isNotNull())
    duplicate_ids = materialize(
        documents.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return documents
    duplicate_ids = broadcast_if_small(duplicate_ids)
    sort_key = struct(
        *(
            _quoted_col(name)
            for name, dtype in documents.dtypes
            if "map<" not in dtype and "variant" not in dtype
        )
    )
    duplicates = documents.join(duplicate_ids, "doc_id", "left_semi").select(
        *map(_quoted_col, documents.columns)
    )
    deduplicated = duplicates.groupBy("doc_id").agg(
        max_by(struct(*map(_quoted_col, documents.columns)), sort_key).alias("row")
    )
    return deduplicated.select("row.*").unionByName(
        documents.join(duplicate_ids, "doc_id", "left_anti")
    )


def select_texts_by_id(documents: DataFrame) -> DataFrame:
    """Return one ``doc_id`` and non-null ``text`` per document; see :func:`deduplicate_by_id`."""
    return deduplicate_by_id(documents.select(doc_id(), sanitize_text()))


def join_ids(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join the documents to ``ids`` on ``doc_id``, preserving the documents' columns and their order.

    A small set of ids is broadcast to avoid shuffling the texts.
    """
    ids = broadcast_if_small(materialize(ids.select("doc_id")))
    return documents.join(ids, "doc_id", how).select(
        *map(_quoted_col, documents.columns)
    )


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
